"""Quality rules whose cutoffs come with a guarantee.

Every document gets a few counts (words, symbols, repeated lines, ...), and
each rule compares a ratio of them with a cutoff.  How strict a cutoff may be
is decided per stratum, such as a language, from documents labelled good:

* A rule's cutoffs are tried from the loosest to the strictest.  A cutoff
  passes if, were the rule to reject more than its share of all good
  documents, seeing as few rejected ones as the labels show would be unlikely
  (an exact binomial tail).  The first cutoff that fails ends the sequence, so
  trying many costs nothing.
* Each rule has a sequence of its own.  The tolerated false rejections and the
  chance of a wrong decision are divided among the rules (Bonferroni), so with
  many labels each rule becomes as strict as it can.
* In one more sequence all rules tighten together, held against the whole
  tolerance.  With few labels it proves more than the small shares do.
* In every stratum the sequences that prove more levels decide.  Both kinds
  have half the chance of a wrong decision, which is divided among the strata
  as well.  So, with confidence ``1 - error``, no stratum loses more than
  ``false_rejection`` of its good documents to the rules.

A stratum with too few labels for any cutoff (under 167 with four strata)
rejects nothing.  Besides, a document fails the base rule if it has under 50
words or if more than half of its words lie in repeated three-word windows.

Everything is built from Spark's own functions.  Null and empty texts have no
words and fail the base rule.  Documents without a stratum form one together.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableveil.session import pin

SPACES = " \t\n\x0b\f\r"
LEAST_WORDS = 50
LEVELS = 24
# Stands for all rules at the same level.
_TOGETHER = "together"


@dataclass(frozen=True)
class Rule:
    """Reject when ``ratio`` exceeds a cutoff between ``loose`` and ``strict``."""

    name: str
    ratio: str
    loose: float
    strict: float

    def cutoff(self, level: int) -> float:
        """Cutoff of a level from 1 (loosest) to LEVELS (strictest), evenly spaced."""
        return self.loose + (self.strict - self.loose) * (level - 1) / (LEVELS - 1)


RULES = (
    Rule("symbols", "n_symbols / n_words", 2.0, 0.05),
    Rule("repeated_lines", "n_dup_lines / n_lines", 0.8, 0.1),
    Rule("repeated_words", "n_repeat_words / n_words", 0.5, 0.1),
    Rule("capitals", "n_capitals / word_chars", 0.8, 0.2),
)


@dataclass(frozen=True)
class Cutoffs:
    """For each rule, the strictest proven level of each stratum that has one."""

    levels: dict[str, dict[str, int]] = field(default_factory=dict)


def with_counts(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add a struct column ``counts`` with the numbers that the rules use.

    Words are runs of characters other than the six ASCII white-space
    characters.  ``n_repeat_words`` counts the words that lie in a three-word
    window found at least twice in the text.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    trimmed = F.btrim(body, F.lit(SPACES))
    staged = documents.withColumns(
        {
            "_words": F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \t-\r]+")),
            "_lines": F.filter(F.split(body, "\n"), lambda line: line.rlike("[^ \t-\r]")),
        }
    )
    # A window starts at every word; the two at the end are shorter and equal to no other.
    staged = staged.withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
    window = lambda h, i: F.xxhash64(h, F.get("_hashes", i + 1), F.get("_hashes", i + 2))
    staged = staged.withColumn("_sorted", F.sort_array(F.transform("_hashes", window)))
    repeats = F.exists(F.sequence(F.lit(1), F.size("_sorted") - 1), lambda i: F.get("_sorted", i) == F.get("_sorted", i - 1))
    # Most texts repeat no window; only the others need to know where each window is.
    placed = F.sort_array(F.transform("_hashes", lambda h, i: F.struct(window(h, i).alias("hash"), i.alias("at"))))
    staged = staged.withColumn("_windows", F.when((F.size("_sorted") > 1) & repeats, placed))
    hash_at = lambda i: F.get("_windows", i)["hash"]
    repeated = F.filter(
        "_windows",
        lambda w, i: F.coalesce(hash_at(i - 1) == w["hash"], F.lit(False))
        | F.coalesce(hash_at(i + 1) == w["hash"], F.lit(False)),
    )
    covered = F.array_distinct(F.flatten(F.transform(repeated, lambda w: F.array(w["at"], w["at"] + 1, w["at"] + 2))))
    counts = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": F.length(F.regexp_replace(body, "[^#*$%&|<>]+", "")),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.coalesce(F.size(covered), F.lit(0)),
        "n_lines": F.size("_lines"),
        "n_capitals": F.length(F.regexp_replace(body, r"[^\p{Lu}]+", "")),
    }
    return staged.withColumn("counts", F.struct(*(c.cast("long").alias(n) for n, c in counts.items()))).drop(
        "_words", "_lines", "_hashes", "_sorted", "_windows"
    )


def base_failed(counts: str = "counts") -> Column:
    """Too few words, or more than half of them repeated."""
    c = F.col(counts)
    return (c["n_words"] < LEAST_WORDS) | (100 * c["n_repeat_words"] > 50 * c["n_words"])


def _level(rule: Rule, counts: str) -> Column:
    """The strictest level whose cutoff the document does not exceed; LEVELS if it exceeds none."""
    ratio = F.coalesce(F.expr(rule.ratio.replace("n_", f"{counts}.n_").replace("word_chars", f"{counts}.word_chars")), F.lit(0.0))
    step = (rule.loose - rule.strict) / (LEVELS - 1)
    # Level L rejects when ratio > loose - (L - 1) * step.
    return F.greatest(F.lit(0), F.least(F.lit(LEVELS), F.floor((rule.loose - ratio) / step + 1e-9).cast("int") + 1))


def _log_factorial(n: Column) -> Column:
    """Natural logarithm of n!, by Stirling's series above 20."""
    x = F.greatest(n.cast("double"), F.lit(20.0))
    series = x * F.log(x) - x + F.log(2 * F.pi() * x) / 2 + 1 / (12 * x) - 1 / (360 * x * x * x)
    return F.when(n <= 20, F.log(F.factorial(F.least(n, F.lit(20)).cast("int")).cast("double"))).otherwise(series)


def binomial_tail(n: Column, k: Column, p: float) -> Column:
    """Chance of at most ``k`` hits in ``n`` draws of chance ``p``; 1 where k is not below its mean.

    Terms are added from k downwards, where they shrink.  Those past the last
    one that is summed are counted as if they were as large as it, so the
    result is never too small.
    """
    top = F.exp(
        _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)
        + k * F.log(F.lit(p)) + (n - k) * F.log(F.lit(1 - p))
    )
    terms = F.least(k, F.lit(200) + 40 * F.ceil(F.sqrt(k)))
    start = F.struct(top.alias("term"), top.alias("sum"))

    def add(state: Column, i: Column) -> Column:
        term = state["term"] * (k - i + 1) * (1 - p) / ((n - k + i) * p)
        return F.struct(term.alias("term"), (state["sum"] + term).alias("sum"))

    steps = F.when(terms > 0, F.sequence(F.lit(1).cast("long"), terms)).otherwise(F.array().cast("array<bigint>"))
    summed = F.aggregate(steps, start, add, lambda s: s["sum"] + s["term"] * (k - terms))
    return F.when(k >= n * p, F.lit(1.0)).otherwise(F.least(F.lit(1.0), summed))


def fit_cutoffs(
    labelled: DataFrame,
    *,
    stratum: str = "stratum",
    counts: str = "counts",
    rules: tuple[Rule, ...] = RULES,
    false_rejection: float = 0.03,
    error: float = 0.05,
) -> Cutoffs:
    """Strictest proven cutoffs, from documents labelled good that have their counts.

    One row for each stratum and rule comes to the driver, so ``stratum`` must
    have few values.
    """
    share = false_rejection / len(rules)
    by_rule = {r.name: _level(r, counts) for r in rules}
    # Rules at the same level reject what any of them rejects.
    by_rule[_TOGETHER] = F.array_min(F.array(*by_rule.values()))
    levels = F.array(*(F.struct(F.lit(name).alias("rule"), level.alias("level")) for name, level in by_rule.items()))
    spread = labelled.select(F.col(stratum).alias("stratum"), F.inline(levels)).groupBy("stratum", "rule", "level")
    # A document at level L is rejected by all stricter levels.
    tallies = (
        spread.agg(F.count("*").alias("n"))
        .groupBy("stratum", "rule")
        .agg(F.sum("n").alias("total"), F.map_from_entries(F.collect_list(F.struct("level", "n"))).alias("at"))
    )
    strata = tallies.agg(F.countDistinct("stratum")).first()[0]
    if not strata:
        return Cutoffs()
    tried = tallies.select(
        "stratum", "rule", "total", "at", F.explode(F.sequence(F.lit(1), F.lit(LEVELS))).alias("level")
    ).withColumn(
        "rejected",
        F.aggregate(
            F.map_entries("at"),
            F.lit(0).cast("long"),
            lambda s, e: s + F.when(e["key"] < F.col("level"), e["value"]).otherwise(F.lit(0)),
        ),
    )
    # Each stratum has half the error for cutoffs of single rules and half for one level of all rules.
    error = error / (2 * strata)
    passes = F.when(
        F.col("rule") == _TOGETHER, binomial_tail(F.col("total"), F.col("rejected"), false_rejection) <= error
    ).otherwise(binomial_tail(F.col("total"), F.col("rejected"), share) <= error / len(rules))
    first_failed = F.coalesce(F.min(F.when(~passes, F.col("level"))), F.lit(LEVELS + 1))
    proven = tried.groupBy("stratum", "rule").agg((first_failed - 1).alias("level")).where("level > 0")
    by_stratum: dict[str, dict[str, int]] = {}
    for row in proven.collect():
        by_stratum.setdefault(row.stratum, {})[row.rule] = row.level
    found: dict[str, dict[str, int]] = {}
    for name, single in by_stratum.items():
        together = single.pop(_TOGETHER, 0)
        # Whichever of the two has proven more levels decides in this stratum.
        if together * len(rules) > sum(single.values()):
            single = dict.fromkeys((r.name for r in rules), together)
        for rule, level in single.items():
            found.setdefault(rule, {})[name] = level
    return Cutoffs(found)


def passes_rules(cutoffs: Cutoffs, stratum: str, *, counts: str = "counts", rules: tuple[Rule, ...] = RULES) -> Column:
    """Whether a document exceeds none of its stratum's cutoffs."""
    fine = F.lit(True)
    for rule in rules:
        if levels := cutoffs.levels.get(rule.name):
            proven = F.create_map(*(F.lit(x) for item in sorted(levels.items()) for x in item))
            allowed = F.coalesce(F.element_at(proven, F.col(stratum)), F.lit(0))
            fine = fine & (_level(rule, counts) >= allowed)
    return fine


def judge(
    documents: DataFrame,
    labels: DataFrame,
    *,
    carry: list[str],
    key: str = "doc_id",
    text: str = "text",
    stratum: str = "lang",
    label: str = "quality",
    false_rejection: float = 0.03,
    error: float = 0.05,
) -> DataFrame:
    """One row per document: ``row`` (its columns ``carry``), ``counts``, ``base_failed`` and ``kept``.

    The counts are taken once and stored with the carried columns; cutoffs are
    fitted on all documents that ``labels`` calls good and that pass the base
    rule.
    """
    named = documents.select(
        F.struct(*carry).alias("row"),
        F.col(key).alias("key"),
        F.col(text).alias("text"),
        F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"),
    )
    counted = pin(with_counts(named).drop("text").withColumn("base_failed", base_failed()))
    good = labels.where(F.col(label) == 1).select(F.col(key).alias("key")).distinct()
    measured = counted.where("not base_failed").select("key", "stratum", "counts").join(good, "key")
    cutoffs = fit_cutoffs(measured, false_rejection=false_rejection, error=error)
    return counted.withColumn("kept", ~F.col("base_failed") & passes_rules(cutoffs, "stratum")).drop("key", "stratum")
