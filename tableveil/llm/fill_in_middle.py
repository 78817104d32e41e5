"""Fill-in-the-middle examples: the middle of a text moves to its end.

A text is a run of units, such as lines.  Two cuts between units part it into
prefix, middle and suffix, and the example shows a model the outer parts first:

* ``psm``: ``<P>prefix<S>suffix<M>middle``
* ``spm``: ``<S>suffix<P>prefix<M>middle``
* ``plain``: the text as it is

The units are counted first.  Each row then gets a pattern of its own, which
takes as many units as its cuts say, so one match captures all three parts.
Its groups are possessive: the matcher never goes back into them, and works
through a text of any length without recursion.

Empty and null texts, and texts that hold one of the marks, stay plain.  A null
key draws the same cuts as an empty one.  Equal texts with different keys are
cut in different places.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lines with their line feed; the last one may lack it.
LINES = r"[^\n]*+\n|[^\n]++"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_MARK = "<[PSM]>"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once for each row, however often it is referred to."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def fill_in_middle(text: Column, key: Column, *, seed: str, unit: str = LINES, rate: int = 100, spm: int = 50) -> Column:
    """A struct of the number of units ``n``, the ``form`` and the ``output`` of each text.

    The cuts are drawn from the seed and the row's key.  ``unit`` is a pattern
    whose matches, one after another, cover a whole text.  ``rate`` is the
    share of texts, in percent, that are cut at all, ``spm`` the share of those
    that show the suffix first.
    """
    text = F.coalesce(text, F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    draws = F.array(*(F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)))
    whole = (text == "") | text.rlike(_MARK)
    drawn = F.struct(F.regexp_count(text, F.lit(unit)).cast("long").alias("n"), draws.alias("draws"), whole.alias("whole"))

    def units(count: Column) -> Column:
        return F.concat(F.lit(f"((?:{unit}){{"), count.cast("string"), F.lit("}+)"))

    def example(row: Column) -> Column:
        n, draw = row["n"], row["draws"]
        one, other = F.pmod(draw[0], n + 1), F.pmod(draw[1], n + 1)
        plain, suffix_first = row["whole"] | (F.pmod(draw[2], F.lit(100)) >= rate), F.pmod(draw[3], F.lit(100)) < spm
        first, last = F.least(one, other), F.greatest(one, other)
        pattern = F.concat(F.lit(r"\A"), units(first), units(last - first), F.lit(r"(?s:(.*+))\z"))
        order = F.when(suffix_first, f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2").otherwise(f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2")
        return F.struct(
            n.alias("n"),
            F.when(plain, "plain").when(suffix_first, "spm").otherwise("psm").alias("form"),
            F.when(plain, text).otherwise(F.regexp_replace(text, pattern, order)).alias("output"),
        )

    return _once(drawn, example)


def parts_of(output: Column, form: Column) -> Column:
    """The ``prefix``, ``middle`` and ``suffix`` of an example, read from its output; nulls if it is plain."""

    def named(parts: Column) -> Column:
        turned = form == "spm"
        return F.struct(
            F.when(turned, parts[2]).otherwise(parts[1]).alias("prefix"),
            parts[3].alias("middle"),
            F.when(turned, parts[1]).otherwise(parts[2]).alias("suffix"),
        )

    return F.when(form != "plain", _once(F.split(output, _MARK), named))


def restore_text(output: Column, form: Column) -> Column:
    """The text that an example was made from."""
    return F.coalesce(_once(parts_of(output, form), lambda p: F.concat(p["prefix"], p["middle"], p["suffix"])), output)
