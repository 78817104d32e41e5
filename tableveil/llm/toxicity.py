"""Toxicity of texts by a small convolutional network, trained here with numpy.

A word's embedding is the sum of those of the word itself and of its first
three, five and seven letters, each found by a hash, so that an insult is known
by its stem too.  Filters one, two and three words wide slide over the whole
text, and each filter's two strongest answers anywhere in it count.  One insult
in a long text is thus seen as well as in a short one.  What no training text
holds has an embedding of zeros and says nothing.  Very long texts are read in
stretches, cut at white space; no filter spans a cut.

A score of ``THRESHOLD`` is where toxic texts begin in the text's language.
Languages differ in how strongly the filters answer, so the answer at which
texts turn toxic is found for each of them, on labelled texts that the network
has not seen.  The language comes from the text's own function words alone.

Every labelled text takes part.  How often words occur in toxic texts is counted
over all of them, and gives the network to start from.  The texts are then dealt
into shares; each trains a copy of that network where its texts lie, and the
copies' mean is the result.

Null and empty texts have no words and get the score that belongs to none.
Without both kinds of label nothing can be told apart: every score is then the
share of toxic labels, 0.5 if there is no label at all.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableveil.llm.lookup import likely_rows
from tableveil.session import pin, pins_of_run

THRESHOLD = 0.7

BUCKETS = 1 << 17
# First letters that stand for a word's stem.
STEMS = (3, 5, 7)
WIDTHS = (1, 2, 3)
FILTERS = 16
DIMENSION = 16
EPOCHS = 8
# Texts, and about how many words, that one step of the training or one evaluation takes.
BATCH, BATCH_WORDS = 64, 1 << 16
# Characters, or a few more up to the next white space, of a text that are read at once.
STRETCH = 1 << 18
# Labelled texts of all languages together weigh as much as so many of the language itself.
SHARED_WEIGHT = 50.0
# Evidence is told apart in steps of one in so many, up to this much for or against, when turning points are sought.
STEPS, MOST_EVIDENCE = 256, 64

# Frequent function words, which give away a text's language.
FUNCTION_WORDS = {
    "de": ["der", "die", "das", "und", "ist", "nicht", "ein", "eine", "mit", "zu", "auf", "für", "den", "von"],
    "en": ["the", "of", "and", "is", "that", "it", "with", "for", "was", "are", "this", "to", "by", "or"],
    "es": ["el", "los", "las", "y", "es", "que", "con", "por", "una", "para", "del", "un", "se", "al"],
    "fr": ["le", "les", "des", "et", "est", "dans", "avec", "pour", "une", "du", "pas", "sur", "qui", "au"],
}

# An odd factor, so that it has an inverse among the numbers of 64 bits.
_FACTOR = 0x9E3779B97F4A7C15
_SPACE = re.compile(r"\s")


@lru_cache(maxsize=1)
def _in_words() -> np.ndarray:
    """Whether each code point is a letter or a digit."""
    return np.array([chr(c).isalnum() for c in range(0x110000)])


@lru_cache(maxsize=1)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of the factor and of its inverse."""
    both = (_FACTOR, pow(_FACTOR, -1, 1 << 64))
    return tuple(np.cumprod(np.full(count, f, np.uint64)) for f in both)


def word_buckets(text: str) -> np.ndarray:
    """For every word of a text, in order, the buckets of the word and of its stems.

    A stem as long as the word has the bucket ``BUCKETS``, whose embedding is zero.
    """
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    edges = np.diff(np.concatenate([[0], _in_words()[points], [0]]).astype(np.int8))
    first, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    up, down = _powers(1 << max(len(points) + 1, 1 << 12).bit_length())
    # Sums over the text so far, from which every part of it can be hashed.
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((points + np.uint64(1)) * up[: len(points)])])
    found = np.empty((len(first), 1 + len(STEMS)), np.int32)
    for i, length in enumerate((None, *STEMS)):
        last = end if length is None else np.minimum(first + length, end)
        mixed = (sums[last] - sums[first]) * down[first] + np.uint64(i)
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(_FACTOR)
        found[:, i] = (mixed >> np.uint64(40)) % np.uint64(BUCKETS)
        if length is not None:
            found[end - first <= length, i] = BUCKETS
    return found


def read_words(text: str | None) -> list[np.ndarray]:
    """The word buckets of a text, one array for each stretch of it and one if it is empty."""
    text, found, at = text or "", [], 0
    while at < len(text) or not found:
        space = _SPACE.search(text, at + STRETCH)
        end = space.start() if space else len(text)
        found.append(word_buckets(text[at:end]))
        at = end
    return found


@dataclass
class Network:
    """Embeddings (the last one, of no word, is zero), filters by width, and the weights of their answers."""

    words: np.ndarray
    filters: list[np.ndarray]
    offsets: np.ndarray
    weights: np.ndarray
    bias: float

    def rows(self) -> np.ndarray:
        """All numbers of the network in rows as long as an embedding, which come first."""
        rest = np.concatenate([*(f.ravel() for f in self.filters), self.offsets, self.weights, [self.bias]])
        rest = np.pad(rest, (0, -len(rest) % DIMENSION)).reshape(-1, DIMENSION)
        return np.concatenate([self.words, rest]).astype(np.float32)

    @classmethod
    def of_rows(cls, rows: np.ndarray) -> "Network":
        sizes = [w * DIMENSION * FILTERS for w in WIDTHS] + [2 * FILTERS * len(WIDTHS)] * 2
        *filters, offsets, weights, rest = np.split(rows[BUCKETS + 1 :].ravel(), np.cumsum(sizes))
        filters = [f.reshape(w, DIMENSION, FILTERS).copy() for f, w in zip(filters, WIDTHS)]
        return cls(rows[: BUCKETS + 1].copy(), filters, offsets.copy(), weights.copy(), float(rest[0]))


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network, the language of each function word's bucket, and where each language turns toxic."""

    network: Network | None
    share: float = 0.5
    languages: np.ndarray = field(default_factory=lambda: np.zeros(BUCKETS, np.int8))
    turns: np.ndarray = field(default_factory=lambda: np.zeros(len(FUNCTION_WORDS) + 1))


def _laid_out(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The texts' words one after another, parted so that no filter spans two texts, and where each starts."""
    gap = np.full((max(WIDTHS), 1 + len(STEMS)), BUCKETS, np.int32)
    sizes = np.array([len(t) + len(gap) for t in texts])
    return np.concatenate([*(x for text in texts for x in (text, gap)), gap]), np.cumsum(sizes) - sizes


def _embedded(net: Network, at: np.ndarray) -> np.ndarray:
    total = net.words[at[:, 0]]
    for i in range(1, at.shape[1]):
        total += net.words[at[:, i]]
    return total


def _answers(net: Network, rows: np.ndarray, width: int) -> np.ndarray:
    """What the filters of one width answer at every position."""
    length = len(rows) - max(WIDTHS)
    weights = net.filters[WIDTHS.index(width)]
    found = rows[:length] @ weights[0]
    for i in range(1, width):
        found += rows[i : i + length] @ weights[i]
    return found


def _top_two(found: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each stretch of rows, each column's two largest values, which may be equal."""
    first = np.maximum.reduceat(found, starts)
    top = found == np.repeat(first, np.diff(np.append(starts, len(found))), axis=0)
    below = np.maximum.reduceat(np.where(top, -np.inf, found), starts)
    return np.stack([first, np.where(np.add.reduceat(top, starts, dtype=np.int32) > 1, first, below)], axis=1)


def _evidence(net: Network, texts: list[list[np.ndarray]]) -> np.ndarray:
    """The log odds that each text, given in stretches, is toxic."""
    stretches = [words for text in texts for words in text]
    counts = np.array([len(text) for text in texts], int)
    pooled = []
    for group in _batches(np.arange(len(stretches)), stretches):
        at, starts = _laid_out([stretches[i] for i in group])
        rows = _embedded(net, at)
        pooled.append(np.concatenate([_top_two(_answers(net, rows, w), starts) for w in WIDTHS], axis=2))
    if not pooled:
        return np.empty(0)
    both = np.concatenate(pooled)
    whole = _top_two(both.reshape(-1, both.shape[2]), 2 * (np.cumsum(counts) - counts))
    return np.maximum(whole.reshape(len(texts), -1) + net.offsets, 0) @ net.weights + net.bias


def _batches(order: np.ndarray, texts: list[np.ndarray]) -> list[np.ndarray]:
    """Parts of ``order`` with at most ``BATCH`` texts and, unless one is longer, ``BATCH_WORDS`` words."""
    full = np.floor(np.cumsum([1 / BATCH + len(texts[i]) / BATCH_WORDS for i in order]))
    return [part for part in np.split(order, np.flatnonzero(np.diff(full)) + 1) if len(part)]


def _start(seen: np.ndarray, texts: np.ndarray, rng: np.random.Generator) -> Network:
    """A network whose first embedding component is how much likelier a word or stem is in toxic texts.

    ``seen`` counts the clean and the toxic texts with each bucket, ``texts`` all of either kind.
    """
    rates = (seen + 0.5) / (texts[:, None] + 1.0)
    words = rng.normal(0, 0.02, (BUCKETS + 1, DIMENSION)).astype(np.float32)
    # Few texts prove little: the log odds shrink towards 0 with their number.
    words[:, 0] = np.log(rates[1] / rates[0]) * seen.sum(0) / (seen.sum(0) + 5) / 2
    words[seen.sum(0) == 0] = 0
    words[BUCKETS] = 0
    filters = [rng.normal(0, 0.2, (w, DIMENSION, FILTERS)).astype(np.float32) for w in WIDTHS]
    for f in filters:
        f[:, 0] = np.abs(f[:, 0]) + 0.3
    count = 2 * FILTERS * len(WIDTHS)
    odds = float(np.log(texts[1] / texts[0]))
    return Network(words, filters, np.zeros(count, np.float32), np.full(count, 2 / count, np.float32), odds)


def _places(found: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where in each stretch ``_top_two`` finds its values, and the values."""
    at, values, column = [], [], np.arange(found.shape[1])
    for piece, start in zip(np.split(found, starts[1:]), starts):
        first = piece.argmax(axis=0)
        below = piece.copy()
        below[first, column] = -np.inf
        second = below.argmax(axis=0)
        at.append([start + first, start + second])
        values.append([piece[first, column], below[second, column]])
    return np.array(at), np.array(values, np.float32)


def train(
    net: Network, texts: list[np.ndarray], toxic: np.ndarray, seed: int = 0, epochs: int = EPOCHS, rate: float = 0.03
) -> Network:
    """Fit a network, in place, to texts given as word buckets by stochastic gradients of the logistic loss."""
    rng = np.random.default_rng(seed)
    # Squared gradients so far, which slow down weights that have moved much.
    past_words = np.full((BUCKETS + 1, 1), 1e-2, np.float32)
    past_filters = [np.full_like(f, 1e-2) for f in net.filters]
    past = {"offsets": 1e-2, "weights": 1e-2, "bias": 1e-2}
    for _ in range(epochs):
        for chosen in _batches(rng.permutation(len(texts)), texts):
            at, starts = _laid_out([texts[i] for i in chosen])
            rows = _embedded(net, at)
            places, values = zip(*(_places(_answers(net, rows, w), starts) for w in WIDTHS))
            strongest = np.concatenate(values, axis=2).reshape(len(chosen), -1) + net.offsets
            active = np.maximum(strongest, 0)
            p = 1 / (1 + np.exp(-np.clip(active @ net.weights + net.bias, -30, 30)))
            error = ((p - toxic[chosen]) / len(chosen)).astype(np.float32)
            back = error[:, None] * net.weights * (strongest > 0)
            parts = back.reshape(len(chosen), 2, len(WIDTHS), FILTERS)
            touched, steps = [], []
            for i, w in enumerate(WIDTHS):
                mine = parts[:, :, i]
                slope = np.empty_like(net.filters[i])
                for j in range(w):
                    slope[j] = np.einsum("tkf,tkfd->df", mine, rows[places[i] + j])
                    step = (mine[..., None] * net.filters[i][j].T).reshape(-1, DIMENSION)
                    for bucket in at[(places[i] + j).ravel()].T:
                        touched.append(bucket)
                        steps.append(step)
                past_filters[i] += slope**2
                net.filters[i] -= rate * slope / np.sqrt(past_filters[i])
            order = np.argsort(found := np.concatenate(touched), kind="stable")
            buckets, first = np.unique(found[order], return_index=True)
            total = np.add.reduceat(np.concatenate(steps)[order], first)
            total[buckets == BUCKETS] = 0
            past_words[buckets] += (total**2).mean(axis=1, keepdims=True)
            net.words[buckets] -= rate * total / np.sqrt(past_words[buckets])
            moved = {"offsets": back.sum(0), "weights": active.T @ error + 1e-4 * net.weights, "bias": error.sum()}
            for name, slope in moved.items():
                past[name] = past[name] + slope**2
                setattr(net, name, getattr(net, name) - rate * slope / np.sqrt(past[name]))
    return net


def _language(text: list[np.ndarray], languages: np.ndarray) -> int:
    """The number of the language with most function words in a text; 0 without any."""
    counts = sum(np.bincount(languages[words[:, 0]], minlength=len(FUNCTION_WORDS) + 1) for words in text)
    return int(counts[1:].argmax()) + 1 if counts[1:].any() else 0


def _turning_points(evidence: np.ndarray, clean: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """For each language, the evidence that parts toxic from other texts with fewest errors.

    ``clean`` and ``toxic`` count the texts with each evidence, in ascending order, by language.
    Texts of all languages count as well, so a language with few labels stays close to the others.
    """
    between = np.concatenate([[evidence[0] - 1], (evidence[1:] + evidence[:-1]) / 2, [evidence[-1] + 1]])
    shared = SHARED_WEIGHT / (clean.sum() + toxic.sum())
    points = []
    for i in range(len(FUNCTION_WORDS) + 1):
        missed = np.concatenate([[0], np.cumsum(toxic[:, i] + shared * toxic.sum(axis=1))])
        blamed = np.concatenate([np.cumsum((clean[:, i] + shared * clean.sum(axis=1))[::-1])[::-1], [0]])
        errors = missed + blamed
        best = np.flatnonzero(errors <= errors.min() + 1e-9)
        points.append((between[best[0]] + between[best[-1]]) / 2)
    return np.array(points)


def _count_words(texts: DataFrame) -> np.ndarray:
    """How many clean and how many toxic texts hold each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, BUCKETS + 1), np.int64)
        for batch in batches:
            for label, text in zip(batch["label"].to_pylist(), batch["text"]):
                seen[label, np.unique(np.concatenate(read_words(text.as_py())))] += 1
        found = np.flatnonzero(seen.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(found), *map(pa.array, seen[:, found])], ["bucket", "clean", "toxic"])

    counted = texts.select("label", "text").mapInArrow(count, "bucket long, clean long, toxic long")
    seen = np.zeros((2, BUCKETS + 1))
    # At most one row for each bucket.
    for bucket, clean, toxic in counted.groupBy("bucket").agg(F.sum("clean"), F.sum("toxic")).collect():
        seen[:, bucket] = clean, toxic
    return seen


def _train_in_shares(texts: DataFrame, start: Network, count: int, share_size: int, seed: int) -> Network:
    """The mean of the networks that each share of the ``count`` texts makes of ``start``.

    An embedding is the mean over the shares that changed it, so a word that few of them hold keeps what they learned.
    """
    before = start.rows()

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((r["order"], r["label"], read_words(r["text"])) for batch in batches for r in batch.to_pylist())
        while share := sorted(islice(rows, share_size), key=lambda r: r[:2]):
            toxic = np.array([label for _, label, _ in share], np.float32)
            after = train(Network.of_rows(before), [np.concatenate(words) for *_, words in share], toxic, seed).rows()
            changed = np.flatnonzero((after != before).any(axis=1))
            numbers = pa.ListArray.from_arrays(np.arange(len(changed) + 1, dtype=np.int32) * DIMENSION, after[changed].ravel())
            size = pa.array(np.full(len(changed), len(share)))
            yield pa.RecordBatch.from_arrays([size, pa.array(changed), numbers], ["size", "row", "numbers"])

    shares = texts.select("order", "label", "text").coalesce(-(-count // share_size))
    learned = shares.mapInArrow(learn, "size long, row long, numbers array<float>")
    mean = F.array(*(F.sum(F.col("size") * F.get("numbers", F.lit(i))) / F.sum("size") for i in range(DIMENSION)))
    after = before.copy()
    # At most one row for each row of the network.
    for row, numbers in learned.groupBy("row").agg(mean.alias("numbers")).collect():
        after[row] = numbers
    return Network.of_rows(after)


def _find_turning_points(texts: DataFrame, net: Network, languages: np.ndarray) -> np.ndarray:
    """Where each language turns toxic, by texts that the network has not seen."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH):
                part = batch.slice(at, BATCH)
                words = [read_words(t.as_py()) for t in part["text"]]
                steps = np.round(np.clip(_evidence(net, words), -MOST_EVIDENCE, MOST_EVIDENCE) * STEPS).astype(np.int64)
                language = pa.array([_language(w, languages) for w in words], pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(steps), language, part["label"]], ["step", "language", "label"])

    judged = texts.select("label", "text").mapInArrow(judge, "step long, language long, label int")
    # Bounded by the number of steps and languages.
    found = np.array(judged.groupBy("step", "language", "label").count().collect(), np.int64)
    steps, at = np.unique(found[:, 0], return_inverse=True)
    counts = np.zeros((2, len(steps), len(FUNCTION_WORDS) + 1))
    counts[found[:, 2], at, found[:, 1]] = found[:, 3]
    return _turning_points(steps / STEPS, *counts)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    share_size: int = 4000,
    seed: int = 0,
) -> ToxicityModel:
    """Learn from all texts that ``labels`` calls toxic (1) or not (0).

    A fifth of them find where each language turns toxic, the others train the
    network, about ``share_size`` of them in one task, which holds them whole.
    """
    marked = labels.where(F.col(label).isin(0, 1)).select(
        F.col(key).cast(documents.schema[key].dataType).alias("key"), F.col(label).cast("int").alias("label")
    )
    counts = dict(marked.groupBy("label").count().collect())
    share = (counts.get(1, 0) + 1) / (sum(counts.values()) + 2)
    rows = documents.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    # Dealt by key, so that every share is a mixture; the join needs no other shuffle of the texts.
    rows = likely_rows(rows, "key", marked, "key").repartition("key").join(marked, "key")
    with pins_of_run(documents.sparkSession):
        # Equal texts stay on one side of the split.
        order = F.xxhash64("text")
        examples = pin(rows.select(order.alias("order"), (F.pmod(order, F.lit(5)) == 4).alias("apart"), "label", "text"))
        sizes = {(r.apart, r.label): r["count"] for r in examples.groupBy("apart", "label").count().collect()}
        kinds = np.array([sizes.get((False, y), 0) for y in (0, 1)])
        if not kinds.all():
            return ToxicityModel(None, share)
        languages = np.zeros(BUCKETS, np.int8)
        for number, words in enumerate(FUNCTION_WORDS.values(), 1):
            languages[word_buckets(" ".join(words))[:, 0]] = number
        learned = examples.where("not apart")
        start = _start(_count_words(learned), kinds, np.random.default_rng(seed))
        net = _train_in_shares(learned, start, int(kinds.sum()), share_size, seed)
        if kinds.sum() == sum(sizes.values()):
            return ToxicityModel(net, share, languages)
        return ToxicityModel(net, share, languages, _find_turning_points(examples.where("apart"), net, languages))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """How likely a text is toxic, from 0 to 1; ``THRESHOLD`` or more means that it is."""
    if model.network is None:
        return F.lit(model.share)
    shift = np.log(THRESHOLD / (1 - THRESHOLD))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        found = []
        for at in range(0, len(texts), BATCH):
            words = [read_words(t.as_py()) for t in texts[at : at + BATCH]]
            turns = model.turns[[_language(w, model.languages) for w in words]]
            found.append(_evidence(model.network, words) - turns + shift)
        return pa.array(1 / (1 + np.exp(-np.clip(np.concatenate([*found, []]), -30, 30))), pa.float64())

    return score(text)
