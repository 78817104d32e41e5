"""Packing of tokenised documents into sequences of a fixed length.

Documents are cut into pieces no longer than a sequence.  Which lengths share
a sequence is decided on the histogram of piece lengths, whose size does not
depend on the corpus:

* All combinations of up to three lengths that fill a sequence are listed, and
  non-negative least squares finds how often to repeat each so that together
  they use up the histogram.
* The repeat counts are rounded down, and what remains is packed greedily: the
  longest piece first, then whatever fills the rest best.

The pieces are then numbered within their length and take the places that the
plan has for that length.  Lengths are grouped in steps of ``STEP`` tokens.

Null and empty texts have one piece, holding only the id that ends a document.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableveil.llm.bpe import crc32_of, encoder
from tableveil.session import pin

SEQUENCE = 2048
STEP = 8
END_OF_DOCUMENT = 1
# Pieces of one length are numbered in so many lanes side by side, so a frequent length is no bottleneck.
LANES = 64

# How many times a combination of length classes is used.
Plan = list[tuple[tuple[int, ...], int]]


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """x >= 0 that minimises |a x - b|, by Lawson and Hanson's active sets."""
    x = np.zeros(a.shape[1])
    active = np.zeros(a.shape[1], bool)
    tolerance = 1e-9 * max(1.0, np.abs(b).max(initial=0)) * a.shape[0]
    for _ in range(3 * a.shape[0]):
        gradient = a.T @ (b - a @ x)
        gradient[active] = -np.inf
        if gradient.max(initial=-np.inf) <= tolerance:
            break
        active[gradient.argmax()] = True
        while True:
            solved = np.zeros_like(x)
            solved[active] = np.linalg.lstsq(a[:, active], b, rcond=None)[0]
            if (low := active & (solved <= 0)).any():
                step = (x[low] / (x[low] - solved[low])).min()
                x += step * (solved - x)
                active &= x > 1e-12
                x[~active] = 0
            else:
                x = solved
                break
    return x


def plan_sequences(counts: dict[int, int], size: int) -> Plan:
    """Combinations of length classes, each sum at most ``size``, that use every count exactly."""
    left = Counter({k: n for k, n in counts.items() if n})
    plan: Plan = []

    def use(combination: tuple[int, ...], times: int) -> None:
        needed = Counter(combination)
        times = min([times, *(left[k] // n for k, n in needed.items())])
        if times > 0:
            plan.append((combination, times))
            for k, n in needed.items():
                left[k] -= n * times

    full = [
        (a, b, size - a - b)[: 3 if a + b < size else 2]
        for a in range(1, size)
        for b in range(1, min(a, size - a) + 1)
        if size - a - b <= b
    ]
    full = [c for c in full if all(left[k] for k in c)]
    if full:
        used = np.zeros((size + 1, len(full)))
        for column, combination in enumerate(full):
            for k in combination:
                used[k, column] += 1
        histogram = np.array([left[k] if k < size else 0 for k in range(size + 1)], float)
        # A long piece left over costs more than a short one, which fits almost anywhere.
        weight = (np.arange(size + 1) / size) ** 2
        repeats = non_negative_least_squares(used * weight[:, None], histogram * weight)
        for column in np.argsort(-repeats, kind="stable"):
            use(full[column], int(repeats[column] + 1e-6))

    while left := +left:
        space, combination, free = size, [], Counter(left)
        while fitting := [k for k, n in free.items() if n and k <= space]:
            best = max(fitting)
            times = min(free[best], space // best)
            combination += [best] * times
            free[best] -= times
            space -= times * best
        use(tuple(combination), max(left.values()))
    return plan


def tokenized_pieces(documents: DataFrame, tokenizer: str, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut every document's ids, with an end id, into pieces of at most one sequence.

    Columns: the key, ``start`` and ``length`` in ids, ``ids_crc32``,
    ``doc_tokens`` and ``lane``, a number that spreads pieces evenly.
    """
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
    names = [key, "start", "length", "ids_crc32", "doc_tokens", "lane"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, lane = encoder(tokenizer), 0
        for batch in batches:
            rows = []
            for doc, body in zip(batch[0].to_pylist(), batch[1]):
                ids = bpe.encode(body.as_py()) + end
                total = len(ids) // 4
                for start in range(0, total, SEQUENCE):
                    length = min(SEQUENCE, total - start)
                    lane = (lane + 1) % LANES
                    rows.append((doc, start, length, crc32_of(ids, start, length), total, lane))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * 6, names)

    return documents.select(F.col(key).cast("long"), text).mapInArrow(cut, ", ".join(f"`{n}` long" for n in names))


def pack(pieces: DataFrame) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there.

    ``pieces`` must be stored, not computed anew on each read, and needs the
    columns ``length`` and ``lane``.
    """
    spark = pieces.sparkSession
    sized = pieces.withColumn("class", F.ceil(F.col("length") / STEP).cast("int"))
    tallies = sized.groupBy("class", "lane").agg(F.count("*").alias("n"))
    # At most SEQUENCE / STEP * LANES rows, whatever the corpus.
    lanes = sorted(tuple(r) for r in tallies.collect())
    counts: Counter = Counter()
    before = []
    for kind, lane, n in lanes:
        before.append((kind, lane, counts[kind]))
        counts[kind] += n

    slots, taken, sequences = [], Counter(), 0
    for combination, times in plan_sequences(counts, SEQUENCE // STEP):
        for place, kind in enumerate(combination):
            slots.append((kind, taken[kind], taken[kind] + times, sequences - taken[kind], place))
            taken[kind] += times
        sequences += times

    in_lane = Window.partitionBy("class", "lane").orderBy(*pieces.columns)
    first = spark.createDataFrame(before, "class int, lane long, before long")
    places = spark.createDataFrame(slots, "kind int, from long, to long, shift long, place int")
    numbered = (
        sized.withColumn("number", F.row_number().over(in_lane) - 1)
        .join(F.broadcast(first), ["class", "lane"])
        .withColumn("number", F.col("number") + F.col("before"))
    )
    # The plan's size depends on the sequence length alone, so it can go to every task.
    placed = numbered.join(
        F.broadcast(places),
        (F.col("class") == F.col("kind")) & (F.col("number") >= F.col("from")) & (F.col("number") < F.col("to")),
    ).withColumn("sequence_id", F.col("number") + F.col("shift"))
    earlier = Window.partitionBy("sequence_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(earlier), F.lit(0))).select(
        *(c for c in pieces.columns if c != "lane"), "sequence_id", "offset"
    )


def pack_documents(documents: DataFrame, tokenizer: str, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenise documents and pack them; one row per piece."""
    return pack(pin(tokenized_pieces(documents, tokenizer, key=key, text=text)))
