"""Text quality by compression.

Two Zstandard dictionaries are trained, one on blocks of text labelled good
and one on blocks labelled bad.  A text resembles the good ones if it
compresses better with the good dictionary: every block of the whole text is
compressed with both, and the difference of the two total sizes, divided by
the text's size, is turned into a probability by a logistic curve fitted to
labelled texts that the dictionaries have not seen.

Null and empty texts have a difference of 0 and get the score that belongs to
it.  If one of the two labels has no text, every score is the share of good
labels (0.5 without any label).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableveil.llm.sampling import bounded_sample
from tableveil.session import pin

# Bytes compressed at a time; short blocks make the dictionaries matter all through a long text.
BLOCK = 128
DICTIONARY = 112_640
LEVEL = 3


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries and the curve that turns a size difference into a probability."""

    good: bytes
    bad: bytes
    slope: float
    intercept: float


@lru_cache(maxsize=4)
def _compressors(good: bytes, bad: bytes) -> list[zstandard.ZstdCompressor]:
    made = []
    for content in (good, bad):
        trained = zstandard.ZstdCompressionDict(content)
        trained.precompute_compress(level=LEVEL)
        made.append(
            zstandard.ZstdCompressor(
                level=LEVEL, dict_data=trained, write_content_size=False, write_checksum=False, write_dict_id=False
            )
        )
    return made


def size_difference(text: str | None, good: bytes, bad: bytes) -> float:
    """How many bytes per byte of text the good dictionary saves over the bad one."""
    data = (text or "").encode("utf-8")
    with_good, with_bad = _compressors(good, bad)
    saved = 0
    for at in range(0, len(data), BLOCK):
        block = data[at : at + BLOCK]
        saved += len(with_bad.compress(block)) - len(with_good.compress(block))
    # The constant keeps a few bytes of text from giving an extreme value.
    return saved / (len(data) + 50)


def _dictionary(blocks: list[bytes]) -> bytes:
    """A dictionary trained on the blocks; the blocks themselves if they are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY, blocks).as_bytes()
    except zstandard.ZstdError:
        return b"".join(blocks)[-DICTIONARY:].rjust(8, b" ")


def _curve(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a logistic curve, by Newton's method with a slight pull to 0."""
    features = np.stack([x, np.ones_like(x)], axis=1)
    beta = np.zeros(2)
    pull = np.diag([1e-4, 1e-4]) * weight.sum() / max(len(x), 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ beta, -30, 30)))
        gradient = features.T @ (weight * (y - p)) - pull @ beta
        curvature = (features * (weight * p * (1 - p))[:, None]).T @ features + pull
        step = np.linalg.solve(curvature, gradient)
        beta += np.clip(step, -50, 50)
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0]), float(beta[1])


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    sample: int = 4000,
    seed: int = 0,
) -> QualityModel:
    """Learn from the texts that ``labels`` calls good (1) or bad (0).

    ``sample`` bounds how many labelled texts of each kind are used.  Half of
    them build the dictionaries, with all their different blocks; the other
    half, scored where they lie, fit the curve.
    """
    marked = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"))
    chosen, counts = bounded_sample(marked, "label", sample, seed)
    total = sum(counts.values())
    if len(counts) < 2:
        share = (counts.get(1, 0) + 1) / (total + 2)
        return QualityModel(b" " * 8, b" " * 8, 0.0, float(np.log(share / (1 - share))))
    # The chosen labels are bounded by ``sample``, so they can go to every task.
    learned = pin(
        documents.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
        .join(F.broadcast(chosen), "key")
        .select("label", "text", (F.pmod(F.xxhash64("text"), F.lit(2)) == 0).alias("first"))
    )
    blocks: dict[int, list[bytes]] = {0: [], 1: []}
    for row in learned.where("first").select("label", "text").toLocalIterator():
        data = row.text.encode("utf-8")
        blocks[row.label] += {data[at : at + BLOCK]: None for at in range(0, len(data), BLOCK)}
    good, bad = _dictionary(blocks[1]), _dictionary(blocks[0])

    points = learned.where("not first").select("label", _difference(F.col("text"), good, bad).alias("x")).collect()
    y = np.array([p.label for p in points], dtype=float)
    x = np.array([p.x for p in points], dtype=float)
    seen = {k: max((y == k).sum(), 1) for k in (0, 1)}
    # Weights restore the share that each label has among all labelled texts.
    weight = np.where(y == 1, counts[1] / total / seen[1], counts[0] / total / seen[0]) * len(y)
    slope, intercept = _curve(x, y, weight)
    return QualityModel(good, bad, slope, intercept)


def _difference(text: Column, good: bytes, bad: bytes) -> Column:
    @F.arrow_udf("double")
    def difference(texts: pa.Array) -> pa.Array:
        return pa.array([size_difference(t.as_py(), good, bad) for t in texts], pa.float64())

    return difference(text)


def quality_score(text: Column, model: QualityModel) -> Column:
    """Probability, from 0 to 1, that a text is good."""
    z = _difference(text, model.good, model.bad) * model.slope + model.intercept
    return 1 / (1 + F.exp(-z))
