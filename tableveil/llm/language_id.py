"""Language identification by rank-order profiles.

A language's profile is the list of its most frequent character n-grams (one
to three letters, words set off by spaces), most frequent first.  A document
gets the language whose profile puts the document's own most frequent n-grams
least out of place: each n-gram costs the difference between its two ranks, or
the profile's length if the language lacks it.

An n-gram is held in one 64-bit integer, three code points of 21 bits.

Null texts and texts without a letter have no language: they get ``und`` and a
score of 0, as does every text if there was no training text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableveil.llm.sampling import bounded_sample

PROFILE = 400
UNKNOWN = "und"
_SPACE = 32

# For each language, its profile's n-grams sorted by value, and the rank of each.
Profiles = dict[str, tuple[np.ndarray, np.ndarray]]


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of a text, sorted by value, and how often each occurs."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    letter = _letters()[points]
    if not letter.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    # Other characters part words; each gap counts as one space, also before the first and after the last word.
    points = np.where(letter, points, _SPACE)
    points = points[letter | np.concatenate([[False], letter[:-1]])]
    points = np.concatenate([[_SPACE], points, [_SPACE] * int(points[-1] != _SPACE)]).astype(np.int64)
    one, two = points << 42, (points[:-1] << 42) | (points[1:] << 21)
    three = two[:-1] | points[2:]
    grams = np.concatenate([one[points != _SPACE], two, three[points[1:-1] != _SPACE]])
    return np.unique(grams, return_counts=True)


def _ranked(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The most frequent n-grams, most frequent first; ties by value."""
    return grams[np.argsort(-counts, kind="stable")[:PROFILE]]


def fit_profiles(documents: DataFrame, *, text: str = "text", language: str = "lang", sample: int = 2000) -> Profiles:
    """Profiles of the languages that ``documents`` names, from about ``sample`` texts of each."""
    named = documents.select(F.col(language).alias("language"), F.col(text).alias("text")).where(F.col(text).isNotNull())
    chosen, _ = bounded_sample(named, "language", sample)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
            for name, body in zip(batch["language"].to_pylist(), batch["text"].to_pylist()):
                found.setdefault(name, []).append(ngram_counts(body))
            for name, parts in found.items():
                grams, at = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
                counts = np.bincount(at, np.concatenate([c for _, c in parts]), len(grams))
                yield pa.RecordBatch.from_pydict(
                    {"language": [name] * len(grams), "gram": grams, "n": counts.astype(np.int64)}
                )

    totals = (
        chosen.mapInArrow(count, "language string, gram long, n long")
        .groupBy("language", "gram")
        .agg(F.sum("n").alias("n"))
    )
    profiles = {}
    # Only the head of each language's list is needed, and the sample bounds how many n-grams there are.
    top = totals.groupBy("language").agg(
        F.slice(F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("n"), "gram"))), 1, PROFILE).alias("top")
    )
    for row in top.collect():
        if row.top:
            ranked = np.array([t.gram for t in row.top], np.int64)
            order = np.argsort(ranked)
            profiles[row.language] = (ranked[order], order)
    return dict(sorted(profiles.items()))


def closest_language(text: str | None, profiles: Profiles) -> tuple[str, float]:
    """The language least out of place, and how clearly (0 to 1) it beats the next one."""
    grams, counts = ngram_counts(text)
    if not len(grams) or not profiles:
        return UNKNOWN, 0.0
    ranked = _ranked(grams, counts)
    places = np.arange(len(ranked))
    distances = []
    for name, (known, ranks) in profiles.items():
        at = np.minimum(np.searchsorted(known, ranked), len(known) - 1)
        apart = np.where(known[at] == ranked, np.abs(ranks[at] - places), PROFILE)
        distances.append((int(apart.sum()), name))
    distances.sort()
    if len(distances) == 1:
        return distances[0][1], 1 - distances[0][0] / (PROFILE * len(ranked))
    best, other = distances[0][0], distances[1][0]
    return distances[0][1], other / (best + other) if other else 0.5


def language_of(text: Column, profiles: Profiles) -> Column:
    """A struct of ``language`` and ``score`` for a text column."""
    kind = pa.struct([("language", pa.string()), ("score", pa.float64())])

    @F.arrow_udf("language string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        found = [closest_language(t.as_py(), profiles) for t in texts]
        return pa.array([{"language": n, "score": s} for n, s in found], kind)

    return predict(text)
