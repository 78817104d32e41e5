"""k-means clustering of vectors, exact, with few distances computed.

Vectors are scaled to whole numbers, so every comparison and every mean is
exact and a run gives the same clusters wherever it runs.

Each round remembers, for every vector, its nearest and second nearest
centroid, an upper bound on the distance to the first and a lower bound on the
distance to all others.  When centroids move, the bounds move along, and a
vector whose bounds do not cross stays where it is.  For the others the search
starts from the closer of the two remembered centroids and visits that one's
neighbours, nearest first.  A centroid can only matter if it lies within the
distances to the start and to the second best found so far, so this ball
shrinks as the search goes on.

Vectors that lack components, hold more or fewer than asked for, or hold nulls
or values that are not finite belong to no cluster and are left out.  Equally
near centroids are told apart by their number, the smaller one wins.  A
cluster that loses all its vectors keeps its centroid.  With fewer vectors than
centroids asked for, each vector starts one; an empty table has none.  A
component of 2^27 or more after scaling raises an error, as distances would no
longer fit into 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableveil.session import pin

_LARGEST = 1 << 27
# What rounding may add to a distance that is a square root.
_SLACK = 1e-9


@dataclass(frozen=True)
class Clustering:
    """Every vector's ``cluster`` and squared ``distance``, and the centroids by number."""

    assigned: DataFrame
    centroids: np.ndarray


def whole_numbers(vector: Column, dimension: int, scale: int) -> Column:
    """The scaled components rounded down, or null for a vector that cannot be clustered."""
    components = vector.cast("array<double>")
    odd = F.exists(components, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    scaled = F.transform(components, lambda x: F.floor(x * scale))
    too_large = F.exists(F.transform(components, lambda x: F.abs(x * scale)), lambda x: x >= _LARGEST)
    error = F.raise_error(F.lit("a vector's component is too large to be clustered")).cast("array<int>")
    usable = (F.size(components) == dimension) & ~odd
    return F.when(usable, F.when(too_large, error).otherwise(scaled.cast("array<int>")))


def _squared(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    apart = vectors - centroids
    return np.einsum("ij,ij->i", apart, apart)


@dataclass(frozen=True)
class _Places:
    """Where the centroids are, how far each is from the others, and how far each has just moved."""

    at: np.ndarray
    apart: np.ndarray
    neighbours: np.ndarray
    moved: np.ndarray

    @classmethod
    def of(cls, centroids: np.ndarray, before: np.ndarray | None) -> "_Places":
        apart = np.sqrt([_squared(centroids, c) for c in centroids])
        # Each centroid comes first in its own list, even if others lie in the same place.
        order = np.argsort(apart - np.eye(len(centroids)), axis=1, kind="stable")[:, 1:]
        moved = np.zeros(len(centroids)) if before is None else np.sqrt(_squared(centroids, before))
        return cls(centroids, apart, order, moved * (1 + _SLACK))


def nearest(vectors: np.ndarray, places: _Places, near, second, upper, lower) -> tuple[np.ndarray, ...]:
    """The nearest and second nearest centroid of each vector, bounds, and the exact squared distance.

    ``upper`` and ``lower`` bound the distances before the centroids moved.
    """
    near, second, upper, lower = (x.copy() for x in (near, second, upper, lower))
    count = len(places.at)
    distance = _squared(vectors, places.at[near])
    upper[:] = np.sqrt(distance) * (1 + _SLACK)
    if count == 1:
        return near, second, upper, lower, distance
    # The centroid that moved furthest sets the lower bound, or the next one for its own vectors.
    furthest = np.argsort(places.moved)[::-1]
    lower -= np.where(near == furthest[0], places.moved[furthest[1]], places.moved[furthest[0]])
    half_way = places.apart[np.arange(count), places.neighbours[:, 0]] / 2 * (1 - _SLACK)
    open_ = np.flatnonzero(upper >= np.maximum(lower, half_way[near]))

    # Columns: the best and the second best centroid so far, each as (squared distance, number).
    v = vectors[open_]
    known = (distance[open_], near[open_])
    other = (_squared(v, places.at[second[open_]]), second[open_])
    closer = _before(other, known)
    best, next_ = _pick(closer, other, known), _pick(closer, known, other)
    # Copies, since the best and second best change below.
    start, skip, from_start = best[1].copy(), next_[1].copy(), np.sqrt(best[0])
    rows = np.arange(len(open_))
    for rank in range(count - 1):
        candidate = places.neighbours[start[rows], rank]
        ball = (from_start[rows] + np.sqrt(next_[0][rows])) * (1 + _SLACK)
        inside = places.apart[start[rows], candidate] <= ball
        rows, candidate = rows[inside], candidate[inside]
        if not len(rows):
            break
        fresh = candidate != skip[rows]
        r, c = rows[fresh], candidate[fresh]
        found = (_squared(v[r], places.at[c]), c)
        first, runner = (best[0][r], best[1][r]), (next_[0][r], next_[1][r])
        wins, places_second = _before(found, first), _before(found, runner)
        runner = _pick(wins, first, _pick(places_second, found, runner))
        first = _pick(wins, found, first)
        best[0][r], best[1][r] = first
        next_[0][r], next_[1][r] = runner
    distance[open_], near[open_], second[open_] = best[0], best[1], next_[1]
    upper[open_] = np.sqrt(best[0]) * (1 + _SLACK)
    lower[open_] = np.sqrt(next_[0]) * (1 - _SLACK)
    return near, second, upper, lower, distance


def _before(a: tuple, b: tuple) -> np.ndarray:
    return (a[0] < b[0]) | ((a[0] == b[0]) & (a[1] < b[1]))


def _pick(which: np.ndarray, a: tuple, b: tuple) -> tuple:
    return np.where(which, a[0], b[0]), np.where(which, a[1], b[1])


_STATE = "near int, second int, upper double, lower double, distance long"


def _assign(vectors: DataFrame, centroids: np.ndarray, before: np.ndarray | None) -> DataFrame:
    """One pass over all vectors; the first pass has no bounds to start from."""
    places = _Places.of(centroids, before)
    dimension = centroids.shape[1]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            components = batch["vector"].flatten().to_numpy(zero_copy_only=False)
            rows = components.astype(np.int64).reshape(n, dimension)
            if before is None:
                state = (np.zeros(n, np.int32), np.full(n, min(1, len(centroids) - 1), np.int32), np.zeros(n), np.zeros(n))
            else:
                state = tuple(batch[c].to_numpy(zero_copy_only=False) for c in ("near", "second", "upper", "lower"))
            found = nearest(rows, places, *state)
            kinds = (pa.int32(), pa.int32(), pa.float64(), pa.float64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["key"], batch["vector"], *(pa.array(x).cast(k) for x, k in zip(found, kinds))],
                ["key", "vector", "near", "second", "upper", "lower", "distance"],
            )

    kind = vectors.schema["key"].dataType.simpleString()
    return pin(vectors.mapInArrow(assign, f"key {kind}, vector array<int>, {_STATE}"))


def _means(assigned: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The mean of each cluster's vectors, rounded down; summed where the vectors lie first."""
    totals = assigned.groupBy("near").agg(
        F.count("*").alias("n"), F.array(*(F.sum(F.get("vector", F.lit(i))) for i in range(centroids.shape[1]))).alias("sums")
    )
    moved = centroids.copy()
    # One row for each centroid.
    for row in totals.collect():
        moved[row.near] = [total // row.n for total in row.sums]
    return moved


def cluster_vectors(
    rows: DataFrame,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    dimension: int = 64,
    scale: int = 64,
    clusters: int = 16,
    rounds: int = 3,
    seed: str = "1",
) -> Clustering:
    """Cluster all vectors of a table; the result has one row (``key``, ``cluster``, ``distance``) for each.

    The first centroids are vectors drawn by a hash of the seed and their key.
    Every task holds the distances between all centroids, so ``clusters`` can be
    some thousands, not millions.
    """
    usable = rows.select(
        F.col(key).alias("key"), whole_numbers(F.col(vector), dimension, scale).alias("vector")
    ).where("vector is not null")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")), 256)
    first = usable.orderBy(drawn.asc_nulls_last(), "vector").limit(clusters).collect()
    centroids = np.array([r.vector for r in first], np.int64).reshape(len(first), dimension)
    if not first:
        return Clustering(usable.select("key", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids)
    assigned, before = _assign(usable, centroids, None), centroids
    for _ in range(rounds):
        before, centroids = centroids, _means(assigned, centroids)
        assigned = _assign(assigned, centroids, before)
    return Clustering(assigned.select("key", F.col("near").alias("cluster"), "distance"), centroids)
