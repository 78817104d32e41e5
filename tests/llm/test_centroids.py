"""Clustering against the plain algorithm, which compares every vector with every centroid."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from tableveil.llm import queries
from tableveil.llm.centroids import cluster_vectors
from tests.conftest import data_dir


def plain_clusters(rows, dimension, scale, clusters, rounds, seed="1"):
    usable = [(k, v) for k, v in rows if v is not None and len(v) == dimension and None not in v and np.isfinite(v).all()]
    vectors = np.array([np.floor(scale * np.array(v, float)) for _, v in usable], np.int64)
    order = sorted(range(len(usable)), key=lambda i: hashlib.sha256(f"{seed}:{usable[i][0]}".encode()).hexdigest())
    centroids = vectors[order[:clusters]].copy()

    def nearest():
        apart = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
        return apart.argmin(axis=1), apart.min(axis=1)

    for _ in range(rounds):
        at, _distance = nearest()
        for i in set(at):
            centroids[i] = vectors[at == i].sum(axis=0) // (at == i).sum()
    at, distance = nearest()
    return {k: (int(a), int(d)) for (k, _), a, d in zip(usable, at, distance)}, centroids


@pytest.mark.parametrize("clusters, rounds", [(1, 2), (2, 3), (9, 6), (40, 4)])
def test_clusters_equal_those_of_the_plain_algorithm(spark, clusters, rounds):
    rng = np.random.default_rng(clusters)
    # Few different values give many ties, and a third of the vectors are equal.
    rows = [(i, [float(x) for x in rng.integers(-3, 4, 5)] if i % 3 else [1.0] * 5) for i in range(600)]
    rows += [(1000, None), (1001, [1.0]), (1002, [None] * 5), (1003, [float("nan")] * 5), (1004, [float("inf")] * 5)]
    df = spark.createDataFrame([(k, v, k) for k, v in rows], "key long, near array<double>, cluster long").repartition(3)
    found = cluster_vectors(df, key="key", vector="near", dimension=5, scale=2, clusters=clusters, rounds=rounds)
    expected, centroids = plain_clusters(rows, 5, 2, clusters, rounds)
    assert {r.key: (r.cluster, r.distance) for r in found.assigned.collect()} == expected
    assert (found.centroids == centroids).all()


def test_small_empty_and_too_large_input(spark):
    schema = "vec_id long, embedding array<float>"
    few = cluster_vectors(spark.createDataFrame([(1, [0.5] * 64), (2, [0.5] * 64), (None, [-1.0] * 64)], schema))
    assert len(few.centroids) == 3
    assert sorted(r.distance for r in few.assigned.collect()) == [0, 0, 0]
    none = cluster_vectors(spark.createDataFrame([(1, None)], schema))
    assert none.assigned.count() == 0 and len(none.centroids) == 0
    with pytest.raises(Exception, match="too large"):
        cluster_vectors(spark.createDataFrame([(1, [1e20] * 64)], schema))


def test_all_embeddings(spark):
    folder = data_dir("sf0.001")
    rows = [(r.vec_id, r.embedding) for r in queries.table(spark, folder, "embeddings").collect()]
    expected, centroids = plain_clusters(rows, 64, 64, 16, 3)
    found = queries.clustered_embeddings(spark, folder).collect()
    assert {r.vec_id: (r.cluster, r.distance) for r in found} == expected
    for row in found:
        assert row.cluster_inertia == sum(d for c, d in expected.values() if c == row.cluster)
        assert row.inertia == sum(d for _, d in expected.values())
        text = ",".join(map(str, centroids[row.cluster].tolist()))
        assert row.centroid_sha256 == hashlib.sha256(text.encode()).hexdigest()
