"""Connected components of a graph given as pairs of numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableveil.session import pin


def _toward_smallest(pairs: DataFrame) -> DataFrame:
    """For pairs (node, other): link each node's others, and the node, to the smallest of them all."""
    # Stored before it is joined, so that Spark can split the pairs of a node with very many among tasks.
    smallest = pin(pairs.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least")))
    return pairs.join(smallest, "node")


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Each linked ``node`` with its ``component``, the smallest node it can reach.

    Links are replaced step by step by links to smaller nodes, first from each
    node's larger neighbours and then from its smaller ones, until every
    component is a star around its smallest node.  A step never has more links
    than nodes and links before it, and few steps are needed.  Nodes without a
    link to another node are left out.
    """
    high, low = F.greatest(a, b), F.least(a, b)
    links = pin(links.where(F.col(a) != F.col(b)).select(high.alias("node"), low.alias("other")).distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return links.select("node", F.col("other").alias("component")).union(
                links.select("other", F.col("other").alias("component")).distinct()
            )
        before = state
        both = links.union(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _toward_smallest(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        small = _toward_smallest(pin(large.distinct()))
        links = pin(
            small.select(F.col("other").alias("node"), F.col("least").alias("other"))
            .union(small.select("node", F.col("least").alias("other")))
            .where("node != other")
            .distinct()
        )
