"""Latest version of each keyed record, without a window over hot keys.

Hospital extracts carry several versions of one stay (same visit number, later
``last_updated_date``) and exact repeats.  The current row of a key is the one
with the greatest version column; among different rows sharing that version
the greatest in order of all columns (NULL first) wins, and identical rows
count once.  This is one hash aggregation: ``max`` over a struct of
(version, all columns), which Spark pre-aggregates before the shuffle, so a
key holding a third of the rows is reduced map-side instead of landing in one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def current_rows(df: DataFrame, key: str, version: str) -> DataFrame:
    """One row per ``key``: its latest version (ties: greatest row), columns unchanged."""
    packed = F.struct(F.col(f"`{version}`").alias("__tv_version"), *[F.col(f"`{c}`") for c in df.columns])
    best = df.groupBy(F.col(f"`{key}`").alias("__tv_key")).agg(F.max(packed).alias("__tv_best"))
    return best.select(*[F.col("__tv_best")[c].alias(c) for c in df.columns])
