"""Samples of bounded size for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, by: str, size: int, seed: int = 0) -> tuple[DataFrame, dict]:
    """About ``size`` rows for each value of ``by``, and how many rows each value has.

    Rows are kept at random with a chance of ``size`` over the value's count,
    so a value that fills most of the table gives no more rows than a rare
    one, and nothing is grouped or sorted.  Rows without a value are left out.
    ``by`` must have few values, such as labels or languages: their counts
    come to the driver.
    """
    rows = rows.where(F.col(by).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(by).agg(F.count("*")).collect()}
    if not counts:
        return rows, counts
    chance = F.create_map(*(F.lit(x) for k, n in sorted(counts.items()) for x in (k, min(1.0, size / n))))
    return rows.where(F.rand(seed) < F.element_at(chance, F.col(by))), counts
