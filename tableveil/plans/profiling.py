"""Column profiles and estimates a policy author needs before choosing rules.

All profiles are single-pass aggregations (or one aggregation per column
group) that Spark pre-aggregates before shuffling; none collects data rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableveil.functions.rules import as_text


def _orderable(dt: T.DataType) -> bool:
    return not isinstance(dt, (T.ArrayType, T.MapType, T.StructType, T.VariantType))


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, exact distinct non-NULL values, min and max as text."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        aggs += [
            F.count(c).alias(f"nn{i}"),
            F.countDistinct(c).alias(f"d{i}"),
        ]
        if _orderable(f.dataType):
            aggs += [as_text(F.min(c), f.dataType).alias(f"lo{i}"), as_text(F.max(c), f.dataType).alias(f"hi{i}")]
    row = df.agg(*aggs)
    parts = []
    for i, f in enumerate(fields):
        lo = F.col(f"lo{i}") if _orderable(f.dataType) else F.lit(None).cast("string")
        hi = F.col(f"hi{i}") if _orderable(f.dataType) else F.lit(None).cast("string")
        non_null = F.col(f"nn{i}")
        parts.append(
            row.select(
                F.lit(f.name).alias("column_name"),
                F.col("n_rows").cast("long"),
                (F.col("n_rows") - non_null).cast("long").alias("n_null"),
                F.col(f"d{i}").cast("long").alias("n_distinct"),
                lo.alias("min_value"),
                hi.alias("max_value"),
                F.when(non_null > 0, F.col(f"d{i}") / non_null).alias("distinct_share"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def approx_distinct(df: DataFrame, columns: list[str], rsd: float = 0.01, exact_below: int = 100) -> DataFrame:
    """HyperLogLog++ estimates of distinct non-NULL values; small counts are made exact.

    Columns estimated below ``2 * exact_below`` are recounted exactly in a
    second pass over just those columns, whose distinct sets are small.
    """
    est = df.agg(*[F.approx_count_distinct(F.col(f"`{c}`"), rsd).alias(f"e{i}") for i, c in enumerate(columns)]).first()
    values = {c: int(est[f"e{i}"]) for i, c in enumerate(columns)}
    small = [c for c in columns if values[c] < 2 * exact_below]
    if small:
        exact = df.agg(*[F.countDistinct(F.col(f"`{c}`")).alias(f"x{i}") for i, c in enumerate(small)]).first()
        for i, c in enumerate(small):
            values[c] = int(exact[f"x{i}"])
    spark = df.sparkSession
    return spark.createDataFrame(
        [(c, values[c]) for c in columns], "column_name string, est_distinct bigint"
    )


def approx_quantiles(df: DataFrame, columns: list[str], qs: list[float], accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles over finite non-NULL values (rank error about n / accuracy)."""
    parts = []
    for c in columns:
        x = F.col(f"`{c}`").cast("double")
        finite = df.where(x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
        est = finite.agg(F.percentile_approx(x, qs, accuracy).alias("v"))
        parts.append(
            est.select(
                F.lit(c).alias("column_name"),
                F.posexplode("v").alias("i", "value"),
            ).select(
                "column_name",
                F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"),
                "value",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def heavy_hitters(df: DataFrame, columns: list[str], share: float) -> DataFrame:
    """Values holding at least ``share`` of the rows, per column, with their counts.

    The columns are stacked into (column, value-as-text) pairs and counted in
    one aggregation, pre-aggregated per partition, so a value holding a third
    of the rows costs no more than any other.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), as_text(F.col(f"`{c}`"), types[c]).alias("value")) for c in columns]
    )
    counted = df.select(F.inline(pairs)).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("est_count"))
    total = df.count()
    return counted.where(F.col("est_count") >= F.lit(share * total)).select(
        "column_name", "value", F.col("est_count").cast("long")
    )


def late_arrivals(df: DataFrame, day: Column, group: str, event: str, arrival: str, late_hours: float) -> DataFrame:
    """Per day and group: rows on time, rows late, and the longest delay in hours."""
    delay_h = (F.unix_micros(F.col(arrival)) - F.unix_micros(F.col(event))) / F.lit(3_600_000_000.0)
    late = delay_h > F.lit(late_hours)
    return df.groupBy(day.alias("observed_day"), F.col(group)).agg(
        F.sum(F.when(late, 0).otherwise(1)).cast("long").alias("n_on_time"),
        F.sum(F.when(late, 1).otherwise(0)).cast("long").alias("n_late"),
        F.max(delay_h).alias("max_delay_hours"),
    )
