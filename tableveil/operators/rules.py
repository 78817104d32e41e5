"""The rules as stand-alone DataFrame operators, composable with ``df.transform``.

Each takes a numbered table (a ``row_id`` column first, see
``tableveil.operators.numbering.with_row_id``) where a per-row draw is needed,
and returns a new DataFrame with the same rows and columns in the same order.
``tableveil.plans.release.release_table`` applies all rules of a policy in one
projection; these operators apply one rule at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableveil.functions.draws import day_offset, uniform_draw
from tableveil.functions.rules import bucket_value, shift_value, suppressed
from tableveil.plans.release import Rules, apply_rules


def with_day_offset(
    df: DataFrame, lo: int, hi: int, seed: str, id_col: str = "row_id", out_col: str = "offset_days"
) -> DataFrame:
    """Add one whole number of days in [min(lo, hi), max(lo, hi)] per row, drawn from the seed and row id."""
    return df.withColumn(out_col, day_offset(uniform_draw(seed, F.col(id_col)), lo, hi))


def shift_dates(df: DataFrame, columns: list[str], lo: int, hi: int, seed: str, id_col: str = "row_id") -> DataFrame:
    """Move the listed date/time columns of each row together by the row's one offset."""
    d = day_offset(uniform_draw(seed, F.col(id_col)), lo, hi)
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.select(
        *[shift_value(F.col(f"`{c}`"), types[c], d).alias(c) if c in columns else F.col(f"`{c}`") for c in df.columns]
    )


def suppress(df: DataFrame, columns: list[str]) -> DataFrame:
    """Blank the listed columns (typed NULLs); the columns stay."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.select(*[suppressed(types[c]).alias(c) if c in columns else F.col(f"`{c}`") for c in df.columns])


def bucket(df: DataFrame, widths: dict[str, int]) -> DataFrame:
    """Round each listed numeric column to the nearest multiple of its width (halves away from zero)."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.select(
        *[
            bucket_value(F.col(f"`{c}`"), types[c], widths[c]).alias(c) if c in widths else F.col(f"`{c}`")
            for c in df.columns
        ]
    )


def build_mapping(df: DataFrame, columns: list[str], id_col: str = "row_id") -> DataFrame:
    """Mapping rows (row_id, column_name, original_value, de_id_value) for masking ``columns`` of a numbered table."""
    rel = apply_rules(df, Rules(masked=list(columns)), seed="unused", id_col=id_col)
    return rel.mapping


def ordered(df: DataFrame, id_col: str = "row_id") -> DataFrame:
    """The table sorted by its row id (a range-partitioned global sort)."""
    return df.orderBy(id_col)
