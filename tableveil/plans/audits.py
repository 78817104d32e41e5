"""Checks of a release against its input, computed from original and released values side by side.

All audits read pairs as in ``Release.paired`` (row id, original columns, released
columns suffixed ``__released``), which comes from the same pinned row ids as
the written tables, so no join of the two tables is needed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableveil.operators.numbering import number_rows
from tableveil.plans.release import RELEASED

MICROS_PER_DAY = 86_400_000_000


def utc_date(col: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(MICROS_PER_DAY)).cast("int"))


def _rel(c: str) -> Column:
    return F.col(f"`{c}{RELEASED}`")


def _orig(c: str) -> Column:
    return F.col(f"`{c}`")


def with_written(paired: DataFrame, written: DataFrame) -> DataFrame:
    """Replace the released values in ``paired`` by those of the written release, row by row.

    Rows that the written release lacks have no released values, so an audit
    sees what was stored, not what should have been.
    """
    originals = paired.select(*(f"`{c}`" for c in paired.columns if not c.endswith(RELEASED)))
    released = written.select(
        F.col("row_id").alias("__tv_written_row"),
        *(F.col(f"`{c}`").alias(c + RELEASED) for c in written.columns if c + RELEASED in paired.columns),
    )
    return originals.join(released, F.col("row_id") == F.col("__tv_written_row"), "left").drop("__tv_written_row")


def shift_audit(paired: DataFrame, lo: int, hi: int, first: str, dates: list[str], instants: list[str]) -> DataFrame:
    """Per row: the offset of ``first``, whether every other shifted column moved by it, and the bounds."""
    offset = F.datediff(_rel(first), _orig(first))
    checks = []
    for c in dates:
        checks.append(
            (_orig(c).isNull() & _rel(c).isNull()) | (F.datediff(_rel(c), _orig(c)) == offset)
        )
    for c in instants:
        moved = F.unix_micros(_rel(c)) - F.unix_micros(_orig(c))
        checks.append((_orig(c).isNull() & _rel(c).isNull()) | (moved == offset.cast("long") * F.lit(MICROS_PER_DAY)))
    consistent = reduce(lambda a, b: a & b, checks, F.lit(True))
    return paired.select(
        F.col("row_id"),
        offset.cast("int").alias("offset_days"),
        F.coalesce(consistent, F.lit(False)).alias("consistent"),
        offset.between(lo, hi).alias("in_bounds"),
    )


def bucket_error_audit(paired: DataFrame, widths: list[tuple[str, int]]) -> DataFrame:
    """Per bucketed column: rows moved, the largest move, and whether it stays within half a width."""
    aggs, names = [], []
    for i, (c, w) in enumerate(widths):
        o, r = _orig(c), _rel(c)
        od, rd = o.cast("double"), r.cast("double")
        finite = o.isNotNull() & ~F.isnan(od) & (F.abs(od) != F.lit(float("inf")))
        changed = finite & (r != o) if not isinstance(paired.schema[c].dataType, T.DecimalType) else finite & (
            r.cast(paired.schema[c].dataType) != o
        )
        err = F.when(finite, F.abs(rd - od))
        if isinstance(paired.schema[c].dataType, T.DecimalType):
            err = F.when(finite, F.abs(r - o).cast("double"))
        aggs += [
            F.sum(F.when(changed, 1).otherwise(0)).cast("long").alias(f"n{i}"),
            F.max(err).alias(f"e{i}"),
        ]
        names.append((c, w))
    row = paired.agg(*aggs)
    parts = [
        row.select(
            F.lit(c).alias("column_name"),
            F.lit(w).cast("long").alias("width"),
            F.coalesce(F.col(f"n{i}"), F.lit(0)).alias("n_changed"),
            F.col(f"e{i}").alias("max_abs_error"),
            (F.col(f"e{i}") <= F.lit(w / 2.0)).alias("within_half"),
        )
        for i, (c, w) in enumerate(names)
    ]
    return reduce(DataFrame.unionByName, parts)


def masking_consistency(paired: DataFrame, columns: list[str]) -> DataFrame:
    """Per masked column: distinct originals and ids, largest id, one-to-one, and order kept.

    Order is checked by numbering the distinct (original, id) pairs in original
    order (distributed, no single-partition window) and comparing with the ids.
    """
    parts = []
    for c in columns:
        pairs = paired.groupBy(_orig(c).alias("v"), _rel(c).alias("id")).agg(F.count(F.lit(1)).alias("n"))
        ranked = number_rows(pairs, [F.col("v"), F.col("id")], "pos").df
        stats = ranked.agg(
            F.count(F.lit(1)).alias("n_pairs"),
            (F.countDistinct("v") + F.max(F.when(F.col("v").isNull(), 1).otherwise(0))).alias("n_values"),
            F.countDistinct("id").alias("n_ids"),
            F.max("id").alias("max_id"),
            F.sum(F.when(F.col("pos") != F.col("id"), 1).otherwise(0)).alias("n_out_of_order"),
        )
        parts.append(
            stats.select(
                F.lit(c).alias("column_name"),
                F.col("n_values").cast("long"),
                F.col("n_ids").cast("long"),
                F.col("max_id").cast("long"),
                ((F.col("n_pairs") == F.col("n_values")) & (F.col("n_pairs") == F.col("n_ids"))).alias("one_to_one"),
                (F.col("n_out_of_order") == 0).alias("order_kept"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def _as_number(c: str, dt: T.DataType, released: bool) -> Column:
    col = _rel(c) if released else _orig(c)
    if isinstance(dt, T.DateType):
        return F.unix_date(col).cast("double")
    return col.cast("double")


def utility_report(paired: DataFrame, columns: list[str]) -> DataFrame:
    """Mean and sample deviation of each column before and after release (finite values only)."""
    types = {f.name: f.dataType for f in paired.schema.fields}
    parts = []
    for c in columns:
        before = _as_number(c, types[c], False)
        after = _as_number(c, types[c], True)
        ok = before.isNotNull() & ~F.isnan(before) & (F.abs(before) != F.lit(float("inf")))
        ok_after = after.isNotNull() & ~F.isnan(after) & (F.abs(after) != F.lit(float("inf")))
        parts.append(
            paired.agg(
                F.lit(c).alias("column_name"),
                F.sum(F.when(ok, 1).otherwise(0)).cast("long").alias("n_values"),
                F.avg(F.when(ok, before)).alias("mean_before"),
                F.avg(F.when(ok_after, after)).alias("mean_after"),
                F.stddev_samp(F.when(ok, before)).alias("stdev_before"),
                F.stddev_samp(F.when(ok_after, after)).alias("stdev_after"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def date_leak(paired: DataFrame, shifted: list[str], unshifted: list[str]) -> DataFrame:
    """Rows whose gap between a shifted and an unshifted temporal column changed."""
    types = {f.name: f.dataType for f in paired.schema.fields}

    def day(col: Column, dt: T.DataType) -> Column:
        if isinstance(dt, T.TimestampType):
            return utc_date(col)
        return F.to_date(col)

    parts = []
    for s in shifted:
        for u in unshifted:
            both = _orig(s).isNotNull() & _orig(u).isNotNull()
            before = F.datediff(day(_orig(u), types[u]), day(_orig(s), types[s]))
            after = F.datediff(day(_rel(u), types[u]), day(_rel(s), types[s]))
            parts.append(
                paired.agg(
                    F.lit(s).alias("shifted_column"),
                    F.lit(u).alias("unshifted_column"),
                    F.sum(F.when(both, 1).otherwise(0)).cast("long").alias("n_rows"),
                    F.sum(F.when(both & (before != after), 1).otherwise(0)).cast("long").alias("n_exposed"),
                )
            )
    return reduce(DataFrame.unionByName, parts)
