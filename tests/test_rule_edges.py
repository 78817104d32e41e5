"""Edge cases of each rule: NULL, NaN, signed zero, ties, decimals, time zones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tableveil.functions.draws import day_offset
from tableveil.plans.release import Rules, apply_rules, number_input


def _release(spark, rows, schema, rules, seed="demo"):
    df = spark.createDataFrame(rows, schema).coalesce(1)
    n = number_input(df, None)
    rel = apply_rules(n.df, rules, seed=seed, rows=n.count)
    return sorted(rel.output.collect(), key=lambda r: r.row_id), rel


def test_string_masks_rank_by_code_point_with_null_first(spark):
    vals = ["b", None, "B", "", "10", "9", "é", "b"]
    rows, _ = _release(spark, [(v,) for v in vals], "v string", Rules(masked=["v"]))
    assert [r.v for r in rows] == [6, 1, 5, 2, 3, 4, 7, 6]


def test_double_masks_merge_signed_zero_and_nan(spark):
    vals = [float("nan"), None, 0.0, -0.0, 1.0, None, float("nan")]
    rows, _ = _release(spark, [(v,) for v in vals], "v double", Rules(masked=["v"]))
    assert [r.v for r in rows] == [4, 1, 2, 2, 3, 1, 4]


def test_long_masks_and_all_null(spark):
    rows, _ = _release(spark, [(10,), (9,), (10,)], "v bigint", Rules(masked=["v"]))
    assert [r.v for r in rows] == [2, 1, 2]
    rows, _ = _release(spark, [(None,), (None,)], "v bigint", Rules(masked=["v"]))
    assert [r.v for r in rows] == [1, 1]


def test_empty_input_gives_empty_output_and_mapping_with_schemas(spark):
    df = spark.createDataFrame([], "v string, w bigint")
    n = number_input(df, "all")
    rel = apply_rules(n.df, Rules(masked=["v"]), seed="demo", rows=n.count)
    assert rel.output.count() == 0 and rel.mapping.count() == 0
    assert rel.output.columns == ["row_id", "v", "w"]
    assert rel.mapping.columns == ["row_id", "column_name", "original_value", "de_id_value"]


@pytest.mark.parametrize(
    "typ,value,bounds,expected",
    [
        ("date", dt.date(2024, 2, 28), (2, 2), dt.date(2024, 3, 1)),
        ("date", dt.date(2023, 1, 1), (-1, -1), dt.date(2022, 12, 31)),
        ("timestamp_ntz", dt.datetime(2024, 1, 1, 10), (3, 3), dt.datetime(2024, 1, 4, 10)),
    ],
)
def test_fixed_shifts(spark, typ, value, bounds, expected):
    rows, _ = _release(spark, [(value,)], f"v {typ}", Rules(shifted=["v"], bounds=bounds))
    assert rows[0].v == expected


def test_instants_move_by_exact_24_hours_across_a_clock_change(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("SELECT timestamp'2024-03-09 12:00:00' AS v")
        n = number_input(df, None)
        rel = apply_rules(n.df, Rules(shifted=["v"], bounds=(1, 1)), seed="x", rows=n.count)
        moved = rel.output.select((F.unix_seconds("v") - F.unix_seconds(F.lit(df.first().v))).alias("s")).first().s
        assert moved == 86400
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_null_stays_null_and_missing_bounds_leave_dates(spark):
    rows, _ = _release(spark, [(None,), (dt.date(2020, 1, 1),)], "v date", Rules(shifted=["v"], bounds=(0, 0)))
    assert [r.v for r in rows] == [None, dt.date(2020, 1, 1)]


def test_offsets_round_half_away_from_zero_at_the_ends(spark):
    df = spark.createDataFrame([(0.0,), (0.25,), (0.5,), (0.75,), (0.999999,)], "u double")
    got = [r.d for r in df.select(day_offset(F.col("u"), 15, -15).alias("d")).collect()]
    assert got == [-15, -8, 0, 8, 15]


@pytest.mark.parametrize("width", [10, -10])
def test_integer_buckets(spark, width):
    vals = [15, 25, -15, -25, 14, -4, None]
    rows, _ = _release(spark, [(v,) for v in vals], "v bigint", Rules(buckets=[("v", abs(width))]))
    got = [r.v for r in rows]
    assert got == [20.0, 30.0, -20.0, -30.0, 10.0, 0.0, None]
    assert all(str(v) != "-0.0" for v in got if v is not None)


def test_double_buckets_keep_nan_and_infinity(spark):
    rows, _ = _release(spark, [(float("nan"),), (float("inf"),)], "v double", Rules(buckets=[("v", 10)]))
    assert str(rows[0].v) == "nan" and rows[1].v == float("inf")


def test_decimal_buckets_are_exact(spark):
    vals = [Decimal("2.499999999"), Decimal("-12.5"), Decimal("12.5")]
    rows, rel = _release(spark, [(v,) for v in vals], "v decimal(38,9)", Rules(buckets=[("v", 5)]))
    assert [r.v for r in rows] == [Decimal(0), Decimal(-15), Decimal(15)]
    assert rel.output.schema["v"].dataType.simpleString() == "decimal(38,0)"
    rows, _ = _release(spark, [(Decimal("999.99"),)], "v decimal(5,2)", Rules(buckets=[("v", 10)]))
    assert rows[0].v == Decimal(1000)


def test_removed_columns_keep_their_type(spark):
    _, rel = _release(spark, [(["a"], "x")], "a array<string>, s string", Rules(removed=["a", "s"]))
    assert rel.output.schema["a"].dataType.simpleString() == "array<string>"
    assert rel.output.first().a is None
