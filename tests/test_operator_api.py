"""The single-rule operators compose with df.transform and agree with a whole-policy release."""

from __future__ import annotations

import datetime as dt
from functools import partial

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tableveil.operators.numbering import with_row_id
from tableveil.operators.rules import bucket, build_mapping, ordered, shift_dates, suppress, with_day_offset
from tableveil.plans.policy import Policy
from tableveil.plans.release import apply_policy
from tableveil.session import fresh_folder
from tableveil.sources.csv_intake import read_csv

ROWS = [
    (3, "c", dt.date(2020, 1, 10), dt.datetime(2020, 1, 10, 8), 14, "x"),
    (1, "a", dt.date(2020, 2, 1), dt.datetime(2020, 2, 1, 23), 27, "y"),
    (2, None, None, None, None, None),
]
SCHEMA = "k bigint, s string, d date, t timestamp, n bigint, free string"


def test_operators_compose_like_a_policy(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    numbered = with_row_id(df, "all")
    stepwise = (
        numbered.transform(partial(shift_dates, columns=["d", "t"], lo=-5, hi=5, seed="s"))
        .transform(partial(suppress, columns=["free"]))
        .transform(partial(bucket, widths={"n": 10}))
    )
    policy = Policy(
        table_name_input="x.y",
        columns_dates_moved_in_tandem=["d", "t"],
        scale_date_movement=[-5, 5],
        columns_removed=["free"],
        columns_bucketed=["n", "10"],
    )
    whole = apply_policy(df, policy, order_by="all", seed="s").output
    assert sorted(map(tuple, stepwise.collect())) == sorted(map(tuple, whole.collect()))
    assert [r.row_id for r in ordered(stepwise).collect()] == [1, 2, 3]


def test_day_offsets_and_mapping(spark):
    numbered = with_row_id(spark.createDataFrame(ROWS, SCHEMA), "all")
    offsets = [r.offset_days for r in with_day_offset(numbered, 2, 2, "s").collect()]
    assert offsets == [2, 2, 2]
    mapping = build_mapping(numbered, ["s"]).collect()
    assert sorted((r.de_id_value, r.original_value) for r in mapping) == [("1", None), ("2", "a"), ("3", "c")]


def test_read_csv_round_trip_and_strict_refusal(spark):
    df = spark.createDataFrame([(1, "a", 2.5), (2, "b, c", None)], "i bigint, s string, x double")
    path = fresh_folder(spark, "csv")
    df.write.option("header", True).csv(path)
    back = read_csv(spark, path, "i bigint, s string, x double")
    assert sorted(back.collect(), key=lambda r: r.i) == sorted(df.collect(), key=lambda r: r.i)
    bad = fresh_folder(spark, "csv-bad")
    # A made-up export with one malformed line.
    spark.createDataFrame([("i,s,x",), ("1,a,2.5",), ("x,b,y",)], "v string").coalesce(1).write.text(bad)
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_csv(spark, bad, "i bigint, s string, x double").collect()
    assert len(read_csv(spark, bad, "i bigint, s string, x double", strict=False).collect()) == 1
