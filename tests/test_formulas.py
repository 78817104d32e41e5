"""The offset draw and the bucket rounding agree with independent Python computations."""

from __future__ import annotations

import hashlib
import math
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tableveil.functions.draws import day_offset, uniform_draw
from tableveil.functions.rules import bucket_value
from pyspark.sql import types as T


def python_offset(seed: str, key: str, lo: int, hi: int) -> int:
    lo, hi = min(lo, hi), max(lo, hi)
    u = int(hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()[:13], 16) / 2**52
    return int(Decimal(repr(u * (hi - lo) + lo)).quantize(Decimal(1), rounding=ROUND_HALF_UP))


def test_offsets_match_hashlib(spark):
    ids = spark.range(1, 2001).withColumnRenamed("id", "row_id")
    for lo, hi in [(-30, 30), (20, -5), (-7, 7), (3, 3)]:
        got = {r.row_id: r.d for r in ids.select("row_id", day_offset(uniform_draw("demo", F.col("row_id")), lo, hi).alias("d")).collect()}
        assert all(got[i] == python_offset("demo", str(i), lo, hi) for i in range(1, 2001))


def test_keyed_offsets_use_utf8_text(spark):
    # Made-up visit numbers, one with a non-ASCII letter.
    keys = ["V0001", " v0002", "Vé03"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = [r.d for r in df.select(day_offset(uniform_draw("demo", F.concat(F.lit("encounter:"), "k")), -15, 15).alias("d")).collect()]
    assert got == [python_offset("demo", f"encounter:{k}", -15, 15) for k in keys]


def python_bucket(x: Decimal, w: int) -> Decimal:
    return (x / w).quantize(Decimal(1), rounding=ROUND_HALF_UP) * w


@settings(max_examples=10, deadline=None)
@given(
    st.lists(st.decimals(min_value=-10**9, max_value=10**9, places=2, allow_nan=False), min_size=1, max_size=30),
    st.sampled_from([1, 5, 25, 100, 500, 1000]),
)
def test_decimal_buckets_are_exact(spark, values, width):
    df = spark.createDataFrame([(v,) for v in values], "x decimal(14,2)")
    got = [r.b for r in df.select(bucket_value(F.col("x"), T.DecimalType(14, 2), width).alias("b")).collect()]
    assert got == [python_bucket(v, width) for v in values]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(-10**6, 10**6), min_size=1, max_size=30), st.sampled_from([5, 10, 1000]))
def test_integer_buckets_round_half_away(spark, values, width):
    df = spark.createDataFrame([(v,) for v in values], "x bigint")
    got = [r.b for r in df.select(bucket_value(F.col("x"), T.LongType(), width).alias("b")).collect()]
    want = [float(python_bucket(Decimal(v), width)) for v in values]
    assert got == want and all(math.copysign(1, g) > 0 for g in got if g == 0)
