"""Results do not depend on partitioning; large dictionaries take the salted join; plans stay distributed."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tableveil.operators.numbering import number_rows, order_columns
from tableveil.operators.pseudonymize import build_dictionary, lookup
from tableveil.plans.release import Rules, apply_rules, number_input, release_table

from conftest import data_dir


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_same_release_at_1_4_and_17_partitions(spark):
    enc = spark.read.parquet(f"{data_dir('sf0.001')}/encounters.parquet")
    rules = Rules(masked=["patient_id", "encounter_id"], shifted=["admission_date"], bounds=(-30, 30),
                  removed=["race"], buckets=[("age", 5)])
    results = [_rows(release_table(enc.repartition(n), rules, seed="s").output) for n in (1, 4, 17)]
    assert results[0] == results[1] == results[2]


def test_row_ids_are_exactly_1_to_n_and_follow_the_order(spark):
    lines = spark.read.parquet(f"{data_dir('sf0.001')}/lineitem.parquet")
    n = number_rows(lines, order_columns(lines), num_partitions=7)
    ids = [r.row_id for r in n.df.orderBy("row_id").collect()]
    assert ids == list(range(1, n.count + 1)) and n.count == lines.count()
    ordered = n.df.orderBy("row_id").drop("row_id").collect()
    assert ordered == lines.orderBy(*order_columns(lines)).collect()


def test_unordered_ids_are_pinned_across_actions(spark):
    df = spark.read.parquet(f"{data_dir('sf0.001')}/events.parquet").repartition(5)
    numbered = number_input(df, None).df
    assert _rows(numbered) == _rows(numbered)
    assert sorted(r.row_id for r in numbered.collect()) == list(range(1, df.count() + 1))


def test_salted_join_for_large_dictionaries_matches_broadcast(spark):
    # Made-up skewed column: one value holds a third of the rows, NULLs are common.
    random.seed(7)
    vals = [("hot" if i % 3 == 0 else None if i % 11 == 0 else f"v{random.randint(0, 400)}",) for i in range(3000)]
    df = spark.createDataFrame(vals, "v string").withColumn("rid", F.monotonically_increasing_id())
    d = build_dictionary(df, "v")
    small = lookup(df, d, "v", "id")
    salted = lookup(df, d, "v", "id", salt_key=F.xxhash64("rid"), broadcast_max_rows=0, salt_buckets=8)
    assert _rows(small.select("rid", "v", "id")) == _rows(salted.select("rid", "v", "id"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = salted._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
        assert _rows(small.select("rid", "v", "id")) == _rows(salted.select("rid", "v", "id"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_release_plan_has_no_single_partition_window_and_no_python(spark):
    enc = spark.read.parquet(f"{data_dir('sf0.001')}/encounters.parquet")
    rel = release_table(enc, Rules(masked=["encounter_id"], shifted=["admission_date"], bounds=(-3, 3)), seed="s")
    for df in (rel.output, rel.mapping):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Window" not in plan and "SinglePartition" not in plan
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-50, 50)), min_size=0, max_size=40))
def test_masks_keep_equality_order_and_are_gap_free(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v bigint")
    n = number_input(df, None)
    rel = apply_rules(n.df, Rules(masked=["v"]), seed="s", rows=n.count)
    pairs = {(r.v_orig, r.v) for r in rel.paired.select(F.col("v").alias("v_orig"), F.col("v__released").alias("v")).collect()}
    distinct = sorted({v for v in values}, key=lambda x: (x is not None, x if x is not None else 0))
    assert {orig: i + 1 for i, orig in enumerate(distinct)} == dict(pairs)
    assert rel.output.count() == len(values)


def test_identical_rows_spread_over_partitions(spark):
    # A third of the rows are one repeated row.
    rows = [(1, "same")] * 3000 + [(i, f"v{i}") for i in range(6000)]
    df = spark.createDataFrame(rows, "k int, s string").repartition(4)
    n = number_rows(df, order_columns(df), num_partitions=8)
    per_part = n.df.groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert sorted(r.row_id for r in n.df.collect()) == list(range(1, 9001))
    ids = {r.row_id for r in n.df.where((F.col("k") == 1) & (F.col("s") == "same")).collect()}
    assert len(ids) == 3000 and max(ids) - min(ids) == 2999
    assert max(r["count"] for r in per_part) < 3000


def test_long_texts_are_ordered_whole_but_cut_in_range_bounds(spark):
    # Made-up notes: a long shared heading, endings that differ late, some repeated rows, and a prefix of another note.
    heading = "Discharge summary of the ward. " * 10
    notes = [f"{heading}{i % 700:04d} {'x' * (i % 90)}" for i in range(4000)] + [heading, heading[:64], heading[:65], "", None]
    same = ["y" * 3000] * 2000
    df = spark.createDataFrame([(t, i % 3) for i, t in enumerate(notes)] + [(t, 1) for t in same], "note string, k int").repartition(4)
    n = number_rows(df, order_columns(df), num_partitions=8)
    got = n.df.orderBy("row_id").collect()
    assert [r.row_id for r in got] == list(range(1, df.count() + 1))
    expected = sorted(((r.note, r.k) for r in df.collect()), key=lambda r: (r[0] is not None, r[0] or "", r[1]))
    assert [(r.note, r.k) for r in got] == expected
    # The upper bits of the position name the range that a row was in.
    ranges = _range_sizes(df)
    assert max(ranges) < 2000 and len(ranges) >= 7


def _range_sizes(df):
    from tableveil.operators.numbering import _with_range_keys

    keyed, bounds = _with_range_keys(df, order_columns(df), 8)
    assert all(len(v) <= 1024 for r in keyed.select(*[b.alias(f"b{i}") for i, b in enumerate(bounds)]).distinct().collect() for v in r if isinstance(v, str))
    return [r["count"] for r in keyed.repartitionByRange(8, *bounds).groupBy(F.spark_partition_id()).count().collect()]


def test_one_pass_dictionaries_equal_single_column_ones(spark):
    from tableveil.operators.pseudonymize import VALUE, ID, build_dictionaries

    rows = [
        (1, "b", 0.0, None),
        (None, "a", -0.0, "x"),
        (3, None, float("nan"), "x"),
        (1, "b", 2.5, None),
        (2, "", float("nan"), "y"),
    ]
    df = spark.createDataFrame(rows, "i bigint, s string, d double, t string")
    together = build_dictionaries(df, ["i", "s", "d", "t"])
    for c in ["i", "s", "d", "t"]:
        alone = build_dictionary(df, c)
        got = {(str(r[VALUE]), r[ID]) for r in together[c].values.collect()}
        want = {(str(r[VALUE]), r[ID]) for r in alone.values.collect()}
        assert got == want and together[c].size == alone.size
        assert together[c].has_null == alone.has_null and together[c].rows == alone.rows


def test_range_partitions_grow_with_input_size(spark):
    from tableveil.operators.numbering import range_partitions

    lines = spark.read.parquet(f"{data_dir('sf0.01')}/lineitem.parquet")
    base = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert range_partitions(lines) >= base
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        many = range_partitions(lines)
        assert many > base
        n = number_rows(lines, order_columns(lines))
        assert sorted(r.row_id for r in n.df.select("row_id").collect()) == list(range(1, lines.count() + 1))
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")


def test_offsets_as_broadcast_table_beyond_the_literal_limit(spark, monkeypatch):
    from tableveil.operators import numbering

    monkeypatch.setattr(numbering, "LITERAL_OFFSETS", 2)
    df = spark.read.parquet(f"{data_dir('sf0.001')}/orders.parquet")
    n = number_rows(df, order_columns(df), num_partitions=6)
    assert sorted(r.row_id for r in n.df.collect()) == list(range(1, df.count() + 1))
    assert n.df.orderBy("row_id").drop("row_id").collect() == df.orderBy(*order_columns(df)).collect()


def test_tie_break_after_a_shuffle_is_content_ordered(spark):
    from tableveil.operators.numbering import _reads_shuffle_output

    scan = spark.read.parquet(f"{data_dir('sf0.001')}/orders.parquet")
    assert not _reads_shuffle_output(scan)
    shuffled = scan.repartition(5, "o_custkey")
    assert _reads_shuffle_output(shuffled)
    a = number_rows(shuffled, order_columns(shuffled), num_partitions=4).df
    b = number_rows(shuffled, order_columns(shuffled), num_partitions=4).df
    assert _rows(a) == _rows(b)


def test_range_partitions_ignore_join_products_and_unknown_sizes(spark):
    from tableveil.operators.numbering import range_partitions

    base = int(spark.conf.get("spark.sql.shuffle.partitions"))
    orders = spark.read.parquet(f"{data_dir('sf0.001')}/orders.parquet")
    lines = spark.read.parquet(f"{data_dir('sf0.001')}/lineitem.parquet")
    joined = lines.join(orders, lines.l_orderkey == orders.o_orderkey)
    assert range_partitions(joined) == base
    assert range_partitions(spark.createDataFrame([(1,)], "x int")) == base


def test_rows_with_map_columns_are_numbered_in_order(spark):
    rows = [(1, {"b": 1}), (1, None), (0, {"z": None}), (1, {"a": 2}), (1, {"a": 2})]
    for df in (spark.createDataFrame(rows, "k int, m map<string,int>"), spark.createDataFrame(rows, "k int, m map<string,int>").repartition(3)):
        got = number_input(df, "all").df.orderBy("row_id").collect()
        assert [r.row_id for r in got] == [1, 2, 3, 4, 5]
        assert [(r.k, r.m) for r in got] == [(0, {"z": None}), (1, None), (1, {"a": 2}), (1, {"a": 2}), (1, {"b": 1})]


def test_stored_entries_carry_the_rows_of_a_batch(spark):
    from tableveil.operators.pseudonymize import COUNT, ID, VALUE
    from tableveil.plans.upsert import _text_dictionary

    stored = [("v", "hot", "3"), ("v", None, "1"), ("v", "rare", "2"), ("v", "absent", "4"), ("w", "hot", "9")]
    entries = spark.createDataFrame(stored, "column_name string, original_value string, de_id_value string")
    batch = spark.createDataFrame([("hot",)] * 30 + [("rare",), (None,), (None,)], "t string")
    found = _text_dictionary(entries, "v", batch, "t")
    assert {(r[VALUE], r[ID], r[COUNT]) for r in found.values.collect()} == {("hot", 3, 30), ("rare", 2, 1), (None, 1, 2)}
    assert (found.size, found.rows, found.has_null) == (3, 33, True)


def test_pseudonyms_of_the_leading_column_come_from_row_positions(spark):
    from tableveil.operators.pseudonymize import COUNT, ID, VALUE, leading_dictionary

    # Visits of one to three rows, one of 2,000 rows and some rows without a visit, over more than two bitmaps of 32,768 rows.
    row = F.col("id")
    visit = F.when(row < 700, None).when(row < 2700, "v").otherwise(F.concat(F.lit("v"), (row - F.pmod(row, row % 3 + 1)).cast("string")))
    df = spark.range(70_000).select(visit.alias("a.visit"), (row % 7).alias("k"), F.lit("note").alias("note"))
    n = number_input(df, "all", keep=["a.visit", "k"])
    leading, plain = leading_dictionary(n, "row_id"), build_dictionary(df, "a.visit")
    entries = lambda d: _rows(d.values.where(F.col(VALUE).isNotNull()).select(VALUE, ID, COUNT))
    assert entries(leading) == entries(plain)
    same = ("size", "rows", "value_bytes", "has_null")
    assert [getattr(leading, f) for f in same] == [getattr(plain, f) for f in same]
    found = lookup(n.df, leading, "a.visit", "by_place", row_id=F.col("row_id"))
    assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
    assert lookup(found, plain, "a.visit", "by_value").where("not by_place <=> by_value").isEmpty()


def test_large_dictionaries_move_whole_rows_once_and_give_the_same_release(spark, monkeypatch):
    from tableveil.operators import pseudonymize

    enc = spark.read.parquet(f"{data_dir('sf0.001')}/encounters.parquet")
    rules = Rules(masked=["patient_id", "encounter_id"], shifted=["admission_date"], bounds=(-30, 30), removed=["discharge_note"])
    small = release_table(enc, rules, seed="s")
    monkeypatch.setattr(pseudonymize, "BROADCAST_MAX_ROWS", 0)
    large = release_table(enc, rules, seed="s")
    assert _rows(large.output) == _rows(small.output)
    order = ["row_id", "column_name"]
    assert large.mapping.orderBy(*order).collect() == small.mapping.orderBy(*order).collect()
    # The mapping reads pseudonyms that were looked up once; whole rows meet them in one join, by row id.
    assert "Exchange" not in large.mapping._jdf.queryExecution().executedPlan().toString()
    assert large.output._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1


def test_large_dictionaries_of_numbers_are_packed_and_move_no_rows(spark, monkeypatch):
    from tableveil.operators import pseudonymize

    row = F.col("id")
    odd = F.when(row % 50 == 0, None).when(row % 50 == 1, float("nan")).when(row % 50 == 2, float("-inf")).when(row % 50 == 3, -0.0)
    df = spark.range(3000).select(
        (row * row * 7919 - 10**9).alias("number"),
        odd.otherwise(F.round((row % 900 - 300) / 100 * 7, 2)).alias("amount"),
        F.when(row % 9 > 0, F.date_add(F.lit("1960-01-01").cast("date"), (row * 7).cast("int"))).alias("day"),
        (row / 7).alias("ratio"),
    )
    columns = df.columns
    small = pseudonymize.build_dictionaries(df, columns)
    monkeypatch.setattr(pseudonymize, "BROADCAST_MAX_ROWS", 0)
    large = pseudonymize.build_dictionaries(df, columns) | {"number": build_dictionary(df, "number")}
    # Most ratios have more than two decimals.
    assert [c for c in columns if large[c].packed] == ["number", "amount", "day"]
    unknown = spark.createDataFrame([(5, 0.123, None, 0.0), (6, 1e300, None, 0.0)], "number long, amount double, day date, ratio double")
    for c in ("number", "amount", "day"):
        found = lookup(df.union(unknown), large[c], c, "packed", broadcast_max_rows=0)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" not in plan and "hashpartitioning" not in plan
        assert lookup(found, small[c], c, "plain").where("not packed <=> plain").isEmpty()


def test_rows_are_dropped_by_id_without_moving_the_table(spark, monkeypatch):
    from tableveil.operators import row_sets

    # Over three bitmaps of 32,768 rows, one of them without any id of the set; some ids come twice.
    ids = spark.range(1, 100_001).select(F.col("id").alias("row_id")).where("row_id % 7 = 0 and row_id not between 32769 and 65536")
    rows = spark.range(1, 100_001).select(F.col("id").alias("row_id"), F.lit("note").alias("note"))
    inside = {r.row_id for r in ids.collect()}
    for bound in (row_sets.BROADCAST_MAX_BYTES, 0):
        monkeypatch.setattr(row_sets, "BROADCAST_MAX_BYTES", bound)
        some = row_sets.RowSet(ids.union(ids.limit(50)))
        kept, left = some.rows_in(rows), some.rows_not_in(rows)
        assert kept.columns == left.columns == rows.columns
        if bound:
            assert "Exchange hash" not in kept._jdf.queryExecution().executedPlan().toString()
        assert sorted(r.row_id for r in kept.collect()) == sorted(inside)
        assert sorted(r.row_id for r in left.collect()) == sorted(set(range(1, 100_001)) - inside)
