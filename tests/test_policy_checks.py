"""Each refusal rule, the defaults, and that a refused policy writes nothing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import types as T

from tableveil.plans import clinical
from tableveil.plans.job import load_policy, run_policy, validation_report
from tableveil.plans.policy import Policy, PolicyError, check_policy, policy_problems
from tableveil.session import fresh_folder
from tableveil.sources.tables import TableCatalog

from conftest import data_dir

SCHEMA = T.StructType(
    [
        T.StructField("patient_id", T.LongType()),
        T.StructField("admission_date", T.DateType()),
        T.StructField("drg", T.LongType()),
        T.StructField("race", T.StringType()),
        T.StructField("age", T.LongType()),
        T.StructField("codes", T.ArrayType(T.StringType())),
        T.StructField("at", T.TimestampType()),
    ]
)


def schema_of(name):
    return SCHEMA if name == "db.t" else None


def base(**kw):
    return Policy(table_name_input="db.t", **kw)


@pytest.mark.parametrize(
    "policy,reason",
    [
        (Policy(table_name_input=None), "no_input"),
        (Policy(table_name_input="  "), "no_input"),
        (Policy(table_name_input="db.other"), "missing_table"),
        (base(scale_date_movement=[1]), "bounds"),
        (base(scale_date_movement=[1, 2, 3]), "bounds"),
        (base(columns_bucketed=["age"]), "odd_buckets"),
        (base(columns_bucketed=["age", "2.5"]), "width"),
        (base(columns_bucketed=["age", "x"]), "width"),
        (base(columns_bucketed=["age", "0"]), "width"),
        (base(columns_removed=["age"], columns_bucketed=["age", "5"]), "listed_twice"),
        (base(columns_removed=["race", "race"]), "listed_twice"),
        (base(columns_removed=["nope"]), "unknown_column"),
        (base(columns_removed=["RACE"]), "unknown_column"),
        (base(columns_bucketed=["", "5"]), "unknown_column"),
        (base(columns_dates_moved_in_tandem=["drg"]), "not_temporal"),
        (base(columns_bucketed=["race", "5"]), "not_numeric"),
        (base(columns_masked_but_relative=["codes"]), "not_orderable"),
        (base(table_name_output="db.t"), "same_table"),
        (base(table_name_output="db.x", table_name_output_mapping="db.x"), "same_table"),
    ],
)
def test_refusals(policy, reason):
    assert check_policy(policy, schema_of) == reason


def test_accepted_policies_and_defaults():
    p = base(
        columns_masked_but_relative=["patient_id", ""],
        columns_dates_moved_in_tandem=["admission_date", "at", ""],
        scale_date_movement=[15, -15],
        columns_removed=["", "race"],
        columns_bucketed=["age", "-5"],
    )
    assert check_policy(p, schema_of) is None
    assert p.masked == ["patient_id"] and p.removed == ["race"]
    assert p.bounds == (-15, 15) and p.buckets == [("age", 5)]
    assert p.output_name == "db.t_deid" and p.mapping_name == "db.t_deid_mapping"
    assert base(scale_date_movement=[]).bounds == (0, 0)


def test_refused_policy_leaves_existing_tables_untouched(spark):
    root = fresh_folder(spark, "refusal")
    catalog = TableCatalog(spark, {}, write_root=root)
    spark.createDataFrame([(1,)], "x int").write.parquet(catalog.write_path("db.t"))
    spark.createDataFrame([(7,)], "y int").write.parquet(catalog.write_path("db.t_deid"))
    with pytest.raises(PolicyError):
        run_policy(catalog, Policy(table_name_input="db.t", columns_removed=["nope"]))
    assert catalog.read("db.t_deid").collect()[0].y == 7


def test_policy_with_only_an_input_writes_a_numbered_copy_and_no_mapping(spark):
    root = fresh_folder(spark, "defaults")
    catalog = TableCatalog(spark, {}, write_root=root)
    spark.createDataFrame([(2, "b"), (1, "a"), (2, "b")], "x int, s string").write.parquet(catalog.write_path("db.t"))
    result = run_policy(catalog, Policy(table_name_input="db.t"), seed="s")
    out = sorted(tuple(r) for r in catalog.read("db.t_deid").collect())
    assert out == [(1, 1, "a"), (2, 2, "b"), (3, 2, "b")]
    assert result.mapping_rows is None
    assert not os.path.exists(catalog.write_path("db.t_deid_mapping").replace("file:", ""))


def test_odd_column_names_are_handled_like_others(spark):
    df = spark.createDataFrame([(1, "x", 3), (2, "y", 4)], "`a b` int, `a.b` string, `select` int")
    from tableveil.plans.release import Rules, release_table

    rel = release_table(df, Rules(masked=["a.b"], removed=["select"], buckets=[("a b", 10)]), seed="s")
    rows = sorted(rel.output.collect())
    assert [r["a.b"] for r in rows] == [1, 2]
    assert [r["select"] for r in rows] == [None, None]


def _policy_frame(spark, rows, extra_schema=""):
    from tableveil.plans.policy import POLICY_TABLE_SCHEMA

    schema = POLICY_TABLE_SCHEMA.simpleString()[len("struct<") : -1].replace(":", " ")
    return spark.createDataFrame(rows, schema + extra_schema)


def test_policy_table_checks(spark):
    one = [("db.t", None, None, ["a"], None, None, None, None)]
    assert Policy.from_table(_policy_frame(spark, one)).masked == ["a"]
    with pytest.raises(PolicyError):
        Policy.from_table(_policy_frame(spark, []))
    with pytest.raises(PolicyError):
        Policy.from_table(_policy_frame(spark, one * 2))
    with pytest.raises(PolicyError):
        Policy.from_table(_policy_frame(spark, [r + (1,) for r in one], ",surprise int"))
    wrong_type = spark.createDataFrame([("db.t", "race")], "table_name_input string, columns_removed string")
    with pytest.raises(PolicyError):
        Policy.from_table(wrong_type)
    no_input = spark.createDataFrame([(["a"],)], "columns_removed array<string>")
    with pytest.raises(PolicyError):
        Policy.from_table(no_input)


def test_input_with_a_row_id_column_is_refused(spark):
    from tableveil.plans.policy import validate_policy

    schema = T.StructType([T.StructField("ROW_ID", T.LongType()), T.StructField("x", T.LongType())])
    with pytest.raises(PolicyError):
        validate_policy(Policy(table_name_input="db.t"), lambda n: schema if n == "db.t" else None)


def test_all_problems_are_listed_and_a_run_names_the_first(spark):
    folder = data_dir("sf0.001")
    catalog = clinical.clinical_catalog(spark, folder, "problems")
    problems = clinical.policy_problem_list(spark, folder).collect()
    assert len(problems) == len(set(problems))
    first = {}
    for p in problems:
        first.setdefault(p.policy_id, p)
    for row in validation_report(spark, catalog, clinical.POLICIES).collect():
        assert row.accepted == (row.policy_id not in first)
        if not row.accepted:
            assert row.reason == first[row.policy_id].reason
            with pytest.raises(PolicyError) as refused:
                run_policy(catalog, load_policy(catalog, clinical.POLICIES, row.policy_id))
            assert (refused.value.field, refused.value.item) == (first[row.policy_id].field, first[row.policy_id].item)
    bad = Policy(
        "clinical.patients", "x.same", "x.same", ["mrn", "nobody"], ["zip5", "mrn"], [1], ["nobody"], ["sex", "0", "created_at"]
    )
    assert policy_problems(bad, catalog.schema_of) == [
        ("bounds", "scale_date_movement", None),
        ("odd_buckets", "columns_bucketed", "created_at"),
        ("width", "columns_bucketed", "sex"),
        ("listed_twice", "columns_masked_but_relative", "mrn"),
        ("listed_twice", "columns_masked_but_relative", "nobody"),
        ("listed_twice", "columns_dates_moved_in_tandem", "mrn"),
        ("listed_twice", "columns_removed", "nobody"),
        ("unknown_column", "columns_masked_but_relative", "nobody"),
        ("unknown_column", "columns_removed", "nobody"),
        ("not_temporal", "columns_dates_moved_in_tandem", "zip5"),
        ("not_temporal", "columns_dates_moved_in_tandem", "mrn"),
        ("not_numeric", "columns_bucketed", "sex"),
        ("not_numeric", "columns_bucketed", "created_at"),
        ("same_table", "table_name_output", "x.same"),
        ("same_table", "table_name_output_mapping", "x.same"),
    ]
