"""Stored policies: the dry run of the main policy and the verdict on every stored policy."""

from __future__ import annotations

from tableveil.plans import clinical

from conftest import data_dir

# Expected first broken rule per stored policy, read off the policy rows.
EXPECTED_REASONS = {
    201: "odd_buckets",
    202: "width",
    203: "width",
    204: "width",
    205: "bounds",
    206: "bounds",
    207: "listed_twice",
    208: "unknown_column",
    209: "unknown_column",
    210: "not_temporal",
    211: "not_numeric",
    212: "not_orderable",
    213: "same_table",
    214: "no_input",
    215: "no_input",
    216: "listed_twice",
    217: "unknown_column",
    218: "missing_table",
    219: "same_table",
    220: "listed_twice",
}


def test_validation_of_stored_policies(spark):
    rows = {r.policy_id: r for r in clinical.policy_validation(spark, data_dir("sf0.001")).collect()}
    assert all(rows[p].accepted and rows[p].reason is None for p in range(101, 111))
    assert {p: rows[p].reason for p in EXPECTED_REASONS} == EXPECTED_REASONS
    assert not any(rows[p].accepted for p in EXPECTED_REASONS)


def test_dry_run_of_policy_101(spark):
    rows = [tuple(r) for r in clinical.policy_dry_run(spark, data_dir("sf0.001")).collect()]
    assert rows == [
        (1, "encounter_id", "string", "mask", None, None, None, "bigint"),
        (2, "patient_id", "bigint", "mask", None, None, None, "bigint"),
        (3, "facility", "bigint", "none", None, None, None, "bigint"),
        (4, "admission_date", "date", "shift", None, -30, 30, "date"),
        (5, "discharge_date", "date", "shift", None, -30, 30, "date"),
        (6, "last_updated_date", "date", "none", None, None, None, "date"),
        (7, "registered_at", "timestamp", "shift", None, -30, 30, "timestamp"),
        (8, "drg", "bigint", "none", None, None, None, "bigint"),
        (9, "race", "string", "remove", None, None, None, "string"),
        (10, "age", "bigint", "bucket", 5, None, None, "double"),
        (11, "cost_encounter", "double", "bucket", 1000, None, None, "double"),
        (12, "total_charges", "decimal(14,2)", "bucket", 500, None, None, "decimal(38,0)"),
        (13, "diagnosis_codes", "array<string>", "none", None, None, None, "array<string>"),
        (14, "discharge_note", "string", "remove", None, None, None, "string"),
    ]
