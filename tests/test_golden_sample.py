"""The five-encounter sample under the sample policy, worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from tableveil.plans.policy import Policy
from tableveil.plans.release import release_table

D = dt.date

# The documented sample: five invented hospital encounters.
SAMPLE = [
    (9182, "G902", 8712, D(2022, 12, 24), D(2023, 1, 1), D(2023, 1, 11), 175, "green", 11, 710.0),
    (5819, "Z981", 1234, D(2022, 11, 14), D(2022, 11, 15), D(2022, 11, 25), 1829, "blue", 72, 1098.0),
    (1234, "A182", 1234, D(2023, 1, 15), D(2023, 1, 19), D(2023, 1, 29), 1273, "red", 58, 1991.2),
    (1234, "A172", 1234, D(2022, 12, 8), D(2022, 12, 14), D(2022, 12, 24), 1906, "purple", 98, 8123.0),
    (7102, "Y317", 6120, D(2022, 11, 20), D(2022, 11, 23), D(2022, 12, 3), 2189, "yellow", 81, 19208.0),
]
SCHEMA = (
    "patient_id bigint, encounter_id string, facility bigint, admission_date date, discharge_date date, "
    "last_updated_date date, drg bigint, race string, age bigint, cost_encounter double"
)
POLICY = Policy(
    table_name_input="hospital.encounters",
    table_name_output="hospital.encounters_out",
    table_name_output_mapping="hospital.encounters_map",
    columns_masked_but_relative=["patient_id", "encounter_id"],
    columns_dates_moved_in_tandem=["admission_date", "discharge_date"],
    scale_date_movement=[-15, 15],
    columns_removed=["race"],
    columns_bucketed=["age", "5", "cost_encounter", "1000"],
)


@pytest.fixture(scope="module")
def released(spark):
    df = spark.createDataFrame(SAMPLE, SCHEMA).coalesce(1)
    return release_table(df, POLICY, seed="demo", order_by=None)


def test_masks_buckets_and_removal(released):
    rows = sorted(released.output.collect(), key=lambda r: r.row_id)
    assert [r.row_id for r in rows] == [1, 2, 3, 4, 5]
    assert [r.patient_id for r in rows] == [4, 2, 1, 1, 3]
    assert [r.encounter_id for r in rows] == [3, 5, 2, 1, 4]
    assert [r.race for r in rows] == [None] * 5
    assert [r.age for r in rows] == [10.0, 70.0, 60.0, 100.0, 80.0]
    assert [r.cost_encounter for r in rows] == [1000.0, 1000.0, 2000.0, 8000.0, 19000.0]
    assert [r.facility for r in rows] == [8712, 1234, 1234, 1234, 6120]
    assert [r.drg for r in rows] == [175, 1829, 1273, 1906, 2189]


def test_stays_keep_their_length_and_offsets_stay_in_bounds(released):
    rows = sorted(released.output.collect(), key=lambda r: r.row_id)
    assert [(r.discharge_date - r.admission_date).days for r in rows] == [8, 1, 4, 6, 3]
    for r, src in zip(rows, SAMPLE):
        assert -15 <= (r.admission_date - src[3]).days <= 15
        assert r.last_updated_date == src[5]


def test_seeded_offsets_are_repeatable(released):
    rows = sorted(released.output.collect(), key=lambda r: r.row_id)
    assert [r.admission_date for r in rows] == [D(2022, 12, 14), D(2022, 11, 19), D(2023, 1, 6), D(2022, 12, 2), D(2022, 11, 22)]
    assert [r.discharge_date for r in rows] == [D(2022, 12, 22), D(2022, 11, 20), D(2023, 1, 10), D(2022, 12, 8), D(2022, 11, 25)]


def test_mapping_lists_every_row_and_masked_column(released):
    got = sorted((r.row_id, r.column_name, r.original_value, r.de_id_value) for r in released.mapping.collect())
    want = sorted(
        [(i + 1, "patient_id", str(p), str(k)) for i, (p, k) in enumerate(zip([9182, 5819, 1234, 1234, 7102], [4, 2, 1, 1, 3]))]
        + [(i + 1, "encounter_id", e, str(k)) for i, (e, k) in enumerate(zip(["G902", "Z981", "A182", "A172", "Y317"], [3, 5, 2, 1, 4]))]
    )
    assert got == want
    assert released.mapping.schema.simpleString() == (
        "struct<row_id:bigint,column_name:string,original_value:string,de_id_value:string>"
    )
