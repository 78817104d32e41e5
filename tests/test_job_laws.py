"""Jobs whose results are bounded rather than fixed: each checked against its promise."""

from __future__ import annotations

import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tableveil.plans import clinical
from tableveil.plans.job import load_policy, run_policy
from tableveil.plans.upsert import merge_batch
from tableveil.session import fresh_folder
from tableveil.sources import csv_intake
from tableveil.sources.tables import TableCatalog
from tableveil.streaming import intake, runner

from conftest import data_dir

SF = "sf0.001"


@pytest.fixture(scope="module")
def folder():
    return data_dir(SF)


@pytest.fixture(scope="module")
def encounters(spark, folder):
    return spark.read.parquet(f"{folder}/encounters.parquet")


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v + 0.0
    if isinstance(v, list):
        return tuple(v)
    return v


def test_column_profile_matches_brute_force(spark, folder, encounters):
    rows = encounters.collect()
    prof = {r.column_name: r for r in clinical.column_profile(spark, folder).collect()}
    assert list(prof) == encounters.columns
    for i, c in enumerate(encounters.columns):
        values = [r[i] for r in rows]
        non_null = [_norm(v) for v in values if v is not None]
        p = prof[c]
        assert p.n_rows == len(values) and p.n_null == len(values) - len(non_null)
        assert p.n_distinct == len(set(non_null))


def test_approx_distinct_within_five_percent_and_exact_below_100(spark, folder, encounters):
    rows = encounters.collect()
    for r in clinical.approx_distinct_per_column(spark, folder).collect():
        i = encounters.columns.index(r.column_name)
        exact = len({_norm(x[i]) for x in rows if x[i] is not None})
        if exact < 100:
            assert r.est_distinct == exact
        else:
            assert abs(r.est_distinct - exact) <= 0.05 * exact


def test_quantiles_are_values_within_rank_error(spark, folder, encounters):
    for r in clinical.approx_value_quantiles(spark, folder).collect():
        vals = sorted(
            float(v) for (v,) in encounters.select(r.column_name).collect() if v is not None and math.isfinite(float(v))
        )
        n = len(vals)
        assert r.value in vals
        ranks = [i + 1 for i, v in enumerate(vals) if v == r.value]
        target = math.ceil(r.q * n)
        assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_heavy_hitters_report_every_value_above_one_percent(spark, folder, encounters):
    n = encounters.count()
    got = {(r.column_name, r.value): r.est_count for r in clinical.heavy_hitter_values(spark, folder).collect()}
    for c in ["patient_id", "facility", "drg", "race"]:
        counts = Counter(None if v is None else str(v) for (v,) in encounters.select(c).collect())
        for value, cnt in counts.items():
            if cnt >= 0.01 * n:
                assert abs(got[(c, value)] - cnt) <= 0.001 * n
            if cnt < 0.005 * n:
                assert (c, value) not in got


def test_sample_preview_is_repeatable_and_sized(spark, folder, encounters):
    a = sorted(r.row_id for r in clinical.release_sample_preview(spark, folder).collect())
    b = sorted(r.row_id for r in clinical.release_sample_preview(spark, folder).collect())
    n = encounters.count()
    assert a == b
    assert abs(len(a) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1


def test_batch_statuses(spark, folder, encounters):
    out = {r.policy_id: r for r in clinical.policy_job_batch(spark, folder).collect()}
    n = encounters.count()
    assert out[101].status == "written" and out[101].output_rows == n and out[101].mapping_rows == 2 * n
    assert out[102].output_table == "clinical.encounters_deid" and out[102].mapping_rows is None
    assert all(out[p].status == "refused" and out[p].output_rows is None for p in out if p >= 200)


def test_conditional_mapping_has_four_rows_per_row(spark, folder, encounters):
    mapping = clinical.write_mapping_conditional(spark, folder)
    n = encounters.count()
    assert mapping.count() == 4 * n
    assert {r.column_name for r in mapping.select("column_name").distinct().collect()} == {
        "patient_id",
        "facility",
        "drg",
        "cost_encounter",
    }


def test_rerun_and_replace_never_accumulate(spark, folder, encounters):
    assert clinical.policy_job_rerun(spark, folder).count() == encounters.count()
    patients = spark.read.parquet(f"{folder}/patients.parquet")
    assert clinical.write_output_replace(spark, folder).count() == patients.count()


def test_upsert_rerun_changes_nothing(spark, folder, encounters):
    catalog = TableCatalog(spark, {"clinical": folder}, write_root=fresh_folder(spark, "upsert-test"))
    args = dict(
        release_name="release.e",
        mapping_name="vault.m",
        key="encounter_id",
        version="last_updated_date",
        masked=["encounter_id", "patient_id"],
        keep=["facility", "last_updated_date", "drg"],
        names={"encounter_id": "encounter_key", "patient_id": "patient_key"},
    )
    cutoff = F.lit("2023-01-01").cast("date")
    merge_batch(catalog, encounters.where(F.col("last_updated_date") < cutoff), **args)
    first_ids = {(r.column_name, r.original_value): r.de_id_value for r in catalog.read("vault.m").collect()}
    update = encounters.where(F.col("last_updated_date") >= cutoff)
    merge_batch(catalog, update, **args)
    once = sorted(tuple(r) for r in catalog.read("release.e").collect())
    mapping_once = catalog.read("vault.m").count()
    merge_batch(catalog, update, **args)
    assert sorted(tuple(r) for r in catalog.read("release.e").collect()) == once
    assert catalog.read("vault.m").count() == mapping_once
    after = {(r.column_name, r.original_value): r.de_id_value for r in catalog.read("vault.m").collect()}
    assert all(after[k] == v for k, v in first_ids.items())
    assert len(once) == encounters.select("encounter_id").distinct().count()


def test_strict_load_refuses_whole_files(spark, folder):
    lines = spark.read.parquet(f"{folder}/intake_lines.parquet")
    judged = csv_intake.judge_once(lines)
    status = {r.file_name: r for r in csv_intake.strict_file_status(judged).collect()}
    kinds = Counter((r.file_name, r.kind) for r in judged.select("file_name", "kind").collect())
    for f, r in status.items():
        assert r.accepted == (kinds[(f, "bad")] == 0)
        assert r.rows_loaded == (kinds[(f, "good")] if r.accepted else 0)
    loaded = csv_intake.strict_rows(judged).select("source_file").distinct().collect()
    assert all(status[r.source_file].accepted for r in loaded)
    judged.unpersist()


def test_stream_intake_accounts_for_every_line(spark, folder):
    lines = spark.read.parquet(f"{folder}/intake_lines.parquet")
    feed = spark.readStream.schema(lines.schema).option("pathGlobFilter", "intake_lines.parquet").parquet(folder)
    good, bad = intake.split_stream(feed)
    root = fresh_folder(spark, "intake-stream-test")
    runner.run_to_folder(good, f"{root}/good", f"{root}/c1")
    runner.run_to_folder(bad, f"{root}/bad", f"{root}/c2")
    text = F.regexp_replace("line", "\r$", "")
    headers = lines.where(F.col("line_no") == 1).count()
    empty = lines.where((F.col("line_no") != 1) & (text == "")).count()
    n_good = spark.read.parquet(f"{root}/good").count()
    n_bad = spark.read.parquet(f"{root}/bad").count()
    assert n_good + n_bad + headers + empty == lines.count()


def test_default_names_policy_writes_no_mapping(spark, folder):
    catalog = TableCatalog(spark, {"clinical": folder}, write_root=fresh_folder(spark, "no-mapping"))
    policy = load_policy(catalog, "clinical.deid_policies", 102)
    run_policy(catalog, policy, seed="demo")
    assert catalog.exists("clinical.encounters_deid")
    assert not catalog.exists("clinical.encounters_deid_mapping")


def test_upsert_rewrites_only_touched_buckets(spark, folder, encounters):
    catalog = TableCatalog(spark, {"clinical": folder}, write_root=fresh_folder(spark, "upsert-buckets"))
    args = dict(
        release_name="release.e",
        mapping_name="vault.m",
        key="encounter_id",
        version="last_updated_date",
        masked=["encounter_id", "patient_id"],
        keep=["facility", "last_updated_date"],
        names={"encounter_id": "encounter_key", "patient_id": "patient_key"},
        buckets=8,
    )
    merge_batch(catalog, encounters, **args)
    root = catalog.write_path("release.e").replace("file:", "")

    def files():
        return {d: sorted(os.listdir(os.path.join(root, d))) for d in os.listdir(root) if d.startswith("key_bucket=")}

    before = files()
    # A made-up later version of one visit.
    visit = encounters.select("encounter_id").where(F.col("encounter_id").isNotNull()).first()[0]
    later = encounters.where(F.col("encounter_id") == visit).limit(1).withColumn(
        "last_updated_date", F.lit("2030-01-01").cast("date")
    )
    merge_batch(catalog, later, **args)
    after = files()
    changed = [d for d in before if before[d] != after.get(d)]
    assert len(changed) == 1
    row = catalog.read("release.e").join(
        catalog.read("vault.m").where((F.col("column_name") == "encounter_id") & (F.col("original_value") == visit))
        .select(F.col("de_id_value").cast("long").alias("encounter_key")),
        "encounter_key",
    ).first()
    assert str(row.last_updated_date) == "2030-01-01"
    assert catalog.read("release.e").count() == encounters.select("encounter_id").distinct().count()
