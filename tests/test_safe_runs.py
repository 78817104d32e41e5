"""Runs never destroy their input, leave no raw copies behind, and replace tables only when complete."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from tableveil import Policy, TableCatalog
from tableveil.operators.linked import shared_dictionary, stored_dictionary
from tableveil.operators.numbering import MAX_RANGE_PARTITIONS
from tableveil.plans import audits, clinical
from tableveil.plans.job import run_policy
from tableveil.plans.policy import PolicyError
from tableveil.session import checkpoint_dir, fresh_folder, read_note, write_note
from tableveil.sinks import replace_folder, write_csv, write_table

from conftest import data_dir


def local(path: str) -> str:
    return path.removeprefix("file:")


def pinned_copies(spark) -> set[str]:
    folder = local(checkpoint_dir(spark))
    return {f for f in os.listdir(folder) if "pin" in f} if os.path.isdir(folder) else set()


def people(spark, path: str):
    spark.createDataFrame([(i, f"n{i}") for i in range(20)], "id long, name string").write.parquet(path)
    return path


def test_output_that_is_the_input_under_another_spelling_is_refused(spark):
    root = fresh_folder(spark, "same-place")
    path = people(spark, f"{root}/ns/people")
    catalog = TableCatalog(spark, {"ns": f"{root}/ns"}, write_root=root)
    for output in (path, f"{root}/ns/../ns/people", f"{root}/ns/people/part"):
        with pytest.raises(PolicyError):
            run_policy(catalog, Policy("ns.people", output, "ns.map", columns_masked_but_relative=["id"]), seed="s")
    assert spark.read.parquet(path).columns == ["id", "name"]


def test_catalog_table_in_other_case_is_refused(spark):
    spark.createDataFrame([(1, "a")], "id long, name string").write.mode("overwrite").saveAsTable("default.safe_people")
    policy = Policy("default.safe_people", "default.Safe_People", "default.safe_map", columns_masked_but_relative=["id"])
    with pytest.raises(PolicyError):
        run_policy(TableCatalog(spark), policy, seed="s")
    assert spark.table("default.safe_people").columns == ["id", "name"]


def test_refusal_names_the_column(spark):
    catalog = TableCatalog(spark, {"clinical": data_dir("sf0.001")}, write_root=fresh_folder(spark, "named"))
    with pytest.raises(PolicyError, match="no_such_column"):
        run_policy(catalog, Policy("clinical.patients", columns_removed=["no_such_column"]), seed="s")


def test_runs_side_by_side_keep_out_of_each_others_way(spark):
    before = pinned_copies(spark)
    with ThreadPoolExecutor(3) as pool:
        jobs = [pool.submit(clinical.policy_job_patients, spark, data_dir("sf0.001")) for _ in range(3)]
        assert len({j.result().count() for j in jobs}) == 1
    assert pinned_copies(spark) == before


def test_failed_write_leaves_the_old_table_and_no_raw_copy(spark, monkeypatch):
    before = pinned_copies(spark)
    root = fresh_folder(spark, "stopped")
    people(spark, f"{root}/ns/people")
    catalog = TableCatalog(spark, {"ns": f"{root}/ns"}, write_root=root)
    policy = Policy("ns.people", "out.people", "out.map", columns_masked_but_relative=["id"])
    run_policy(catalog, policy, seed="s")

    def stopped_midway(path: str) -> None:
        spark.range(3).write.parquet(path)
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        replace_folder(spark, f"{root}/out/people", stopped_midway)
    monkeypatch.setattr("tableveil.plans.job.write_table", lambda *a, **k: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        run_policy(catalog, policy, seed="s")
    assert spark.read.parquet(f"{root}/out/people").count() == 20
    assert pinned_copies(spark) == before


def test_csv_keeps_microseconds(spark):
    path = f"{fresh_folder(spark, 'csv')}/out"
    rows = spark.sql("select timestamp'2024-01-02 03:04:05.678901' a, timestamp_ntz'2024-01-02 03:04:05.678901' b")
    write_csv(rows, path)
    back = spark.read.option("header", True).schema("a timestamp, b timestamp_ntz").csv(path)
    assert back.collect() == rows.collect()


def test_audits_see_a_damaged_release(spark):
    policy, paired = clinical._audited_101(spark, data_dir("sf0.001"), "damage")
    written = paired.select("row_id", *(F.col(c).alias(c.removesuffix("__released")) for c in paired.columns if c.endswith("__released")))
    damaged = written.withColumn("age", F.lit(3.0)).withColumn("patient_id", F.lit(1).cast("long"))
    seen = audits.with_written(paired, damaged)
    for audit, what in ((audits.bucket_error_audit, policy.buckets), (audits.masking_consistency, policy.masked)):
        assert sorted(map(str, audit(seen, what).collect())) != sorted(map(str, audit(paired, what).collect()))


def test_streams_read_a_folder_of_part_files_and_resume(spark):
    source = fresh_folder(spark, "feed")
    table = spark.read.parquet(f"{data_dir('sf0.001')}/observations.parquet")
    table.repartition(3).write.parquet(f"{source}/observations.parquet")
    first = clinical.stream_dedupe_resent_observations(spark, source).count()
    assert first == table.select("obs_id").distinct().count()
    assert clinical.stream_dedupe_resent_observations(spark, source).count() == first


def test_stored_dictionary_keeps_ids_when_values_are_added(spark):
    path = f"{fresh_folder(spark, 'dictionary')}/ids"
    ids = lambda d: {r[0]: r[1] for r in d.values.select("__tv_value", "__tv_id").collect()}
    old = ids(stored_dictionary(path, spark.createDataFrame([(5,), (7,)], "id long"), "id"))
    new = ids(stored_dictionary(path, spark.createDataFrame([(5,), (6,), (7,), (1,)], "id long"), "id"))
    assert old.items() <= new.items() and sorted(new.values()) == [1, 2, 3, 4]


def test_shared_dictionary_counts_rows(spark):
    rows = spark.createDataFrame([(1,)] * 9 + [(2,)], "id long")
    assert shared_dictionary([rows, rows], "id").rows == 20


def test_partition_bound():
    assert MAX_RANGE_PARTITIONS <= 100_000


def test_output_and_mapping_of_one_name_in_two_spellings_are_refused(spark):
    people(spark, path := f"{fresh_folder(spark, 'spelling')}/people")
    for mapping in ("unwritten_release", "DEFAULT.unwritten_release", "spark_catalog.default.`unwritten_release`"):
        policy = Policy(path, "default.unwritten_release", mapping, columns_masked_but_relative=["id"])
        with pytest.raises(PolicyError, match="same"):
            run_policy(TableCatalog(spark), policy, seed="s")
    assert not spark.catalog.tableExists("default.unwritten_release")


def test_failed_write_of_a_catalog_table_keeps_the_old_one(spark):
    name, catalog = "default.kept_release", TableCatalog(spark)
    write_table(spark.range(5), name, catalog)
    failing = spark.range(9).select(F.when(F.col("id") > 7, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        write_table(failing, name, catalog)
    assert spark.table(name).count() == 5
    write_table(spark.range(7), name, catalog)
    assert spark.table(name).count() == 7
    assert [t.name for t in spark.catalog.listTables("default") if t.name.startswith("kept_release")] == ["kept_release"]


def test_only_touched_partitions_of_a_catalog_table_are_replaced(spark):
    name, catalog = "default.parted_release", TableCatalog(spark)
    rows = spark.range(6).select("id", (F.col("id") % 3).cast("int").alias("part"))
    write_table(rows, name, catalog, partition_by="part", only_touched_partitions=True)
    write_table(rows.where("id = 1"), name, catalog, partition_by="part", only_touched_partitions=True)
    assert sorted(r.id for r in spark.table(name).collect()) == [0, 1, 2, 3, 5]


def test_replaced_tables_leave_nothing_behind(spark):
    root = fresh_folder(spark, "rerun")
    people(spark, f"{root}/ns/people")
    catalog = TableCatalog(spark, {"ns": f"{root}/ns"}, write_root=root)
    policy = Policy("ns.people", "out.people", "out.map", columns_masked_but_relative=["id"])
    for _ in range(3):
        run_policy(catalog, policy, seed="s")
    assert sorted(os.listdir(f"{local(root)}/out")) == ["map", "people"]


def test_a_note_is_replaced_in_one_step(spark):
    path = f"{fresh_folder(spark, 'notes')}/note"
    assert read_note(spark, path) is None
    for text in ("one", "two: äöü", ""):
        write_note(spark, path, text)
        assert read_note(spark, path) == text
