"""Streams: a restart after a stop neither loses nor repeats rows."""

from __future__ import annotations

import os

from tableveil.session import fresh_folder
from tableveil.streaming import observations, runner

from conftest import data_dir


def test_dedupe_restart_is_exactly_once(spark):
    src = spark.read.parquet(f"{data_dir('sf0.001')}/observations.parquet")
    root = fresh_folder(spark, "stream-test").replace("file:", "")
    landing = f"{root}/landing"
    # Land the feed as two files; the second holds resent copies of the first.
    first, second = src.randomSplit([0.5, 0.5], seed=3)
    first.coalesce(1).write.parquet(f"{landing}/a")
    feed = observations.read_feed(spark, f"{landing}/*", "*.parquet", src.schema)
    runner.run_to_folder(observations.drop_resent(feed), f"{root}/out", f"{root}/ckpt")
    second.unionByName(first.limit(20)).coalesce(1).write.parquet(f"{landing}/b")
    runner.run_to_folder(observations.drop_resent(feed), f"{root}/out", f"{root}/ckpt")
    runner.run_to_folder(observations.drop_resent(feed), f"{root}/out", f"{root}/ckpt")
    out = spark.read.parquet(f"{root}/out")
    assert out.count() == src.select("obs_id").distinct().count()
    assert out.select("obs_id").distinct().count() == out.count()
    assert os.path.isdir(f"{root}/ckpt")


def test_deidentify_stream_restart_neither_loses_nor_repeats(spark):
    from pyspark.sql import functions as F

    from tableveil.operators.linked import shared_dictionary

    folder = data_dir("sf0.001")
    src = spark.read.parquet(f"{folder}/observations.parquet")
    patients = shared_dictionary([spark.read.parquet(f"{folder}/patients.parquet")], "patient_id")
    visits = shared_dictionary([spark.read.parquet(f"{folder}/encounters.parquet")], "encounter_id")
    root = fresh_folder(spark, "deid-stream-test").replace("file:", "")
    landing = f"{root}/landing"
    early, late = src.where(F.col("obs_id") % 2 == 0), src.where(F.col("obs_id") % 2 == 1)
    early.coalesce(1).write.parquet(f"{landing}/a")
    feed = observations.read_feed(spark, f"{landing}/*", "*.parquet", src.schema)
    released = observations.deidentify_observations(feed, patients, visits, seed="demo")
    runner.run_to_folder(released, f"{root}/out", f"{root}/ckpt")
    # The stream stops; more of the feed lands; it restarts from its checkpoint twice.
    late.coalesce(1).write.parquet(f"{landing}/b")
    runner.run_to_folder(released, f"{root}/out", f"{root}/ckpt")
    runner.run_to_folder(released, f"{root}/out", f"{root}/ckpt")
    out = spark.read.parquet(f"{root}/out")
    assert out.count() == src.count()
    assert sorted(r.obs_id for r in out.select("obs_id").collect()) == sorted(r.obs_id for r in src.select("obs_id").collect())
    assert "patient_id" not in out.columns and "encounter_id" not in out.columns
