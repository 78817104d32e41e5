"""Tables published together, and streams that stop, go on or start anew."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from tableveil import editions
from tableveil.editions import publish_edition, read_edition, stage_edition
from tableveil.plans import clinical
from tableveil.session import fresh_folder
from tableveil.streaming import runner

from conftest import data_dir


def edition(spark, number, names=("release", "mapping")):
    return {n: spark.range(number * 3).select("id", F.lit(number).alias("edition")) for n in names}


def seen(spark, folder):
    return {name: {(r.edition, r.id) for r in t.collect()} for name, t in read_edition(spark, folder).items()}


def test_readers_get_one_whole_edition_wherever_publishing_stops(spark, monkeypatch):
    folder = fresh_folder(spark, "published")
    whole = lambda n, names=("release", "mapping"): {name: {(n, i) for i in range(3 * n)} for name in names}
    assert seen(spark, folder) == {}
    publish_edition(spark, folder, edition(spark, 1))
    assert seen(spark, folder) == whole(1)
    stage_edition(spark, folder, edition(spark, 2))
    assert seen(spark, folder) == whole(1)
    failing = edition(spark, 3) | {"mapping": spark.range(1).select(F.raise_error(F.lit("stopped")).cast("int").alias("edition"))}
    with pytest.raises(Exception, match="stopped"):
        publish_edition(spark, folder, failing)
    assert seen(spark, folder) == whole(1)
    publish_edition(spark, folder, edition(spark, 2))
    assert seen(spark, folder) == whole(2)
    monkeypatch.setattr(editions, "empty_table", lambda *a: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        publish_edition(spark, folder, edition(spark, 3, ["release"]))
    assert seen(spark, folder) == whole(3, ["release"])


def test_a_replaced_edition_is_gone(spark):
    folder = fresh_folder(spark, "published")
    for number in (1, 2, 3):
        publish_edition(spark, folder, edition(spark, number))
    files = [f for _, _, names in os.walk(folder.removeprefix("file:")) for f in names if f.endswith(".parquet")]
    rows = sum(t.count() for t in read_edition(spark, folder).values())
    assert rows == 18 and len(files) == sum(len(t.inputFiles()) for t in read_edition(spark, folder).values())


def test_rows_reach_each_table_once_across_a_stop(spark, monkeypatch):
    root = fresh_folder(spark, "split")
    source = f"{root}/in".removeprefix("file:")
    for i in range(4):
        spark.range(10 * i, 10 * i + 10).coalesce(1).write.mode("append").parquet(source)
    stream = lambda: spark.readStream.schema("id long").option("maxFilesPerTrigger", 1).parquet(source)
    # This condition fails in the third batch until it is mended, when the first table of that batch is written.
    trap = F.udf(lambda i: 1 / 0 if i == 25 and not os.path.exists(f"{source}/../mended") else i % 2 == 1, "boolean")
    sinks = {f"{root}/even": F.col("id") % 2 == 0, f"{root}/odd": trap("id")}
    with pytest.raises(Exception):
        runner.run_to_folders(stream(), sinks, f"{root}/progress")
    open(f"{source}/../mended", "w").close()
    for _ in range(2):
        runner.run_to_folders(stream(), sinks, f"{root}/progress")
    found = [sorted(r.id for r in spark.read.parquet(f"{root}/{n}").collect()) for n in ("even", "odd")]
    assert found == [list(range(0, 40, 2)), list(range(1, 40, 2))]


def test_a_feed_that_was_replaced_is_read_anew(spark):
    folder = fresh_folder(spark, "feed").removeprefix("file:")
    os.makedirs(folder)
    table = spark.read.parquet(f"{data_dir('sf0.001')}/observations.parquet")
    for part in ("obs_id % 3 = 0", "obs_id % 3 > 0"):
        table.where(part).coalesce(1).write.mode("overwrite").parquet(f"{folder}/made")
        made = next(f for f in os.listdir(f"{folder}/made") if f.endswith(".parquet"))
        shutil.copy(f"{folder}/made/{made}", f"{folder}/observations.parquet")
        expected = table.where(part).select("obs_id").distinct().count()
        assert clinical.stream_dedupe_resent_observations(spark, folder).count() == expected


def test_late_rows_are_as_many_as_the_report_counts(spark):
    folder = data_dir("sf0.001")
    late = clinical.late_observations_report(spark, folder).agg(F.sum("n_late")).first()[0]
    assert clinical.stream_late_observations_release(spark, folder).where("too_late").count() == late > 0


def test_tables_take_little_room_unless_the_session_says_how_they_are_compressed(spark):
    setting, folder = "spark.sql.parquet.compression.codec", fresh_folder(spark, "published")
    written = lambda: {f.split(".")[-2] for t in read_edition(spark, folder).values() for f in t.inputFiles()}
    publish_edition(spark, folder, edition(spark, 1))
    assert written() == {"zstd"}
    spark.conf.set(setting, "gzip")
    try:
        publish_edition(spark, folder, edition(spark, 2))
    finally:
        spark.conf.unset(setting)
    assert written() == {"gz"}
