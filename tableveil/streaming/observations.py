"""The vitals feed as a stream: de-identified on arrival, and resent copies dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableveil.functions.rules import bucket_value, shift_value
from tableveil.operators.linked import keyed_offset
from tableveil.operators.pseudonymize import Dictionary, lookup
from tableveil.session import filesystem, hadoop_path


def read_table_feed(spark: SparkSession, path: str, schema) -> DataFrame:
    """Stream a Parquet table, be it one file or a folder of part files."""
    place = hadoop_path(spark, path)
    if filesystem(spark, path).getFileStatus(place).isDirectory():
        return read_feed(spark, path, "*.parquet", schema)
    return read_feed(spark, str(place.getParent().toString()), str(place.getName()), schema)


def read_feed(spark: SparkSession, folder: str, file_glob: str, schema, files_per_batch: int = 1000) -> DataFrame:
    """Stream the Parquet files of ``folder`` matching ``file_glob`` in arrival order."""
    return (
        spark.readStream.schema(schema)
        .option("pathGlobFilter", file_glob)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def deidentify_observations(
    feed: DataFrame,
    patients: Dictionary,
    encounters: Dictionary,
    seed: str,
    bounds: tuple[int, int] = (-7, 7),
    value_width: int = 5,
) -> DataFrame:
    """Pseudonymize patient and visit from fixed dictionaries, shift both instants by the observation's offset.

    The dictionaries are static tables joined to each micro-batch (broadcast
    when their size is bounded); an id missing from its dictionary, or NULL,
    gives NULL.  Original ids never reach the output.
    """
    types = {f.name: f.dataType for f in feed.schema.fields}
    keyed = lookup(feed, patients, "patient_id", "patient_key", salt_key=F.xxhash64("obs_id"))
    keyed = lookup(keyed, encounters, "encounter_id", "encounter_key", salt_key=F.xxhash64("obs_id"))
    d = keyed_offset(seed, "obs", F.col("obs_id"), bounds[0], bounds[1])
    return keyed.select(
        "obs_id",
        "encounter_key",
        "patient_key",
        shift_value(F.col("observed_at"), types["observed_at"], d).alias("observed_at"),
        shift_value(F.col("received_at"), types["received_at"], d).alias("received_at"),
        "code",
        bucket_value(F.col("value"), types["value"], value_width).alias("value"),
        "unit",
        *(c for c in feed.columns if c == "too_late"),
    )


def mark_late(feed: DataFrame, hours: int = 24) -> DataFrame:
    """Add ``too_late``: whether a row was observed before the watermark that its arrival sets.

    The watermark is the latest arrival so far, less ``hours``.  Rows come in the
    order of their arrival, so each row's own arrival is the latest, and neither
    batches nor restarts can change the answer.
    """
    watermark = F.col("received_at") - F.make_dt_interval(hours=F.lit(hours))
    return feed.withColumn("too_late", F.col("observed_at") < watermark)


def drop_resent(feed: DataFrame, key: str = "obs_id") -> DataFrame:
    """One row per observation id, however late a copy arrives (state keeps every id seen)."""
    return feed.dropDuplicates([key])
