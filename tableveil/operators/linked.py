"""Pseudonyms and shifts shared across tables, so released tables still join.

* one dictionary over the union of a key's values in several tables gives the
  same id to the same value everywhere;
* an offset drawn from ``"<seed>:<scope>:<key>"`` (patient, visit, ...) moves
  every row of that key by the same number of days in every table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableveil.functions.draws import day_offset, uniform_draw
from tableveil.operators.pseudonymize import COUNT, ID, VALUE, Dictionary, build_dictionary
from tableveil.session import filesystem, hadoop_path


def shared_dictionary(frames: list[DataFrame], column: str, keep_null: bool = False) -> Dictionary:
    """One dictionary over ``column`` of all ``frames`` (NULL left out unless ``keep_null``)."""
    # Repeated values stay, so that the dictionary knows which are frequent; they are counted before any shuffle.
    values = reduce(DataFrame.unionByName, [f.select(F.col(f"`{column}`")) for f in frames])
    if not keep_null:
        values = values.where(F.col(f"`{column}`").isNotNull())
    return build_dictionary(values, column)


def stored_dictionary(path: str, frame: DataFrame, column: str) -> Dictionary:
    """The dictionary kept at ``path``, with ids after the last one for values that are new; built on the first call.

    A value keeps its id for good, so a job that starts again goes on as before.
    """
    spark = frame.sparkSession
    values = frame.select(F.col(f"`{column}`")).where(F.col(f"`{column}`").isNotNull())
    place = hadoop_path(spark, path)
    last = 0
    if filesystem(spark, path).exists(place):
        known = spark.read.parquet(path)
        last = known.agg(F.max(ID)).first()[0] or 0
        values = values.join(known.select(VALUE), F.col(f"`{column}`") == F.col(VALUE), "left_anti")
    added = build_dictionary(values, column)
    if added.size or not last:
        added.values.withColumn(ID, F.col(ID) + last).write.mode("append").parquet(path)
    stored = spark.read.parquet(path)
    size, rows, width = stored.agg(
        F.count("*"), F.coalesce(F.sum(COUNT), F.lit(0)), F.coalesce(F.sum(F.octet_length(F.col(VALUE).cast("string"))), F.lit(0))
    ).first()
    return Dictionary(column, stored, size, rows, width + 16 * size, False)


def keyed_offset(seed: str, scope: str, key: Column, lo: int, hi: int, fallback: Column | None = None) -> Column:
    """Days drawn from ``"<seed>:<scope>:<key>"``; rows with a NULL key use ``"<seed>:<fallback>"``."""
    by_key = day_offset(uniform_draw(seed, F.concat(F.lit(f"{scope}:"), key.cast("string"))), lo, hi)
    if fallback is None:
        return by_key
    by_row = day_offset(uniform_draw(seed, fallback), lo, hi)
    return F.when(key.isNull(), by_row).otherwise(by_key)
