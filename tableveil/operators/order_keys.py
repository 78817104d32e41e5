"""Pseudonyms that keep the order of values while ever more values arrive.

A key is a text.  Keys are compared by code point, as Spark compares texts, and
there is room between any two: a new value gets a key between those of its
neighbours, and no key already issued ever changes.

Each value has a path and the key is the path with ``SELF`` at its end.  Values
that arrive together between the same two neighbours are numbered, and their
paths continue that of one neighbour: with ``RIGHT`` behind the smaller one if
nothing is there yet, else with ``LEFT`` before the larger one.  So keys tell
in which order values stand and arrived, but nothing of the values themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableveil.operators.numbering import number_rows
from tableveil.session import pin, pins_of_run
from tableveil.sinks import add_part, read_parts

LEFT, SELF, RIGHT = "1", "5", "9"


def _digits(number: Column) -> Column:
    """A number in base 36, whose digits sort by code point."""
    return F.conv(number.cast("string"), 10, 36)


def _keys_for(fresh: DataFrame, issued: DataFrame) -> DataFrame:
    """Keys of new values (``value``), which lie between the ``issued`` ones (``value`` and ``key``)."""
    order = [F.col("value")]
    new = number_rows(fresh, order, id_col="new_rank").df
    old = number_rows(issued.select("value", "key"), order, id_col="old_rank").df
    every = number_rows(fresh.unionByName(issued.select("value")), order, id_col="rank").df
    # So many issued values are smaller, which makes it the number of the one just before.
    placed = pin(new.join(every, "value").select("value", "new_rank", (F.col("rank") - F.col("new_rank")).alias("after")))
    gaps = placed.groupBy("after").agg(F.min("new_rank").alias("first"), F.count("*").alias("n"))
    path = F.expr("substring(key, 1, length(key) - 1)")
    smaller = old.select(F.col("old_rank").alias("after"), path.alias("smaller"))
    larger = old.select((F.col("old_rank") - 1).alias("after"), path.alias("larger"))
    taken = F.startswith("larger", F.concat(F.coalesce("smaller", F.lit("")), F.lit(RIGHT)))
    behind = F.concat(F.coalesce("smaller", F.lit("")), F.lit(RIGHT))
    before = F.concat(F.col("larger"), F.lit(LEFT))
    # Stored before they are joined, so that Spark can split the values of a gap with very many among tasks.
    roots = pin(
        gaps.join(smaller, "after", "left")
        .join(larger, "after", "left")
        .select("after", "first", "n", F.when(F.col("larger").isNotNull() & taken, before).otherwise(behind).alias("root"))
    )
    number = F.lpad(_digits(F.col("new_rank") - F.col("first")), F.length(_digits(F.col("n"))), "0")
    return placed.join(roots, "after").select("value", F.concat("root", number, F.lit(SELF)).alias("key"))


def issue_keys(spark: SparkSession, path: str, values: DataFrame) -> DataFrame:
    """Give keys to the values that have none yet, and return all keys issued so far (``value``, ``key``).

    ``values`` has one column; NULL gets no key.  The keys are stored at
    ``path``, to which a run adds one part in a single step and where it changes
    nothing.  A run that is repeated finds no new values.
    """
    fresh = values.select(F.col(values.columns[0]).alias("value")).where("value is not null").distinct()
    issued = stored_keys(spark, path, fresh)
    with pins_of_run(spark):
        fresh = pin(fresh.join(issued, "value", "left_anti"))
        if not fresh.isEmpty():
            add_part(_keys_for(fresh, issued), path)
    return stored_keys(spark, path, fresh)


def stored_keys(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """The keys stored at ``path``; none if nothing is stored there.  ``like`` gives the type of the values."""
    schema = f"value {like.schema['value'].dataType.simpleString()}, key string"
    return read_parts(spark, path, schema)
