"""Draft rules for columns from what accepted policies chose for similar columns.

Training examples are the columns of every accepted stored policy's input:
the rule the policy gives each column ('none' when unlisted), with the
column's profile (type family, share of distinct values, share of NULLs).
A column gets the most common explicit rule among examples with the same
name ('none' when no policy gave one); a column whose name no policy has seen
gets the most common explicit rule among examples of the same type family and
distinct-share band.  Support is the number of examples that chose the rule,
out of the examples considered.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableveil.functions.types import holds_map
from tableveil.plans.policy import Policy
from tableveil.session import pin


def type_family(dt: T.DataType) -> str:
    if isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return "integer"
    if isinstance(dt, (T.FloatType, T.DoubleType, T.DecimalType)):
        return "fraction"
    if isinstance(dt, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return "temporal"
    if isinstance(dt, T.StringType):
        return "text"
    return "other"


def _band(share: Column) -> Column:
    return F.when(share.isNull(), "none").when(share >= 0.9, "unique").when(share >= 0.1, "many").otherwise("few")


def table_features(name: str, df: DataFrame) -> DataFrame:
    """Profile features of every column of one table."""
    about = []
    for f in df.schema.fields:
        column = F.col(f"`{f.name}`")
        # Estimates tell the bands apart and need no shuffle of values.
        value = F.to_json(F.struct(column)) if holds_map(f.dataType) else column
        known = F.count(column)
        kinds = F.hll_sketch_estimate(F.hll_sketch_agg(F.when(column.isNotNull(), F.xxhash64(value)), F.lit(14)))
        about.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(type_family(f.dataType)).alias("type_family"),
                _band(F.when(known > 0, kinds / known)).alias("distinct_band"),
                (1 - known / F.nullif(F.count(F.lit(1)), F.lit(0))).alias("null_share"),
            )
        )
    return df.agg(F.array(*about).alias("about")).select(F.lit(name).alias("table_name"), F.inline("about"))


def suggest_rules(spark: SparkSession, tables: dict[str, DataFrame], policies: list[Policy]) -> DataFrame:
    """One suggested rule per column of every table in ``tables`` (keyed by policy input name)."""
    # Stored, since every vote reads it.
    features = pin(reduce(DataFrame.unionByName, [table_features(n, df) for n, df in tables.items()]))
    labels = []
    for p in policies:
        if p.table_name_input not in tables:
            continue
        rules = p.rule_of()
        for c in tables[p.table_name_input].columns:
            labels.append((p.table_name_input, c, rules.get(c, ("none", None))[0]))
    examples = spark.createDataFrame(labels, "table_name string, column_name string, rule string").join(
        features, ["table_name", "column_name"]
    )

    def vote(keys: list[str], basis: str) -> DataFrame:
        # An unlisted column is weak evidence, so only explicit rules vote;
        # the number of examples seen is kept as context.
        seen = examples.groupBy(*keys).agg(F.count(F.lit(1)).alias(f"{basis}_examples"))
        counted = examples.where(F.col("rule") != "none").groupBy(*keys, "rule").agg(F.count(F.lit(1)).alias("n"))
        best = counted.groupBy(*keys).agg(
            F.max_by("rule", F.struct("n", F.col("rule"))).alias(f"{basis}_rule"),
            F.max("n").alias(f"{basis}_support"),
        )
        return seen.join(best, keys, "left")

    by_name = vote(["column_name"], "name")
    by_profile = vote(["type_family", "distinct_band"], "profile")
    joined = features.join(by_name, "column_name", "left").join(by_profile, ["type_family", "distinct_band"], "left")
    use_name = F.col("name_examples").isNotNull()
    return joined.select(
        "table_name",
        "column_name",
        "type_family",
        "distinct_band",
        F.coalesce(F.when(use_name, F.col("name_rule")), F.col("profile_rule"), F.lit("none")).alias("suggested_rule"),
        F.when(use_name, "name").when(F.col("profile_rule").isNotNull(), "profile").otherwise("default").alias("basis"),
        F.coalesce(F.when(use_name, F.col("name_support")), F.col("profile_support"), F.lit(0)).cast("long").alias("support"),
        F.coalesce(F.when(use_name, F.col("name_examples")), F.col("profile_examples"), F.lit(0)).cast("long").alias("examples"),
    )
