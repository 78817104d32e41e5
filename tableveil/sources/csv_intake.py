"""Typed loading of raw CSV encounter exports, with a quarantine for bad lines.

Exports land as text files; each line is parsed against the fixed header
schema below.  Parsing works on a table of raw lines ``(file_name, line_no,
line)`` so every good row keeps its provenance and every bad line can be
quarantined with its file, line number and raw text; a plain CSV reader can
do neither.  ``lines_from_files`` produces that table from a folder of files.

Rules for a line:

* line 1 of a file is the header (a leading byte-order mark is ignored) and is skipped;
* one trailing carriage return is dropped; lines that are then empty are skipped;
* a data line is good when it has exactly ten comma-separated fields (a field
  in double quotes may hold commas; the quotes are not part of the value, and
  a doubled quote inside stands for one) and every field is empty or parses
  in its column's type: integers as bigint, dates as yyyy-MM-dd, the cost as
  a double; strings are kept byte for byte.  Empty fields become NULL.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The header every export carries, with the type of each column.
EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("patient_id", T.LongType()),
        T.StructField("encounter_id", T.StringType()),
        T.StructField("facility", T.LongType()),
        T.StructField("admission_date", T.DateType()),
        T.StructField("discharge_date", T.DateType()),
        T.StructField("last_updated_date", T.DateType()),
        T.StructField("drg", T.LongType()),
        T.StructField("race", T.StringType()),
        T.StructField("age", T.LongType()),
        T.StructField("cost_encounter", T.DoubleType()),
    ]
)

# A comma that is followed by an even number of double quotes on the rest of
# the line lies outside any quoted field.
_FIELD_SPLIT = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'
_INTEGER = r"^[+-]?[0-9]+$"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_DOUBLE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def read_csv(
    spark: SparkSession, path: str, schema: T.StructType | str | None = None, strict: bool = True
) -> DataFrame:
    """Load headed CSV files as a typed table with Spark's CSV reader.

    With ``strict`` any malformed line fails the load; otherwise malformed
    lines are dropped (Spark judges only the columns a query reads, so a bare
    ``count()`` may still include them).  Without a schema every column is
    read as text: types are never guessed from the data.  Use
    ``lines_from_files`` and ``load_exports`` when bad lines must be
    quarantined with their line numbers.
    """
    reader = spark.read.option("header", True).option("mode", "FAILFAST" if strict else "DROPMALFORMED")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def lines_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines of every file in ``folder`` as (file_name, line_no, line).

    Each file is read whole and split into numbered lines, which suits export
    files of a few thousand lines; files are spread over tasks.
    """
    files = spark.read.text(folder, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value")
    )
    return files.select(
        "file_name", F.posexplode(F.split(F.col("value"), "\n")).alias("pos", "line")
    ).select("file_name", (F.col("pos") + 1).cast("long").alias("line_no"), "line")


def _unquote(field: Column) -> Column:
    quoted = field.rlike('^".*"$')
    inner = F.regexp_replace(F.regexp_extract(field, '^"(.*)"$', 1), '""', '"')
    return F.when(quoted, inner).otherwise(field)


def _parses(value: Column, dt: T.DataType) -> Column:
    if isinstance(dt, T.LongType):
        return value.rlike(_INTEGER) & value.try_cast("long").isNotNull()
    if isinstance(dt, T.DateType):
        return value.rlike(_DATE) & F.try_to_date(value, "yyyy-MM-dd").isNotNull()
    if isinstance(dt, T.DoubleType):
        return value.rlike(_DOUBLE) & value.try_cast("double").isNotNull()
    return F.lit(True)


def _typed(value: Column, dt: T.DataType) -> Column:
    if isinstance(dt, T.DateType):
        return F.try_to_date(value, "yyyy-MM-dd")
    if isinstance(dt, T.StringType):
        return value
    return value.try_cast(dt)


def judge_lines(lines: DataFrame, schema: T.StructType = EXPORT_SCHEMA) -> DataFrame:
    """Classify every raw line: kind is 'header', 'empty', 'good' or 'bad'; good lines carry typed columns.

    The line is split once and each stage is its own projection, so the
    (comparatively costly) split and unquoting run once per line.
    """
    n = len(schema.fields)
    names = [f"__tv_f{i}" for i in range(n)]
    text = F.regexp_replace(F.col("line"), "\r$", "")
    split = lines.select("file_name", "line_no", "line", text.alias("__tv_text")).withColumn(
        "__tv_fields", F.split(F.col("__tv_text"), _FIELD_SPLIT, -1)
    )
    staged = split.select(
        "file_name",
        "line_no",
        "line",
        "__tv_text",
        F.size("__tv_fields").alias("__tv_n"),
        *[_unquote(F.try_element_at(F.col("__tv_fields"), F.lit(i + 1))).alias(names[i]) for i in range(n)],
    )
    checks = [
        F.coalesce(F.col(c) == F.lit(""), F.lit(True)) | _parses(F.col(c), f.dataType)
        for c, f in zip(names, schema.fields)
    ]
    good = (F.col("__tv_n") == n) & reduce(lambda a, b: a & b, checks)
    kind = (
        F.when(F.col("line_no") == 1, "header")
        .when(F.col("__tv_text") == "", "empty")
        .when(good, "good")
        .otherwise("bad")
    )
    judged = staged.withColumn("kind", kind)
    typed = [
        F.when((F.col("kind") == "good") & (F.col(c) != ""), _typed(F.col(c), f.dataType)).alias(f.name)
        for c, f in zip(names, schema.fields)
    ]
    return judged.select("file_name", "line_no", "line", "kind", *typed)


def judge_once(lines: DataFrame, schema: T.StructType = EXPORT_SCHEMA) -> DataFrame:
    """Judged lines kept (memory, then disk) while several outputs are taken from them.

    Without the persisted boundary a filter on ``kind`` is pushed below the
    projections and the split is evaluated once per field; with it every line
    is split and judged once.  Call ``unpersist()`` when the outputs are written.
    """
    return judge_lines(lines, schema).persist(StorageLevel.MEMORY_AND_DISK)


def good_rows(judged: DataFrame, schema: T.StructType = EXPORT_SCHEMA) -> DataFrame:
    """Typed rows of good lines, with source_file and source_line."""
    return judged.where(F.col("kind") == "good").select(
        F.col("file_name").alias("source_file"),
        F.col("line_no").alias("source_line"),
        *[F.col(f.name) for f in schema.fields],
    )


def bad_lines(judged: DataFrame) -> DataFrame:
    """Quarantine: file, line number and raw text of every bad data line."""
    return judged.where(F.col("kind") == "bad").select("file_name", "line_no", "line")


def load_exports(lines: DataFrame, schema: T.StructType = EXPORT_SCHEMA) -> tuple[DataFrame, DataFrame]:
    """(good rows typed with source_file and source_line, quarantine of bad lines)."""
    judged = judge_once(lines, schema)
    return good_rows(judged, schema), bad_lines(judged)


def strict_file_status(judged: DataFrame) -> DataFrame:
    """Per file, strict mode: accepted only when no data line is bad, with its row count and first bad line."""
    per_file = judged.groupBy("file_name").agg(
        F.sum(F.when(F.col("kind") == "good", 1).otherwise(0)).cast("long").alias("good"),
        F.min(F.when(F.col("kind") == "bad", F.col("line_no"))).alias("first_bad_line"),
    )
    accepted = F.col("first_bad_line").isNull()
    return per_file.select(
        "file_name",
        accepted.alias("accepted"),
        F.when(accepted, F.col("good")).otherwise(F.lit(0)).cast("long").alias("rows_loaded"),
        F.col("first_bad_line").cast("long"),
    )


def strict_rows(judged: DataFrame, schema: T.StructType = EXPORT_SCHEMA) -> DataFrame:
    """Good rows of files that have no bad line (a refused file contributes nothing)."""
    refused = bad_lines(judged).select(F.col("file_name").alias("source_file")).distinct()
    return good_rows(judged, schema).join(refused, "source_file", "left_anti")
