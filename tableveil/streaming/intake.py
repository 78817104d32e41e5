"""CSV export lines as a stream: typed rows to the intake, bad lines to quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableveil.sources.csv_intake import EXPORT_SCHEMA, judge_lines


def split_stream(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good typed rows with source_file and source_line, quarantined raw lines) of a line stream.

    Each line is judged on its own, so lines may arrive in any order, as whole
    files or one at a time.
    """
    judged = judge_lines(lines, EXPORT_SCHEMA)
    good = judged.where(F.col("kind") == "good").select(
        F.col("file_name").alias("source_file"),
        F.col("line_no").alias("source_line"),
        *[F.col(f.name) for f in EXPORT_SCHEMA.fields],
    )
    bad = judged.where(F.col("kind") == "bad").select("file_name", "line_no", "line")
    return good, bad
