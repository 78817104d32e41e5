"""Writers for released tables and mappings: replace, never append."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tableveil.session import codec, filesystem, hadoop_path
from tableveil.sources.tables import TableCatalog, quoted


def replace_folder(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Let ``write`` fill a new folder beside ``path``, and put it in place once it is complete.

    A write that stops midway leaves what was there untouched.  A replaced table
    is emptied, so that no old mapping or release stays behind; a folder that
    Spark did not write as a table is kept as ``<path>-previous-<id>``.
    """
    path, mark = path.rstrip("/"), uuid.uuid4().hex[:12]
    fs = filesystem(spark, path)
    new, target = hadoop_path(spark, f"{path}-writing-{mark}"), hadoop_path(spark, path)
    replaced = fs.exists(target)
    try:
        write(str(new.toString()))
        if replaced and not fs.rename(target, hadoop_path(spark, f"{path}-previous-{mark}")):
            raise OSError(f"cannot replace {path}")
        if not fs.rename(new, target):
            raise OSError(f"cannot put the new table in place: {path}")
    except BaseException:
        fs.delete(new, True)
        raise
    if replaced:
        empty_table(spark, f"{path}-previous-{mark}")


def empty_table(spark: SparkSession, path: str) -> None:
    """Overwrite a table's folder with no rows, and remove the folder, which then holds nothing else."""
    fs = filesystem(spark, path)
    if fs.exists(hadoop_path(spark, f"{path}/_SUCCESS")):
        spark.createDataFrame([], "nothing int").write.mode("overwrite").parquet(path)
        fs.delete(hadoop_path(spark, path), True)


def replace_catalog_table(df: DataFrame, name: str) -> None:
    """Write a table under a new name in its catalog and let it take the old one's name once it is complete."""
    spark, mark = df.sparkSession, uuid.uuid4().hex[:12]
    parts = [p.strip("`") for p in name.strip().split(".")]
    new, previous = (quoted([*parts[:-1], f"{parts[-1]}_{word}_{mark}"]) for word in ("writing", "previous"))
    try:
        df.write.format("parquet").option("compression", codec(spark)).saveAsTable(new)
        replaced = spark.catalog.tableExists(quoted(parts))
        if replaced:
            spark.sql(f"ALTER TABLE {quoted(parts)} RENAME TO {previous}")
        spark.sql(f"ALTER TABLE {new} RENAME TO {quoted(parts)}")
    except BaseException:
        spark.sql(f"DROP TABLE IF EXISTS {new}")
        raise
    if replaced:
        spark.sql(f"DROP TABLE {previous}")


@contextmanager
def overwriting_partitions(spark: SparkSession) -> Iterator[None]:
    """Let an overwriting insert replace only the partitions that it has rows for."""
    setting = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "dynamic")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def write_table(
    df: DataFrame,
    name: str,
    catalog: TableCatalog,
    sort_by: str | None = None,
    partition_by: str | None = None,
    only_touched_partitions: bool = False,
) -> str:
    """Create or replace the named table with ``df`` in one write; return where it went.

    With ``sort_by`` the files are range-partitioned and sorted on that column,
    so reading them in file order gives that order.  With ``partition_by`` the
    table is partitioned on that column, which must be the last one;
    ``only_touched_partitions`` then replaces just the partitions ``df`` has
    rows for and keeps the others.
    """
    out = df
    if sort_by is not None:
        out = out.orderBy(sort_by)
    path = catalog.write_path(name)
    if path is not None and not only_touched_partitions:
        writer = out.write.option("compression", codec(catalog.spark))
        writer = writer if partition_by is None else writer.partitionBy(partition_by)
        replace_folder(catalog.spark, path, writer.parquet)
        catalog.forget(name)
        return path
    catalog.forget(name)
    if path is None and partition_by is None:
        replace_catalog_table(out, name)
        return name
    if path is None and not (only_touched_partitions and catalog.exists(name)):
        # Renaming would leave the catalog with the old places of the partitions.
        out.write.mode("overwrite").partitionBy(partition_by).format("parquet").saveAsTable(name)
        return name
    if path is None:
        parts = f"PARTITION ({quoted([partition_by])})"
        out.createOrReplaceTempView(view := f"touched_{uuid.uuid4().hex[:12]}")
        with overwriting_partitions(catalog.spark):
            catalog.spark.sql(f"INSERT OVERWRITE {name} {parts} SELECT * FROM {view}")
        catalog.spark.catalog.dropTempView(view)
        return name
    out.write.mode("overwrite").partitionBy(partition_by).option("partitionOverwriteMode", "dynamic").parquet(path)
    return path


def write_csv(df: DataFrame, path: str) -> str:
    """Write a headed CSV folder, replacing it; NULLs become empty fields, times keep their microseconds."""
    writer = df.write.option("header", True).option("nullValue", "")
    writer = writer.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    replace_folder(df.sparkSession, path, writer.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").csv)
    return path


def _parts(spark: SparkSession, path: str) -> list[str]:
    fs, place = filesystem(spark, path), hadoop_path(spark, path)
    return [f.getPath().toString() for f in fs.listStatus(place)] if fs.exists(place) else []


def add_part(df: DataFrame, path: str) -> None:
    """Add rows to a table of parts in one step: readers find all of them or none.

    The part is written beside the table and then moved into it, under a number
    that follows the last one; if another job took that number first, this one fails.
    """
    spark, path = df.sparkSession, path.rstrip("/")
    beside = f"{path}-adding-{uuid.uuid4().hex[:12]}"
    fs = filesystem(spark, path)
    try:
        df.write.parquet(beside)
        fs.mkdirs(hadoop_path(spark, path))
        target = hadoop_path(spark, f"{path}/{len(_parts(spark, path)):06d}")
        if fs.exists(target) or not fs.rename(hadoop_path(spark, beside), target):
            raise OSError(f"cannot add to {path}")
    except BaseException:
        fs.delete(hadoop_path(spark, beside), True)
        raise


def read_parts(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows of a table of parts; none if it does not exist yet."""
    found = _parts(spark, path)
    return spark.read.schema(schema).parquet(*found) if found else spark.createDataFrame([], schema)


def append_table(df: DataFrame, name: str, catalog: TableCatalog) -> str:
    """Add ``df``'s rows to the named table (created when absent); used only for dictionary growth."""
    path = catalog.write_path(name)
    catalog.forget(name)
    if path is None:
        df.write.mode("append").format("parquet").saveAsTable(name)
        return name
    df.write.mode("append").parquet(path)
    return path


def write_mapping(mapping: DataFrame | None, name: str, catalog: TableCatalog) -> str | None:
    """Replace the mapping table in one write, or leave it untouched when nothing is masked."""
    if mapping is None:
        return None
    return write_table(mapping, name, catalog)
