"""Merge later versions of records into an existing release without renumbering pseudonyms.

The stored mapping holds one entry per (column, original value).  A merge
issues ids only for values it has not seen, continuing after the column's
largest id in ascending value order (NULL first); ids already issued never
change.  The released table keeps one row per key: the latest version
(greatest version column, ties by the greater row) over everything merged so
far.  Rerunning the same update changes nothing.

The release is partitioned by a bucket of the pseudonymous key (ids never
change, so neither do buckets).  A merge reads only the buckets its batch
touches (partition pruning) and replaces only those (dynamic partition
overwrite); the rest of the release is not rewritten.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableveil.functions.rules import as_text
from tableveil.operators.current_state import current_rows
from tableveil.operators.numbering import number_rows
from tableveil.operators.pseudonymize import COUNT, ID, VALUE, Dictionary, lookup
from tableveil.session import pin
from tableveil.sinks import append_table, write_table
from tableveil.sources.tables import TableCatalog

ENTRY_COLUMNS = ["column_name", "original_value", "de_id_value"]
BUCKET = "key_bucket"
DEFAULT_BUCKETS = 64


def _new_entries(values: DataFrame, column: str, known: DataFrame) -> DataFrame:
    """Dictionary entries for values of ``column`` not yet in ``known`` (the stored entries)."""
    dt = values.schema[column].dataType
    distinct = values.select(F.col(column).alias(VALUE)).distinct()
    seen = known.where(F.col("column_name") == column).select(F.col("original_value").alias("__tv_seen"))
    fresh = distinct.join(seen, as_text(F.col(VALUE), dt).eqNullSafe(F.col("__tv_seen")), "left_anti")
    start = known.where(F.col("column_name") == column).agg(
        F.coalesce(F.max(F.col("de_id_value").cast("long")), F.lit(0)).alias("m")
    ).first()["m"]
    numbered = number_rows(fresh, [F.col(VALUE)], id_col=ID).df
    return numbered.select(
        F.lit(column).alias("column_name"),
        as_text(F.col(VALUE), dt).alias("original_value"),
        (F.col(ID) + F.lit(int(start))).cast("string").alias("de_id_value"),
    )


def _text_dictionary(entries: DataFrame, column: str, rows: DataFrame, text: str) -> Dictionary:
    """Stored entries of the values that ``rows[text]`` has, with how many rows have each."""
    counts = rows.groupBy(F.col(text).alias(VALUE)).agg(F.count(F.lit(1)).alias(COUNT))
    stored = entries.where(F.col("column_name") == column).select(
        F.col("original_value").alias("__tv_stored"), F.col("de_id_value").cast("long").alias(ID)
    )
    pinned = pin(counts.join(stored, F.col(VALUE).eqNullSafe(F.col("__tv_stored"))).select(VALUE, ID, COUNT))
    totals = pinned.agg(
        F.count(F.lit(1)).alias("size"),
        F.coalesce(F.sum(COUNT), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.octet_length(VALUE)), F.lit(0)).alias("bytes"),
        F.count_if(F.col(VALUE).isNull()).alias("nulls"),
    ).first()
    return Dictionary(
        column, pinned, totals["size"], totals["rows"], totals["bytes"] + 16 * totals["size"], totals["nulls"] > 0
    )


def _released(rows: DataFrame, entries: DataFrame, key: str, masked: list[str], keep: list[str], names: dict) -> DataFrame:
    """Current rows with masked columns replaced by their stored ids (looked up by value text)."""
    types = {f.name: f.dataType for f in rows.schema.fields}
    out = rows
    for c in masked:
        text = f"__tv_text_{c}"
        out = out.withColumn(text, as_text(F.col(c), types[c]))
        d = _text_dictionary(entries, c, rows.select(as_text(F.col(c), types[c]).alias(text)), text)
        if d.has_null:
            null_id = d.values.where(F.col(VALUE).isNull()).first()[ID]
            out = lookup(out.where(F.col(text).isNotNull()), d, text, names[c]).unionByName(
                out.where(F.col(text).isNull()).withColumn(names[c], F.lit(null_id).cast("long"))
            )
        else:
            out = lookup(out, d, text, names[c])
    return out.select(*[F.col(names[c]) for c in masked], *[F.col(c) for c in keep])


def merge_batch(
    catalog: TableCatalog,
    batch: DataFrame,
    release_name: str,
    mapping_name: str,
    key: str,
    version: str,
    masked: list[str],
    keep: list[str],
    names: dict[str, str],
    buckets: int = DEFAULT_BUCKETS,
) -> None:
    """Merge ``batch`` into the stored release and mapping (both created when absent)."""
    spark = batch.sparkSession
    if catalog.exists(mapping_name):
        known = catalog.read(mapping_name)
    else:
        known = spark.createDataFrame([], "column_name string, original_value string, de_id_value string")
    fresh = [_new_entries(batch, c, known) for c in masked]
    additions = pin(reduce(DataFrame.unionByName, fresh))
    entries = known.unionByName(additions)
    current = current_rows(batch, key, version)
    key_out = names[key]
    incoming = _released(current, entries, key, masked, keep, names)
    incoming = incoming.withColumn(BUCKET, F.pmod(F.col(key_out), F.lit(buckets)).cast("int"))
    if catalog.exists(release_name):
        # The touched buckets number at most ``buckets``: a bounded list.
        touched = [r[0] for r in incoming.select(BUCKET).distinct().collect()]
        stored = catalog.read(release_name).where(F.col(BUCKET).isin(touched))
        both = stored.unionByName(incoming)
        others = [c for c in both.columns if c not in (key_out, version)]
        best = both.groupBy(key_out).agg(F.max(F.struct(F.col(version), *[F.col(c) for c in others])).alias("b"))
        merged = best.select(F.col(key_out), *[F.col("b")[c].alias(c) for c in [version] + others])
        merged = merged.select(*incoming.columns)
    else:
        merged = incoming
    merged = pin(merged)
    if additions.limit(1).count() > 0 or not catalog.exists(mapping_name):
        append_table(additions, mapping_name, catalog)
    write_table(merged, release_name, catalog, partition_by=BUCKET, only_touched_partitions=True)
