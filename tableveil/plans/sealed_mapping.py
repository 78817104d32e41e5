"""A mapping whose original values are encrypted under one key for each person.

The keys stand in a table of their own.  Deleting a person's key makes all their
entries unreadable at once, and the mapping itself, however large and wherever
copied, stays as it is.  An entry that was NULL looks like any other.  Rows
without a person share one key.

The table of keys names the persons, so it needs the same care as the originals.
"""

from __future__ import annotations

import secrets

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableveil.session import pin, pins_of_run
from tableveil.sinks import write_table
from tableveil.sources.tables import TableCatalog


@F.arrow_udf(T.BinaryType())
def _random_key(rows: pa.Array) -> pa.Array:
    return pa.array([secrets.token_bytes(16) for _ in range(len(rows))], pa.binary())


def _persons(mapping: DataFrame, person: str) -> DataFrame:
    return mapping.where(F.col("column_name") == person).select("row_id", F.col("original_value").alias("person"))


def seal_mapping(catalog: TableCatalog, mapping: str, person: str, sealed: str, keys: str) -> None:
    """Store the mapping encrypted as ``sealed`` and its ``keys``; ``person`` is the masked column that tells whose a row is."""
    with pins_of_run(catalog.spark):
        entries = catalog.read(mapping)
        owners = pin(_persons(entries, person))
        distinct = owners.select("person").distinct()
        # Stored before it is used: drawn anew, the keys would be others.
        drawn = distinct.select("person", F.expr("uuid()").alias("key_id"), _random_key(F.lit(0)).alias("key"))
        write_table(drawn, keys, catalog)
        stored = catalog.read(keys)
        owned = pin(owners.join(stored, owners["person"].eqNullSafe(stored["person"])).select("row_id", "key_id", "key"))
        # The first character tells NULL from an empty text.
        text = F.coalesce(F.concat(F.lit("="), F.col("original_value")), F.lit("0"))
        write_table(
            entries.join(owned, "row_id").select(
                "row_id", "column_name", "key_id", F.aes_encrypt(text, "key").alias("sealed_value"), "de_id_value"
            ),
            sealed,
            catalog,
        )


def delete_keys(catalog: TableCatalog, keys: str, persons: DataFrame) -> None:
    """Delete the keys of the given persons (one column, their original values as text)."""
    gone = persons.select(F.col(persons.columns[0]).alias("person")).distinct()
    stored = catalog.read(keys)
    if not stored.join(gone, "person", "left_semi").isEmpty():
        write_table(stored.join(gone, "person", "left_anti").select(*stored.columns), keys, catalog)


def read_sealed(catalog: TableCatalog, sealed: str, keys: str) -> DataFrame:
    """The mapping as far as the remaining keys open it; ``readable`` tells whether an entry's key is left."""
    held = catalog.read(keys).select("key_id", "key")
    opened: Column = F.aes_decrypt("sealed_value", "key").cast("string")
    return (
        catalog.read(sealed)
        .join(held, "key_id", "left")
        .select(
            "row_id",
            "column_name",
            F.when(F.col("key").isNotNull() & F.startswith(opened, F.lit("=")), F.substring(opened, 2, 2**31 - 1)).alias("original_value"),
            "de_id_value",
            F.col("key").isNotNull().alias("readable"),
        )
    )
