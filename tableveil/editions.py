"""Tables that are published together and change together.

A publication is a folder with two places and a note that names the current
one.  A new edition is written whole to the place not in use; changing the note
shows all its tables at once.  Wherever publishing stops, readers get every
table of the old edition or every table of the new one, never a release beside
the mapping of another.  Publishing again starts over in the same place.  What
the new edition replaces is emptied, so no old mapping stays behind.

One job at a time may publish to a folder.  A reader asks for all tables in one
call; one still at work when the edition after next is written must ask again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableveil.session import codec, read_note, write_note
from tableveil.sinks import empty_table

_PLACES = ("a", "b")


def _current(spark: SparkSession, folder: str) -> tuple[str | None, list[str]]:
    """The current place and the names of its tables."""
    place, *names = (read_note(spark, f"{folder}/current") or "").split("\n")
    return place or None, names


def stage_edition(spark: SparkSession, folder: str, tables: dict[str, DataFrame]) -> str:
    """Write all tables of a new edition without showing them; return the place they are in."""
    folder = folder.rstrip("/")
    place = _PLACES[_current(spark, folder)[0] == _PLACES[0]]
    for name, rows in tables.items():
        rows.write.mode("overwrite").parquet(f"{folder}/{place}/{name}", compression=codec(spark))
    return place


def publish_edition(spark: SparkSession, folder: str, tables: dict[str, DataFrame]) -> None:
    """Write all tables of a new edition, show them in one step, and empty those they replace."""
    folder = folder.rstrip("/")
    place = stage_edition(spark, folder, tables)
    old_place, old_names = _current(spark, folder)
    write_note(spark, f"{folder}/current", "\n".join([place, *tables]))
    for name in old_names:
        empty_table(spark, f"{folder}/{old_place}/{name}")


def read_edition(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All tables of the current edition by name; none before the first one is published."""
    folder = folder.rstrip("/")
    place, names = _current(spark, folder)
    return {name: spark.read.parquet(f"{folder}/{place}/{name}") for name in names}
