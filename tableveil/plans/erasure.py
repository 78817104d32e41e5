"""Erase people from releases and mappings that are already stored.

Nothing that stays is renumbered or changed.  Rows go from all releases first,
found through the mappings; then each mapping loses the rows whose released row
is gone.  Every table is replaced in one step.  A run that stopped midway is
simply run again: as long as a release is not finished all mappings are whole,
and once all releases are, the mappings need no other evidence.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableveil.operators.row_sets import RowSet
from tableveil.session import pin, pins_of_run
from tableveil.sinks import write_table
from tableveil.sources.tables import TableCatalog


@dataclass(frozen=True)
class StoredRelease:
    """Names of a released table and of its mapping."""

    output: str
    mapping: str


def _originals(mapping: DataFrame, column: str) -> DataFrame:
    """The original values of one masked column: ``row_id`` and ``value``, without NULLs."""
    return mapping.where((F.col("column_name") == column) & F.col("original_value").isNotNull()).select(
        "row_id", F.col("original_value").alias("value")
    )


def erase_people(
    catalog: TableCatalog, releases: list[StoredRelease], withdrawn: DataFrame, person: str, event: str
) -> dict[str, int]:
    """Erase all rows of withdrawn people and of their events; return how many rows each release lost.

    ``withdrawn`` has one column, the original ``person`` values as text.  An
    ``event``, such as a hospital stay, is withdrawn if any row of any release
    gives it to a withdrawn person; all its rows go, whosever they are.
    Releases that mask neither column lose nothing.
    """
    with pins_of_run(catalog.spark):
        gone_people = pin(withdrawn.select(F.col(withdrawn.columns[0]).alias("value")).distinct())
        mappings = {r: catalog.read(r.mapping) for r in releases}
        theirs = {r: pin(_originals(m, person).join(gone_people, "value", "left_semi").select("row_id")) for r, m in mappings.items()}
        events = [_originals(m, event).join(theirs[r], "row_id", "left_semi").select("value") for r, m in mappings.items()]
        gone_events = pin(reduce(DataFrame.union, events).distinct())
        # Found for all releases before the first one changes.
        gone_rows = {
            r: RowSet(theirs[r].union(_originals(m, event).join(gone_events, "value", "left_semi").select("row_id")))
            for r, m in mappings.items()
        }
        lost = {}
        for release, gone in gone_rows.items():
            rows = catalog.read(release.output)
            lost[release.output] = gone.rows_in(rows).count()
            if lost[release.output]:
                write_table(gone.rows_not_in(rows), release.output, catalog)
        for release, mapping in mappings.items():
            kept = RowSet(catalog.read(release.output))
            if not kept.rows_not_in(mapping).isEmpty():
                write_table(kept.rows_in(mapping), release.mapping, catalog)
    return lost
