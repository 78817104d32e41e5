"""Resolve table names to DataFrames and to write targets.

A name containing '/' is a Parquet path.  A name ``ns.table`` whose namespace
is mapped to a folder reads ``<folder>/<table>.parquet`` (or ``<folder>/<table>``)
and writes ``<write_root>/<ns>/<table>``.  Any other name goes to Spark's own
catalog (``spark.table`` / ``saveAsTable``).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tableveil.session import filesystem, hadoop_path


def quoted(parts: list[str]) -> str:
    """A table name for SQL, from its parts."""
    return ".".join(f"`{p}`" for p in parts)


@dataclass
class TableCatalog:
    """Name resolution for one job.

    ``namespaces`` maps a namespace to the folder its input tables live in;
    ``write_root`` is where tables written under a mapped namespace go, and
    where they are read back from first.
    """

    spark: SparkSession
    namespaces: dict[str, str] = field(default_factory=dict)
    write_root: str | None = None
    _reads: dict[str, DataFrame] = field(default_factory=dict, repr=False)
    _paths: dict[str, str] = field(default_factory=dict, repr=False)

    def _split(self, name: str) -> tuple[str, str] | None:
        name = name.strip()
        if "/" in name or "." not in name:
            return None
        ns, table = name.split(".", 1)
        if ns in self.namespaces or self.write_root is not None:
            return ns, table
        return None

    def write_path(self, name: str) -> str | None:
        """Folder a table of this name is written to, or None for Spark's catalog."""
        name = name.strip()
        if "/" in name:
            return name
        parts = self._split(name)
        if parts is None or self.write_root is None:
            return None
        return f"{self.write_root.rstrip('/')}/{parts[0]}/{parts[1]}"

    def _candidates(self, name: str) -> list[str]:
        name = name.strip()
        if "/" in name:
            return [name]
        parts = self._split(name)
        if parts is None:
            return []
        out = []
        written = self.write_path(name)
        if written:
            out.append(written)
        folder = self.namespaces.get(parts[0])
        if folder:
            base = folder.rstrip("/")
            out += [f"{base}/{parts[1]}.parquet", f"{base}/{parts[1]}"]
        return out

    def read(self, name: str) -> DataFrame:
        """Every row and column of the named table, as stored.

        Reads are remembered per name until the table is written through this
        catalog, so checking a policy and running it resolve the files once.
        """
        key = name.strip()
        if key in self._reads:
            return self._reads[key]
        for path in self._candidates(name):
            try:
                df = self.spark.read.parquet(path)
            except AnalysisException:
                continue
            self._reads[key] = df
            self._paths[key] = path
            return df
        if self._split(name) is None and "/" not in name:
            return self.spark.table(name)
        raise LookupError(f"table not found: {name}")

    def schema_of(self, name: str | None) -> T.StructType | None:
        """The table's schema, or None when it does not exist (reads no rows)."""
        if name is None or not name.strip():
            return None
        try:
            return self.read(name).schema
        except (LookupError, AnalysisException):
            return None

    def path_of(self, name: str) -> str | None:
        """The path that ``read`` takes the table from, or None for Spark's catalog."""
        self.read(name)
        return self._paths.get(name.strip())

    def stored_at(self, name: str, written: bool = False) -> str:
        """Where a table is read from or, with ``written``, would be written to; one spelling for each place."""
        path = self.write_path(name) if written else self.path_of(name)
        if path is None:
            if not self.spark.catalog.tableExists(name.strip()):
                return f"table:{self._full_name(name)}"
            described = self.spark.sql(f"DESCRIBE TABLE EXTENDED {name.strip()}").where("col_name = 'Location'").first()
            if described is None:
                return f"table:{self._full_name(name)}"
            path = described["data_type"]
        return str(filesystem(self.spark, path).makeQualified(hadoop_path(self.spark, path)).toString())

    def _full_name(self, name: str) -> str:
        """The name with catalog and database, as Spark completes it."""
        parts = name.strip().replace("`", "").lower().split(".")
        current = [self.spark.catalog.currentCatalog().lower(), self.spark.catalog.currentDatabase().lower()]
        return ".".join([*current[: max(3 - len(parts), 0)], *parts])

    def exists(self, name: str) -> bool:
        return self.schema_of(name) is not None

    def forget(self, name: str) -> None:
        """Drop the remembered read of a table that has just been (re)written."""
        self._reads.pop(name.strip(), None)


def read_table(spark: SparkSession, name: str, catalog: TableCatalog | None = None) -> DataFrame:
    """Read a table by catalog name or by Parquet path, unchanged."""
    return (catalog or TableCatalog(spark)).read(name)
