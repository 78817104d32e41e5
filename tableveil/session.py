"""Session-level helpers: where to pin data and where jobs may write scratch tables."""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

WORKSPACE_CONF = "spark.tableveil.workspace"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    The folder must be visible to every executor (HDFS, object store, shared
    mount); pinned data survives the loss of any executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "no checkpoint folder: set spark.checkpoint.dir to a folder shared by all executors"
            )
        # In local mode the driver is the only machine, so its own scratch
        # folder is shared by every task.
        configured = tempfile.mkdtemp(prefix="tableveil-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def codec(spark: SparkSession) -> str:
    """How tables are compressed: as the session says or, if it says nothing, in the way that takes least room."""
    return spark.conf.get("spark.sql.parquet.compression.codec", "zstd")


def pin(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage.

    Row ids and pseudonym ids are assigned once; everything downstream (the
    released table, the mapping, audits) reads the same pinned values even if
    executors are lost and stages are recomputed.  The copy is written as a
    Parquet table rather than with ``DataFrame.checkpoint`` so that later scans
    read only the columns they need.  Column names Parquet cannot store fall
    back to a reliable checkpoint.  ``compression`` is for copies so large that
    their room matters more than the time to write them.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/tableveil-pin-{uuid.uuid4().hex}"
    try:
        df.write.parquet(path, compression=compression)
    except AnalysisException:
        return df.checkpoint(eager=True)
    if (made := _RUN.get()) is not None:
        made.append(path)
    # The schema is known, so reading back needs no footer-inference job.
    return spark.read.schema(df.schema).parquet(path)


# The list that collects the folders pinned by the run that is under way in this thread, if any.
_RUN: ContextVar[list[str] | None] = ContextVar("pins_of_run", default=None)


@contextmanager
def pins_of_run(spark: SparkSession, keep: bool = False) -> Iterator[None]:
    """Delete the copies that ``pin`` makes inside this block when it ends, also after a failure.

    They hold raw input values.  Only folders made inside the block by this
    thread are touched, so runs side by side do not disturb each other.  With
    ``keep`` they stay if the block succeeds.
    """
    made: list[str] = []
    token = _RUN.set(made)
    failed = True
    try:
        yield
        failed = False
    finally:
        _RUN.reset(token)
        if failed or not keep:
            for path in made:
                filesystem(spark, path).delete(hadoop_path(spark, path), True)


def hadoop_path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def filesystem(spark: SparkSession, path: str):
    """The file system, local or not, that a path lies in."""
    return hadoop_path(spark, path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Put a small text file in place in one step; a reader finds the old text or the new one."""
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    beside = f"{path}-{uuid.uuid4().hex[:12]}"
    out = filesystem(spark, beside).create(hadoop_path(spark, beside), False)
    try:
        out.write(bytearray(text, "utf-8"))
    finally:
        out.close()
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    new, target = (filesystem(spark, p).makeQualified(hadoop_path(spark, p)) for p in (beside, path))
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(new, target, options)


def read_note(spark: SparkSession, path: str) -> str | None:
    """The text of a small file, or None if there is no such file."""
    fs, place = filesystem(spark, path), hadoop_path(spark, path)
    if not fs.exists(place):
        return None
    stream = fs.open(place)
    try:
        return str(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def workspace(spark: SparkSession) -> str:
    """Folder under which catalog-less jobs write their tables.

    ``spark.tableveil.workspace`` wins; otherwise a folder beside the shared
    checkpoint folder is used, so written tables live where the cluster keeps
    shared state.
    """
    configured = spark.conf.get(WORKSPACE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "-tableveil"


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the workspace for one run of one job."""
    return f"{workspace(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def job_folder(spark: SparkSession, label: str, source: str) -> str:
    """The folder under the workspace that belongs to one job on one source, the same on every run."""
    return f"{workspace(spark)}/{label}-{hashlib.sha256(source.encode()).hexdigest()[:12]}"
