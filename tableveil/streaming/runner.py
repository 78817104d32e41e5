"""Start a file-sink stream with its own checkpoint and run it over what has arrived.

File sinks with a checkpoint folder are exactly-once: a query stopped at any
point and started again with the same checkpoint neither loses nor repeats
rows.  ``available_now`` processes everything present, in as many batches as
the source limits allow, then stops.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from tableveil.session import filesystem, hadoop_path, job_folder, read_note, write_note

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prefer_rocksdb(spark: SparkSession) -> None:
    """Keep large streaming state (deduplication keys) off the JVM heap, unless already chosen."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def run_to_folder(stream: DataFrame, sink: str, checkpoint: str, name: str | None = None) -> None:
    """Append ``stream`` to Parquet files in ``sink`` over everything available, then stop."""
    writer = (
        stream.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
    )
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _files(spark: SparkSession, path: str) -> dict[str, str]:
    """Size and time of each file of a table."""
    fs, place = filesystem(spark, path), hadoop_path(spark, path)
    if not fs.getFileStatus(place).isDirectory():
        return {str(place.getName()): f"{fs.getFileStatus(place).getLen()} {fs.getFileStatus(place).getModificationTime()}"}
    return {str(f.getPath().getName()): f"{f.getLen()} {f.getModificationTime()}" for f in fs.listStatus(place)}


def feed_folder(spark: SparkSession, label: str, source: str) -> str:
    """The folder for what a job has made of a feed so far, and for its progress.

    It is the same on every run as long as files are only added to the feed, so
    the job goes on where it stopped.  A stream would never notice that a file
    it has read was replaced under its old name, so the job then gets a new
    folder and reads the whole feed again.
    """
    base, now, attempt = job_folder(spark, label, source), _files(spark, source), 0
    while (note := read_note(spark, f"{base}/{attempt}/_feed")) is not None:
        seen = dict(line.split("\t") for line in note.splitlines())
        if all(now.get(name, kind) == kind for name, kind in seen.items()):
            break
        attempt += 1
    write_note(spark, f"{base}/{attempt}/_feed", "\n".join(f"{name}\t{kind}" for name, kind in now.items()))
    return f"{base}/{attempt}"


def run_to_folders(stream: DataFrame, sinks: dict[str, Column], checkpoint: str) -> None:
    """Send each row of one stream to the folders whose condition it meets, over everything available.

    Each batch has a folder of its own in every sink.  After a stop, the batch
    that was under way is read again as it was and replaces what it had written,
    so no sink loses or repeats a row.
    """

    def write(batch: DataFrame, number: int) -> None:
        batch.persist()
        for folder, condition in sinks.items():
            batch.where(condition).write.mode("overwrite").parquet(f"{folder}/batch={number}")
        batch.unpersist()

    query = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
