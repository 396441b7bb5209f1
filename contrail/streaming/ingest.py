"""Stream sources and sinks shared by the streaming jobs.

Sources are Parquet file streams: a folder that receives new files, or a single
file.  Nothing is dropped as late: none of the stateful operators uses a
watermark, so their state keeps every key seen (configure the RocksDB state
store provider for large state).  Sinks are exactly-once: either Spark's file
sink, whose commit log lists the files of finished batches; folders named by the
batch id, so a replayed batch overwrites its own; or keyed tables, where repeating a
batch's changes changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from contrail import workspace
from contrail.sources.keyed_tables import KeyedTable

# Partition column of the per-batch folders (a leading underscore would hide them).
BATCH = "stream_batch"


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the Parquet files of ``path`` (a folder or one file)."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    p, fs = workspace._hadoop_path(spark, path)
    if fs.exists(p) and not fs.getFileStatus(p).isDirectory():
        # A file stream source lists a folder; one file is read as a one-match pattern.
        parent, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("basePath", parent).parquet(f"{parent}/{name[:-1]}[{name[-1]}]")
    return reader.parquet(path)


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query and raise its error, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def append_to_table(df: DataFrame, table: str, checkpoint: str, once: bool = True):
    """Append a streaming DataFrame to a Parquet table with Spark's exactly-once file sink."""
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start(table)


def upsert_changes(df: DataFrame, table: KeyedTable, checkpoint: str, once: bool = True):
    """Write each micro-batch's new or updated groups into ``table``, which keeps one row per key."""
    def write(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, str(batch_id))

    writer = (df.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start()


def write_batches(df: DataFrame, folder: str, checkpoint: str, once: bool = True,
                  prepare: Callable[[DataFrame], DataFrame] | None = None):
    """Write each micro-batch's rows to ``folder/stream_batch=<id>``.

    Overwriting the batch's own folder makes a replayed batch idempotent.
    ``prepare`` may transform the batch with any batch operation first.
    The micro-batch is kept in memory while ``prepare`` runs, since a batch step
    may read it more than once.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            out = prepare(batch) if prepare is not None else batch
            out.write.mode("overwrite").parquet(f"{folder}/{BATCH}={batch_id}")
        finally:
            batch.unpersist()

    writer = (df.writeStream.outputMode("append").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start()


def read_batches(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """All rows written by ``write_batches`` (empty if none yet)."""
    if not workspace.path_exists(spark, folder):
        return spark.createDataFrame([], schema)
    with_batch = T.StructType([*schema.fields, T.StructField(BATCH, T.LongType(), True)])
    return spark.read.schema(with_batch).parquet(folder)
