"""Writing tables: plain sinks, fixed file counts and resumable stages."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from contrail import workspace

# Most rows in a file that is still to be merged.
PART_ROWS = 100_000


def sink_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace the Parquet dataset at ``path`` with ``df``, compressed with Zstandard to write less."""
    writer = df.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def sink_parquet_files(df: DataFrame, path: str, n_files: int) -> None:
    """Replace the dataset at ``path`` with exactly ``n_files`` Parquet files.

    The rows are first written as the tasks hold them, so everything upstream keeps
    its parallelism; those files are then merged in ``n_files`` groups.  That moves
    compressed columns instead of shuffling every row once more.  Only a small table,
    with fewer files than that, is dealt out anew.
    """
    spark = df.sparkSession
    parts = f"{workspace.checkpoint_root(spark)}/contrail/parts-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").option("maxRecordsPerFile", PART_ROWS).parquet(parts)
    reader = spark.read.schema(df.schema)
    names = sorted(f.rsplit("/", 1)[1] for f in reader.parquet(parts).inputFiles())
    merged = len(names) >= n_files
    if merged:
        groups = [[f"{parts}/{name}" for name in names[i::n_files]] for i in range(n_files)]
        sink_parquet(reduce(DataFrame.union, [reader.parquet(*group) for group in groups]).coalesce(n_files), path)
        # A piece of a large file may hold no row and then leaves no file.
        merged = len(reader.parquet(path).inputFiles()) == n_files
    if not merged:
        sink_parquet(reader.parquet(parts).repartition(n_files), path)
    workspace.remove_folder(spark, parts)


def sink_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as comma-separated text with a header line, in the form ``scan_csv`` reads.

    NULL is an empty field and empty text a quoted one; spaces are kept.
    """
    (df.write.option("header", True).option("escape", '"').option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def stage_table(df: DataFrame, path: str, n_files: int | None = None) -> DataFrame:
    """Write ``df`` as a stage and continue from the written copy.

    A stage already committed at ``path`` (``_SUCCESS`` present) is reused
    without recomputing ``df``, so a stopped build resumes from its last finished
    stage.  Reading the written copy back also cuts the lineage: later stages do
    not re-run this one if an executor is lost.
    """
    spark = df.sparkSession
    if not workspace.is_finished(spark, path):
        if n_files is None:
            sink_parquet(df, path)
        else:
            sink_parquet_files(df, path, n_files)
    return spark.read.schema(df.schema).parquet(path)
