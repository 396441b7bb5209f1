"""Scans of the raw inputs.

Every reader takes an explicit location and applies a declared schema, so no
job is spent on inference and Parquet column pruning and filter push-down reach
the files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from contrail import schemas


def scan_parquet(spark: SparkSession, path: str | Sequence[str],
                 schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet file, directory or glob (or several)."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    paths = [path] if isinstance(path, str) else list(path)
    return reader.parquet(*paths)


# Stands for a field with nothing between its separators while text is parsed; a quoted
# empty field is empty text.
_NO_FIELD = "\ue000no field\ue000"


def scan_csv(spark: SparkSession, path: str, sep: str = ",", header: bool = True,
             schema: T.StructType | None = None, multi_line: bool = False) -> DataFrame:
    """Read delimited text with a header row; quotation marks inside text are doubled.

    Give ``schema`` in production: without it Spark runs an extra job over the
    data to infer types.  ``multi_line`` allows line breaks inside quoted text, but
    then each file is read by one task, so keep it for small tables.
    """
    reader = (spark.read.option("header", header).option("sep", sep).option("escape", '"')
              .option("nullValue", _NO_FIELD).option("emptyValue", "").option("multiLine", multi_line))
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the four raw inputs, ``<folder>/<name>.parquet``, with its schema."""
    return scan_parquet(spark, f"{folder.rstrip('/')}/{name}.parquet", schemas.RAW[name])


def read_flights(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "flights")


def read_weather(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "weather")


def read_airports(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "airports")


def read_time_zones(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "time_zones")
