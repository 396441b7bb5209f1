"""Parquet tables whose groups of rows are replaced in place.

A change is first merged into a staging table and then copied over the partitions it
touches.  When a run stops half way, repeating the change finishes it: until the
staging table is complete the table is untouched, and from then on only the copy is
repeated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail import workspace

PART, LIVE, CHANGE = "part", "live", "change"


class KeyedTable:
    """A table in ``folder`` where all rows of a key are replaced together."""

    def __init__(self, spark: SparkSession, folder: str, schema: T.StructType, keys: Sequence[str], part: Column):
        """``part`` (text, from the key columns) names the partition a key lies in, such as its month."""
        self.spark, self.schema, self.keys = spark, schema, list(keys)
        self._rows, self._staged, self._new = f"{folder}/rows", f"{folder}/merging", f"{folder}/new"
        self._part = F.coalesce(part, F.lit("none"))
        self._stored = T.StructType([*(T.StructField(f.name, f.dataType) for f in schema), T.StructField(LIVE, T.BooleanType()),
                                     T.StructField(PART, T.StringType())])

    def _table(self) -> DataFrame:
        if not workspace.path_exists(self.spark, self._rows):
            return self.spark.createDataFrame([], self._stored)
        return self.spark.read.schema(self._stored).parquet(self._rows).where(LIVE)

    def read(self) -> DataFrame:
        """The rows as of the last change."""
        return self._table().select(*self.schema.names)

    def _is_staged(self, change: str) -> bool:
        if not workspace.is_finished(self.spark, self._staged):
            return False
        row = self.spark.read.parquet(self._staged).select(CHANGE).first()
        return row is not None and row[0] == change

    def replace(self, rows: DataFrame, groups: DataFrame, change: str) -> None:
        """Puts ``rows`` in the place of all rows whose key is in ``groups``.

        ``change`` names the change; repeating the latest one changes nothing.  Only
        partitions with such keys are read and written.
        """
        if not self._is_staged(change):
            groups = groups.select(*self.keys)
            touched = groups.select(self._part.alias("_part")).distinct()
            gone = groups.select(*(F.col(k).alias(f"_{i}") for i, k in enumerate(self.keys)))
            same = F.lit(True)
            for i, k in enumerate(self.keys):
                same = same & F.col(k).eqNullSafe(F.col(f"_{i}"))
            kept = self._table().join(touched, F.col(PART) == F.col("_part"), "left_semi").join(gone, same, "left_anti")
            new = rows.select(*self.schema.names, F.lit(True).alias(LIVE), self._part.alias(PART))
            # One row per partition that is not live, so that a partition can also lose all others.
            marks = touched.select(F.lit(False).alias(LIVE), F.col("_part").alias(PART))
            merged = kept.unionByName(new).unionByName(marks, allowMissingColumns=True)
            merged.withColumn(CHANGE, F.lit(change)).write.mode("overwrite").parquet(self._staged)
        staged = self.spark.read.parquet(self._staged).drop(CHANGE).hint("rebalance", PART)
        staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PART).parquet(self._rows)

    def upsert(self, rows: DataFrame, change: str) -> None:
        """Adds ``rows``, one per key; they replace the rows of the same keys.

        They are written down first, since they are read more than once.
        """
        rows.select(*self.schema.names).write.mode("overwrite").parquet(self._new)
        new = self.spark.read.schema(self.schema).parquet(self._new)
        self.replace(new, new, change)
