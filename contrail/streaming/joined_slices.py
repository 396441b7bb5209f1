"""The joined flight and weather table, kept up to date slice by slice.

A slice is one station's month.  What its flights match depends on four things: the
flights, the station's reports of the month, the last report before it, and whether
any report follows it.  A digest of these is stored per slice; a refresh joins only
slices whose digest has changed and replaces their rows in the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.operators.joins import asof_join, saved
from contrail.operators.windows import SLICE_ROWS
from contrail.plans.joined import JOINED_COLUMNS, REPORT_COLUMNS, report_time
from contrail.sources.keyed_tables import KeyedTable

SLICE = "SLICE"
SLICE_KEYS = ["WEATHER_STATION", SLICE]
STATE_SCHEMA = T.StructType([T.StructField("WEATHER_STATION", T.StringType()), T.StructField(SLICE, T.StringType()),
                             T.StructField("DIGEST", T.StringType())])


def _digest(df: DataFrame) -> Column:
    """The same for the same rows in any order; differs when a row is added, changed or repeated."""
    return F.sum(F.xxhash64(*map(F.col, df.columns)).cast("decimal(38,0)"))


def slice_states(flights: DataFrame, reports: DataFrame) -> DataFrame:
    """Per slice with flights: its key, DIGEST, the last report before it (seed) and whether one follows (later).

    ``flights`` and ``reports`` carry the slice key.  Flights without a station or
    cutoff form slices without reports.  Both tables are reduced to a row per slice
    before anything is joined or sorted.
    """
    own = flights.groupBy(*SLICE_KEYS).agg(_digest(flights).alias("flights"), F.count("*").alias("n_flights"))
    report = F.struct(*REPORT_COLUMNS)
    months = reports.groupBy(*SLICE_KEYS).agg(_digest(reports).alias("reports"), F.count("*").alias("n_reports"),
                                              F.max_by(report, F.struct("REPORT_TIME", "OBS_ID")).alias("last"))
    both = own.unionByName(months, allowMissingColumns=True).groupBy(*SLICE_KEYS).agg(
        *(F.max(c).alias(c) for c in ("flights", "n_flights", "reports", "n_reports")),
        F.max_by("last", F.when(F.col("last").isNotNull(), 1)).alias("last"))
    order = Window.partitionBy("WEATHER_STATION").orderBy(SLICE)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(1, Window.unboundedFollowing)
    placed = F.col("WEATHER_STATION").isNotNull() & F.col(SLICE).isNotNull()
    linked = both.withColumns({"seed": F.when(placed, F.last("last", ignorenulls=True).over(before)),
                               "later": F.coalesce(placed & (F.sum("n_reports").over(after) > 0), F.lit(False))})
    parts = F.to_json(F.struct("flights", "n_flights", "reports", "n_reports", "seed", "later"))
    return linked.where("n_flights > 0").select(*SLICE_KEYS, F.md5(parts.cast("binary")).alias("DIGEST"), "seed", "later")


def _same_slice(df: DataFrame, slices: DataFrame) -> DataFrame:
    """``df`` with the columns of ``slices``, for the slices they share; NULL keys match."""
    renamed = slices.withColumnsRenamed({k: f"_{k}" for k in SLICE_KEYS})
    same = F.col(SLICE_KEYS[0]).eqNullSafe(F.col(f"_{SLICE_KEYS[0]}")) & F.col(SLICE).eqNullSafe(F.col(f"_{SLICE}"))
    return df.join(renamed, same).drop(*(f"_{k}" for k in SLICE_KEYS))


def join_slices(flights: DataFrame, reports: DataFrame, slices: DataFrame, bucket_rows: int = SLICE_ROWS) -> DataFrame:
    """The flights of ``slices`` (as from ``slice_states``) with their reports, in the joined table's columns and SLICE."""
    piece = F.when(F.col("WEATHER_STATION").isNotNull(), F.concat_ws(" ", *SLICE_KEYS))
    keys = slices.select(*SLICE_KEYS)
    wanted = _same_slice(flights, keys).withColumn("piece", piece)
    own = _same_slice(reports, keys).select(piece.alias("piece"), *REPORT_COLUMNS)
    seeds = slices.where("seed IS NOT NULL").select(piece.alias("piece"), "seed.*")
    # Stands for the reports that follow; no flight is that late.
    end = F.lit("9999-12-31").cast("timestamp_ntz").alias("REPORT_TIME")
    ends = slices.where("later").select(piece.alias("piece"), end)
    near = own.unionByName(seeds).unionByName(ends, allowMissingColumns=True)
    joined = asof_join(wanted, near, "piece", "piece", "CUTOFF", "REPORT_TIME", "OBS_ID", REPORT_COLUMNS, bucket_rows=bucket_rows)
    return joined.select(*JOINED_COLUMNS, SLICE)


class JoinedSlices:
    """The joined table and the digests of its slices, in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.states = KeyedTable(spark, f"{folder}/states", STATE_SCHEMA, SLICE_KEYS, F.substring(SLICE, 1, 4))

    def _table(self, schema: T.StructType) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/table", schema, SLICE_KEYS, F.col(SLICE))

    def refresh(self, flights: DataFrame, reports: DataFrame, change: str) -> int:
        """Brings the table in line with placed flights and decoded reports; returns how many slices it joined.

        ``change`` names the state of the inputs.  A run that stops half way is
        finished by the next one, since digests are stored last.
        """
        flights = flights.withColumn(SLICE, F.date_format("CUTOFF", "yyyy-MM"))
        timed = report_time(reports).where("STATION IS NOT NULL AND REPORT_TIME IS NOT NULL").select(
            F.col("STATION").alias("WEATHER_STATION"), F.date_format("REPORT_TIME", "yyyy-MM").alias(SLICE), *REPORT_COLUMNS)
        now = saved(slice_states(flights, timed))
        known = self.states.read()
        # A slice that is new, changed or gone.
        changed = saved(now.select(*STATE_SCHEMA.names).exceptAll(known).select(*SLICE_KEYS).union(
            known.exceptAll(now.select(*STATE_SCHEMA.names)).select(*SLICE_KEYS)).distinct())
        n = changed.count()
        rows = join_slices(flights, timed, _same_slice(now, changed))
        self.schema = rows.schema
        if n:
            name = f"{change}-{n}-{changed.agg(_digest(changed)).first()[0]}"
            self._table(rows.schema).replace(rows, changed, name)
            self.states.replace(_same_slice(now, changed), changed, name)
        return n

    def read(self) -> DataFrame:
        """The joined table as of the last refresh of this object."""
        return self._table(self.schema).read().drop(SLICE)
