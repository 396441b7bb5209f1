"""Weather reports as a stream: de-duplication, cleaning, station days, current conditions.

Each job reads the weather stream in stored order, keeps every row however
late it arrives, and can be stopped and restarted from its checkpoint folder
without losing or repeating rows.  ``once=True`` processes what is available
and stops (a scheduled run); ``once=False`` returns the running query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail import schemas
from contrail.functions import MEASURES, decode_columns, time_parts, trim_code, utc_to_local
from contrail.operators.geo import assign_timezone, check_zone_ids
from contrail.operators.joins import broadcast_if_small, saved, semi_join_matched_stations
from contrail.plans import cleaning
from contrail.sources.keyed_tables import KeyedTable
from contrail.sources.tables import scan_parquet
from contrail.streaming.ingest import (
    BATCH,
    append_to_table,
    read_batches,
    read_stream,
    run_to_end,
    upsert_changes,
    write_batches,
)

CONDITION_MEASURES = ["TMP_TEMP", "DEW_TEMP", "WND_SPEED", "VIS_DISTANCE"]


def dedupe_weather(spark: SparkSession, weather_path: str, run_dir: str,
                   files_per_trigger: int | None = None, once: bool = True):
    """Append each report once (by OBS_ID) to ``run_dir/table``; returns that table."""
    stream = read_stream(spark, weather_path, schemas.WEATHER, files_per_trigger)
    query = append_to_table(stream.dropDuplicates(["OBS_ID"]), f"{run_dir}/table",
                            f"{run_dir}/checkpoint", once)
    if not once:
        return query
    run_to_end(query)
    return spark.read.schema(schemas.WEATHER).parquet(f"{run_dir}/table")


def localise_batch(zones: DataFrame):
    """Batch step: decode, zone and localise one micro-batch of reduced reports."""
    def prepare(batch: DataFrame) -> DataFrame:
        decoded = decode_columns(
            batch.withColumn("CALL_SIGN", trim_code("CALL_SIGN")),
            ["OBS_ID", "STATION", "DATE", "LATITUDE", "LONGITUDE", "NAME", "REPORT_TYPE",
             "CALL_SIGN"])
        points = assign_timezone(batch, zones, "LATITUDE", "LONGITUDE", "ZONE")
        zoned = decoded.join(broadcast_if_small(points), ["LATITUDE", "LONGITUDE"], "left")
        local = utc_to_local("DATE", "ZONE")
        d, h, m = time_parts(local)
        return zoned.select(*cleaning.CLEAN_WEATHER_COLUMNS[:-4], local.alias("LOCAL_TIME"),
                            d.alias("DATE_PART"), h.alias("HOUR_PART"), m.alias("MINUTE_PART"))
    return prepare


def clean_weather_stream(spark: SparkSession, weather_path: str, airports: DataFrame,
                         flights: DataFrame, zones: DataFrame, run_dir: str,
                         files_per_trigger: int | None = None, once: bool = True):
    """Decoded, localised US routine reports, appended once each as they arrive.

    Every new report is decoded and given its zone and local time in its own
    micro-batch.  Those of the stations nearest the clean airports, among all positions
    received so far, are then appended to the clean table (see ``current_clean_weather``).
    """
    check_zone_ids(zones)
    stream = cleaning.reduce_weather(read_stream(spark, weather_path, schemas.WEATHER,
                                                 files_per_trigger))
    query = write_batches(stream.dropDuplicates(["OBS_ID"]), f"{run_dir}/reports",
                          f"{run_dir}/checkpoint", once, prepare=localise_batch(zones))
    if not once:
        return query
    run_to_end(query)
    return current_clean_weather(spark, run_dir, airports, flights)


def current_clean_weather(spark: SparkSession, run_dir: str, airports: DataFrame,
                          flights: DataFrame) -> DataFrame:
    """The clean weather table as of the reports received so far.

    Reports of micro-batches that are not in the table yet are appended to it.  When
    other stations become the nearest ones, a table for those is filled afresh.
    """
    reports = read_batches(spark, f"{run_dir}/reports", clean_weather_schema())
    matches = saved(cleaning.match_stations(cleaning.clean_airports(airports, flights), reports)
                    .select("STATION").where("STATION IS NOT NULL").distinct())
    stations = matches.agg(F.count("*"), F.sum(F.xxhash64("STATION").cast("decimal(38,0)"))).first()
    columns = T.StructType([*clean_weather_schema(), T.StructField(BATCH, T.LongType())])
    table = KeyedTable(spark, f"{run_dir}/clean-{stations[0]}-{stations[1]}", columns, [BATCH], F.col(BATCH).cast("string"))
    if BATCH in reports.columns:
        new = saved(reports.select(BATCH).distinct().exceptAll(table.read().select(BATCH).distinct()))
        if not new.isEmpty():
            rows = semi_join_matched_stations(reports.join(F.broadcast(new), BATCH), "STATION", matches, "STATION")
            table.replace(rows, new, str(new.agg(F.max(BATCH)).first()[0]))
    return table.read().drop(BATCH)


def clean_weather_schema():
    kinds = {"OBS_ID": T.LongType(), "DATE": T.TimestampNTZType(), "LATITUDE": T.DoubleType(),
             "LONGITUDE": T.DoubleType(), "LOCAL_TIME": T.TimestampNTZType(),
             "DATE_PART": T.DateType(), "HOUR_PART": T.IntegerType(),
             "MINUTE_PART": T.IntegerType()}
    kinds.update({m.name: T.IntegerType() if m.kind == "int" else T.StringType()
                  for m in MEASURES})
    return T.StructType([T.StructField(c, kinds.get(c, T.StringType()), True)
                         for c in cleaning.CLEAN_WEATHER_COLUMNS])


def station_daily_reports(spark: SparkSession, weather_path: str, run_dir: str,
                          files_per_trigger: int | None = None, once: bool = True):
    """Running per-(station, UTC day) counts of reports and routine reports, latest time.

    Repeated deliveries are dropped first; a late report updates its own day.
    Each micro-batch replaces the groups it changed in a table partitioned by month.
    """
    stream = read_stream(spark, weather_path, schemas.WEATHER, files_per_trigger)
    counts = (stream.dropDuplicates(["OBS_ID"])
              .groupBy("STATION", F.to_date("DATE").alias("DAY"))
              .agg(F.count(F.lit(1)).alias("REPORTS"),
                   F.count_if(F.col("REPORT_TYPE").contains("FM-15")).alias("ROUTINE"),
                   F.max("DATE").alias("LATEST")))
    query = upsert_changes(counts, station_days(spark, run_dir), f"{run_dir}/checkpoint", once)
    if not once:
        return query
    run_to_end(query)
    return station_days(spark, run_dir).read()


def station_days(spark: SparkSession, run_dir: str) -> KeyedTable:
    """The table that ``station_daily_reports`` keeps: one row per station and UTC day."""
    schema = T.StructType([T.StructField("STATION", T.StringType()),
                           T.StructField("DAY", T.DateType()),
                           T.StructField("REPORTS", T.LongType()),
                           T.StructField("ROUTINE", T.LongType()),
                           T.StructField("LATEST", T.TimestampNTZType())])
    return KeyedTable(spark, f"{run_dir}/table", schema, ["STATION", "DAY"], F.date_format("DAY", "yyyy-MM"))


def latest_station_conditions(spark: SparkSession, weather_path: str, run_dir: str,
                              files_per_trigger: int | None = None, once: bool = True):
    """Each US station's newest routine report (greatest DATE, then OBS_ID), upserted.

    The running maximum is the aggregation state, so a late report never
    replaces a newer one and a repeated delivery changes nothing.
    """
    stream = cleaning.reduce_weather(read_stream(spark, weather_path, schemas.WEATHER,
                                                 files_per_trigger))
    specs = [m for m in MEASURES if m.name in CONDITION_MEASURES]
    newest = (decode_columns(stream, ["STATION", "OBS_ID", "DATE"], specs)
              .groupBy("STATION")
              .agg(F.max_by(F.struct("OBS_ID", "DATE", *CONDITION_MEASURES),
                            F.struct("DATE", "OBS_ID")).alias("_r"))
              .select("STATION", *[F.col(f"_r.{c}").alias(c)
                                   for c in ["OBS_ID", "DATE", *CONDITION_MEASURES]]))
    query = upsert_changes(newest, station_conditions(spark, run_dir), f"{run_dir}/checkpoint", once)
    if not once:
        return query
    run_to_end(query)
    return station_conditions(spark, run_dir).read()


def station_conditions(spark: SparkSession, run_dir: str) -> KeyedTable:
    """The table that ``latest_station_conditions`` keeps: one row per station."""
    schema = T.StructType([T.StructField("STATION", T.StringType()),
                           T.StructField("OBS_ID", T.LongType()),
                           T.StructField("DATE", T.TimestampNTZType()),
                           *[T.StructField(c, T.IntegerType()) for c in CONDITION_MEASURES]])
    return KeyedTable(spark, f"{run_dir}/table", schema, ["STATION"], F.pmod(F.xxhash64("STATION"), F.lit(16)).cast("string"))


def static_tables(spark: SparkSession, airports_path: str, flights_path: str, zones_path: str):
    """The fixed inputs of the cleaning stream, read whole with declared schemas."""
    return (scan_parquet(spark, airports_path, schemas.AIRPORTS),
            scan_parquet(spark, flights_path, schemas.FLIGHTS),
            scan_parquet(spark, zones_path, schemas.TIME_ZONES))
