"""Flights as a stream: running origin-hour delay counts and the point-in-time join."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail import schemas, workspace
from contrail.functions import hhmm_hour
from contrail.operators.geo import check_zone_ids
from contrail.operators.joins import semi_join_matched_stations
from contrail.operators.relational import filter_completed
from contrail.plans import cleaning
from contrail.plans.build import FlightWeatherBuild
from contrail.plans.joined import place_flights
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
from contrail.streaming.joined_slices import JoinedSlices
from contrail.streaming.weather import clean_weather_schema, localise_batch

ORIGIN_HOUR_SCHEMA = T.StructType([
    T.StructField("ORIGIN", T.StringType()), T.StructField("FL_DATE", T.DateType()),
    T.StructField("CRS_DEP_TIME_HOUR", T.IntegerType()), T.StructField("FLIGHTS", T.LongType()),
    T.StructField("LABELLED", T.LongType()), T.StructField("DELAYED", T.LongType())])


def hourly_origin_delays(spark: SparkSession, flights_path: str, run_dir: str,
                         files_per_trigger: int | None = None, once: bool = True):
    """Running counts of flown, labelled and delayed departures per (origin, date, hour).

    Repeated deliveries are dropped (by FLIGHT_ID) before counting; a late leg
    updates its own group.  Each micro-batch replaces the groups it changed in a table
    partitioned by month.
    """
    stream = filter_completed(read_stream(spark, flights_path, schemas.FLIGHTS,
                                          files_per_trigger))
    counts = (stream.dropDuplicates(["FLIGHT_ID"])
              .groupBy("ORIGIN", F.try_to_date("FL_DATE", "yyyy-MM-dd").alias("FL_DATE"),
                       hhmm_hour("CRS_DEP_TIME").alias("CRS_DEP_TIME_HOUR"))
              .agg(F.count(F.lit(1)).alias("FLIGHTS"), F.count("DEP_DEL15").alias("LABELLED"),
                   F.count_if(F.col("DEP_DEL15") == F.lit(1.0)).alias("DELAYED")))
    query = upsert_changes(counts, origin_hours(spark, run_dir), f"{run_dir}/checkpoint", once)
    if not once:
        return query
    run_to_end(query)
    return origin_hours(spark, run_dir).read()


def origin_hours(spark: SparkSession, run_dir: str) -> KeyedTable:
    """The table that ``hourly_origin_delays`` keeps: one row per origin, date and hour."""
    return KeyedTable(spark, f"{run_dir}/table", ORIGIN_HOUR_SCHEMA, ["ORIGIN", "FL_DATE", "CRS_DEP_TIME_HOUR"],
                      F.date_format("FL_DATE", "yyyy-MM"))


def ingest_once(spark: SparkSession, path: str, schema: T.StructType, key: str, run_dir: str,
                files_per_trigger: int | None = None) -> str:
    """Append each row of a stream once (by ``key``) to ``run_dir/table``; returns the table."""
    stream = read_stream(spark, path, schema, files_per_trigger)
    run_to_end(append_to_table(stream.dropDuplicates([key]), f"{run_dir}/table",
                               f"{run_dir}/checkpoint"))
    return f"{run_dir}/table"


def flights_with_weather_stream(spark: SparkSession, flights_path: str, weather_path: str,
                                airports_path: str, zones_path: str, run_dir: str,
                                files_per_trigger: int | None = None) -> DataFrame:
    """The point-in-time join over flights and weather that arrive as streams.

    Flights are ingested once per FLIGHT_ID with an exactly-once file sink.  Each
    US routine report is decoded, given its zone and local time once, in the
    micro-batch that brings it (as in the clean-weather stream); when the zones
    change, the reports are read again.  Station matching and the previous-leg flags
    are redone whenever any input has changed, and the join only where its inputs have
    (see ``streaming.joined_slices``).  Every flight so reflects the latest reports and
    airports, and an unchanged input changes nothing.
    """
    zones = scan_parquet(spark, zones_path, schemas.TIME_ZONES)
    check_zone_ids(zones)
    flights = ingest_once(spark, flights_path, schemas.FLIGHTS, "FLIGHT_ID",
                          f"{run_dir}/flights", files_per_trigger)
    zoned = f"{run_dir}/weather-{_short(workspace.input_state(spark, zones_path))}"
    reports = cleaning.reduce_weather(read_stream(spark, weather_path, schemas.WEATHER,
                                                  files_per_trigger))
    run_to_end(write_batches(reports.dropDuplicates(["OBS_ID"]), f"{zoned}/reports",
                             f"{zoned}/checkpoint", prepare=localise_batch(zones)))
    decoded = read_batches(spark, f"{zoned}/reports", clean_weather_schema()).drop(BATCH)
    version = _short(workspace.input_state(spark, f"{run_dir}/flights/table", f"{zoned}/reports", airports_path))
    build = FlightWeatherBuild(spark, {"flights": flights, "weather": weather_path,
                                       "airports": airports_path, "time_zones": zones_path},
                               stage_dir=f"{run_dir}/stages-{version}", decoded_reports=decoded)
    matches = build.match_stations()
    slices = JoinedSlices(spark, f"{run_dir}/joined")
    slices.refresh(place_flights(build.clean_flights(), build.clean_airports(), matches),
                   semi_join_matched_stations(decoded, "STATION", matches, "STATION"), version)
    return slices.read()


def _short(text: str) -> str:
    return hashlib.sha1(text.encode()).hexdigest()[:16]


# DuckDB SQL of the final stream results over the raw views: the batch results over
# the inputs with repeated deliveries removed (repeats are identical rows).
def _once(sql: str) -> str:
    """Read ``flights`` and ``weather`` once per key inside ``sql``."""
    return ("WITH flights_once AS (SELECT DISTINCT * FROM flights),\n"
            "weather_once AS (SELECT DISTINCT * FROM weather),\n"
            + re.sub(r"FROM weather\b", "FROM weather_once",
                     re.sub(r"FROM flights\b", "FROM flights_once", sql.removeprefix("WITH "))))


def _stream_sql():
    from contrail.plans import cleaning, joined

    return (_once(joined.FLIGHTS_WITH_WEATHER_SQL), _once(cleaning.CLEAN_WEATHER_SQL))


STREAM_FLIGHTS_WITH_WEATHER_SQL, STREAM_CLEAN_WEATHER_SQL = _stream_sql()

STREAM_DEDUPE_WEATHER_SQL = "SELECT DISTINCT * FROM weather"

STREAM_STATION_DAILY_REPORTS_SQL = """SELECT STATION, CAST(DATE AS DATE) AS DAY, count(*) AS REPORTS,
       count(*) FILTER (WHERE REPORT_TYPE LIKE '%FM-15%') AS ROUTINE, max(DATE) AS LATEST
FROM (SELECT DISTINCT * FROM weather) GROUP BY STATION, CAST(DATE AS DATE)"""

STREAM_HOURLY_ORIGIN_DELAYS_SQL = """SELECT ORIGIN, TRY_STRPTIME(FL_DATE, '%Y-%m-%d')::DATE AS FL_DATE,
       CAST((CRS_DEP_TIME + 50) // 100 AS INTEGER) AS CRS_DEP_TIME_HOUR, count(*) AS FLIGHTS,
       count(DEP_DEL15) AS LABELLED, count(*) FILTER (WHERE DEP_DEL15 = 1) AS DELAYED
FROM (SELECT DISTINCT * FROM flights) WHERE CANCELLED <> 1 AND DIVERTED <> 1
GROUP BY ORIGIN, TRY_STRPTIME(FL_DATE, '%Y-%m-%d')::DATE, CAST((CRS_DEP_TIME + 50) // 100 AS INTEGER)"""


def _conditions_sql() -> str:
    from contrail.functions import MEASURES
    from contrail.plans.cleaning import REDUCE_WEATHER_CTE, _decode_sql
    from contrail.streaming.weather import CONDITION_MEASURES

    decoded = ", ".join(_decode_sql(m) for m in MEASURES if m.name in CONDITION_MEASURES)
    return f"""WITH {REDUCE_WEATHER_CTE},
ranked AS (SELECT *, row_number() OVER (PARTITION BY STATION ORDER BY DATE DESC, OBS_ID DESC) AS rn
           FROM reduce_weather)
SELECT STATION, OBS_ID, DATE, {", ".join(CONDITION_MEASURES)}
FROM (SELECT STATION, OBS_ID, DATE, {decoded} FROM ranked WHERE rn = 1)"""


STREAM_LATEST_STATION_CONDITIONS_SQL = _conditions_sql()
