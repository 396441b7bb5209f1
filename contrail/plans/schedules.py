"""Reports on the flight schedule: aircraft rotations, scheduled duration and times in UTC."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions import hhmm_timestamp, minutes_to_hours
from contrail.operators.geo import assign_timezone
from contrail.operators.joins import broadcast_if_small, join_dimension_roles
from contrail.operators.profile import rate_by
from contrail.operators.relational import dedupe_by_key, filter_completed
from contrail.plans.cleaning import CLEAN_FLIGHTS_SQL


def delay_rate_by_aircraft_rotation_position(flights: DataFrame) -> DataFrame:
    """Legs and departure delay rate by the leg's position in its aircraft's day.

    Copies of a leg count once.  Legs without a tail number have no position and
    form one row; they stay out of the ranking, whose groups are one aircraft's day.
    """
    columns = ["FLIGHT_ID", "TAIL_NUM", "FL_DATE", "CRS_DEP_TIMESTAMP", "DEP_DEL15"]
    legs = dedupe_by_key(flights.select(*columns), ["FLIGHT_ID"], [F.col(c) for c in columns[1:]])
    day = Window.partitionBy("TAIL_NUM", "FL_DATE").orderBy(
        F.col("CRS_DEP_TIMESTAMP").asc_nulls_first(), "FLIGHT_ID")
    known = legs.where("TAIL_NUM IS NOT NULL").select(F.row_number().over(day).alias("POSITION"), "DEP_DEL15")
    unknown = legs.where("TAIL_NUM IS NULL").select(F.lit(None).cast("int").alias("POSITION"), "DEP_DEL15")
    return rate_by(known.unionByName(unknown), ["POSITION"], {"DEP_DELAY_RATE": "DEP_DEL15"}, count_as="FLIGHTS")


def delay_rate_by_scheduled_duration(raw_flights: DataFrame) -> DataFrame:
    """Flown legs and both delay rates by scheduled flight time in whole hours."""
    legs = filter_completed(raw_flights).select(
        minutes_to_hours("CRS_ELAPSED_TIME").alias("DURATION_HOURS"), "DEP_DEL15", "ARR_DEL15")
    return rate_by(legs, ["DURATION_HOURS"], {"DEP_DELAY_RATE": "DEP_DEL15", "ARR_DELAY_RATE": "ARR_DEL15"},
                   count_as="FLIGHTS")


def scheduled_departure(date: Column, hhmm: Column) -> Column:
    """Wall-clock departure; 2400 is the midnight that ends the day, an impossible time NULL."""
    return F.when(hhmm == 2400, hhmm_timestamp(F.date_add(date, 1), F.lit(0))).otherwise(hhmm_timestamp(date, hhmm))


def scheduled_times_in_utc(raw_flights: DataFrame, airports: DataFrame, zones: DataFrame) -> DataFrame:
    """Each leg's scheduled departure and arrival as UTC instants, and its local arrival.

    ``airports`` holds one point per airport.  Arrival is departure plus the
    scheduled minutes, so overnight flights and clock changes come out right.  A
    local time that a clock change skips or repeats takes the offset before the change.
    """
    columns = ["FLIGHT_ID", "ORIGIN", "DEST", "FL_DATE", "CRS_DEP_TIME", "CRS_ELAPSED_TIME"]
    legs = dedupe_by_key(raw_flights.select(*columns), ["FLIGHT_ID"], [F.col(c) for c in columns[1:]])
    zoned = airports.join(assign_timezone(airports, zones), ["LATITUDE", "LONGITUDE"]).select("AIRPORT", "ZONE")
    legs = join_dimension_roles(legs, broadcast_if_small(zoned), "AIRPORT", {
        "ORIGIN": {"ZONE": "ORIGIN_ZONE"}, "DEST": {"ZONE": "DEST_ZONE"}})
    utc = F.lit("UTC")
    local = scheduled_departure(F.col("FL_DATE").try_cast("date"), F.col("CRS_DEP_TIME"))
    timed = legs.withColumn("DEP_UTC", F.convert_timezone(F.col("ORIGIN_ZONE"), utc, local)).withColumn(
        "ARR_UTC", F.col("DEP_UTC") + F.make_dt_interval(mins=F.col("CRS_ELAPSED_TIME").cast("int")))
    return timed.select("FLIGHT_ID", "ORIGIN_ZONE", "DEST_ZONE", "DEP_UTC", "ARR_UTC",
                        F.convert_timezone(utc, F.col("DEST_ZONE"), F.col("ARR_UTC")).alias("ARR_LOCAL"))


# The reports in DuckDB SQL over the raw tables, used by the tests.
DELAY_RATE_BY_AIRCRAFT_ROTATION_POSITION_SQL = f"""
WITH legs AS (SELECT DISTINCT FLIGHT_ID, TAIL_NUM, FL_DATE, CRS_DEP_TIMESTAMP, DEP_DEL15 FROM ({CLEAN_FLIGHTS_SQL})),
placed AS (
  SELECT DEP_DEL15, CASE WHEN TAIL_NUM IS NOT NULL THEN row_number() OVER (
           PARTITION BY TAIL_NUM, FL_DATE ORDER BY CRS_DEP_TIMESTAMP NULLS FIRST, FLIGHT_ID) END AS POSITION
  FROM legs)
SELECT CAST(POSITION AS INTEGER) AS POSITION, count(*) AS FLIGHTS, avg(CAST(DEP_DEL15 AS DOUBLE)) AS DEP_DELAY_RATE
FROM placed GROUP BY POSITION"""

DELAY_RATE_BY_SCHEDULED_DURATION_SQL = """
SELECT CAST(floor(CRS_ELAPSED_TIME / 60 + 0.5) AS INTEGER) AS DURATION_HOURS, count(*) AS FLIGHTS,
       avg(DEP_DEL15) AS DEP_DELAY_RATE, avg(ARR_DEL15) AS ARR_DELAY_RATE
FROM flights WHERE CANCELLED = 0 AND DIVERTED = 0 GROUP BY 1"""
