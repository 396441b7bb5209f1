"""The point-in-time join: each flight with its origin's weather two hours before departure."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions import minute_timestamp, prediction_cutoff
from contrail.operators.joins import asof_join, broadcast_if_small, join_dimension_roles
from contrail.operators.windows import SLICE_ROWS
from contrail.plans.cleaning import CLEAN_FLIGHT_COLUMNS, MEASURE_COLUMNS

JOINED_COLUMNS = [
    *CLEAN_FLIGHT_COLUMNS, "ORIGIN_LATITUDE", "ORIGIN_LONGITUDE", "DEST_LATITUDE",
    "DEST_LONGITUDE", "WEATHER_STATION", "CUTOFF", "OBS_ID", "REPORT_TIME", *MEASURE_COLUMNS,
]

# Hours between the prediction and the scheduled departure.
LEAD_HOURS = 2


def report_time(reports: DataFrame) -> DataFrame:
    """Add ``REPORT_TIME``: the local report minute, seconds dropped."""
    return reports.withColumn("REPORT_TIME",
                              minute_timestamp("DATE_PART", "HOUR_PART", "MINUTE_PART"))


COORDINATES = {"ORIGIN": {"LATITUDE": "ORIGIN_LATITUDE", "LONGITUDE": "ORIGIN_LONGITUDE"},
               "DEST": {"LATITUDE": "DEST_LATITUDE", "LONGITUDE": "DEST_LONGITUDE"}}


def airport_places(airports: DataFrame, matches: DataFrame) -> DataFrame:
    """Coordinates and station per used airport, a small table that is broadcast after a size check."""
    return broadcast_if_small(airports.select("AIRPORT", "LATITUDE", "LONGITUDE")
                              .join(matches.select("AIRPORT", "STATION"), "AIRPORT", "left"))


def add_cutoff(flights: DataFrame, places: DataFrame) -> DataFrame:
    """Clean flights with the origin's WEATHER_STATION and the CUTOFF."""
    return (join_dimension_roles(flights, places, "AIRPORT", {"ORIGIN": {"STATION": "WEATHER_STATION"}})
            .withColumn("CUTOFF", prediction_cutoff("CRS_DEP_TIMESTAMP", LEAD_HOURS)))


def place_flights(flights: DataFrame, airports: DataFrame, matches: DataFrame) -> DataFrame:
    """Clean flights with both airports' coordinates, the origin's WEATHER_STATION and the CUTOFF."""
    places = airport_places(airports, matches)
    return join_dimension_roles(add_cutoff(flights, places), places, "AIRPORT", COORDINATES)


REPORT_COLUMNS = ["OBS_ID", "REPORT_TIME", *MEASURE_COLUMNS]


def flights_with_weather(flights: DataFrame, airports: DataFrame, matches: DataFrame,
                         reports: DataFrame, open_ended: bool = False,
                         bucket_rows: int = SLICE_ROWS) -> DataFrame:
    """One row per clean flight with the origin's last report before the cutoff.

    ``flights`` is clean_flights, ``airports`` clean_airports, ``matches`` the
    airport-to-station table and ``reports`` clean_weather.
    The weather side is matched by ``asof_join`` on (station, local report
    minute) against the cutoff, both local wall-clock values compared as stored;
    each station's series is sorted in time slices of about ``bucket_rows`` rows.
    """
    places = airport_places(airports, matches)
    joined = asof_join(add_cutoff(flights, places), report_time(reports), "WEATHER_STATION", "STATION",
                       "CUTOFF", "REPORT_TIME", "OBS_ID", REPORT_COLUMNS, open_ended=open_ended, bucket_rows=bucket_rows)
    # Coordinates are looked up last, so that they are not shuffled.
    return join_dimension_roles(joined, places, "AIRPORT", COORDINATES).select(*JOINED_COLUMNS)


def matched_age_minutes(joined: DataFrame) -> F.Column:
    """Age of the matched report at the cutoff, in whole minutes (NULL when unmatched)."""
    return F.timestamp_diff("MINUTE", F.col("REPORT_TIME"), F.col("CUTOFF"))


# DuckDB SQL of the join, written the direct way: each report is valid from its
# minute until one second before the station's next report, and a flight takes
# the report whose interval holds its cutoff.
def flights_with_weather_ctes(open_ended: bool = False) -> str:
    """CTEs of the whole build ending in ``flights_with_weather``."""
    from contrail.plans.cleaning import BUILD_CTES

    measures = ", ".join(f"v.{m}" for m in MEASURE_COLUMNS)
    upper = ("(v.next_start IS NULL OR epoch(p.CUTOFF) <= v.next_start - 1)" if open_ended
             else "epoch(p.CUTOFF) <= v.next_start - 1")
    return f"""{BUILD_CTES},
airport_dim AS (
  SELECT a.AIRPORT, a.LATITUDE, a.LONGITUDE, m.STATION
  FROM clean_airports a LEFT JOIN match_stations m ON m.AIRPORT = a.AIRPORT),
placed AS (
  SELECT f.*, o.LATITUDE AS ORIGIN_LATITUDE, o.LONGITUDE AS ORIGIN_LONGITUDE,
         d.LATITUDE AS DEST_LATITUDE, d.LONGITUDE AS DEST_LONGITUDE,
         o.STATION AS WEATHER_STATION, f.CRS_DEP_TIMESTAMP - INTERVAL 2 HOUR AS CUTOFF
  FROM clean_flights f
  LEFT JOIN airport_dim o ON o.AIRPORT = f.ORIGIN
  LEFT JOIN airport_dim d ON d.AIRPORT = f.DEST),
timed AS (
  SELECT *, make_timestamp(year(DATE_PART), month(DATE_PART), day(DATE_PART),
                           HOUR_PART, MINUTE_PART, 0) AS REPORT_TIME
  FROM clean_weather WHERE DATE_PART IS NOT NULL),
valid AS (
  SELECT *, epoch(REPORT_TIME) AS start_s,
         lead(epoch(REPORT_TIME)) OVER (PARTITION BY STATION ORDER BY REPORT_TIME, OBS_ID)
           AS next_start
  FROM timed),
flights_with_weather AS (
  SELECT p.*, v.OBS_ID, v.REPORT_TIME, {measures}
  FROM placed p
  LEFT JOIN valid v
    ON v.STATION = p.WEATHER_STATION AND v.start_s <= epoch(p.CUTOFF) AND {upper})"""


FLIGHTS_WITH_WEATHER_SQL = f"WITH {flights_with_weather_ctes()}\nSELECT * FROM flights_with_weather"

FLIGHTS_WITH_WEATHER_OPEN_ENDED_SQL = (f"WITH {flights_with_weather_ctes(open_ended=True)}\n"
                                       "SELECT * FROM flights_with_weather")
