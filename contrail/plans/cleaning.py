"""Cleaning stages: airports, flights, weather reduction, station matching, decoding.

Each stage is a pure ``DataFrame -> DataFrame`` function over raw or earlier
stage tables; ``contrail.plans.build`` wires them together and stages them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions import (
    MEASURES,
    block_hour,
    composite_key,
    decode_columns,
    hhmm_hour,
    hhmm_timestamp,
    time_parts,
    trim_code,
    utc_to_local,
)
from contrail.operators.geo import assign_timezone as zone_of_points
from contrail.operators.joins import (
    broadcast_if_small,
    nearest_join,
    semi_join_matched_stations,
    semi_join_used_keys,
)
from contrail.operators.relational import (
    dedupe_by_key,
    filter_completed,
    filter_country,
    filter_name_suffix,
    filter_report_type,
)
from contrail.operators.windows import SLICE_ROWS, neighbour_value

AIRPORT_COLUMNS = [
    "AIRPORT", "AIRPORT_SEQ_ID", "AIRPORT_ID", "DISPLAY_AIRPORT_NAME",
    "DISPLAY_AIRPORT_CITY_NAME_FULL", "AIRPORT_STATE_CODE", "AIRPORT_COUNTRY_CODE_ISO",
    "LATITUDE", "LONGITUDE", "AIRPORT_IS_LATEST",
]

CLEAN_FLIGHT_COLUMNS = [
    "FLIGHT_ID", "YEAR", "QUARTER", "MONTH", "DAY_OF_MONTH", "DAY_OF_WEEK", "FL_DATE",
    "OP_UNIQUE_CARRIER", "TAIL_NUM", "OP_CARRIER_FL_NUM", "ORIGIN", "ORIGIN_CITY_NAME",
    "ORIGIN_STATE_ABR", "DEST", "DEST_CITY_NAME", "DEST_STATE_ABR", "CRS_DEP_TIME",
    "CRS_DEP_TIME_HOUR", "DEP_TIME_HOUR", "DEP_DELAY_NEW", "DEP_TIME_BLK", "CRS_ARR_TIME",
    "CRS_ARR_TIME_HOUR", "ARR_TIME_HOUR", "ARR_DELAY_NEW", "ARR_TIME_BLK", "DISTANCE",
    "DISTANCE_GROUP", "DEP_DEL15", "ARR_DEL15", "ORIGIN_AIRPORT_ID", "DEST_AIRPORT_ID",
    "CRS_DEP_TIMESTAMP", "CRS_ARR_TIMESTAMP", "PR_ARR_DEL15",
]

REDUCED_WEATHER_COLUMNS = [
    "OBS_ID", "STATION", "DATE", "LATITUDE", "LONGITUDE", "NAME", "REPORT_TYPE", "CALL_SIGN",
    "WND", "CIG", "VIS", "TMP", "DEW", "SLP", "AA1", "AJ1", "AT1", "GA1", "IA1", "MA1",
]

MEASURE_COLUMNS = [m.name for m in MEASURES]

CLEAN_WEATHER_COLUMNS = [
    "OBS_ID", "STATION", "DATE", "LATITUDE", "LONGITUDE", "NAME", "REPORT_TYPE", "CALL_SIGN",
    *MEASURE_COLUMNS, "ZONE", "LOCAL_TIME", "DATE_PART", "HOUR_PART", "MINUTE_PART",
]


def clean_airports(airports: DataFrame, flights: DataFrame) -> DataFrame:
    """US airports, one point each (the lowest point id), used by some flight.

    A flight counts whether or not it was flown, and as origin or destination.
    """
    us = filter_country(airports, "AIRPORT_COUNTRY_CODE_ISO", "US")
    used = semi_join_used_keys(us, "AIRPORT", flights, ["ORIGIN", "DEST"])
    return dedupe_by_key(used, ["AIRPORT"], [F.col("AIRPORT_SEQ_ID")]).select(*AIRPORT_COLUMNS)


def flight_features(flights: DataFrame) -> DataFrame:
    """``leg_features`` of each flown leg."""
    return leg_features(filter_completed(flights))


def leg_features(flights: DataFrame, *keep: str) -> DataFrame:
    """Typed calendar and time features of each leg (before the previous-leg flag), and the columns ``keep``.

    Calendar fields become text because a column's type decides its role in the
    models: text is categorical.  Flags become ``'0.0'``/``'1.0'``.
    """
    fl_date = F.try_to_date(F.col("FL_DATE"), "yyyy-MM-dd")
    return flights.select(
        *keep,
        "FLIGHT_ID",
        *[F.col(c).cast("string").alias(c)
          for c in ("YEAR", "QUARTER", "MONTH", "DAY_OF_MONTH", "DAY_OF_WEEK")],
        fl_date.alias("FL_DATE"),
        "OP_UNIQUE_CARRIER", "TAIL_NUM",
        composite_key(["OP_CARRIER", "OP_CARRIER_FL_NUM"]).alias("OP_CARRIER_FL_NUM"),
        "ORIGIN", "ORIGIN_CITY_NAME", "ORIGIN_STATE_ABR",
        "DEST", "DEST_CITY_NAME", "DEST_STATE_ABR",
        "CRS_DEP_TIME",
        hhmm_hour("CRS_DEP_TIME").alias("CRS_DEP_TIME_HOUR"),
        block_hour("DEP_TIME_BLK").alias("DEP_TIME_HOUR"),
        "DEP_DELAY_NEW", "DEP_TIME_BLK",
        "CRS_ARR_TIME",
        hhmm_hour("CRS_ARR_TIME").alias("CRS_ARR_TIME_HOUR"),
        block_hour("ARR_TIME_BLK").alias("ARR_TIME_HOUR"),
        "ARR_DELAY_NEW", "ARR_TIME_BLK", "DISTANCE",
        F.col("DISTANCE_GROUP").cast("string").alias("DISTANCE_GROUP"),
        F.col("DEP_DEL15").cast("string").alias("DEP_DEL15"),
        F.col("ARR_DEL15").cast("string").alias("ARR_DEL15"),
        "ORIGIN_AIRPORT_ID", "DEST_AIRPORT_ID",
        hhmm_timestamp(fl_date, "CRS_DEP_TIME").alias("CRS_DEP_TIMESTAMP"),
        hhmm_timestamp(fl_date, "CRS_ARR_TIME").alias("CRS_ARR_TIMESTAMP"),
    )


# The order of an aircraft's legs; NULL departure times first, then the leg id.
LEG_ORDER = ["CRS_DEP_TIMESTAMP", "FLIGHT_ID"]


def previous_leg(legs: DataFrame, value, out: str, skip_nulls: bool = False) -> DataFrame:
    """``value`` of the aircraft's previous leg; legs with no tail are one chain.

    With ``skip_nulls``, legs whose ``value`` is NULL are passed over.

    Each chain is cut into time slices sized by its own leg count, so a busy
    chain (the legs with no tail number) is spread over many tasks.
    """
    return neighbour_value(legs, "TAIL_NUM", LEG_ORDER, value, out, "previous",
                           bucket_rows=SLICE_ROWS, skip_nulls=skip_nulls)


def clean_flights(flights: DataFrame) -> DataFrame:
    """Flown legs with typed features and the previous leg's arrival delay flag.

    The previous leg's flag is what was recorded for it, whether or not it had
    landed by prediction time; ``previous_leg_known_at_cutoff`` gives the masked
    form.
    """
    legs = flight_features(flights)
    return previous_leg(legs, F.col("ARR_DEL15"), "PR_ARR_DEL15").select(*CLEAN_FLIGHT_COLUMNS)


def reduce_weather(weather: DataFrame) -> DataFrame:
    """US routine hourly (``FM-15``) reports, narrowed to the columns later stages use."""
    us = filter_name_suffix(weather, "NAME", "US")
    return filter_report_type(us, "REPORT_TYPE", "FM-15").select(*REDUCED_WEATHER_COLUMNS)


def match_stations(airports: DataFrame, reports: DataFrame) -> DataFrame:
    """Each clean airport with its nearest report station (Euclidean, in degrees).

    Candidates are the distinct positions of ``reports``; one station may have
    several.  Ties go to the lowest station id.
    """
    nearest = nearest_join(airports.select("AIRPORT", "LATITUDE", "LONGITUDE"),
                           reports.select("STATION", "LATITUDE", "LONGITUDE"),
                           "AIRPORT", "STATION")
    return (airports.select("AIRPORT", "LATITUDE", "LONGITUDE")
            .join(nearest, "AIRPORT", "left")
            .select("AIRPORT", "LATITUDE", "LONGITUDE", "STATION", "DISTANCE_DEG"))


def decode_measures(reports: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns (default id, station and time) and the 13 decoded measures."""
    cols = keep if keep is not None else ["OBS_ID", "STATION", "DATE"]
    return decode_columns(reports, cols)


def station_zones(reports: DataFrame, zones: DataFrame) -> DataFrame:
    """Time zone of each distinct report position (NULL outside every zone)."""
    return zone_of_points(reports, zones, "LATITUDE", "LONGITUDE", "ZONE")


def clean_weather(reports: DataFrame, matches: DataFrame, zones_of_points: DataFrame
                  ) -> DataFrame:
    """Decoded, localised reports of the stations matched to airports.

    ``reports`` is the reduced weather table, ``matches`` the airport-to-station
    table and ``zones_of_points`` a staged ``station_zones`` table (it is
    broadcast after a size check).
    """
    kept = semi_join_matched_stations(reports, "STATION", matches, "STATION")
    decoded = decode_measures(kept, ["OBS_ID", "STATION", "DATE", "LATITUDE", "LONGITUDE",
                                     "NAME", "REPORT_TYPE", "CALL_SIGN"])
    zoned = decoded.join(broadcast_if_small(zones_of_points), ["LATITUDE", "LONGITUDE"], "left")
    local = utc_to_local("DATE", "ZONE")
    d, h, m = time_parts(local)
    return (zoned.withColumn("CALL_SIGN", trim_code("CALL_SIGN"))
            .select(*CLEAN_WEATHER_COLUMNS[:-4], local.alias("LOCAL_TIME"),
                    d.alias("DATE_PART"), h.alias("HOUR_PART"), m.alias("MINUTE_PART")))


# ---------------------------------------------------------------------------
# The same stages in DuckDB SQL over views named flights, weather, airports and
# time_zones: an independent statement of each result, used by the tests.
# ---------------------------------------------------------------------------

CLEAN_AIRPORTS_CTE = """clean_airports AS (
  SELECT AIRPORT, AIRPORT_SEQ_ID, AIRPORT_ID, DISPLAY_AIRPORT_NAME,
         DISPLAY_AIRPORT_CITY_NAME_FULL, AIRPORT_STATE_CODE, AIRPORT_COUNTRY_CODE_ISO,
         LATITUDE, LONGITUDE, AIRPORT_IS_LATEST
  FROM (SELECT *, row_number() OVER (PARTITION BY AIRPORT ORDER BY AIRPORT_SEQ_ID) AS rn
        FROM airports
        WHERE AIRPORT_COUNTRY_CODE_ISO = 'US'
          AND AIRPORT IN (SELECT ORIGIN FROM flights UNION SELECT DEST FROM flights))
  WHERE rn = 1)"""

CLEAN_FLIGHTS_CTE = """flown AS (
  SELECT *, TRY_STRPTIME(FL_DATE, '%Y-%m-%d')::DATE AS fl_day
  FROM flights WHERE CANCELLED <> 1 AND DIVERTED <> 1),
legs AS (
  SELECT FLIGHT_ID, CAST(YEAR AS VARCHAR) AS YEAR, CAST(QUARTER AS VARCHAR) AS QUARTER,
         CAST(MONTH AS VARCHAR) AS MONTH, CAST(DAY_OF_MONTH AS VARCHAR) AS DAY_OF_MONTH,
         CAST(DAY_OF_WEEK AS VARCHAR) AS DAY_OF_WEEK, fl_day AS FL_DATE,
         OP_UNIQUE_CARRIER, TAIL_NUM,
         OP_CARRIER || '_' || CAST(OP_CARRIER_FL_NUM AS VARCHAR) AS OP_CARRIER_FL_NUM,
         ORIGIN, ORIGIN_CITY_NAME, ORIGIN_STATE_ABR, DEST, DEST_CITY_NAME, DEST_STATE_ABR,
         CRS_DEP_TIME, CAST((CRS_DEP_TIME + 50) // 100 AS INTEGER) AS CRS_DEP_TIME_HOUR,
         TRY_CAST(substr(DEP_TIME_BLK, 1, 2) AS INTEGER) AS DEP_TIME_HOUR,
         DEP_DELAY_NEW, DEP_TIME_BLK,
         CRS_ARR_TIME, CAST((CRS_ARR_TIME + 50) // 100 AS INTEGER) AS CRS_ARR_TIME_HOUR,
         TRY_CAST(substr(ARR_TIME_BLK, 1, 2) AS INTEGER) AS ARR_TIME_HOUR,
         ARR_DELAY_NEW, ARR_TIME_BLK, DISTANCE,
         CAST(DISTANCE_GROUP AS VARCHAR) AS DISTANCE_GROUP,
         CAST(DEP_DEL15 AS VARCHAR) AS DEP_DEL15, CAST(ARR_DEL15 AS VARCHAR) AS ARR_DEL15,
         ORIGIN_AIRPORT_ID, DEST_AIRPORT_ID,
         CASE WHEN CRS_DEP_TIME // 100 BETWEEN 0 AND 23 AND CRS_DEP_TIME % 100 BETWEEN 0 AND 59
              THEN make_timestamp(year(fl_day), month(fl_day), day(fl_day),
                                  CRS_DEP_TIME // 100, CRS_DEP_TIME % 100, 0) END
           AS CRS_DEP_TIMESTAMP,
         CASE WHEN CRS_ARR_TIME // 100 BETWEEN 0 AND 23 AND CRS_ARR_TIME % 100 BETWEEN 0 AND 59
              THEN make_timestamp(year(fl_day), month(fl_day), day(fl_day),
                                  CRS_ARR_TIME // 100, CRS_ARR_TIME % 100, 0) END
           AS CRS_ARR_TIMESTAMP
  FROM flown),
clean_flights AS (
  SELECT *, lag(ARR_DEL15) OVER (PARTITION BY TAIL_NUM
                                 ORDER BY CRS_DEP_TIMESTAMP NULLS FIRST, FLIGHT_ID)
              AS PR_ARR_DEL15
  FROM legs)"""

REDUCE_WEATHER_CTE = """reduce_weather AS (
  SELECT OBS_ID, STATION, DATE, LATITUDE, LONGITUDE, NAME, REPORT_TYPE, CALL_SIGN,
         WND, CIG, VIS, TMP, DEW, SLP, AA1, AJ1, AT1, GA1, IA1, MA1
  FROM weather WHERE NAME LIKE '%US' AND REPORT_TYPE LIKE '%FM-15%')"""

MATCH_STATIONS_CTE = """station_points AS (
  SELECT DISTINCT STATION, LATITUDE, LONGITUDE FROM reduce_weather
  WHERE LATITUDE IS NOT NULL AND LONGITUDE IS NOT NULL),
ranked_points AS (
  SELECT a.AIRPORT, p.STATION,
         (a.LATITUDE - p.LATITUDE) * (a.LATITUDE - p.LATITUDE)
           + (a.LONGITUDE - p.LONGITUDE) * (a.LONGITUDE - p.LONGITUDE) AS d2,
         row_number() OVER (PARTITION BY a.AIRPORT
                            ORDER BY (a.LATITUDE - p.LATITUDE) * (a.LATITUDE - p.LATITUDE)
                                     + (a.LONGITUDE - p.LONGITUDE) * (a.LONGITUDE - p.LONGITUDE),
                                     p.STATION) AS rn
  FROM clean_airports a JOIN station_points p
    ON a.LATITUDE IS NOT NULL AND a.LONGITUDE IS NOT NULL),
match_stations AS (
  SELECT a.AIRPORT, a.LATITUDE, a.LONGITUDE, r.STATION, sqrt(r.d2) AS DISTANCE_DEG
  FROM clean_airports a LEFT JOIN ranked_points r ON r.AIRPORT = a.AIRPORT AND r.rn = 1)"""


def _decode_sql(m) -> str:
    src = m.source
    value = f"string_split({src}, ',')[{m.value_pos}]"
    masks = [f"{value} = ''"]
    if m.sentinels:
        masks.append(f"{value} IN ({', '.join(repr(s) for s in m.sentinels)})")
    if m.quality_pos is not None and m.rejected:
        quality = f"string_split({src}, ',')[{m.quality_pos}]"
        masks.append(f"{quality} IN ({', '.join(repr(s) for s in m.rejected)})")
    text = (f"CASE WHEN {src} IS NULL OR {src} = '' THEN NULL "
            f"WHEN {' OR '.join(masks)} THEN NULL ELSE {value} END")
    if m.kind == "int":
        return (f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') "
                f"THEN TRY_CAST({text} AS INTEGER) END AS {m.name}")
    return f"{text} AS {m.name}"


DECODED_MEASURES_SQL = ",\n         ".join(_decode_sql(m) for m in MEASURES)

ZONE_EDGES_CTE = """zone_vertices AS (
  SELECT zone_id, ring, unnest(range(1, len(ring) + 1)) AS i FROM time_zones
  WHERE len(ring) >= 3),
zone_edges AS (
  SELECT zone_id, ring[i].lon AS x1, ring[i].lat AS y1,
         ring[CASE WHEN i = len(ring) THEN 1 ELSE i + 1 END].lon AS x2,
         ring[CASE WHEN i = len(ring) THEN 1 ELSE i + 1 END].lat AS y2
  FROM zone_vertices)"""


def zones_of_points_cte(points_table: str) -> str:
    """CTE ``point_zones(LATITUDE, LONGITUDE, ZONE)`` over distinct positions of a table."""
    return f"""zone_points AS (
  SELECT DISTINCT LATITUDE AS y, LONGITUDE AS x FROM {points_table}
  WHERE LATITUDE IS NOT NULL AND LONGITUDE IS NOT NULL),
zone_hits AS (
  SELECT p.y, p.x, e.zone_id FROM zone_points p JOIN zone_edges e
    ON ((e.y1 > p.y) <> (e.y2 > p.y))
   AND p.x < e.x1 + ((p.y - e.y1) * (e.x2 - e.x1)) / (e.y2 - e.y1)
  GROUP BY p.y, p.x, e.zone_id HAVING count(*) % 2 = 1),
point_zones AS (
  SELECT p.y AS LATITUDE, p.x AS LONGITUDE, min(h.zone_id) AS ZONE
  FROM zone_points p LEFT JOIN zone_hits h ON h.y = p.y AND h.x = p.x
  GROUP BY p.y, p.x)"""


CLEAN_WEATHER_CTE = f"""{ZONE_EDGES_CTE},
{zones_of_points_cte("reduce_weather")},
clean_weather AS (
  SELECT r.OBS_ID, r.STATION, r.DATE, r.LATITUDE, r.LONGITUDE, r.NAME, r.REPORT_TYPE,
         trim(r.CALL_SIGN) AS CALL_SIGN,
         {DECODED_MEASURES_SQL},
         z.ZONE, timezone(z.ZONE, r.DATE AT TIME ZONE 'UTC') AS LOCAL_TIME,
         CAST(timezone(z.ZONE, r.DATE AT TIME ZONE 'UTC') AS DATE) AS DATE_PART,
         CAST(hour(timezone(z.ZONE, r.DATE AT TIME ZONE 'UTC')) AS INTEGER) AS HOUR_PART,
         CAST(minute(timezone(z.ZONE, r.DATE AT TIME ZONE 'UTC')) AS INTEGER) AS MINUTE_PART
  FROM reduce_weather r
  LEFT JOIN point_zones z ON z.LATITUDE = r.LATITUDE AND z.LONGITUDE = r.LONGITUDE
  WHERE r.STATION IN (SELECT STATION FROM match_stations WHERE STATION IS NOT NULL))"""

BUILD_CTES = ",\n".join([CLEAN_AIRPORTS_CTE, CLEAN_FLIGHTS_CTE, REDUCE_WEATHER_CTE,
                         MATCH_STATIONS_CTE, CLEAN_WEATHER_CTE])

CLEAN_AIRPORTS_SQL = f"WITH {CLEAN_AIRPORTS_CTE}\nSELECT * FROM clean_airports"

CLEAN_FLIGHTS_SQL = f"WITH {CLEAN_FLIGHTS_CTE}\nSELECT * FROM clean_flights"

REDUCE_WEATHER_SQL = f"WITH {REDUCE_WEATHER_CTE}\nSELECT * FROM reduce_weather"

MATCH_STATIONS_SQL = (f"WITH {CLEAN_AIRPORTS_CTE},\n{REDUCE_WEATHER_CTE},\n{MATCH_STATIONS_CTE}\n"
                      "SELECT * FROM match_stations")

DECODE_MEASURES_SQL = f"SELECT OBS_ID, STATION, DATE,\n         {DECODED_MEASURES_SQL}\nFROM weather"

ASSIGN_TIMEZONE_SQL = (f"WITH {ZONE_EDGES_CTE},\n{zones_of_points_cte('weather')}\n"
                       "SELECT * FROM point_zones")

CLEAN_WEATHER_SQL = f"WITH {BUILD_CTES}\nSELECT * FROM clean_weather"
