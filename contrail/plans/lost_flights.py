"""Where flights are lost between the raw table and labelled flights with weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.plans.joined import flights_with_weather_ctes

# In the order in which a row is asked about them.
REASONS = ["repeat", "cancelled", "diverted", "status_unknown", "label_unknown", "no_departure_time", "no_station",
           "no_report", "kept"]


def reasons_by_flight(flights: DataFrame, joined: DataFrame) -> DataFrame:
    """Every raw row with its REASON: the first of ``REASONS`` that applies.

    ``joined`` is the joined table of the same flights.  Copies of a leg share its
    FLIGHT_ID; rows without one are no copies.
    """
    found = joined.groupBy(F.col("FLIGHT_ID").alias("id")).agg(
        F.count("CRS_DEP_TIMESTAMP").alias("timed"), F.count("WEATHER_STATION").alias("placed"),
        F.count("OBS_ID").alias("reported"))
    copies = Window.partitionBy("FLIGHT_ID").orderBy("FL_DATE")
    known = flights.where("FLIGHT_ID IS NOT NULL").withColumn("copy", F.row_number().over(copies))
    rows = known.unionByName(flights.where("FLIGHT_ID IS NULL").withColumn("copy", F.lit(1)))
    tests = [F.col("copy") > 1, F.col("CANCELLED") == 1, F.col("DIVERTED") == 1,
             F.col("CANCELLED").isNull() | F.col("DIVERTED").isNull(), F.col("DEP_DEL15").isNull(),
             *(F.coalesce(F.col(c), F.lit(0)) == 0 for c in ("timed", "placed", "reported"))]
    reason = F.coalesce(*(F.when(test, F.lit(name)) for test, name in zip(tests, REASONS)), F.lit(REASONS[-1]))
    return rows.join(found, F.col("FLIGHT_ID") == F.col("id"), "left").select(*flights.columns, reason.alias("REASON"))


def count_by_reason(flights: DataFrame, lost: DataFrame) -> DataFrame:
    """STEP, REASON and ROWS for all reasons; ``lost`` holds the rows that were not kept."""
    spark = flights.sparkSession
    steps = spark.createDataFrame(list(enumerate(REASONS, 1)), "STEP int, REASON string")
    counts = lost.groupBy("REASON").agg(F.count("*").alias("n"))
    total = flights.agg(F.count("*").alias("total"))
    lost_so_far = F.sum("n").over(Window.partitionBy())
    kept = F.col("total") - F.coalesce(lost_so_far, F.lit(0))
    return steps.join(counts, "REASON", "left").join(F.broadcast(total)).select(
        "STEP", "REASON", F.when(F.col("REASON") == REASONS[-1], kept).otherwise(F.coalesce("n", F.lit(0))).alias("ROWS"))


REPORT_LOST_FLIGHTS_SQL = f"""WITH {flights_with_weather_ctes()},
found AS (SELECT DISTINCT FLIGHT_ID, CRS_DEP_TIMESTAMP, WEATHER_STATION, OBS_ID FROM flights_with_weather),
judged AS (
  SELECT CASE WHEN row_number() OVER (PARTITION BY f.FLIGHT_ID) > 1 THEN 'repeat'
              WHEN f.CANCELLED = 1 THEN 'cancelled' WHEN f.DIVERTED = 1 THEN 'diverted'
              WHEN f.CANCELLED IS NULL OR f.DIVERTED IS NULL THEN 'status_unknown'
              WHEN f.DEP_DEL15 IS NULL THEN 'label_unknown' WHEN j.CRS_DEP_TIMESTAMP IS NULL THEN 'no_departure_time'
              WHEN j.WEATHER_STATION IS NULL THEN 'no_station' WHEN j.OBS_ID IS NULL THEN 'no_report'
              ELSE 'kept' END AS REASON
  FROM flights f LEFT JOIN found j ON j.FLIGHT_ID = f.FLIGHT_ID)
SELECT CAST(STEP AS INTEGER) AS STEP, r.REASON, count(j.REASON) AS ROWS
FROM (SELECT unnest({REASONS}) AS REASON, unnest(range(1, {len(REASONS) + 1})) AS STEP) r
LEFT JOIN judged j ON j.REASON = r.REASON GROUP BY STEP, r.REASON"""
