"""Reports over the stage tables: delay rates, coverage, data quality and profiles.

Every report is a grouped aggregate (partial aggregation before the shuffle, so
a hot airport or carrier costs no more than any other key) or a one-pass
profile.  A "rate" is the mean of a 0/1 flag over rows where it is known: a
fraction from 0 to 1, NULL when no row has the flag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions import MEASURES, minute_timestamp, status_columns
from contrail.operators.joins import join_aggregates
from contrail.operators.profile import (
    approx_median,
    class_balance as count_labels,
    correlation_matrix,
    count_by_year,
    flag_rate,
    histograms,
    lower_median,
    null_counts as column_null_counts,
    rate_by,
    unpivot_row,
)
from contrail.operators.relational import distinct_rows, order_report
from contrail.operators.windows import SLICE_ROWS, neighbour_value, validity_intervals
from contrail.plans.cleaning import flight_features
from contrail.plans.joined import JOINED_COLUMNS, matched_age_minutes

# ---- reports over clean flights -------------------------------------------------


def labelled_count_by_year(flights: DataFrame) -> DataFrame:
    """Flown legs with a known departure delay label, per year."""
    return count_by_year(flights, "YEAR", "DEP_DEL15", "LABELLED")


def class_balance(flights: DataFrame) -> DataFrame:
    """Flown legs per label value; N counts the label itself, so the NULL group shows 0."""
    return count_labels(flights, "DEP_DEL15", "N")


def delay_rate_by_carrier(flights: DataFrame) -> DataFrame:
    """Departure and arrival delay rates per carrier, worst departure rate first."""
    rates = rate_by(flights, ["OP_UNIQUE_CARRIER"],
                    {"DEP_DELAY_RATE": "DEP_DEL15", "ARR_DELAY_RATE": "ARR_DEL15"})
    return order_report(rates, [F.desc_nulls_last("DEP_DELAY_RATE"), "OP_UNIQUE_CARRIER"])


def delay_rate_by_weekday(flights: DataFrame) -> DataFrame:
    """Both delay rates per day of week ('1' is Monday)."""
    rates = rate_by(flights, ["DAY_OF_WEEK"],
                    {"DEP_DELAY_RATE": "DEP_DEL15", "ARR_DELAY_RATE": "ARR_DEL15"})
    return order_report(rates, ["DAY_OF_WEEK"])


def delay_rate_by_month(flights: DataFrame) -> DataFrame:
    """Both delay rates per calendar month (all years together), in month order."""
    rates = rate_by(flights, [F.col("MONTH").try_cast("int").alias("MONTH")],
                    {"DEP_DELAY_RATE": "DEP_DEL15", "ARR_DELAY_RATE": "ARR_DEL15"})
    return order_report(rates, ["MONTH"])


def _side_by_side(flights: DataFrame, dep_key: str, arr_key: str, key: str) -> DataFrame:
    dep = (rate_by(flights.where(F.col(dep_key).isNotNull()), [F.col(dep_key).alias(key)],
                   {"DEP_DELAY_RATE": "DEP_DEL15"}))
    arr = (rate_by(flights.where(F.col(arr_key).isNotNull()), [F.col(arr_key).alias(key)],
                   {"ARR_DELAY_RATE": "ARR_DEL15"}))
    return order_report(join_aggregates(dep, arr, key), [key])


def delay_rate_by_time_block(flights: DataFrame) -> DataFrame:
    """Departure rate by departure block beside arrival rate by arrival block.

    Only blocks found in both columns are listed.
    """
    return _side_by_side(flights, "DEP_TIME_BLK", "ARR_TIME_BLK", "TIME_BLOCK")


def delay_rate_by_scheduled_hour(flights: DataFrame) -> DataFrame:
    """Departure rate by rounded scheduled departure hour beside arrival rate by arrival hour."""
    return _side_by_side(flights, "CRS_DEP_TIME_HOUR", "CRS_ARR_TIME_HOUR", "HOUR")


def departure_rate_by_origin(flights: DataFrame) -> DataFrame:
    """Departure delay rate per origin airport, worst first."""
    rates = rate_by(flights, ["ORIGIN"], {"DEP_DELAY_RATE": "DEP_DEL15"})
    return order_report(rates, [F.desc_nulls_last("DEP_DELAY_RATE"), "ORIGIN"])


def arrival_rate_by_origin(flights: DataFrame) -> DataFrame:
    """Arrival delay rate of the legs leaving each airport, worst first."""
    rates = rate_by(flights, ["ORIGIN"], {"ARR_DELAY_RATE": "ARR_DEL15"})
    return order_report(rates, [F.desc_nulls_last("ARR_DELAY_RATE"), "ORIGIN"])


def delay_rate_by_origin_and_hour(flights: DataFrame) -> DataFrame:
    """Legs and departure delay rate per (origin, rounded scheduled departure hour)."""
    return rate_by(flights, ["ORIGIN", "CRS_DEP_TIME_HOUR"], {"DEP_DELAY_RATE": "DEP_DEL15"},
                   count_as="FLIGHTS")


def delay_rate_by_carrier_and_year(flights: DataFrame) -> DataFrame:
    """Legs and both delay rates per (carrier, year)."""
    return rate_by(flights, ["OP_UNIQUE_CARRIER", "YEAR"],
                   {"DEP_DELAY_RATE": "DEP_DEL15", "ARR_DELAY_RATE": "ARR_DEL15"},
                   count_as="FLIGHTS")


def delay_rate_by_previous_leg(flights: DataFrame) -> DataFrame:
    """Legs and departure delay rate per previous-leg arrival flag: how delays propagate."""
    return rate_by(flights, ["PR_ARR_DEL15"], {"DEP_DELAY_RATE": "DEP_DEL15"},
                   count_as="FLIGHTS")


def previous_leg_known_at_cutoff(raw_flights: DataFrame, lead_hours: int = 2) -> DataFrame:
    """The previous-leg flag, kept only if that leg was due to land by the prediction cutoff.

    The flag in clean_flights is what the previous leg finally recorded, which
    may not be known two hours before this leg departs.  Here it is kept only
    when the previous leg's scheduled arrival is at or before the cutoff.
    """
    from contrail.plans.cleaning import previous_leg

    legs = flight_features(raw_flights)
    prev = F.struct(F.col("ARR_DEL15").alias("flag"), F.col("CRS_ARR_TIMESTAMP").alias("arr"))
    with_prev = previous_leg(legs, prev, "_prev")
    cutoff = F.col("CRS_DEP_TIMESTAMP") - F.make_dt_interval(hours=F.lit(lead_hours))
    return with_prev.select(
        "FLIGHT_ID", "TAIL_NUM", "CRS_DEP_TIMESTAMP",
        F.col("_prev.flag").alias("PR_ARR_DEL15"),
        F.when(F.col("_prev.arr") <= cutoff, F.col("_prev.flag")).alias("PR_ARR_DEL15_KNOWN"))


def delay_rate_by_distance_group(flights: DataFrame) -> DataFrame:
    """Legs and both delay rates per 250-mile distance band (DISTANCE_GROUP, 1 = under 250)."""
    return rate_by(flights, [F.col("DISTANCE_GROUP").try_cast("int").alias("DISTANCE_GROUP")],
                   {"DEP_DELAY_RATE": "DEP_DEL15", "ARR_DELAY_RATE": "ARR_DEL15"},
                   count_as="FLIGHTS")


def delay_rate_by_route(flights: DataFrame) -> DataFrame:
    """Legs and both delay rates per (ORIGIN, DEST) route, to find the routes that run late."""
    return rate_by(flights, ["ORIGIN", "DEST"],
                   {"DEP_DELAY_RATE": "DEP_DEL15", "ARR_DELAY_RATE": "ARR_DEL15"},
                   count_as="FLIGHTS")


def late_arrival_runs(flights: DataFrame) -> DataFrame:
    """Per aircraft and day: legs, late arrivals and the longest run of consecutive late legs.

    Legs are taken in scheduled order (then leg id); a run is broken by any leg
    that was not 15+ minutes late (an unknown outcome included).  Legs without a
    tail number are left out: they are not one aircraft.  Each window covers one
    aircraft-day, a few legs.
    """
    legs = flights.where(F.col("TAIL_NUM").isNotNull())
    late = (F.coalesce(F.col("ARR_DEL15") == F.lit("1.0"), F.lit(False))).cast("int")
    w = (Window.partitionBy("TAIL_NUM", "FL_DATE")
         .orderBy(F.col("CRS_DEP_TIMESTAMP").asc_nulls_first(), "FLIGHT_ID")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    marked = legs.select("TAIL_NUM", "FL_DATE", late.alias("_late"),
                         F.sum(1 - late).over(w).alias("_run"))
    runs = (marked.where("_late = 1").groupBy("TAIL_NUM", "FL_DATE", "_run")
            .agg(F.count(F.lit(1)).alias("_len")))
    per_day = marked.groupBy("TAIL_NUM", "FL_DATE").agg(
        F.count(F.lit(1)).alias("LEGS"), F.sum("_late").cast("long").alias("LATE_ARRIVALS"))
    longest = runs.groupBy("TAIL_NUM", "FL_DATE").agg(F.max("_len").alias("LONGEST_LATE_RUN"))
    return (per_day.join(longest, ["TAIL_NUM", "FL_DATE"], "left")
            .select("TAIL_NUM", "FL_DATE", "LEGS", "LATE_ARRIVALS",
                    F.coalesce(F.col("LONGEST_LATE_RUN"), F.lit(0)).cast("long")
                    .alias("LONGEST_LATE_RUN")))


# Bands of legs scheduled to leave the same airport in the same hour: lower bound, label.
CONGESTION_BANDS = [(1, "1-4"), (5, "5-9"), (10, "10-19"), (20, "20+")]


def delay_rate_by_origin_congestion(flights: DataFrame) -> DataFrame:
    """Legs and departure delay rate by how many legs leave the same origin in the same
    scheduled hour of the same day (bands 1-4, 5-9, 10-19, 20+), to test whether busy
    hours run late.  Legs, known flags and delays are added up per (airport, day, hour) and
    those sums per band, so no leg is read twice; a NULL hour is its own group."""
    late = F.col("DEP_DEL15").cast("double")
    hourly = flights.groupBy("ORIGIN", "FL_DATE", "CRS_DEP_TIME_HOUR").agg(
        F.count(F.lit(1)).alias("_busy"), F.count(late).alias("_known"), F.sum(late).alias("_late"))
    band = F.lit(None).cast("string")
    for lower, label in CONGESTION_BANDS:
        band = F.when(F.col("_busy") >= F.lit(lower), F.lit(label)).otherwise(band)
    return hourly.groupBy(band.alias("CONGESTION_BAND")).agg(
        F.sum("_busy").alias("FLIGHTS"), F.try_divide(F.sum("_late"), F.sum("_known")).alias("DEP_DELAY_RATE"))


DELAY_CAUSES = ["CARRIER_DELAY", "WEATHER_DELAY", "NAS_DELAY", "SECURITY_DELAY",
                "LATE_AIRCRAFT_DELAY"]


def delay_cause_minutes_by_carrier(raw_flights: DataFrame) -> DataFrame:
    """Per carrier, over flown legs that arrived 15+ minutes late: their count and the
    mean minutes attributed to each delay cause (NULLs ignored)."""
    from contrail.operators.relational import filter_completed

    late = filter_completed(raw_flights).where(F.col("ARR_DEL15") == F.lit(1.0))
    return late.groupBy("OP_UNIQUE_CARRIER").agg(
        F.count(F.lit(1)).alias("LATE_ARRIVALS"),
        *[F.avg(c).alias(f"MEAN_{c}") for c in DELAY_CAUSES])


# Visibility bands in metres: lower bound (inclusive) and label, in order.
VISIBILITY_BANDS = [(0, "0-1599"), (1600, "1600-4999"), (5000, "5000-9999"),
                    (10000, "10000+")]


def visibility_band(col: str = "VIS_DISTANCE") -> F.Column:
    """The band of a visibility reading; NULL when there is no reading."""
    band = F.lit(None).cast("string")
    for lower, label in VISIBILITY_BANDS:
        band = F.when(F.col(col) >= F.lit(lower), F.lit(label)).otherwise(band)
    return F.when(F.col(col).isNotNull(), band)


def delay_rate_by_visibility_band(joined: DataFrame) -> DataFrame:
    """Legs and departure delay rate per visibility band of the origin report at the cutoff
    (NULL for legs without a matched reading)."""
    return rate_by(joined, [visibility_band().alias("VISIBILITY_BAND")],
                   {"DEP_DELAY_RATE": "DEP_DEL15"}, count_as="FLIGHTS")


DECILE_MEASURES = ["WND_SPEED", "VIS_DISTANCE", "TMP_TEMP", "DEW_TEMP", "SLP_PRESSURE",
                   "PRECIPITATION", "SNOW", "CLOUD_COVERAGE", "CLOUD_BASE_HEIGHT",
                   "ALTIMETER_SET"]


def delay_rate_by_measure_decile(joined: DataFrame) -> DataFrame:
    """Departure delay rate per decile band of each integer weather measure at the cutoff.

    The nine cut points of a measure are its exact lower quantiles at 0.1 ... 0.9
    over legs with a reading; a reading v falls in band 1 + (number of cut points
    below v), so equal readings share a band and a band may be empty.  One row
    per (MEASURE, BAND) with legs: FLIGHTS, DEP_DELAY_RATE and the LO and HI
    readings seen in the band.

    Legs are counted once per (measure, reading).  A cut point lies below a reading
    when the smaller readings make up its share, so running counts give the bands.
    """
    long = joined.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("MEASURE"), F.col(m).cast("int").alias("_v"),
                 F.col("DEP_DEL15").try_cast("double").alias("_flag")) for m in DECILE_MEASURES])))
    readings = long.where(F.col("_v").isNotNull()).groupBy("MEASURE", "_v").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("_flag").alias("_late"), F.count("_flag").alias("_known"))
    measure = Window.partitionBy("MEASURE")
    smaller = F.sum("_n").over(measure.orderBy("_v")) - F.col("_n")
    band = F.least(F.floor(smaller * 10 / F.sum("_n").over(measure)), F.lit(9)) + 1
    return readings.withColumn("BAND", band.cast("int")).groupBy("MEASURE", "BAND").agg(
        F.sum("_n").alias("FLIGHTS"), F.try_divide(F.sum("_late"), F.sum("_known")).alias("DEP_DELAY_RATE"),
        F.min("_v").alias("LO"), F.max("_v").alias("HI"))


# ---- reports over weather stages --------------------------------------------------


def distinct_stations(reduced: DataFrame) -> DataFrame:
    """Distinct (station, call sign as stored, position) among US routine reports."""
    return distinct_rows(reduced, ["STATION", "CALL_SIGN", "LATITUDE", "LONGITUDE"])


def measure_quality_audit(reduced: DataFrame) -> DataFrame:
    """Per measure: rows missing, sentinel, rejected by quality, unreadable or valid.

    Each report is unpivoted into one (measure, status) row per measure and
    counted per measure; the counts are partial aggregates computed in the same
    stage as the unpivot, so only 13 small rows per task are shuffled.
    """
    statuses = ["MISSING", "SENTINEL", "REJECTED", "UNREADABLE", "VALID"]
    per_row = status_columns(reduced, [])
    long = per_row.select(F.inline(F.array(*[
        F.struct(F.lit(m.name).alias("MEASURE"), F.col(m.name).alias("_s"))
        for m in MEASURES])))
    return long.groupBy("MEASURE").agg(
        F.count(F.lit(1)).alias("ROWS"),
        *[F.count_if(F.col("_s") == F.lit(s)).alias(s) for s in statuses])


def timed_reports(clean: DataFrame) -> DataFrame:
    """Clean reports with a known ``REPORT_TIME`` (local minute, seconds dropped)."""
    return (clean.withColumn("REPORT_TIME",
                             minute_timestamp("DATE_PART", "HOUR_PART", "MINUTE_PART"))
            .where(F.col("REPORT_TIME").isNotNull()))


def report_validity_intervals(clean: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Each report's validity: from its minute until one second before the station's next."""
    timed = timed_reports(clean).select("OBS_ID", "STATION", "REPORT_TIME")
    return validity_intervals(timed, "STATION", "REPORT_TIME", "OBS_ID",
                              bucket_rows=slice_rows) \
        .select("OBS_ID", "STATION", "REPORT_TIME", "START", "END")


def station_report_gaps(clean: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Per station: distinct reports, first and last report, and the longest silence.

    The gap is taken between consecutive distinct report minutes, found with a
    window over per-station time slices so a busy station is not one task.
    """
    timed = timed_reports(clean)
    summary = timed.groupBy("STATION").agg(
        F.count_distinct("OBS_ID").alias("REPORTS"),
        F.min("REPORT_TIME").alias("FIRST_REPORT"), F.max("REPORT_TIME").alias("LAST_REPORT"))
    minutes = timed.select("STATION", "REPORT_TIME").distinct()
    gaps = (neighbour_value(minutes, "STATION", ["REPORT_TIME"], F.col("REPORT_TIME"), "_prev",
                            "previous", bucket_rows=slice_rows)
            .groupBy("STATION")
            .agg(F.max(F.timestamp_diff("MINUTE", F.col("_prev"), F.col("REPORT_TIME")))
                 .alias("MAX_GAP_MINUTES")))
    return summary.join(gaps, "STATION", "left").select(
        "STATION", "REPORTS", "FIRST_REPORT", "LAST_REPORT", "MAX_GAP_MINUTES")


# ---- reports over the joined table --------------------------------------------------


def carrier_delay_with_weather(joined: DataFrame) -> DataFrame:
    """Per carrier: legs, departure delay rate, matched legs, mean wind speed and temperature."""
    return joined.groupBy("OP_UNIQUE_CARRIER").agg(
        F.count(F.lit(1)).alias("FLIGHTS"), flag_rate("DEP_DEL15").alias("DEP_DELAY_RATE"),
        F.count("OBS_ID").alias("MATCHED"), F.avg("WND_SPEED").alias("MEAN_WND_SPEED"),
        F.avg("TMP_TEMP").alias("MEAN_TMP_TEMP"))


def delay_rate_by_weather_observation(joined: DataFrame) -> DataFrame:
    """Legs and departure delay rate per present-weather code at the origin."""
    return rate_by(joined, ["WEATHER_OBSERVATION"], {"DEP_DELAY_RATE": "DEP_DEL15"},
                   count_as="FLIGHTS")


def weather_coverage_by_origin(joined: DataFrame) -> DataFrame:
    """Per origin: legs, legs with a report, and the mean and largest report age at cutoff."""
    age = matched_age_minutes(joined)
    return joined.groupBy("ORIGIN").agg(
        F.count(F.lit(1)).alias("FLIGHTS"), F.count("OBS_ID").alias("MATCHED"),
        F.avg(F.when(F.col("OBS_ID").isNotNull(), age)).alias("MEAN_AGE_MINUTES"),
        F.max(F.when(F.col("OBS_ID").isNotNull(), age)).cast("long").alias("MAX_AGE_MINUTES"))


IMPUTE_MEAN = ["TMP_TEMP", "DEW_TEMP", "SLP_PRESSURE", "ALTIMETER_SET"]
IMPUTE_MEDIAN = ["WND_SPEED", "VIS_DISTANCE", "PRECIPITATION", "SNOW", "CLOUD_COVERAGE",
                 "CLOUD_BASE_HEIGHT"]


def imputation_values(joined: DataFrame) -> DataFrame:
    """Fill value of each imputed measure: truncated mean for four, lower median for six."""
    aggs = []
    for i, c in enumerate(IMPUTE_MEAN):
        aggs += [F.avg(c).cast("int").alias(f"_v{i}"), F.count(c).alias(f"_n{i}")]
    for j, c in enumerate(IMPUTE_MEDIAN, start=len(IMPUTE_MEAN)):
        aggs += [lower_median(c).cast("int").alias(f"_v{j}"), F.count(c).alias(f"_n{j}")]
    one = joined.agg(*aggs, *[F.lit(m).alias(f"_m{k}") for k, m in
                              enumerate(["mean"] * len(IMPUTE_MEAN)
                                        + ["median"] * len(IMPUTE_MEDIAN))])
    names = IMPUTE_MEAN + IMPUTE_MEDIAN
    return unpivot_row(one, names, {"METHOD": [f"_m{k}" for k in range(len(names))],
                                    "FILL_VALUE": [f"_v{k}" for k in range(len(names))],
                                    "NON_NULL": [f"_n{k}" for k in range(len(names))]},
                       "MEASURE")


def approx_measure_medians(joined: DataFrame, rel_error: float = 0.1) -> DataFrame:
    """Approximate medians of the six median-imputed measures within ``rel_error`` in rank."""
    aggs = []
    for i, c in enumerate(IMPUTE_MEDIAN):
        aggs += [approx_median(c, rel_error).cast("int").alias(f"_v{i}"),
                 F.count(c).alias(f"_n{i}")]
    one = joined.agg(*aggs)
    n = len(IMPUTE_MEDIAN)
    return unpivot_row(one, IMPUTE_MEDIAN, {"APPROX_MEDIAN": [f"_v{i}" for i in range(n)],
                                            "NON_NULL": [f"_n{i}" for i in range(n)]}, "MEASURE")


def null_counts(joined: DataFrame) -> DataFrame:
    """NULL (or NaN) count of every column of the joined table, in one pass."""
    return column_null_counts(joined, JOINED_COLUMNS)


HISTOGRAM_COLUMNS = [
    "CRS_DEP_TIME", "CRS_DEP_TIME_HOUR", "DEP_TIME_HOUR", "CRS_ARR_TIME", "CRS_ARR_TIME_HOUR",
    "ARR_TIME_HOUR", "ORIGIN_AIRPORT_ID", "DEST_AIRPORT_ID", "WND_SPEED", "VIS_DISTANCE",
    "TMP_TEMP", "DEW_TEMP", "SLP_PRESSURE", "PRECIPITATION", "SNOW", "CLOUD_COVERAGE",
    "CLOUD_BASE_HEIGHT", "ALTIMETER_SET",
]


def measure_histograms(joined: DataFrame, bins: int = 30) -> DataFrame:
    """Equal-width bin counts of each integer column of the joined table."""
    return histograms(joined, HISTOGRAM_COLUMNS, bins)


CORRELATION_COLUMNS = [
    "CRS_DEP_TIME_HOUR", "DEP_DELAY_NEW", "CRS_ARR_TIME_HOUR", "ARR_DELAY_NEW", "DISTANCE",
    "WND_SPEED", "VIS_DISTANCE", "TMP_TEMP", "DEW_TEMP", "SLP_PRESSURE", "PRECIPITATION",
    "SNOW", "CLOUD_COVERAGE", "CLOUD_BASE_HEIGHT", "ALTIMETER_SET",
]


def measure_correlations(joined: DataFrame) -> DataFrame:
    """Pearson correlation of each ordered pair of 15 flight and weather columns."""
    return correlation_matrix(joined, CORRELATION_COLUMNS)


# ---------------------------------------------------------------------------
# The same reports in DuckDB SQL over views named flights, weather, airports
# and time_zones: an independent statement of each result, used by the tests.
# ---------------------------------------------------------------------------

def _over_flights(select: str) -> str:
    from contrail.plans.cleaning import CLEAN_FLIGHTS_CTE

    return f"WITH {CLEAN_FLIGHTS_CTE}\n{select}"


def _over_joined(select: str) -> str:
    from contrail.plans.joined import flights_with_weather_ctes

    return f"WITH {flights_with_weather_ctes()}\n{select}"


def _rate(flag: str) -> str:
    return f"avg(TRY_CAST({flag} AS DOUBLE))"


LABELLED_COUNT_BY_YEAR_SQL = _over_flights(
    "SELECT YEAR, count(DEP_DEL15) AS LABELLED FROM clean_flights GROUP BY YEAR")

CLASS_BALANCE_SQL = _over_flights(
    "SELECT DEP_DEL15, count(DEP_DEL15) AS N FROM clean_flights GROUP BY DEP_DEL15")

DELAY_RATE_BY_CARRIER_SQL = _over_flights(
    f"SELECT OP_UNIQUE_CARRIER, {_rate('DEP_DEL15')} AS DEP_DELAY_RATE, "
    f"{_rate('ARR_DEL15')} AS ARR_DELAY_RATE FROM clean_flights GROUP BY OP_UNIQUE_CARRIER")

DELAY_RATE_BY_WEEKDAY_SQL = _over_flights(
    f"SELECT DAY_OF_WEEK, {_rate('DEP_DEL15')} AS DEP_DELAY_RATE, "
    f"{_rate('ARR_DEL15')} AS ARR_DELAY_RATE FROM clean_flights GROUP BY DAY_OF_WEEK")

DELAY_RATE_BY_MONTH_SQL = _over_flights(
    f"SELECT TRY_CAST(MONTH AS INTEGER) AS MONTH, {_rate('DEP_DEL15')} AS DEP_DELAY_RATE, "
    f"{_rate('ARR_DEL15')} AS ARR_DELAY_RATE FROM clean_flights "
    "GROUP BY TRY_CAST(MONTH AS INTEGER)")

DELAY_RATE_BY_TIME_BLOCK_SQL = _over_flights(f"""SELECT d.TIME_BLOCK, d.DEP_DELAY_RATE, a.ARR_DELAY_RATE
FROM (SELECT DEP_TIME_BLK AS TIME_BLOCK, {_rate('DEP_DEL15')} AS DEP_DELAY_RATE
      FROM clean_flights WHERE DEP_TIME_BLK IS NOT NULL GROUP BY DEP_TIME_BLK) d
JOIN (SELECT ARR_TIME_BLK AS TIME_BLOCK, {_rate('ARR_DEL15')} AS ARR_DELAY_RATE
      FROM clean_flights WHERE ARR_TIME_BLK IS NOT NULL GROUP BY ARR_TIME_BLK) a
  ON a.TIME_BLOCK = d.TIME_BLOCK""")

DELAY_RATE_BY_SCHEDULED_HOUR_SQL = _over_flights(f"""SELECT d.HOUR, d.DEP_DELAY_RATE, a.ARR_DELAY_RATE
FROM (SELECT CRS_DEP_TIME_HOUR AS HOUR, {_rate('DEP_DEL15')} AS DEP_DELAY_RATE
      FROM clean_flights WHERE CRS_DEP_TIME_HOUR IS NOT NULL GROUP BY CRS_DEP_TIME_HOUR) d
JOIN (SELECT CRS_ARR_TIME_HOUR AS HOUR, {_rate('ARR_DEL15')} AS ARR_DELAY_RATE
      FROM clean_flights WHERE CRS_ARR_TIME_HOUR IS NOT NULL GROUP BY CRS_ARR_TIME_HOUR) a
  ON a.HOUR = d.HOUR""")

DEPARTURE_RATE_BY_ORIGIN_SQL = _over_flights(
    f"SELECT ORIGIN, {_rate('DEP_DEL15')} AS DEP_DELAY_RATE FROM clean_flights GROUP BY ORIGIN")

ARRIVAL_RATE_BY_ORIGIN_SQL = _over_flights(
    f"SELECT ORIGIN, {_rate('ARR_DEL15')} AS ARR_DELAY_RATE FROM clean_flights GROUP BY ORIGIN")

DELAY_RATE_BY_ORIGIN_AND_HOUR_SQL = _over_flights(
    f"SELECT ORIGIN, CRS_DEP_TIME_HOUR, count(*) AS FLIGHTS, {_rate('DEP_DEL15')} AS DEP_DELAY_RATE "
    "FROM clean_flights GROUP BY ORIGIN, CRS_DEP_TIME_HOUR")

DELAY_RATE_BY_CARRIER_AND_YEAR_SQL = _over_flights(
    f"SELECT OP_UNIQUE_CARRIER, YEAR, count(*) AS FLIGHTS, {_rate('DEP_DEL15')} AS DEP_DELAY_RATE, "
    f"{_rate('ARR_DEL15')} AS ARR_DELAY_RATE FROM clean_flights GROUP BY OP_UNIQUE_CARRIER, YEAR")

DELAY_RATE_BY_PREVIOUS_LEG_SQL = _over_flights(
    f"SELECT PR_ARR_DEL15, count(*) AS FLIGHTS, {_rate('DEP_DEL15')} AS DEP_DELAY_RATE "
    "FROM clean_flights GROUP BY PR_ARR_DEL15")

PREVIOUS_LEG_KNOWN_AT_CUTOFF_SQL = _over_flights("""SELECT FLIGHT_ID, TAIL_NUM, CRS_DEP_TIMESTAMP, PR_ARR_DEL15,
       CASE WHEN prev_arr <= CRS_DEP_TIMESTAMP - INTERVAL 2 HOUR THEN PR_ARR_DEL15 END
         AS PR_ARR_DEL15_KNOWN
FROM (SELECT *, lag(CRS_ARR_TIMESTAMP) OVER (PARTITION BY TAIL_NUM
                ORDER BY CRS_DEP_TIMESTAMP NULLS FIRST, FLIGHT_ID) AS prev_arr
      FROM clean_flights)""")


def _over_weather(select: str) -> str:
    from contrail.plans.cleaning import REDUCE_WEATHER_CTE

    return f"WITH {REDUCE_WEATHER_CTE}\n{select}"


DISTINCT_STATIONS_SQL = _over_weather(
    "SELECT DISTINCT STATION, CALL_SIGN, LATITUDE, LONGITUDE FROM reduce_weather")


def _status_sql(m) -> str:
    src = m.source
    value = f"string_split({src}, ',')[{m.value_pos}]"
    parts = [f"WHEN {src} IS NULL OR {src} = '' THEN 'MISSING'"]
    if m.sentinels:
        parts.append(f"WHEN {value} IN ({', '.join(repr(s) for s in m.sentinels)}) THEN 'SENTINEL'")
    if m.quality_pos is not None and m.rejected:
        quality = f"string_split({src}, ',')[{m.quality_pos}]"
        parts.append(f"WHEN {quality} IN ({', '.join(repr(s) for s in m.rejected)}) "
                     "THEN 'REJECTED'")
    bad = f"{value} IS NULL OR {value} = ''"
    if m.kind == "int":
        bad += (f" OR NOT regexp_full_match({value}, '[+-]?[0-9]+')"
                f" OR TRY_CAST({value} AS INTEGER) IS NULL")
    parts.append(f"WHEN {bad} THEN 'UNREADABLE'")
    return f"CASE {' '.join(parts)} ELSE 'VALID' END"


MEASURE_QUALITY_AUDIT_SQL = _over_weather("\nUNION ALL\n".join(
    f"""SELECT '{m.name}' AS MEASURE, count(*) AS ROWS,
       count(*) FILTER (WHERE s = 'MISSING') AS MISSING,
       count(*) FILTER (WHERE s = 'SENTINEL') AS SENTINEL,
       count(*) FILTER (WHERE s = 'REJECTED') AS REJECTED,
       count(*) FILTER (WHERE s = 'UNREADABLE') AS UNREADABLE,
       count(*) FILTER (WHERE s = 'VALID') AS VALID
FROM (SELECT {_status_sql(m)} AS s FROM reduce_weather)""" for m in MEASURES))


def _over_timed_reports(select: str) -> str:
    from contrail.plans.cleaning import BUILD_CTES

    return f"""WITH {BUILD_CTES},
timed_reports AS (
  SELECT *, make_timestamp(year(DATE_PART), month(DATE_PART), day(DATE_PART),
                           HOUR_PART, MINUTE_PART, 0) AS REPORT_TIME
  FROM clean_weather WHERE DATE_PART IS NOT NULL)
{select}"""


REPORT_VALIDITY_INTERVALS_SQL = _over_timed_reports("""SELECT OBS_ID, STATION, REPORT_TIME,
       CAST(epoch(REPORT_TIME) AS BIGINT) AS START,
       CAST(lead(epoch(REPORT_TIME)) OVER (PARTITION BY STATION ORDER BY REPORT_TIME, OBS_ID) - 1
            AS BIGINT) AS "END"
FROM timed_reports""")

STATION_REPORT_GAPS_SQL = _over_timed_reports("""SELECT s.STATION, s.REPORTS, s.FIRST_REPORT, s.LAST_REPORT, g.MAX_GAP_MINUTES
FROM (SELECT STATION, count(DISTINCT OBS_ID) AS REPORTS, min(REPORT_TIME) AS FIRST_REPORT,
             max(REPORT_TIME) AS LAST_REPORT FROM timed_reports GROUP BY STATION) s
LEFT JOIN (SELECT STATION, max(date_diff('minute', prev, REPORT_TIME)) AS MAX_GAP_MINUTES
           FROM (SELECT STATION, REPORT_TIME,
                        lag(REPORT_TIME) OVER (PARTITION BY STATION ORDER BY REPORT_TIME) AS prev
                 FROM (SELECT DISTINCT STATION, REPORT_TIME FROM timed_reports))
           GROUP BY STATION) g ON g.STATION = s.STATION""")

CARRIER_DELAY_WITH_WEATHER_SQL = _over_joined(
    f"SELECT OP_UNIQUE_CARRIER, count(*) AS FLIGHTS, {_rate('DEP_DEL15')} AS DEP_DELAY_RATE, "
    "count(OBS_ID) AS MATCHED, avg(WND_SPEED) AS MEAN_WND_SPEED, avg(TMP_TEMP) AS MEAN_TMP_TEMP "
    "FROM flights_with_weather GROUP BY OP_UNIQUE_CARRIER")

DELAY_RATE_BY_WEATHER_OBSERVATION_SQL = _over_joined(
    f"SELECT WEATHER_OBSERVATION, count(*) AS FLIGHTS, {_rate('DEP_DEL15')} AS DEP_DELAY_RATE "
    "FROM flights_with_weather GROUP BY WEATHER_OBSERVATION")

WEATHER_COVERAGE_BY_ORIGIN_SQL = _over_joined(
    "SELECT ORIGIN, count(*) AS FLIGHTS, count(OBS_ID) AS MATCHED, "
    "avg(CASE WHEN OBS_ID IS NOT NULL THEN date_diff('minute', REPORT_TIME, CUTOFF) END) "
    "AS MEAN_AGE_MINUTES, "
    "max(CASE WHEN OBS_ID IS NOT NULL THEN date_diff('minute', REPORT_TIME, CUTOFF) END) "
    "AS MAX_AGE_MINUTES FROM flights_with_weather GROUP BY ORIGIN")

IMPUTATION_VALUES_SQL = _over_joined("\nUNION ALL\n".join(
    [f"SELECT '{c}' AS MEASURE, 'mean' AS METHOD, CAST(trunc(avg({c})) AS INTEGER) AS FILL_VALUE, "
     f"count({c}) AS NON_NULL FROM flights_with_weather" for c in IMPUTE_MEAN]
    + [f"SELECT '{c}' AS MEASURE, 'median' AS METHOD, "
       f"CAST(quantile_disc({c}, 0.5) AS INTEGER) AS FILL_VALUE, "
       f"count({c}) AS NON_NULL FROM flights_with_weather" for c in IMPUTE_MEDIAN]))


def _null_count_sql() -> str:
    from contrail.plans.cleaning import CLEAN_FLIGHT_COLUMNS

    doubles = {"DEP_DELAY_NEW", "ARR_DELAY_NEW", "DISTANCE", "ORIGIN_LATITUDE",
               "ORIGIN_LONGITUDE", "DEST_LATITUDE", "DEST_LONGITUDE"}
    assert set(doubles) <= set(CLEAN_FLIGHT_COLUMNS) | set(JOINED_COLUMNS)
    return "\nUNION ALL\n".join(
        f"SELECT '{c}' AS COLUMN_NAME, count(*) FILTER (WHERE {c} IS NULL"
        + (f" OR isnan({c})" if c in doubles else "")
        + ") AS NULLS, count(*) AS ROWS FROM flights_with_weather" for c in JOINED_COLUMNS)


NULL_COUNTS_SQL = _over_joined(_null_count_sql())


def _histogram_sql(bins: int = 30) -> str:
    """More CTEs (continuing the joined-table ones) and the histogram select."""
    longs = "\n  UNION ALL\n  ".join(
        f"SELECT '{c}' AS COLUMN_NAME, CAST({c} AS DOUBLE) AS v FROM flights_with_weather "
        f"WHERE {c} IS NOT NULL" for c in HISTOGRAM_COLUMNS)
    return f""", longs AS (
  {longs}),
stats AS (SELECT COLUMN_NAME, min(v) AS lo, max(v) AS hi FROM longs GROUP BY COLUMN_NAME),
binned AS (
  SELECT l.COLUMN_NAME,
         CASE WHEN s.hi = s.lo THEN 1
              ELSE least(CAST(floor((l.v - s.lo) / ((s.hi - s.lo) / {bins})) AS INTEGER) + 1, {bins})
         END AS BIN
  FROM longs l JOIN stats s USING (COLUMN_NAME)),
grid AS (
  SELECT COLUMN_NAME, lo, hi, unnest(CASE WHEN hi = lo THEN [1] ELSE range(1, {bins + 1}) END)
           AS BIN FROM stats)
SELECT g.COLUMN_NAME, CAST(g.BIN AS INTEGER) AS BIN,
       CASE WHEN g.hi = g.lo THEN g.lo ELSE g.lo + (g.BIN - 1) * ((g.hi - g.lo) / {bins}) END AS LO,
       CASE WHEN g.hi = g.lo THEN g.hi ELSE g.lo + g.BIN * ((g.hi - g.lo) / {bins}) END AS HI,
       CAST(count(b.BIN) AS BIGINT) AS N
FROM grid g LEFT JOIN binned b ON b.COLUMN_NAME = g.COLUMN_NAME AND b.BIN = g.BIN
GROUP BY g.COLUMN_NAME, g.BIN, g.lo, g.hi"""


def _correlation_sql() -> str:
    parts = []
    for a in CORRELATION_COLUMNS:
        for b in CORRELATION_COLUMNS:
            x, y = f"CAST({a} AS DOUBLE)", f"CAST({b} AS DOUBLE)"
            if a == b:
                r = f"CASE WHEN regr_count({y}, {x}) >= 2 AND regr_sxx({y}, {x}) > 0 THEN 1.0 END"
            else:
                r = (f"CASE WHEN regr_count({y}, {x}) >= 2 AND regr_sxx({y}, {x}) > 0 "
                     f"AND regr_syy({y}, {x}) > 0 THEN greatest(-1.0, least(1.0, "
                     f"regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})))) END")
            parts.append(f"SELECT '{a}' AS A, '{b}' AS B, {r} AS R, "
                         f"CAST(regr_count({y}, {x}) AS BIGINT) AS PAIRS FROM flights_with_weather")
    return "\nUNION ALL\n".join(parts)


MEASURE_HISTOGRAMS_SQL = _over_joined("").rstrip() + _histogram_sql()
MEASURE_CORRELATIONS_SQL = _over_joined(_correlation_sql())

DELAY_RATE_BY_DISTANCE_GROUP_SQL = _over_flights(
    f"SELECT TRY_CAST(DISTANCE_GROUP AS INTEGER) AS DISTANCE_GROUP, count(*) AS FLIGHTS, "
    f"{_rate('DEP_DEL15')} AS DEP_DELAY_RATE, {_rate('ARR_DEL15')} AS ARR_DELAY_RATE "
    "FROM clean_flights GROUP BY TRY_CAST(DISTANCE_GROUP AS INTEGER)")

DELAY_CAUSE_MINUTES_BY_CARRIER_SQL = (
    "SELECT OP_UNIQUE_CARRIER, count(*) AS LATE_ARRIVALS, "
    + ", ".join(f"avg({c}) AS MEAN_{c}" for c in DELAY_CAUSES)
    + " FROM flights WHERE CANCELLED <> 1 AND DIVERTED <> 1 AND ARR_DEL15 = 1"
    " GROUP BY OP_UNIQUE_CARRIER")


def _visibility_sql() -> str:
    cases = " ".join(f"WHEN VIS_DISTANCE >= {lower} THEN '{label}'"
                     for lower, label in reversed(VISIBILITY_BANDS))
    band = f"CASE {cases} END"
    return _over_joined(
        f"SELECT {band} AS VISIBILITY_BAND, count(*) AS FLIGHTS, "
        f"{_rate('DEP_DEL15')} AS DEP_DELAY_RATE FROM flights_with_weather GROUP BY {band}")


DELAY_RATE_BY_VISIBILITY_BAND_SQL = _visibility_sql()


def _decile_sql() -> str:
    long = "\n  UNION ALL\n  ".join(
        f"SELECT '{m}' AS MEASURE, CAST({m} AS INTEGER) AS v, DEP_DEL15 AS flag "
        f"FROM flights_with_weather WHERE {m} IS NOT NULL" for m in DECILE_MEASURES)
    return _over_joined("").rstrip() + f""",
long AS (
  {long}),
cuts AS (
  SELECT MEASURE, quantile_disc(v, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS c
  FROM long GROUP BY MEASURE)
SELECT l.MEASURE, CAST(1 + len(list_filter(c.c, lambda x: x < l.v)) AS INTEGER) AS BAND,
       count(*) AS FLIGHTS, {_rate('l.flag')} AS DEP_DELAY_RATE, min(l.v) AS LO, max(l.v) AS HI
FROM long l JOIN cuts c USING (MEASURE)
GROUP BY l.MEASURE, 1 + len(list_filter(c.c, lambda x: x < l.v))"""


DELAY_RATE_BY_MEASURE_DECILE_SQL = _decile_sql()

DELAY_RATE_BY_ROUTE_SQL = _over_flights(
    f"SELECT ORIGIN, DEST, count(*) AS FLIGHTS, {_rate('DEP_DEL15')} AS DEP_DELAY_RATE, "
    f"{_rate('ARR_DEL15')} AS ARR_DELAY_RATE FROM clean_flights GROUP BY ORIGIN, DEST")

LATE_ARRIVAL_RUNS_SQL = _over_flights("""SELECT TAIL_NUM, FL_DATE, count(*) AS LEGS,
       CAST(sum(late) AS BIGINT) AS LATE_ARRIVALS,
       CAST(coalesce(max(run_len), 0) AS BIGINT) AS LONGEST_LATE_RUN
FROM (
  SELECT m.*, CASE WHEN late = 1 THEN count(*) OVER (PARTITION BY TAIL_NUM, FL_DATE, run, late)
              END AS run_len
  FROM (SELECT TAIL_NUM, FL_DATE,
               CASE WHEN ARR_DEL15 = '1.0' THEN 1 ELSE 0 END AS late,
               sum(CASE WHEN ARR_DEL15 = '1.0' THEN 0 ELSE 1 END) OVER (
                 PARTITION BY TAIL_NUM, FL_DATE ORDER BY CRS_DEP_TIMESTAMP NULLS FIRST, FLIGHT_ID
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
        FROM clean_flights WHERE TAIL_NUM IS NOT NULL) m)
GROUP BY TAIL_NUM, FL_DATE""")

def _congestion_sql() -> str:
    cases = " ".join(f"WHEN busy >= {lower} THEN '{label}'"
                     for lower, label in reversed(CONGESTION_BANDS))
    return _over_flights(f"""SELECT CASE {cases} END AS CONGESTION_BAND, count(*) AS FLIGHTS,
       {_rate('DEP_DEL15')} AS DEP_DELAY_RATE
FROM (SELECT DEP_DEL15, count(*) OVER (PARTITION BY ORIGIN, FL_DATE, CRS_DEP_TIME_HOUR) AS busy
      FROM clean_flights)
GROUP BY CASE {cases} END""")


DELAY_RATE_BY_ORIGIN_CONGESTION_SQL = _congestion_sql()
