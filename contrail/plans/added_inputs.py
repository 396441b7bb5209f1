"""Further inputs for the delay forecast, known before departure: demand, carrier history, category rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.operators.joins import broadcast_if_small, saved
from contrail.plans.cleaning import CLEAN_FLIGHTS_CTE, clean_flights, leg_features
from contrail.plans.modeling import CATEGORICAL, LABEL, POSITIVE, TEST_YEAR

# Inputs that can be replaced by the delay rate of their value.
CODED = [c for c in CATEGORICAL if c != "YEAR"]


def flown(cancelled: str = "CANCELLED", diverted: str = "DIVERTED"):
    """True for a leg known to be neither cancelled nor diverted, else false."""
    return F.coalesce((F.col(cancelled) != 1) & (F.col(diverted) != 1), F.lit(False))


def demand_and_delay_inputs(flights: DataFrame) -> DataFrame:
    """FLIGHT_ID, DEPARTURE_DEMAND and CARRIER_MEAN_DELAY of each flown leg; copies of a leg count once.

    Demand is how many legs are scheduled to leave the same origin in the same hour
    of the same day, flown or not, since the schedule is known ahead.  The mean delay
    is that of the carrier's flown legs on all earlier dates, so no delay of the same
    or a later date plays a part; NULL when there is none.
    """
    legs = leg_features(flights.dropDuplicates(["FLIGHT_ID"]), "CANCELLED", "DIVERTED")
    hour = Window.partitionBy("ORIGIN", "FL_DATE", "CRS_DEP_TIME_HOUR")
    legs = legs.select("FLIGHT_ID", "OP_UNIQUE_CARRIER", "FL_DATE", "DEP_DELAY_NEW", flown().alias("flown"),
                       F.count("*").over(hour).alias("DEPARTURE_DEMAND")).where("flown")
    legs = saved(legs)
    # One row per carrier and date.
    days = legs.groupBy(F.col("OP_UNIQUE_CARRIER").alias("carrier"), F.col("FL_DATE").alias("day")).agg(
        F.sum("DEP_DELAY_NEW").alias("minutes"), F.count("DEP_DELAY_NEW").alias("n"))
    earlier = Window.partitionBy("carrier").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    history = days.select("carrier", "day", F.try_divide(F.sum("minutes").over(earlier), F.sum("n").over(earlier))
                          .alias("CARRIER_MEAN_DELAY"))
    same = F.col("OP_UNIQUE_CARRIER").eqNullSafe(F.col("carrier")) & F.col("FL_DATE").eqNullSafe(F.col("day"))
    return legs.join(broadcast_if_small(saved(history)), same, "left").select(
        "FLIGHT_ID", "DEPARTURE_DEMAND", "CARRIER_MEAN_DELAY")


DEMAND_AND_DELAY_INPUTS_SQL = f"""
WITH legs AS (
  SELECT DISTINCT FLIGHT_ID, ORIGIN, FL_DATE, (CRS_DEP_TIME + 50) // 100 AS hour, OP_UNIQUE_CARRIER, DEP_DELAY_NEW,
         CANCELLED <> 1 AND DIVERTED <> 1 AS flown
  FROM flights)
SELECT l.FLIGHT_ID,
       (SELECT count(*) FROM legs d WHERE d.ORIGIN = l.ORIGIN AND d.FL_DATE = l.FL_DATE AND d.hour = l.hour) AS DEPARTURE_DEMAND,
       (SELECT avg(e.DEP_DELAY_NEW) FROM legs e WHERE e.flown AND e.OP_UNIQUE_CARRIER = l.OP_UNIQUE_CARRIER
                                                  AND e.FL_DATE < l.FL_DATE) AS CARRIER_MEAN_DELAY
FROM legs l WHERE l.flown"""


def code_categories_by_delay_rate(flights: DataFrame) -> DataFrame:
    """Each labelled flown leg with its categorical inputs as delay rates; copies of a leg count once.

    A value's number is the share of delayed legs with that value in other years,
    the held-out year left out, so a leg's own outcome never feeds its inputs.  A
    value that no such leg has gets the share over all of them.  Every (input,
    value, year) is counted once; those small tables are then looked up per input.
    """
    legs = saved(clean_flights(flights.dropDuplicates(["FLIGHT_ID"])).where(F.col(LABEL).isNotNull())
                 .select("FLIGHT_ID", LABEL, *[F.col(c).cast("string").alias(c) for c in CATEGORICAL]))
    long = legs.select("YEAR", F.col(LABEL).alias("label"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("input"), F.col(c).alias("value")) for c in CODED])))
    learnt = F.col("YEAR") != TEST_YEAR
    counts = long.groupBy("input", "value", "YEAR").agg(
        F.count_if(learnt).alias("n"), F.count_if(learnt & (F.col("label") == POSITIVE)).alias("late"))
    # The counts of one input add up to those of all legs.
    years = counts.where(F.col("input") == CODED[0]).groupBy("YEAR").agg(F.sum("n").alias("n"), F.sum("late").alias("late"))
    all_years, value = Window.partitionBy(), Window.partitionBy("input", "value")

    def others(w) -> F.Column:
        return F.try_divide(F.sum("late").over(w) - F.col("late"), F.sum("n").over(w) - F.col("n"))

    overall = years.select("YEAR", others(all_years).alias("overall"))
    rates = saved(counts.select("input", "value", "YEAR", others(value).alias("rate")).join(F.broadcast(overall), "YEAR")
                  .select("input", "value", "YEAR", F.coalesce("rate", "overall").alias("rate")))
    coded = legs
    for i, c in enumerate(CODED):
        side = rates.where(F.col("input") == c).select(F.col("value").alias(f"_v{i}"), F.col("YEAR").alias(f"_y{i}"),
                                                        F.col("rate").alias(f"_r{i}"))
        coded = coded.join(broadcast_if_small(side), F.col(c).eqNullSafe(F.col(f"_v{i}")) & (F.col("YEAR") == F.col(f"_y{i}")))
    return coded.select("FLIGHT_ID", "YEAR", *[F.col(f"_r{i}").alias(c) for i, c in enumerate(CODED)])


def _coded_sql() -> str:
    late = f"avg(CASE WHEN o.{LABEL} = '{POSITIVE}' THEN 1.0 ELSE 0.0 END)"
    others = f"o.YEAR <> '{TEST_YEAR}' AND o.YEAR <> r.YEAR"
    rates = ",\n".join(
        f"""rate_{c} AS (
  SELECT r.{c} AS value, r.YEAR, (SELECT {late} FROM known_legs o WHERE {others} AND o.{c} IS NOT DISTINCT FROM r.{c}) AS rate
  FROM (SELECT DISTINCT {c}, YEAR FROM known_legs) r)""" for c in CODED)
    joins = "\n".join(f"JOIN rate_{c} ON rate_{c}.value IS NOT DISTINCT FROM l.{c} AND rate_{c}.YEAR = l.YEAR" for c in CODED)
    return f"""WITH {CLEAN_FLIGHTS_CTE.replace('FROM flights WHERE', 'FROM (SELECT DISTINCT * FROM flights) WHERE')},
known_legs AS (SELECT * FROM clean_flights WHERE {LABEL} IS NOT NULL),
overall AS (SELECT r.YEAR, (SELECT {late} FROM known_legs o WHERE {others}) AS rate FROM (SELECT DISTINCT YEAR FROM known_legs) r),
{rates}
SELECT l.FLIGHT_ID, l.YEAR, {', '.join(f'coalesce(rate_{c}.rate, overall.rate) AS {c}' for c in CODED)}
FROM known_legs l JOIN overall ON overall.YEAR = l.YEAR
{joins}"""


CODE_CATEGORIES_BY_DELAY_RATE_SQL = _coded_sql()
