"""Using the delay forecast: scoring legs ahead of time, testing it year by year, trying further inputs."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail import workspace
from contrail.operators import evaluation, models
from contrail.operators.joins import saved
from contrail.plans import modeling
from contrail.plans.added_inputs import flown
from contrail.plans.cleaning import CLEAN_FLIGHT_COLUMNS, leg_features, previous_leg
from contrail.plans.joined import LEAD_HOURS
from contrail.plans.modeling import LABEL, POSITIVE, SELECTED_CATEGORICAL, SELECTED_NUMERIC, TEST_YEAR

ADDED_INPUTS = ["DEPARTURE_DEMAND", "CARRIER_MEAN_DELAY"]


def scheduled_legs(flights: DataFrame) -> DataFrame:
    """Every scheduled leg once, in the columns of the clean flights, as known before it departs.

    PR_ARR_DEL15 is the aircraft's last flown leg before this one, and only when that was due
    to land by the prediction cutoff.  DEP_DEL15 is only given for flown legs.
    """
    legs = leg_features(flights.dropDuplicates(["FLIGHT_ID"]), "CANCELLED", "DIVERTED")
    landed = F.struct(F.col("ARR_DEL15").alias("flag"), F.col("CRS_ARR_TIMESTAMP").alias("arr"))
    linked = previous_leg(legs, F.when(flown(), landed), "previous", skip_nulls=True)
    cutoff = F.col("CRS_DEP_TIMESTAMP") - F.make_dt_interval(hours=F.lit(LEAD_HOURS))
    return linked.withColumns({
        "PR_ARR_DEL15": F.when(F.col("previous.arr") <= cutoff, F.col("previous.flag")),
        LABEL: F.when(flown(), F.col(LABEL))}).select(*CLEAN_FLIGHT_COLUMNS)


def stored_forecast(train: DataFrame, path: str) -> PipelineModel:
    """The forecast fitted on labelled rows, stored at ``path`` and read back; a finished one is reused.

    ``train`` has the columns of the joined table.  Fill values, category codes and
    the forest are one model.
    """
    if not workspace.is_finished(train.sparkSession, f"{path}/metadata"):
        model = models.fit_forest_pipeline(train, SELECTED_CATEGORICAL, SELECTED_NUMERIC, LABEL, POSITIVE,
                                           fills=modeling.fill_values(train))
        model.write().overwrite().save(path)
    return PipelineModel.load(path)


def score_scheduled_flights(legs: DataFrame, model_path: str, year: str = TEST_YEAR) -> DataFrame:
    """FLIGHT_ID, PROBABILITY and PREDICTION of every leg of ``year``, by a model of the years before.

    ``legs`` are ``scheduled_legs`` joined with their weather.
    """
    model = stored_forecast(legs.where((F.col("YEAR") < year) & F.col(LABEL).isNotNull()), model_path)
    return models.predict(model, legs.where(F.col("YEAR") == year), ["FLIGHT_ID"])


def _forest_scores(rows: DataFrame, year: str, numeric: list[str]) -> DataFrame:
    """LABEL, PROBABILITY and PREDICTION of the rows of ``year``, by a forest fitted on all rows before."""
    model = models.fit_forest_pipeline(rows.where(F.col("YEAR") < year), SELECTED_CATEGORICAL, numeric, LABEL, POSITIVE)
    label = models.label_column(LABEL, POSITIVE).cast("int").alias("LABEL")
    return models.predict(model, rows.where(F.col("YEAR") == year), [label])


def _rows_until(joined: DataFrame, year: str) -> DataFrame:
    """The forecast's columns of the model rows up to ``year``, filled from the labelled rows before it."""
    earlier = joined.where((F.col("YEAR") < year) & F.col(LABEL).isNotNull())
    return modeling.model_table(joined.where(F.col("YEAR") <= year), fit_on=earlier).select(
        "FLIGHT_ID", LABEL, "YEAR", *SELECTED_CATEGORICAL, *SELECTED_NUMERIC)


BACKTEST_SCHEMA = ("TEST_YEAR string, TRAIN_ROWS bigint, TEST_ROWS bigint, DELAYED bigint, TPR double, FPR double, "
                   "AUC_ROC double")


def backtest_by_year(joined: DataFrame) -> DataFrame:
    """How well a forest fitted on all earlier years forecasts each year: one row per year that has an earlier one.

    Fill values and category codes come from the earlier years too, so later years
    change nothing in a row.
    """
    spark = joined.sparkSession
    by_year = Window.orderBy("YEAR").rowsBetween(Window.unboundedPreceding, -1)
    years = joined.where(F.col(LABEL).isNotNull() & F.col("YEAR").isNotNull()).groupBy("YEAR").count().select(
        "YEAR", F.sum("count").over(by_year).alias("earlier")).where("earlier > 0").collect()
    if not years:
        return spark.createDataFrame([], BACKTEST_SCHEMA)
    scored = {r.YEAR: _forest_scores(saved(_rows_until(joined, r.YEAR)), r.YEAR, SELECTED_NUMERIC) for r in years}
    figures = evaluation.compare_models(scored)
    earlier = spark.createDataFrame([(r.YEAR, r.earlier) for r in years], "MODEL string, TRAIN_ROWS bigint")
    return figures.join(earlier, "MODEL").select(
        F.col("MODEL").alias("TEST_YEAR"), "TRAIN_ROWS", F.col("TOTAL").alias("TEST_ROWS"),
        (F.col("TP") + F.col("FN")).alias("DELAYED"), "TPR", "FPR", "AUC_ROC")


def compare_added_inputs(joined: DataFrame, added: DataFrame, year: str = TEST_YEAR) -> DataFrame:
    """The forecast of ``year`` with and without further inputs, fitted and judged on the same rows.

    ``added(FLIGHT_ID, DEPARTURE_DEMAND, CARRIER_MEAN_DELAY)`` has one row per flown leg.
    A missing mean delay becomes the average over the fitted rows.
    """
    rows = saved(_rows_until(joined, year).join(added, "FLIGHT_ID"))
    mean = rows.where(F.col("YEAR") < year).agg(F.avg("CARRIER_MEAN_DELAY")).first()[0]
    rows = rows.fillna({"CARRIER_MEAN_DELAY": mean or 0.0})
    figures = evaluation.compare_models({
        "selected": _forest_scores(rows, year, SELECTED_NUMERIC),
        "extended": _forest_scores(rows, year, SELECTED_NUMERIC + ADDED_INPUTS)})
    return figures.select(F.col("MODEL").alias("INPUT_SET"), "TP", "TN", "FP", "FN", "TOTAL", "TPR", "FPR", "PRECISION",
                          "AUC_ROC", "AUC_PR")
