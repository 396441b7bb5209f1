"""Forecasts on small made-up schedules: what is known ahead counts, what comes later changes nothing."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from contrail import jobs, schemas
from contrail.operators import models
from contrail.operators.windows import neighbour_value
from contrail.plans import added_inputs, forecasts, lost_flights
from contrail.plans.build import FlightWeatherBuild

from .conftest import folder


def _legs(spark, rows: list[dict]):
    """Made-up legs with the columns of the raw flights; what a row leaves out is an ordinary value."""
    usual = {"YEAR": 2018, "QUARTER": 1, "MONTH": 1, "DAY_OF_MONTH": 1, "DAY_OF_WEEK": 1, "FL_DATE": "2018-01-01",
             "OP_UNIQUE_CARRIER": "AA", "OP_CARRIER": "AA", "TAIL_NUM": "N1", "OP_CARRIER_FL_NUM": 1, "ORIGIN": "AAA",
             "DEST": "BBB", "CRS_DEP_TIME": 900, "CRS_ARR_TIME": 1000, "DEP_DELAY_NEW": 0.0, "DEP_DEL15": 0.0, "ARR_DEL15": 0.0,
             "CANCELLED": 0.0, "DIVERTED": 0.0, "DISTANCE": 100.0}
    names = schemas.FLIGHTS.names
    return spark.createDataFrame([tuple((usual | r).get(n) for n in names) for r in rows], schemas.FLIGHTS)


def test_previous_leg_is_the_last_flown_one_that_landed_in_time(spark):
    legs = _legs(spark, [
        {"FLIGHT_ID": 1, "CRS_DEP_TIME": 600, "CRS_ARR_TIME": 700, "ARR_DEL15": 1.0},
        {"FLIGHT_ID": 2, "CRS_DEP_TIME": 800, "CRS_ARR_TIME": 830, "CANCELLED": 1.0, "ARR_DEL15": None},
        {"FLIGHT_ID": 3, "CRS_DEP_TIME": 900, "CRS_ARR_TIME": 1000},   # leg 1 was due two hours before
        {"FLIGHT_ID": 3, "CRS_DEP_TIME": 900, "CRS_ARR_TIME": 1000},   # a copy
        {"FLIGHT_ID": 4, "CRS_DEP_TIME": 1100, "CRS_ARR_TIME": 1200, "DIVERTED": 1.0, "DEP_DEL15": 1.0},  # leg 3 lands too late
        {"FLIGHT_ID": 5, "CRS_DEP_TIME": 1300, "CRS_ARR_TIME": 1400}])
    got = {r.FLIGHT_ID: (r.PR_ARR_DEL15, r.DEP_DEL15) for r in forecasts.scheduled_legs(legs).collect()}
    assert got == {1: (None, "0.0"), 2: (None, None), 3: ("1.0", "0.0"), 4: (None, None), 5: ("0.0", "0.0")}


@pytest.mark.parametrize("width", [None, 3])
def test_last_known_value_before_each_row(spark, width):
    values = [None, 5, None, None, None, None, None, None, 7, None, None]
    frame = spark.createDataFrame([("k", t, v) for t, v in enumerate(values)] + [("q", 0, 1), ("q", 9, None)], "k string, t int, v int")
    bucket = F.floor(F.col("t") / width) if width else None
    found = neighbour_value(frame, "k", ["t"], F.col("v"), "before", bucket=bucket, skip_nulls=True)
    got = {(r.k, r.t): r.before for r in found.collect()}
    assert got == {("k", t): next((v for v in values[:t][::-1] if v is not None), None) for t in range(len(values))} | {
        ("q", 0): None, ("q", 9): 1}


def test_stored_forecast_scores_like_the_fitted_one(spark, tmp_path):
    rows = [(i, "late" if i % 3 else "early", f"c{i % 5}", float(i % 7) if i % 4 else None, "1.0" if i % 3 else "0.0") for i in range(200)]
    schema = "FLIGHT_ID int, a string, b string, x double, y string"
    model = models.fit_forest_pipeline(spark.createDataFrame(rows, schema), ["a", "b"], ["x"], "y", "1.0", fills={"x": 3.0})
    model.write().overwrite().save(f"{tmp_path}/model")
    stored = PipelineModel.load(f"{tmp_path}/model")
    new = spark.createDataFrame([(1, "late", "c1", None, None), (2, "late", "c1", 3.0, None), (3, "unseen", None, None, None)], schema)
    fitted, read = (models.predict(m, new, ["FLIGHT_ID"]).collect() for m in (model, stored))
    assert fitted == read and len(read) == 3
    assert read[0].PROBABILITY == read[1].PROBABILITY > 0.5  # a gap counts as the fill value


def test_a_model_of_one_class_scores_zero(spark):
    rows = spark.createDataFrame([(i, "a", 1.0, "0.0") for i in range(9)], "FLIGHT_ID int, a string, x double, y string")
    model = models.fit_forest_pipeline(rows, ["a"], ["x"], "y", "1.0")
    assert {r.PROBABILITY for r in models.predict(model, rows, ["FLIGHT_ID"]).collect()} == {0.0}


def test_every_leg_of_the_schedule_gets_a_score(spark):
    small = folder("sf0.001")
    rows = jobs.score_scheduled_flights(spark, small).collect()
    ids = {r[0] for r in FlightWeatherBuild.for_folder(spark, small).raw("flights").where("YEAR = 2019").select("FLIGHT_ID").collect()}
    assert len(rows) == len(ids) and {r.FLIGHT_ID for r in rows} == ids
    assert all(0 <= r.PROBABILITY <= 1 and r.PREDICTION == (r.PROBABILITY > 0.5) for r in rows)


def test_later_delays_never_change_carrier_history(spark):
    dates = ["2018-01-01", "2018-01-02", "2018-01-02", "2018-01-04"]
    legs = [{"FLIGHT_ID": i, "FL_DATE": d, "DEP_DELAY_NEW": 10.0 * i} for i, d in enumerate(dates, 1)]
    want = {1: None, 2: 10.0, 3: 10.0, 4: 20.0}
    for late in (0.0, 500.0):
        legs[3]["DEP_DELAY_NEW"] = late
        got = added_inputs.demand_and_delay_inputs(_legs(spark, legs + [legs[0]])).collect()
        assert {r.FLIGHT_ID: r.CARRIER_MEAN_DELAY for r in got} == want
        assert {r.FLIGHT_ID: r.DEPARTURE_DEMAND for r in got} == {1: 1, 2: 2, 3: 2, 4: 1}


def test_backtest_grows_and_ignores_later_years(spark):
    joined = FlightWeatherBuild.for_folder(spark, folder("sf0.001")).flights_with_weather()
    rows = {r.TEST_YEAR: r for r in jobs.backtest_by_year(spark, folder("sf0.001")).collect()}
    years = sorted(rows)
    assert years == sorted(r[0] for r in joined.where("DEP_DEL15 IS NOT NULL").select("YEAR").distinct().collect())[1:]
    for a, b in zip(years, years[1:]):
        assert rows[a].TRAIN_ROWS + rows[a].TEST_ROWS == rows[b].TRAIN_ROWS
    cut = years[1]
    fewer = {r.TEST_YEAR: r for r in forecasts.backtest_by_year(joined.where(F.col("YEAR") <= cut)).collect()}
    assert set(fewer) == set(years[:2])
    for year, row in fewer.items():
        assert (row.TRAIN_ROWS, row.TEST_ROWS, row.DELAYED) == (rows[year].TRAIN_ROWS, rows[year].TEST_ROWS, rows[year].DELAYED)
        assert row.AUC_ROC == pytest.approx(rows[year].AUC_ROC, abs=0.05)  # trees sample by partition
    assert forecasts.backtest_by_year(joined.where(F.col("YEAR") == years[0])).count() == 0


def test_input_sets_are_judged_on_the_same_rows(spark):
    rows = {r.INPUT_SET: r for r in jobs.compare_added_inputs(spark, folder("sf0.001")).collect()}
    assert set(rows) == {"selected", "extended"}
    a, b = rows["selected"], rows["extended"]
    held_out = jobs.model_table(spark, folder("sf0.001")).where("YEAR = '2019'")
    assert a.TOTAL == b.TOTAL == held_out.count()
    assert a.TP + a.FN == b.TP + b.FN == held_out.where("DEP_DEL15 = '1.0'").count()


def test_every_raw_row_has_one_reason(spark):
    at = datetime(2018, 1, 1, 9)
    flights = _legs(spark, [{"FLIGHT_ID": 1}, {"FLIGHT_ID": 1}, {"FLIGHT_ID": 2, "CANCELLED": 1.0}, {"FLIGHT_ID": 3, "DIVERTED": 1.0},
                            {"FLIGHT_ID": 4, "CANCELLED": None}, {"FLIGHT_ID": 5, "DEP_DEL15": None}, {"FLIGHT_ID": 6},
                            {"FLIGHT_ID": 7}, {"FLIGHT_ID": 8}, {"FLIGHT_ID": None}, {"FLIGHT_ID": None}])
    joined = spark.createDataFrame([(1, at, "s", 9), (1, at, "s", 9), (5, at, "s", 9), (6, None, "s", None), (7, at, None, None),
                                    (8, at, "s", None)], "FLIGHT_ID bigint, CRS_DEP_TIMESTAMP timestamp_ntz, WEATHER_STATION string, OBS_ID bigint")
    lost = lost_flights.reasons_by_flight(flights, joined).where("REASON <> 'kept'")
    assert lost.columns == [*flights.columns, "REASON"]
    got = {r.REASON: r.ROWS for r in lost_flights.count_by_reason(flights, lost).collect()}
    assert got == dict.fromkeys(lost_flights.REASONS, 1) | {"no_departure_time": 3}
    none = lost_flights.count_by_reason(flights.limit(0), lost.limit(0)).collect()
    assert [r.ROWS for r in none] == [0] * 9
