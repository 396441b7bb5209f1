"""One function per job: ``job(spark, folder) -> DataFrame``.

``folder`` holds the raw inputs as ``flights.parquet``, ``weather.parquet``,
``airports.parquet`` and ``time_zones.parquet``.  Jobs over the joined table
share one staged build per input folder (see ``contrail.plans.build``), so the
stages are computed once and later jobs read them back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.plans import added_inputs, cleaning, forecasts, lost_flights, reports, schedules
from contrail.plans.build import FlightWeatherBuild


def _build(spark: SparkSession, folder: str) -> FlightWeatherBuild:
    return FlightWeatherBuild.for_folder(spark, folder)


def clean_airports(spark: SparkSession, folder: str) -> DataFrame:
    """US airports, one point each, used by some flight; written as a stage."""
    return _build(spark, folder).clean_airports()


def clean_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Flown legs with typed features and the previous-leg delay flag; written as a stage."""
    return _build(spark, folder).clean_flights()


def reduce_weather(spark: SparkSession, folder: str) -> DataFrame:
    """US routine hourly reports, 20 columns; written as a stage."""
    return _build(spark, folder).reduce_weather()


def match_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest report station of each clean airport; written as a stage."""
    return _build(spark, folder).match_stations()


def decode_measures(spark: SparkSession, folder: str) -> DataFrame:
    """The 13 decoded measures of every weather report."""
    return cleaning.decode_measures(_build(spark, folder).raw("weather"))


def assign_timezone(spark: SparkSession, folder: str) -> DataFrame:
    """Time zone of every distinct weather report position."""
    b = _build(spark, folder)
    return cleaning.station_zones(b.raw("weather"), b.raw("time_zones"))


def clean_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded, localised reports of matched stations; written as a stage."""
    return _build(spark, folder).clean_weather()


def flights_with_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Each clean flight with its origin's weather as of two hours before departure."""
    return _build(spark, folder).flights_with_weather()


def flights_with_weather_open_ended(spark: SparkSession, folder: str) -> DataFrame:
    """The point-in-time join where a station's last report may also match."""
    return _build(spark, folder).flights_with_weather(open_ended=True)


# ---- reports over clean flights ----

def _flights_report(report):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return report(_build(spark, folder).clean_flights())
    job.__doc__ = report.__doc__
    job.__name__ = report.__name__
    return job


labelled_count_by_year = _flights_report(reports.labelled_count_by_year)
class_balance = _flights_report(reports.class_balance)
delay_rate_by_carrier = _flights_report(reports.delay_rate_by_carrier)
delay_rate_by_weekday = _flights_report(reports.delay_rate_by_weekday)
delay_rate_by_month = _flights_report(reports.delay_rate_by_month)
delay_rate_by_time_block = _flights_report(reports.delay_rate_by_time_block)
delay_rate_by_scheduled_hour = _flights_report(reports.delay_rate_by_scheduled_hour)
departure_rate_by_origin = _flights_report(reports.departure_rate_by_origin)
arrival_rate_by_origin = _flights_report(reports.arrival_rate_by_origin)
delay_rate_by_origin_and_hour = _flights_report(reports.delay_rate_by_origin_and_hour)
delay_rate_by_carrier_and_year = _flights_report(reports.delay_rate_by_carrier_and_year)
delay_rate_by_previous_leg = _flights_report(reports.delay_rate_by_previous_leg)
delay_rate_by_distance_group = _flights_report(reports.delay_rate_by_distance_group)
delay_rate_by_route = _flights_report(reports.delay_rate_by_route)
late_arrival_runs = _flights_report(reports.late_arrival_runs)
delay_rate_by_origin_congestion = _flights_report(reports.delay_rate_by_origin_congestion)

delay_rate_by_aircraft_rotation_position = _flights_report(schedules.delay_rate_by_aircraft_rotation_position)


def delay_rate_by_scheduled_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Flown legs and both delay rates by scheduled flight time in whole hours."""
    return schedules.delay_rate_by_scheduled_duration(_build(spark, folder).raw("flights"))


def scheduled_times_in_utc(spark: SparkSession, folder: str) -> DataFrame:
    """Each leg's scheduled departure and arrival in UTC, and its local arrival."""
    build = _build(spark, folder)
    return schedules.scheduled_times_in_utc(build.raw("flights"), build.clean_airports(), build.raw("time_zones"))


def delay_cause_minutes_by_carrier(spark: SparkSession, folder: str) -> DataFrame:
    """Per carrier: late arrivals and the mean minutes of each recorded delay cause."""
    return reports.delay_cause_minutes_by_carrier(_build(spark, folder).raw("flights"))


def previous_leg_known_at_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """Previous-leg delay flag masked unless that leg was due to land by the cutoff."""
    return reports.previous_leg_known_at_cutoff(_build(spark, folder).raw("flights"))


# ---- reports over weather stages ----

def distinct_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct station identities and positions among US routine reports."""
    return reports.distinct_stations(_build(spark, folder).reduce_weather())


def measure_quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per measure: US routine reports missing, sentinel, rejected, unreadable or valid."""
    return reports.measure_quality_audit(_build(spark, folder).reduce_weather())


def report_validity_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Validity interval of each clean report, in epoch seconds of its local minute."""
    return reports.report_validity_intervals(_build(spark, folder).clean_weather())


def station_report_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per matched station: report count, first and last report, longest silence."""
    return reports.station_report_gaps(_build(spark, folder).clean_weather())


# ---- reports over the joined table ----

def _joined_report(report):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return report(_build(spark, folder).flights_with_weather())
    job.__doc__ = report.__doc__
    job.__name__ = report.__name__
    return job


carrier_delay_with_weather = _joined_report(reports.carrier_delay_with_weather)
delay_rate_by_weather_observation = _joined_report(reports.delay_rate_by_weather_observation)
weather_coverage_by_origin = _joined_report(reports.weather_coverage_by_origin)
imputation_values = _joined_report(reports.imputation_values)
approx_measure_medians = _joined_report(reports.approx_measure_medians)
null_counts = _joined_report(reports.null_counts)
measure_histograms = _joined_report(reports.measure_histograms)
measure_correlations = _joined_report(reports.measure_correlations)
delay_rate_by_visibility_band = _joined_report(reports.delay_rate_by_visibility_band)
delay_rate_by_measure_decile = _joined_report(reports.delay_rate_by_measure_decile)


def stage_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of each raw input and each build stage."""
    return _build(spark, folder).stage_row_counts()


def profile_joined_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every profile of the joined table, each written as a report; lists the reports."""
    return _build(spark, folder).profile_joined_table()


def model_table(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled, imputed model rows (written as 10 Parquet files)."""
    return _build(spark, folder).model_table()


def summarize_model_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Role, distinct values and gaps of every model column."""
    from contrail.plans.modeling import summarize_model_inputs as summary

    return summary(_build(spark, folder).model_table())


def split_model_table(spark: SparkSession, folder: str) -> DataFrame:
    """FLIGHT_ID, YEAR and SPLIT of every model row; each split is also written as a table."""
    from functools import reduce

    from pyspark.sql import functions as F

    parts = _build(spark, folder).split_tables()
    return reduce(DataFrame.unionByName, [
        df.select("FLIGHT_ID", "YEAR", F.lit(name).alias("SPLIT")) for name, df in parts.items()])


# ---- features and models ----

_RUNS: dict = {}


def _model_run(spark: SparkSession, folder: str, holdout_fills: bool = False):
    """One ModelRun per session, input folder and fill policy, so fits are shared by jobs."""
    from contrail.plans.classifiers import ModelRun

    build = _build(spark, folder)
    key = (spark.sparkContext.applicationId, build.stage_dir, holdout_fills)
    if key not in _RUNS:
        if holdout_fills:
            rows, splits = build.holdout_model_table(), build.holdout_split_tables()
        else:
            rows, splits = build.model_table(), build.split_tables()
        _RUNS[key] = ModelRun(spark, rows, splits)
    return _RUNS[key]


def index_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency-ranked codes of the 12 categorical model inputs."""
    from contrail.operators.features import index_categories as codes
    from contrail.plans.modeling import CATEGORICAL

    return codes(_build(spark, folder).model_table(), CATEGORICAL)


def standardize_measures(spark: SparkSession, folder: str) -> DataFrame:
    """The 11 numeric model inputs centred and scaled (sample standard deviation)."""
    from contrail.operators.features import standardize
    from contrail.plans.modeling import NUMERIC

    return standardize(_build(spark, folder).model_table(), NUMERIC, keep=["FLIGHT_ID"])


def explained_variance(spark: SparkSession, folder: str) -> DataFrame:
    """Variance share of each principal component of the standardized numeric inputs."""
    from contrail.operators.features import explained_variance as shares
    from contrail.plans.modeling import NUMERIC

    z = standardize_measures(spark, folder)
    return shares(z, [f"Z_{c}" for c in NUMERIC])


def pca_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Each model row projected on the 11 principal components of its standardized inputs."""
    from contrail.operators.features import pca_project
    from contrail.plans.modeling import NUMERIC

    z = standardize_measures(spark, folder)
    return pca_project(z, [f"Z_{c}" for c in NUMERIC], len(NUMERIC), keep=["FLIGHT_ID"])


def baseline_origin_hour_score(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out flights scored by the historical delay share of their origin and hour."""
    from contrail.plans.classifiers import baseline_origin_hour_score as baseline

    return baseline(_build(spark, folder).model_table())


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts of the previous-leg prediction on the held-out year."""
    from contrail.operators.evaluation import confusion_matrix as counts

    return counts(baseline_origin_hour_score(spark, folder))


def classification_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Rates and precision of the previous-leg prediction on the held-out year."""
    from contrail.operators.evaluation import classification_rates as rates

    return rates(baseline_origin_hour_score(spark, folder))


def area_under_roc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact ROC area of the historical-rate score on the held-out year."""
    from contrail.operators.evaluation import area_under_roc as roc

    return roc(baseline_origin_hour_score(spark, folder), "LABEL", "SCORE")


def area_under_pr(spark: SparkSession, folder: str) -> DataFrame:
    """Exact precision-recall area of the historical-rate score on the held-out year."""
    from contrail.operators.evaluation import area_under_pr as pr

    return pr(baseline_origin_hour_score(spark, folder), "LABEL", "SCORE")


def error_rates_by_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Hits and false alarms of the historical-rate score at every threshold."""
    from contrail.operators.evaluation import error_rates_by_threshold as by_threshold

    return by_threshold(baseline_origin_hour_score(spark, folder))


def decision_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out rows scored by one decision tree on all 23 model inputs."""
    return _model_run(spark, folder).decision_tree_scores()


def random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out rows scored by a random forest on the 12 selected inputs."""
    return _model_run(spark, folder).random_forest_scores()


def gradient_boosted_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out rows scored by boosted trees (logistic loss, 50 rounds, depth 10)."""
    return _model_run(spark, folder).boosted_trees_scores()


def tune_decision_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validated AUC of every (depth, bins) grid point of a decision tree."""
    return _model_run(spark, folder).decision_tree_tuning()


def tune_random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validated AUC of every (depth, trees) grid point of a random forest."""
    return _model_run(spark, folder).random_forest_tuning()


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Inputs ranked by importance in the tuned random forest."""
    return _model_run(spark, folder).feature_importance()


def score_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Every held-out flight scored by the tuned forest; the scores are written as a table."""
    build = _build(spark, folder)
    return build.stage("scored_flights", lambda: _model_run(spark, folder).tuned_forest_scores())


def train_and_evaluate(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the three model families with held-out-year fills; metrics per model, written."""
    build = _build(spark, folder)
    return build.stage("model_metrics",
                       lambda: _model_run(spark, folder, holdout_fills=True).evaluate())


def score_scheduled_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Every leg scheduled in the held-out year, scored before its outcome by a stored model."""
    return _build(spark, folder).score_scheduled_flights()


def backtest_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of the forecast for each year in turn, fitted on the years before it; written."""
    build = _build(spark, folder)
    return build.stage("backtest", lambda: forecasts.backtest_by_year(build.flights_with_weather()))


def demand_and_delay_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Departures scheduled in the same hour, and the carrier's mean delay on earlier dates, per flown leg."""
    build = _build(spark, folder)
    return build.stage("demand_and_delay_inputs", lambda: added_inputs.demand_and_delay_inputs(build.raw("flights")))


def compare_added_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """The forecast with and without demand and carrier history, on the same held-out flights; written."""
    build = _build(spark, folder)
    return build.stage("added_inputs_compared", lambda: forecasts.compare_added_inputs(
        build.flights_with_weather(), demand_and_delay_inputs(spark, folder)))


def code_categories_by_delay_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Categorical model inputs as the delay rate of their value in other years."""
    return added_inputs.code_categories_by_delay_rate(_build(spark, folder).raw("flights"))


def report_lost_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Raw flight rows per reason for which they drop out; the lost rows are written as a table."""
    build = _build(spark, folder)
    return lost_flights.count_by_reason(build.raw("flights"), build.lost_flights())


# ---- streams over the input folder ----

def _stream_dir(spark: SparkSession, kind: str, folder: str) -> str:
    from contrail import workspace

    return workspace.run_folder(spark, kind, folder)


def stream_dedupe_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Weather read as a stream, each report appended once to a de-duplicated table."""
    from contrail.streaming.weather import dedupe_weather

    paths = FlightWeatherBuild.folder_paths(folder)
    return dedupe_weather(spark, paths["weather"], _stream_dir(spark, "stream-dedupe", folder))


def stream_clean_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Weather read as a stream, decoded and localised as it arrives."""
    from contrail.streaming.weather import clean_weather_stream, static_tables

    paths = FlightWeatherBuild.folder_paths(folder)
    airports, flights, zones = static_tables(spark, paths["airports"], paths["flights"],
                                             paths["time_zones"])
    return clean_weather_stream(spark, paths["weather"], airports, flights, zones,
                                _stream_dir(spark, "stream-clean-weather", folder))


def stream_station_daily_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Running per-station, per-day report counts from the weather stream."""
    from contrail.streaming.weather import station_daily_reports

    paths = FlightWeatherBuild.folder_paths(folder)
    return station_daily_reports(spark, paths["weather"],
                                 _stream_dir(spark, "stream-station-days", folder))


def stream_latest_station_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """Current conditions per US station, upserted from the weather stream."""
    from contrail.streaming.weather import latest_station_conditions

    paths = FlightWeatherBuild.folder_paths(folder)
    return latest_station_conditions(spark, paths["weather"],
                                     _stream_dir(spark, "stream-conditions", folder))


def stream_hourly_origin_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Running departure counts per origin, date and hour from the flight stream."""
    from contrail.streaming.flights import hourly_origin_delays

    paths = FlightWeatherBuild.folder_paths(folder)
    return hourly_origin_delays(spark, paths["flights"],
                                _stream_dir(spark, "stream-origin-hours", folder))


def stream_flights_with_weather(spark: SparkSession, folder: str) -> DataFrame:
    """The point-in-time join over flight and weather streams, revised as reports arrive."""
    from contrail.streaming.flights import flights_with_weather_stream

    paths = FlightWeatherBuild.folder_paths(folder)
    return flights_with_weather_stream(spark, paths["flights"], paths["weather"],
                                       paths["airports"], paths["time_zones"],
                                       _stream_dir(spark, "stream-joined", folder))
