"""The joined-table build: raw inputs to stage tables, each written once.

``FlightWeatherBuild`` reads the four raw tables with declared schemas and
produces each stage on first use.  With a stage folder, every stage is written
there and read back, so later stages start from Parquet (no re-run of earlier
lineage when an executor is lost) and a stopped build resumes from its last
finished stage.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from contrail import schemas, workspace
from contrail.operators.windows import SLICE_ROWS
from contrail.plans import cleaning, joined
from contrail.sources.sinks import stage_table
from contrail.sources.tables import scan_csv, scan_parquet

# Files written for the tables other teams read (the joined and model tables).
SHARED_TABLE_FILES = 10


class FlightWeatherBuild:
    """Stages of the flight and weather build over one set of inputs."""

    def __init__(self, spark: SparkSession, paths: Mapping[str, str],
                 stage_dir: str | None = None, slice_rows: int = SLICE_ROWS,
                 shared_files: int = SHARED_TABLE_FILES,
                 decoded_reports: DataFrame | None = None):
        """``paths`` gives the location of each raw input: flights, weather, airports
        and time_zones (a Parquet file or folder each; flat tables may also be CSV
        files with a header, named ``*.csv``).  ``slice_rows`` is the size
        of the per-station time slices the as-of join sorts; ``shared_files`` the
        file count of the joined and model tables.  ``decoded_reports``, when given,
        holds the US routine reports already decoded and localised (the columns of
        clean weather, for every station); the build then only selects the matched
        stations' rows from it instead of decoding the weather table."""
        self.spark = spark
        self.decoded_reports = decoded_reports
        self.shared_files = shared_files
        self.paths = dict(paths)
        self.stage_dir = stage_dir
        self.slice_rows = slice_rows
        self._tables: dict[str, DataFrame] = {}

    @staticmethod
    def folder_paths(folder: str) -> dict[str, str]:
        """The raw inputs as ``<folder>/<name>.parquet``."""
        return {name: f"{folder.rstrip('/')}/{name}.parquet" for name in schemas.RAW}

    @classmethod
    def for_folder(cls, spark: SparkSession, folder: str, staged: bool = True
                   ) -> "FlightWeatherBuild":
        """A build over ``<folder>/{flights,weather,airports,time_zones}.parquet``.

        Stages go to a folder under the session's checkpoint folder, named from
        the input folder and the state of its files: repeated calls reuse finished
        stages until an input is added to or replaced.
        """
        paths, stage_dir = cls.folder_paths(folder), None
        if staged:
            state = workspace.input_state(spark, *paths.values())
            stage_dir = workspace.run_folder(spark, "build", folder, state)
        return cls(spark, paths, stage_dir)

    def raw(self, name: str) -> DataFrame:
        """A raw input read with its declared schema (Parquet, or CSV with a header)."""
        path = self.paths[name]
        if path.lower().endswith(".csv"):
            # Airport names may hold line breaks; the table is small.
            return scan_csv(self.spark, path, schema=schemas.RAW[name], multi_line=name == "airports")
        return scan_parquet(self.spark, path, schemas.RAW[name])

    def stage(self, name: str, make: Callable[[], DataFrame], n_files: int | None = None
              ) -> DataFrame:
        """The stage ``name``: made once per build, written when a stage folder is set."""
        if name not in self._tables:
            path = f"{self.stage_dir}/{name}" if self.stage_dir is not None else None
            if path is not None and workspace.is_finished(self.spark, path):
                df = self.spark.read.parquet(path)
            else:
                df = make()
                if path is not None:
                    df = stage_table(df, path, n_files)
            self._tables[name] = df
        return self._tables[name]

    def clean_airports(self) -> DataFrame:
        return self.stage("clean_airports", lambda: cleaning.clean_airports(
            self.raw("airports"), self.raw("flights")))

    def clean_flights(self) -> DataFrame:
        return self.stage("clean_flights", lambda: cleaning.clean_flights(self.raw("flights")))

    def reduce_weather(self) -> DataFrame:
        return self.stage("reduce_weather", lambda: cleaning.reduce_weather(self.raw("weather")))

    def _report_positions(self) -> DataFrame:
        if self.decoded_reports is not None:
            return self.decoded_reports
        return self.reduce_weather()

    def match_stations(self) -> DataFrame:
        return self.stage("match_stations", lambda: cleaning.match_stations(
            self.clean_airports(), self._report_positions()))

    def station_zones(self) -> DataFrame:
        def make():
            from contrail.operators.geo import check_zone_ids

            zones = self.raw("time_zones")
            check_zone_ids(zones)
            return cleaning.station_zones(self.reduce_weather(), zones)
        return self.stage("station_zones", make)

    def clean_weather(self) -> DataFrame:
        if self.decoded_reports is not None:
            from contrail.operators.joins import semi_join_matched_stations

            return self.stage("clean_weather", lambda: semi_join_matched_stations(
                self.decoded_reports, "STATION", self.match_stations(), "STATION")
                .select(*cleaning.CLEAN_WEATHER_COLUMNS))
        return self.stage("clean_weather", lambda: cleaning.clean_weather(
            self.reduce_weather(), self.match_stations(), self.station_zones()))

    def flights_with_weather(self, open_ended: bool = False) -> DataFrame:
        name = "flights_with_weather_open_ended" if open_ended else "flights_with_weather"
        return self.stage(name, lambda: joined.flights_with_weather(
            self.clean_flights(), self.clean_airports(), self.match_stations(),
            self.clean_weather(), open_ended=open_ended, bucket_rows=self.slice_rows),
            n_files=self.shared_files)

    def model_table(self) -> DataFrame:
        """Labelled, imputed model rows, fill values fitted on the whole joined table."""
        from contrail.plans import modeling

        return self.stage("model_table", lambda: modeling.model_table(
            self.flights_with_weather()), n_files=self.shared_files)

    def scheduled_flights_with_weather(self) -> DataFrame:
        """Every scheduled leg once, flown or not, with the origin's latest report at the cutoff."""
        from contrail.plans import forecasts

        return self.stage("scheduled_flights_with_weather", lambda: joined.flights_with_weather(
            forecasts.scheduled_legs(self.raw("flights")), self.clean_airports(), self.match_stations(),
            self.clean_weather(), open_ended=True, bucket_rows=self.slice_rows), n_files=self.shared_files)

    def score_scheduled_flights(self) -> DataFrame:
        """Delay probabilities of the held-out year's schedule; the model and the scores are written."""
        from contrail.plans import forecasts

        root = self.stage_dir or f"{workspace.checkpoint_root(self.spark)}/{uuid.uuid4().hex}"
        return self.stage("scheduled_scores", lambda: forecasts.score_scheduled_flights(
            self.scheduled_flights_with_weather(), f"{root}/delay_forecast"))

    def lost_flights(self) -> DataFrame:
        """Raw flights that do not become labelled flights with weather, each with the REASON."""
        from contrail.plans import lost_flights

        return self.stage("lost_flights", lambda: lost_flights.reasons_by_flight(
            self.raw("flights"), self.flights_with_weather()).where("REASON <> 'kept'"))

    def split_tables(self, seed: int = 42) -> dict[str, DataFrame]:
        """The model table split into train, validation and test tables (10 files each).

        The split is drawn once and written; the three tables are read back from
        that one written assignment, so they are disjoint and complete even if
        a task is retried.
        """
        from contrail.plans import modeling

        assigned = self.stage("model_split", lambda: modeling.split_model_table(
            self.model_table(), seed))
        return {name: self.stage(f"split_{name}",
                                 lambda n=name: assigned.where(f"SPLIT = '{n}'").drop("SPLIT"),
                                 n_files=self.shared_files)
                for name in ("train", "validation", "test")}

    def stage_row_counts(self) -> DataFrame:
        """Row counts of the raw inputs and of every stage of the joined-table build."""
        from functools import reduce

        from pyspark.sql import functions as F

        tables = {name: self.raw(name) for name in ("flights", "weather", "airports", "time_zones")}
        tables.update({
            "clean_airports": self.clean_airports(), "clean_flights": self.clean_flights(),
            "reduce_weather": self.reduce_weather(), "match_stations": self.match_stations(),
            "clean_weather": self.clean_weather(),
            "flights_with_weather": self.flights_with_weather(),
            "model_table": self.model_table(),
        })
        counts = [df.agg(F.count(F.lit(1)).alias("ROWS")).select(F.lit(n).alias("STAGE"), "ROWS")
                  for n, df in tables.items()]
        return reduce(DataFrame.unionByName, counts)

    def holdout_model_table(self) -> DataFrame:
        """The model table with fill values fitted on the rows outside the held-out year."""
        from pyspark.sql import functions as F

        from contrail.plans import modeling

        def make():
            joined_rows = self.flights_with_weather()
            fit_rows = joined_rows.where(F.col("YEAR") != F.lit(modeling.TEST_YEAR))
            return modeling.model_table(joined_rows, fit_on=fit_rows)
        return self.stage("holdout_model_table", make, n_files=self.shared_files)

    def holdout_split_tables(self, seed: int = 42) -> dict[str, DataFrame]:
        """Training, validation and test tables of the held-out-fill model table."""
        from contrail.plans import modeling

        assigned = self.stage("holdout_split", lambda: modeling.split_model_table(
            self.holdout_model_table(), seed))
        return {name: self.stage(f"holdout_{name}",
                                 lambda n=name: assigned.where(f"SPLIT = '{n}'").drop("SPLIT"),
                                 n_files=self.shared_files)
                for name in ("train", "validation", "test")}

    def profile_joined_table(self) -> DataFrame:
        """Run every profile of the joined table, write each report, list what was written.

        Returns one row per report: REPORT, ROWS (its row count) and PATH.
        """
        from pyspark.sql import functions as F

        from contrail.plans import reports

        joined_rows = self.flights_with_weather()
        flights = self.clean_flights()
        suite = {
            "null_counts": lambda: reports.null_counts(joined_rows),
            "measure_histograms": lambda: reports.measure_histograms(joined_rows),
            "measure_correlations": lambda: reports.measure_correlations(joined_rows),
            "imputation_values": lambda: reports.imputation_values(joined_rows),
            "approx_measure_medians": lambda: reports.approx_measure_medians(joined_rows),
            "carrier_delay_with_weather": lambda: reports.carrier_delay_with_weather(joined_rows),
            "weather_coverage_by_origin": lambda: reports.weather_coverage_by_origin(joined_rows),
            "delay_rate_by_weather_observation":
                lambda: reports.delay_rate_by_weather_observation(joined_rows),
            "delay_rate_by_visibility_band":
                lambda: reports.delay_rate_by_visibility_band(joined_rows),
            "labelled_count_by_year": lambda: reports.labelled_count_by_year(flights),
            "class_balance": lambda: reports.class_balance(flights),
            "delay_rate_by_carrier": lambda: reports.delay_rate_by_carrier(flights),
            "delay_rate_by_weekday": lambda: reports.delay_rate_by_weekday(flights),
            "delay_rate_by_month": lambda: reports.delay_rate_by_month(flights),
            "delay_rate_by_time_block": lambda: reports.delay_rate_by_time_block(flights),
            "delay_rate_by_scheduled_hour": lambda: reports.delay_rate_by_scheduled_hour(flights),
            "departure_rate_by_origin": lambda: reports.departure_rate_by_origin(flights),
            "arrival_rate_by_origin": lambda: reports.arrival_rate_by_origin(flights),
        }
        listed = []
        for name, make in suite.items():
            table = self.stage(f"profile/{name}", make, n_files=1)
            where = f"{self.stage_dir}/profile/{name}" if self.stage_dir else None
            listed.append(table.agg(F.count(F.lit(1)).alias("ROWS"))
                          .select(F.lit(name).alias("REPORT"), "ROWS",
                                  F.lit(where).cast("string").alias("PATH")))
        from functools import reduce

        return reduce(DataFrame.unionByName, listed)


# DuckDB SQL of the stage row counts over the raw views.
def _stage_row_counts_sql() -> str:
    from contrail.plans.modeling import MODEL_TABLE_CTES

    names = ["flights", "weather", "airports", "time_zones", "clean_airports", "clean_flights",
             "reduce_weather", "match_stations", "clean_weather", "flights_with_weather",
             "model_table"]
    counts = "\nUNION ALL\n".join(
        f"SELECT '{n}' AS STAGE, count(*) AS ROWS FROM {n}" for n in names)
    return f"WITH {MODEL_TABLE_CTES}\n{counts}"


STAGE_ROW_COUNTS_SQL = _stage_row_counts_sql()
