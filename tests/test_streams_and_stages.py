"""Streams fed in several files and restarted part way; stages resumed from disk."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from contrail.plans import build as build_module
from contrail.plans import cleaning
from contrail.plans.build import FlightWeatherBuild
from contrail.sources import sinks
from contrail.streaming.flights import hourly_origin_delays
from contrail.streaming.weather import (
    dedupe_weather,
    latest_station_conditions,
    station_daily_reports,
)

from .conftest import folder
from .helpers import assert_same_rows, duck

DATA = folder("sf0.01")


def _chunks(table: str, parts: int) -> tuple[str, list[str]]:
    """The table cut, in stored order, into ``parts`` files written to a new folder."""
    rows = pq.read_table(f"{DATA}/{table}.parquet")
    out = tempfile.mkdtemp(prefix=f"contrail-stream-{table}-")
    step = -(-rows.num_rows // parts)
    names = []
    for i in range(parts):
        name = os.path.join(out, f"part-{i:03d}.parquet")
        pq.write_table(rows.slice(i * step, step), name)
        names.append(name)
    return out, names


def _run_in_two_goes(spark, table, job, parts=4):
    """Feed half the files, stop, add the rest, restart from the checkpoint."""
    src, names = _chunks(table, parts)
    hold = tempfile.mkdtemp(prefix="contrail-held-")
    later = names[parts // 2:]
    for n in later:
        os.rename(n, os.path.join(hold, os.path.basename(n)))
    run = tempfile.mkdtemp(prefix="contrail-run-")
    job(spark, src, run, files_per_trigger=1)
    for n in later:
        os.rename(os.path.join(hold, os.path.basename(n)), n)
    return job(spark, src, run, files_per_trigger=1)


@pytest.mark.parametrize("job,sql", [
    (dedupe_weather, "SELECT DISTINCT * FROM weather"),
    (station_daily_reports, None),
    (latest_station_conditions, None),
])
def test_weather_streams_restart_without_loss_or_repeats(spark, job, sql):
    from contrail.streaming import flights as stream_sql

    got = _run_in_two_goes(spark, "weather", job).toPandas()
    if sql is None:
        sql = {station_daily_reports: stream_sql.STREAM_STATION_DAILY_REPORTS_SQL,
               latest_station_conditions: stream_sql.STREAM_LATEST_STATION_CONDITIONS_SQL}[job]
    want = duck(DATA).execute(sql).fetchdf()
    assert_same_rows(got, want, job.__name__)


def test_origin_hour_counts_restart(spark):
    from contrail.streaming.flights import STREAM_HOURLY_ORIGIN_DELAYS_SQL

    got = _run_in_two_goes(spark, "flights", hourly_origin_delays).toPandas()
    want = duck(DATA).execute(STREAM_HOURLY_ORIGIN_DELAYS_SQL).fetchdf()
    assert_same_rows(got, want, "hourly_origin_delays")


def test_finished_stage_is_read_back_not_recomputed(spark, monkeypatch):
    stage_dir = tempfile.mkdtemp(prefix="contrail-stages-")
    first = FlightWeatherBuild(spark, FlightWeatherBuild.folder_paths(DATA), stage_dir)
    n = first.clean_airports().count()

    def refuse(*args, **kwargs):
        raise AssertionError("a finished stage was recomputed")

    monkeypatch.setattr(cleaning, "clean_airports", refuse)
    again = FlightWeatherBuild(spark, FlightWeatherBuild.folder_paths(DATA), stage_dir)
    assert again.clean_airports().count() == n
    assert build_module.SHARED_TABLE_FILES == 10


def test_clean_weather_stream_restarts(spark):
    from contrail.plans.cleaning import CLEAN_WEATHER_SQL
    from contrail.streaming.weather import clean_weather_stream, static_tables

    airports, flights, zones = static_tables(spark, f"{DATA}/airports.parquet",
                                             f"{DATA}/flights.parquet",
                                             f"{DATA}/time_zones.parquet")

    def job(spark, src, run, files_per_trigger):
        return clean_weather_stream(spark, src, airports, flights, zones, run,
                                    files_per_trigger=files_per_trigger)

    got = _run_in_two_goes(spark, "weather", job).toPandas()
    # Repeated deliveries are identical rows, so the batch result over distinct rows is
    # what the stream must end with.
    sql = CLEAN_WEATHER_SQL.replace("FROM weather WHERE", "FROM (SELECT DISTINCT * FROM weather) WHERE")
    want = duck(DATA).execute(sql).fetchdf()
    assert_same_rows(got, want, "clean_weather_stream")


def test_airports_read_from_csv_give_the_same_clean_airports(spark):
    import pandas as pd

    out = tempfile.mkdtemp(prefix="contrail-csv-")
    csv_path = os.path.join(out, "airports.csv")
    pd.read_parquet(f"{DATA}/airports.parquet").to_csv(csv_path, index=False)
    paths = FlightWeatherBuild.folder_paths(DATA)
    from_parquet = FlightWeatherBuild(spark, paths).clean_airports().toPandas()
    from_csv = FlightWeatherBuild(spark, {**paths, "airports": csv_path}).clean_airports().toPandas()
    assert_same_rows(from_csv, from_parquet, "clean_airports from csv")


def test_streamed_join_restarts_and_revises(spark):
    from contrail.streaming.flights import (
        STREAM_FLIGHTS_WITH_WEATHER_SQL,
        flights_with_weather_stream,
    )

    f_src, f_names = _chunks("flights", 3)
    w_src, w_names = _chunks("weather", 3)
    hold = tempfile.mkdtemp(prefix="contrail-held-")
    later = f_names[1:] + w_names[1:]
    for n in later:
        os.rename(n, os.path.join(hold, os.path.basename(n) + ("-f" if n in f_names else "-w")))
    run = tempfile.mkdtemp(prefix="contrail-run-")
    args = (f"{DATA}/airports.parquet", f"{DATA}/time_zones.parquet", run)
    first = flights_with_weather_stream(spark, f_src, w_src, *args, files_per_trigger=1).count()
    for n in later:
        os.rename(os.path.join(hold, os.path.basename(n) + ("-f" if n in f_names else "-w")), n)
    got = flights_with_weather_stream(spark, f_src, w_src, *args, files_per_trigger=1).toPandas()
    want = duck(DATA).execute(STREAM_FLIGHTS_WITH_WEATHER_SQL).fetchdf()
    assert 0 < first < len(got)
    assert_same_rows(got, want, "flights_with_weather_stream")


def test_written_tables_are_compressed_with_zstandard(spark, tmp_path):
    sinks.sink_parquet(spark.range(100), str(tmp_path / "plain"))
    sinks.sink_parquet_files(spark.range(100), str(tmp_path / "files"), 3)
    for name in ("plain", "files"):
        written = spark.read.parquet(str(tmp_path / name)).inputFiles()
        assert written and all(f.endswith(".zstd.parquet") for f in written)
