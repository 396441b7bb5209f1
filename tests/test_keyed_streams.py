"""Tables that streams keep: one row per key on disk, and a join that only redoes what changed."""

from __future__ import annotations

import shutil
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail import schemas
from contrail.plans.build import FlightWeatherBuild
from contrail.plans.joined import place_flights
from contrail.sources.keyed_tables import KeyedTable
from contrail.sources.sinks import sink_parquet
from contrail.streaming.flights import flights_with_weather_stream, hourly_origin_delays
from contrail.streaming.joined_slices import JoinedSlices

from .conftest import folder

SMALL = folder("sf0.001")
SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.IntegerType())])


@pytest.fixture
def table(spark):
    return KeyedTable(spark, tempfile.mkdtemp(prefix="contrail-keyed-"), SCHEMA, ["k"], F.substring("k", 1, 1))


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_changes_replace_rows_of_the_same_key(spark, table):
    assert table.read().count() == 0
    for i, rows in enumerate([[("a1", 1), ("a2", 2), ("b1", 3), (None, 4)], [("a1", 5), (None, 6)], [("c1", 7)], []]):
        table.upsert(spark.createDataFrame(rows, SCHEMA), str(i))
    want = sorted([("a1", 5), ("a2", 2), ("b1", 3), (None, 6), ("c1", 7)], key=str)
    assert _rows(table.read()) == want
    gone = spark.createDataFrame([("b1", 0), ("a2", 0)], SCHEMA)
    table.replace(gone.limit(0), gone, "gone")
    assert _rows(table.read()) == [w for w in want if w[0] not in ("b1", "a2")]


def test_a_change_that_stopped_half_way_is_finished(spark, table, monkeypatch):
    table.upsert(spark.createDataFrame([("a", 1), ("b", 1)], SCHEMA), "0")
    rows, staged = table._rows, table._staged
    # The copy fails after the merge; the table keeps its rows and the repeated change completes them.
    monkeypatch.setattr(table, "_rows", "unknown://nowhere")
    monkeypatch.setattr(table, "_table", lambda: spark.read.schema(table._stored).parquet(rows).where("live"))
    with pytest.raises(Exception, match="unknown"):
        table.upsert(spark.createDataFrame([("a", 2)], SCHEMA), "1")
    monkeypatch.undo()
    assert table._staged == staged and _rows(table.read()) == [("a", 1), ("b", 1)]
    table.upsert(spark.createDataFrame([("a", 2)], SCHEMA), "1")
    assert _rows(table.read()) == [("a", 2), ("b", 1)]


def test_running_counts_have_one_row_per_key_on_disk(spark, tmp_path):
    source, run = tmp_path / "flights", str(tmp_path / "run")
    source.mkdir()
    for i in range(2):  # the second file repeats every leg under new ids, so every group changes
        legs = spark.read.schema(schemas.FLIGHTS).parquet(f"{SMALL}/flights.parquet").withColumn("FLIGHT_ID", F.col("FLIGHT_ID") + i * 10**9)
        sink_parquet(legs.coalesce(1), str(tmp_path / f"new{i}"))
        shutil.copyfile(next((tmp_path / f"new{i}").glob("part-*.parquet")), source / f"{i}.parquet")
        got = hourly_origin_delays(spark, str(source), run)
    stored = spark.read.parquet(f"{run}/table/rows").where("live")
    keys = ["ORIGIN", "FL_DATE", "CRS_DEP_TIME_HOUR"]
    assert stored.count() == stored.select(*keys).distinct().count() == got.count() > 0
    assert got.where("FLIGHTS % 2 = 1").count() == 0


def test_a_late_report_only_redoes_its_slices(spark):
    build = FlightWeatherBuild.for_folder(spark, SMALL)
    placed = place_flights(build.clean_flights(), build.clean_airports(), build.match_stations())
    reports = build.clean_weather()
    # A report that some flight matches comes late.
    late = build.flights_with_weather().where("OBS_ID IS NOT NULL").agg(F.min("OBS_ID")).first()[0]
    slices = JoinedSlices(spark, tempfile.mkdtemp(prefix="contrail-slices-"))
    everything = slices.refresh(placed, reports.where(F.col("OBS_ID") != late), "early")
    assert slices.read().where(F.col("OBS_ID") == late).count() == 0
    assert 0 < slices.refresh(placed, reports, "late") <= 3 < everything
    want, got = build.flights_with_weather(), slices.read()
    assert got.count() == want.count() and got.exceptAll(want).count() == 0
    assert slices.refresh(placed, reports, "again") == 0
    assert slices.read().count() == want.count()


def test_changed_airports_change_the_streamed_join(spark, tmp_path):
    airports = f"{tmp_path}/airports.parquet"
    args = (f"{SMALL}/flights.parquet", f"{SMALL}/weather.parquet", airports, f"{SMALL}/time_zones.parquet", f"{tmp_path}/run")
    points = spark.read.schema(schemas.AIRPORTS).parquet(f"{SMALL}/airports.parquet")
    sink_parquet(points, airports)
    before = flights_with_weather_stream(spark, *args)
    n = before.count()
    assert before.where("WEATHER_STATION IS NOT NULL").count() > 0
    sink_parquet(points.limit(0), airports)
    after = flights_with_weather_stream(spark, *args)
    assert after.count() == n and after.where("WEATHER_STATION IS NOT NULL OR OBS_ID IS NOT NULL").count() == 0
