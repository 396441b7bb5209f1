"""Stages follow their inputs, and the component analysis keeps every row."""

from __future__ import annotations

import shutil

from contrail import jobs
from contrail.operators.features import explained_variance, pca_project
from contrail.plans.build import FlightWeatherBuild

from .conftest import folder


def _legs(spark, path: str) -> int:
    return sum(r["N"] for r in jobs.labelled_count_by_year(spark, path).select("*").toDF("YEAR", "N").collect())


def test_new_and_replaced_inputs_start_fresh_stages(spark, tmp_path):
    data = tmp_path / "data"
    data.mkdir()
    for name in ("flights", "weather", "airports", "time_zones"):
        (data / f"{name}.parquet").mkdir()
        shutil.copyfile(f"{folder('sf0.001')}/{name}.parquet", data / f"{name}.parquet" / "a.parquet")
    path = str(data)
    first, stages = _legs(spark, path), FlightWeatherBuild.for_folder(spark, path).stage_dir
    assert FlightWeatherBuild.for_folder(spark, path).stage_dir == stages
    shutil.copyfile(f"{folder('sf0.01')}/flights.parquet", data / "flights.parquet" / "b.parquet")
    both = _legs(spark, path)
    assert both > first
    shutil.copyfile(f"{folder('sf0.001')}/flights.parquet", data / "flights.parquet" / "b.parquet")
    assert _legs(spark, path) < both
    assert FlightWeatherBuild.for_folder(spark, path).stage_dir != stages


def test_components_of_a_column_without_values(spark):
    rows = [(i, float(i % 3 - 1), float(i % 2), None) for i in range(12)]
    frame = spark.createDataFrame(rows, "id int, a double, b double, c double")
    assert pca_project(frame, ["a", "b", "c"], 3, keep=["id"]).count() == 12
    shares = [r.SHARE for r in explained_variance(frame, ["a", "b", "c"]).orderBy("COMPONENT").collect()]
    assert abs(shares[2]) < 1e-12 and abs(sum(shares) - 1) < 1e-9
