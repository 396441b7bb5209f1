"""Scheduled times against Python's time zones, text files as a round trip, and time slices of any size."""

from __future__ import annotations

from datetime import datetime, timedelta
from zoneinfo import ZoneInfo

from contrail import schemas
from contrail.plans import cleaning
from contrail.plans.build import FlightWeatherBuild
from contrail.plans.schedules import scheduled_times_in_utc
from contrail.sources.sinks import sink_csv

from .conftest import folder


def test_scheduled_times_in_utc(spark):
    # Made-up airports inside two square zones, and one outside both.
    airports = spark.createDataFrame([("AAA", 1.0, 1.0), ("BBB", 1.0, 21.0), ("CCC", 50.0, 50.0)],
                                     "AIRPORT string, LATITUDE double, LONGITUDE double")
    names = {"AAA": "America/New_York", "BBB": "America/Los_Angeles"}
    square = [(0.0, 0.0), (0.0, 10.0), (10.0, 10.0), (10.0, 0.0), (0.0, 0.0)]
    zones = spark.createDataFrame([(names["AAA"], square), (names["BBB"], [(x + 20, y) for x, y in square])],
                                  schemas.TIME_ZONES)
    legs = [(1, "AAA", "BBB", "2019-07-01", 2330, 360.0), (2, "BBB", "AAA", "2019-03-10", 230, 300.0),
            (3, "AAA", "BBB", "2019-11-03", 130, 60.0), (4, "AAA", "BBB", "2019-12-31", 2400, 90.0),
            (5, "AAA", "BBB", "2019-01-01", 1275, 90.0), (6, "CCC", "AAA", "2019-01-01", 900, 90.0),
            (7, "AAA", None, "2019-01-01", 900, None), (8, None, "AAA", None, None, 10.0)]
    flights = spark.createDataFrame(
        legs + legs[:1], "FLIGHT_ID bigint, ORIGIN string, DEST string, FL_DATE string, CRS_DEP_TIME int, CRS_ELAPSED_TIME double")
    got = {r.FLIGHT_ID: r for r in scheduled_times_in_utc(flights, airports, zones).collect()}
    assert len(got) == len(legs)
    utc = ZoneInfo("UTC")
    for i, origin, dest, date, hhmm, minutes in legs:
        departure = arrival = local = None
        if date and origin in names and hhmm % 100 < 60:
            wall = datetime.fromisoformat(date) + timedelta(hours=hhmm // 100, minutes=hhmm % 100)
            # fold=0, the default, reads skipped and repeated times with the offset before the change
            departure = wall.replace(tzinfo=ZoneInfo(names[origin])).astimezone(utc)
            if minutes is not None:
                arrival = departure + timedelta(minutes=minutes)
                local = arrival.astimezone(ZoneInfo(names[dest])).replace(tzinfo=None) if dest in names else None
        want = (names.get(origin), names.get(dest), departure and departure.replace(tzinfo=None),
                arrival and arrival.replace(tzinfo=None), local)
        assert tuple(got[i])[1:] == want, i


def test_airports_survive_delimited_text(spark, tmp_path):
    # Made-up names with everything that delimited text gives a meaning to.
    odd = [None, "", " ", " a ", 'say "hi"', '"', '""', "a,b", "back\\slash\\", '\\"', "two\nlines", "cr\rlf\r\n", "#x",
           "Žluťoučký 東京", "007", "null", "\\N", "\t", ",", "'"]
    fields = schemas.RAW["airports"]
    rows = [(i, None, name, name, "x", "01", name, 0.1 + i / 3, -1e-300, 1) for i, name in enumerate(odd)]
    path = f"{tmp_path}/airports.csv"
    sink_csv(spark.createDataFrame(rows, fields), path)
    paths = FlightWeatherBuild.folder_paths(folder("sf0.001"))
    read = FlightWeatherBuild(spark, paths | {"airports": path}).raw("airports")
    assert read.dtypes == [(f.name, f.dataType.simpleString()) for f in fields]
    assert sorted(map(tuple, read.collect())) == rows

    text = f"{tmp_path}/master.csv"
    whole = FlightWeatherBuild(spark, paths)
    sink_csv(whole.raw("airports"), text)
    from_text = FlightWeatherBuild(spark, paths | {"airports": text})
    assert sorted(from_text.clean_airports().collect()) == sorted(whole.clean_airports().collect())


def test_small_time_slices_change_nothing(spark, monkeypatch):
    paths = FlightWeatherBuild.folder_paths(folder("odd"))
    whole = FlightWeatherBuild(spark, paths).flights_with_weather()
    monkeypatch.setattr(cleaning, "SLICE_ROWS", 20)
    sliced = FlightWeatherBuild(spark, paths, slice_rows=20).flights_with_weather()
    assert whole.count() and whole.exceptAll(sliced).count() == sliced.exceptAll(whole).count() == 0
