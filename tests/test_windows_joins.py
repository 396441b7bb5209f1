"""Windows and joins against brute force on small made-up tables with ties and NULLs."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from contrail.functions import epoch_seconds
from contrail.operators.geo import assign_timezone
from contrail.operators.joins import asof_join, nearest_join
from contrail.operators.windows import neighbour_value
from contrail.plans import joined
from contrail.plans.cleaning import CLEAN_FLIGHT_COLUMNS, CLEAN_WEATHER_COLUMNS

BASE = dt.datetime(2019, 1, 1)


def _series(seed: int, n: int = 300):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = rnd.choice(["a", "b", "c", None])
        ts = None if rnd.random() < 0.08 else BASE + dt.timedelta(minutes=rnd.randrange(0, 6000, 7))
        rows.append((i, key, ts, rnd.choice([None, "0.0", "1.0"])))
    return rows


def test_bucketed_neighbours_equal_plain_window(spark):
    for seed in range(3):
        df = spark.createDataFrame(_series(seed), "id long, k string, ts timestamp_ntz, v string")
        for direction in ("previous", "next"):
            plain = neighbour_value(df, "k", ["ts", "id"], F.col("v"), "out", direction)
            split = neighbour_value(df, "k", ["ts", "id"], F.col("v"), "out", direction,
                                    bucket=F.floor(epoch_seconds("ts") / F.lit(3600)))
            sized = neighbour_value(df, "k", ["ts", "id"], F.col("v"), "out", direction,
                                    bucket_rows=7)
            a = sorted(plain.select("id", "out").collect())
            assert a == sorted(split.select("id", "out").collect()), (seed, direction)
            assert a == sorted(sized.select("id", "out").collect()), (seed, direction)


def _brute_asof(lefts, rights, open_ended):
    out = {}
    for lid, lk, lt in lefts:
        best = None
        if lk is not None and lt is not None:
            cands = [r for r in rights if r[1] == lk and r[2] is not None and r[2] <= lt]
            later = [r for r in rights if r[1] == lk and r[2] is not None and r[2] > lt]
            if cands and (open_ended or later):
                best = max(cands, key=lambda r: (r[2], r[0]))[0]
        out[lid] = best
    return out


def test_asof_join_equals_brute_force(spark):
    rnd = random.Random(7)
    lefts = [(i, rnd.choice(["s1", "s2", "s3", None]),
              None if rnd.random() < 0.05 else BASE + dt.timedelta(minutes=rnd.randrange(0, 5000)))
             for i in range(200)]
    lefts += [lefts[3], lefts[10]]  # repeated left rows stay
    rights = [(1000 + j, rnd.choice(["s1", "s2", None]),
               None if rnd.random() < 0.05 else BASE + dt.timedelta(minutes=rnd.randrange(0, 5000, 3)))
              for j in range(150)]
    rights += [(2000 + j, r[1], r[2]) for j, r in enumerate(rights[:20])]  # same-minute ties
    L = spark.createDataFrame(lefts, "lid long, lk string, lt timestamp_ntz")
    R = spark.createDataFrame(rights, "rid long, rk string, rt timestamp_ntz")
    for open_ended in (False, True):
        want = _brute_asof(lefts, rights, open_ended)
        for bucket, rows in ((None, None), (3600, None), (86_400, None), (None, 5), (None, 40)):
            got = asof_join(L, R, "lk", "rk", "lt", "rt", "rid", ["rid"], open_ended=open_ended,
                            bucket_seconds=bucket, bucket_rows=rows).collect()
            assert len(got) == len(lefts)
            assert {r.lid: r.rid for r in got} == want, (open_ended, bucket, rows)


def test_nearest_join_equals_brute_force(spark):
    rnd = random.Random(3)
    left = [(f"A{i}", rnd.uniform(20, 50), rnd.uniform(-125, -70)) for i in range(40)]
    left.append(("ANULL", None, -90.0))
    left.append(("FAR", -60.0, 150.0))  # far from every station: settled at a coarse level
    right = [(f"S{j:02d}", round(rnd.uniform(20, 50), 1), round(rnd.uniform(-125, -70), 1))
             for j in range(30)]
    right += [("S99", right[0][1], right[0][2]), ("S05", 30.0, -100.0)]  # ties and a 2nd position
    L = spark.createDataFrame(left, "AIRPORT string, LATITUDE double, LONGITUDE double")
    R = spark.createDataFrame(right, "STATION string, LATITUDE double, LONGITUDE double")
    got = {r.AIRPORT: (r.STATION, r.DISTANCE_DEG)
           for r in nearest_join(L, R, "AIRPORT", "STATION").collect()}
    for a, la, lo in left:
        if la is None:
            assert got[a] == (None, None)
            continue
        d, s = min(((la - y) ** 2 + (lo - x) ** 2, s) for s, y, x in right)
        assert got[a][0] == s and abs(got[a][1] - d ** 0.5) < 1e-9, a


def test_zones_nested_shared_edge_and_outside(spark):
    # Made-up zones: two squares sharing the edge x = 10, one square inside the first.
    zones = spark.createDataFrame([
        ("Z/b", [(0.0, 0.0), (10.0, 0.0), (10.0, 10.0), (0.0, 10.0)]),
        ("Z/c", [(10.0, 0.0), (20.0, 0.0), (20.0, 10.0), (10.0, 10.0)]),
        ("Z/a", [(2.0, 2.0), (4.0, 2.0), (4.0, 4.0), (2.0, 4.0)]),
    ], "zone_id string, ring array<struct<lon: double, lat: double>>")
    pts = spark.createDataFrame([(5.0, 5.0), (3.0, 3.0), (15.0, 5.0), (5.0, 10.0), (5.0, 5.0),
                                 (None, 1.0)], "LATITUDE double, LONGITUDE double")
    got = {(r.LATITUDE, r.LONGITUDE): r.ZONE for r in assign_timezone(pts, zones).collect()}
    assert got[(5.0, 5.0)] == "Z/b"
    assert got[(3.0, 3.0)] == "Z/a"           # inside two polygons: the lowest id
    assert got[(15.0, 5.0)] is None           # outside every polygon
    assert got[(5.0, 10.0)] in ("Z/b", "Z/c")  # on the shared edge: one zone, never two
    assert len(got) == 4


def test_unknown_zone_ids_are_refused(spark):
    import pytest

    from contrail.operators.geo import check_zone_ids

    # Made-up zone table with one id no time-zone database has.
    zones = spark.createDataFrame([("America/Chicago", []), ("Mars/Olympus", [])],
                                  "zone_id string, ring array<struct<lon: double, lat: double>>")
    with pytest.raises(ValueError, match="Mars/Olympus"):
        check_zone_ids(zones)
    check_zone_ids(zones.where("zone_id = 'America/Chicago'"))


def test_coordinates_do_not_travel_through_the_weather_join(spark, monkeypatch):
    moved = []

    def join(left, *args, **kwargs):
        moved.extend(left.columns)
        return asof_join(left, *args, **kwargs)

    monkeypatch.setattr(joined, "asof_join", join)
    flight = {"FLIGHT_ID": "1L", "ORIGIN": "'A'", "DEST": "'B'", "CRS_DEP_TIMESTAMP": "TIMESTAMP_NTZ '2019-01-01 12:00:00'"}
    flights = spark.range(1).selectExpr(*[f"{flight.get(c, 'NULL')} AS {c}" for c in CLEAN_FLIGHT_COLUMNS])
    airports = spark.createDataFrame([("A", 1.0, 2.0), ("B", 3.0, 4.0)], "AIRPORT string, LATITUDE double, LONGITUDE double")
    matches = spark.createDataFrame([("A", "S")], "AIRPORT string, STATION string")
    report = {"OBS_ID": "id", "STATION": "'S'", "DATE_PART": "DATE '2019-01-01'", "HOUR_PART": "CAST(id AS INT)", "MINUTE_PART": "0"}
    reports = spark.range(8, 13).selectExpr(*[f"{report.get(c, 'NULL')} AS {c}" for c in CLEAN_WEATHER_COLUMNS])
    row = joined.flights_with_weather(flights, airports, matches, reports).first()
    assert (row.ORIGIN_LATITUDE, row.ORIGIN_LONGITUDE, row.DEST_LATITUDE, row.DEST_LONGITUDE) == (1.0, 2.0, 3.0, 4.0)
    assert (row.WEATHER_STATION, row.CUTOFF.hour, row.OBS_ID) == ("S", 10, 10)
    assert not [c for c in moved if c.endswith("ITUDE")]
