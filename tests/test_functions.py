"""Column expressions on small made-up rows, including malformed ones."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from contrail.functions import (
    MEASURES,
    block_hour,
    composite_key,
    decode_columns,
    epoch_seconds,
    hhmm_hour,
    hhmm_timestamp,
    minute_timestamp,
    prediction_cutoff,
    status_columns,
    utc_to_local,
)

SPEC = {m.name: m for m in MEASURES}


def test_hours_and_times(spark):
    df = spark.createDataFrame(
        [(1050, "0600-0659"), (2355, "2300-2359"), (5, "0001-0559"), (49, None), (50, "xx"),
         (None, "1200-1259"), (2400, "0000-0059")], "t int, blk string")
    rows = df.select(hhmm_hour("t").alias("r"), hhmm_hour("t", "floor").alias("f"),
                     block_hour("blk").alias("b")).collect()
    assert [r.r for r in rows] == [11, 24, 0, 0, 1, None, 24]
    assert [r.f for r in rows] == [10, 23, 0, 0, 0, None, 24]
    assert [r.b for r in rows] == [6, 23, 0, None, None, 12, 0]


def test_hhmm_timestamp_has_no_rollover(spark):
    df = spark.createDataFrame([(dt.date(2019, 3, 10), t) for t in (0, 5, 1259, 2359, 2400, 1260)],
                               "d date, t int")
    got = [r.ts for r in df.select(hhmm_timestamp("d", "t").alias("ts")).collect()]
    assert got == [dt.datetime(2019, 3, 10, 0, 0), dt.datetime(2019, 3, 10, 0, 5),
                   dt.datetime(2019, 3, 10, 12, 59), dt.datetime(2019, 3, 10, 23, 59),
                   None, None]


def test_cutoff_minute_and_epoch(spark):
    df = spark.createDataFrame([(dt.datetime(2019, 1, 1, 1, 30),)], "ts timestamp_ntz")
    row = df.select(prediction_cutoff("ts").alias("c"), epoch_seconds("ts").alias("e"),
                    minute_timestamp(F.to_date("ts"), F.hour("ts"), F.minute("ts")).alias("m")
                    ).first()
    assert row.c == dt.datetime(2018, 12, 31, 23, 30)
    assert row.e == 1546306200
    assert row.m == dt.datetime(2019, 1, 1, 1, 30)


def test_utc_to_local_follows_daylight_saving(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2019, 11, 3, 5, 30), "America/New_York"),
         (dt.datetime(2019, 7, 1, 12, 0), "America/New_York"),
         (dt.datetime(2019, 7, 1, 12, 0), "America/Phoenix"),
         (dt.datetime(2019, 7, 1, 12, 0), None)], "d timestamp_ntz, z string")
    got = [r.l for r in df.select(utc_to_local("d", "z").alias("l")).collect()]
    assert got == [dt.datetime(2019, 11, 3, 1, 30), dt.datetime(2019, 7, 1, 8, 0),
                   dt.datetime(2019, 7, 1, 5, 0), None]


def test_composite_key_is_null_when_a_part_is(spark):
    df = spark.createDataFrame([("AA", 12), (None, 3), ("BB", None)], "c string, n int")
    got = [r.k for r in df.select(composite_key(["c", "n"]).alias("k")).collect()]
    assert got == ["AA_12", None, None]


# Made-up packed weather fields, well-formed and broken.
PACKED = [
    ("WND_SPEED", "090,5,N,0026,1", 26),
    ("WND_SPEED", "090,5,N,9999,9", None),      # sentinel
    ("WND_SPEED", "090,5,N,0026,3", None),      # rejected quality
    ("WND_SPEED", "090,5,N,0026", None),        # lost its last token
    ("WND_SPEED", "", None),
    ("WND_SPEED", None, None),
    ("TMP_TEMP", "+0123,1", 123),
    ("TMP_TEMP", "-0036,5", -36),
    ("TMP_TEMP", "+9999,9", None),
    ("TMP_TEMP", "+12x4,1", None),              # unreadable
    ("CLOUD_COVERAGE", "09,1,+01000,1,99,9", 9),  # '09' is not the sentinel '9'
    ("CLOUD_COVERAGE", "99,9,+99999,9,99,9", None),
    ("CLOUD_COVERAGE", "10,1,+01000,1,99,9", None),
    ("CLOUD_BASE_HEIGHT", "04,1,+01000,1,99,9", 1000),
    ("CLOUD_BASE_HEIGHT", "04,1,+01000,7,99,9", None),
    ("GROUND_SURFACE", "05,7", "05"),           # only quality 3 is rejected here
    ("GROUND_SURFACE", "05,3", None),
    ("CIG_CAVOC", "22000,1,M,N", "N"),
    ("CIG_CAVOC", "22000,1,M,9", None),
    ("WEATHER_OBSERVATION", "AU,01,RA,1", "01"),
    ("WEATHER_OBSERVATION", "AU,01,RA,3", None),
    ("PRECIPITATION", "01,0010,9,1", 10),
    ("SNOW", "0005,1,1,999999,9,9", 5),
    ("ALTIMETER_SET", "10145,1,09839,5", 10145),
    ("VIS_DISTANCE", "016093,1,N,5", 16093),
    ("VIS_DISTANCE", "999999,9,N,9", None),
]


def test_decode_measures_on_odd_records(spark):
    sources = sorted({m.source for m in MEASURES})
    rows = [tuple(packed if SPEC[name].source == src else None for src in sources)
            for name, packed, _ in PACKED]
    df = spark.createDataFrame(rows, ", ".join(f"{s} string" for s in sources))
    got = decode_columns(df, []).collect()
    for (name, packed, want), row in zip(PACKED, got):
        assert row[name] == want, (name, packed, row[name], want)


TOKENS = st.sampled_from(["", "1", "3", "7", "9", "09", "99", "10", "+9999", "9999", "+0123",
                          "-0036", "N", "x", "999999", "+99999", "99999", "0026", "12.5"])


SOURCES = sorted({m.source for m in MEASURES})


@settings(max_examples=15, deadline=None)
@given(st.lists(st.lists(st.one_of(st.none(), st.lists(TOKENS, min_size=0, max_size=6)),
                         min_size=len(SOURCES), max_size=len(SOURCES)),
                min_size=1, max_size=20))
def test_status_valid_exactly_when_decoded(spark, records):
    rows = [(i, *(None if f is None else ",".join(f) for f in rec)) for i, rec in enumerate(records)]
    df = spark.createDataFrame(rows, ", ".join(["id int", *(f"{s} string" for s in SOURCES)]))
    values = sorted(decode_columns(df, ["id"]).collect(), key=lambda r: r.id)
    for v, s in zip(values, sorted(status_columns(df, ["id"]).collect(), key=lambda r: r.id), strict=True):
        for spec in MEASURES:
            assert (s[spec.name] == "VALID") == (v[spec.name] is not None), (spec.name, v, s)
