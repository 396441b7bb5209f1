"""Evaluation and profiling operators against brute force on small made-up tables."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from contrail.operators.profile import (
    column_medians,
    correlation_matrix,
    histograms,
    null_counts,
)

EXAMPLE = [(1, .9), (0, .8), (1, .8), (0, .3), (1, .2), (0, .1)]


def _brute_roc(rows):
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def _brute_pr(rows):
    P = sum(y for y, _ in rows)
    pts = []
    for t in sorted({s for _, s in rows}, reverse=True):
        tp = sum(1 for y, s in rows if s >= t and y == 1)
        fp = sum(1 for y, s in rows if s >= t and y == 0)
        pts.append((tp / P, tp / (tp + fp)))
    area, (r0, p0) = 0.0, (0.0, pts[0][1])
    for r, p in pts:
        area += (r - r0) * (p + p0) / 2
        r0, p0 = r, p
    return area


def test_histograms_bins_and_edges(spark):
    rows = [(v, 7, None) for v in [0, 1, 2, 3, 29, 30, 30]]
    df = spark.createDataFrame(rows, "a int, c int, e int")
    h = {(r.COLUMN_NAME, r.BIN): r for r in histograms(df, ["a", "c", "e"]).collect()}
    assert sum(r.N for k, r in h.items() if k[0] == "a") == 7
    assert len([k for k in h if k[0] == "a"]) == 30
    assert h[("a", 30)].N == 3 and h[("a", 30)].HI == 30.0     # the maximum is in the last bin
    assert h[("a", 1)].LO == 0.0 and h[("a", 2)].N == 1
    assert [k for k in h if k[0] == "c"] == [("c", 1)]           # constant column: one bin
    assert h[("c", 1)].LO == h[("c", 1)].HI == 7.0
    assert not [k for k in h if k[0] == "e"]                      # no values: no rows


def test_correlations_pairwise_deletion(spark):
    rnd = random.Random(5)
    rows = []
    for _ in range(60):
        x = rnd.gauss(0, 1)
        rows.append((x if rnd.random() > 0.1 else None, 2 * x + rnd.gauss(0, 0.5),
                     None if rnd.random() < 0.3 else rnd.gauss(10000, 3), 5.0))
    df = spark.createDataFrame(rows, "x double, y double, z double, k double")
    got = {(r.A, r.B): r for r in correlation_matrix(df, ["x", "y", "z", "k"]).collect()}
    assert len(got) == 16
    for a, b in [("x", "y"), ("x", "z"), ("y", "z")]:
        ia, ib = "xyzk".index(a), "xyzk".index(b)
        pairs = [(r[ia], r[ib]) for r in rows if r[ia] is not None and r[ib] is not None]
        want = np.corrcoef(np.array(pairs).T)[0, 1]
        assert math.isclose(got[(a, b)].R, want, rel_tol=1e-9)
        assert got[(a, b)].R == got[(b, a)].R and got[(a, b)].PAIRS == len(pairs)
    assert got[("x", "x")].R == 1.0
    assert got[("k", "x")].R is None and got[("k", "k")].R is None   # constant column


def test_null_counts_and_lower_median(spark):
    df = spark.createDataFrame([(1, float("nan")), (2, 1.0), (3, None), (4, 2.0)],
                               "v int, d double")
    got = {r.COLUMN_NAME: (r.NULLS, r.ROWS) for r in null_counts(df).collect()}
    assert got == {"v": (0, 4), "d": (2, 4)}
    assert column_medians(df, ["v"]).first().v == 2


def test_approx_medians_within_rank_error(spark):
    from contrail import jobs

    from .conftest import folder
    from .helpers import duck

    path = folder("sf0.01")
    rows = jobs.approx_measure_medians(spark, path).collect()
    con = duck(path)
    from contrail.plans.joined import flights_with_weather_ctes

    for r in rows:
        if r.NON_NULL == 0:
            assert r.APPROX_MEDIAN is None
            continue
        lo, hi = con.execute(
            f"WITH {flights_with_weather_ctes()} SELECT "
            f"count(*) FILTER (WHERE {r.MEASURE} < {r.APPROX_MEDIAN}) + 1, "
            f"count(*) FILTER (WHERE {r.MEASURE} <= {r.APPROX_MEDIAN}) "
            "FROM flights_with_weather").fetchone()
        n = r.NON_NULL
        # Some rank r in [lo, hi] held by this value is within 0.1 n of n / 2.
        assert lo <= hi and min(abs(k - 0.5 * n) for k in (lo, hi, min(max(0.5 * n, lo), hi))) <= 0.1 * n


def test_profile_suite_writes_every_report(spark):
    from contrail import jobs

    from .conftest import folder

    rows = {r.REPORT: r for r in jobs.profile_joined_table(spark, folder("sf0.001")).collect()}
    assert {"null_counts", "measure_histograms", "measure_correlations",
            "delay_rate_by_carrier"} <= set(rows)
    assert rows["measure_correlations"].ROWS == 225
    assert all(r.PATH for r in rows.values())
