"""The smaller operators on made-up rows: filters, casts, de-duplication, imputation,
splits, sinks, SQL over named tables, and the direct interval join."""

from __future__ import annotations

import datetime as dt
import glob
import os
import random
import tempfile

from pyspark.sql import functions as F

from contrail.operators.features import (
    holdout_split,
    impute_mean,
    impute_median,
    random_split,
)
from contrail.operators.joins import asof_join, interval_join
from contrail.operators.models import index_label
from contrail.operators.profile import column_means
from contrail.operators.relational import (
    cast_columns,
    dedupe_by_key,
    exclude_columns,
    filter_completed,
    row_count,
    select_by_type,
    union_keys,
)
from contrail.operators.windows import validity_intervals
from contrail.sources import (
    sink_parquet_files,
)


def test_filters_and_casts(spark):
    df = spark.createDataFrame([(0.0, 0.0, "12"), (1.0, 0.0, "x"), (None, 0.0, "3"),
                                (0.0, 1.0, None)], "CANCELLED double, DIVERTED double, n string")
    assert filter_completed(df).count() == 1          # a NULL flag drops the row
    cast = cast_columns(df, {"n": "int"}).collect()
    assert [r.n for r in cast] == [12, None, 3, None]  # malformed becomes NULL
    assert select_by_type(df, "numeric") == ["CANCELLED", "DIVERTED"]
    assert select_by_type(df, "categorical") == ["n"]
    assert exclude_columns(df, ["n", "absent"]).columns == ["CANCELLED", "DIVERTED"]
    assert row_count(df).first().ROWS == 4


def test_dedupe_and_union_keys(spark):
    df = spark.createDataFrame([("LAX", 3, "c"), ("LAX", 1, "a"), ("SFO", 2, "b"),
                                ("SFO", 2, "b")], "AIRPORT string, SEQ int, name string")
    got = {r.AIRPORT: r.name for r in dedupe_by_key(df, ["AIRPORT"], [F.col("SEQ")]).collect()}
    assert got == {"LAX": "a", "SFO": "b"}
    legs = spark.createDataFrame([("A", "B"), ("B", "C"), ("C", None)], "o string, d string")
    assert sorted(r.k for r in union_keys(legs, ["o", "d"], "k").collect()) == ["A", "B", "C"]


def test_imputers_fit_on_other_rows(spark):
    df = spark.createDataFrame([(1, 1.0), (2, None), (4, 5.0), (None, 6.0)], "i int, d double")
    means = impute_mean(df, ["i", "d"]).collect()
    assert [r.i for r in means] == [1, 2, 4, 2]          # mean 7/3 truncates to 2 for ints
    assert means[1].d == 4.0
    fit = spark.createDataFrame([(10, 1.0), (20, 2.0), (30, 3.0), (40, 4.0)], "i int, d double")
    med = impute_median(df, ["i"], fit_on=fit).collect()
    assert [r.i for r in med] == [1, 2, 4, 20]           # lower median of the fit rows
    assert column_means(fit, ["i"]).first().i == 25.0


def test_splits(spark):
    df = spark.range(2000).withColumn("YEAR", (F.col("id") % 5 + 2015).cast("string"))
    rest, test = holdout_split(df, "YEAR", "2019")
    assert test.count() == 400 and rest.count() == 1600
    a, b = random_split(rest, [0.8, 0.2], seed=42, key="id")
    assert a.count() + b.count() == 1600
    assert a.join(b, "id").count() == 0
    again, _ = random_split(rest.repartition(7), [0.8, 0.2], seed=42, key="id")
    assert sorted(r.id for r in again.collect()) == sorted(r.id for r in a.collect())


def test_label_index_by_frequency(spark):
    df = spark.createDataFrame([("0.0",), ("0.0",), ("1.0",)], "y string")
    assert [r.label for r in index_label(df, "y").collect()] == [0.0, 0.0, 1.0]
    assert [r.label for r in index_label(df, "y", "1.0").collect()] == [0.0, 0.0, 1.0]


def test_fixed_number_of_files(spark):
    out = tempfile.mkdtemp(prefix="contrail-sink-")
    sink_parquet_files(spark.range(1000), f"{out}/t", 10)
    assert len(glob.glob(os.path.join(out, "t", "*.parquet"))) == 10


def test_asof_join_equals_intervals_plus_interval_join(spark):
    rnd = random.Random(21)
    base = dt.datetime(2019, 1, 1)
    reports = [(i, rnd.choice(["s1", "s2"]), base + dt.timedelta(minutes=rnd.randrange(0, 3000, 5)))
               for i in range(120)]
    flights = [(j, rnd.choice(["s1", "s2", "s3"]),
                base + dt.timedelta(minutes=rnd.randrange(0, 3000))) for j in range(150)]
    R = spark.createDataFrame(reports, "OBS_ID long, STATION string, T timestamp_ntz")
    L = spark.createDataFrame(flights, "FID long, WS string, CUT timestamp_ntz")
    valid = validity_intervals(R, "STATION", "T", "OBS_ID")
    direct = interval_join(L.withColumn("C", F.timestamp_diff(
        "SECOND", F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), F.col("CUT"))),
        valid, "WS", "STATION", "C", "START", "END")
    want = {r.FID: r.OBS_ID for r in direct.collect()}
    got = {r.FID: r.OBS_ID for r in
           asof_join(L, R, "WS", "STATION", "CUT", "T", "OBS_ID", ["OBS_ID"]).collect()}
    assert got == want and len(direct.collect()) == len(flights)


def test_command_line_runs_a_job(spark):
    import pandas as pd

    from contrail.__main__ import job_names, main

    from .conftest import folder

    assert {"clean_flights", "flights_with_weather", "train_and_evaluate"} <= set(job_names())
    out = tempfile.mkdtemp(prefix="contrail-cli-")
    main(["delay_rate_by_carrier", folder("sf0.001"), "--out", f"{out}/rates"])
    written = pd.read_parquet(f"{out}/rates")
    assert list(written.columns) == ["OP_UNIQUE_CARRIER", "DEP_DELAY_RATE", "ARR_DELAY_RATE"]
    assert len(written) > 0


def test_file_count_is_reached_by_merging_not_by_dealing_rows_out(spark, tmp_path):
    out = str(tmp_path / "t")
    sink_parquet_files(spark.range(0, 1000, 1, 20), out, 10)  # tasks of 50 rows each
    files = spark.read.parquet(out).select("id", F.input_file_name().alias("file")).groupBy("file").agg(
        F.count("*").alias("n"), F.count_distinct(F.floor(F.col("id") / 50)).alias("tasks")).collect()
    assert [(r.n, r.tasks) for r in files] == [(100, 2)] * 10
