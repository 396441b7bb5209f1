"""Feature preparation: imputation, splits, category codes, standardizing and PCA."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.operators.profile import approx_median, lower_median


def _fills(df: DataFrame, aggs: list[Column]) -> dict:
    """One aggregate pass; the result is one row of fill values (one per column)."""
    row = df.agg(*aggs).first()
    return row.asDict() if row is not None else {}


def _apply_fills(df: DataFrame, fills: dict) -> DataFrame:
    """Replace NULLs by the fill value, cast to the column's type (ints truncate)."""
    return df.withColumns({
        c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType))
        for c, v in fills.items() if v is not None})


def impute_mean(df: DataFrame, cols: Sequence[str], fit_on: DataFrame | None = None
                ) -> DataFrame:
    """Fill NULLs with the column mean of ``fit_on`` (default ``df``); ints truncate."""
    src = df if fit_on is None else fit_on
    return _apply_fills(df, _fills(src, [F.avg(c).alias(c) for c in cols]))


def impute_median(df: DataFrame, cols: Sequence[str], fit_on: DataFrame | None = None,
                  rel_error: float = 0.0) -> DataFrame:
    """Fill NULLs with the median of ``fit_on``: exact lower median when ``rel_error`` is 0."""
    src = df if fit_on is None else fit_on
    med = lower_median if rel_error == 0 else (lambda c: approx_median(c, rel_error))
    return _apply_fills(df, _fills(src, [med(c).alias(c) for c in cols]))


def holdout_split(df: DataFrame, col: str, value) -> tuple[DataFrame, DataFrame]:
    """(rows whose ``col`` differs from ``value``, rows equal to it); NULLs are in neither."""
    return df.where(F.col(col) != F.lit(value)), df.where(F.col(col) == F.lit(value))


def random_split(df: DataFrame, weights: Sequence[float], seed: int = 42,
                 key: str | None = None) -> list[DataFrame]:
    """Split by weights.  With ``key`` the side is a hash of the key, so a row keeps its
    side however the table is partitioned; without it Spark's ``randomSplit`` is used."""
    if key is None:
        return df.randomSplit(list(weights), seed)
    total = float(sum(weights))
    u = (F.abs(F.xxhash64(F.col(key), F.lit(seed))) % F.lit(1_000_000)) / F.lit(1_000_000.0)
    out, lo = [], 0.0
    for w in weights:
        hi = lo + w / total
        out.append(df.where((u >= F.lit(lo)) & (u < F.lit(hi))))
        lo = hi
    return out


def index_categories(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Frequency-ranked codes of each categorical column: (COLUMN_NAME, VALUE, FREQ, CODE).

    CODE 0 is the most frequent value; ties go by value in ascending text order.
    One extra row per column has VALUE NULL, FREQ the NULL count and CODE the
    number of distinct values: the code NULL and unseen values get.  This is
    the order ``StringIndexer(stringOrderType="frequencyDesc", handleInvalid="keep")``
    assigns.  The values are unpivoted and counted with partial aggregation;
    only the per-column ranking is a window, over distinct values.
    """
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("COLUMN_NAME"), F.col(c).cast("string").alias("VALUE"))
        for c in cols])))
    freq = long.groupBy("COLUMN_NAME", "VALUE").agg(F.count(F.lit(1)).alias("FREQ"))
    seen = freq.where(F.col("VALUE").isNotNull())
    w = Window.partitionBy("COLUMN_NAME").orderBy(F.col("FREQ").desc(), F.col("VALUE"))
    ranked = seen.withColumn("CODE", (F.row_number().over(w) - 1).cast("double"))
    extra = (freq.groupBy("COLUMN_NAME")
             .agg(F.sum(F.when(F.col("VALUE").isNull(), F.col("FREQ")).otherwise(F.lit(0)))
                  .alias("FREQ"),
                  F.count("VALUE").cast("double").alias("CODE"))
             .select("COLUMN_NAME", F.lit(None).cast("string").alias("VALUE"), "FREQ", "CODE"))
    return ranked.unionByName(extra)


def standardize(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = (),
                prefix: str = "Z_") -> DataFrame:
    """``prefix + c`` = (c - mean) / sample standard deviation; 0 when the deviation is 0.

    The means and deviations are one aggregate pass, brought back as 2 x len(cols)
    numbers.
    """
    stats = _fills(df, [a for c in cols for a in (F.avg(c).alias(f"m_{c}"),
                                                  F.stddev_samp(c).alias(f"s_{c}"))])
    out = []
    for c in cols:
        m, s = stats.get(f"m_{c}"), stats.get(f"s_{c}")
        x = F.col(c).cast("double")
        if m is None:
            z = F.lit(None).cast("double")
        elif s is None or s == 0:
            z = F.when(x.isNotNull(), F.lit(0.0))
        else:
            z = (x - F.lit(m)) / F.lit(s)
        out.append(z.alias(prefix + c))
    return df.select(*keep, *out)


def pca_fit(df: DataFrame, cols: Sequence[str], k: int):
    """Fit Spark ML's PCA on the assembled columns; returns (assembler, model).

    A missing value counts as 0, the mean of a centred column, so that every row
    stays and a column without values is a constant one.
    """
    df = df.fillna(0.0, list(cols))
    assembler = VectorAssembler(inputCols=list(cols), outputCol="_features", handleInvalid="skip")
    model = PCA(k=k, inputCol="_features", outputCol="_pc").fit(assembler.transform(df))
    return assembler, model


def pca_project(df: DataFrame, cols: Sequence[str], k: int, keep: Sequence[str] = (),
                out: str = "PC") -> DataFrame:
    """Each row's projection on the top ``k`` principal components, as ``array<double>``.

    The columns should be centred (as standardize's output is): the projection
    multiplies by the component matrix without subtracting the mean.
    """
    assembler, model = pca_fit(df, cols, k)
    return model.transform(assembler.transform(df.fillna(0.0, list(cols)))).select(
        *keep, vector_to_array("_pc").alias(out))


def explained_variance(df: DataFrame, cols: Sequence[str], k: int | None = None) -> DataFrame:
    """(COMPONENT, SHARE, CUMULATIVE): variance share of each principal component.

    The covariance matrix is aggregated by Spark; only its k eigenvalues come
    back (a vector of ``k`` numbers) and are turned into a small table.
    """
    k = k or len(cols)
    _, model = pca_fit(df, cols, k)
    shares = [float(v) for v in model.explainedVariance.toArray()]
    spark = df.sparkSession
    schema = T.StructType([T.StructField("COMPONENT", T.IntegerType(), False),
                           T.StructField("SHARE", T.DoubleType(), False)])
    table = spark.createDataFrame([(i + 1, s) for i, s in enumerate(shares)], schema)
    w = Window.orderBy("COMPONENT").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return table.withColumn("CUMULATIVE", F.sum("SHARE").over(w))
