"""Profiling operators: counts, rates, means, medians, NULL counts, histograms, correlations.

Each report is one aggregation pass (map-side partial aggregates, one small
shuffle) that returns a table, never a driver-side copy of the data.  Reports
with one row per column are built by aggregating all columns in one pass and
unpivoting the one-row result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def flag_rate(flag: Column | str) -> Column:
    """Mean of a 0/1 flag (numeric or text such as ``'1.0'``) over rows where it is known."""
    c = F.col(flag) if isinstance(flag, str) else flag
    return F.avg(c.try_cast("double"))


def count_by_year(df: DataFrame, key: str, col: str, out: str) -> DataFrame:
    """Non-NULL ``col`` values per ``key``; a key with none shows 0."""
    return df.groupBy(key).agg(F.count(col).alias(out))


def class_balance(df: DataFrame, label: str, out: str = "N") -> DataFrame:
    """Rows per label value counting the label itself, so the NULL group shows 0."""
    return df.groupBy(label).agg(F.count(label).alias(out))


def rate_by(df: DataFrame, keys: Sequence[str | Column], flags: Mapping[str, str],
            count_as: str | None = None) -> DataFrame:
    """Delay rates (mean of each 0/1 flag) per group, optionally with the group's row count.

    ``flags`` maps an output name to a flag column.  NULL keys form their own group.
    """
    aggs = []
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    aggs += [flag_rate(c).alias(name) for name, c in flags.items()]
    return df.groupBy(*keys).agg(*aggs)


def unpivot_row(df: DataFrame, names: Sequence[str], fields: Mapping[str, Sequence[str]],
                name_col: str) -> DataFrame:
    """Turn a one-row table of per-column results into one row per column.

    ``fields`` maps each output field to the input column holding it for each of
    ``names`` (same order).
    """
    rows = F.array(*[
        F.struct(F.lit(n).alias(name_col), *[F.col(cols[i]).alias(f) for f, cols in fields.items()])
        for i, n in enumerate(names)])
    return df.select(F.inline(rows))


def column_means(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row: the mean of each column (NULLs ignored)."""
    return df.agg(*[F.avg(c).alias(c) for c in cols])


def lower_median(col: str) -> Column:
    """Exact lower median: the smallest value with at least half the values at or below it.

    ``percentile_disc`` keeps a value-to-count map per task and merges maps, so
    it aggregates partially like any other aggregate.
    """
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{col}`)")


def approx_median(col: str, rel_error: float) -> Column:
    """A value whose rank is within ``rel_error`` times the count of the true median's."""
    return F.percentile_approx(col, 0.5, int(round(1.0 / rel_error)))


def column_medians(df: DataFrame, cols: Sequence[str], rel_error: float = 0.0) -> DataFrame:
    """One row: the median of each column, exact (lower) when ``rel_error`` is 0."""
    med = lower_median if rel_error == 0 else (lambda c: approx_median(c, rel_error))
    return df.agg(*[med(c).alias(c) for c in cols])


def is_missing(df: DataFrame, col: str) -> Column:
    """NULL, or NaN for floating-point columns."""
    dtype = df.schema[col].dataType
    c = F.col(col)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_counts(df: DataFrame, cols: Sequence[str] | None = None, name_col: str = "COLUMN_NAME",
                nulls: str = "NULLS", rows: str = "ROWS") -> DataFrame:
    """Missing values (NULL or NaN) of every column, in one pass."""
    cols = list(cols or df.columns)
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(is_missing(df, c)).alias(f"_n{i}") for i, c in enumerate(cols)])
    return unpivot_row(agg, cols, {nulls: [f"_n{i}" for i in range(len(cols))],
                                   rows: ["_rows"] * len(cols)}, name_col)


def histograms(df: DataFrame, cols: Sequence[str], bins: int = 30) -> DataFrame:
    """Equal-width bin counts per column: (COLUMN_NAME, BIN, LO, HI, N).

    ``lo`` is the column's minimum and the width ``(max - min) / bins``; a value
    falls in bin ``floor((v - lo) / width) + 1`` and the maximum in the last bin.
    Every bin is listed, empty ones with 0; a constant column has one bin with
    LO = HI; a column with no values has no rows.  The per-column minimum and
    maximum come from one aggregate pass and are joined to the unpivoted values
    as a table of one row per column (a bound set by the column list).
    """
    cols = list(cols)
    # One row per (input row, column), indexing a value array: small generated code.
    names = F.array(*[F.lit(c) for c in cols])
    longs = (df.select(F.array(*[F.col(c).cast("double") for c in cols]).alias("_vals"))
             .select(F.posexplode("_vals").alias("_i", "_v"))
             .where(F.col("_v").isNotNull())
             .select(F.element_at(names, F.col("_i") + 1).alias("COLUMN_NAME"), "_v"))
    stats = longs.groupBy("COLUMN_NAME").agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(bins)
    binned = (longs.join(F.broadcast(stats), "COLUMN_NAME")
              .select("COLUMN_NAME",
                      F.when(F.col("_hi") == F.col("_lo"), F.lit(1))
                      .otherwise(F.least(F.floor((F.col("_v") - F.col("_lo")) / width) + 1,
                                         F.lit(bins))).cast("int").alias("BIN")))
    counts = binned.groupBy("COLUMN_NAME", "BIN").agg(F.count(F.lit(1)).alias("N"))
    grid = stats.select(
        "COLUMN_NAME", "_lo", "_hi",
        F.explode(F.when(F.col("_hi") == F.col("_lo"), F.array(F.lit(1)))
                  .otherwise(F.sequence(F.lit(1), F.lit(bins)))).alias("BIN"))
    return (grid.join(counts, ["COLUMN_NAME", "BIN"], "left")
            .select("COLUMN_NAME", "BIN",
                    F.when(F.col("_hi") == F.col("_lo"), F.col("_lo"))
                    .otherwise(F.col("_lo") + (F.col("BIN") - 1) * width).alias("LO"),
                    F.when(F.col("_hi") == F.col("_lo"), F.col("_hi"))
                    .otherwise(F.col("_lo") + F.col("BIN") * width).alias("HI"),
                    F.coalesce(F.col("N"), F.lit(0)).cast("long").alias("N")))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of columns: (A, B, R, PAIRS).

    Pairwise deletion: each pair uses the rows where both values are known.  R is
    NULL with fewer than two such rows or when either side is constant over them.

    Each row becomes one vector: the values (0 where missing), which of them are
    known, and their squares.  The sum of these vectors' outer products, a small
    matrix that Spark adds up task by task, holds all that the correlations need.
    Values are taken from their column's rounded mean, so that large, offset values
    lose no digits.
    """
    cols = list(cols)
    names = [f"_{i}" for i in range(len(cols))]
    values = df.select(*[F.col(c).cast("double").alias(n) for c, n in zip(cols, names)])
    means = values.agg(*[F.coalesce(F.round(F.avg(n)), F.lit(0.0)).alias(n) for n in names]).first()
    centred = values.select(*[(F.col(n) - means[n]).alias(n) for n in names])
    known = [F.coalesce(F.col(n), F.lit(0.0)) for n in names]
    parts = F.array(*known, *[F.col(n).isNotNull().cast("double") for n in names], *[v * v for v in known])
    vectors = MLUtils.convertVectorColumnsFromML(centred.select(array_to_vector(parts).alias("v")), "v")
    k = len(cols)
    products = RowMatrix(vectors, numCols=3 * k).computeGramianMatrix().toArray()
    xy, both, x, xx = (products[:k, :k], products[k:2 * k, k:2 * k], products[:k, k:2 * k], products[2 * k:, k:2 * k])
    n = np.maximum(both, 1)
    spread = xx - x * x / n  # of the first column of each pair, over the rows where both are known
    varies = (both >= 2) & (spread > 1e-12 * xx)
    with np.errstate(divide="ignore", invalid="ignore"):
        r = np.clip((xy - x * x.T / n) / np.sqrt(spread * spread.T), -1, 1)
    np.fill_diagonal(r, 1.0)
    return df.sparkSession.createDataFrame(pa.table({
        "A": np.repeat(cols, k), "B": np.tile(cols, k), "R": pa.array(r.ravel(), mask=~(varies & varies.T).ravel()),
        "PAIRS": both.ravel().astype(np.int64)}))
