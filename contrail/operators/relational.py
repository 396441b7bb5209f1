"""Filters, projections, casts, de-duplication and small set operations.

All are thin, declarative ``DataFrame -> DataFrame`` steps: Catalyst pushes the
filters into the Parquet scan and prunes the projections.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def filter_country(df: DataFrame, col: str = "AIRPORT_COUNTRY_CODE_ISO", country: str = "US"
                   ) -> DataFrame:
    """Rows whose country code is exactly ``country``."""
    return df.where(F.col(col) == F.lit(country))


def filter_completed(df: DataFrame, cancelled: str = "CANCELLED", diverted: str = "DIVERTED"
                     ) -> DataFrame:
    """Legs that were flown to their destination: both flags known and not 1."""
    return df.where((F.col(cancelled) != F.lit(1.0)) & (F.col(diverted) != F.lit(1.0)))


def filter_name_suffix(df: DataFrame, col: str = "NAME", suffix: str = "US") -> DataFrame:
    """Rows whose text ends with ``suffix`` exactly (a trailing space does not match)."""
    return df.where(F.col(col).endswith(suffix))


def filter_report_type(df: DataFrame, col: str = "REPORT_TYPE", token: str = "FM-15"
                       ) -> DataFrame:
    """Rows whose text contains ``token`` anywhere."""
    return df.where(F.col(col).contains(token))



def filter_labelled(df: DataFrame, label: str) -> DataFrame:
    """Rows with a known label."""
    return df.where(F.col(label).isNotNull())


def select_columns(df: DataFrame, cols: Sequence[str | Column]) -> DataFrame:
    """Project a named list of columns, in that order."""
    return df.select(*cols)


def exclude_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop helper, identifier and leaking columns; absent names are ignored."""
    return df.drop(*[c for c in cols if c in df.columns])


NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)


def select_by_type(df: DataFrame, kind: str, exclude: Iterable[str] = ()) -> list[str]:
    """Names of the ``numeric`` or ``categorical`` (string) columns, in table order."""
    skip = set(exclude)
    if kind == "numeric":
        want = NUMERIC_TYPES
    elif kind == "categorical":
        want = (T.StringType,)
    else:
        raise ValueError(f"unknown kind {kind!r}")
    return [f.name for f in df.schema.fields
            if f.name not in skip and isinstance(f.dataType, want)]


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast several columns at once; malformed values become NULL rather than failing."""
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()})


def row_count(df: DataFrame, name: str = "ROWS") -> DataFrame:
    """A one-row table with the row count of ``df``."""
    return df.agg(F.count(F.lit(1)).alias(name))


def dedupe_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first by ``order``.

    ``min_by`` over a struct of the order columns is a plain aggregate, so it
    gets a map-side partial aggregation and a hot key does not pile its rows
    into one window task.
    """
    others = [c for c in df.columns if c not in keys]
    order_key = F.struct(*order)
    picked = F.min_by(F.struct(*[F.col(c) for c in others]), order_key).alias("_row")
    return (df.groupBy(*keys).agg(picked)
            .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others])
            .select(*df.columns))


def distinct_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct combinations of ``cols``; NULL is a value like any other."""
    return df.select(*cols).distinct()


def union_keys(df: DataFrame, cols: Sequence[str], name: str) -> DataFrame:
    """Distinct values found in any of ``cols``, in one scan of ``df``."""
    return (df.select(F.explode(F.array(*[F.col(c) for c in cols])).alias(name))
            .where(F.col(name).isNotNull()).distinct())


def order_report(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Total sort for presentation; done once, at the end of a report."""
    return df.orderBy(*keys)
