"""Comparison helpers for the tests: Spark results against DuckDB SQL or brute force."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

RAW_TABLES = ("flights", "weather", "airports", "time_zones")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the four raw tables of ``folder`` as views."""
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _cell(v) -> str:
    if v is None or v is pd.NaT:
        return "NULL"
    if isinstance(v, (list, tuple, np.ndarray)):
        return "[" + ",".join(_cell(x) for x in v) + "]"
    if isinstance(v, float) and math.isnan(v):  # toPandas turns NULL ints into NaN
        return "NULL"
    if not isinstance(v, (str, bytes)) and pd.isna(v):
        return "NULL"
    if isinstance(v, pd.Timestamp) or hasattr(v, "isoformat"):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, (bool, np.bool_)):
        return str(bool(v))
    if isinstance(v, (int, float, np.integer, np.floating)):
        return repr(round(float(v), 9))
    return str(v)


def canonical(df: pd.DataFrame) -> pd.DataFrame:
    """Rows as text, floats rounded to 9 places, sorted: an order-free comparable form."""
    out = pd.DataFrame({c: [_cell(v) for v in df[c].astype(object)] for c in df.columns})
    return out.sort_values(list(out.columns)).reset_index(drop=True)


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, name: str = "") -> None:
    assert list(got.columns) == list(want.columns), (name, list(got.columns), list(want.columns))
    assert len(got) == len(want), (name, len(got), len(want))
    a, b = canonical(got), canonical(want)
    bad = (a != b).any(axis=1)
    assert not bad.any(), f"{name}: {int(bad.sum())} rows differ, e.g.\n{a[bad].head(3)}\n{b[bad].head(3)}"
