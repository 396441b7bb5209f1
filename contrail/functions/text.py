"""Key and code expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def composite_key(cols: Sequence[Column | str], sep: str = "_") -> Column:
    """Join parts with ``sep``; NULL when any part is NULL.

    ``concat`` rather than ``concat_ws``: the latter skips NULL parts and would
    turn a missing flight number into a bare carrier code.
    """
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"))
    return F.concat(*parts)


def trim_code(c: Column | str) -> Column:
    """Strip leading and trailing spaces from a padded code such as a call sign."""
    return F.trim(F.col(c) if isinstance(c, str) else c)
