"""Work on groups of any size: reading sorted rows by group, and joins whose keys may be very common."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys that hold more than this share of all rows are broadcast, a thousand at most.
COMMON_SHARE = 0.001


def whole_groups(batches: Iterator[pa.RecordBatch], keys: int, rows: int = 1) -> Iterator[pa.Table]:
    """Joins sorted batches into tables of at least ``rows`` rows, all but the last.

    A group is a run of rows that agree in the first ``keys`` columns (integers);
    each lies in one table.
    """
    held, count, enough = [], 0, rows
    for batch in filter(len, batches):
        held.append(batch)
        count += len(batch)
        if count < enough:
            continue
        table = pa.Table.from_batches(held)
        columns = [table.column(i).to_numpy() for i in range(keys)]
        others = np.flatnonzero(np.any([c != c[-1] for c in columns], axis=0))
        if not len(others):
            enough = 2 * count  # one group so far: look again when it has doubled
            continue
        cut = int(others[-1]) + 1
        yield table.slice(0, cut)
        held, count, enough = table.slice(cut).to_batches(), len(table) - cut, rows
    if held:
        yield pa.Table.from_batches(held)


def join_spread(rows: DataFrame, found: DataFrame, key: str, size: str) -> DataFrame:
    """``rows`` left-joined with ``found``, which has one row per ``key`` and, as ``size``, its number of rows.

    A common key would send all its rows to one task.  There can only be
    1 / ``COMMON_SHARE`` such keys, so they are broadcast and their rows stay where
    they are.  Both tables are read twice; ``found`` is written to the checkpoint folder.
    """
    found = found.checkpoint()
    common = F.broadcast(found.where(F.col(size) > COMMON_SHARE * rows.count()))
    return rows.join(common, key).unionByName(
        rows.join(common, key, "left_anti").join(found, key, "left"))
