"""Neighbour values along a keyed, ordered series (previous leg, next report).

A plain ``lag``/``lead`` over ``Window.partitionBy(key)`` sends every row of a
key to one task, and a busy key (the hub airport's station, the legs with no
tail number) can hold a large share of a table.  With a ``bucket`` expression,
or per-key time slices sized by row count (``bucket_rows``), the series is cut
into (key, bucket) pieces, each piece gets a one-row seed holding the neighbour
from the adjacent piece, and the window then runs per piece.  The seeds come
from a per-(key, bucket) aggregate, which is small and partially aggregated
before its shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


# Rows per (key, time slice) piece that the sliced windows aim for by default.
SLICE_ROWS = 1_000_000


def _order_cols(order: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in order]


def neighbour_value(df: DataFrame, key: str, order: Sequence[str], value: Column, out: str,
                    direction: str = "previous", bucket: Column | None = None,
                    bucket_rows: int | None = None, skip_nulls: bool = False) -> DataFrame:
    """Add ``out``: ``value`` of the previous (or next) row of the same ``key``.

    With ``skip_nulls`` (previous only) it is the last value before the row that is not NULL.

    Rows are ordered by ``order`` ascending with NULLs first; a NULL key is one
    series.  ``bucket`` must not decrease along that order (NULL buckets first);
    it only changes how the work is split, never the result.  Alternatively
    ``bucket_rows`` cuts each key's series into time slices of about that many
    rows, by the first ``order`` column (a timestamp), so a busy key gets narrow
    slices (see ``bucket_widths``); when no key has more rows than that, the
    plain per-key window is used.
    """
    if direction not in ("previous", "next"):
        raise ValueError(f"unknown direction {direction!r}")
    if skip_nulls and direction != "previous":
        raise ValueError("NULLs can only be skipped backwards")

    def pick(col, w: WindowSpec) -> Column:
        if skip_nulls:
            return F.last(col, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
        return (F.lag if direction == "previous" else F.lead)(col, 1).over(w)

    widths = None
    if bucket is None and bucket_rows is not None:
        widths = bucket_widths([(df, key, order[0])], bucket_rows)
        if not needs_slices(widths, bucket_rows):
            widths, bucket_rows = None, None   # every key fits one piece
    if bucket is None and bucket_rows is None:
        w = Window.partitionBy(key).orderBy(*_order_cols(order))
        return df.withColumn(out, pick(value, w))

    if widths is not None:
        rows = with_buckets(df, key, order[0], widths)
    else:
        rows = df.withColumn("_b", bucket)
    rows = rows.withColumn("_v", value).withColumn("_seed", F.lit(0))
    edge = F.max_by if direction == "previous" else F.min_by
    place = F.struct(*order)
    if skip_nulls:
        place = F.when(F.col("_v").isNotNull(), place)
    ends = rows.groupBy(key, "_b").agg(edge("_v", place).alias("_v"))
    wb = Window.partitionBy(key).orderBy(F.col("_b").asc_nulls_first())
    seeds = (ends.select(key, "_b", pick("_v", wb).alias("_v"))
             .where(F.col("_v").isNotNull())
             .withColumn("_seed", F.lit(1)))
    both = rows.unionByName(seeds, allowMissingColumns=True)
    seed_first = F.col("_seed").desc() if direction == "previous" else F.col("_seed").asc()
    w = Window.partitionBy(key, "_b").orderBy(seed_first, *_order_cols(order))
    return (both.withColumn(out, pick("_v", w))
            .where(F.col("_seed") == 0)
            .drop("_b", "_v", "_seed"))


def previous_value(df: DataFrame, key: str, order: Sequence[str], value: Column | str,
                   out: str, bucket: Column | None = None) -> DataFrame:
    """Value of the previous row in the key's series; NULL for its first row."""
    v = F.col(value) if isinstance(value, str) else value
    return neighbour_value(df, key, order, v, out, "previous", bucket)


def validity_intervals(df: DataFrame, key: str, ts: str, tie_break: str, start: str = "START",
                       end: str = "END", bucket: Column | None = None,
                       bucket_rows: int | None = None) -> DataFrame:
    """Each row is valid from its time until one second before the next row of its key.

    ``start`` is ``ts`` in whole epoch seconds (the wall-clock value read as if
    UTC); ``end`` is the next row's start minus one, NULL for the key's last row.
    Rows are ordered by ``ts`` then ``tie_break``; rows with a NULL ``ts`` must be
    removed first.
    """
    from contrail.functions import epoch_seconds

    with_start = df.withColumn(start, epoch_seconds(ts))
    nxt = neighbour_value(with_start, key, [ts, tie_break], F.col(start), "_next", "next", bucket,
                          bucket_rows)
    return nxt.withColumn(end, F.col("_next") - F.lit(1)).drop("_next")


def bucket_widths(frames: Sequence[tuple[DataFrame, str, str]], target_rows: int,
                  min_seconds: int = 60) -> DataFrame:
    """Per key, a time-slice width (seconds) giving about ``target_rows`` rows per slice.

    ``frames`` lists (table, key column, time column) whose rows are cut by the
    same slices.  A key's width is its time span times ``target_rows`` over its
    row count, at least ``min_seconds``: a busy key gets narrow slices, a quiet
    one a single slice.  Returns (``_wk``, ``_width``, ``_n``), one row per key (a
    NULL key included) with its row count; a small table, one row per key.
    """
    from contrail.functions import epoch_seconds

    parts = [df.select(F.col(key).alias("_wk"), epoch_seconds(ts).alias("_s"))
             for df, key, ts in frames]
    both = parts[0]
    for more in parts[1:]:
        both = both.unionByName(more)
    stats = both.groupBy("_wk").agg(F.count(F.lit(1)).alias("_n"),
                                    (F.max("_s") - F.min("_s") + 1).alias("_span"))
    width = F.ceil(F.coalesce(F.col("_span"), F.lit(1)) * F.lit(target_rows) / F.col("_n"))
    widths = stats.select("_wk", F.greatest(F.lit(min_seconds), width).cast("long").alias("_width"),
                          "_n")
    # Written once to the checkpoint folder: the size check and the join then read it
    # instead of each recomputing it from the full tables.
    from contrail.operators.joins import saved

    return saved(widths)


def with_buckets(df: DataFrame, key: str, ts: str, widths: DataFrame, out: str = "_b"
                 ) -> DataFrame:
    """Add ``out``, the time slice of each row under its key's width (NULL time: NULL).

    The width table has one row per key and is broadcast after a size check; keys
    match NULL to NULL.
    """
    from contrail.functions import epoch_seconds
    from contrail.operators.joins import broadcast_if_small

    joined = df.join(broadcast_if_small(widths), F.col(key).eqNullSafe(F.col("_wk")), "left")
    return (joined.withColumn(out, F.floor(epoch_seconds(ts) / F.col("_width")))
            .drop("_wk", "_width", "_n"))


def needs_slices(widths: DataFrame, target_rows: int) -> bool:
    """True when some key has more than ``target_rows`` rows (one number comes back)."""
    largest = widths.agg(F.max("_n")).first()[0]
    return largest is not None and largest > target_rows
