"""Joins: semi joins on used keys, dimension roles, nearest point, interval and as-of.

Broadcasts are only used for inputs whose row count has been checked against a
limit (``broadcast_if_small``); everything else is left to Spark's planner and
adaptive execution, which re-plans with the measured sizes of each stage.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions import epoch_seconds
from contrail.operators.relational import union_keys

# Largest dimension (in rows) that is shipped whole to every task.
BROADCAST_ROW_LIMIT = 500_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    Counting runs a job, so pass a staged or cached table, not a long lineage.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the session's checkpoint folder and read from there.

    Held in memory while it is written, so the checkpoint does not compute it twice.
    """
    from contrail.workspace import checkpoint_root

    checkpoint_root(df.sparkSession)  # a shared folder is named, or a local one is made
    df.persist()
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def semi_join_used_keys(dim: DataFrame, key: str, fact: DataFrame, fact_keys: Sequence[str]
                        ) -> DataFrame:
    """Rows of ``dim`` whose ``key`` occurs in any of ``fact_keys`` of ``fact``."""
    used = union_keys(fact, fact_keys, "_used")
    return dim.join(used, dim[key] == used["_used"], "left_semi")


def semi_join_matched_stations(df: DataFrame, key: str, matches: DataFrame, match_key: str
                           ) -> DataFrame:
    """Rows of ``df`` whose ``key`` is one of the non-NULL ``match_key`` values.

    ``matches`` is a per-airport table, so its distinct keys are bounded by the
    airport dimension and are broadcast after a size check.
    """
    keys = matches.select(F.col(match_key).alias("_k")).where("_k IS NOT NULL").distinct()
    return df.join(broadcast_if_small(keys), F.col(key) == F.col("_k"), "left_semi")


def join_dimension_roles(fact: DataFrame, dim: DataFrame, key: str,
                         roles: Mapping[str, Mapping[str, str]]) -> DataFrame:
    """Left-join ``dim`` once per role.

    ``roles`` maps a fact column to ``{dim column: new name}``: for example
    ``{"ORIGIN": {"LATITUDE": "ORIGIN_LATITUDE"}, "DEST": {...}}``.  ``dim`` must
    be unique on ``key``, so the fact's row count is preserved.
    """
    out = fact
    for i, (fact_col, renames) in enumerate(roles.items()):
        k = f"_dim_key{i}"
        side = dim.select(F.col(key).alias(k), *[F.col(c).alias(n) for c, n in renames.items()])
        out = out.join(side, out[fact_col] == side[k], "left").drop(k)
    return out


def join_aggregates(a: DataFrame, b: DataFrame, on: Sequence[str] | str) -> DataFrame:
    """Inner join of two grouped tables on a shared key; keys on one side only vanish."""
    return a.join(b, on, "inner")


def nearest_join(left: DataFrame, right: DataFrame, left_id: str, right_id: str,
                 lat: str = "LATITUDE", lon: str = "LONGITUDE", distance: str = "DISTANCE_DEG",
                 levels: Sequence[float] = (1.0, 8.0, 64.0, 512.0)) -> DataFrame:
    """Give each ``left`` row the closest ``right`` point by Euclidean distance in degrees.

    Exact, without comparing every pair: both sides are laid on a grid of cell
    size ``s``; a left point is compared only with right points in its own and
    the eight surrounding cells.  Any point outside that block is at least ``s``
    away, so a best distance below ``s`` is final.  Left points not settled at
    one level move on to the next, coarser grid.  With coordinates in degrees
    the last level (512) puts every right point into the block, so every left
    point with coordinates is settled.  Ties go to the lowest ``right_id`` (then
    lowest coordinates).  Left rows with a NULL coordinate get NULL
    ``right_id`` and ``distance``; there is no maximum distance.

    The distinct right points and each level's result are checkpointed to the
    session's checkpoint folder, so the levels neither rescan ``right`` nor re-run
    one another.  ``left`` must be unique on ``left_id``.
    Returns ``left_id``, ``right_id``, ``distance``.
    """
    pts = (right.where(F.col(lat).isNotNull() & F.col(lon).isNotNull())
           .select(F.col(right_id).alias("_rid"), F.col(lat).alias("_rlat"),
                   F.col(lon).alias("_rlon"))
           .distinct())
    pts = saved(pts)
    todo = (left.where(F.col(lat).isNotNull() & F.col(lon).isNotNull())
            .select(F.col(left_id).alias("_lid"), F.col(lat).alias("_llat"),
                    F.col(lon).alias("_llon")))
    offsets = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    settled: list[DataFrame] = []
    for i, s in enumerate(levels):
        cells_r = pts.select("*", F.floor(F.col("_rlat") / s).alias("_cy"),
                             F.floor(F.col("_rlon") / s).alias("_cx"))
        cells_l = (todo
                   .withColumn("_dy", F.explode(offsets))
                   .withColumn("_dx", F.explode(offsets))
                   .select("*", (F.floor(F.col("_llat") / s) + F.col("_dy")).alias("_cy"),
                           (F.floor(F.col("_llon") / s) + F.col("_dx")).alias("_cx"))
                   .drop("_dy", "_dx"))
        dy, dx = F.col("_llat") - F.col("_rlat"), F.col("_llon") - F.col("_rlon")
        d2 = dy * dy + dx * dx
        best = (cells_l.join(cells_r, ["_cy", "_cx"], "inner")
                .groupBy("_lid")
                .agg(F.min_by(F.struct("_rid", d2.alias("_d2")),
                              F.struct(d2, "_rid", "_rlat", "_rlon")).alias("_best")))
        if i < len(levels) - 1:
            best = best.where(F.col("_best._d2") < F.lit(s * s))
        best = saved(best.select("_lid", F.col("_best._rid").alias(right_id),
                                  F.sqrt(F.col("_best._d2")).alias(distance)))
        settled.append(best)
        todo = todo.join(best.select("_lid"), "_lid", "left_anti")
    found = settled[0]
    for more in settled[1:]:
        found = found.unionByName(more)
    return (left.select(F.col(left_id).alias("_lid")).distinct()
            .join(found, "_lid", "left")
            .withColumnRenamed("_lid", left_id))


def interval_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str, t: str,
                  start: str, end: str) -> DataFrame:
    """Left join on equal keys and ``start <= t <= end`` (both ends inclusive).

    A NULL bound never matches.  This is the direct form of the as-of join: it
    tests every pair of rows sharing a key, so use ``asof_join`` on large
    inputs; this one serves small tables and checks.
    """
    cond = (left[left_key] == right[right_key]) & \
        (left[t] >= right[start]) & (left[t] <= right[end])
    return left.join(right, cond, "left")


def asof_join(left: DataFrame, right: DataFrame, left_by: str, right_by: str, left_time: str,
              right_time: str, tie_break: str, payload: Sequence[str],
              open_ended: bool = False, bucket_seconds: int | None = 86_400,
              bucket_rows: int | None = None) -> DataFrame:
    """Attach to each ``left`` row the latest ``right`` row of its key at or before its time.

    Among right rows with the same time the highest ``tie_break`` wins.  Unless
    ``open_ended``, a match also needs a later right row of the same key (a right
    row is valid only until the next one arrives, so the key's last row never
    matches).  Left rows keep all their columns and gain ``payload`` (columns of
    ``right``), NULL when nothing matches; NULL keys or times never match.  Each
    left row appears exactly once.

    Both sides are unioned and sorted once by (key, time, right-before-left,
    tie-break), the columns of each side packed into one struct that is NULL on the
    other side's rows; each left row carries the last right row forward as one struct,
    so its fields always come from a single right row.  With ``bucket_seconds``
    the sort runs per (key, time bucket) so one busy key is spread over many
    tasks; a small per-(key, bucket) table supplies each bucket with the last
    right row before it and whether any right row follows it.  ``bucket_rows``
    instead sizes each key's time slices from its own row count (left and right
    rows together), so a key holding a large share of the rows is cut finer;
    when no key has more rows than that, each key is sorted whole.
    """
    lcols = left.columns
    usable = F.col(left_by).isNotNull() & F.col(left_time).isNotNull()
    rep = F.struct(*[F.col(c) for c in payload])
    reps = (right.where(F.col(right_by).isNotNull() & F.col(right_time).isNotNull())
            .select(F.col(right_by).alias("_k"), F.col(right_time).alias("_t"),
                    F.col(tie_break).alias("_tie"), rep.alias("_rep"),
                    F.lit(0).alias("_side")))
    # The key and the time travel once, as what the rows are dealt and sorted by.
    moved = {left_by: "_k", left_time: "_t"}
    lefts = left.where(usable).select(
        F.struct(*[c for c in lcols if c not in moved] or [F.lit(True)]).alias("_row"),
        F.col(left_by).alias("_k"), F.col(left_time).alias("_t"),
        F.lit(1).alias("_side"))
    unmatched = left.where(~usable)

    if bucket_rows:
        from contrail.operators.windows import bucket_widths, needs_slices, with_buckets

        widths = bucket_widths([(reps, "_k", "_t"), (lefts, "_k", "_t")], bucket_rows)
        if needs_slices(widths, bucket_rows):
            reps = with_buckets(reps, "_k", "_t", widths)
            lefts = with_buckets(lefts, "_k", "_t", widths)
        else:
            bucket_rows = bucket_seconds = None   # every key fits one piece
    elif bucket_seconds:
        size = F.lit(bucket_seconds)
        reps = reps.withColumn("_b", F.floor(epoch_seconds("_t") / size))
        lefts = lefts.withColumn("_b", F.floor(epoch_seconds("_t") / size))
    if bucket_rows or bucket_seconds:
        # One row per (key, bucket): the bucket's last right row and latest right time,
        # or NULLs for buckets that only have left rows.
        per_bucket = (
            reps.groupBy("_k", "_b")
            .agg(F.max_by("_rep", F.struct("_t", "_tie")).alias("_last"),
                 F.max("_t").alias("_max_t"), F.lit(False).alias("_has_left"))
            .unionByName(lefts.select("_k", "_b").distinct()
                         .withColumns({"_last": F.lit(None).cast(_rep_type(reps)),
                                       "_max_t": F.lit(None).cast(reps.schema["_t"].dataType),
                                       "_has_left": F.lit(True)}))
            .groupBy("_k", "_b")
            .agg(F.max_by("_last", F.col("_last").isNotNull()).alias("_last"),
                 F.max("_max_t").alias("_max_t"), F.max("_has_left").alias("_has_left")))
        wb = Window.partitionBy("_k").orderBy("_b")
        seeds = (per_bucket
                 .select("_k", "_b", "_has_left",
                         F.last("_last", ignorenulls=True)
                         .over(wb.rowsBetween(Window.unboundedPreceding, -1)).alias("_rep"),
                         F.max("_max_t").over(wb.rowsBetween(1, Window.unboundedFollowing))
                         .isNotNull().alias("_later"))
                 .where("_has_left").drop("_has_left")
                 .withColumns({"_side": F.lit(-1), "_t": F.lit(None).cast(reps.schema["_t"].dataType)}))
        parts = ["_k", "_b"]
        union = lefts.unionByName(reps, allowMissingColumns=True) \
                     .unionByName(seeds, allowMissingColumns=True)
    else:
        parts = ["_k"]
        union = (lefts.unionByName(reps, allowMissingColumns=True)
                 .withColumn("_later", F.lit(None).cast("boolean")))

    w = Window.partitionBy(*parts).orderBy(F.col("_t").asc_nulls_first(), "_side", "_tie")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = union.select(
        "_row", "_side", "_k", "_t",
        F.last("_rep", ignorenulls=True).over(running).alias("_match"),
        F.max(F.when(F.col("_side") == 0, F.col("_t"))).over(whole).alias("_max_here"),
        F.max(F.coalesce(F.col("_later"), F.lit(False))).over(whole).alias("_later"),
    ).where(F.col("_side") == 1)
    if open_ended:
        keep = F.lit(True)
    else:
        keep = (F.col("_max_here") > F.col("_t")) | F.col("_later")
    matched = carried.select(*[F.col(moved[c]).cast(left.schema[c].dataType).alias(c) if c in moved
                               else F.col("_row")[c].alias(c) for c in lcols],
                             *[F.when(keep, F.col(f"_match.{c}")).alias(c) for c in payload])
    right_types = {c: reps.schema["_rep"].dataType[c].dataType for c in payload}
    rest = unmatched.select(*[F.col(c) for c in lcols],
                            *[F.lit(None).cast(right_types[c]).alias(c) for c in payload])
    return matched.unionByName(rest)


def _rep_type(reps: DataFrame):
    """Type of the carried right-row struct."""
    return reps.schema["_rep"].dataType
