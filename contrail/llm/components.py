"""Connected components of a link table, without gathering any component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.workspace import checkpoint_root


def _with_least(links: DataFrame) -> DataFrame:
    """Adds each u's least neighbour, found by a grouped minimum, which tasks combine before the shuffle."""
    return links.join(links.groupBy("u").agg(F.min("v").alias("least")), "u")


def _stars(links: DataFrame) -> DataFrame:
    """One round: every node's larger neighbours, then its smaller ones, move to the least of all.

    Both steps keep connected nodes connected and never add a row.
    """
    both = links.unionAll(links.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()
    large = _with_least(both).where("v > u").select(F.col("v").alias("u"), F.least("u", "least").alias("v")).distinct()
    # The link to the least neighbour stays; every other neighbour is linked to it instead.
    return _with_least(large).select(F.when(F.col("v") == F.col("least"), F.col("u")).otherwise(F.col("v")).alias("u"),
                                     F.col("least").alias("v"))


def connected_components(links: DataFrame) -> DataFrame:
    """``links(u, v)`` of two bigint columns -> node and root, the least node it is connected to.

    Only nodes with a link to another one appear, and roots themselves do not.
    Each round is written to the checkpoint folder, so a lost executor costs one
    round at most.
    """
    checkpoint_root(links.sparkSession)
    state = F.struct(F.count("*"), F.coalesce(F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")), F.lit(0)))
    larger_first = links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    current, before = larger_first.distinct().checkpoint(), None
    while (now := current.agg(state).first()[0]) != before:
        before = now
        if not now[0]:
            break
        current = _stars(current).distinct().checkpoint()
    return current.select(F.col("u").alias("node"), F.col("v").alias("root"))
