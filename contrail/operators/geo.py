"""Which polygon contains a point: time zones for station positions.

The zone table is a list of polygons (rings of lon/lat vertices).  Each ring is
cut into edges, and each edge is listed under every latitude band it spans.
A point is then joined, on its band, with the edges of that band only, and the
even-odd rule decides containment: a point is inside a polygon when a ray from
it towards +longitude crosses an odd number of the polygon's edges.  Edges are
half-open in latitude, so a vertex is counted once and adjacent polygons that
share an edge never both claim a point on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.operators.joins import broadcast_if_small


def zone_edges(zones: DataFrame, zone_id: str = "zone_id", ring: str = "ring",
               band_deg: float = 1.0) -> DataFrame:
    """One row per (zone, edge, latitude band the edge spans)."""
    closed = F.concat(F.slice(F.col(ring), 2, F.size(F.col(ring))), F.slice(F.col(ring), 1, 1))
    edges = (zones.where(F.size(F.col(ring)) >= 3)
             .select(F.col(zone_id).alias("_zone"),
                     F.explode(F.arrays_zip(F.col(ring).alias("a"), closed.alias("b")))
                     .alias("_e"))
             .select("_zone",
                     F.col("_e.a.lon").alias("_x1"), F.col("_e.a.lat").alias("_y1"),
                     F.col("_e.b.lon").alias("_x2"), F.col("_e.b.lat").alias("_y2"))
             .where(F.col("_y1") != F.col("_y2")))
    lo = F.floor(F.least("_y1", "_y2") / F.lit(band_deg))
    hi = F.floor(F.greatest("_y1", "_y2") / F.lit(band_deg))
    return edges.withColumn("_band", F.explode(F.sequence(lo, hi)))


def assign_timezone(points: DataFrame, zones: DataFrame, lat: str = "LATITUDE",
                    lon: str = "LONGITUDE", out: str = "ZONE", zone_id: str = "zone_id",
                    ring: str = "ring", band_deg: float = 1.0) -> DataFrame:
    """One row per distinct (``lat``, ``lon``) of ``points`` with both known, plus ``out``.

    ``out`` is the id of the polygon containing the point (longitude as x,
    latitude as y on a flat plane), the lowest id when several do, NULL when
    none does.  The edge table is broadcast after a size check; the points are
    distinct positions, so a busy station counts once.
    """
    pts = (points.where(F.col(lat).isNotNull() & F.col(lon).isNotNull())
           .select(F.col(lat).alias("_y"), F.col(lon).alias("_x")).distinct())
    edges = broadcast_if_small(zone_edges(zones, zone_id, ring, band_deg))
    banded = pts.withColumn("_band", F.floor(F.col("_y") / F.lit(band_deg)))
    x_cross = F.col("_x1") + F.try_divide(
        (F.col("_y") - F.col("_y1")) * (F.col("_x2") - F.col("_x1")), F.col("_y2") - F.col("_y1"))
    crosses = ((F.col("_y1") > F.col("_y")) != (F.col("_y2") > F.col("_y"))) & (F.col("_x") < x_cross)
    inside = (banded.join(edges, "_band")
              .where(crosses)
              .groupBy("_y", "_x", "_zone").count()
              .where(F.col("count") % 2 == 1)
              .groupBy("_y", "_x").agg(F.min("_zone").alias(out)))
    return (pts.join(inside, ["_y", "_x"], "left")
            .select(F.col("_y").alias(lat), F.col("_x").alias(lon), F.col(out)))


def check_zone_ids(zones: DataFrame, zone_id: str = "zone_id") -> None:
    """Raise if the zone table names a zone the JVM's time-zone database does not know.

    Converting a time into an unknown zone fails inside a running job; checking
    the distinct ids of the (small) zone table first gives a clear error instead.
    """
    spark = zones.sparkSession
    known = set(spark.sparkContext._jvm.java.time.ZoneId.getAvailableZoneIds())
    ids = [r[0] for r in zones.select(zone_id).where(F.col(zone_id).isNotNull())
           .distinct().collect()]
    unknown = sorted(z for z in ids if z not in known)
    if unknown:
        raise ValueError(f"unknown time zone ids in the zone table: {unknown[:10]}")
