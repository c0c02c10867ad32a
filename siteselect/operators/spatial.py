"""Spatial joins written as equi-joins on grid cells.

Spark has no spatial index, and a join on a geometric predicate alone is
planned as a nested loop over all pairs. Every join here first maps both
sides to cells of a regular degree grid, joins on the cell key, and only then
runs the exact test on the few candidates of a cell.

Point in zone: each zone part's bounding box is spread over the cells it
covers; each cell row carries its candidate zones, lowest zone_id first, with
their edges. A point looks up its one cell and keeps the first candidate whose
edges contain it by the even-odd rule. The point side is never shuffled when
the index is broadcast, and the index size is measured before it is.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteselect.session import materialize, stored
from siteselect.functions.geometry import (
    EARTH_RADIUS_M, METRES_PER_DEGREE, edges_sql, haversine_m, inside_sql, metres_per_degree_lon,
    point_segment_distance_m)

# Broadcast a build side only below this estimated size in bytes.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
# Cell edge in degrees of the zone index.
ZONE_CELL_DEG = 0.01


@dataclass
class ZoneIndex:
    """Cells of the zone grid with their candidate zones, and the join strategy."""

    cells: DataFrame
    cell_deg: float
    broadcast: bool

    @classmethod
    def build(cls, zones: DataFrame, cell_deg: float = ZONE_CELL_DEG,
              limit_bytes: int = BROADCAST_LIMIT_BYTES) -> "ZoneIndex":
        z = zones.select("zone_id", F.expr(edges_sql("geom")).alias("edges"),
                         F.explode("geom.parts").alias("part"))
        outer = F.col("part")[0]
        z = z.select(
            "zone_id", "edges",
            F.floor(F.array_min(F.transform(outer, lambda v: v["lon"])) / cell_deg).alias("x0"),
            F.floor(F.array_max(F.transform(outer, lambda v: v["lon"])) / cell_deg).alias("x1"),
            F.floor(F.array_min(F.transform(outer, lambda v: v["lat"])) / cell_deg).alias("y0"),
            F.floor(F.array_max(F.transform(outer, lambda v: v["lat"])) / cell_deg).alias("y1"),
        ).where(F.col("x0").isNotNull() & F.col("y0").isNotNull())
        z = (z.withColumn("cx", F.explode(F.sequence("x0", "x1")))
             .withColumn("cy", F.explode(F.sequence("y0", "y1")))
             .dropDuplicates(["cx", "cy", "zone_id"]))
        # A point's test ray runs along its latitude, so a cell needs only the edges in its band.
        in_band = (f"filter(edges, e -> floor(least(e.y1, e.y2) / {cell_deg}D) <= cy "
                   f"AND floor(greatest(e.y1, e.y2) / {cell_deg}D) >= cy)")
        z = z.select("cx", "cy", "zone_id", F.expr(in_band).alias("edges"))
        cells = z.groupBy("cx", "cy").agg(
            F.sort_array(F.collect_list(F.struct("zone_id", "edges"))).alias("cands"))
        # Materialise the index once in the shared checkpoint folder: the size
        # check and every later join read the same cells.
        cells = materialize(cells)
        size = cells.agg(
            F.count("*").alias("n"),
            F.sum(F.expr("aggregate(cands, 0L, (a, c) -> a + size(c.edges))")).alias("e"),
        ).first()
        est = (size["n"] or 0) * 64 + (size["e"] or 0) * 40
        return cls(cells, cell_deg, est <= limit_bytes)

    def assign(self, points: DataFrame, lon: str = "lon", lat: str = "lat",
               out: str = "zone_id") -> DataFrame:
        """Add ``out``: the lowest zone_id containing (lon, lat), or null."""
        d = self.cell_deg
        keyed = (points
                 .withColumn("_cx", F.floor(F.col(lon) / d))
                 .withColumn("_cy", F.floor(F.col(lat) / d)))
        cells = self.cells.withColumnRenamed("cx", "_cx").withColumnRenamed("cy", "_cy")
        if self.broadcast:
            cells = F.broadcast(cells)
        joined = keyed.join(cells, ["_cx", "_cy"], "left")
        px = f"`{lon}`"
        py = f"`{lat}`"
        # Exploding the hit keeps a later filter on the zone from running the test a second time.
        hit = F.expr(f"slice(transform(filter(cands, z -> {inside_sql('z.edges', px, py)}), "
                     "z -> z.zone_id), 1, 1)")
        return joined.select(*points.columns, F.explode_outer(hit).alias(out))


def _lat_cell_deg(radius_m: float) -> float:
    # Degrees of latitude spanned by ``radius_m`` on the sphere, with a margin.
    return radius_m / (EARTH_RADIUS_M * math.pi / 180.0) * 1.001


def _band_width(band: Column, dlat: float) -> Column:
    """Longitude width of the cells of a latitude band: ``dlat`` at its pole-ward edge."""
    phi = F.least(F.greatest(F.abs(band * dlat), F.abs((band + 1) * dlat)), F.lit(89.0))
    return F.lit(dlat) / F.cos(F.radians(phi))


def _own_cell(points: DataFrame, dlat: float) -> DataFrame:
    """Add the latitude band ``_cy`` and the cell ``_cx`` in it that a point lies in."""
    return (points.withColumn("_cy", F.floor(F.col("lat") / dlat))
            .withColumn("_cx", F.floor(F.col("lon") / _band_width(F.col("_cy"), dlat))))


def _reached_cells(points: DataFrame, dlat: float) -> DataFrame:
    """Repeat each point for every cell (``_cy``, ``_cx``) that may hold a partner within the radius."""
    band = F.floor(F.col("lat") / dlat)
    # Reach in longitude: the radius at the most pole-ward latitude a partner can have,
    # widened a little because a great circle is shorter than its parallel.
    far = F.least(F.greatest(F.abs((band - 1) * dlat), F.abs((band + 2) * dlat)), F.lit(89.0))
    reach = F.lit(1.05 * dlat) / F.cos(F.radians(far))
    width = _band_width(F.col("_cy"), dlat)
    return (points.withColumn("_cy", F.explode(F.sequence(band - 1, band + 1)))
            .withColumn("_cx", F.explode(F.sequence(F.floor((F.col("lon") - reach) / width),
                                                    F.floor((F.col("lon") + reach) / width)))))


def without_site_near(points: DataFrame, sites: DataFrame, key: str, radius_m: float) -> DataFrame:
    """The ``points`` that have no site of the same ``key`` within ``radius_m``.

    Both sides have ``key``, ``lon`` and ``lat``. A point looks up its one cell, and its search ends
    at the first site in reach, so crowded cells make no pairs.
    """
    dlat = _lat_cell_deg(radius_m)
    reached = _reached_cells(sites.select(key, "lon", "lat").distinct(), dlat).alias("s")
    own = _own_cell(points, dlat).alias("p")
    same_cell = [F.col(f"p.{c}") == F.col(f"s.{c}") for c in (key, "_cy", "_cx")]
    near = haversine_m(F.col("p.lon"), F.col("p.lat"), F.col("s.lon"), F.col("s.lat")) <= radius_m
    return own.join(reached, [*same_cell, near], "left_anti").select(*points.columns)


def nearest_segment(sites: DataFrame, segments: DataFrame, max_m: float) -> DataFrame:
    """Closest segment within ``max_m`` metres of every site, or nulls.

    ``sites``: ``site``, ``lon``, ``lat``. ``segments``: ``segment_id``,
    ``highway``, ``lon1``, ``lat1``, ``lon2``, ``lat2``. Ties go to the lower
    segment_id. The search begins close to the sites, the closer the denser the
    segments lie, and widens only for places that have found none.
    """
    ends = ["lon1", "lat1", "lon2", "lat2"]
    lines = stored(segments.dropna(subset=ends).groupBy(*ends)
                   .agg(F.min(F.struct("segment_id", "highway")).alias("segment")), "distinct-segments")
    open_ = stored(sites.select("lon", "lat").dropna().distinct(), "distinct-places")
    block = [F.floor(F.col(c) * (METRES_PER_DEGREE / max_m)) for c in ("lon1", "lat1")]
    # How many segments a segment has around it, on average; half the reach meets about a quarter of them.
    crowd = lines.groupBy(*block).count().agg(F.sum(F.col("count") * F.col("count")) / F.sum("count")).first()[0]
    found = []
    for step in range(math.ceil(math.log(crowd or 1, 16)), -1, -1):
        found.append(stored(_segments_within(open_, lines, max_m / 4 ** step), "nearest-segments"))
        open_ = open_.join(found[-1], ["lon", "lat"], "left_anti")
    return (sites.join(reduce(DataFrame.union, found), ["lon", "lat"], "left")
            .select(*[sites[c] for c in sites.columns], "n.segment.segment_id", "n.segment.highway", "n.distance_m"))


def _segments_within(places: DataFrame, lines: DataFrame, reach_m: float) -> DataFrame:
    """``lon``, ``lat`` and the closest line ``n`` of the places that have one within ``reach_m``.

    A place looks into the up to four cells around it, and a line lies in the cells that it crosses.
    """
    reach = reach_m / METRES_PER_DEGREE
    edge = 2 * reach
    # Slightly more than the reach, so that rounding at the edge of a cell loses no line.
    up = F.lit(reach * 1.001)
    aside = up / F.cos(F.radians(F.least(F.abs("lat"), F.lit(89.9))))

    def cells(low: Column, high: Column) -> Column:
        return F.explode(F.sequence(F.floor(low / edge), F.floor(high / edge)))

    around = (places.withColumn("_k", metres_per_degree_lon(F.col("lat")))
              .withColumn("_cx", cells(F.col("lon") - aside, F.col("lon") + aside))
              .withColumn("_cy", cells(F.col("lat") - up, F.col("lat") + up)))
    west, east = F.least("lon1", "lon2"), F.greatest("lon1", "lon2")

    def lat_at(lon: Column) -> Column:
        return F.col("lat1") + (F.col("lat2") - F.col("lat1")) * (lon - F.col("lon1")) / (F.col("lon2") - F.col("lon1"))

    # The line enters and leaves a column of cells at these latitudes.
    upright = F.col("lon1") == F.col("lon2")
    enters = F.when(upright, F.col("lat1")).otherwise(lat_at(F.greatest(west, F.col("_cx") * edge)))
    leaves = F.when(upright, F.col("lat2")).otherwise(lat_at(F.least(east, (F.col("_cx") + 1) * edge)))
    crossed = (lines.withColumn("_cx", cells(west, east)).withColumn("_in", enters).withColumn("_out", leaves)
               .withColumn("_cy", cells(F.least("_in", "_out"), F.greatest("_in", "_out"))).drop("_in", "_out"))
    away = point_segment_distance_m(*[F.col(c) for c in ("lon", "lat", "_k", "lon1", "lat1", "lon2", "lat2")])
    return (around.join(crossed, ["_cx", "_cy"]).withColumn("distance_m", away).where(F.col("distance_m") <= reach_m)
            .groupBy("lon", "lat").agg(F.min(F.struct("distance_m", "segment")).alias("n")))


def grid_cell(col: Column, origin: float, step: float) -> Column:
    """Integer cell index of a coordinate on a regular grid."""
    return F.floor((col - F.lit(origin)) / F.lit(step)).cast("bigint")


def km_per_degree_lon(lat_deg: float) -> float:
    return METRES_PER_DEGREE / 1000.0 * math.cos(math.radians(lat_deg))
