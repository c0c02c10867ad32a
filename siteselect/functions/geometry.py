"""Planar and spherical geometry as Spark SQL expressions.

Geometries are ``STRUCT<kind STRING, parts ARRAY<ARRAY<ARRAY<STRUCT<lon, lat>>>>>``
(part, ring, vertex). The first ring of a polygon part is its outer ring and
further rings are holes. Everything here is a built-in higher-order function
over the vertex arrays, so a geometry never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres, and the length of one degree of latitude in
# metres on the local plane used for short distances and areas.
EARTH_RADIUS_M = 6371008.8
METRES_PER_DEGREE = 111195.0
KM_PER_DEGREE = 111.195


def _edge_indices(ring: str) -> str:
    # Indices 0..n-2 of a ring's consecutive vertex pairs; empty when n < 2.
    return (f"filter(sequence(0, greatest(size({ring}) - 2, 0)), "
            f"i -> i < size({ring}) - 1)")


def _ring_stats(ring: str, ri: str) -> str:
    """Per-ring sums for the centroid: signed doubled area moments and length moments.

    Coordinates are shifted to the ring's first vertex before the shoelace sums
    to keep rounding error small.
    """
    x0 = f"get({ring}, 0).lon"
    y0 = f"get({ring}, 0).lat"
    xa = f"({ring}[i].lon - {x0})"
    ya = f"({ring}[i].lat - {y0})"
    xb = f"({ring}[i + 1].lon - {x0})"
    yb = f"({ring}[i + 1].lat - {y0})"
    cross = f"({xa} * {yb} - {xb} * {ya})"
    seg = f"sqrt(pow({xb} - {xa}, 2) + pow({yb} - {ya}, 2))"
    acc = ("named_struct('a', acc.a + {cross}, 'sx', acc.sx + ({xa} + {xb}) * {cross}, "
           "'sy', acc.sy + ({ya} + {yb}) * {cross}, 'l', acc.l + {seg}, "
           "'lx', acc.lx + {seg} * ({ring}[i].lon + {ring}[i + 1].lon) / 2, "
           "'ly', acc.ly + {seg} * ({ring}[i].lat + {ring}[i + 1].lat) / 2)").format(
        cross=cross, xa=xa, xb=xb, ya=ya, yb=yb, seg=seg, ring=ring)
    sums = (f"aggregate({_edge_indices(ring)}, "
            "named_struct('a', 0D, 'sx', 0D, 'sy', 0D, 'l', 0D, 'lx', 0D, 'ly', 0D), "
            f"(acc, i) -> {acc})")
    return (f"named_struct('role', IF({ri} = 0, 1D, -1D), 's', {sums}, "
            f"'x0', {x0}, 'y0', {y0}, "
            f"'vx', aggregate({ring}, 0D, (a, v) -> a + v.lon), "
            f"'vy', aggregate({ring}, 0D, (a, v) -> a + v.lat), "
            f"'nv', size({ring}))")


def centroid_sql(geom: str) -> str:
    """SQL for the centroid of a geometry column, as ``STRUCT<lon, lat>``.

    Points average their vertices. Lines weight each segment's midpoint by its
    planar length. Polygons weight by shoelace area in degrees, holes
    subtracted, over all parts; a polygon of zero area falls back to the line
    rule over all its rings, and a figure of zero length to the vertex mean.
    """
    rings = (f"flatten(transform({geom}.parts, p -> "
             f"transform(p, (r, ri) -> {_ring_stats('r', 'ri')})))")
    # Weight of a ring is role * |A|; its moment is role * |A| * ring centroid,
    # which with doubled signed area a = 2A is role * (sign(a) * s / 6 + |a| / 2 * x0).
    total = (
        f"aggregate({rings}, named_struct('w', 0D, 'mx', 0D, 'my', 0D, 'l', 0D, "
        "'lx', 0D, 'ly', 0D, 'vx', 0D, 'vy', 0D, 'nv', 0L), (t, q) -> named_struct("
        "'w', t.w + q.role * abs(q.s.a) / 2, "
        "'mx', t.mx + q.role * (signum(q.s.a) * q.s.sx / 6 + abs(q.s.a) / 2 * q.x0), "
        "'my', t.my + q.role * (signum(q.s.a) * q.s.sy / 6 + abs(q.s.a) / 2 * q.y0), "
        "'l', t.l + q.s.l, 'lx', t.lx + q.s.lx, 'ly', t.ly + q.s.ly, "
        "'vx', t.vx + q.vx, 'vy', t.vy + q.vy, 'nv', t.nv + q.nv))")
    return (
        f"transform(array({total}), t -> CASE "
        f"WHEN {geom}.kind IN ('Polygon', 'MultiPolygon') AND t.w != 0 "
        "THEN named_struct('lon', t.mx / t.w, 'lat', t.my / t.w) "
        f"WHEN {geom}.kind != 'Point' AND t.l > 0 "
        "THEN named_struct('lon', t.lx / t.l, 'lat', t.ly / t.l) "
        "WHEN t.nv > 0 THEN named_struct('lon', t.vx / t.nv, 'lat', t.vy / t.nv) "
        "END)[0]"
    )


def centroid(geom: str) -> Column:
    """Centroid of a geometry column, ``STRUCT<lon DOUBLE, lat DOUBLE>``."""
    return F.expr(centroid_sql(geom))


def shoelace_area_sql(geom: str) -> str:
    """Polygon area in square degrees: outer rings minus holes, over all parts."""
    ring_area = (
        "abs(aggregate(" + _edge_indices("r") + ", 0D, (a, i) -> a + "
        "(r[i].lon - get(r, 0).lon) * (r[i + 1].lat - get(r, 0).lat) - "
        "(r[i + 1].lon - get(r, 0).lon) * (r[i].lat - get(r, 0).lat))) / 2")
    return (f"aggregate(flatten(transform({geom}.parts, p -> transform(p, (r, ri) -> "
            f"IF(ri = 0, 1D, -1D) * {ring_area}))), 0D, (a, x) -> a + x)")


def edges_sql(geom: str) -> str:
    """Every edge of every ring of every part, as ``ARRAY<STRUCT<x1, y1, x2, y2>>``."""
    return (f"flatten(transform(flatten({geom}.parts), r -> transform({_edge_indices('r')}, "
            "i -> named_struct('x1', r[i].lon, 'y1', r[i].lat, "
            "'x2', r[i + 1].lon, 'y2', r[i + 1].lat))))")


def inside_sql(edges: str, x: str, y: str) -> str:
    """Even-odd ray test of point (x, y) against an edge array.

    A half-open rule on y makes a point on a shared border land in exactly one
    of the neighbouring polygons.
    """
    return (f"size(filter({edges}, e -> ((e.y1 > {y}) != (e.y2 > {y})) AND "
            f"({x} < e.x1 + ({y} - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1)))) % 2 = 1")


def haversine_m(lon1: Column, lat1: Column, lon2: Column, lat2: Column,
                radius_m: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres on a sphere."""
    p1 = F.radians(lat1)
    p2 = F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2 - lon1)
    h = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return 2 * radius_m * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def metres_per_degree_lon(lat: Column) -> Column:
    """Length of a degree of longitude on the local plane at a latitude."""
    return F.cos(F.radians(lat)) * METRES_PER_DEGREE


def point_segment_distance_m(px: Column, py: Column, k: Column, x1: Column, y1: Column,
                             x2: Column, y2: Column) -> Column:
    """Distance from a point to a segment on a local plane at the point, in metres.

    ``k`` is ``metres_per_degree_lon`` of the point. It stands many times in the result, so it should be
    a column that is there already. A segment of zero length is its end point.
    """
    ax = (x1 - px) * k
    ay = (y1 - py) * METRES_PER_DEGREE
    bx = (x2 - px) * k
    by = (y2 - py) * METRES_PER_DEGREE
    dx = bx - ax
    dy = by - ay
    len2 = dx * dx + dy * dy
    t = F.when(len2 > 0, F.greatest(F.lit(0.0), F.least(
        F.lit(1.0), -(ax * dx + ay * dy) / len2))).otherwise(F.lit(0.0))
    cx = ax + t * dx
    cy = ay + t * dy
    return F.sqrt(F.pow(cx, 2) + F.pow(cy, 2))
