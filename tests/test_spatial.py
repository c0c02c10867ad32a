import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from siteselect.functions.geometry import centroid, edges_sql, inside_sql
from siteselect.operators.radius import neighbour_counts
from siteselect.operators import spatial
from siteselect.operators.spatial import ZoneIndex, nearest_segment

import brute

GEOM = ("struct<kind:string, parts:array<array<array<struct<lon:double, lat:double>>>>>")


def ring(*pts):
    return [{"lon": float(x), "lat": float(y)} for x, y in pts]


def test_centroid_cases(spark):
    geoms = [
        ("Polygon", [[ring((0, 0), (2, 0), (2, 1), (1, 1), (1, 2), (0, 2), (0, 0))]]),
        ("Polygon", [[ring((0, 0), (4, 0), (4, 4), (0, 4), (0, 0)),
                      ring((0.5, 0.5), (1.5, 0.5), (1.5, 1.5), (0.5, 1.5), (0.5, 0.5))]]),
        ("LineString", [[ring((0, 0), (2, 0), (2, 1))]]),
        ("Point", [[ring((3, 5))]]),
        ("Polygon", [[ring((0, 0), (1, 1), (2, 2), (0, 0))]]),
        ("MultiPolygon", [[ring((0, 0), (1, 0), (1, 1), (0, 1), (0, 0))],
                          [ring((10, 10), (11, 10), (11, 11), (10, 11), (10, 10))]]),
    ]
    df = spark.createDataFrame([((k, p),) for k, p in geoms], f"g {GEOM}")
    got = [(r[0]["lon"], r[0]["lat"]) for r in df.select(centroid("g")).collect()]
    want = [(5 / 6, 5 / 6), (31 / 15, 31 / 15), (4 / 3, 1 / 6), (3.0, 5.0), None, (5.5, 5.5)]
    want[4] = brute.centroid({"kind": "Polygon", "parts": geoms[4][1]})
    for g, w in zip(got, want):
        assert abs(g[0] - w[0]) < 1e-12 and abs(g[1] - w[1]) < 1e-12


def _zones(spark):
    # A concave zone with a hole, a neighbour sharing its border, and a
    # two-part zone with a far island.
    rows = [
        (1, "Polygon", [[ring((0, 0), (4, 0), (4, 4), (2, 4), (2, 2), (0, 2), (0, 0)),
                         ring((0.5, 0.5), (1.5, 0.5), (1.5, 1.5), (0.5, 1.5), (0.5, 0.5))]]),
        (2, "Polygon", [[ring((0, 2), (2, 2), (2, 4), (0, 4), (0, 2))]]),
        (3, "MultiPolygon", [[ring((4, 0), (6, 0), (6, 4), (4, 4), (4, 0))],
                             [ring((20, 20), (21, 20), (21, 21), (20, 21), (20, 20))]]),
    ]
    df = spark.createDataFrame([(z, (k, p), 1.0) for z, k, p in rows],
                               f"zone_id bigint, geom {GEOM}, area_km2 double")
    return df, [(z, {"kind": k, "parts": p}) for z, k, p in rows]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.floats(-1, 22), st.floats(-1, 22)), min_size=1, max_size=60),
       st.sampled_from([0.3, 1.0, 2.5]))
def test_zone_assignment_equals_brute_force(spark, pts, cell):
    zones, plain = _zones(spark)
    index = ZoneIndex.build(zones, cell_deg=cell)
    df = spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(pts)] + [(len(pts), None, None)],
                               "id long, lon double, lat double")
    got = {r["id"]: r["zone_id"] for r in index.assign(df).collect()}
    for i, (x, y) in enumerate(pts):
        assert got[i] == brute.zone_of(plain, x, y)
    assert got[len(pts)] is None


def test_zone_index_falls_back_to_shuffle_join(spark):
    zones, plain = _zones(spark)
    index = ZoneIndex.build(zones, cell_deg=0.5, limit_bytes=0)
    assert not index.broadcast
    df = spark.createDataFrame([(0, 1.0, 1.0), (1, 3.0, 3.0), (2, 1.0, 3.0), (3, 20.5, 20.5)],
                               "id long, lon double, lat double")
    got = {r["id"]: r["zone_id"] for r in index.assign(df).collect()}
    assert got == {0: None, 1: 1, 2: 2, 3: 3}
    plan = index.assign(df)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_inside_sql_literal(spark):
    zones, _ = _zones(spark)
    r = (zones.where("zone_id = 1")
         .select(F.expr(inside_sql(edges_sql("geom"), "3.0D", "1.0D")).alias("a"),
                 F.expr(inside_sql(edges_sql("geom"), "1.0D", "1.0D")).alias("b")).first())
    assert r["a"] is True and r["b"] is False


def test_neighbour_counts_equals_brute_force(spark):
    rnd = random.Random(3)
    pts = []
    for i in range(300):
        lon = 29.9 + rnd.random() * 0.03
        lat = 31.2 + rnd.random() * 0.03
        pts.append((i, rnd.choice(["a", "b"]), lon, lat))
    pts += [(300, "a", pts[0][2], pts[0][3]), (301, "a", pts[0][2], pts[0][3])]
    df = spark.createDataFrame(pts, "site long, category string, lon double, lat double")
    got = {r["site"]: r["competitors"] for r in neighbour_counts(df, "category", 500.0).collect()}
    for s, c, lon, lat in pts:
        want = sum(1 for s2, c2, lo2, la2 in pts if s2 != s and c2 == c
                   and brute.haversine_m((lon, lat), (lo2, la2)) <= 500.0)
        assert got[s] == want
    plan = neighbour_counts(df, "category", 500.0)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_nearest_segment_equals_brute_force(spark):
    rnd = random.Random(5)
    sites = [(i, 29.9 + rnd.random() * 0.02, 31.2 + rnd.random() * 0.02) for i in range(80)]
    segs = []
    for j in range(60):
        x, y = 29.9 + rnd.random() * 0.02, 31.2 + rnd.random() * 0.02
        segs.append((j, "primary", x, y, x + (rnd.random() - 0.5) * 0.004, y + (rnd.random() - 0.5) * 0.004))
    segs.append((60, None, 29.905, 31.205, 29.905, 31.205))
    segs.append((61, "track", 29.91, 31.21, None, None))
    s = spark.createDataFrame(sites, "site long, lon double, lat double")
    g = spark.createDataFrame(segs, "segment_id long, highway string, lon1 double, lat1 double, "
                                    "lon2 double, lat2 double")
    got = {r["site"]: (r["segment_id"], r["distance_m"]) for r in nearest_segment(s, g, 200.0).collect()}
    for i, x, y in sites:
        cands = sorted((brute.segment_distance_m((x, y), sg[2:]), sg[0]) for sg in segs
                       if None not in sg[2:])
        d, sid = cands[0]
        if d > 200:
            assert got[i] == (None, None)
        else:
            assert got[i][0] == sid and abs(got[i][1] - d) < 1e-6


def test_dense_segments_are_searched_close_by(spark, monkeypatch):
    rnd = random.Random(9)
    segs = []
    for j in range(600):
        x, y = 29.9 + rnd.random() * 0.002, 31.2 + rnd.random() * 0.002
        segs.append((j, "track", x, y, x + rnd.choice((0, 1e-13, 0.0004, -0.003)), y + rnd.choice((0, 0.0003, -0.002))))
    segs += [(600 + j, "track", *s[2:]) for j, s in enumerate(segs[:50])]
    sites = [(i, 29.8985 + rnd.random() * 0.005, 31.1985 + rnd.random() * 0.005) for i in range(150)]
    reached, search = [], spatial._segments_within
    monkeypatch.setattr(spatial, "_segments_within", lambda p, s, reach_m: reached.append(reach_m) or search(p, s, reach_m))
    g = spark.createDataFrame(segs, "segment_id long, highway string, lon1 double, lat1 double, lon2 double, lat2 double")
    found = nearest_segment(spark.createDataFrame(sites, "site long, lon double, lat double"), g, 200.0).collect()
    assert reached == sorted(reached) and reached[0] <= 50 and reached[-1] == 200
    assert len(found) == len(sites)
    for r in found:
        away = {s[0]: brute.segment_distance_m((r["lon"], r["lat"]), s[2:]) for s in segs}
        least = min(away.values())
        if least > 200:
            assert r["segment_id"] is None
        else:
            assert abs(r["distance_m"] - least) < 1e-6 and away[r["segment_id"]] - least < 1e-6 and r["segment_id"] < 600
