"""Checks of zone boundaries on small shapes made up for the test."""

from siteselect.plans import indicators as I

GEOM = "struct<kind string, parts array<array<array<struct<lon double, lat double>>>>>"


def test_zone_boundaries_are_checked(spark):
    square = [(0.0, 0.0), (0.01, 0.0), (0.01, 0.01), (0.0, 0.01), (0.0, 0.0)]
    km2 = (0.01 * 111.195) ** 2
    zones = [(1, ("Polygon", [[square]]), km2), (2, ("Polygon", [[square[:-1]]]), km2), (3, ("Polygon", [[square], [square]]), 2 * km2),
             (4, ("MultiPolygon", [[square], [square]]), 2 * km2), (5, ("Polygon", [[square]]), 1.05 * km2)]
    got = I.validate_zone_geometry(spark.createDataFrame(zones, f"zone_id long, geom {GEOM}, area_km2 double")).collect()
    assert {r["zone_id"]: (r["parts"], r["rings"], r["vertices"], r["closed"], r["kind_ok"]) for r in got} == {
        1: (1, 1, 5, True, True), 2: (1, 1, 4, False, True), 3: (2, 2, 10, True, False), 4: (2, 2, 10, True, True), 5: (1, 1, 5, True, True)}
    assert {r["zone_id"]: r["area_ok"] for r in got if r["zone_id"] != 2} == {1: True, 3: True, 4: True, 5: False}
