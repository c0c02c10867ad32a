"""Jobs on small tables made up for the tests, with results worked out by hand."""

from datetime import date, datetime

import pytest

from siteselect.operators.spatial import ZoneIndex
from siteselect.plans import features as FT
from siteselect.plans import rent as R
from siteselect.plans import scoring as S
from siteselect.sources.files import write_report

GEOM = "struct<kind string, parts array<array<array<struct<lon double, lat double>>>>>"
CLEAN = ("ad_id string, source_file string, row_no long, title string, rent_egp long, location string, "
         "area string, property_type string, scraped_at timestamp, url string")


def point(lon, lat):
    return ("Point", [[[(lon, lat)]]])


@pytest.fixture(scope="module")
def city(spark):
    """One square zone, 7, from (0, 0) to (1, 1) degrees."""
    ring = [(0.0, 0.0), (1.0, 0.0), (1.0, 1.0), (0.0, 1.0), (0.0, 0.0)]
    return ZoneIndex.build(spark.createDataFrame([(7, ("Polygon", [[ring]]))], f"zone_id long, geom {GEOM}"), cell_deg=0.25)


@pytest.fixture(scope="module")
def features(spark):
    inside, outside = point(0.5, 0.5), point(1.5, 0.5)
    rows = [
        (1, "node", inside, "A", "cafe", None, None, None, "coffee_shop; cake", None, None),
        (1, "node", inside, "A", "cafe", None, None, None, "coffee_shop; cake", None, None),
        (2, "node", inside, "A", "cafe", None, None, None, "cake", None, None),
        (3, "node", outside, "B", "cafe", None, None, None, "coffee_shop", None, None),
        (4, "way", inside, None, "cafe", None, None, None, None, None, None),
        (5, "way", inside, "", "Cafe", "fitness_centre", None, None, None, None, None),
        (6, "way", inside, "G", "restaurant", None, "supermarket", "fitness", None, None, None),
        (7, "way", None, "H", "cafe", None, None, None, None, "eg ", "+1 5"),
        (8, "way", None, "I", "cafe", None, None, None, None, "US", None),
        (9, "way", None, "J", "cafe", None, None, None, None, None, "+1 5"),
        (10, "way", None, "K", "cafe", None, None, None, None, "", "03 5"),
    ]
    return spark.createDataFrame(rows, f"osmid long, element string, geometry {GEOM}, name string, amenity string, leisure string, "
                                       "shop string, sport string, cuisine string, addr_country string, phone string")


def test_places_by_tags(features, city):
    asked = {"coffee": {"amenity": "cafe"}, "sport": {"leisure": ["park", "fitness_centre"], "sport": "fitness"},
             "either": {"amenity": ["cafe", "restaurant"], "no_such_tag": "x"}, "none": {"no_such_tag": "x"}}
    got = sorted(tuple(r) for r in FT.places_by_tags(features, city, asked).collect())
    assert got == [("coffee", "A", 0.5, 0.5), ("either", "A", 0.5, 0.5), ("either", "G", 0.5, 0.5),
                   ("sport", "", 0.5, 0.5), ("sport", "G", 0.5, 0.5)]
    nameless = FT.places_by_tags(features.drop("name"), city, asked)
    assert nameless.columns == ["request", "name", "latitude", "longitude"] and nameless.count() == 0


def test_business_points_have_every_category_once(features, city):
    got = sorted((r["osmid"], r["category"]) for r in FT.map_pois(features, city).collect())
    assert got == [(1, "cafe"), (2, "cafe"), (4, "cafe"), (5, "gym"), (6, "gym"), (6, "restaurant"), (6, "supermarket")]


def test_business_points_shuffle_no_geometry(features, city):
    plan = FT.map_pois(features, city)._jdf.queryExecution().optimizedPlan().toString()
    above_dedupe = plan[:plan.index("Aggregate")]
    assert "geometry" not in above_dedupe and plan.count(".y1 >") == 1


def test_cafes_by_cuisine(features, city):
    assert [r["osmid"] for r in FT.cafes_by_cuisine(features, city).collect()] == [1]


def test_features_without_geometry_by_area(features):
    got = {r["osmid"]: (r["area"], r["reason"]) for r in FT.flag_out_of_area(features).collect()}
    assert got == {7: ("in", "country"), 8: ("out", "country"), 9: ("out", "phone"), 10: ("unknown", "none")}


def test_tags_as_a_list_and_their_fill_rate(features):
    tags = [(r["tag_key"], r["tag_value"]) for r in FT.fold_feature_tags(features).where("osmid = 1").collect()]
    assert sorted(tags) == [("amenity", "cafe"), ("cuisine", "coffee_shop; cake"), ("name", "A")]
    rates = {r["tag"]: (r["filled"], r["features"]) for r in FT.feature_tag_profile(features).collect()}
    assert rates["name"] == (9, 10) and rates["shop"] == (1, 10)


def test_rent_trend_never_bridges_a_gap(spark):
    rows = [(1, datetime(2026, 1, 5), 10.0), (1, datetime(2026, 1, 9), 20.0), (1, datetime(2026, 2, 1), 30.0),
            (1, datetime(2026, 4, 1), 40.0), (2, datetime(2026, 2, 1), 0.0), (2, datetime(2026, 3, 1), 5.0), (2, None, 5.0)]
    got = {(r["zone_id"], r["month"]): (r["listings"], r["median_rent_per_sqm"], r["ratio_to_previous"])
           for r in R.rent_trend(spark.createDataFrame(rows, "zone_id long, scraped_at timestamp, rent_per_sqm double")).collect()}
    assert got == {(1, date(2026, 1, 1)): (2, 15.0, None), (1, date(2026, 2, 1)): (1, 30.0, 2.0), (1, date(2026, 4, 1)): (1, 40.0, None),
                   (2, date(2026, 2, 1)): (1, 0.0, None), (2, date(2026, 3, 1)): (1, 5.0, None), (2, None): (1, 5.0, None)}


def test_merged_scrapes_equal_one_pass(spark, scratch):
    def scrape(name, day, *ads):
        return [(ad, name, i, None, rent, "x", None, None, datetime(2026, 1, day), None) for i, (ad, rent) in enumerate(ads)]

    old, new, late = scrape("b", 8, ("p", 1), ("q", 2)), scrape("c", 15, ("p", 3), ("r", 4)), scrape("a", 1, ("p", 5), ("q", 6))
    table = {n: spark.createDataFrame(rows, CLEAN) for n, rows in (("old", old), ("new", new + new[:1]), ("late", late), ("all", old + new + late))}
    R.merge_scrapes(table["old"], f"{scratch}/1")
    first = R.merge_scrapes(table["new"], f"{scratch}/2", f"{scratch}/1")
    assert sorted((r["ad_id"], r["rent_egp"], r["scrapes"]) for r in first.collect()) == [("p", 3, 2), ("q", 2, 1), ("r", 4, 1)]
    second = sorted(R.merge_scrapes(table["late"], f"{scratch}/3", f"{scratch}/2").collect())
    again = sorted(R.merge_scrapes(table["new"], f"{scratch}/4", f"{scratch}/3").collect())
    assert second == again == sorted(R.current_listings(table["all"]).collect())


def test_report_file(spark, scratch):
    df = spark.createDataFrame([("b", 2, ' a "x", y', 0.5), ("b", 1, None, -1e-9), ("a", 10, "é", -1234567.25)], "c string, r int, t string, d double")
    content = write_report(df, f"{scratch}/csv", ["c", "r"]).collect()
    assert [bytes(r["content"]).decode() for r in content] == [
        '﻿c,r,t,d\na,10,é,-1234567.250000\nb,1,,0.000000\nb,2," a ""x"", y",0.500000\n']


def test_requests_get_their_own_zones(spark):
    zones = [(1, 0.9, 300.0), (2, 0.5, 100.0), (3, 0.5, 100.0), (4, 0.1, 50.0)]
    normalised = spark.createDataFrame([(z, "cafe", p, 0.0, 0.0, 0.0, 0.0) for z, p, _ in zones],
                                       "zone_id long, category string, n_population double, n_light double, n_access double, n_rent double, n_competitors double")
    features = spark.createDataFrame([(z, "cafe", rent) for z, _, rent in zones], "zone_id long, category string, rent_cost double")
    weights = spark.createDataFrame([("s", 1.0, 0.0, 0.0, 0.0, 0.0), ("t", -1.0, 0.0, 0.0, 0.0, 0.0)], "scenario_id string, w1 double, w2 double, w3 double, w4 double, w5 double")
    requests = spark.createDataFrame([(1, "cafe", "s", 100, 2), (2, "cafe", "s", 300, 1), (3, "cafe", "t", 300, 9), (4, "cafe", "s", 10, 3)],
                                     "request_id long, category string, scenario_id string, max_rent long, k int")
    got = sorted((r["request_id"], r["rank"], r["zone_id"], r["score"]) for r in S.recommend_for_requests(requests, features, normalised, weights).collect())
    assert got == [(1, 1, 2, 0.5), (1, 2, 3, 0.5), (2, 1, 1, 0.9), (3, 1, 4, -0.1), (3, 2, 2, -0.5), (3, 3, 3, -0.5), (3, 4, 1, -0.9)]
