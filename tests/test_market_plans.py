"""Business turnover, fair rents, shortlists and branch plans against plain versions."""

import collections
import datetime
import math
import random

import numpy as np
import pytest

from brute import haversine_m
from siteselect.operators import nearest
from siteselect.operators.spatial import ZoneIndex
from siteselect.plans import feed as FD
from siteselect.plans import indicators as I
from siteselect.plans import rent as R

GEOM = "struct<kind string, parts array<array<array<struct<lon double, lat double>>>>>"


def test_turnover_equals_a_replay(spark):
    pick = random.Random(8)
    squares = [(z, ("Polygon", [[[(z, 0.0), (z + 1.0, 0.0), (z + 1.0, 1.0), (z, 1.0), (z, 0.0)]]])) for z in (0.0, 1.0)]
    index = ZoneIndex.build(spark.createDataFrame([(int(z), g) for z, g in squares], f"zone_id long, geom {GEOM}"), cell_deg=0.5)
    months = [datetime.date(2026, m, 1) for m in (1, 2, 4, 5)]
    records = []
    for n in range(160):
        month = pick.choice(months)
        lon = pick.choice([0.5, 1.5, 2.5, None])
        records.append((f"p{pick.randrange(12)}", datetime.datetime(2026, month.month, pick.randint(1, 28), tzinfo=datetime.UTC),
                        datetime.datetime(2026, 6, 1, tzinfo=datetime.UTC), 0, n, pick.choice(["cafe", "cafe", "gym", "zoo"]),
                        pick.choice(["OPERATIONAL", "OPERATIONAL", "CLOSED", None]), 0.5, lon))
    records.append(("p1", None, records[0][2], 0, 999, "cafe", "OPERATIONAL", 0.5, 0.5))
    wanted, before = {}, {}
    for at, month in enumerate(months):
        now = {}
        for place in {r[0] for r in records}:
            known = sorted((r for r in records if r[0] == place and r[1] and r[1].month <= month.month), key=lambda r: r[1:5])
            spots = [r[8] for r in known if r[8] is not None]
            if known and known[-1][6] == "OPERATIONAL" and known[-1][5] in ("cafe", "gym") and spots and spots[-1] < 2:
                now[place] = (int(spots[-1]), known[-1][5])
        for key in {*now.values(), *before.values()}:
            runs, ran = ({p for p, k in s.items() if k == key} for s in (now, before))
            wanted[*key, month] = (len(runs), len(runs - ran), len(ran - runs)) if at else (len(runs), None, None)
        before = now
    table = spark.createDataFrame(records + records[:30], "place_id string, updated_at timestamp, broker_ts timestamp, kafka_partition int, kafka_offset long, "
                                                          "category string, business_status string, lat double, lng double")
    got = {(r["zone_id"], r["category"], r["month"]): (r["operating"], r["gained"], r["lost"]) for r in FD.business_turnover(table, index).collect()}
    assert got == wanted


def test_fair_rent_is_the_least_squares_fit(spark):
    pick = random.Random(9)
    rows = [(f"a{i}", pick.choice([1, 2, 3]), pick.choice(["flat", "shop", None]), pick.randint(900, 90000), pick.uniform(20, 300)) for i in range(80)]
    rows += [("alone", 4, "shop", 5000, 70.0), ("own type", 5, "kiosk", 700, 9.0), ("free", 1, "flat", 0, 50.0)]
    priced = [r for r in rows if r[3] > 0]
    zones, kinds = sorted({r[1] for r in priced}), sorted({r[2] for r in priced}, key=str)
    x = np.array([[*(r[1] == z for z in zones), *(r[2] == k for k in kinds), math.log(r[4])] for r in priced], dtype=float)
    y = np.log([r[3] for r in priced])
    fitted = np.exp(x @ np.linalg.lstsq(x, y, rcond=None)[0])
    schema = "ad_id string, zone_id long, property_type string, rent_egp long, area_sqm double"
    got = {r["ad_id"]: (r["expected_rent"], r["ratio"]) for r in R.fair_rent(spark.createDataFrame(rows, schema)).collect()}
    assert got == {r[0]: (pytest.approx(f, rel=1e-8), pytest.approx(r[3] / f, rel=1e-8)) for r, f in zip(priced, fitted)}
    assert got["alone"][1] == pytest.approx(1)
    single = R.fair_rent(spark.createDataFrame(rows[-3:-1], schema)).collect()
    assert [r["ratio"] for r in single] == pytest.approx([1, 1])
    assert R.fair_rent(spark.createDataFrame([], schema)).count() == 0


def test_shortlist_takes_the_cheapest_of_each_zone(spark):
    best = spark.createDataFrame([("cafe", 1, 7), ("cafe", 2, 8), ("gym", 1, 7), ("gym", 2, 9)], "category string, rank int, zone_id long")
    adverts = [(f"a{i}", "page", 100, 7, float(i % 4), "x") for i in range(12)] + [("b", "feed", 5, 8, 1.0, "y"), ("c", "feed", 5, 6, 0.1, "z")]
    got = R.premises_shortlist(best, spark.createDataFrame(adverts, "ad_id string, source string, rent_egp long, zone_id long, rent_per_sqm double, location string"), 4)
    picks = collections.defaultdict(list)
    for r in sorted(got.collect(), key=lambda r: r["pick"]):
        picks[r["category"], r["zone_rank"], r["zone_id"]].append(r["ad_id"])
    assert picks == {("cafe", 1, 7): ["a0", "a4", "a8", "a1"], ("gym", 1, 7): ["a0", "a4", "a8", "a1"], ("cafe", 2, 8): ["b"]}


def test_branches_are_planned_greedily(spark):
    pick = random.Random(10)
    grid = I.SiteGrid(29.9, 31.2, 6, 5, 0.005)
    pixels = [(pick.uniform(29.89, 29.94), pick.uniform(31.19, 31.23), round(pick.random() * 9, 3)) for _ in range(250)]
    shops = [("cafe", 29.91, 31.21), ("cafe", 29.925, 31.205)]
    wanted = []
    for category in ("cafe", "gym"):
        open_ = [p for p in pixels if all(haversine_m(p, s[1:]) > 500 for s in shops if s[0] == category)]
        for step in range(1, 41):
            sites = [(sum(round(p[2] * 1000) for p in open_ if haversine_m(p, grid.centre(i, j)) <= 500), -i, -j) for i in range(6) for j in range(5)]
            gained, i, j = max(sites)
            if not gained:
                break
            open_ = [p for p in open_ if haversine_m(p, grid.centre(-i, -j)) > 500]
            wanted.append((category, step, *grid.centre(-i, -j), gained / 1000, sum(round(p[2] * 1000) for p in open_) / 1000))
    got = I.plan_branches(spark.createDataFrame(pixels, "lon double, lat double, population double"),
                          spark.createDataFrame(shops, "category string, lon double, lat double"), 8, grid=grid, categories=("cafe", "gym"))
    assert sorted(map(tuple, got.collect())) == [w for w in wanted if w[1] <= 8]


def test_trade_areas_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(nearest, "PAIRS", 30)
    pick = random.Random(11)
    pixels = [(pick.uniform(29.8, 30.1), pick.uniform(31.1, 31.3), pick.random()) for _ in range(150)] + [(-70.0, -50.0, 2.0)]
    crowd = [("cafe", pick.gauss(29.9, 0.0005), pick.gauss(31.2, 0.0005)) for _ in range(120)]
    spots = [*crowd, *crowd[:9], *[("gym", pick.uniform(29.8, 30.1), pick.uniform(31.1, 31.3)) for _ in range(25)], ("bank", 100.0, 80.0)]
    shops = [(*s, 1000 - i // 2, ("way", "node")[i % 2]) for i, s in enumerate(spots)]
    wanted = {(s[4], s[3], s[0]): [0.0, 0.0] for s in shops}
    for category in ("cafe", "gym", "bank"):
        for lon, lat, people in pixels:
            metres, osmid, element = min((haversine_m((lon, lat), s[1:3]), s[3], s[4]) for s in shops if s[0] == category)
            wanted[element, osmid, category][0] += people
            wanted[element, osmid, category][1] += people * metres
    schema = "category string, lon double, lat double, osmid long, element string"
    people = spark.createDataFrame(pixels, "lon double, lat double, population double")
    got = I.trade_areas(people, spark.createDataFrame(shops, schema)).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == {k: (pytest.approx(n), pytest.approx(m / n) if n else None) for k, (n, m) in wanted.items()}
    assert I.trade_areas(people, spark.createDataFrame([], schema)).count() == 0


def test_nearest_site_keeps_points_and_sorts_no_pairs(spark, capsys):
    points = spark.createDataFrame([("cafe", 29.9, 31.2, 5), ("cafe", 29.9, 31.2, 6), ("gym", 29.9, 31.2, 7), ("cafe", None, 31.2, 8)], "category string, lon double, lat double, people int")
    sites = spark.createDataFrame([("cafe", 29.91, 31.2, 3), ("cafe", 29.91, 31.2, 2), ("cafe", 29.95, 31.2, 1)], "category string, lon double, lat double, site int")
    found = nearest.nearest_site(points, sites, "category", "site")
    assert sorted((r["people"], r["site"]) for r in found.collect()) == [(5, 2), (6, 2)]
    found.explain()
    assert "SortAggregate" not in capsys.readouterr().out
