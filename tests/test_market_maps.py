"""Heat map tiles, hotspots, stability of ranks and validation by district against plain versions."""

import collections
import math
import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from siteselect.plans import features as FT
from siteselect.plans import indicators as I
from siteselect.plans import learning as L
from siteselect.plans import scoring as S
from siteselect.session import stored


def test_tiles_of_every_zoom_level(spark):
    pick = random.Random(4)
    points = [(pick.choice("ab"), pick.uniform(-170, 170), pick.uniform(-80, 80), pick.random()) for _ in range(200)]
    points += [("a", 29.9, 31.2, 1.0)] * 50
    wanted = collections.defaultdict(lambda: [0, 0.0])
    for layer, lon, lat, value in points:
        for z in (3, 4, 7):
            b = math.radians(lat)
            x = math.floor(2 ** z * (lon + 180) / 360)
            y = math.floor(2 ** z * (1 - math.log(math.tan(b) + 1 / math.cos(b)) / math.pi) / 2)
            wanted[layer, z, x, y][0] += 1
            wanted[layer, z, x, y][1] += value
    tiles = FT.heatmap_tiles(spark.createDataFrame(points, "layer string, lon double, lat double, value double"), (3, 4, 7)).collect()
    assert {tuple(r)[:4]: list(tuple(r)[4:]) for r in tiles} == {k: [n, pytest.approx(v)] for k, (n, v) in wanted.items()}


def test_hotspots_are_means_of_their_points(spark):
    pick = random.Random(5)
    spots = [("cafe", pick.gauss(29.9, 0.05), pick.gauss(31.2, 0.05)) for _ in range(300)]
    spots += spots[:40] + [("gym", 29.9, 31.2)] * 3 + [("gym", 29.95, 31.2), ("bank", 30.0, 31.3)]
    found = L.kmeans_hotspots(spark.createDataFrame(spots, "category string, lon double, lat double")).collect()
    assert collections.Counter(r["category"] for r in found) == {"cafe": 5, "gym": 2, "bank": 1}
    shrink = math.cos(math.radians(31.22))
    for category in ("cafe", "gym", "bank"):
        clusters = sorted((r for r in found if r["category"] == category), key=lambda r: r["cluster_id"])
        assert [r["size"] for r in clusters] == sorted((r["size"] for r in clusters), reverse=True)
        nearest = collections.defaultdict(list)
        for _, lon, lat in (s for s in spots if s[0] == category):
            away = [math.hypot((lon - r["center_lon"]) * shrink, lat - r["center_lat"]) for r in clusters]
            nearest[away.index(min(away))].append((lon, lat))
        for i, r in enumerate(clusters):
            assert len(nearest[i]) == r["size"]
            assert (r["center_lon"], r["center_lat"]) == pytest.approx([statistics.fmean(v) for v in zip(*nearest[i])], rel=1e-9)
    assert L.kmeans_hotspots(spark.createDataFrame([], "category string, lon double, lat double")).count() == 0


def zone_table(spark, zones, pick):
    rows = [(z, c, *[pick.random() for _ in range(4)], 1.0 if c == "gym" else pick.random()) for z in range(zones) for c in ("cafe", "gym")]
    return rows, spark.createDataFrame(rows, "zone_id long, category string, population_density double, nightlight double, "
                                             "accessibility double, rent_cost double, competitor_density double")


def test_rank_stability_over_all_settings(spark):
    pick = random.Random(6)
    rows, features = zone_table(spark, 15, pick)
    access = {z: pick.random() for z in range(15)}
    weights = [("a", .3, .2, .2, .2, .1), ("b", 0., 0., 1., 0., 0.), ("c", .1, .1, .1, .5, .5)]
    ranks = collections.defaultdict(list)
    for category in ("cafe", "gym"):
        own = [r for r in rows if r[1] == category]
        for table in (own, [(*r[:4], access[r[0]], *r[5:]) for r in own]):
            for scale in (lambda v: (min(v), max(v) - min(v)), lambda v: (statistics.fmean(v), statistics.pstdev(v))):
                columns = []
                for values in list(zip(*table))[2:]:
                    origin, unit = scale(values)
                    columns.append([(v - origin) / unit if max(values) > min(values) else 0.0 for v in values])
                for _, *w in weights:
                    score = [w[0] * a + w[1] * b + w[2] * c - w[3] * d - w[4] * e for a, b, c, d, e in zip(*columns)]
                    for rank, i in enumerate(sorted(range(15), key=lambda i: (-score[i], i)), 1):
                        ranks[i, category].append(rank)
    got = S.rank_stability(features, spark.createDataFrame(list(access.items()), "zone_id long, road_km_per_km2 double"),
                           spark.createDataFrame(weights, "scenario_id string, w1 double, w2 double, w3 double, w4 double, w5 double"))
    assert {(r[0], r[1]): tuple(r)[2:] for r in got.collect()} == {
        k: (min(v), max(v), pytest.approx(statistics.fmean(v)), pytest.approx(sum(r <= 10 for r in v) / 12)) for k, v in ranks.items()}


def test_road_classes_are_weighted(spark):
    zones = spark.createDataFrame([(1, 2.0), (2, 1.0)], "zone_id long, area_km2 double")
    roads = spark.createDataFrame([(1, "primary", 1.0), (1, "track", 5.0), (1, None, 2.0), (None, "primary", 9.0)], "zone_id long, highway string, km double")
    plain, weighted = (I.road_accessibility(zones, roads, w).orderBy("zone_id").collect() for w in ({}, {"primary": 3.0, "track": 0.0}))
    assert [tuple(r) for r in plain] == [(1, 3, 8.0, 4.0), (2, 0, 0.0, 0.0)]
    assert [tuple(r) for r in weighted] == [(1, 3, 5.0, 2.5), (2, 0, 0.0, 0.0)]


def test_models_without_a_district_equal_separate_fits(spark):
    pick = random.Random(7)
    rows = [(d, pick.random(), pick.random(), int(pick.random() < 0.6)) for d in "abc" for _ in range(40)]
    table = spark.createDataFrame(rows, "district string, u double, v double, high_potential int")
    models = L._fit_without_each_district(table, ["a", "b", "c"], [F.lit(1.0), F.col("u"), F.col("v")], 0.01)
    for district, w in models.items():
        x = np.array([(1.0, u, v) for d, u, v, _ in rows if d != district])
        y = np.array([r[3] for r in rows if r[0] != district])
        p = 1 / (1 + np.exp(-x @ w))
        # At the best fit the gradient of the mean log-loss with its penalty is zero.
        assert np.abs(x.T @ (p - y) / len(y) + 2 * 0.01 * np.array([0, *w[1:]])).max() < 1e-8


def test_centres_go_to_the_points(spark):
    points = stored(spark.createDataFrame([("cafe", 1.0, 2.0, 1)], "category string, x double, y double, n long"), "points")
    plan = L._nearest_centre(points, {"cafe": [(0.0, 0.0)]})._jdf.queryExecution().executedPlan().toString()
    assert "BuildRight" in plan
