"""The way from raw city tables to ranked zones, step by step against plain Python on real rows."""

import collections
import math
import statistics

import pyarrow.parquet as pq
import pytest

from brute import centroid, haversine_m, median, zone_of
from siteselect import jobs

CATEGORIES = ("cafe", "gym", "pharmacy", "restaurant", "bank", "supermarket")


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


def rows_of(root, table):
    return pq.read_table(f"{root}/{table}.parquet").to_pylist()


@pytest.fixture(scope="module")
def zones(root):
    return {r["zone_id"]: r for r in rows_of(root, "zones")}


@pytest.fixture(scope="module")
def locate(zones):
    shapes = [(z, r["geom"]) for z, r in zones.items()]
    return lambda lon, lat: zone_of(shapes, lon, lat)


@pytest.fixture(scope="module")
def pixels(root, locate):
    return [r | {"zone": z} for r in rows_of(root, "light_pixels") if (z := locate(r["lon"], r["lat"]))]


@pytest.fixture(scope="module")
def roads(root, locate):
    """(zone, class, km) of every segment that lies in a zone."""
    out = []
    for r in rows_of(root, "road_segments"):
        ends = [r[c] for c in ("lon1", "lat1", "lon2", "lat2")]
        if None not in ends:
            a, b = ends[:2], ends[2:]
            zone = locate((a[0] + b[0]) / 2, (a[1] + b[1]) / 2)
            if zone:
                out.append((zone, r["highway"], haversine_m(a, b) / 1000))
    return out


@pytest.fixture(scope="module")
def businesses(root, locate):
    """(category, zone, lon, lat) of every business on the map."""
    out = []
    for r in {(r["element"], r["osmid"]): r for r in rows_of(root, "osm_features") if r["geometry"]}.values():
        lon, lat = centroid(r["geometry"])
        kinds = [c for c in ("cafe", "pharmacy", "restaurant", "bank") if r["amenity"] == c]
        kinds += ["supermarket"] * (r["shop"] == "supermarket")
        kinds += ["gym"] * (r["leisure"] in ("fitness_centre", "sports_centre") or r["sport"] == "fitness")
        if kinds and (zone := locate(lon, lat)):
            out += [(k, zone, lon, lat) for k in kinds]
    return out


@pytest.fixture(scope="module")
def people(spark, root):
    """People of every zone, from the census and its names, which have tests of their own."""
    census = {tuple(r) for r in jobs.census_clean(spark, root).collect()}
    districts = collections.defaultdict(set)
    for district, name, *_ in census:
        districts[name].add(district)
    zone = {r["name"].strip(): r["zone_id"] for r in jobs.match_zone_names(spark, root).collect()}
    out = collections.Counter()
    for _, name, population, *_ in census:
        if zone.get(name):
            out[zone[name]] += (population or 0) / len(districts[name])
    return out


def close(v):
    return pytest.approx(v, rel=1e-9, abs=1e-9)


def test_light_and_roads_per_zone(spark, root, zones, pixels, roads):
    light = {r["zone_id"]: tuple(r)[1:] for r in jobs.zonal_nightlight(spark, root).collect()}
    access = {r["zone_id"]: tuple(r)[1:] for r in jobs.road_accessibility(spark, root).collect()}
    for z, zone in zones.items():
        own = [p["radiance"] for p in pixels if p["zone"] == z]
        seen = [max(r, 0.0) for r in own if r is not None]
        assert light[z] == (len(own), len(seen), close(sum(seen)), close(statistics.fmean(seen)) if seen else None)
        km = [r[2] for r in roads if r[0] == z]
        assert access[z] == (len(km), close(sum(km)), close(sum(km) / zone["area_km2"]))
    by_class = collections.defaultdict(list)
    for z, highway, km in roads:
        by_class[z, highway].append(km)
    assert {(r[0], r[1]): (r[2], r[3]) for r in jobs.road_km_by_class(spark, root).collect()} == {k: (len(v), close(sum(v))) for k, v in by_class.items()}


def test_heat_map_and_clustering(spark, root, businesses):
    cells = collections.Counter((k, math.floor(lon / 0.005), math.floor(lat / 0.005)) for k, _, lon, lat in businesses)
    assert {tuple(r)[:3]: r["points"] for r in jobs.heatmap_grid(spark, root).collect()} == cells
    grid = collections.Counter((k, math.floor((lon - 29.8) / 0.005), math.floor((lat - 31.1) / 0.005)) for k, _, lon, lat in businesses)
    for r in jobs.competitor_clustering(spark, root).collect():
        counts = [grid[r["category"], i, j] for i in range(60) for j in range(48)]
        assert (r["cells"], r["points"]) == (2880, sum(counts))
        assert (r["mean"], r["variance"]) == (close(statistics.fmean(counts)), close(statistics.pvariance(counts)))


def test_people_on_zones_and_grid(spark, root, pixels, people):
    assert {r["zone_id"]: r["population"] for r in jobs.zone_population(spark, root).collect()} == {z: close(n) for z, n in people.items()}
    grid = collections.Counter()
    for z, total in people.items():
        own = [(max(p["radiance"] or 0.0, 0.0), p) for p in pixels if p["zone"] == z]
        light = sum(w for w, _ in own)
        for w, p in own:
            grid[math.floor((p["lon"] - 29.8) / 0.01), math.floor((p["lat"] - 31.1) / 0.01)] += total * (w / light if light else 1 / len(own))
    assert {(r["cell_x"], r["cell_y"]): r["population"] for r in jobs.population_grid(spark, root).collect()} == {k: close(v) for k, v in grid.items()}


def test_features_scores_and_ranks(spark, root, zones, pixels, roads, businesses, people):
    rents = collections.defaultdict(list)
    for r in jobs._usable(jobs._t(spark, root)).collect():
        rents[r["zone_id"]].append(r["rent_per_sqm"])
    city = median([v for values in rents.values() for v in values])
    shops = collections.Counter(b[:2] for b in businesses)
    wanted = {}
    for z, zone in zones.items():
        area = zone["area_km2"]
        seen = [max(p["radiance"], 0.0) for p in pixels if p["zone"] == z and p["radiance"] is not None]
        shared = [people[z] / area, statistics.fmean(seen) if seen else 0.0, sum(r[2] for r in roads if r[0] == z) / area,
                  median(rents[z]) if z in rents else city]
        for c in CATEGORIES:
            wanted[z, c] = [*shared, shops[c, z] / area]
    got = {(r["zone_id"], r["category"]): tuple(r)[2:] for r in jobs.build_zone_features(spark, root).collect()}
    assert got == {k: (*map(close, v), k[0] not in rents) for k, v in wanted.items()}

    affordable = {r["zone_id"]: r["affordability"] for r in jobs.affordability_index(spark, root).collect()}
    assert affordable == {z: close(city / median(v)) for z, v in rents.items()}

    scenarios = {r["scenario_id"]: [r[f"w{i}"] for i in range(1, 6)] for r in rows_of(root, "weight_sets")}
    terms, ranks = {}, {}
    for c in CATEGORIES:
        columns = list(zip(*(wanted[z, c] for z in zones)))
        scaled = dict(zip(zones, zip(*([(v - min(col)) / (max(col) - min(col)) if max(col) > min(col) else 0.0 for v in col] for col in columns))))
        for s, w in scenarios.items():
            for z in zones:
                terms[s, c, z] = [sign * a * b for sign, a, b in zip((1, 1, 1, -1, -1), w, scaled[z])]
            # Scores that differ by rounding only count as ties, which go to the lower zone.
            order = sorted(zones, key=lambda z: (-round(sum(terms[s, c, z]), 10), z))
            ranks |= {(s, c, z): i for i, z in enumerate(order, 1)}
    score = {k: sum(v) for k, v in terms.items()}

    for r in jobs.score_scenarios(spark, root).collect():
        key = (r["scenario_id"], r["category"], r["zone_id"])
        assert (r["score"], r["rank"], r["rank_change"]) == (close(score[key]), ranks[key], ranks["baseline", *key[1:]] - ranks[key])
    for r in jobs.zone_report(spark, root).collect():
        key = ("baseline", r["category"], r["zone_id"])
        assert [r[f"{t}_term"] for t in ("pop", "light", "access", "rent", "competitor")] == close(terms[key]) and r["rank"] == ranks[key]
    best = {(r["category"], r["rank"]): r["zone_id"] for r in jobs.rank_locations(spark, root).collect()}
    assert best == {(c, i): z for (s, c, z), i in ranks.items() if s == "baseline" and i <= 10}
    top = sorted((-round(v, 10), z, c) for (s, c, z), v in score.items() if s == "baseline")[:10]
    assert [(r["zone_id"], r["category"]) for r in sorted(jobs.top_zones(spark, root).collect())] == [t[1:] for t in top]
    for r in jobs.recommend_zones(spark, root).collect():
        fits = sorted((ranks["baseline", r["category"], z], z) for z in zones if wanted[z, r["category"]][3] <= city)
        assert r["zone_id"] == fits[r["rank"] - 1][1]
        gains = terms["baseline", r["category"], r["zone_id"]][:3]
        assert r["reason"] == ("none" if not any(gains) else ("population", "light", "access")[gains.index(max(gains))])
