"""Radius searches and the business registry against plain versions."""

import random

from brute import haversine_m
from siteselect.operators import radius
from siteselect.plans.directory import business_registry, businesses


def groups(nodes, linked):
    """The smallest node that each node reaches."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_crowds_are_counted_like_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(radius, "PAIRS", 20)
    pick = random.Random(2)
    spots = [(pick.gauss(29.9, s), pick.gauss(lat, s)) for s, lat in ((0.0005, 31.2), (0.004, 31.2), (0.03, 31.2), (0.002, 62.0)) for _ in range(90)]
    spots += spots[:20] + [(None, 31.0)]
    sites = [(i, "ab"[i % 2], *p) for i, p in enumerate(spots)]
    got = radius.neighbour_counts(spark.createDataFrame(sites, "site int, category string, lon double, lat double"), "category", 500.0)
    for r in got.collect():
        near = [s for s in sites if s[0] != r["site"] and s[1] == r["category"] and None not in (s[2], r["lon"]) and haversine_m((r["lon"], r["lat"]), s[2:]) <= 500]
        assert r["competitors"] == len(near)


def test_a_crowded_cell_makes_few_pairs(spark):
    # 20,000 places within 60 m would be 400 million pairs.
    crowd = spark.range(20_000).selectExpr("'cafe' as k", "29.9 + id % 200 * 0.000003 as lon", "31.2 + id div 200 * 0.000004 as lat", "1 as w")
    found = radius.within(crowd, 500.0)
    assert found.near.count() == 0 and sum(w.count() for w in found.whole.values()) < 1000
    counts = radius.neighbour_counts(crowd.withColumnRenamed("k", "category"), "category", 500.0)
    assert [r[0] for r in counts.select("competitors").distinct().collect()] == [19_999]


def test_registry_equals_a_plain_version(spark, monkeypatch):
    monkeypatch.setattr(radius, "PAIRS", 9)
    pick = random.Random(3)
    names = ["Nile Cafe", "nile-cafe - Smouha", "Delta", "", None, " - Branch", "El Ezaby - Glim"]
    pois = [(pick.choice(["osm", "places"]), f"n{i}", pick.choice(["cafe", "pharmacy"]), pick.choice(names), pick.gauss(29.9, 0.002), pick.gauss(31.2, 0.002), pick.randrange(3)) for i in range(150)]
    listings = [("directory", f"d{i}", "pharmacy", pick.choice(names), pick.choice([0, 1, 2, None])) for i in range(12)]

    def key(name):
        return " ".join((name or "").split()).split(" - ")[0].lower().replace(" ", "").replace("-", "")

    near = [(a[1], b[1]) for a in pois for b in pois if a[1] < b[1] and a[2] == b[2] and key(a[3]) and key(a[3]) == key(b[3]) and haversine_m(a[4:6], b[4:6]) <= 150]
    label = groups([r[1] for r in pois], near)
    for d in listings:
        same = lambda r: (r[2], key(r[3]), r[-1]) == (d[2], key(d[3]), d[-1])
        reached = {label[p[1]] for p in pois if same(p)}
        label[d[1]] = reached.pop() if key(d[3]) and d[4] is not None and sum(map(same, listings)) == 1 and len(reached) == 1 else d[1]
    wanted = {}
    for r in [*pois, *listings]:
        wanted.setdefault(label[r[1]], []).append(f"{r[0]}:{r[1]}")
    registry = business_registry(spark.createDataFrame(pois, "source string, source_id string, category string, name string, lon double, lat double, zone_id int"),
                                 spark.createDataFrame(listings, "source string, source_id string, category string, name string, zone_id int"))
    got = {r["source_id"]: (r["business_id"], r["records"]) for r in registry.collect()}
    assert got == {r[1]: (min(wanted[label[r[1]]]), len(wanted[label[r[1]]])) for r in [*pois, *listings]}
    assert businesses(registry).count() == len(wanted) < len(got)
