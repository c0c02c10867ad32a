import collections

import pyarrow.parquet as pq
import pytest

from siteselect import jobs

import brute


@pytest.fixture(params=["sf0.001", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def _tab(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def test_clean_rent(spark, root):
    raw = _tab(root, "rent_raw")
    clean = jobs.clean_rent_listings(spark, root).collect()
    kept = [r for r in raw if brute.rent(r["rent_egp"]) is not None]
    assert len(clean) == len(kept)
    assert sum(r["rent_egp"] for r in clean) == sum(brute.rent(r["rent_egp"]) for r in kept)


def test_feature_zones_and_centroids(spark, root):
    zones = [(z["zone_id"], z["geom"]) for z in _tab(root, "zones")]
    feats = {(f["element"], f["osmid"]): f for f in _tab(root, "osm_features") if f["geometry"]}
    got = {(r["element"], r["osmid"]): r for r in jobs.assign_zones(spark, root).collect()}
    cen = {(r["element"], r["osmid"]): r for r in jobs.feature_centroids(spark, root).collect()}
    assert set(got) == set(feats)
    for k, f in feats.items():
        c = brute.centroid(f["geometry"])
        assert abs(cen[k]["lon"] - c[0]) < 1e-9 and abs(cen[k]["lat"] - c[1]) < 1e-9
        assert got[k]["zone_id"] == brute.zone_of(zones, *c)


def test_match_zone_names(spark, root):
    zk = [(z["zone_id"], brute.name_key(z["zone_name"])) for z in _tab(root, "zones")]
    got = {r["name"]: (r["zone_id"], r["method"], r["distance"])
           for r in jobs.match_zone_names(spark, root).collect()}
    for name in {r["neighborhood"] for r in _tab(root, "census_raw")}:
        if name is None:
            continue
        d = sorted((brute.levenshtein(brute.name_key(name), k), z) for z, k in zk)
        best = d[0][0]
        winners = [z for dd, z in d if dd == best]
        ok = best <= 2 and len(winners) == 1
        want = (winners[0] if ok else None, ("exact" if best == 0 else "fuzzy") if ok else "none", best)
        assert got[name] == want


def test_rent_per_sqm(spark, root):
    english = {r["location"]: r["location_en"] for r in jobs.translate_locations(spark, root).collect()}
    zk = [(z["zone_id"], brute.name_key(z["zone_name"])) for z in _tab(root, "zones")]
    import re
    seen, per = set(), collections.defaultdict(list)
    for r in _tab(root, "rent_raw"):
        rent = brute.rent(r["rent_egp"])
        if rent is None:
            continue
        loc = english[r["location"]]
        row = (r["ad_id"], r["source_file"], r["row_no"], r["title"], rent, loc, r["area"],
               r["property_type"], r["scraped_at"], r["url"])
        if row in seen:
            continue
        seen.add(row)
        m = re.search(r"[0-9]+(\.[0-9]+)?", r["area"] or "")
        if not m or float(m.group(0)) <= 0 or loc is None:
            continue
        key = brute.name_key(loc)
        hits = [(len(k), z) for z, k in zk if k and k in key]
        if not hits:
            continue
        top = max(h[0] for h in hits)
        ids = {z for n, z in hits if n == top}
        if len(ids) == 1:
            per[ids.pop()].append(rent / float(m.group(0)))
    got = {r["zone_id"]: (r["listings"], r["median_rent_per_sqm"]) for r in jobs.rent_per_sqm(spark, root).collect()}
    assert set(got) == set(per)
    for z, v in per.items():
        assert got[z][0] == len(v) and abs(got[z][1] - brute.median(v)) < 1e-9


def test_flagship_shape(spark, root):
    out = jobs.rank_locations(spark, root).collect()
    by = collections.Counter(r["category"] for r in out)
    assert set(by) == {"cafe", "gym", "pharmacy", "restaurant", "bank", "supermarket"}
    assert all(n == 10 for n in by.values())
    assert all(-0.4 - 1e-9 <= r["score"] <= 0.6 + 1e-9 for r in out)
