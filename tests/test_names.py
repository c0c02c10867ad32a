"""Place names against a comparison of all pairs."""

import random

from brute import levenshtein
from siteselect.operators.names import Gazetteer, spellings
from siteselect.plans.directory import locate_listings


def test_close_names_equal_all_pairs(spark):
    pick = random.Random(1)
    word = lambda: "".join(pick.choice("abc") for _ in range(pick.randrange(18)))
    zones = [(i, word()) for i in range(120)]
    names = [*{word() for _ in range(400)}, None, "é"]
    gazetteer = Gazetteer.from_zones(spark.createDataFrame(zones, "zone_id long, zone_name string"))
    table = spark.createDataFrame([(n, "kept") for n in names], "n string, k string")
    got = {r["n"]: r for r in gazetteer.resolve(table, "n").collect()}
    far = {r["n"]: r["distance"] for r in gazetteer.nearest_distance(table, "n").collect()}
    assert len(got) == len(names) and got[None]["method"] == "none" and got["é"]["k"] == "kept"
    for name in filter(None, names):
        distances = {z: levenshtein(name, k) for z, k in zones}
        least = min(distances.values())
        best = [z for z, d in distances.items() if d == least]
        found = least <= 2 and len(best) == 1
        wanted = (best[0] if found else None, ("exact" if not least else "fuzzy") if found else "none", least if least <= 2 else None)
        assert (got[name]["zone_id"], got[name]["method"], got[name]["distance"]) == wanted
        assert far[name] == least


def test_aliases_come_before_close_names(spark):
    zones = spark.createDataFrame([(1, "Gleem"), (2, "Smouha"), (3, "Glum")], "zone_id long, zone_name string")
    aliases = spark.createDataFrame([("Glim", 1), ("Down town", 2), ("Down-Town", 3)], "alias string, zone_id long")
    names = spark.createDataFrame([(n,) for n in ("GLIM", "gle em", "Semouha", "downtown", "nowhere")], "n string")
    got = {r["n"]: (r["zone_id"], r["method"]) for r in Gazetteer.from_zones(zones, aliases=aliases).resolve(names, "n").collect()}
    assert got == {"GLIM": (1, "alias"), "gle em": (1, "exact"), "Semouha": (2, "fuzzy"), "downtown": (None, "none"), "nowhere": (None, "none")}


def test_listings_are_placed_by_branch_or_address(spark):
    zones = spark.createDataFrame([(1, "Salam", "السلام"), (2, "Karam", "كرم"), (3, "New Salam", "السلام الجديدة")], "zone_id long, zone_name string, zone_name_ar string")
    lexicon = spark.createDataFrame([("حي سلام", "Salam")], "term string, replacement string")
    url = "https://list.example/en/pharmacies?p=2"
    # Made-up addresses.
    addresses = ["12 Karam St, Salam", "Salam - Karam", "new-salam،  5 road", "السلام الجديده", "x, حي سلام", "karam -", None, "", "KARAM, karam"]
    raw = spark.createDataFrame([(str(i), a, url) for i, a in enumerate(addresses)] + [("b", "Salam", "https://list.example/labs/")], "web_scraper_order string, address string, web_scraper_start_url string")
    branches = spark.createDataFrame([("b", 2), ("0", None)], "web_scraper_order string, zone_id long")
    got = {r["web_scraper_order"]: r for r in locate_listings(raw, branches, spellings(zones, lexicon)).collect()}
    assert [got[str(i)]["zone_id"] for i in range(len(addresses))] == [1, None, 3, 3, 1, 2, None, None, 2]
    assert {r["kind"] for k, r in got.items() if k != "b"} == {"pharmacies"}
    assert (got["b"]["zone_id"], got["b"]["method"], got["b"]["kind"], got["0"]["method"], got["1"]["method"]) == (2, "branch", "labs", "address", "none")
