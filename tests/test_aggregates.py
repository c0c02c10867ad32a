import random

from pyspark.sql import functions as F

from siteselect.operators.stats import exact_median, null_profile
from siteselect.plans import census as C
from siteselect.plans import scoring as S
from siteselect.plans.rent import current_listings

import brute


def test_exact_median_per_group_and_global(spark):
    rnd = random.Random(1)
    rows = [(rnd.choice(["a", "b", "c", None]), float(rnd.randint(0, 50))) for _ in range(501)]
    rows += [("d", None), ("e", 7.0)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r["k"]: (r["n"], r["m"]) for r in exact_median(df, ["k"], "v", out="m", count="n").collect()}
    groups = {}
    for k, v in rows:
        if v is not None:
            groups.setdefault(k, []).append(v)
    assert got == {k: (len(v), brute.median(v)) for k, v in groups.items()}
    allv = [v for _, v in rows if v is not None]
    assert exact_median(df.repartition(7), [], "v").first()[0] == brute.median(allv)


def test_null_profile(spark):
    df = spark.createDataFrame([(1, None, ""), (None, None, " ")], "a int, b string, c string")
    assert {r[0]: r[1] for r in null_profile(df).collect()} == {"a": 1, "b": 2, "c": 0}


def test_census_rollup_splits_and_dedupes(spark):
    # Made-up census rows: a repeated row, a neighbourhood in two districts,
    # a missing count.
    rows = [("K1", "A", "1,000", "High"), ("K1", "A", "1,000", "High"),
            ("K1", "B", "600", "Low"), ("K2", "B", "600", "Low"), ("K2", "C", "N/A", None)]
    df = spark.createDataFrame(rows, "kism string, neighborhood string, estimated_population string, "
                                     "relative_urban_activity string")
    got = {(r["level"], r["district"]): (r["population"], r["neighborhoods"])
           for r in C.census_rollup(df).collect()}
    assert got == {("district", "K1"): (1300.0, 2), ("district", "K2"): (300.0, 2),
                   ("city", None): (1600.0, 3)}


def test_redistribute_population_examples(spark):
    px = spark.createDataFrame([(1, 10, 0.0, 0.0, 1.0), (2, 10, 0.0, 0.0, 3.0), (3, 10, 0.0, 0.0, -2.0),
                                (4, 20, 0.0, 0.0, 0.0), (5, 20, 0.0, 0.0, None)],
                               "pixel_id long, zone_id long, lon double, lat double, radiance double")
    zp = spark.createDataFrame([(10, 1000.0), (20, 1000.0)], "zone_id long, population double")
    got = {r["pixel_id"]: r["population"] for r in C.redistribute_population(px, zp).collect()}
    assert got == {1: 250.0, 2: 750.0, 3: 0.0, 4: 500.0, 5: 500.0}


def test_normalise_and_score_laws(spark):
    rnd = random.Random(2)
    rows = [(z, c, *[rnd.random() * 10 for _ in range(4)], 5.0)
            for z in range(1, 30) for c in ("cafe", "gym")]
    feats = spark.createDataFrame(rows, "zone_id long, category string, population_density double, "
                                        "nightlight double, accessibility double, rent_cost double, "
                                        "competitor_density double")
    n = S.normalize_indicators(feats)
    stats = n.agg(*[F.min(c) for c in S.NORMALISED], *[F.max(c) for c in S.NORMALISED]).first()
    assert all(0.0 <= v <= 1.0 for v in stats)
    assert n.agg(F.max("n_competitors")).first()[0] == 0.0
    w = [F.lit(0.2)] * 5
    s = S.location_score(n, w).agg(F.min("score"), F.max("score")).first()
    assert -0.4 <= s[0] and s[1] <= 0.6
    one = spark.createDataFrame([(1, "cafe", 1.0, 0.5, 0.5, 0.25, 0.75)],
                                "zone_id long, category string, n_population double, n_light double, "
                                "n_access double, n_rent double, n_competitors double")
    assert abs(S.location_score(one, w).first()["score"] - 0.2) < 1e-12
    ranked = S.rank_zones(S.location_score(n, w))
    counts = ranked.groupBy("category").agg(F.count("*"), F.countDistinct("rank"), F.max("rank")).collect()
    assert all(r[1] == r[2] == r[3] == 29 for r in counts)


def test_current_listings(spark):
    # Made-up weekly scrapes of two adverts; one row exported twice.
    rows = [("A", "w1.xlsx", 1, 100, "x", "10", "shop", "2026-01-01 00:00:00", "u1"),
            ("A", "w1.xlsx", 1, 100, "x", "10", "shop", "2026-01-01 00:00:00", "u1"),
            ("A", "w2.xlsx", 4, 120, "y", "10", "shop", "2026-01-08 00:00:00", "u2"),
            ("B", "w2.xlsx", 5, 50, None, None, None, "2026-01-08 00:00:00", "u3")]
    df = spark.createDataFrame(rows, "ad_id string, source_file string, row_no long, rent_egp long, "
                                     "location string, area string, property_type string, "
                                     "scraped_at string, url string").withColumn(
        "scraped_at", F.col("scraped_at").cast("timestamp"))
    got = {r["ad_id"]: r for r in current_listings(df).collect()}
    assert got["A"]["rent_egp"] == 120 and got["A"]["scrapes"] == 2 and got["A"]["url"] == "u2"
    assert got["B"]["scrapes"] == 1


def test_median_of_a_group_over_many_slices(spark):
    # One group has nearly all values; its middle lies in one slice of several.
    hot = [("hot", i * 7919 % 5000, i % 3) for i in range(5000)]
    df = spark.createDataFrame(hot + [("small", 1, 1), ("small", 4, 2)], "k string, v long, other int")
    got = exact_median(df, ["k"], "v", count="n")
    assert {tuple(r) for r in got.collect()} == {("hot", 5000, 2499.5), ("small", 2, 2.5)}
    assert exact_median(df.where("false"), [], "v").collect()[0][0] is None
    assert exact_median(df.where("false"), ["k"], "v").count() == 0
