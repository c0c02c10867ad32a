"""Unified rents, service gaps, validation by district and batch files, on small tables made up for the tests."""

import math
from datetime import datetime
from itertools import product
from pathlib import Path

import pytest

from siteselect import jobs
from siteselect.plans import indicators as I
from siteselect.plans import learning as L
from siteselect.plans import rent as R
from siteselect.plans.scoring import NORMALISED


def day(n):
    return datetime(2026, 1, n)


def test_newest_priced_observation_wins_whole(spark):
    scraped = spark.createDataFrame(
        [("a", "f1", 1, 10, "old", "9", day(1)), ("a", "f1", 1, 10, "old", "9", day(1)), ("b", "f1", 2, 20, "tie", None, day(5)),
         ("c", "f1", 9, 30, "x", None, day(2)), ("c", "f2", 3, 31, None, None, day(2))],
        "ad_id string, source_file string, row_no long, rent_egp long, location string, area string, scraped_at timestamp")
    paged = spark.createDataFrame(
        [(1, 2, "a", 11, None, None, day(3)), (1, 1, "b", 21, "page", "8", day(5))],
        "page_id long, position int, ad_id string, rent_egp long, location_en string, area_text string, fetched_at timestamp")
    messages = spark.createDataFrame(
        [(0, 5, "a", 12, "undated", None, None), (0, 9, "d", 40, "first", None, None), (1, 1, "d", 41, "last", None, None)],
        "kafka_partition int, kafka_offset long, ad_id string, rent_egp long, location_en string, area string, posted_at timestamp")
    got = sorted(tuple(r) for r in R.unify_rent_sources(scraped, paged, messages).collect())
    assert got == [("a", "page", day(3), 11, None, None, 3), ("b", "workbook", day(5), 20, "tie", None, 2),
                   ("c", "workbook", day(2), 31, None, None, 1), ("d", "feed", None, 41, "last", None, 1)]


def test_people_without_a_business_nearby(spark):
    metre = 1 / 111_195.08
    people = spark.createDataFrame([(1, 30.0, 31.0, 5.0), (1, 30.0, 31.0 + 900 * metre, 3.0), (2, 30.5, 31.0, 0.0)],
                                   "zone_id long, lon double, lat double, population double")
    pois = spark.createDataFrame([("cafe", 30.0, 31.0 + 499 * metre), ("cafe", 30.0, 31.0 + 499 * metre),
                                  ("bank", 30.0, 31.0 - 501 * metre)], "category string, lon double, lat double")
    got = {(r["zone_id"], r["category"]): (r["population"], r["unserved"], r["unserved_share"])
           for r in I.service_gaps(people, pois, categories=("cafe", "bank", "gym")).collect()}
    assert got == {(1, "cafe"): (8.0, 0.0, 0.0), (1, "bank"): (8.0, 8.0, 1.0), (1, "gym"): (8.0, 8.0, 1.0),
                   (2, "cafe"): (0.0, 0.0, None), (2, "bank"): (0.0, 0.0, None), (2, "gym"): (0.0, 0.0, None)}


def test_each_district_is_judged_by_the_others(spark):
    zones = spark.createDataFrame([(z, "east" if z < 6 else "west") for z in range(12)], "zone_id long, district string")
    normalised = spark.createDataFrame([(z, "cafe", *[(z * k % 7) / 6 for k in range(1, 6)]) for z in range(12)],
                                       "zone_id long, category string, " + ", ".join(f"{c} double" for c in NORMALISED))
    truth = {z: int(z % 3 == 0) for z in range(12)}
    outcomes = spark.createDataFrame([(z, "cafe", "p", 0.5, y) for z, y in truth.items()],
                                     "zone_id long, category string, period string, success_index double, high_potential int")
    got = {r["district"]: r for r in L.validate_potential(normalised, outcomes, zones).collect()}
    for district, own, others in (("east", range(6), "zone_id >= 6"), ("west", range(6, 12), "zone_id < 6")):
        p = {r["zone_id"]: r["probability"] for r in L.predict_potential(normalised, outcomes.where(others)).collect()}
        loss = sum(-math.log(p[z] if truth[z] else 1 - p[z]) for z in own) / 6
        pairs = [(p[a] > p[b]) + 0.5 * (p[a] == p[b]) for a, b in product(own, own) if truth[a] > truth[b]]
        r = got[district]
        assert (r["test_rows"], r["positives"]) == (6, 2)
        assert r["log_loss"] == pytest.approx(loss) and r["auc"] == pytest.approx(sum(pairs) / len(pairs))
        assert r["base_log_loss"] == pytest.approx(-(2 * math.log(1 / 3) + 4 * math.log(2 / 3)) / 6)
    alone = L.validate_potential(normalised, outcomes, zones.where("district = 'east'")).collect()
    assert [tuple(r) for r in alone] == [("east", 6, 2, None, None, None)]


def test_scraped_batches_are_appended_and_replaced_by_file(spark, scratch):
    header = "﻿web_scraper_order,web_scraper_start_url,listing_name,address,phone,website\n"
    for name, rows in (("a.csv", '1,u,"Nile,  North",x,35123241,\n'), ("b.csv", "1,u,Delta,y,,\n2,u,Delta,y,,\n")):
        Path(scratch, name).write_text(header + rows, encoding="utf-8")
    for batch in (["a.csv"], ["b.csv"], ["b.csv"]):
        path = jobs.publish_directory(spark, [f"{scratch}/{b}" for b in batch], f"{scratch}/lake")
    got = sorted((r["source_file"], r["name"], r["phone"]) for r in spark.read.parquet(path).collect())
    assert got == [("a.csv", "Nile, North", "035123241"), ("b.csv", "Delta", None), ("b.csv", "Delta", None)]


def test_census_file(spark, scratch):
    text = '﻿kism,neighborhood,estimated_population,relative_urban_activity\nEast,"A, upper","18,500",very high\nEast,B,N/A,\n'
    Path(scratch, "census.csv").write_text(text, encoding="utf-8")
    path = jobs.publish_census(spark, f"{scratch}/census.csv", f"{scratch}/lake")
    got = {r["neighborhood"]: (r["district"], r["population"], r["activity_level"]) for r in spark.read.parquet(path).collect()}
    assert got == {"A, upper": ("East", 18500, 4), "B": ("East", None, None)}
