"""Business-directory jobs: tidy listings, chains and branches, their zones, shared
phones, and one id for each business over all sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteselect.functions.text import WS, name_key, normalize_phone, single_spaces, strip_text
from siteselect.operators.names import Gazetteer, spelling_key
from siteselect.operators.radius import neighbour_groups
from siteselect.session import stored
from siteselect.sources.files import read_csv_text
from siteselect.sources.tables import SCHEMAS

CLEAN_COLUMNS = ("name", "address", "phone", "phone_kind", "source_file", "web_scraper_start_url")


def normalize_directory(raw: DataFrame) -> DataFrame:
    """Scraped listings in the cleaned layout; one output row per input row."""
    phone, kind = normalize_phone("phone")
    return raw.select(
        single_spaces("listing_name").alias("name"),
        single_spaces("address").alias("address"),
        phone.alias("phone"), kind.alias("phone_kind"),
        "source_file", "web_scraper_start_url")


def read_batches(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Scraped CSV batches appended to each other, each row with the name of its file."""
    columns = [f.name for f in SCHEMAS["directory_raw"] if f.name != "source_file"]
    return read_csv_text(spark, paths, columns).select("*", F.col("_metadata.file_name").alias("source_file"))


def split_chain_branch(name: str) -> tuple[F.Column, F.Column]:
    """Chain and branch from 'Chain - Branch' in column ``name``; both null without ' - '."""
    has = F.instr(F.col(name), " - ") > 0
    chain = F.when(has, strip_text(F.expr(f"substring(`{name}`, 1, instr(`{name}`, ' - ') - 1)")))
    branch = F.when(has, strip_text(F.expr(f"substring(`{name}`, instr(`{name}`, ' - ') + 3)")))
    return chain, branch


def directory_branches(raw: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Chain, branch and the branch's zone for every listing."""
    d = raw.select("web_scraper_order", single_spaces("listing_name").alias("_n"))
    chain, branch = split_chain_branch("_n")
    d = d.select("web_scraper_order", chain.alias("chain"), branch.alias("branch"))
    return gazetteer.resolve(d, "branch").select("web_scraper_order", "chain", "branch",
                                                 "zone_id", "method")


def chain_coverage(branches: DataFrame) -> DataFrame:
    """Listings, zones reached and unmatched listings per chain."""
    return (branches.where(F.col("chain").isNotNull()).groupBy("chain")
            .agg(F.count("*").alias("listings"), F.count_distinct("zone_id").alias("zones"),
                 F.count_if(F.col("zone_id").isNull()).alias("unmatched")))


def shared_phones(clean: DataFrame) -> DataFrame:
    """Phones used under at least two distinct listing names."""
    return (clean.where(F.col("phone").isNotNull()).groupBy("phone")
            .agg(F.first("phone_kind").alias("phone_kind"),
                 F.count_distinct("name").alias("names"), F.count("*").alias("listings"))
            .where(F.col("names") >= 2))


def locate_listings(raw: DataFrame, branches: DataFrame, known: DataFrame) -> DataFrame:
    """The zone of every listing, by its branch or else by its address.

    ``branches`` has the zones found by branch name, ``known`` the spellings of zone names (``k``,
    ``zone_id``). An address is cut at commas and at hyphens that stand alone; it counts if its pieces
    name exactly one zone. Only whole pieces count: "12 Karam St, Salam" names Salam. ``kind`` is the
    last part of the path of the page that listed it.
    """
    kind = F.regexp_extract(F.regexp_replace("web_scraper_start_url", r"[?#].*", ""), r"^(?:[^/]*://)?[^/]*/(?:.*/)?([^/]+)/*$", 1)
    by_branch = branches.where("zone_id is not null").select("web_scraper_order", F.col("zone_id").alias("_branch")).dropDuplicates(["web_scraper_order"])
    rows = raw.select("web_scraper_order", "address", F.nullif(kind, F.lit("")).alias("kind")).join(by_branch, "web_scraper_order", "left")
    pieces = F.split("address", rf"[,،]|(?:\A|(?<={WS}))-(?={WS}|\z)")
    named = (rows.where("_branch is null and address is not null")
             .select("web_scraper_order", F.explode(F.transform(pieces, spelling_key)).alias("k")).join(known, "k")
             .groupBy("web_scraper_order").agg(F.min("zone_id").alias("_address"), F.max("zone_id").alias("_last")).where("_address = _last"))
    return rows.join(named, "web_scraper_order", "left").select(
        "web_scraper_order", "kind", F.coalesce("_branch", "_address").alias("zone_id"),
        F.when(F.col("_branch").isNotNull(), "branch").when(F.col("_address").isNotNull(), "address").otherwise("none").alias("method"))


def business_key(name: str) -> Column:
    """The name of a business without its branch, as a key: "Nile Cafe - Smouha" and "nile-cafe" are one."""
    return name_key(F.substring_index(single_spaces(name), " - ", 1))


def business_registry(pois: DataFrame, listings: DataFrame, max_m: float = 150.0) -> DataFrame:
    """Every record of every source with the id of its business.

    ``pois`` are points (``source``, ``source_id``, ``category``, ``name``, ``lon``, ``lat``, ``zone_id``),
    ``listings`` the same without a place. Points of one category and name at most ``max_m`` apart are one
    business, also through others between them. A listing joins the business of its category, name
    and zone if it is the only such listing and there is only one such business. All others stand alone.

    ``component`` tells businesses apart. ``business_id`` is the least ``source:source_id`` of the records,
    which a record with two categories has in both; ``records`` is their number.
    """
    key, same = business_key("name"), ["category", "key", "zone_id"]
    alone = F.concat_ws("|", "source", "source_id", "category")
    points = pois.withColumn("key", key).withColumn("k", F.when(F.col("key") != "", F.concat_ws("|", "category", "key")))
    places = stored(points.where("k is not null").groupBy("k", "lon", "lat").agg(F.count("*").alias("w")), "business-places")
    points = stored(points.join(neighbour_groups(places, max_m), ["k", "lon", "lat"], "left")
                    .withColumn("component", F.coalesce("component", alone)), "business-points")
    single = (points.where("k is not null and zone_id is not null").groupBy(*same)
              .agg(F.min("component").alias("component"), F.max("component").alias("other")).where("component = other").drop("other"))
    listed = listings.withColumn("key", key)
    only = (listed.where("key <> '' and zone_id is not null").groupBy(*same).agg(F.count("*").alias("n")).where("n = 1")
            .join(single, same).select(*same, "component"))
    joined = listed.join(only, same, "left").withColumn("component", F.coalesce("component", alone))
    columns = ["source", "source_id", "category", "name", "zone_id", "component"]
    records = stored(points.select(*columns).unionByName(joined.select(*columns)), "business-records")
    ids = records.groupBy("component").agg(F.min(F.concat_ws(":", "source", "source_id")).alias("business_id"), F.count("*").alias("records"))
    return records.join(ids, "component")


def businesses(registry: DataFrame) -> DataFrame:
    """One row for each business of a registry: id, category, a name, a zone, and its sources."""
    return registry.groupBy("component").agg(
        F.first("business_id").alias("business_id"), F.first("category").alias("category"), F.min("name").alias("name"), F.min("zone_id").alias("zone_id"),
        F.sort_array(F.collect_set("source")).alias("sources"), F.count("*").alias("records")).drop("component")
