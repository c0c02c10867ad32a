"""Rent listing jobs: cleaning, translation, per-zone rent figures and page extraction."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siteselect.functions.text import WS, first_number, parse_rent
from siteselect.operators.lexicon import Lexicon
from siteselect.operators.names import zone_named_in_text
from siteselect.operators.stats import exact_median, null_profile
from siteselect.session import stored

RENT_COLUMNS = ("ad_id", "source_file", "row_no", "title", "rent_egp", "location", "area",
                "property_type", "scraped_at", "url")


def priced_rows(rent_raw: DataFrame) -> DataFrame:
    """Rows whose rent cell reads as a number, with rent_egp as BIGINT."""
    return (rent_raw.withColumn("rent_egp", parse_rent("rent_egp"))
            .where(F.col("rent_egp").isNotNull()))


def clean_rent_listings(rent_raw: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Numeric rent, unpriced rows dropped, location translated; other cells unchanged.

    No deduplication: repeated rows and repeated adverts stay.
    """
    return (priced_rows(rent_raw)
            .withColumn("location", lexicon.translate("location"))
            .select(*RENT_COLUMNS))


def translate_locations(rent_raw: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Each distinct location (null included) with its English translation."""
    return (rent_raw.select("location").distinct()
            .select("location", lexicon.translate("location").alias("location_en")))


def median_rent_by_location(clean: DataFrame) -> DataFrame:
    """Listings and median rent per translated location (null is a group)."""
    return exact_median(clean, ["location"], "rent_egp", out="median_rent", count="listings")


def rent_null_profile(rent_raw: DataFrame) -> DataFrame:
    """Nulls per column after unpriced rows are dropped (location untranslated)."""
    return null_profile(priced_rows(rent_raw).select(*RENT_COLUMNS))


def untranslated_terms(rent_raw: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Arabic tokens left after translation, with occurrences and rows holding them."""
    tr = (rent_raw.where(F.col("location").isNotNull())
          .select(lexicon.translate("location").alias("t")))
    tokens = F.filter(F.split("t", f"(?:{WS}|[/\\-،])+"), lambda s: s != "")
    arabic = F.filter(tokens, lambda s: s.rlike("[؀-ۿ]"))
    per_row = tr.select(arabic.alias("a")).where(F.size("a") > 0)
    exploded = per_row.select(
        F.explode(F.array_distinct("a")).alias("token"), "a").select(
        "token", F.size(F.filter("a", lambda s: s == F.col("token"))).alias("n"))
    return exploded.groupBy("token").agg(
        F.sum("n").cast("bigint").alias("occurrences"), F.count("*").alias("rows"))


def listing_state(clean: DataFrame) -> DataFrame:
    """What has been seen of each advert: its latest scrape, first and last time, number of scrapes.

    The latest scrape is ``r`` (ties: greater source_file, then greater row_no). A row exported
    twice counts once: copies are collapsed by their file position first, then adverts are
    aggregated; both steps reduce map-side.
    """
    order = F.struct("scraped_at", "source_file", "row_no")
    rec = F.struct(order.alias("o"), "rent_egp", "location", "area", "property_type", "url")
    per_scrape = clean.groupBy("ad_id", "source_file", "row_no").agg(
        F.max(rec).alias("r"), F.min("scraped_at").alias("first_seen"),
        F.max("scraped_at").alias("last_seen")).withColumn("scrapes", F.lit(1).cast("long"))
    return _combined(per_scrape)


def _combined(states: DataFrame) -> DataFrame:
    return states.groupBy("ad_id").agg(
        F.max("r").alias("r"), F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"), F.sum("scrapes").alias("scrapes"))


def shown_listings(state: DataFrame) -> DataFrame:
    """The current listing of each advert in ``state``."""
    return state.select("ad_id", "r.rent_egp", "r.location", "r.area", "r.property_type", "r.url",
                        "first_seen", "last_seen", "scrapes")


def current_listings(clean: DataFrame) -> DataFrame:
    """One current row per advert from cleaned scrapes."""
    return shown_listings(listing_state(clean))


def merge_scrapes(clean: DataFrame, target: str, previous: str | None = None) -> DataFrame:
    """Merge cleaned scrape files into the listings stored in ``previous``; store them in ``target``.

    Only the stored table and ``clean`` are read. The stored table knows its source files, so a
    file that was merged before changes nothing, and files may arrive in any order. ``previous``
    stays as it is: a merge that fails can simply run again, with a new ``target``.
    """
    spark = clean.sparkSession
    files = clean.select("source_file").distinct()
    if previous:
        merged = spark.read.parquet(f"{previous}/files")
        known = merged.withColumnRenamed("source_file", "known")
        clean = clean.join(known, F.col("source_file").eqNullSafe(F.col("known")), "left_anti")
        files = files.union(merged).distinct()
    state = listing_state(clean)
    if previous:
        state = _combined(state.unionByName(spark.read.parquet(f"{previous}/listings")))
    state.write.parquet(f"{target}/listings")
    files.write.parquet(f"{target}/files")
    return shown_listings(spark.read.parquet(f"{target}/listings"))


def usable_listings(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Distinct cleaned listings with a positive floor area and a zone, with rent per m²."""
    d = clean.dropDuplicates()
    d = d.withColumn("area_sqm", first_number("area")).where(F.col("area_sqm") > 0)
    z = zone_named_in_text(d, "location", zones)
    return (d.join(z, "location")
            .where(F.col("zone_id").isNotNull())
            .withColumn("rent_per_sqm", F.col("rent_egp") / F.col("area_sqm")))


def rent_per_sqm(usable: DataFrame) -> DataFrame:
    """Listings and median rent per m² per zone."""
    return exact_median(usable, ["zone_id"], "rent_per_sqm", out="median_rent_per_sqm",
                        count="listings")


def rent_trend(usable: DataFrame) -> DataFrame:
    """Median rent per m² per zone and calendar month, and its ratio to the month before.

    The ratio is null where the month before has no listing or a median of 0. Listings without a
    date form a month of their own, which is null.
    """
    monthly = exact_median(usable.withColumn("month", F.trunc("scraped_at", "month")), ["zone_id", "month"],
                           "rent_per_sqm", out="median_rent_per_sqm", count="listings")
    by_month = Window.partitionBy("zone_id").orderBy("month")
    before = F.when(F.lag("month").over(by_month) == F.add_months("month", -1),
                    F.lag("median_rent_per_sqm").over(by_month))
    return (monthly.withColumn("_before", before)
            .select("zone_id", "month", "listings", "median_rent_per_sqm",
                    F.when(F.col("_before") != 0, F.col("median_rent_per_sqm") / F.col("_before"))
                    .alias("ratio_to_previous")))


def city_median_rent_per_sqm(usable: DataFrame) -> DataFrame:
    """One row, ``city_median``: the median rent per m² over all usable listings."""
    return exact_median(usable, [], "rent_per_sqm", out="city_median")


def affordability_index(usable: DataFrame) -> DataFrame:
    """City median over zone median rent per m²; above 1 is cheaper than the city."""
    zone = rent_per_sqm(usable)
    city = city_median_rent_per_sqm(usable)
    city_median = city.select("city_median").scalar()
    return zone.select("zone_id", F.col("median_rent_per_sqm").alias("zone_median"),
                       city_median.alias("city_median"),
                       (city_median / F.col("median_rent_per_sqm")).alias("affordability"))


def fair_rent(usable: DataFrame) -> DataFrame:
    """What each advert should cost for its zone, type and floor area, and its rent over that.

    ln(rent) = zone constant + type constant + b * ln(area), fitted to all priced adverts by least squares.
    ``usable`` has one row per advert. The zone constants are eliminated within Spark, so what reaches the
    driver are sums for pairs of property types, however many adverts and zones there are.
    """
    adverts = stored(usable.where("rent_egp > 0").select(
        "ad_id", "zone_id", "property_type", "rent_egp", F.ln("area_sqm").alias("a"), F.ln("rent_egp").alias("y")), "priced-adverts")
    cells = adverts.groupBy("zone_id", "property_type").agg(
        F.count("*").cast("double").alias("n"), F.sum("a").alias("a"), F.sum("y").alias("y"),
        F.sum(F.col("a") * F.col("a")).alias("aa"), F.sum(F.col("a") * F.col("y")).alias("ay"))
    zones = cells.groupBy("zone_id").agg(*[F.sum(c).alias(f"zone_{c}") for c in ("n", "a", "y")])
    in_zone = stored(cells.join(zones, "zone_id"), "rents-by-type")
    # Sums of products of deviations from the zone's mean: of a type with the others, ln(area) and ln(rent).
    types = in_zone.groupBy("property_type").agg(
        F.sum("n").alias("n"), *[F.sum(F.col(c) - F.col("n") * F.col(f"zone_{c}") / F.col("zone_n")).alias(c) for c in ("a", "y")],
        *[F.sum(F.col(f"a{c}") - F.col("a") * F.col(f"zone_{c}") / F.col("zone_n")).alias(f"a{c}") for c in ("a", "y")],
        F.sum("aa").alias("raw")).collect()
    other = in_zone.select("zone_id", F.col("property_type").alias("other"), F.col("n").alias("m"))
    shared = (in_zone.join(other, "zone_id").groupBy("property_type", "other")
              .agg(F.sum(F.col("n") * F.col("m") / F.col("zone_n")).alias("s")).collect())
    at = {r["property_type"]: i for i, r in enumerate(types)}
    last = len(types)
    products, target = np.zeros((last + 1, last + 1)), np.zeros(last + 1)
    for i, r in enumerate(types):
        products[i, i] = r["n"]
        products[i, last] = products[last, i] = r["a"]
        products[last, last] += r["aa"]
        target[i] = r["y"]
        target[last] += r["ay"]
    for r in shared:
        products[at[r["property_type"]], at[r["other"]]] -= r["s"]
    # Constants that the adverts leave open show as values of zero, but for rounding; they are set to 0.
    values, vectors = np.linalg.eigh(products)
    kept = values > 1e-12 * sum(r["n"] + r["raw"] for r in types)
    fit = vectors[:, kept] @ ((vectors[:, kept].T @ target) / values[kept])
    constants = adverts.sparkSession.createDataFrame([(t, float(fit[i])) for t, i in at.items()], "type string, constant double")
    priced = (adverts.join(constants, F.col("property_type").eqNullSafe(F.col("type")))
              .withColumn("own", F.col("constant") + float(fit[last]) * F.col("a")))
    level = priced.groupBy("zone_id").agg(F.avg(F.col("y") - F.col("own")).alias("zone_level"))
    return (priced.join(level, "zone_id").withColumn("expected_rent", F.exp(F.col("own") + F.col("zone_level")))
            .select("ad_id", "zone_id", "rent_egp", "expected_rent", (F.col("rent_egp") / F.col("expected_rent")).alias("ratio")))


def premises_shortlist(best: DataFrame, usable: DataFrame, picks: int = 5) -> DataFrame:
    """The ``picks`` cheapest adverts per m² in every zone of ``best`` (``category``, ``rank``, ``zone_id``).

    ``usable`` has one row per advert. Each zone's adverts are chosen once, for all categories that list
    it. Ties go to the ad_id first in code point order.
    """
    cheapest = Window.partitionBy("zone_id").orderBy("rent_per_sqm", "ad_id")
    chosen = (usable.join(best.select("zone_id").distinct(), "zone_id", "left_semi")
              .withColumn("pick", F.row_number().over(cheapest)).where(F.col("pick") <= picks))
    return (best.select("category", F.col("rank").alias("zone_rank"), "zone_id").join(chosen, "zone_id")
            .select("category", "zone_rank", "pick", "zone_id", "ad_id", "source", "rent_egp", "rent_per_sqm", "location"))


def approx_rent_quantiles(usable: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of rent per m² per zone from a bounded-memory sketch."""
    q = F.percentile_approx("rent_per_sqm", [0.25, 0.5, 0.75], accuracy)
    return (usable.groupBy("zone_id").agg(F.count("*").alias("listings"), q.alias("q"))
            .select("zone_id", "listings", F.col("q")[0].alias("p25"),
                    F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75")))


# Markup of one advert on a stored result page.
AD_ITEM = r'(?s)<li class="ad" data-id="[^"]*">.*?</li>'


def _inner(block: str, open_tag: str, close_tag: str) -> F.Column:
    return F.regexp_extract(F.col(block), f"(?s){open_tag}(.*?){close_tag}", 1)


def extract_listing_pages(pages: DataFrame, *keep: str) -> DataFrame:
    """One row per advert on stored result pages, with raw field texts and the page columns ``keep``."""
    items = pages.select(
        "page_id", *keep,
        F.when(F.expr("try_parse_url(url, 'QUERY', 'page')").isNull(), F.lit(1))
        .otherwise(F.expr("try_parse_url(url, 'QUERY', 'page')").try_cast("int"))
        .alias("page_number"),
        F.posexplode(F.regexp_extract_all("html", F.lit(AD_ITEM), 0)).alias("pos", "b"))
    price = '<span class="price">'
    return items.select(
        "page_id", (F.col("pos") + 1).cast("int").alias("position"), "page_number",
        F.regexp_extract("b", r'^<li class="ad" data-id="([^"]*)">', 1).alias("ad_id"),
        F.when(F.col("b").contains("<a "), F.regexp_extract("b", r'<a [^>]*?href="([^"]*)"', 1))
        .alias("href"),
        F.when(F.col("b").contains("<a "), _inner("b", "<a [^>]*>", "</a>")).alias("title"),
        F.when(F.col("b").contains(price), _inner("b", price, "</span>")).alias("price_text"),
        _inner("b", '<span class="loc">', "</span>").alias("location_text"),
        _inner("b", '<span class="area">', "</span>").alias("area_text"), *keep)


def clean_page_listings(adverts: DataFrame, lexicon: Lexicon, *keep: str) -> DataFrame:
    """Priced adverts from result pages with numeric rent, English location and the columns ``keep``."""
    return (adverts.withColumn("rent_egp", parse_rent("price_text"))
            .where(F.col("rent_egp").isNotNull())
            .select("page_id", "position", "ad_id", "rent_egp",
                    lexicon.translate("location_text").alias("location_en"), "area_text", *keep))


def clean_feed_listings(records: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Priced adverts from parsed rent messages with numeric rent and English location."""
    return (records.withColumn("rent_egp", parse_rent("rent"))
            .where(F.col("rent_egp").isNotNull())
            .select("kafka_partition", "kafka_offset", "broker_ts", "ad_id", "rent_egp",
                    lexicon.translate("location").alias("location_en"), "area", "property_type", "posted_at"))


def unify_rent_sources(scraped: DataFrame, paged: DataFrame, messages: DataFrame) -> DataFrame:
    """The newest priced observation of each advert over workbooks, result pages and messages.

    The inputs are cleaned listings; ``paged`` also has ``fetched_at``. An observation without a
    time is the oldest. Ties go to workbooks, then pages, then messages, and within one source to
    the last position in it. ``sources`` counts the sources that know the advert.
    """
    def seen(df, source, rank, time, place, location, area):
        name, major, minor = place
        order = F.struct(F.col(time).alias("seen_at"), F.lit(rank).alias("rank"), name.alias("file"),
                         major.cast("long").alias("major"), F.col(minor).cast("long").alias("minor"))
        return df.select("ad_id", F.struct(order.alias("o"), F.lit(source).alias("source"), "rent_egp",
                                           F.col(location).alias("location"), F.col(area).alias("area")).alias("r"))

    no_file = F.lit("")
    observed = (seen(scraped, "workbook", 3, "scraped_at", (F.col("source_file"), F.lit(0), "row_no"), "location", "area")
                .unionByName(seen(paged, "page", 2, "fetched_at", (no_file, F.col("page_id"), "position"),
                                  "location_en", "area_text"))
                .unionByName(seen(messages, "feed", 1, "posted_at", (no_file, F.col("kafka_partition"), "kafka_offset"),
                                  "location_en", "area")))
    known = [F.max(F.when(F.col("r.source") == s, 1).otherwise(0)) for s in ("workbook", "page", "feed")]
    return (observed.groupBy("ad_id").agg(F.max("r").alias("r"), sum(known[1:], known[0]).cast("int").alias("sources"))
            .select("ad_id", "r.source", "r.o.seen_at", "r.rent_egp", "r.location", "r.area", "sources"))


# Reference SQL (DuckDB, tables as views) for rent_null_profile.
RENT_NULL_PROFILE_SQL = r"""
WITH t AS (SELECT *, regexp_replace(rent_egp, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS tr
           FROM rent_raw),
     d AS (SELECT *, CASE WHEN NOT (contains(tr, 'اتصل') OR contains(tr, 'لمعرفة') OR contains(tr, 'السعر'))
                          THEN regexp_replace(tr, '[^\p{Nd}]', '', 'g') END AS digits FROM t),
     k AS (SELECT * FROM d WHERE regexp_full_match(digits, '[0-9]+') AND TRY_CAST(digits AS BIGINT) IS NOT NULL)
SELECT 'ad_id' AS column_name, count(*) - count(ad_id) AS null_count FROM k
UNION ALL SELECT 'source_file', count(*) - count(source_file) FROM k
UNION ALL SELECT 'row_no', count(*) - count(row_no) FROM k
UNION ALL SELECT 'title', count(*) - count(title) FROM k
UNION ALL SELECT 'rent_egp', 0
UNION ALL SELECT 'location', count(*) - count(location) FROM k
UNION ALL SELECT 'area', count(*) - count(area) FROM k
UNION ALL SELECT 'property_type', count(*) - count(property_type) FROM k
UNION ALL SELECT 'scraped_at', count(*) - count(scraped_at) FROM k
UNION ALL SELECT 'url', count(*) - count(url) FROM k
"""
