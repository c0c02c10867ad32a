"""Runnable jobs over a folder of input tables.

Each function takes a ``SparkSession`` and the folder holding the Parquet
tables, and returns the job's result as a lazy ``DataFrame``. The shared
pieces of one job (zone index, lexicon, gazetteer) are built once per call.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteselect.operators.lexicon import Lexicon
from siteselect.operators.names import Gazetteer, spellings, zone_named_in_text
from siteselect.operators.spatial import ZoneIndex
from siteselect.plans import census as C
from siteselect.plans import directory as D
from siteselect.plans import features as FT
from siteselect.plans import feed as FD
from siteselect.plans import indicators as I
from siteselect.plans import learning as L
from siteselect.plans import rent as R
from siteselect.plans import scoring as S
from siteselect.session import configure, materialize, run_dir, stored
from siteselect.sources.feed import parse_places, parse_rents
from siteselect.sources.files import read_csv_text, write_csv_bom, write_lake, write_report
from siteselect.sources.workbooks import export_workbooks
from siteselect.sources.tables import SCHEMAS, Tables


def _t(spark: SparkSession, root: str) -> Tables:
    configure(spark)
    return Tables(spark, root)


# ---- map features -------------------------------------------------------

def feature_centroids(spark, root):
    return FT.feature_centroids(_t(spark, root).osm_features)


def assign_zones(spark, root):
    t = _t(spark, root)
    return FT.assign_zones(t.osm_features, ZoneIndex.build(t.zones))


def _map_pois(t: Tables, index: ZoneIndex | None = None) -> DataFrame:
    return FT.map_pois(t.osm_features, index or ZoneIndex.build(t.zones))


# Place extracts that a city guide asks for, as tag dictionaries.
GUIDE_REQUESTS = {
    "health": {"amenity": ["pharmacy", "clinic"]},
    "food": {"amenity": ["restaurant", "fast_food"], "shop": "bakery"},
    "recreation": {"leisure": "park", "sport": "swimming"},
    "education": {"amenity": "school"},
}


def extract_places_by_tags(spark, root, requests=GUIDE_REQUESTS):
    """Named city places for each request, a dictionary from tag to the values that qualify."""
    t = _t(spark, root)
    return FT.places_by_tags(t.osm_features, ZoneIndex.build(t.zones), requests)


def extract_cafes(spark, root):
    return extract_places_by_tags(spark, root, {"cafe": FT.CATEGORY_TAGS["cafe"]}).drop("request")


def extract_gyms(spark, root):
    return extract_places_by_tags(spark, root, {"gym": FT.CATEGORY_TAGS["gym"]}).drop("request")


def cafes_by_cuisine(spark, root):
    t = _t(spark, root)
    return FT.cafes_by_cuisine(t.osm_features, ZoneIndex.build(t.zones))


def fold_feature_tags(spark, root):
    return FT.fold_feature_tags(_t(spark, root).osm_features)


def feature_tag_profile(spark, root):
    return FT.feature_tag_profile(_t(spark, root).osm_features)


def flag_out_of_area(spark, root):
    return FT.flag_out_of_area(_t(spark, root).osm_features)


def heatmap_grid(spark, root):
    return FT.heatmap_grid(_map_pois(_t(spark, root)))


def competitor_clustering(spark, root):
    return FT.competitor_clustering(_map_pois(_t(spark, root)))


def competitors_within(spark, root):
    return FT.competitors_within(_map_pois(_t(spark, root)))


def nearest_road(spark, root):
    t = _t(spark, root)
    return FT.nearest_road(_map_pois(t), t.road_segments)


def poi_catalog(spark, root):
    t = _t(spark, root)
    index = ZoneIndex.build(t.zones)
    cols = ["source", "source_id", "category", "name", "lon", "lat"]
    return _map_pois(t, index).select(*cols).unionByName(
        FD.feed_pois(t.feed_messages, index).select(*cols))


def kmeans_hotspots(spark, root):
    return L.kmeans_hotspots(_map_pois(_t(spark, root)))


# ---- rent ----------------------------------------------------------------

def clean_rent_listings(spark, root):
    t = _t(spark, root)
    return R.clean_rent_listings(t.rent_raw, Lexicon.from_table(t.place_lexicon))


def translate_locations(spark, root):
    t = _t(spark, root)
    return R.translate_locations(t.rent_raw, Lexicon.from_table(t.place_lexicon))


def median_rent_by_location(spark, root):
    return R.median_rent_by_location(clean_rent_listings(spark, root))


def rent_null_profile(spark, root):
    return R.rent_null_profile(_t(spark, root).rent_raw)


def untranslated_terms(spark, root):
    t = _t(spark, root)
    return R.untranslated_terms(t.rent_raw, Lexicon.from_table(t.place_lexicon))


def upsert_rent_listings(spark, root):
    return R.current_listings(clean_rent_listings(spark, root))


def _usable(t: Tables) -> DataFrame:
    clean = R.clean_rent_listings(t.rent_raw, Lexicon.from_table(t.place_lexicon))
    return R.usable_listings(clean, t.zones)


def rent_per_sqm(spark, root):
    return R.rent_per_sqm(_usable(_t(spark, root)))


def rent_trend_by_zone(spark, root):
    return R.rent_trend(_usable(_t(spark, root)))


def rent_listings_current_merge(spark, root):
    """Bring the stored listings up to date with the last two scrape files, the newest first.

    Returns the table after each of the two merges, with ``merge_no``. All older files make up the
    table that the merges start from.
    """
    t = _t(spark, root)
    lexicon = Lexicon.from_table(t.place_lexicon)
    newest = [r["source_file"] for r in t.rent_raw.select("source_file").where("source_file is not null").distinct()
              .orderBy(F.desc("source_file")).limit(2).collect()]
    in_newest = F.coalesce(F.col("source_file").isin(newest), F.lit(False))
    held = f"{run_dir(spark, 'rent_listings')}/start"
    R.merge_scrapes(R.clean_rent_listings(t.rent_raw.where(~in_newest), lexicon), held)
    tables = []
    for n in (1, 2):
        arrived = t.rent_raw.where(F.col("source_file") == newest[n - 1] if n <= len(newest) else F.lit(False))
        target = f"{run_dir(spark, 'rent_listings')}/merge-{n}"
        tables.append(R.merge_scrapes(R.clean_rent_listings(arrived, lexicon), target, held)
                      .select(F.lit(n).alias("merge_no"), "*"))
        held = target
    return tables[0].unionByName(tables[1])


def affordability_index(spark, root):
    return R.affordability_index(_usable(_t(spark, root)))


def approx_rent_quantiles(spark, root):
    return R.approx_rent_quantiles(_usable(_t(spark, root)))


def extract_listing_pages(spark, root):
    return R.extract_listing_pages(_t(spark, root).listing_pages)


def clean_page_listings(spark, root):
    t = _t(spark, root)
    return R.clean_page_listings(R.extract_listing_pages(t.listing_pages),
                                 Lexicon.from_table(t.place_lexicon))


def unify_rent_sources(spark, root):
    """The newest priced observation of each advert in workbooks, result pages and feed messages."""
    t = _t(spark, root)
    lexicon = Lexicon.from_table(t.place_lexicon)
    paged = R.clean_page_listings(R.extract_listing_pages(t.listing_pages, "fetched_at"), lexicon, "fetched_at")
    return R.unify_rent_sources(R.clean_rent_listings(t.rent_raw, lexicon), paged,
                                R.clean_feed_listings(parse_rents(t.feed_messages)[0], lexicon))


def fair_rent(spark, root):
    """What each current advert should cost for its zone, type and size."""
    return R.fair_rent(R.usable_listings(upsert_rent_listings(spark, root), _t(spark, root).zones))


def premises_shortlist(spark, root):
    """The cheapest advertised premises in each category's ten best zones."""
    best = materialize(rank_locations(spark, root))
    return R.premises_shortlist(best, R.usable_listings(unify_rent_sources(spark, root), _t(spark, root).zones))


def export_rent_workbooks(spark, root):
    """Cleaned rent listings written as workbooks per district of their zone.

    Returns one row per workbook written: (group, part, path, rows).
    """
    t = _t(spark, root)
    clean = R.clean_rent_listings(t.rent_raw, Lexicon.from_table(t.place_lexicon))
    z = zone_named_in_text(clean, "location", t.zones)
    districts = t.zones.select("zone_id", "district")
    rows = (clean.join(z, "location", "left").join(districts, "zone_id", "left")
            .withColumn("district", F.coalesce("district", F.lit("unassigned")))
            .select("district", *R.RENT_COLUMNS))
    return export_workbooks(rows, "district", f"{run_dir(spark, 'export_rent_workbooks')}/xlsx")


# ---- census --------------------------------------------------------------

def census_clean(spark, root):
    return C.census_clean(_t(spark, root).census_raw)


def census_rollup(spark, root):
    return C.census_rollup(_t(spark, root).census_raw)


def match_zone_names(spark, root):
    t = _t(spark, root)
    return C.match_zone_names(t.census_raw, Gazetteer.from_zones(t.zones))


def _zone_pop(t: Tables) -> DataFrame:
    return C.zone_population(t.census_raw, Gazetteer.from_zones(t.zones))


def zone_population(spark, root):
    return _zone_pop(_t(spark, root))


def population_density(spark, root):
    t = _t(spark, root)
    return C.population_density(t.zones, _zone_pop(t))


def _pixel_pop(t: Tables) -> DataFrame:
    px = I.pixels_in_zones(t.light_pixels, ZoneIndex.build(t.zones))
    return C.redistribute_population(px, _zone_pop(t))


def redistribute_population(spark, root):
    return _pixel_pop(_t(spark, root)).select("pixel_id", "zone_id", "population")


def population_grid(spark, root):
    return C.population_grid(_pixel_pop(_t(spark, root)))


def heatmap_tiles(spark, root):
    """Businesses of each category, people and night light per web map tile at zoom levels 10 to 16."""
    t = _t(spark, root)
    index = ZoneIndex.build(t.zones)
    pixels = stored(I.pixels_in_zones(t.light_pixels, index), "located-pixels")
    layers = [_map_pois(t, index).select(F.col("category").alias("layer"), "lon", "lat", F.lit(1.0).alias("value")),
              C.redistribute_population(pixels, _zone_pop(t)).select(F.lit("population").alias("layer"), "lon", "lat", F.col("population").alias("value")),
              pixels.where("radiance is not null").select(F.lit("nightlight").alias("layer"), "lon", "lat", F.greatest("radiance", F.lit(0.0)).alias("value"))]
    return FT.heatmap_tiles(reduce(DataFrame.unionByName, layers))


# ---- indicators and scoring ------------------------------------------------

def zonal_nightlight(spark, root):
    t = _t(spark, root)
    return I.zonal_nightlight(t.zones, I.pixels_in_zones(t.light_pixels, ZoneIndex.build(t.zones)))


def road_accessibility(spark, root):
    t = _t(spark, root)
    return I.road_accessibility(t.zones, I.located_segments(t.road_segments, ZoneIndex.build(t.zones)))


def road_km_by_class(spark, root):
    t = _t(spark, root)
    return I.road_km_by_class(I.located_segments(t.road_segments, ZoneIndex.build(t.zones)))


def competitor_density(spark, root):
    t = _t(spark, root)
    index = ZoneIndex.build(t.zones)
    density = C.population_density(t.zones, _zone_pop(t))
    return I.competitor_density(t.zones, _map_pois(t, index), density)


def service_gaps(spark, root):
    """People in each zone without a business of a category within 500 m."""
    t = _t(spark, root)
    return I.service_gaps(materialize(_pixel_pop(t)), _map_pois(t))


def trade_areas(spark, root):
    """How many people have each business as the nearest of its category."""
    t = _t(spark, root)
    return I.trade_areas(_pixel_pop(t), stored(_map_pois(t), "businesses"))


def plan_branches(spark, root):
    """Ten new branches of each category where they reach the most people who have none nearby."""
    t = _t(spark, root)
    return I.plan_branches(_pixel_pop(t), _map_pois(t))


def validate_zone_geometry(spark, root):
    return I.validate_zone_geometry(_t(spark, root).zones)


def _features(t: Tables) -> tuple[DataFrame, DataFrame]:
    """The zone feature table and the one-row city median rent per m²."""
    index = ZoneIndex.build(t.zones)
    density = C.population_density(t.zones, _zone_pop(t))
    light = I.zonal_nightlight(t.zones, I.pixels_in_zones(t.light_pixels, index))
    access = I.road_accessibility(t.zones, I.located_segments(t.road_segments, index))
    usable = _usable(t).persist()
    zone_rent = R.rent_per_sqm(usable)
    city = materialize(R.city_median_rent_per_sqm(usable))
    feats = I.build_zone_features(t.zones, density, light, access, zone_rent, city,
                                  _map_pois(t, index))
    # One row per zone and category, reused by every scoring step: written
    # once to the shared checkpoint folder instead of recomputed from the
    # large inputs for each use.
    return materialize(feats), city


def build_zone_features(spark, root):
    return _features(_t(spark, root))[0]


def _normalised(t: Tables) -> tuple[DataFrame, DataFrame, DataFrame]:
    feats, city = _features(t)
    return feats, materialize(S.normalize_indicators(feats)), city


def normalize_indicators(spark, root):
    return _normalised(_t(spark, root))[1]


def location_score(spark, root):
    t = _t(spark, root)
    _, n, _ = _normalised(t)
    return S.location_score(n, S.scenario_weights(t.weight_sets, "baseline"))


def rank_zones(spark, root):
    return S.rank_zones(location_score(spark, root))


def top_zones(spark, root):
    t = _t(spark, root)
    return S.top_zones(location_score(spark, root), t.zones)


def score_scenarios(spark, root):
    t = _t(spark, root)
    return S.score_scenarios(_normalised(t)[1], t.weight_sets)


def recommend_zones(spark, root):
    t = _t(spark, root)
    feats, n, city = _normalised(t)
    return S.recommend_zones(feats, n, S.scenario_weights(t.weight_sets, "baseline"),
                             city.select("city_median").scalar())


def zone_report(spark, root):
    t = _t(spark, root)
    return S.zone_report(_normalised(t)[1], t.zones, S.scenario_weights(t.weight_sets, "baseline"))


def zone_report_csv(spark, root):
    """The zone report as one CSV file for download; returns the bytes of the file."""
    return write_report(zone_report(spark, root), f"{run_dir(spark, 'zone_report')}/csv", ["category", "rank"])


def recommend_for_requests(spark, root, requests: DataFrame):
    """The best zones for each request: (request_id, category, scenario_id, max_rent, k)."""
    t = _t(spark, root)
    feats, n, _ = _normalised(t)
    return S.recommend_for_requests(requests, feats, n, t.weight_sets)


def rank_stability(spark, root):
    """How far each zone's rank depends on weights, normalisation and the road classes that count."""
    t = _t(spark, root)
    roads = I.located_segments(t.road_segments, ZoneIndex.build(t.zones))
    return S.rank_stability(_features(t)[0], materialize(I.road_accessibility(t.zones, roads, I.CAR_ACCESS)), t.weight_sets)


def rank_locations(spark, root):
    t = _t(spark, root)
    feats, n, _ = _normalised(t)
    scores = S.location_score(n, S.scenario_weights(t.weight_sets, "baseline"))
    return S.rank_locations(scores, feats, t.zones)


def learn_weights(spark, root):
    t = _t(spark, root)
    return L.learn_weights(_normalised(t)[1], t.zone_outcomes)


def score_with_learned_weights(spark, root):
    t = _t(spark, root)
    n = _normalised(t)[1]
    return L.score_with_learned_weights(n, L.learn_weights(n, t.zone_outcomes))


def predict_potential(spark, root):
    t = _t(spark, root)
    return L.predict_potential(_normalised(t)[1], t.zone_outcomes)


def validate_potential_model(spark, root):
    """Quality of the high-potential model in each district when fitted to the other districts."""
    t = _t(spark, root)
    return L.validate_potential(_normalised(t)[1], t.zone_outcomes, t.zones)


# ---- directory -------------------------------------------------------------

def normalize_directory(spark, root):
    return D.normalize_directory(_t(spark, root).directory_raw)


def directory_branches(spark, root):
    t = _t(spark, root)
    return D.directory_branches(t.directory_raw, Gazetteer.from_zones(t.zones))


def chain_coverage(spark, root):
    return D.chain_coverage(directory_branches(spark, root))


def shared_phones(spark, root):
    return D.shared_phones(normalize_directory(spark, root))


# ---- message feed ----------------------------------------------------------

def ingest_place_feed(spark, root):
    return FD.ingest_place_feed(_t(spark, root).feed_messages)


def feed_health(spark, root):
    return FD.feed_health(_t(spark, root).feed_messages)


def business_turnover(spark, root):
    """Businesses that each zone gains and loses per month and category."""
    t = _t(spark, root)
    return FD.business_turnover(FD.ingest_place_feed(t.feed_messages), ZoneIndex.build(t.zones))


def approx_distinct_places_by_zone(spark, root):
    t = _t(spark, root)
    return FD.approx_distinct_places_by_zone(t.feed_messages, ZoneIndex.build(t.zones))


def locate_listings(spark, root):
    """Every directory listing with its zone, by branch name or address."""
    t = _t(spark, root)
    return D.locate_listings(t.directory_raw, D.directory_branches(t.directory_raw, Gazetteer.from_zones(t.zones)),
                             spellings(t.zones, t.place_lexicon))


def _registry(spark, root):
    t = _t(spark, root)
    index = ZoneIndex.build(t.zones)
    names = t.directory_raw.select("web_scraper_order", F.col("listing_name").alias("name")).dropDuplicates(["web_scraper_order"])
    pharmacies = (locate_listings(spark, root).where("kind = 'pharmacies'").join(names, "web_scraper_order")
                  .select(F.lit("directory").alias("source"), F.col("web_scraper_order").alias("source_id"),
                          F.lit("pharmacy").alias("category"), "name", "zone_id"))
    cols = ["source", "source_id", "category", "name", "lon", "lat", "zone_id"]
    pois = _map_pois(t, index).select(*cols).unionByName(FD.feed_pois(t.feed_messages, index).select(*cols))
    return stored(D.business_registry(pois, pharmacies), "registry")


def business_registry(spark, root):
    """One id for each business over map features, place feed and directory.

    The businesses themselves are written as a table, one row each.
    """
    registry = _registry(spark, root)
    D.businesses(registry).write.parquet(f"{run_dir(spark, 'business_registry')}/businesses")
    return registry.select("source", "source_id", "category", "business_id", "records")


def duplicate_poi_across_sources(spark, root):
    """The records of all businesses that more than one record describes."""
    return _registry(spark, root).where("records > 1").select("business_id", "category", "source", "source_id", "name", "zone_id", "records")


# ---- publishing: jobs that write their results ---------------------------

def publish_extracts(spark, root, out):
    """Write the cafe and gym extracts as single CSV files with a byte-order mark.

    Returns the row count of each file, observed during the write.
    """
    return {"cafes": write_csv_bom(extract_cafes(spark, root), f"{out}/cafes"),
            "gyms": write_csv_bom(extract_gyms(spark, root), f"{out}/gyms")}


def publish_places(spark, root, out, requests=GUIDE_REQUESTS):
    """Write the places of each request as one CSV file with a byte-order mark; return their row counts."""
    places = materialize(extract_places_by_tags(spark, root, requests))
    return {r: write_csv_bom(places.where(F.col("request") == r).drop("request"), f"{out}/{r}") for r in requests}


def publish_clean_rent(spark, root, lake):
    """Write cleaned rent listings to the processed layer, one partition per source file.

    A rerun over some source files replaces only those partitions. The null
    profile of the priced rows is returned for inspection.
    """
    path = write_lake(clean_rent_listings(spark, root), lake, "processed/rent", ["source_file"])
    return path, rent_null_profile(spark, root)


def publish_directory(spark, paths, lake):
    """Append scraped CSV batches to the cleaned directory table, one partition per file.

    A batch that arrives again replaces its own rows only.
    """
    configure(spark)
    return write_lake(D.normalize_directory(D.read_batches(spark, paths)), lake, "processed/directory", ["source_file"])


def publish_census(spark, path, lake):
    """Clean the hand-typed census CSV and write it to the processed layer."""
    configure(spark)
    raw = read_csv_text(spark, path, SCHEMAS["census_raw"].names)
    return write_lake(C.census_clean(raw), lake, "processed/census", ["district"])


def publish_place_feed(spark, root, lake):
    """Write parsed place records to the raw layer and invalid payloads to quarantine."""
    records, bad = parse_places(_t(spark, root).feed_messages)
    day = F.to_date("broker_ts").alias("day")
    write_lake(records.withColumn("day", day), lake, "raw/places", ["day"])
    write_lake(bad.withColumn("day", day), lake, "quarantine/places", ["day"])
    return f"{lake}/raw/places", f"{lake}/quarantine/places"


def publish_rankings(spark, root, out):
    """Write the ranking table (Parquet) and the zone report (CSV with a byte-order mark)."""
    rank_locations(spark, root).write.mode("overwrite").parquet(f"{out}/rankings")
    rows = write_csv_bom(zone_report(spark, root), f"{out}/zone_report", single_file=False)
    return f"{out}/rankings", rows
