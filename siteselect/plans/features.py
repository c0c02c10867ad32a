"""Map-feature jobs: centroids, zone assignment, business categories and extracts.

The input is the wide tag export (one column per tag). Exact repeated rows
are collapsed by the feature key (element, osmid), whose copies are exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteselect.functions.geometry import centroid
from siteselect.functions.text import strip_text
from siteselect.operators.radius import neighbour_counts
from siteselect.operators.spatial import ZoneIndex, grid_cell, nearest_segment
from siteselect.session import stored
from siteselect.sources.tables import FEATURE_TAGS

CATEGORIES = ("cafe", "gym", "pharmacy", "restaurant", "bank", "supermarket")
# A tag dictionary: for each tag column the value, or the values, that qualify.
Tags = Mapping[str, str | Sequence[str]]
CATEGORY_TAGS: dict[str, Tags] = {
    "cafe": {"amenity": "cafe"},
    "restaurant": {"amenity": "restaurant"},
    "pharmacy": {"amenity": "pharmacy"},
    "bank": {"amenity": "bank"},
    "supermarket": {"shop": "supermarket"},
    "gym": {"leisure": ("fitness_centre", "sports_centre"), "sport": "fitness"},
}


def distinct_features(features: DataFrame) -> DataFrame:
    """One row per (element, osmid); the export repeats whole rows only."""
    return features.dropDuplicates(["element", "osmid"])


def feature_centroids(features: DataFrame) -> DataFrame:
    """Centroid of every distinct feature with a geometry, in degrees."""
    f = (features.where(F.col("geometry").isNotNull())
         .select("osmid", "element", F.col("geometry.kind").alias("kind"), centroid("geometry").alias("_c"))
         .select("osmid", "element", "kind", F.col("_c.lon").alias("lon"), F.col("_c.lat").alias("lat")))
    return distinct_features(f)


def located_features(features: DataFrame, index: ZoneIndex, *tags: str,
                     where: Column | None = None) -> DataFrame:
    """Distinct features with geometry that pass ``where``, their centroid and zone, keeping ``tags``.

    The filter runs at the scan, and only the centroid, never the geometry, is shuffled.
    """
    f = features.where(F.col("geometry").isNotNull())
    if where is not None:
        f = f.where(where)
    f = f.select("osmid", "element", *tags, centroid("geometry").alias("_c")).select(
        "osmid", "element", *tags, F.col("_c.lon").alias("lon"), F.col("_c.lat").alias("lat"))
    return index.assign(distinct_features(f))


def assign_zones(features: DataFrame, index: ZoneIndex) -> DataFrame:
    """Zone of every distinct mapped feature's centroid, or null."""
    return located_features(features, index).select("osmid", "element", "zone_id")


def matches_tags(tags: Tags, columns: Iterable[str]) -> Column:
    """Whether a feature has one of the given tags.

    ``tags`` maps a tag column to the value, or the values, that it may have. Whole values are
    compared. A tag missing from ``columns`` matches nothing.
    """
    tests = [F.col(f"`{key}`").isin([value] if isinstance(value, str) else list(value))
             for key, value in tags.items() if key in set(columns)]
    return reduce(Column.__or__, tests, F.lit(False))


def feature_categories(columns: Iterable[str]) -> Column:
    """Business categories a feature's tags put it in, as an array (may be empty)."""
    cats = [F.when(matches_tags(tags, columns), F.lit(c)) for c, tags in CATEGORY_TAGS.items()]
    return F.filter(F.array(*cats), lambda c: c.isNotNull())


def map_pois(features: DataFrame, index: ZoneIndex) -> DataFrame:
    """Business points from map features: one row per feature and category, inside a zone."""
    business = reduce(Column.__or__, [matches_tags(t, features.columns) for t in CATEGORY_TAGS.values()])
    tags = [c for c in ("amenity", "shop", "leisure", "sport") if c in features.columns]
    f = located_features(features, index, "name", *tags, where=business)
    f = f.where(F.col("zone_id").isNotNull())
    return f.select(
        F.lit("osm").alias("source"),
        F.concat_ws("/", "element", F.col("osmid").cast("string")).alias("source_id"),
        F.explode(feature_categories(tags)).alias("category"),
        "name", "lon", "lat", "osmid", "element", "zone_id")


def places_by_tags(features: DataFrame, index: ZoneIndex, requests: Mapping[str, Tags]) -> DataFrame:
    """Named places inside a zone for each of several tag dictionaries, in one pass.

    One row per request and distinct (name, latitude, longitude). The name is kept byte for byte;
    an empty name counts as a name. Without a ``name`` column the result is empty but typed.
    """
    if "name" not in features.columns:
        return features.sparkSession.createDataFrame(
            [], "request string, name string, latitude double, longitude double")
    tests = {r: matches_tags(tags, features.columns) for r, tags in requests.items()}
    wanted = reduce(Column.__or__, tests.values(), F.lit(False))
    asked = F.array_compact(F.array(*[F.when(test, F.lit(r)) for r, test in tests.items()]))
    f = (features.where(wanted & F.col("name").isNotNull() & F.col("geometry").isNotNull())
         .select("name", asked.alias("requests"), centroid("geometry").alias("_c"))
         .select("name", "requests", F.col("_c.lon").alias("longitude"), F.col("_c.lat").alias("latitude")))
    inside = index.assign(f, lon="longitude", lat="latitude").where(F.col("zone_id").isNotNull())
    return inside.select(F.explode("requests").alias("request"), "name", "latitude", "longitude").distinct()


def cafes_by_cuisine(features: DataFrame, index: ZoneIndex, cuisine: str = "coffee_shop") -> DataFrame:
    """City cafes whose semicolon-separated cuisine list holds ``cuisine``."""
    items = F.transform(F.split(F.col("cuisine"), ";"), lambda s: strip_text(s))
    f = located_features(features, index, "name", "cuisine",
                         where=(F.col("amenity") == "cafe") & F.exists(items, lambda s: s == cuisine))
    return f.where(F.col("zone_id").isNotNull()).select("osmid", "element", "name", "cuisine")


def fold_feature_tags(features: DataFrame) -> DataFrame:
    """Wide export to a long list of filled tags per distinct feature."""
    tags = [c for c in features.columns if c not in ("osmid", "element", "geometry")]
    f = distinct_features(features)
    pairs = F.array(*[F.struct(F.lit(c).alias("tag_key"), F.col(c).cast("string").alias("tag_value"))
                      for c in tags])
    return (f.select("osmid", "element", F.explode(pairs).alias("t"))
            .where(F.col("t.tag_value").isNotNull())
            .select("osmid", "element", "t.tag_key", "t.tag_value"))


def feature_tag_profile(features: DataFrame) -> DataFrame:
    """Fill rate of every tag column over distinct features, in one pass."""
    tags = [c for c in features.columns if c not in ("osmid", "element", "geometry")]
    f = distinct_features(features)
    counts = f.agg(F.count("*").alias("features"),
                   *[F.count(F.col(c)).alias(f"_f{i}") for i, c in enumerate(tags)])
    stack = F.array(*[F.struct(F.lit(c).alias("tag"), F.col(f"_f{i}").alias("filled"))
                      for i, c in enumerate(tags)])
    return (counts.select("features", F.explode(stack).alias("t"))
            .select("t.tag", "t.filled", "features",
                    (F.col("t.filled") / F.col("features")).alias("fill_rate")))


def flag_out_of_area(features: DataFrame, country: str = "EG", dial: str = "+20") -> DataFrame:
    """Label features without geometry as in the country, out of it, or unknown."""
    f = distinct_features(features.where(F.col("geometry").isNull()))
    ctry = F.upper(strip_text("addr_country"))
    phone = strip_text("phone")
    has_c = ctry.isNotNull() & (ctry != "")
    has_p = phone.isNotNull() & (phone != "")
    area = (F.when(has_c & (ctry != country), "out")
            .when(has_c & (ctry == country), "in")
            .when(has_p & phone.startswith("+") & ~phone.startswith(dial), "out")
            .when(has_p & phone.startswith(dial), "in")
            .otherwise("unknown"))
    reason = (F.when(has_c, "country")
              .when(has_p & phone.startswith("+"), "phone")
              .otherwise("none"))
    return f.select("osmid", "element", "name", area.alias("area"), reason.alias("reason"))


def heatmap_grid(pois: DataFrame, cell_deg: float = 0.005) -> DataFrame:
    """Count of points per category and grid cell; empty cells give no row."""
    return (pois.groupBy("category",
                         grid_cell(F.col("lon"), 0.0, cell_deg).alias("cell_x"),
                         grid_cell(F.col("lat"), 0.0, cell_deg).alias("cell_y"))
            .agg(F.count("*").alias("points")))


def heatmap_tiles(points: DataFrame, zooms: Sequence[int] = range(10, 17)) -> DataFrame:
    """Number of points and sum of ``value`` in every web map tile, for each layer and zoom level.

    ``points`` has ``layer``, ``lon``, ``lat`` and ``value``. They are added up once, in the tiles of the
    deepest level. A tile further out covers four of the next level, so its sums come from those tiles.
    """
    deepest = max(zooms)
    lat = F.radians("lat")
    x = F.floor(2 ** deepest * (F.col("lon") + 180) / 360)
    y = F.floor(2 ** deepest * (1 - F.log(F.tan(lat) + 1 / F.cos(lat)) / math.pi) / 2)
    tiles = points.groupBy("layer", x.alias("x"), y.alias("y")).agg(F.count("*").alias("points"), F.sum("value").alias("value"))
    return (tiles.withColumn("zoom", F.explode(F.array(*[F.lit(z) for z in zooms])))
            .groupBy("layer", "zoom", *[F.expr(f"shiftright({c}, {deepest} - zoom)").alias(c) for c in "xy"])
            .agg(F.sum("points").alias("points"), F.sum("value").alias("value")))


def competitor_clustering(pois: DataFrame, lon0: float = 29.80, lat0: float = 31.10,
                          nx: int = 60, ny: int = 48, cell_deg: float = 0.005,
                          categories=CATEGORIES) -> DataFrame:
    """Variance over mean of per-cell point counts, empty cells included.

    Only non-empty cells are counted from the data; the empty ones enter the
    moments through the known cell total, so no grid of empty rows is built.
    """
    cells = nx * ny
    i = grid_cell(F.col("lon"), lon0, cell_deg)
    j = grid_cell(F.col("lat"), lat0, cell_deg)
    per_cell = (pois.where((i >= 0) & (i < nx) & (j >= 0) & (j < ny))
                .groupBy("category", i.alias("i"), j.alias("j")).agg(F.count("*").alias("n")))
    stats = per_cell.groupBy("category").agg(
        F.sum("n").alias("points"), F.sum(F.col("n") * F.col("n")).alias("sq"))
    spark = pois.sparkSession
    cats = spark.createDataFrame([(c,) for c in categories], "category string")
    out = cats.join(stats, "category", "left").select(
        "category", F.lit(cells).cast("bigint").alias("cells"),
        F.coalesce("points", F.lit(0)).cast("bigint").alias("points"),
        F.coalesce("sq", F.lit(0)).cast("double").alias("sq"))
    mean = F.col("points") / F.lit(float(cells))
    var = F.col("sq") / F.lit(float(cells)) - mean * mean
    out = out.select("category", "cells", "points", mean.alias("mean"),
                     F.greatest(var, F.lit(0.0)).alias("variance"))
    vmr = F.when(F.col("mean") != 0, F.col("variance") / F.col("mean"))
    return out.select("category", "cells", "points", "mean", "variance", vmr.alias("vmr"),
                      (vmr > 1).alias("clustered"))


def competitors_within(pois: DataFrame, radius_m: float = 500.0) -> DataFrame:
    """Same-category sites within ``radius_m`` of every site, itself excluded."""
    sites = pois.select("osmid", "element", "category", "lon", "lat")
    return neighbour_counts(sites, "category", radius_m).select(
        "osmid", "element", "category", "competitors")


def nearest_road(pois: DataFrame, roads: DataFrame, max_m: float = 200.0) -> DataFrame:
    """Closest road segment within ``max_m`` of every distinct site."""
    sites = stored(pois.select("osmid", "element", "lon", "lat")
                   .dropDuplicates(["element", "osmid"])
                   .withColumn("site", F.struct("element", "osmid")), "sites")
    return nearest_segment(sites, roads, max_m).select(
        "osmid", "element", "segment_id", "highway", "distance_m")
