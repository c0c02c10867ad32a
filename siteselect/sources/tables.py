"""Declared schemas of the raw inputs and readers for a folder of Parquet tables.

Raw text stays text: nothing is inferred, and every conversion happens in a
cleaning step that says what it does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

VERTEX = T.StructType([T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())])
GEOM = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("parts", T.ArrayType(T.ArrayType(T.ArrayType(VERTEX)))),
])

# Tag columns of the wide map-feature export, in export order.
FEATURE_TAGS = (
    "name", "name_en", "name_ar", "amenity", "leisure", "sport", "shop", "cuisine",
    "brand", "opening_hours", "phone", "website", "addr_street", "addr_housenumber",
    "addr_city", "addr_country", "addr_postcode", "check_date", "outdoor_seating",
    "wheelchair",
)


def _s(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType()) for n in names]


SCHEMAS: dict[str, T.StructType] = {
    "osm_features": T.StructType(
        [T.StructField("osmid", T.LongType()), T.StructField("element", T.StringType()),
         T.StructField("geometry", GEOM)] + _s(*FEATURE_TAGS)),
    "zones": T.StructType([
        T.StructField("zone_id", T.LongType()), *_s("zone_name", "zone_name_ar", "district"),
        T.StructField("geom", GEOM), T.StructField("area_km2", T.DoubleType())]),
    "light_pixels": T.StructType([
        T.StructField("pixel_id", T.LongType()), T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()), T.StructField("radiance", T.DoubleType()),
        T.StructField("cf_obs", T.IntegerType())]),
    "road_segments": T.StructType([
        T.StructField("segment_id", T.LongType()), T.StructField("way_id", T.LongType()),
        T.StructField("seq", T.IntegerType()), *_s("highway", "name"),
        *[T.StructField(c, T.DoubleType()) for c in ("lon1", "lat1", "lon2", "lat2")],
        *_s("oneway")]),
    "rent_raw": T.StructType([
        *_s("ad_id", "source_file"), T.StructField("row_no", T.LongType()),
        *_s("title", "rent_egp", "location", "area", "property_type"),
        T.StructField("scraped_at", T.TimestampType()), *_s("url")]),
    "directory_raw": T.StructType(_s(
        "web_scraper_order", "web_scraper_start_url", "listing_name", "address", "phone",
        "website", "source_file")),
    "census_raw": T.StructType(_s(
        "kism", "neighborhood", "estimated_population", "relative_urban_activity")),
    "place_lexicon": T.StructType([
        T.StructField("entry_no", T.IntegerType()), *_s("term", "replacement")]),
    "listing_pages": T.StructType([
        T.StructField("page_id", T.LongType()), *_s("url"),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()), *_s("html")]),
    "feed_messages": T.StructType([
        *_s("msg_key", "topic"), T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()), *_s("payload"),
        T.StructField("broker_ts", T.TimestampType())]),
    "weight_sets": T.StructType([
        *_s("scenario_id"), *[T.StructField(f"w{i}", T.DoubleType()) for i in range(1, 6)],
        *_s("label")]),
    "zone_outcomes": T.StructType([
        T.StructField("zone_id", T.LongType()), *_s("category", "period"),
        T.StructField("businesses_tracked", T.IntegerType()),
        T.StructField("success_index", T.DoubleType()),
        T.StructField("high_potential", T.IntegerType())]),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, declared: bool = True) -> DataFrame:
    """Read table ``name`` from folder ``root`` under its declared schema.

    With ``declared=False`` the file's own schema is used, which lets a caller
    see which tag columns an export really has.
    """
    reader = spark.read
    if declared and name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


class Tables:
    """Lazy access to the input tables of one folder: ``Tables(spark, root).zones``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]
