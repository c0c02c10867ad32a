"""Typed records from stored message-bus payloads (places and rent adverts).

Payloads are parsed once into Spark's VARIANT type. A payload is a valid
record only when it is one complete JSON object whose id field is a JSON
string; every other field is taken only when its JSON type is the expected
one, so a rating written as the text "4,3" is null rather than mis-read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PLACE_COLUMNS = ("msg_key", "kafka_partition", "kafka_offset", "broker_ts", "place_id", "name",
                 "types", "category", "lat", "lng", "rating", "user_ratings_total",
                 "price_level", "business_status", "updated_at")

_INTEGER = "^(TINYINT|SMALLINT|INT|BIGINT)$"
_NUMBER = "^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def _json_type(v: str, path: str) -> Column:
    return F.expr(f"schema_of_variant(variant_get({v}, '{path}'))")


def _string(v: str, path: str) -> Column:
    return F.when(_json_type(v, path) == "STRING",
                  F.expr(f"variant_get({v}, '{path}', 'string')"))


def _number(v: str, path: str, to: str = "double") -> Column:
    return F.when(_json_type(v, path).rlike(_NUMBER),
                  F.expr(f"try_variant_get({v}, '{path}', '{to}')"))


def _integer(v: str, path: str, to: str) -> Column:
    return F.when(_json_type(v, path).rlike(_INTEGER),
                  F.expr(f"try_variant_get({v}, '{path}', '{to}')"))


def _text(v: str, path: str) -> Column:
    """A scalar field as text whatever its JSON type; null when absent or null."""
    return F.expr(f"try_variant_get({v}, '{path}', 'string')")


def with_payload(messages: DataFrame, id_field: Column | str) -> DataFrame:
    """Add ``_v`` (the parsed payload) and ``_valid`` (one JSON object with a string id).

    ``id_field`` is the id's JSON path, or a column choosing the path per row.
    """
    # The parser ignores what follows a value. Between brackets and before an end mark, such a rest
    # breaks the array or moves the mark.
    def payload(held: Column) -> Column:
        alone = F.try_variant_get(held, "$[1]", "boolean") & F.try_variant_get(held, "$[2]", "variant").isNull()
        return F.when(alone, F.try_variant_get(held, "$[0]", "variant"))

    parsed = F.array(F.expr("try_parse_json(concat('[', payload, ',true]'))"))
    # Exploding it keeps the filters and fields that use the payload from parsing it again.
    m = messages.select("*", F.explode(F.transform(parsed, payload)).alias("_v"))
    obj = F.expr("schema_of_variant(_v)").startswith("OBJECT")
    if isinstance(id_field, str):
        has_id = _json_type("_v", f"$.{id_field}") == "STRING"
    else:
        has_id = id_field
    return m.withColumn("_valid", F.coalesce(obj & has_id, F.lit(False)))


def place_id_is_string() -> Column:
    return _json_type("_v", "$.place_id") == "STRING"


def ad_id_is_string() -> Column:
    return _json_type("_v", "$.ad_id") == "STRING"


def topic_id_is_string() -> Column:
    """The id rule of each topic: place_id for places, ad_id for rents."""
    return (F.when(F.col("topic") == "places", place_id_is_string())
            .when(F.col("topic") == "rents", ad_id_is_string())
            .otherwise(F.lit(False)))


def place_fields() -> list[Column]:
    types = F.expr("try_variant_get(_v, '$.types', 'array<string>')")
    return [
        _string("_v", "$.place_id").alias("place_id"),
        _string("_v", "$.name").alias("name"),
        types.alias("types"),
        F.get(types, 0).alias("category"),
        _number("_v", "$.lat").alias("lat"),
        _number("_v", "$.lng").alias("lng"),
        _number("_v", "$.rating").alias("rating"),
        _integer("_v", "$.user_ratings_total", "bigint").alias("user_ratings_total"),
        _integer("_v", "$.price_level", "int").alias("price_level"),
        _string("_v", "$.business_status").alias("business_status"),
        _string("_v", "$.updated_at").try_cast("timestamp").alias("updated_at"),
    ]


def parse_places(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split place messages into typed records and the quarantine of invalid payloads."""
    m = with_payload(messages.where(F.col("topic") == "places"), "place_id")
    records = m.where("_valid").select(
        "msg_key", "kafka_partition", "kafka_offset", "broker_ts", *place_fields())
    quarantine = m.where(~F.col("_valid")).select(
        "topic", "kafka_partition", "kafka_offset", "msg_key", "payload", "broker_ts")
    return records, quarantine


def rent_fields() -> list[Column]:
    return [
        _string("_v", "$.ad_id").alias("ad_id"),
        _text("_v", "$.rent").alias("rent"),
        _string("_v", "$.location").alias("location"),
        _text("_v", "$.area").alias("area"),
        _text("_v", "$.type").alias("property_type"),
        _string("_v", "$.posted_at").try_cast("timestamp").alias("posted_at"),
    ]


def parse_rents(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rent messages into raw advert fields and the quarantine."""
    m = with_payload(messages.where(F.col("topic") == "rents"), "ad_id")
    records = m.where("_valid").select(
        "kafka_partition", "kafka_offset", "broker_ts", *rent_fields())
    quarantine = m.where(~F.col("_valid")).select(
        "topic", "kafka_partition", "kafka_offset", "msg_key", "payload", "broker_ts")
    return records, quarantine


def event_time() -> Column:
    """Event time of a parsed payload: updated_at for places, posted_at for rents."""
    return (F.when(F.col("topic") == "places", _string("_v", "$.updated_at"))
            .when(F.col("topic") == "rents", _string("_v", "$.posted_at"))
            ).try_cast("timestamp")


def latest_place_state(records: DataFrame) -> DataFrame:
    """Current state of every place: its record with the greatest updated_at.

    Ties go to the latest broker_ts, then the greatest (partition, offset).
    The winning record is taken whole. The max over a struct is a partial
    aggregate, so a place with a large share of all messages is reduced
    map-side before the shuffle.
    """
    order = F.struct(F.col("updated_at"), F.col("broker_ts"), F.col("kafka_partition"),
                     F.col("kafka_offset"))
    rec = F.struct(order.alias("o"), *[F.col(c) for c in (
        "name", "category", "lat", "lng", "rating", "user_ratings_total", "business_status",
        "updated_at")])
    return (records.groupBy("place_id")
            .agg(F.max(rec).alias("_r"), F.count("*").alias("message_count"))
            .select("place_id", "_r.name", "_r.category", "_r.lat", "_r.lng", "_r.rating",
                    "_r.user_ratings_total", "_r.business_status", "_r.updated_at",
                    "message_count"))
