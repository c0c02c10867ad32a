"""Message-feed jobs: typed place records, feed health and feed-derived points."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siteselect.operators.spatial import ZoneIndex
from siteselect.plans.features import CATEGORIES
from siteselect.session import stored
from siteselect.sources.feed import (
    event_time, latest_place_state, parse_places, topic_id_is_string, with_payload)

FEED_KEY = ("msg_key", "topic", "kafka_partition", "kafka_offset", "payload", "broker_ts")


def ingest_place_feed(messages: DataFrame) -> DataFrame:
    """One typed record per valid place message, repeats included."""
    return parse_places(messages)[0]


def feed_health(messages: DataFrame, late_after: str = "1 hour") -> DataFrame:
    """Per-topic counts of invalid payloads, late messages, re-sent copies and duplicate reads.

    Rows are first collapsed over all six columns (a duplicate read is the
    same stored row twice), which reduces map-side; the counts of distinct
    keys and of distinct (key, payload) pairs are then taken from that much
    smaller table.
    """
    m = with_payload(messages, topic_id_is_string())
    late = F.col("_valid") & (event_time() < F.col("broker_ts") - F.expr(f"INTERVAL {late_after}"))
    rows = (m.groupBy(*FEED_KEY)
            .agg(F.count("*").alias("_c"), F.first("_valid").alias("_valid"),
                 F.first(F.coalesce(late, F.lit(False))).alias("_late")))
    rows = rows.cache()
    per_topic = rows.groupBy("topic").agg(
        F.sum("_c").alias("messages"),
        F.sum(F.when(~F.col("_valid"), F.col("_c")).otherwise(0)).alias("invalid"),
        F.sum(F.when(F.col("_late"), F.col("_c")).otherwise(0)).alias("late"),
        (F.sum("_c") - F.count("*")).alias("duplicate_reads"),
        F.sum(F.when(F.col("_valid"), F.col("_c")).otherwise(0)).alias("_vrows"),
        F.count_if("_valid").alias("_vdistinct"))
    pairs = (rows.where("_valid").select("topic", "msg_key", "payload").distinct()
             .groupBy("topic").agg(F.count("*").alias("_vpairs")))
    keys = (rows.select("topic", "msg_key").distinct()
            .groupBy("topic").agg(F.count("*").alias("keys")))
    out = per_topic.join(pairs, "topic", "left").join(keys, "topic", "left")
    vdup = F.col("_vrows") - F.col("_vdistinct")
    resent = F.col("_vrows") - F.coalesce(F.col("_vpairs"), F.lit(0)) - vdup
    return out.select("topic", F.col("messages").cast("bigint"), F.col("invalid").cast("bigint"),
                      F.col("late").cast("bigint"), F.col("duplicate_reads").cast("bigint"),
                      resent.cast("bigint").alias("resent"), F.col("keys").cast("bigint"))


def feed_pois(messages: DataFrame, index: ZoneIndex, categories=CATEGORIES) -> DataFrame:
    """Business points from the feed: each place's latest state, located in a zone."""
    state = latest_place_state(ingest_place_feed(messages))
    s = state.where(F.col("lat").isNotNull() & F.col("lng").isNotNull()
                    & F.col("category").isin(*categories))
    s = index.assign(s.select("place_id", "name", "category", F.col("lng").alias("lon"), "lat"))
    return s.where(F.col("zone_id").isNotNull()).select(
        F.lit("places").alias("source"), F.col("place_id").alias("source_id"), "category",
        "name", "lon", "lat", "zone_id")


def approx_distinct_places_by_zone(messages: DataFrame, index: ZoneIndex,
                                   rsd: float = 0.01) -> DataFrame:
    """Approximate distinct places per zone from a HyperLogLog++ sketch."""
    r = ingest_place_feed(messages).where(F.col("lat").isNotNull() & F.col("lng").isNotNull())
    r = index.assign(r.select("place_id", F.col("lng").alias("lon"), "lat"))
    return (r.where(F.col("zone_id").isNotNull()).groupBy("zone_id")
            .agg(F.approx_count_distinct("place_id", rsd).alias("approx_places")))


def business_turnover(records: DataFrame, index: ZoneIndex, categories=CATEGORIES) -> DataFrame:
    """Operating businesses per zone, category and month, with those gained and lost since the month before.

    ``records`` are typed place records; months are those in which one was updated. A place's state at the
    end of a month is its newest record until then, and its position the newest one known. Records are
    first reduced to one row per place and month, so a place with very many messages is no burden. Only
    changes of state are counted; adding them up over the months gives the operating businesses. A zone and
    category without businesses gives a row only in the month that it lost the last one.
    """
    order = F.struct("updated_at", "broker_ts", "kafka_partition", "kafka_offset").alias("o")
    located = F.col("lat").isNotNull() & F.col("lng").isNotNull()
    monthly = stored(
        records.where("updated_at is not null").groupBy("place_id", F.trunc("updated_at", "month").alias("month"))
        .agg(F.max(F.struct(order, "category", "business_status")).alias("r"),
             F.max(F.when(located, F.struct(order, "lat", "lng"))).alias("at")), "monthly-states")
    months = monthly.agg(F.array_sort(F.collect_set("month")).alias("m")).select("m").scalar()
    by_month = Window.partitionBy("place_id").orderBy("month")
    placed = monthly.withColumn("at", F.last("at", ignorenulls=True).over(by_month)).select(
        "place_id", "month", "r.category", "r.business_status", F.col("at.lng").alias("lon"), "at.lat")
    runs = (F.col("business_status") == "OPERATIONAL") & F.col("category").isin(*categories) & F.col("zone_id").isNotNull()
    states = index.assign(placed).select("place_id", "month", F.when(runs, F.struct("zone_id", "category")).alias("now"))
    change = states.withColumn("before", F.lag("now").over(by_month)).where(~F.col("now").eqNullSafe(F.col("before")))
    counted = (change.select("month", F.explode(F.array(F.struct(F.col("now").alias("s"), F.lit(1).alias("g"), F.lit(0).alias("l")),
                                                        F.struct(F.col("before").alias("s"), F.lit(0).alias("g"), F.lit(1).alias("l")))).alias("c"))
               .where("c.s is not null").groupBy("c.s.zone_id", "c.s.category", "month")
               .agg(F.sum("c.g").alias("g"), F.sum("c.l").alias("l")))
    every = counted.select("zone_id", "category").distinct().withColumn("month", F.explode(months))
    so_far = Window.partitionBy("zone_id", "category").orderBy("month")
    gained, lost = (F.coalesce(c, F.lit(0)) for c in ("g", "l"))
    later = F.col("month") > F.get(months, 0)
    return (every.join(counted, ["zone_id", "category", "month"], "left")
            .select("zone_id", "category", "month", F.sum(gained - lost).over(so_far).alias("operating"),
                    F.when(later, gained).alias("gained"), F.when(later, lost).alias("lost"))
            .where("operating > 0 or lost > 0"))
