"""Structured Streaming jobs over the message feed.

Every job takes a streaming DataFrame with the feed's columns (msg_key,
topic, kafka_partition, kafka_offset, payload, broker_ts), from Kafka or a
file drop, and writes through ``foreachBatch``. Each micro-batch is written
to its own ``batch_id=N`` folder with overwrite, so a batch replayed after a
failure replaces its own output instead of adding to it; together with the
checkpoint this gives exactly-once sink content across stops and restarts.

Upserts (current place state) are stored as a log of per-batch updates; the
row from the newest batch wins for each key. Every tenth batch also stores a
snapshot of the whole state. A manifest row, written last, completes each
batch and names the snapshot to start from, so readers need that one and the
few batches after it, however long the stream has run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from siteselect.operators.lexicon import Lexicon
from siteselect.operators.spatial import ZoneIndex
from siteselect.plans.rent import clean_feed_listings
from siteselect.sources.feed import latest_place_state, parse_places, parse_rents

PLACE_STATE_COLUMNS = ("place_id", "name", "category", "lat", "lng", "rating",
                       "user_ratings_total", "business_status", "updated_at", "message_count")


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch to its own folder, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")


# Batches from one snapshot of the state to the next.
SNAPSHOT_EVERY = 10


def upsert_places(batch: DataFrame, table: str, batch_id: int) -> None:
    """Add a micro-batch of changed places to the state in ``table``.

    A batch that stopped halfway has no manifest row yet; replaying it
    replaces whatever it had written, its snapshot too.
    """
    spark = batch.sparkSession
    write_batch(batch, f"{table}/updates", batch_id)
    snapshot = _snapshot_at(spark, table, batch_id - 1) if batch_id else None
    if batch_id % SNAPSHOT_EVERY == SNAPSHOT_EVERY - 1:
        write_batch(_state(spark, table, snapshot, batch_id), f"{table}/snapshots", batch_id)
        snapshot = batch_id
    row = spark.range(0, 1, numPartitions=1).select(F.lit(snapshot).cast("long").alias("snapshot"))
    write_batch(row, f"{table}/manifest", batch_id)


def _snapshot_at(spark: SparkSession, table: str, batch_id: int) -> int | None:
    """The snapshot that the state after ``batch_id`` starts from."""
    return spark.read.parquet(f"{table}/manifest").where(F.col("batch_id") == batch_id).select("snapshot").first()[0]


def _state(spark: SparkSession, table: str, snapshot: int | None, batch_id: int) -> DataFrame:
    """For each place its newest row, from ``snapshot`` and the batches after it up to ``batch_id``."""
    rows = spark.read.parquet(f"{table}/updates").where(F.col("batch_id") <= batch_id)
    if snapshot is not None:
        stored = spark.read.parquet(f"{table}/snapshots/batch_id={snapshot}").withColumn("batch_id", F.lit(snapshot))
        rows = rows.where(F.col("batch_id") > snapshot).unionByName(stored)
    newest = Window.partitionBy("place_id").orderBy(F.desc("batch_id"))
    return rows.withColumn("_rn", F.row_number().over(newest)).where("_rn = 1").select(*PLACE_STATE_COLUMNS)


def read_log(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All rows written by ``write_batch`` under ``path`` (batch_id column dropped)."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema + ", batch_id bigint")
    return reader.parquet(path).drop("batch_id")


def _start(df: DataFrame, handler, checkpoint: str, name: str,
           available_now: bool = True) -> StreamingQuery:
    w = df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.queryName(name).start()


def place_ingest(stream: DataFrame, sink: str, quarantine: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Parse place messages and append typed records; invalid payloads go to quarantine."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        records, bad = parse_places(batch)
        write_batch(records, sink, batch_id)
        write_batch(bad, quarantine, batch_id)
    return _start(stream, handle, checkpoint, "place_ingest", available_now)


def rent_ingest(stream: DataFrame, lexicon: Lexicon, sink: str, quarantine: str,
                checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Parse rent messages, apply the rent cleaning and append priced adverts."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        records, bad = parse_rents(batch)
        write_batch(clean_feed_listings(records, lexicon), sink, batch_id)
        write_batch(bad, quarantine, batch_id)
    return _start(stream, handle, checkpoint, "rent_ingest", available_now)


def place_dedupe(stream: DataFrame, sink: str, checkpoint: str, delay: str = "1 hour",
                 available_now: bool = True) -> StreamingQuery:
    """Keep each (place_id, updated_at) once; updates later than ``delay`` may be dropped.

    State is bounded by the watermark: a key is forgotten once the event-time
    watermark passes it, and anything that old is dropped as late.
    """
    records = parse_places(stream)[0]
    deduped = (records.withWatermark("updated_at", delay)
               .dropDuplicatesWithinWatermark(["place_id", "updated_at"])
               .select("place_id", "updated_at", "name", "category", "lat", "lng", "rating",
                       "business_status"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, sink, batch_id)
    return _start(deduped, handle, checkpoint, "place_dedupe", available_now)


def place_state_updates(stream: DataFrame) -> DataFrame:
    """Running state per place: newest record wins, every valid record counted.

    The max over (updated_at, broker_ts, partition, offset) is an ordinary
    streaming aggregate: partial aggregation happens before the shuffle, so a
    place with a large share of the messages is reduced map-side, and the
    state store holds one row per place.
    """
    return latest_place_state(parse_places(stream)[0])


def place_state(stream: DataFrame, table: str, checkpoint: str,
                available_now: bool = True) -> StreamingQuery:
    """Upsert the current state of every place into ``table``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert_places(batch, table, batch_id)
    updates = place_state_updates(stream)
    w = (updates.writeStream.outputMode("update").foreachBatch(handle)
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.queryName("place_state").start()


def current_places(spark: SparkSession, table: str) -> DataFrame:
    """The current state of every place after the newest completed batch."""
    newest = spark.read.parquet(f"{table}/manifest").agg(F.max_by(F.struct("batch_id", "snapshot"), "batch_id").alias("m")).first()["m"]
    return _state(spark, table, newest["snapshot"], newest["batch_id"])


def zone_place_counts(state: DataFrame, index: ZoneIndex) -> DataFrame:
    """Operating places per zone and category from current place state."""
    s = state.where((F.col("business_status") == "OPERATIONAL") & F.col("lat").isNotNull()
                    & F.col("lng").isNotNull())
    s = index.assign(s.select("place_id", "category", F.col("lng").alias("lon"), "lat"))
    return (s.where(F.col("zone_id").isNotNull()).groupBy("zone_id", "category")
            .agg(F.count_distinct("place_id").alias("places")))


def zone_place_counts_stream(stream: DataFrame, index: ZoneIndex, table: str, serving: str,
                             checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep a serving table of operating places per zone and category current.

    Each micro-batch upserts the changed places into the state table, then
    rewrites the serving table from the current state, so a place that closes
    or moves leaves its old count.
    """
    spark = stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert_places(batch, table, batch_id)
        write_batch(zone_place_counts(current_places(spark, table), index), f"{serving}/counts", batch_id)
        write_batch(spark.range(0, 1, numPartitions=1), f"{serving}/versions", batch_id)
    updates = place_state_updates(stream)
    w = (updates.writeStream.outputMode("update").foreachBatch(handle)
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.queryName("zone_place_counts").start()


def latest_serving(spark: SparkSession, serving: str) -> DataFrame:
    """The newest complete version of the serving table; it may have no rows."""
    newest = spark.read.parquet(f"{serving}/versions").agg(F.max("batch_id")).first()[0]
    return spark.read.parquet(f"{serving}/counts/batch_id={newest}")
