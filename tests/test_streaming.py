import json
import time

from pyspark.sql import functions as F

from siteselect.operators.lexicon import Lexicon
from siteselect.operators.spatial import ZoneIndex
from siteselect.sources.feed import latest_place_state, parse_places
from siteselect.sources.tables import SCHEMAS
from siteselect.streaming import feed_streams as FS


def _messages():
    # Made-up feed: a hot place, a re-sent copy, a duplicate read, a late
    # update, a truncated payload and a rent advert.
    rows = []
    off = 0
    t0 = 1767225600

    def add(topic, payload, ts, key="k"):
        nonlocal off
        rows.append((key, topic, 0, off, payload, ts))
        off += 1

    for i in range(30):
        p = {"place_id": "hot", "name": "Hot Cafe", "types": ["cafe"], "lat": 31.2, "lng": 29.9,
             "rating": 4.0, "user_ratings_total": i, "business_status": "OPERATIONAL",
             "updated_at": time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime(t0 + i * 600))}
        add("places", json.dumps(p), t0 + i * 600 + 5, "hot")
    cold = {"place_id": "cold", "name": "Cold Gym", "types": ["gym"], "lat": None, "lng": 29.95,
            "rating": "4,3", "business_status": "CLOSED_TEMPORARILY",
            "updated_at": time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime(t0 + 100))}
    add("places", json.dumps(cold), t0 + 120, "cold")
    add("places", json.dumps(cold), t0 + 9000, "cold")
    late = dict(cold, updated_at=time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime(t0 + 50)), name="Old")
    add("places", json.dumps(late), t0 + 30000, "cold")
    add("places", '{"place_id": "broken", "name": "Tru', t0 + 200, "broken")
    add("rents", json.dumps({"ad_id": "A1", "rent": "12,500 ج.م", "location": "سموحة",
                             "area": "120 م²", "type": "shop", "posted_at": "2026-01-01T00:00:00Z"}),
        t0 + 300, "A1")
    add("rents", json.dumps({"ad_id": "A2", "rent": "اتصل", "location": None}), t0 + 400, "A2")
    rows.append(rows[5])
    return rows


def _feed(spark):
    df = spark.createDataFrame(_messages(), "msg_key string, topic string, kafka_partition int, "
                                            "kafka_offset long, payload string, ts long")
    return df.select("msg_key", "topic", "kafka_partition", "kafka_offset", "payload",
                     F.timestamp_seconds("ts").alias("broker_ts"))


def _drop(feed, landing, slices):
    ordered = sorted(feed.collect(), key=lambda r: (r["broker_ts"], r["kafka_offset"]))
    step = max(1, len(ordered) // slices)
    spark = feed.sparkSession
    for i in range(0, len(ordered), step):
        spark.createDataFrame(ordered[i:i + step], feed.schema).coalesce(1).write.mode(
            "append").parquet(landing)
        time.sleep(0.01)


def _stream(spark, landing):
    return (spark.readStream.schema(SCHEMAS["feed_messages"]).option("maxFilesPerTrigger", 1)
            .parquet(landing))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_place_ingest_equals_batch_across_restart(spark, scratch):
    feed = _feed(spark)
    half = feed.where("kafka_offset < 15")
    rest = feed.where("kafka_offset >= 15")
    _drop(half, f"{scratch}/landing", 3)
    q = FS.place_ingest(_stream(spark, f"{scratch}/landing"), f"{scratch}/out", f"{scratch}/bad",
                        f"{scratch}/ckpt")
    q.awaitTermination()
    _drop(rest, f"{scratch}/landing", 3)
    q = FS.place_ingest(_stream(spark, f"{scratch}/landing"), f"{scratch}/out", f"{scratch}/bad",
                        f"{scratch}/ckpt")
    q.awaitTermination()
    q = FS.place_ingest(_stream(spark, f"{scratch}/landing"), f"{scratch}/out", f"{scratch}/bad",
                        f"{scratch}/ckpt")
    q.awaitTermination()
    batch, bad = parse_places(feed)
    assert _rows(FS.read_log(spark, f"{scratch}/out")) == _rows(batch)
    assert FS.read_log(spark, f"{scratch}/bad").count() == bad.count() == 1


def test_place_state_and_dedupe(spark, scratch):
    feed = _feed(spark)
    _drop(feed, f"{scratch}/landing", 5)
    FS.place_state(_stream(spark, f"{scratch}/landing"), f"{scratch}/state",
                   f"{scratch}/ckpt1").awaitTermination()
    state = {r["place_id"]: r for r in FS.current_places(spark, f"{scratch}/state").collect()}
    want = {r["place_id"]: r for r in latest_place_state(parse_places(feed)[0]).collect()}
    assert state == want
    assert state["cold"]["name"] == "Cold Gym" and state["cold"]["message_count"] == 3
    assert state["cold"]["rating"] is None and state["hot"]["message_count"] == 31
    FS.place_dedupe(_stream(spark, f"{scratch}/landing"), f"{scratch}/dedupe",
                    f"{scratch}/ckpt2").awaitTermination()
    got = FS.read_log(spark, f"{scratch}/dedupe")
    keys = [(r["place_id"], r["updated_at"]) for r in got.collect()]
    assert len(keys) == len(set(keys))
    assert ("hot" in {k for k, _ in keys}) and len([k for k in keys if k[0] == "hot"]) == 30


def test_rent_ingest_cleans(spark, scratch):
    feed = _feed(spark)
    _drop(feed, f"{scratch}/landing", 2)
    lex = Lexicon.from_table(spark.createDataFrame([(1, "سموحة", "Smouha")],
                                                   "entry_no int, term string, replacement string"))
    FS.rent_ingest(_stream(spark, f"{scratch}/landing"), lex, f"{scratch}/rents", f"{scratch}/bad",
                   f"{scratch}/ckpt").awaitTermination()
    got = FS.read_log(spark, f"{scratch}/rents").collect()
    assert [(r["ad_id"], r["rent_egp"], r["location_en"]) for r in got] == [("A1", 12500, "Smouha")]


STATE = ("place_id string, name string, category string, lat double, lng double, rating double, "
         "user_ratings_total long, business_status string, updated_at timestamp, message_count long")


def _places(spark, **status):
    return spark.createDataFrame([(p, p, "cafe", 31.2, 29.9, None, 1, s, None, 1) for p, s in status.items()], STATE)


def test_state_starts_from_the_newest_snapshot(spark, scratch, monkeypatch):
    monkeypatch.setattr(FS, "SNAPSHOT_EVERY", 2)
    table, want = f"{scratch}/state", {}
    for n in range(5):
        changed = {f"p{n}": f"new {n}", "p0": f"seen {n}"}
        FS.upsert_places(_places(spark, **changed), table, n)
        want |= changed
        assert {r["place_id"]: r["business_status"] for r in FS.current_places(spark, table).collect()} == want
    FS.write_batch(_places(spark, p1="not read"), f"{table}/updates", 2)  # the newest snapshot is that of batch 3
    # A batch that stopped before its manifest row shows nothing, and is replaced when it runs again.
    FS.write_batch(_places(spark, p0="half"), f"{table}/updates", 5)
    FS.write_batch(_places(spark, p0="half"), f"{table}/snapshots", 5)
    assert {r["place_id"]: r["business_status"] for r in FS.current_places(spark, table).collect()} == want
    FS.upsert_places(_places(spark, p0="whole"), table, 5)
    assert {r["place_id"]: r["business_status"] for r in FS.current_places(spark, table).collect()} == want | {"p0": "whole"}


def test_last_place_closes(spark, scratch):
    # Made-up feed: the only cafe of the zone closes.
    ring = [(29.8, 31.1), (30.0, 31.1), (30.0, 31.3), (29.8, 31.3), (29.8, 31.1)]
    zones = spark.createDataFrame([(1, ("Polygon", [[ring]]))], "zone_id long, geom struct<kind:string, parts:array<array<array<struct<lon:double,lat:double>>>>>")
    index = ZoneIndex.build(zones)
    for n, status in enumerate(("OPERATIONAL", "CLOSED_PERMANENTLY")):
        place = {"place_id": "a", "name": "A", "types": ["cafe"], "lat": 31.2, "lng": 29.9, "business_status": status, "updated_at": f"2026-01-0{n + 1}T00:00:00Z"}
        feed = spark.createDataFrame([("a", "places", 0, n, json.dumps(place), 1767225600 + n)], "msg_key string, topic string, kafka_partition int, kafka_offset long, payload string, ts long")
        _drop(feed.withColumn("broker_ts", F.timestamp_seconds("ts")).drop("ts"), f"{scratch}/landing", 1)
        FS.zone_place_counts_stream(_stream(spark, f"{scratch}/landing"), index, f"{scratch}/state", f"{scratch}/serving", f"{scratch}/ckpt").awaitTermination()
        assert _rows(FS.latest_serving(spark, f"{scratch}/serving")) == [(1, "cafe", 1)][n:]
