import glob

from siteselect import jobs


def test_publish_extracts_and_rent(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    counts = jobs.publish_extracts(spark, root, scratch)
    assert counts["cafes"] == jobs.extract_cafes(spark, root).count()
    files = glob.glob(f"{scratch}/cafes/*.csv")
    assert len(files) == 1
    with open(files[0], "rb") as fh:
        assert fh.read(3) == b"\xef\xbb\xbf"
    path, profile = jobs.publish_clean_rent(spark, root, scratch)
    back = spark.read.parquet(path)
    assert back.count() == jobs.clean_rent_listings(spark, root).count()
    assert {r["column_name"] for r in profile.collect()} >= {"rent_egp", "location"}


def test_publish_place_feed(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    raw, bad = jobs.publish_place_feed(spark, root, scratch)
    assert spark.read.parquet(raw).count() == jobs.ingest_place_feed(spark, root).count()
    assert spark.read.parquet(bad).columns[:3] == ["topic", "kafka_partition", "kafka_offset"]
