"""Single rules on small tables with results worked out by hand."""

from siteselect.operators.stats import exact_median
from siteselect.plans.directory import normalize_directory
from siteselect.sources.feed import with_payload


def test_payload_is_one_complete_object(spark):
    cases = [('{"place_id": "a"}', True), ('{"place_id": "a"} rest', False), ('{"place_id": "a"}, {"place_id": "b"}', False),
             ('{"place_id": "a"}],[1', False), ('{"place_id": 1}', False), ('["a"]', False), ("", False), (None, False)]
    df = spark.createDataFrame([(p,) for p, _ in cases], "payload string")
    assert [r["_valid"] for r in with_payload(df, "place_id").collect()] == [v for _, v in cases]


def test_median_of_large_values(spark):
    big = 5 * 10**18
    df = spark.createDataFrame([("z", big), ("z", big)], "k string, v long")
    assert exact_median(df, ["k"], "v", "m").first()["m"] == float(big)


def test_directory_names_have_single_spaces(spark):
    row = ("A\t-\u00a0B  C ", "x", "035123241", "f", "u")  # an invented listing
    df = spark.createDataFrame([row], "listing_name string, address string, phone string, source_file string, web_scraper_start_url string")
    assert normalize_directory(df).first()["name"] == "A - B C"
