import glob
import os
import tracemalloc

from siteselect.sources.files import read_csv_text, write_csv_bom, write_lake
from siteselect.sources.workbooks import export_workbooks, ingest_workbooks, read_first_sheet, workbook_bytes


def test_csv_bom_round_trip(spark, scratch):
    # Made-up rows: Arabic text, a comma, quotes, padding, empty and null.
    rows = [("مقهى النور", " 31.2 ", 'say "hi", ok'), ("", None, "x"), (None, "1", "  ")]
    df = spark.createDataFrame(rows, "name string, lat string, note string")
    path = f"{scratch}/out"
    n = write_csv_bom(df, path)
    assert n == 3
    files = glob.glob(f"{path}/*.csv")
    assert len(files) == 1
    with open(files[0], "rb") as fh:
        body = fh.read()
    assert body.startswith(b"\xef\xbb\xbfname,lat,note\n")
    # An empty string is written quoted, a null as nothing.
    assert b'\n"",,x\n' in body and b'"say ""hi"", ok"' in body
    back = read_csv_text(spark, path, ["name", "lat", "note"])
    assert back.columns == ["name", "lat", "note"]
    # Spark's CSV reader reads both empty forms as null.
    expected = [tuple(None if v == "" else v for v in r) for r in rows]
    assert sorted(map(tuple, back.collect()), key=str) == sorted(expected, key=str)


def test_workbook_round_trip_and_split(spark, scratch):
    rows = [(f"d{i % 2}", f"ad{i}", str(i * 10), "سموحة" if i % 3 else None) for i in range(25)]
    df = spark.createDataFrame(rows, "district string, ad string, rent string, location string")
    written = export_workbooks(df, "district", f"{scratch}/xlsx", max_rows=5).collect()
    assert sum(w["rows"] for w in written) == 25
    assert all(w["rows"] <= 5 for w in written)
    back = ingest_workbooks(spark, f"{scratch}/xlsx", ["district", "ad", "rent", "location"])
    assert sorted(map(tuple, back.drop("source_file", "sheet_row").collect()), key=str) == \
        sorted(rows, key=str)
    with open(written[0]["path"], "rb") as fh:
        sheet = read_first_sheet(fh.read())
    assert sheet[0] == ["district", "ad", "rent", "location"]


def test_workbook_rows_are_not_held(spark):
    def rows():
        for i in range(20_000):
            yield [f"{i:0500d}"]

    tracemalloc.start()
    content = workbook_bytes(["a"], rows())
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 5_000_000  # the texts alone are 10 MB
    assert [r[0] for r in read_first_sheet(content)[1:]] == [r[0] for r in rows()]


def test_workbooks_keep_null_and_similar_groups(spark, scratch):
    rows = [("x y", "1"), ("x_y", "2"), (None, "3"), ("none", "4"), ("x y", "1")]
    df = spark.createDataFrame(rows, "district string, ad string")
    written = export_workbooks(df, "district", f"{scratch}/xlsx", max_rows=10).collect()
    assert len({w["path"] for w in written}) == 4
    back = ingest_workbooks(spark, f"{scratch}/xlsx", ["district", "ad"]).drop("source_file", "sheet_row")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_lake_rerun_replaces_only_its_partitions(spark, scratch):
    a = spark.createDataFrame([("f1", 1), ("f2", 2)], "source_file string, v int")
    write_lake(a, scratch, "processed", ["source_file"])
    b = spark.createDataFrame([("f2", 20), ("f2", 21)], "source_file string, v int")
    path = write_lake(b, scratch, "processed", ["source_file"])
    got = sorted(tuple(r) for r in spark.read.parquet(path).select("source_file", "v").collect())
    assert got == [("f1", 1), ("f2", 20), ("f2", 21)]
    assert os.path.isdir(f"{path}/source_file=f1")
