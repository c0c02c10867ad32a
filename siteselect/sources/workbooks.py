"""Excel workbooks (XLSX) in and out, as Spark jobs.

Reading: ``binaryFile`` lists the workbooks and ``mapInPandas`` opens each one
in a Python worker (an XLSX file is a zip of XML parts), taking the first
sheet with its first row as the header. Every cell comes out as text.

Writing: rows are grouped into workbooks of bounded size and each group is
written by ``applyInPandas`` straight to the target folder, so one large
district is split over several workbooks and never lands in one task whole.
Only plain cell values are handled (strings, numbers, booleans); styles,
formulas and dates stay out of scope.
"""

from __future__ import annotations

import io
import os
import re
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain
from xml.etree import ElementTree as ET
from xml.sax.saxutils import escape

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from siteselect.session import materialize

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
# Excel's hard limit of rows on one sheet, header included.
SHEET_ROWS = 1_048_576


def _col_index(ref: str) -> int:
    n = 0
    for ch in re.match(r"[A-Z]+", ref).group(0):
        n = n * 26 + ord(ch) - 64
    return n - 1


def _col_name(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{{{_NS['m']}}}t"))


def read_first_sheet(content: bytes) -> list[list[str | None]]:
    """All rows of the first sheet of an XLSX file, cells as text (None when empty)."""
    z = zipfile.ZipFile(io.BytesIO(content))
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    first = wb.find("m:sheets/m:sheet", _NS)
    rid = first.get(f"{{{_NS['r']}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.findall("p:Relationship", _NS) if r.get("Id") == rid)
    target = target.lstrip("/")
    sheet_path = target if target.startswith("xl/") else f"xl/{target}"
    shared: list[str] = []
    if "xl/sharedStrings.xml" in z.namelist():
        sst = ET.fromstring(z.read("xl/sharedStrings.xml"))
        shared = [_text(si) for si in sst.findall("m:si", _NS)]
    sheet = ET.fromstring(z.read(sheet_path))
    rows: list[list[str | None]] = []
    for row in sheet.iter(f"{{{_NS['m']}}}row"):
        r_index = int(row.get("r", len(rows) + 1)) - 1
        while len(rows) < r_index:
            rows.append([])
        cells: list[str | None] = []
        for i, c in enumerate(row.findall("m:c", _NS)):
            ref = c.get("r")
            j = _col_index(ref) if ref else i
            t = c.get("t")
            v = c.find("m:v", _NS)
            if t == "inlineStr":
                val = _text(c.find("m:is", _NS))
            elif t == "s" and v is not None:
                val = shared[int(v.text)]
            elif t == "b" and v is not None:
                val = "TRUE" if v.text == "1" else "FALSE"
            else:
                val = v.text if v is not None else None
            while len(cells) < j:
                cells.append(None)
            cells.append(val)
        rows.append(cells)
    return rows


def ingest_workbooks(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Rows of the first sheet of every workbook under ``path`` as text.

    The first row is the header; cells under a header in ``columns`` fill
    that column, other cells are dropped and missing ones are null.
    ``source_file`` is the workbook's file name and ``sheet_row`` the 1-based
    data row under the header.
    """
    wanted = [c for c in columns if c not in ("source_file", "sheet_row")]
    schema = T.StructType([T.StructField("source_file", T.StringType()),
                           T.StructField("sheet_row", T.LongType())]
                          + [T.StructField(c, T.StringType()) for c in wanted])

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for p, content in zip(b["path"], b["content"]):
                rows = read_first_sheet(bytes(content))
                if not rows:
                    continue
                header = [h if h is not None else "" for h in rows[0]]
                pos = {h: i for i, h in enumerate(header)}
                out = []
                for n, r in enumerate(rows[1:], start=1):
                    rec = {"source_file": os.path.basename(p), "sheet_row": n}
                    for c in wanted:
                        i = pos.get(c)
                        rec[c] = r[i] if i is not None and i < len(r) else None
                    out.append(rec)
                if out:
                    yield pd.DataFrame(out, columns=schema.fieldNames())

    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
             .load(path).select("path", "content"))
    return files.mapInPandas(parse, schema)


def workbook_bytes(header: list[str], rows: Iterable[Sequence[object]]) -> bytes:
    """A minimal XLSX file with one sheet of inline-string cells.

    Each row is compressed as it comes, so ``rows`` may be more than memory holds.
    """
    def cell(ref: str, v: object) -> str:
        if v is None or (isinstance(v, float) and pd.isna(v)):
            return ""
        if isinstance(v, bool):
            return f'<c r="{ref}" t="b"><v>{int(v)}</v></c>'
        if isinstance(v, (int, float)):
            return f'<c r="{ref}"><v>{v}</v></c>'
        return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(str(v))}</t></is></c>'

    parts = {
        "[Content_Types].xml": (
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
            '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
            '<Default Extension="xml" ContentType="application/xml"/>'
            '<Override PartName="/xl/workbook.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
            '<Override PartName="/xl/worksheets/sheet1.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
            '</Types>'),
        "_rels/.rels": (
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            f'<Relationships xmlns="{_NS["p"]}">'
            '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" Target="xl/workbook.xml"/>'
            '</Relationships>'),
        "xl/workbook.xml": (
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            f'<workbook xmlns="{_NS["m"]}" xmlns:r="{_NS["r"]}">'
            '<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>'),
        "xl/_rels/workbook.xml.rels": (
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            f'<Relationships xmlns="{_NS["p"]}">'
            '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" Target="worksheets/sheet1.xml"/>'
            '</Relationships>'),
    }
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for name, text in parts.items():
            z.writestr(name, text)
        with z.open("xl/worksheets/sheet1.xml", "w", force_zip64=True) as sheet:
            sheet.write(b'<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                        + f'<worksheet xmlns="{_NS["m"]}"><sheetData>'.encode())
            for i, r in enumerate(chain([header], rows), start=1):
                cells = "".join(cell(f"{_col_name(j)}{i}", v) for j, v in enumerate(r))
                sheet.write(f'<row r="{i}">{cells}</row>'.encode())
            sheet.write(b"</sheetData></worksheet>")
    return buf.getvalue()


def export_workbooks(df: DataFrame, by: str, folder: str, max_rows: int = 100_000,
                     name_prefix: str = "") -> DataFrame:
    """Write ``df`` as workbooks grouped by column ``by``, at most ``max_rows`` rows each.

    A large group is first dealt out by chance into as many heaps as it needs workbooks, then each
    heap is numbered and cut, so no task holds a whole group and no workbook is over the limit.
    Rows with a null group form a group of their own. Files are named by the group and a checksum
    of it, since different groups can look alike once signs are left out. The workbooks are written
    when this is called. Returns one row per workbook: (group, part, path, rows).
    """
    max_rows = min(max_rows, SHEET_ROWS - 1)
    cols = [c for c in df.columns]
    counts = df.groupBy(by).agg(F.count("*").alias("_cnt")).select(F.col(by).alias("_by"), "_cnt")
    keyed = df.join(counts, F.col(by).eqNullSafe(F.col("_by")))
    heaps = F.ceil(F.col("_cnt") / F.lit(max_rows))
    keyed = keyed.withColumn("_heap", F.pmod(F.xxhash64(F.monotonically_increasing_id()), heaps).cast("int"))
    group = F.col(by).cast("string")
    keyed = materialize(keyed.withColumn("_key", F.when(group.isNull(), F.lit("none")).otherwise(F.hex(F.crc32(group.cast("binary")))))
                        .withColumn("_group", group))
    place = F.row_number().over(Window.partitionBy("_key", "_group", "_heap").orderBy(F.xxhash64(*cols)))
    keyed = keyed.withColumn("_cut", F.floor((place - 1) / max_rows).cast("int"))
    out_schema = "group string, part int, path string, rows bigint"
    root = folder.rstrip("/")
    root = root if "://" in root else f"file://{root.removeprefix('file:')}"

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = next(batches)
        group, key, heap, cut = (first[c].iloc[0] for c in ("_group", "_key", "_heap", "_cut"))
        # Readers skip files whose names begin with an underscore or a dot.
        safe = re.sub(r"[^\w.-]+", "_", group or "", flags=re.UNICODE).strip("_.") or "unnamed"
        target = f"{name_prefix}{safe}_{key}_part{heap:04d}-{cut}.xlsx"
        written = 0

        def rows() -> Iterator[list[object]]:
            nonlocal written
            for batch in chain([first], batches):
                written += len(batch)
                yield from batch[cols].astype(object).where(batch[cols].notna(), None).values.tolist()

        files, at = fs.FileSystem.from_uri(root)
        files.create_dir(at, recursive=True)
        with files.open_output_stream(f"{at}/{target}") as out:
            out.write(workbook_bytes(cols, rows()))
        yield pd.DataFrame([{"group": group, "part": heap, "path": f"{folder.rstrip('/')}/{target}", "rows": written}])

    return materialize(keyed.groupBy("_key", "_group", "_heap", "_cut").applyInPandas(write, out_schema))
