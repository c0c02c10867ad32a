"""Web archives in Zstandard-compressed WARC files.

An archive begins with a skippable frame that holds a dictionary; each record then is one frame
compressed with it. Pages share much markup, so the dictionary is what makes small records small,
and one frame a record lets a reader start at any of them.

Pages with equal payloads are stored once: the one with the smallest id is a ``response``, the
others are ``revisit`` records that name it.

Archives are written by the tasks that hold the pages, straight to shared storage. Every attempt
writes files of its own, and a table lists those of the attempts that succeeded, so a task that ran
twice leaves no record twice.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteselect.session import run_dir, stored

# The skippable frame that carries the dictionary, and the frame of a compressed dictionary.
DICTIONARY_FRAME = 0x184D2A5D
ZSTD_MAGIC = b"\x28\xb5\x2f\xfd"
# Bytes of records after which a task begins a new archive, and those read at once.
ARCHIVE_BYTES = 256 << 20
READ_BYTES = 1 << 20
# Characters of a page that the dictionary may learn from.
SAMPLE_CHARS = 16_384
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


class ArchiveError(ValueError):
    """An archive breaks the format."""


@dataclass(frozen=True)
class Record:
    """One record: its headers by lower-case name, and its block."""

    headers: dict[str, str]
    block: bytes

    @property
    def http(self) -> tuple[dict[str, str], bytes]:
        """The HTTP headers and the payload."""
        head, _, payload = self.block.partition(b"\r\n\r\n")
        return _headers(head.split(b"\r\n")[1:]), payload


def digest(payload: bytes) -> str:
    """The SHA-1 of a payload in base 32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _headers(lines: list[bytes]) -> dict[str, str]:
    out = {}
    for line in lines:
        name, colon, value = line.decode("utf-8", "replace").partition(":")
        if not colon:
            raise ArchiveError(f"header without a colon: {name[:80]}")
        out[name.strip().lower()] = value.strip()
    return out


def encode(record_id: str, url: str, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """A WARC record with an HTTP response; a revisit leaves the payload out but keeps its length."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{record_id}>", f"WARC-Date: {date}",
            f"WARC-Target-URI: {' '.join(url.split())}", f"WARC-Payload-Digest: sha1:{digest(payload)}"]
    if refers_to:
        head += [f"WARC-Profile: {REVISIT}", f"WARC-Refers-To: <{refers_to}>"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def decode(data: bytes) -> Record:
    """The record in one decompressed frame; an ``ArchiveError`` if its headers or lengths are wrong."""
    head, gap, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.split(b"\r\n")
    if not gap or version not in (b"WARC/1.0", b"WARC/1.1"):
        raise ArchiveError(f"not a record: {version[:40]!r}")
    headers = _headers(lines)
    if missing := {"warc-type", "warc-record-id", "warc-date", "content-length"} - set(headers):
        raise ArchiveError(f"missing headers: {sorted(missing)}")
    if not headers["content-length"].isdigit() or len(rest) != int(headers["content-length"]) + 4 or rest[-4:] != b"\r\n\r\n":
        raise ArchiveError(f"length {headers['content-length']} does not fit a block of {len(rest) - 4} bytes")
    record = Record(headers, rest[:-4])
    if headers["warc-type"] == "response":
        http, payload = record.http
        if http.get("content-length") != str(len(payload)):
            raise ArchiveError("the payload's length differs from its header")
        if headers.get("warc-payload-digest", f"sha1:{digest(payload)}") != f"sha1:{digest(payload)}":
            raise ArchiveError("the payload's digest differs from its header")
    return record


def read_records(source: pa.NativeFile) -> Iterator[Record]:
    """Records of an open archive, one frame at a time."""
    head = source.read(8)
    magic, size = struct.unpack("<II", head) if len(head) == 8 else (0, 0)
    if magic != DICTIONARY_FRAME:
        raise ArchiveError("the archive does not begin with a dictionary")
    raw = source.read(size)
    if len(raw) != size:
        raise ArchiveError("the dictionary is cut off")
    if raw[:4] == ZSTD_MAGIC:
        raw = zstandard.ZstdDecompressor().decompressobj().decompress(raw)
    unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(raw))
    left = source.read(READ_BYTES)
    while left:
        frame, parts = unpack.decompressobj(), []
        while True:
            parts.append(frame.decompress(left))
            if frame.eof:
                left = frame.unused_data or source.read(READ_BYTES)
                break
            left = source.read(READ_BYTES)
            if not left:
                raise ArchiveError("the last record is cut off")
        yield decode(b"".join(parts))


def train_dictionary(pages: DataFrame, *, samples: int = 400, size: int = 32_768) -> bytes:
    """A dictionary from a bounded sample of pages; empty if there are too few to learn from."""
    texts = [r[0].encode("utf-8", "replace") for r in pages.where("length(html) > 0").select(F.substring("html", 1, SAMPLE_CHARS)).limit(samples).collect()]
    try:
        return zstandard.train_dictionary(size, texts).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def with_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """``page_id``, ``url``, ``html`` and ``refers_to``: the page that holds the same payload.

    Rows that repeat the smallest id are responses too. A page without an id never is referred to
    while another has one.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), html.alias("html"), F.sha1(html.cast("binary")).alias("same"))
    shared = (rows.where(F.octet_length("html") >= min_bytes).groupBy("same").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
              .where("n > 1 and first is not null").select("same", "first"))
    later = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    return rows.join(shared, "same", "left").select("page_id", "url", "html", F.when(later, F.col("first")).alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, *, min_bytes: int = 0, date: str = "2026-01-01T00:00:00Z", dictionary: bytes | None = None) -> DataFrame:
    """Write pages (``page_id``, ``url``, ``html``) as archives under ``folder``; returns ``path`` and ``records``.

    Null html is an empty payload. Payloads of at least ``min_bytes`` are stored once.
    """
    raw = train_dictionary(pages) if dictionary is None else dictionary

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        pack = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(raw))
        out, name, written, records = None, "", 0, 0
        done: list[tuple[str, int]] = []
        for batch in batches:
            for page, url, html, first in zip(*(batch[c].to_pylist() for c in ("page_id", "url", "html", "refers_to")), strict=True):
                if out is None:
                    name, written, records = f"{uuid.uuid4().hex}.warc.zst", 0, 0
                    out = files.open_output_stream(f"{root}/{name}", compression=None)
                    out.write(struct.pack("<II", DICTIONARY_FRAME, len(raw)) + raw)
                refers = None if first is None else f"urn:page:{first}"
                frame = pack.compress(encode(f"urn:page:{'' if page is None else page}", url, html.encode("utf-8", "replace"), refers, date))
                out.write(frame)
                written, records = written + len(frame), records + 1
                if written >= ARCHIVE_BYTES:
                    out.close()
                    done.append((name, records))
                    out = None
        if out is not None:
            out.close()
            done.append((name, records))
        yield pa.RecordBatch.from_pydict({"path": pa.array([f"{folder}/{n}" for n, _ in done], pa.string()), "records": pa.array([r for _, r in done], pa.int64())})

    return stored(with_revisits(pages, min_bytes).mapInArrow(write, "path string, records long"), "archive-list")


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of the archives at ``path``: ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to``.

    Each archive has a task of its own. A broken one fails the read with what is wrong in it.
    """
    names = [c.split()[0] for c in READ.split(", ")]

    def page(value: str | None) -> int | None:
        number = (value or "").strip("<>").removeprefix("urn:page:")
        return int(number) if number else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                files, at = fs.FileSystem.from_uri(path)
                rows: list[tuple] = []
                with files.open_input_stream(at, compression=None) as source:
                    for record in read_records(source):
                        head = record.headers
                        rows.append((page(head["warc-record-id"]), int(record.http[0].get("content-length", 0)), head.get("warc-payload-digest", "").removeprefix("sha1:"),
                                     head["warc-type"], page(head.get("warc-refers-to"))))
                        if len(rows) == 10_000:
                            yield _batch(rows, names)
                            rows = []
                yield _batch(rows, names)

    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(read, READ)


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(kinds)], names)


def archive(pages: DataFrame) -> DataFrame:
    """Write the pages to new archives in the shared folder and read them back."""
    folder = f"{run_dir(pages.sparkSession, 'archives')}/warc"
    return read_archives(write_archives(pages, folder if "://" in folder else f"file://{folder.removeprefix('file:')}"))
