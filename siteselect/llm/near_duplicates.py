"""Near-duplicate documents by SimHash.

A fingerprint has one bit for each bit that is set in more than half of a document's shingle
hashes. Documents whose fingerprints differ in few bits are near copies, and so is what they
reach through others.

Fingerprints that differ in at most ``k`` bits differ in at most ``k`` of their eight bytes. An
inverted index over byte positions finds such pairs: every posting leaves out ``k + 1`` positions
and lists the fingerprints that agree in all others, and the postings are chosen so that any ``k``
positions are left out together by one of them. For each pair in a list the shared bytes are
tallied; pairs with fewer than ``8 - k`` are dropped, and the bits of the rest are counted.

A list can grow long when thousands of copies differ slightly. Pairing it up would take a square
of its length, so fingerprints of long lists are linked through shared neighbours instead: two of
them differ in at most two bits exactly when some value is within one bit of both.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteselect.llm.columns import id_text, utf8
from siteselect.operators.graph import components
from siteselect.session import stored

SEED = 42
# Shingles whose bits are counted at once, which bounds the memory of a long text.
BLOCK = 1 << 16
# Lists up to this length are paired up; longer ones are linked through shared neighbours.
PAIRED = 64


def simhash(text: bytes, shingle: int = 3) -> int:
    """The signed 64-bit fingerprint of a text; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    size = min(shingle, len(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[: len(words) - size]]).tolist()
    spans = list(zip(starts, (ends[size - 1:] - 1).tolist(), strict=True))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(spans), BLOCK):
        hashes = np.array([xxhash.xxh64_intdigest(joined[s:e], SEED) for s, e in spans[at:at + BLOCK]], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(spans), bitorder="little").view("<i8")[0])


def fingerprint(text: str, shingle: int) -> Column:
    """The fingerprint of a text column."""
    @F.arrow_udf("long")
    def of(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array([simhash(t, shingle) for t in utf8(batch)], pa.int64())

    return of(F.col(text))


def postings(max_bits: int) -> list[tuple[int, ...]]:
    """Sets of byte positions to leave out, so that every ``max_bits`` positions lie in one set."""
    open_, chosen = set(combinations(range(8), max_bits)), []
    while open_:
        best = max(combinations(range(8), max_bits + 1), key=lambda s: len(open_.intersection(combinations(s, max_bits))))
        chosen.append(best)
        open_ -= set(combinations(best, max_bits))
    return chosen


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``a``, ``b`` that link all values of ``prints`` (distinct, ``f``) as near ones do."""
    masks = [_signed((1 << 64) - 1 - sum(255 << (8 * p) for p in out)) for out in postings(max_bits)]
    lists = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.col("f").bitwiseAND(F.lit(m)).alias("kept")) for i, m in enumerate(masks)]))
    index = prints.select("f", lists.alias("at")).select("at.i", "at.kept", "f")
    sizes = stored(index.groupBy("i", "kept").agg(F.count("*").alias("n"), F.min("f").alias("a"), F.max("f").alias("b")).where("n > 1"), "posting-lists")
    longer = stored(index.join(sizes.where("n > 2").select("i", "kept", "n"), ["i", "kept"]), "postings")
    short = longer.where(F.col("n") <= PAIRED).drop("n")
    pairs = sizes.where("n = 2").select("a", "b").union(
        short.withColumnRenamed("f", "a").join(short.withColumnRenamed("f", "b"), ["i", "kept"]).where("a < b").select("a", "b"))
    differ = F.col("a").bitwiseXOR(F.col("b"))
    shared = sum((F.shiftrightunsigned(differ, 8 * p).bitwiseAND(F.lit(255)) == 0).cast("int") for p in range(8))
    near = pairs.where(shared >= 8 - max_bits).where(F.bit_count(differ) <= max_bits)
    crowded = longer.where(F.col("n") > PAIRED).select("f").distinct()
    return near.union(_through_neighbours(crowded, max_bits))


def _through_neighbours(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links between values that share a neighbour; a neighbour has at most 65 values around it."""
    flips = [0] + [_signed(1 << b) for b in range(64)]
    if max_bits != 2:
        raise ValueError("long posting lists are linked for a distance of 2 bits only")
    around = prints.select("f", F.explode(F.array(*[F.col("f").bitwiseXOR(F.lit(x)) for x in flips])).alias("near"))
    return (around.groupBy("near").agg(F.min("f").alias("a"), F.collect_set("f").alias("all"))
            .where(F.size("all") > 1).select("a", F.explode("all").alias("b")).where("a <> b").distinct())


def grouped(docs: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    """Each row's ``doc_id``, ``row`` (a hash of id and text), ``f``, ``component`` and ``component_id``."""
    rows = stored(id_text(docs).select("doc_id", F.xxhash64("doc_id", "text").alias("row"), fingerprint("text", shingle).alias("f")), "fingerprints")
    prints = stored(rows.groupBy("f").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    near = components(links(prints.select("f"), max_bits)).select(F.col("node").alias("f"), "component")
    labelled = stored(prints.join(near, "f", "left").withColumn("component", F.coalesce("component", "f")), "groups")
    first = labelled.groupBy("component").agg(F.min("first").alias("component_id"))
    return rows.join(stored(labelled.join(first, "component").select("f", "component", "component_id"), "group-ids"), "f")


def near_duplicates(docs: DataFrame, *, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Each row's ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` that the document reaches over links. Null and
    empty texts have fingerprint 0 and link like any other. A row without an id belongs to its
    group but never names it.
    """
    return grouped(docs, shingle, max_bits).select("doc_id", F.lpad(F.lower(F.hex("f")), 16, "0").alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, *, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """The rows of ``docs`` with one document of each group: that with the smallest id."""
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    chosen = grouped(docs, shingle, max_bits).groupBy("component").agg(F.min(order).alias("first")).select("first.row").distinct()
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.xxhash64("doc_id", "text").alias("row"))
    return keyed.join(chosen, "row", "left_semi").dropDuplicates(["row"]).select("doc.*")
