"""Benchmark passages in training documents, found by a positional inverted index.

Benchmark items are cut into windows of consecutive words. One pass over the documents counts how
often each benchmark word occurs; windows with a word that never does are dropped, and every other
window is looked up by its rarest word. A second pass stores the postings of those words: document,
position, and the words around it. A posting is shifted by the word's offset in the window, and the
rest of the window is compared at the positions that follow from it. Windows whose words all lie near
that place, in any order, are proximity matches.

Everything runs in Spark SQL functions. Terms are sent to the tasks in blocks of a fixed size, one
pass each, so a benchmark of any size keeps within the same memory.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteselect.session import stored

SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Terms that a task holds at once.
BLOCK = 100_000


def words(text: str) -> Column:
    """The words of a text, with A to Z in lower case; none for null."""
    c = F.coalesce(F.col(text), F.lit(""))
    plain = F.when(F.octet_length(c) == F.char_length(c), F.lower(c)).otherwise(F.translate(c, UPPER, LOWER))
    return F.array_remove(F.split(plain, SEPARATORS), "")


def windows(items: DataFrame, size: int) -> DataFrame:
    """``item_id`` and ``phrase`` for each window; an item of fewer words is one window."""
    found = items.select(F.col("item_id").cast("string").alias("item_id"), words("text").alias("w")).where(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - (size - 1), F.lit(1)))
    return found.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("w", i, size))).alias("phrase")).distinct()


def _blocks(terms: DataFrame) -> list[DataFrame]:
    """The terms in parts that are small enough to broadcast."""
    n = -(-terms.count() // (BLOCK // 2)) or 1
    return [F.broadcast(terms.where(F.pmod(F.xxhash64("term"), F.lit(n)) == i)) for i in range(n)]


def rarest_words(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """``item_id``, ``phrase``, and its rarest word in the documents: ``term`` at ``offset``.

    Phrases with a word that no document holds are left out.
    """
    terms = stored(phrases.select(F.explode("phrase").alias("term")).distinct(), "terms")
    tokens = docs.select(F.explode(words("text")).alias("term"))
    counts = stored(reduce(DataFrame.union, [tokens.join(b, "term").groupBy("term").count() for b in _blocks(terms)]), "term-counts")
    placed = phrases.select("item_id", "phrase", F.posexplode("phrase").alias("offset", "term")).join(counts, "term", "left")
    return (placed.groupBy("item_id", "phrase").agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("n"), "offset", "term")).alias("rare"))
            .where("rare.n > 0").select("item_id", "phrase", "rare.term", "rare.offset"))


def matches(docs: DataFrame, items: DataFrame, *, size: int = 10, slack: int = 0) -> DataFrame:
    """Where windows of ``items`` (``item_id``, ``text``) occur in ``docs`` (``row``, ``text``).

    Columns: ``row``, ``item_id``, ``start`` (word position from 0), ``length``, ``exact``. With
    ``slack``, a window of several words also matches where all of them lie, in any order, in its
    span or up to ``slack`` words beside it. Such matches have ``exact`` false, and the span searched.
    """
    wanted = stored(rarest_words(docs, windows(items, size)), "windows")
    beside = F.when(F.size("phrase") > 1, slack).otherwise(0)
    # How many words before and after a term its phrases need; a phrase of one word needs none.
    reach = wanted.groupBy("term").agg(F.max(F.col("offset") + beside).alias("before"), F.max(F.size("phrase") - 1 - F.col("offset") + beside).alias("after"))
    at = F.col("position")
    first = F.greatest(at - F.col("before"), F.lit(0))
    tokens = docs.select("row", words("text").alias("w")).select("row", "w", F.posexplode("w").alias("position", "term"))
    index = stored(reduce(DataFrame.union, [
        tokens.join(b, "term").select("term", "row", "position", first.alias("first"), F.slice("w", first + 1, at - first + F.col("after") + 1).alias("around"))
        for b in _blocks(reach)]), "postings")
    length, start = F.size("phrase"), at - F.col("offset")
    exact = (start >= 0) & (F.slice("around", F.greatest(start - F.col("first"), F.lit(0)) + 1, length) == F.col("phrase"))
    found = index.join(wanted, "term")
    if not slack:
        return found.where(exact).select("row", "item_id", start.alias("start"), length.alias("length"), F.lit(True).alias("exact"))
    left = F.greatest(start - slack, F.lit(0))
    span = F.slice("around", left - F.col("first") + 1, start + length + slack - left)
    near = (length > 1) & (F.size(F.array_except("phrase", span)) == 0)
    return found.select("row", "item_id", start.alias("start"), left.alias("left"), length.alias("length"), F.size(span).alias("searched"), exact.alias("exact"), near.alias("near")).where("exact or near").select(
        "row", "item_id", F.when(F.col("exact"), F.col("start")).otherwise(F.col("left")).alias("start"),
        F.when(F.col("exact"), F.col("length")).otherwise(F.col("searched")).alias("length"), "exact").distinct()


def hits(docs: DataFrame, items: DataFrame, size: int, slack: int = 0) -> DataFrame:
    """``row`` (a hash of id and text), ``n_hit``, ``items`` and ``near`` of the documents with benchmark words.

    ``near`` are the items that have proximity matches only.
    """
    found = matches(docs.select(F.xxhash64("doc_id", "text").alias("row"), "text"), items, size=size, slack=slack)
    places = found.select("row", "item_id", F.explode(F.when(F.col("exact"), F.sequence("start", F.col("start") + F.col("length") - 1)).otherwise(F.array(F.lit(-1)))).alias("position"))
    held = (places.groupBy("row", "position").agg(F.collect_set("item_id").alias("items")).groupBy("row")
            .agg(F.count_if(F.col("position") >= 0).alias("n_hit"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.when(F.col("position") >= 0, F.col("items")))))).alias("items"),
                 F.flatten(F.collect_list(F.when(F.col("position") < 0, F.col("items")))).alias("near")))
    return stored(held.withColumn("near", F.array_sort(F.array_except("near", "items"))), "hits")


def contamination(docs: DataFrame, items: DataFrame, *, size: int = 10, slack: int = 2) -> DataFrame:
    """Each row's words that lie in benchmark windows, and the items they come from.

    Columns: ``doc_id``, ``n_words``, ``n_hit``, ``n_items``, ``items`` (sorted ids), and ``near_items``:
    those of which only all words of a window stand close together, up to ``slack`` words beside its
    span. Rows that repeat an id and a text get the same result; null texts have no words.
    """
    none = F.array().cast("array<string>")
    counted = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("n_words"))
    return counted.join(hits(docs, items, size, slack), "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.size(F.coalesce("items", none)).cast("long").alias("n_items"), F.coalesce("items", none).alias("items"), F.coalesce("near", none).alias("near_items"))


def without_contamination(docs: DataFrame, items: DataFrame, *, size: int = 10) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark window, word for word."""
    found = hits(docs, items, size).select("row")
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.xxhash64("doc_id", "text").alias("row"))
    return keyed.join(found, "row", "left_anti").select("doc.*")
