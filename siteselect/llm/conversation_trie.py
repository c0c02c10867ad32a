"""Conversations that begin alike, as a tree with totals below every node.

A node is a distinct sequence of first turns. What its conversations share has to be processed only
once, so the tree shows how much a cache of beginnings saves.

A beginning is named by a 128-bit hash over its turns and their places. Places and names are running
totals over slices of the sorted turns, so one conversation may reach over any number of tasks.

Totals rise through bands of ``BAND`` levels. Within a band, a node adds itself to each of its
ancestors. The tops of the bands form a tree of their own, ``BAND`` times lower, which is summed
first in the same way; then each top hands its finished total to the band above. A node so goes to
``BAND`` ancestors at most, and the rounds grow with the logarithm of the depth.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siteselect.session import stored

BAND = 16
WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class ConversationTrie:
    """``nodes``, and ``ends``: the node (``key``) that holds all turns of each ``conv_id``.

    Nodes have ``key``, ``parent`` (null for the root), ``depth``, ``conv_id`` (the smallest member),
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` and ``saved_tokens``.
    """

    nodes: DataFrame
    ends: DataFrame


def _sliced(turns: DataFrame, order: list[str]) -> DataFrame:
    """The turns in sorted slices of similar size, numbered by ``slice``."""
    slices = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return stored(turns.repartitionByRange(slices, "conv_id", *order).withColumn("slice", F.spark_partition_id()), "turn-slices")


def _running(turns: DataFrame, order: list[str], out: str, value: Column, fold: Callable, plus: Callable) -> DataFrame:
    """Add ``out``: ``value`` folded over the turns of a conversation up to each."""
    upto = Window.partitionBy("conv_id", "slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("conv_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before = (turns.groupBy("conv_id", "slice").agg(fold(value).alias("all"))
              .select("conv_id", "slice", fold("all").over(earlier).alias("before")).where("before is not null"))
    return (turns.withColumn(out, fold(value).over(upto)).join(before, ["conv_id", "slice"], "left")
            .withColumn(out, F.when(F.col("before").isNull(), F.col(out)).otherwise(plus(F.col(out), F.col("before")))).drop("before"))


def numbered(turns: DataFrame, order: list[str]) -> DataFrame:
    """Add ``place``: the rank of each turn in its ``conv_id``, from 1, in ``order`` with null first.

    Turns that are equal in ``order`` get successive places. ``slice`` shows where a turn was sorted.
    """
    return _running(_sliced(turns, order), order, "place", F.lit(1).cast("long"), F.sum, lambda a, b: a + b)


def _xor(a: Column, b: Column) -> Column:
    return a.bitwiseXOR(b)


def _paths(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``depth``, ``key``, ``parent`` and ``words`` for each beginning of each conversation."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.xxhash64(F.lit(0), role, text).alias("a"), F.xxhash64(F.lit(1), role, text).alias("b"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    placed = numbered(turns, ["turn", "a", "b"]).select(
        "conv_id", "slice", "words", F.col("place").alias("depth"), F.xxhash64("place", "a", "b").alias("a"), F.xxhash64("b", "place", "a").alias("b"))
    for half in "ab":
        placed = _running(placed, ["depth"], f"to_{half}", F.col(half), F.bit_xor, _xor)
    return placed.select("conv_id", "depth", "words", F.struct(F.col("to_a").alias("a"), F.col("to_b").alias("b")).alias("key"),
                         F.struct(_xor(F.col("to_a"), F.col("a")).alias("a"), _xor(F.col("to_b"), F.col("b")).alias("b")).alias("parent"))


def _with_ancestors(paths: DataFrame) -> DataFrame:
    """Add ``up``: the nodes from the top of each node's band down to itself."""
    band = Window.partitionBy("conv_id", F.floor((F.col("depth") - 1) / BAND)).orderBy("depth")
    return paths.withColumn("up", F.concat(F.array(F.first("parent").over(band)), F.collect_list("key").over(band)))


def _levels(paths: DataFrame, root: DataFrame) -> list[DataFrame]:
    """``key``, ``depth`` and ``up`` of all nodes, then of the tops of their bands, of the tops of those, and so on.

    ``paths`` has ``up``; ``root`` is the root's row in every level.
    """
    levels, deepest = [], paths.agg(F.max("depth")).first()[0] or 0
    while True:
        nodes = paths.groupBy("key").agg(F.any_value("depth").alias("depth"), F.any_value("up").alias("up"))
        levels.append(nodes.union(root))
        if deepest <= BAND:
            return levels
        deepest //= BAND
        paths = stored(_with_ancestors(paths.where(F.col("depth") % BAND == 0).select(
            "conv_id", (F.col("depth") / BAND).cast("long").alias("depth"), "key", F.col("up")[0].alias("parent"))), "band-tops")


def _totals(levels: list[DataFrame], own: DataFrame) -> DataFrame:
    """The sums of ``own`` (``key``, ``leaves``, ``saved``) over the subtree of each node of the first level."""
    sums = [F.sum(c).alias(c) for c in ("leaves", "saved")]
    nodes = levels[0].join(own, "key")
    if len(levels) == 1:
        return nodes.select(F.explode("up").alias("key"), "leaves", "saved").groupBy("key").agg(*sums)
    is_top = F.col("depth") % BAND == 0
    banded = nodes.groupBy(F.when(is_top, F.col("key")).otherwise(F.col("up")[0]).alias("key")).agg(*sums)
    tops = stored(_totals(levels[1:], banded), "band-totals")
    handed_up = levels[0].where(is_top & (F.col("depth") > 0)).join(tops, "key").select(F.slice("up", 2, BAND - 1).alias("up"), "leaves", "saved")
    inside = nodes.where(~is_top).select(F.slice("up", 2, BAND).alias("up"), "leaves", "saved")
    return inside.union(handed_up).select(F.explode("up").alias("key"), "leaves", "saved").groupBy("key").agg(*sums).union(tops)


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> ConversationTrie:
    """The tree over ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), ordered by ``turn`` with null first.

    ``conversations`` may name more ``conv_id`` values: conversations without a turn, which end at the
    root. Null roles and texts count as empty. Turns of one number come in a fixed order, and repeated
    rows are turns of their own. Turns without a ``conv_id`` belong to no conversation and are left
    out. Without any conversation the tree has no node.
    """
    spark = turns.sparkSession
    paths = stored(_with_ancestors(_paths(turns)), "conversation-paths")
    top = F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    ends = paths.groupBy("conv_id").agg(F.max_by("key", "depth").alias("key"))
    if conversations is not None:
        ends = (conversations.select("conv_id").where("conv_id is not null").distinct().join(ends, "conv_id", "left")
                .withColumn("key", F.coalesce("key", top)))
    ends = stored(ends, "conversation-ends")
    root = spark.range(1).select(top.alias("key"), F.lit(0).cast("long").alias("depth"), F.array(top).alias("up"))

    counted = paths.groupBy("key").agg(F.any_value("parent").alias("parent"), F.any_value("depth").alias("depth"), F.any_value("words").alias("words"),
                                       F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    whole = ends.agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).where("n_convs > 0").select(
        top.alias("key"), F.lit(None).cast("struct<a:long,b:long>").alias("parent"), F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("words"), "n_convs", "conv_id")
    counted = stored(counted.union(whole), "conversation-nodes")
    children = counted.where("parent is not null").groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("n_children"))
    nodes = stored(counted.join(children, "key", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), "conversation-nodes")
    own = nodes.select("key", (F.col("n_children") == 0).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    totals = _totals(_levels(paths, root), own).select("key", F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"))
    above = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return ConversationTrie(nodes.join(totals, "key").join(above, "parent", "left").select(
        "key", "parent", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"), ends)
