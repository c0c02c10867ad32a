"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteselect.session import stored


def _ranked(node: str, turn: int) -> Column:
    return F.struct(F.xxhash64(F.lit(turn), node).alias("rank"), F.col(node).alias("node"))


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (one of its nodes) for every node of ``edges`` (``a``, ``b``).

    Each round merges every node into the neighbour (or itself) that comes first in a fresh random
    order, and rewrites the edges between what is left. The graph shrinks by a constant factor a
    round whatever its shape, long chains included.
    """
    left = stored(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges")
    merged: DataFrame | None = None
    turn = 0
    while not left.isEmpty():
        turn += 1
        both = left.union(left.select("b", "a"))
        step = stored(both.groupBy(F.col("a").alias("node")).agg(F.min(_ranked("b", turn)).alias("near"))
                      .select("node", F.least("near", _ranked("node", turn))["node"].alias("to")), "merges")
        ends = (step.select(F.col("node").alias(end), F.col("to").alias(f"{end}_to")) for end in "ab")
        left = stored(left.join(next(ends), "a").join(next(ends), "b").where("a_to <> b_to")
                      .select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b")).distinct(), "edges")
        if merged is None:
            merged = step
        else:
            later = step.select(F.col("node").alias("to"), F.col("to").alias("next"))
            merged = stored(merged.join(later, "to", "left").select("node", F.coalesce("next", "to").alias("to")), "merges")
    if merged is None:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return merged.select("node", F.col("to").alias("component"))
