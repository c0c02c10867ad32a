"""Balanced shards that keep linked documents together.

Documents with equal texts are linked. They start in shards by a hash of their ids. In each round
every group looks at where its members are and wants the rest to follow to the shard with most of
them, as long as that has room; a shard takes no more than its quota lets in. Members move in
*cells*, fixed parts of a group, so a group larger than a shard fills one after another and only its
counts are ever moved around.

Unlinked documents then fill the gaps, which makes the row counts of any two shards differ by one at
most. All steps are DataFrame operations; only sums for each shard reach the driver.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from siteselect.session import stored

# Parts of a group that move as one.
CELLS = 64


def _share(*key: Column | str) -> Column:
    """A number from 0 to 1 that depends on the key alone."""
    return F.pmod(F.xxhash64(*key), F.lit(1_000_003)) / 1_000_003


def admitted(wanted: dict[tuple[int, int], int], room: list[int]) -> list[float]:
    """The share of requests (from one shard to another) that each shard can let in.

    A shard has its free room and what leaves it; the shares are lowered until all quotas hold.
    """
    shares = [1.0] * len(room)
    for _ in range(100):
        for s, free in enumerate(room):
            coming = sum(n for (_, to), n in wanted.items() if to == s)
            going = sum(n * shares[to] for (at, to), n in wanted.items() if at == s)
            shares[s] = min(shares[s], max(0.0, (free + going) / coming)) if coming else shares[s]
    return shares


def propagate(cells: DataFrame, quota: int, shards: int, rounds: int) -> DataFrame:
    """Move cells (``same``, ``cell``, ``n``, ``shard``) towards most of their group, under ``quota``."""
    open_ = [True] * shards
    for turn in range(rounds):
        load = {r["shard"]: r["n"] for r in cells.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
        room = [quota - load.get(s, 0) for s in range(shards)]
        pull = cells.groupBy("same", "shard").agg(F.sum("n").alias("pull"))
        wish = pull.where(F.element_at(F.array(*map(F.lit, open_)), F.col("shard") + 1)).groupBy("same").agg(F.max(F.struct("pull", F.xxhash64("same", "shard").alias("tie"), "shard")).alias("to"))
        here = F.struct(F.col("pull"), F.xxhash64("same", "shard").alias("tie"), F.col("shard"))
        asked = stored(cells.join(pull, ["same", "shard"]).join(wish, "same", "left")
                       .withColumn("to", F.when(F.col("to") > here, F.col("to.shard"))).select("same", "cell", "n", "shard", "to"), "cells")
        wanted = {(r["shard"], r["to"]): r["n"] for r in asked.where("to is not null").groupBy("shard", "to").agg(F.sum("n").alias("n")).collect()}
        if not wanted:
            break
        shares = admitted(wanted, room)
        open_ = [o and s > 0.05 for o, s in zip(open_, shares, strict=True)]
        taken = F.array(*map(F.lit, shares))
        # A small group moves as a whole; the cells of a large one are let in one by one.
        ticket = F.when(F.col("n") > 1 + quota // 1000, _share("same", "cell", F.lit(turn))).otherwise(_share("same", F.lit(turn)))
        moves = F.col("to").isNotNull() & (ticket < F.element_at(taken, F.coalesce("to", F.lit(0)) + 1))
        cells = asked.select("same", "cell", "n", F.when(moves, F.col("to")).otherwise(F.col("shard")).alias("shard"))
    return cells


def numbered(rows: DataFrame, within: list[str], total: int) -> DataFrame:
    """``rows`` with ``nth``, from 0 without gaps for each value of ``within``; no task sorts them all."""
    bucket = F.pmod(F.xxhash64("doc_id", "text_crc32", "salt"), F.lit(isqrt(total) + 1))
    dealt = rows.withColumn("bucket", bucket)
    before = W.partitionBy(*within).orderBy("bucket").rowsBetween(W.unboundedPreceding, -1)
    sizes = dealt.groupBy(*within, "bucket").agg(F.count("*").alias("n")).withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    place = F.row_number().over(W.partitionBy(*within, "bucket").orderBy("doc_id", "text_crc32", "salt")) - 1
    return dealt.withColumn("nth", place).join(sizes, [*within, "bucket"]).withColumn("nth", F.col("nth") + F.col("before")).drop("bucket", "before")


def assign_shards(docs: DataFrame, *, shards: int = 16, rounds: int = 8) -> DataFrame:
    """Each row's ``doc_id``, ``size`` (bytes and one), ``text_crc32``, ``shard`` and ``slot`` in it.

    A null text counts as an empty one. Rows may repeat, ids may be null; each row gets a slot.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = stored(docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                              F.xxhash64(text, F.crc32(text)).alias("same"), F.monotonically_increasing_id().alias("salt"))
                  .withColumn("cell", F.pmod(F.xxhash64("doc_id", "salt"), F.lit(CELLS)).cast("int")), "documents")
    total = rows.count()
    quotas = [total // shards + (s < total % shards) for s in range(shards)]
    parts = rows.groupBy("same", "cell").agg(F.count("*").alias("n"))
    groups = parts.groupBy("same").agg(F.sum("n").alias("all")).where(F.col("all") > 1).select("same")
    cells = stored(parts.join(groups, "same").withColumn("shard", F.col("cell") % shards), "cells")
    cells = propagate(cells, quotas[-1], shards, rounds)
    placed = stored(rows.join(cells.select("same", "cell", "shard"), ["same", "cell"], "left").select("doc_id", "size", "text_crc32", "salt", "shard"), "placed")

    quota = F.array(*[F.lit(q) for q in quotas])
    linked = stored(numbered(placed.where("shard is not null"), ["shard"], total), "linked")
    fits = F.col("nth") < F.element_at(quota, F.col("shard") + 1)
    held = {r["shard"]: min(r["n"], quotas[r["shard"]]) for r in linked.groupBy("shard").agg(F.count("*").alias("n")).collect()}
    rest = numbered(placed.where("shard is null").unionByName(linked.where(~fits).drop("nth")).withColumn("all", F.lit(0)).drop("shard"), ["all"], total)
    shard, slot, start = F.lit(None).cast("int"), F.lit(None).cast("long"), 0
    for s in range(shards):
        free = quotas[s] - held.get(s, 0)
        inside = (F.col("nth") >= start) & (F.col("nth") < start + free)
        shard, slot = F.when(inside, F.lit(s)).otherwise(shard), F.when(inside, F.col("nth") - start + held.get(s, 0)).otherwise(slot)
        start += free
    columns = ["doc_id", "size", "text_crc32", "shard", "slot"]
    return (linked.where(fits).withColumnRenamed("nth", "slot").select(columns)
            .union(rest.withColumn("shard", shard).withColumn("slot", slot).select(columns)))
