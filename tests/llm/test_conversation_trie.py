"""The tree of shared beginnings against a plain version, on small invented conversations."""

import random
import re

import pytest

from siteselect.llm import conversation_trie as trie

TURNS = "conv_id long, turn long, role string, text string, slice string"


def plain(rows, conversations):
    """Nodes as (smallest member, depth, parent's, members, children, leaves, saved words), and ends."""
    talks = {c: [] for c in conversations}
    for c, turn, role, text, _ in rows:
        if c is not None:
            talks.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: tuple(t[2:] for t in sorted(v)) for c, v in talks.items()}
    members, children, totals = {}, {}, {}
    for c, turns in talks.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(c)
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        below = [totals[n] for n in children.get(node, [])]
        totals[node] = (sum(b[0] for b in below) or 1, (len(members[node]) - 1) * words + sum(b[1] for b in below))
    nodes = [(min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children.get(n, [])), *totals[n]) for n, m in members.items()]
    return sorted(nodes, key=str), {c: (min(members[t]), len(t)) for c, t in talks.items()}


def compare(spark, rows, more=()):
    turns = spark.createDataFrame(rows, TURNS)
    known = sorted({r[0] for r in rows if r[0] is not None} | set(more))
    found = trie.conversation_trie(turns, spark.createDataFrame([(c,) for c in known], "conv_id long") if more else None)
    nodes, ends = plain(rows, known)
    held = found.nodes.collect()
    columns = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
    assert sorted((tuple(r[c] for c in columns) for r in held), key=str) == nodes
    place = {r["key"]: (r["conv_id"], r["depth"]) for r in held}
    assert {r["conv_id"]: place[r["key"]] for r in found.ends.collect()} == ends


@pytest.mark.parametrize("band", [3, 16])
def test_totals_of_deep_and_shared_conversations(spark, monkeypatch, band):
    monkeypatch.setattr(trie, "BAND", band)
    pick = random.Random(band)
    rows = []
    for c in range(40):
        shared = pick.randrange(30)
        rows += [(c, i, "user", f"turn {i} of all" if i < shared else f"turn {i} {'ab'[pick.randrange(2)]}", "") for i in range(pick.randrange(1, 34))]
    pick.shuffle(rows)
    compare(spark, rows)


def test_odd_turns(spark):
    # Made up: nulls in every column, equal turn numbers, repeated rows, an empty and a very long text.
    rows = [(1, None, None, None, "x"), (1, 0, "user", "a b", "x"), (1, 0, "user", "a b", "x"), (2, None, "", "", None), (2, 5, "user", "a b", "y"),
            (3, 1, "user", "word " * 50_000, ""), (None, 1, "user", "lost", ""), (4, 1, "us", "era b", ""), (5, 1, "user", "a b", "")]
    compare(spark, rows, more=(6, 7))
    assert trie.conversation_trie(spark.createDataFrame([], TURNS)).nodes.count() == 0


def test_one_conversation_over_many_slices(spark):
    rows = [(7, i, "user", str(i % 10), "") for i in range(3000)] + [(8, i, "user", str(i % 10), "") for i in range(20)]
    found = trie.conversation_trie(spark.createDataFrame(rows, TURNS))
    assert found.nodes.count() == 3001 and found.nodes.agg({"n_leaves": "max"}).first()[0] == 1
    placed = trie.numbered(spark.createDataFrame(rows, TURNS).drop("slice"), ["turn"])
    assert placed.select("slice").distinct().count() > 1 and placed.where("place <> turn + 1").count() == 0
