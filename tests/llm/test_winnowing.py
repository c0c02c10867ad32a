"""Winnowing against a plain version, and its guarantee, on invented texts."""

import random

import numpy as np
import pytest

from siteselect.llm import winnowing
from siteselect.llm.winnowing import Winnowing, likeness, shared_places


def text_of(pick, length):
    return "".join(pick.choice("abé𐐷 ") for _ in range(length))


def plain_hash(gram):
    value = 0
    for c in gram:
        value = (value * int(winnowing.BASE) + ord(c) + 1) % (1 << 64)
    return (value ^ value >> 32) * int(winnowing.MIX) % (1 << 64) >> 32


def plain_picks(rule, text):
    gram = min(rule.gram, len(text))
    hashes = [plain_hash(text[i:i + gram]) for i in range(len(text) - gram + 1)] if text else []
    picks = []
    for i in range(max(1, len(hashes) - rule.window + 1) if hashes else 0):
        window = hashes[i:i + rule.window]
        at = max(i + j for j, h in enumerate(window) if h == min(window))
        if not picks or picks[-1][0] != at:
            picks.append((at, min(window)))
    return picks


def test_picks_equal_a_plain_search(monkeypatch):
    pick = random.Random(1)
    for _ in range(300):
        monkeypatch.setattr(winnowing, "BLOCK", pick.choice([5, 17, 1 << 20]))
        rule, text = Winnowing(pick.randrange(1, 12), pick.randrange(1, 12)), text_of(pick, pick.randrange(80))
        position, hashes = rule.picks(text)
        assert list(zip(position.tolist(), hashes.tolist())) == plain_picks(rule, text)
        held = winnowing.picks_of(rule.fingerprint(text))
        assert np.array_equal(held[0], position) and np.array_equal(held[1], hashes)


def test_a_shared_passage_is_always_found():
    pick, rule = random.Random(2), Winnowing(5, 8)
    for _ in range(200):
        shared = text_of(pick, rule.gram + rule.window - 1)
        texts, starts = [], []
        for _ in range(2):
            before = text_of(pick, pick.randrange(60))
            texts.append(before + shared + text_of(pick, pick.randrange(60)))
            starts.append(len(before))
        places = shared_places(*(rule.fingerprint(t) for t in texts))
        assert any(starts[0] <= a <= starts[0] + rule.window - 1 for a, _ in places)
        assert all(texts[0][a:a + rule.gram] == texts[1][b:b + rule.gram] for a, b in places)


def test_likeness_and_odd_texts(spark):
    # Made up: null, empty, blank, repeated and very long texts, with a column whose name clashes.
    rows = [(1, None, "a"), (2, "", "b"), (3, "  ", "c"), (4, "one two three", "d"), (4, "one two three", "d"), (5, "x" * 3_000_000, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, own string")
    docs = docs.withColumn("mark", winnowing.fingerprinted("text"))
    got = docs.withColumn("like", winnowing.alike("mark", "mark")).collect()
    assert [r["like"] for r in got] == [1.0] * len(rows) and got[0]["mark"] == got[1]["mark"] == b"" and got[3]["mark"] == got[4]["mark"]
    assert docs.where("false").count() == 0
    rule = Winnowing()
    a, b = rule.fingerprint("some words that stand in both of these texts, and more"), rule.fingerprint("something else altogether, which shares nothing")
    assert likeness(a, b) == 0 == likeness(a, b"")
    with pytest.raises(ValueError):
        Winnowing(window=300)
