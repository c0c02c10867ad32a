"""Packing of tokenised documents into sequences of a fixed length.

Documents are tokenised and cut into pieces that fit a sequence. How they are packed depends only on
how many pieces there are of each length, and there are at most as many lengths as tokens in a
sequence. So the search runs on that small histogram: a *bin* is a combination of lengths with
the number of sequences that use it. Best fit fills bins from the longest pieces down; then a
local search between underfull bins moves one piece, exchanges one for one or two for one, as long
as the sum of squared fills grows, which drains bins until they are empty.

The plan then says which sequence takes the k-th piece of each length, and Spark numbers the pieces
of each length to look that up. No task holds more than its own partition.
"""

from __future__ import annotations

import json
import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from siteselect.llm.columns import id_text
from siteselect.session import stored

# Token ids of frequent words that a worker remembers.
REMEMBERED = 400_000
# How byte-level tokenizers of this family split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = "doc_id long, piece int, start long, length int, ids_crc32 long, part int, nth long"


class Remembered(dict):
    """Ids by word; those of a new word are made by ``encode`` and kept while there is room."""

    def __init__(self, encode: Callable[[str], bytes]) -> None:
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(word)
        if len(self) < REMEMBERED and len(word) < 40:
            self[word] = ids
        return ids


class ByteTokenizer:
    """Token ids of texts as little-endian 32-bit integers, by the vocabulary of a byte-level BPE.

    Merges never reach over a single space before a word, so the ids of frequent words are
    remembered and only new ones are tokenised.
    """

    def __init__(self, path: str) -> None:
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
        hidden = [b for b in range(256) if b not in shown]
        byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(byte[c] for c in k): v for k, v in spec["model"]["vocab"].items() if k not in special}
        self.encoding = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.after_space = Remembered(lambda word: self._encoded(f" {word}"))

    def _encoded(self, text: str) -> bytes:
        return np.array(self.encoding.encode(text, allowed_special="all"), "<u4").tobytes()

    def ids(self, text: str) -> bytes:
        """The ids of a text, four bytes each; special strings in it are special tokens."""
        if re.search(r"\s\s", text) or not text.strip():
            return self._encoded(text)
        first, *rest = text.split(" ")
        return (self._encoded(first) if first else b"") + b"".join(map(self.after_space.__getitem__, rest))


@cache
def tokenizer(path: str) -> ByteTokenizer:
    """One tokenizer for each process and file."""
    return ByteTokenizer(path)


def pieces(docs: DataFrame, vocabulary: str, size: int) -> DataFrame:
    """The pieces of every document, numbered within their length and input partition.

    A document is its ids and one end id, 0. Only a longer one is cut, into full pieces behind a
    first that takes the rest. Null texts are empty.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, seen = tokenizer(vocabulary), np.zeros(size + 1, np.int64)
        part = None
        for batch in batches:
            out: list[tuple] = []
            for doc_id, text, at in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "part")), strict=True):
                part = at
                ids = own.ids(text or "") + b"\0\0\0\0"
                total = len(ids) // 4
                start, k = 0, 0
                while start < total:
                    length = (total - start) % size or size
                    out.append((doc_id, k, start, length, zlib.crc32(ids[4 * start:4 * (start + length)]), part, int(seen[length])))
                    seen[length] += 1
                    start, k = start + length, k + 1
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64())
            names = [c.split()[0] for c in PIECES.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], t) for i, t in enumerate(kinds)], names)

    return id_text(docs).withColumn("part", F.spark_partition_id()).mapInArrow(cut, PIECES)


Bins = Counter  # of tuples of lengths, longest first


def best_fit(lengths: dict[int, int], size: int) -> Bins:
    """Fill bins from the longest pieces down; each goes where it leaves the least room."""
    done: Bins = Counter()
    open_: list[Counter] = [Counter() for _ in range(size + 1)]  # by room left
    for length in sorted(lengths, reverse=True):
        left = lengths[length]
        room = length
        while left:
            while room <= size and not open_[room]:
                room += 1
            if room > size:  # as many of this length as fit, in new bins
                each = size // length
                full, rest = divmod(left, each)
                for k, n in ((each, full), (rest, 1 if rest else 0)):
                    if n:
                        open_[size - k * length][(length,) * k] += n
                break
            held, n = next(iter(open_[room].items()))
            k = min(room // length, left)
            used = min(n, left // k)
            open_[room][held] -= used
            if not open_[room][held]:
                del open_[room][held]
            open_[room - k * length][held + (length,) * k] += used
            left -= used * k
    for room, held in enumerate(open_):
        done.update(held)
    return done


def local_search(bins: Bins, size: int, rounds: int = 4_000) -> Bins:
    """Shift fill from emptier bins to fuller ones until no exchange adds to the squared fill.

    The emptiest kind of bin is the donor. For every other bin at least as full the step that adds most is taken:
    a piece moves over, or one piece or two are exchanged for a shorter sum. ``rounds`` bounds the
    steps; each handles all sequences of both kinds at once.
    """
    bins = Counter(bins)
    open_ = sorted((b for b in bins if sum(b) < size), key=sum)
    for _ in range(rounds):
        open_ = [b for b in open_ if bins[b] > 0]
        step = None
        for i, donor in enumerate(open_[:8]):
            step = _best_step(donor, open_[i + 1:] + [donor] * (bins[donor] > 1), size)
            if step:
                break
        if not step:
            break
        taker, out, back = step
        n = bins[donor] // 2 if donor == taker else min(bins[donor], bins[taker])
        for old in (donor, taker):
            bins[old] -= n
        less, more = Counter(donor), Counter(taker)
        less.subtract(out)
        less.update(back)
        more.subtract(back)
        more.update(out)
        for new in (less, more):
            held = tuple(sorted(new.elements(), reverse=True))
            if held:
                bins[held] += n
                if sum(held) < size and held not in open_:
                    open_.append(held)
        open_.sort(key=sum)
    return +bins


def _best_step(donor: tuple[int, ...], takers: list[tuple[int, ...]], size: int) -> tuple | None:
    best, found = 0, None
    singles = sorted(set(donor), reverse=True)
    gives = [(a,) for a in singles] + sorted({(a, b) for i, a in enumerate(donor) for b in donor[i + 1:]})
    low = sum(donor)
    for taker in takers:
        high = sum(taker)
        room = size - high
        for out in gives:
            moved = sum(out)
            for back in [()] + [(b,) for b in set(taker)] if moved > room else [()]:
                gain = moved - sum(back)
                if 0 < gain <= room and (grown := gain * (high - low + gain)) > best:
                    best, found = grown, (taker, out, back)
            if best and found[0] == taker and high + sum(found[1]) - sum(found[2]) == size:
                return found
    return found


def plan_table(bins: Bins) -> dict[int, np.ndarray]:
    """For each length, runs of pieces: first number, first sequence, pieces a sequence, offset."""
    runs: dict[int, list[tuple[int, int, int, int]]] = {}
    given: Counter = Counter()
    sequence = 0
    for held, n in sorted(bins.items(), reverse=True):
        offset = 0
        for length, k in sorted(Counter(held).items(), reverse=True):
            runs.setdefault(length, []).append((given[length], sequence, k, offset))
            given[length] += n * k
            offset += length * k
        sequence += n
    return {length: np.array(r, np.int64) for length, r in runs.items()}


def pack(docs: DataFrame, vocabulary: str, *, size: int = 2048) -> DataFrame:
    """Each piece with its ``sequence_id`` and ``offset``.

    Columns: ``doc_id``, ``piece``, ``start`` (the document's ids before it), ``length``,
    ``ids_crc32``, ``sequence_id``, ``offset``. Repeated rows are packed as often as they occur.
    """
    cut = stored(pieces(docs, vocabulary, size), "pieces")
    parts = stored(cut.groupBy("length", "part").agg(F.count("*").alias("n")), "piece-counts")
    lengths = {r["length"]: r["n"] for r in parts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = plan_table(local_search(best_fit(lengths, size), size))
    earlier = W.partitionBy("length").orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    before = parts.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))

    @F.arrow_udf("sequence_id long, offset long")
    def place(length: pa.Array, nth: pa.Array) -> pa.Array:
        lengths_, numbers = np.asarray(length), np.asarray(nth)
        sequence, offset = np.zeros(len(numbers), np.int64), np.zeros(len(numbers), np.int64)
        for value in np.unique(lengths_):
            at, run = np.flatnonzero(lengths_ == value), runs[int(value)]
            own = run[np.searchsorted(run[:, 0], numbers[at], "right") - 1]
            which, slot = np.divmod(numbers[at] - own[:, 0], own[:, 2])
            sequence[at], offset[at] = own[:, 1] + which, own[:, 3] + slot * value
        return pa.StructArray.from_arrays([pa.array(sequence), pa.array(offset)], ["sequence_id", "offset"])

    placed = cut.join(before, ["length", "part"]).withColumn("at", place("length", F.col("nth") + F.col("before")))
    return placed.select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "at.sequence_id", "at.offset")
