"""Quality rules on repetition.

Word n-grams of several lengths are found twice or more in a text by a rolling hash in numpy: the
hash of ``n + 1`` words follows from that of ``n`` words and the next one. For each length the
characters of all words inside repeated n-grams are measured, and so are those of repeated lines.
A text is kept if no share of its characters is above the limit for that length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from siteselect.llm.columns import utf8

SYMBOLS = b"#*$%&|<>"
WINDOW = 5
FACTOR = np.uint64(0x9E3779B97F4A7C15)
FIELDS = {"n_words": pa.int64(), "word_chars": pa.int64(), "n_symbols": pa.int64(), "n_dup_lines": pa.int64(), "n_repeat_words": pa.int64(),
          "dup_line_share": pa.float64(), "dup_ngram_share": pa.float64(), "base_failed": pa.bool_(), "kept": pa.bool_()}


@dataclass(frozen=True)
class RepetitionLimits:
    """The most a text may have: characters in repeated n-grams by length, and in repeated lines."""

    ngrams: dict[int, float] = field(default_factory=lambda: {5: 0.20, 6: 0.19, 7: 0.18, 8: 0.17, 9: 0.16, 10: 0.15})
    lines: float = 0.30
    min_words: int = 10
    repeat_percent: int = 20


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values, so that sums of products do not collide by structure."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def inside_repeated(hashes: np.ndarray, n: int, words: int) -> np.ndarray:
    """Which words lie in an n-gram that occurs twice or more, its first occurrence included."""
    order = np.argsort(hashes, kind="stable")
    same = hashes[order][1:] == hashes[order][:-1]
    repeated = np.zeros(len(hashes), bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    step = np.zeros(words + 1, np.int64)
    at = np.flatnonzero(repeated)
    step[at] += 1
    np.subtract.at(step, at + n, 1)
    return np.cumsum(step[:-1]) > 0


def measure(text: bytes, limits: RepetitionLimits) -> tuple:
    """The values of ``FIELDS`` for one text."""
    words = text.split()
    n = len(words)
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    lines, seen, dup_lines, dup_line_chars, line_chars = text.split(b"\n"), set(), 0, 0, 0
    for line in lines:
        if line and not line.isspace():
            line_chars += len(line)
            if line in seen:
                dup_lines += 1
                dup_line_chars += len(line)
            seen.add(line)
    # Bytes that continue a character do not count as characters.
    chars = np.fromiter(map(len, words), np.int64, n)
    if not text.isascii():
        chars = np.fromiter((len(w.decode("utf-8", "replace")) for w in words), np.int64, n)
    total, repeat_words, worst, over = int(chars.sum()), 0, 0.0, False
    ids: dict[bytes, int] = {}
    codes = _mixed(np.fromiter((ids.setdefault(w, len(ids) + 1) for w in words), np.uint64, n))
    rolling = codes
    for size in range(2, max(max(limits.ngrams, default=WINDOW), WINDOW) + 1):
        if n < size:
            break
        rolling = rolling[:-1] * FACTOR + codes[size - 1:]
        if size in limits.ngrams or size == WINDOW:
            inside = inside_repeated(rolling, size, n)
            if size == WINDOW:
                repeat_words = int(inside.sum())
            if size in limits.ngrams:
                share = float(chars[inside].sum() / total)
                worst, over = max(worst, share), over or share > limits.ngrams[size]
            if not inside.any():  # nor does any longer n-gram repeat
                break
    failed = n < limits.min_words or 100 * repeat_words > limits.repeat_percent * n
    line_share = dup_line_chars / line_chars if line_chars else 0.0
    return n, total, symbols, dup_lines, repeat_words, line_share, worst, failed, not (failed or over or line_share > limits.lines)


def repetition(text: str, limits: RepetitionLimits | None = None) -> Column:
    """A struct of ``FIELDS`` for a text column; a null text counts as one without words."""
    limits = limits or RepetitionLimits()
    kinds = {pa.int64(): "long", pa.float64(): "double", pa.bool_(): "boolean"}

    @F.arrow_udf(", ".join(f"{k} {kinds[v]}" for k, v in FIELDS.items()))
    def measured(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            columns = zip(*[measure(t, limits) for t in utf8(batch)], strict=True) if len(batch) else [[]] * len(FIELDS)
            yield pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, FIELDS.values(), strict=True)], list(FIELDS))

    return measured(F.col(text))
