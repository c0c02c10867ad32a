"""Languages of documents, by inferring a mixture.

Every language has a distribution over letter trigrams (a letter with what stands before and
after it), learned from labelled documents. A document is taken as a mixture: each word comes
from one language, and expectation-maximisation estimates the share of each. Languages that do
not earn their place are then removed one by one: a smaller set wins if its log-likelihood, less
half the logarithm of the word count for every language in it, is higher.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
BUCKETS = 1 << 16
# Letters whose scores are held at once, which bounds the memory of a long text.
BLOCK = 1 << 20


@cache
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def trigrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of the trigram around each letter, and where words start among them."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), "<u4")
    letter = _letters()[codes]
    shown = np.where(letter, codes, 32).astype(np.uint64)
    mixed = shown[:-2] * np.uint64(0x9E3779B97F4A7C15) + shown[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + shown[2:] * np.uint64(0x165667B19E3779F9)
    mixed ^= mixed >> np.uint64(29)
    at = np.flatnonzero(letter[1:-1])
    starts = np.flatnonzero(~letter[at])  # the code before a letter is at its index in the padded text
    return ((mixed[at] * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(48)).astype(np.int64), starts


@dataclass(frozen=True)
class LanguageModel:
    """Languages and, for each trigram bucket, the log-probability under each of them."""

    languages: tuple[str, ...]
    scores: np.ndarray

    def word_scores(self, text: str) -> np.ndarray:
        """Log-likelihood of each word (rows) under each language (columns)."""
        buckets, starts = trigrams(text)
        if len(buckets) <= BLOCK:
            return np.add.reduceat(self.scores[buckets], starts, axis=0) if len(buckets) else np.zeros((0, len(self.languages)))
        word = np.searchsorted(starts, np.arange(len(buckets)), "right") - 1
        out = np.zeros((len(starts), len(self.languages)))
        for i in range(0, len(buckets), BLOCK):
            np.add.at(out, word[i:i + BLOCK], self.scores[buckets[i:i + BLOCK]])
        return out

    def identify(self, text: str | None) -> tuple[str, float]:
        """The main language of a text and how sure that is; ``und`` and 0 without a letter."""
        words = self.word_scores(text or "")
        if not len(words) or not self.languages:
            return UNKNOWN, 0.0
        chosen, shares = select_languages(words)
        best = chosen[int(np.argmax(shares))]
        total = words.sum(0)
        # Against the languages left out, the whole text speaks; against those kept, the share does.
        rivals = [i for i in range(len(total)) if i not in chosen]
        doubt = np.exp(np.minimum(0.0, total[rivals] - total[best])).sum() if rivals else 0.0
        return self.languages[best], float(shares.max() / (1 + doubt))


def mixture(words: np.ndarray, rounds: int = 12) -> tuple[np.ndarray, float]:
    """Shares of the languages (columns) and the log-likelihood at them."""
    top = words.max(1, keepdims=True)
    odds = np.exp(np.maximum(words - top, -60.0))
    shares = np.full(words.shape[1], 1 / words.shape[1])
    for _ in range(rounds if words.shape[1] > 1 else 0):
        new = shares * ((1 / (odds @ shares)) @ odds) / len(words)
        moved, shares = np.abs(new - shares).max(), new
        if moved < 1e-3:
            break
    return shares, float(np.log(odds @ shares).sum() + top.sum())


def select_languages(words: np.ndarray) -> tuple[list[int], np.ndarray]:
    """The language set with the highest penalised likelihood, and the shares within it."""
    chosen = list(range(words.shape[1]))
    penalty = 0.5 * np.log(len(words) + 1)
    shares, fit = mixture(words)
    while len(chosen) > 1:
        fewer = [c for i, c in enumerate(chosen) if i != int(np.argmin(shares))]
        less, refit = mixture(words[:, fewer])
        if refit + penalty < fit:
            break
        chosen, shares, fit = fewer, less, refit
    return chosen, shares


def learn_languages(docs: DataFrame, *, max_rows: int = 20_000, smoothing: float = 0.05) -> LanguageModel:
    """Fit the trigram distributions on documents with a ``lang``.

    Of each language about ``max_rows`` are used at most, chosen by a hash of the text, and one text
    at least; so a language is learned however rare it is. Rows without a language or a text are
    ignored; without any row the model knows no language.
    """
    known = docs.select("lang", "text").where("lang is not null and text is not null")
    place = F.pmod(F.xxhash64("text"), F.lit(1_000_000_000))
    sizes = known.groupBy("lang").agg(F.count("*").alias("size"), F.min(place).alias("first"))
    chosen = (known.join(F.broadcast(sizes), "lang")
              .where((place < F.lit(1e9 * max_rows) / F.col("size")) | (place == F.col("first"))).select("lang", "text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
                seen.setdefault(lang, np.zeros(BUCKETS, np.int64))
                seen[lang] += np.bincount(trigrams(text)[0], minlength=BUCKETS)
        for lang, counts in seen.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(used), pa.string()), "bucket": used, "n": counts[used]})

    rows = (chosen.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
            .groupBy("lang").agg(F.collect_list("bucket").alias("bucket"), F.collect_list("n").alias("n")).orderBy("lang").collect())
    counts = np.zeros((BUCKETS, len(rows)))
    for i, row in enumerate(rows):
        counts[row["bucket"], i] = row["n"]
    counts += smoothing
    return LanguageModel(tuple(r["lang"] for r in rows), np.log(counts / counts.sum(0)).astype(np.float32) if rows else np.zeros((BUCKETS, 0), np.float32))


def identified(text: str, model: LanguageModel) -> Column:
    """A struct of ``lang`` and ``score`` for a text column."""
    @F.arrow_udf("lang string, score double")
    def identify(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            found = [model.identify(t) for t in batch.to_pylist()]
            yield pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], ["lang", "score"])

    return identify(F.col(text))
