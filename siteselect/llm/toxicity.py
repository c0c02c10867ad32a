"""Toxicity scores from a weighted lexicon.

Texts are folded first (look-alike letters of other scripts, digits and signs that stand for
letters, punctuation), so that ``1d1ot`` and ``idiot`` are one term. An Aho-Corasick automaton then
finds every lexicon term that starts a word, in one pass over the text. A term inside an exception
phrase ("clown fish") does not count. The sum of the weights is divided by the logarithm of the
text's length, and a logistic curve turns it into a score from 0 to 1.

The lexicon is learned from labelled documents. Terms are word beginnings, since insults take
endings. A beginning enters when toxic documents hold it far more often than clean ones, and in so
many texts that this is no accident; a handful of texts can do, however many toxic ones there are.
Counts are taken per distinct text, so that copies do not vote twice.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteselect.llm.columns import id_text
from siteselect.session import stored

# Letters of other scripts that look like Latin ones, and what they stand for.
HOMOGLYPHS = {
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ј": "j",
    "ѕ": "s", "к": "k", "м": "m", "т": "t", "в": "b", "н": "h", "ԁ": "d", "ո": "n",
    "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
}
# Digits and signs written for letters.
SUBSTITUTIONS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s"}
# Characters that show nothing and only break up words.
INVISIBLE = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
# Neutral phrases that hold a term of abuse.
EXCEPTIONS = ("clown fish", "clown car", "trash can", "trash bag", "pathetic fallacy", "idiot proof")

SHORTEST, LONGEST = 3, 12


def _fold_table() -> dict[int, str | None]:
    table: dict[int, str | None] = {c: " " for c in range(128) if not chr(c).isalnum()}
    table |= {ord(k): v for k, v in (HOMOGLYPHS | SUBSTITUTIONS).items()}
    table |= {0xFF21 + i: chr(97 + i) for i in range(26)} | {0xFF41 + i: chr(97 + i) for i in range(26)}
    return table | {ord(c): None for c in INVISIBLE}


FOLD = _fold_table()


def fold(text: str | None) -> str:
    """The text in lower case with look-alikes resolved and one space around each word."""
    return f" {' '.join((text or '').lower().translate(FOLD).split())} "


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of word beginnings, exception phrases, and the logistic curve over the density."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    intercept: float = -4.0
    slope: float = 12.0
    _automaton: list = field(default_factory=list, repr=False, compare=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_automaton": []}

    def automaton(self) -> ahocorasick.Automaton:
        """Terms and phrases as one automaton, built once per process."""
        if not self._automaton:
            found = ahocorasick.Automaton()
            for term, weight in self.weights.items():
                found.add_word(f" {term}", (len(term) + 1, weight))
            for phrase in self.exceptions:
                found.add_word(fold(phrase)[:-1], (len(fold(phrase)) - 1, None))
            found.make_automaton()
            self._automaton.append(found)
        return self._automaton[0]

    def density(self, text: str | None) -> float:
        """Summed weights of the terms outside exception phrases, over the log of the word count."""
        folded = fold(text)
        if not self.weights:
            return 0.0
        terms, excused = [], []
        for end, (length, weight) in self.automaton().iter(folded):
            (excused if weight is None else terms).append((end - length + 1, end, weight))
        if excused:
            starts = {s for s, _, _ in excused}
            inside = {s for s, _, _ in terms if s in starts or any(a <= s < b for a, b, _ in excused)}
            terms = [t for t in terms if t[0] not in inside]
        # Of terms that begin at one place, the heaviest counts.
        best: dict[int, float] = {}
        for start, _, weight in terms:
            best[start] = max(weight, best.get(start, 0.0))
        return sum(best.values()) / math.log2(2 + folded.count(" "))

    def score(self, density: Column) -> Column:
        """The probability that a text of this density is toxic."""
        return 1 / (1 + F.exp(-(self.intercept + self.slope * density)))


def _distinct_words() -> Column:
    @F.arrow_udf("array<string>")
    def words(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array([sorted(set(fold(t).split())) for t in batch.to_pylist()], pa.list_(pa.string()))

    return words(F.col("text"))


def _density(model: ToxicityModel) -> Column:
    @F.arrow_udf("double")
    def density(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array([model.density(t) for t in batch.to_pylist()], pa.float64())

    return density(F.col("text"))


def _lexicon(counts: dict[str, tuple[int, int]], toxic: int, clean: int, min_weight: float) -> dict[str, float]:
    """The shortest telling beginnings, lengthened as long as nearly all of their uses agree."""
    def weight(term: str) -> float:
        a, b = counts[term]
        return math.log((a + 0.5) / (toxic + 1)) - math.log((b + 0.5) / (clean + 1))

    telling = {t for t in counts if weight(t) >= min_weight}
    children: dict[str, list[str]] = {}
    for term in telling:
        children.setdefault(term[:-1], []).append(term)
    out = {}
    for term in sorted(telling):
        if term[:-1] in telling:
            continue
        while longer := [c for c in children.get(term, ()) if counts[c][0] >= 0.95 * counts[term][0]]:
            term = longer[0]
        out[term] = weight(term)
    return out


def learn_toxicity(docs: DataFrame, labels: DataFrame, *, max_rows: int = 60_000,
                   min_weight: float = 2.5, exceptions: tuple[str, ...] = EXCEPTIONS) -> ToxicityModel:
    """Fit the lexicon and the curve on labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0). At most about ``max_rows`` labelled documents
    are used, chosen by a hash of their ids. A term needs a log-odds weight of ``min_weight``, and
    evidence enough that less than one of all terms is expected to enter by chance.
    Null labels are ignored; a document labelled twice counts as toxic if any label says so. Of equal
    texts one counts, as toxic if any is; only rows that repeat its id too count with it.
    Without a toxic or a clean document the lexicon is empty and every score is near 0.
    """
    known = (labels.where("toxic is not null and doc_id is not null").groupBy("doc_id")
             .agg(F.max(F.col("toxic").cast("int")).alias("toxic")))
    share = min(1.0, max_rows / max(1, known.count()))
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)
    # Ids and labels go to the documents (both tables have about max_rows rows at most), so no text moves.
    hashed = id_text(docs).withColumn("same", F.xxhash64("text"))
    texts = stored(hashed.join(F.broadcast(known.where(chosen)), "doc_id").groupBy("same")
                   .agg(F.max("toxic").alias("toxic"), F.min("doc_id").alias("doc_id")), "labelled-texts")
    rows = hashed.join(F.broadcast(texts), ["doc_id", "same"]).select("toxic", "text")
    sizes = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return ToxicityModel({}, exceptions)
    words = (rows.select("toxic", F.explode(_distinct_words()).alias("word")).where(F.length("word") >= SHORTEST)
             .groupBy("word").agg(F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b")))
    cuts = F.sequence(F.lit(SHORTEST), F.least(F.length("word"), F.lit(LONGEST)))
    terms = (words.select(F.explode(F.transform(cuts, lambda n: F.col("word").substr(F.lit(1), n))).alias("term"), "a", "b")
             .groupBy("term").agg(F.sum("a").alias("a"), F.sum("b").alias("b")).where("a > 0").persist())
    a, b, share = F.col("a"), F.col("b"), toxic / (toxic + clean)
    weight = F.log((a + 0.5) / (toxic + 1)) - F.log((b + 0.5) / (clean + 1))
    # Chernoff's bound: a term spread by chance is this lopsided with a probability of exp(-evidence) at most.
    evidence = a * F.log(a / ((a + b) * share)) + F.when(b > 0, b * F.log(b / ((a + b) * (1 - share)))).otherwise(0.0)
    telling = terms.where((a > 1) & (weight >= min_weight) & (evidence >= math.log(max(1, terms.count()))))
    counts = {r["term"]: (r["a"], r["b"]) for r in telling.collect()}
    terms.unpersist()
    model = ToxicityModel(_lexicon(counts, toxic, clean, min_weight), exceptions)
    seen = (rows.select("toxic", F.round(_density(model), 2).alias("x")).groupBy("x").agg(
        F.sum("toxic").alias("a"), F.count("*").alias("n")).collect())
    intercept, slope = fit_curve([r["x"] for r in seen], [r["a"] for r in seen], [r["n"] for r in seen])
    return ToxicityModel(model.weights, exceptions, intercept, slope)


def fit_curve(x: list[float], hits: list[int], n: list[int], ridge: float = 1e-2) -> tuple[float, float]:
    """Logistic regression on counted densities, by Newton's method with a small ridge."""
    z, hits_, n_ = np.column_stack([np.ones(len(x)), x]), np.array(hits, float), np.array(n, float)
    w = np.array([-3.0, 5.0])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -60, 60)))
        gradient = z.T @ (hits_ - n_ * p) - ridge * w
        step = np.linalg.solve((z * (n_ * p * (1 - p))[:, None]).T @ z + ridge * np.eye(2), gradient)
        w = w + np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(w[0]), float(w[1])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Each row's ``doc_id``, ``density`` and ``score``; null and empty texts have density 0."""
    return (id_text(docs).select("doc_id", _density(model).alias("density"))
            .withColumn("score", model.score(F.col("density"))))
