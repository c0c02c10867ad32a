"""Document likelihood under a subword lattice.

A text is a sequence of words and an end. The language model draws subword pieces one by one; a
word can come about by any of its segmentations into pieces, and the forward recursion sums all of
them in log space. So words never seen in training get the probability of their parts.

The pieces are those of an existing vocabulary. Its scores give the first weights, and
expectation-maximisation fits them to the training documents: every round goes over all distinct
words, however rare or long. A word that training has seen is a segmentation of its own,
weighted by its discounted count; what the discount sets free goes to the subword lattice.

A corpus mixes languages, so counts are kept for each class of documents (their language), and a
text's probability is marginal over the classes too: scoring never looks at a document's class.
Beside the model's score stands a smoothed word unigram as a base, from exact counts.

Frequent words make up most of a corpus, and their weights travel with the tasks in a table of
bounded size. Only the other words of a document are joined with the full count table.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteselect.llm.columns import id_text, utf8
from siteselect.session import stored

SPACE = "▁"
# Word counts sent to every task.
FREQUENT = 100_000
# More characters than any piece has.
LONGEST = 64
# Words a task counts before it hands them on.
COUNTED = 500_000
WORDS_A_TASK = 100_000
# Characters whose segmentations are summed at once.
BLOCK = 1 << 17
# Taken off every count for words not seen yet, and the most classes with counts of their own.
DISCOUNT = 0.7
CLASSES = 15


def tokens(text: bytes) -> list[bytes]:
    """Words in lower case (A to Z only)."""
    return text.lower().split()


@dataclass
class Lattice:
    """Natural log-probabilities of pieces and of a byte."""

    pieces: dict[str, float]
    byte: float

    def __post_init__(self) -> None:
        # Probabilities of pieces, and 0 for mere beginnings of pieces.
        self.weights = {p[:n]: 0.0 for p in self.pieces for n in range(1, len(p))} | {p: math.exp(w) for p, w in self.pieces.items()}

    def __reduce__(self) -> tuple:
        return Lattice, (self.pieces, self.byte)

    def edges(self, word: str) -> list[tuple[int, int, str, float]]:
        """Every piece in a word: where it starts and ends, its name and probability.

        A character without a piece of its own is written in bytes, named ''.
        """
        out, known, size = [], self.weights.get, len(word)
        for i in range(size):
            if not known(word[i]):
                out.append((i, i + 1, "", math.exp(self.byte * len(word[i].encode("utf-8", "replace")))))
            for j in range(i + 1, size + 1):
                piece = word[i:j]
                weight = known(piece)
                if weight is None:
                    break
                if weight:
                    out.append((i, j, piece, weight))
        return out

    def forward(self, edges: list[tuple], size: int) -> float:
        """Log-probability of a word of ``size`` characters, over all its segmentations.

        The recursion keeps each position's sum relative to a running logarithm, which moves on
        whenever the sums get small; so no word is too long.
        """
        total, shift = [1.0] + [0.0] * size, 0.0
        for i, j, _, weight in edges:
            here = total[i]
            if here < 1e-200:  # pieces are shorter than what lies between two shifts
                total[i:i + LONGEST] = [t / here for t in total[i:i + LONGEST]]
                shift += math.log(here)
                here = 1.0
            total[j] += here * weight
        return math.log(total[size]) + shift

    def word(self, word: bytes) -> float:
        """Log-probability of a word."""
        text = SPACE + word.decode("utf-8", "replace")
        size = len(text)
        if size > LONGEST:
            return self.forward(self.edges(text), size)
        total, known = [1.0] + [0.0] * size, self.weights.get
        for i in range(size):  # the same recursion, without room for long words
            here = total[i]
            if not known(text[i]):
                total[i + 1] += here * math.exp(self.byte * len(text[i].encode("utf-8", "replace")))
            for j in range(i + 1, size + 1):
                weight = known(text[i:j])
                if weight is None:
                    break
                total[j] += here * weight
        return math.log(total[size]) if total[size] > 1e-290 else self.forward(self.edges(text), size)

    def expected(self, words: Iterable[bytes]) -> Counter:
        """How often each piece is used for distinct words, over all segmentations; '' counts bytes."""
        names = [*self.pieces, ""]
        found = ahocorasick.Automaton()
        for i, piece in enumerate(self.pieces):
            found.add_word(piece, i)
        found.make_automaton()
        lengths = np.array([*map(len, self.pieces), 1])
        logs = np.array([*self.pieces.values(), self.byte])
        used, block, held = np.zeros(len(names)), [], 0
        for word in words:
            block.append(SPACE + word.decode("utf-8", "replace"))
            held += len(block[-1])
            if held > BLOCK:
                used += _piece_use(block, found, lengths, logs)
                block, held = [], 0
        if block:
            used += _piece_use(block, found, lengths, logs)
        return Counter({names[i]: float(used[i]) for i in np.flatnonzero(used)})

    def refit(self, used: dict[str, float]) -> Lattice:
        """The model with weights in proportion to use; unused pieces keep a small share."""
        in_bytes = used.get("", 0.0) + 1.0
        total = sum(v for k, v in used.items() if k) + 0.01 * len(self.pieces) + in_bytes
        return Lattice({p: math.log((used.get(p, 0.0) + 0.01) / total) for p in self.pieces}, math.log(in_bytes / 256 / total))


def _piece_use(texts: list[str], found: ahocorasick.Automaton, lengths: np.ndarray, logs: np.ndarray) -> np.ndarray:
    """Expected uses of each piece in all segmentations of ``texts``; the last entry counts bytes.

    The forward and backward recursions take one step for each position, for all texts at once. They
    stay in logarithms, so no text is too long.
    """
    sizes, joined = np.array([len(t) for t in texts]), "".join(texts)
    first, text = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(texts)), sizes)
    last, piece = np.fromiter(chain.from_iterable(found.iter(joined)), np.int64).reshape(-1, 2).T
    # Characters without a piece of their own are written in bytes.
    bare = np.ones(len(joined), bool)
    bare[last[lengths[piece] == 1]] = False
    bare = np.flatnonzero(bare)
    codes = np.frombuffer(joined.encode("utf-32-le"), "<u4")[bare]
    weight = np.concatenate([logs[piece], logs[-1] * (1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF))])
    last, piece = np.concatenate([last, bare]), np.concatenate([piece, np.full(len(bare), len(logs) - 1)])
    start = last + 1 - lengths[piece]
    inside = start >= first[text[last]]  # not across two texts
    last, piece, start, weight = last[inside], piece[inside], start[inside], weight[inside]
    # A text has one node more than characters.
    at = text[last]
    a, b, begin = start + at, last + 1 + at, start - first[at]
    end = begin + lengths[piece]
    before, after = np.full(len(joined) + len(texts), -np.inf), np.full(len(joined) + len(texts), -np.inf)
    heads = first + np.arange(len(texts))
    before[heads] = after[heads + sizes] = 0.0
    # Pieces that start at one place end at different ones, and the other way round.
    for edges in _by_position(begin):
        before[b[edges]] = np.logaddexp(before[b[edges]], before[a[edges]] + weight[edges])
    for edges in reversed(_by_position(end)):
        after[a[edges]] = np.logaddexp(after[a[edges]], after[b[edges]] + weight[edges])
    return np.bincount(piece, np.exp(before[a] + weight + after[b] - before[heads + sizes][at]), len(logs))


def _by_position(position: np.ndarray) -> list[np.ndarray]:
    """The indices of equal positions, in rising order of position."""
    small = position.astype(np.uint16) if position.max() < 1 << 16 else position  # sorts faster
    return np.split(np.argsort(small, kind="stable"), np.cumsum(np.bincount(position))[:-1])


def vocabulary(path: str) -> Lattice:
    """A SentencePiece vocabulary with its own scores as first weights.

    Scores of a unigram model are log-probabilities. A merge model's count down by rank, so there a
    piece weighs one over its rank, as word frequencies do.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    scores = {model.id_to_piece(i): model.get_score(i) for i in ids}
    scores = {p: s for p, s in scores.items() if SPACE not in p[1:] and p.lower() == p or len(p) == 1}
    if min(scores.values()) < -1000:
        scores = {p: -math.log(10 - s) for p, s in scores.items()}
    total = math.log(sum(math.exp(s) for s in scores.values()) * 1.01)
    return Lattice({p: s - total for p, s in scores.items()}, -12.0)


def word_counts(docs: DataFrame, classes: list[str | None]) -> DataFrame:
    """``word``, ``n`` over all texts, and ``by``, its counts in each class.

    Tasks add up their own words first. The last class takes every document outside the others.
    """
    place = {c: i for i, c in enumerate(classes[:-1])}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: list[Counter] = [Counter() for _ in classes]

        def drained() -> Iterator[pa.RecordBatch]:
            for i, words in enumerate(seen):
                yield pa.RecordBatch.from_pydict({"word": pa.array(words.keys(), pa.binary()), "class": pa.array([i] * len(words), pa.int32()),
                                                  "k": pa.array(words.values(), pa.int64())})
                words.clear()

        for batch in batches:
            for text, kind in zip(utf8(batch["text"]), batch["class"].to_pylist(), strict=True):
                seen[place.get(kind, -1)].update(tokens(text))
                if sum(map(len, seen)) > COUNTED:
                    yield from drained()
        yield from drained()

    counts = docs.select("text", "class").mapInArrow(count, "word binary, class int, k long")
    by = F.array(*[F.sum(F.when(F.col("class") == i, F.col("k")).otherwise(0)) for i in range(len(classes))])
    return counts.groupBy("word").agg(F.sum("k").alias("n"), by.alias("by"))


@dataclass
class DocumentModel:
    """The fitted lattice, the word counts, and their totals over all classes and in each."""

    lattice: Lattice
    counts: DataFrame
    frequent: pa.Table
    texts: list[int]
    words: list[int]
    distinct: list[int]
    all_distinct: int

    @property
    def train_tokens(self) -> int:
        """Words and ends of the training documents."""
        return sum(self.words) + sum(self.texts)

    @property
    def base_total(self) -> float:
        """What a count plus one half is divided by in the base."""
        return self.train_tokens + 0.5 * (self.all_distinct + (sum(self.texts) > 0) + 1)

    def shares(self) -> list[tuple[float, float, float]]:
        """For each class: its weight among texts, its tokens, and the share its discounts set free."""
        texts = sum(self.texts) + len(self.texts)
        return [((t + 1) / texts, w + t + 1.0, (DISCOUNT * v + 1) / (w + t + 1.0)) for t, w, v in zip(self.texts, self.words, self.distinct, strict=True)]

    def free(self) -> float:
        """The share of all tokens that discounts leave to the lattice."""
        return (DISCOUNT * self.all_distinct + 1) / (self.train_tokens + 1.0)


def frequent_words(counts: DataFrame) -> pa.Table:
    """The rows of ``counts`` from the lowest count on that at most ``FREQUENT`` words reach."""
    level = F.floor(8 * F.log2("n"))
    at, held = None, 0
    for row in sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True):
        held += row["count"]
        if held > FREQUENT:
            break
        at = row["level"]
    return counts.where(F.lit(False) if at is None else level >= at).toArrow()


def piece_use(words: DataFrame, lattice: Lattice) -> dict[str, float]:
    """How often each piece is used for the rows of ``word``, over all segmentations."""
    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used = lattice.expected(word for batch in batches for word in batch["word"].to_pylist())
        yield pa.RecordBatch.from_pydict({"piece": pa.array(used.keys(), pa.string()), "n": pa.array(used.values(), pa.float64())})

    return {r["piece"]: r["n"] for r in words.mapInArrow(expect, "piece string, n double").groupBy("piece").agg(F.sum("n").alias("n")).collect()}


def learn(docs: DataFrame, vocabulary_path: str, *, class_column: str = "lang", rounds: int = 4) -> DocumentModel:
    """Count the words of ``docs`` and fit the lattice to them.

    The ``CLASSES`` most frequent values of ``class_column`` form classes; all other documents,
    those with null too, form one more. Without documents the vocabulary's own scores stay.
    """
    docs = docs.select("text", F.col(class_column).cast("string").alias("class"))
    sizes = {r["class"]: r["count"] for r in docs.where("class is not null").groupBy("class").count().orderBy(F.desc("count"), "class").limit(CLASSES).collect()}
    classes = [*sizes, None]
    texts = [*sizes.values(), docs.count() - sum(sizes.values())]
    counts = stored(word_counts(docs, classes), "word-counts")
    by = [F.col("by")[i] for i in range(len(classes))]
    total = counts.agg(F.count("*").alias("v"), *[F.coalesce(F.sum(c), F.lit(0)).alias(f"w{i}") for i, c in enumerate(by)],
                       *[F.count_if(c > 0).alias(f"v{i}") for i, c in enumerate(by)]).first()
    frequent = frequent_words(counts)
    lattice = vocabulary(vocabulary_path)
    if total["v"]:
        # Words are few bytes but take long to work on, so they are dealt out by number.
        words = counts.select("word").repartition(1 + total["v"] // WORDS_A_TASK).persist()
        for _ in range(rounds):
            lattice = lattice.refit(piece_use(words, lattice))
        words.unpersist()
    n = range(len(classes))
    return DocumentModel(lattice, counts, frequent, texts, [total[f"w{i}"] for i in n], [total[f"v{i}"] for i in n], total["v"])


def _log_sum(a: Column, b: Column) -> Column:
    """The logarithm of a sum from the logarithms of its terms; null stands for a term of 0."""
    return F.greatest(a, b) + F.coalesce(F.log1p(F.exp(-F.abs(a - b))), F.lit(0.0))


def score_documents(docs: DataFrame, model: DocumentModel) -> DataFrame:
    """Each row's ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` (both log10).

    A null text is empty: only its end is scored. Repeated rows are scored each on their own.
    """
    lattice, shares, free, total, below = model.lattice, model.shares(), model.free(), model.train_tokens + 1.0, model.base_total
    common = {w: i for i, w in enumerate(model.frequent["word"].to_pylist())}
    n = model.frequent["n"].to_numpy().astype(float)
    by = np.array(pa.array([], pa.int64()) if not common else model.frequent["by"].combine_chunks().flatten(), float).reshape(len(n), len(shares))
    parts = np.exp(np.array([lattice.word(w) for w in common], float))
    anywhere = np.maximum(n - DISCOUNT, 0) / total + free * parts
    weights = np.column_stack([np.log10((n + 0.5) / below)] + [np.log10(np.maximum(by[:, i] - DISCOUNT, 0) / size + left * anywhere) for i, (_, size, left) in enumerate(shares)])
    texts = sum(model.texts)
    ends = np.array([math.log10((texts + 0.5) / below)] + [math.log10(share * (t + 1) / size) for t, (share, size, _) in zip(model.texts, shares, strict=True)])
    weights = weights.astype(np.float64)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                out = []
                for text in utf8(part["text"]):
                    words = tokens(text)
                    places = [common.get(w, -1) for w in words]
                    found = np.array(places, np.int64)
                    rare = Counter(w for w, i in zip(words, places, strict=True) if i < 0) if len(words) and found.min() < 0 else {}
                    found = found[found >= 0]
                    sums = ends + weights[found].sum(0)
                    out.append((len(words) + 1, len(found) + (texts > 0), sums.tolist(), [{"word": w, "k": k} for w, k in rare.items()]))
                kinds = (pa.int64(), pa.int64(), pa.list_(pa.float64()), pa.list_(pa.struct([("word", pa.binary()), ("k", pa.int64())])))
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["row"], *(pa.array([r[i] for r in out], t) for i, t in enumerate(kinds))],
                                                 ["doc_id", "row", "n_tokens", "n_known", "sums", "rare"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = stored(id_text(docs).withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        score, f"doc_id {kind}, row long, n_tokens long, n_known long, sums array<double>, rare array<struct<word:binary,k:long>>"), "scored")

    @F.arrow_udf("double")
    def in_parts(words: Iterator[pa.Array]) -> Iterator[pa.Array]:
        seen: dict[bytes, float] = {}  # the join brings equal words together
        for batch in words:
            out = []
            for word in batch.to_pylist():
                if (weight := seen.get(word)) is None:
                    if len(seen) > 10_000:
                        seen.clear()
                    weight = seen[word] = lattice.word(word)
                out.append(weight)
            yield pa.array(out, pa.float64())

    rest = (rows.select("row", F.explode("rare").alias("w")).select("row", "w.*").join(model.counts, "word", "left")
            .withColumn("n", F.coalesce("n", F.lit(0))).withColumn("parts", in_parts("word")))
    # All in natural logarithms: a long word's probability is too small for a double.
    anywhere_ = _log_sum(F.log((F.col("n") - DISCOUNT) / total), math.log(free) + F.col("parts"))
    inside = [_log_sum(F.log((F.col("by")[i] - DISCOUNT) / size), math.log(left) + F.col("anywhere")) / math.log(10) for i, (_, size, left) in enumerate(shares)]
    rest = rest.withColumn("anywhere", anywhere_).groupBy("row").agg(
        F.sum(F.when(F.col("n") > 0, F.col("k")).otherwise(0)).alias("seen"),
        F.array(F.sum(F.col("k") * F.log10((F.col("n") + 0.5) / F.lit(below))), *[F.sum(F.col("k") * c) for c in inside]).alias("more"))
    both = rows.drop("rare").join(rest, "row", "left").withColumn("sums", F.when(F.col("more").isNull(), F.col("sums")).otherwise(F.zip_with("sums", "more", lambda a, b: a + b)))
    likely = [F.col("sums")[i + 1] for i in range(len(shares))]
    top = F.greatest(*likely) if len(likely) > 1 else likely[0]
    return both.select("doc_id", "n_tokens", (F.col("n_known") + F.coalesce("seen", F.lit(0))).alias("n_known"), F.col("sums")[0].alias("base_score"),
                       (top + F.log10(sum(F.pow(F.lit(10.0), c - top) for c in likely))).alias("score"))
