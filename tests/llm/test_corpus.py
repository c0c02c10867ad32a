"""The corpus operators against plain versions of their rules, on small invented texts."""

import hashlib
import math
import os
import random
import struct
from collections import Counter

import pytest
import sentencepiece
import zstandard
from tokenizers import Tokenizer

from siteselect.llm import decontamination, language, lattice_lm, near_duplicates, packing, repetition, sharding, toxicity, warc
from siteselect.llm.token_counts import TokenTransducer
from siteselect.operators import graph
from siteselect.session import run_dir

DOCS = "doc_id long, text string, row string"
# Made up for the tests: null, empty, blank, repeated and long texts, with a column whose name clashes.
ODD = [(1, None, "a"), (2, "", "b"), (3, "   \n ", "c"), (4, "one two three", "d"), (4, "one two three", "d"), (None, "one two three", "e"), (5, "word " * 30_000, "f"), (6, "x" * 50_000, "g")]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, DOCS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_toxicity_folds_and_excuses(spark, odd, none):
    model = toxicity.ToxicityModel({"blort": 5.0, "clown": 4.0}, ("clown fish",))
    heavy = [model.density(t) for t in ("a blort", "a BL0RT!", "a blоrts", "the blort, blort")]
    assert all(d > 0 for d in heavy) and heavy[3] > heavy[0]
    assert [model.density(t) for t in (None, "", "ablort", "a clown fish")] == [0, 0, 0, 0]
    assert model.density("clown fish clown") > 0
    rows = [(i, f"some {'blorting' if i % 4 == 0 else 'decent'} text {i}") for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(80)], "doc_id long, toxic int")
    learned = toxicity.learn_toxicity(docs, labels)
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, learned).collect()}
    assert all((scores[i] >= 0.3) == (i % 4 == 0) for i in scores)
    assert toxicity.score_toxicity(odd, learned).count() == len(ODD)
    assert toxicity.learn_toxicity(none, labels).weights == {}


def test_rare_terms_of_abuse_are_learned(spark):
    # Made up: one toxic text in fifty has the rare insult, all others the common one.
    rows = [(i, f"some {'decent' if i % 4 else 'zorgling' if i % 200 == 0 else 'blorting'} text {i}", "") for i in range(2000)]
    learned = toxicity.learn_toxicity(spark.createDataFrame(rows, DOCS), spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(2000)], "doc_id long, toxic int"))
    assert len(learned.weights) == 2 and learned.density("a zorgling") > 0 and learned.density("a decent text 200") == 0


def test_toxicity_equals_a_plain_term_search(spark):
    # Made up: insults in several spellings, some of them excused, and words that hold a term inside.
    weights, phrases = {"blort": 5.0, "blorting": 7.0, "zorg": 3.0}, ("zorg lamp",)
    model, pick = toxicity.ToxicityModel(weights, phrases), random.Random(9)
    parts = ["blort", "blorting", "BL0RT", "zorg", "zorgs", "zorg lamp", "lamp", "ablort", "fine", "words", "z\u043erg"]
    docs = [(i, " ".join(pick.choice(parts) for _ in range(pick.randrange(12))), "") for i in range(300)]

    def plain(text):
        words = toxicity.fold(text).split()
        found = [max((w for t, w in weights.items() if word.startswith(t)), default=0.0) for word in words]
        excused = {i for i in range(len(words) - 1) if words[i] == "zorg" and words[i + 1].startswith("lamp")}
        return sum(w for i, w in enumerate(found) if i not in excused) / math.log2(2 + toxicity.fold(text).count(" "))

    got = {r["doc_id"]: r["density"] for r in toxicity.score_toxicity(spark.createDataFrame(docs, DOCS), model).collect()}
    assert all(math.isclose(got[i], plain(t), abs_tol=1e-12) for i, t, _ in docs) and len({round(x, 6) for x in got.values()}) > 20


def test_copies_of_a_labelled_text_count_once(spark):
    docs = [(i, "blort one two", "") for i in range(50)] + [(100 + i, f"blort text {i}", "") for i in range(30)] + [(200 + i, f"decent text {i}", "") for i in range(60)]
    labels = spark.createDataFrame([(d[0], int(d[0] < 200)) for d in docs], "doc_id long, toxic int")
    once = [docs[0], *docs[50:]]
    models = [toxicity.learn_toxicity(spark.createDataFrame(d, DOCS), labels) for d in (docs, once)]
    assert models[0] == models[1] and models[0].weights


def _split_groups(spark, texts, shards):
    """Assign shards, check that they are even, and return the share of linked groups that are split."""
    got = sharding.assign_shards(spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], DOCS), shards=shards).collect()
    slots, groups = {}, {}
    for r in got:
        slots.setdefault(r["shard"], []).append(r["slot"])
        groups.setdefault(texts[r["doc_id"]], []).append(r["shard"])
    assert len(got) == len(texts) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(v) == list(range(len(v))) for v in slots.values())
    linked = [g for g in groups.values() if len(g) > 1]
    return sum(len(set(g)) > 1 for g in linked) / len(linked)


def test_shards_are_even_and_keep_groups(spark, odd, none):
    copies = ["same"] * 300 + [f"t{i % 700}" for i in range(1700)]
    assert _split_groups(spark, copies + [f"alone {i}" for i in range(2000)], 8) <= 0.05
    # Where every document is linked, no gap can be filled without splitting groups: most still stay whole.
    assert _split_groups(spark, copies * 2, 8) < 0.5
    assert sharding.assign_shards(odd, shards=3).count() == len(ODD)
    assert sharding.assign_shards(none, shards=3).count() == 0


def test_components_of_a_long_chain(spark):
    order = list(range(300))
    random.Random(3).shuffle(order)
    edges = list(zip(order, order[1:])) + [(1000, 1001), (5, 5)]
    got = {r["node"]: r["component"] for r in graph.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert len({got[i] for i in order}) == 1 and got[1000] == got[1001] != got[0]


def test_close_fingerprints_are_linked(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PAIRED", 8)
    pick = random.Random(5)
    base = [pick.getrandbits(63) for _ in range(40)]
    values = {b ^ sum({1 << pick.randrange(63) for _ in range(pick.randrange(4))}) for b in base for _ in range(6)}
    values |= {base[0] ^ (1 << a) ^ (1 << b) for a in range(12) for b in range(12)}  # one long posting list
    found = near_duplicates.links(spark.createDataFrame([(v,) for v in values], "f long"), 2)
    label = {r["node"]: r["component"] for r in graph.components(found).collect()}
    for a in values:
        for b in values:
            if a < b and (a ^ b).bit_count() <= 2:
                assert label[a] == label[b]
    assert len({label.get(v, v) for v in values}) >= 30


def test_one_of_each_near_copy_stays(spark, odd, none):
    kept = near_duplicates.without_near_duplicates(odd)
    assert kept.columns == odd.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 4, 5, 6]
    assert near_duplicates.near_duplicates(none).count() == 0


def test_benchmark_windows_are_found(spark, odd, none):
    passage = " ".join(f"w{i}" for i in range(14))
    docs = spark.createDataFrame([(1, f"a {passage.upper()}, b", ""), (2, "w0 w1 w2 w3 w4 w5 w6 w7 w8 x", ""), (3, "tiny-item here", ""), (4, None, "")], DOCS)
    items = spark.createDataFrame([(10, passage), (9, "Tiny item"), (8, ""), (7, None)], "item_id long, text string")
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in decontamination.contamination(docs, items).collect()}
    assert got == {1: (16, 14, ["10"]), 2: (10, 0, []), 3: (3, 2, ["9"]), 4: (0, 0, [])}
    near = decontamination.matches(spark.createDataFrame([(1, "item so tiny")], "row long, text string"), items, slack=2).collect()
    assert [(r["item_id"], r["exact"]) for r in near] == [("9", False)]
    assert decontamination.without_contamination(odd, items).count() == len(ODD)
    assert decontamination.contamination(none, items).count() == 0


def test_exact_and_close_passages_equal_a_plain_search(spark):
    pick, size, slack = random.Random(8), 4, 2
    text = lambda n: " ".join(pick.choice("abcdefg") for _ in range(n))
    docs = [(i, text(pick.randrange(25)), "mine") for i in range(80)]
    items = [(i, text(pick.choice([1, 2, 3, 4, 5, 6]))) for i in range(12)] + [(99, "a")]
    windows = {i: {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} for i, t in items for w in [t.split()]}
    counts = Counter(w for _, t, _ in docs for w in t.split())
    found = decontamination.contamination(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string"), size=size, slack=slack)
    for r in found.collect():
        words = docs[r["doc_id"]][1].split()
        hit, exact, near = set(), set(), set()
        for item, phrases in windows.items():
            for phrase in phrases:
                for at in range(len(words)):
                    if tuple(words[at:at + len(phrase)]) == phrase:
                        hit |= set(range(at, at + len(phrase)))
                        exact.add(str(item))
                # Close: all words of the window around a place of its rarest one.
                _, offset, rare = min((counts[w], i, w) for i, w in enumerate(phrase))
                for at in (i - offset for i, w in enumerate(words) if w == rare and len(phrase) > 1):
                    if set(phrase) <= set(words[max(0, at - slack):max(0, at + len(phrase) + slack)]):
                        near.add(str(item))
        assert (r["n_words"], r["n_hit"], r["items"], r["near_items"]) == (len(words), len(hit), sorted(exact), sorted(near - exact))


def test_filters_keep_all_columns(spark):
    docs = spark.createDataFrame([(1, "some words here", "mine", 5)], "doc_id long, text string, _row string, row int")
    items = spark.createDataFrame([(1, "other")], "item_id long, text string")
    for kept in (decontamination.without_contamination(docs, items), near_duplicates.without_near_duplicates(docs)):
        assert kept.columns == docs.columns and [tuple(r) for r in kept.collect()] == [(1, "some words here", "mine", 5)]


def test_mixed_and_single_languages(spark, odd, none):
    rows = [("aa", "lalo mila lola " * 5), ("bb", "krut grom drek " * 5), (None, "zzz")] * 5
    model = language.learn_languages(spark.createDataFrame(rows, "lang string, text string"))
    assert model.identify("mila lola")[0] == "aa" and model.identify("grom krut 12")[0] == "bb"
    main, share = model.identify("lalo mila lola mila lalo lola lalo mila lola lalo krut grom drek krut")
    assert main == "aa" and 0.5 < share < 0.9
    assert [model.identify(t) for t in (None, "", "12 !?")] == [("und", 0.0)] * 3
    assert odd.select(language.identified("text", model)).count() == len(ODD)
    assert language.learn_languages(none.selectExpr("text", "row as lang")).identify("abc") == ("und", 0.0)


def test_rare_languages_are_learned(spark):
    rows = [("aa", f"lalo mila lola {'la' * i}") for i in range(400)] + [("bb", "krut grom drek"), ("cc", "sipe pesi spie")]
    model = language.learn_languages(spark.createDataFrame(rows, "lang string, text string"), max_rows=5)
    assert model.languages == ("aa", "bb", "cc") and model.identify("grom krut")[0] == "bb"


def test_packing_is_tight_and_reads_back(spark, odd, none):
    path = vocabulary("byte_bpe_50k.json")
    own, real = packing.tokenizer(path), Tokenizer.from_file(path)
    texts = ["", " ", "a  b", "x <|endoftext|> y", "a b", "don't\n you ", " a"]
    for text in texts:
        assert list(struct.unpack(f"<{len(own.ids(text)) // 4}I", own.ids(text))) == real.encode(text, add_special_tokens=False).ids
    got = packing.pack(odd, path, size=64).collect()
    places = {}
    for r in got:
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for held in places.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= 64
    assert len(places) == -(-sum(r["length"] for r in got) // 64)
    assert packing.pack(none, path).count() == 0


def test_local_search_empties_bins():
    bins = Counter({(6, 3): 2, (5, 4): 2, (2,): 1, (1, 1): 1})
    better = packing.local_search(bins, 10)
    count = lambda b: sum((Counter({x: k * n for x, k in Counter(held).items()}) for held, n in b.items()), Counter())
    assert count(better) == count(bins) and sum(better.values()) == 4


def test_archives_read_back_and_reject_damage(spark, scratch):
    rows = [(2, "http://a", "<p>same</p>"), (1, "http://b", "<p>same</p>"), (3, None, None), (4, "http://c", "é" * 40_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r for r in warc.archive(pages).collect()}
    assert {k: (r["record_type"], r["refers_to"], r["payload_bytes"]) for k, r in got.items()} == {
        1: ("response", None, 11), 2: ("revisit", 1, 11), 3: ("response", None, 0), 4: ("response", None, 80_000)}
    assert got[2]["payload_digest"] == warc.digest(b"<p>same</p>")
    assert warc.archive(pages.where("false")).count() == 0
    record = warc.encode("urn:page:1", "http://a", b"abc", None, "2026-01-01T00:00:00Z")
    assert warc.decode(record).http[1] == b"abc"
    for broken in (record[:-5], record.replace(b"abc", b"abd"), record.replace(b"WARC-Date", b"X"), b""):
        with pytest.raises(warc.ArchiveError):
            warc.decode(broken)


def test_archives_share_a_trained_dictionary(spark, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 20_000)
    # Made up: pages with much markup in common.
    pick = random.Random(4)
    html = [f"<html><head><title>Page {i}</title></head><body class='article wide'>" + "".join(
        f"<p class='paragraph'>{pick.getrandbits(64):x}</p>" for _ in range(20)) + "</body></html>" for i in range(600)]
    pages = spark.createDataFrame([(i, f"http://site/{i}", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    raw = warc.train_dictionary(pages)
    assert len(raw) > 1000
    folder = f"file://{run_dir(spark, 'archives')}/warc"
    archives = warc.write_archives(pages.repartition(3, "page_id"), folder, dictionary=raw)
    got = warc.read_archives(archives)
    assert archives.count() > 1 and got.rdd.getNumPartitions() == archives.count()
    assert {r["page_id"]: r["payload_digest"] for r in got.collect()} == {i: warc.digest(h.encode()) for i, h in enumerate(html)}


def test_long_words_keep_their_likelihood(spark):
    path = vocabulary("piece_bpe_32k.model")
    known = [(i, "some words that are known", "") for i in range(5)]
    model = lattice_lm.learn(spark.createDataFrame(known, DOCS), path, class_column="row")
    words = ["x" * 40, "的" * 1000, "qua" * 700]
    got = lattice_lm.score_documents(spark.createDataFrame([(i, w, "") for i, w in enumerate(words)], DOCS), model)
    for r in got.collect():
        parts = [math.log(share * (texts + 1) / size * left * model.free()) for texts, (share, size, left) in zip(model.texts, model.shares())]
        most = max(parts)
        wanted = model.lattice.word(words[r["doc_id"]].encode()) + most + math.log(sum(math.exp(p - most) for p in parts))
        assert abs(r["score"] - wanted / math.log(10)) < 1e-6


def test_likelihood_counts_equal_plain_counts(spark):
    pick = random.Random(6)
    docs = [(i, " ".join(pick.choice(["a", "B", "cd", "é", "x-y"]) for _ in range(pick.randrange(9))), "") for i in range(60)]
    train = docs[:40]
    model = lattice_lm.learn(spark.createDataFrame(train, DOCS), vocabulary("piece_bpe_32k.model"), class_column="row")
    counts = Counter(w for _, t, _ in train for w in [*t.lower().split(), "\n"])
    total = sum(counts.values())
    for r in lattice_lm.score_documents(spark.createDataFrame(docs, DOCS), model).collect():
        own = [*docs[r["doc_id"]][1].lower().split(), "\n"]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in own)
        assert (r["n_tokens"], r["n_known"]) == (len(own), sum(w in counts for w in own)) and math.isclose(r["base_score"], base)


def test_lattice_sums_all_segmentations(spark, odd, none):
    from math import exp, isclose, log
    model = lattice_lm.Lattice({"▁": log(0.1), "a": log(0.2), "b": log(0.1), "ab": log(0.3), "▁a": log(0.1)}, -9.0)
    assert isclose(exp(model.word(b"ab")), 0.1 * 0.2 * 0.1 + 0.1 * 0.3 + 0.1 * 0.1)
    edges = model.edges("ab" * 2000)
    assert isclose(model.forward(edges, 4000), 2000 * log(0.2 * 0.1 + 0.3))
    fitted = lattice_lm.learn(odd, vocabulary("piece_bpe_32k.model"), class_column="row")
    got = lattice_lm.score_documents(odd, fitted).collect()
    assert len(got) == len(ODD) and all(r["score"] < 0 and r["n_known"] == r["n_tokens"] for r in got)
    empty = lattice_lm.learn(none, vocabulary("piece_bpe_32k.model"), class_column="row")
    assert all(r["n_known"] == 0 for r in lattice_lm.score_documents(odd, empty).collect())


def test_piece_weights_are_fitted_on_every_distinct_word(spark):
    from math import isclose, log
    model = lattice_lm.Lattice({"▁": log(0.1), "a": log(0.2), "b": log(0.1), "ab": log(0.3), "▁a": log(0.1)}, -9.0)
    # "▁ab" has the segmentations ▁|a|b, ▁|ab and ▁a|b.
    used, ways = model.expected([b"ab"]), (0.002, 0.03, 0.01)
    assert all(isclose(used[p], n / sum(ways)) for p, n in {"▁": 0.032, "a": 0.002, "b": 0.012, "ab": 0.03, "▁a": 0.01}.items())
    long = model.expected([b"ab" * 20_000, "é".encode()])
    assert isclose(sum(max(len(p), 1) * n for p, n in long.items()), 40_003) and isclose(long[""], 1)
    # A word weighs the same whether it occurs once or twice.
    texts = [(i, f"qua{'xyz'[i % 3]}{'uvw' * (i // 3)}", "") for i in range(90)]
    once, twice = (lattice_lm.learn(spark.createDataFrame(t, DOCS), vocabulary("piece_bpe_32k.model"), class_column="row").lattice for t in (texts, texts * 2))
    assert all(isclose(w, twice.pieces[p], rel_tol=1e-6) for p, w in once.pieces.items())
    assert len({round(w, 6) for w in once.pieces.values()}) > 3


def test_repetition_matches_a_plain_count(odd):
    pick = random.Random(1)
    for _ in range(200):
        words = [pick.choice("abcdé") for _ in range(pick.randrange(60))]
        text = "".join(w + pick.choice("  \n") for w in words)
        grams = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        hit = {i + k for i in range(len(words) - 4) if grams[tuple(words[i:i + 5])] > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if x.strip(" ")]
        got = repetition.measure(text.encode(), repetition.RepetitionLimits())
        assert (got[0], got[1], got[3], got[4]) == (len(words), len(words), len(lines) - len(set(lines)), len(hit))
    assert odd.select(repetition.repetition("text")["kept"].alias("k")).where("k").count() == 0


def test_transducer_counts_like_the_library():
    path = vocabulary("piece_bpe_32k.model")
    real, own, pick = sentencepiece.SentencePieceProcessor(model_file=path), TokenTransducer(path), random.Random(2)
    parts = ["a", "th", "e", "in", "ing", " ", "  ", "\n", "=", "é", "的", "</s>", "▁", ".", "0"]
    texts = ["", " ", "a" * 300, "<s> x"] + ["".join(pick.choice(parts) for _ in range(pick.randrange(30))) for _ in range(2000)]
    assert own.count(texts).tolist() == [len(real.encode(t)) for t in texts]
