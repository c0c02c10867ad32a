"""Stages of the corpus pipeline on small invented texts."""

import corpus_pipeline

WORDS = {"aa": "lalo mila lola", "bb": "krut grom drek", "cc": "sipe pesi spie", "dd": "vunx xuvn nuvx"}


def _kept(spark, rows):
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, lang string, text string")
    return [r["doc_id"] for r in corpus_pipeline.keep_languages(spark, docs, "").orderBy("doc_id").collect()]


def test_documents_stay_where_no_language_is_named(spark):
    assert _kept(spark, [(None, "lalo mila"), (None, "12 !?"), (None, None), (None, "語")]) == [0, 3]


def test_documents_without_a_main_language_go(spark):
    known = [(lang, f"{text} " * 20) for lang, text in WORDS.items()]
    mixed = " ".join(WORDS.values()) + " "
    assert _kept(spark, [*known, (None, mixed * 10), (None, f"{WORDS['aa']} " * 30 + mixed * 5), (None, "12 !?")]) == [0, 1, 2, 3, 5]
