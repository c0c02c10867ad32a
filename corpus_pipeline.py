"""From raw documents to packed training sequences.

Each stage takes (spark, documents, folder of input tables) and works on all rows that the stage before
it kept. All but the last return documents with the columns they got. Between stages the documents
are written to the cluster's shared folder, so a lost executor costs no more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteselect.llm import decontamination, language, near_duplicates, packing
from siteselect.llm.jobs import table, vocabulary
from siteselect.llm.repetition import repetition
from siteselect.session import stored

# The least share of a text, by how it is recognised, that its main language has.
MAIN_LANGUAGE = 0.4


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are too short or repeat themselves."""
    return docs.where(repetition("text")["kept"])


def keep_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter, and those in which no language stands out.

    A language stands out if its score is at least ``MAIN_LANGUAGE``. Where no document names its
    language there is nothing to compare with, and every document with a letter stays.
    """
    model = language.learn_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language.identified("text", model)["score"] >= MAIN_LANGUAGE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.without_near_duplicates(docs, shingle=3, max_bits=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of ten words from a benchmark item."""
    return decontamination.without_contamination(docs, table(spark, folder, "benchmark"), size=10)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the tokens of the remaining documents into sequences of 2048."""
    return packing.pack(docs, vocabulary("byte_bpe_50k.json"), size=2048)


STAGES = [
    ("quality rules", keep_quality),
    ("language identification", keep_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``; returns the packed pieces."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
