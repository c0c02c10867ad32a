"""The corpus jobs over a folder of input tables: each takes (spark, folder) and returns a table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteselect.llm import (
    decontamination, language, lattice_lm, near_duplicates, packing, repetition, sharding, token_counts, toxicity, warc,
)
from siteselect.llm.columns import fold_of


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(name: str) -> str:
    """The path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels outside one fold in four."""
    docs = table(spark, folder, "documents")
    held_out = fold_of("doc_id", 4) == 2
    model = toxicity.learn_toxicity(docs.where(~held_out), table(spark, folder, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "density")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near copies it belongs to."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of every document, learned from the languages outside one fold in four."""
    docs = table(spark, folder, "documents")
    held_out = fold_of("doc_id", 4) == 2
    model = language.learn_languages(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), language.identified("text", model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def repetition_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of words, symbols and repetition for every document, and whether it is kept."""
    return table(spark, folder, "documents").select("doc_id", repetition.repetition("text").alias("found")).select("doc_id", "found.*")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens packed into sequences of at most 2048."""
    return packing.pack(table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"))


def token_counts_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's length in bytes and tokens, and whether it is over 4096 tokens."""
    return (table(spark, folder, "documents")
            .select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                    token_counts.token_count("text", vocabulary("piece_bpe_32k.model")).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > 4096))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log-probability, learned from the documents outside one fold in five."""
    docs = table(spark, folder, "documents")
    model = lattice_lm.learn(docs.where(fold_of("doc_id", 5) != 1), vocabulary("piece_bpe_32k.model"))
    return lattice_lm.score_documents(docs, model).select(
        "doc_id", (fold_of("doc_id", 5) == 1).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"), "base_score", "score")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored page written to web archives and read back."""
    return warc.archive(table(spark, folder, "pages"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in one of 16 shards of equal row counts, equal texts together."""
    placed = sharding.assign_shards(table(spark, folder, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
                         F.lit(None).cast("int").alias("grown_shard"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document comes from benchmark items, and from which."""
    found = decontamination.contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), F.size("near_items").cast("long").alias("n_near_items"))
