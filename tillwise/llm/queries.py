"""The operators applied to the tables of a data folder, with their production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm import (
    alignment, byte_passages, exact_dedup, mixing, packing, quality_cnn, quality_rules, secret_scan, simhash, substring_dedup,
    token_counts, toxicity,
)
from tillwise.tables import read_table

SOURCE_WEIGHTS = [1, 2, 3]


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """Whether a document's label is kept for checking: a third, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def _judged(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scores.select("doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document stands in the training sequences of 4,096 tokens."""
    packed = packing.pack_documents(read_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"))
    return packed.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are good enough to train on."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    net = quality_cnn.train_quality(docs, labels.filter(~held_out()))
    return _judged(quality_cnn.score_quality(docs, net), 0.5)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents insult or threaten."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = toxicity.train_toxicity(docs, labels.filter(~held_out()))
    return _judged(toxicity.score_toxicity(docs, model), 0.7)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which of several equal texts stays."""
    return exact_dedup.exact_copies(read_table(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are nearly the same text."""
    return simhash.near_copies(read_table(spark, folder, "documents"), shingle_words=3, max_bits=2)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes of each document."""
    return mixing.mix_sources(read_table(spark, folder, "documents"), SOURCE_WEIGHTS).drop("source")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages that earlier ones hold."""
    left = substring_dedup.remove_repeated_passages(read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens each document has, and which exceed a context of 1,024."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))


def found_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents hold credentials."""
    strong = F.col("strong")

    def number(kind: str) -> Column:
        return F.size(F.filter(strong, lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return secret_scan.find_secrets(read_table(spark, folder, "documents")).select(
        "doc_id", *map(number, secret_scan.STRONG),
        F.sha2(secret_scan.listed(strong), 256).alias("base_sha256"),
        secret_scan.listed(F.array_sort(F.concat("strong", "linked"))).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents break fixed quality rules or differ widely from their source."""
    return quality_rules.judge_quality(read_table(spark, folder, "documents"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the byte strings that earlier ones hold."""
    left = byte_passages.remove_repeated_bytes(read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def token_links(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies line up, and how common their links are."""
    return alignment.align_tokens(
        read_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model")
    )
