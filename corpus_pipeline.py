"""From raw documents to packed training sequences.

Poor documents go first, then exact copies, then near copies. What is left is mixed to the
weights of its sources and packed into sequences of tokens. Each stage is written and read
again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.exact_dedup import drop_exact_copies
from tillwise.llm.mixing import mix_sources
from tillwise.llm.packing import pack_documents
from tillwise.llm.quality_cnn import score_quality, train_quality
from tillwise.llm.queries import SOURCE_WEIGHTS, held_out
from tillwise.llm.simhash import near_copies
from tillwise.session import scratch_path
from tillwise.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality network, trained on the folder's labels, finds good."""
    net = train_quality(docs, read_table(spark, sf_dir, "labels").filter(~held_out()))
    # The text is scored; all other columns stay together, so that none can clash with the score.
    others = [c for c in docs.columns if c != "text"]
    scored = score_quality(docs.select("text", F.struct(*others).alias("row")), net, keep=("text", "row"))
    return scored.filter("score >= 0.5").select(*["text" if c == "text" else f"row.`{c}`" for c in docs.columns])


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_copies(docs)


def _own_key() -> Column:
    """Tells documents apart by text, as no two are equal after exact dedup; ids may be null or repeat."""
    return F.xxhash64("text")


def _keyed(docs: DataFrame) -> DataFrame:
    """Each document's key, and all its columns as one, so that none can clash with others."""
    return docs.select(_own_key().alias("_key"), F.struct("*").alias("row"))


def keep_unlike(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that of the smallest doc_id, of each group of near copies."""
    copies = near_copies(docs.withColumn("doc_id", _own_key()), shingle_words=3, max_bits=2)
    ids = docs.select(_own_key().alias("_key"), F.col("doc_id").alias("_id"))
    first = F.min(F.struct(F.col("_id").isNull(), "_id", "_key"))["_key"]
    stay = copies.join(ids, F.col("doc_id") == F.col("_key")).groupBy("component_id").agg(first.alias("_stays"))
    return _keyed(docs).join(stay, F.col("_key") == F.col("_stays"), "left_semi").select("row.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Whole documents, as often as the mix takes them. Where a shard's share ends inside a
    document, that one is taken whole too, so no text is cut."""
    taken = mix_sources(docs.withColumn("doc_id", _own_key()), SOURCE_WEIGHTS).filter("taken > 0")
    times = taken.groupBy(F.col("doc_id").alias("_mixed")).agg(
        F.ceil(F.sum("taken") / F.sum("size")).cast("int").alias("_times")
    )
    copies = F.explode(F.sequence(F.lit(1), "_times")).alias("_copy")
    return _keyed(docs).join(times, F.col("_key") == F.col("_mixed")).select("row", copies).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents with their token ids and places in the sequences, none of which
    holds a document twice."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), copies_apart=True)


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", keep_distinct),
    ("near dedup", keep_unlike),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
