"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.text import whole_text


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, seed: int = 0) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of at most ``rows`` labelled documents, drawn by a
    seeded hash of the doc_id. Documents without a label, or with contradicting ones, are left
    out."""
    drawn = (
        labels.select(F.col("doc_id").cast("long"), F.col(label).cast("int").alias("label"))
        .filter(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.min("label").alias("label"), F.max("label").alias("_most"))
        .filter("label = _most").select("doc_id", "label")
        .orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(rows)
    )
    texts = docs.select(F.col("doc_id").cast("long"), whole_text(F.col("text")).alias("text"))
    # At most ``rows`` pairs of numbers, so the broadcast is bounded.
    return texts.join(F.broadcast(drawn), "doc_id").select("text", "label")
