"""Where association rules hold: their strength in each customer segment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import mining as M
from tillwise.operators.joins import salted_lookup
from tillwise.operators.rfm import fixed_rfm_segments, rfm
from tillwise.operators.rule_matching import rule_counts, rule_index
from tillwise.tables import read_table


def basket_segments(baskets: DataFrame, segments: DataFrame) -> DataFrame:
    """The ``segment`` of each basket's client (``basketId``, ``segment``), copies of a basket once.

    ``segments`` has one row per ``clientId``. Walk-in trade shares one client, so that join is salted.
    """
    single = baskets.select(F.col("id").alias("basketId"), "clientId").dropDuplicates(["basketId"])
    return salted_lookup(single, segments.select("clientId", "segment"), "clientId", "clientId", "inner").select(
        "basketId", "segment"
    )


def strength_by_segment(rules: DataFrame, counts: DataFrame, segments: DataFrame) -> DataFrame:
    """Each rule with its counts in every segment that has clients, also where it never applies."""
    present = segments.agg(F.collect_set("segment")).scalar()
    every = rules.select("antecedent", "consequent", F.col("confidence").alias("overall_confidence")).withColumn(
        "segment", F.explode(present)
    )
    joined = every.join(counts, ["antecedent", "consequent", "segment"], "left")
    held, both = (F.coalesce(c, F.lit(0)) for c in ("antecedent_baskets", "rule_baskets"))
    return joined.select(
        "antecedent", "consequent", F.col("segment").cast("int").alias("segment"),
        held.alias("antecedent_baskets"), both.alias("rule_baskets"),
        F.try_divide(both, held).alias("confidence"), "overall_confidence",
    )


def rule_strength_by_segment(spark: SparkSession, folder: str, as_of: dt.date | str | None = None,
                             min_support: float = M.DEFAULT_SUPPORT,
                             min_confidence: float = M.DEFAULT_CONFIDENCE) -> DataFrame:
    """How strongly each rule, mined over all baskets, holds in each fixed client segment.

    A basket without a baskets row of its id counts for the rules but belongs to no segment.
    """
    transactions = M.basket_items(read_table(spark, folder, "purchases"))
    baskets = read_table(spark, folder, "baskets")
    mining = M.mine(transactions, min_support, min_confidence)
    segments = fixed_rfm_segments(rfm(baskets, as_of).persist()).select("clientId", "segment")
    of_segment = transactions.join(basket_segments(baskets, segments), "basketId")
    counts = rule_counts(of_segment, rule_index(mining.rules, mining.itemsets), "segment")
    return strength_by_segment(mining.rules, counts, segments)
