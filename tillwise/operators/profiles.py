"""Profiles of a segmentation: sizes, per-feature statistics, typical member, mode.

All measures come from grouped aggregates with map-side combining. Exact
quartiles use the bucketed order statistics, so no segment is ever gathered
into one task.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions import MONEY_DECIMAL
from tillwise.operators.order_stats import order_statistics, quartile_targets

STAT_COLUMNS = ["count", "mean", "std_dev", "min", "lower_quartile", "median", "upper_quartile", "max"]


def segment_sizes(segmented: DataFrame) -> DataFrame:
    """Clients per non-empty segment."""
    return segmented.groupBy("segment").agg(F.count(F.lit(1)).alias("total_items"))


def raw_long(segmented: DataFrame, id_col: str, features: list[str]) -> DataFrame:
    """(id, segment, feature, value) with missing values taken as 0."""
    typed = segmented.select(
        id_col, "segment", *[F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f) for f in features]
    )
    return typed.unpivot([id_col, "segment"], features, "feature", "value")


def _moments(values: DataFrame) -> DataFrame:
    v = F.col("value")
    return values.groupBy("segment", "feature").agg(
        F.count(F.lit(1)).alias("count"),
        (F.sum(v.cast(MONEY_DECIMAL)).cast("double") / F.count(F.lit(1))).alias("mean"),
        F.stddev_samp(v).alias("std_dev"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    )


def segment_statistics(segmented: DataFrame, id_col: str, features: list[str]) -> DataFrame:
    """Per segment and feature: count, mean, sample std dev, min, exact quartiles, max.

    Quartiles are member values at ranks ceil(n/4), ceil(n/2), ceil(3n/4).
    """
    values = raw_long(segmented, id_col, features)
    quart = order_statistics(values, ["segment", "feature"], "value", quartile_targets())
    wide = quart.groupBy("segment", "feature").pivot(
        "tag", ["lower_quartile", "median", "upper_quartile"]
    ).agg(F.first("value"))
    return _moments(values).join(wide, ["segment", "feature"]).select(
        F.col("segment").cast("int"), "feature", *STAT_COLUMNS
    )


def approx_segment_statistics(segmented: DataFrame, id_col: str, features: list[str],
                              relative_error: float = 0.001) -> DataFrame:
    """As ``segment_statistics``, with quartiles from a mergeable sketch within the rank error."""
    values = raw_long(segmented, id_col, features)
    accuracy = max(1, math.ceil(1.0 / relative_error))
    v = F.col("value")
    stats = values.groupBy("segment", "feature").agg(
        F.count(F.lit(1)).alias("count"),
        (F.sum(v.cast(MONEY_DECIMAL)).cast("double") / F.count(F.lit(1))).alias("mean"),
        F.stddev_samp(v).alias("std_dev"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    return stats.select(
        F.col("segment").cast("int"), "feature", "count", "mean", "std_dev", "min",
        F.col("_q")[0].alias("lower_quartile"), F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("upper_quartile"), "max",
    )


def typical_item(segmented: DataFrame, features: list[str]) -> DataFrame:
    """Per segment, the mean of each feature (missing values as 0)."""
    return segmented.groupBy("segment").agg(*[
        (F.sum(F.coalesce(F.col(f).cast("double"), F.lit(0.0)).cast(MONEY_DECIMAL)).cast("double")
         / F.count(F.lit(1))).alias(f)
        for f in features
    ]).withColumn("segment", F.col("segment").cast("int"))


def segment_mode(segmented: DataFrame, id_col: str, features: list[str]) -> DataFrame:
    """Per segment and feature, the value held by most members (smallest on a tie), and how many hold it.

    Values are counted first (a hot value becomes one row per map task), then
    the best (count, value) is kept with a min over structs: no group map is
    ever held in memory.
    """
    counts = raw_long(segmented, id_col, features).groupBy("segment", "feature", "value").agg(
        F.count(F.lit(1)).alias("n")
    )
    best = counts.groupBy("segment", "feature").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("value").alias("value"))).alias("_b")
    )
    return best.select(
        F.col("segment").cast("int"), "feature", F.col("_b.value").alias("mode"),
        (-F.col("_b.neg")).cast("long").alias("occurrences"),
    )


def segmentation_report(segmented: DataFrame, id_col: str, features: list[str],
                        silhouette: DataFrame, wssse: DataFrame) -> DataFrame:
    """One row per segment and feature: size, statistics, typical value, silhouette and WSSSE.

    Missing values count as 0, so every member has every feature: the size is
    the feature's count and the typical value its mean, both read from the
    statistics without another pass. ``silhouette`` and ``wssse`` are one-row
    DataFrames; their two numbers are computed while the quartiles are.
    """
    with ThreadPoolExecutor(max_workers=2) as pool:
        sil = pool.submit(lambda: silhouette.first()[0])
        err = pool.submit(lambda: wssse.first()[0])
        stats = segment_statistics(segmented, id_col, features)
        sil_value, err_value = sil.result(), err.result()
    return stats.select(
        "segment", "feature", F.col("count").alias("total_items"), *STAT_COLUMNS,
        F.col("mean").alias("typical"),
        F.lit(sil_value).cast("double").alias("silhouette"),
        F.lit(err_value).cast("double").alias("wssse"),
    )
