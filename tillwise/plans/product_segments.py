"""Segmenting products by how they sell, through the same pipeline as clients."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions import exact_mean, exact_sum
from tillwise.plans.segmentation import segment_entities
from tillwise.session import scratch_path
from tillwise.tables import read_table

PRODUCT_FEATURES = ["baskets", "units", "revenue", "mean_price"]


def product_features(purchases: DataFrame) -> DataFrame:
    """Per product the distinct baskets, units, revenue and mean price of its lines.

    Repeated lines count each time, and lines with a null in a term are left out of that feature;
    a feature without any value is 0. Baskets are counted from one row per product and basket, so
    a product on most baskets is no single task's work.
    """
    revenue = F.col("units") * F.col("price")
    of_basket = purchases.groupBy("productId", "basketId").agg(
        F.sum("units").alias("units"), F.count("price").alias("prices"),
        *[F.sum(c.cast("decimal(38, 6)")).alias(n) for n, c in (("revenue", revenue), ("price", F.col("price")))],
    )
    return of_basket.groupBy("productId").agg(
        F.count("basketId").alias("baskets"),
        F.coalesce(F.sum("units"), F.lit(0)).alias("units"),
        F.coalesce(F.sum("revenue").cast("double"), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.try_divide(F.sum("price").cast("double"), F.sum("prices")), F.lit(0.0)).alias("mean_price"),
    )


def segment_products(spark: SparkSession, folder: str, seed: int = 1, output_dir: str | None = None) -> DataFrame:
    """Segment products by four features, with k from 10 down to 3 by cross-validated silhouette.

    Writes assignments, the report with the statistics of all features, provenance and the final
    ``centres`` to ``output_dir``; returns each product's features and segment.
    """
    output_dir = output_dir or scratch_path(spark, "product-segments")
    features = product_features(read_table(spark, folder, "purchases")).persist()
    assignments = segment_entities(
        spark, features, "productId", PRODUCT_FEATURES, output_dir, ["purchases"],
        {"features": ",".join(PRODUCT_FEATURES), "k_values": "10,9,8,7,6,5,4,3"}, seed=seed,
        centres_path=os.path.join(output_dir, "centres"),
    )
    return features.join(assignments, "productId").select("productId", *PRODUCT_FEATURES, F.col("segment").cast("int"))
