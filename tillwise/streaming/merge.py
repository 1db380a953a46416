"""Stored per-client and per-basket totals that batches of rows are merged into.

The totals lie in a bucketed table, so a batch rewrites only the buckets of its clients or
baskets, and a batch that is merged again changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.functions import MONEY_DECIMAL, as_of_date, recency_days
from tillwise.streaming.buckets import BucketedTable

TOTALS_SCHEMA = T.StructType([
    T.StructField("clientId", T.LongType()),
    T.StructField("last_time", T.DateType()),
    T.StructField("frequency", T.LongType()),
    T.StructField("monetary", MONEY_DECIMAL),
])
ITEMS_SCHEMA = T.StructType([
    T.StructField("basketId", T.StringType()),
    T.StructField("items", T.ArrayType(T.StringType())),
    T.StructField("k", T.LongType()),
])


def _combined(stored: DataFrame, batch: DataFrame, key: str, columns: dict[str, Column]) -> DataFrame:
    """Rows of both sides by ``key``, with ``columns`` computed from ``s`` (stored) and ``b`` (batch)."""
    joined = stored.alias("s").join(batch.alias("b"), F.col(f"s.{key}").eqNullSafe(F.col(f"b.{key}")), "full_outer")
    return joined.select(F.coalesce(f"s.{key}", f"b.{key}").alias(key), *[c.alias(n) for n, c in columns.items()])


def _added(column: str) -> Column:
    """The sum of both sides; null only if both are."""
    return F.coalesce(F.col(f"s.{column}") + F.col(f"b.{column}"), f"s.{column}", f"b.{column}")


def totals_table(spark: SparkSession, path: str) -> BucketedTable:
    """The stored totals of each client."""
    return BucketedTable(spark, path, TOTALS_SCHEMA, "clientId")


def batch_totals(baskets: DataFrame) -> DataFrame:
    """Per-client totals of one batch of baskets."""
    return baskets.groupBy("clientId").agg(
        F.max("time").alias("last_time"),
        F.count("id").alias("frequency"),
        F.sum(F.col("charge").cast(MONEY_DECIMAL)).alias("monetary"),
    )


def merge_batch(spark: SparkSession, table: str, baskets: DataFrame, batch_id: str) -> bool:
    """Merge one batch of baskets into the stored totals; False when the batch id was merged before.

    The later time counts, and counts and sums add up.
    """
    def combine(stored: DataFrame, batch: DataFrame) -> DataFrame:
        return _combined(stored, batch, "clientId", {
            "last_time": F.greatest("s.last_time", "b.last_time"),
            "frequency": _added("frequency"), "monetary": _added("monetary").cast(MONEY_DECIMAL),
        })

    return totals_table(spark, table).merge(batch_totals(baskets), batch_id, combine)


def stored_rfm(spark: SparkSession, table: str, as_of: dt.date | str | None = None) -> DataFrame:
    """RFM of the stored totals, with the reference day applied when reading."""
    return totals_table(spark, table).read().select(
        "clientId",
        recency_days(as_of_date(as_of), "last_time").alias("recency"),
        F.col("frequency").cast("long").alias("frequency"),
        F.col("monetary").cast("double").alias("monetary"),
    )


def items_table(spark: SparkSession, path: str) -> BucketedTable:
    """The stored items of each basket."""
    return BucketedTable(spark, path, ITEMS_SCHEMA, "basketId")


def merge_lines(spark: SparkSession, table: str, lines: DataFrame, batch_id: str) -> bool:
    """Merge one batch of purchase lines into the stored baskets; False when it was merged before.

    Lines of one basket may come in several batches: items are united and line counts add up.
    Lines with a null basket id form no basket.
    """
    baskets = lines.where(F.col("basketId").isNotNull()).groupBy("basketId").agg(
        F.collect_set("productId").alias("items"), F.count("productId").alias("k")
    )

    def combine(stored: DataFrame, batch: DataFrame) -> DataFrame:
        items = F.coalesce(F.array_union("s.items", "b.items"), "s.items", "b.items")
        return _combined(stored, batch, "basketId", {"items": F.array_sort(items), "k": _added("k")})

    return items_table(spark, table).merge(baskets, batch_id, combine)
