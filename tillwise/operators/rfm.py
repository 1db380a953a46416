"""Recency, frequency and monetary value (RFM) per client, and their buckets."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions import as_of_date, exact_sum, recency_days
from tillwise.operators.order_stats import decile_targets, order_statistics_rows

FEATURES = ("recency", "frequency", "monetary")


def rfm(baskets: DataFrame, as_of: dt.date | str | None = None, client_col: str = "clientId") -> DataFrame:
    """One row per client: recency (days since the latest basket), frequency, monetary.

    frequency counts rows with a non-null basket id, repeats included; monetary
    sums non-null charges (refunds included) and is null when all are null.
    Partial aggregation runs before the shuffle, so a hot client (walk-in
    trade) is one row per map task.
    """
    agg = baskets.groupBy(client_col).agg(
        F.max("time").alias("_last"),
        F.count("id").alias("frequency"),
        exact_sum("charge").alias("monetary"),
    )
    return agg.select(
        client_col,
        recency_days(as_of_date(as_of), "_last").alias("recency"),
        F.col("frequency").cast("long").alias("frequency"),
        "monetary",
    )


def rfm_on_days(baskets: DataFrame, days: list[dt.date], client_col: str = "clientId") -> list[DataFrame]:
    """RFM per client as it stood on each of several days, from one grouping of the baskets.

    The table for day d equals ``rfm(baskets.where(time <= d), d)``: only
    baskets up to d count, and a client appears once it has one. Each day is a
    set of conditional aggregates in the same grouping, so the fact table is
    scanned and shuffled once (with partial aggregation) instead of being
    cached and re-read per day; only the per-client result is cached.
    """
    aggs = []
    for i, day in enumerate(days):
        seen = F.col("time") <= F.lit(day)
        aggs += [
            F.max(F.when(seen, F.col("time"))).alias(f"_last{i}"),
            F.count(F.when(seen, F.col("id"))).alias(f"_freq{i}"),
            exact_sum(F.when(seen, F.col("charge"))).alias(f"_money{i}"),
        ]
    grouped = baskets.groupBy(client_col).agg(*aggs).persist()
    return [
        grouped.where(F.col(f"_last{i}").isNotNull()).select(
            client_col,
            recency_days(as_of_date(day), f"_last{i}").alias("recency"),
            F.col(f"_freq{i}").cast("long").alias("frequency"),
            F.col(f"_money{i}").alias("monetary"),
        )
        for i, day in enumerate(days)
    ]


def long_features(features: DataFrame, id_col: str, feature_cols: list[str], extra: list[str] | None = None) -> DataFrame:
    """(id, extra..., feature, value) with every feature cast to double."""
    extra = extra or []
    typed = features.select(id_col, *extra, *[F.col(c).cast("double").alias(c) for c in feature_cols])
    return typed.unpivot([id_col, *extra], feature_cols, "feature", "value")


def decile_splits(
    features: DataFrame,
    id_col: str,
    feature_cols: list[str],
    group_cols: list[str] | None = None,
) -> dict[tuple, list[float]]:
    """Exact decile splits per (group..., feature): the distinct values at ranks ceil(j*n/10).

    Splits are model-sized (at most nine numbers per feature and group), so they
    are returned to the driver and then used as literals in bucket expressions.
    """
    group_cols = group_cols or []
    values = long_features(features, id_col, feature_cols, group_cols)
    cuts = order_statistics_rows(values, [*group_cols, "feature"], "value", decile_targets())
    result: dict[tuple, set[float]] = {}
    for row in cuts:
        result.setdefault(tuple(row[: len(group_cols) + 1]), set()).add(row[-2])
    return {key: sorted(vals) for key, vals in result.items()}


def bucket(value: Column, splits: list[float]) -> Column:
    """Number of splits less than or equal to the value; null stays null."""
    if not splits:
        return F.when(value.isNotNull(), F.lit(0))
    terms = [(value >= F.lit(float(s))).cast("int") for s in splits]
    return F.when(value.isNotNull(), reduce(add, terms))


def rfm_deciles(rfm_table: DataFrame, id_col: str = "clientId") -> DataFrame:
    """The RFM table with exact decile buckets 0..9 of each feature (null stays null)."""
    splits = decile_splits(rfm_table, id_col, list(FEATURES))
    return rfm_table.select(
        id_col,
        *FEATURES,
        *[bucket(F.col(f).cast("double"), splits.get((f,), [])).alias(f"{f}_bucket") for f in FEATURES],
    )


def filled(rfm_table: DataFrame) -> DataFrame:
    """RFM with a missing monetary value taken as 0, as clustering needs numbers."""
    return rfm_table.withColumn("monetary", F.coalesce(F.col("monetary"), F.lit(0.0)))


def bucket_points(
    features: DataFrame,
    id_col: str,
    feature_cols: list[str],
    splits: dict[tuple, list[float]],
    key: tuple = (),
) -> DataFrame:
    """(id, b0, b1, ...) bucket coordinates as doubles, using the splits of ``key``."""
    return features.select(
        id_col,
        *[
            bucket(F.col(f).cast("double"), splits.get((*key, f), [])).cast("double").alias(f"b{i}")
            for i, f in enumerate(feature_cols)
        ],
    )


def feature_vectors(rfm_table: DataFrame, id_col: str = "clientId") -> DataFrame:
    """Each client's point: [recency, frequency, monetary] buckets as doubles, monetary null as 0."""
    full = filled(rfm_table)
    splits = decile_splits(full, id_col, list(FEATURES))
    points = bucket_points(full, id_col, list(FEATURES), splits)
    return points.select(id_col, F.array("b0", "b1", "b2").alias("features"))


def fixed_segment(recency_bucket: Column, monetary_bucket: Column) -> Column:
    """2 when the recency bucket is 5 or more, plus 1 when the monetary bucket is 5 or more."""
    return (
        F.when(recency_bucket >= 5, F.lit(2)).otherwise(F.lit(0))
        + F.when(monetary_bucket >= 5, F.lit(1)).otherwise(F.lit(0))
    ).cast("int")


def fixed_rfm_segments(rfm_table: DataFrame, id_col: str = "clientId") -> DataFrame:
    """Clients with raw features, bucket coordinates b0..b2 and a reproducible segment 0..3.

    Raw monetary keeps its nulls; buckets take a missing monetary value as 0.
    """
    splits = decile_splits(filled(rfm_table), id_col, list(FEATURES))
    money = F.coalesce(F.col("monetary"), F.lit(0.0))
    return rfm_table.select(
        id_col,
        *FEATURES,
        bucket(F.col("recency").cast("double"), splits.get(("recency",), [])).cast("double").alias("b0"),
        bucket(F.col("frequency").cast("double"), splits.get(("frequency",), [])).cast("double").alias("b1"),
        bucket(money, splits.get(("monetary",), [])).cast("double").alias("b2"),
    ).withColumn("segment", fixed_segment(F.col("b0"), F.col("b2")))


RFM_SQL = """
SELECT clientId,
       CAST(date_diff('day', max(time), current_date) AS BIGINT) AS recency,
       count(id) AS frequency,
       CAST(sum(CAST(charge AS DECIMAL(38, 6))) AS DOUBLE) AS monetary
FROM baskets
GROUP BY clientId
"""
