"""Connected components of a graph of links, as a few joins per round."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.session import checkpoint_dir


def _state(edges: DataFrame) -> tuple:
    """Count and order-free digest of a set of edges."""
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
    return tuple(row)


def components(links: DataFrame) -> DataFrame:
    """Component of every node of ``links`` (``high``, ``low``: linked longs, high > low).

    Alternates two steps until nothing changes: link each node's larger neighbours to its
    smallest one, then its smaller neighbours. The number of links never grows, and the rounds
    grow with the logarithm of the longest path. Returns node and component (the smallest node
    reachable); nodes without links don't occur. Each round is checkpointed.
    """
    checkpoint_dir(links.sparkSession)
    edges = links.select("high", "low").distinct().checkpoint()
    before, now = None, _state(edges)
    while now != before:
        both = edges.union(edges.select("low", "high"))
        least = both.groupBy("high").agg(F.min("low").alias("least"))
        least = least.select("high", F.least("high", "least").alias("least"))
        large = (
            both.filter("low > high").join(least, "high")
            .select(F.col("low").alias("high"), F.col("least").alias("low")).distinct()
        )
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
        edges = small.filter("high > low").union(least).distinct().checkpoint()
        before, now = now, _state(edges)
    nodes = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return nodes.union(edges.select("low", "low")).distinct()
