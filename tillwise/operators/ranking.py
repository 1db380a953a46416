"""Consecutive ranks over a total order, without funnelling rows into one task.

``row_number()`` over an unpartitioned window moves every row into a single
partition. Here the rows are range-sorted in parallel, each partition numbers
its own rows, and a table with one row per partition gives each partition its
offset. Only that table (bounded by the number of partitions) is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOW_BITS = (1 << 33) - 1


def consecutive_rank(df: DataFrame, order_by: list[Column], rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col``: 0, 1, 2, ... in the order of ``order_by``.

    The order must be total (no two rows equal on all keys) for ranks to be
    reproducible. The sorted rows are checkpointed to the session's shared
    checkpoint folder so that the numbering survives a lost executor.
    """
    from tillwise.session import checkpoint_dir

    checkpoint_dir(df.sparkSession)
    numbered = (
        df.orderBy(*order_by)
        .withColumn("_row_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_row_id"), 33)
    sizes = numbered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    return (
        numbered.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(rank_col, F.col("_offset") + F.col("_row_id").bitwiseAND(F.lit(_LOW_BITS)))
        .drop("_part", "_offset", "_row_id")
    )
