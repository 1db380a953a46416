"""Exact order statistics (the value at a given rank) per group, at any size.

Exact percentiles usually take all values of a group to one task. Here equal values collapse to
one row with a count, so a value held by a third of all rows is a single row, and the distinct
values are range-sorted over all tasks. The counts of each sorted part (one row per part and
group) tell which part holds a wanted rank; only these parts are read again, each by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.session import checkpoint_dir


def _targets_of(total: str, before: str, here: str, targets: list[tuple[str, int, int]]) -> F.Column:
    """Of the wanted ranks, those within a part, as (tag, rank within the part)."""
    wanted = F.array(*[
        F.struct(
            F.lit(tag).alias("tag"),
            # ceil(num * n / den) in whole numbers
            (F.floor((F.lit(num) * F.col(total) + den - 1) / den) - F.col(before)).cast("long").alias("rank"),
        )
        for tag, num, den in targets
    ])
    return F.filter(wanted, lambda t: (t["rank"] > 0) & (t["rank"] <= F.col(here)))


def order_statistics(
    values: DataFrame, group_cols: list[str], value_col: str, targets: list[tuple[str, int, int]],
) -> DataFrame:
    """Values at 1-based ranks ceil(num * n / den) of each group's ascending non-null values.

    ``targets`` lists (tag, num, den). Returns the group columns, tag, value (a double) and n, the
    group's number of values; groups without values give no rows.
    """
    checkpoint_dir(values.sparkSession)
    # The group as one text, so that a null is a group like any other.
    group = F.to_json(F.struct(*group_cols)) if group_cols else F.lit("")
    counted = (
        values.where(F.col(value_col).isNotNull())
        .groupBy(*group_cols, F.col(value_col).cast("double").alias("_value")).agg(F.count(F.lit(1)).alias("_count"))
        .withColumn("_group", group)
    )
    ordered = (
        counted.repartitionByRange("_group", "_value").withColumn("_part", F.spark_partition_id()).checkpoint()
    )
    of_group = Window.partitionBy("_group")
    before = of_group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        ordered.groupBy("_group", "_part").agg(F.sum("_count").alias("_here"))
        .withColumn("_before", F.coalesce(F.sum("_here").over(before), F.lit(0)))
        .withColumn("_n", F.sum("_here").over(of_group))
        .select("_group", "_part", "_n", _targets_of("_n", "_before", "_here", targets).alias("_wanted"))
        .where(F.size("_wanted") > 0)  # no more rows than groups and targets
    )
    running = Window.partitionBy("_group", "_part").orderBy("_value").rowsBetween(Window.unboundedPreceding, 0)
    reached = ordered.join(F.broadcast(parts), ["_group", "_part"]).withColumn("_reached", F.sum("_count").over(running))
    here = F.filter("_wanted", lambda t: (t["rank"] <= F.col("_reached")) & (t["rank"] > F.col("_reached") - F.col("_count")))
    return reached.select(*group_cols, F.explode(here).alias("_target"), "_value", "_n").select(
        *group_cols, F.col("_target.tag").alias("tag"), F.col("_value").alias("value"), F.col("_n").alias("n")
    )


def order_statistics_rows(
    values: DataFrame, group_cols: list[str], value_col: str, targets: list[tuple[str, int, int]],
) -> list[T.Row]:
    """As ``order_statistics``, on the driver: one row per group and target."""
    return order_statistics(values, group_cols, value_col, targets).collect()


def decile_targets() -> list[tuple[str, int, int]]:
    """Ranks ceil(j * n / 10) for j = 1..9, tagged by j."""
    return [(str(j), j, 10) for j in range(1, 10)]


def quartile_targets() -> list[tuple[str, int, int]]:
    """Ranks ceil(n / 4), ceil(n / 2) and ceil(3n / 4)."""
    return [("lower_quartile", 1, 4), ("median", 1, 2), ("upper_quartile", 3, 4)]
