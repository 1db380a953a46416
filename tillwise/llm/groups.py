"""Bringing what is known of a group back to its rows, however many rows it has."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALTS = 64


def beside_group(rows: DataFrame, groups: DataFrame, key: str, spread_by: Column) -> DataFrame:
    """Join ``rows`` with the one row of ``groups`` that has their ``key``.

    The rows of a key are dealt over SALTS parts by a hash of ``spread_by``, and a group's row is
    repeated only for the parts that its key has, so small groups cost nothing extra and a large
    one never meets in a single task.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(spread_by), F.lit(SALTS)).cast("int"))
    known = dealt.select(key, "_part").distinct().join(groups, key)
    return dealt.join(known, [key, "_part"]).drop("_part")
