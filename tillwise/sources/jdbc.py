"""Parallel reads of database tables over JDBC.

A table is split into ranges of a partition column and read by several tasks
at once. The bounds only decide the stride: rows below the first or above the
last bound fall into the outer partitions, so every row is read exactly once,
also where many rows share a value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def column_bounds(spark: SparkSession, url: str, table: str, column: str,
                  properties: dict[str, str] | None = None) -> tuple:
    """Smallest and largest value of ``column``, read with one small query."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties or {}).first()
    # Databases differ in the case of returned column names, so read by position.
    return row[0], row[1]


def scan_jdbc(spark: SparkSession, url: str, table: str, partition_column: str,
              num_partitions: int = 4, fetch_size: int = 100,
              properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` in ``num_partitions`` ranges of ``partition_column``, ``fetch_size`` rows per fetch.

    Rows with a null partition column are read by the first partition.
    """
    props = dict(properties or {})
    lo, hi = column_bounds(spark, url, table, partition_column, props)
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).option(
        "fetchsize", str(fetch_size)
    )
    for key, value in props.items():
        reader = reader.option(key, value)
    if lo is None or hi is None or lo == hi:
        return reader.load()
    return (
        reader.option("partitionColumn", partition_column)
        .option("lowerBound", str(lo))
        .option("upperBound", str(hi))
        .option("numPartitions", str(num_partitions))
        .load()
    )
