"""Finding tables by name in a folder where each has a format of its own.

``order_lines.csv`` holds the table ``order_lines``, and so do ``order_lines-train.csv`` and
``order_lines-prior.json.gz`` beside it: what follows a hyphen names a part of the table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillwise.sinks.files import hadoop_fs
from tillwise.sources.files import scan_auto


def table_files(spark: SparkSession, folder: str, name: str) -> list[str]:
    """Paths of all files or folders that hold the table, in order; an error if there are none."""
    _, fs, root = hadoop_fs(spark, folder)
    paths = {status.getPath().getName(): status.getPath().toString() for status in fs.listStatus(root)}
    found = [paths[file] for file in sorted(paths) if file.split(".")[0].split("-")[0] == name]
    if not found:
        raise FileNotFoundError(f"no file of table {name!r} in {folder}")
    return found


def read_named(spark: SparkSession, folder: str, name: str, schema: T.StructType) -> DataFrame:
    """All rows of a table, whatever its format and number of files; repeated rows are kept."""
    parts = [scan_auto(spark, path, schema) for path in table_files(spark, folder, name)]
    return reduce(DataFrame.unionByName, parts)
