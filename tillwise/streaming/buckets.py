"""A stored table in hashed buckets, of which a batch rewrites only those it touches.

Rows lie in ``data/<name>/bucket=<b>``, by a hash of their key. A merge reads the buckets that
hold keys of the batch, writes their new state to a folder of its own, and then commits: a small
table under ``commits`` names, for each bucket, the folder that now holds it, and the batch.
Readers take the latest commit. A merge that stops earlier leaves files that nobody reads, and a
batch that was committed before is skipped, so each batch counts once.

One merge runs at a time, as a streaming query does it.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.sinks.files import hadoop_fs

DEFAULT_BUCKETS = 64
_COMMIT = "batch string, bucket int, folder string"


class BucketedTable:
    """The table at ``path`` with rows of ``schema``, each found by its ``key`` column.

    The number of buckets is fixed by the first merge; choose it so that a bucket suits one task.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: str, buckets: int = DEFAULT_BUCKETS):
        self._spark, self._path, self._schema, self._key, self._buckets = spark, path, schema, key, buckets

    def _commits(self) -> list[str]:
        """Committed versions in order; a commit counts once all of it is written."""
        jvm, fs, root = hadoop_fs(self._spark, os.path.join(self._path, "commits"))
        if not fs.exists(root):
            return []
        found = (status.getPath() for status in fs.listStatus(root))
        done = [p for p in found if fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))]
        return sorted((p.toString() for p in done), key=lambda p: int(os.path.basename(p).split("-")[0]))

    def _folders(self, commits: list[str]) -> dict[int, str]:
        if not commits:
            return {}
        rows = self._spark.read.schema(_COMMIT).parquet(commits[-1]).where("bucket IS NOT NULL").collect()
        return {row["bucket"]: row["folder"] for row in rows}

    def _rows(self, folders: dict[int, str]) -> DataFrame:
        paths = [os.path.join(self._path, "data", folder, f"bucket={b}") for b, folder in folders.items()]
        if not paths:
            return self._spark.createDataFrame([], self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def read(self) -> DataFrame:
        """All rows as of the latest commit."""
        return self._rows(self._folders(self._commits()))

    def merge(self, batch: DataFrame, batch_id: str, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> bool:
        """Merge one batch (one row per key); False if its id was merged before.

        ``combine`` takes the stored rows of the touched buckets and the batch, and returns the
        buckets' new rows.
        """
        commits = self._commits()
        if commits and self._spark.read.schema(_COMMIT).parquet(*commits).where(F.col("batch") == batch_id).limit(1).count():
            return False
        folders = self._folders(commits)
        bucket = F.pmod(F.xxhash64(self._key), F.lit(self._buckets)).cast("int")
        batch = batch.persist()
        try:
            touched = {row[0] for row in batch.select(bucket).distinct().collect()}
            stored = self._rows({b: folder for b, folder in folders.items() if b in touched})
            folder = uuid.uuid4().hex
            combine(stored, batch).select(*self._schema.fieldNames()).withColumn("bucket", bucket).repartition(
                "bucket"
            ).write.partitionBy("bucket").parquet(os.path.join(self._path, "data", folder))
        finally:
            batch.unpersist()
        now = folders | dict.fromkeys(touched, folder)
        rows = [(batch_id, None, None), *((batch_id, b, f) for b, f in sorted(now.items()))]
        self._spark.createDataFrame(rows, _COMMIT).coalesce(1).write.parquet(
            os.path.join(self._path, "commits", f"{len(commits) + 1}-{folder}")
        )
        return True
