"""Bucketed tables: a batch rewrites only what it touches, stops harmlessly and counts once."""

import os

import pytest
from pyspark.sql import functions as F

from tillwise.streaming import merge


def _files(table):
    """Data files that the latest commit refers to, with their times."""
    return {path: os.stat(path).st_mtime_ns for path in (p.removeprefix("file://") for p in table.read().inputFiles())}


def _baskets(spark, first, last):
    day = F.date_add(F.lit("2024-01-01").cast("date"), F.col("n").cast("int"))
    return spark.range(first, last).withColumnRenamed("id", "n").select(
        F.col("n").cast("string").alias("id"), day.alias("time"), (F.col("n") % 200).alias("clientId"),
        F.lit(1.5).alias("charge"),
    )


def test_a_batch_leaves_other_buckets_alone(spark, workdir):
    path = os.path.join(workdir, "totals")
    table = merge.totals_table(spark, path)
    assert table.read().count() == 0
    assert merge.merge_batch(spark, path, _baskets(spark, 0, 400), "first")
    before = _files(table)
    assert merge.merge_batch(spark, path, _baskets(spark, 400, 402), "second")
    after = _files(table)
    assert len(before) > 50 and len(before.keys() - after.keys()) <= 2
    assert all(before[path] == after[path] for path in before.keys() & after.keys())
    rows = {r["clientId"]: (r["frequency"], float(r["monetary"])) for r in table.read().collect()}
    assert rows == {i: (3, 4.5) if i < 2 else (2, 3.0) for i in range(200)}


def test_a_stopped_batch_changes_nothing_and_can_be_replayed(spark, workdir, monkeypatch):
    path = os.path.join(workdir, "totals")
    table = merge.totals_table(spark, path)
    merge.merge_batch(spark, path, _baskets(spark, 0, 50), "first")
    before, rows = _files(table), sorted(map(tuple, table.read().collect()))

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(type(spark), "createDataFrame", stop)  # the commit, after the data is written
        with pytest.raises(KeyboardInterrupt):
            merge.merge_batch(spark, path, _baskets(spark, 0, 5), "second")
    assert _files(table) == before and sorted(map(tuple, table.read().collect())) == rows
    assert merge.merge_batch(spark, path, _baskets(spark, 0, 5), "second")
    assert not merge.merge_batch(spark, path, _baskets(spark, 0, 5), "second")
    assert {r["clientId"]: r["frequency"] for r in table.read().collect()} == {i: 1 + (i < 5) for i in range(50)}
