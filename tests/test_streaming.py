import datetime as dt
import os

from pyspark.sql import functions as F

from tillwise.operators.rfm import rfm
from tillwise.streaming import jobs, merge


def _baskets(spark):
    # Made-up baskets for the test; b2 appears twice and one time is late.
    rows = [("b1", dt.date(2022, 3, 1), 1, "cash", 1, 10.0), ("b2", dt.date(2023, 5, 1), 1, "cash", 1, None),
            ("b2", dt.date(2023, 5, 1), 1, "cash", 1, None), ("b3", dt.date(2024, 1, 9), 2, "card", 2, -4.5),
            ("b4", dt.date(2022, 1, 2), 2, "card", 2, 3.0), ("b5", dt.date(2024, 7, 1), 3, None, None, None)]
    return spark.createDataFrame(rows, "id string, time date, clientId long, paymentMethod string, posId long, "
                                       "charge double")


def test_stream_rfm_over_two_waves_equals_batch(spark, workdir):
    df = _baskets(spark)
    source = os.path.join(workdir, "in")
    run = os.path.join(workdir, "run")
    df.where(F.col("time") >= "2023-01-01").write.parquet(source)
    jobs.stream_rfm(spark, source, df.schema, run, "2025-01-01")
    df.where(F.col("time") < "2023-01-01").write.mode("append").parquet(source)
    got = jobs.stream_rfm(spark, source, df.schema, run, "2025-01-01")
    want = rfm(df, "2025-01-01")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_merge_is_idempotent_and_order_free(spark, workdir):
    df = _baskets(spark)
    table = os.path.join(workdir, "rfm")
    year = F.year("time")
    for batch_id, cond in [("2024", year >= 2024), ("2022", year == 2022), ("2023", year == 2023)]:
        assert merge.merge_batch(spark, table, df.where(cond), batch_id)
    assert not merge.merge_batch(spark, table, df.where(year == 2022), "2022")
    got = merge.stored_rfm(spark, table, "2025-01-01")
    want = rfm(df, "2025-01-01")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_stream_basket_items_merges_lines_across_files(spark, workdir):
    # Made-up purchase lines; basket B1 arrives in both waves, and one line repeats.
    first = [("B1", "p1"), ("B1", "p2"), ("B2", "p1"), (None, "p9")]
    second = [("B1", "p1"), ("B3", "p3"), ("B1", "p4")]
    schema = "basketId string, productId string"
    source = os.path.join(workdir, "in")
    run = os.path.join(workdir, "run")
    spark.createDataFrame(first, schema).write.parquet(source)
    jobs.stream_basket_items(spark, source, spark.createDataFrame(first, schema).schema, run)
    spark.createDataFrame(second, schema).write.mode("append").parquet(source)
    got = jobs.stream_basket_items(spark, source, spark.createDataFrame(first, schema).schema, run)
    assert sorted((r.basketId, r.items, r.k) for r in got.collect()) == [
        ("B1", ["p1", "p2", "p4"], 4), ("B2", ["p1"], 1), ("B3", ["p3"], 1)]
