import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tillwise.operators import rfm as R
from tillwise.operators.order_stats import decile_targets, order_statistics_rows, quartile_targets
from tillwise.schemas import BASKETS


def test_rfm_golden_case(spark):
    # Made-up baskets for the test.
    rows = [
        ("b1", dt.date(2020, 1, 1), 1, None, None, 10.0),
        ("b2", dt.date(2020, 1, 21), 1, None, None, 5.5),
        ("b3", dt.date(2020, 1, 31), 2, None, None, None),
        ("b4", dt.date(2020, 2, 2), 3, None, None, 7.0),
        (None, dt.date(2020, 1, 10), 3, None, None, 1.0),
    ]
    schema = BASKETS.fields
    df = spark.createDataFrame(rows, "id string, time date, clientId long, paymentMethod string, posId long, charge double")
    assert [f.name for f in schema] == df.columns
    got = {r.clientId: tuple(r)[1:] for r in R.rfm(df, "2020-01-31").collect()}
    assert got == {1: (10, 2, 15.5), 2: (0, 1, None), 3: (-2, 1, 8.0)}


def test_decile_buckets_golden(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([1.0, 1.0, 1.0, 1.0, 2.0, 3.0, None])], "clientId long, recency double")
    splits = R.decile_splits(df, "clientId", ["recency"])
    assert splits[("recency",)] == [1.0, 2.0, 3.0]
    got = df.select("clientId", R.bucket(F.col("recency"), splits[("recency",)]).alias("b")).orderBy("clientId")
    assert [r.b for r in got.collect()] == [1, 1, 1, 1, 2, 3, None]


def _brute(values, targets):
    s = sorted(values)
    n = len(s)
    return {tag: s[(num * n + den - 1) // den - 1] for tag, num, den in targets}


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_order_statistics_match_sorting(spark, adaptive):
    # Without adaptive execution the few values stay spread over several sorted parts.
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    rng = random.Random(5)
    rows = []
    groups = {"a": 900, "b": 5, "c": 1, "d": 300}
    for g, n in groups.items():
        rows += [(g, float(rng.randint(0, 60))) for _ in range(n)]
    rows += [("a", 7.0)] * 600 + [("b", None)] * 3
    df = spark.createDataFrame(rows, "g string, v double")
    targets = decile_targets() + quartile_targets()
    got = order_statistics_rows(df, ["g"], "v", targets)
    spark.conf.unset("spark.sql.adaptive.enabled")
    want = {}
    for g in groups:
        vals = [v for gg, v in rows if gg == g and v is not None]
        for tag, value in _brute(vals, targets).items():
            want[(g, tag)] = value
    assert {(r[0], r[1]): r[2] for r in got} == want


def test_fixed_segments_partition_clients(spark, small):
    baskets = spark.read.parquet(f"{small}/baskets.parquet")
    seg = R.fixed_rfm_segments(R.rfm(baskets, "2025-01-01"))
    rows = seg.collect()
    assert len(rows) == baskets.select("clientId").distinct().count()
    assert {r.segment for r in rows} <= {0, 1, 2, 3}
    for r in rows:
        assert r.segment == 2 * (r.b0 >= 5) + (r.b2 >= 5)


def test_rfm_on_days_equals_rfm_of_the_baskets_up_to_each_day(spark):
    day = dt.date(2024, 3, 31)
    # Made-up baskets: a client seen only after the first day, null and negative
    # charges, a repeated row, a null id and a basket after both days.
    rows = [
        ("a1", dt.date(2024, 1, 5), 1, 10.0), ("a2", dt.date(2024, 3, 1), 1, -2.5),
        ("a2", dt.date(2024, 3, 1), 1, -2.5), ("b1", dt.date(2024, 2, 1), 2, None),
        ("b2", dt.date(2024, 3, 20), 2, 4.0), ("c1", dt.date(2024, 3, 30), 3, 1.25),
        (None, dt.date(2024, 1, 1), 3, 7.0), ("d1", dt.date(2024, 5, 1), 4, 3.0),
    ]
    baskets = spark.createDataFrame(rows, "id string, time date, clientId long, charge double")
    days = [dt.date(2024, 2, 15), day]
    for day_, got in zip(days, R.rfm_on_days(baskets, days)):
        want = R.rfm(baskets.where(baskets.time <= day_), day_)
        assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())
