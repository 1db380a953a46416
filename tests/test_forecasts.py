"""Forecasts against what really happened, and without any look ahead."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tillwise.plans import forecasts
from tillwise.tables import read_table


@pytest.fixture(scope="module")
def tables(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    return read_table(spark, folder, "purchases"), read_table(spark, folder, "baskets")


def test_demand_beats_last_week_and_never_looks_ahead(tables):
    purchases, baskets = tables
    day = dt.date(2024, 12, 2)
    got = forecasts.demand_ahead(purchases, baskets, day).persist()
    days = forecasts.daily_demand(purchases, baskets, day + dt.timedelta(28))
    week = F.date_add(F.lit(day), (F.floor(F.datediff("time", F.lit(day)) / 7) * 7).cast("int"))
    real = days.groupBy("productId", week.alias("week")).agg(F.sum("units").alias("real"))
    last = real.where(F.col("week") == F.lit(day - dt.timedelta(7))).select("productId", F.col("real").alias("last"))
    judged = got.join(real, ["productId", "week"], "left").join(last, "productId", "left").fillna(0, ["real", "last"])
    mine, naive = judged.agg(
        F.avg(F.pow(F.col("units") - F.col("real"), 2)), F.avg(F.pow(F.col("last") - F.col("real"), 2))
    ).first()
    assert mine <= 0.8 * naive
    products = days.where(F.col("time") < F.lit(day)).select("productId").distinct().count()
    assert got.count() == 4 * products

    past = forecasts.demand_ahead(purchases, baskets.where(F.col("time") < F.lit(day)), day)
    assert {tuple(r)[:2]: round(r["units"], 6) for r in past.collect()} == {
        tuple(r)[:2]: round(r["units"], 6) for r in got.collect()
    }


def test_visits_beat_the_true_mean(tables):
    _, baskets = tables
    day = dt.date(2024, 10, 1)
    got = forecasts.visits_ahead(baskets, day)
    inside = (F.col("time") >= F.lit(day)) & (F.col("time") < F.lit(day + dt.timedelta(90)))
    real = baskets.where(inside).dropDuplicates(["id"]).groupBy("clientId").agg(F.count(F.lit(1)).alias("real"))
    mine, mean, lowest, rows = got.join(real, "clientId", "left").fillna(0, ["real"]).agg(
        F.avg(F.pow(F.col("expected_baskets") - F.col("real"), 2)), F.var_pop("real"), F.min("expected_baskets"),
        F.count(F.lit(1)),
    ).first()
    assert mine <= 0.9 * mean and lowest >= 0
    assert rows == baskets.where((F.col("time") < F.lit(day)) & (F.col("clientId") != 0)).select("clientId").distinct().count()


def test_few_rows_still_get_a_forecast(spark):
    day = dt.date(2024, 10, 1)
    baskets = spark.createDataFrame(
        [("1", day - dt.timedelta(3), 5), ("1", day - dt.timedelta(3), 5), ("2", day, 5), ("3", day, 6), ("4", day, 0)],
        "id string, time date, clientId long",
    )
    assert [tuple(r) for r in forecasts.visits_ahead(baskets, day).collect()] == [(5, 3, 1, 1.0)]
    purchases = spark.createDataFrame([("1", "p", 2), ("2", "q", 2), (None, "r", 1), ("1", "s", None)],
                                      "basketId string, productId string, units int")
    got = forecasts.demand_ahead(purchases, baskets, day).collect()
    assert {r["productId"] for r in got} == {"p"} and len({r["week"] for r in got}) == 4
    assert forecasts.demand_ahead(purchases.limit(0), baskets, day).count() == 0
