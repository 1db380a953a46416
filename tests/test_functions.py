import datetime as dt

from pyspark.sql import functions as F

from tillwise.functions import days_ago_date, exact_sum, feature_map, sanitize_text, seeded_uniform
from tillwise.plans.quality import preview


def test_sanitize_text_edges_commas_and_nulls(spark):
    rows = [("\t a,b \n",), ("",), (None,), ("   ",), ("x , y",), ("\x01inner  space,\x02",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(sanitize_text("s")).collect()]
    assert got == ["a.b", "", None, "", "x . y", "inner  space."]


def test_sanitize_text_is_idempotent(spark):
    df = spark.createDataFrame([(" ,a, ",), ("\n\n,\t",)], "s string")
    once = df.select(sanitize_text("s").alias("s"))
    twice = once.select(sanitize_text("s").alias("s"))
    assert once.collect() == twice.collect()
    assert all("," not in r.s for r in once.collect())


def test_seeded_uniform_known_value_and_range(spark):
    df = spark.range(1).select(seeded_uniform(1, "profit", F.lit(42)).alias("u"))
    assert abs(df.first().u - 0.05312426621094346) < 1e-15
    values = spark.range(2000).select(seeded_uniform(7, "price", "id").alias("u")).collect()
    assert all(0 <= r.u < 1 for r in values)
    again = spark.range(2000).repartition(5).select(seeded_uniform(7, "price", "id").alias("u"))
    assert sorted(r.u for r in values) == sorted(r.u for r in again.collect())


def test_days_ago_date_rounds_half_up_and_nulls_to_zero(spark):
    df = spark.createDataFrame([(None,), (7.0,), (2.5,), (30.0,)], "d double")
    as_of = F.lit("2020-01-31").cast("date")
    got = [r[0] for r in df.select(days_ago_date(as_of, "d")).collect()]
    assert got == [dt.date(2020, 1, 31), dt.date(2020, 1, 24), dt.date(2020, 1, 28), dt.date(2020, 1, 1)]


def test_exact_sum_ignores_order(spark):
    values = [0.1, 0.2, 0.3, 1e6, -1e6, 19.4, 17.15] * 50
    df = spark.createDataFrame([(v,) for v in values], "x double")
    a = df.agg(exact_sum("x")).first()[0]
    b = df.orderBy(F.rand(3)).repartition(7).agg(exact_sum("x")).first()[0]
    assert a == b
    assert abs(a - sum(values)) < 1e-6


def test_feature_map_holds_each_value_as_text(spark):
    rows = spark.createDataFrame([(3, 1.5), (None, 2.0)], "recency int, monetary double")
    got = [r[0] for r in rows.select(feature_map("recency", "monetary")).collect()]
    assert got == [{"recency": "3", "monetary": "1.5"}, {"recency": None, "monetary": "2.0"}]


def test_preview_takes_the_first_rows_in_order(spark):
    rows = spark.range(50).repartition(4)
    assert [r.id for r in preview(rows, [F.desc("id")], 3).collect()] == [49, 48, 47]
    assert preview(rows.limit(0), ["id"]).count() == 0
