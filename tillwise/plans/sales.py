"""Sales over time: revenue by store and department, and clients who come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions import MONEY_DECIMAL, exact_sum
from tillwise.operators.joins import salted_lookup
from tillwise.tables import read_table

WALK_IN = 0


def _month(day: str) -> F.Column:
    return F.trunc(day, "month")


def department_sales(purchases: DataFrame, baskets: DataFrame, products: DataFrame) -> DataFrame:
    """Lines, baskets, revenue and margin per month, store and department; each line counts once.

    Lines first meet the products (salted, as one product is on most baskets) and are summed per
    basket and department. Only these sums meet the baskets, so lines without a basket are few
    rows by then, and the baskets of a department are counted without a distinct count. Lines
    without a match stay, with nulls.
    """
    lines = purchases.select(
        "basketId", "productId", (F.col("units") * F.col("price")).alias("revenue")
    )
    goods = products.select(F.col("id").alias("product"), "department", "profit")
    of_basket = (
        salted_lookup(lines, goods, "productId", "product")
        .groupBy("basketId", "department").agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum(F.col("revenue").cast(MONEY_DECIMAL)).alias("revenue"),
            F.sum((F.col("revenue") * F.col("profit")).cast(MONEY_DECIMAL)).alias("margin"),
        )
    )
    sold = baskets.select(F.col("id").alias("basketId"), _month("time").alias("month"), "posId").dropDuplicates(
        ["basketId"]
    )
    return of_basket.join(sold, "basketId", "left").groupBy("month", "posId", "department").agg(
        F.sum("lines").alias("lines"),
        F.count("basketId").alias("baskets"),
        *[F.coalesce(F.sum(c).cast("double"), F.lit(0.0)).alias(c) for c in ("revenue", "margin")],
    )


def store_department_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and margin per month, store and department of the canonical tables."""
    return department_sales(*(read_table(spark, folder, name) for name in ("purchases", "baskets", "products")))


def retention(baskets: DataFrame) -> DataFrame:
    """Clients by the month of their first basket, and how many return in each later month.

    Copies of a basket count once; walk-in trade is no client. Each cohort has a row for every
    month up to the latest of all baskets, also where nobody came.
    """
    single = baskets.dropDuplicates(["id"]).where(F.col("clientId") != WALK_IN)
    monthly = single.groupBy("clientId", _month("time").alias("month")).agg(
        F.sum(F.col("charge").cast(MONEY_DECIMAL)).alias("revenue")
    )
    first = F.min("month").over(Window.partitionBy("clientId"))
    visits = monthly.withColumn("cohort", first).groupBy("cohort", "month").agg(
        F.count(F.lit(1)).alias("active_clients"), F.sum("revenue").cast("double").alias("revenue")
    )
    latest = single.agg(F.max(_month("time"))).scalar()
    cohorts = visits.where("month = cohort").select("cohort", F.col("active_clients").alias("clients"))
    months = F.explode(F.sequence("cohort", latest, F.expr("INTERVAL 1 MONTH")))
    active = F.coalesce("active_clients", F.lit(0))
    return cohorts.withColumn("month", months).join(visits, ["cohort", "month"], "left").select(
        "cohort", F.months_between("month", "cohort").cast("int").alias("months_since"), "clients",
        active.alias("active_clients"), (active / F.col("clients")).alias("retention"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
    )


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many clients of each month's newcomers come back, and what they spend."""
    return retention(read_table(spark, folder, "baskets"))


STORE_DEPARTMENT_SALES_SQL = """
WITH b AS (SELECT DISTINCT ON (id) id, CAST(date_trunc('month', time) AS DATE) AS month, posId FROM baskets)
SELECT month, posId, department, count(*) AS lines, count(DISTINCT basketId) AS baskets,
       coalesce(sum(units * price), 0) AS revenue, coalesce(sum(units * price * profit), 0) AS margin
FROM purchases LEFT JOIN b ON basketId = b.id LEFT JOIN products p ON productId = p.id
GROUP BY month, posId, department
"""

COHORT_RETENTION_SQL = """
WITH b AS (
  SELECT DISTINCT ON (id) id, clientId, CAST(date_trunc('month', time) AS DATE) AS month, charge
  FROM baskets WHERE clientId <> 0),
c AS (SELECT clientId, min(month) AS cohort FROM b GROUP BY clientId),
n AS (SELECT cohort, count(*) AS clients FROM c GROUP BY cohort),
v AS (
  SELECT cohort, month, count(DISTINCT clientId) AS active, sum(charge) AS revenue
  FROM b JOIN c USING (clientId) GROUP BY cohort, month),
g AS (
  SELECT cohort, clients, CAST(unnest(generate_series(cohort, (SELECT max(month) FROM b), INTERVAL 1 MONTH)) AS DATE)
         AS month FROM n)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since, clients,
       coalesce(active, 0) AS active_clients, coalesce(active, 0) / clients AS retention, coalesce(revenue, 0) AS revenue
FROM g LEFT JOIN v USING (cohort, month)
"""
