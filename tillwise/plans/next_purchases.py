"""What users buy next: products that follow others, and products that are new to a user."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.operators.joins import salted_lookup
from tillwise.operators.ranking import consecutive_rank
from tillwise.plans.etl import read_raw
from tillwise.plans.reorders import order_history
from tillwise.session import checkpoint_dir, stored

# A product's own counts outweigh its share of all orders from so many chances on.
FEW_CHANCES = 20


def follow_ups(history: DataFrame, min_support: float = 0.01, min_confidence: float = 0.1) -> DataFrame:
    """Pairs of products of which many users buy the second in a later order than the first.

    ``history``: user_id, product_id and order_number. A pair can't have more users than either of
    its products, so rare products go before any pair is made. That leaves each user a bounded
    number of products, however many orders stand behind one user id.
    """
    checkpoint_dir(history.sparkSession)
    bought = history.groupBy("user_id", "product_id").agg(
        F.array_sort(F.collect_set("order_number")).alias("orders")
    ).checkpoint()
    users = bought.agg(F.count_distinct("user_id")).scalar()
    buyers = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    common = buyers.where(F.col("buyers") / users >= min_support)
    known = salted_lookup(bought, common.withColumnRenamed("product_id", "product"), "product_id", "product", "inner")
    earlier = known.select(
        "user_id", F.col("product_id").alias("antecedent"), F.col("buyers").alias("had"), F.col("orders")[0].alias("first")
    )
    later = known.select(
        "user_id", F.col("product_id").alias("consequent"), F.col("buyers").alias("could"), "orders",
        F.element_at("orders", -1).alias("last"),
    )
    # The first order with the antecedent is followed whenever any of them is.
    pairs = earlier.join(later, "user_id").where("antecedent <> consequent AND last > first")
    following = F.filter("orders", lambda number: number > F.col("first"))[0]
    counted = pairs.groupBy("antecedent", "consequent", "had", "could").agg(
        F.count(F.lit(1)).alias("users"), F.avg(following - F.col("first")).alias("mean_orders_between")
    )
    confidence = F.col("users") / F.col("had")
    return counted.where((F.col("users") / users >= min_support) & (confidence >= min_confidence)).select(
        "antecedent", "consequent", "users", confidence.alias("confidence"),
        (confidence / (F.col("could") / users)).alias("lift"), "mean_orders_between",
    )


def follow_up_purchases(spark: SparkSession, folder: str, min_support: float = 0.01,
                        min_confidence: float = 0.1) -> DataFrame:
    """Which products users go on to buy after another, and how many orders later."""
    history = order_history(read_raw(spark, folder, "cart_orders"), read_raw(spark, folder, "order_lines"))
    return follow_ups(history, min_support, min_confidence)


def first_purchases(history: DataFrame) -> DataFrame:
    """Each pair of a user and a product: its first order, its lines, and the user's first and last order."""
    span = Window.partitionBy("user_id")
    firsts = history.groupBy("user_id", "product_id").agg(
        F.min("order_number").alias("bought"), F.max("order_number").alias("latest"), F.count(F.lit(1)).alias("lines")
    )
    return firsts.withColumn("start", F.min("bought").over(span)).withColumn("end", F.max("latest").over(span))


def first_purchase_chances(firsts: DataFrame) -> DataFrame:
    """product_id and chance: how likely a user without the product is to buy it in an order.

    Every order after a user's first one is a chance for each product the user doesn't have yet.
    They are counted from the totals of all users, less the orders of those who have the product.
    ``firsts`` are the ``first_purchases``.
    """
    spans = firsts.select("user_id", (F.col("end") - F.col("start")).alias("chances")).distinct()
    chances = spans.agg(F.sum("chances")).scalar()
    orders = spans.agg(F.sum(F.col("chances") + 1)).scalar()
    counts = firsts.groupBy("product_id").agg(
        F.count_if(F.col("bought") > F.col("start")).alias("newcomers"),
        F.sum(F.col("end") - F.col("bought")).alias("owned"), F.sum("lines").alias("lines"),
    )
    usual = F.least(F.col("lines") / orders, F.lit(1.0))
    return counts.select("product_id", (
        (F.col("newcomers") + FEW_CHANCES * usual) / (chances - F.col("owned") + FEW_CHANCES)
    ).alias("chance"))


def new_products(cart_orders: DataFrame, order_lines: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` likeliest products for each user with a coming order, none of which they bought.

    Someone who has k products lacks at least n of the first k + n of any ranking, so only these
    are looked up: the work grows with the purchases, not with users times products. Lines of the
    coming ('test') orders are never read. Fewer rows come only if a user has nearly everything.
    """
    firsts = stored(first_purchases(order_history(cart_orders.where("eval_set = 'prior'"), order_lines)), "purchases")
    ranked = consecutive_rank(
        first_purchase_chances(firsts), [F.desc("chance"), F.asc("product_id")], "place"
    )
    coming = cart_orders.where("eval_set = 'test'").select("user_id").distinct()
    bought = firsts.join(coming, "user_id", "left_semi").select("user_id", "product_id")
    places = coming.join(bought.groupBy("user_id").agg(F.count(F.lit(1)).alias("has")), "user_id", "left").select(
        "user_id", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("has", F.lit(0)) + n - 1)).alias("place")
    )
    # Everyone looks up the first places, which are therefore spread over several tasks.
    offered = salted_lookup(places, ranked, "place", "place", "inner")
    best = Window.partitionBy("user_id").orderBy("place")
    return (
        offered.join(bought, ["user_id", "product_id"], "left_anti")
        .withColumn("rank", F.row_number().over(best) - 1).where(F.col("rank") < n)
        .select("user_id", "rank", "product_id", F.col("chance").alias("score"))
    )


def recommend_new_products(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Which products each user is likely to try in their next order."""
    return new_products(read_raw(spark, folder, "cart_orders"), read_raw(spark, folder, "order_lines"), n)


FOLLOW_UP_PURCHASES_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id) order_id, user_id, order_number FROM cart_orders),
h AS (SELECT DISTINCT user_id, product_id, order_number FROM order_lines JOIN o USING (order_id)),
n AS (SELECT count(DISTINCT user_id) AS n FROM h),
f AS (SELECT user_id, product_id, min(order_number) AS first FROM h GROUP BY user_id, product_id),
b AS (SELECT product_id, count(*) AS buyers FROM f GROUP BY product_id),
p AS (
  SELECT f.user_id, f.product_id AS x, h.product_id AS y, min(h.order_number) - any_value(f.first) AS gap
  FROM f JOIN h ON f.user_id = h.user_id AND h.order_number > f.first AND h.product_id <> f.product_id
  WHERE f.product_id IN (SELECT product_id FROM b, n WHERE buyers / n >= 0.01)
  GROUP BY f.user_id, f.product_id, h.product_id),
c AS (SELECT x, y, count(*) AS users, avg(gap) AS gap FROM p GROUP BY x, y)
SELECT x AS antecedent, y AS consequent, users, users / bx.buyers AS confidence,
       users / bx.buyers / (b.buyers / n) AS lift, gap AS mean_orders_between
FROM c JOIN b AS bx ON x = bx.product_id JOIN b ON y = b.product_id, n
WHERE users / n >= 0.01 AND users / bx.buyers >= 0.1
"""
