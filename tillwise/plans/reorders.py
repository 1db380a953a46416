"""Predicting which products a user will buy again.

Every product that a user bought before is a candidate for the next order. Users whose next order
is known teach a logistic model; it is stored, checked on users held out from training, and then
applied to the users whose next order lies ahead. Lines of those orders are never read into a
feature.
"""

from __future__ import annotations

import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators.joins import salted_lookup
from tillwise.plans.etl import read_raw
from tillwise.session import scratch_path, stored

# One user in so many is held out to measure the model's error.
HELD_OUT = 5
PAIR = ["user_id", "product_id"]


def order_history(cart_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Lines with their order's user, ``eval_set`` and number; copies count once and lines of
    unknown orders are left out. Lines move once, by order, for both steps."""
    orders = cart_orders.select("order_id", "user_id", "eval_set", "order_number").dropDuplicates(["order_id"])
    lines = order_lines.select("order_id", "product_id").repartition("order_id").distinct()
    return lines.join(orders, "order_id")


def candidates(history: DataFrame, cart_orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each pair of a user and a product on the user's prior orders, and how often products are repeated.

    Pairs say how often and how lately the user bought the product, how much the user tends to
    repeat, whether the user's next order is known ('train') or ahead ('test'), and whether the
    product is ``bought`` on a known one.
    """
    prior = F.when(F.col("eval_set") == "prior", F.col("order_number"))
    pairs = stored(history.where("eval_set IN ('prior', 'train')").groupBy(*PAIR).agg(
        F.count(prior).alias("prior_orders"), F.min(prior).alias("first"), F.max(prior).alias("last"),
        F.max((F.col("eval_set") == "train").cast("double")).alias("bought"),
    ).where("prior_orders > 0"), "pairs")
    orders = cart_orders.select("order_id", "user_id", "eval_set", "order_number").distinct()
    number = F.when(F.col("eval_set") == "prior", F.col("order_number"))
    totals = orders.groupBy("user_id").agg(
        F.count(number).alias("orders"), F.max(number).alias("latest"),
        F.max(F.col("eval_set") == "train").alias("known"), F.max(F.col("eval_set") == "test").alias("ahead"),
    )
    users = pairs.groupBy("user_id").agg(
        F.avg("prior_orders").alias("user_repeats"), F.count(F.lit(1)).alias("user_products")
    )
    chances = stored(pairs.join(totals.join(users, "user_id"), "user_id").withColumn(
        "chances", F.col("latest") - F.col("first") + 1
    ), "chances")
    # How often a product is bought again when it could have been, drawn to the overall share
    # where few users know it.
    again, could = F.sum(F.col("prior_orders") - 1), F.sum(F.col("chances") - 1)
    overall = chances.agg(F.coalesce(F.try_divide(again, could), F.lit(0.0))).scalar()
    products = chances.groupBy(F.col("product_id").alias("product")).agg(
        again.alias("again"), could.alias("could")
    ).select("product", ((F.col("again") + 20 * overall) / (F.col("could") + 20)).alias("product_repeats"))
    return chances, products


def _features(pairs: DataFrame, products: DataFrame) -> DataFrame:
    """Model inputs from the counts of ``candidates``."""
    pairs = salted_lookup(pairs, products, "product_id", "product", "inner")
    share = F.col("prior_orders") / F.col("orders")
    since = (F.col("latest") - F.col("last")).cast("double")
    columns = {
        "share": share,
        "share_since_first": F.col("prior_orders") / F.col("chances"),
        "log_orders": F.log1p("orders"),
        "log_prior": F.log1p("prior_orders"),
        "log_since": F.log1p(since),
        "on_latest": (since == 0).cast("double"),
        "overdue": F.log1p(since * share),
        "user_repeats": F.log1p("user_repeats"),
        "basket": F.log1p(F.col("user_products") * F.col("user_repeats") / F.col("orders")),
        "product_repeats": F.log(F.col("product_repeats") + 1e-4),
        "product_share": F.col("product_repeats"),
    }
    return pairs.select(*PAIR, "prior_orders", "bought", *[c.cast("double").alias(f"x_{name}") for name, c in columns.items()])


def fit_reorders(known: DataFrame) -> PipelineModel:
    """A logistic model of ``bought`` over the features of candidate pairs."""
    inputs = [c for c in known.columns if c.startswith("x_")]
    return Pipeline(stages=[
        VectorAssembler(inputCols=inputs, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        LogisticRegression(featuresCol="features", labelCol="bought", regParam=1e-4, maxIter=50),
    ]).fit(known)


def _scored(model: PipelineModel, pairs: DataFrame) -> DataFrame:
    return model.transform(pairs).withColumn("probability", vector_to_array("probability")[1])


def model_error(scored: DataFrame) -> DataFrame:
    """One row: pairs, mean squared error, and that of giving every pair the mean outcome."""
    error = F.col("probability") - F.col("bought")
    return scored.agg(
        F.count(F.lit(1)).alias("pairs"), F.avg(error * error).alias("squared_error"),
        F.var_pop("bought").alias("squared_error_of_mean"),
    )


def predict_from_orders(cart_orders: DataFrame, order_lines: DataFrame, output_dir: str, seed: int = 0) -> DataFrame:
    """The chance that each product a user bought before is on the user's coming order.

    Users with a 'train' order teach the model, those with a 'test' order are predicted. Writes
    the fitted ``model`` and its ``error`` on held-out users to ``output_dir``. Without users to
    learn from (or of one outcome only), every candidate gets the mean outcome, 0 if unknown.
    """
    history = order_history(cart_orders, order_lines)
    pairs, products = candidates(history, cart_orders)
    known = _features(pairs.where("known"), products).withColumn(
        "held", F.pmod(F.xxhash64(F.lit(seed), "user_id"), F.lit(HELD_OUT)) == 0
    ).persist()
    ahead = _features(pairs.where("ahead"), products)
    try:
        lowest, highest, mean = known.where("NOT held").agg(
            F.min("bought"), F.max("bought"), F.avg("bought")
        ).first()
        if lowest == highest:
            return ahead.select(*PAIR, "prior_orders", F.lit(mean or 0.0).alias("probability"))
        stored = os.path.join(output_dir, "model")
        fit_reorders(known.where("NOT held")).write().overwrite().save(stored)
        # The fitted model holds its training summary and with it the session, which tasks can't be sent.
        model = PipelineModel.load(stored)
        model_error(_scored(model, known.where("held"))).write.mode("overwrite").parquet(
            os.path.join(output_dir, "error")
        )
    finally:
        known.unpersist()
    return _scored(model, ahead).select(*PAIR, "prior_orders", "probability")


def predict_reorders(spark: SparkSession, folder: str, seed: int = 0, output_dir: str | None = None) -> DataFrame:
    """Which known products will be on each user's next order."""
    return predict_from_orders(
        read_raw(spark, folder, "cart_orders"), read_raw(spark, folder, "order_lines"),
        output_dir or scratch_path(spark, "reorders"), seed,
    )
