"""Predicted reorders: no leak from the coming orders, and an error below that of the mean."""

import os

from pyspark.sql import Observation
from pyspark.sql import functions as F

from tillwise.plans import reorders
from tillwise.tables import read_table


def test_predictions_beat_the_mean_and_never_read_the_coming_orders(spark, data_root, workdir):
    folder = os.path.join(data_root, "sf0.01")
    orders, lines = read_table(spark, folder, "cart_orders"), read_table(spark, folder, "order_lines")
    got = reorders.predict_from_orders(orders, lines, workdir, seed=3).persist()
    history = reorders.order_history(orders, lines)
    coming = history.where("eval_set = 'test'").select("user_id", "product_id").withColumn("bought", F.lit(1.0))
    judged = got.join(coming, ["user_id", "product_id"], "left").fillna({"bought": 0.0})
    known = spark.read.parquet(os.path.join(workdir, "error")).first()
    assert known["squared_error"] < 0.9 * known["squared_error_of_mean"]
    error = reorders.model_error(judged).first()
    assert error["squared_error"] < 0.9 * error["squared_error_of_mean"]

    tests = orders.where("eval_set = 'test'").select("order_id")
    without = reorders.predict_from_orders(orders, lines.join(tests, "order_id", "left_anti"), workdir, seed=3)
    rows = {tuple(r)[:3]: r["probability"] for r in got.collect()}
    again = {tuple(r)[:3]: r["probability"] for r in without.collect()}
    assert rows.keys() == again.keys()
    assert all(abs(rows[k] - again[k]) < 1e-9 for k in rows)


def test_candidates_count_copies_once_and_skip_unknown_orders(spark, workdir):
    orders = [(1, 7, "prior", 1), (1, 7, "prior", 1), (2, 7, "prior", 2), (3, 7, "test", 3), (4, 8, "train", 1)]
    lines = [(1, 5), (1, 5), (2, 5), (2, 6), (3, 9), (99, 5), (4, 5)]
    got = reorders.predict_from_orders(
        spark.createDataFrame(orders, "order_id long, user_id long, eval_set string, order_number int"),
        spark.createDataFrame(lines, "order_id long, product_id long"), workdir,
    )
    assert sorted(map(tuple, got.collect())) == [(7, 5, 2, 0.0), (7, 6, 1, 0.0)]


def test_predictions_work_in_a_session_that_observed_rows(spark, workdir):
    seen = Observation("seen")
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("rows")).collect()
    assert seen.get == {"rows": 3}
    orders = [(user * 10 + number, user, kind, number) for user in range(60)
              for number, kind in enumerate(["prior"] * 3 + ["train" if user % 3 else "test"], 1)]
    lines = [(order, product) for order, *_ in orders for product in range(6) if (order * 7 + product * 3) % 5 < 3]
    got = reorders.predict_from_orders(
        spark.createDataFrame(orders, "order_id long, user_id long, eval_set string, order_number int"),
        spark.createDataFrame(lines, "order_id long, product_id long"), workdir,
    ).collect()
    assert len({row["user_id"] for row in got}) == 20
    assert all(0 <= row["probability"] <= 1 for row in got)


def test_orders_are_joined_to_their_lines_once(spark):
    # Several steps read the pairs of users and products, which are made once and stored.
    orders = [(1, 7, "prior", 1), (2, 7, "prior", 2), (3, 7, "train", 3), (4, 8, "prior", 1), (5, 8, "test", 2)]
    lines = [(1, 5), (2, 5), (2, 6), (3, 5), (4, 5), (5, 6)]
    history = reorders.order_history(
        spark.createDataFrame(orders, "order_id long, user_id long, eval_set string, order_number int"),
        spark.createDataFrame(lines, "order_id long, product_id long"),
    )
    pairs, products = reorders.candidates(
        history, spark.createDataFrame(orders, "order_id long, user_id long, eval_set string, order_number int")
    )
    assert pairs.inputFiles() and products.inputFiles() == pairs.inputFiles()
    got = {(r["user_id"], r["product_id"]): (r["prior_orders"], r["known"], r["ahead"], r["bought"]) for r in pairs.collect()}
    assert got == {(7, 5): (2, True, False, 1.0), (7, 6): (1, True, False, 0.0), (8, 5): (1, False, True, 0.0)}
