"""Follow-up purchases against a plain count, and new products against the most popular ones."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from tillwise.plans import next_purchases
from tillwise.plans.reorders import order_history
from tillwise.tables import read_table

ORDERS = "order_id long, user_id long, eval_set string, order_number int"
LINES = "order_id long, product_id long"


def test_a_later_order_counts_from_the_first_with_the_antecedent(spark):
    history = spark.createDataFrame(
        [(1, 10, 1), (1, 10, 2), (1, 20, 2), (1, 20, 4), (2, 10, 3), (2, 20, 3), (3, 20, 1), (3, 10, 5), (3, 10, 9)],
        "user_id long, product_id long, order_number int",
    )
    got = {tuple(r)[:2]: tuple(r)[2:] for r in next_purchases.follow_ups(history).collect()}
    assert got == {(10, 20): (1, 1 / 3, 1 / 3, 1.0), (20, 10): (1, 1 / 3, 1 / 3, 4.0)}
    assert next_purchases.follow_ups(history, min_support=0.5).count() == 0
    assert next_purchases.follow_ups(history.limit(0)).count() == 0


def test_follow_ups_equal_the_sql_over_whole_tables(spark, small):
    got = sorted(map(tuple, next_purchases.follow_up_purchases(spark, small).collect()))
    con = duckdb.connect()
    for name in ("cart_orders", "order_lines"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{small}/{name}.parquet'")
    want = sorted(con.execute(next_purchases.FOLLOW_UP_PURCHASES_SQL).fetchall())
    assert got and [r[:3] for r in got] == [r[:3] for r in want]
    assert all(a[3:] == pytest.approx(b[3:]) for a, b in zip(got, want, strict=True))


def test_new_products_are_new_and_as_good_as_the_most_popular(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    orders, lines = read_table(spark, folder, "cart_orders"), read_table(spark, folder, "order_lines")
    got = [tuple(r) for r in next_purchases.new_products(orders, lines).collect()]
    history = order_history(orders, lines).select("user_id", "product_id", "eval_set").distinct().collect()
    own, coming = ({(r[0], r[1]) for r in history if r[2] == kind} for kind in ("prior", "test"))
    users = {r[0] for r in orders.where("eval_set = 'test'").select("user_id").collect()}
    assert sorted(r[:2] for r in got) == [(user, rank) for user in sorted(users) for rank in range(10)]
    assert not {(r[0], r[2]) for r in got} & own and len({(r[0], r[2]) for r in got}) == len(got)
    in_order = sorted(got)
    assert all(a[3] >= b[3] for a, b in zip(in_order, in_order[1:], strict=False) if a[0] == b[0])

    buyers = {}
    for _, product in own:
        buyers[product] = buyers.get(product, 0) + 1
    popular = sorted(buyers, key=lambda product: (-buyers[product], product))
    base = sum((u, p) in coming for u in users for p in [p for p in popular if (u, p) not in own][:10])
    assert sum((r[0], r[2]) in coming for r in got) >= 0.9 * base - 3 * base**0.5

    tests = orders.where("eval_set = 'test'").select("order_id")
    without = next_purchases.new_products(orders, lines.join(tests, "order_id", "left_anti"))
    assert sorted(map(tuple, without.collect())) == in_order


def test_new_products_run_out_and_start_from_nothing(spark):
    orders = spark.createDataFrame(
        [(1, 1, "prior", 1), (1, 1, "prior", 1), (2, 1, "prior", 2), (3, 1, "test", 3), (4, 2, "test", 1), (5, 3, "prior", 1)],
        ORDERS,
    )
    lines = spark.createDataFrame([(1, 10), (1, 10), (2, 20), (3, 40), (5, 30), (99, 50)], LINES)
    got = next_purchases.new_products(orders, lines, n=2)
    assert got.where("user_id = 1").select("rank", "product_id").collect() == [(0, 30)]
    assert got.where("user_id = 2").count() == 2
    assert next_purchases.new_products(orders, lines.where(F.lit(False))).count() == 0


def test_first_purchases_are_made_once_and_stored(spark):
    orders = spark.createDataFrame([(1, 1, "prior", 1), (2, 1, "test", 2), (3, 2, "prior", 1)], ORDERS)
    got = next_purchases.new_products(orders, spark.createDataFrame([(1, 10), (3, 20)], LINES))
    assert [tuple(r)[:3] for r in got.collect()] == [(1, 0, 20)]
    assert any("purchases-" in file for file in got.inputFiles())
