import datetime as dt

from tillwise.plans import etl


def test_products_keep_unknown_aisles_and_rows(spark):
    # Made-up raw export rows for the test.
    products = spark.createDataFrame([(1, "a, b", 1, 1), (2, None, 900, 99)],
                                     "product_id long, product_name string, aisle_id long, department_id long")
    aisles = spark.createDataFrame([(1, "fruit")], "aisle_id long, aisle string")
    departments = spark.createDataFrame([(1, "fresh")], "department_id long, department string")
    got = {r.id: r for r in etl.products_from_raw(products, aisles, departments).collect()}
    assert got[1].category == "fruit" and got[1].department == "fresh" and got[1].name == "a, b"
    assert got[2].category is None and got[2].department is None
    assert all(0 <= r.profit < 1 and r.type == "groceries" for r in got.values())


def test_baskets_clients_and_purchases(spark):
    orders = spark.createDataFrame(
        [(10, 1, "prior", 1, 0, 8, None), (11, 1, "prior", 2, 0, 8, 7.0), (12, 2, "train", 1, 0, 8, 2.5),
         (12, 2, "train", 1, 0, 8, 2.5), (13, 3, "prior", 1, 0, 8, 30.0)],
        "order_id long, user_id long, eval_set string, order_number int, order_dow int, "
        "order_hour_of_day int, days_since_prior_order double")
    baskets = etl.baskets_from_raw(orders, "2020-01-31").collect()
    assert len(baskets) == 5
    assert sorted(r.time for r in baskets)[0] == dt.date(2020, 1, 1)
    assert all(0 <= r.charge < 10 * 2 and 0 <= r.posId < 10 for r in baskets)
    clients = {r.id: r.sex for r in etl.clients_from_raw(orders).collect()}
    # counts 2, 2, 1 against a mean of 5 / 3: strictly above is F.
    assert clients == {1: "F", 2: "F", 3: "M"}
    lines = spark.createDataFrame([(10, 5, 1, 0), (10, 5, 1, 0)],
                                  "order_id long, product_id long, add_to_cart_order int, reordered int")
    purchases = etl.purchases_from_raw(lines).collect()
    assert len(purchases) == 2 and purchases[0].price == purchases[1].price and 0 <= purchases[0].price < 5
