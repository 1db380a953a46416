"""Whole jobs over small tables written by hand: each result follows from the rows below."""

import datetime as dt
import os

import pytest

from tillwise.plans import baskets, etl, quality, segmentation
from tillwise.schemas import RAW_TABLES

DAY = "2025-01-01"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Raw exports, canonical tables and till tables of a very small shop."""
    path = str(tmp_path_factory.mktemp("shop"))

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(path, f"{name}.parquet"))

    write("aisles", [(1, "tea")], RAW_TABLES["aisles"])
    write("departments", [(1, "drinks")], RAW_TABLES["departments"])
    write("product_list", [(1, "green tea", 1, 1), (2, "black tea", 900, 99)], RAW_TABLES["product_list"])
    orders = [(1, 7, "prior", 1, 0, 9, None), (2, 7, "train", 2, 1, 9, 3.0), (2, 7, "train", 2, 1, 9, 3.0),
              (3, 8, "prior", 1, 2, 9, None)]
    write("cart_orders", orders, RAW_TABLES["cart_orders"])
    write("order_lines", [(1, 1, 1, 0), (2, 1, 1, 1), (2, 2, 2, 0)], RAW_TABLES["order_lines"])
    lines = [(b, p, 1, 2.0, None) for b, ps in {"1": "abc", "2": "ab", "3": "ac", "4": "ab", "5": "d"}.items() for p in ps]
    write("purchases", lines, "basketId string, productId string, units int, price double, context string")
    write("products", [(p, p, None, None, None, None, profit) for p, profit in zip("abcd", (0.1, 0.5, 0.3, None), strict=True)],
          "id string, name string, category string, department string, type string, brand string, profit double")
    sales = [(str(i), dt.date(2024, 1 + i % 12, 1), i % 40, "cash", 1, float(i)) for i in range(200)]
    write("baskets", sales, "id string, time date, clientId long, paymentMethod string, posId long, charge double")
    write("articles", [("20", " a, b "), ("21", None)], "id string, description string")
    write("item_categories", [("20", "C1"), ("20", "C2")], "item string, category string")
    noon = dt.datetime(2024, 1, 1, 12)
    write("payments", [(noon, "1", "S1", "1", 5.0, None, "1", None)],
          "opendate timestamp_ntz, pos string, localId string, ticketNumber string, amount double, "
          "affectedAmount double, paymentMode string, change_ boolean")
    write("ticket_clients", [(noon, "1", "S1", "1", "C7")],
          "opendate timestamp_ntz, pos string, localId string, ticketNumber string, clientId string")
    return path


def test_orders_per_client_count_repeated_rows(spark, folder):
    assert sorted(map(tuple, etl.orders_per_client(spark, folder).collect())) == [(7, 3), (8, 1)]
    assert etl.mean_orders_per_client(spark, folder).first()["mean_orders"] == 2.0


def test_normalisation_writes_all_tables(spark, folder, workdir):
    counts = etl.normalize_retail_data(spark, folder, workdir, DAY)
    assert dict(map(tuple, counts.collect())) == {"products": 2, "purchases": 3, "baskets": 4, "clients": 2}
    products = {r["id"]: (r["category"], r["department"]) for r in spark.read.parquet(f"{workdir}/products").collect()}
    assert products == {1: ("tea", "drinks"), 2: (None, None)}
    dates = {(r["id"], r["time"]) for r in spark.read.parquet(f"{workdir}/baskets").collect()}
    assert dates == {(1, dt.date(2025, 1, 1)), (2, dt.date(2024, 12, 29)), (3, dt.date(2025, 1, 1))}


def test_basket_analysis_ranks_by_profit_times_confidence(spark, folder, workdir):
    rules = baskets.analyze_baskets(spark, folder, 0.4, 0.6, workdir).orderBy("rank").collect()
    # a in 4 of 5 baskets, b in 3, c in 2; b and c each only beside a.
    assert [(r["antecedent"], r["consequent"], r["confidence"]) for r in rules] == [
        (["a"], "b", 0.75), (["b"], "a", 1.0), (["c"], "a", 1.0),
    ]
    assert [r["relevance"] for r in rules] == pytest.approx([0.375, 0.1, 0.1])
    itemsets = spark.read.parquet(f"{workdir}/itemsets").orderBy("rank").collect()
    assert [(r["items"], r["freq"], r["size"]) for r in itemsets] == [
        (["a"], 4, 1), (["a", "b"], 3, 2), (["b"], 3, 1), (["a", "c"], 2, 2), (["c"], 2, 1),
    ]
    assert tuple(baskets.mining_summary(spark, folder, 0.4, 0.6).first()) == (5, 3)


def test_basket_report_reads_the_itemsets_back(spark, folder, workdir):
    report = baskets.sink_basket_report(spark, folder, workdir)
    assert report.columns == ["rank", "freq", "size", "items"]
    assert sorted(r["rank"] for r in report.collect()) == list(range(report.count()))
    assert os.path.isdir(os.path.join(workdir, "rules"))


def test_profile_lists_columns_in_order(spark, folder):
    got = [tuple(r) for r in quality.table_profile(spark, folder, "articles").orderBy("position").collect()]
    assert got == [(1, "id", "string", 2), (2, "description", "string", 2)]


def test_members_of_all_segments_are_all_clients(spark, folder):
    members = [r["clientId"] for s in range(4) for r in segmentation.segment_members(spark, folder, DAY, s).collect()]
    assert sorted(members) == list(range(40))


def test_provenance_names_inputs_and_parameters(spark, folder):
    rows = segmentation.analysis_provenance(spark, folder).collect()
    text = " ".join(map(str, rows))
    assert all(word in text for word in ("purchases", "products", "baskets", "support", "k_values"))
