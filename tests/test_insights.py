"""One chain from exports to insights: counts depend neither on formats nor on how files are split."""

import json
import os

from tillwise.plans import insights
from tillwise.plans.product_segments import PRODUCT_FEATURES, product_features, segment_products
from tillwise.schemas import RAW_TABLES
from tillwise.sinks.files import write_csv, write_json_lines
from tillwise.sources.catalogue import read_named, table_files
from tillwise.sources.files import conform
from tillwise.tables import read_table


def test_counts_ignore_formats_and_splits(spark, small, workdir):
    raw = {name: conform(read_table(spark, small, name), schema) for name, schema in RAW_TABLES.items()}
    one, other = os.path.join(workdir, "one"), os.path.join(workdir, "other")
    for name, table in raw.items():
        write_csv(table, os.path.join(one, f"{name}.csv"))
    for name in ("aisles", "departments", "product_list"):
        write_json_lines(raw[name], os.path.join(other, f"{name}.json"))
    raw["cart_orders"].write.parquet(os.path.join(other, "cart_orders.parquet"))
    first = raw["order_lines"].where("add_to_cart_order = 1")
    write_csv(first, os.path.join(other, "order_lines-first.csv"))
    raw["order_lines"].where("add_to_cart_order > 1").write.parquet(os.path.join(other, "order_lines-rest.parquet"))
    assert len(table_files(spark, other, "order_lines")) == 2

    output = os.path.join(workdir, "out")
    counts = dict(map(tuple, insights.insights_from_exports(spark, one, output, "2025-01-01").collect()))
    again = dict(map(tuple, insights.insights_from_exports(spark, other, as_of="2025-01-01").collect()))
    assert counts == again
    assert counts["products"] == raw["product_list"].count()
    assert counts["purchases"] == raw["order_lines"].count()
    assert counts["baskets"] == raw["cart_orders"].count()
    assert counts["clients"] == counts["assignments"] == raw["cart_orders"].select("user_id").distinct().count()
    assert counts["itemsets"] > 0 and counts["rules"] > 0
    parts = [name for name in os.listdir(os.path.join(output, "purchases.tsv")) if name.startswith("part-")]
    assert parts and all(name.endswith(".gz") for name in parts)
    with open(os.path.join(output, "segments", "segmentation.json"), encoding="utf-8") as file:
        assert sum(s["totalItems"] for s in json.load(file)["segments"].values()) == counts["clients"]


def test_names_that_begin_alike_are_other_tables(spark, workdir):
    schema = RAW_TABLES["aisles"]
    write_csv(spark.createDataFrame([(1, "a, b")], schema), os.path.join(workdir, "aisles.csv"))
    write_csv(spark.createDataFrame([(2, None)], schema), os.path.join(workdir, "aisles_old.csv"))
    assert [tuple(r) for r in read_named(spark, workdir, "aisles", schema).collect()] == [(1, "a, b")]


def test_product_features_by_hand(spark):
    lines = [("p", "1", 2, 3.0), ("p", "1", 2, 3.0), ("p", None, -1, None), ("p", "2", None, 1.0), ("q", None, None, None)]
    table = spark.createDataFrame(lines, "productId string, basketId string, units int, price double")
    got = sorted(map(tuple, product_features(table).collect()))
    assert got == [("p", 2, 3, 12.0, 7 / 3), ("q", 0, 0, 0.0, 0.0)]


def test_each_product_is_nearest_to_its_own_centre(spark, small, workdir):
    rows = segment_products(spark, small, output_dir=workdir).collect()
    assert len(rows) == read_table(spark, small, "purchases").select("productId").distinct().count()
    centres = {r["segment"]: list(r)[1:] for r in spark.read.parquet(os.path.join(workdir, "centres")).collect()}
    assert all(len(c) == 4 for c in centres.values()) and {r["segment"] for r in rows} <= centres.keys()
    # Buckets from the exact deciles, by sorting.
    buckets = []
    for name in PRODUCT_FEATURES:
        values = sorted(r[name] for r in rows)
        limits = {values[(j * len(values) + 9) // 10 - 1] for j in range(1, 10)}
        buckets.append([sum(limit <= r[name] for limit in limits) for r in rows])
    for row, point in zip(rows, zip(*buckets, strict=True), strict=True):
        distance = {s: sum((a - b) ** 2 for a, b in zip(point, c, strict=True)) for s, c in centres.items()}
        assert distance[row["segment"]] <= min(distance.values()) + 1e-9
