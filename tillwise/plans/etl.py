"""Normalisation of raw grocery exports into the canonical retail tables.

Raw product list, aisles, departments, orders and order lines become products,
purchases, baskets and clients. Missing business values (margins, prices,
charges, ages) are synthetic but reproducible: each is drawn from a hash of a
seed and the row's key, so reruns and retried tasks give the same numbers.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.functions import as_of_date, days_ago_date, seeded_uniform
from tillwise.schemas import RAW_TABLES
from tillwise.session import scratch_path
from tillwise.sources.files import conform
from tillwise.tables import read_table

DEFAULT_SEED = 0
DEFAULT_BRAND = "generic"
DEFAULT_TYPE = "groceries"
DEFAULT_CONTEXT = "grocery orders"
DEFAULT_PAYMENT_METHOD = "cash"
DEFAULT_LOCALITY = "Montevideo"
DEFAULT_STORES = 10


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A raw export bound to its declared schema (no inference pass)."""
    return conform(read_table(spark, folder, name), RAW_TABLES[name])


def products_from_raw(product_list: DataFrame, aisles: DataFrame, departments: DataFrame,
                      brand: str = DEFAULT_BRAND, seed: int = DEFAULT_SEED) -> DataFrame:
    """Canonical products: aisle name as category, department name, constant type and brand,
    and a synthetic margin in [0, 1) drawn from the product id.

    Left joins keep products with unknown aisles or departments; ids of both
    lookups are unique, so the row count equals the product list's.
    """
    return (
        product_list.join(aisles.select("aisle_id", "aisle"), "aisle_id", "left")
        .join(departments.select("department_id", "department"), "department_id", "left")
        .select(
            F.col("product_id").alias("id"),
            F.col("product_name").alias("name"),
            F.col("aisle").alias("category"),
            "department",
            F.lit(DEFAULT_TYPE).alias("type"),
            F.lit(brand).alias("brand"),
            seeded_uniform(seed, "profit", "product_id").alias("profit"),
        )
    )


def purchases_from_raw(order_lines: DataFrame, context: str = DEFAULT_CONTEXT,
                       seed: int = DEFAULT_SEED) -> DataFrame:
    """Canonical purchase lines: one per order line, repeats kept, with a synthetic price.

    ``units`` is the cart position, as the export defines it; the price is
    u x product_id with u drawn from (order, product, cart position).
    """
    u = seeded_uniform(seed, "price", "order_id", "product_id", "add_to_cart_order")
    return order_lines.select(
        F.col("order_id").alias("basketId"),
        F.col("product_id").alias("productId"),
        F.col("add_to_cart_order").cast("int").alias("units"),
        (u * F.col("product_id")).alias("price"),
        F.lit(context).alias("context"),
    )


def baskets_from_raw(cart_orders: DataFrame, as_of: dt.date | str | None = None,
                     n_pos: int = DEFAULT_STORES, seed: int = DEFAULT_SEED) -> DataFrame:
    """Canonical baskets: one per order row, dated back from ``as_of`` by the gap to the prior order.

    The gap is rounded half up and not accumulated; a first order (null gap)
    is dated ``as_of``. The store is a placeholder derived from the order id,
    and the charge is u x 10 x order_number.
    """
    return cart_orders.select(
        F.col("order_id").alias("id"),
        days_ago_date(as_of_date(as_of), "days_since_prior_order").alias("time"),
        F.col("user_id").alias("clientId"),
        F.lit(DEFAULT_PAYMENT_METHOD).alias("paymentMethod"),
        F.pmod(F.col("order_id"), F.lit(n_pos)).cast("long").alias("posId"),
        (seeded_uniform(seed, "charge", "order_id") * 10 * F.col("order_number")).alias("charge"),
    )


def orders_per_client_from(cart_orders: DataFrame) -> DataFrame:
    """Orders of each user; a repeated row counts twice."""
    return cart_orders.groupBy("user_id").agg(F.count(F.lit(1)).alias("orders"))


def mean_orders_from(cart_orders: DataFrame) -> DataFrame:
    """One row: order rows divided by distinct users."""
    return cart_orders.agg(
        F.try_divide(F.count(F.lit(1)), F.count_distinct("user_id")).cast("double").alias("mean_orders")
    )


def clients_from_raw(cart_orders: DataFrame, locality: str = DEFAULT_LOCALITY,
                     seed: int = DEFAULT_SEED) -> DataFrame:
    """One client per user with orders: a placeholder label, a synthetic age and a locality.

    The label is 'F' when the user's order count is strictly above the mean
    count over users, else 'M'; it is a placeholder, not a fact about people.
    The mean is a scalar subquery, so the plan stays lazy and needs no join.
    """
    counts = orders_per_client_from(cart_orders)
    mean = counts.agg(F.avg("orders")).scalar()
    return counts.select(
        F.col("user_id").alias("id"),
        F.when(F.col("orders") > mean, F.lit("F")).otherwise(F.lit("M")).alias("sex"),
        F.floor(seeded_uniform(seed, "age", "user_id") * 100).cast("int").alias("age"),
        F.lit(locality).alias("locality"),
    )


def etl_products(spark: SparkSession, folder: str, brand: str = DEFAULT_BRAND,
                 seed: int = DEFAULT_SEED) -> DataFrame:
    """Canonical products from the raw product list, aisles and departments."""
    return products_from_raw(read_raw(spark, folder, "product_list"), read_raw(spark, folder, "aisles"),
                             read_raw(spark, folder, "departments"), brand, seed)


def etl_purchases(spark: SparkSession, folder: str, context: str = DEFAULT_CONTEXT,
                  seed: int = DEFAULT_SEED) -> DataFrame:
    """Canonical purchase lines from the raw order lines."""
    return purchases_from_raw(read_raw(spark, folder, "order_lines"), context, seed)


def etl_baskets(spark: SparkSession, folder: str, as_of: dt.date | str | None = None,
                n_pos: int = DEFAULT_STORES, seed: int = DEFAULT_SEED) -> DataFrame:
    """Canonical baskets from the raw orders."""
    return baskets_from_raw(read_raw(spark, folder, "cart_orders"), as_of, n_pos, seed)


def etl_clients(spark: SparkSession, folder: str, locality: str = DEFAULT_LOCALITY,
                seed: int = DEFAULT_SEED) -> DataFrame:
    """Canonical clients from the raw orders."""
    return clients_from_raw(read_raw(spark, folder, "cart_orders"), locality, seed)


def orders_per_client(spark: SparkSession, folder: str) -> DataFrame:
    """Order count of every user of the raw orders."""
    return orders_per_client_from(read_raw(spark, folder, "cart_orders"))


def mean_orders_per_client(spark: SparkSession, folder: str) -> DataFrame:
    """Mean order count per user of the raw orders."""
    return mean_orders_from(read_raw(spark, folder, "cart_orders"))


COUNT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
])


def canonical_tables(raw: dict[str, DataFrame], as_of: dt.date | str | None = None,
                     seed: int = DEFAULT_SEED) -> dict[str, DataFrame]:
    """Products, purchases, baskets and clients from the raw tables by name."""
    return {
        "products": products_from_raw(raw["product_list"], raw["aisles"], raw["departments"], seed=seed),
        "purchases": purchases_from_raw(raw["order_lines"], seed=seed),
        "baskets": baskets_from_raw(raw["cart_orders"], as_of, seed=seed),
        "clients": clients_from_raw(raw["cart_orders"], seed=seed),
    }


def normalize_retail_data(spark: SparkSession, folder: str, output_dir: str | None = None,
                          as_of: dt.date | str | None = None, seed: int = DEFAULT_SEED,
                          fmt: str = "parquet") -> DataFrame:
    """Write products, purchases, baskets and clients to ``output_dir``; return rows written per table.

    Each table is written with overwrite, so a rerun after a stop replaces any
    partial output. Rows are counted while they are written (an observation
    on the write), not by a second pass.
    """
    output_dir = output_dir or scratch_path(spark, "normalized")
    tables = canonical_tables({name: read_raw(spark, folder, name) for name in RAW_TABLES}, as_of, seed)

    def write(item):
        name, df = item
        obs = Observation(f"rows_{name}_{uuid.uuid4().hex}")
        writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
        path = os.path.join(output_dir, name)
        if fmt == "csv":
            writer.option("header", True).option("escape", '"').csv(path)
        else:
            writer.format(fmt).save(path)
        return name, int(obs.get["rows"])

    # The four writes are independent jobs; submitting them together keeps every core busy.
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        counts = list(pool.map(write, tables.items()))
    return spark.createDataFrame(counts, COUNT_SCHEMA)


ETL_PRODUCTS_SQL = """
SELECT p.product_id AS id, p.product_name AS name, a.aisle AS category, d.department,
       'groceries' AS type, 'generic' AS brand,
       ('0x' || substr(md5(concat_ws(':', '0', 'profit', CAST(p.product_id AS VARCHAR))), 1, 8))::BIGINT
         / 4294967296.0 AS profit
FROM product_list p
LEFT JOIN aisles a ON p.aisle_id = a.aisle_id
LEFT JOIN departments d ON p.department_id = d.department_id
"""

ETL_PURCHASES_SQL = """
SELECT order_id AS basketId, product_id AS productId, CAST(add_to_cart_order AS INTEGER) AS units,
       ('0x' || substr(md5(concat_ws(':', '0', 'price', CAST(order_id AS VARCHAR),
                                     CAST(product_id AS VARCHAR), CAST(add_to_cart_order AS VARCHAR))), 1, 8))::BIGINT
         / 4294967296.0 * product_id AS price,
       'grocery orders' AS context
FROM order_lines
"""

ETL_BASKETS_SQL = """
SELECT order_id AS id,
       CAST(current_date - CAST(coalesce(floor(days_since_prior_order + 0.5), 0) AS INTEGER) AS DATE) AS time,
       user_id AS clientId, 'cash' AS paymentMethod, CAST(order_id % 10 AS BIGINT) AS posId,
       ('0x' || substr(md5(concat_ws(':', '0', 'charge', CAST(order_id AS VARCHAR))), 1, 8))::BIGINT
         / 4294967296.0 * 10 * order_number AS charge
FROM cart_orders
"""

ETL_CLIENTS_SQL = """
WITH c AS (SELECT user_id, count(*) AS orders FROM cart_orders GROUP BY user_id)
SELECT user_id AS id,
       CASE WHEN orders > (SELECT avg(orders) FROM c) THEN 'F' ELSE 'M' END AS sex,
       CAST(floor(('0x' || substr(md5(concat_ws(':', '0', 'age', CAST(user_id AS VARCHAR))), 1, 8))::BIGINT
         / 4294967296.0 * 100) AS INTEGER) AS age,
       'Montevideo' AS locality
FROM c
"""

ORDERS_PER_CLIENT_SQL = "SELECT user_id, count(*) AS orders FROM cart_orders GROUP BY user_id"

MEAN_ORDERS_PER_CLIENT_SQL = (
    "SELECT CAST(count(*) AS DOUBLE) / count(DISTINCT user_id) AS mean_orders FROM cart_orders"
)

NORMALIZE_RETAIL_DATA_SQL = """
SELECT 'products' AS table_name, count(*) AS row_count FROM product_list
UNION ALL SELECT 'purchases', count(*) FROM order_lines
UNION ALL SELECT 'baskets', count(*) FROM cart_orders
UNION ALL SELECT 'clients', count(DISTINCT user_id) FROM cart_orders
"""
