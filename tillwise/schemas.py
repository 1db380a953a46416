"""Canonical entities of the retail model, in column order.

Text files bind columns by position, so the order here is part of the format.
"""

from __future__ import annotations

from pyspark.sql import types as T

BASKETS = T.StructType([
    T.StructField("id", T.StringType(), False),
    T.StructField("time", T.DateType(), False),
    T.StructField("clientId", T.LongType(), False),
    T.StructField("paymentMethod", T.StringType()),
    T.StructField("posId", T.LongType()),
    T.StructField("charge", T.DoubleType()),
])

PURCHASES = T.StructType([
    T.StructField("basketId", T.StringType()),
    T.StructField("productId", T.StringType(), False),
    T.StructField("units", T.IntegerType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("context", T.StringType()),
])

PRODUCTS = T.StructType([
    T.StructField("id", T.StringType(), False),
    T.StructField("name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("department", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("profit", T.DoubleType()),
])

CLIENTS = T.StructType([
    T.StructField("id", T.StringType(), False),
    T.StructField("sex", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("locality", T.StringType()),
])

POINTS_OF_SALE = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("name", T.StringType()),
    T.StructField("location", T.StringType()),
])

ENTITIES = {
    "baskets": BASKETS,
    "purchases": PURCHASES,
    "products": PRODUCTS,
    "clients": CLIENTS,
    "points_of_sale": POINTS_OF_SALE,
}

# Raw grocery exports, declared so that reading them needs no inference pass.
RAW_AISLES = T.StructType([
    T.StructField("aisle_id", T.LongType()),
    T.StructField("aisle", T.StringType()),
])

RAW_DEPARTMENTS = T.StructType([
    T.StructField("department_id", T.LongType()),
    T.StructField("department", T.StringType()),
])

RAW_PRODUCT_LIST = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("aisle_id", T.LongType()),
    T.StructField("department_id", T.LongType()),
])

RAW_CART_ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("eval_set", T.StringType()),
    T.StructField("order_number", T.IntegerType()),
    T.StructField("order_dow", T.IntegerType()),
    T.StructField("order_hour_of_day", T.IntegerType()),
    T.StructField("days_since_prior_order", T.DoubleType()),
])

RAW_ORDER_LINES = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("add_to_cart_order", T.IntegerType()),
    T.StructField("reordered", T.IntegerType()),
])

RAW_TABLES = {
    "aisles": RAW_AISLES,
    "departments": RAW_DEPARTMENTS,
    "product_list": RAW_PRODUCT_LIST,
    "cart_orders": RAW_CART_ORDERS,
    "order_lines": RAW_ORDER_LINES,
}
