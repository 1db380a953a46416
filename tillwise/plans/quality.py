"""Table-level jobs: profiles, reference checks, text cleansing and CSV sinks."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.functions import sanitize_text as clean
from tillwise.operators.joins import salted_lookup
from tillwise.plans.pos import article_rows
from tillwise.schemas import PURCHASES
from tillwise.session import scratch_path, stored
from tillwise.sinks.files import read_csv_file, sink_csv as write_and_count, write_single_csv
from tillwise.tables import read_table

PROFILE_SCHEMA = T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("type_name", T.StringType()),
])


def profile(df: DataFrame) -> DataFrame:
    """One row per column in schema order: position, name, Spark type name, and the row count.

    The column list is metadata; the row count is a scalar subquery over the
    table, so nothing is collected.
    """
    spark = df.sparkSession
    cols = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    rows = df.agg(F.count(F.lit(1)).alias("n")).scalar()
    return spark.createDataFrame(cols, PROFILE_SCHEMA).withColumn("row_count", rows.cast("long"))


def preview(df: DataFrame, order_by: list, n: int = 10) -> DataFrame:
    """The first ``n`` rows of a table in a stated order (a top-n, so the limit is the point)."""
    return df.orderBy(*order_by).limit(n)


def table_profile(spark: SparkSession, folder: str, table: str = "baskets") -> DataFrame:
    """Columns, types and row count of a table."""
    return profile(read_table(spark, folder, table))


# Implied references between tables: (name, referring table, column, referenced table, column).
REFERENCES = [
    ("purchases.basketId -> baskets.id", "purchases", "basketId", "baskets", "id"),
    ("purchases.productId -> products.id", "purchases", "productId", "products", "id"),
    ("order_lines.order_id -> cart_orders.order_id", "order_lines", "order_id", "cart_orders", "order_id"),
    ("order_lines.product_id -> product_list.product_id", "order_lines", "product_id", "product_list", "product_id"),
    ("product_list.aisle_id -> aisles.aisle_id", "product_list", "aisle_id", "aisles", "aisle_id"),
    ("product_list.department_id -> departments.department_id", "product_list", "department_id",
     "departments", "department_id"),
    ("item_categories.item -> articles.id", "item_categories", "item", "articles", "id"),
]


# One row of these may be named by a tenth of all referring rows.
HOT_TABLES = {"products", "product_list"}


def reference_check(referring: DataFrame, column: str, referenced: DataFrame, key: str,
                    hot_keys: bool = False) -> tuple[DataFrame, DataFrame]:
    """Orphan rows of a reference, and one row with the row_count and nulls of the referring table.

    Keys without a match are found first, among the distinct keys of both sides,
    and stored. They are few as a rule, so that the referring rows are then
    compared with a broadcast of them and never move. With ``hot_keys`` (a
    product on most baskets) that join is salted, for the case that there are many.
    """
    used = referring.select(F.col(column).alias("_key"))
    counts = used.agg(F.count(F.lit(1)).alias("row_count"), F.count_if(F.col("_key").isNull()).alias("nulls"))
    used = used.where(F.col("_key").isNotNull()).distinct()
    unmatched = stored(used.join(referenced.select(F.col(key).alias("_key")), "_key", "left_anti"), "unmatched")
    if hot_keys:
        orphans = salted_lookup(referring, unmatched, column, "_key", "inner")
    else:
        orphans = referring.join(unmatched, referring[column] == unmatched["_key"], "left_semi")
    return orphans, counts


COUNTS_SCHEMA = T.StructType([
    T.StructField("reference", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("nulls", T.LongType()),
    T.StructField("orphans", T.LongType()),
])


def check_references(spark: SparkSession, folder: str, quarantine_dir: str | None = None) -> DataFrame:
    """Referring rows, null keys and orphans per implied reference; orphans go to a quarantine table."""
    quarantine_dir = quarantine_dir or scratch_path(spark, "quarantine")

    def run(ref):
        name, src, col, dst, key = ref
        orphans, counts = reference_check(
            read_table(spark, folder, src), col, read_table(spark, folder, dst), key, hot_keys=dst in HOT_TABLES
        )
        path = os.path.join(quarantine_dir, f"{src}.{col}")
        orphans.write.mode("overwrite").parquet(path)
        return name, *counts.first(), spark.read.schema(orphans.schema).parquet(path).count()

    # The checks are independent jobs; submitting them together keeps every core busy.
    with ThreadPoolExecutor(max_workers=len(REFERENCES)) as pool:
        results = list(pool.map(run, REFERENCES))
    return spark.createDataFrame(results, COUNTS_SCHEMA)


def sanitize_text(spark: SparkSession, folder: str) -> DataFrame:
    """Article descriptions cleaned for comma-separated output."""
    return read_table(spark, folder, "articles").select("id", clean("description").alias("description"))


def sink_csv(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write the purchases as CSV with a header, replacing earlier output; return rows written."""
    path = path or scratch_path(spark, "purchases-csv")
    from tillwise.sources.files import conform

    return write_and_count(conform(read_table(spark, folder, "purchases"), PURCHASES), path)


def sink_extract_csv(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write the articles extract as one standard CSV file and read it back."""
    path = path or scratch_path(spark, "extract") + "-articles.csv"
    write_single_csv(article_rows(spark, folder), path)
    schema = T.StructType([T.StructField(c, T.StringType()) for c in ("ID", "DESCRIPTION", "CATEGORY")])
    return read_csv_file(spark, path, schema)


TABLE_PROFILE_SQL = """
SELECT CAST(column_index AS INTEGER) AS position, column_name, type_name, (SELECT count(*) FROM baskets) AS row_count
FROM (VALUES (1, 'id', 'string'), (2, 'time', 'date'), (3, 'clientId', 'bigint'),
             (4, 'paymentMethod', 'string'), (5, 'posId', 'bigint'), (6, 'charge', 'double'))
     t(column_index, column_name, type_name)
"""

CHECK_REFERENCES_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS reference, count(*) AS row_count,
       count(*) FILTER (WHERE r.{col} IS NULL) AS nulls,
       count(*) FILTER (WHERE r.{col} IS NOT NULL AND r.{col} NOT IN (SELECT {key} FROM {dst} WHERE {key} IS NOT NULL)) AS orphans
FROM {src} r"""
    for name, src, col, dst, key in REFERENCES
)

SINK_CSV_SQL = "SELECT count(*) AS row_count FROM purchases"
