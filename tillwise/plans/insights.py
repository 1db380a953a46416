"""From text exports to insights: normalisation, basket analysis and segmentation as one chain."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.operators import mining as M
from tillwise.operators import rfm as R
from tillwise.plans.baskets import mine_ranked, write_basket_report
from tillwise.plans.etl import canonical_tables
from tillwise.plans.segmentation import FEATURES, SEGMENTATION_PARAMS, segment_entities
from tillwise.schemas import ENTITIES, RAW_TABLES
from tillwise.session import scratch_path
from tillwise.sinks.files import write_csv, write_json_lines, write_tsv
from tillwise.sources.catalogue import read_named
from tillwise.sources.files import conform

# How each canonical table is stored.
FILES = {"products": "products.json", "purchases": "purchases.tsv", "baskets": "baskets.csv", "clients": "clients.parquet"}


def _write_table(table: DataFrame, path: str) -> None:
    """Write in the format that the path names."""
    if path.endswith(".json"):
        write_json_lines(table, path)
    elif path.endswith(".tsv"):
        write_tsv(table, path, "gzip")  # the purchase lines, by far the largest table
    elif path.endswith(".csv"):
        write_csv(table, path)
    else:
        table.write.mode("overwrite").parquet(path)


def insights_from_exports(spark: SparkSession, exports: str, output_dir: str | None = None,
                          as_of: dt.date | str | None = None, seed: int = 0,
                          min_support: float = M.DEFAULT_SUPPORT,
                          min_confidence: float = M.DEFAULT_CONFIDENCE) -> DataFrame:
    """Run all analyses on raw exports, whatever their formats and however they are split.

    The canonical tables are written first, each in a format of its own, and the analyses read
    those files. Everything lands in ``output_dir``: the tables, ranked ``itemsets`` and
    ``rules``, and under ``segments`` the assignments and their report. Returns the number of
    rows of each output.
    """
    output_dir = output_dir or scratch_path(spark, "insights")
    raw = {name: read_named(spark, exports, name, schema) for name, schema in RAW_TABLES.items()}
    for name, table in canonical_tables(raw, as_of, seed).items():
        _write_table(conform(table, ENTITIES[name]), os.path.join(output_dir, FILES[name]))
    tables = {name: read_named(spark, output_dir, name, ENTITIES[name]) for name in FILES}

    itemsets, rules = mine_ranked(
        M.basket_items(tables["purchases"]), M.product_profits(tables["products"]), min_support, min_confidence
    )
    write_basket_report(itemsets, rules, output_dir)
    features = R.filled(R.rfm(tables["baskets"], as_of))
    assignments = segment_entities(
        spark, features, "clientId", FEATURES, os.path.join(output_dir, "segments"), list(RAW_TABLES),
        SEGMENTATION_PARAMS, seed=seed,
    )
    outputs = tables | {
        name: spark.read.parquet(os.path.join(output_dir, name)) for name in ("itemsets", "rules")
    } | {"assignments": assignments}
    schema = T.StructType([T.StructField("output", T.StringType()), T.StructField("row_count", T.LongType())])
    counts = [(name, table.agg(F.count(F.lit(1))).first()[0]) for name, table in outputs.items()]
    return spark.createDataFrame(counts, schema)
