"""File sources bound to the canonical schemas.

Text formats bind columns by position to a declared schema; self-describing
formats (JSON by field name, Parquet from the footer) are conformed by name.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMPRESSION_SUFFIXES = (".gz", ".bz2", ".zst", ".zstd", ".lz4", ".snappy", ".deflate", ".xz")
FORMATS_BY_SUFFIX = {".csv": "csv", ".json": "json", ".jsonl": "json", ".parquet": "parquet",
                     ".tsv": "tsv", ".txt": "tsv"}


def scan_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Comma-separated text with a header; column types inferred from the data (one extra pass)."""
    return spark.read.csv(path, header=True, inferSchema=True, escape='"')


def scan_csv_typed(spark: SparkSession, path: str, schema: T.StructType, mode: str = "permissive",
                   multi_line: bool = True) -> DataFrame:
    """Comma-separated text with a header, bound by position to ``schema``.

    Header names are ignored. ``mode`` 'permissive' turns an unparsable field
    into null, 'failfast' raises. Quoted text keeps its blanks; quoted fields
    may span lines. An empty field is null and "" is the empty string. Files whose
    fields hold no line breaks are read in parallel parts with ``multi_line`` off;
    otherwise each file is one task's work.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", True)
        .option("dateFormat", "yyyy-MM-dd")
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", mode.upper())
        .option("nullValue", None)
        .csv(path)
    )


def scan_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """JSON Lines bound by field name: missing fields and values of the wrong kind give null.

    Text fields are read with their kind first, as a number would otherwise pass for text.
    """
    texts = {f.name for f in schema.fields if f.dataType == T.StringType()}
    read = T.StructType([
        T.StructField(f.name, T.VariantType() if f.name in texts else f.dataType) for f in schema.fields
    ])
    rows = spark.read.schema(read).option("dateFormat", "yyyy-MM-dd").option("mode", "PERMISSIVE").json(path)

    def text(name: str) -> Column:
        value = F.col(f"`{name}`")
        return F.when(F.schema_of_variant(value) == "STRING", value.cast("string")).alias(name)

    return rows.select(*[text(f.name) if f.name in texts else F.col(f"`{f.name}`") for f in schema.fields])


def scan_tsv(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = True) -> DataFrame:
    """Tab-separated text without a header, bound by position; only the tab separates fields.

    ``multi_line`` is as in ``scan_csv_typed``.
    """
    return (
        spark.read.schema(schema)
        .option("sep", "\t")
        .option("header", False)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("dateFormat", "yyyy-MM-dd")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", None)
        .csv(path)
    )


def format_of(path: str) -> str:
    """The format named by the suffix of the last path component, ignoring a compression suffix."""
    name = os.path.basename(os.path.normpath(path)).lower()
    for suffix in COMPRESSION_SUFFIXES:
        if name.endswith(suffix):
            name = name[: -len(suffix)]
            break
    _, ext = os.path.splitext(name)
    if ext not in FORMATS_BY_SUFFIX:
        raise ValueError(f"cannot tell the format of {path!r}; pass format=")
    return FORMATS_BY_SUFFIX[ext]


def scan_auto(spark: SparkSession, path: str, schema: T.StructType, format: str | None = None) -> DataFrame:
    """Read a canonical table choosing the reader from the path, or from ``format``."""
    fmt = (format or format_of(path)).lower()
    if fmt == "csv":
        return scan_csv_typed(spark, path, schema)
    if fmt == "json":
        return scan_json(spark, path, schema)
    if fmt == "tsv":
        return scan_tsv(spark, path, schema)
    if fmt == "parquet":
        return conform(spark.read.parquet(path), schema)
    raise ValueError(f"unsupported format {fmt!r}")


def scan_files(spark: SparkSession, paths: dict[str, str], schema: T.StructType) -> DataFrame:
    """All rows of several files of one table, each read by its own format; ``file`` names theirs."""
    parts = [scan_auto(spark, path, schema).select(F.lit(name).alias("file"), "*") for name, path in paths.items()]
    return reduce(DataFrame.unionByName, parts)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by exact name, in order, each cast to its type.

    Extra columns are dropped; a value that does not cast becomes null; a
    missing column raises an error naming it.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"missing canonical column(s): {', '.join(missing)}")
    return df.select(*[
        F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name)
        if df.schema[f.name].dataType != f.dataType
        else F.col(f"`{f.name}`").alias(f.name)
        for f in schema.fields
    ])
