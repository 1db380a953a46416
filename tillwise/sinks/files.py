"""File sinks: folders of CSV, single-file extracts, ordered assignments and JSON reports.

Writes go through Spark's commit protocol (a task's output appears only when
the job commits) and replace earlier output, so a rerun after a stop leaves
no partial files behind. Row counts are observed during the write.
"""

from __future__ import annotations

import os
import uuid

from py4j.java_gateway import is_instance_of
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROWS_PER_FILE = 1_000_000


def _csv_writer(df: DataFrame, header: bool = True):
    return (
        df.write.mode("overwrite")
        .option("header", header)
        .option("quote", '"')
        .option("escape", '"')
        .option("escapeQuotes", True)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )


def write_csv(df: DataFrame, path: str, header: bool = True) -> int:
    """Write a folder of CSV files with a header, replacing ``path``; return rows written.

    Text holding a comma, quote or line break is quoted with inner quotes
    doubled; null is an empty field and the empty string is written as "".
    """
    obs = Observation(f"rows-{uuid.uuid4().hex}")
    _csv_writer(df.observe(obs, F.count(F.lit(1)).alias("rows")), header).csv(path)
    return int(obs.get["rows"])


def write_tsv(df: DataFrame, path: str, compression: str = "none") -> None:
    """Write a folder of tab-separated files without a header, replacing ``path``."""
    _csv_writer(df, header=False).option("sep", "\t").option("compression", compression).csv(path)


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write a folder of JSON Lines, replacing ``path``; null fields are left out."""
    df.write.mode("overwrite").option("dateFormat", "yyyy-MM-dd").json(path)


def sink_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV and return one row with the number of rows written."""
    rows = write_csv(df, path)
    schema = T.StructType([T.StructField("row_count", T.LongType())])
    return df.sparkSession.createDataFrame([(rows,)], schema)


def hadoop_fs(spark: SparkSession, path: str):
    """The JVM view, Hadoop FileSystem and Path for ``path``, so any cluster file system works."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return jvm, fs, hpath


def _parts(fs, folder) -> list:
    """Non-empty part files of a folder in the order of their numbers, which names pad to five digits only."""
    found = [s.getPath() for s in fs.listStatus(folder) if s.getPath().getName().startswith("part-") and s.getLen()]
    return sorted(found, key=lambda part: (int(part.getName().split("-")[1]), part.getName()))


def _joining_fs(spark: SparkSession, path: str):
    """The file system of ``path`` if it can join files, else None.

    HDFS joins files by relinking their blocks, a local file system by appending their bytes. The
    checksum layer over local files can't, so they are joined beneath it.
    """
    jvm, fs, hpath = hadoop_fs(spark, path)
    if is_instance_of(spark.sparkContext._gateway, fs, "org.apache.hadoop.fs.ChecksumFileSystem"):
        fs = fs.getRawFileSystem()
    return fs if fs.hasPathCapability(hpath, "fs.capability.paths.concat") else None


def _join_parts(spark: SparkSession, fs, staging: str, header: str | None) -> str:
    """Join the part files of our staging folder, after that of ``header``, into one file; return its path."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(staging)
    parts = _parts(fs, folder)
    if header:  # only files of one folder can be joined
        first = jvm.org.apache.hadoop.fs.Path(folder, "header.csv")
        fs.rename(_parts(fs, jvm.org.apache.hadoop.fs.Path(header))[0], first)
        parts.insert(0, first)
    whole = jvm.org.apache.hadoop.fs.Path(folder, "whole.csv")
    fs.create(whole).close()
    if parts:
        sources = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Path, len(parts))
        for i, part in enumerate(parts):
            sources[i] = part
        fs.concat(whole, sources)
    return whole.toString()


def _move_into_place(spark: SparkSession, staging: str, path: str, what: str, file: str | None = None) -> None:
    """Atomically replace ``path`` with ``file``, or the single part file, of our staging folder; drop the folder."""
    jvm, fs, target = hadoop_fs(spark, path)
    stage_path = jvm.org.apache.hadoop.fs.Path(staging)
    parts = [jvm.org.apache.hadoop.fs.Path(file)] if file else [
        s.getPath() for s in fs.listStatus(stage_path) if s.getPath().getName().startswith("part-")
    ]
    if len(parts) != 1:
        raise RuntimeError(f"expected one {what} part in {staging}, found {len(parts)}")
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        target.toUri(), spark.sparkContext._jsc.hadoopConfiguration()
    )
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    context.rename(parts[0], target, options)
    fs.delete(stage_path, True)


def write_single_csv(df: DataFrame, path: str, header: bool = True,
                     order_by: list | None = None) -> int:
    """Write ``df`` as exactly one CSV file at ``path``; return rows written.

    Every task writes its own rows, and the file system joins the files, so no
    task reads them all; only a file system that can't join files gets them
    from one writer task. With ``order_by`` the rows are range-sorted and the
    sorted ranges joined one after the other. The file is staged in a sibling
    folder of our own and moved into place when it is complete, so a stopped
    run never leaves a partial extract.
    """
    spark = df.sparkSession
    staging = f"{path}.staging-{uuid.uuid4().hex}"
    rows_in_order = df.orderBy(*order_by) if order_by else df
    fs = _joining_fs(spark, path)
    if fs is None:
        rows = write_csv(rows_in_order.coalesce(1) if order_by else df.repartition(1), staging, header)
        _move_into_place(spark, staging, path, "CSV")
        return rows
    rows = write_csv(rows_in_order, staging, header=False)
    names = os.path.join(staging, "names") if header else None
    if names:
        _csv_writer(spark.createDataFrame([], df.schema)).csv(names)
    _move_into_place(spark, staging, path, "CSV", _join_parts(spark, fs, staging, names))
    return rows


def read_csv_file(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read CSV written by this module: header, quoting, empty field as null, "" as ''."""
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", True)
    reader = reader.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    # Without a null marker, an unquoted empty field reads as null and "" as ''.
    reader = reader.option("nullValue", None)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_sorted_csv(df: DataFrame, path: str, order_by: list[str]) -> None:
    """Write CSV with a header whose lines, over files taken in name order, follow ``order_by``.

    A range-partitioned sort gives part files in key order; each file holds at
    most ``ROWS_PER_FILE`` rows, so it can be read back in one piece.
    """
    _csv_writer(df.orderBy(*order_by)).option("maxRecordsPerFile", ROWS_PER_FILE).csv(path)


def read_lines_in_order(spark: SparkSession, path: str) -> DataFrame:
    """Data lines of a sorted CSV folder as (file, line_in_file, text, line) with a global 0-based line.

    Files are read whole (they are bounded by ``ROWS_PER_FILE``); the header of
    each file is skipped. Offsets come from a table with one row per file.
    """
    from pyspark.sql import Window

    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_name").alias("file"), F.col("value")
    ).where(F.col("file").startswith("part-"))
    lines = files.select(
        "file", F.posexplode(F.split(F.regexp_replace("value", r"\n\z", ""), "\n")).alias("pos", "text")
    ).where(F.col("pos") > 0).select("file", (F.col("pos") - 1).alias("line_in_file"), "text")
    sizes = lines.groupBy("file").agg(F.count(F.lit(1)).alias("n"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    return lines.join(F.broadcast(offsets), "file").withColumn(
        "line", (F.col("offset") + F.col("line_in_file")).cast("long")
    )


def write_json_document(df: DataFrame, path: str) -> None:
    """Write a one-row DataFrame as a single JSON document at ``path``; raise if the write fails."""
    spark = df.sparkSession
    staging = f"{path}.staging-{uuid.uuid4().hex}"
    df.coalesce(1).write.mode("overwrite").json(staging)
    _move_into_place(spark, staging, path, "JSON")


def ensure_distinct_output(output: str, inputs: list[str]) -> None:
    """Refuse an output path that equals an input path."""
    norm = os.path.normpath(output)
    for p in inputs:
        if os.path.normpath(p) == norm:
            raise ValueError(f"output path {output!r} equals an input path")
