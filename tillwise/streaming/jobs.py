"""Structured Streaming jobs over files as they arrive.

Each job reads a folder of files as a stream, keeps its progress in a
checkpoint folder (so a restart resumes without loss or double counting), and
writes through an exactly-once sink: Spark's file sink with its commit log, or
an upsert into a bucketed table that records merged batch ids.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillwise.plans.etl import DEFAULT_CONTEXT, DEFAULT_SEED, purchases_from_raw
from tillwise.plans.pos import payments_extract
from tillwise.streaming import merge


def _run_available(query_builder) -> None:
    """Start a streaming query that processes every file present, and wait for it."""
    query = query_builder.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_rfm(spark: SparkSession, source: str, schema: T.StructType, workdir: str,
               as_of: dt.date | str | None = None) -> DataFrame:
    """Keep a per-client RFM table up to date as basket files arrive; return RFM from it.

    Each micro-batch is aggregated on its own and upserted into the stored
    totals table under its batch id: a batch replayed after a stop
    is recognised and skipped, so no file counts twice, and no per-client
    state is held in the streaming state store. Late rows always count
    (there is no watermark). The table is published after every batch.
    """
    table = os.path.join(workdir, "rfm")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge.merge_batch(spark, table, batch, f"micro-batch-{batch_id}")

    stream = spark.readStream.schema(schema).parquet(source)
    _run_available(
        stream.writeStream.option("checkpointLocation", os.path.join(workdir, "checkpoint")).foreachBatch(upsert)
    )
    return merge.stored_rfm(spark, table, as_of)


def stream_basket_items(spark: SparkSession, source: str, schema: T.StructType, workdir: str) -> DataFrame:
    """Basket transactions (distinct items, line count) built as purchase files arrive.

    Lines of one basket may arrive in several files, however late: each micro-batch is merged
    into the stored baskets under its batch id, and rewrites only the buckets it touches. Lines
    with a null basket id form no basket.
    """
    table = os.path.join(workdir, "baskets")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge.merge_lines(spark, table, batch, f"micro-batch-{batch_id}")

    stream = spark.readStream.schema(schema).parquet(source)
    _run_available(
        stream.writeStream.option("checkpointLocation", os.path.join(workdir, "checkpoint")).foreachBatch(upsert)
    )
    return merge.items_table(spark, table).read()


def stream_etl_purchases(spark: SparkSession, source: str, schema: T.StructType, workdir: str,
                         context: str = DEFAULT_CONTEXT, seed: int = DEFAULT_SEED) -> DataFrame:
    """Normalise raw order-line files into purchase lines as they arrive (append, exactly once).

    Synthetic prices depend only on the line's key, so any file split gives
    the same values.
    """
    output = os.path.join(workdir, "purchases")
    lines = spark.readStream.schema(schema).parquet(source)
    _run_available(
        purchases_from_raw(lines, context, seed).writeStream.format("parquet")
        .option("checkpointLocation", os.path.join(workdir, "checkpoint"))
        .option("path", output)
        .outputMode("append")
    )
    return spark.read.parquet(output)


def stream_payment_extract(spark: SparkSession, source: str, schema: T.StructType,
                           ticket_clients: DataFrame, workdir: str) -> DataFrame:
    """Payments extract with loyalty cards, produced continuously as payment files arrive.

    A stream-static left join: each payment row is matched against the card
    table when it arrives, and output files are appended exactly once.
    """
    output = os.path.join(workdir, "payments")
    payments = spark.readStream.schema(schema).parquet(source)
    _run_available(
        payments_extract(payments, ticket_clients).writeStream.format("parquet")
        .option("checkpointLocation", os.path.join(workdir, "checkpoint"))
        .option("path", output)
        .outputMode("append")
    )
    return spark.read.parquet(output)
