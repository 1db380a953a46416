"""Canonical baskets from point-of-sale payments, so that the analyses run on till data."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions import exact_sum
from tillwise.schemas import BASKETS
from tillwise.session import scratch_path
from tillwise.tables import read_table

TICKET = ["pos", "localId", "ticketNumber", "opendate"]
WALK_IN = "0"


def baskets_from_payments(payments: DataFrame, ticket_clients: DataFrame) -> DataFrame:
    """One basket per ticket of ``payments``: canonical columns, then those that name the ticket.

    The client is the least card shown on the ticket, or the walk-in client. The payment method is
    that of the largest amount (null amounts last, ties to the lesser mode). The charge sums all
    amounts, change included, and is null when all are null. Both tables are brought to one row
    per ticket before they meet, so several cards never multiply a charge.
    """
    mode = F.struct(F.col("amount").isNull(), -F.col("amount"), "paymentMode")
    tickets = payments.groupBy(*TICKET).agg(
        F.min(F.when(F.col("paymentMode").isNotNull(), mode))["paymentMode"].alias("paymentMethod"),
        exact_sum("amount").alias("charge"),
    )
    cards = ticket_clients.groupBy(*TICKET).agg(F.min("clientId").alias("card"))
    # Lengths keep texts apart that would read alike when joined.
    parts = [F.concat_ws(":", F.length(c), c) for c in TICKET[:3]]
    store = F.regexp_extract("localId", r"\A\p{L}([0-9]{1,18})\z", 1)
    return tickets.join(cards, TICKET, "left").select(
        F.concat_ws("/", *parts, F.col("opendate").cast("string")).alias("id"),
        F.to_date("opendate").alias("time"),
        F.coalesce("card", F.lit(WALK_IN)).alias("clientId"),
        "paymentMethod",
        F.when(store != "", store).cast("long").alias("posId"),
        "charge",
        *TICKET,
    )


def pos_baskets(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Baskets of all tickets; the canonical columns are written as a baskets table to ``output_dir``."""
    output_dir = output_dir or scratch_path(spark, "pos-baskets")
    tickets, baskets = (os.path.join(output_dir, f"{name}.parquet") for name in ("tickets", "baskets"))
    baskets_from_payments(
        read_table(spark, folder, "payments"), read_table(spark, folder, "ticket_clients")
    ).write.mode("overwrite").parquet(tickets)
    found = spark.read.parquet(tickets)
    found.select(*BASKETS.fieldNames()).write.mode("overwrite").parquet(baskets)
    return found


POS_BASKETS_SQL = r"""
WITH cards AS (
  SELECT pos, localId, ticketNumber, opendate, min(clientId) AS card FROM ticket_clients GROUP BY ALL),
modes AS (
  SELECT pos, localId, ticketNumber, opendate, paymentMode,
         row_number() OVER (PARTITION BY pos, localId, ticketNumber, opendate
                            ORDER BY amount DESC NULLS LAST, paymentMode) AS place
  FROM payments WHERE paymentMode IS NOT NULL),
tickets AS (
  SELECT pos, localId, ticketNumber, opendate, CAST(sum(CAST(amount AS DECIMAL(38, 6))) AS DOUBLE) AS charge
  FROM payments GROUP BY ALL)
SELECT concat(length(pos), ':', pos, '/', length(localId), ':', localId, '/', length(ticketNumber), ':',
              ticketNumber, '/', strftime(opendate, '%Y-%m-%d %H:%M:%S')) AS id,
       CAST(opendate AS DATE) AS time, coalesce(card, '0') AS clientId, paymentMode AS paymentMethod,
       CASE WHEN regexp_full_match(localId, '[A-Za-z][0-9]{1,18}') THEN CAST(localId[2:] AS BIGINT) END AS posId,
       charge, pos, localId, ticketNumber, opendate
FROM tickets
LEFT JOIN cards USING (pos, localId, ticketNumber, opendate)
LEFT JOIN (SELECT * FROM modes WHERE place = 1) USING (pos, localId, ticketNumber, opendate)
"""
