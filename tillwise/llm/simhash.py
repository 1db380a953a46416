"""Near-duplicate documents by SimHash fingerprints of their word shingles.

Fingerprints of 64 bits that differ in at most ``max_bits`` places are linked. Two filters
keep this from comparing pairs:

* Pigeonring: the 64 bits form a ring of five segments. If two fingerprints differ in at most
  two bits, some chain of consecutive segments stays within its proportional share of them at
  every step: at most 0, 0, 1 and 1 differing bits after one, two, three and four segments. So
  two consecutive segments are equal, and so is one of the next two. Fingerprints that share
  no such chain with another one have no link and go.
* The full Hamming check of the rest: fingerprints differ in at most two bits exactly if one
  value is at most one bit away from both. Each is sent to the 65 values around it, and those
  that meet are linked to the smallest. A value has 65 neighbours at most, so no group is large
  however many near copies a text has.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.components import components
from tillwise.llm.groups import beside_group
from tillwise.llm.text import whole_text
from tillwise.session import checkpoint_dir

SEGMENTS = ((0, 13), (13, 13), (26, 13), (39, 13), (52, 12))  # first bit and width
_SHINGLES_AT_ONCE = 65_536


def fingerprint(text: str, shingle_words: int, seed: int = 42) -> int:
    """SimHash of a whole text as a signed 64-bit integer: the majority of each hash bit.

    A to Z count as lower case. A text of fewer words is one shingle; one without words is 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    digest = partial(xxhash.xxh64_digest, seed=seed)
    total, ones = len(words) - size + 1, np.zeros(64, np.int64)
    for at in range(0, total, _SHINGLES_AT_ONCE):
        part = words[at : at + min(_SHINGLES_AT_ONCE, total - at) + size - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(size)), strict=False))
        bits = np.unpackbits(np.frombuffer(b"".join(map(digest, shingles)), np.uint8))
        ones += np.add.reduce(bits.reshape(-1, 64), 0, dtype=np.uint32)
    return int(np.packbits(2 * ones > total).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id and fingerprint (long) of every row of ``docs``."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [fingerprint(text.as_py(), shingle_words) for text in batch.column(1)]
            yield pa.record_batch(
                [batch.column(0), pa.array(marks, pa.int64())], names=["doc_id", "fingerprint"]
            )

    rows = docs.select(F.col("doc_id").cast("long"), whole_text(F.col("text")).alias("text"))
    return rows.mapInArrow(score, "doc_id long, fingerprint long")


def _chains(mark: Column) -> Column:
    """One key for each chain of segments that a linked fingerprint may share."""
    parts = [
        F.shiftrightunsigned(mark, first).bitwiseAND(F.lit((1 << width) - 1))
        for first, width in SEGMENTS
    ]
    ring = len(parts)
    return F.array(*(
        F.xxhash64(F.lit(ring * i + skip), parts[i], parts[(i + 1) % ring], parts[(i + skip) % ring])
        for i in range(ring) for skip in (2, 3)
    ))


def links(marks: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (``high``, ``low``) that connect all distinct ``fingerprint`` values within
    ``max_bits`` (1 or 2) differing bits: enough of them to reach each from the other."""
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    chain = Window.partitionBy("chain")
    near = (
        marks.select("fingerprint", F.explode(_chains(F.col("fingerprint"))).alias("chain"))
        .withColumn("met", F.min("fingerprint").over(chain) != F.max("fingerprint").over(chain))
        .filter("met").select("fingerprint").distinct()
    )
    flips = [0, *(1 << bit for bit in range(63)), -(1 << 63)]
    around = F.explode(F.array(*map(F.lit, flips)))
    met = near.select("fingerprint", around.alias("flip")).withColumn(
        "value", F.col("fingerprint").bitwiseXOR(F.col("flip"))
    )
    # At one bit only the value itself may gather its neighbours, at two bits any value.
    centre = F.col("fingerprint") if max_bits == 2 else F.when(F.col("flip") == 0, F.col("fingerprint"))
    return (
        met.withColumn("centre", F.min(centre).over(Window.partitionBy("value")))
        .filter("centre != fingerprint")
        .select(F.greatest("fingerprint", "centre").alias("high"), F.least("fingerprint", "centre").alias("low"))
        .distinct()
    )


def near_copies(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Groups of documents linked by near-equal fingerprints.

    Returns one row per row of ``docs`` (``doc_id``, ``text``): doc_id, fingerprint (16
    lowercase hex digits) and component_id, the smallest doc_id that links lead to. A null or
    blank text has fingerprint zero and is linked like any other; repeated rows are kept; a
    null doc_id is never the smallest unless its group has no other; an empty table gives no
    rows; other columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    rows = fingerprints(docs, shingle_words).checkpoint()
    marks = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    members = components(links(marks, max_bits)).withColumnRenamed("node", "fingerprint").join(
        marks, "fingerprint"
    )
    firsts = members.groupBy("component").agg(F.min("first").alias("reached"))
    linked = beside_group(members, firsts, "component", F.col("fingerprint")).select("fingerprint", "reached")
    named = marks.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("reached", "first").alias("component_id")
    )
    return beside_group(rows, named, "fingerprint", F.col("doc_id")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
