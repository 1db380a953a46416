"""Exact deduplication of documents by recipes of content-defined chunks.

A text without its white space is cut where its own characters say so, which makes equal texts
give equal chunks. Chunks are deduplicated once: every chunk is grouped with the others of its
64-bit fingerprint and compared in full, which proves the fingerprint an identifier. From then
on a document is its recipe, the ordered list of its chunks' identifiers, so long texts cross
the network once and documents are compared by a few numbers.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.groups import beside_group
from tillwise.llm.text import whole_text
from tillwise.session import checkpoint_dir

WHITE_SPACE = " \t\n\v\f\r"
# At least 2,048 characters up to where two characters come twice in a row ("anan"), and at
# most 16,384: rare enough in any script for chunks of some thousand characters.
CHUNK = r"(?s).{2048,16383}?(?=(.)(.)\1\2)|.{1,16384}"


def normalised(text: Column) -> Column:
    """The text without ASCII white space; null becomes the empty text."""
    return F.translate(whole_text(text), WHITE_SPACE, "")


def chunks_of(text: Column) -> Column:
    """The chunks of a text, in order; together they are the text."""
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def recipes(docs: DataFrame, fingerprint: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """doc_id, n_chars, text_sha256 and recipe of every document of ``docs``.

    Two recipes are equal exactly if their normalised texts are. Should two different chunks
    share a fingerprint, the documents that hold one of them carry their whole text in the
    recipe, so they stay apart.
    """
    checkpoint_dir(docs.sparkSession)
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.length(whole_text(F.col("text"))).cast("long").alias("n_chars"),
        normalised(F.col("text")).alias("text"),
    )
    chunks = texts.select(F.explode(chunks_of(F.col("text"))).alias("chunk"))
    distinct = chunks.select(fingerprint(F.col("chunk")).alias("mark"), "chunk").distinct()
    disputed = distinct.groupBy("mark").count().filter("count > 1").select("mark")
    marks = F.transform(chunks_of(F.col("text")), lambda chunk: fingerprint(chunk))
    if disputed.isEmpty():
        settled = texts.withColumn("recipe", F.struct(marks.alias("marks"), F.lit("").alias("text")))
    else:
        marked = texts.withColumn("marks", marks)
        held = (
            marked.select("marks", F.explode("marks").alias("mark"))
            .join(disputed, "mark", "left_semi").select("marks").distinct()
            .withColumn("held", F.lit(True))
        )
        told = F.when(F.col("held"), F.col("text")).otherwise("")
        settled = marked.join(held, "marks", "left").withColumn(
            "recipe", F.struct("marks", told.alias("text"))
        )
    return settled.select(
        "doc_id", "n_chars", F.sha2(F.col("text"), 256).alias("text_sha256"), "recipe"
    ).checkpoint()


def exact_copies(docs: DataFrame, fingerprint: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """Groups of documents whose texts are equal apart from white space, and who stays.

    Returns one row per document of ``docs`` (``doc_id``, ``text``): doc_id, keep_id,
    group_size, kept, text_sha256 (of the text without white space) and n_chars. Of equal texts the one
    with the most characters in its original form stays, then the smallest doc_id, a null
    doc_id last; of fully repeated rows one stays. A null text counts as empty; empty texts
    are equal to one another; an empty table gives no rows; other columns are ignored.
    """
    # Repeated rows become one with a count, so that exactly one of them can stay.
    rows = recipes(docs, fingerprint).groupBy("recipe", "doc_id", "n_chars", "text_sha256").agg(
        F.count(F.lit(1)).alias("copies")
    )
    rank = F.struct((-F.col("n_chars")).alias("shorter"), F.col("doc_id").isNull(), "doc_id")
    best = F.min(rank).alias("best")
    groups = rows.groupBy("recipe").agg(best, F.sum("copies").alias("group_size"))
    first = (F.col("copy") == 1) & (F.col("n_chars") == -F.col("best.shorter"))
    return (
        beside_group(rows, groups, "recipe", F.col("doc_id"))
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .select(
            "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
            (first & F.col("doc_id").eqNullSafe(F.col("best.doc_id"))).alias("kept"), "text_sha256", "n_chars",
        )
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns as they were."""

    def key(doc_id: Column, n_chars: Column, digest: Column) -> Column:
        return F.concat_ws(":", digest, n_chars, doc_id)

    stay = exact_copies(docs).filter("kept").select(
        key(F.col("doc_id"), F.col("n_chars"), F.col("text_sha256")).alias("_document")
    )
    own = key(
        F.col("doc_id").cast("long"), F.length(whole_text(F.col("text"))), F.sha2(normalised(F.col("text")), 256)
    )
    # The caller's columns stay together, so that none can clash with the key.
    marked = docs.select(own.alias("_document"), F.struct("*").alias("row")).join(stay, "_document", "left_semi")
    return marked.dropDuplicates(["_document"]).select("row.*")
