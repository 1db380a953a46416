"""Text conventions shared by the language-model data operators.

White space is the ASCII set ``[\\x20\\x09-\\x0D]`` everywhere, so that Spark's regular
expressions and Python's ``bytes.split`` cut the same words.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

# Rows with texts or tokens that leave a worker at once: a few MB.
ROWS_AT_ONCE = 1024


def few_at_once(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in small batches, as both ends hold a whole one in memory while it moves."""
    for start in range(0, batch.num_rows, ROWS_AT_ONCE):
        yield batch.slice(start, ROWS_AT_ONCE)


def whole_text(text: Column) -> Column:
    """The text, with null read as the empty text."""
    return F.coalesce(text, F.lit(""))


def count_words(text: Column) -> Column:
    """Number of words of a text; a null text has none."""
    return F.regexp_count(whole_text(text), F.lit(WORD)).cast("long")


def words_of(text: Column) -> Column:
    """Array of the words of a text, in order; a null text has none."""
    return F.regexp_extract_all(whole_text(text), F.lit(WORD), F.lit(0))
