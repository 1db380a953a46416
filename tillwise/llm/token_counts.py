"""Counting the tokens of documents without merging most of their words.

Byte-level vocabularies cut a text into pre-tokens (a word with the blank before it, a run of
digits or of symbols) and merge each alone. Many pre-tokens are vocabulary entries that encode
to themselves. Those are proved once per worker, by encoding every entry alone; a matching
pre-token then counts as one token, and only the others are merged, once per distinct one.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillwise.llm.text import whole_text
from tillwise.llm.tokens import byte_alphabet

# How byte-level vocabularies cut texts: English contractions, letters, digits and symbols,
# each with one blank before them, then white space.
PRE_TOKENS = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Distinct merged pre-tokens a worker remembers before it starts afresh: some 200 MB.
MAX_REMEMBERED = 1_500_000


class PreTokenCounts(dict):
    """Maps a pre-token to its number of tokens, starting from the proven whole tokens."""

    def __init__(self, path: str):
        super().__init__()
        self._tokenizer = Tokenizer.from_file(path)
        layout = json.loads(self._tokenizer.to_str())
        cut = layout["pre_tokenizer"]
        if layout["normalizer"] or (cut["type"], cut["add_prefix_space"], cut["use_regex"]) != (
            "ByteLevel", False, True,
        ):
            raise ValueError(f"{path} is not a plain byte-level vocabulary")
        self._alphabet = byte_alphabet()
        self._find = regex.compile(PRE_TOKENS).findall
        # Entries such as <|endoftext|> count as one token wherever they stand in a text.
        special = [regex.escape(t["content"]) for t in layout["added_tokens"]]
        self._special = regex.compile("|".join(special)) if special else None
        self.whole_tokens = self._prove(layout["model"]["vocab"])
        self.update(self.whole_tokens)

    def _prove(self, vocab: dict[str, int]) -> dict[str, int]:
        """Vocabulary entries that are one pre-token and encode, alone, as one token."""
        byte_of = {char: byte for byte, char in self._alphabet.items()}
        proved = {}
        for entry in vocab:
            try:
                text = bytes(byte_of[char] for char in entry).decode()
            except (KeyError, UnicodeDecodeError):
                continue  # a special entry, or part of a character
            if self._find(text) == [text] and len(self._tokenizer.model.tokenize(entry)) == 1:
                proved[text] = 1
        return proved

    def __missing__(self, pre_token: str) -> int:
        written = pre_token.encode().decode("latin-1").translate(self._alphabet)
        count = self[pre_token] = len(self._tokenizer.model.tokenize(written))
        return count

    def count(self, text: str) -> int:
        """Number of tokens of a whole text."""
        if len(self) > MAX_REMEMBERED:
            self.clear()
            self.update(self.whole_tokens)
        parts, specials = [text], 0
        if self._special:
            parts = self._special.split(text)
            specials = len(parts) - 1
        return specials + sum(sum(map(self.__getitem__, self._find(part))) for part in parts)


@lru_cache(maxsize=1)
def pre_token_counts(path: str) -> PreTokenCounts:
    """The counter of this worker process for one tokenizer file."""
    return PreTokenCounts(path)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 1024) -> DataFrame:
    """Tokens of every document of ``docs`` (``doc_id``, ``text``), each text taken whole.

    Returns one row per row: doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than
    ``limit`` tokens). A null or empty text has no bytes and no tokens; repeated rows and null
    ids are kept; an empty table gives no rows; other columns are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = pre_token_counts(tokenizer_path)
        for batch in batches:
            tokens = [counts.count(text.as_py()) for text in batch.column(2)]
            yield pa.record_batch(
                [batch.column(0), batch.column(1), pa.array(tokens, pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"],
            )

    text = whole_text(F.col("text"))
    rows = docs.select(
        F.col("doc_id").cast("long"), F.octet_length(text).cast("long").alias("n_bytes"),
        text.alias("text"),
    )
    return rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long").withColumn(
        "over_limit", F.col("n_tokens") > limit
    )
