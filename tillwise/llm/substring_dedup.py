"""Removing passages that an earlier document already holds.

A passage repeats if some window of consecutive words does. Comparing every window exactly
would move several times the corpus, so a count-min sketch goes first. Texts are dealt into
blocks, and each block sends the cells that its windows hit in one very wide row of counters.
The row is merged slice by slice, and each slice answers every block with one bit per cell: does
anything else hit it? Merged counts can only be too high, so a window whose cell counts one
occurs once and is dropped without loss. Only the others are grouped exactly, by digest.

The row has one slice per block, so it grows with the corpus and mistakes the same small share
of windows at any size; nothing of it passes through the driver or is broadcast.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.text import whole_text
from tillwise.llm.windows import Stretch, stretches

BLOCK_BYTES = 1 << 23
SLICE_BITS = 25  # four cells for each byte of a block: some 24 for a window
ROWS_AT_ONCE = 200_000
_LAST = (1 << 63) - 1  # stands for a null doc_id: after all others


def _in_order(texts: pa.Table) -> pa.Table:
    """A block's texts in the order that numbers its windows; only equal rows can tie."""
    return texts.sort_by([("doc", "ascending"), ("mark", "ascending")])


def _cells(held: list[Stretch], row_bits: int) -> np.ndarray:
    """The cell of each window in a row of 2**row_bits cells."""
    hashes = [stretch.hashes() for stretch in held]
    return np.concatenate([np.zeros(0, np.uint64), *hashes]) >> np.uint64(64 - row_bits)


def _hits(texts: DataFrame, length: int, row_bits: int, slice_bits: int) -> DataFrame:
    """The cells that each block hits, in increasing order, as steps: slice, block, n, steps."""

    def hit(key: tuple, block: pa.Table) -> pa.Table:
        cells = np.unique(_cells([s for text in block["text"] for s in stretches(text.as_py(), length)], row_bits))
        number = (cells >> np.uint64(slice_bits)).astype(np.int64)
        parts = np.split(cells, np.flatnonzero(np.diff(number)) + 1) if len(cells) else []
        within = np.uint64((1 << slice_bits) - 1)
        steps = [np.diff((part & within).astype(np.uint32), prepend=np.uint32(0)) for part in parts]
        return pa.table({
            "slice": pa.array([int(part[0]) >> slice_bits for part in parts], pa.int64()),
            "block": pa.array([key[0].as_py()] * len(parts), pa.int64()),
            "n": pa.array([len(part) for part in parts], pa.int32()),
            "steps": pa.array([pa.compress(s, "zstd", asbytes=True) for s in steps], pa.binary()),
        })

    return texts.groupBy("block").applyInArrow(hit, "slice long, block long, n int, steps binary")


def _answers(hits: DataFrame) -> DataFrame:
    """For each block and slice, one bit per cell it hits: whether another block hits it too."""

    def answer(hits: pa.Table) -> pa.Table:
        sizes = hits["n"].to_numpy()
        cells = np.concatenate([
            np.cumsum(np.frombuffer(pa.decompress(steps.as_py(), 4 * int(n), "zstd"), np.uint32), dtype=np.uint32)
            for steps, n in zip(hits["steps"], sizes, strict=True)
        ])
        _, place, count = np.unique(cells, return_inverse=True, return_counts=True)
        shared = np.split(count[place] > 1, np.cumsum(sizes)[:-1])
        bits = pa.array([np.packbits(part).tobytes() for part in shared], pa.binary())
        return hits.select(["slice", "block", "n"]).append_column("bits", bits)

    return hits.groupBy("slice").applyInArrow(answer, "slice long, block long, n int, bits binary")


def _suspects(texts: DataFrame, length: int, slices: int, slice_bits: int = SLICE_BITS) -> DataFrame:
    """Windows that may repeat: key_a, key_b, doc, block, at (the window's number in its block);
    or, as ``known``, the windows of a block that an earlier document of the same block holds."""
    row_bits = slice_bits + (slices - 1).bit_length()
    schema = pa.schema([
        ("key_a", pa.int64()), ("key_b", pa.int32()), ("doc", pa.int64()), ("block", pa.int64()),
        ("at", pa.int32()), ("known", pa.binary()),
    ])

    def suspect(key: tuple, block: pa.Table, answers: pa.Table) -> pa.Table:
        block, number = _in_order(block), key[0].as_py()
        by_text = [list(stretches(text.as_py(), length)) for text in block["text"]]
        held = [stretch for part in by_text for stretch in part]
        _, place, count = np.unique(_cells(held, row_bits), return_inverse=True, return_counts=True)
        answers = answers.sort_by("slice")
        shared = np.concatenate([np.zeros(0, np.uint8), *(
            np.unpackbits(np.frombuffer(bits.as_py(), np.uint8), count=n.as_py())
            for bits, n in zip(answers["bits"], answers["n"], strict=True)
        )])
        at = np.flatnonzero(((shared > 0) | (count > 1))[place])
        ends = np.cumsum([0, *map(len, held)])
        chosen = np.split(at, np.searchsorted(at, ends[1:-1]))
        digests = b"".join(s.digests(c - first) for s, c, first in zip(held, chosen, ends, strict=False))
        keys = np.frombuffer(digests, np.dtype([("a", "<i8"), ("b", "<i4"), ("rest", "<i4")]))
        doc = np.repeat(block["doc"].to_numpy(), [sum(map(len, part)) for part in by_text])[at]

        order = np.lexsort((doc, keys["b"], keys["a"]))
        a, b = keys["a"][order], keys["b"][order]
        new = np.r_[True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])][: len(a)]
        later = np.zeros(len(doc), bool)
        later[order] = doc[order] > doc[order][new][np.cumsum(new) - 1]
        ask = ~later
        asked = pa.table([
            keys["a"][ask], keys["b"][ask], doc[ask], np.full(ask.sum(), number), at[ask].astype(np.int32),
            pa.nulls(int(ask.sum()), pa.binary()),
        ], schema=schema)
        # The known windows of a block are one row, whose document is never the earliest of a key.
        known = np.diff(at[later].astype("<i4"), prepend=np.int32(0)).astype("<i4").tobytes()
        rows = [{"key_a": number, "key_b": -1, "doc": _LAST, "block": number, "known": known}] if known else []
        return pa.Table.from_batches(
            [*asked.to_batches(max_chunksize=ROWS_AT_ONCE), *pa.Table.from_pylist(rows, schema).to_batches()], schema
        )

    answers = _answers(_hits(texts, length, row_bits, slice_bits))
    return texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        suspect, "key_a long, key_b int, doc long, block long, at int, known binary"
    )


def _in_blocks(docs: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """The texts with the block that each is dealt to, and the number of blocks."""
    texts = docs.select(
        F.col("doc_id").cast("long"), whole_text(F.col("text")).alias("text"),
    ).withColumns({"doc": F.coalesce("doc_id", F.lit(_LAST)), "mark": F.xxhash64("text")})
    blocks = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes + 1
    return texts.withColumn("block", F.pmod(F.xxhash64("doc", "mark"), F.lit(blocks)).cast("long")), blocks


def remove_repeated_passages(docs: DataFrame, length: int = 13, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Drop each word covered by a window of ``length`` words that also starts in a document
    with a smaller doc_id; windows are judged on the input. A task holds some ``block_bytes`` of
    text at a time, or one text where that is longer.

    Returns one row per row of ``docs`` (``doc_id``, ``text``): doc_id, n_words, n_removed and
    kept (the remaining words joined by one blank). A null text has no words; texts shorter
    than a window stay whole; rows with the same doc_id never remove from each other; a null
    doc_id counts as larger than all others; an empty table gives no rows; other columns are
    ignored.
    """
    texts, blocks = _in_blocks(docs, block_bytes)
    earliest = F.min("doc").over(Window.partitionBy("key_a", "key_b"))
    removed = (
        _suspects(texts, length, blocks).withColumn("earliest", earliest)
        .filter(F.col("known").isNotNull() | (F.col("earliest") < F.col("doc"))).select("block", "at", "known")
    )

    def cut(block: pa.Table, removed: pa.Table) -> pa.Table:
        known = [np.cumsum(np.frombuffer(k.as_py(), "<i4")) for k in removed["known"].drop_null()]
        starts = np.sort(np.concatenate([removed["at"].drop_null().to_numpy(), *known]).astype(np.int64))
        block, first, rows = _in_order(block), 0, []
        for doc_id, text in zip(block["doc_id"], block["text"], strict=True):
            words, gone = text.as_py().encode().split(), 0
            end = first + max(len(words) - length + 1, 0)
            own = starts[slice(*np.searchsorted(starts, (first, end)))] - first
            if len(own):
                change = np.bincount(own, minlength=len(words) + 1)
                change[length:] -= np.bincount(own, minlength=len(words) + 1)[:-length]
                keep = np.cumsum(change)[: len(words)] == 0
                gone = len(words) - int(keep.sum())
                words = [word for word, stays in zip(words, keep.tolist(), strict=True) if stays]
            rows.append((doc_id.as_py(), len(words) + gone, gone, b" ".join(words).decode()))
            first = end
        kinds = {"doc_id": pa.int64(), "n_words": pa.int64(), "n_removed": pa.int64(), "kept": pa.string()}
        columns = zip(*rows, strict=True)
        return pa.table({name: pa.array(c, kind) for c, (name, kind) in zip(columns, kinds.items(), strict=True)})

    return texts.groupBy("block").cogroup(removed.groupBy("block")).applyInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept string"
    )
