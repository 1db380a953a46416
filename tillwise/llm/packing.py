"""Packing tokenised documents into training sequences of a fixed length.

Documents longer than a sequence are cut into full pieces and a rest; no other document is
cut. Pieces are placed by the sum-of-squares rule: among all open sequences with room, and a
new one, take the place after which the squared counts of open sequences per free length sum
to the least. That keeps free lengths varied, so later pieces find an exact fit. Longest
pieces go first, and sequences that stay poorly filled are packed once more.

Packing happens inside the tasks that tokenise, on a bounded window of pieces at a time: no
text or token ever crosses the network, memory does not grow with the input, and each window
wastes less than about one sequence.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.text import ROWS_AT_ONCE, whole_text
from tillwise.llm.tokens import word_ids

PIECES_PER_WINDOW = 16_384
_PACKED = pa.schema([
    ("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
    ("ids", pa.binary()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
])


def place_by_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, int]:
    """Sequence of each piece, in the given order, and the number of sequences.

    With n(g) sequences of free length g, moving one from g to g - s changes the sum of
    squares by 2 (n(g - s) - n(g)) + 2, and opening one by 2 n(capacity - s) + 1. Full
    sequences are closed and count as none. Of equal places the fullest is taken.
    """
    count = np.zeros(capacity + 1, np.int64)
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    placed = np.empty(len(lengths), np.int64)
    opened = 0
    for at, length in enumerate(lengths.tolist()):
        left = -1
        if length < capacity:
            room = count[length:capacity]
            change = np.where(room > 0, count[: capacity - length] - room, len(lengths) + 1)
            best = int(change.argmin())
            if change[best] < count[capacity - length]:
                left = best
        if left < 0:
            sequence, left, opened = opened, capacity - length, opened + 1
        else:
            count[left + length] -= 1
            sequence = waiting[left + length].pop()
        if left:
            count[left] += 1
            waiting[left].append(sequence)
        placed[at] = sequence
    return placed, opened


def pack_lengths(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Sequence of each piece: longest first, then one more round for gaps of over 0.2 %."""
    placed = np.empty(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    placed[order], opened = place_by_squares(lengths[order], capacity)
    filled = np.bincount(placed, lengths, opened)
    again = order[filled[placed[order]] < capacity * 0.998]
    retried, _ = place_by_squares(lengths[again], capacity)
    if len(np.unique(retried)) < len(np.unique(placed[again])):
        placed[again] = opened + retried
    return placed


def _offsets(placed: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Where each piece begins in its sequence, pieces of a sequence following one another."""
    order = np.argsort(placed, kind="stable")
    before = np.cumsum(lengths[order]) - lengths[order]
    first = np.r_[True, placed[order][1:] != placed[order][:-1]]
    offsets = np.empty(len(lengths), np.int64)
    offsets[order] = before - np.maximum.accumulate(np.where(first, before, 0))
    return offsets


def pack_apart(lengths: np.ndarray, pieces: list[bytes], capacity: int) -> np.ndarray:
    """As ``pack_lengths``, with equal pieces in different sequences: all first copies are packed,
    then all second ones, and so on. Suits few copies of each piece, as each round opens sequences."""
    seen: Counter[bytes] = Counter()
    copy = np.empty(len(pieces), np.int64)
    for at, piece in enumerate(pieces):
        copy[at] = seen[piece]
        seen[piece] += 1
    placed, opened = np.empty(len(lengths), np.int64), 0
    for number in range(int(copy.max()) + 1):
        placed[copy == number] = opened + pack_lengths(lengths[copy == number], capacity)
        opened = int(placed[copy == number].max()) + 1
    return placed


def packed_rows(window: list[tuple], ids: np.ndarray, offsets: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The pieces of a window with their places, few at once, as both ends hold them while they move."""
    for start in range(0, len(window), ROWS_AT_ONCE):
        part = slice(start, start + ROWS_AT_ONCE)
        columns = [*zip(*window[part], strict=True), ids[part], offsets[part]]
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, _PACKED, strict=True)], schema=_PACKED)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1, copies_apart: bool = False
) -> DataFrame:
    """Pack every document of ``docs`` (``doc_id``, ``text``) into sequences of tokens.

    Each document is its token ids followed by ``end_id``. Returns one row per piece: doc_id,
    piece (from 0), start (ids of the document before it), length, ids (little-endian
    unsigned 32-bit), sequence_id and offset in the sequence. A null or blank text is the end
    id alone; repeated rows are packed as often as they occur; a null doc_id stays null; an
    empty table gives no rows; other columns are ignored. With ``copies_apart`` no sequence holds
    a document twice.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_ids(tokenizer_path).encode
        end = np.uint32(end_id).astype("<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 33
        window: list[tuple] = []

        def close() -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            lengths = np.array([row[3] for row in window], np.int64)
            if copies_apart:
                placed = pack_apart(lengths, [row[4] for row in window], capacity)
            else:
                placed = pack_lengths(lengths, capacity)
            ids = sequence + placed
            sequence += int(placed.max()) + 1
            yield from packed_rows(window, ids, _offsets(placed, lengths))
            window.clear()

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encode(text.as_py()) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    window.append((doc_id, piece, at // 4, len(part) // 4, part))
                    if len(window) == PIECES_PER_WINDOW:
                        yield from close()
        if window:
            yield from close()

    rows = docs.select(F.col("doc_id").cast("long"), whole_text(F.col("text")).alias("text"))
    return rows.mapInArrow(
        pack, "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"
    )
