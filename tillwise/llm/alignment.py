"""Aligning the tokens that two vocabularies cut from the same text.

Both tokenizers cut the text into byte ranges. Where a token of each ends at the same byte, the
text falls apart into groups: the smallest pieces on which both agree. The ends of the two
token lists are merged along a path that is cut into pieces of equal work: a binary search on
each diagonal finds how far both lists have come there, so no piece waits for another. Each
piece reports the overlaps that close in it, and groups that cross pieces are stitched.

Links between token ids are then weighed by the number of documents that hold them.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.text import whole_text
from tillwise.llm.token_counts import PRE_TOKENS
from tillwise.llm.tokens import byte_alphabet
from tillwise.session import scratch_path

# Distinct words a worker remembers before it starts afresh: some 200 MB.
MAX_REMEMBERED = 600_000
# Steps of the merge path in one piece.
PIECE = 1 << 16
# The most frequent links are handed to all tasks: 24 bytes each, so 24 MB at most.
MAX_COMMON = 1 << 20
# Links counted in a task before it passes on what it has.
COUNTED_AT_ONCE = 4_000_000

_BLANK_OF_PIECES = "▁"


class TokenPairs(dict):
    """Maps a word to its token ids in both vocabularies, each as packed unsigned 32-bit integers.

    A word stands for itself after a blank, or begins with a line break. Words encode alone as
    they do in a text: the byte-level vocabulary cuts there anyway, and no entry of the other
    holds a blank or line break after another character (else it is refused). None means that
    the tokens don't spell the word.
    """

    def __init__(self, bytes_path: str, pieces_path: str):
        super().__init__()
        with open(bytes_path, encoding="utf-8") as file:
            layout = json.load(file)
        if layout["normalizer"] or layout["pre_tokenizer"]["type"] != "ByteLevel":
            raise ValueError(f"{bytes_path} is not a plain byte-level vocabulary")
        byte_of = {char: byte for byte, char in byte_alphabet().items()}
        special = {token["content"] for token in layout["added_tokens"]}
        ranks = {
            bytes(byte_of[c] for c in token): i for token, i in layout["model"]["vocab"].items() if token not in special
        }
        self._bytes = tiktoken.Encoding("bytes", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})
        self._pieces = sentencepiece.SentencePieceProcessor(model_file=pieces_path)
        self.a_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.a_sizes[list(ranks.values())] = list(map(len, ranks))
        self._spelt = [self._spell(i) for i in range(self._pieces.get_piece_size())]
        self.b_sizes = np.array(list(map(len, self._spelt)), np.int64)
        if any(re.search(rb"[^ ] |.\n", piece, re.DOTALL) for piece in self._spelt):
            raise ValueError(f"{pieces_path} has entries that span words")

    def _spell(self, token: int) -> bytes:
        piece = self._pieces.id_to_piece(token)
        if self._pieces.is_byte(token):
            return bytes([int(piece[1:-1], 16)])
        return piece.replace(_BLANK_OF_PIECES, " ").encode()

    def _both(self, text: str, pieces: list[int]) -> tuple[bytes, bytes] | None:
        if b"".join([self._spelt[i] for i in pieces]) != text.encode():
            return None
        return np.array(self._bytes.encode_ordinary(text), "<u4").tobytes(), np.array(pieces, "<u4").tobytes()

    def __missing__(self, word: str) -> tuple[bytes, bytes] | None:
        if word.startswith("\n"):  # the leading blank that the piece vocabulary adds is a token of its own
            found = self._both(word, self._pieces.encode(word)[1:])
        else:
            found = self._both(" " + word, self._pieces.encode(word))
        self[word] = found
        return found

    def encode(self, text: str) -> tuple[bytes, bytes] | None:
        """The ids of a blank and the whole text in both vocabularies; None if they don't spell it."""
        if len(self) > MAX_REMEMBERED:
            self.clear()
        words = text.replace("\n", " \n").split(" ")
        if "" in words or "\n" in words:  # runs of white space are cut in other ways
            return self._both(" " + text, self._pieces.encode(text)) if text else None
        found = list(map(self.__getitem__, words))
        if None in found:
            return None
        a, b = zip(*found, strict=True)
        return b"".join(a), b"".join(b)


@lru_cache(maxsize=1)
def token_pairs(bytes_path: str, pieces_path: str) -> TokenPairs:
    """The encoder of this worker process for two vocabulary files."""
    return TokenPairs(bytes_path, pieces_path)


def path_cuts(a: np.ndarray, b: np.ndarray, piece: int) -> tuple[np.ndarray, np.ndarray]:
    """How many entries of two ascending lists lie before every ``piece``-th step of their merge.

    Entries of ``a`` go before equal ones of ``b``. All diagonals are searched at once, each
    without the others.
    """
    steps = np.append(np.arange(0, len(a) + len(b), piece), len(a) + len(b))
    low, high = np.maximum(steps - len(b), 0), np.minimum(steps, len(a))
    while (search := low < high).any():
        middle = (low + high)[search] // 2
        further = a[middle] <= b[steps[search] - 1 - middle]
        low[search] = np.where(further, middle + 1, low[search])
        high[search] = np.where(further, high[search], middle)
    return low, steps - low


def shared_ends(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """Positions, after the closing entries, at which groups of two lists of ends close.

    An end that both lists share may have its entries on both sides of a cut. The piece with the
    entry of ``b`` looks one entry back in ``a``, which stitches such groups together.
    """
    cuts_a, cuts_b = path_cuts(a, b, piece)
    closed_a, closed_b = [], []
    for a0, a1, b0, b1 in zip(cuts_a[:-1], cuts_a[1:], cuts_b[:-1], cuts_b[1:], strict=True):
        a0 = max(a0 - 1, 0)
        if a0 < a1 and b0 < b1:
            at = np.minimum(np.searchsorted(a[a0:a1], b[b0:b1]), a1 - a0 - 1)
            same = np.flatnonzero(a[a0:a1][at] == b[b0:b1])
            closed_a.append(at[same] + a0 + 1)
            closed_b.append(same + b0 + 1)
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *closed_a]), np.concatenate([none, *closed_b])


def _products(size_a: np.ndarray, size_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs of positions within each group: the group, and the places in its two sides."""
    number = size_a * size_b
    group = np.repeat(np.arange(len(number)), number)
    place = np.arange(len(group)) - np.repeat(np.cumsum(number) - number, number)
    return group, place // size_b[group], place % size_b[group]


def _links(a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray, width: int):
    """Distinct links of one document as ``a * width + b``, ascending, and how often each occurs."""
    size_a, size_b = np.diff(ends_a, prepend=0), np.diff(ends_b, prepend=0)
    codes, times = [], []
    # Long groups repeat few ids; pairing distinct ones with their counts keeps them small.
    long = size_a * size_b > 4096
    for i in np.flatnonzero(long):
        ids_a, n_a = np.unique(a[ends_a[i] - size_a[i] : ends_a[i]], return_counts=True)
        ids_b, n_b = np.unique(b[ends_b[i] - size_b[i] : ends_b[i]], return_counts=True)
        codes.append((ids_a[:, None] * width + ids_b).ravel())
        times.append((n_a[:, None] * n_b).ravel())
    first_a, first_b = (ends_a - size_a)[~long], (ends_b - size_b)[~long]
    group, at_a, at_b = _products(size_a[~long], size_b[~long])
    codes.append(a[first_a[group] + at_a] * width + b[first_b[group] + at_b])
    times.append(np.ones(len(group), np.int64))
    codes, times = np.concatenate(codes), np.concatenate(times)
    order = np.argsort(codes)
    codes, times = codes[order], times[order]
    new = np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]]) if len(codes) else np.zeros(0, np.int64)
    return codes[new], np.add.reduceat(times, new) if len(new) else times


class _Writer:
    """Writes groups as text: ``a1,a2|b1;a3|b2,b3``."""

    def __init__(self, pairs: TokenPairs):
        self._n_a, n_b = len(pairs.a_sizes), len(pairs.b_sizes)
        self._parts = [b"%d%c" % (i, end) for n, ends in ((self._n_a, b",|"), (n_b, b",;")) for end in ends for i in range(n)]
        self._n_b = n_b

    def digest(self, a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray) -> str:
        last_a, last_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        last_a[ends_a - 1] = last_b[ends_b - 1] = 1
        # Tokens of B follow those of A of their group, and those of A follow B's of earlier groups.
        before_a = np.repeat(np.r_[0, ends_b[:-1]], np.diff(ends_a, prepend=0))
        before_b = np.repeat(ends_a, np.diff(ends_b, prepend=0))
        parts = np.empty(len(a) + len(b), np.int64)
        parts[np.arange(len(a)) + before_a] = a + last_a * self._n_a
        parts[np.arange(len(b)) + before_b] = b + last_b * self._n_b + 2 * self._n_a
        return hashlib.sha256(b"".join(map(self._parts.__getitem__, parts.tolist()))[:-1]).hexdigest()


@lru_cache(maxsize=1)
def _writer(bytes_path: str, pieces_path: str) -> _Writer:
    return _Writer(token_pairs(bytes_path, pieces_path))


def _packed(codes: np.ndarray, times: np.ndarray) -> bytes:
    steps = np.diff(codes, prepend=0)
    return pa.compress(np.concatenate([steps, times]).astype("<i8"), "zstd", asbytes=True)


def _unpacked(links: bytes, n: int) -> tuple[np.ndarray, np.ndarray]:
    both = np.frombuffer(pa.decompress(links, 16 * n, "zstd"), "<i8")
    return np.cumsum(both[:n]), both[n:]


_ALIGNED = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "n_pairs int, links binary"
)


def align_documents(docs: DataFrame, bytes_path: str, pieces_path: str) -> DataFrame:
    """The groups of each document and its distinct links (packed), before these are weighed."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, writer = token_pairs(bytes_path, pieces_path), _writer(bytes_path, pieces_path)
        nothing = (0, 0, 0, 0, "", 0, None)
        for batch in batches:
            rows = []
            for text in batch.column(1):
                found = pairs.encode(text.as_py())
                if found is None:
                    rows.append(nothing)
                    continue
                a, b = (np.frombuffer(ids, "<u4").astype(np.int64) for ids in found)
                ends = shared_ends(np.cumsum(pairs.a_sizes[a]), np.cumsum(pairs.b_sizes[b]))
                codes, times = _links(a, b, *ends, len(pairs.b_sizes))
                rows.append((
                    len(a), len(b), len(ends[0]), int(times.sum()), writer.digest(a, b, *ends),
                    len(codes), _packed(codes, times),
                ))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.int32(), pa.binary())
            columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
            yield pa.record_batch(
                [batch.column(0), *columns],
                names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_pairs", "links"],
            )

    return docs.select(F.col("doc_id").cast("long"), whole_text(F.col("text"))).mapInArrow(align, _ALIGNED)


def count_links(aligned: DataFrame, width: int) -> DataFrame:
    """Each link (``code``), the number of documents that hold it (``n``) and whether no other link
    of its first id is in more (``best``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, numbers, size = [], [], 0

        def merged() -> tuple[np.ndarray, np.ndarray]:
            every, n = np.concatenate(codes), np.concatenate(numbers)
            order = np.argsort(every)
            new = np.flatnonzero(np.diff(every[order], prepend=-1))
            return every[order][new], np.add.reduceat(n[order], new)

        for batch in batches:
            for n, links in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                codes.append(_unpacked(links, n)[0])
                numbers.append(np.ones(n, np.int64))
                size += n
                if size > COUNTED_AT_ONCE:
                    one = merged()
                    codes, numbers, size = [one[0]], [one[1]], len(one[0])
                    if size > COUNTED_AT_ONCE // 2:
                        yield pa.record_batch([*map(pa.array, one)], names=["code", "n"])
                        codes, numbers, size = [], [], 0
        if size:
            yield pa.record_batch([*map(pa.array, merged())], names=["code", "n"])

    held = aligned.filter("n_pairs > 0").select("n_pairs", "links")
    counts = held.mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))
    most = F.max("n").over(Window.partitionBy(F.floor(F.col("code") / width)))
    return counts.withColumn("best", F.col("n") == most)


def _common(counts: DataFrame, limit: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """The links in at least 2**k documents, for the least k that leaves no more than ``limit``."""
    power = F.floor(F.log2("n")).cast("int")
    sizes = dict(counts.groupBy(power).count().collect())
    least = 0
    while sum(n for k, n in sizes.items() if k >= least) > limit:
        least += 1
    rows = counts.filter(F.col("n") >= 1 << least).toArrow().sort_by("code")
    return *(rows[c].to_numpy() for c in ("code", "n", "best")), 1 << least if sizes and min(sizes) < least else 0


def align_tokens(docs: DataFrame, bytes_path: str, pieces_path: str, max_common: int = MAX_COMMON) -> DataFrame:
    """How the tokens of a byte-level and of a piece vocabulary line up in each document.

    A blank and the text are encoded whole; special strings in a text are plain text. Tokens of
    both are linked if they share a group. Returns one row per row of ``docs`` (``doc_id``,
    ``text``): doc_id, n_a and n_b (tokens), n_groups, n_links (pairs of linked tokens), n_best
    (links of which no other of the same first id is in more documents), count_sum (over all
    links, the documents that hold them) and groups_sha256 (of ``a1,a2|b1;a3|b2,b3``).

    A text that is null or empty, or that the tokens of either vocabulary don't spell, has no
    tokens: zeros and an empty digest. Repeated rows count as documents of their own; null ids
    are kept; an empty table gives no rows; other columns are ignored.

    The most frequent links, ``max_common`` at most, are handed to all tasks; rarer ones are
    joined, so every link counts.
    """
    spark = docs.sparkSession
    width = sentencepiece.SentencePieceProcessor(model_file=pieces_path).get_piece_size()
    path, counted = scratch_path(spark, "aligned"), scratch_path(spark, "links")
    align_documents(docs, bytes_path, pieces_path).withColumn(
        "row", F.monotonically_increasing_id()
    ).write.parquet(path)
    aligned = spark.read.parquet(path)
    count_links(aligned, width).write.parquet(counted)
    counts = spark.read.parquet(counted)
    codes, numbers, best, least = _common(counts, max_common)
    common = spark.sparkContext.broadcast((codes, numbers, best))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, numbers, best = common.value
        for batch in batches:
            sums, bests, rare, often = [], [], [], []
            for n, links in zip(batch["n_pairs"].to_pylist(), batch["links"].to_pylist(), strict=True):
                mine, times = _unpacked(links, n) if n else np.zeros((2, 0), np.int64)
                at = np.minimum(np.searchsorted(codes, mine), max(len(codes) - 1, 0))
                known = codes[at] == mine if len(codes) else np.zeros(n, bool)
                sums.append(int(numbers[at[known]] @ times[known]))
                bests.append(int(best[at[known]] @ times[known]))
                rare.append(mine[~known])
                often.append(times[~known])
            keep = [batch[c] for c in ("row", "doc_id", "n_a", "n_b", "n_groups", "n_links")]
            lists = (pa.array(x, pa.list_(pa.int64())) for x in (rare, often))
            yield pa.record_batch(
                [*keep, pa.array(bests, pa.int64()), pa.array(sums, pa.int64()), batch["groups_sha256"], *lists],
                names=["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                       "groups_sha256", "rare", "times"],
            )

    weighed = aligned.mapInArrow(
        weigh, "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, "
        "count_sum long, groups_sha256 string, rare array<long>, times array<long>",
    )
    names = [c for c in weighed.columns if c not in ("row", "rare", "times")]
    if not least:  # every link is among the common ones
        return weighed.select(names)
    rare = weighed.select("row", F.explode(F.arrays_zip("rare", "times")).alias("link"))
    rest = (
        rare.select("row", F.col("link.rare").alias("code"), F.col("link.times").alias("times"))
        .join(counts.filter(F.col("n") < least), "code").groupBy("row").agg(
            F.sum(F.col("n") * F.col("times")).alias("more"),
            F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"),
        )
    )
    more = {"n_best": "more_best", "count_sum": "more"}
    return weighed.join(rest, "row", "left").select(*[
        (F.col(c) + F.coalesce(more[c], F.lit(0))).alias(c) if c in more else c for c in names
    ])
