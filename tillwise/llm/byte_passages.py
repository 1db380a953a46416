"""Removing byte strings that an earlier document already holds, by sorted suffixes.

Every string of ``length`` bytes (a window) is found through its anchor: of the short grams in it,
the one with the least hash. Equal windows have equal anchors, and neighbouring windows mostly
share theirs, so texts fall into short pieces that can be compared anchor by anchor, wherever
their documents lie:

1. documents are dealt into buckets, and each bucket reports its anchors;
2. anchors found once in all documents need no comparison, and most texts end here;
3. pieces around the other anchors meet in shards, which sort all their suffixes and find the
   earliest document of each window;
4. buckets cut what was found from their documents.

Equal pieces of a bucket go out once, so a passage in a third of all documents is one piece per
bucket. An anchor with many different pieces (the edge of such a passage) is spread by the windows
themselves. Buckets and shards grow in number with the corpus, not in size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tillwise.llm.suffixes import earliest_holders
from tillwise.llm.text import whole_text

GRAM = 20
# Every bucket sends a part to every shard and slice, so these are as large as a task's memory
# allows: with small ones the parts of a large corpus would outgrow its texts.
BUCKET_BYTES = 8 << 20
SHARD_BYTES = 16 << 20
# Anchors of one slice are counted together: some million of them.
SLICE_BYTES = 64 << 20
# Pieces from which on an anchor is spread over shards by its single windows.
MANY = 1 << 13
_BYTES_AT_ONCE = 1 << 20
_MOST_WINDOWS = 32  # of a piece: one bit each
_LAST = (1 << 63) - 1  # stands for a null doc_id: after all others
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``GRAM`` bytes from each place on, by joining hashes of half the size."""
    hashes, sizes = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD1B54A32D192ED03), {}
    size = 1
    while size <= GRAM:
        sizes[size] = hashes
        if 2 * size > GRAM:
            break
        hashes = hashes[:-size] * _ODD + hashes[size:]
        hashes ^= hashes >> np.uint64(29)
        size *= 2
    rest = GRAM - size
    while rest:
        part = 1 << (rest.bit_length() - 1)
        tail = sizes[part][size:]
        hashes = hashes[: len(tail)] * _ODD + tail
        hashes ^= hashes >> np.uint64(32)
        size, rest = size + part, rest - part
    return hashes


def _least(hashes: np.ndarray, span: int) -> np.ndarray:
    """The least of every ``span`` neighbours."""
    width = 1
    while 2 * width <= span:
        hashes = np.minimum(hashes[:-width], hashes[width:])
        width *= 2
    rest = span - width
    return np.minimum(hashes[: len(hashes) - rest], hashes[rest:]) if rest else hashes


def runs(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring windows with the same anchor: the anchor (48 bits), first place and number.

    ``bounds`` are the document ends within ``data``, from 0 on; no window crosses them.
    """
    anchors, starts, numbers = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    stops = np.maximum(bounds[1:] - length + 1, bounds[:-1])
    for low in range(0, len(data) - length + 1, _BYTES_AT_ONCE):
        found = _least(_gram_hashes(data[low : low + _BYTES_AT_ONCE + length - 1]), length - GRAM + 1)
        cuts = np.concatenate([bounds, stops]) - low
        new = np.r_[True, found[1:] != found[:-1]]
        new[cuts[(cuts >= 0) & (cuts < len(new))]] = True
        first = np.flatnonzero(new)
        number = np.diff(np.append(first, len(found)))
        inside = first + low < stops[np.searchsorted(bounds, first + low, "right") - 1]
        first, number = first[inside], number[inside]
        parts = (number - 1) // _MOST_WINDOWS + 1
        if (parts > 1).any():  # a text that repeats itself keeps its anchor
            place = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
            first = np.repeat(first, parts) + _MOST_WINDOWS * place
            number = np.minimum(np.repeat(number, parts) - _MOST_WINDOWS * place, _MOST_WINDOWS)
        anchors.append(((found[first] * _ODD) >> np.uint64(16)).astype(np.int64))
        starts.append(first + low)
        numbers.append(number)
    return np.concatenate(anchors), np.concatenate(starts), np.concatenate(numbers)


def _documents(bucket: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """The documents of a bucket in a fixed order, their texts as one array and the bounds in it."""
    order = bucket.sort_by([("doc", "ascending"), ("text", "ascending")]).combine_chunks()
    sizes = order["text"].combine_chunks()
    data = np.frombuffer(b"".join(sizes.to_pylist()), np.uint8)
    return order, data, np.r_[0, np.cumsum(pa.compute.binary_length(sizes).to_numpy(zero_copy_only=False))]


def _packed(values: np.ndarray) -> bytes:
    """Integers as compressed byte columns."""
    columns = values.astype("<i8").view(np.uint8).reshape(-1, 8).T
    return pa.compress(np.ascontiguousarray(columns), "zstd", asbytes=True)


def _unpacked(packed: bytes, n: int) -> np.ndarray:
    columns = np.frombuffer(pa.decompress(packed, 8 * n, "zstd"), np.uint8).reshape(8, n)
    return np.ascontiguousarray(columns.T).view("<i8").ravel()


def _table(columns: dict[str, tuple[list, pa.DataType]]) -> pa.Table:
    return pa.table({name: pa.array(values, kind) for name, (values, kind) in columns.items()})


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _repeated_anchors(texts: DataFrame, length: int, slice_bits: int, many: int) -> DataFrame:
    """Per bucket and slice, for each of the bucket's distinct anchors in order: 0 if it is found
    once in all documents, 2 if in very many pieces, else 1."""

    def report(bucket: pa.Table) -> pa.Table:
        _, data, bounds = _documents(bucket)
        anchors, counts = np.unique(runs(data, bounds, length)[0], return_counts=True)
        first = np.flatnonzero(np.diff(anchors >> (48 - slice_bits), prepend=-1))
        parts = list(zip(np.split(anchors, first)[1:], np.split(counts, first)[1:], strict=True))
        return _table({
            "slice": ([int(part[0] >> (48 - slice_bits)) for part, _ in parts], pa.int64()),
            "from": ([bucket["bucket"][0].as_py()] * len(parts), pa.int64()),
            "n": ([len(part) for part, _ in parts], pa.int32()),
            "anchors": ([_packed(np.diff(part, prepend=0)) for part, _ in parts], pa.binary()),
            "counts": ([_packed(number) for _, number in parts], pa.binary()),
        })

    def count(slices: pa.Table) -> pa.Table:
        sizes = slices["n"].to_pylist()
        anchors = [np.cumsum(_unpacked(p, n)) for p, n in zip(slices["anchors"].to_pylist(), sizes, strict=True)]
        counts = [_unpacked(p, n) for p, n in zip(slices["counts"].to_pylist(), sizes, strict=True)]
        _, same = np.unique(np.concatenate(anchors), return_inverse=True)
        total = np.bincount(same, np.concatenate(counts))[same]
        level = ((total > 1).astype(np.uint8) + (total >= many)).astype(np.uint8)
        levels = [pa.compress(part, "zstd", asbytes=True) for part in np.split(level, np.cumsum(sizes)[:-1])]
        return pa.table({
            "bucket": slices["from"], "slice": slices["slice"], "n": slices["n"], "levels": pa.array(levels, pa.binary()),
        })

    reports = texts.groupBy("bucket").applyInArrow(
        report, "slice long, from long, n int, anchors binary, counts binary"
    )
    return reports.groupBy("slice").applyInArrow(count, "bucket long, slice long, n int, levels binary")


_PIECES = "shard long, from long, sizes binary, docs binary, rows binary, starts binary, anchors binary, texts binary"


def _pieces(texts: DataFrame, repeated: DataFrame, length: int, shards: int) -> DataFrame:
    """Pieces around repeated anchors, dealt to shards. Equal pieces of a bucket go out for the
    earliest of their documents alone. Later ones are known to go, and marked by a size of 0."""

    def cut(bucket: pa.Table, levels: pa.Table) -> pa.Table:
        order, data, bounds = _documents(bucket)
        anchors, starts, numbers = runs(data, bounds, length)
        distinct, which = np.unique(anchors, return_inverse=True)
        levels = levels.sort_by("slice")
        level = np.frombuffer(b"".join(
            pa.decompress(part, n, "zstd", asbytes=True)
            for part, n in zip(levels["levels"].to_pylist(), levels["n"].to_pylist(), strict=True)
        ), np.uint8)[which] if len(distinct) else np.zeros(0, np.uint8)
        whole = data.tobytes()
        # Single windows for anchors with very many pieces.
        many = level == 2
        single = np.repeat(starts[many], numbers[many])
        single += np.arange(len(single)) - np.repeat(np.cumsum(numbers[many]) - numbers[many], numbers[many])
        keys = np.array([xxh3_64_intdigest(whole[i : i + length]) >> 16 for i in single.tolist()], np.int64)
        some = level == 1
        anchors = np.concatenate([anchors[some], keys])
        starts = np.concatenate([starts[some], single])
        numbers = np.concatenate([numbers[some], np.ones(len(single), np.int64)])

        rows = np.searchsorted(bounds, starts, "right") - 1
        docs = order["doc"].to_numpy()[rows]
        # Rows ascend by document, so the first of equal pieces in row order has the earliest one.
        first: dict[bytes, int] = {}
        by_row = np.argsort(rows, kind="stable")
        ends = starts + length - 1 + numbers
        held = [
            first.setdefault(whole[start:end], doc)
            for start, end, doc in zip(starts[by_row].tolist(), ends[by_row].tolist(), docs[by_row].tolist(), strict=True)
        ]
        known = np.zeros(len(rows), bool)
        known[by_row] = np.array(held, np.int64) < docs[by_row]
        shard = np.where(known, rows, anchors) % shards
        order = np.lexsort((known, shard))
        cuts = np.flatnonzero(np.diff(shard[order], prepend=-1))
        out = {name: [] for name in ("shard", "from", "sizes", "docs", "rows", "starts", "anchors", "texts")}
        for part in np.split(order, cuts)[1:]:
            new = part[~known[part]]
            out["shard"].append(int(shard[part[0]]))
            out["from"].append(bucket["bucket"][0].as_py())
            out["sizes"].append(np.where(known[part], 0, numbers[part]).astype(np.uint8).tobytes())
            out["docs"].append(np.where(known[part], numbers[part], docs[part]).astype("<i8").tobytes())
            out["rows"].append(rows[part].astype("<i4").tobytes())
            out["starts"].append((starts - bounds[rows])[part].astype("<i4").tobytes())
            out["anchors"].append(anchors[part].astype("<i8").tobytes())
            text = b"".join([whole[s:e] for s, e in zip(starts[new].tolist(), ends[new].tolist(), strict=True)])
            out["texts"].append(pa.compress(text, "zstd", asbytes=True))
        kinds = [pa.int64()] * 2 + [pa.binary()] * 6
        return _table({name: (values, kind) for (name, values), kind in zip(out.items(), kinds, strict=True)})

    return texts.groupBy("bucket").cogroup(repeated.groupBy("bucket")).applyInArrow(cut, _PIECES)


def _repeated_windows(pieces: DataFrame, length: int) -> DataFrame:
    """Per bucket, the pieces with windows that start in an earlier document too, as one bit each."""

    def compare(shard: pa.Table) -> pa.Table:
        sizes, starts = _joined(shard["sizes"], np.uint8).astype(np.int64), _joined(shard["starts"], "<i4")
        docs, rows = _joined(shard["docs"], "<i8"), _joined(shard["rows"], "<i4")
        anchors = _joined(shard["anchors"], "<i8")
        counts = [len(part) for part in shard["sizes"].to_pylist()]
        n_bytes = np.where(sizes > 0, sizes + length - 1, 0)
        limits = np.r_[0, np.cumsum(n_bytes)]
        parts = np.add.reduceat(n_bytes, np.r_[0, np.cumsum(counts)[:-1]]).tolist()
        whole = b"".join(
            pa.decompress(text, n, "zstd", asbytes=True) for text, n in zip(shard["texts"].to_pylist(), parts, strict=True)
        )
        # Known pieces carry their number of windows in place of a document.
        masks = np.where(sizes > 0, 0, (1 << np.minimum(docs, _MOST_WINDOWS)) - 1)
        asked = np.flatnonzero(sizes)
        number: dict[bytes, int] = {}
        text_of = np.array([
            number.setdefault(whole[start:end], len(number))
            for start, end in zip(limits[asked].tolist(), limits[asked + 1].tolist(), strict=True)
        ], np.int64)
        if len(asked):
            holders = np.full(len(number), _LAST)
            np.minimum.at(holders, text_of, docs[asked])
            # Only different texts with the same anchor can share windows: those are sorted.
            anchor_of = np.zeros(len(number), np.int64)
            anchor_of[text_of] = anchors[asked]
            _, group, members = np.unique(anchor_of, return_inverse=True, return_counts=True)
            shared = members[group] > 1
            texts = [text for text, compared in zip(number, shared.tolist(), strict=True) if compared]
            lengths = np.array(list(map(len, texts)), np.int64)
            data = np.frombuffer(b"".join(texts), np.uint8)
            earliest = earliest_holders(data, lengths, holders[shared], length)
            place = np.zeros(len(number), np.int64)
            place[shared] = np.cumsum(lengths) - lengths
            compared = shared[text_of]
            for window in range(int(sizes.max())):
                holder = holders[text_of]
                at = np.minimum(place[text_of[compared]] + window, max(len(earliest) - 1, 0))
                holder[compared] = earliest[at]
                found = (holder < docs[asked]) & (window < sizes[asked])
                masks[asked] |= found.astype(np.int64) << window
        out = {"bucket": ([], pa.int64()), "rows": ([], pa.binary()), "starts": ([], pa.binary()), "masks": ([], pa.binary())}
        low = 0
        for bucket, n in zip(shard["from"].to_pylist(), counts, strict=True):
            gone = np.flatnonzero(masks[low : low + n]) + low
            low += n
            if len(gone):
                values = (bucket, *(x[gone].astype("<u4").tobytes() for x in (rows, starts, masks)))
                for (column, _), value in zip(out.values(), values, strict=True):
                    column.append(value)
        return _table(out)

    return pieces.groupBy("shard").applyInArrow(compare, "bucket long, rows binary, starts binary, masks binary")


def remove_repeated_bytes(docs: DataFrame, length: int = 50, many: int = MANY) -> DataFrame:
    """Drop each byte covered by a string of ``length`` bytes that also starts in a document with a
    smaller doc_id; strings are judged on the input, overlapping ones too.

    Texts count as UTF-8 bytes. Returns one row per row of ``docs`` (``doc_id``, ``text``): doc_id,
    n_bytes, n_removed, n_spans (runs of removed bytes) and kept (the remaining bytes, which may
    end within a character). A null text has no bytes; texts of fewer than ``length`` bytes stay
    whole; rows with the same doc_id never remove from each other; a null doc_id counts as larger
    than all others; an empty table gives no rows; other columns are ignored. ``length`` is from 28
    to 51; an anchor with ``many`` pieces is spread over shards.
    """
    if not GRAM + 8 <= length < GRAM + _MOST_WINDOWS:
        raise ValueError(f"length must be from {GRAM + 8} to {GRAM + _MOST_WINDOWS - 1}")
    texts = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("doc"), F.col("doc_id").isNull().alias("no_id"),
        whole_text(F.col("text")).cast("binary").alias("text"),
    )
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # Documents without an id spread by their text.
    key = F.xxhash64("doc", F.when(F.col("no_id"), F.col("text")))
    texts = texts.withColumn("bucket", F.pmod(key, F.lit(n_bytes // BUCKET_BYTES + 1)))
    repeated = _repeated_anchors(texts, length, (n_bytes // SLICE_BYTES + 1).bit_length(), many)
    removed = _repeated_windows(_pieces(texts, repeated, length, n_bytes // SHARD_BYTES + 1), length)

    def cut(bucket: pa.Table, found: pa.Table) -> pa.Table:
        order, data, bounds = _documents(bucket)
        rows, starts, masks = (_joined(found[c], "<u4").astype(np.int64) for c in ("rows", "starts", "masks"))
        change = np.zeros(len(data) + length + 1, np.int64)
        for window in range(_MOST_WINDOWS):
            at = (bounds[rows] + starts + window)[masks >> window & 1 == 1]
            np.add.at(change, at, 1)
            np.add.at(change, at + length, -1)
        gone = np.cumsum(change)[: len(data)] > 0
        begins = gone & ~np.r_[False, gone[:-1]]
        begins[bounds[:-1][bounds[:-1] < len(data)]] |= gone[bounds[:-1][bounds[:-1] < len(data)]]
        removed, spans = (np.diff(np.r_[0, np.cumsum(x)][bounds]) for x in (gone, begins))
        kept = data[~gone].tobytes()
        left = np.r_[0, np.cumsum(np.diff(bounds) - removed)].tolist()
        return pa.table({
            "doc_id": pa.compute.if_else(order["no_id"], pa.scalar(None, pa.int64()), order["doc"]),
            "n_bytes": np.diff(bounds), "n_removed": removed, "n_spans": spans,
            "kept": pa.array([kept[a:b] for a, b in zip(left[:-1], left[1:], strict=True)], pa.binary()),
        })

    return texts.groupBy("bucket").cogroup(removed.groupBy("bucket")).applyInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
