"""Repeated byte strings against a dictionary of all windows."""

import random

import numpy as np
import pytest

from tillwise.llm import byte_passages
from tillwise.llm.byte_passages import remove_repeated_bytes, runs
from tillwise.llm.suffixes import earliest_holders


def expected(rows, length):
    first = {}
    for i, text in rows:
        data = (text or "").encode()
        for k in range(len(data) - length + 1):
            window = data[k : k + length]
            first[window] = min(first.get(window, 1e99), 1e99 if i is None else i)
    want = []
    for i, text in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for k in range(len(data) - length + 1):
            if first[data[k : k + length]] < (1e99 if i is None else i):
                gone[k : k + length] = [True] * length
        spans = sum(now and not before for now, before in zip(gone, [False, *gone], strict=False))
        want.append((i, len(data), sum(gone), spans, bytes(b for b, cut in zip(data, gone, strict=True) if not cut)))
    return sorted(want, key=repr)


@pytest.mark.parametrize("many", [3, 1 << 13])
def test_removed_bytes_match_all_windows(table, monkeypatch, many):
    monkeypatch.setattr(byte_passages, "BUCKET_BYTES", 3000)
    monkeypatch.setattr(byte_passages, "SHARD_BYTES", 2000)
    monkeypatch.setattr(byte_passages, "SLICE_BYTES", 9000)
    rng = random.Random(5)

    def prose(n):
        return " ".join(rng.choice(["sea", "tide", "été", "moon", "Straße"]) + str(rng.randrange(99)) for _ in range(n))

    shared, line = prose(60), "all rights reserved, whatever they are worth to you today "
    rows = [(900, None), (901, ""), (902, "short"), (None, shared), (None, prose(20)), (903, "ab" * 400), (904, "ab" * 90)]
    rows += [(905, line * 9), (5, shared), (5, shared), (906, "\0" * 200), (907, "\0" * 49), (908, "\0" * 50)]
    for i in range(40):
        cut = rng.randrange(len(shared))
        rows.append((i // 2, prose(9) + shared[cut:] + prose(9) + line + prose(5) + shared[: cut // 2]))
    got = sorted((tuple(r[:4]) + (bytes(r[4]),) for r in remove_repeated_bytes(table(rows), many=many).collect()), key=repr)
    assert got == expected(rows, 50)
    assert sum(row[2] for row in got) > 10_000


def test_runs_cover_each_window_once_however_the_text_is_read(monkeypatch):
    rng = random.Random(1)
    texts = [bytes(rng.choices(b"abc", k=n)) for n in (0, 49, 50, 51, 700)] + [b"z" * 300]
    data, bounds = np.frombuffer(b"".join(texts), np.uint8), np.r_[0, np.cumsum([len(t) for t in texts])]
    want = [low + i for low, text in zip(bounds, texts, strict=False) for i in range(len(text) - 49)]
    anchors = {}
    for at_once in (1 << 20, 64, 7):
        monkeypatch.setattr(byte_passages, "_BYTES_AT_ONCE", at_once)
        found = [(s + i, a) for a, s, n in zip(*runs(data, bounds, 50), strict=True) for i in range(n)]
        assert [at for at, _ in found] == want
        anchors[at_once] = found
    assert anchors[1 << 20] == anchors[64] == anchors[7]


def test_parts_between_buckets_and_shards_stay_few():
    n_bytes = 10 << 30
    buckets = n_bytes // byte_passages.BUCKET_BYTES
    assert buckets * (n_bytes // byte_passages.SHARD_BYTES) < 1_000_000
    assert buckets * (n_bytes // byte_passages.SLICE_BYTES) < 1_000_000


def test_empty_table_and_lengths(table):
    assert remove_repeated_bytes(table([])).count() == 0
    with pytest.raises(ValueError, match="from 28"):
        remove_repeated_bytes(table([]), 9)


@pytest.mark.parametrize("letters", [b"ab", b"a", b"a\0\xff"])
def test_sorted_suffixes_find_the_earliest_holder(letters):
    rng = random.Random(3)
    texts = [bytes(rng.choices(letters, k=rng.randint(9, 20))) for _ in range(200)]
    ids = [rng.randrange(100) for _ in texts]
    first = {}
    for text, i in zip(texts, ids, strict=True):
        for k in range(len(text) - 8):
            first[text[k : k + 9]] = min(first.get(text[k : k + 9], 100), i)
    data = np.frombuffer(b"".join(texts), np.uint8)
    got = earliest_holders(data, np.array([len(t) for t in texts]), np.array(ids), 9)
    start = 0
    for text in texts:
        assert [first[text[k : k + 9]] for k in range(len(text) - 8)] == got[start : start + len(text) - 8].tolist()
        start += len(text)
