import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tillwise.llm.packing import pack_documents, pack_lengths, packed_rows
from tillwise.llm.text import ROWS_AT_ONCE
from tillwise.llm.token_counts import count_tokens
from tillwise.llm.tokens import WordIds

TEXTS = [
    None, "", "  ", "It's DON'T 12 ٣٤!!", "a<|endoftext|>b", "é É Å ﬁ İstanbul ΣΑΣ", "x\x1cy\x85z q \x00",
    "👩‍👩‍👧 tab\t\tnew\n\n line", "word " * 3000,
    "a\u00a0 b", "a \u00a0 b", "a\u3000", "\u2003", "\u2003!\u2003 \u3000x\u00a0\u00a0 9\u2028",
]


def test_packing_round_trip(table, tokenizers):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    want = {i: library.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(TEXTS)}
    docs, places = defaultdict(list), defaultdict(list)
    for r in pack_documents(table(list(enumerate(TEXTS))), path, capacity=256).collect():
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert r["length"] == len(ids) <= 256
        docs[r["doc_id"]].append((r["piece"], r["start"], ids))
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, pieces in docs.items():
        assert sum((ids for _, _, ids in sorted(pieces)), []) == want[i]
        assert [start for _, start, _ in sorted(pieces)] == [256 * k for k in range(len(pieces))]
    assert len(docs) == len(TEXTS)
    for parts in places.values():
        ends = 0
        for offset, length in sorted(parts):
            assert offset == ends
            ends += length
        assert ends <= 256


def test_packing_wastes_at_most_one_sequence():
    lengths = np.random.default_rng(0).integers(1, 700, 4000)
    sequences = len(np.unique(pack_lengths(lengths, 1024)))
    assert sequences <= -(-lengths.sum() // 1024) + 1


def test_copies_are_packed_into_different_sequences(table, tokenizers):
    rows = [(i, f"text {i} " + "word " * (i * 7 % 90)) for i in range(60)] + [(99, "long " * 700)]
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    packed = pack_documents(table(rows * 3), path, capacity=256, copies_apart=True).collect()
    assert len({(r["sequence_id"], r["doc_id"], r["piece"]) for r in packed}) == len(packed)
    filled = {}
    for r in packed:
        filled[r["sequence_id"]] = filled.get(r["sequence_id"], 0) + r["length"]
    assert max(filled.values()) <= 256


def test_a_window_leaves_in_small_batches():
    n = 2 * ROWS_AT_ONCE + 5
    window = [(i, 0, 0, 1, b"\1\0\0\0") for i in range(n)]
    batches = list(packed_rows(window, np.arange(n), np.zeros(n, np.int64)))
    assert [b.num_rows for b in batches] == [ROWS_AT_ONCE, ROWS_AT_ONCE, 5]
    assert [i for b in batches for i in b["doc_id"].to_pylist()] == list(range(n))


def test_other_vocabularies_are_refused(tokenizers):
    with pytest.raises(ValueError):
        WordIds(os.path.join(tokenizers, "byte_bpe_50k.json"))


def test_token_counts_equal_the_library(table, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    got = {r["doc_id"]: r for r in count_tokens(table(list(enumerate(TEXTS))), path).collect()}
    for i, text in enumerate(TEXTS):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (got[i]["n_tokens"], got[i]["n_bytes"]) == (n, len((text or "").encode()))
        assert got[i]["over_limit"] == (n > 1024)
