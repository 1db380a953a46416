"""Token alignment against a plain walk over both token lists."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tillwise.llm.alignment import align_tokens, path_cuts, shared_ends
from tillwise.llm.tokens import byte_alphabet

TEXTS = [
    None, "", " ", "\n", "plain words, plain words", "it's  two   blanks \n\n\n and\ttabs\r\n", "\n first line\nsecond",
    "a▁b is not spelt", "étude café 　 你好 \U0001f600\U0001f600", "x" * 300 + " " + "=" * 500,
    "<|endoftext|> <s> </s>", "1234567 3.14", "plain words, plain words", "trailing ", "  nbsp  end", "\0 nul",
]


@pytest.fixture(scope="module")
def paths(tokenizers):
    return [os.path.join(tokenizers, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def groups(text, first, second, byte_of):
    """Groups of one text as lists of (A ids, B ids), token by token."""
    whole = (" " + text).encode()
    encoded = first.encode(" " + text, add_special_tokens=False)
    a = [(i, bytes(byte_of[c] for c in first.id_to_token(i))) for i in encoded.ids]
    b = []
    for i in second.encode(text):
        piece = second.id_to_piece(i)
        b.append((i, bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()))
    if not text or any(b"".join(t for _, t in side) != whole for side in (a, b)):
        return []
    found, at_a, at_b, now = [], 0, 0, ([], [])
    while a or b:
        if at_a <= at_b:
            i, token = a.pop(0)
            at_a += len(token)
            now[0].append(i)
        else:
            i, token = b.pop(0)
            at_b += len(token)
            now[1].append(i)
        if at_a == at_b:
            found.append(now)
            now = ([], [])
    return found


@pytest.mark.parametrize("max_common", [1 << 20, 40, 0])
def test_alignment_matches_a_plain_walk(table, paths, max_common):
    first, second = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    first.encode_special_tokens = True
    byte_of = {c: b for b, c in byte_alphabet().items()}
    every = [groups(t or "", first, second, byte_of) for t in TEXTS]
    links = [Counter((a, b) for g in doc for a in g[0] for b in g[1]) for doc in every]
    held = Counter(link for doc in links for link in doc)
    most = {}
    for (a, _), n in held.items():
        most[a] = max(most.get(a, 0), n)
    want = []
    for i, (doc, mine) in enumerate(zip(every, links, strict=True)):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in doc)
        want.append((
            i, sum(len(a) for a, _ in doc), sum(len(b) for _, b in doc), len(doc), sum(mine.values()),
            sum(n for link, n in mine.items() if held[link] == most[link[0]]),
            sum(n * held[link] for link, n in mine.items()),
            hashlib.sha256(text.encode()).hexdigest() if doc else "",
        ))
    got = align_tokens(table(list(enumerate(TEXTS))), *paths, max_common=max_common)
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert sorted(map(tuple, got.collect())) == want


def test_empty_table_and_null_ids(table, paths):
    assert align_tokens(table([]), *paths).count() == 0
    rows = align_tokens(table([(None, "a word"), (None, "a word")]), *paths).collect()
    assert [(r["doc_id"], r["count_sum"]) for r in rows] == [(None, 2 * r["n_links"]) for r in rows]


def test_pieces_of_the_merge_path_are_equal_and_lose_no_group():
    rng = np.random.default_rng(1)
    for size in (1, 5, 400):
        a = np.unique(rng.integers(1, 1000, size))
        b = np.unique(np.r_[rng.integers(1, 1000, size), a[-1]])
        a = np.unique(np.r_[a, b[-1]])
        for piece in (1, 2, 7, 5000):
            cuts = path_cuts(a, b, piece)
            work = np.diff(cuts[0]) + np.diff(cuts[1])
            assert (work[:-1] == piece).all() and work.sum() == len(a) + len(b)
            ends_a, ends_b = shared_ends(a, b, piece)
            assert a[ends_a - 1].tolist() == b[ends_b - 1].tolist() == np.intersect1d(a, b).tolist()
