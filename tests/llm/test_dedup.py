"""Deduplication operators against brute force, on small rows with odd ones among them."""

import random
import re

import xxhash
from pyspark.sql import functions as F

from tillwise.llm.exact_dedup import drop_exact_copies, exact_copies
from tillwise.llm.groups import beside_group
from tillwise.llm.simhash import fingerprint, near_copies
from tillwise.llm.substring_dedup import _in_blocks, _suspects, remove_repeated_passages

ODD = [(1, None), (2, ""), (3, " \n\t"), (None, "a b"), (None, "a b"), (4, "a  b"), (5, "a b"), (5, "ab")]


def words(rng, n):
    return [rng.choice(["sun", "Moon", "tide", "é", "stone", "x1"]) + str(rng.randrange(40)) for _ in range(n)]


def test_exact_copies_keeps_longest_then_smallest(table):
    long = "anan" + "z y" * 9000
    rows = [*ODD, (7, long), (8, long + " "), (9, long[:-1])]
    got = exact_copies(table(rows)).collect()
    assert len(got) == len(rows)
    keeps = {r["doc_id"]: r["keep_id"] for r in got}
    assert (keeps[1], keeps[2], keeps[3], keeps[4], keeps[7], keeps[8], keeps[9]) == (3, 3, 3, 4, 8, 8, 9)
    assert sorted(r["group_size"] for r in got) == [1, 1, 2, 2, 3, 3, 3, 4, 4, 4, 4]
    assert sum(r["kept"] for r in got) == 5
    assert drop_exact_copies(table(rows)).count() == 5
    assert exact_copies(table([])).count() == 0


def test_colliding_fingerprints_do_not_merge_texts(table):
    rows = [(i, f"text {i % 7}") for i in range(30)]
    got = exact_copies(table(rows), fingerprint=lambda c: F.xxhash64(c) % 2).collect()
    assert {r["doc_id"]: r["keep_id"] for r in got} == {i: i % 7 for i in range(30)}


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "One two  three\nFOUR five one two three"
    w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in text.split()]
    hashes = [xxhash.xxh64_intdigest(" ".join(w[i : i + 3]), 42) for i in range(len(w) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint(text, 3) % 2**64 == want
    assert fingerprint(" ", 3) == 0
    assert fingerprint("Two words", 3) % 2**64 == xxhash.xxh64_intdigest("two words", 42)


def test_near_copies_match_all_pairs(table):
    rng = random.Random(1)
    rows = [(1000, None), (1001, ""), (None, "lonely words here")]
    for group in range(12):
        base = words(rng, 400)
        for copy in range(8):
            text = list(base)
            for _ in range(copy % 4):
                text[rng.randrange(400)] = "changed"
            rows.append((group * 8 + copy, " ".join(text)))
    marks = [(i, fingerprint(t or "", 3) % 2**64) for i, t in rows]
    reached = {i: i for i, _ in marks}
    for _ in rows:  # smallest ids spread along links until nothing changes
        for i, a in marks:
            near = [reached[j] for j, b in marks if (a ^ b).bit_count() <= 2 and reached[j] is not None]
            reached[i] = min(near, default=None)
    got = {r["doc_id"]: r["component_id"] for r in near_copies(table(rows)).collect()}
    assert got == reached
    assert len(set(got.values())) < len(rows) - 20


def test_repeated_passages_match_all_windows(table):
    rng = random.Random(2)
    shared = words(rng, 30)
    rows = [(90, None), (91, ""), (92, "short text"), (None, " ".join(shared)), (93, "again " * 40)]
    for i in range(20):
        cut = rng.randrange(30)
        rows.append((i // 2, " ".join(words(rng, 20) + shared[cut:] + words(rng, 9) + shared[:cut])))
    first = {}
    for i, t in rows:
        w = (t or "").split()
        for k in range(len(w) - 12):
            key = tuple(w[k : k + 13])
            first[key] = min(first.get(key, 1e9), 1e9 if i is None else i)
    want = []
    for i, t in rows:
        w = (t or "").split()
        gone = {k + j for k in range(len(w) - 12) for j in range(13)
                if first[tuple(w[k : k + 13])] < (1e9 if i is None else i)}
        want.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    for block_bytes in (1 << 25, 1000):
        got = [tuple(r) for r in remove_repeated_passages(table(rows), block_bytes=block_bytes).collect()]
        assert sorted(got, key=repr) == sorted(want, key=repr)
    assert remove_repeated_passages(table([])).count() == 0


def test_the_sketch_grows_with_the_texts(table):
    for n_docs in (40, 400):
        rows = [(doc, " ".join(f"{doc}-{word}" for word in range(212))) for doc in range(n_docs)]
        texts, blocks = _in_blocks(table(rows), 1 << 14)
        passing = _suspects(texts, 13, blocks, slice_bits=16).filter("known IS NULL").count()
        assert blocks >= n_docs // 20 and passing < 0.1 * 200 * n_docs


def test_a_large_group_meets_its_row_in_many_parts(spark):
    rows = spark.range(3000).select("id", F.when(F.col("id") < 2000, 0).otherwise(F.col("id")).alias("key"))
    groups = rows.groupBy("key").count()
    got = beside_group(rows, groups, "key", F.col("id"))
    assert got.columns == ["key", "id", "count"] and got.count() == 3000
    assert got.where("key = 0 AND count = 2000").count() == 2000 and got.where("key > 0 AND count = 1").count() == 1000
