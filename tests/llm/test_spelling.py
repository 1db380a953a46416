"""Spelling variants against a comparison of all pairs of words."""

import random
from collections import Counter

import pytest

from tillwise.llm.spelling import group_spellings, runs_of


def apart(a, b):
    """Whether one inserted, deleted or replaced letter turns one word into the other."""
    if len(a) < len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(b))
    return a != b and a[same + 1 :] == (b[same + 1 :] if len(a) == len(b) else b[same:])


def expected(words, shortest, least, factor):
    counts = {w: n for w, n in Counter(words).items() if w and len(w) >= shortest and n >= least}
    near = {w: [v for v in counts if apart(w, v)] for w in counts}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= factor * counts[w]:
            form[w] = best
    rows = []
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        rows.append((w, form.get(w), root, n, len(near[w]), counts[form[w]] if w in form else None))
    return sorted(rows)


@pytest.mark.parametrize(("letters", "max_grams"), [("ab", 4), ("ab", 1 << 16), ("aéÿz", 50)])
def test_forms_match_all_pairs(spark, letters, max_grams):
    rng = random.Random(letters)
    words = [None, "", "a", "aaaaaaaa" * 300, "aaaaaaaa" * 300, "aaaaaaaa" * 300 + "b", "aaaaaaaa" * 300 + "b"]
    for _ in range(300):
        word = "".join(rng.choices(letters, k=rng.randint(4, 8)))
        words += [word] * rng.choice([1, 1, 2, 3, 9, 40, 300])
    rng.shuffle(words)
    table = spark.createDataFrame([(w, 1) for w in words], "word string, n int")
    got = group_spellings(table, shortest=5, least=2, factor=3, max_grams=max_grams).collect()
    want = expected(words, 5, 2, 3)
    assert sorted(map(tuple, got)) == want
    assert any(row[1] != row[2] for row in want if row[1])  # some chain has two steps


def test_no_words_and_runs_of_odd_texts(spark, table):
    assert group_spellings(spark.createDataFrame([], "word string")).count() == 0
    rows = [(1, None), (2, ""), (3, "École ABCdefÀ x9yz"), (None, "Straße"), (None, "Straße")]
    got = sorted(r["run"] for r in runs_of(table(rows), 3).collect())
    assert got == sorted(["École", "abcdefÀ", "straße", "straße"])
