"""Grouping words with their spelling variants: words one letter apart.

Words are indexed by grams of variable length. A gram is as long as it stays frequent, so common
beginnings don't fill the index with the same short grams. From each letter of a word its longest
known gram starts. A gram depends on its own letters and the one after them, which bounds the
grams that one inserted, deleted or replaced letter can affect: all others keep their distance
from the start of the word, or from its end.

So for every place of a word the lists of all unaffected grams are merged at once, by a sum of
their hashes. Words one letter apart meet at the first place where they differ. There the letters
themselves are compared, and only counts and the best partner leave the group, never pairs.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tillwise.llm.text import whole_text
from tillwise.session import checkpoint_dir, scratch_path

# A maximal run of Latin letters.
RUN = r"[A-Za-zÀ-ÿ]+"
SHORTEST_GRAM, LONGEST_GRAM = 2, 5
# A longer gram is known if it starts at one in so many letters or more: of each length, the
# dictionary that all tasks get has no more entries than this.
MAX_GRAMS = 1 << 16
_GRAMS_AT_ONCE = 1_000_000
_REPLACED, _INSERTED = 0, 1


def runs_of(docs: DataFrame, shortest: int = 1) -> DataFrame:
    """One row (``doc_id``, ``run``) per maximal run of at least ``shortest`` Latin letters in the
    whole texts, A to Z in lower case. Null texts have none."""
    pattern = RUN.removesuffix("+") + f"{{{shortest},}}"
    run = F.explode(F.regexp_extract_all(whole_text(F.col("text")), F.lit(pattern), F.lit(0)))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return docs.select("doc_id", run.alias("run")).withColumn("run", F.translate("run", upper, upper.lower()))


def frequent_grams(words: DataFrame, most: int = MAX_GRAMS) -> set[str]:
    """Grams of over ``SHORTEST_GRAM`` letters that start at one in ``most`` letters of the words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for word in batch.column(0).to_pylist():
                for size in range(SHORTEST_GRAM + 1, LONGEST_GRAM + 1):
                    counts.update([word[i : i + size] for i in range(len(word) - size + 1)])
                if len(counts) > _GRAMS_AT_ONCE:
                    yield pa.record_batch([pa.array(counts), pa.array(counts.values())], names=["gram", "n"])
                    counts.clear()
        yield pa.record_batch(
            [pa.array(counts, pa.string()), pa.array(counts.values(), pa.int64())], names=["gram", "n"]
        )

    letters = words.agg(F.sum(F.length("word"))).first()[0] or 0
    grams = words.select("word").mapInArrow(count, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    return {row["gram"] for row in grams.filter(F.col("n") * most >= letters).select("gram").collect()}


def places(word: str, known: set[str]) -> list[tuple[int, int, int]]:
    """For each place of a word (key, place, kind): the merged grams that a letter replaced or
    deleted there, or inserted before it, leaves as they are."""
    length = len(word)
    ended, right = [0] * (length + 1), [0] * (length + 1)
    for start in range(length - 1, -1, -1):
        end = min(start + SHORTEST_GRAM, length)
        while end < length and end - start < LONGEST_GRAM and word[start : end + 1] in known:
            end += 1
        gram = xxh3_64_intdigest(word[start:end].encode())
        ended[end] += gram * (2 * start + 1)
        right[start] = right[start + 1] + gram * (2 * (length - start) + 1)
    # Grams that end, with the letter after them, before each place.
    left = [0, *accumulate(ended[:-1])]
    keys = []
    for kind in (_REPLACED, _INSERTED):
        for place in range(length + kind):
            merged = (left[place], right[place + 1 - kind], place, length - 1 + kind)
            key = sum(part * factor for part, factor in zip(merged, _MIX, strict=True))
            keys.append((((key ^ key >> 31) & _MASK) - _HALF, place, kind))
    return keys


_MIX = (0x9E3779B97F4A7C15, 0xD1B54A32D192ED03, 0x8CB92BA72F3D8DD7, 0xD6E8FEB86659FD93)
_MASK, _HALF = (1 << 64) - 1, 1 << 63


def _best(partners: list[tuple[int, str]]) -> list[tuple[int, str]]:
    """The two most frequent of (minus n, word), so that each word finds one besides itself."""
    return sorted(partners)[:2]


def near_in_group(entries: list[tuple[str, int, int, int]]) -> Iterator[tuple[str, int, int, str]]:
    """Words of a group (word, n, place, kind) with near ones: word, their number, the best's n and word.

    Only partners that first differ at the group's place count, so each pair counts in one group.
    """
    alike = defaultdict(lambda: ([], []))
    for word, n, place, kind in entries:
        rest = word if kind == _INSERTED else word[:place] + word[place + 1 :]
        alike[rest, place][kind].append((-n, word))
    for (_, place), (longer, shorter) in alike.items():
        # Words that are equal but for their letter at this place.
        if len(longer) > 1:
            best = _best(longer)
            for one in longer:
                n, word = best[best[0] == one]
                yield one[1], len(longer) - 1, -n, word
        # The word without that letter; a repeated letter counts at the end of its run alone.
        for short in shorter:
            apart = [one for one in longer if one[1][place] != short[1][place : place + 1]]
            for one in apart:
                yield one[1], 1, -short[0], short[1]
            if apart:
                n, word = min(apart)
                yield short[1], len(apart), -n, word


def near_words(words: DataFrame, known: set[str]) -> DataFrame:
    """Per word (``word``, ``n``) that has any: ``n_near``, the number of words one letter apart,
    and ``best``, the most frequent of them (its minus n and word)."""
    shared = words.sparkSession.sparkContext.broadcast(known)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = shared.value
        for batch in batches:
            rows = [
                (key, word, n, place, kind)
                for word, n in zip(*(c.to_pylist() for c in batch.columns), strict=True)
                for key, place, kind in places(word, grams)
            ]
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.int32(), pa.int32())
            yield pa.record_batch(
                [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                names=["key", "word", "n", "place", "kind"],
            )

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, group, found = None, [], []

        def packed() -> pa.RecordBatch:
            kinds = (pa.string(), pa.int64(), pa.int64(), pa.string())
            columns = zip(*found, strict=True) if found else [[]] * 4
            return pa.record_batch(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                names=["word", "near", "best_n", "best"],
            )

        for batch in batches:
            for key, *entry in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if key != now:
                    if len(group) > 1:
                        found.extend(near_in_group(group))
                    now, group = key, []
                group.append(entry)
            yield packed()
            found = []
        found.extend(near_in_group(group))
        yield packed()

    keys = words.select("word", "n").mapInArrow(index, "key long, word string, n long, place int, kind int")
    found = keys.repartition("key").sortWithinPartitions("key").mapInArrow(
        match, "word string, near long, best_n long, best string"
    )
    best = F.min(F.struct((-F.col("best_n")).alias("minus_n"), "best"))
    return found.groupBy("word").agg(F.sum("near").alias("n_near"), best.alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """The last word that forms lead to from each ``word`` with a ``form``. A form is many times as
    frequent as its word, so chains are short, and each round doubles the steps taken."""
    checkpoint_dir(forms.sparkSession)
    steps = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        taken = steps.join(further, "root", "left").checkpoint()
        if not taken.filter("next IS NOT NULL").limit(1).count():
            return steps
        steps = taken.select("word", F.coalesce("next", "root").alias("root"))


def group_spellings(occurrences: DataFrame, shortest: int = 7, least: int = 2, factor: int = 10,
                    max_grams: int = MAX_GRAMS) -> DataFrame:
    """Lead rare words to a frequent one that differs by one inserted, deleted or replaced letter.

    ``occurrences`` has one row per occurrence of a ``word``. Words of fewer than ``shortest``
    letters or ``least`` occurrences are left out. A word's form is the most frequent of its near
    words (ties: the first in code-point order), if that has ``factor`` times its occurrences.
    Returns, per word: word, form (or null), root (where forms lead to in the end; the word itself
    without a form), n, n_near and form_n (or null). Null words are left out; an empty table gives
    no rows; other columns are ignored.
    """
    spark = occurrences.sparkSession
    path, linked = scratch_path(spark, "words"), scratch_path(spark, "forms")
    counted = occurrences.filter(F.length("word") >= shortest).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    counted.filter(F.col("n") >= least).write.parquet(path)
    words = spark.read.parquet(path)
    near = near_words(words, frequent_grams(words, max_grams))
    form_n = -F.col("best.minus_n")
    follows = form_n >= F.col("n") * factor
    words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(follows, F.col("best.best")).alias("form"), F.when(follows, form_n).alias("form_n"),
    ).write.parquet(linked)
    forms = spark.read.parquet(linked)
    return forms.join(_roots(forms.filter("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
