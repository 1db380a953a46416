"""Rule-based document quality: fixed rules, then robust outliers per language and source.

Documents that pass the fixed rules are compared with those of their own language and source.
Four transformed statistics of each document form a vector. The minimum covariance determinant
estimate describes the three quarters of a stratum that lie closest together, so junk cannot
shift what counts as usual; documents too far from it by Mahalanobis distance are rejected.
"""

from __future__ import annotations

import math
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.text import SPACE, whole_text, words_of
from tillwise.session import checkpoint_dir

SYMBOLS = "#*$%&|<>"
# Statistics and the least spread each is given, as many texts have no symbols or repeats:
# log words, log word length, square roots of the symbol rate and of the repeated share. With
# REJECTED_TAIL they let each statistic reject alone: in a source without any, from some 7% of
# symbols or 41% of repeated words on.
LEAST_SPREAD = {"length": 0.3, "word_length": 0.06, "symbols": 0.05, "repeats": 0.12}
PAIRS = list(combinations_with_replacement(LEAST_SPREAD, 2))
CORE_SHARE = 0.75
REJECTED_TAIL = 1e-5
# Tasks over which the documents of one stratum are spread when they meet its estimates.
SALTS = 64


def document_statistics(docs: DataFrame) -> DataFrame:
    """doc_id, stratum (language and source), n_words, word_chars, n_symbols, n_dup_lines and
    n_repeat_words of every row; a null text has no words."""
    text = whole_text(F.col("text"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.regexp_replace(line, SPACE, "")) > 0)
    start = docs.select(
        F.col("doc_id").cast("long"),
        F.to_json(F.struct(F.col("lang").cast("string"), F.col("source").cast("string"))).alias("stratum"),
        F.length(F.translate(text, " \t\n\v\f\r", "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.transform(words_of(F.col("text")), lambda word: F.xxhash64(word)).alias("words"),
    )
    last = F.size("words") - 3
    triple = F.transform(
        F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>")),
        lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)),
    )
    counted = start.withColumn("n_words", F.size("words").cast("long")).withColumn("triples", triple)
    # Few texts repeat a window; only theirs are sorted to find which.
    placed = F.array_sort(F.transform("triples", lambda hash, i: F.struct(hash.alias("hash"), i.alias("at"))))
    repeats = F.size(F.array_distinct("triples")) < F.size("triples")
    sorted_ = counted.withColumn("placed", F.when(repeats, placed))
    starts = F.array_sort(F.filter(F.transform("placed", lambda window, i: F.when(
        window["hash"].eqNullSafe(F.get("placed", i - 1)["hash"])
        | window["hash"].eqNullSafe(F.get("placed", i + 1)["hash"]), window["at"],
    )), lambda at: at.isNotNull()))
    # Each window adds its three words, less those that the next one covers too.
    covered = F.aggregate(
        F.transform("starts", lambda at, i: F.least(F.coalesce(F.get("starts", i + 1) - at, F.lit(3)), F.lit(3))),
        F.lit(0), lambda total, words: total + words,
    )
    return sorted_.withColumn("starts", starts).select(
        "doc_id", "stratum", "n_words", "word_chars", "n_symbols", "n_dup_lines",
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
    )


def _tail(x: float) -> float:
    """Share of a chi-square distribution with four degrees of freedom above x."""
    return math.exp(-x / 2) * (1 + x / 2)


def _above(tail: float) -> float:
    """The value that leaves ``tail`` of that distribution above it."""
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if _tail(middle) > tail else (low, middle)
    return high


def quantiles(rows: DataFrame, value: str, step: float, shares: list[float]) -> DataFrame:
    """Quantiles of ``value`` in each stratum, exact to ``step``, as columns q0, q1, ...

    Counts per step combine before the shuffle and don't depend on the order of rows."""
    counts = rows.groupBy("stratum", F.floor(F.col(value) / step).alias("step")).agg(F.count(F.lit(1)).alias("n"))
    line = Window.partitionBy("stratum").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    share = F.sum("n").over(line) / F.sum("n").over(Window.partitionBy("stratum"))
    return counts.withColumn("share", share).groupBy("stratum").agg(*(
        ((F.min(F.when(F.col("share") >= s, F.col("step"))) + 0.5) * step).alias(f"q{i}")
        for i, s in enumerate(shares)
    ))


def _beside(rows: DataFrame, estimates: DataFrame, how: str) -> DataFrame:
    """Join ``rows`` with their stratum's one row of ``estimates``, a large stratum in many tasks."""
    spread = estimates.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return rows.join(spread, ["stratum", "salt"], how)


def _distance(rows: DataFrame, centre: DataFrame, unbounded: tuple[str, ...] = ()) -> DataFrame:
    """Add ``distance``, squared, from the stratum's means and covariances (by Cholesky).

    A statistic named in ``unbounded`` counts as usual wherever it lies above its mean."""
    joined = _beside(rows, centre, "left")
    names, root, solved = list(LEAST_SPREAD), {}, {}
    for i, a in enumerate(names):
        for b in names[: i + 1]:
            j = names.index(b)
            rest = F.col(f"cov_{b}_{a}") - sum((root[a, c] * root[b, c] for c in names[:j]), F.lit(0.0))
            joined = joined.withColumn(f"_r_{a}_{b}", F.sqrt(rest) if a == b else rest / root[b, b])
            root[a, b] = F.col(f"_r_{a}_{b}")
        known = sum((root[a, c] * solved[c] for c in names[:i]), F.lit(0.0))
        off = F.col(a) - F.col(f"mean_{a}")
        off = F.least(off, F.lit(0.0)) if a in unbounded else off
        joined = joined.withColumn(f"_s_{a}", (off - known) / root[a, a])
        solved[a] = F.col(f"_s_{a}")
    return joined.select(*rows.columns, sum((s * s for s in solved.values()), F.lit(0.0)).alias("distance"))


def covariance_core(vectors: DataFrame, rounds: int = 4) -> DataFrame:
    """Means and covariances of the closest CORE_SHARE of each stratum's ``vectors``.

    Starts from medians and quartile ranges, then concentrates: estimate, keep the closest
    vectors, estimate again. Each round lowers the determinant of the covariance."""
    floor = {name: spread**2 for name, spread in LEAST_SPREAD.items()}
    centre = vectors.select("stratum").distinct()
    for name, spread in LEAST_SPREAD.items():
        middle = quantiles(vectors, name, spread / 8, [0.25, 0.5, 0.75])
        variance = ((F.col("q2") - F.col("q0")) / 1.349) ** 2 + floor[name]
        centre = centre.join(
            middle.select("stratum", F.col("q1").alias(f"mean_{name}"), variance.alias(f"cov_{name}_{name}")), "stratum"
        )
    centre = centre.select("*", *(F.lit(0.0).alias(f"cov_{a}_{b}") for a, b in PAIRS if a != b)).checkpoint()
    # The core of a normal cloud is narrower than the cloud, by this factor.
    edge = _above(1 - CORE_SHARE)
    widen = CORE_SHARE / (1 - _tail(edge) - math.exp(-edge / 2) * edge**2 / 8)
    for _ in range(rounds):
        near = _distance(vectors, centre).withColumn("log_distance", F.log1p("distance"))
        limit = quantiles(near, "log_distance", 0.01, [CORE_SHARE])
        core = _beside(near, limit, "inner").filter(F.col("log_distance") <= F.col("q0") + 0.005)
        centre = core.groupBy("stratum").agg(
            *(F.avg(name).alias(f"mean_{name}") for name in LEAST_SPREAD),
            *((F.covar_pop(a, b) * widen + (floor[a] if a == b else 0.0)).alias(f"cov_{a}_{b}") for a, b in PAIRS),
        ).checkpoint()
    return centre


def judge_quality(docs: DataFrame, min_words: int = 50, max_repeated: float = 0.5) -> DataFrame:
    """Apply the fixed rules and the outlier test to ``docs`` (doc_id, text, lang, source).

    Returns one row per row: doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed (fewer than ``min_words`` words, or more than ``max_repeated``
    of them repeated), distance (squared, null if base_failed) and kept. Null and empty texts
    fail the fixed rules. A null language or source is a stratum value of its own; small strata
    lean on LEAST_SPREAD; repeated rows count each; an empty table gives no rows.
    """
    checkpoint_dir(docs.sparkSession)
    words = F.col("n_words")
    failed = (words < min_words) | (F.col("n_repeat_words") > max_repeated * words)
    rows = document_statistics(docs).withColumn("base_failed", failed).select(
        "*", F.log(F.greatest(words, F.lit(1))).alias("length"),
        F.log((F.col("word_chars") + 1) / (words + 1)).alias("word_length"),
        F.sqrt(F.col("n_symbols") / (F.col("word_chars") + 1)).alias("symbols"),
        F.sqrt(F.col("n_repeat_words") / (words + 1)).alias("repeats"),
        (F.monotonically_increasing_id() % SALTS).cast("int").alias("salt"),
    ).checkpoint()
    centre = covariance_core(rows.filter("NOT base_failed").select("stratum", "salt", *LEAST_SPREAD))
    usual = F.coalesce(F.col("distance") <= _above(REJECTED_TAIL), F.lit(True))
    # A book among short notes is no junk, so only missing length counts.
    return _distance(rows, centre, unbounded=("length",)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        F.when(~F.col("base_failed"), F.col("distance")).alias("distance"),
        (~F.col("base_failed") & usual).alias("kept"),
    )
