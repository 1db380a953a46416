"""Document toxicity by gradient-boosted trees over dense features, calibrated.

The features say how much of a text is made of insults, how close they stand to a second
person, and how it shouts, punctuates and disguises words. Common English insults are given;
those of other languages and new ones are learned as word stems from labelled documents. The
features are plain Spark expressions; trees and isotonic calibration are MLlib's.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.labels import labelled_sample
from tillwise.llm.text import WORD, whole_text
from tillwise.session import checkpoint_dir

# Common insults: nouns for people, then words that run someone down.
INSULTS = (
    "idiot", "moron", "loser", "scum", "clown", "trash", "garbage", "fool", "jerk", "imbecile",
    "freak", "pig", "coward", "liar", "bastard", "bitch", "asshole",
)
SLURS_ON_WORTH = (
    "stupid", "dumb", "pathetic", "worthless", "disgusting", "useless", "ugly", "filthy",
    "crazy", "retarded", "hateful", "shit", "fuck", "fucking", "damn",
)
YOU = (
    "you", "your", "yours", "yourself", "du", "dich", "dir", "dein", "tu", "te", "toi", "ton",
    "vous", "usted", "ustedes",
)
FEATURES = [
    "insults", "slurs", "stems", "aimed", "capitals", "marks", "disguised", "n_words", "insult_count"
]


def learn_stems(sample: DataFrame) -> list[str]:
    """All beginnings of words (3 to 8 letters) that at least four labelled toxic texts hold and
    others almost never do, from the bounded ``sample`` (``text``, ``label``). Each language's
    insults count on their own evidence, however many other languages have.

    Near copies would pass their every rare word off as an insult, so of the texts that share
    the least hash of their long words only one counts."""
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{3,}"), F.lit(0)))
    hashes = F.transform(F.filter("words", lambda w: F.length(w) > 7), lambda w: F.xxhash64(w))
    texts = (
        sample.select("label", words.alias("words"))
        .withColumn("copy_of", F.coalesce(F.array_min(hashes), F.xxhash64("words")))
        .dropDuplicates(["copy_of", "label"])
    )
    stems = F.array(*(F.substring("word", 1, size) for size in range(3, 9)))
    counted = (
        texts.withColumn("text_id", F.monotonically_increasing_id())
        .select("text_id", "label", F.explode("words").alias("word"))
        .select("text_id", "label", F.explode(stems).alias("stem")).distinct()
        .groupBy("stem").agg(F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("texts"))
        .filter("toxic >= 4 AND toxic >= 0.9 * texts")
        .orderBy(F.desc("toxic"), F.length("stem").desc(), "stem")
    )
    chosen: list[str] = []
    for row in counted.collect():
        stem = row["stem"]
        if not any(c.startswith(stem) or stem.startswith(c) for c in chosen):
            chosen.append(stem)
    return sorted(chosen)


def features(text: Column, stems: list[str]) -> dict[str, Column]:
    """Rates per word of each pattern, the number of words and that of insults."""
    lower, known = F.lower(text), INSULTS + SLURS_ON_WORTH

    def count(where: Column, pattern: str) -> Column:
        return F.regexp_count(where, F.lit(pattern))

    def starting(words: list[str] | tuple[str, ...]) -> str:
        """Any of the words, where a word starts; its first letter is looked at first."""
        return rf"(?=[{''.join(sorted({w[0] for w in words}))}])(?<!\p{{L}})(?:{'|'.join(words)})"

    every = sorted({*known, *stems})
    total = count(lower, starting(every))

    def if_any(pattern: str) -> Column:
        """One pass finds the few texts with an insult; only they are looked at further."""
        return F.when(total > 0, count(lower, pattern)).otherwise(0)

    counts = {
        "insults": if_any(starting(INSULTS) + r"s?\b"),
        "slurs": if_any(starting(SLURS_ON_WORTH) + r"\b"),
        "stems": if_any(starting(stems)) if stems else F.lit(0),
        "aimed": if_any(starting(YOU) + r"\b(?: +[^ ]+){0,4}? +" + f"(?:{'|'.join(every)})"),
        "capitals": count(text, r"\b[A-Z]{3,}\b"),
        "marks": F.length(text) - F.length(F.translate(text, "!?", "")),
        "disguised": count(text, r"(?<=[A-Za-z])[@$*013457]{1,9}[A-Za-z]"),
    }
    words = F.greatest(count(text, WORD), F.lit(1))
    rates = {name: found / words for name, found in counts.items()}
    return rates | {"n_words": F.log(words), "insult_count": total.cast("double")}


@dataclass
class ToxicityModel:
    """Learned word stems, boosted trees over the features, and the calibration of scores."""

    stems: list[str]
    trees: GBTClassificationModel
    calibration: IsotonicRegressionModel


def _assembled(docs: DataFrame, stems: list[str], *keep: str) -> DataFrame:
    rows = docs.withColumn("text", whole_text(F.col("text"))).select(*keep, *(
        column.alias(name) for name, column in features(F.col("text"), stems).items()
    ))
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows).select(*keep, "features")


def _raw(trees: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    return trees.transform(rows).withColumn("raw", vector_to_array("probability")[1])


def train_toxicity(docs: DataFrame, labels: DataFrame, rows: int = 6000, seed: int = 0) -> ToxicityModel | None:
    """Fit on at most ``rows`` labelled documents (``labels``: doc_id, toxic).

    Two thirds grow the trees, the rest calibrates them. None if either part lacks one kind."""
    checkpoint_dir(docs.sparkSession)
    sample = labelled_sample(docs, labels, "toxic", rows, seed).withColumn(
        "part", (F.pmod(F.xxhash64("text"), F.lit(3)) == 0).cast("int")
    ).checkpoint()
    stems = learn_stems(sample.filter("part = 0"))
    sample = _assembled(sample, stems, "label", "part").checkpoint()
    if sample.select("part", "label").distinct().count() < 4:
        return None
    trees = GBTClassifier(
        featuresCol="features", labelCol="label", maxIter=10, maxDepth=3, seed=seed
    ).fit(sample.filter("part = 0"))
    held = _raw(trees, sample.filter("part = 1")).select("raw", F.col("label").cast("double"))
    calibration = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="score").fit(held)
    return ToxicityModel(stems, trees, calibration)


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """doc_id and score, the probability that a text is toxic, for every row of ``docs``.

    Every text is read whole. Null and empty texts have no insults and are scored as such;
    repeated rows get equal scores; without a model every score is 0.0; an empty table gives no
    rows; other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    if model is None:
        return rows.select("doc_id", F.lit(0.0).alias("score"))
    raw = _raw(model.trees, _assembled(rows, model.stems, "doc_id")).select("doc_id", "raw")
    scored = model.calibration.transform(raw)
    return scored.select("doc_id", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "score")).alias("score"))
