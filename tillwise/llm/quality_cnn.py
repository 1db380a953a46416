"""Document quality by a small byte-level convolutional network in numpy.

Each byte becomes a short learned vector. Learned filters look at chunks of 32 bytes that
overlap by half and cover the whole document; the strongest answer of each filter anywhere in
the text is kept, and a logistic unit combines the answers into one probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.llm.labels import labelled_sample
from tillwise.llm.text import few_at_once, whole_text

STRIDE, DEPTH, FILTERS = 16, 6, 24
_BYTES_AT_ONCE = 1 << 20


@dataclass
class ByteNet:
    """The weights: byte vectors, filters over two strides, and the final logistic unit."""

    letters: np.ndarray  # 256 x DEPTH
    filters: np.ndarray  # 2 STRIDE DEPTH x FILTERS
    bias: np.ndarray
    out: np.ndarray  # FILTERS
    out_bias: np.ndarray  # 1

    @classmethod
    def fresh(cls, seed: int) -> ByteNet:
        draw = np.random.default_rng(seed).normal
        shapes = ((256, DEPTH), (2 * STRIDE * DEPTH, FILTERS), FILTERS, FILTERS, 1)
        scales = (0.5, 0.1, 0.0, 0.1, 0.0)
        return cls(*(draw(0, s, shape).astype(np.float32) for s, shape in zip(scales, shapes, strict=True)))

    def strongest(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's strongest answer and the chunk that gave it; long texts are read part by part."""
        answers, chunks = self._strongest_of(text[: _BYTES_AT_ONCE + STRIDE])
        for start in range(_BYTES_AT_ONCE, len(text) - STRIDE, _BYTES_AT_ONCE):
            more, seen = self._strongest_of(text[start : start + _BYTES_AT_ONCE + STRIDE])
            chunks = np.where((more > answers)[:, None], seen, chunks)
            answers = np.maximum(answers, more)
        return answers, chunks

    def _strongest_of(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        size = max(2, -(-len(text) // STRIDE))
        data = np.frombuffer(text.ljust(size * STRIDE, b"\0"), np.uint8)
        strides = self.letters[data].reshape(size, -1)
        half = STRIDE * DEPTH
        answers = strides[:-1] @ self.filters[:half] + strides[1:] @ self.filters[half:]
        best = answers.argmax(0)
        return answers[best, np.arange(FILTERS)] + self.bias, data[best[:, None] * STRIDE + np.arange(2 * STRIDE)]

    def probability(self, text: bytes) -> float:
        """Probability that the text is good."""
        return float(_logistic(np.tanh(self.strongest(text)[0]) @ self.out + self.out_bias[0]))


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(texts: list[bytes], labels: np.ndarray, passes: int = 12, seed: int = 0) -> ByteNet:
    """Train by Adam on the log loss; each pass sees every text whole, in a new order."""
    net, rng = ByteNet.fresh(seed), np.random.default_rng(seed)
    names = [field.name for field in fields(net)]
    mean, square = ({n: np.zeros_like(getattr(net, n)) for n in names} for _ in range(2))
    step = 0
    for turn in range(passes):
        for batch in np.array_split(rng.permutation(len(texts)), max(1, len(texts) // 32)):
            slope = {n: np.zeros_like(getattr(net, n)) for n in names}
            for i in batch:
                answer, seen = net.strongest(texts[i])
                pooled = np.tanh(answer)
                error = _logistic(pooled @ net.out + net.out_bias[0]) - labels[i]
                slope["out"] += error * pooled
                slope["out_bias"] += error
                back = error * net.out * (1 - pooled**2)
                slope["bias"] += back
                # Only the chunk that gave the strongest answer learns.
                slope["filters"] += (net.letters[seen].reshape(FILTERS, -1) * back[:, None]).T
                np.add.at(slope["letters"], seen, net.filters.T.reshape(FILTERS, -1, DEPTH) * back[:, None, None])
            step += 1
            rate = 0.01 * (1 - turn / passes) + 0.001
            for n in names:
                grad = slope[n] / len(batch)
                mean[n] += 0.1 * (grad - mean[n])
                square[n] += 0.001 * (grad**2 - square[n])
                change = mean[n] / (1 - 0.9**step) / (np.sqrt(square[n] / (1 - 0.999**step)) + 1e-8)
                setattr(net, n, (getattr(net, n) - rate * change).astype(np.float32))
    return net


def train_quality(docs: DataFrame, labels: DataFrame, rows: int = 3000, seed: int = 0,
                  max_bytes: int = 256 << 20) -> ByteNet | None:
    """Fit the network on at most ``rows`` labelled documents (``labels``: doc_id, quality).

    Their texts are held in the driver's memory, so the longest are left out where all together
    exceed ``max_bytes``. None if the sample doesn't hold both kinds."""
    drawn = labelled_sample(docs, labels, "quality", rows, seed).withColumn("bytes", F.octet_length("text")).persist()
    try:
        sizes = sorted(row["bytes"] for row in drawn.select("bytes").collect())
        fitting = [size for size, total in zip(sizes, accumulate(sizes), strict=True) if total <= max_bytes]
        # Texts as long as the first one that doesn't fit go together, whatever their order.
        limit = sizes[len(fitting)] if len(fitting) < len(sizes) else float("inf")
        sample = drawn.where(F.col("bytes") < limit).orderBy(F.xxhash64("text")).collect()
    finally:
        drawn.unpersist()
    marks = np.array([row["label"] for row in sample], np.float32)
    if len(set(marks.tolist())) < 2:
        return None
    return fit([row["text"].encode() for row in sample], marks, seed=seed)


def score_quality(docs: DataFrame, net: ByteNet | None, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of ``docs`` and score, the probability that the text is good.

    Every text is read whole. Null and empty texts are scored as empty ones; repeated rows get
    equal scores; without a network every score is 0.5; an empty table gives no rows; other
    columns are ignored, and an old column of the name score gives way.
    """
    kept = [name for name in keep if name != "score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(map(few_at_once, batches)):
            scores = [net.probability(text.as_py().encode()) if net else 0.5 for text in batch.column(0)]
            yield pa.record_batch([*batch.columns[1:], pa.array(scores, pa.float64())], names=[*kept, "score"])

    rows = docs.select(whole_text(F.col("text")).alias("_text"), *kept)
    schema = T.StructType([*rows.schema.fields[1:], T.StructField("score", T.DoubleType())])
    return rows.mapInArrow(score, schema)
