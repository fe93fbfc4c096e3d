"""Document quality from random-indexing word vectors and a small neural network.

Every word (or run of signs) falls into one of ``BUCKETS`` buckets with a
random, sparse index vector.  Its word vector adds the index vectors of the
words around it in the training texts.  A document is the mean of its word
vectors, with the length of that mean and the likeness of neighbouring words:
monotonous texts have a long mean, stuttering ones like neighbours.  A
two-layer network turns this into a probability, calibrated by a temperature
fitted on rows the network did not see.

The model is fitted on at most ``SAMPLE_ROWS`` labelled documents, chosen by
a hash of their id; every document is scored on its whole text.

Defined cases: a null text scores like an empty one; labelled rows without
quality or text row are ignored; labels of one class only, or none, give
every document the same score, the smoothed share of good ones.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.session import reliable_checkpoint, ship_library

SAMPLE_ROWS = 12_000
BUCKETS = 8_192
DIMENSIONS = 64
# What describes a document: its mean word vector and two numbers.
FEATURES = DIMENSIONS + 2
WINDOW = 2
ACCEPT_FROM = 0.3
_FIT_TASKS = 8
_HIDDEN = 32
_WORD = re.compile(r"\w+|[^\w\s]+")
_PART_CHARS = 1 << 18


class _Buckets(dict):
    """Word to bucket; forgets everything when it has grown large."""

    def __missing__(self, word: str) -> int:
        if len(self) > 200_000:
            self.clear()
        bucket = self[word] = zlib.crc32(word.encode("utf-8", "surrogatepass")) % BUCKETS
        return bucket


_bucket_of = _Buckets()


def _bucket_runs(text: str) -> Iterator[np.ndarray]:
    """Buckets of the words of ``text``, in runs of bounded length."""
    for at in range(0, len(text), _PART_CHARS):
        yield np.array([_bucket_of[w] for w in _WORD.findall(text, at, at + _PART_CHARS)], np.int64)


def index_vectors() -> np.ndarray:
    """The random index vector of each bucket: a few entries of plus or minus one."""
    draw = np.random.default_rng(20).random((BUCKETS, DIMENSIONS))
    return ((draw < 0.1).astype(np.float32) - (draw > 0.9)).astype(np.float32)


def context_sums(texts: list[str]) -> np.ndarray:
    """For each bucket, the sum of the index vectors around its occurrences."""
    index, sums = index_vectors(), np.zeros((BUCKETS, DIMENSIONS), np.float32)
    for text in texts:
        for ids in _bucket_runs(text):
            for step in range(1, WINDOW + 1):
                np.add.at(sums, ids[step:], index[ids[:-step]])
                np.add.at(sums, ids[:-step], index[ids[step:]])
    return sums


def word_vectors(contexts: np.ndarray) -> np.ndarray:
    def unit(m: np.ndarray) -> np.ndarray:
        return m / np.maximum(np.linalg.norm(m, axis=1, keepdims=True), 1e-9)

    return (unit(index_vectors()) + unit(contexts)).astype(np.float32)


def pooled(text: str, vectors: np.ndarray) -> np.ndarray:
    """The mean word vector of ``text``, its length and the mean likeness of neighbouring words."""
    total, alike, n = np.zeros(DIMENSIONS), 0.0, 0
    for ids in _bucket_runs(text):
        own = vectors[ids]
        total += own.sum(axis=0, dtype=np.float64)
        alike += float(np.einsum("ij,ij->", own[1:], own[:-1]))
        n += len(ids)
    mean = total / max(n, 1)
    return np.append(mean, [np.linalg.norm(mean), alike / max(n, 1)])


@dataclass
class QualityModel:
    """Word vectors, the scaling of the pooled input and the network's weights."""

    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    first: np.ndarray
    second: np.ndarray
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        x = np.column_stack([(x - self.centre) / self.scale, np.ones(len(x))])
        hidden = np.maximum(x @ self.first, 0)
        return np.column_stack([hidden, np.ones(len(x))]) @ self.second

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def train(vectors: np.ndarray, x: np.ndarray, y: np.ndarray, steps: int = 1_500) -> QualityModel:
    """Fit the network by Adam on four fifths of the rows and its temperature on the rest."""
    rng = np.random.default_rng(7)
    width = FEATURES
    model = QualityModel(vectors, np.zeros(width), np.ones(width), np.zeros((width + 1, _HIDDEN)),
                         np.zeros(_HIDDEN + 1))
    if len(set(y.tolist())) < 2:
        share = (y.sum() + 1) / (len(y) + 2)
        model.second[-1] = np.log(share / (1 - share))
        return model
    order = rng.permutation(len(y))
    fit, rest = order[len(y) // 5:], order[:len(y) // 5]
    model.centre, model.scale = x[fit].mean(axis=0), x[fit].std(axis=0) + 1e-6
    model.first = rng.normal(0, (2 / width) ** 0.5, (width + 1, _HIDDEN))
    model.second = rng.normal(0, (1 / _HIDDEN) ** 0.5, _HIDDEN + 1)
    weights = [model.first, model.second]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    for step in range(1, steps + 1):
        rows = rng.choice(fit, min(256, len(fit)))
        inputs = np.column_stack([(x[rows] - model.centre) / model.scale, np.ones(len(rows))])
        hidden = np.maximum(inputs @ model.first, 0)
        outer = np.column_stack([hidden, np.ones(len(rows))])
        error = (1 / (1 + np.exp(-np.clip(outer @ model.second, -30, 30))) - y[rows]) / len(rows)
        inner = np.outer(error, model.second[:-1]) * (hidden > 0)
        gradients = (inputs.T @ inner + 3e-3 * model.first, outer.T @ error + 1e-4 * model.second)
        for w, g, (m, v) in zip(weights, gradients, moments, strict=True):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    if len(rest):
        logits, truth = model.logits(x[rest]), 2 * y[rest] - 1
        losses = {t: np.logaddexp(0, -truth * logits / t).mean() for t in np.geomspace(0.5, 8, 40)}
        model.temperature = float(min(losses, key=losses.get))
    return model


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for testing: about one in five, by a checksum of its id."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from ``labels`` (doc_id, quality 0 or 1) of documents that are not held out."""
    ship_library(docs.sparkSession)
    chosen = (labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id")))
              .select(F.col("doc_id").alias("labelled"), "quality")
              .orderBy(F.xxhash64("labelled"), "labelled", "quality").limit(SAMPLE_ROWS))
    sample = reliable_checkpoint(
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled"))
        .select("doc_id", "text", F.col("quality").cast("double").alias("quality"))
        .repartition(_FIT_TASKS, "doc_id").sortWithinPartitions("doc_id"), "labelled")

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = sum((context_sums(b.column(0).to_pylist()) for b in batches), np.zeros((BUCKETS, DIMENSIONS), np.float32))
        yield pa.RecordBatch.from_arrays([pa.array([sums.tobytes()], pa.binary())], ["sums"])

    parts = sample.select("text").coalesce(_FIT_TASKS).mapInArrow(contexts, "sums binary").collect()
    total = sum((np.frombuffer(r["sums"], np.float32) for r in parts), np.zeros(BUCKETS * DIMENSIONS, np.float32))
    vectors = word_vectors(total.reshape(BUCKETS, DIMENSIONS))
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([pooled(t.as_py(), shared.value) for t in texts], pa.list_(pa.float64()))

    rows = sample.select("doc_id", features("text").alias("x"), "quality").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["x"], r["quality"]))
    return train(vectors, np.array([r["x"] for r in rows]).reshape(len(rows), FEATURES),
                 np.array([r["quality"] for r in rows]))


def quality_score(spark: SparkSession, model: QualityModel, text: Column) -> Column:
    """The probability, from 0 to 1, that a text is of good quality."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        own = shared.value
        return pa.array(own.probability(np.array([pooled(t.as_py() or "", own.vectors) for t in texts])
                                        .reshape(len(texts), FEATURES)))

    return score(text)
