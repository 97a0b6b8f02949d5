"""Text quality from a small neural network over pooled word vectors.

A text is the mean of its words' random-indexing vectors, and the length of
that mean, which tells how alike the words' surroundings are. A network with
one hidden layer gives the odds of good quality, and one temperature, fitted
on texts that the weights have not seen, turns them into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.llm import word_vectors
from starcast.llm.linear import sigmoid
from starcast.llm.words import find_words, slices

MAX_TRAINING_TEXTS = 6000
"""Labelled texts used for training."""
HIDDEN = 24
_STEPS = 600


class QualityNetwork(NamedTuple):
    vectors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    inner: np.ndarray
    inner_bias: np.ndarray
    outer: np.ndarray
    outer_bias: float
    temperature: float

    def odds(self, features: np.ndarray) -> np.ndarray:
        """Log odds of good quality, before the temperature."""
        hidden = np.tanh((features - self.mean) * self.scale @ self.inner + self.inner_bias)
        return hidden @ self.outer + self.outer_bias


def text_features(column: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """The pooled vector of each text and its length."""
    pooled = word_vectors.pool(find_words(column, lower=False), vectors)
    return np.column_stack([pooled, np.linalg.norm(pooled, axis=1)])


def _fit_layers(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Weights of both layers by Adam on the cross entropy of all rows."""
    rng = np.random.default_rng(7)
    weights = [rng.normal(size=(x.shape[1], HIDDEN)) / x.shape[1] ** 0.5, np.zeros(HIDDEN), rng.normal(size=HIDDEN) / HIDDEN**0.5, np.zeros(1)]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    for t in range(1, _STEPS + 1):
        inner, inner_bias, outer, outer_bias = weights
        hidden = np.tanh(x @ inner + inner_bias)
        miss = (sigmoid(hidden @ outer + outer_bias[0]) - y) / len(y)
        back = np.outer(miss, outer) * (1 - hidden**2)
        gradients = [x.T @ back + 1e-3 * inner, back.sum(axis=0), hidden.T @ miss + 1e-3 * outer, np.array([miss.sum()])]
        for w, (m, v), g in zip(weights, moments, gradients):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= 0.02 * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-8)
    return weights[0], weights[1], weights[2], float(weights[3][0])


def _fit_temperature(odds: np.ndarray, y: np.ndarray) -> float:
    """The temperature with the least cross entropy, by golden-section search over its logarithm.

    Targets are a little off 0 and 1, the more so the fewer the texts, so that
    texts that are all told apart do not make the network certain.
    """
    n_one, n_zero = y.sum(), (1 - y).sum()
    target = np.where(y > 0, (n_one + 1) / (n_one + 2), 1 / (n_zero + 2))

    def loss(log_temperature: float) -> float:
        z = odds / np.exp(log_temperature)
        return float(np.mean(np.logaddexp(0, z) - target * z))

    low, high, ratio = -2.0, 4.0, (5**0.5 - 1) / 2
    for _ in range(40):
        a, b = high - ratio * (high - low), low + ratio * (high - low)
        low, high = (low, b) if loss(a) < loss(b) else (a, high)
    return float(np.exp((low + high) / 2))


def train(labelled: DataFrame, texts: DataFrame) -> QualityNetwork:
    """Learn from rows (id, quality), quality being 0 or 1, about texts (id, text).

    Word vectors come from all texts. The network uses at most
    ``MAX_TRAINING_TEXTS`` labels, the first by a hash of their ids: four fifths
    fit the weights and the rest the temperature. Rows without a label are
    ignored; without labels of both kinds every text gets the same score, that
    of the only label, or 0.5 without any.
    """
    vectors = word_vectors.train(texts)
    chosen = labelled.filter(F.col("quality").isNotNull()).select("id", F.col("quality").alias("label")).orderBy(F.xxhash64("id"), "id").limit(MAX_TRAINING_TEXTS)
    held = texts.sparkSession.sparkContext.broadcast(vectors)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                rows = [r.tobytes() for r in text_features(part.column("text"), held.value)]
                yield pa.RecordBatch.from_pydict({"order": part.column("order"), "label": part.column("label"), "features": pa.array(rows, pa.binary())})

    # At most MAX_TRAINING_TEXTS ids, so the broadcast is bounded.
    source = texts.select("id", "text").join(F.broadcast(chosen), "id").select(F.xxhash64("id").alias("order"), F.col("label").cast("int"), "text")
    rows = source.mapInArrow(run, "order bigint, label int, features binary").toArrow().sort_by("order")
    y = rows["label"].to_numpy().astype(float)
    width = word_vectors.SIZE + 1
    if len(set(y)) < 2:
        sure = 4.0 * (2 * y[0] - 1) if len(y) else 0.0
        return QualityNetwork(vectors, np.zeros(width), np.zeros(width), np.zeros((width, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), sure, 1.0)
    x = np.frombuffer(b"".join(rows["features"].to_pylist())).reshape(len(y), width)
    apart = np.arange(len(y)) % 5 == 0
    mean, scale = x.mean(axis=0), 1 / (x.std(axis=0) + 1e-6)
    network = QualityNetwork(vectors, mean, scale, *_fit_layers((x[~apart] - mean) * scale, y[~apart]), 1.0)
    return network._replace(temperature=_fit_temperature(network.odds(x[apart]), y[apart]))


def score(documents: DataFrame, network: QualityNetwork, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Rows (id, quality) for every document: the probability that its whole text is of good quality.

    A text without words, null included, gets the score of a text whose vector
    is zero. Ids may be null or repeated; other columns are ignored.
    """
    held = documents.sparkSession.sparkContext.broadcast(network)
    id_type = documents.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = held.value
        for batch in batches:
            for part in slices(batch):
                quality = sigmoid(network.odds(text_features(part.column("text"), network.vectors)) / network.temperature)
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(quality)], [id_column, "quality"])

    source = documents.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"))
    return source.mapInArrow(run, f"`{id_column}` {id_type}, quality double")
