"""Text quality: plain counts, fixed rules and a calibrated n-gram classifier.

The classifier is a logistic regression on hashed words and hashed character
triples, taken as shares of the text, so texts of any length compare.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.llm.linear import fit_calibration, fit_logistic, sigmoid
from starcast.llm.words import Words, find_words, mix, slices, text_bytes, windows

BUCKETS = 2048
"""Hash buckets for words, and as many for character triples."""
MAX_TRAINING_TEXTS = 4000
"""Labelled texts used for training."""
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_QUALITY = 0.5
_SYMBOLS = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])
_BLANK = " \t\n\r\x0b\x0c"


class QualityModel(NamedTuple):
    word_weights: np.ndarray
    triple_weights: np.ndarray
    intercept: float
    slope: float
    offset: float


def _buckets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each word and of each byte triple."""
    data = words.data.astype(np.uint32)
    triples = (data[:-2] * np.uint32(0x01000193) ^ data[1:-1]) * np.uint32(0x9E3779B1) ^ data[2:] * np.uint32(0x85EBCA6B)
    return (words.hashes % np.uint64(BUCKETS)).astype(np.int64), (triples * np.uint32(0x9E3779B1) >> np.uint32(21)).astype(np.int64)


def _means(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Mean of a run of values for each text, 0 for an empty run."""
    total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    last = np.maximum(first, last)
    return (total[last] - total[first]) / np.maximum(1, last - first)


def train(labelled: DataFrame, texts: DataFrame | None = None) -> QualityModel:
    """Learn from rows (id, text, quality) with quality 0 or 1; at most ``MAX_TRAINING_TEXTS``, the first by a hash of their ids.

    Two thirds fit the weights and the rest the calibration. Rows without a
    label are ignored; without rows of both classes the model scores all alike.
    ``texts`` may name the table (id, text) to read the chosen texts from, so
    that only ids are shuffled where ``labelled`` is a join.
    """
    chosen = labelled.filter(F.col("quality").isNotNull()).select("id", F.col("quality").alias("label")).orderBy(F.xxhash64("id"), "id").limit(MAX_TRAINING_TEXTS)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                rows = []
                for i in range(len(part)):
                    words = find_words(part.column("text").slice(i, 1), lower=False)
                    a, b = _buckets(words)
                    counts = [np.bincount(x, minlength=BUCKETS) / max(1, len(x)) for x in (a, b)]
                    rows.append(np.concatenate(counts).astype(np.float32).tobytes())
                yield pa.RecordBatch.from_pydict({"label": part.column("label"), "vector": pa.array(rows, pa.binary())})

    rows = (labelled if texts is None else texts).select("id", "text").join(F.broadcast(chosen), "id").select(F.col("label").cast("int"), "text").mapInArrow(vectors, "label int, vector binary").toArrow()
    y = np.array(rows["label"].to_pylist(), float)
    if len(set(y)) < 2:
        return QualityModel(np.zeros(BUCKETS), np.zeros(BUCKETS), 0.0, 0.0, 2.0 if len(y) and y[0] else 0.0)
    x = np.frombuffer(b"".join(rows["vector"].to_pylist()), np.float32).reshape(len(y), -1)
    order = np.argsort(x @ np.random.default_rng(5).normal(size=x.shape[1]).astype(np.float32), kind="stable")
    x, y = x[order], y[order]
    fold = np.arange(len(y)) % 3 == 0
    scale = 1 / (x.std(0) + 1e-3)
    weights, intercept = fit_logistic(x[~fold] * scale, y[~fold], penalty=1e-2, steps=250, balanced=True)
    weights = weights * scale
    slope, offset = fit_calibration(x[fold] @ weights + intercept, y[fold]) if len(set(y[fold])) == 2 else (1.0, 0.0)
    return QualityModel(weights[:BUCKETS], weights[BUCKETS:], intercept, slope, offset)


def _repeated_words(words: Words) -> np.ndarray:
    """Words of each text that lie in a three-word window found at least twice in it."""
    owner = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    covered = np.zeros(len(owner), np.int64)
    if len(owner) > 2:
        keys = mix(windows(words.hashes, 3) + owner[2:].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        inside = np.flatnonzero(owner[2:] == owner[:-2])
        _, back, counts = np.unique(keys[inside], return_inverse=True, return_counts=True)
        again = inside[counts[back] > 1]
        for k in range(3):
            covered[again + k] = 1
    return words.per_text(covered)


def _repeated_lines(text: str | None) -> int:
    seen, again = set(), 0
    for line in (text or "").split("\n"):
        if line in seen:
            again += 1
        elif line.strip(_BLANK):
            seen.add(line)
    return again


def assess(documents: DataFrame, model: QualityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Counts, rule verdict and quality of each whole text, one row per input row.

    ``base_failed``: fewer than 50 words, or over half of them in repeated
    three-word windows. ``kept``: not failed, and quality of 0.5 or more.
    A null text counts as empty, which fails. Ids may be null or repeated.
    """
    held = documents.sparkSession.sparkContext.broadcast(model)
    id_type = documents.schema[id_column].dataType.simpleString()
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    schema = f"`{id_column}` {id_type}, {' bigint, '.join(counts)} bigint, base_failed boolean, quality double, kept boolean"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = held.value
        for batch in batches:
            for part in slices(batch):
                column = part.column("text")
                words = find_words(column, lower=False)
                _, offsets = text_bytes(column, lower=False)
                letters = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
                symbols = np.concatenate([[0], np.cumsum(_SYMBOLS[words.data])])
                n_words = np.diff(words.first)
                repeated = _repeated_words(words)
                by_word, by_triple = _buckets(words)
                margin = _means(model.word_weights[by_word], words.first[:-1], words.first[1:]) + model.intercept
                if len(by_triple):
                    margin = margin + _means(model.triple_weights[by_triple], np.minimum(offsets[:-1], len(by_triple)), np.minimum(offsets[1:] - 2, len(by_triple)))
                quality = sigmoid(model.slope * margin + model.offset)
                failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words)
                values = [n_words, words.per_text(letters[words.ends] - letters[words.starts]), symbols[offsets[1:]] - symbols[offsets[:-1]], np.array([_repeated_lines(t) for t in column.to_pylist()]), repeated]
                arrays = [part.column("id"), *(pa.array(v, pa.int64()) for v in values), pa.array(failed), pa.array(quality), pa.array(~failed & (quality >= MIN_QUALITY))]
                yield pa.RecordBatch.from_arrays(arrays, [id_column, *counts, "base_failed", "quality", "kept"])

    return documents.select(documents[id_column].alias("id"), documents[text_column].alias("text")).mapInArrow(run, schema)
