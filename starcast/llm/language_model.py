"""A hashed maximum-entropy language model with class-factored softmax.

The probability of a word is that of its class given the words before it, that
of its group within the class, and that of the word within the group. Two
softmaxes over hashed features give the first two factors: the word before
(known by one of 64 hashes in its class), its class, the class of the word
before that, and pairs of these. Both start from plain frequencies. Smoothed
counts give the third factor. The class of a word follows from its last two
bytes and the group from its hash, so that a new word has both.

Counting covers the whole training corpus, and so do the gradients, which are
sums over counted contexts. Counts of frequent words travel to every task in a
table of bounded size; the others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.llm.words import Words, find_words, mix, slices
from starcast.session import materialize

CLASSES = 32
"""Classes of words, and groups in each class."""
FINE = 64
"""Hashes that tell the words of a class apart when they stand before another word."""
CONTEXTS = CLASSES * FINE * CLASSES
"""Contexts of each softmax: the word before, with the class before that or the class of the word itself."""
END_CLASS = 0
END_KEY = 0
BUCKETS = 1 << 15
"""Hash buckets for context features."""
MAX_FREQUENT = 1 << 18
"""Most words whose counts are sent to every task."""
STEPS = 12
RATE = 0.35
PRIOR = 3.0
"""Strength that pulls weights to 0, in occurrences."""


class LanguageModel(NamedTuple):
    """``counts``: rows (key, n) of training words. ``totals[c, g]``: tokens and distinct words of group g in class c.

    ``chances`` holds, for each context, the log10 probability of each outcome.
    """

    counts: DataFrame
    frequent_keys: np.ndarray
    frequent_counts: np.ndarray
    totals: np.ndarray
    chances: np.ndarray


class Tokens(NamedTuple):
    """Every token of some texts, each text closed by an end token.

    ``by_class`` and ``by_group`` number the contexts of a token in the two softmaxes.
    """

    keys: np.ndarray
    classes: np.ndarray
    groups: np.ndarray
    by_class: np.ndarray
    by_group: np.ndarray


def _tokens(words: Words) -> Tokens:
    """Tokens of some texts, with the end token standing in front of each text."""
    n = len(words.first) - 1
    ends = words.first[1:] + np.arange(n)
    keys = np.full(len(words.hashes) + n, END_KEY, np.int64)
    classes = np.full(len(keys), END_CLASS, np.int64)
    inner = np.ones(len(keys), bool)
    inner[ends] = False
    last = words.data[words.ends - 1].astype(np.uint64)
    before = np.where(words.ends - words.starts > 1, words.data[np.maximum(words.ends - 2, 0)], 0).astype(np.uint64)
    keys[inner] = words.hashes.view(np.int64)
    classes[inner] = 1 + (mix(last * np.uint64(256) + before + np.uint64(1)) % np.uint64(CLASSES - 1)).astype(np.int64)
    fine = classes * FINE + ((keys >> 8) & (FINE - 1))
    # An end token has class 0 and key 0, so what stands before a text is 0 in every way.
    one, two = np.zeros_like(fine), np.zeros_like(fine)
    one[1:] = fine[:-1]
    two[2:] = classes[:-2]
    second = ends + 1
    two[second[second < len(two)]] = END_CLASS
    return Tokens(keys, classes, keys & (CLASSES - 1), one * CLASSES + two, CONTEXTS + one * CLASSES + classes)


def _features(contexts: np.ndarray) -> np.ndarray:
    """Buckets of the features of each context, one row for each kind of feature."""
    softmax, place = np.divmod(contexts.astype(np.uint64), np.uint64(CONTEXTS))
    word, other = np.divmod(place, np.uint64(CLASSES))
    word_class = word // np.uint64(FINE)
    # Within a class, a feature without that class would mix up the groups of different classes.
    alone = np.where(softmax == 0, word, place)
    parts = [alone, other, word_class * np.uint64(CLASSES) + other, place]
    return np.stack([mix(p + ((np.uint64(4) * softmax + np.uint64(k + 1)) << np.uint64(40))) % np.uint64(BUCKETS) for k, p in enumerate(parts)]).astype(np.int64)


def _start(contexts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Log frequencies of the outcomes of each context, whatever the words before."""
    tokens = totals[:, :, 0]
    by_class = np.broadcast_to(np.log(tokens.sum(1) + 1), (len(contexts), CLASSES))
    return np.where((contexts < CONTEXTS)[:, None], by_class, np.log(tokens + 1)[contexts % CLASSES])


def _log_chances(contexts: np.ndarray, totals: np.ndarray, weights: np.ndarray) -> np.ndarray:
    logits = _start(contexts, totals) + sum(weights[f] for f in _features(contexts))
    logits -= logits.max(1, keepdims=True)
    return logits - np.log(np.exp(logits).sum(1, keepdims=True))


def _sums(contexts: DataFrame, totals: np.ndarray, weights: np.ndarray, expected_only: bool = False) -> np.ndarray:
    """For each feature and outcome, how often it was seen less how often the model expects it, or the latter alone."""
    held = contexts.sparkSession.sparkContext.broadcast((totals, weights))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BUCKETS, CLASSES), np.float32)
        for batch in batches:
            own = batch.column("context").to_numpy()
            seen = np.zeros((len(batch), CLASSES))
            row = np.repeat(np.arange(len(batch)), np.diff(batch.column("outcomes").offsets.to_numpy()))
            seen[row, batch.column("outcomes").flatten().to_numpy()] = batch.column("counts").flatten().to_numpy()
            expected = seen.sum(1, keepdims=True) * np.exp(_log_chances(own, *held.value))
            found = (expected if expected_only else seen - expected).astype(np.float32)
            for f in _features(own):
                order = np.argsort(f)
                buckets, first = np.unique(f[order], return_index=True)
                total[buckets] += np.add.reduceat(found[order], first, axis=0)
        yield pa.RecordBatch.from_pydict({"sums": pa.array([total.tobytes()], pa.binary())})

    parts = contexts.mapInArrow(add_up, "sums binary").toArrow()["sums"].to_pylist()
    held.destroy()
    return sum((np.frombuffer(p, np.float32).reshape(weights.shape) for p in parts), np.zeros_like(weights))


def _fit(contexts: DataFrame, totals: np.ndarray) -> np.ndarray:
    """Gradient ascent on the likelihood; every step sums gradients from all partitions.

    ``contexts`` has a row (context, outcomes, counts) for each context, at most
    2 * CONTEXTS. A weight's rate follows from how often its outcome is expected.
    """
    weights = np.zeros((BUCKETS, CLASSES), np.float32)
    often = _sums(contexts, totals, weights, expected_only=True) + PRIOR
    for _ in range(STEPS):
        weights = weights + np.clip(RATE * (_sums(contexts, totals, weights) - PRIOR * weights) / often, -0.5, 0.5)
    return weights


def train(texts: DataFrame) -> LanguageModel:
    """Count the words of all rows of ``texts`` (a column ``text``) and fit the weights of both softmaxes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(2 * CONTEXTS * CLASSES, np.int64)
        for batch in batches:
            parts = []
            for part in slices(batch):
                tokens = _tokens(find_words(part.column("text")))
                for context, outcome in ((tokens.by_class, tokens.classes), (tokens.by_group, tokens.groups)):
                    cells, n = np.unique(context * CLASSES + outcome, return_counts=True)
                    seen[cells] += n
                distinct, at, n = np.unique(tokens.keys, return_index=True, return_counts=True)
                parts.append((distinct, tokens.classes[at], n))
            if parts:
                keys, classes, n = (np.concatenate(x) for x in zip(*parts))
                distinct, at, back = np.unique(keys, return_index=True, return_inverse=True)
                yield pa.RecordBatch.from_pydict({"class": pa.array(classes[at], pa.int32()), "key": distinct, "n": np.bincount(back, n).astype(np.int64)})
        cells = np.flatnonzero(seen)
        yield pa.RecordBatch.from_pydict({"class": pa.array(np.full(len(cells), -1), pa.int32()), "key": cells, "n": seen[cells]})

    counted = materialize(texts.select("text").mapInArrow(count, "class int, key bigint, n bigint").groupBy("class", "key").agg(F.sum("n").alias("n")))
    words = counted.filter("class >= 0")
    totals = np.zeros((CLASSES, CLASSES, 2))
    group = F.col("key").bitwiseAND(CLASSES - 1).alias("group")
    for row in words.groupBy("class", group).agg(F.sum("n").alias("n"), F.count("*").alias("distinct")).collect():
        totals[row["class"], row["group"]] = row["n"], row["distinct"]
    contexts = (
        counted.filter("class < 0")
        .groupBy(F.expr(f"key div {CLASSES}").alias("context"))
        .agg(F.collect_list(F.struct((F.col("key") % CLASSES).alias("outcome"), "n")).alias("seen"))
        .select("context", F.col("seen.outcome").alias("outcomes"), F.col("seen.n").alias("counts"))
    )
    every = np.arange(2 * CONTEXTS)
    chances = (_log_chances(every, totals, _fit(materialize(contexts.coalesce(4)), totals)) / np.log(10)).astype(np.float32)
    # Counts in steps of a quarter power of two: at most a few hundred rows, from which the cut follows.
    steps = words.groupBy(F.floor(4 * F.log2("n")).alias("step")).agg(F.count("*").alias("rows"), F.min("n").alias("least")).collect()
    cut, held = 1 << 62, 0
    for row in sorted(steps, key=lambda r: -r["step"]):
        held += row["rows"]
        if held > MAX_FREQUENT:
            break
        cut = row["least"]
    frequent = words.filter(F.col("n") >= cut).select("key", "n").toArrow()
    keys, n = frequent["key"].to_numpy(), frequent["n"].to_numpy()
    order = np.argsort(keys)
    return LanguageModel(words.filter(F.col("n") < cut).select("key", "n"), keys[order], n[order], totals, chances)


def score(documents: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log10 probability of each whole text under the model and under word frequencies alone.

    Returns the id, ``n_tokens`` (words and the end token), ``n_known`` (tokens
    seen in training), ``train_tokens``, ``base_score`` (add-one smoothed
    frequencies) and ``score``, one row for each input row. A null text is
    empty: only its end is scored. Ids may be null or repeated.
    """
    tokens, distinct = model.totals.sum((0, 1))
    held = documents.sparkSession.sparkContext.broadcast((model.frequent_keys, model.frequent_counts, model.totals, model.chances))
    id_type = documents.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, counts, totals, chances = held.value
        within = np.log10(totals.sum(2) + 1)
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for part in slices(batch):
                words = find_words(part.column("text"))
                tokens = _tokens(words)
                keys, n = tokens.keys, len(part)
                owner = np.repeat(np.arange(n), np.diff(words.first) + 1)
                given = chances[tokens.by_class, tokens.classes].astype(float) + chances[tokens.by_group, tokens.groups] - within[tokens.classes, tokens.groups]
                at = np.minimum(np.searchsorted(frequent, keys), max(0, len(frequent) - 1))
                found = frequent[at] == keys if len(frequent) else np.zeros(len(keys), bool)
                logs = np.where(found, np.log10(counts[at] + 1.0), 0) if len(frequent) else np.zeros(len(keys))
                rare = np.flatnonzero(~found)
                sums = {
                    "n_tokens": np.diff(words.first) + 1,
                    "n_known": np.bincount(owner, found, n).astype(np.int64),
                    "logs": np.bincount(owner, logs, n),
                    "given": np.bincount(owner, given, n),
                }
                rows = np.arange(row, row + n)
                # A text's own row joins nothing: its key is odd and negative enough to spread, and n_tokens marks it.
                yield pa.RecordBatch.from_pydict({"row": rows, "key": mix(rows.astype(np.uint64)).view(np.int64), id_column: part.column("id"), **sums})
                yield pa.RecordBatch.from_pydict({"row": rows[owner[rare]], "key": keys[rare], id_column: pa.nulls(len(rare), part.column("id").type), **{k: pa.nulls(len(rare), pa.array(v).type) for k, v in sums.items()}})
                row += n

    parts = documents.select(documents[id_column].alias("id"), documents[text_column].alias("text")).mapInArrow(run, f"row bigint, key bigint, `{id_column}` {id_type}, n_tokens bigint, n_known bigint, logs double, given double")
    seen = F.when(F.col("n_tokens").isNull(), F.coalesce("n", F.lit(0)))
    summed = (
        parts.join(model.counts, "key", "left")
        .groupBy("row")
        .agg(
            F.max(id_column).alias(id_column),
            F.sum("n_tokens").alias("n_tokens"),
            (F.sum("n_known") + F.coalesce(F.sum((seen > 0).cast("bigint")), F.lit(0))).alias("n_known"),
            (F.sum("logs") + F.coalesce(F.sum(F.log10(seen + 1)), F.lit(0.0))).alias("logs"),
            F.sum("given").alias("given"),
        )
    )
    base = F.col("logs") - F.col("n_tokens") * F.lit(float(np.log10(tokens + distinct + 1)))
    return summed.select(id_column, "n_tokens", "n_known", F.lit(int(tokens)).alias("train_tokens"), base.alias("base_score"), (F.col("logs") + F.col("given")).alias("score"))
