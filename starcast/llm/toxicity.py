"""Toxicity scores from a subsequence string kernel and a support vector machine.

The kernel compares character sequences by the four-character subsequences
they share, each weighed down by the length it spans, so inserted characters
(``i.d.i.o.t``), endings and gaps lower a match without losing it. Words are
compared with a few landmarks, strings typical of toxic training texts; the
Nystroem method turns these values into features for a linear machine.

A sentence is as toxic as its worst word, a text as its worst sentence.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm.linear import fit_calibration, fit_svm, sigmoid
from starcast.llm.words import WordMemo, Words, find_words, mix, slices, windows

GAP_DECAY = 0.75
MAX_TRAINING_TEXTS = 3000
"""Labelled texts used for training, per class."""
MAX_LANDMARKS = 40
_WIDTH = 48
_SENTENCE_END = r"[.!?\n]+"


def subsequence_kernel(strings: list[bytes], landmark: bytes) -> np.ndarray:
    """Shared four-character subsequences of each string and a landmark, each counted as decay ** (both spans).

    For every last character in the landmark only the best place in the string
    counts, so that a long string does not score by repeating part of a match.
    """
    n, m = len(strings), len(landmark)
    width = max(map(len, strings), default=0)
    text = np.frombuffer(b"".join(s.ljust(width, b"\0") for s in strings), np.uint8).reshape(n, width).T
    target = np.frombuffer(landmark, np.uint8)
    step = np.arange(m)
    decay = np.where(step[None, :] > step[:, None], GAP_DECAY ** np.maximum(step[None, :] - step[:, None] - 1, 0), 0).astype(np.float32)
    best = np.zeros((n, m), np.float32)
    # runs[k][:, j]: subsequences of k + 1 matches that end before the landmark's character j, faded by the gap since.
    runs = [np.zeros((n, m), np.float32) for _ in range(3)]
    for row in text:
        same = (row[:, None] == target) * np.float32(GAP_DECAY**2)
        np.maximum(best, same * runs[2], out=best)
        for k in (2, 1):
            runs[k] = np.maximum(runs[k] * np.float32(GAP_DECAY), (same * runs[k - 1]) @ decay)
        runs[0] = np.maximum(runs[0] * np.float32(GAP_DECAY), same @ decay)
    return best.sum(1)


def _letters(strings: list[bytes]) -> np.ndarray:
    """Which of the 256 byte values each string holds, as bits."""
    out = np.zeros((len(strings), 256), bool)
    lengths = np.fromiter(map(len, strings), np.int64, len(strings))
    out[np.repeat(np.arange(len(strings)), lengths), np.frombuffer(b"".join(strings), np.uint8)] = True
    return out


def similarities(words: list[bytes], landmarks: list[bytes]) -> np.ndarray:
    """Kernel value of each word and landmark as a share of the landmark's own, at most 1.

    Longer strings are compared in overlapping windows. A word that lacks two
    or more of a landmark's letters gets 0.
    """
    out = np.zeros((len(words), len(landmarks)), np.float32)
    owner, parts = [], []
    for i, word in enumerate(words):
        for at in range(0, max(1, len(word) - _WIDTH // 2), _WIDTH // 2):
            owner.append(i)
            parts.append(word[at : at + _WIDTH])
    if not parts:
        return out
    order = np.argsort([len(p) for p in parts], kind="stable")
    parts, at = [parts[k] for k in order], np.array(owner)[order]
    held = _letters(parts)
    for j, landmark in enumerate(landmarks):
        letters = sorted(set(landmark))
        near = np.flatnonzero(held[:, letters].sum(1) >= max(2, len(letters) - 1))
        own = float(subsequence_kernel([landmark], landmark)[0])
        for block in np.array_split(near, max(1, math.ceil(len(near) / 8192))):
            if len(block):
                np.maximum.at(out[:, j], at[block], np.minimum(1, subsequence_kernel([parts[k] for k in block], landmark) / own))
    return out


class ToxicityModel(NamedTuple):
    landmarks: list[bytes]
    features: np.ndarray
    weights: np.ndarray
    intercept: float
    slope: float
    offset: float

    def margins(self, words: list[bytes]) -> np.ndarray:
        """Distance of each word from the border between the classes."""
        if not self.landmarks:
            return np.full(len(words), self.intercept, np.float32)
        return (similarities(words, self.landmarks) @ self.features @ self.weights + self.intercept).astype(np.float32)

    def probability(self, margin: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * margin + self.offset)


def _whole(text: bytes) -> bool:
    """Whether bytes end with a whole character."""
    return len(text.decode("utf-8", "ignore").encode()) == len(text)


def _pick_landmarks(toxic: dict[bytes, set[int]], clean: bytes, texts: int) -> list[bytes]:
    """Strings that no clean word holds and that together occur at least twice in most toxic texts.

    The string found in most texts comes first. Later ones must differ from it
    and be found in texts that hold fewer than two of those chosen before.
    """
    least = max(2, round(0.005 * texts))
    found: dict[bytes, set[int]] = {}
    words = [w for w in toxic if len(w) <= _WIDTH]
    sizes = np.array([len(w) + 1 for w in words], np.int64)
    data = np.frombuffer(b"\n".join([*words, b""]), np.uint8)
    owner = np.repeat(np.arange(len(words)), sizes)
    weight = np.array([len(toxic[w]) for w in words])
    values, starts = mix(data.astype(np.uint64) + np.uint64(1)), np.cumsum(sizes) - sizes
    for size in range(4, 11):
        # Count by hash first: only strings that may be frequent become objects.
        keys = windows(values, size)
        at = np.flatnonzero((owner[: len(keys)] == owner[size - 1 :]) & (data[size - 1 :] != 10) & ((data[: len(keys)] & 0xC0) != 0x80)) if len(keys) else np.zeros(0, np.int64)
        _, back = np.unique(keys[at], return_inverse=True)
        often = np.bincount(back, weight[owner[at]], 1)[back] >= least if len(at) else np.zeros(0, bool)
        for i in at[often].tolist():
            word = words[owner[i]]
            begin = i - int(starts[owner[i]])
            found.setdefault(word[begin : begin + size], set()).update(toxic[word])
    left = sorted(((s, ids) for s, ids in found.items() if len(ids) >= least and _whole(s)), key=lambda x: (-len(x[1]), -len(x[0]), x[0]))
    left = [x for x in left[:5000] if x[0] not in clean]
    chosen: list[bytes] = []
    held: dict[int, int] = {}
    while left and len(chosen) < MAX_LANDMARKS:
        string, ids = max(left, key=lambda x: (len(x[1]), len(x[0]), x[0]))
        chosen.append(string)
        for i in ids:
            held[i] = held.get(i, 0) + 1
        near = similarities([s for s, _ in left], [string])[:, 0]
        back = similarities([string], [s for s, _ in left])[0]
        left = [(s, rest) for (s, ids), a, b in zip(left, near, back) if min(a, b) < 0.4 and len(rest := {i for i in ids if held.get(i, 0) < 2}) >= least]
    return chosen


def train(labelled: DataFrame, order: Column | None = None, texts: DataFrame | None = None) -> ToxicityModel:
    """Learn from rows (id, text, toxic) with toxic 0 or 1.

    At most ``MAX_TRAINING_TEXTS`` texts of each class are used, the first by a
    hash of their ids. Rows without a label are ignored. If a class is missing,
    the model gives every text the share of toxic rows. ``texts`` may name the
    table (id, text) to read the chosen texts from, so that only ids are
    shuffled where ``labelled`` is a join.
    """
    ranked = labelled.filter(F.col("toxic").isNotNull()).select("id", "toxic")
    chosen = None
    for value in (0, 1):
        some = ranked.filter(F.col("toxic") == value).orderBy(F.xxhash64("id") if order is None else order, "id").limit(MAX_TRAINING_TEXTS)
        chosen = some if chosen is None else chosen.unionByName(some)
    chosen = F.broadcast(chosen.withColumnRenamed("toxic", "label"))
    sentences = (labelled if texts is None else texts).select("id", "text").join(chosen, "id").select("id", "label", F.explode(F.split("text", _SENTENCE_END)).alias("sentence"))
    words = sentences.select("id", "label", F.explode(F.array_distinct(F.split(F.lower("sentence"), r"[\x20\x09-\x0D]+"))).alias("word")).filter("word != ''")
    counted = words.groupBy("word").agg(F.max(1 - F.col("label")).alias("clean"), F.collect_set(F.when(F.col("label") == 1, F.col("id"))).alias("ids")).toArrow()
    clean, toxic = [], {}
    for word, harmless, ids in zip(counted["word"].to_pylist(), counted["clean"].to_pylist(), counted["ids"].to_pylist()):
        if harmless:
            clean.append(word.encode())
        else:
            toxic[word.encode()] = set(ids)
    n_toxic = len(set().union(*toxic.values())) if toxic else 0
    landmarks = _pick_landmarks(toxic, b"\n".join(clean), n_toxic)
    if not landmarks or not clean:
        share = n_toxic and (1.0 if not clean else 0.5)
        return ToxicityModel([], np.zeros((0, 0)), np.zeros(0), 0.0, 0.0, math.log((share + 0.01) / (1.01 - share)))
    # Nystroem: with K the kernel among landmarks, K ** -1/2 makes inner products of the features equal the kernel.
    kernel = similarities(landmarks, landmarks).astype(float)
    values, vectors = np.linalg.eigh((kernel + kernel.T) / 2)
    features = vectors / np.sqrt(np.maximum(values, 0.05)) @ vectors.T
    bad = similarities(list(toxic), landmarks)
    worst: dict[int, int] = {}
    for k, ids in enumerate(toxic.values()):
        for i in ids:
            if i not in worst or bad[k].max() > bad[worst[i]].max():
                worst[i] = k
    good = similarities(clean, landmarks)
    hardest = np.argsort(-good.max(1), kind="stable")[: max(2000, 2 * len(worst))]
    x = np.concatenate([bad[list(worst.values())], good[hardest]]) @ features
    y = np.concatenate([np.ones(len(worst)), np.zeros(len(hardest))])
    weights, intercept = fit_svm(x, y)
    slope, offset = fit_calibration(x @ weights + intercept, y)
    return ToxicityModel(landmarks, features, weights, intercept, slope, offset)


def _spelled_out(words: Words) -> list[tuple[int, bytes]]:
    """Words written letter by letter (``i d i o t``), with the index of their text."""
    single = np.concatenate([[False], words.ends - words.starts == 1, [False]])
    change = np.flatnonzero(single[1:] != single[:-1])
    out = []
    for a, b in zip(change[::2].tolist(), change[1::2].tolist()):
        if b - a >= 4:
            text = np.searchsorted(words.first, np.arange(a, b), "right") - 1
            for t in np.unique(text).tolist():
                out.append((t, words.data[words.starts[a:b][text == t]].tobytes()))
    return out


def score(documents: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text", keep: list[str] | None = None, score_column: str = "toxicity") -> DataFrame:
    """Toxicity probability of each whole text, one row per input row.

    Returns the id, or the columns named in ``keep``, and ``score_column`` (0 to 1).
    Null and empty texts count as one harmless word. Ids may be null or repeated.
    """
    names = keep or [id_column]
    held = documents.sparkSession.sparkContext.broadcast(model)
    source = documents.select(*[documents[c] for c in names], documents[text_column].alias("__text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = held.value
        memo = WordMemo(model.margins)
        floor = float(model.margins([b""])[0])
        for batch in batches:
            for part in slices(batch, "__text"):
                words = find_words(part.column("__text"))
                worst = np.full(len(part), floor)
                if len(words.hashes):
                    filled = np.flatnonzero(np.diff(words.first))
                    worst[filled] = np.maximum(floor, np.maximum.reduceat(memo(words), words.first[filled]))
                    spelled = _spelled_out(words)
                    if spelled:
                        np.maximum.at(worst, [i for i, _ in spelled], model.margins([w for _, w in spelled]))
                out = {c: part.column(i) for i, c in enumerate(names)}
                yield pa.RecordBatch.from_arrays([*out.values(), pa.array(model.probability(worst), pa.float64())], [*names, score_column])

    schema = source.select(*names).schema.add(score_column, "double")
    return source.mapInArrow(run, schema)
