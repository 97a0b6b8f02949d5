"""Word vectors by random indexing, learned from a whole corpus in one pass.

Every word has a fixed sparse index vector, made from its hash: a few entries
of +1 or -1. A word's context vector is the sum of the index vectors of the
words up to two places away, over all texts. Words share a fixed number of
rows by hash, so the table has the same size for a corpus of any size, and a
task sends at most one table of sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.llm.words import Words, find_words, mix, slices

ROWS = 1 << 14
SIZE = 64
"""Entries of a vector."""
_ENTRIES = 4
_REACH = 2
_CHUNK = 1 << 17


def word_rows(words: Words) -> np.ndarray:
    """The table row of each word."""
    return (words.hashes >> np.uint64(50)).astype(np.int64)


def _add_contexts(words: Words, total: np.ndarray) -> None:
    """Add to each word's row the index vectors of its neighbours in the same text."""
    rows = word_rows(words)
    last = np.repeat(words.first[1:], np.diff(words.first))
    for start in range(0, len(rows), _CHUNK):
        stop = min(start + _CHUNK + _REACH, len(rows))
        part, place = rows[start:stop] * SIZE, np.arange(start, stop)
        for entry in range(_ENTRIES):
            drawn = mix(words.hashes[start:stop] + np.uint64(entry + 1))
            at = (drawn % np.uint64(SIZE)).astype(np.int64)
            sign = np.where(drawn >> np.uint64(63), 1.0, -1.0)
            for step in range(1, _REACH + 1):
                # Pairs belong to the chunk of their first word.
                first = np.flatnonzero((place[:-step] < start + _CHUNK) & (place[:-step] + step < last[start : stop - step]))
                second = first + step
                cells = np.concatenate([part[first] + at[second], part[second] + at[first]])
                signs = np.concatenate([sign[second], sign[first]])
                total += np.bincount(cells, signs, minlength=ROWS * SIZE).astype(np.int64)


def train(texts: DataFrame, text_column: str = "text") -> np.ndarray:
    """Context vectors of all words of all texts, as unit rows (zero for rows without a word).

    The mean vector is taken off first, so that vectors tell how a word's
    surroundings differ from any word's. Null and empty texts add nothing.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(ROWS * SIZE, np.int64)
        for batch in batches:
            for part in slices(batch):
                _add_contexts(find_words(part.column("text"), lower=False), total)
        table = total.reshape(ROWS, SIZE)
        used = np.flatnonzero(table.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), *(pa.array(c) for c in table[used].T)], ["row", *entries])

    entries = [f"v{i}" for i in range(SIZE)]
    partial = texts.select(F.col(f"`{text_column}`").alias("text")).mapInArrow(run, f"row int, {' bigint, '.join(entries)} bigint")
    summed = partial.groupBy("row").agg(*[F.sum(v).alias(v) for v in entries]).toArrow()
    table = np.zeros((ROWS, SIZE))
    if summed.num_rows:
        table[summed["row"].to_numpy()] = np.column_stack([summed[v].to_numpy() for v in entries])
    used = table.any(axis=1)
    length = np.linalg.norm(table, axis=1, keepdims=True)
    unit = table / np.maximum(length, 1)
    unit[used] -= unit[used].mean(axis=0) if used.any() else 0
    return (unit / np.maximum(np.linalg.norm(unit, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pool(words: Words, vectors: np.ndarray) -> np.ndarray:
    """Mean vector of the words of each text (zero without words), in bounded memory for texts of any length."""
    rows, total = word_rows(words), np.zeros((len(words.first) - 1, vectors.shape[1]))
    owner = np.repeat(np.arange(len(total)), np.diff(words.first))
    for start in range(0, len(rows), _CHUNK):
        part = owner[start : start + _CHUNK]
        texts, begin = np.unique(part, return_index=True)
        total[texts] += np.add.reduceat(vectors[rows[start : start + _CHUNK]], begin, axis=0)
    return total / np.maximum(np.diff(words.first), 1)[:, None]
