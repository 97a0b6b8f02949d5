"""Find benchmark passages in training texts, tolerating substituted words.

A spaced seed hashes some words of a short window and ignores the others, so a
changed word at an ignored place leaves the hash the same. Seeds of benchmark
items and texts are joined; around every hit the two texts are laid side by
side and a stretch in which enough words agree is measured.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.llm.membership import key_bitmap, maybe_in
from starcast.llm.words import find_words, slices, windows
from starcast.session import materialize

SPAN = 12
SEEDS = ((0, 2, 3, 7, 10, 11), (1, 4, 5, 6, 7, 9), (0, 1, 4, 8, 10, 11), (2, 3, 5, 6, 8, 9), (1, 2, 3, 4, 7, 8), (0, 5, 6, 9, 10, 11))
"""Positions of a 12-word window that each seed compares.

Wherever the changed words stand, a passage of 12 words or more in which 80 %
agree holds a window in which one of these seeds sees no changed word.
"""
SHORTEST = 5
"""Items with fewer words are not looked for; those with up to 11 must occur word for word."""
MIN_WORDS = 13


def _seeds(hashes: np.ndarray, lengths: list[int]) -> Iterator[tuple[np.ndarray, int]]:
    """Seed hashes of every window, and the window's size."""
    for kept in SEEDS:
        yield windows(hashes, SPAN, kept), SPAN
    for n in lengths:
        yield windows(hashes, n), n


def _benchmark_seeds(benchmark: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = find_words(part.column("text"))
                rows: dict[str, list] = {"item": [], "size": [], "seed": [], "item_at": []}
                ids = part.column("item").to_pylist()
                for i, item in enumerate(ids):
                    own = words.hashes[words.first[i] : words.first[i + 1]]
                    for seeds, size in _seeds(own, [len(own)] if SHORTEST <= len(own) < SPAN else []):
                        rows["item"] += [item] * len(seeds)
                        rows["size"] += [size] * len(seeds)
                        rows["seed"] += seeds.view(np.int64).tolist()
                        rows["item_at"] += range(len(seeds))
                yield pa.RecordBatch.from_pydict(rows, pa.schema([("item", ids and part.column("item").type or pa.int64()), ("size", pa.int32()), ("seed", pa.int64()), ("item_at", pa.int32())]))

    return benchmark.mapInArrow(run, f"item {benchmark.schema['item'].dataType.simpleString()}, size int, seed bigint, item_at int")


def _stretch(same: np.ndarray, least: int) -> tuple[int, int]:
    """A stretch of aligned words in which 80 % agree, or an empty one if none has ``least`` words.

    With a disagreement costing four agreements, these are the stretches whose
    score is not negative. The one with the highest score has the clearest ends;
    if it is too short, the longest one counts.
    """
    total = np.concatenate([[0], np.cumsum(np.where(same, 1, -4))])
    lowest = np.minimum.accumulate(total)
    end = int(np.argmax(total - lowest))
    start = int(np.argmin(total[: end + 1]))
    if end - start < least:
        starts = np.searchsorted(-lowest, -total)
        end = int(np.argmax(np.arange(len(total)) - starts))
        start = int(starts[end])
    return (start, end) if end - start >= least else (0, 0)


def find_overlaps(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", item_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """Benchmark items found in whole texts: one row for each text and item.

    Columns: both ids, ``start`` (first word of the passage in the text),
    ``n_words`` and ``n_same`` (words that agree). A passage counts from 13
    words on, or a whole item of 12, when 80 % agree in place. Items of 5 to 11
    words must occur word for word somewhere; shorter ones are not looked for.
    Texts and items without words or id give no rows; rows repeated with the
    same id count once. The seeds of the texts pass a bitmap of fixed size
    before they are shuffled.
    """
    spark = documents.sparkSession
    items = benchmark.select(benchmark[item_column].alias("item"), benchmark[text_column].alias("text")).filter("item is not null").dropDuplicates()
    seeds = materialize(_benchmark_seeds(items))
    lengths = [r["size"] for r in seeds.filter(F.col("size") < SPAN).select("size").distinct().collect()]
    held = spark.sparkContext.broadcast(key_bitmap(seeds, "seed"))
    id_type = documents.schema[id_column].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = find_words(part.column("text"))
                owner = np.repeat(np.arange(len(part)), np.diff(words.first))
                found: dict[int, list] = {}
                for found_seeds, size in _seeds(words.hashes, lengths):
                    hits = np.flatnonzero(maybe_in(held.value, found_seeds))
                    hits = hits[owner[hits] == owner[hits + size - 1]]
                    for i, seed, at in zip(owner[hits].tolist(), found_seeds[hits].view(np.int64).tolist(), (hits - words.first[owner[hits]]).tolist()):
                        found.setdefault(i, []).append({"seed": seed, "at": at})
                rows = sorted(found)
                held_words = [words.hashes[words.first[i] : words.first[i + 1]].tobytes() for i in rows]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(rows, pa.int64())), pa.array(held_words, pa.binary()), pa.array([found[i] for i in rows], pa.list_(pa.struct([("seed", pa.int64()), ("at", pa.int32())])))],
                    ["id", "words", "hits"],
                )

    texts = documents.select(documents[id_column].alias("id"), documents[text_column].alias("text")).filter("id is not null")
    near = materialize(texts.mapInArrow(scan, f"id {id_type}, words binary, hits array<struct<seed: bigint, at: int>>"))
    hits = near.select("id", F.xxhash64("words").alias("version"), F.inline("hits")).join(seeds, "seed")
    lined_up = hits.select("id", "version", "item", (F.col("at") - F.col("item_at")).alias("shift")).distinct()
    item_words = items.mapInArrow(_word_hashes, f"item {items.schema['item'].dataType.simpleString()}, item_words binary")
    pairs = lined_up.join(near.select("id", F.xxhash64("words").alias("version"), "words").dropDuplicates(["id", "version"]), ["id", "version"]).join(item_words, "item")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep, rows = [], []
            for k, (text, item, shift) in enumerate(zip(batch.column("words"), batch.column("item_words"), batch.column("shift").to_pylist())):
                a, b = np.frombuffer(text.as_buffer(), np.uint64), np.frombuffer(item.as_buffer(), np.uint64)
                first, last = max(0, -shift), min(len(b), len(a) - shift)
                same = a[first + shift : last + shift] == b[first:last]
                start, end = _stretch(same, min(MIN_WORDS, len(b)))
                if end > start:
                    keep.append(k)
                    rows.append((start + first + shift, end - start, int(same[start:end].sum())))
            start, n, same = zip(*rows) if rows else ((), (), ())
            kept = batch.select(["id", "item"]).take(pa.array(keep, pa.int64()))
            yield pa.RecordBatch.from_arrays([*kept.columns, *(pa.array(x, pa.int32()) for x in (start, n, same))], ["id", "item", "start", "n_words", "n_same"])

    checked = pairs.select("id", "item", "words", "item_words", "shift").mapInArrow(verify, f"id {id_type}, item {items.schema['item'].dataType.simpleString()}, start int, n_words int, n_same int")
    best = checked.groupBy("id", "item").agg(F.max(F.struct("n_same", "n_words", (-F.col("start")).alias("start"))).alias("best"))
    return best.select(F.col("id").alias(id_column), F.col("item").alias(item_column), (-F.col("best.start")).alias("start"), "best.n_words", "best.n_same")


def _word_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = find_words(batch.column("text"))
        yield pa.RecordBatch.from_arrays([batch.column("item"), pa.array([words.hashes[a:b].tobytes() for a, b in zip(words.first[:-1], words.first[1:])], pa.binary())], ["item", "item_words"])
