"""Passages that repeat across texts, found by chaining shared word runs.

Each text gives a sample of its eight-word runs such that every stretch of 23
words holds at least one. A run found in several texts links each of them to
the text that holds it first. The links of two texts are ordered by place; the
best chains of links, with a cost for gaps, are found with a Fenwick tree, and
the words along a chain are aligned to measure the passage.

The runs of a passage can lead to several earlier texts that each hold a part
of it. Where linked runs cover 50 words without a passage being found, whole
50-word windows are looked up instead: the first text with such a window holds
all of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starcast.llm.membership import key_bitmap, maybe_in
from starcast.llm.words import find_words, slices, windows
from starcast.operators.joins import MAX_BROADCAST_ROWS
from starcast.session import materialize, materialize_counted

RUN = 8
SAMPLE = 16
"""At least one of so many neighbouring runs is taken."""
MIN_WORDS = 50
MIN_AGREEMENT = 0.8
GAP_COST = 0.2
MAX_GAP = 60
"""Words between two links beyond which a chain ends."""


def _sampled_runs(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the runs that are the smallest in some window of ``SAMPLE`` runs."""
    runs = windows(hashes, RUN)
    if len(runs) <= SAMPLE:
        at = np.flatnonzero(runs == runs.min()) if len(runs) else np.zeros(0, np.int64)
        return at, runs[at]
    lowest = np.lib.stride_tricks.sliding_window_view(runs, SAMPLE).min(1)
    edge = np.zeros(SAMPLE - 1, np.uint64)
    highest = np.lib.stride_tricks.sliding_window_view(np.concatenate([edge, lowest, edge]), SAMPLE).max(1)
    at = np.flatnonzero(runs == highest)
    return at, runs[at]


def chain(links: list[tuple[int, int]]) -> list[tuple[int, int, int, int]]:
    """Best chains of links (place in one text, place in the other), as (first, last + 1) in both texts.

    A chain advances in both texts. Its score is a point for each link less the
    gap cost of the words skipped. As that cost is linear, the best link to go
    on from is a prefix maximum, which the tree gives in logarithmic time.
    """
    links = sorted(set(links))
    ranks = {b: k + 1 for k, b in enumerate(sorted({b for _, b in links}))}
    tree: list[tuple[float, int]] = [(-1e18, -1)] * (len(ranks) + 1)
    score, back = [0.0] * len(links), [-1] * len(links)
    waiting: list[int] = []
    for k, (a, b) in enumerate(links):
        while waiting and links[waiting[0]][0] < a:
            done = waiting.pop(0)
            value = (score[done] + GAP_COST * sum(links[done]) / RUN, done)
            at = ranks[links[done][1]]
            while at < len(tree):
                tree[at] = max(tree[at], value)
                at += at & -at
        best, at = (-1e18, -1), ranks[b] - 1
        while at:
            best = max(best, tree[at])
            at -= at & -at
        gained = best[0] - GAP_COST * (a + b) / RUN
        near = best[1] >= 0 and max(a - links[best[1]][0], b - links[best[1]][1]) <= MAX_GAP + RUN
        score[k], back[k] = (1 + gained, best[1]) if near and gained > 0 else (1.0, -1)
        waiting.append(k)
    chains, used = [], set()
    for k in sorted(range(len(links)), key=lambda k: -score[k]):
        last, first = k, k
        if k in used:
            continue
        while k >= 0 and k not in used:
            used.add(k)
            first, k = k, back[k]
        chains.append((links[first][0], links[last][0] + RUN, links[first][1], links[last][1] + RUN))
    return chains


def _extend(a: np.ndarray, b: np.ndarray) -> tuple[int, int]:
    """How far two word sequences agree from their start, and in how many words; a disagreement costs four agreements."""
    n = min(len(a), len(b))
    reached, agreed, at = 0, 0, 0
    best = total = 0
    while at < n:
        same = a[at : min(n, at + 512)] == b[at : min(n, at + 512)]
        scores = total + np.cumsum(np.where(same, 1, -4))
        top = int(scores.argmax())
        if scores[top] > best:
            best, reached = int(scores[top]), at + top + 1
        total = int(scores[-1])
        if total < best - 40:
            break
        at += 512
    agreed = int((a[:reached] == b[:reached]).sum())
    return reached, agreed


def _aligned(a: np.ndarray, b: np.ndarray) -> int:
    """Words of the longest common subsequence of two short stretches."""
    row = np.zeros(len(b) + 1, np.int64)
    for word in a:
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], row[:-1] + (b == word)))
    return int(row[-1])


def align(a: np.ndarray, b: np.ndarray, found: tuple[int, int, int, int]) -> tuple[int, int, int, int, int]:
    """Grow a chain at both ends and count agreeing words: (start, end) in both texts, words that agree."""
    a0, a1, b0, b1 = found
    before, same_before = _extend(a[:a0][::-1], b[:b0][::-1])
    after, same_after = _extend(a[a1:], b[b1:])
    if a1 - a0 == b1 - b0:
        inside = int((a[a0:a1] == b[b0:b1]).sum())
    else:
        inside = 0
    if inside < MIN_AGREEMENT * (a1 - a0):
        # Words were added or left out: align piece by piece, each with room for the shift.
        shift = abs((a1 - a0) - (b1 - b0)) + RUN
        inside = 0
        for at in range(a0, a1, 256):
            end = min(a1, at + 256)
            middle = b0 + (at - a0)
            inside += _aligned(a[at:end], b[max(b0, middle - shift) : min(b1, middle + (end - at) + shift)])
        inside = min(inside, b1 - b0)
    return a0 - before, a1 + after, b0 - before, b1 + after, inside + same_before + same_after


def _pack(hashes: np.ndarray) -> bytes:
    """The low three bytes of each word hash, enough to compare words place by place."""
    return hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :3].tobytes()


def _unpack(data: pa.BinaryScalar) -> np.ndarray:
    packed = np.frombuffer(data.as_buffer(), np.uint8).reshape(-1, 3)
    return np.pad(packed, ((0, 0), (0, 1))).view("<u4")[:, 0]


def open_windows(linked: list[tuple[int, int]], found: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Starts (from, to) of the 50-word windows that linked runs cover and no found passage explains.

    A repeated stretch has a linked run among its first and last ``SAMPLE`` runs
    and in every such number between, so chains widened by ``SAMPLE - 1`` words
    cover it. A passage explains a window if it holds all but ``SAMPLE - 1`` of its words.
    """
    room = SAMPLE - 1
    covered: list[list[int]] = []
    for start, end in sorted((max(0, a - room), b + room) for a, b in linked):
        if covered and start <= covered[-1][1]:
            covered[-1][1] = max(covered[-1][1], end)
        else:
            covered.append([start, end])
    explained = sorted((start - room, end - MIN_WORDS + room + 1) for start, end in found)
    out = []
    for start, end in covered:
        end -= MIN_WORDS - 1
        for a, b in explained:
            if a >= end:
                break
            if a > start:
                out.append((start, a))
            start = max(start, b)
        if start < end:
            out.append((start, end))
    return out


def _window_repeats(words: DataFrame, chained: DataFrame, measured: DataFrame, id_type: str) -> DataFrame:
    """Exact repeats of 50 words or more in the stretches that ``measured`` leaves open, with its columns."""
    ends = [F.collect_list(F.when(F.col("found") == own, F.struct("start", "end"))).alias(name) for name, own in (("linked", False), ("passages", True))]
    linked = chained.select("id", F.inline("chains")).select("id", F.col("a0").alias("start"), F.col("a1").alias("end"), F.lit(False).alias("found"))
    places = linked.unionByName(measured.select("id", "start", "end", F.lit(True).alias("found"))).groupBy("id").agg(*ends)

    def left_open(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for k, (runs, known) in enumerate(zip(batch.column("linked").to_pylist(), batch.column("passages").to_pylist())):
                rows += [(k, a, b) for a, b in open_windows([(x["start"], x["end"]) for x in runs], [(x["start"], x["end"]) for x in known])]
            at, first, last = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(at, pa.int64())), pa.array(first, pa.int32()), pa.array(last, pa.int32())], ["id", "first", "last"])

    stretches, n = materialize_counted(places.mapInArrow(left_open, f"id {id_type}, first int, last int"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, (data, first, last) in enumerate(zip(batch.column("words"), batch.column("first").to_pylist(), batch.column("last").to_pylist())):
                keys = windows(_unpack(data)[first : last + MIN_WORDS - 1].astype(np.uint64), MIN_WORDS)
                yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(np.full(len(keys), k))), pa.array(np.arange(first, first + len(keys)), pa.int32()), pa.array(keys.view(np.int64))], ["id", "at", "window"])

    wanted = materialize(words.join(F.broadcast(stretches) if n <= MAX_BROADCAST_ROWS else stretches, "id").select("id", "words", "first", "last").mapInArrow(hashed, f"id {id_type}, at int, window bigint"))
    held = words.sparkSession.sparkContext.broadcast(key_bitmap(wanted, "window"))

    def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, data in enumerate(batch.column("words")):
                keys = windows(_unpack(data).astype(np.uint64), MIN_WORDS)
                at = np.flatnonzero(maybe_in(held.value, keys))
                if len(at):
                    yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(np.full(len(at), k))), pa.array(at, pa.int32()), pa.array(keys[at].view(np.int64))], ["id", "at", "window"])

    firsts = words.select("id", "words").mapInArrow(holders, f"id {id_type}, at int, window bigint").groupBy("window").agg(F.min(F.struct("id", "at")).alias("source"))
    repeats = wanted.join(firsts, "window").filter(F.col("id") != F.col("source.id")).select("id", "at", F.col("source.id").alias("source_id"), F.col("source.at").alias("source_at"))
    # Windows that follow each other form one passage, also where a text repeats a phrase and its windows all lead to one place.
    number = F.row_number().over(Window.partitionBy("id", "source_id").orderBy("at"))
    joined = repeats.withColumn("run", F.col("at") - number).groupBy("id", "source_id", "run").agg(F.min("at").alias("start"), (F.max("at") + MIN_WORDS).alias("end"), F.min_by("source_at", "at").alias("source_start"))
    return joined.select("id", "source_id", "start", "end", "source_start", (F.col("end") - F.col("start")).alias("n_same"))


def repeated_passages(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Passages of 50 words or more that a text shares with an earlier one, 80 % of the words agreeing.

    Where 50 words or more stand word for word in a text with a smaller id, a
    passage holds them, but for at most 15 words next to another passage. A
    passage with changed words is sure to be seen if 23 words in a row are
    unchanged and also held by no text before the source; with changes closer
    together it can be missed.

    Columns: the id, ``start`` and ``end`` (words of the passage in the text,
    end exclusive), ``source_id``, ``source_start`` (where the passage stands in
    the text that holds it first, by id) and ``n_same`` (agreeing words). Texts
    without an id or with fewer than eight words have no passages. Rows repeated
    with the same id count as one text.
    """
    id_type = documents.schema[id_column].dataType.simpleString()
    texts = documents.select(documents[id_column].alias("id"), documents[text_column].alias("text")).filter("id is not null")

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = find_words(part.column("text"))
                runs = [_sampled_runs(words.hashes[a:b]) for a, b in zip(words.first[:-1], words.first[1:])]
                rows = np.repeat(np.arange(len(part)), [len(at) for at, _ in runs])
                at, keys = (np.concatenate([r[k] for r in runs]) if runs else np.zeros(0, np.int64) for k in (0, 1))
                yield pa.RecordBatch.from_arrays([part.column("id").take(pa.array(rows)), pa.array(at, pa.int32()), pa.array(keys.astype(np.uint64).view(np.int64))], ["id", "at", "run"])

    runs = texts.mapInArrow(sample, f"id {id_type}, at int, run bigint")
    firsts = materialize(runs.groupBy("run").agg(F.min(F.struct("id", "at")).alias("first"), F.max("id").alias("last")).filter(F.col("last") != F.col("first.id")).select("run", F.col("first.id").alias("source_id"), F.col("first.at").alias("source_at")))
    links = runs.join(firsts, "run").filter(F.col("id") != F.col("source_id"))
    paired = links.groupBy("id", "source_id").agg(F.collect_set(F.struct("at", "source_at")).alias("links"))

    def chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for k, own in enumerate(batch.column("links").to_pylist()):
                for one in chain([(x["at"], x["source_at"]) for x in own]):
                    rows.append(k)
                    found.append(one)
            columns = zip(*found) if found else ((), (), (), ())
            yield pa.RecordBatch.from_arrays([*batch.select(["id", "source_id"]).take(pa.array(rows, pa.int64())).columns, *(pa.array(c, pa.int32()) for c in columns)], ["id", "source_id", "a0", "a1", "b0", "b1"])

    chained = paired.mapInArrow(chains, f"id {id_type}, source_id {id_type}, a0 int, a1 int, b0 int, b1 int")
    chained = materialize(chained.groupBy("id", "source_id").agg(F.collect_list(F.struct("a0", "a1", "b0", "b1")).alias("chains")))
    wanted = chained.select("id").unionByName(chained.select(F.col("source_id").alias("id"))).distinct().withColumn("key", F.xxhash64("id"))
    held = documents.sparkSession.sparkContext.broadcast(key_bitmap(wanted, "key"))

    def word_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(maybe_in(held.value, batch.column("key").to_numpy())))
            for part in slices(batch):
                words = find_words(part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array([_pack(words.hashes[a:b]) for a, b in zip(words.first[:-1], words.first[1:])], pa.binary())], ["id", "words"])

    words = materialize(texts.withColumn("key", F.xxhash64("id")).mapInArrow(word_hashes, f"id {id_type}, words binary").dropDuplicates(["id"]))
    sides = chained.join(words, "id").join(words.select(F.col("id").alias("source_id"), F.col("words").alias("source_words")), "source_id")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for k, (x, y, own) in enumerate(zip(batch.column("words"), batch.column("source_words"), batch.column("chains").to_pylist())):
                a, b = _unpack(x), _unpack(y)
                covered: list[tuple[int, int]] = []
                for c in own:
                    if any(s <= c["a0"] and c["a1"] <= e for s, e in covered):
                        continue
                    start, end, source, _, same = align(a, b, (c["a0"], c["a1"], c["b0"], c["b1"]))
                    if end - start >= MIN_WORDS and same >= MIN_AGREEMENT * (end - start):
                        covered.append((start, end))
                        rows.append(k)
                        found.append((start, end, source, same))
            columns = zip(*found) if found else ((), (), (), ())
            yield pa.RecordBatch.from_arrays([*batch.select(["id", "source_id"]).take(pa.array(rows, pa.int64())).columns, *(pa.array(c, pa.int32()) for c in columns)], ["id", "source_id", "start", "end", "source_start", "n_same"])

    measured = materialize(sides.select("id", "source_id", "words", "source_words", "chains").mapInArrow(measure, f"id {id_type}, source_id {id_type}, start int, end int, source_start int, n_same int"))
    return measured.unionByName(_window_repeats(words, chained, measured, id_type)).select(F.col("id").alias(id_column), "start", "end", "source_id", "source_start", "n_same")
