"""Near-duplicate texts from an inverted join over MinHash signatures.

A text is the set of its five-word shingles. Texts with equal sets form one
class. Each class is posted under every (coordinate, value) pair of its
signature. Values held by one class alone cannot match, so a class with too few
shared values is skipped; of the others only the rarest are posted, as many as
any two signatures with enough matches must have in common.

Every posting list is led by its most typical class. The members of a leader
are stored as differences from it: two members' exact overlap follows from
their differences, so members can be compared with each other in blocks of
bounded size without their texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.llm.membership import key_bitmap, maybe_in
from starcast.llm.words import find_words, mix, slices, windows
from starcast.operators.components import connected_components
from starcast.session import materialize

SHINGLE = 5
COORDINATES = 48
MIN_MATCHES = 28
"""Equal coordinates that make a candidate. Sets with a similarity of 0.85 fall short once in about 100,000 pairs."""
MIN_SIMILARITY = (85, 100)
"""Texts are linked when 100 * shared shingles >= 85 * shingles of both."""
BLOCK = 512
"""Members compared at a time."""
_FACTORS = np.random.default_rng(31).integers(1, 1 << 63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _shingles(hashes: np.ndarray) -> np.ndarray:
    """Distinct shingles of a text's words; a shorter text is one shingle."""
    return np.unique(windows(hashes, min(SHINGLE, len(hashes)))) if len(hashes) else hashes


def _set_key(shingles: np.ndarray) -> int:
    """A key that only equal sets share."""
    return int(mix(np.array([mix(shingles).sum() + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def _signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of every hash function, cut to 32 bits and numbered by its coordinate."""
    least = np.full(COORDINATES, np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 1 << 14):
        least = np.minimum(least, (shingles[None, at : at + (1 << 14)] * _FACTORS[:, None]).min(1))
    return ((mix(least) >> np.uint64(32)) | (np.arange(COORDINATES, dtype=np.uint64) << np.uint64(32))).view(np.int64)


def _sketches(texts: DataFrame, id_type: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = find_words(part.column("text"))
                n, keys, signatures = [], [], []
                for a, b in zip(words.first[:-1], words.first[1:]):
                    own = _shingles(words.hashes[a:b])
                    n.append(len(own))
                    keys.append(_set_key(own) if len(own) else None)
                    signatures.append(_signature(own) if len(own) else None)
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(n, pa.int64()), pa.array(keys, pa.int64()), pa.array(signatures, pa.list_(pa.int64()))], ["id", "n_shingles", "set_key", "signature"])

    return materialize(texts.mapInArrow(run, f"id {id_type}, n_shingles bigint, set_key bigint, signature array<bigint>"))


def _postings(sketches: DataFrame) -> DataFrame:
    """Rows (value, set_key, weight): the rarest shared values of each class that can have a partner."""
    classes = sketches.filter("set_key is not null").groupBy("set_key").agg(F.first("signature").alias("signature"))
    values = classes.select("set_key", F.explode("signature").alias("value"))
    shared = values.groupBy("value").agg(F.count("*").alias("n")).filter("n > 1")
    held = values.join(shared, "value").groupBy("set_key").agg(F.array_sort(F.collect_list(F.struct("n", "value"))).alias("held")).filter(F.size("held") >= MIN_MATCHES)
    weight = F.aggregate("held", F.lit(0.0), lambda total, x: total + F.log2(x["n"]))
    prefix = F.slice("held", F.lit(1), F.size("held") - (MIN_MATCHES - 1))
    return held.select("set_key", weight.alias("weight"), F.explode(prefix).alias("x")).select("set_key", "weight", F.col("x.value").alias("value"))


def _members(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Rows (leader, set_key, n, n_leader, linked, differences) for pairs of a leader and a member.

    Shingle sets are made again from the texts, only for classes in the pairs.
    """
    wanted = pairs.select(F.col("leader").alias("set_key")).unionByName(pairs.select("set_key")).distinct()
    held = texts.sparkSession.sparkContext.broadcast(key_bitmap(wanted, "set_key"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = find_words(part.column("text"))
                found = {}
                for a, b in zip(words.first[:-1], words.first[1:]):
                    own = _shingles(words.hashes[a:b])
                    if len(own) and (key := _set_key(own)) not in found and maybe_in(held.value, np.array([key], np.int64))[0]:
                        found[key] = own.tobytes()
                yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.int64()), pa.array(list(found.values()), pa.binary())], ["set_key", "shingles"])

    shingles = materialize(texts.select("text").mapInArrow(sets, "set_key bigint, shingles binary").dropDuplicates(["set_key"]).join(wanted, "set_key", "left_semi"))
    leaders = shingles.select(F.col("set_key").alias("leader"), F.col("shingles").alias("leading"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, n_leader, linked, differences = [], [], [], []
            for x, y in zip(batch.column("shingles"), batch.column("leading")):
                a, b = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                apart = np.setxor1d(a, b, assume_unique=True)
                n.append(len(a))
                n_leader.append(len(b))
                linked.append(bool(_similar((len(a) + len(b) - len(apart)) // 2, len(a) + len(b))))
                differences.append(apart.tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("leader"), batch.column("set_key"), pa.array(n, pa.int64()), pa.array(n_leader, pa.int64()), pa.array(linked), pa.array(differences, pa.binary())], ["leader", "set_key", "n", "n_leader", "linked", "differences"])

    joined = pairs.join(shingles, "set_key").join(leaders, "leader").select("leader", "set_key", "shingles", "leading")
    return materialize(joined.mapInArrow(compare, "leader bigint, set_key bigint, n bigint, n_leader bigint, linked boolean, differences binary"))


def _similar(shared, sizes):
    """Whether sets with so many shared shingles, and so many in total, are linked."""
    part, whole = MIN_SIMILARITY
    return whole * shared >= part * (sizes - shared)


def _block_links(left: pa.Table, right: pa.Table) -> list[tuple[int, int]]:
    """Links between unlinked members (left) and members (right) of one leader, thinned to a forest.

    The overlap of two differences is counted with one product of 0/1 matrices
    per run of values, whose size does not depend on how often a value occurs.
    """
    parts = [[np.frombuffer(x.as_buffer(), np.uint64) for x in side["differences"].combine_chunks()] for side in (left, right)]
    flat = [np.concatenate(p) if p else np.zeros(0, np.uint64) for p in parts]
    common = np.intersect1d(*flat)
    shared = np.zeros((len(left), len(right)), np.float32)
    places = []
    for side, values in zip(parts, flat):
        row = np.repeat(np.arange(len(side)), [len(x) for x in side])
        at = np.minimum(np.searchsorted(common, values), max(0, len(common) - 1))
        hit = common[at] == values if len(common) else np.zeros(len(values), bool)
        order = np.argsort(at[hit], kind="stable")
        places.append((row[hit][order], at[hit][order]))
    for low in range(0, len(common), 4096):
        ones = []
        for (row, at), size in zip(places, shared.shape):
            a, b = np.searchsorted(at, [low, low + 4096])
            block = np.zeros((size, min(4096, len(common) - low)), np.float32)
            block[row[a:b], at[a:b] - low] = 1
            ones.append(block)
        shared += ones[0] @ ones[1].T
    n, m = left["n"].to_numpy(), right["n"].to_numpy()
    own, other = ([len(x) for x in side] for side in parts)
    # |a & b| from |a ^ b| = |da ^ db|, where da and db are the differences from the leader.
    apart = np.add.outer(own, other) - 2 * shared
    sizes = np.add.outer(n, m)
    rows, columns = np.nonzero(_similar((sizes - apart) / 2, sizes))
    parent = {}

    def top(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    links = []
    a_keys, b_keys = left["set_key"].to_pylist(), right["set_key"].to_pylist()
    for i, j in zip(rows.tolist(), columns.tolist()):
        a, b = top(a_keys[i]), top(b_keys[j])
        if a != b:
            parent[a] = b
            links.append((a_keys[i], b_keys[j]))
    return links


def _member_links(members: DataFrame) -> DataFrame:
    """Links between members of the same leader of which at least one is not linked to the leader.

    Members linked to their leader are connected already. The others are
    compared with all members, block against block, so that no task holds more
    than two blocks of a leader however many members it has.
    """
    others = members.filter("leader != set_key")
    sizes = others.groupBy("leader").agg(F.count("*").alias("n_all"), F.sum((~F.col("linked")).cast("bigint")).alias("n_open")).filter("n_open > 0 and n_all > 1")
    blocks = sizes.select("leader", F.ceil(F.col("n_open") / BLOCK).cast("int").alias("rows"), F.ceil(F.col("n_all") / BLOCK).cast("int").alias("columns"))
    dealt = others.join(blocks, "leader")
    place = F.pmod(F.xxhash64("set_key"), F.lit(1 << 30))
    own = ["leader", "set_key", "n", "differences"]
    left = dealt.filter("not linked").select(*own, F.lit(True).alias("open"), (place % F.col("rows")).alias("row"), F.explode(F.sequence(F.lit(0), F.col("columns") - 1)).alias("column"))
    right = dealt.select(*own, F.lit(False).alias("open"), F.explode(F.sequence(F.lit(0), F.col("rows") - 1)).alias("row"), (place % F.col("columns")).alias("column"))
    grouped = left.unionByName(right).groupBy("leader", "row", "column").agg(F.collect_list(F.struct("set_key", "n", "differences", "open")).alias("members"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = []
            column = batch.column("members")
            for k in range(len(batch)):
                group = column.slice(k, 1).flatten()
                table = pa.Table.from_arrays(group.flatten(), ["set_key", "n", "differences", "open"])
                links += _block_links(table.filter(table["open"]), table.filter(pa.compute.invert(table["open"])))
            yield pa.RecordBatch.from_arrays([pa.array([a for a, _ in links], pa.int64()), pa.array([b for _, b in links], pa.int64())], ["a", "b"])

    return grouped.select("members").mapInArrow(link, "a bigint, b bigint")


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Groups of near-duplicate texts, one row per input row.

    Columns: the id, ``n_shingles``, ``component_id`` (smallest id of the
    group) and ``kept`` (true for the row with that id). Texts without words
    are linked with nothing; rows repeated with the same id are all kept or all
    dropped. A null id belongs to a group but never stands for it, and is kept
    only if the whole group has no id.
    """
    id_type = documents.schema[id_column].dataType.simpleString()
    texts = documents.select(documents[id_column].alias("id"), documents[text_column].alias("text"))
    sketches = _sketches(texts, id_type)
    postings = materialize(_postings(sketches))
    leaders = postings.groupBy("value").agg(F.count("*").alias("n"), F.max(F.struct("weight", "set_key")).alias("top")).filter("n > 1").select("value", F.col("top.set_key").alias("leader"))
    pairs = materialize(postings.join(leaders, "value").select("leader", "set_key").distinct())
    members = _members(texts, pairs)
    links = members.filter("linked and leader != set_key").select(F.col("leader").alias("a"), F.col("set_key").alias("b")).unionByName(_member_links(members))
    components = connected_components(links)
    placed = sketches.select("id", "n_shingles", "set_key").join(components.withColumnRenamed("node", "set_key"), "set_key", "left")
    placed = materialize(placed.select("id", "n_shingles", F.coalesce("component", "set_key").alias("component")))
    firsts = placed.filter("component is not null").groupBy("component").agg(F.min("id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    component = F.coalesce("first", "id")
    return placed.join(firsts, "component", "left").select(F.col("id").alias(id_column), "n_shingles", component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))
