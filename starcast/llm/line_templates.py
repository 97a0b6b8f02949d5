"""Remove lines that recur across documents, such as licence notes and navigation.

Lines are sorted into the leaves of a tree of fixed depth: by number of words,
then by their first words. In a leaf that many documents reach, a line has one
template as it stands and a few more that each leave a short stretch of it
open, so lines that differ in one name or date share a template, however many
other lines the leaf holds. Words with a digit are open everywhere, unless they
make up most of a line: rows of numbers must agree in their numbers.

Copies of a text share all their lines, which says nothing about the lines. Near
duplicates therefore count as one document and are treated alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm.membership import key_bitmap, maybe_in
from starcast.llm.near_duplicates import near_duplicates
from starcast.llm.words import Words, find_words, mix, slices
from starcast.operators.joins import lookup_join
from starcast.session import materialize, materialize_counted

LEADING_WORDS = 3
MIN_DOCUMENTS = 10
"""Documents that must hold a template before it is dropped. Near duplicates count once."""
OPEN_SHARE = 4
"""One in so many words of a line may be open."""
STRETCHES = 8
"""Places of the open stretch that are tried, evenly spread behind the first words."""
_VARIABLE = np.uint64(1)
_PLACE = np.uint64(0x9E3779B97F4A7C15)


class Lines(NamedTuple):
    """The lines that have words: first word and last word + 1, text, number within the text, leaf, and the keys of all words."""

    begin: np.ndarray
    end: np.ndarray
    text: np.ndarray
    number: np.ndarray
    leaf: np.ndarray
    keys: np.ndarray


def _text_key(id_column: str, text_column: str) -> Column:
    """Equal for rows with equal id and text, whose lines are decided alike."""
    return F.xxhash64(F.col(f"`{id_column}`").cast("string"), F.col(f"`{text_column}`"))


def _lines(words: Words, column: pa.Array) -> Lines:
    """Find the lines of texts. Word keys are hashes, or one value for words with a digit where most words have none."""
    # Breaks and digits are few beside words, so they look up their words, not the other way round.
    offsets = np.frombuffer(column.fill_null("").cast(pa.large_string()).buffers()[1], np.int64)[: len(words.first)]
    breaks = np.flatnonzero(words.data == 10)
    new = np.zeros(len(words.starts) + 1, bool)
    new[words.first[:-1]] = True
    new[np.searchsorted(words.starts, breaks)] = True
    begin = np.flatnonzero(new[:-1])
    end = np.append(begin[1:], len(words.starts))[: len(begin)]
    text = np.searchsorted(words.first, begin, "right") - 1
    number = np.searchsorted(breaks, words.starts[begin]) - np.searchsorted(breaks, (offsets - offsets[0])[text])
    digits = np.flatnonzero((words.data >= 48) & (words.data <= 57))
    numeric = np.unique(np.searchsorted(words.starts, digits, "right") - 1)
    line = np.searchsorted(begin, numeric, "right") - 1
    mostly_words = 2 * np.bincount(line, minlength=len(begin)) <= end - begin
    keys = words.hashes.copy()
    keys[numeric[mostly_words[line]]] = _VARIABLE
    leaf = mix((end - begin).astype(np.uint64) + np.uint64(7))
    for k in range(LEADING_WORDS):
        inside = begin + k < end
        leaf = mix(leaf + np.where(inside, keys[np.minimum(begin + k, len(keys) - 1)] if len(keys) else 0, 0).astype(np.uint64))
    return Lines(begin, end, text, number, leaf, keys)


def _templates(lines: Lines, some: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Templates of the chosen lines, as places in ``some`` and keys."""
    begin, end = lines.begin[some], lines.end[some]
    place = np.arange(len(lines.keys)) - np.repeat(lines.begin, lines.end - lines.begin)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(lines.keys + place.astype(np.uint64) * _PLACE))])
    whole = lines.leaf[some] + sums[end] - sums[begin]
    length = (end - begin) // OPEN_SHARE
    room = end - begin - LEADING_WORDS - length
    rows, keys, before = [np.arange(len(some))], [mix(whole)], np.full(len(some), -1)
    for k in range(STRETCHES):
        start = begin + LEADING_WORDS + k * np.maximum(room, 0) // (STRETCHES - 1)
        fresh = np.flatnonzero((length > 0) & (room >= 0) & (start != before))
        a = start[fresh]
        rows.append(fresh)
        keys.append(mix(whole[fresh] - (sums[a + length[fresh]] - sums[a])))
        before = start
    return np.concatenate(rows), np.concatenate(keys).view(np.int64)


def recurring_lines(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Lines to drop, as rows (key, line): ``key`` tells the text, ``line`` counts from 0.

    A template is dropped when at least 10 documents hold it that are not near
    duplicates of each other. It stays in the document with the smallest id and
    in the near duplicates of that one, so that copies lose the same lines.
    Texts without an id or without words have no such lines.
    """
    id_type = documents.schema[id_column].dataType.simpleString()
    text = F.col(f"`{text_column}`")
    texts = documents.select(_text_key(id_column, text_column).alias("key"), F.xxhash64(text).alias("content"), F.col(f"`{id_column}`").alias("id"), text.alias("text")).filter("id is not null")

    def leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                lines = _lines(find_words(part.column("text")), part.column("text"))
                pairs = np.unique(np.stack([lines.text.astype(np.uint64), lines.leaf]), axis=1)
                yield pa.RecordBatch.from_arrays([part.column("content").take(pa.array(pairs[0].astype(np.int64))), pa.array(pairs[1].view(np.int64))], ["content", "leaf"])

    # Exact copies count once from the start; near ones are told apart below, among the texts that matter.
    reached = texts.select("content", "text").mapInArrow(leaves, "content bigint, leaf bigint").distinct().groupBy("leaf").agg(F.count("*").alias("n")).filter(F.col("n") >= MIN_DOCUMENTS)
    held = documents.sparkSession.sparkContext.broadcast(key_bitmap(reached, "leaf"))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                lines = _lines(find_words(part.column("text")), part.column("text"))
                some = np.flatnonzero(maybe_in(held.value, lines.leaf))
                at, templates = _templates(lines, some)
                rows = pa.array(lines.text[some[at]])
                columns = [part.column(c).take(rows) for c in ("key", "content", "id")]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(lines.number[some[at]], pa.int32()), pa.array(templates)], ["key", "content", "id", "line", "template"])

    placed = materialize(texts.mapInArrow(pick, f"key bigint, content bigint, id {id_type}, line int, template bigint"))
    common = placed.select("template", "content").distinct().groupBy("template").agg(F.count("*").alias("n")).filter(F.col("n") >= MIN_DOCUMENTS)
    common, n_common = materialize_counted(common.select("template"))
    placed = materialize(lookup_join(placed, common, ["template"], "left_semi", n_common))
    holders, n_holders = materialize_counted(placed.select("id").distinct())
    copies = near_duplicates(lookup_join(texts.select("id", "text"), holders, ["id"], "left_semi", n_holders), "id")
    copies, n_copies = materialize_counted(copies.filter("not kept and id is not null").groupBy("id").agg(F.min("component_id").alias("group")))
    placed = lookup_join(placed, copies, ["id"], "left", n_copies).withColumn("group", F.coalesce("group", "id"))
    recurring = placed.select("template", "group").distinct().groupBy("template").agg(F.count("*").alias("n"), F.min("group").alias("first")).filter(F.col("n") >= MIN_DOCUMENTS)
    recurring, n_recurring = materialize_counted(recurring.select("template", "first"))
    return lookup_join(placed, recurring, ["template"], "inner", n_recurring).filter(F.col("group") != F.col("first")).select("key", "line").distinct()


def drop_recurring_lines(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", count_column: str | None = "n_dropped_lines") -> DataFrame:
    """Take recurring lines out of the texts. All rows and columns stay; ``count_column`` is added, in place of one of that name.

    A text may become empty. Null texts stay null.
    """
    dropped = recurring_lines(documents, id_column, text_column).groupBy(F.col("key").alias("__key")).agg(F.collect_set("line").alias("__lines"))
    joined = documents.withColumn("__key", _text_key(id_column, text_column)).join(dropped, "__key", "left")
    text = F.col(f"`{text_column}`")
    kept = F.filter(F.transform(F.split(text, "\n", -1), lambda x, i: F.struct(x.alias("x"), i.alias("i"))), lambda s: ~F.array_contains("__lines", s["i"]))
    cut = F.when(F.col("__lines").isNull(), text).otherwise(F.array_join(kept["x"], "\n"))
    columns = [(cut if c == text_column else F.col(f"`{c}`")).alias(c) for c in documents.columns if c != count_column]
    return joined.select(*columns, *([F.coalesce(F.size("__lines"), F.lit(0)).alias(count_column)] if count_column else []))
