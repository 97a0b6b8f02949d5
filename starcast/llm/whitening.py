"""Whitening of embeddings: uncorrelated components of unit variance along the leading directions.

Entries become whole numbers first. Their sums and products are added up
without rounding, so the covariance does not depend on how the rows are spread
over tasks. Only sums per dimension and per pair of dimensions leave the
tasks; the eigenvectors are found on the driver from that small matrix.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm.spectrum import SlicedSpectrum

SCALE = 1024
OFFSET = 100_000
COMPONENTS = 8
LARGEST = float(1 << 50)
_CHUNK = 8192


class Whitening(NamedTuple):
    """``center`` is the rounded mean and ``shift`` what the exact mean adds to it."""

    n: int
    sums: list[int]
    center: np.ndarray
    shift: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    trace: float


def _usable(embeddings: DataFrame, vector_column: str) -> DataFrame:
    def bad(entry: Column) -> Column:
        return ~F.coalesce(F.abs(entry) < LARGEST, F.lit(False))

    return embeddings.filter(F.col(f"`{vector_column}`").isNotNull() & ~F.exists(f"`{vector_column}`", bad))


def _dimensions(usable: DataFrame, vector_column: str) -> int:
    """The most common length of the vectors, the greater one on ties."""
    counts = usable.groupBy(F.size(f"`{vector_column}`").alias("size")).count()
    first = counts.orderBy(F.desc("count"), F.desc("size")).first()
    return first["size"] if first else 0


def _whole(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Blocks of rows as whole numbers, each with the place of its first row."""
    for i in range(0, len(column), _CHUNK):
        part = column.slice(i, _CHUNK)
        entries = part.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(part), size)
        yield i, np.floor(SCALE * entries).astype(np.int64) + OFFSET


def _products(x: np.ndarray) -> np.ndarray:
    """Sum of the outer products of rows of whole numbers, exact.

    Floating-point products of whole numbers are exact while their sums stay
    under 2^53, which bounds the rows multiplied at once.
    """
    top = int(np.abs(x).max(initial=1))
    rows = (1 << 53) // (top * top) if top else len(x)
    if rows == 0:
        return x.T.astype(object) @ x.astype(object)
    total = np.zeros((x.shape[1], x.shape[1]), object)
    for i in range(0, len(x), rows):
        part = x[i : i + rows].astype(float)
        total += (part.T @ part).astype(np.int64)
    return total


def _exact_sums(vectors: DataFrame, size: int, summed, cells: int) -> tuple[int, list[int]]:
    """Row count, and sums over all rows of the ``cells`` whole numbers that ``summed`` gives for a block of rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, np.zeros(cells, object)
        for batch in batches:
            for _, x in _whole(batch.column("vector"), size):
                n += len(x)
                total = total + summed(x)
        if n:
            yield pa.RecordBatch.from_pydict({"cell": pa.array(range(-1, cells), pa.int32()), "total": [str(n), *map(str, total)]})

    partial = vectors.mapInArrow(run, "cell int, total string")
    found = {r["cell"]: int(r["total"]) for r in partial.groupBy("cell").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()}
    return found.get(-1, 0), [found.get(i, 0) for i in range(cells)]


def fit(embeddings: DataFrame, vector_column: str = "embedding", components: int = COMPONENTS) -> Whitening:
    """Mean, covariance and leading eigenvectors of all usable vectors.

    Each entry c counts as ``floor(1024 c) + 100000``. Vectors that are null or
    hold a null, non-finite or huge (2^50 or more) entry are not usable, nor are
    those of another length than most. Directions without variance are left out,
    so there may be fewer than ``components``, and none for a single vector.
    """
    usable = _usable(embeddings, vector_column)
    size = _dimensions(usable, vector_column)
    vectors = usable.filter(F.size(f"`{vector_column}`") == size).select(F.col(f"`{vector_column}`").alias("vector"))
    n, sums = _exact_sums(vectors, size, lambda x: x.sum(axis=0), size) if size else (0, [])
    center = np.array([round(s / n) for s in sums], np.int64)
    if not n:
        return Whitening(0, sums, center, np.zeros(size), np.zeros(0), np.zeros((0, size)), 0.0)
    upper = np.triu_indices(size)
    _, products = _exact_sums(vectors, size, lambda x: _products(x - center)[upper], len(upper[0]))
    left = [s - n * int(c) for s, c in zip(sums, center)]
    covariance = np.zeros((size, size))
    for i, j, product in zip(*upper, products):
        covariance[i, j] = covariance[j, i] = (n * product - left[i] * left[j]) / (n * n)
    trace = float(np.trace(covariance))
    if trace == 0:
        return Whitening(n, sums, center, np.array([r / n for r in left]), np.zeros(0), np.zeros((0, size)), trace)
    values, directions = SlicedSpectrum(covariance).leading(components)
    held = values > size * np.finfo(float).eps * trace
    return Whitening(n, sums, center, np.array([r / n for r in left]), values[held], directions[held], trace)


def _project(x: np.ndarray, model: Whitening) -> np.ndarray:
    return ((x - model.center) - model.shift) @ (model.vectors / np.sqrt(model.values)[:, None]).T


def _deviation(x: np.ndarray, model: Whitening) -> pa.Array:
    """Sum of ``(n x - sum)^2`` over the dimensions; null where it does not fit a long.

    Unsigned arithmetic wraps around, so the result is exact wherever it fits.
    """
    sums = np.array([s % (1 << 64) for s in model.sums], np.uint64)
    scaled = x.astype(np.uint64) * np.uint64(model.n) - sums
    size = (((x - model.center) - model.shift) ** 2).sum(axis=1) * float(model.n) ** 2
    return pa.array((scaled * scaled).sum(axis=1).astype(np.int64), pa.int64(), mask=size >= 2.0**62.99)


def whiten(embeddings: DataFrame, model: Whitening, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Rows (id, deviation, whitened) of every usable vector; ``whitened`` has an entry per component.

    ``deviation`` is the squared distance from the mean times n squared, an
    exact whole number. Ids may be null or repeated; other columns are ignored.
    """
    id_type = embeddings.schema[id_column].dataType.simpleString()
    size = len(model.center)
    usable = _usable(embeddings, vector_column).filter(F.size(f"`{vector_column}`") == size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, x in _whole(batch.column("vector"), size):
                whitened = _project(x, model)
                offsets = np.arange(len(x) + 1, dtype=np.int32) * whitened.shape[1]
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(whitened.ravel()))
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(i, len(x)), _deviation(x, model), lists], [id_column, "deviation", "whitened"])

    source = usable.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{vector_column}`").alias("vector"))
    return source.mapInArrow(run, f"`{id_column}` {id_type}, deviation bigint, whitened array<double>")


def identity_error(whitened: DataFrame) -> float | None:
    """Largest absolute entry of the covariance of ``whitened`` minus the identity; null without components."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, None
        for batch in batches:
            if len(batch):
                w = batch.column("whitened").flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
                n, total = n + len(w), w.T @ w + (0 if total is None else total)
        if total is not None:
            yield pa.RecordBatch.from_pydict({"cell": pa.array(range(-1, total.size), pa.int32()), "total": np.append(float(n), total.ravel())})

    partial = whitened.select("whitened").mapInArrow(run, "cell int, total double")
    found = {r["cell"]: r["total"] for r in partial.groupBy("cell").agg(F.sum("total").alias("total")).collect()}
    if len(found) < 2:
        return None
    size = round((len(found) - 1) ** 0.5)
    covariance = np.array([found[i] for i in range(size * size)]).reshape(size, size) / found[-1]
    return float(np.abs(covariance - np.eye(size)).max())
