"""Words of whole Arrow text columns, found and hashed with numpy instead of a loop per word.

A word is a run of bytes other than the ASCII white space ``\\x20\\x09-\\x0D``.
Upper-case ASCII letters count as lower case. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
_STEP_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUE = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
_STEPS = np.random.default_rng(12).integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_tables: dict[str, np.ndarray] = {}


class Words(NamedTuple):
    """All words of some texts. ``first[i]:first[i + 1]`` are the words of text i."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum of a value per word over each text."""
        total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
        return total[self.first[1:]] - total[self.first[:-1]]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit moves every output bit."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(name: str, base: np.uint64, n: int) -> np.ndarray:
    if len(_tables.get(name, ())) < n:
        steps = np.full(max(n, _STEP_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _tables[name] = np.multiply.accumulate(steps)
    return _tables[name][:n]


def text_bytes(column: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the offset of each text (one more than texts)."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    held = column.buffers()[2]
    data = np.frombuffer(held, np.uint8)[offsets[0] : offsets[-1]] if held is not None and len(offsets) else np.zeros(0, np.uint8)
    return (_LOWER[data] if lower else data), offsets - offsets[0]


def _text_steps(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts of at most ``size`` bytes together; a longer text stands alone."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, "right")) - 1)
        yield i, min(j, n)
        i = min(j, n)


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Split a batch between rows so that each part holds a bounded amount of text."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    offsets = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
    for i, j in _text_steps(offsets, size):
        yield batch.slice(i, j - i)


def find_words(column: pa.Array, lower: bool = True) -> Words:
    """Find and hash the words of each text of a column."""
    data, offsets = text_bytes(column, lower)
    starts, ends, hashes = [], [], []
    for i, j in _text_steps(offsets, _STEP_BYTES):
        a, b = int(offsets[i]), int(offsets[j])
        if a == b:
            continue
        part = data[a:b]
        inside = ~_SPACE[part]
        begins, closes = inside.copy(), inside.copy()
        cut = offsets[i + 1 : j] - a
        cut = cut[(cut > 0) & (cut < b - a)]
        before, after = inside[:-1].copy(), inside[1:].copy()
        before[cut - 1] = False
        after[cut - 1] = False
        begins[1:] &= ~before
        closes[:-1] &= ~after
        s, e = np.flatnonzero(begins), np.flatnonzero(closes) + 1
        total = np.zeros(b - a + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[part] * _powers("up", _BASE, b - a), out=total[1:])
        hashes.append(mix((total[e] - total[s]) * _powers("down", _INVERSE, b - a + 1)[s]))
        starts.append(s + a)
        ends.append(e + a)
    empty = np.zeros(0, np.int64)
    s = np.concatenate(starts) if starts else empty
    e = np.concatenate(ends) if ends else empty
    h = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
    return Words(data, s, e, h, np.searchsorted(s, offsets))


def windows(hashes: np.ndarray, size: int, keep: tuple[int, ...] | None = None) -> np.ndarray:
    """A hash for each run of ``size`` words; ``keep`` names the positions that count."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(size) if keep is None else keep:
        total += hashes[k : k + n] * _STEPS[k]
    return mix(total)


class WordMemo:
    """Values of distinct words, computed once per worker and kept up to a fixed number.

    ``compute`` gets the bytes of words not seen before and returns one row of values for each.
    """

    def __init__(self, compute: Callable[[list[bytes]], np.ndarray], limit: int = 1 << 20):
        self.compute, self.limit = compute, limit
        self.keys = np.zeros(0, np.uint64)
        self.values: np.ndarray | None = None

    def __call__(self, words: Words) -> np.ndarray:
        """A row of values for every word of ``words``."""
        distinct, at, back = np.unique(words.hashes, return_index=True, return_inverse=True)
        found = np.searchsorted(self.keys, distinct)
        known = np.zeros(len(distinct), bool)
        inside = found < len(self.keys)
        known[inside] = self.keys[found[inside]] == distinct[inside]
        new = np.flatnonzero(~known)
        data = words.data
        fresh = self.compute([data[s:e].tobytes() for s, e in zip(words.starts[at[new]].tolist(), words.ends[at[new]].tolist())])
        out = np.empty((len(distinct), *fresh.shape[1:]), fresh.dtype)
        out[new] = fresh
        if self.values is not None:
            out[known] = self.values[found[known]]
        if self.values is None or len(self.keys) + len(new) > self.limit:
            self.keys, self.values = distinct, out
        elif len(new):
            keys = np.concatenate([self.keys, distinct[new]])
            order = np.argsort(keys, kind="stable")
            self.keys, self.values = keys[order], np.concatenate([self.values, fresh])[order]
        return out[back]
