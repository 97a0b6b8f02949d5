"""Exact byte-pair encoding by dynamic programming over prefixes, and decoding.

Applying merges one by one is replaced by a rule on neighbours: two tokens may
stand side by side exactly if encoding their joined text gives back these two
tokens. Every prefix of a word then has one possible last token, namely the one
vocabulary entry ending there that may follow the last token of the shorter
prefix. An automaton over the vocabulary finds all entries ending at each
character, and back-pointers from the end of the word give the ids.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from starcast.llm.words import find_words, slices

_END = "\x00"
_BREAK = "\n"
"""Stands between words that are split together; no word holds it."""
_KEPT = 1 << 18
"""Pieces of words, and as many pairs of tokens, that a worker remembers: a few dozen MB."""


@lru_cache(maxsize=1)
def _byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte: itself where printable in Latin-1, else the next one from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    table = {b: chr(b) for b in plain}
    for b in range(256):
        if b not in table:
            table[b] = chr(256 + len(table) - len(plain))
    return table


class WordBpe:
    """Encoder for a vocabulary file of word-end BPE: NFC, lower case, white space dropped."""

    def __init__(self, file_text: str):
        spec = json.loads(file_text)
        model = spec["model"]
        self.end = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        self.names = {i: t for t, i in self.ids.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names |= {i: t for t, i in self.special.items()}
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(f"(?:{split['pattern']['Regex']})|{_BREAK}")
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.automaton = ahocorasick.Automaton()
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        made = {a + b for a, b in merges}
        base = [t for t in self.ids if t not in made and t not in self.special]
        order = {t: k for k, t in enumerate(base)}
        self.parts: list[tuple[int, int]] = [(k, k) for k in range(len(base))]
        self.pairs: dict[tuple[int, int], int] = {}
        for a, b in merges:
            if a + b in order:
                raise ValueError(f"two merges make {a + b!r}; a token needs a single history")
            order[a + b] = len(self.parts)
            self.pairs[order[a], order[b]] = len(self.parts)
            self.parts.append((order[a], order[b]))
        self.n_base = len(base)
        self.order_ids = [self.ids[t] for t in order]
        for t, k in order.items():
            key = t[: -len(self.end)] + _END if t.endswith(self.end) and t != self.end else t
            self.automaton.add_word(key, (k, len(key)))
        self.automaton.make_automaton()
        self.fits: dict[int, bool] = {}
        self.characters = _byte_characters()
        names = [self.names.get(i, "") for i in range(max(self.names) + 1)]
        self.id_texts = pa.array([f" {i}" for i in range(len(names))], pa.large_string())
        self.name_texts = pa.array([f" {name}" for name in names], pa.large_string())
        self.forget()

    def _compatible(self, left: int, right: int) -> bool:
        """Whether no merge would join or cut across the border of two tokens.

        Tokens are numbered in merge order. Undoing the latest merge of the two
        sides again and again visits every pair that met at the border; such a
        pair would have merged if its own merge came before the one just undone.
        """
        parts, pairs = self.parts, self.pairs
        bound = len(parts)
        while True:
            joined = pairs.get((left, right))
            if joined is not None and joined < bound:
                return False
            if left < self.n_base and right < self.n_base:
                return True
            if left > right:
                bound, left = left, parts[left][1]
            else:
                # Merges at equal rank apply from the left, so the border pair still comes first.
                bound, right = right + 1, parts[right][0]

    def encode_piece(self, piece: str) -> list[int]:
        """Ids of one pre-token, given as byte characters."""
        n = len(piece) + 1
        last = [-1] * (n + 1)
        back = [0] * (n + 1)
        fits, size = self.fits, len(self.parts)
        for at, (token, length) in self.automaton.iter(piece + _END):
            end = at + 1
            if last[end] >= 0:
                continue
            start = end - length
            if start:
                before = last[start]
                if before < 0:
                    continue
                key = before * size + token
                good = fits.get(key)
                if good is None:
                    if len(fits) > _KEPT:
                        fits.clear()
                    good = fits[key] = self._compatible(before, token)
                if not good:
                    continue
            last[end], back[end] = token, start
        out, end = [], n
        while end:
            out.append(self.order_ids[last[end]])
            end = back[end]
        return out[::-1]

    def split(self, text: str) -> list[str | int]:
        """The pre-tokens and line breaks of a text, and the ids of the special tokens in it."""
        out: list[str | int] = []
        for part in self.specials.split(text) if self.specials else [text]:
            if part in self.special:
                out.append(self.special[part])
            else:
                # Each letter is lowered by itself, so a sigma never takes its form for word ends.
                out += self.pieces.findall(unicodedata.normalize("NFC", part).replace("Σ", "σ").lower())
        return out

    def forget(self) -> None:
        """Give back the memory of kept pieces; a worker process outlives its task."""
        self.fits.clear()
        self.known: dict[str | int, int] = {_BREAK: 0}
        self.known_ids = array("i")
        self.known_ends = array("i", [0, 0])

    def encode_pieces(self, pieces: list[str | int]) -> pa.ListArray:
        """Ids of each piece that ``split`` gives (none for a line break); a piece is encoded when first met."""
        if len(self.known) > _KEPT:
            self.forget()
        known = self.known
        for piece in set(pieces).difference(known):
            ids = [piece] if isinstance(piece, int) else self.encode_piece(piece.encode().decode("latin-1").translate(self.characters))
            known[piece] = len(known)
            self.known_ids.extend(ids)
            self.known_ends.append(len(self.known_ids))
        lists = pa.ListArray.from_arrays(np.array(self.known_ends, np.int32), np.array(self.known_ids, np.int32))
        return lists.take(pa.array(np.fromiter(map(known.__getitem__, pieces), np.int32, len(pieces))))

    def encode_words(self, words: list[bytes]) -> pa.ListArray:
        """Ids of each word; words hold no ASCII white space."""
        if not words:
            return pa.array([], pa.list_(pa.int32()))
        pieces = self.split(_BREAK.encode().join(words).decode("utf-8", "replace"))
        breaks = [i for i, piece in enumerate(pieces) if piece == _BREAK]
        encoded = self.encode_pieces(pieces)
        return pa.ListArray.from_arrays(_ends(encoded)[[0, *breaks, len(pieces)]].astype(np.int32), encoded.flatten())

    def encode(self, text: str) -> list[int]:
        """Ids of any text."""
        return self.encode_pieces(self.split(text)).flatten().to_pylist()

    def decode(self, ids: list[int]) -> str:
        """Token texts joined by spaces, as a vocabulary file without a decoder defines it."""
        return " ".join([self.names[i] for i in ids])


def _ends(lists: pa.ListArray) -> np.ndarray:
    """Where each list ends among the values of all, after a zero."""
    return np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False), dtype=np.int64)])


def _digests(tokens: pa.LargeStringArray, ends: np.ndarray) -> list[str]:
    """SHA-256 of the tokens of each text, end to end without the first space; ``ends`` as from ``_ends``."""
    _, offsets, data = tokens.buffers()
    at = np.frombuffer(offsets, np.int64)[ends].tolist() if len(tokens) else [0] * len(ends)
    held = memoryview(data if data is not None else b"")
    return [hashlib.sha256(held[a + 1 : b]).hexdigest() for a, b in zip(at, at[1:])]


@lru_cache(maxsize=2)
def _encoder(file_text: str) -> WordBpe:
    return WordBpe(file_text)


def read_vocabulary(tokenizer_dir: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """Text of a vocabulary file; the folder defaults to the variable TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def encode_documents(documents: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text", with_ids: bool = True) -> DataFrame:
    """Encode whole texts and decode the ids again, one row for each input row.

    Columns: the id, ``n_tokens``, ``ids`` (array of int, if ``with_ids``), and
    the SHA-256 of the ids (decimal, joined by a space) and of the decoded text.
    Null and empty texts have no ids; ids may be null or repeated. The text is
    cut at ASCII white space, which no token crosses. The distinct words of a few
    MB of text are split together, and a piece that many of them share, such as a
    word with and without a comma, is encoded once. ``vocabulary`` is the content
    of the file, which is of fixed size and travels with the job.
    """
    held = documents.sparkSession.sparkContext.broadcast(vocabulary)
    id_type = documents.schema[id_column].dataType.simpleString()
    schema = f"`{id_column}` {id_type}, n_tokens bigint, {'ids array<int>, ' if with_ids else ''}ids_sha256 string, decoded_sha256 string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(held.value)
        for batch in batches:
            for part in slices(batch, "text"):
                words = find_words(part.column("text"), lower=False)
                _, at, back = np.unique(words.hashes, return_index=True, return_inverse=True)
                data = words.data.tobytes()
                known = encoder.encode_words([data[s:e] for s, e in zip(words.starts[at].tolist(), words.ends[at].tolist())])
                encoded = known.take(pa.array(back))
                ids, ends = encoded.flatten(), _ends(encoded)[words.first]
                out = {id_column: part.column("id"), "n_tokens": pa.array(np.diff(ends), pa.int64())}
                if with_ids:
                    out["ids"] = pa.ListArray.from_arrays(ends.astype(np.int32), ids)
                for column, texts in (("ids_sha256", encoder.id_texts), ("decoded_sha256", encoder.name_texts)):
                    out[column] = pa.array(_digests(texts.take(ids), ends), pa.string())
                yield pa.RecordBatch.from_pydict(out)
        encoder.forget()

    return documents.select(documents[id_column].alias("id"), documents[text_column].alias("text")).mapInArrow(run, schema)
