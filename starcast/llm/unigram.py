"""Token counts under a unigram model, scored once per shared word prefix.

The best segmentation of a word's first characters does not depend on what
follows. The distinct words of a batch are therefore laid out as a trie, one
level per byte, and the forward scores are computed once per trie node; the
count at the node where a word ends is its number of tokens.

Very long words, such as encoded blobs, share no prefixes worth a level per
byte. An automaton over the pieces walks each of them once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starcast.llm.words import WordMemo, find_words, slices

WORD_START = "▁"
_BASE = np.uint64(0xD6E8FEB86659FD93)
_VALUE = np.random.default_rng(21).integers(1, 1 << 63, 256, dtype=np.uint64)
_UNKNOWN_PENALTY = 10.0
LONG_WORD = 400
"""Bytes from which on a word is counted by itself."""


def read_pieces(tokenizer_dir: str | None = None, name: str = "piece_bpe_32k.model") -> list[tuple[str, float]]:
    """Text pieces of a vocabulary file with log probabilities.

    The file ranks its pieces by merge order but gives no probabilities; they
    follow Zipf's law over that order. Control and byte pieces are left out.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name))
    kept = [model.id_to_piece(i) for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i))]
    weight = 1.0 / (np.arange(len(kept)) + 2.7)
    return list(zip(kept, np.log(weight / weight.sum()).tolist()))


class PrefixCounter:
    """Counts tokens of many distinct words at once. A character without a piece counts once per byte."""

    def __init__(self, pieces: list[tuple[str, float]]):
        by_length: dict[int, list[tuple[int, float]]] = {}
        for piece, score in pieces:
            h = 0
            for b in piece.encode():
                h = (h * int(_BASE) + int(_VALUE[b])) & (1 << 64) - 1
            by_length.setdefault(len(piece.encode()), []).append((h, score))
        self.tables = {k: (np.array([h for h, _ in sorted(v)], np.uint64), np.array([s for _, s in sorted(v)])) for k, v in by_length.items()}
        self.longest = max(by_length)
        self.unknown = min(s for _, s in pieces) - _UNKNOWN_PENALTY
        self.pieces = pieces
        self.automaton: ahocorasick.Automaton | None = None
        self.powers = np.array([pow(int(_BASE), k, 1 << 64) for k in range(self.longest + 1)], np.uint64)

    def count_long(self, word: bytes) -> int:
        """Tokens of one word, keeping only as many forward scores as the longest piece needs."""
        if self.automaton is None:
            self.automaton = ahocorasick.Automaton()
            for piece, score in self.pieces:
                key = piece.encode().decode("latin-1")
                self.automaton.add_word(key, (len(key), score))
            self.automaton.make_automaton()
        text = (WORD_START.encode() + word).decode("latin-1")
        ring = max(self.longest, 4) + 1
        best, count = [0.0] * ring, [0] * ring
        matches = self.automaton.iter(text)
        end, found = next(matches, (len(text), None))
        width = seen = 0
        for at, character in enumerate(text):
            if not "\x80" <= character < "\xc0":
                width, seen = 1 + (character >= "\xc0") + (character >= "\xe0") + (character >= "\xf0"), 0
            seen += 1
            steps = []
            while end == at:
                steps.append((*found, 1))
                end, found = next(matches, (len(text), None))
            if seen == width and all(k != width for k, _, _ in steps):
                steps.append((width, self.unknown, width))
            top, tokens = -np.inf, 0
            for k, gain, n in sorted(steps):
                total = best[(at + 1 - k) % ring] + gain
                if total > top:
                    top, tokens = total, count[(at + 1 - k) % ring] + n
            best[(at + 1) % ring], count[(at + 1) % ring] = top, tokens
        return count[len(text) % ring]

    def __call__(self, words: list[bytes]) -> np.ndarray:
        out = np.zeros(len(words), np.int64)
        long = np.array([len(w) >= LONG_WORD for w in words], bool)
        out[long] = [self.count_long(w) for w in words if len(w) >= LONG_WORD]
        out[~long] = self._count_short([w for w in words if len(w) < LONG_WORD])
        return out

    def _count_short(self, words: list[bytes]) -> np.ndarray:
        words = [WORD_START.encode() + w for w in words]
        out = np.zeros(len(words), np.int64)
        lengths = np.array([len(w) for w in words], np.int64)
        starts = np.cumsum(lengths) - lengths
        data = np.frombuffer(b"".join(words), np.uint8)
        node = np.zeros(len(words), np.int64)
        active = np.arange(len(words))
        # One entry per level: parent node, prefix hash, best score, tokens of the best segmentation.
        levels = {0: (np.zeros(1, np.int64), np.zeros(1, np.uint64), np.zeros(1), np.zeros(1, np.int64))}
        width, seen = np.zeros(1, np.int64), np.zeros(1, np.int64)
        depth = 0
        while len(active):
            keys, back = np.unique(node[active] * 256 + data[starts[active] + depth], return_inverse=True)
            parent, byte = keys >> 8, keys & 255
            depth += 1
            hashes = levels[depth - 1][1][parent] * _BASE + _VALUE[byte]
            leads = (byte & 0xC0) != 0x80
            width = np.where(leads, 1 + (byte >= 0xC0) + (byte >= 0xE0) + (byte >= 0xF0), width[parent])
            seen = np.where(leads, 1, seen[parent] + 1)
            best, count = np.full(len(keys), -np.inf), np.zeros(len(keys), np.int64)
            above = parent
            for k in range(1, min(depth, max(self.longest, 4)) + 1):
                up, h, score, tokens = levels[depth - k]
                hit = np.zeros(len(keys), bool)
                gain = np.full(len(keys), self.unknown)
                if k in self.tables:
                    known, scores = self.tables[k]
                    rest = hashes - h[above] * self.powers[k]
                    at = np.minimum(np.searchsorted(known, rest), len(known) - 1)
                    hit = known[at] == rest
                    gain = np.where(hit, scores[at], gain)
                whole = (seen == width) & (width == k) & ~hit
                total = score[above] + gain
                better = (hit | whole) & (total > best)
                best = np.where(better, total, best)
                count = np.where(better, tokens[above] + np.where(hit, 1, k), count)
                above = up[above]
            levels[depth] = (parent, hashes, best, count)
            levels.pop(depth - max(self.longest, 4) - 1, None)
            node[active] = back
            ended = lengths[active] == depth
            out[active[ended]] = count[back[ended]]
            active = active[~ended]
        return out


def token_counts(documents: DataFrame, pieces: list[tuple[str, float]], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Number of words and of unigram tokens of each whole text, one row per input row.

    A null or empty text has none; ids may be null or repeated, and other
    columns are ignored. Capitals count as written, as the vocabulary has pieces
    of its own for them. ``pieces`` has a fixed size and travels with the job.
    """
    held = documents.sparkSession.sparkContext.broadcast(pieces)
    id_type = documents.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = WordMemo(PrefixCounter(held.value))
        for batch in batches:
            for part in slices(batch):
                words = find_words(part.column("text"), lower=False)
                tokens = words.per_text(memo(words))
                yield pa.RecordBatch.from_pydict({id_column: part.column("id"), "n_words": pa.array(np.diff(words.first), pa.int64()), "n_tokens": pa.array(tokens, pa.int64())})

    return documents.select(documents[id_column].alias("id"), documents[text_column].alias("text")).mapInArrow(run, f"`{id_column}` {id_type}, n_words bigint, n_tokens bigint")
