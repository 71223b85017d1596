"""Byte-level BPE: texts to token ids and back.

Merging byte pairs by rank gives a token sequence in which every two
neighbours are compatible: joined and merged afresh, their bytes give the same
two tokens. Conversely only one sequence with that property spells a text. So
the encoder takes the longest token at each position, and steps back to
shorter ones when neighbours are incompatible. An Aho-Corasick automaton over
the vocabulary (bytes mapped one to one to Latin-1 characters) finds all
candidate tokens of a piece in one pass; a position found to be a dead end is
never tried again, so the work is linear in the piece.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

# Contractions, letters, digits, other signs (each with a leading space), white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

CACHED_PARTS = 500_000
LONGEST_CACHED = 40


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes by id, and each token's last merge (itself if it has none)."""

    tokens: list[bytes]
    left: list[int]
    right: list[int]


def load_vocabulary(ranks_path: str) -> Vocabulary:
    """Read a rank file: a base64 token and its id per line, ids from 0 without gaps."""
    lines = (line.split() for line in Path(ranks_path).read_bytes().splitlines() if line.strip())
    ids = {base64.b64decode(token): int(rank) for token, rank in lines}
    tokens = sorted(ids, key=ids.__getitem__)
    if [ids[t] for t in tokens] != list(range(len(tokens))):
        raise ValueError(f"{ranks_path}: ids must count from 0 without gaps")
    left, right = [], []
    for rank, token in enumerate(tokens):
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            merged = [ids.get(a + b, rank) for a, b in zip(parts, parts[1:])]
            best = min(merged)
            if best >= rank:
                break
            at = merged.index(best)
            parts[at:at + 2] = [tokens[best]]
        both = parts if len(parts) == 2 else [token, token]
        left.append(ids[both[0]])
        right.append(ids[both[1]])
    return Vocabulary(tokens, left, right)


class Encoder:
    """Encodes texts with one vocabulary; keeps what it learns about pieces and pairs."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.merges = {(a, b): rank for rank, (a, b) in
                       enumerate(zip(vocabulary.left, vocabulary.right)) if a != rank}
        self.sizes = [len(t) for t in vocabulary.tokens]
        self.pairs: dict[tuple[int, int], bool] = {}
        self.parts: dict[str, tuple[int, ...]] = {}
        self.split = regex.compile(SPLIT_PATTERN).findall
        ids = {token: rank for rank, token in enumerate(vocabulary.tokens)}
        # The longest token that is a proper prefix, or -1.
        self.shorter = [next((ids[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in ids), -1)
                        for t in vocabulary.tokens]
        self.automaton = ahocorasick.Automaton()
        for rank, token in enumerate(vocabulary.tokens):
            self.automaton.add_word(token.decode("latin-1"), rank)
        self.automaton.make_automaton()

    def compatible(self, a: int, b: int) -> bool:
        """Whether merging the bytes of two neighbouring tokens gives just these two.

        Walks back through the merges that made them, latest first. A merge
        across the border that ranks before all merges undone so far would have
        happened first, so the two tokens could never have formed.
        """
        left, right = self.vocabulary.left, self.vocabulary.right
        undone = len(self.sizes)
        while self.merges.get((a, b), undone) >= undone:
            a_whole, b_whole = left[a] == a, left[b] == b
            if a_whole and b_whole:
                return True
            # At equal ranks the left one merged first, so it is undone last.
            if b_whole or (not a_whole and a > b):
                undone, a = a, right[a]
            else:
                undone, b = b + 1, left[b]
        return False

    def encode_piece(self, piece: str) -> tuple[int, ...]:
        text = piece.encode("utf-8").decode("latin-1")
        sizes, pairs, longest = self.sizes, self.pairs, [0] * len(text)
        for end, token in self.automaton.iter(text):
            longest[end + 1 - sizes[token]] = token  # longer tokens end later
        dead = bytearray(len(text) + 1)
        ids: list[int] = []
        at, token = 0, longest[0]
        while at < len(text):
            while token >= 0:
                if not dead[at + sizes[token]]:
                    if not ids:
                        break
                    pair = ids[-1], token
                    fits = pairs.get(pair)
                    if fits is None:
                        if len(pairs) >= CACHED_PARTS:
                            pairs.clear()
                        fits = pairs[pair] = self.compatible(*pair)
                    if fits:
                        break
                token = self.shorter[token]
            if token >= 0:
                ids.append(token)
                at += sizes[token]
                token = longest[at] if at < len(text) else -1
            else:
                dead[at] = True
                token = ids.pop()
                at -= sizes[token]
        return tuple(ids)

    def encode_pieces(self, text: str) -> tuple[int, ...]:
        """Token ids of a text, each match of the split pattern encoded by itself."""
        return tuple(chain.from_iterable(map(self.encode_piece, self.split(text))))

    def encode(self, text: str) -> list[int]:
        """Token ids of a text.

        A single space between other signs always begins a new match of the
        split pattern. So the text is cut there first, and each part's ids are
        remembered, as most parts are frequent words.
        """
        first, *parts = text.split(" ")
        if first[-1:].isspace() or not first:
            return list(self.encode_pieces(text))
        known, out = self.parts, [self.encode_pieces(first)]
        for part in parts:
            ids = known.get(part)
            if ids is None:
                if not part or part[0].isspace() or part[-1].isspace():
                    return list(self.encode_pieces(text))  # a longer run of white space
                ids = self.encode_pieces(" " + part)
                if len(part) <= LONGEST_CACHED:
                    if len(known) >= CACHED_PARTS:
                        known.clear()
                    known[part] = ids
            out.append(ids)
        return list(chain.from_iterable(out))


def _lists(rows: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    values = np.concatenate(rows) if rows else np.zeros(0, dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def encode(text: Column, vocabulary: Vocabulary) -> Column:
    """Token ids (array<int>) of each whole text; a null or empty text has none."""

    @F.arrow_udf("array<int>")
    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            yield _lists([np.array(encoder.encode(t.as_py() or ""), dtype=np.int32) for t in batch])

    return token_ids(text)


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """The bytes (binary) that token ids spell; null ids spell nothing."""

    @F.arrow_udf("binary")
    def spelled(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token = vocabulary.tokens.__getitem__
        for batch in batches:
            values = batch.values.to_numpy(zero_copy_only=False)
            bounds = batch.offsets.to_numpy()
            yield pa.array([b"".join(map(token, values[a:b].tolist()))
                            for a, b in zip(bounds, bounds[1:])], type=pa.binary())

    return spelled(ids)
