"""Words of many texts at once, as 64-bit hashes.

Texts arrive as Arrow string arrays. Their UTF-8 bytes are scanned as one
numpy vector, so no Python object is made per word. Upper-case A-Z hash like
their lower-case letters. Equal words have equal hashes; different words
collide with probability about 2**-64 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_U64 = np.uint64
_STEP = 0x9E3779B97F4A7C15 | 1
_SLICE_BYTES = 1 << 19


def _separators(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    for first, last in ranges:
        table[first:last + 1] = True
    return table


# Words end at space and the control characters tab to carriage return.
WHITE_SPACE = _separators((0x09, 0x0D), (0x20, 0x20))
# Words are runs of ASCII letters, digits and anything beyond ASCII.
NOT_ALPHANUMERIC = _separators((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))
NOT_ALPHANUMERIC[0x41:0x5B] = False


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of each 64-bit value over all its bits."""
    values = values ^ (values >> _U64(30))
    values = values * _U64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> _U64(27))
    values = values * _U64(0x94D049BB133111EB)
    return values ^ (values >> _U64(31))


EXACT_BYTES = mix(np.arange(1, 257, dtype=_U64) * _U64(_STEP))
_BYTES = EXACT_BYTES.copy()
_BYTES[0x41:0x5B] = _BYTES[0x61:0x7B]


class _Powers:
    """Powers of an odd number and of its inverse modulo 2**64, as far as needed."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=_U64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            size = 1 << (n - 1).bit_length()
            for name, base in (("up", _STEP), ("down", pow(_STEP, -1, 1 << 64))):
                factors = np.full(size, base, dtype=_U64)
                factors[0] = 1
                setattr(self, name, np.multiply.accumulate(factors))
        return self.up, self.down


_POWERS = _Powers()


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``n`` powers of the hashes' base, and those of its inverse."""
    return _POWERS.upto(n)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and where each text begins, with the end last."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def word_bounds(data: np.ndarray, bounds: np.ndarray,
                separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word; words never span two texts."""
    inside = ~separators[data]
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[bounds[:-1][bounds[:-1] < len(data)]] = False
    after[bounds[1:][bounds[1:] > 0] - 1] = False
    return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = _BYTES) -> np.ndarray:
    """One hash per word, from running sums of the bytes' weighted values.

    With ``EXACT_BYTES`` as values, upper- and lower-case letters differ.
    """
    if not len(starts):
        return np.zeros(0, dtype=_U64)
    up, down = _POWERS.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=_U64)
    np.cumsum(values[data] * up[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def slices(texts: pa.Array, size: int = _SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Whole texts in runs of about ``size`` bytes: index of the first text, bytes, bounds."""
    data, bounds = text_bytes(texts)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(bounds, bounds[first] + size, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
        first = last


def words_of(texts: pa.Array, separators: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Word hashes in runs of whole texts.

    Yields the index of the run's first text, the hashes of all its words, and
    for each text where its words begin among them, with the end last.
    """
    for first, data, bounds in slices(texts):
        starts, ends = word_bounds(data, bounds, separators)
        yield first, hash_words(data, starts, ends), np.searchsorted(starts, bounds)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` consecutive words; of the whole sequence if it is shorter."""
    size = min(size, len(words))
    if not size:
        return words
    total = np.zeros(len(words) - size + 1, dtype=_U64)
    for k in range(size):
        total = total * _U64(_STEP) + words[k:len(words) - size + 1 + k]
    return mix(total)


def run_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of runs of words, given by first word and end."""
    up, down = _POWERS.upto(len(words) + 1)
    sums = np.zeros(len(words) + 1, dtype=_U64)
    np.cumsum(words * up[:len(words)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(_U64))
