"""Stretches of text that repeat themselves, such as looped phrases, and texts without them.

A run is a longest stretch of words in which each word equals the one a period
earlier, with the smallest such period, at least three periods and 24 words
long. The search treats periods by octave: for those from P to 2P - 1, it cuts
each document into overlapping tiles around every P-th word. In each tile, the
Z-function at the tile's middle says how far the words before and after it
agree with those one period on. A tile sees no further than its edges, so a
long run shows up as pieces in many tiles. Spark deals these pieces by document
and period, and joins those that overlap.

The Z-function is computed by hashes and bisection, and only for periods at
which eight words agree. A text is read, and its tiles are solved, in one task;
only pieces of runs travel.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagepulse.llm.words import EXACT_BYTES, WHITE_SPACE, hash_words, mix, powers, slices, word_bounds

LEAST_WORDS = 24
LEAST_PERIODS = 3

_SEED = 8  # words that agree before a period is looked at; also the first octave's start
_REACH = 6  # a tile's edges lie this many octave starts from its middle, so it holds three of the longest periods
_PIECES = "array<struct<period:long,start:long,end:long>>"
_RUN = "struct<start:bigint,period:bigint,length:bigint>"


@lru_cache(maxsize=4)
def _prime_factors(size: int) -> np.ndarray:
    """One prime factor of each number below ``size``."""
    factors = np.arange(size)
    for number in range(2, int(size ** 0.5) + 1):
        if factors[number] == number:
            factors[number * number::number] = number
    return factors


class _Hashed:
    """Compares stretches of a sequence of words in constant time."""

    def __init__(self, words: np.ndarray):
        self.up, self.down = powers(len(words) + 1)
        self.sums = np.zeros(len(words) + 1, dtype=np.uint64)
        np.cumsum(words * self.up[:len(words)], out=self.sums[1:])

    def same(self, left: np.ndarray, right: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        ahead = (self.sums[right + size] - self.sums[right]) * self.down[right]
        return (self.sums[left + size] - self.sums[left]) * self.down[left] == ahead

    def agreement(self, left: np.ndarray, right: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
        """How many words from ``left`` equal those from ``right``, up to ``most``; backwards if ``step`` is -1."""
        least, most = np.zeros_like(most), most.copy()
        while (open_ := least < most).any():
            size = (least + most + 1) // 2
            back = size if step < 0 else 0
            same = self.same(left - back, right - back, size)
            least = np.where(open_ & same, size, least)
            most = np.where(open_ & ~same, size - 1, most)
        return least


def find_pieces(words: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Period, first word and end of each piece of a run that a tile shows.

    No run is longer than ``longest`` words. A run of period q holds a tile's
    middle with eight words and a period behind it, and there the tile shows
    three periods or more, so nothing shorter needs to be kept.
    """
    n = len(words)
    # What follows the last word equals nothing.
    words = np.concatenate((words, mix(np.arange(1, longest + _SEED + 2, dtype=np.uint64) + words.sum())))
    text = _Hashed(words)
    first = np.arange(len(words) - _SEED)
    seeds = (text.sums[first + _SEED] - text.sums[first]) * text.down[first]
    found = []
    octave, small = _SEED, True
    while small or LEAST_PERIODS * octave <= longest:
        tiles = seeds[:-(-n // octave) * octave]
        tiles = tiles[:len(tiles) // octave * octave].reshape(-1, octave)
        if small:  # periods of 1 to 7 words
            tile, column = np.nonzero(tiles[:, 1:] == tiles[:, :1])
            middle, period = tile * octave, column + 1
        else:
            tile, column = np.nonzero(tiles[1:] == tiles[:-1, :1])
            middle, period = tile * octave, column + octave
        # A stretch that also repeats at a part of the period belongs to a run of that smaller one.
        factors = _prime_factors(2 << max(longest, _SEED).bit_length())
        rest, smallest = period.copy(), np.ones(len(period), dtype=bool)
        while (rest > 1).any():
            factor = factors[rest]
            part = period // factor
            smallest &= (factor == 1) | ~text.same(middle, middle + part, period + _SEED - part)
            rest //= factor
        middle, period = middle[smallest], period[smallest]
        edge = np.full(len(middle), _REACH * octave)
        before = text.agreement(middle, middle + period, np.minimum(edge, middle), -1)
        after = text.agreement(middle, middle + period, np.minimum(edge - period, len(words) - middle - period), 1)
        whole = before + period + after >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
        found.append(np.stack([period, middle - before, middle + period + after])[:, whole])
        octave, small = (octave, False) if small else (2 * octave, False)
    return tuple(np.concatenate(found, axis=1))


def _pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        counts, columns = [np.zeros(1, np.int64)], [np.zeros((3, 0), np.int64)]
        for _, data, bounds in slices(texts):
            starts, ends = word_bounds(data, bounds, WHITE_SPACE)
            size = len(bounds) - 1
            at = np.searchsorted(starts, bounds) + np.arange(size + 1)
            is_word = np.ones(len(starts) + size, dtype=bool)
            is_word[at[1:] - 1] = False
            # Each text ends with a word of its own, so that no run crosses into the next.
            words = mix(np.arange(len(is_word), dtype=np.uint64))
            words[is_word] = hash_words(data, starts, ends, EXACT_BYTES)
            period, start, end = find_pieces(words, int(np.diff(at).max()))
            text = np.searchsorted(at, start, side="right") - 1
            order = np.argsort(text, kind="stable")
            counts.append(np.bincount(text, minlength=size))
            columns.append(np.stack([period, start - at[text], end - at[text]])[:, order])
        pieces = pa.StructArray.from_arrays(list(np.concatenate(columns, axis=1)), names=["period", "start", "end"])
        yield pa.ListArray.from_arrays(np.cumsum(np.concatenate(counts)).astype(np.int32), pieces)


def _digest(text_col: str) -> Column:
    """What texts are joined by. It is never null, or Spark would compute texts once more to filter by it."""
    return F.md5(F.coalesce(F.col(f"`{text_col}`"), F.lit("")))


def find_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The runs of each different text that has any: ``digest`` (of the text) and ``runs``.

    ``runs`` is ordered by start, then period; positions count words from 0.
    """
    find = F.arrow_udf(_pieces, _PIECES)
    pieces = (docs.select(_digest(text_col).alias("digest"), F.explode(find(F.col(f"`{text_col}`"))).alias("piece"))
              .select("digest", "piece.*")
              .groupBy("digest", "period", "start").agg(F.max("end").alias("end")))
    in_order = Window.partitionBy("digest", "period").orderBy("start")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    # Different runs of one period share fewer words than a period.
    begins = F.coalesce(F.col("start") > reached - F.col("period"), F.lit(True)).cast("int")
    return (pieces.withColumn("begins", begins)
            .withColumn("run", F.sum("begins").over(in_order))
            .groupBy("digest", "period", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
            .groupBy("digest").agg(F.array_sort(F.collect_list(
                F.struct("start", "period", (F.col("end") - F.col("start")).alias("length")))).alias("runs")))


def _collapse(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for texts, runs in batches:
        counts = runs.value_lengths().fill_null(0).to_numpy()
        first_run = np.concatenate(([0], np.cumsum(counts)))
        flat = runs.flatten()
        start, length, period = (flat.field(name).to_numpy() for name in ("start", "length", "period"))
        parts, sizes = [np.zeros(0, np.uint8)], [np.zeros(1, np.int64)]
        for row, data, bounds in slices(texts):
            starts, ends = word_bounds(data, bounds, WHITE_SPACE)
            at = np.searchsorted(starts, bounds)
            own = slice(first_run[row], first_run[row + len(bounds) - 1])
            base = np.repeat(at[:-1], counts[row:row + len(bounds) - 1]) + start[own]
            change = np.bincount(base + period[own], minlength=len(starts) + 1).astype(np.int64)
            change -= np.bincount(base + length[own], minlength=len(starts) + 1)
            kept = np.flatnonzero(np.cumsum(change)[:-1] == 0)
            # Keep the bytes of these words, and one of those behind each but a text's last as a space.
            inside = np.zeros(len(data) + 1, dtype=np.int64)
            inside[starts[kept]] += 1
            inside[ends[kept]] -= 1
            chosen = np.cumsum(inside)[:-1] > 0
            text = np.searchsorted(at, kept, side="right")
            spaces = ends[kept[:-1]][text[1:] == text[:-1]]
            out = data.copy()
            out[spaces], chosen[spaces] = 0x20, True
            parts.append(out[chosen])
            sizes.append(np.diff(np.concatenate(([0], np.cumsum(chosen)))[bounds]))
        offsets = np.cumsum(np.concatenate(sizes))
        yield pa.LargeStringArray.from_buffers(
            len(texts), pa.py_buffer(offsets), pa.py_buffer(np.concatenate(parts))).cast(pa.string())


def collapse_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds each text's runs and the text with only the first period of each.

    New columns, which replace any of the same name: ``runs`` (start, period
    and length in words, in this order) and ``collapsed`` (the words
    left, joined by single spaces). Null and empty texts have no runs and
    collapse to an empty text. Equal texts, repeated rows among them, get equal
    results, each row its own.
    """
    others = [F.col(f"doc.`{name}`") for name in docs.columns if name not in ("runs", "collapsed")]
    whole = docs.select(F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("doc"),
                        F.col(f"`{text_col}`").alias("own_text"), _digest(text_col).alias("own_digest"))
    runs = F.coalesce("runs", F.array().cast(f"array<{_RUN}>"))
    collapse = F.arrow_udf(_collapse, "string")
    return (whole.join(find_runs(docs, text_col), F.col("own_digest") == F.col("digest"), "left")
            .select(*others, runs.alias("runs"), collapse(F.coalesce("own_text", F.lit("")), runs).alias("collapsed")))


def strongest(runs: Column) -> Column:
    """The run with the most periods; of equals the first, then that of the smallest period. Null without runs."""
    def better(best: Column, run: Column) -> Column:
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | more, run).otherwise(best)

    return F.reduce(runs, F.lit(None).cast(_RUN), better)


def summarize_runs(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the strongest one, and digests of all runs and of the collapsed text."""
    best = F.col("best")
    lines = F.transform("runs", lambda r: F.concat_ws(",", *(r[name].cast("string") for name in (
        "start", "length", "period"))))
    lines = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    return (collapse_runs(docs).withColumn("best", strongest(F.col("runs")))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
                    F.floor(1000 * best["length"] / best["period"]).alias("exponent_milli"),
                    F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
                    F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256")))
