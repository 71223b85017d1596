"""Benchmark decontamination: find test items inside training documents.

The items' words go into one generalised suffix automaton, and each document's
words are run through it. At every word the automaton tells the longest run
ending there that occurs in some item. Where that run holds a whole window (13
consecutive words of an item, or all words of a shorter one), the window's
words are hit.

An automaton holds a bounded number of items' words. For a larger benchmark,
each batch of documents is run through several automata one after another, and
the spans found are united. The items themselves travel to the executors as
eight bytes a word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pagepulse.llm.words import NOT_ALPHANUMERIC, text_bytes, word_bounds, words_of

WINDOW_WORDS = 13
# A text is contaminated from one hit word in so many.
WORDS_PER_HIT = 20
WORDS_PER_AUTOMATON = 200_000
MOST_ITEM_WORDS = 50_000_000


def _pairs(words: np.ndarray) -> np.ndarray:
    """One number for each two neighbouring words."""
    return words[:-1] * np.uint64(3) + words[1:]


class ItemAutomaton:
    """Suffix automaton of many items' word sequences, with the windows they hold."""

    def __init__(self, items: Iterable[tuple[object, np.ndarray]], window: int = WINDOW_WORDS) -> None:
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.items: list[object] = []
        #: Items by state and length of the window that ends there.
        self.ends: dict[int, dict[int, set[int]]] = {}
        sequences = []
        for item, words in items:
            words = [int(w) for w in words]
            if words:
                self.items.append(item)
                sequences.append(words)
                self._add(words)
        self.singles = np.array(sorted({s[0] for s in sequences if len(s) == 1}), dtype=np.uint64)
        both = [np.array(s, dtype=np.uint64) for s in sequences]
        self.pairs = np.unique(np.concatenate([np.zeros(0, dtype=np.uint64), *map(_pairs, both)]))
        for k, words in enumerate(sequences):
            self._mark(k, words)
        self.shorter = self._shorter_ends()

    def _state(self, length: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _branch(self, state: int, word: int, target: int) -> int:
        """The state for the run that ``state`` and ``word`` make, split off ``target`` if that is longer."""
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _add(self, words: list[int]) -> None:
        last = 0
        for word in words:
            if word in self.next[last]:
                last = self._branch(last, word, self.next[last][word])
                continue
            new = self._state(self.length[last] + 1, 0, {})
            state = last
            while state >= 0 and word not in self.next[state]:
                self.next[state][word] = new
                state = self.link[state]
            if state >= 0:
                self.link[new] = self._branch(state, word, self.next[state][word])
            last = new

    def step(self, state: int, matched: int, word: int) -> tuple[int, int]:
        """The longest known run that ends with ``word``: its state and length."""
        while state and word not in self.next[state]:
            state = self.link[state]
            matched = self.length[state]
        state = self.next[state].get(word, 0)
        return state, matched + 1 if state else 0

    def _mark(self, item: int, words: list[int]) -> None:
        """Note each of the item's windows at the state where it ends."""
        size = min(self.window, len(words))
        state = matched = 0
        for word in words:
            state, matched = self.step(state, matched, word)
            while self.length[self.link[state]] >= size:
                state = self.link[state]
                matched = self.length[state]
            if matched >= size:
                self.ends.setdefault(state, {}).setdefault(size, set()).add(item)

    def _shorter_ends(self) -> list[int]:
        """For each state, the nearest one along its links where a window ends, itself included."""
        nearest = [-1] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            nearest[state] = state if state in self.ends else nearest[self.link[state]]
        return nearest

    def search(self, words: np.ndarray) -> tuple[list[tuple[int, int]], set[int]]:
        """Spans of hit words (first, end), which may overlap, and the items whose windows occur."""
        spans: list[tuple[int, int]] = []
        found: set[int] = set()
        for first, end in self._stretches(words):
            state = matched = 0
            for at, word in enumerate(words[first:end].tolist(), first + 1):
                state, matched = self.step(state, matched, word)
                ending = self.shorter[state]
                longest = 0
                while ending > 0:
                    for size, items in self.ends[ending].items():
                        if size <= matched:
                            longest = max(longest, size)
                            found |= items
                    ending = self.shorter[self.link[ending]]
                if longest:
                    spans.append((at - longest, at))
        return spans, found

    def _stretches(self, words: np.ndarray) -> Iterator[tuple[int, int]]:
        """Parts of a text where all neighbouring words are neighbours in some item too.

        No window reaches beyond such a part, so the automaton need not run elsewhere.
        """
        pairs = _pairs(words)
        if len(pairs) and len(self.pairs):
            at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
            edges = np.flatnonzero(np.diff(np.concatenate(([0], self.pairs[at] == pairs, [0]))))
            yield from ((a, b + 1) for a, b in edges.reshape(-1, 2).tolist())
        if len(self.singles):
            yield from ((a, a + 1) for a in np.flatnonzero(np.isin(words, self.singles)).tolist())


def _united(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, end in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((first, end))
    return out


def collect_items(benchmark: DataFrame, id_col: str = "item_id",
                  text_col: str = "text") -> list[tuple[str | None, np.ndarray]]:
    """The benchmark's items as word hashes, read piece by piece.

    Raises ValueError beyond MOST_ITEM_WORDS words, as every worker gets them.
    """
    items, total = [], 0
    rows = benchmark.select(F.col(id_col).cast("string"), F.col(text_col)).where(F.col(text_col).isNotNull())
    for item, text in rows.toLocalIterator():
        words = np.concatenate([w for _, w, _ in words_of(pa.array([text]), NOT_ALPHANUMERIC)])
        total += len(words)
        if total > MOST_ITEM_WORDS:
            raise ValueError(f"the benchmark has more than {MOST_ITEM_WORDS} words; search for it in parts")
        items.append((item, words))
    return items


def find_items(text: Column, items: list[tuple[str | None, np.ndarray]],
               window: int = WINDOW_WORDS) -> Column:
    """Where benchmark items occur in each whole text.

    Returns a struct: ``n_words``; ``spans``, the hit words as ranges (first,
    end) in order, without overlaps; and ``items``, the ids of items with an
    occurring window, sorted as strings. A null text has no words. Items
    without an id hit words but are not listed.
    """
    blocks: list[list[tuple[str | None, np.ndarray]]] = [[]]
    room = WORDS_PER_AUTOMATON
    for item in items:
        if len(item[1]) > room and blocks[-1]:
            blocks.append([])
            room = WORDS_PER_AUTOMATON
        blocks[-1].append(item)
        room -= len(item[1])

    @F.arrow_udf("n_words long, spans array<struct<first: int, end: int>>, items array<string>")
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ItemAutomaton(blocks[0], window) if len(blocks) == 1 else None
        for batch in batches:
            counts = np.zeros(len(batch), dtype=np.int64)
            hits: dict[int, tuple[list[tuple[int, int]], set[str]]] = {}
            for block in blocks:
                known = automaton or ItemAutomaton(block, window)
                for first, words, bounds in words_of(batch, NOT_ALPHANUMERIC):
                    counts[first:first + len(bounds) - 1] = np.diff(bounds)
                    for row, a, b in zip(range(first, len(batch)), bounds, bounds[1:]):
                        spans, found = known.search(words[a:b])
                        if spans:
                            all_spans, names = hits.setdefault(row, ([], set()))
                            all_spans += spans
                            names |= {known.items[k] for k in found} - {None}
            yield pa.array([{"n_words": n, "spans": [{"first": a, "end": b} for a, b in _united(hits[row][0])],
                             "items": sorted(hits[row][1])} if row in hits
                            else {"n_words": n, "spans": [], "items": []}
                            for row, n in enumerate(counts.tolist())],
                           type=pa.struct([("n_words", pa.int64()),
                                           ("spans", pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())]))),
                                           ("items", pa.list_(pa.string()))]))

    return search(text)


def hit_words(found: Column) -> Column:
    """How many words the spans of ``find_items`` cover."""
    return F.aggregate(found["spans"], F.lit(0).cast("long"),
                       lambda total, span: total + span["end"] - span["first"])


def is_contaminated(found: Column, words_per_hit: int = WORDS_PER_HIT) -> Column:
    """Whether at least one word in ``words_per_hit`` belongs to a benchmark window."""
    return (hit_words(found) > 0) & (hit_words(found) * words_per_hit >= found["n_words"])


def decontaminate(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                  words_per_hit: int = WORDS_PER_HIT) -> DataFrame:
    """Documents without those where one word in ``words_per_hit`` or more is from the benchmark.

    The rest stays as it is, with all its columns. Documents without text stay.
    """
    found = find_items(F.col(text_col), collect_items(benchmark))
    return docs.where(~is_contaminated(found, words_per_hit))


@F.arrow_udf(StringType())
def _without_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Each text without the words of its spans and what stands between them."""
    out = texts.to_pylist()
    for row, ranges in enumerate(spans.to_pylist()):
        if ranges:
            data, bounds = text_bytes(texts.slice(row, 1))
            starts, ends = word_bounds(data, bounds, NOT_ALPHANUMERIC)
            kept, at = [], 0
            for span in ranges:
                kept.append(data[at:starts[span["first"]]])
                at = ends[span["end"] - 1]
            out[row] = np.concatenate([*kept, data[at:]]).tobytes().decode("utf-8")
    return pa.array(out, pa.string())


def cut_items(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", window: int = WINDOW_WORDS,
              min_words: int = 1, words_per_hit: int | None = WORDS_PER_HIT) -> DataFrame:
    """Documents without benchmark text: spans of it are cut out, and contaminated documents dropped.

    A span is a run of words covered by benchmark windows. Those of at least
    ``min_words`` words are cut; what stood around them stays, signs and spaces
    included. Documents of which one word in ``words_per_hit`` or more is from
    the benchmark are dropped (none, if it is None). Null and empty texts and
    all other columns stay as they are, whatever their names.
    """
    found = find_items(F.col("doc")[text_col], collect_items(benchmark), window)
    searched = docs.select(F.struct("*").alias("doc")).select("doc", found.alias("found"))
    if words_per_hit is not None:
        searched = searched.where(~is_contaminated(F.col("found"), words_per_hit))
    spans = F.filter("found.spans", lambda span: span["end"] - span["first"] >= min_words)
    cut = _without_spans(F.col("doc")[text_col], spans)
    return searched.select(*(cut.alias(name) if name == text_col else F.col("doc")[name].alias(name)
                             for name in docs.columns))
