"""Text likelihoods from a hashed maximum-entropy language model.

The chance of a word is that of its class, given the two words before it, times
its share of the class in the training texts. Classes go by a word's last sign,
which tells languages, inflections and sentence ends apart. Their softmax has
three sparse features per word, hashed into tables of fixed size: the word
before, the two words before together, and the word before that one (a skip).

Each share of the training texts, of millions of tokens however the table is
partitioned, updates a copy of the weights by gradient steps; the copies are
averaged after every round (McDonald et al., "Distributed
training strategies for the structured perceptron", 2010). A copy counts for
each weight by its squared gradients there, so that what one copy learns of
a rare context isn't thinned out by all those that never met it. Word counts
cover all training texts. Frequent words' counts, of bounded number, travel to the
scoring tasks; the occurrences of all others are joined with their counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagepulse.llm.words import WHITE_SPACE, hash_words, mix, slices, word_bounds

SMOOTHING = 0.1
FREQUENT_WORDS = 1 << 17
ROUNDS = 1
# Smaller shares would learn little before the copies are averaged.
TOKENS_PER_COPY = 1 << 22

_BITS = 13
_CLASSES = 32
_BATCH = 1 << 15
_RATE = 0.15
_TEXT_END = 0
_EDGE = np.uint64(0x5851F42D4C957F2D)  # stands for the words before a text


def _classes() -> np.ndarray:
    """A word's class by its last byte: letters, full stop, comma, digits, other signs, beyond ASCII."""
    table = np.full(256, 30, dtype=np.int64)
    table[0x61:0x7B] = table[0x41:0x5B] = np.arange(1, 27)
    table[ord(".")], table[ord(",")] = 27, 28
    table[0x30:0x3A] = 29
    table[0x80:] = 31
    return table


_CLASS_OF = _classes()


class Tokens(NamedTuple):
    """Words of some texts, each text closed by an end token."""

    words: np.ndarray
    classes: np.ndarray
    features: np.ndarray  # (3, tokens): rows of the weight tables
    bounds: np.ndarray


def tokens_of(texts: pa.Array) -> Iterator[tuple[int, Tokens]]:
    """Tokens of all texts in runs of whole texts, with the index of the run's first text."""
    for first, data, edges in slices(texts):
        starts, ends = word_bounds(data, edges, WHITE_SPACE)
        count = len(edges) - 1
        at = np.searchsorted(starts, edges) + np.arange(count + 1)
        is_word = np.ones(len(starts) + count, dtype=bool)
        is_word[at[1:] - 1] = False
        words, classes = np.zeros(len(is_word), dtype=np.uint64), np.full(len(is_word), _TEXT_END)
        words[is_word], classes[is_word] = hash_words(data, starts, ends), _CLASS_OF[data[ends - 1]]
        before = np.concatenate(([_EDGE], words[:-1]))
        before[at[:-1]] = _EDGE
        earlier = np.concatenate(([_EDGE], before[:-1]))
        earlier[at[:-1]] = _EDGE
        shift = np.uint64(64 - _BITS)
        features = np.stack([before >> shift, mix(before + np.uint64(3) * earlier) >> shift, earlier >> shift])
        yield first, Tokens(words, classes, features.astype(np.uint16), at)


def _log_chances(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Natural logarithm of each class's chance, by token."""
    scores = weights[0][features[0]] + weights[1][features[1]]
    scores += weights[2][features[2]]
    scores -= scores.max(axis=1, keepdims=True)
    scores -= np.log(np.exp(scores).sum(axis=1, keepdims=True))
    return scores


def _learn(weights: np.ndarray, squares: np.ndarray, features: np.ndarray, classes: np.ndarray) -> None:
    """One gradient step on a batch of tokens, scaled by each weight's past gradients."""
    error = np.exp(_log_chances(weights, features))
    error[np.arange(len(classes)), classes] -= 1
    for table, past, rows in zip(weights, squares, features):
        order = np.argsort(rows, kind="stable")
        ordered = rows[order]
        firsts = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
        step = np.add.reduceat(error[order], firsts, axis=0)
        used = ordered[firsts]
        past[used] += step * step
        table[used] -= _RATE * step / np.sqrt(past[used] + 1)


def train(texts: DataFrame, class_counts: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Weights (feature table, row, class) learned from all of a one-column table of texts.

    They start from the classes' shares, which unseen contexts keep.
    """
    texts = texts.coalesce(max(1, int(class_counts.sum()) // TOKENS_PER_COPY))
    schema = "part int, weights binary, squares binary"
    weights = np.zeros((3, 1 << _BITS, _CLASSES), dtype=np.float32)
    weights[0] = np.log((class_counts + SMOOTHING) / (class_counts + SMOOTHING).sum())
    for _ in range(rounds):

        def update(batches: Iterator[pa.RecordBatch], start: np.ndarray = weights) -> Iterator[pa.RecordBatch]:
            own, squares = start.copy(), np.zeros_like(start)
            learned = False
            for batch in batches:
                for _, tokens in tokens_of(batch.column(0)):
                    for at in range(0, len(tokens.words), _BATCH):
                        _learn(own, squares, tokens.features[:, at:at + _BATCH], tokens.classes[at:at + _BATCH])
                        learned = True
            if learned:
                for part, (rows, past) in enumerate(zip(own.reshape(48, -1), squares.reshape(48, -1))):
                    yield pa.record_batch({"part": pa.array([part], pa.int32()), "weights": [rows.tobytes()],
                                           "squares": [past.tobytes()]})

        def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, shares, part = 0.0, 0.0, 0
            for batch in batches:
                part = batch["part"][0].as_py()
                for rows, squares in zip(batch["weights"], batch["squares"]):
                    # Weights that no copy changed are equal in all of them and keep their value.
                    share = np.frombuffer(squares.as_py(), dtype=np.float32) + 1e-12
                    total = total + share * np.frombuffer(rows.as_py(), dtype=np.float32).astype(np.float64)
                    shares = shares + share.astype(np.float64)
            yield pa.record_batch({"part": pa.array([part], pa.int32()),
                                   "weights": [(total / shares).astype(np.float32).tobytes()]})

        new = np.zeros((48, weights.size // 48), dtype=np.float32)
        averaged = (texts.mapInArrow(update, schema).groupBy("part")
                    .applyInArrow(average, "part int, weights binary"))
        for part, rows in averaged.toLocalIterator():
            new[part] = np.frombuffer(rows, dtype=np.float32)
        weights = new.reshape(weights.shape)
    return weights


def count_words(texts: DataFrame) -> DataFrame:
    """How often each token occurs in a one-column table of texts: ``word`` (a hash), ``class``, ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [(t.words, t.classes) for _, t in tokens_of(batch.column(0))]
            if parts:
                words, classes = map(np.concatenate, zip(*parts))
                words, firsts, n = np.unique(words, return_index=True, return_counts=True)
                yield pa.record_batch({"word": words.view(np.int64), "class": classes[firsts].astype(np.int32), "n": n})

    return (texts.mapInArrow(count, "word long, class int, n long")
            .groupBy("word").agg(F.first("class").alias("class"), F.sum("n").alias("n")))


def score_texts(docs: DataFrame, held_out: Column, text_col: str = "text") -> DataFrame:
    """Adds the likelihood of each whole text under a model of the texts that aren't held out.

    New columns (replacing any of the same name): ``n_tokens`` (words and the
    end), ``n_known`` (those in the training texts), ``train_tokens``,
    ``base_score`` (log10 likelihood by smoothed word frequencies alone) and
    ``score`` (by the model). Null and empty texts consist of their end. With
    no training text every token is unknown.
    """
    learned = docs.where(~held_out).select(text_col)
    counts = count_words(learned).checkpoint()
    totals = np.zeros((2, _CLASSES))
    for group, n, distinct in counts.groupBy("class").agg(F.sum("n"), F.count("*")).toLocalIterator():
        totals[:, group] = n, distinct
    n_train, n_distinct = totals.sum(axis=1)
    weights = train(learned, totals[0])
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).select("word", "n").toArrow()
    order = np.argsort(top["word"].to_numpy())
    known, known_logs = top["word"].to_numpy()[order], np.log10(top["n"].to_numpy()[order] + SMOOTHING)
    base = np.log10(n_train + SMOOTHING * (n_distinct + 1))
    # The end is the only token of its class.
    by_class = np.log10(np.maximum(totals[0] + SMOOTHING * (totals[1] + 1), SMOOTHING))
    end_log = np.log10(totals[0, _TEXT_END] + SMOOTHING)
    by_class[_TEXT_END] = end_log

    @F.arrow_udf("n_tokens long, n_known long, logs double, class_logs double, rare array<long>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns: list[list[np.ndarray]] = [[] for _ in range(4)]
            rare, rare_counts = [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]
            for _, tokens in tokens_of(batch):
                words, firsts = tokens.words.view(np.int64), tokens.bounds[:-1]
                chances = np.concatenate([
                    _log_chances(weights, tokens.features[:, at:at + _BATCH])[
                        np.arange(len(tokens.classes[at:at + _BATCH])), tokens.classes[at:at + _BATCH]]
                    for at in range(0, len(words), _BATCH)]) / np.log(10)
                at = np.minimum(np.searchsorted(known, words), max(len(known) - 1, 0))
                found = known[at] == words if len(known) else np.zeros(len(words), dtype=bool)
                logs = np.where(found, known_logs[at], 0) if len(known) else np.zeros(len(words))
                for column, values in zip(columns, (np.ones(len(words), np.int64), found.astype(np.int64), logs,
                                                    chances.astype(np.float64) - by_class[tokens.classes])):
                    column.append(np.add.reduceat(values, firsts))
                rare.append(words[~found])
                rare_counts.append(np.add.reduceat((~found).astype(np.int64), firsts))
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(rare_counts)), pa.int32()),
                                             pa.array(np.concatenate(rare)))
            yield pa.StructArray.from_arrays(
                [*(pa.array(np.concatenate(c) if c else np.zeros(0), t) for c, t in
                   zip(columns, (pa.int64(), pa.int64(), pa.float64(), pa.float64()))), lists],
                names=["n_tokens", "n_known", "logs", "class_logs", "rare"])

    # The given columns travel as one, so none of their names can clash with those used here.
    scored = docs.select(F.struct("*").alias("doc"), score(text_col).alias("found"),
                         F.monotonically_increasing_id().alias("row")).checkpoint()
    rare = (scored.select("row", F.explode("found.rare").alias("word"))
            .join(counts.select("word", "n"), "word", "left")
            .groupBy(F.col("row").alias("rare_row"))
            .agg(F.count("n").alias("known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("rare_logs")))
    logs = F.col("found.logs") + F.coalesce("rare_logs", F.lit(0.0))
    new = {"n_tokens": F.col("found.n_tokens"),
           "n_known": F.col("found.n_known") + F.coalesce("known", F.lit(0)),
           "train_tokens": F.lit(int(n_train)).cast("long"),
           "base_score": logs - F.col("found.n_tokens") * F.lit(float(base)),
           "score": logs + F.col("found.class_logs")}
    return scored.join(rare, F.col("row") == F.col("rare_row"), "left").select(
        *(F.col("doc")[name].alias(name) for name in docs.columns if name not in new),
        *(column.alias(name) for name, column in new.items()))
