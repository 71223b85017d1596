"""Passages that repeat across documents, by hashes of their runs of words.

A passage repeats if each of its runs of ``min_words`` words occurs twice in
the corpus. To compare few of them, each run goes by its minimiser: of all
shorter runs in it, the first with the smallest hash. Content alone selects
it, so equal runs have equal minimisers, and runs whose minimiser occurs only
once are left out. Neighbouring runs with one minimiser are compared as a whole
where the words around it are the same throughout the corpus, else one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagepulse.llm.words import WHITE_SPACE, run_hashes, words_of

MIN_WORDS = 50


def minimisers(words: np.ndarray, bounds: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each minimiser, the first run that has it, and how many runs do; runs never span two texts."""
    if len(words) < min_words:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    key_words = min_words // 2
    starts = np.arange(len(words) - key_words + 1)
    hashes = run_hashes(words, starts, starts + key_words)
    least = np.lib.stride_tricks.sliding_window_view(hashes, min_words - key_words + 1).argmin(axis=1)
    ends = np.repeat(bounds[1:], np.diff(bounds))[:len(least)]
    runs = np.flatnonzero(starts[:len(least)] + min_words <= ends)
    at, index, count = np.unique(least[runs] + runs, return_index=True, return_counts=True)
    return hashes[at], runs[index], count


def _groups(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    """Neighbouring runs of one minimiser, with a hash of all their words."""
    for batch in batches:
        docs = batch["doc"].to_numpy()
        for row, words, bounds in words_of(batch["text"], WHITE_SPACE):
            keys, first, count = minimisers(words, bounds, min_words)
            text = np.searchsorted(bounds, first, side="right") - 1
            around = run_hashes(words, first, first + count - 1 + min_words)
            yield pa.record_batch({"key": keys.view(np.int64), "around": around.view(np.int64), "doc": docs[row + text],
                                   "at": (first - bounds[text]).astype(np.int32), "runs": count.astype(np.int32)})


def _pieces(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    """What is compared of each text: whole groups of runs, or single runs of groups that vary."""
    for batch in batches:
        groups = batch["groups"]
        edges = np.concatenate(([0], np.cumsum(groups.value_lengths().to_numpy())))
        at, runs, varies = (column.to_numpy(zero_copy_only=False) for column in groups.flatten().flatten())
        for row, words, bounds in words_of(batch["text"], WHITE_SPACE):
            part = slice(edges[row], edges[row + len(bounds) - 1])
            text = np.repeat(np.arange(len(bounds) - 1), np.diff(edges[row:row + len(bounds)]))
            times = np.where(varies[part], runs[part], 1)
            text, size = np.repeat(text, times), np.repeat(np.where(varies[part], 1, runs[part]), times)
            start = np.repeat(at[part] - np.cumsum(times) + times, times) + np.arange(len(text))
            first = bounds[text] + start
            pieces = run_hashes(words, first, first + size - 1 + min_words)
            yield pa.record_batch({"piece": pieces.view(np.int64), "doc_id": batch["doc_id"].take(pa.array(row + text)),
                                   "doc": batch["doc"].take(pa.array(row + text)),
                                   "at": start.astype(np.int32), "runs": size.astype(np.int32)})


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_words: int = MIN_WORDS) -> DataFrame:
    """Where texts repeat passages of at least ``min_words`` words, of others or their own.

    One row per document and passage: ``doc_id``, ``first_word``, ``n_words``,
    ``passage`` (a hash of its words) and ``is_copy``, false for the
    passage's first occurrence by id. Words are parted by white space, and
    A-Z counts as lower case. Null and short texts share nothing. Rows without
    an id come first. Rows with the same id and text are reported once.
    """
    keyed = docs.where(F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("doc_id"), F.xxhash64(id_col, text_col).alias("doc"), F.col(text_col).alias("text"))
    groups = keyed.select("doc", "text").mapInArrow(
        lambda batches: _groups(batches, min_words), "key long, around long, doc long, at int, runs int")
    repeated = (groups.groupBy("key").agg(F.count("*").alias("n"), (F.min("around") != F.max("around")).alias("varies"))
                .where("n > 1").select("key", "varies"))
    compared = (groups.join(repeated, "key").groupBy("doc")
                .agg(F.collect_set(F.struct("at", "runs", "varies")).alias("groups")).checkpoint())
    id_type = keyed.schema["doc_id"].dataType.simpleString()
    pieces = keyed.join(compared, "doc").select("doc_id", "doc", "text", "groups").mapInArrow(
        lambda batches: _pieces(batches, min_words),
        f"piece long, doc_id {id_type}, doc long, at int, runs int")
    place = F.struct("doc_id", "doc", "at")
    # Under another key than they are grouped by, origins are dealt out anew, and the join can split common pieces.
    origins = (pieces.groupBy("piece").agg(F.count("*").alias("n"), F.min(place).alias("origin")).where("n > 1")
               .select(F.bitwise_not("piece").alias("inverse"), "origin"))

    @F.arrow_udf("array<struct<first_word: int, n_words: int, passage: long, is_copy: boolean>>")
    def unite(pieces: pa.Array) -> pa.Array:
        """Passages of pieces that follow each other and are all copies or all first occurrences."""
        at, runs, names, copy = (column.to_numpy(zero_copy_only=False) for column in pieces.flatten().flatten())
        text = np.repeat(np.arange(len(pieces)), pieces.value_lengths().to_numpy())
        order = np.lexsort((at, text))
        at, runs, names, copy, text = at[order], runs[order], names[order], copy[order], text[order]
        follows = (text[1:] == text[:-1]) & (at[1:] == at[:-1] + runs[:-1]) & (copy[1:] == copy[:-1])
        first = np.flatnonzero(np.concatenate(([True], ~follows)))
        end = np.append(first[1:], len(at))
        passages = pa.StructArray.from_arrays(
            [pa.array(at[first]), pa.array((at[end - 1] + runs[end - 1] - at[first] + min_words - 1).astype(np.int32)),
             pa.array(run_hashes(names.view(np.uint64), first, end).view(np.int64)), pa.array(copy[first])],
            names=["first_word", "n_words", "passage", "is_copy"])
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(text[first], np.arange(len(pieces) + 1)), pa.int32()), passages)

    return (pieces.join(origins, F.col("piece") == F.bitwise_not("inverse"))
            .withColumn("is_copy", ~place.eqNullSafe(F.col("origin")))
            .groupBy("doc", "doc_id").agg(F.collect_set(F.struct("at", "runs", "piece", "is_copy")).alias("pieces"))
            .select("doc_id", F.inline(unite("pieces"))))
