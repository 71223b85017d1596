"""Ranked search by words over all documents, with an index of compressed posting blocks.

The index is a table with a row for each term and shard of documents: which
documents of the shard hold the term, how often, and the most that it can add
to a score, for the whole list and for each block of 128 documents. A search
joins it with the terms of a set of queries, scores every shard in its own
task, and merges the shards' best documents.

Within a shard, terms are taken from the one that can add most to the one that
can add least (MaxScore; Turtle and Flood, 1995). Once the terms left could not
lift a new document into the results, they are only looked up for documents
that have a score. Before a block of postings is unpacked for that, its maximum
has to show that one of them could still get into the results (Ding and Suel,
"Faster top-k document retrieval using block-max indexes", 2011).

All scores are integers, so that they don't depend on the order of additions.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagepulse.llm.words import NOT_ALPHANUMERIC, words_of

TOP = 10

_BLOCK = 128
_SHARD_WORDS = 1 << 22
_SHARD_DOCUMENTS = 1 << 15
_QUERIES_AT_ONCE = 256
_POSTING = {1: np.dtype([("gap", "<u2"), ("times", "u1")]), 4: np.dtype([("gap", "<u2"), ("times", "<u4")])}
_EMPTY = np.zeros(0, dtype=np.int64)


class Totals(NamedTuple):
    """Documents with at least one term, and all their terms with repeats."""

    documents: int
    terms: int


def count_terms(docs: DataFrame, text_col: str = "text") -> Totals:
    """What lengths and weights are measured against, over all texts."""

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            counts = [np.diff(at) for _, _, at in words_of(texts, NOT_ALPHANUMERIC)]
            yield pa.array(np.concatenate(counts) if counts else _EMPTY)

    n = F.col("n")
    row = docs.select(count(text_col).alias("n")).agg(F.count_if(n > 0), F.coalesce(F.sum(n), F.lit(0))).first()
    return Totals(*row)


def _damping(lengths: np.ndarray, totals: Totals) -> np.ndarray:
    """How much a document's length holds back its terms, in hundredths."""
    return 25 + (75 * lengths * totals.documents) // max(totals.terms, 1)


def _impact(times: np.ndarray, damping: np.ndarray) -> np.ndarray:
    """What a term's occurrences in a document add to its score, per unit of the term's weight."""
    times = times.astype(np.int64)
    return (1_000_000_000 * times) // np.maximum(1000 * times + 8 * damping, 1)


def _pack(shard: int, words: np.ndarray, lengths: np.ndarray, ids: pa.Array, totals: Totals,
          schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Index rows of one shard, whose documents follow each other in ``words``."""
    # Documents are numbered by id, so that equal scores rank as they do in the merged results.
    order = pc.sort_indices(ids, null_placement="at_start").to_numpy()
    number = np.empty(len(lengths), dtype=np.int64)
    number[order] = np.arange(len(lengths))
    damping = _damping(lengths[order], totals)
    yield pa.RecordBatch.from_pylist([{"shard": shard, "ids": ids.take(pa.array(order)).to_pylist(),
                                       "damping": damping.tolist()}], schema=schema)
    if not len(words):
        return
    documents = np.repeat(number, lengths)
    by_document = np.argsort(documents, kind="stable")
    words, documents = words[by_document], documents[by_document]
    by_term = np.argsort(words, kind="stable")
    words, documents = words[by_term], documents[by_term]
    new = np.flatnonzero(np.concatenate(([True], (words[1:] != words[:-1]) | (documents[1:] != documents[:-1]))))
    times = np.diff(np.append(new, len(words)))
    words, documents = words[new], documents[new]
    impact = _impact(times, damping[documents])
    first = np.flatnonzero(np.concatenate(([True], words[1:] != words[:-1])))
    sizes = np.diff(np.append(first, len(words)))
    gaps = np.diff(documents, prepend=0)
    gaps[first] = documents[first]
    blocks = -(-sizes // _BLOCK)
    ends = np.concatenate(([0], np.cumsum(blocks)))
    place = np.arange(ends[-1]) - np.repeat(ends[:-1], blocks)
    block_first = np.repeat(first, blocks) + place * _BLOCK
    maxima = np.maximum.reduceat(impact, block_first)
    last = documents[np.append(block_first[1:], len(words)) - 1]
    bounds = np.maximum.reduceat(impact, first)
    often = np.maximum.reduceat(times, first) > 255
    for width, chosen in ((1, ~often), (4, often)):
        if not chosen.any():
            continue
        picked, picked_blocks = np.repeat(chosen, sizes), np.repeat(chosen, blocks)
        postings = np.empty(int(picked.sum()), dtype=_POSTING[width])
        postings["gap"], postings["times"] = gaps[picked], times[picked]
        offsets = np.concatenate(([0], np.cumsum(sizes[chosen]))) * postings.itemsize
        by_block = pa.array(np.concatenate(([0], np.cumsum(blocks[chosen]))), pa.int32())
        n = int(chosen.sum())
        columns = {
            "shard": pa.array(np.full(n, shard)), "term": pa.array(words[first[chosen]].view(np.int64)),
            "df": pa.array(sizes[chosen], pa.int32()), "bound": pa.array(bounds[chosen]),
            "maxima": pa.ListArray.from_arrays(by_block, pa.array(maxima[picked_blocks], pa.int32())),
            "lasts": pa.ListArray.from_arrays(by_block, pa.array(last[picked_blocks], pa.int32())),
            "postings": pa.BinaryArray.from_buffers(pa.binary(), n, [
                None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(postings.tobytes())]),
        }
        yield pa.RecordBatch.from_arrays(
            [columns[f.name].cast(f.type) if f.name in columns else pa.nulls(n, f.type) for f in schema], schema=schema)


def build_index(docs: DataFrame, totals: Totals, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The index of all documents. Written as a table, it serves any number of searches.

    Terms are runs of ASCII letters, digits and characters beyond ASCII; only
    A-Z are lower-cased. A shard's row without a ``term`` lists its documents.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    spark_schema = (f"shard long, ids array<{id_type}>, damping array<long>, term long, df int, bound long, "
                    "maxima array<int>, lasts array<int>, postings binary")

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held, schema = TaskContext.get().partitionId() << 24, 0, None
        words, lengths, ids = [], [], []

        def finished() -> Iterator[pa.RecordBatch]:
            yield from _pack(shard, np.concatenate(words), np.concatenate(lengths), pa.concat_arrays(ids),
                             totals, schema)

        for batch in batches:
            schema = schema or pa.schema([
                ("shard", pa.int64()), ("ids", pa.list_(batch.schema.field(0).type)), ("damping", pa.list_(pa.int64())),
                ("term", pa.int64()), ("df", pa.int32()), ("bound", pa.int64()), ("maxima", pa.list_(pa.int32())),
                ("lasts", pa.list_(pa.int32())), ("postings", pa.binary())])
            for first, hashes, at in words_of(batch.column(1), NOT_ALPHANUMERIC):
                for part in range(0, len(at) - 1, _SHARD_DOCUMENTS):
                    edges = at[part:part + _SHARD_DOCUMENTS + 1]
                    if held and held + len(edges) > _SHARD_DOCUMENTS or sum(map(len, words)) > _SHARD_WORDS:
                        yield from finished()
                        shard, held, words, lengths, ids = shard + 1, 0, [], [], []
                    held += len(edges) - 1
                    words.append(hashes[edges[0]:edges[-1]])
                    lengths.append(np.diff(edges))
                    ids.append(batch.column(0).slice(first + part, len(edges) - 1))
        if held:
            yield from finished()

    return docs.select(id_col, text_col).mapInArrow(index, spark_schema)


class _Postings:
    """One term's documents in a shard, unpacked as a whole or by block."""

    def __init__(self, row: dict, damping: np.ndarray):
        self.bound, self.damping, self.whole = row["bound"], damping, None
        self.maxima, self.lasts = np.array(row["maxima"], np.int64), np.array(row["lasts"], np.int64)
        width = 1 if len(row["postings"]) == row["df"] * _POSTING[1].itemsize else 4
        self.packed = np.frombuffer(row["postings"], dtype=_POSTING[width])

    def all(self) -> tuple[np.ndarray, np.ndarray]:
        if self.whole is None:
            documents = np.cumsum(self.packed["gap"], dtype=np.int64)
            self.whole = documents, _impact(self.packed["times"], self.damping[documents])
        return self.whole

    def of(self, documents: np.ndarray, blocks: np.ndarray) -> np.ndarray:
        """The impact on each of some documents, which lie in the given blocks."""
        impact = np.zeros(len(documents), dtype=np.int64)
        for block in np.unique(blocks):
            postings = self.packed[block * _BLOCK:(block + 1) * _BLOCK]
            held = np.cumsum(postings["gap"], dtype=np.int64) + (self.lasts[block - 1] if block else 0)
            rows = np.flatnonzero(blocks == block)
            at = np.minimum(np.searchsorted(held, documents[rows]), len(held) - 1)
            found = held[at] == documents[rows]
            rows, at = rows[found], at[found]
            impact[rows] = _impact(postings["times"][at], self.damping[documents[rows]])
        return impact


def best_documents(terms: list[tuple[int, _Postings]], n_documents: int, top: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``top`` documents of a shard with the highest scores above 0, best first, and their scores.

    ``terms`` holds each term's weight in the query with its postings.
    """
    terms = sorted(terms, key=lambda t: -t[0] * t[1].bound)
    left = np.cumsum([0, *(weight * postings.bound for weight, postings in reversed(terms))])[::-1]
    scores, least, candidates = np.zeros(n_documents, dtype=np.int64), 0, None
    for place, (weight, postings) in enumerate(terms):
        if candidates is None and place and n_documents > top:
            least = np.partition(scores, -top)[-top]
            if left[place] < least:
                candidates = np.flatnonzero(scores + left[place] >= least)
        if candidates is None:
            documents, impact = postings.all()
            scores[documents] += weight * impact
            continue
        blocks = np.searchsorted(postings.lasts, candidates)
        most = weight * np.append(postings.maxima, 0)[blocks]
        hopeful = scores[candidates] + most + left[place + 1] >= least
        candidates, blocks = candidates[hopeful], blocks[hopeful]
        inside = blocks < len(postings.lasts)
        scores[candidates[inside]] += weight * postings.of(candidates[inside], blocks[inside])
        least = max(least, np.partition(scores[candidates], -top)[-top])
    found = np.flatnonzero(scores) if candidates is None else candidates[scores[candidates] > 0]
    found = found[np.lexsort((found, -scores[found]))[:top]]
    return found, scores[found]


def search(index: DataFrame, queries: DataFrame, totals: Totals, *, query_col: str = "item_id",
           text_col: str = "text", id_col: str = "doc_id", top: int = TOP) -> DataFrame:
    """The ``top`` documents for each row of ``queries``: its id, ``rank`` from 1, document id and ``score``.

    Equal scores rank by ascending document id. A term counts as often as the
    query has it. Queries without text or known terms, and empty tables, give
    no rows; documents with null ids are found like others.
    """

    @F.arrow_udf("array<long>")
    def terms_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [(words.view(np.int64), np.diff(at)) for _, words, at in words_of(texts, NOT_ALPHANUMERIC)]
            words, counts = map(np.concatenate, zip(*parts)) if parts else (_EMPTY, _EMPTY)
            yield pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32()), pa.array(words))

    asked = (queries.select(F.col(query_col).alias("name"), terms_of(text_col).alias("terms"))
             .withColumn("query", F.monotonically_increasing_id()).checkpoint())
    blocks = -(-asked.count() // _QUERIES_AT_ONCE)
    uses = (asked.select("query", F.explode("terms").alias("term")).groupBy("query", "term").agg(
        F.count("*").alias("times")).withColumn("block", F.pmod(F.xxhash64("query"), F.lit(max(blocks, 1)))))
    # Only the terms asked for and the lists of documents, which have no term, are read from here on.
    wanted = uses.select(F.col("term").alias("wanted")).distinct().union(
        asked.sparkSession.range(1).select(F.lit(None).cast("long")))
    rows = index.join(wanted, F.col("term").eqNullSafe(F.col("wanted")), "left_semi").checkpoint()
    postings = rows.where("term IS NOT NULL")
    weights = postings.groupBy("term").agg(F.sum("df").alias("df")).select("term", F.floor(
        1000 * F.log((2.0 * totals.documents + 2) / (2 * F.col("df") + 1))).alias("weight"))
    by_block = (uses.join(weights, "term").groupBy("block", "term", "weight")
                .agg(F.collect_list(F.struct("query", "times")).alias("uses")))
    numbers = F.sequence(F.lit(0).cast("long"), F.lit(max(blocks, 1) - 1).cast("long"))
    shards = rows.where("term IS NULL").withColumn("block", F.explode(numbers))
    id_type = index.schema["ids"].dataType.elementType.simpleString()

    def best(rows: pa.Table) -> pa.Table:
        found: dict[str, list] = {"query": [], "id": [], "score": []}
        shard = rows.filter(pc.is_null(rows["term"])).to_pylist()[0]
        damping = np.array(shard["damping"], dtype=np.int64)
        terms: dict[int, list[tuple[int, _Postings]]] = {}
        for row in rows.filter(pc.is_valid(rows["term"])).to_pylist():
            own = _Postings(row, damping)
            for use in row["uses"]:
                terms.setdefault(use["query"], []).append((use["times"] * row["weight"], own))
        for query, asked_for in terms.items():
            documents, scores = best_documents(asked_for, len(damping), top)
            found["query"] += [query] * len(documents)
            found["id"] += [shard["ids"][d] for d in documents]
            found["score"] += scores.tolist()
        ids = rows.schema.field("ids").type.value_type
        return pa.table({"query": pa.array(found["query"], pa.int64()), "id": pa.array(found["id"], ids),
                         "score": pa.array(found["score"], pa.int64())})

    merged = (postings.join(by_block, "term").unionByName(shards, allowMissingColumns=True).groupBy("shard", "block")
              .applyInArrow(best, f"query long, id {id_type}, score long"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return (merged.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .join(asked.select("query", "name"), "query")
            .select(F.col("name").alias(query_col), "rank", F.col("id").alias(id_col), "score"))
