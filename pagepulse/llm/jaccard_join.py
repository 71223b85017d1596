"""Near-duplicate texts by an exact join in the metric space of shingle sets.

One minus the Jaccard similarity is a metric on sets, and one-element sets are
points of that space too. They serve as pivots: a text lies within 1 of pivot
{s} only if it contains shingle s, so its nearest pivots are its own shingles.
Ties go to the rarer shingle; then texts of different content rarely share a
region. Texts on pivots of other kinds, such as sampled texts, would lie at
distance 1 from nearly all pivots and could not be told apart.

Windows: by the triangle inequality, a neighbour within distance 1 - t of a
text of n shingles lacks at most n - ceil(t n) of them, so both lie in the
region of one of their n - ceil(t n) + 1 first pivots. Each text is copied into
those regions, which makes the join exact.

Regions of few texts compare all pairs that sizes and places of the shared
shingle allow. In a large region texts of the region are pivots in turn: its
texts are compared with a few of them, which links groups of near copies
without comparing all their pairs. What is linked then needs no more
comparison; only texts outside the region's largest linked group are compared
with the rest, and only where short bitmaps of their sets do not already show
that they differ in too many shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagepulse.llm.components import connected_components
from pagepulse.llm.words import WHITE_SPACE, mix, shingles, words_of

SHINGLE_WORDS = 5
# Similarity in hundredths.
MIN_SIMILARITY = 80
SMALL_REGION = 64
REGION_PIVOTS = 4

# Counters of shingles by hash; several may share one, which only affects speed.
_COUNTER_BITS = 21
_BLOCK_BITS = 15
_BLOCKS = 1 << (_COUNTER_BITS - _BLOCK_BITS)

# Bits of a set's bitmap, in 64-bit words.
_BITMAP_BITS = 1024
_BITMAP_WORDS = _BITMAP_BITS // 64


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, in order of their value."""
    for _, words, bounds in words_of(texts, WHITE_SPACE):
        for first, end in zip(bounds, bounds[1:]):
            yield np.unique(shingles(words[first:end], size))


def _bitmap(hashes: np.ndarray) -> np.ndarray:
    """Whether an odd number of shingles falls on each bit; two sets differ in at least as many shingles as bits."""
    odd = np.bincount((hashes % np.uint64(_BITMAP_BITS)).astype(np.int64), minlength=_BITMAP_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _counters(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _COUNTER_BITS)).astype(np.int64)


def _frequencies(docs: DataFrame, text_col: str, size: int) -> np.ndarray:
    """How often shingles occur in all texts, on a logarithmic scale, by counter: a table of fixed size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << _COUNTER_BITS, dtype=np.int32)
        for batch in batches:
            found = [_counters(s) for s in shingle_sets(batch.column(0), size)]
            total += np.bincount(np.concatenate(found), minlength=len(total)).astype(np.int32)
        for block, part in enumerate(total.reshape(_BLOCKS, -1)):
            if part.any():
                yield pa.record_batch({"block": pa.array([block], pa.int32()), "counts": [part.tobytes()]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, block = np.zeros(1 << _BLOCK_BITS, dtype=np.int64), 0
        for batch in batches:
            block = batch["block"][0].as_py()
            for part in batch["counts"]:
                total += np.frombuffer(part.as_py(), dtype=np.int32)
        levels = np.minimum(np.log2(1 + total) * 8, 255).astype(np.uint8)
        yield pa.record_batch({"block": pa.array([block], pa.int32()), "counts": [levels.tobytes()]})

    schema = "block int, counts binary"
    table = np.zeros((_BLOCKS, 1 << _BLOCK_BITS), dtype=np.uint8)
    sums = docs.select(text_col).mapInArrow(count, schema).groupBy("block").applyInArrow(add, schema)
    for block, levels in sums.toLocalIterator():
        table[block] = np.frombuffer(levels, dtype=np.uint8)
    return table.reshape(-1)


def _pairs_in_regions(batches: Iterator[pa.RecordBatch], similarity: int) -> Iterator[pa.RecordBatch]:
    """Candidate pairs of small regions, and the members of large ones, from rows in order of the region.

    Only the region at the end of a batch is carried over, and that only while it is small.
    """

    def rows(a: np.ndarray, b: np.ndarray, region: np.ndarray | None = None) -> pa.RecordBatch:
        return pa.record_batch({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64()),
                                "region": pa.nulls(len(a), pa.int64()) if region is None else pa.array(region)})

    names = ("region", "size", "set", "place")
    rest = {name: np.zeros(0, dtype=np.int64) for name in names}
    large = None
    for batch in chain(batches, [None]):
        if batch is not None:
            now = {name: np.concatenate((rest[name], batch[name].to_numpy().astype(np.int64))) for name in names}
        else:
            now = rest
        region, sets = now["region"], now["set"]
        if not len(region):
            continue
        # A text's copies follow each other.
        new = np.concatenate(([True], (region[1:] != region[:-1]) | (sets[1:] != sets[:-1])))
        now = {name: column[new] for name, column in now.items()}
        region = now["region"]
        firsts = np.flatnonzero(np.concatenate(([True], region[1:] != region[:-1])))
        counts = np.diff(np.append(firsts, len(region)))
        is_large = (counts > SMALL_REGION) | (region[firsts] == large)
        whole = np.ones(len(firsts), dtype=bool)
        if batch is not None:
            whole[-1] = False
            large = region[-1] if is_large[-1] else None
        member = np.repeat(is_large, counts)
        if member.any():
            yield rows(now["set"][member], now["place"][member] * (1 << 32) + now["size"][member], region[member])
        left = np.repeat(~whole & ~is_large, counts)
        rest = {name: column[left] for name, column in now.items()}
        for count in np.unique(counts[whole & ~is_large & (counts > 1)]):
            at = firsts[whole & ~is_large & (counts == count)]
            x, y = np.triu_indices(count, 1)
            for part in np.array_split(at, len(at) * len(x) // 1_000_000 + 1):
                a, b = (part[:, None] + x).reshape(-1), (part[:, None] + y).reshape(-1)
                may = _may_link(now["size"][a], now["size"][b], now["place"][a], now["place"][b], similarity)
                if may.any():
                    yield rows(now["set"][a[may]], now["set"][b[may]])


def _may_link(size_a, size_b, place_a, place_b, similarity: int):
    """Whether sets can be similar whose first common shingle has these places in them.

    Works on numpy arrays and on columns. What comes before the shared shingle
    is in one set only, and similar sets differ in at most
    (1 - t) / (1 + t) * (size_a + size_b) shingles.
    """
    return ((100 * size_a >= similarity * size_b) & (100 * size_b >= similarity * size_a)
            & ((100 + similarity) * (place_a + place_b) <= (100 - similarity) * (size_a + size_b)))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = SHINGLE_WORDS,
                    similarity: int = MIN_SIMILARITY) -> DataFrame:
    """Groups of texts linked by a Jaccard similarity of at least ``similarity`` hundredths.

    A text's set holds its distinct runs of ``size`` words (lower-case A-Z,
    parted by white space), or its whole word sequence if that is shorter.
    Returns one row per document: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest id reachable by links. Null and empty texts
    have no shingles and their own id. A null id is no group's smallest unless
    all its ids are null. Repeated rows give repeated results.
    """
    levels = _frequencies(docs, text_col, size)

    @F.arrow_udf("size long, set long, bitmap array<long>, pivots array<long>")
    def describe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sizes, sets, bitmaps, pivots = [], [], [], []
            for own in shingle_sets(batch, size):
                sizes.append(len(own))
                sets.append(mix(np.array([mix(own).sum() + np.uint64(len(own))], dtype=np.uint64))[0])
                bitmaps.append(_bitmap(own))
                kept = len(own) + len(own) * -similarity // 100 + 1 if len(own) else 0
                order = np.argsort(levels[_counters(own)], kind="stable")[:kept]
                pivots.append(own[order].view(np.int64))
            offsets = np.cumsum([0, *map(len, pivots)], dtype=np.int32)
            yield pa.StructArray.from_arrays(
                [pa.array(sizes, pa.int64()), pa.array(np.array(sets, dtype=np.uint64).view(np.int64)),
                 pa.ListArray.from_arrays(
                     pa.array(np.arange(len(bitmaps) + 1, dtype=np.int32) * _BITMAP_WORDS),
                     pa.array(np.concatenate([np.zeros(0, np.int64), *bitmaps]))),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int64), *pivots])))],
                names=["size", "set", "bitmap", "pivots"])

    described = (docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"),
                             describe(text_col).alias("own"))
                 .select("doc_id", "text_hash", "own.*").checkpoint())
    regions = (described.select("size", "set", F.posexplode("pivots").alias("place", "region"))
               .repartition("region").sortWithinPartitions("region", "size", "set"))
    found = regions.select("region", "size", "set", "place").mapInArrow(
        lambda batches: _pairs_in_regions(batches, similarity), "a long, b long, region long").checkpoint()
    pairs = found.where("region IS NULL").select("a", "b")
    members = found.where("region IS NOT NULL").select(
        "region", F.col("a").alias("set"), F.shiftright("b", 32).alias("place"),
        F.col("b").bitwiseAND(F.lit((1 << 32) - 1)).alias("size"))

    # The text of one document for each set that is compared; repeated rows only repeat comparisons.
    compared = pairs.select(F.explode(F.array("a", "b")).alias("set")).union(members.select("set")).distinct()
    owners = (described.groupBy("set").agg(F.min(F.struct("doc_id", "text_hash")).alias("owner"))
              .join(compared, "set").select("set", "owner.*"))
    texts = (docs.select(F.col(id_col).alias("own_id"), F.col(text_col).alias("text"))
             .join(owners, F.col("own_id").eqNullSafe(F.col("doc_id")) & (F.xxhash64("text") == F.col("text_hash")))
             .select("set", "text").checkpoint())

    @F.arrow_udf("boolean")
    def similar(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(shingle_sets(a, size), shingle_sets(b, size)):
            common = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * common >= similarity * (len(x) + len(y) - common))
        return pa.array(out, pa.bool_())

    def links(candidates: DataFrame) -> DataFrame:
        a, b = texts.toDF("a", "text_a"), texts.toDF("b", "text_b")
        candidates = candidates.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        return candidates.join(a, "a").join(b, "b").where(similar("text_a", "text_b")).select("a", "b").checkpoint()

    # Regions of the same texts choose the same pivots. Every other one has the fewest shingles
    # rarer than the shared one, as the original of many edited copies has.
    with_pivots = (members.groupBy("region")
                   .agg(*(F.min_by("set", F.struct(F.col("place") * (k % 2), F.xxhash64("set", F.lit(k)))).alias(f"p{k}")
                          for k in range(REGION_PIVOTS)))
                   .select("region", F.explode(F.array(*(f"p{k}" for k in range(REGION_PIVOTS)))).alias("b")))
    linked = links(pairs.union(members.join(with_pivots, "region").where("set != b").select("set", "b")))
    groups = connected_components(linked)
    if not members.isEmpty():
        bitmaps = described.groupBy("set").agg(F.first("bitmap").alias("bitmap"))
        rest = _unlinked_pairs(members, groups, bitmaps, similarity)
        groups = connected_components(linked.union(links(rest)))

    of_set = (described.where("size > 0").groupBy("set").agg(F.min("doc_id").alias("least"))
              .join(groups.withColumnRenamed("node", "set"), "set", "left")
              .withColumn("component", F.coalesce("component", "set")))
    smallest = of_set.groupBy("component").agg(F.min("least").alias("component_id"))
    return (described.join(of_set.join(smallest, "component").select("set", "component_id"), "set", "left")
            .select("doc_id", F.col("size").alias("n_shingles"),
                    F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))


def _unlinked_pairs(members: DataFrame, groups: DataFrame, bitmaps: DataFrame, similarity: int) -> DataFrame:
    """Pairs of a region's texts in different groups that may be similar."""
    labelled = (members.join(groups.withColumnRenamed("node", "set"), "set", "left")
                .withColumn("component", F.coalesce("component", "set")).checkpoint())
    several = (labelled.groupBy("region", "component").count().groupBy("region")
               .agg(F.max_by("component", F.struct("count", "component")).alias("largest"), F.count("*").alias("groups"))
               .where("groups > 1"))
    open_regions = labelled.join(several, "region").join(bitmaps, "set").checkpoint()
    outside = open_regions.where("component != largest").select(
        "region", *(F.col(name).alias(f"{name}_a") for name in ("set", "place", "size", "component", "bitmap")))
    size = F.col("size_a") + F.col("size")
    differing = sum((F.bit_count(F.col("bitmap_a")[k].bitwiseXOR(F.col("bitmap")[k])) for k in range(_BITMAP_WORDS)),
                    F.lit(0))
    return (outside.join(open_regions, "region").where(
        (F.col("component") != F.col("component_a"))
        & _may_link(F.col("size_a"), F.col("size"), F.col("place_a"), F.col("place"), similarity)
        & ((100 + similarity) * differing <= (100 - similarity) * size))
        .select(F.col("set_a").alias("a"), F.col("set").alias("b")))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents without near duplicates of another: each group keeps the one with the smallest id.

    All columns stay. Documents without words stay, and so do rows without an id.
    """
    dropped = (near_duplicates(docs, id_col, text_col).where("doc_id != component_id")
               .select(F.col("doc_id").alias("_dropped_id")).distinct())
    return docs.join(dropped, F.col(id_col) == F.col("_dropped_id"), "left_anti")
