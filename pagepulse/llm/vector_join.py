"""Near-duplicate vectors by an exact range join on the unit sphere.

Unit vectors with a cosine of at least t lie within r = sqrt(2 - 2t) of each
other. Pivots split the vectors into cells of their nearest pivot. A vector x
of cell p can only have a neighbour in cell q if it lies within r of the plane
between p and q, by the triangle inequality: x.(p - q) <= r |p - q|. So it is
copied to those cells alone. Large cells are cut into blocks, and each pair of
blocks is joined on its own by matrix products, so no task holds more than two
blocks whatever the sizes of cells and of groups of near copies.

Where vectors fill the space evenly in many dimensions, every plane is near and
the join compares nearly all pairs, as any exact method does there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagepulse.llm.components import connected_components

MIN_COSINE = 0.9
BLOCK = 4096
MOST_PIVOTS = 1024
_ROWS = 512


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Unit vectors as rows, in double precision."""
    values = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    rows = values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)
    largest = np.abs(rows).max(axis=1, keepdims=True)  # squares neither overflow nor vanish
    rows = rows / largest
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def unite(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining the groups of ``a[k]`` and ``b[k]`` for all k; a group has its smallest index."""
    while True:
        low = np.minimum(labels[a], labels[b])
        if (labels[a] == low).all() and (labels[b] == low).all():
            return labels
        np.minimum.at(labels, labels[a], low)
        np.minimum.at(labels, labels[b], low)
        while (labels[labels] != labels).any():
            labels = labels[labels]


def _join_blocks(table: pa.Table, min_cosine: float) -> pa.Table:
    """Links between blocks x and y, or within one: how many each vector has, and a member of its group.

    Of two blocks, one may have no vector near the other's cell; then there are no links.
    """
    ids, copies = (table[name].to_numpy() for name in ("id", "copies"))
    side = table["second"].to_numpy().astype(bool)
    order = np.argsort(side, kind="stable")
    ids, copies, vectors = ids[order], copies[order], _matrix(table["vector"])[order]
    middle = int((~side).sum())
    one_block = table["x"][0].as_py() == table["y"][0].as_py()
    start = 0 if one_block else middle
    links, labels = np.zeros(len(ids), dtype=np.int64), np.arange(len(ids))
    for at in range(0, middle, _ROWS):
        end = min(at + _ROWS, middle)
        near = vectors[at:end] @ vectors[start:].T >= min_cosine
        if one_block:
            near[np.arange(end - at), np.arange(at, end)] = False
        if near.any():
            a, b = np.nonzero(near)
            a, b = a + at, b + start
            np.add.at(links, a, copies[b])
            if not one_block:
                np.add.at(links, b, copies[a])
            labels = unite(labels, a, b)
    linked = links > 0
    return pa.table({"id": ids[linked], "links": links[linked], "other": ids[labels[linked]]})


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 min_cosine: float = MIN_COSINE) -> DataFrame:
    """Groups of vectors linked by cosines of at least ``min_cosine``.

    One row per id: ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest id reachable by links) and ``kept`` (whether
    that is its own). Null, empty and zero vectors, and those with a null or
    non-finite component, link with nothing; so do vectors of different
    lengths. Rows without an id are left out; of several vectors under one id
    the smallest in order counts.
    """
    rows = (vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"))
            .where("vec_id IS NOT NULL").groupBy("vec_id").agg(F.min("vector").alias("vector")).checkpoint())
    usable = (F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists("vector", lambda x: x != 0))
    # Equal vectors are joined as one, under their smallest id.
    distinct = rows.where(usable).groupBy("vector").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")).checkpoint()
    found = None
    for (size,) in distinct.select(F.size("vector")).distinct().toLocalIterator():
        links = _links(distinct.where(F.size("vector") == size), min_cosine)
        found = links if found is None else found.union(links)
    if found is None:
        found = vectors.sparkSession.createDataFrame([], "id long, links long, other long")
    found = found.checkpoint()
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("other").alias("b")))
    nodes = (distinct.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
             .join(groups.withColumnRenamed("node", "id"), "id", "left")
             .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    return (rows.join(nodes, "vector", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def _links(distinct: DataFrame, min_cosine: float) -> DataFrame:
    """Links among vectors of one length: ``id``, ``links``, ``other``, with several rows for an id."""
    total = distinct.count()
    wanted = min(MOST_PIVOTS, total // (2 * BLOCK) + 1)
    picked = distinct.orderBy(F.xxhash64("id"), "id").limit(wanted).select("vector").toArrow()
    pivots = _matrix(picked["vector"])
    reach = np.sqrt(max(2 - 2 * min_cosine, 0)) * np.linalg.norm(pivots[:, None] - pivots, axis=2) + 1e-9

    @F.arrow_udf("cell int, near array<int>")
    def cells(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            likeness = _matrix(batch) @ pivots.T
            own = likeness.argmax(axis=1)
            near = likeness[np.arange(len(own)), own][:, None] - likeness <= reach[own]
            yield pa.array([{"cell": c, "near": np.flatnonzero(n).tolist()} for c, n in zip(own.tolist(), near)],
                           type=pa.struct([("cell", pa.int32()), ("near", pa.list_(pa.int32()))]))

    placed = distinct.withColumn("place", cells("vector")).select("id", "copies", "vector", "place.*").checkpoint()
    counts = dict(placed.groupBy("cell").count().toLocalIterator())
    blocks = [(counts.get(cell, 0) + BLOCK - 1) // BLOCK for cell in range(len(pivots))]
    first = np.cumsum([0, *blocks]).tolist()
    blocks_of = F.array(*(F.array(F.lit(first[c]), F.lit(blocks[c])) for c in range(len(pivots))))
    own = F.element_at(blocks_of, F.col("cell") + 1)
    block = (own[0] + F.pmod(F.xxhash64("id"), F.greatest(own[1], F.lit(1)))).cast("int")
    others = F.flatten(F.transform("near", lambda cell: F.transform(
        F.filter(F.array(F.element_at(blocks_of, cell + 1)), lambda b: b[1] > 0),
        lambda b: F.sequence(b[0], b[0] + b[1] - 1))))
    pairs = (placed.withColumn("block", block)
             .select("id", "copies", "vector", "block", F.explode(F.flatten(others)).alias("other_block"))
             .select("id", "copies", "vector", F.least("block", "other_block").alias("x"),
                     F.greatest("block", "other_block").alias("y"), (F.col("block") > F.col("other_block")).alias("second")))
    return pairs.groupBy("x", "y").applyInArrow(
        lambda table: _join_blocks(table, min_cosine), "id long, links long, other long")
