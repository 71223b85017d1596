"""Running (prefix) aggregates over an ordered input, computed in parallel.

A running maximum or sum in arrival order is serial by nature, and the
obvious ``Window.orderBy(...)`` without a partition moves every row into one
task. Here the order key is cut into contiguous blocks of roughly equal row
counts instead:

1. each block is scanned on its own, in order, by a partitioned window;
2. each block is reduced to one value, and those few values are prefix-scanned;
3. a row's result combines the prefix of the blocks before it with its own
   scan inside its block.

With grouping keys the same happens per key, so one key holding a third of all
rows is spread over many blocks and tasks rather than one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window
from pyspark.sql.types import DateType, TimestampType

# About this many rows go into one block; blocks are the unit of work of step 1.
DEFAULT_ROWS_PER_BLOCK = 1 << 17

_AGGS = {"max": F.max, "min": F.min, "sum": F.sum}


def _ordinal(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    if isinstance(dtype, TimestampType):
        return F.unix_micros(F.col(name))
    if isinstance(dtype, DateType):
        return F.unix_date(F.col(name)).cast("long")
    return F.col(name).cast("long")


def with_blocks(df: DataFrame, order_col: str, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
                bounds: DataFrame | None = None, out: str = "_blk",
                expansion: int = 1) -> DataFrame:
    """Add a block number that grows with ``order_col``.

    Blocks are equal-width ranges of the order key, sized from its minimum,
    maximum and row count, and at least two per core. Those come from a scalar subquery, so the plan stays
    lazy and Spark computes them once per run. ``bounds`` may supply a cheaper
    table with the same column whose range covers ``df`` (for example the raw
    input before de-duplication); ``expansion`` is then how many rows of
    ``df`` one row of ``bounds`` becomes (a window fan-out, for example).
    """
    src = bounds if bounds is not None else df
    stats = src.select(F.struct(F.min(_ordinal(src, order_col)).alias("lo"),
                                F.max(_ordinal(src, order_col)).alias("hi"),
                                F.count(F.lit(1)).alias("n"))).scalar()
    # At least two blocks per core, so even a small input keeps every core busy.
    min_blocks = 2 * df.sparkSession.sparkContext.defaultParallelism
    blocks = F.greatest(F.lit(min_blocks).cast("long"),
                        F.ceil(stats["n"] * F.lit(expansion) / F.lit(rows_per_block)))
    width = F.floor((stats["hi"] - stats["lo"]) / blocks) + 1
    return df.withColumn(out, F.floor((_ordinal(df, order_col) - stats["lo"]) / width))


def running_aggregate(df: DataFrame, *, values: Mapping[str, str | Column], agg: str,
                      order_by: Sequence[str], keys: Sequence[str] = (),
                      inclusive: bool = True, copies: bool = False,
                      rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
                      bounds: DataFrame | None = None, expansion: int = 1) -> DataFrame:
    """Add one column per entry of ``values`` (output name to input column):
    ``agg`` of that input over the rows before each row (and the row itself
    when ``inclusive``), in ``order_by`` order, within ``keys``.

    ``order_by`` must order rows totally within a key. If the input may hold
    ``copies`` of whole rows, each row is kept once; they meet in their block
    anyway, which spares a shuffle of its own. ``agg`` is ``max``,
    ``min`` or ``sum``. With no earlier rows an exclusive max or min is null
    and an exclusive sum is 0.
    """
    fn = _AGGS[agg]
    keys = list(keys)
    names = list(values)
    staged = df
    for i, name in enumerate(names):
        col = values[name]
        staged = staged.withColumn(f"_v{i}", F.col(col) if isinstance(col, str) else col)
    blocked = with_blocks(staged, order_by[0], rows_per_block, bounds, expansion=expansion)

    if copies:
        blocked = blocked.repartition(*keys, "_blk").distinct()

    upto = 0 if inclusive else -1
    in_block = (Window.partitionBy(*keys, "_blk").orderBy(*order_by)
                .rowsBetween(Window.unboundedPreceding, upto))
    scanned = blocked
    for i in range(len(names)):
        scanned = scanned.withColumn(f"_w{i}", fn(f"_v{i}").over(in_block))

    # Block summaries come from the scanned rows, which are already
    # partitioned by (keys, block): no second shuffle of the input, and Spark
    # reuses the one exchange both branches share.
    before = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    summary = scanned.groupBy(*keys, "_blk").agg(
        *[fn(f"_v{i}").alias(f"_b{i}") for i in range(len(names))])
    prefix = summary.select(*[F.col(k).alias(f"_pk{j}") for j, k in enumerate(keys)],
                            F.col("_blk").alias("_pblk"),
                            *[fn(f"_b{i}").over(before).alias(f"_p{i}") for i in range(len(names))])

    cond = F.col("_blk") == F.col("_pblk")
    for j, k in enumerate(keys):
        cond = cond & F.col(k).eqNullSafe(F.col(f"_pk{j}"))
    joined = scanned.join(prefix, cond, "left")

    outs = []
    for i, name in enumerate(names):
        prior, within = F.col(f"_p{i}"), F.col(f"_w{i}")
        if agg == "sum":
            combined = F.coalesce(prior, F.lit(0)) + F.coalesce(within, F.lit(0))
        elif agg == "max":
            combined = F.greatest(prior, within)
        else:
            combined = F.least(prior, within)
        outs.append(combined.alias(name))
    return joined.select(*[F.col(c) for c in df.columns], *outs)
