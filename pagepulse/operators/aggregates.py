"""Aggregations of joined views per window, gender and page.

Gender and page are separate grouping keys, so ("A", "Bp") and ("AB", "p")
stay apart, and a null gender is a group of its own. Distinct users are
exact by default: Spark de-duplicates (group, user) first with a map-side
partial aggregate, then counts per group, so a hot page never gathers its
users in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagepulse.operators.running import DEFAULT_ROWS_PER_BLOCK, with_blocks
from pagepulse.operators.windows import PAGE_PART, STRETCH, USER_PART

PAGE_KEYS = ("window_start", "window_end", "gender", "pageid")


def _split_keys(keys: Sequence[str]) -> tuple[list[str], list[str]]:
    """Grouping keys proper, and ``window_end`` which follows from ``window_start``.

    Carrying the window end as an aggregate instead of a key keeps it out of
    the shuffle's hash and sort keys.
    """
    carried = [k for k in keys if k == "window_end" and "window_start" in keys]
    return [k for k in keys if k not in carried], carried


def gathered_by(pairs: DataFrame, *, users: bool = False) -> list[str]:
    """The columns by which pairs were gathered, as far as they follow from window and page (and user).

    Among the grouping keys they change no group, but spare the shuffle.
    """
    return [c for c in (STRETCH, PAGE_PART, *([USER_PART] if users else [])) if c in pairs.columns]


def _restore(df: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    return df.select(*keys, *measures)


def page_stats(pairs: DataFrame, keys: Sequence[str] = PAGE_KEYS) -> DataFrame:
    """Total view time and exact distinct users per group.

    Two aggregations: (group, user) first, which also sums that user's view
    time, then the group, which adds the sums and counts the users. Both
    combine map-side before their shuffle, so a hot page sends at most one
    row per task and user, then one per task. Gathered pairs (see
    :func:`~pagepulse.operators.windows.gather_windows`) aren't shuffled.
    """
    group, carried = _split_keys(keys)
    per_user = pairs.groupBy(*gathered_by(pairs, users=True), *group, "userid").agg(
        F.sum("viewtime").alias("_vt"), *[F.max(c).alias(c) for c in carried])
    stats = per_user.groupBy(*gathered_by(pairs), *group).agg(
        F.sum("_vt").alias("totalviewtime"), F.count(F.lit(1)).cast("int").alias("usercount"),
        *[F.max(c).alias(c) for c in carried])
    return _restore(stats, keys, ["totalviewtime", "usercount"])


def viewtime_sum(pairs: DataFrame, keys: Sequence[str] = PAGE_KEYS) -> DataFrame:
    """Total view time per group."""
    group, carried = _split_keys(keys)
    stats = pairs.groupBy(*gathered_by(pairs), *group).agg(F.sum("viewtime").alias("totalviewtime"),
                                                           *[F.max(c).alias(c) for c in carried])
    return _restore(stats, keys, ["totalviewtime"])


def distinct_users(pairs: DataFrame, keys: Sequence[str] = PAGE_KEYS) -> DataFrame:
    """Exact distinct users per group; an id is compared as stored."""
    group, carried = _split_keys(keys)
    own = gathered_by(pairs, users=True)
    per_user = pairs.groupBy(*own, *group, "userid").agg(*[F.max(c).alias(c) for c in carried]) \
        if carried else pairs.select(*own, *group, "userid").distinct()
    stats = per_user.groupBy(*gathered_by(pairs), *group).agg(F.count(F.lit(1)).cast("int").alias("usercount"),
                                         *[F.max(c).alias(c) for c in carried])
    return _restore(stats, keys, ["usercount"])


# Base-2 logarithm of the sketch's registers; its standard error is about 0.4 %.
SKETCH_BITS = 16


def approx_page_stats(pairs: DataFrame, keys: Sequence[str] = PAGE_KEYS) -> DataFrame:
    """Exact view time with distinct users estimated by a sketch.

    A group's sketch has a bounded size however many users it has seen, and is
    all but exact for small counts. Gathered pairs are sketched where they are,
    and only the sketches are shuffled.
    """
    group, carried = _split_keys(keys)
    parts = pairs.groupBy(*gathered_by(pairs, users=True), *group).agg(
        F.sum("viewtime").alias("_vt"), F.hll_sketch_agg("userid", F.lit(SKETCH_BITS)).alias("_sketch"),
        *[F.max(c).alias(c) for c in carried])
    stats = parts.groupBy(*gathered_by(pairs), *group).agg(
        F.sum("_vt").alias("totalviewtime"),
        F.hll_sketch_estimate(F.hll_union_agg("_sketch")).cast("double").alias("usercount_estimate"),
        *[F.max(c).alias(c) for c in carried])
    return _restore(stats, keys, ["totalviewtime", "usercount_estimate"])


def user_list(pairs: DataFrame, keys: Sequence[str] = PAGE_KEYS, *, order: str = "offset",
              sep: str = "|", rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
              bounds: DataFrame | None = None, expansion: int = 1) -> DataFrame:
    """The group's users in arrival order, joined by ``sep`` (repeats kept).

    The string is built in two levels: first per group and range of arrival
    order, then the partial strings per group in range order. A hot group is
    thus sorted in many tasks, and only its final concatenation meets in one.
    The groups of gathered pairs are short, and are sorted where they are.
    """
    keys = list(keys)
    if STRETCH in pairs.columns:
        viewers = F.array_sort(F.collect_list(F.struct(order, "userid")))
        return pairs.groupBy(*gathered_by(pairs), *keys).agg(
            F.array_join(F.transform(viewers, lambda x: x["userid"]), sep).alias("users")).select(*keys, "users")
    blocked = with_blocks(pairs, order, rows_per_block, bounds, expansion=expansion)
    parts = (blocked.groupBy(*keys, "_blk")
             .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(order, "userid"))),
                                           lambda x: x["userid"]), sep).alias("_part")))
    return (parts.groupBy(*keys)
            .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_blk", "_part"))),
                                          lambda x: x["_part"]), sep).alias("users")))
