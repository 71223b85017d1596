"""Ranking pages within a window and gender.

Pages are ordered by total view time, highest first, ties broken by page id
in code-point order, so ranks are unique and totals of any size compare
correctly. ``row_number`` followed by a rank filter lets Spark apply the limit
on both sides of the shuffle (a group-limit before the exchange), so no task
receives more than N rows per group from each input partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

GROUP_KEYS = ("window_start", "gender")
TOP_N = 10


def top_n(stats: DataFrame, n: int = TOP_N, group: Sequence[str] = GROUP_KEYS,
          measure: str = "totalviewtime", tiebreak: str = "pageid") -> DataFrame:
    """Keep the first ``n`` pages of each group with their ``rank`` (1-based)."""
    order = Window.partitionBy(*group).orderBy(F.col(measure).desc(), F.col(tiebreak).asc())
    return (stats.withColumn("rank", F.row_number().over(order).cast("int"))
            .where(F.col("rank") <= n))


def ranked_list(stats: DataFrame, group: Sequence[str] = ("window_start", "window_end", "gender"),
                fields: Sequence[str] = ("pageid", "totalviewtime", "usercount"),
                measure: str = "totalviewtime", tiebreak: str = "pageid") -> DataFrame:
    """All pages of each group as one ordered array, no cut.

    The group's whole list is the result, so it necessarily meets in one row;
    sorting happens inside that row with a comparator, not in a separate shuffle.
    """
    def before(a, b):
        return (F.when(a[measure] > b[measure], -1).when(a[measure] < b[measure], 1)
                .when(a[tiebreak] < b[tiebreak], -1).when(a[tiebreak] > b[tiebreak], 1)
                .otherwise(0))

    items = F.collect_list(F.struct(*fields))
    return stats.groupBy(*group).agg(F.array_sort(items, before).alias("pages"))


def last_ranked(ranked: DataFrame, group: Sequence[str] = GROUP_KEYS) -> DataFrame:
    """Per group only the row with the highest rank.

    This is what a keyed hold publishes when all ranked rows of a group share
    one key: each row replaces the previous one and the last one survives.
    The ranked rows are already partitioned and sorted by group, so the
    group's last rank is a window over that layout, without another shuffle.
    """
    last = F.max("rank").over(Window.partitionBy(*group))
    return ranked.withColumn("_last", last).where(F.col("rank") == F.col("_last")).drop("_last")
