"""The users changelog read as a table.

A changelog is a stream of upserts keyed by userid: the record with the
highest offset wins whatever its event time, a tombstone deletes the key, and
records without a key are not valid changes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagepulse.operators.running import running_aggregate

CHANGE_COLUMNS = ("offset", "ts", "userid", "gender", "regionid", "deleted")
PROFILE_COLUMNS = ("userid", "gender", "regionid", "ts", "offset")


def latest_per_key(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """The row with the highest ``version`` per key, all columns kept.

    ``max_by`` is a partial aggregate: each task keeps one row per key before
    the shuffle, so a key that holds a third of the input costs no more than
    any other after the map side.
    """
    others = [c for c in df.columns if c not in keys]
    latest = F.max_by(F.struct(*[F.col(c) for c in others]), F.col(version))
    return (df.groupBy(*keys).agg(latest.alias("_latest"))
            .select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in others])
            .select(*df.columns))


def keyed_changes(user_changes: DataFrame) -> DataFrame:
    """Changes with a key; a null userid is not a valid change."""
    return user_changes.select(*CHANGE_COLUMNS).where(F.col("userid").isNotNull())


def compact_changelog(user_changes: DataFrame) -> DataFrame:
    """Log compaction: the last record per key, tombstones kept."""
    return latest_per_key(keyed_changes(user_changes), ["userid"], "offset")


def user_profiles(user_changes: DataFrame) -> DataFrame:
    """The table a changelog describes: latest profile per user, deletes applied."""
    return (compact_changelog(user_changes)
            .where(~F.col("deleted"))
            .select(*PROFILE_COLUMNS))


def user_gender_table(user_changes: DataFrame) -> DataFrame:
    """The user table narrowed to the one attribute the join reads."""
    return user_profiles(user_changes).select("userid", "gender")


def gender_intervals(user_changes: DataFrame, position: Sequence[str] = ("offset",)) -> DataFrame:
    """Each user's gender history as half-open validity intervals in event time.

    Changes are ordered per user by ts and then ``position``, the columns that
    identify a record in its topic; a live change is valid from
    its ts until the next change's ts (open-ended for the last one); a deleted
    change ends the interval before it and opens none. Two changes at one ts
    give an empty interval to the first, so at most one interval covers any
    instant.

    The next change's ts is the smallest ts among the user's later changes:
    a running minimum in reverse (ts, offset) order, computed in blocks, so a
    user with a huge history is still spread over many tasks.
    """
    changes = (user_changes.select("userid", "ts", *position, "gender", "deleted")
               .where(F.col("userid").isNotNull()).distinct()
               .withColumn("_rts", -F.unix_micros("ts"))
               .withColumns({f"_r{name}": -F.col(name) for name in position}))
    with_next = running_aggregate(changes, values={"valid_to": "ts"}, agg="min",
                                  order_by=["_rts", *(f"_r{name}" for name in position)], keys=["userid"], inclusive=False)
    return (with_next.where(~F.col("deleted"))
            .select("userid", *position, "gender", F.col("ts").alias("valid_from"), "valid_to"))
