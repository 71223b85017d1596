"""Joining views to the user's gender.

Two joins answer the question "which gender does this view count under":

* the snapshot join looks the user up in the final user table, which is what
  a live job does once it has read the whole changelog;
* the as-of join takes the profile in force at the view's event time, which is
  what a live job does while replaying history, and later changes never
  rewrite a view's gender.

Both are left joins: a view of an unknown or deleted user keeps a null gender
and lands in the null-gender group. Neither forces a broadcast; the user side
grows with the data, so Spark picks broadcast or a sort-merge join from the
measured size, and adaptive execution splits skewed user keys (bots).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# As-of matching is an equi-join on (userid, time bucket) plus a range check;
# a profile interval is copied into each bucket it overlaps. Buckets are at
# least a day, and widen with the replayed span so that an interval is never
# copied more than MAX_BUCKETS times.
AS_OF_BUCKET_SECONDS = 86400
MAX_BUCKETS = 64


def join_snapshot(views: DataFrame, genders: DataFrame) -> DataFrame:
    """Add ``gender`` from a (userid, gender) table with one row per user."""
    return views.join(genders.select("userid", "gender"), "userid", "left").select(
        *views.columns, "gender")


def join_as_of(views: DataFrame, intervals: DataFrame, *,
               bucket_seconds: int = AS_OF_BUCKET_SECONDS, max_buckets: int = MAX_BUCKETS,
               bounds: DataFrame | None = None, ts: str = "ts") -> DataFrame:
    """Add ``gender``: the user's profile in force at the view's ``ts``.

    ``intervals`` holds (userid, gender, valid_from, valid_to) with half-open,
    non-overlapping intervals per user (``valid_to`` null for the open one),
    so each view matches at most one. Intervals are clipped to the views' time
    range and copied into the time buckets they overlap, so the join is an
    equi-join whose pairs per key are bounded by the intervals in one bucket,
    never all pairs of a user, and bucket widths grow with the replayed span
    so an interval has at most ``max_buckets`` copies. ``bounds`` may supply a
    cheaper table with a ``ts`` column covering the views' range.
    """
    src = bounds if bounds is not None else views
    span = src.select(F.struct(F.min(ts).alias("lo"), F.max(ts).alias("hi"))).scalar()
    micros = F.greatest(
        F.lit(bucket_seconds * 1_000_000).cast("long"),
        F.ceil((F.unix_micros(span["hi"]) - F.unix_micros(span["lo"]) + 1) / F.lit(max_buckets)))
    lo = F.greatest(F.col("valid_from"), span["lo"])
    end = F.least(F.coalesce(F.col("valid_to"), span["hi"] + F.expr("INTERVAL 1 MICROSECOND")),
                  span["hi"] + F.expr("INTERVAL 1 MICROSECOND"))
    first = F.floor(F.unix_micros(lo) / micros)
    last = F.floor((F.unix_micros(end) - 1) / micros)
    spread = (intervals
              .where(lo < end)
              .select(F.col("userid").alias("_iuser"), F.col("gender").alias("_igender"),
                      F.col("valid_from").alias("_ifrom"), F.col("valid_to").alias("_ito"),
                      F.explode(F.sequence(first, last)).alias("_ibucket")))
    keyed = views.withColumn("_bucket", F.floor(F.unix_micros(F.col(ts)) / micros))
    cond = ((keyed["userid"] == spread["_iuser"]) & (keyed["_bucket"] == spread["_ibucket"])
            & (spread["_ifrom"] <= keyed[ts])
            & (spread["_ito"].isNull() | (keyed[ts] < spread["_ito"])))
    return keyed.join(spread, cond, "left").select(
        *[keyed[c] for c in views.columns], F.col("_igender").alias("gender"))
