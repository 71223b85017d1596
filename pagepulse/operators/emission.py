"""When and what an updating job emits, replayed over its revision stream.

A windowed aggregate is revised once per input record. Downstream, that
stream of revisions can be read as a table (the latest revision per key),
held until the window closes (one final row per key), or rate-limited (at
most one row per key and interval of stream time).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagepulse.operators.lateness import with_stream_time
from pagepulse.sources.changelog import latest_per_key

STAT_KEYS = ("window_start", "gender", "pageid")


def latest_revision(revisions: DataFrame, keys: Sequence[str] = STAT_KEYS,
                    version: str = "offset") -> DataFrame:
    """The revision with the highest ``version`` per key (a stream read as a table)."""
    return latest_per_key(revisions, list(keys), version)


def until_close(revisions: DataFrame, keys: Sequence[str] = STAT_KEYS, *,
                order: str = "offset", ts: str = "ts", grace_seconds: int = 0,
                bounds: DataFrame | None = None) -> DataFrame:
    """One final row per key, once stream time has passed its window's end.

    Stream time never decreases in arrival order, so a revision arrived before
    its window closed exactly when the stream time at it (its own event time
    included) is still below the window end; the key's final row is its last
    such revision. Windows that never close (the stream time never reached
    their end) give nothing yet.
    """
    end = F.col("window_end")
    if grace_seconds:
        end = end + F.make_interval(secs=F.lit(grace_seconds))
    timed = with_stream_time(revisions, order=order, ts=ts, inclusive=True, out="_st",
                             bounds=bounds)
    closed_by = revisions.select(F.max(ts)).scalar()
    kept = timed.where((F.col("_st") < end) & (end <= closed_by)).drop("_st")
    return latest_per_key(kept, list(keys), order)


def rate_limited(revisions: DataFrame, keys: Sequence[str] = STAT_KEYS, *,
                 interval_seconds: int = 60, ts: str = "ts",
                 version: str = "offset") -> DataFrame:
    """Per key and epoch-aligned interval of event time, the latest revision."""
    bucket = F.window(ts, f"{interval_seconds} seconds").start
    return latest_per_key(revisions.withColumn("bucket_start", bucket),
                          [*keys, "bucket_start"], version)
