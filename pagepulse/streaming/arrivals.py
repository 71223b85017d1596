"""Views as they arrive, kept in a table for as long as a window that holds them is open.

This table and the highest event time are all that is carried from one
micro-batch to the next. Each window's views are read back from it and added up
as in the batch jobs, so no state grows with the number of windows or offsets.
"""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.operators.aggregates import page_stats
from pagepulse.operators.lateness import keep_open_pairs, with_stream_time
from pagepulse.operators.windows import SLIDE_SECONDS, WINDOW_SECONDS, gather_windows
from pagepulse.streaming.batches import BATCH, read_batches, write_batch

_JOINED = ("offset long, ts timestamp, userid string, pageid string, viewtime long, gender string, "
           "stream_time timestamp")
_CLOCK = "clock timestamp, since long"


class Arrival(NamedTuple):
    """What a micro-batch has to rank, and the highest event time before and after it (null without views)."""

    views: DataFrame
    before: datetime | None
    now: datetime | None


def _last_clock(spark: SparkSession, batch_id: int, folder: str) -> tuple[datetime | None, int]:
    """The highest event time before a micro-batch, and the first micro-batch with views still within reach."""
    last = read_batches(spark, f"{folder}/clock", _CLOCK, range(batch_id - 1, batch_id)).first() if batch_id else None
    return (last.clock, last.since) if last else (None, 0)


def _set_clock(recent: DataFrame, now: datetime | None, batch_id: int, folder: str) -> None:
    since = recent.agg(F.min(BATCH)).first()[0]
    clock = recent.sparkSession.range(1).select(F.lit(now).cast("timestamp").alias("clock"),
                                                F.lit(batch_id if since is None else since).cast("long").alias("since"))
    write_batch(clock, f"{folder}/clock", batch_id)


def _recent(now: datetime | None, seconds: int) -> Column:
    return F.col("ts") > F.lit(now).cast("timestamp") - F.make_interval(secs=F.lit(seconds))


def arrive(batch: DataFrame, batch_id: int, folder: str, *, keep_seconds: int, each_record: bool) -> Arrival:
    """Add a micro-batch to the job's joined views, and return it with those it may have to be ranked with.

    ``stream_time`` is the highest event time that a view met on arrival: that
    of all earlier views by offset if ``each_record``, else that of earlier
    micro-batches. Views of the last ``keep_seconds`` stay within reach.

    A view delivered again is left out. Copies have the same time, so they are
    known from the views within reach; older ones count in no open window.
    """
    spark, views = batch.sparkSession, f"{folder}/views"
    before, since = _last_clock(spark, batch_id, folder)
    met = F.lit(before).cast("timestamp")
    batch = batch.distinct()
    if batch_id:
        seen = read_batches(spark, views, _JOINED, range(since, batch_id)).select("offset")
        batch = batch.join(seen, "offset", "left_anti")
    if each_record:
        batch = batch.persist()
        timed = with_stream_time(batch).withColumn("stream_time", F.greatest("stream_time", met))
    else:
        timed = batch.withColumn("stream_time", met)
    write_batch(timed, views, batch_id)
    batch.unpersist()
    within_reach = read_batches(spark, views, _JOINED, range(since, batch_id + 1))
    now = within_reach.agg(F.max(F.greatest("ts", "stream_time"))).first()[0] or before
    _set_clock(within_reach.where(_recent(now, keep_seconds)), now, batch_id, folder)
    return Arrival(within_reach, before, now)


def closed_stats(batch: DataFrame, batch_id: int, folder: str, *, window_seconds: int = WINDOW_SECONDS,
                 slide_seconds: int = SLIDE_SECONDS, grace_seconds: int = 0) -> DataFrame:
    """Final page statistics of the windows that a micro-batch of views with genders brought to their end.

    A window closes when the highest event time has passed its end by the grace
    period. A (view, window) pair is dropped only if its window had closed
    before the view's micro-batch. Only the views of windows that are still open
    are written for later micro-batches; the others are added up as they come.
    """
    spark, views, keep_seconds = batch.sparkSession, f"{folder}/views", window_seconds + grace_seconds
    last, since = _last_clock(spark, batch_id, folder)
    before = F.lit(last).cast("timestamp")
    earlier = read_batches(spark, views, _JOINED, range(since, batch_id)).drop(BATCH)
    latest = batch.agg(F.greatest(F.max("ts"), before)).first()[0]
    if batch_id:
        batch = batch.join(earlier.select("offset"), "offset", "left_anti")
    batch = batch.withColumn("stream_time", before)
    write_batch(batch.where(_recent(latest, keep_seconds)), views, batch_id)
    _set_clock(read_batches(spark, views, _JOINED, range(since, batch_id + 1)).where(_recent(latest, keep_seconds)),
               latest, batch_id, folder)
    now = F.lit(latest).cast("timestamp")
    closes = F.col("window_end") + F.make_interval(secs=F.lit(grace_seconds))
    pairs = keep_open_pairs(gather_windows(earlier.unionByName(batch), window_seconds, slide_seconds, copies=True),
                            grace_seconds)
    return page_stats(pairs.where((closes <= now) & F.coalesce(closes > before, F.lit(True))))
