"""Event-time windows: hopping (size, slide) and tumbling (slide = size).

Windows are aligned to the epoch and half-open, ``[start, start + size)``;
a time on a boundary belongs to the window starting there. Each row fans out
to every window holding it (size / slide of them for hopping windows).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Defaults of the flagship job: one-minute windows advancing every ten seconds.
WINDOW_SECONDS = 60
SLIDE_SECONDS = 10

# Short windows are gathered by stretches of time that hold this many of them end to end.
WINDOWS_PER_STRETCH = 10
# Windows longer than this are too few to share the work by time.
LONGEST_GATHERED_BY_TIME = 3600
# The pages of a stretch, or the users of a page, are dealt over this many parts.
PARTS = 8

STRETCH, PAGE_PART, USER_PART = "_stretch", "_page_part", "_user_part"


def assign_windows(df: DataFrame, size_seconds: int = WINDOW_SECONDS,
                   slide_seconds: int = SLIDE_SECONDS, ts: str = "ts") -> DataFrame:
    """Add ``window_start`` and ``window_end``, one row per (row, window)."""
    size = f"{size_seconds} seconds"
    if slide_seconds == size_seconds:
        w = F.window(ts, size)
    else:
        w = F.window(ts, size, f"{slide_seconds} seconds")
    return (df.withColumn("_window", w)
            .withColumn("window_start", F.col("_window.start"))
            .withColumn("window_end", F.col("_window.end"))
            .drop("_window"))


def _part(name: str) -> Column:
    return F.pmod(F.xxhash64(name), F.lit(PARTS)).cast("int")


def gather_windows(views: DataFrame, size_seconds: int = WINDOW_SECONDS,
                   slide_seconds: int = SLIDE_SECONDS, *, copies: bool = False) -> DataFrame:
    """The pairs of :func:`assign_windows`, made where they are aggregated.

    A view has a pair for each window that holds it, so shuffling pairs costs
    several times as much as shuffling views. Here views are dealt out first,
    and fan out in the task that adds them up. Short windows go by stretch of
    time and part of the pages; stretches overlap by a window, so that each has
    all views of the windows starting in it. Long windows go by page and part of
    its users. The added columns say how, and belong to the keys of a grouping
    without a shuffle.

    Tasks are as many as for a shuffle of the pairs themselves: sized by the
    few bytes of their views, they would need several times the memory.

    If the views may hold ``copies`` of whole rows, each row is kept once; they
    meet in their task anyway, which spares a shuffle of its own. Finding them
    takes memory as well, so there are more tasks then.
    """
    tasks = int(views.sparkSession.conf.get("spark.sql.shuffle.partitions")) * (-(-size_seconds // slide_seconds) + copies)
    second = 1_000_000
    at, size, slide = F.unix_micros("ts"), F.lit(size_seconds * second), F.lit(slide_seconds * second)
    last = at - F.pmod(at, slide)
    first = last - F.floor((size - 1 - F.pmod(at, slide)) / slide) * slide
    if size_seconds > LONGEST_GATHERED_BY_TIME:
        dealt = views.withColumn(USER_PART, _part("userid")).repartition(tasks, "pageid", USER_PART)
    else:
        length = -(-size_seconds * WINDOWS_PER_STRETCH // slide_seconds) * slide_seconds
        stretches = assign_windows(views, length + size_seconds - slide_seconds, length)
        dealt = (stretches.withColumn(STRETCH, F.unix_micros("window_start")).drop("window_start", "window_end")
                 .withColumn(PAGE_PART, _part("pageid")).repartition(tasks, STRETCH, PAGE_PART))
        first = F.greatest(first, F.col(STRETCH))
        last = F.least(last, F.col(STRETCH) + F.lit((length - slide_seconds) * second))
    if copies:
        dealt = dealt.distinct()
    # F.window would make Spark forget how the rows are dealt out.
    return (dealt.withColumn("_start", F.explode(F.sequence(first, last, slide)))
            .withColumn("window_start", F.timestamp_micros("_start"))
            .withColumn("window_end", F.timestamp_micros(F.col("_start") + size)).drop("_start"))


def late_window_count(ts: str, stream_time: str, size_seconds: int = WINDOW_SECONDS,
                      slide_seconds: int = SLIDE_SECONDS) -> Column:
    """How many of the windows holding ``ts`` had closed by ``stream_time``.

    Computed per row from the window arithmetic, without fanning rows out.
    """
    slide_us = slide_seconds * 1_000_000
    size_us = size_seconds * 1_000_000
    hops = -(-size_seconds // slide_seconds)
    base = F.floor(F.unix_micros(F.col(ts)) / F.lit(slide_us)) * F.lit(slide_us)
    st = F.unix_micros(F.col(stream_time))
    ends = F.transform(F.sequence(F.lit(0), F.lit(hops - 1)),
                       lambda k: base - k * F.lit(slide_us) + F.lit(size_us))
    holding = F.filter(ends, lambda e: e - F.lit(size_us) <= F.unix_micros(F.col(ts)))
    return F.coalesce(F.size(F.filter(holding, lambda e: e <= st)), F.lit(0))
