"""Stream time and lateness, replayed exactly for a given arrival order.

Stream time at a record is the highest event time among the records that
arrived before it. With a grace period ``g``, a (view, window) pair is dropped
when ``window_end + g <= stream time``: the window had closed before the view
arrived. The view still counts in its windows that were open.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagepulse.operators.running import DEFAULT_ROWS_PER_BLOCK, running_aggregate


def with_stream_time(records: DataFrame, *, order: str = "offset", ts: str = "ts",
                     inclusive: bool = False, copies: bool = False, out: str = "stream_time",
                     rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
                     bounds: DataFrame | None = None) -> DataFrame:
    """Add the highest ``ts`` of earlier records (``inclusive`` adds the record's own).

    With ``copies``, records that come several times are returned once.
    """
    return running_aggregate(records, values={out: ts}, agg="max", order_by=[order],
                             inclusive=inclusive, copies=copies, rows_per_block=rows_per_block, bounds=bounds)


def window_closed(grace_seconds: int = 0, stream_time: str = "stream_time") -> Column:
    """True when the pair's window had closed by ``stream_time``."""
    end = F.col("window_end")
    if grace_seconds:
        end = end + F.make_interval(secs=F.lit(grace_seconds))
    return F.col(stream_time).isNotNull() & (end <= F.col(stream_time))


def keep_open_pairs(pairs: DataFrame, grace_seconds: int = 0) -> DataFrame:
    """Drop (view, window) pairs whose window had closed when the view arrived."""
    return pairs.where(~window_closed(grace_seconds))


def late_pairs(pairs: DataFrame, grace_seconds: int = 0) -> DataFrame:
    """The (view, window) pairs that lateness removes."""
    return pairs.where(window_closed(grace_seconds))
