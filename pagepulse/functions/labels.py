"""The text key of a windowed group, as the result topic uses it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Written in place of a missing gender, which the record key cannot hold.
UNKNOWN_GENDER = "UNKNOWN"


def gender_or_unknown(gender: str | Column = "gender", unknown: str = UNKNOWN_GENDER) -> Column:
    col = F.col(gender) if isinstance(gender, str) else gender
    return F.coalesce(col, F.lit(unknown))


def window_label(gender: str | Column = "gender", start: str | Column = "window_start",
                 end: str | Column = "window_end", unknown: str = UNKNOWN_GENDER) -> Column:
    """``[gender@startMillis/endMillis]``, window bounds in epoch milliseconds."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.format_string("[%s@%d/%d]", gender_or_unknown(gender, unknown),
                           F.unix_millis(s), F.unix_millis(e))
