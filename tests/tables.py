"""Writing small hand-built tables in the topics' layout for tests."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

EPOCH_2024 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

_ARROW_TYPES = {
    "pageviews": [("offset", pa.int64()), ("ts", pa.timestamp("us", tz="UTC")),
                  ("userid", pa.string()), ("pageid", pa.string()), ("viewtime", pa.int64())],
    "user_changes": [("offset", pa.int64()), ("ts", pa.timestamp("us", tz="UTC")),
                     ("userid", pa.string()), ("gender", pa.string()), ("regionid", pa.string()),
                     ("deleted", pa.bool_())],
    "text_lines": [("offset", pa.int64()), ("ts", pa.timestamp("us", tz="UTC")),
                   ("key", pa.string()), ("line", pa.string())],
    "page_stat_updates": [("offset", pa.int64()), ("ts", pa.timestamp("us", tz="UTC")),
                          ("window_start", pa.timestamp("us", tz="UTC")),
                          ("window_end", pa.timestamp("us", tz="UTC")),
                          ("gender", pa.string()), ("pageid", pa.string()),
                          ("totalviewtime", pa.int64()), ("usercount", pa.int32())],
}


def at(seconds: float) -> dt.datetime:
    """A time ``seconds`` after 2024-01-01 00:00:00 UTC."""
    return EPOCH_2024 + dt.timedelta(seconds=seconds)


def write_table(folder: str, name: str, rows: list[tuple], file_name: str | None = None) -> str:
    """Write ``rows`` as ``<folder>/<file_name or name>.parquet`` with the topic's types."""
    fields = _ARROW_TYPES[name]
    columns = list(zip(*rows)) if rows else [[] for _ in fields]
    table = pa.table({f: pa.array(list(col), type=t) for (f, t), col in zip(fields, columns)})
    path = os.path.join(folder, f"{file_name or name}.parquet")
    pq.write_table(table, path)
    return path
