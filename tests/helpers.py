"""Comparing a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return int(value.timestamp() * 1_000_000)
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value).hex()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value.asDict().values())
    return value


def normalized(rows) -> list[tuple]:
    """Rows as tuples of comparable values, sorted (None sorts first)."""
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((v is not None, repr(type(v)), v) for v in r))


def _connect(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` with each Parquet table of ``data_dir`` as a view under its name."""
    cur = _connect(data_dir).execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def assert_matches_sql(df, data_dir: str, sql: str) -> int:
    """Assert that ``df`` has the SQL's columns and exactly its rows (as a multiset).

    Both results meet in DuckDB as Arrow tables and are compared with EXCEPT
    ALL in both directions, so repeated rows must repeat equally often.
    """
    con = _connect(data_dir)
    expected = con.sql(sql).to_arrow_table()
    actual = df.toArrow()
    assert df.columns == expected.column_names, (df.columns, expected.column_names)
    con.register("actual_rows", actual)
    con.register("expected_rows", expected)
    n_actual = con.execute("SELECT count(*) FROM actual_rows").fetchall()[0][0]
    n_expected = con.execute("SELECT count(*) FROM expected_rows").fetchall()[0][0]
    assert n_actual == n_expected, (n_actual, n_expected)
    for left, right in (("actual_rows", "expected_rows"), ("expected_rows", "actual_rows")):
        extra = con.execute(
            f"SELECT * FROM (SELECT * FROM {left} EXCEPT ALL SELECT * FROM {right}) LIMIT 5"
        ).fetchall()
        assert not extra, (f"rows only in {left}", extra)
    return n_actual
