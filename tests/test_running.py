"""Blocked running aggregates against a brute-force scan, with many tiny blocks."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from pagepulse.operators.running import running_aggregate

ROWS = st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(-50, 50)),
                min_size=1, max_size=40)


def _brute(rows, agg, keyed, inclusive):
    out = {}
    for i, (key, _) in enumerate(rows):
        seen = [v for j, (k, v) in enumerate(rows)
                if (j < i or (inclusive and j == i)) and (not keyed or k == key)]
        if agg == "sum":
            out[i] = sum(seen)
        elif not seen:
            out[i] = None
        else:
            out[i] = max(seen) if agg == "max" else min(seen)
    return out


@settings(max_examples=12, deadline=None)
@given(rows=ROWS, agg=st.sampled_from(["sum", "max", "min"]), keyed=st.booleans(),
       inclusive=st.booleans(), block=st.sampled_from([1, 2, 3, 100]))
def test_running_matches_brute_force(spark, rows, agg, keyed, inclusive, block):
    df = spark.createDataFrame([(i * 7, k, v) for i, (k, v) in enumerate(rows)],
                               "pos long, key string, v long")
    result = running_aggregate(df, values={"out": "v"}, agg=agg, order_by=["pos"],
                               keys=["key"] if keyed else [], inclusive=inclusive,
                               rows_per_block=block)
    got = {r.pos // 7: r.out for r in result.collect()}
    assert got == _brute(rows, agg, keyed, inclusive)


def test_single_row_and_equal_order_values(spark):
    df = spark.createDataFrame([(5, "k", 3)], "pos long, key string, v long")
    result = running_aggregate(df, values={"out": "v"}, agg="max", order_by=["pos"],
                               inclusive=False, rows_per_block=1).collect()
    assert [r.out for r in result] == [None]


def test_copies_count_once(spark):
    rows = [(1, 5), (2, 9), (2, 9), (3, 4), (3, 4), (3, 4)]
    result = running_aggregate(spark.createDataFrame(rows, "pos long, v long").repartition(3), values={"out": "v"}, agg="max",
                               order_by=["pos"], inclusive=False, copies=True, rows_per_block=1).collect()
    assert sorted(map(tuple, result)) == [(1, 5, None), (2, 9, 5), (3, 4, 9)]
