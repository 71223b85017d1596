"""A small hand-worked scenario: profile updates and deletes, an unknown user,
a repeat visitor and one late view, through both joins and the replay."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from pagepulse.operators.aggregates import page_stats
from pagepulse.operators.windows import assign_windows
from pagepulse.plans import inputs, top_pages, users
from tests.tables import at, write_table

CHANGES = [
    (0, at(-60), "u1", "FEMALE", "r1", False),
    (1, at(-60), "u2", "MALE", "r1", False),
    (2, at(-60), "u3", "FEMALE", "r1", False),
    (3, at(20), "u2", "FEMALE", "r1", False),
    (4, at(30), "u3", None, None, True),
]
VIEWS = [
    (0, at(1), "u1", "p1", 10),
    (1, at(5), "u1", "p1", 20),
    (2, at(9), "u3", "p1", 5),
    (3, at(10), "u2", "p2", 40),
    (4, at(25), "u2", "p2", 35),
    (5, at(35), "u3", "p1", 7),
    (6, at(40), "u9", "p3", 1),
    (7, at(60), "u1", "p1", 100),
    (8, at(55), "u1", "p2", 3),
]
SNAPSHOT = {0: "FEMALE", 1: "FEMALE", 2: None, 3: "FEMALE", 4: "FEMALE", 5: None, 6: None,
            7: "FEMALE", 8: "FEMALE"}
AS_OF = {0: "FEMALE", 1: "FEMALE", 2: "FEMALE", 3: "MALE", 4: "FEMALE", 5: None, 6: None,
         7: "FEMALE", 8: "FEMALE"}


@pytest.fixture(scope="module")
def scenario() -> str:
    folder = tempfile.mkdtemp(prefix="pagepulse-golden-")
    write_table(folder, "user_changes", CHANGES)
    write_table(folder, "pageviews", VIEWS)
    return folder


def _seconds(ts: dt.datetime) -> int:
    return int((ts.replace(tzinfo=dt.timezone.utc) - at(0)).total_seconds())


def test_snapshot_table(spark, scenario):
    rows = {r.userid: r.gender for r in users.user_gender_table(spark, scenario).collect()}
    assert rows == {"u1": "FEMALE", "u2": "FEMALE"}


def test_snapshot_join(spark, scenario):
    rows = users.join_views_snapshot(spark, scenario).collect()
    assert {r.offset: r.gender for r in rows} == SNAPSHOT


def test_as_of_join(spark, scenario):
    rows = users.join_views_as_of(spark, scenario).collect()
    assert {r.offset: r.gender for r in rows} == AS_OF


def test_one_late_pair(spark, scenario):
    rows = top_pages.late_view_pairs(spark, scenario).collect()
    assert [(r.offset, _seconds(r.window_start)) for r in rows] == [(8, 0)]


def test_as_of_replay(spark, scenario):
    rows = top_pages.top_pages_as_of(spark, scenario).collect()
    assert len(rows) == 39
    got = {(_seconds(r.window_start), r.gender, r.pageid): (r.totalviewtime, r.usercount, r.rank)
           for r in rows if _seconds(r.window_start) in (0, 10)}
    assert got == {
        (0, "FEMALE", "p1"): (35, 2, 1), (0, "FEMALE", "p2"): (35, 1, 2),
        (0, "MALE", "p2"): (40, 1, 1), (0, None, "p1"): (7, 1, 1), (0, None, "p3"): (1, 1, 2),
        (10, "FEMALE", "p1"): (100, 1, 1), (10, "FEMALE", "p2"): (38, 2, 2),
        (10, "MALE", "p2"): (40, 1, 1), (10, None, "p1"): (7, 1, 1), (10, None, "p3"): (1, 1, 2),
    }


def test_without_lateness_the_late_view_counts(spark, scenario):
    pairs = assign_windows(inputs.as_of_views(spark, scenario))
    stats = page_stats(pairs).where(
        (F.col("window_start") == F.lit(at(0))) & (F.col("gender") == "FEMALE")
        & (F.col("pageid") == "p2")).collect()
    assert [(r.totalviewtime, r.usercount) for r in stats] == [(38, 2)]


def test_revisions_end_at_final_stats(spark, scenario):
    revisions = top_pages.page_stats_revisions(spark, scenario)
    keys = ["window_start", "gender", "pageid"]
    last = {tuple(r[k] for k in keys): (r.totalviewtime, r.usercount)
            for r in revisions.orderBy("offset").collect()}
    final = {tuple(r[k] for k in keys): (r.totalviewtime, r.usercount)
             for r in page_stats(top_pages.kept_as_of_pairs(spark, scenario)).collect()}
    assert last == final


@pytest.mark.parametrize("bucket_seconds,max_buckets", [(1, 64), (1, 1), (86400, 2)])
def test_as_of_join_does_not_depend_on_buckets(spark, scenario, bucket_seconds, max_buckets):
    from pagepulse.operators.joins import join_as_of
    from pagepulse.sources.changelog import gender_intervals
    from pagepulse.sources.tables import read_table
    views = inputs.views(spark, scenario)
    intervals = gender_intervals(read_table(spark, scenario, "user_changes"))
    joined = join_as_of(views, intervals, bucket_seconds=bucket_seconds, max_buckets=max_buckets)
    assert {r.offset: r.gender for r in joined.collect()} == AS_OF
