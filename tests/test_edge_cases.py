"""Small cases worked out by hand, one per rule the jobs must keep."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from pagepulse.functions.labels import window_label
from pagepulse.operators.aggregates import page_stats, user_list
from pagepulse.operators.emission import latest_revision, rate_limited
from pagepulse.operators.ranking import last_ranked, top_n
from pagepulse.plans import page_stats as page_stat_jobs
from pagepulse.plans import top_pages, users, words
from tests.tables import at, write_table

STATS = "window_start timestamp, window_end timestamp, gender string, pageid string, " \
        "totalviewtime bigint, usercount int"


def _group(spark, totals):
    rows = [(at(0), at(60), "F", p, t, 1) for p, t in totals]
    return spark.createDataFrame(rows, STATS)


def test_top_ten_of_twelve(spark):
    ranked = top_n(_group(spark, [(f"p{i:02d}", i) for i in range(1, 13)])).orderBy("rank")
    assert [r.pageid for r in ranked.collect()] == [f"p{i:02d}" for i in range(12, 2, -1)]


def test_keyed_hold_keeps_the_last_rank(spark):
    ranked = top_n(_group(spark, [(f"p{i:02d}", i) for i in range(1, 13)]))
    assert [(r.pageid, r.rank) for r in last_ranked(ranked).collect()] == [("p03", 10)]


def test_totals_beyond_int_range_order_correctly(spark):
    ranked = top_n(_group(spark, [("small", 1), ("big", 3_000_000_000)])).orderBy("rank")
    assert [r.pageid for r in ranked.collect()] == ["big", "small"]


def test_ties_break_by_page_id(spark):
    ranked = top_n(_group(spark, [("b", 5), ("a", 5), ("c", 5)])).orderBy("rank")
    assert [r.pageid for r in ranked.collect()] == ["a", "b", "c"]


def test_latest_revision_replaces_older_ones(spark):
    revs = spark.createDataFrame(
        [(0, at(0), at(60), "F", "p1", 10, 1), (1, at(0), at(60), "F", "p2", 15, 1),
         (2, at(0), at(60), "F", "p1", 30, 2)],
        "offset long, window_start timestamp, window_end timestamp, gender string, "
        "pageid string, totalviewtime bigint, usercount int")
    latest = {r.pageid: r.totalviewtime for r in latest_revision(revs).collect()}
    assert latest == {"p1": 30, "p2": 15}


def test_gender_and_page_are_separate_keys(spark):
    views = spark.createDataFrame([("A", "Bp", "u1", 1), ("AB", "p", "u1", 2)],
                                  "gender string, pageid string, userid string, viewtime long")
    assert page_stats(views, keys=["gender", "pageid"]).count() == 2


def test_user_list_and_distinct_users(spark):
    views = spark.createDataFrame(
        [(0, "g", "p", "u1", 1), (1, "g", "p", "u2", 1), (2, "g", "p", "u1", 1),
         (3, "g", "p", "a|b", 1)],
        "offset long, gender string, pageid string, userid string, viewtime long")
    listed = user_list(views, keys=["gender", "pageid"], rows_per_block=2).collect()
    assert [r.users for r in listed] == ["u1|u2|u1|a|b"]
    counted = page_stats(views, keys=["gender", "pageid"]).collect()
    assert [r.usercount for r in counted] == [3]


def test_set_delete_set_keeps_the_last_value(spark):
    folder = tempfile.mkdtemp(prefix="pagepulse-edge-")
    write_table(folder, "user_changes", [
        (1, at(0), "u1", "MALE", "r", False), (2, at(1), "u1", None, None, True),
        (3, at(2), "u1", "OTHER", "r", False), (4, at(3), None, "MALE", "r", False)])
    rows = users.user_profiles(spark, folder).collect()
    assert [(r.userid, r.gender, r.offset) for r in rows] == [("u1", "OTHER", 3)]


def test_running_totals(spark):
    folder = tempfile.mkdtemp(prefix="pagepulse-edge-")
    write_table(folder, "user_changes", [])
    write_table(folder, "pageviews", [(0, at(0), "u1", "p", 10), (1, at(1), "u2", "p", 20),
                                      (2, at(2), "u1", "p", 5)])
    revs = top_pages.page_stats_revisions(spark, folder).where(
        F.col("window_start") == F.lit(at(0))).orderBy("offset").collect()
    assert [(r.totalviewtime, r.usercount) for r in revs] == [(10, 1), (30, 2), (35, 2)]


def test_rate_limit_per_minute(spark):
    revs = spark.createDataFrame(
        [(0, at(1), at(0), "F", "p", 1), (1, at(30), at(0), "F", "p", 2),
         (2, at(61), at(0), "F", "p", 3)],
        "offset long, ts timestamp, window_start timestamp, gender string, pageid string, "
        "totalviewtime bigint")
    rows = rate_limited(revs).orderBy("bucket_start").collect()
    assert [r.totalviewtime for r in rows] == [2, 3]


def test_window_label(spark):
    df = spark.createDataFrame([("FEMALE", at(0), at(60)), (None, at(0), at(60))],
                               "gender string, window_start timestamp, window_end timestamp")
    assert [r.label for r in df.select(window_label().alias("label")).collect()] == [
        "[FEMALE@1704067200000/1704067260000]", "[UNKNOWN@1704067200000/1704067260000]"]


def test_incomplete_view_is_rejected_not_counted(spark):
    folder = tempfile.mkdtemp(prefix="pagepulse-edge-")
    write_table(folder, "user_changes", [])
    write_table(folder, "pageviews", [(0, at(0), None, "p", 10), (1, at(0), "u1", None, None),
                                      (2, at(0), "u1", "p", 5), (2, at(0), "u1", "p", 5)])
    rejects = users.pageview_rejects(spark, folder).orderBy("offset").collect()
    assert [(r.offset, r.reason) for r in rejects] == [(0, "userid"), (1, "pageid,viewtime")]
    totals = top_pages.windowed_viewtime_sum(spark, folder).collect()
    assert {r.totalviewtime for r in totals} == {5}


def test_words(spark):
    folder = tempfile.mkdtemp(prefix="pagepulse-edge-")
    write_table(folder, "text_lines", [
        (0, at(0), None, "Hello, hello world!"), (1, at(1), None, " Spark_4 world"),
        (2, at(2), None, ""), (3, at(3), None, "!!"), (4, at(4), None, None),
        (5, at(5), None, "Größe don't K"), (1, at(1), None, " Spark_4 world")])
    counts = {r.word: r["count"] for r in words.word_count(spark, folder).collect()}
    assert counts == {"hello": 2, "world": 2, "spark_4": 1, "gr": 1, "e": 1, "don": 1, "t": 1}
    first = words.tokenize_lines(spark, folder).where("offset = 1").orderBy("position").collect()
    assert [(r.position, r.word) for r in first] == [(1, "spark_4"), (2, "world")]


def test_ranked_pages_lists_every_page(spark):
    folder = tempfile.mkdtemp(prefix="pagepulse-edge-")
    write_table(folder, "page_stat_updates", [
        (i, at(i), at(0), at(60), None, f"p{i:02d}", i % 3, 1) for i in range(12)])
    rows = page_stat_jobs.ranked_pages(spark, folder).collect()
    assert len(rows) == 1 and len(rows[0].pages) == 12
    totals = [(p.totalviewtime, p.pageid) for p in rows[0].pages]
    assert totals == sorted(totals, key=lambda t: (-t[0], t[1]))
