"""Window pairs that are made after the shuffle: the same pairs, and no shuffle of theirs."""

from __future__ import annotations

import re
from datetime import datetime

import pytest

from pagepulse.operators.aggregates import page_stats
from pagepulse.operators.windows import assign_windows, gather_windows
from pagepulse.plans import records, sessions, top_pages
from pagepulse.streaming.arrivals import Arrival
from pagepulse.streaming.live import due_rankings
from tests.tables import at


@pytest.mark.parametrize("size,slide", [(60, 10), (60, 60), (60, 25), (86400, 14400)])
def test_gathered_pairs_are_the_assigned_ones(spark, size, slide):
    seconds = [-601, -1, 0, 9.999999, 10, 59, 60, 540, 549.5, 550, 599.999999, 600, 649, 650, 1200, 90000]
    views = spark.createDataFrame([(n, at(s), f"u{n % 3}", f"p{n % 2}", n) for n, s in enumerate(seconds)],
                                  "offset long, ts timestamp, userid string, pageid string, viewtime long")
    columns = ["offset", "window_start", "window_end"]
    found, expected = (sorted(map(tuple, make(views, size, slide).select(columns).collect()))
                       for make in (gather_windows, assign_windows))
    assert found == expected


def test_statistics_shuffle_views_and_not_their_windows(spark, small_dir):
    views = spark.range(10).selectExpr("id AS offset", "timestamp_seconds(id) AS ts", "string(id) AS userid",
                                       "string(id % 3) AS pageid", "id AS viewtime", "string(id % 2) AS gender")
    plan = page_stats(gather_windows(views))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.index("Generate explode") < plan.index("Exchange")  # the plan's last step comes first
    revisions = top_pages.page_stats_revisions(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in revisions[:revisions.index("Generate explode")]


def test_sketches_are_made_before_the_last_shuffle(spark, small_dir):
    plan = top_pages.approx_distinct_users(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "hll_sketch_agg" not in plan[:plan.index("Exchange")]
    assert plan[:plan.index("Generate explode")].count("Exchange") == 1


def test_visits_shuffle_views_twice(spark, small_dir):
    plan = sessions.user_sessions(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    # Once to drop copies, once by user and stretch of time; then only the parts of visits.
    assert plan.count("Exchange hashpartitioning") == 3


def test_publications_shuffle_views_and_not_their_windows(spark):
    views = spark.range(10).selectExpr("id AS offset", "timestamp_seconds(id) AS ts", "string(id) AS userid",
                                       "string(id % 3) AS pageid", "id AS viewtime", "string(id % 2) AS gender",
                                       "CAST(NULL AS timestamp) AS stream_time")
    plan = due_rankings(Arrival(views, None, datetime(1970, 1, 2)))._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(_stretch" in plan


@pytest.mark.parametrize("query", [
    top_pages.page_stats_revisions,
    top_pages.top_pages_corrections,
    top_pages.top_pages_as_of,
    top_pages.page_stats_final,
    top_pages.top_pages_as_of_wide,
])
def test_copies_are_dropped_where_stream_time_is_found(spark, small_dir, query):
    plan = query(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(_blk" in plan and "hashpartitioning(offset" not in plan


@pytest.mark.parametrize("query", [
    top_pages.windowed_user_list,
    top_pages.top_pages_as_emitted,
    top_pages.windowed_distinct_users,
    top_pages.top_pages_wide,
    top_pages.windowed_viewtime_sum,
    top_pages.top_pages_tumbling,
    records.top_pages_records,
])
def test_views_are_dealt_out_before_their_windows_are_made(spark, small_dir, query):
    plan = query(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    dealt = re.search(r"hashpartitioning\((_stretch|pageid#\d+, _user_part)", plan)
    assert dealt and plan.index("Generate explode") < dealt.start()  # the plan's last step comes first


@pytest.mark.parametrize("query", [
    top_pages.windowed_user_list,
    top_pages.top_pages_as_emitted,
    top_pages.windowed_distinct_users,
    top_pages.top_pages_wide,
    top_pages.windowed_viewtime_sum,
    top_pages.top_pages_tumbling,
    records.top_pages_records,
])
def test_copies_are_dropped_where_views_are_dealt_out(spark, small_dir, query):
    plan = query(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(offset" not in plan


@pytest.mark.parametrize("size,slide", [(60, 10), (86400, 14400)])
def test_copies_of_views_are_gathered_once(spark, size, slide):
    views = spark.createDataFrame([(1, at(5), "u", "p", 3), (2, at(5), "u", "p", 3), (1, at(5), "u", "p", 3)],
                                  "offset long, ts timestamp, userid string, pageid string, viewtime long")
    pairs = gather_windows(views, size, slide, copies=True)
    assert sorted(row.offset for row in pairs.collect()) == [1] * 6 + [2] * 6


def test_users_are_counted_apart_from_the_join_to_genders(spark, small_dir):
    plan = top_pages.group_views_by_gender_page(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    dealt = re.search(r"hashpartitioning\(pageid#\d+, userid#\d+", plan)
    assert dealt and "Join" not in plan[:dealt.start()]
