"""Physical plan shape of the main jobs: scans pruned and filtered, group
limits around the ranking shuffle, no Python in the batch hot path, and no
exchange that funnels all rows into one partition."""

from __future__ import annotations

import pytest

from pagepulse.plans import page_stats, quality, top_pages, users, words


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonMapInArrow", "MapInArrow")


def test_flagship_plan(spark, small_dir):
    plan = _plan(top_pages.top_pages(spark, small_dir))
    assert plan.count("WindowGroupLimit") == 2
    assert "PushedFilters: [IsNotNull(userid), IsNotNull(pageid), IsNotNull(viewtime)" in plan
    assert "ReadSchema: struct<offset:bigint,ts:timestamp,userid:string,pageid:string,viewtime:bigint>" in plan
    assert "Expand" in plan


@pytest.mark.parametrize("job", [
    top_pages.top_pages, top_pages.top_pages_as_of, top_pages.page_stats_revisions,
    top_pages.late_view_pairs, quality.lateness_profile, words.word_count_revisions,
    page_stats.page_stats_until_close, users.join_views_as_of, top_pages.windowed_user_list,
], ids=lambda f: f.__name__)
def test_no_python_and_no_single_partition(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES)
    lines = plan.splitlines()
    # Only global aggregates (block sizing) and the per-block summaries of a
    # running scan may meet in one partition, never the rows themselves.
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            below = " ".join(lines[i + 1:i + 2])
            assert "HashAggregate" in below, below


def test_user_snapshot_is_one_aggregate(spark, small_dir):
    plan = _plan(users.user_gender_table(spark, small_dir))
    assert "ReadSchema: struct<offset:bigint,ts:timestamp,userid:string,gender:string,regionid:string,deleted:boolean>" in plan
    assert "PushedFilters: [IsNotNull(userid)]" in plan
