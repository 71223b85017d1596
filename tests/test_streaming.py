"""Streaming jobs: input arriving in several files and runs, restarts, replays.

Each test copies the input into a fresh folder in parts; every run of a job
processes what is there and stops; later runs resume from the checkpoint.
The final output must equal the batch job over the whole input.
"""

from __future__ import annotations

import glob
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from pagepulse.plans import page_stats, top_pages, users, words
from pagepulse.session import state_root
from pagepulse.streaming import jobs, live, regrouping
from tests.helpers import normalized


def _split_copy(src_dir: str, dst_dir: str, name: str, part: int, parts: int) -> None:
    """Write part ``part`` of ``parts`` of a table, in offset order, as its own file."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    n = table.num_rows
    lo, hi = n * part // parts, n * (part + 1) // parts
    pq.write_table(table.slice(lo, hi - lo), os.path.join(dst_dir, f"{name}-{part}.parquet"))


@pytest.fixture()
def feed(small_dir):
    folder = tempfile.mkdtemp(prefix="pagepulse-feed-")

    def add(name: str, part: int, parts: int) -> str:
        _split_copy(small_dir, folder, name, part, parts)
        return folder
    return add


def _same(a, b):
    assert normalized(a.collect()) == normalized(b.collect())


def test_landing_across_runs_matches_batch(spark, small_dir, feed):
    folder = feed("pageviews", 0, 3)
    jobs.land_pageviews_stream(spark, folder)
    feed("pageviews", 1, 3)
    feed("pageviews", 2, 3)
    landed = jobs.land_pageviews_stream(spark, folder)
    _same(landed, users.valid_pageviews(spark, small_dir))
    _same(jobs.landed_rejects(spark, folder), users.pageview_rejects(spark, small_dir))
    again = jobs.land_pageviews_stream(spark, folder)
    assert again.count() == landed.count()


def test_redelivered_file_counts_once(spark, small_dir, feed):
    folder = feed("text_lines", 0, 1)
    jobs.word_count_stream(spark, folder)
    _split_copy(small_dir, folder, "text_lines", 0, 1)
    os.replace(os.path.join(folder, "text_lines-0.parquet"),
               os.path.join(folder, "text_lines-again.parquet"))
    _same(jobs.word_count_stream(spark, folder), words.word_count(spark, small_dir))


def test_profiles_and_upserts_across_runs(spark, small_dir, feed):
    for part in range(2):
        folder = feed("user_changes", part, 2)
        feed("page_stat_updates", part, 2)
        jobs.user_profiles_stream(spark, folder)
        jobs.page_stats_upsert_stream(spark, folder)
    _same(jobs.user_profiles_stream(spark, folder), users.user_profiles(spark, small_dir))
    _same(jobs.page_stats_upsert_stream(spark, folder),
          page_stats.page_stats_latest(spark, small_dir))


def test_revisions_replace_each_other_across_runs(spark, small_dir, feed):
    """The parts overlap in time, and the later one comes first, so that revisions arrive out of order."""
    for part in (2, 0, 1):
        folder = feed("page_stat_updates", part, 3)
        regrouped = regrouping.regroup_with_retraction_stream(spark, folder)
    _same(regrouped, page_stats.regroup_with_retraction(spark, small_dir))


def test_one_batch_stream_equals_closed_windows_of_batch(spark, small_dir, feed):
    folder = feed("pageviews", 0, 1)
    feed("user_changes", 0, 1)
    streamed = jobs.top_pages_stream(spark, folder)
    last = users.valid_pageviews(spark, small_dir).agg({"ts": "max"}).collect()[0][0]
    expected = top_pages.top_pages(spark, small_dir).where(f"window_end <= '{last}'")
    _same(streamed, expected)
    _same(live.top_pages_live(spark, folder), top_pages.top_pages(spark, small_dir))


def test_windows_close_across_batches(spark, small_dir, feed):
    folder = feed("user_changes", 0, 1)
    for part in range(3):
        feed("pageviews", part, 3)
        final = jobs.page_stats_final_stream(spark, folder)
        ranked = live.top_pages_live(spark, folder)
    keys = {(r.window_start, r.gender, r.pageid) for r in final.collect()}
    assert len(keys) == final.count()
    ranks = ranked.groupBy("window_start", "gender").agg({"rank": "max"}).collect()
    assert all(r[2] <= 10 for r in ranks)


def test_published_records_decode_to_closed_top_pages(spark, small_dir, feed):
    from pyspark.sql import functions as F

    from pagepulse.functions.avro import decode_body
    from pagepulse.functions.labels import window_label
    from pagepulse.plans.records import result_schema

    folder = feed("pageviews", 0, 1)
    feed("user_changes", 0, 1)
    feed("registry_schemas", 0, 1)
    _, fields = result_schema(spark, folder)
    published = jobs.top_pages_records_stream(spark, folder).collect()
    decoded = sorted((r.key, tuple(decode_body(bytes(r.value), fields).values()))
                     for r in published)
    last = users.valid_pageviews(spark, small_dir).agg({"ts": "max"}).collect()[0][0]
    expected = sorted(
        (r.key, (r.g, r.pageid, r.totalviewtime, r.usercount))
        for r in top_pages.top_pages(spark, small_dir).where(f"window_end <= '{last}'").select(
            window_label().alias("key"), F.coalesce("gender", F.lit("UNKNOWN")).alias("g"),
            "pageid", "totalviewtime", "usercount").collect())
    assert decoded == expected
    assert {r.topic for r in published} == {"top_pages"}


STREAM_CASES = [
    ("land_pageviews_stream", users.VALID_PAGEVIEWS_SQL),
    ("user_profiles_stream", users.USER_PROFILES_SQL),
    ("page_stats_upsert_stream", page_stats.PAGE_STATS_LATEST_SQL),
    ("word_count_stream", words.WORD_COUNT_SQL),
    ("top_pages_stream", jobs.TOP_PAGES_STREAM_SQL),
    ("page_stats_final_stream", jobs.PAGE_STATS_FINAL_STREAM_SQL),
    ("top_pages_live", top_pages.TOP_PAGES_SQL),
    ("regroup_with_retraction_stream", page_stats.REGROUP_WITH_RETRACTION_SQL),
]


@pytest.mark.parametrize("name,sql", STREAM_CASES, ids=[c[0] for c in STREAM_CASES])
def test_streams_on_odd_tables_match_reference_sql(spark, data_root, name, sql):
    from tests.helpers import assert_matches_sql
    folder = f"{data_root}/odd"
    job = next(getattr(module, name) for module in (jobs, live, regrouping) if hasattr(module, name))
    assert_matches_sql(job(spark, folder), folder, sql)


@pytest.mark.parametrize("name,job", [
    ("page_stats_final", jobs.page_stats_final_stream),
    ("top_pages_records_stream", jobs.top_pages_records_stream),
    ("top_pages_stream", jobs.top_pages_stream),
])
def test_closed_windows_need_no_streaming_state(spark, small_dir, name, job):
    job(spark, small_dir)
    checkpoints = glob.glob(f"{state_root(spark).removeprefix('file:')}/pagepulse/*/{name}/*/checkpoint")
    assert checkpoints and not any(os.path.exists(f"{folder}/state") for folder in checkpoints)


@pytest.mark.parametrize("name,job", [
    ("page_stats_final", jobs.page_stats_final_stream),
    ("top_pages_stream", jobs.top_pages_stream),
    ("top_pages_records_stream", jobs.top_pages_records_stream),
])
def test_only_views_of_open_windows_are_kept(spark, small_dir, name, job):
    job(spark, small_dir)
    tables = glob.glob(f"{state_root(spark).removeprefix('file:')}/pagepulse/*/{name}/*/views/batch=*")
    assert tables
    for table in tables:
        span = spark.read.parquet(table).selectExpr("unix_micros(max(ts)) - unix_micros(min(ts))").first()[0]
        assert span is None or span < 60_000_000
