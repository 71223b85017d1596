"""Laws the jobs' outputs must satisfy on the real tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from pagepulse.plans import page_stats, quality, top_pages, users, words
from tests.helpers import normalized


def _with_null_key(df):
    """Make a null gender joinable: a full join on a null key never matches."""
    return df.withColumn("g", F.coalesce("gender", F.lit("\u0000"))).drop("gender", "window_end")


def _scalar(df, expr):
    return df.agg(expr).collect()[0][0]


def test_valid_and_rejected_offsets_partition_all(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/pageviews.parquet")
    valid = users.valid_pageviews(spark, small_dir).select("offset")
    rejects = users.pageview_rejects(spark, small_dir).select("offset")
    assert valid.join(rejects, "offset").count() == 0
    assert valid.count() + rejects.count() == raw.select("offset").distinct().count()
    assert valid.count() == valid.distinct().count()


def test_window_totals_are_six_times_the_views(spark, small_dir):
    total = _scalar(users.valid_pageviews(spark, small_dir), F.sum("viewtime"))
    windowed = _scalar(top_pages.windowed_viewtime_sum(spark, small_dir), F.sum("totalviewtime"))
    assert windowed == 6 * total
    tumbling = top_pages.top_pages(spark, small_dir, slide_seconds=60, n=10 ** 9)
    assert _scalar(tumbling, F.sum("totalviewtime")) == total


def test_ranks_run_from_one_without_gaps(spark, small_dir):
    ranked = top_pages.top_pages_wide(spark, small_dir)
    groups = ranked.groupBy("window_start", "gender").agg(
        F.count(F.lit(1)).alias("n"), F.max("rank").alias("top"), F.min("rank").alias("low"))
    assert groups.where("n != top OR low != 1 OR top > 10").count() == 0


def test_sketched_users_within_five_percent(spark, small_dir):
    approx = top_pages.approx_distinct_users(spark, small_dir)
    exact = top_pages.top_pages(spark, small_dir, window_seconds=86400, slide_seconds=14400,
                                n=10 ** 9)
    both = _with_null_key(approx).join(
        _with_null_key(exact).withColumnRenamed("totalviewtime", "exact_total"),
        ["window_start", "g", "pageid"], "full")
    assert both.where("usercount IS NULL OR usercount_estimate IS NULL").count() == 0
    assert both.where("abs(usercount_estimate - usercount) > 0.05 * usercount").count() == 0
    assert both.where("totalviewtime != exact_total").count() == 0


def test_lateness_profile_accounts_for_every_late_pair(spark, small_dir):
    profile = quality.lateness_profile(spark, small_dir)
    assert _scalar(profile, F.sum("dropped_pairs")) == top_pages.late_view_pairs(
        spark, small_dir).count()
    assert _scalar(profile, F.sum("views")) == users.valid_pageviews(spark, small_dir).count()


def test_word_counts_sum_to_the_tokens(spark, small_dir):
    tokens = words.tokenize_lines(spark, small_dir)
    assert _scalar(words.word_count(spark, small_dir), F.sum("count")) == tokens.count()
    revisions = words.word_count_revisions(spark, small_dir)
    finals = revisions.groupBy("word").agg(F.max("count").alias("count"))
    assert finals.exceptAll(words.word_count(spark, small_dir)).count() == 0


def test_compacted_changelog_reads_as_the_same_table(spark, small_dir):
    compacted = users.compact_user_changelog(spark, small_dir)
    live = compacted.where(~F.col("deleted")).select("userid", "gender", "regionid", "ts", "offset")
    assert live.exceptAll(users.user_profiles(spark, small_dir)).count() == 0
    assert users.user_profiles(spark, small_dir).exceptAll(live).count() == 0


def test_rate_limited_ends_at_the_latest(spark, small_dir):
    keys = ["window_start", "gender", "pageid"]
    limited = page_stats.page_stats_rate_limited(spark, small_dir)
    last = limited.groupBy(*keys).agg(F.max_by(F.struct("totalviewtime", "usercount", "offset"),
                                               "offset").alias("l")).select(*keys, "l.*")
    latest = page_stats.page_stats_latest(spark, small_dir).select(
        *keys, "totalviewtime", "usercount", "offset")
    assert last.exceptAll(latest).count() == 0 and latest.exceptAll(last).count() == 0


def test_sketch_of_many_users_within_five_percent(spark):
    from pagepulse.operators.aggregates import approx_page_stats
    users = {"small": 3, "large": 150_000}
    views = spark.range(150_000).select(
        F.explode(F.array(*(F.when(F.col("id") < n, F.lit(page)) for page, n in users.items()))).alias("pageid"),
        F.concat(F.lit("user_"), F.col("id").cast("string")).alias("userid"), F.lit(2).alias("viewtime"))
    rows = approx_page_stats(views.where("pageid IS NOT NULL"), keys=["pageid"]).collect()
    assert {r.pageid for r in rows} == set(users)
    for row in rows:
        assert abs(row.usercount_estimate - users[row.pageid]) <= 0.05 * users[row.pageid]
        assert row.totalviewtime == 2 * users[row.pageid]


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    from tests.helpers import normalized
    jobs = [top_pages.top_pages_as_of, top_pages.page_stats_revisions, words.word_count_revisions]
    before = [normalized(job(spark, small_dir).collect()) for job in jobs]
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = [normalized(job(spark, small_dir).collect()) for job in jobs]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert before == after


def test_corrections_complete_the_published_rankings(spark, small_dir):
    published = top_pages.top_pages_as_of(spark, small_dir).checkpoint()
    corrections = top_pages.top_pages_corrections(spark, small_dir).checkpoint()
    complete = normalized(top_pages.top_pages_as_of(spark, small_dir, grace_seconds=10 ** 7).collect())
    once = top_pages.apply_corrections(published, corrections)
    assert not corrections.isEmpty()
    assert normalized(once.collect()) == complete
    assert normalized(top_pages.apply_corrections(once, corrections).collect()) == complete
