"""The flagship job and its variants: top pages per window and gender.

For each event-time window and gender, which pages have the highest total
view time, and how many distinct users viewed each? Variants differ in the
window shape, in which profile gives a view its gender (the final snapshot or
the one in force at view time) and in whether views that arrive after their
window closed still count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagepulse.operators.aggregates import (approx_page_stats, distinct_users, gathered_by,
                                            page_stats, user_list, viewtime_sum)
from pagepulse.operators.lateness import keep_open_pairs, late_pairs, window_closed
from pagepulse.operators.ranking import TOP_N, last_ranked, top_n
from pagepulse.operators.windows import SLIDE_SECONDS, WINDOW_SECONDS, assign_windows, gather_windows
from pagepulse.plans import inputs
from pagepulse.plans.sql_common import (ARRIVAL_STREAM_TIME, AS_OF_GENDERS, PAGE_STATS,
                                        SNAPSHOT_GENDERS, TOP_TEN, VALID_VIEWS, windowed,
                                        with_ctes)

TOP_COLUMNS = ["window_start", "window_end", "gender", "pageid", "totalviewtime", "usercount",
               "rank"]
STAT_COLUMNS = TOP_COLUMNS[:-1]
_PAGE_TYPE = "struct<pageid:string,totalviewtime:bigint,usercount:int>"

# Wide windows: one day long, advancing every four hours, where the top-10 cut bites.
WIDE_WINDOW_SECONDS = 86400
WIDE_SLIDE_SECONDS = 14400


def top_pages(spark: SparkSession, data_dir: str, *, window_seconds: int = WINDOW_SECONDS,
              slide_seconds: int = SLIDE_SECONDS, n: int = TOP_N) -> DataFrame:
    """Top ``n`` pages per hopping window and gender, genders from the final
    user snapshot, every window counted (no lateness).

    Plan: scan (pruned) -> left join to genders -> exchange by time and page ->
    de-duplicate offsets -> window fan-out -> sums and (group, user)
    de-duplication -> counts -> group-limited ranking.
    """
    pairs = gather_windows(inputs.snapshot_views(spark, data_dir, copies=True), window_seconds, slide_seconds,
                           copies=True)
    return top_n(page_stats(pairs), n).select(*TOP_COLUMNS)


def top_pages_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship with one-day windows every four hours."""
    return top_pages(spark, data_dir, window_seconds=WIDE_WINDOW_SECONDS,
                     slide_seconds=WIDE_SLIDE_SECONDS)


def top_pages_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship with one-minute tumbling windows: one window per view."""
    return top_pages(spark, data_dir, window_seconds=WINDOW_SECONDS, slide_seconds=WINDOW_SECONDS)


def kept_as_of_pairs(spark: SparkSession, data_dir: str, *, window_seconds: int = WINDOW_SECONDS,
                     slide_seconds: int = SLIDE_SECONDS, grace_seconds: int = 0) -> DataFrame:
    """(view, window) pairs as a live job keeps them while replaying history:
    gender in force at view time, pairs of windows closed on arrival dropped."""
    timed = inputs.as_of_views(spark, data_dir, arrived=True)
    return keep_open_pairs(gather_windows(timed, window_seconds, slide_seconds), grace_seconds)


def top_pages_as_of(spark: SparkSession, data_dir: str, *, window_seconds: int = WINDOW_SECONDS,
                    slide_seconds: int = SLIDE_SECONDS, n: int = TOP_N,
                    grace_seconds: int = 0) -> DataFrame:
    """Replay of the live job: as-of genders and zero-grace lateness."""
    pairs = kept_as_of_pairs(spark, data_dir, window_seconds=window_seconds,
                             slide_seconds=slide_seconds, grace_seconds=grace_seconds)
    return top_n(page_stats(pairs), n).select(*TOP_COLUMNS)


def top_pages_as_of_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The as-of replay with one-day windows every four hours."""
    return top_pages_as_of(spark, data_dir, window_seconds=WIDE_WINDOW_SECONDS,
                           slide_seconds=WIDE_SLIDE_SECONDS)


def page_stats_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final statistics of every page of each closed window, no top-N cut.

    A window is closed once the highest event time of all valid views has
    reached its end; open windows would still change and are left out.
    """
    stats = page_stats(kept_as_of_pairs(spark, data_dir))
    return stats.where(F.col("window_end") <= inputs.max_valid_ts(spark, data_dir)).select(
        *STAT_COLUMNS)


def page_stats_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every revision of the windowed statistics, one per kept (view, window).

    A revision's total is a running sum over the group's pairs in arrival
    order. Its distinct users are a running count of first sightings, flagged
    per (group, user) beforehand. A group has the views of one page in one
    minute, so it is scanned where its pairs are.
    """
    keys = ["window_start", "window_end", "gender", "pageid"]
    pairs = kept_as_of_pairs(spark, data_dir)
    group = [*gathered_by(pairs), *keys]
    first = F.min("offset").over(Window.partitionBy(*group, "userid"))
    so_far = Window.partitionBy(*group).orderBy("offset").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return pairs.withColumn("_first", (F.col("offset") == first).cast("int")).select(
        "offset", *keys, F.sum("viewtime").over(so_far).alias("totalviewtime"),
        F.sum("_first").over(so_far).cast("int").alias("usercount"))


def top_pages_corrections(spark: SparkSession, data_dir: str, *, n: int = TOP_N) -> DataFrame:
    """Ranks that change once the views dropped for lateness are counted.

    Compares the rankings of :func:`top_pages_as_of` with those over all views
    and returns each rank whose page, view time or users differ, with the
    published values beside it (null where that rank was not published).
    :func:`apply_corrections` brings a published table up to date.

    One aggregation yields both statistics.
    """
    timed = inputs.as_of_views(spark, data_dir, arrived=True)
    pairs = gather_windows(timed).withColumn("_kept", ~window_closed())
    group = ["window_start", "window_end", "gender"]
    per_user = pairs.groupBy(*gathered_by(pairs), *group, "pageid", "userid").agg(
        F.sum("viewtime").alias("_all"), F.sum(F.when(F.col("_kept"), F.col("viewtime"))).alias("_on_time"))
    stats = per_user.groupBy(*gathered_by(pairs), *group, "pageid").agg(
        F.sum("_all").alias("totalviewtime"), F.count("*").cast("int").alias("usercount"),
        F.sum("_on_time").alias("published_totalviewtime"),
        F.count("_on_time").cast("int").alias("published_usercount"))

    def first_ranks(pages: DataFrame, keys: list[str]) -> DataFrame:
        in_group = Window.partitionBy(*keys)
        return (pages.withColumn("_rank", F.row_number().over(in_group.orderBy(F.desc("totalviewtime"), "pageid")))
                .withColumn("_published_rank", F.row_number().over(
                    in_group.orderBy(F.desc_nulls_last("published_totalviewtime"), "pageid")))
                .where(F.least("_rank", "_published_rank") <= n))

    # First within each part of a group's pages, where they are, then over the few that are left.
    ranked = first_ranks(first_ranks(stats, [*gathered_by(pairs), *group]), group)
    values = ("pageid", "totalviewtime", "usercount")
    complete = F.struct(*values)
    published = F.struct("pageid", *(f"published_{name}" for name in values[1:]))
    missing = F.lit(None).cast(_PAGE_TYPE)
    sides = F.array(
        F.struct(F.col("_rank").alias("rank"), complete.cast(_PAGE_TYPE).alias("new"), missing.alias("old")),
        F.struct(F.col("_published_rank").alias("rank"), missing.alias("new"),
                 F.when(F.col("published_usercount") > 0, published.cast(_PAGE_TYPE)).alias("old")))
    by_rank = (ranked.select(*group, F.explode(sides).alias("at")).where(F.col("at.rank") <= n)
               .groupBy(*group, F.col("at.rank").alias("rank"))
               .agg(F.max("at.new").alias("new"), F.max("at.old").alias("old")))
    return by_rank.where(~F.col("new").eqNullSafe(F.col("old"))).select(
        *group, "new.*", "rank", *(F.col(f"old.{name}").alias(f"published_{name}") for name in values))


def apply_corrections(published: DataFrame, corrections: DataFrame) -> DataFrame:
    """Published rankings with corrected ranks replaced and new ones added; applying twice changes nothing more."""
    rows, fixed = published.alias("rows"), corrections.alias("fixed")
    same = ((F.col("rows.window_start") == F.col("fixed.window_start"))
            & F.col("rows.gender").eqNullSafe(F.col("fixed.gender")) & (F.col("rows.rank") == F.col("fixed.rank")))
    return rows.join(fixed, same, "left_anti").select(*TOP_COLUMNS).union(corrections.select(*TOP_COLUMNS))


def top_pages_as_emitted(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a keyed hold publishes when all ten rows of a group share its key:
    only the last, lowest-ranked row per window and gender survives."""
    return last_ranked(top_pages(spark, data_dir)).select(*TOP_COLUMNS)


def hopping_window_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid view's one-minute windows, six per view."""
    return assign_windows(inputs.views(spark, data_dir)).select(
        "offset", "window_start", "window_end")


def late_view_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The (view, window) pairs zero-grace lateness removes in arrival order."""
    timed = inputs.arrived_views(spark, data_dir)
    return late_pairs(assign_windows(timed)).select(
        "offset", "window_start", "window_end", "stream_time")


def windowed_viewtime_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total view time per one-minute window, gender and page."""
    return viewtime_sum(gather_windows(inputs.snapshot_views(spark, data_dir, copies=True), copies=True))


def windowed_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct users per one-minute window, gender and page."""
    return distinct_users(gather_windows(inputs.snapshot_views(spark, data_dir, copies=True), copies=True))


def windowed_user_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each group's viewing users in arrival order as one '|'-joined string."""
    return user_list(gather_windows(inputs.snapshot_views(spark, data_dir, copies=True), copies=True))


def group_views_by_gender_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total view time and distinct users per gender and page, no windows.

    Views are dealt out by page and user before they are added up. In the few
    large tasks of the join to genders, the users of all pages would be held
    beside the sorted views.
    """
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = inputs.snapshot_views(spark, data_dir).repartition(tasks, "pageid", "userid")
    return page_stats(dealt, keys=["gender", "pageid"])


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide-window page statistics with sketched distinct users."""
    pairs = gather_windows(inputs.snapshot_views(spark, data_dir), WIDE_WINDOW_SECONDS,
                           WIDE_SLIDE_SECONDS)
    return approx_page_stats(pairs)


def _flagship_sql(size: int, slide: int) -> str:
    return with_ctes(VALID_VIEWS, SNAPSHOT_GENDERS, windowed("joined", size, slide),
                     PAGE_STATS) + TOP_TEN


def _as_of_sql(size: int, slide: int) -> str:
    return with_ctes(VALID_VIEWS, AS_OF_GENDERS, ARRIVAL_STREAM_TIME,
                     windowed("timed", size, slide, "all_pairs"),
                     "\npairs AS (SELECT * FROM all_pairs\n"
                     "  WHERE stream_time IS NULL OR window_end > stream_time)",
                     PAGE_STATS) + TOP_TEN


TOP_PAGES_SQL = _flagship_sql(WINDOW_SECONDS, SLIDE_SECONDS)
TOP_PAGES_WIDE_SQL = _flagship_sql(WIDE_WINDOW_SECONDS, WIDE_SLIDE_SECONDS)
TOP_PAGES_TUMBLING_SQL = _flagship_sql(WINDOW_SECONDS, WINDOW_SECONDS)
TOP_PAGES_AS_OF_SQL = _as_of_sql(WINDOW_SECONDS, SLIDE_SECONDS)
TOP_PAGES_AS_OF_WIDE_SQL = _as_of_sql(WIDE_WINDOW_SECONDS, WIDE_SLIDE_SECONDS)

PAGE_STATS_FINAL_SQL = with_ctes(
    VALID_VIEWS, AS_OF_GENDERS, ARRIVAL_STREAM_TIME,
    windowed("timed", WINDOW_SECONDS, SLIDE_SECONDS, "all_pairs"),
    "\npairs AS (SELECT * FROM all_pairs WHERE stream_time IS NULL OR window_end > stream_time)",
    PAGE_STATS) + """
SELECT * FROM stats WHERE window_end <= (SELECT max(ts) FROM valid)"""

PAGE_STATS_REVISIONS_SQL = with_ctes(
    VALID_VIEWS, AS_OF_GENDERS, ARRIVAL_STREAM_TIME,
    windowed("timed", WINDOW_SECONDS, SLIDE_SECONDS, "all_pairs"),
    "\npairs AS (SELECT * FROM all_pairs WHERE stream_time IS NULL OR window_end > stream_time)",
    """
firsts AS (
  SELECT *, "offset" = min("offset") OVER (PARTITION BY window_start, gender, pageid, userid)
            AS is_first
  FROM pairs
)""") + """
SELECT "offset", window_start, window_end, gender, pageid,
       CAST(sum(viewtime) OVER w AS BIGINT) AS totalviewtime,
       CAST(sum(CASE WHEN is_first THEN 1 ELSE 0 END) OVER w AS INTEGER) AS usercount
FROM firsts
WINDOW w AS (PARTITION BY window_start, gender, pageid ORDER BY "offset"
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

TOP_PAGES_CORRECTIONS_SQL = f"""
WITH published AS ({TOP_PAGES_AS_OF_SQL}),
complete AS ({with_ctes(VALID_VIEWS, AS_OF_GENDERS, windowed("joined", WINDOW_SECONDS, SLIDE_SECONDS),
                        PAGE_STATS) + TOP_TEN})
SELECT c.*, p.pageid AS published_pageid, p.totalviewtime AS published_totalviewtime,
       p.usercount AS published_usercount
FROM complete c LEFT JOIN published p
  ON c.window_start = p.window_start AND c.gender IS NOT DISTINCT FROM p.gender AND c.rank = p.rank
WHERE (c.pageid, c.totalviewtime, c.usercount) IS DISTINCT FROM (p.pageid, p.totalviewtime, p.usercount)"""

TOP_PAGES_AS_EMITTED_SQL = with_ctes(
    VALID_VIEWS, SNAPSHOT_GENDERS, windowed("joined", WINDOW_SECONDS, SLIDE_SECONDS),
    PAGE_STATS, "\nranked AS (" + TOP_TEN + "\n)") + """
SELECT * FROM ranked
QUALIFY rank = max(rank) OVER (PARTITION BY window_start, gender)"""

HOPPING_WINDOW_ASSIGN_SQL = with_ctes(
    VALID_VIEWS, windowed("valid", WINDOW_SECONDS, SLIDE_SECONDS)) + """
SELECT "offset", window_start, window_end FROM pairs"""

LATE_VIEW_PAIRS_SQL = with_ctes(
    VALID_VIEWS, "\njoined AS (SELECT * FROM valid)", ARRIVAL_STREAM_TIME,
    windowed("timed", WINDOW_SECONDS, SLIDE_SECONDS)) + """
SELECT "offset", window_start, window_end, stream_time FROM pairs
WHERE window_end <= stream_time"""

WINDOWED_VIEWTIME_SUM_SQL = with_ctes(
    VALID_VIEWS, SNAPSHOT_GENDERS, windowed("joined", WINDOW_SECONDS, SLIDE_SECONDS)) + """
SELECT window_start, window_end, gender, pageid, CAST(sum(viewtime) AS BIGINT) AS totalviewtime
FROM pairs GROUP BY ALL"""

WINDOWED_DISTINCT_USERS_SQL = with_ctes(
    VALID_VIEWS, SNAPSHOT_GENDERS, windowed("joined", WINDOW_SECONDS, SLIDE_SECONDS)) + """
SELECT window_start, window_end, gender, pageid,
       CAST(count(DISTINCT userid) AS INTEGER) AS usercount
FROM pairs GROUP BY ALL"""

WINDOWED_USER_LIST_SQL = with_ctes(
    VALID_VIEWS, SNAPSHOT_GENDERS, windowed("joined", WINDOW_SECONDS, SLIDE_SECONDS)) + """
SELECT window_start, window_end, gender, pageid,
       string_agg(userid, '|' ORDER BY "offset") AS users
FROM pairs GROUP BY ALL"""

GROUP_VIEWS_BY_GENDER_PAGE_SQL = with_ctes(VALID_VIEWS, SNAPSHOT_GENDERS) + """
SELECT gender, pageid, CAST(sum(viewtime) AS BIGINT) AS totalviewtime,
       CAST(count(DISTINCT userid) AS INTEGER) AS usercount
FROM joined GROUP BY ALL"""
