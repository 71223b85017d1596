"""Jobs over the stream of windowed page-statistic revisions.

An updating aggregation emits a new revision of a page's statistics each
time a view changes them. These jobs read that stream as a table, regroup it
per window and gender so each page counts once at its latest value, rank it,
and decide when to publish.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.functions.labels import window_label
from pagepulse.operators.emission import latest_revision, rate_limited, until_close
from pagepulse.operators.lateness import with_stream_time
from pagepulse.operators.ranking import TOP_N, ranked_list, top_n
from pagepulse.sources.tables import read_table

LATEST_COLUMNS = ["window_start", "window_end", "gender", "pageid", "totalviewtime", "usercount",
                  "offset", "ts"]


def _updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_stat_updates")


def latest_page_stats(updates: DataFrame) -> DataFrame:
    """The revision stream read as a table: last revision per window, gender, page."""
    return latest_revision(updates).select(*LATEST_COLUMNS)


def page_stats_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_page_stats(_updates(spark, data_dir))


def window_key_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """The result topic's text key for each window and gender."""
    return (_updates(spark, data_dir).select("window_start", "window_end", "gender").distinct()
            .withColumn("label", window_label()))


def page_stats_until_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """One final row per window, gender and page, once its window has closed."""
    raw = _updates(spark, data_dir)
    return until_close(raw.distinct(), bounds=raw.select("offset")).select(*LATEST_COLUMNS[:-1])


def page_stats_rate_limited(spark: SparkSession, data_dir: str) -> DataFrame:
    """At most one revision per key and minute of event time: the minute's last."""
    return rate_limited(_updates(spark, data_dir)).select(
        "window_start", "window_end", "gender", "pageid", "bucket_start", "totalviewtime",
        "usercount", "offset")


def page_stats_late_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revisions that arrived after their window closed, per window, to choose a grace period."""
    raw = _updates(spark, data_dir)
    timed = with_stream_time(raw.distinct(), inclusive=True, out="stream_time", bounds=raw.select("offset"))
    page = F.struct("gender", "pageid")
    return (timed.where(F.col("stream_time") >= F.col("window_end"))
            .groupBy("window_start", "window_end", page.alias("page"))
            .agg(F.count("*").alias("n"), F.max("stream_time").alias("latest"))
            .groupBy("window_start", "window_end")
            .agg(F.sum("n").alias("late_updates"), F.count("*").alias("late_keys"),
                 F.max(F.unix_micros("latest") - F.unix_micros("window_end")).alias("max_delay_us")))


PAGE_STATS_LATE_UPDATES_SQL = """
SELECT window_start, window_end, count(*)::BIGINT AS late_updates,
       count(DISTINCT {'gender': gender, 'pageid': pageid})::BIGINT AS late_keys,
       max(epoch_us(stream_time) - epoch_us(window_end))::BIGINT AS max_delay_us
FROM (SELECT *, max(ts) OVER (ORDER BY "offset") AS stream_time
      FROM (SELECT DISTINCT * FROM page_stat_updates))
WHERE stream_time >= window_end
GROUP BY window_start, window_end
"""


def ranked_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages of each window and gender, ordered by their latest totals."""
    return ranked_list(latest_page_stats(_updates(spark, data_dir)))


def top_pages_from_updates(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """Top pages per window and gender where each page's new revision replaces its old one."""
    return top_n(latest_page_stats(_updates(spark, data_dir)), n).select(
        "window_start", "window_end", "gender", "pageid", "totalviewtime", "usercount", "rank")


def regroup_with_retraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per window and gender, each page counted once at its latest revision."""
    return (latest_page_stats(_updates(spark, data_dir))
            .groupBy("window_start", "gender")
            .agg(F.max("window_end").alias("window_end"),
                 F.count(F.lit(1)).alias("pages"),
                 F.sum("totalviewtime").alias("totalviewtime"),
                 F.sum("usercount").cast("long").alias("usercount_sum"))
            .select("window_start", "window_end", "gender", "pages", "totalviewtime",
                    "usercount_sum"))


PAGE_STATS_LATEST_SQL = """
SELECT window_start, window_end, gender, pageid, totalviewtime, usercount, "offset", ts
FROM page_stat_updates
QUALIFY row_number() OVER (PARTITION BY window_start, gender, pageid ORDER BY "offset" DESC) = 1"""

WINDOW_KEY_LABEL_SQL = """
SELECT DISTINCT window_start, window_end, gender,
       '[' || coalesce(gender, 'UNKNOWN') || '@' || CAST(epoch_ms(window_start) AS VARCHAR) || '/'
           || CAST(epoch_ms(window_end) AS VARCHAR) || ']' AS label
FROM page_stat_updates"""

PAGE_STATS_UNTIL_CLOSE_SQL = """
WITH revs AS (SELECT DISTINCT ON ("offset") * FROM page_stat_updates),
timed AS (
  SELECT *, max(ts) OVER (ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS stream_time
  FROM revs
),
closes AS (
  SELECT w.window_end, min(t."offset") AS close_offset
  FROM (SELECT DISTINCT window_end FROM revs) w JOIN timed t ON t.stream_time >= w.window_end
  GROUP BY 1
)
SELECT r.window_start, r.window_end, r.gender, r.pageid, r.totalviewtime, r.usercount, r."offset"
FROM revs r JOIN closes c ON c.window_end = r.window_end AND r."offset" < c.close_offset
QUALIFY row_number() OVER (PARTITION BY r.window_start, r.gender, r.pageid
                           ORDER BY r."offset" DESC) = 1"""

PAGE_STATS_RATE_LIMITED_SQL = """
SELECT window_start, window_end, gender, pageid,
       to_timestamp(epoch_us(ts) // 60000000 * 60) AS bucket_start,
       totalviewtime, usercount, "offset"
FROM page_stat_updates
QUALIFY row_number() OVER (PARTITION BY window_start, gender, pageid, bucket_start
                           ORDER BY "offset" DESC) = 1"""

_LATEST = f"latest AS ({PAGE_STATS_LATEST_SQL})"

RANKED_PAGES_SQL = f"""
WITH {_LATEST}
SELECT window_start, window_end, gender,
       list({{'pageid': pageid, 'totalviewtime': totalviewtime, 'usercount': usercount}}
            ORDER BY totalviewtime DESC, pageid) AS pages
FROM latest GROUP BY ALL"""

TOP_PAGES_FROM_UPDATES_SQL = f"""
WITH {_LATEST}
SELECT window_start, window_end, gender, pageid, totalviewtime, usercount,
       CAST(row_number() OVER (PARTITION BY window_start, gender
                               ORDER BY totalviewtime DESC, pageid) AS INTEGER) AS rank
FROM latest
QUALIFY rank <= 10"""

REGROUP_WITH_RETRACTION_SQL = f"""
WITH {_LATEST}
SELECT window_start, window_end, gender, count(*) AS pages,
       CAST(sum(totalviewtime) AS BIGINT) AS totalviewtime,
       CAST(sum(usercount) AS BIGINT) AS usercount_sum
FROM latest GROUP BY ALL"""
