"""Visits: each user's views, parted where the user paused."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from pagepulse.operators.running import with_blocks
from pagepulse.plans import inputs
from pagepulse.plans.sql_common import VALID_VIEWS, with_ctes
from pagepulse.sources.tables import read_table

PAUSE_MINUTES = 30


def user_sessions(spark: SparkSession, data_dir: str, *, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """Length, pages, view time, entry and exit page of each visit.

    A view more than ``pause_minutes`` after the user's last one starts a new
    visit. Views are dealt out by user and stretch of time, so that a user with
    a large share of all views is spread over many tasks. Each task adds up the
    visits it sees, and those that go on in the next stretch are joined: no
    user has more of them than there are pauses and stretches.
    """
    views = with_blocks(inputs.views(spark, data_dir), "ts", bounds=read_table(spark, data_dir, "pageviews").select("ts"))
    pause = F.make_interval(mins=F.lit(pause_minutes))

    def visit(starts: Column, order: WindowSpec) -> Column:
        return F.sum(F.coalesce(starts, F.lit(True)).cast("int")).over(
            order.rowsBetween(Window.unboundedPreceding, Window.currentRow))

    in_stretch = Window.partitionBy("userid", "_blk").orderBy("ts", "offset")
    place = F.struct("ts", "offset", "pageid")
    parts = (views.withColumn("starts", F.col("ts") > F.lag("ts").over(in_stretch) + pause)
             .withColumn("part", visit(F.col("starts"), in_stretch)).groupBy("userid", "_blk", "part").agg(
                 F.min(place).alias("entry"), F.max(place).alias("exit"), F.count("*").alias("views"),
                 F.collect_set("pageid").alias("pages"), F.sum("viewtime").alias("viewtime")))
    by_user = Window.partitionBy("userid").orderBy("entry.ts", "entry.offset")
    visits = (parts.withColumn("starts", F.col("entry.ts") > F.lag("exit.ts").over(by_user) + pause)
              .withColumn("visit", visit(F.col("starts"), by_user)).groupBy("userid", "visit").agg(
                  F.min("entry").alias("entry"), F.max("exit").alias("exit"), F.sum("views").alias("views"),
                  F.size(F.array_distinct(F.flatten(F.collect_list("pages")))).cast("long").alias("pages"),
                  F.sum("viewtime").alias("totalviewtime")))
    return visits.select("userid", F.col("entry.ts").alias("session_start"), F.col("exit.ts").alias("session_end"),
                         "views", "pages", "totalviewtime", F.col("entry.pageid").alias("entry_page"),
                         F.col("exit.pageid").alias("exit_page"))


USER_SESSIONS_SQL = with_ctes(VALID_VIEWS, f"""
marked AS (
  SELECT *, coalesce(ts > lag(ts) OVER w + INTERVAL {PAUSE_MINUTES} MINUTE, true) AS starts
  FROM valid WINDOW w AS (PARTITION BY userid ORDER BY ts, "offset")
)""", """
numbered AS (
  SELECT *, count(*) FILTER (starts) OVER (PARTITION BY userid ORDER BY ts, "offset") AS visit FROM marked
)""") + """
SELECT userid, min(ts) AS session_start, max(ts) AS session_end, count(*) AS views,
       count(DISTINCT pageid) AS pages, CAST(sum(viewtime) AS BIGINT) AS totalviewtime,
       first(pageid ORDER BY ts, "offset") AS entry_page, last(pageid ORDER BY ts, "offset") AS exit_page
FROM numbered GROUP BY userid, visit"""
