"""Data-quality reports that inform how the jobs are configured.

How late do views arrive, and what does zero grace cost? Which views were
delivered twice under different offsets? How far off is a sketched distinct
count?
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.operators.windows import late_window_count
from pagepulse.plans import inputs
from pagepulse.plans.sql_common import VALID_VIEWS, with_ctes

# Lag buckets of the lateness profile, upper bounds inclusive, in seconds.
LAG_BUCKETS = [(1, "(0,1s]"), (10, "(1s,10s]"), (60, "(10s,60s]"), (600, "(60s,10m]"),
               (3600, "(10m,1h]")]
ON_TIME = "on_time"
BEYOND = ">1h"


def lag_bucket(lag_micros) -> F.Column:
    expr = F.when(lag_micros.isNull() | (lag_micros <= 0), F.lit(ON_TIME))
    for bound, label in LAG_BUCKETS:
        expr = expr.when(lag_micros <= F.lit(bound * 1_000_000), F.lit(label))
    return expr.otherwise(F.lit(BEYOND))


def lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per lag bucket and the window memberships zero grace drops.

    Lag is how far a view's event time trails the stream time it met on
    arrival. The dropped count per view comes from window arithmetic, so the
    report needs no fan-out and one small aggregation.
    """
    timed = inputs.arrived_views(spark, data_dir)
    lag = F.unix_micros("stream_time") - F.unix_micros("ts")
    return (timed.select(lag_bucket(lag).alias("bucket"),
                         late_window_count("ts", "stream_time").alias("_dropped"))
            .groupBy("bucket")
            .agg(F.count(F.lit(1)).alias("views"), F.sum("_dropped").cast("long").alias("dropped_pairs")))


def duplicate_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views with identical content under two or more offsets (producer retries)."""
    return (inputs.views(spark, data_dir)
            .groupBy("ts", "userid", "pageid", "viewtime")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("offset").alias("first_offset"))
            .where(F.col("copies") >= 2))


LATENESS_PROFILE_SQL = with_ctes(VALID_VIEWS) + """
, timed AS (
  SELECT *, max(ts) OVER (ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            AS stream_time
  FROM valid
),
lagged AS (
  SELECT *, epoch_us(stream_time) - epoch_us(ts) AS lag FROM timed
),
pairs AS (
  SELECT l."offset", l.stream_time,
         to_timestamp((epoch_us(l.ts) // 10000000 - h.i) * 10 + 60) AS window_end
  FROM lagged l CROSS JOIN range(6) AS h(i)
),
dropped AS (
  SELECT "offset", count(*) FILTER (WHERE window_end <= stream_time) AS n FROM pairs GROUP BY 1
)
SELECT CASE WHEN lag IS NULL OR lag <= 0 THEN 'on_time'
            WHEN lag <= 1000000 THEN '(0,1s]'
            WHEN lag <= 10000000 THEN '(1s,10s]'
            WHEN lag <= 60000000 THEN '(10s,60s]'
            WHEN lag <= 600000000 THEN '(60s,10m]'
            WHEN lag <= 3600000000 THEN '(10m,1h]'
            ELSE '>1h' END AS bucket,
       count(*) AS views, CAST(sum(d.n) AS BIGINT) AS dropped_pairs
FROM lagged l JOIN dropped d USING ("offset")
GROUP BY 1"""

DUPLICATE_VIEWS_SQL = with_ctes(VALID_VIEWS) + """
SELECT ts, userid, pageid, viewtime, count(*) AS copies, min("offset") AS first_offset
FROM valid GROUP BY ALL HAVING count(*) >= 2"""
