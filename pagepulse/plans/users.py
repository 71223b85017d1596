"""Jobs over the users changelog and the view-to-user joins.

They answer what the user table is (latest profile per user, deletes
applied), how the changelog compacts, what gender each view gets under the
snapshot and the as-of join, and where those two disagree.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.operators.joins import join_snapshot
from pagepulse.plans import inputs
from pagepulse.plans.sql_common import AS_OF_GENDERS, SNAPSHOT_GENDERS, VALID_VIEWS, with_ctes
from pagepulse.session import job_folder
from pagepulse.sources import changelog
from pagepulse.sources.tables import read_table
from pagepulse.sources.views import VIEW_COLUMNS, rekey_by_user, view_rejects

JOINED_COLUMNS = [*VIEW_COLUMNS, "gender"]


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_changes")


def valid_pageviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views with every needed field, one per offset, values as stored."""
    return inputs.views(spark, data_dir)


def pageview_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined views, one per offset, with the null fields as the reason."""
    return view_rejects(read_table(spark, data_dir, "pageviews"))


def user_changes_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes without a userid or with an unknown gender spelling, with the reason.

    The rows are written to a new quarantine table in the job's shared folder,
    and read back from it.
    """
    odd_gender = F.col("gender").isNotNull() & ~F.col("gender").isin("FEMALE", "MALE", "OTHER")
    reason = F.concat_ws(",", F.when(F.col("userid").isNull(), "userid"), F.when(odd_gender, "gender"))
    path = f"{job_folder(spark, 'user_changes_rejects', data_dir)}/{uuid.uuid4().hex}"
    (read_table(spark, data_dir, "user_changes").dropDuplicates(["offset"])
     .select("offset", "ts", "userid", "gender", "regionid", "deleted", reason.alias("reason"))
     .where("reason != ''").write.parquet(path))
    return spark.read.parquet(path)


USER_CHANGES_REJECTS_SQL = """
SELECT * FROM (
  SELECT DISTINCT "offset", ts, userid, gender, regionid, deleted,
         concat_ws(',', CASE WHEN userid IS NULL THEN 'userid' END,
                   CASE WHEN gender NOT IN ('FEMALE', 'MALE', 'OTHER') THEN 'gender' END) AS reason
  FROM user_changes)
WHERE reason != ''
"""


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest profile per user, deletes applied."""
    return changelog.user_profiles(_changes(spark, data_dir))


def user_gender_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current gender per live user."""
    return changelog.user_gender_table(_changes(spark, data_dir))


def compact_user_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The changelog compacted to its last record per key, tombstones kept."""
    return changelog.compact_changelog(_changes(spark, data_dir))


def user_gender_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's gender history as validity intervals in event time."""
    return changelog.gender_intervals(_changes(spark, data_dir))


def rekey_views_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid views keyed by userid."""
    return rekey_by_user(inputs.views(spark, data_dir))


def join_views_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid view with its user's current gender (null if none)."""
    return inputs.snapshot_views(spark, data_dir).select(*JOINED_COLUMNS)


def join_views_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid view with the gender in force at its event time."""
    return inputs.as_of_views(spark, data_dir).select(*JOINED_COLUMNS)


def join_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views whose snapshot gender and as-of gender differ (null is a value)."""
    as_of = inputs.as_of_views(spark, data_dir).withColumnRenamed("gender", "gender_as_of")
    genders = changelog.user_gender_table(_changes(spark, data_dir))
    both = join_snapshot(as_of, genders).withColumnRenamed("gender", "gender_snapshot")
    return (both.where(~F.col("gender_snapshot").eqNullSafe(F.col("gender_as_of")))
            .select("offset", "ts", "userid", "gender_snapshot", "gender_as_of"))


def unmatched_view_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with valid views but no live profile, with their view totals.

    Views are reduced to one row per user first (map-side partial
    aggregation absorbs bot users), so the anti-join only meets one row per
    user on each side.
    """
    per_user = inputs.views(spark, data_dir).groupBy("userid").agg(
        F.count(F.lit(1)).alias("views"), F.sum("viewtime").alias("totalviewtime"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    live = changelog.user_gender_table(_changes(spark, data_dir)).select("userid")
    return per_user.join(live, "userid", "left_anti")


def window_gender_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose views of one UTC day carry more than one gender.

    Views are first counted per (day, user, gender), which is bounded by the
    number of genders per user and day; only those few rows are gathered.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("ts") / F.lit(86_400_000_000)).cast("int"))
    per_gender = (inputs.as_of_views(spark, data_dir)
                  .groupBy(day.alias("day"), "userid", "gender").agg(F.count(F.lit(1)).alias("n")))
    return (per_gender.groupBy("day", "userid")
            .agg(F.sort_array(F.collect_list(F.struct("gender"))).alias("_g"),
                 F.sum("n").alias("views"))
            .where(F.size("_g") >= 2)
            .select("day", "userid", F.transform("_g", lambda g: g["gender"]).alias("genders"),
                    "views"))


VALID_PAGEVIEWS_SQL = with_ctes(VALID_VIEWS) + """
SELECT * FROM valid"""

PAGEVIEW_REJECTS_SQL = """
SELECT DISTINCT ON ("offset") "offset", ts, userid, pageid, viewtime,
       concat_ws(',', CASE WHEN userid IS NULL THEN 'userid' END,
                      CASE WHEN pageid IS NULL THEN 'pageid' END,
                      CASE WHEN viewtime IS NULL THEN 'viewtime' END) AS reason
FROM pageviews
WHERE userid IS NULL OR pageid IS NULL OR viewtime IS NULL"""

COMPACT_USER_CHANGELOG_SQL = """
SELECT "offset", ts, userid, gender, regionid, deleted
FROM user_changes WHERE userid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY userid ORDER BY "offset" DESC) = 1"""

USER_PROFILES_SQL = f"""
SELECT userid, gender, regionid, ts, "offset" FROM ({COMPACT_USER_CHANGELOG_SQL}) WHERE NOT deleted"""

USER_GENDER_TABLE_SQL = f"""
SELECT userid, gender FROM ({COMPACT_USER_CHANGELOG_SQL}) WHERE NOT deleted"""

USER_GENDER_INTERVALS_SQL = """
WITH changes AS (SELECT DISTINCT ON ("offset") * FROM user_changes WHERE userid IS NOT NULL),
ordered AS (
  SELECT *, lead(ts) OVER (PARTITION BY userid ORDER BY ts, "offset") AS valid_to FROM changes
)
SELECT userid, "offset", gender, ts AS valid_from, valid_to FROM ordered WHERE NOT deleted"""

REKEY_VIEWS_BY_USER_SQL = with_ctes(VALID_VIEWS) + """
SELECT userid AS key, "offset", ts, userid, pageid, viewtime FROM valid"""

JOIN_VIEWS_SNAPSHOT_SQL = with_ctes(VALID_VIEWS, SNAPSHOT_GENDERS) + """
SELECT "offset", ts, userid, pageid, viewtime, gender FROM joined"""

JOIN_VIEWS_AS_OF_SQL = with_ctes(VALID_VIEWS, AS_OF_GENDERS) + """
SELECT "offset", ts, userid, pageid, viewtime, gender FROM joined"""

JOIN_DISAGREEMENTS_SQL = with_ctes(
    VALID_VIEWS, AS_OF_GENDERS,
    """
latest AS (
  SELECT * FROM user_changes WHERE userid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY userid ORDER BY "offset" DESC) = 1
),
live AS (SELECT userid, gender FROM latest WHERE NOT deleted)""") + """
SELECT j."offset", j.ts, j.userid, l.gender AS gender_snapshot, j.gender AS gender_as_of
FROM joined j LEFT JOIN live l ON l.userid = j.userid
WHERE l.gender IS DISTINCT FROM j.gender"""

UNMATCHED_VIEW_USERS_SQL = with_ctes(VALID_VIEWS) + """
, latest AS (
  SELECT * FROM user_changes WHERE userid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY userid ORDER BY "offset" DESC) = 1
)
SELECT userid, count(*) AS views, CAST(sum(viewtime) AS BIGINT) AS totalviewtime,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM valid
WHERE userid NOT IN (SELECT userid FROM latest WHERE NOT deleted)
GROUP BY userid"""

WINDOW_GENDER_CONFLICTS_SQL = with_ctes(VALID_VIEWS, AS_OF_GENDERS) + """
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, userid,
       list_transform(list_sort(list_distinct(list(coalesce(gender, chr(0))))),
                      lambda g: nullif(g, chr(0))) AS genders,
       count(*) AS views
FROM joined
GROUP BY ALL
HAVING count(DISTINCT coalesce(gender, chr(0))) >= 2"""
