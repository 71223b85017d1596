"""The inputs most jobs share: clean views and the genders to attach to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.operators.joins import join_as_of, join_snapshot
from pagepulse.operators.lateness import with_stream_time
from pagepulse.sources.changelog import gender_intervals, user_gender_table
from pagepulse.sources.tables import read_table
from pagepulse.sources.views import complete_views, valid_views


def views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid views, one per offset."""
    return valid_views(read_table(spark, data_dir, "pageviews"))


def snapshot_views(spark: SparkSession, data_dir: str, *, copies: bool = False) -> DataFrame:
    """Valid views with the gender of the user's final profile.

    With ``copies``, a view delivered several times is returned as often.
    """
    genders = user_gender_table(read_table(spark, data_dir, "user_changes"))
    valid = complete_views(read_table(spark, data_dir, "pageviews")) if copies else views(spark, data_dir)
    return join_snapshot(valid, genders)


def arrived_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid views, one per offset, with the stream time each met on arrival (offset order)."""
    raw = read_table(spark, data_dir, "pageviews")
    return with_stream_time(complete_views(raw), copies=True, bounds=raw.select("offset"))


def as_of_views(spark: SparkSession, data_dir: str, *, arrived: bool = False) -> DataFrame:
    """Valid views with the gender in force at each view's event time.

    ``arrived`` adds the stream time of :func:`arrived_views`.
    """
    raw = read_table(spark, data_dir, "pageviews")
    intervals = gender_intervals(read_table(spark, data_dir, "user_changes"))
    valid = arrived_views(spark, data_dir) if arrived else valid_views(raw)
    return join_as_of(valid, intervals, bounds=raw.select("ts"))


def max_valid_ts(spark: SparkSession, data_dir: str):
    """The highest event time of any valid view, as a scalar-subquery column."""
    raw = read_table(spark, data_dir, "pageviews")
    valid = raw.where(F.col("userid").isNotNull() & F.col("pageid").isNotNull()
                      & F.col("viewtime").isNotNull())
    return valid.select(F.max("ts")).scalar()
