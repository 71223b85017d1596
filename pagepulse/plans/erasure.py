"""Erasing what deleted users viewed from the stored views."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.plans import inputs
from pagepulse.plans.sql_common import VALID_VIEWS, with_ctes
from pagepulse.session import job_folder
from pagepulse.sources.tables import read_table
from pagepulse.sources.views import VIEW_COLUMNS


def erase_deleted_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored views without those of users up to the last deletion of their profile.

    Views are stored by day in a new table in the job's shared folder. Only
    days that hold views to erase are written again, and no copy of an erased
    view is left in the folder. A user who came back keeps later views.
    """
    folder = f"{job_folder(spark, 'erase_deleted_users', data_dir)}/{uuid.uuid4().hex}"
    table, kept = f"{folder}/views", f"{folder}/kept"
    views = inputs.views(spark, data_dir).withColumn("day", F.date_format("ts", "yyyy-MM-dd"))
    views.write.partitionBy("day").parquet(table)

    def read(path: str) -> DataFrame:
        return spark.read.schema(views.schema).parquet(path)

    deletions = (read_table(spark, data_dir, "user_changes").where("deleted AND userid IS NOT NULL")
                 .groupBy(F.col("userid").alias("deleted_user")).agg(F.max("ts").alias("deleted_at")))
    erased = (F.col("userid") == F.col("deleted_user")) & (F.col("ts") <= F.col("deleted_at"))
    days = [row.day for row in read(table).join(deletions, erased, "left_semi").select("day").distinct().collect()]
    if days:
        read(table).where(F.col("day").isin(days)).join(deletions, erased, "left_anti").write.partitionBy("day").parquet(kept)
        (read(kept).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day").parquet(table))
        left = {row.day for row in read(kept).select("day").distinct().collect()}
        nothing = spark.createDataFrame([], views.drop("day").schema)
        for path in [kept, *(f"{table}/day={day}" for day in days if day not in left)]:
            nothing.write.mode("overwrite").parquet(path)
    return read(table).select(*VIEW_COLUMNS)


ERASE_DELETED_USERS_SQL = with_ctes(VALID_VIEWS) + """
SELECT * FROM valid v
WHERE NOT EXISTS (SELECT 1 FROM user_changes c WHERE c.deleted AND c.userid = v.userid AND c.ts >= v.ts)"""
