"""The flagship end to end from raw topic records: decode, join, window and rank on a stream.

Each micro-batch decodes its records of both topics and writes them to tables
of views, profile changes and rejected records. Then it ranks anew the windows
that its records touch, either through a view in them or through a profile
change that alters the gender of earlier views. Late records are thus never
dropped, and profiles that change while the job runs apply from their time on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.operators.aggregates import page_stats
from pagepulse.operators.joins import join_as_of
from pagepulse.operators.ranking import TOP_N, top_n
from pagepulse.operators.windows import WINDOW_SECONDS, assign_windows
from pagepulse.plans.records import encode_stats, result_schema
from pagepulse.session import job_folder
from pagepulse.sources.changelog import gender_intervals
from pagepulse.sources.records import RECORD_KEYS, decode_records, subject_fields
from pagepulse.sources.tables import read_stream, read_table
from pagepulse.sources.views import all_present
from pagepulse.streaming.batches import BATCH, read_batches, send, write_batch
from pagepulse.streaming.jobs import RESULT_TOPIC, TOP_COLUMNS, run_available
from pagepulse.streaming.live import latest_ranks

POSITION = ("partition", "offset")
_VIEWS = "partition int, offset bigint, ts timestamp, userid string, pageid string, viewtime bigint"
_CHANGES = "partition int, offset bigint, ts timestamp, userid string, gender string, deleted boolean"
_RANKS = ("window_start timestamp, window_end timestamp, gender string, pageid string, totalviewtime bigint, "
          "usercount int, rank int")


def top_pages_from_records(spark: SparkSession, data_dir: str, *, n: int = TOP_N) -> DataFrame:
    """Top ``n`` pages per window and gender from the records of the view and user topics.

    A view has the gender of its user's last profile record up to the view's
    time, by (timestamp, partition, offset); a record with a null value deletes
    the profile. Undecodable records go to a quarantine with their reason
    (:func:`quarantined_records`). All windows with views are returned, those
    still open included.

    The topics come from the folder's ``topic_records``, or from the broker that
    the session's settings name as this topic's source. If they name a sink for
    this job, it gets each micro-batch's new ranks as records of the result topic.
    """
    folder = job_folder(spark, "top_pages_from_records", data_dir, f"n={n}")
    views, changes, ranks = f"{folder}/views", f"{folder}/changes", f"{folder}/ranks"
    registry = read_table(spark, data_dir, "registry_schemas")
    fields = dict(subject_fields(registry, "users-value")) | dict(subject_fields(registry, "pageviews-value"))
    schema_id, result_fields = result_schema(spark, data_dir)

    def rank(batch: DataFrame, batch_id: int) -> None:
        session, own = batch.sparkSession, range(batch_id, batch_id + 1)
        decoded = decode_records(batch, registry, fields=list(fields.items())).withColumnRenamed(
            "timestamp", "ts").persist()
        good = decoded.where("reason IS NULL")
        write_batch(good.where((F.col("topic") == "pageviews") & all_present())
                    .select(*POSITION, "ts", "userid", "pageid", "viewtime"), views, batch_id)
        write_batch(good.where((F.col("topic") == "users") & F.col("key").isNotNull())
                    .select(*POSITION, "ts", F.col("key").alias("userid"), "gender",
                            F.col("is_null").alias("deleted")), changes, batch_id)
        write_batch(decoded.where("reason IS NOT NULL").select(*RECORD_KEYS, "reason"), f"{folder}/rejects", batch_id)
        since = good.agg(F.min("ts")).first()[0]
        decoded.unpersist()
        # Windows that the batch can touch lie after its earliest record.
        since = F.lit(since).cast("timestamp") - F.make_interval(secs=F.lit(WINDOW_SECONDS))
        recent = read_batches(session, views, _VIEWS).where(F.col("ts") >= since).drop(BATCH)
        changed = (read_batches(session, changes, _CHANGES, own).groupBy(F.col("userid").alias("_user"))
                   .agg(F.min("ts").alias("_from")))
        regendered = recent.join(changed, (F.col("userid") == F.col("_user")) & (F.col("ts") >= F.col("_from")))
        touched = (assign_windows(read_batches(session, views, _VIEWS, own).select("ts").union(regendered.select("ts")))
                   .select("window_start").distinct())
        genders = gender_intervals(read_batches(session, changes, _CHANGES).drop(BATCH), POSITION)
        # Each window is ranked whole: its earliest view is at most a window older than the touching record.
        pairs = assign_windows(recent).join(touched, "window_start", "left_semi")
        with_gender = join_as_of(pairs, genders, bounds=recent.select("ts"))
        write_batch(top_n(page_stats(with_gender), n).select(*TOP_COLUMNS), ranks, batch_id)
        records = encode_stats(read_batches(session, ranks, _RANKS, own), schema_id, result_fields)
        send(records.select("key", "value", F.lit(RESULT_TOPIC).alias("topic")), "top_pages_from_records")

    records = read_stream(spark, data_dir, "topic_records").where(F.col("topic").isin("pageviews", "users"))
    run_available(records.dropDuplicates(list(RECORD_KEYS)).writeStream.foreachBatch(rank), f"{folder}/checkpoint")
    return latest_ranks(read_batches(spark, ranks, _RANKS), ("window_start",))


def quarantined_records(spark: SparkSession, data_dir: str, *, n: int = TOP_N) -> DataFrame:
    """The records that :func:`top_pages_from_records` could not decode, with the reason."""
    folder = job_folder(spark, "top_pages_from_records", data_dir, f"n={n}")
    return read_batches(spark, f"{folder}/rejects", "topic string, partition int, offset bigint, reason string").drop(BATCH)
