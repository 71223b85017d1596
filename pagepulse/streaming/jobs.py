"""Continuous forms of the jobs, run with Structured Streaming.

Every job reads its topic's files as a stream with the declared schema,
checkpoints under ``spark.checkpoint.dir`` (one folder per job and input),
and writes through a sink that changes exactly once per micro-batch, so a
stop and restart loses and repeats nothing. Called as a function, a job
processes everything available now, stops, and returns its output table read
back as a batch DataFrame; run again over the same input it resumes from its
checkpoint.

A table with one row per key is a streaming aggregation: its state is the
table, and Spark's state reader returns it.

Jobs that return single records drop repeated offsets with Spark's stateful
de-duplication, which keeps every offset seen; use the RocksDB state store
provider for large inputs. Rankings and page statistics need no such state
(see ``arrivals``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructField, StructType

from pagepulse.operators.ranking import TOP_N, top_n
from pagepulse.operators.windows import SLIDE_SECONDS, WINDOW_SECONDS
from pagepulse.plans.sql_common import PAGE_STATS, SNAPSHOT_GENDERS, TOP_TEN, VALID_VIEWS, windowed, with_ctes
from pagepulse.plans.words import tokens
from pagepulse.session import job_folder
from pagepulse.sources.changelog import PROFILE_COLUMNS, user_gender_table
from pagepulse.sources.records import RECORD_KEYS, records_as_json
from pagepulse.sources.tables import read_stream, read_table
from pagepulse.sources.views import VIEW_COLUMNS, all_present, reject_reason
from pagepulse.streaming.arrivals import closed_stats
from pagepulse.streaming.batches import BATCH, read_batches, send, write_batch

STAT_COLUMNS = ["window_start", "window_end", "gender", "pageid", "totalviewtime", "usercount"]
TOP_COLUMNS = [*STAT_COLUMNS, "rank"]
_STAT_SCHEMA = ("window_start timestamp, window_end timestamp, gender string, pageid string, "
                "totalviewtime bigint, usercount int")


STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
IN_MEMORY_PROVIDER = ("org.apache.spark.sql.execution.streaming.state."
                      "HDFSBackedStateStoreProvider")
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prefer_rocksdb(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session chose a provider.

    The default provider holds every key of every open window on the JVM
    heap; RocksDB keeps state off-heap and on local disk, checkpointed to the
    shared folder, so a large first micro-batch does not exhaust the heap.
    A checkpoint keeps the provider it was created with.
    """
    current = spark.conf.get(STATE_PROVIDER_KEY, None)
    if not current or current == IN_MEMORY_PROVIDER:
        spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB_PROVIDER)


# A session setting: an interval such as "1 minute" keeps jobs running, with a micro-batch each interval.
INTERVAL_KEY = "spark.pagepulse.interval"


def start(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Start a query that processes all input available now and stops.

    With ``spark.pagepulse.interval`` set it goes on until it is stopped.
    """
    # Threads other than the session's own have no active session.
    spark = SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()
    prefer_rocksdb(spark)
    interval = spark.conf.get(INTERVAL_KEY, None)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def finish(query: StreamingQuery) -> None:
    """Wait for a query's end; raise if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Start a query and wait for its end."""
    finish(start(writer, checkpoint))


def _unique_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """The view stream with each offset once, across micro-batches and restarts."""
    return read_stream(spark, data_dir, "pageviews").select(*VIEW_COLUMNS).dropDuplicates(["offset"])


_VIEWS = "offset long, ts timestamp, userid string, pageid string, viewtime long"


def land_pageviews_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land view records into a clean table and a quarantine, each offset once."""
    folder = job_folder(spark, "land_pageviews", data_dir)

    def land(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(batch.where(all_present()), f"{folder}/valid", batch_id)
        write_batch(batch.where(~all_present()).withColumn("reason", reject_reason()), f"{folder}/rejects", batch_id)
        batch.unpersist()

    run_available(_unique_views(spark, data_dir).writeStream.foreachBatch(land),
                  f"{folder}/checkpoint")
    return read_batches(spark, f"{folder}/valid", _VIEWS).drop(BATCH)


def landed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine written by :func:`land_pageviews_stream`."""
    folder = job_folder(spark, "land_pageviews", data_dir)
    return read_batches(spark, f"{folder}/rejects", f"{_VIEWS}, reason string").drop(BATCH)


def keyed_table(aggregated: DataFrame, folder: str) -> DataFrame:
    """Bring a streaming aggregation up to date, and return its groups from Spark's state.

    Each micro-batch updates the groups it touches. Returned are the grouping
    columns and ``value``, a struct with what Spark keeps for the aggregates: a
    field ``_0``, ``_1``, ... for each sum, count or extreme, and for ``max_by``
    the row and what it was chosen by.
    """
    checkpoint = f"{folder}/checkpoint"
    run_available(aggregated.writeStream.outputMode("update").format("noop"), checkpoint)
    state = aggregated.sparkSession.read.format("statestore").load(checkpoint)
    # Equal aggregates have equal names there.
    kept = StructType([StructField(f"_{place}", field.dataType)
                       for place, field in enumerate(state.schema["value"].dataType.fields)])
    return state.select("key.*", F.col("value").cast(kept).alias("value"))


def user_profiles_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep a user table from the changelog stream: upserts and deletes per batch."""
    changes = read_stream(spark, data_dir, "user_changes").where(F.col("userid").isNotNull())
    profile = F.struct("gender", "regionid", "ts", "offset", "deleted")
    table = keyed_table(changes.groupBy("userid").agg(F.max_by(profile, "offset")),
                        job_folder(spark, "user_profiles", data_dir))
    return table.select("userid", "value._0.*").where(~F.col("deleted")).select(*PROFILE_COLUMNS)


def page_stats_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest revision per window, gender and page from the revision stream."""
    revision = F.struct("window_end", "totalviewtime", "usercount", "offset", "ts")
    latest = (read_stream(spark, data_dir, "page_stat_updates").groupBy("window_start", "gender", "pageid")
              .agg(F.max_by(revision, "offset")))
    table = keyed_table(latest, job_folder(spark, "page_stats_upsert", data_dir))
    return table.select("*", "value._0.*").select(*STAT_COLUMNS, "offset", "ts")


def word_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running word counts; each batch updates the counts of the words it touched."""
    lines = read_stream(spark, data_dir, "text_lines").select("offset", "line").dropDuplicates(
        ["offset"])
    counts = tokens(lines).groupBy("word").agg(F.count(F.lit(1)))
    return keyed_table(counts, job_folder(spark, "word_count", data_dir)).select("word", F.col("value._0").alias("count"))


def valid_view_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stream of complete views; one delivered again comes again."""
    return read_stream(spark, data_dir, "pageviews").select(*VIEW_COLUMNS).where(all_present())


def publish_closed_windows(spark: SparkSession, data_dir: str, folder: str, publish: Callable[[DataFrame, int], None], *,
                           grace_seconds: int = 0) -> None:
    """Give ``publish`` the final page statistics of each micro-batch's closed windows, and the micro-batch's number.

    Genders come from the user snapshot (a static join).
    """
    genders = user_gender_table(read_table(spark, data_dir, "user_changes"))
    views = valid_view_stream(spark, data_dir).join(genders, "userid", "left").select(*VIEW_COLUMNS, "gender")
    run_available(views.writeStream.foreachBatch(lambda batch, batch_id: publish(
        closed_stats(batch, batch_id, folder, grace_seconds=grace_seconds), batch_id)), f"{folder}/checkpoint")


def page_stats_final_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final statistics of every page, appended once per closed window."""
    folder = job_folder(spark, "page_stats_final", data_dir)
    publish_closed_windows(spark, data_dir, folder,
                           lambda stats, batch_id: write_batch(stats.select(*STAT_COLUMNS), f"{folder}/table", batch_id))
    return read_batches(spark, f"{folder}/table", _STAT_SCHEMA).select(*STAT_COLUMNS)


def _land_rejects(spark: SparkSession, data_dir: str, folder: str) -> StreamingQuery:
    rejects = (read_stream(spark, data_dir, "pageviews").select(*VIEW_COLUMNS)
               .where(~all_present()).dropDuplicates(["offset"])
               .withColumn("reason", reject_reason()))
    return start(rejects.writeStream.outputMode("append").format("parquet")
                 .option("path", f"{folder}/rejects"), f"{folder}/rejects_checkpoint")


def top_pages_stream(spark: SparkSession, data_dir: str, *, n: int = TOP_N,
                     grace_seconds: int = 0) -> DataFrame:
    """The flagship as a stream: final top-N rows appended once per closed window.

    A window's pages all become final in the same micro-batch (the one whose
    views reach its end), so each batch of final statistics is ranked on
    its own with the batch top-N and appended. Views with a missing field go
    to a rejects sink.
    """
    folder = job_folder(spark, "top_pages_stream", data_dir, f"n={n}", f"grace={grace_seconds}")
    rejects = _land_rejects(spark, data_dir, folder)

    def publish(final_stats: DataFrame, batch_id: int) -> None:
        write_batch(top_n(final_stats, n).select(*TOP_COLUMNS), f"{folder}/table", batch_id)

    publish_closed_windows(spark, data_dir, folder, publish, grace_seconds=grace_seconds)
    finish(rejects)
    return read_batches(spark, f"{folder}/table", f"{_STAT_SCHEMA}, rank int").select(*TOP_COLUMNS)


# The topic the published records are addressed to.
RESULT_TOPIC = "top_pages"


def top_pages_records_stream(spark: SparkSession, data_dir: str, *, n: int = TOP_N) -> DataFrame:
    """The flagship published continuously as the result topic's records.

    Each micro-batch's closed windows are ranked, and every top-N row becomes
    one record in the broker's column layout: the window label as key, the
    registry-framed value under the result schema, the topic, and the
    window end as record time. Appends are exactly once per batch, so a
    restart repeats no record.
    """
    from pagepulse.plans.records import encode_stats, result_schema

    folder = job_folder(spark, "top_pages_records_stream", data_dir, f"n={n}")
    schema_id, fields = result_schema(spark, data_dir)
    schema = "key string, value binary, topic string, timestamp timestamp"

    def publish(final_stats: DataFrame, batch_id: int) -> None:
        ranked = top_n(final_stats, n)
        write_batch(encode_stats(ranked, schema_id, fields).select(
            "key", "value", F.lit(RESULT_TOPIC).alias("topic"),
            F.col("window_end").alias("timestamp")), f"{folder}/records", batch_id)
        send(read_batches(final_stats.sparkSession, f"{folder}/records", schema, range(batch_id, batch_id + 1))
             .drop(BATCH), "top_pages_records_stream")

    publish_closed_windows(spark, data_dir, folder, publish)
    return read_batches(spark, f"{folder}/records", schema).drop(BATCH)


def archive_topics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the records of every topic as JSON text, whatever their registered schemas.

    Records that can't be decoded go to a quarantine (:func:`archive_rejects`).
    ``spark.pagepulse.source.topic_records.option.maxFilesPerTrigger``, or a
    broker's own option, bounds how much of a backlog one micro-batch reads.
    """
    folder = job_folder(spark, "archive_topics", data_dir)
    registry = read_table(spark, data_dir, "registry_schemas")

    def archive(batch: DataFrame, batch_id: int) -> None:
        rows = records_as_json(batch, registry).persist()
        write_batch(rows.where("reason IS NULL").drop("reason"), f"{folder}/records", batch_id)
        write_batch(rows.where("reason IS NOT NULL").select(*RECORD_KEYS, "reason"), f"{folder}/rejects", batch_id)
        rows.unpersist()

    records = read_stream(spark, data_dir, "topic_records").dropDuplicates(list(RECORD_KEYS))
    run_available(records.writeStream.foreachBatch(archive), f"{folder}/checkpoint")
    return read_batches(spark, f"{folder}/records", "topic string, partition int, offset long, timestamp timestamp, "
                                                    "key string, schema_id int, json string").drop(BATCH)


def archive_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine written by :func:`archive_topics_stream`."""
    folder = job_folder(spark, "archive_topics", data_dir)
    return read_batches(spark, f"{folder}/rejects", "topic string, partition int, offset long, reason string").drop(BATCH)


_CLOSED = "\nclosed AS (SELECT * FROM stats WHERE window_end <= (SELECT max(ts) FROM valid))"

PAGE_STATS_FINAL_STREAM_SQL = with_ctes(
    VALID_VIEWS, SNAPSHOT_GENDERS, windowed("joined", WINDOW_SECONDS, SLIDE_SECONDS),
    PAGE_STATS, _CLOSED) + """
SELECT * FROM closed"""

TOP_PAGES_STREAM_SQL = with_ctes(
    VALID_VIEWS, SNAPSHOT_GENDERS, windowed("joined", WINDOW_SECONDS, SLIDE_SECONDS),
    PAGE_STATS.replace("stats AS", "all_stats AS"),
    "\nstats AS (SELECT * FROM all_stats WHERE window_end <= (SELECT max(ts) FROM valid))") + TOP_TEN
