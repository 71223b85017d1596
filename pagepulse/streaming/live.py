"""Rankings of windows that are still open, published while views arrive.

A view counts only in windows that are open when it arrives, so all views of an
open window are among the most recent ones. Each micro-batch writes its views,
joined to genders, to a table of joined views, and ranks the open windows from
the last part of that table: sums and distinct users are exact, and nothing but
this table and the highest event time is carried from one micro-batch to the
next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagepulse.functions.avro import with_framed_value
from pagepulse.functions.labels import gender_or_unknown
from pagepulse.operators.aggregates import page_stats
from pagepulse.operators.lateness import keep_open_pairs
from pagepulse.operators.ranking import TOP_N, top_n
from pagepulse.operators.windows import SLIDE_SECONDS, WINDOW_SECONDS, assign_windows, gather_windows
from pagepulse.plans.records import result_schema
from pagepulse.session import job_folder
from pagepulse.sources.changelog import user_gender_table
from pagepulse.sources.tables import read_stream, read_table
from pagepulse.sources.views import VIEW_COLUMNS
from pagepulse.streaming.arrivals import Arrival, arrive
from pagepulse.streaming.batches import BATCH, read_batches, send, write_batch
from pagepulse.streaming.genders import with_gender_in_force
from pagepulse.streaming.jobs import TOP_COLUMNS, run_available, valid_view_stream

PUBLISH_SECONDS = 60

_RANKS = ("window_start timestamp, window_end timestamp, gender string, pageid string, totalviewtime long, "
          "usercount int, rank int")
_GROUP = ("window_start", "window_end", "gender")


def _round_down(time: Column, seconds: int) -> Column:
    micros = seconds * 1_000_000
    return F.timestamp_micros(F.unix_micros(time) - F.pmod(F.unix_micros(time), F.lit(micros)))


def _seconds(n: int) -> Column:
    return F.make_interval(secs=F.lit(n))


def due_rankings(arrival: Arrival, *, n: int = TOP_N, window_seconds: int = WINDOW_SECONDS,
                 slide_seconds: int = SLIDE_SECONDS, every_seconds: int = PUBLISH_SECONDS) -> DataFrame:
    """The rankings to publish for the minutes (or other periods) that a micro-batch brought to an end.

    A window and gender is published at the end of each period in which it
    gained a view, with all its views so far.
    """
    pairs = keep_open_pairs(gather_windows(arrival.views, window_seconds, slide_seconds))
    own = _round_down(F.greatest("ts", "stream_time"), every_seconds)
    last = _round_down(F.col("window_end") - F.expr("INTERVAL 1 MICROSECOND"), every_seconds)
    open_before, open_now = (_round_down(F.lit(t).cast("timestamp"), every_seconds) for t in arrival[1:])
    # A window gains views in few periods: from its start to its end.
    due = (pairs.withColumn("_own", own).withColumn("_period", F.explode(F.sequence("_own", last, _seconds(every_seconds))))
           .where((F.col("_period") < open_now) & F.coalesce(F.col("_period") >= open_before, F.lit(True)))
           .withColumn("published_at", F.col("_period") + _seconds(every_seconds)))
    keys = ("published_at", *_GROUP)
    gained = due.where("_own = _period").select(*(F.col(k).alias(f"_{k}") for k in keys)).distinct()
    same = F.lit(True)
    for key in keys:
        same = same & F.col(key).eqNullSafe(F.col(f"_{key}"))
    stats = page_stats(due, (*keys, "pageid")).join(gained, same, "left_semi")
    return top_n(stats, n, group=("published_at", "window_start", "gender")).select("published_at", *TOP_COLUMNS)


def views_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stream of valid views with the gender in force at their time; one delivered again comes again."""
    return with_gender_in_force(valid_view_stream(spark, data_dir), read_stream(spark, data_dir, "user_changes"))


def top_pages_every_minute(spark: SparkSession, data_dir: str, *, n: int = TOP_N,
                           every_seconds: int = PUBLISH_SECONDS) -> DataFrame:
    """The top ``n`` pages of every window and gender that changed, published once a minute of stream time.

    Views count as in ``top_pages_as_of``: with the gender in force when they
    happened, and only in windows that no earlier view had closed. The result
    doesn't depend on how views are split into micro-batches, if these follow
    the order of offsets.
    """
    folder = job_folder(spark, "top_pages_every_minute", data_dir, f"n={n}", f"every={every_seconds}")

    def publish(batch: DataFrame, batch_id: int) -> None:
        arrival = arrive(batch, batch_id, folder, keep_seconds=WINDOW_SECONDS + every_seconds, each_record=True)
        write_batch(due_rankings(arrival, n=n, every_seconds=every_seconds), f"{folder}/published", batch_id)
        send(read_batches(batch.sparkSession, f"{folder}/published", f"published_at timestamp, {_RANKS}",
                          range(batch_id, batch_id + 1)).drop(BATCH), "top_pages_every_minute")

    run_available(views_by_gender(spark, data_dir).writeStream.foreachBatch(publish), f"{folder}/checkpoint")
    return read_batches(spark, f"{folder}/published", f"published_at timestamp, {_RANKS}").drop(BATCH)


def top_pages_live(spark: SparkSession, data_dir: str, *, n: int = TOP_N) -> DataFrame:
    """Live rankings: after each micro-batch, the current top ``n`` of every window and gender.

    Genders come from the user table. Each micro-batch ranks the windows and
    genders that it touched anew; the last ranking of each counts.
    """
    folder = job_folder(spark, "top_pages_live", data_dir, f"n={n}")
    genders = user_gender_table(read_table(spark, data_dir, "user_changes"))

    def rank(batch: DataFrame, batch_id: int) -> None:
        views = arrive(batch, batch_id, folder, keep_seconds=WINDOW_SECONDS, each_record=False).views
        touched = (keep_open_pairs(assign_windows(views.where(F.col(BATCH) == batch_id)))
                   .select(F.col("window_start").alias("_start"), F.col("gender").alias("_gender")).distinct())
        same = (F.col("window_start") == F.col("_start")) & F.col("gender").eqNullSafe(F.col("_gender"))
        ranked = top_n(page_stats(keep_open_pairs(gather_windows(views))), n).join(touched, same, "left_semi")
        write_batch(ranked.select(*TOP_COLUMNS), f"{folder}/ranks", batch_id)

    views = valid_view_stream(spark, data_dir).join(genders, "userid", "left").select(*VIEW_COLUMNS, "gender")
    run_available(views.writeStream.foreachBatch(rank), f"{folder}/checkpoint")
    return latest_ranks(read_batches(spark, f"{folder}/ranks", _RANKS), ("window_start", "gender"))


def latest_ranks(ranks: DataFrame, group: tuple[str, ...]) -> DataFrame:
    """The last ranking of each group, from those of all micro-batches."""
    last = F.max(BATCH).over(Window.partitionBy(*group))
    return ranks.withColumn("_last", last).where(F.col(BATCH) == F.col("_last")).select(*TOP_COLUMNS)


JOINED_SUBJECT = "pageviews-by-gender-value"


def pageviews_by_gender_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each valid view, with the gender in force at its time, as a record framed by its registered schema.

    Profile changes apply while the job runs. A view without a gender says
    ``UNKNOWN``. Late views are published too.
    """
    folder = job_folder(spark, "pageviews_by_gender_stream", data_dir)
    schema_id, fields = result_schema(spark, data_dir, JOINED_SUBJECT)
    columns = {name: F.col(name) for name, _ in fields} | {"gender": gender_or_unknown("gender")}

    def publish(batch: DataFrame, batch_id: int) -> None:
        records = with_framed_value(batch.withColumn("key", F.col("userid")), "value", schema_id, fields, columns)
        write_batch(records.select("offset", "ts", "key", "value"), f"{folder}/records", batch_id)
        send(read_batches(batch.sparkSession, f"{folder}/records", schema, range(batch_id, batch_id + 1)).drop(BATCH),
             "pageviews_by_gender_stream")

    schema = "offset long, ts timestamp, key string, value binary"
    views = valid_view_stream(spark, data_dir).dropDuplicates(["offset"])
    joined = with_gender_in_force(views, read_stream(spark, data_dir, "user_changes"))
    run_available(joined.writeStream.foreachBatch(publish), f"{folder}/checkpoint")
    return read_batches(spark, f"{folder}/records", schema).drop(BATCH)
