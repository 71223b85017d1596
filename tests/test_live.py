"""Jobs on two live topics: results don't depend on how the input is split, and equal the batch replays."""

from __future__ import annotations

import json
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pagepulse.functions.avro import decode_body
from pagepulse.plans import top_pages, users
from pagepulse.plans.records import result_schema, undecodable_records
from pagepulse.schemas import TOPIC_RECORDS
from pagepulse.streaming import jobs, live
from tests.helpers import normalized
from tests.tables import at, write_table


def deliveries(small_dir: str, cuts: list[float]):
    """A new folder in which views arrive in parts, each with a few rows of the part before again."""
    folder = tempfile.mkdtemp(prefix="pagepulse-live-")
    for name in ("user_changes", "registry_schemas"):
        pq.write_table(pq.read_table(f"{small_dir}/{name}.parquet"), f"{folder}/{name}.parquet")
    views = pq.read_table(f"{small_dir}/pageviews.parquet")
    for part, (start, end) in enumerate(zip(cuts, cuts[1:])):
        first = max(0, int(views.num_rows * start) - 5)
        pq.write_table(views.slice(first, int(views.num_rows * end) - first), f"{folder}/pageviews-{part}.parquet")
        yield folder


@pytest.fixture(scope="module")
def published(spark, small_dir):
    results = []
    for cuts in ([0, 1], [0, 0.4, 0.41, 1]):
        for folder in deliveries(small_dir, cuts):
            result = live.top_pages_every_minute(spark, folder)
        results.append(result)
    return results


def test_publications_do_not_depend_on_micro_batches(published):
    whole, split = (normalized(result.collect()) for result in published)
    assert whole == split and whole


def test_last_publications_are_the_as_of_rankings(spark, small_dir, published):
    last = F.max("published_at").over(Window.partitionBy("window_start", "gender"))
    final = published[1].withColumn("last", last).where("published_at = last").drop("last", "published_at")
    expected = top_pages.top_pages_as_of(spark, small_dir)
    assert final.exceptAll(expected).count() == 0
    # Groups that gained a view in the minute that never ended are not published in their last form.
    newest = users.valid_pageviews(spark, small_dir).agg(F.max("ts")).first()[0]
    open_groups = expected.exceptAll(final).where(F.col("window_end") <= F.date_trunc("minute", F.lit(newest)))
    assert open_groups.count() == 0


def test_a_group_is_published_only_for_minutes_in_which_it_gained(spark):
    folder = tempfile.mkdtemp(prefix="pagepulse-live-")
    write_table(folder, "user_changes", [(1, at(-9), "u", "MALE", None, False)])
    # The last view is late for all windows but those that end after 130 s.
    views = [(1, at(55), "u", "a", 5), (2, at(62), "v", "a", 1), (3, at(130), "u", "b", 2), (4, at(75), "v", "c", 3),
             (5, at(200), "u", "b", 4)]
    write_table(folder, "pageviews", views)
    found = {(r.published_at.timestamp() - at(0).timestamp(), r.window_start.timestamp() - at(0).timestamp(), r.gender,
              r.pageid, r.totalviewtime) for r in live.top_pages_every_minute(spark, folder).collect()}
    male = {(60, start, "MALE", "a", 5) for start in range(0, 60, 10)}
    unknown = {(120, start, None, "a", 1) for start in range(10, 70, 10)}
    after = {(180, start, "MALE", "b", 2) for start in range(80, 140, 10)}
    assert found == male | unknown | after


def test_streamed_genders_equal_the_as_of_join(spark, small_dir):
    for folder in deliveries(small_dir, [0, 0.5, 1]):
        records = live.pageviews_by_gender_stream(spark, folder)
    schema_id, fields = result_schema(spark, small_dir, live.JOINED_SUBJECT)
    found = sorted((r.offset, r.ts, r.key, *decode_body(bytes(r.value), fields).values()) for r in records.collect())
    expected = sorted((r.offset, r.ts, r.userid, r.userid, r.pageid, r.viewtime, r.gender or "UNKNOWN")
                      for r in users.join_views_as_of(spark, small_dir).collect())
    assert found == expected


def test_profile_changes_apply_while_the_job_runs(spark):
    folder = tempfile.mkdtemp(prefix="pagepulse-live-")
    write_table(folder, "user_changes", [(1, at(0), "u", "MALE", None, False)])
    write_table(folder, "pageviews", [(1, at(10), "u", "a", 2**62)])
    live_views = live.views_by_gender(spark, folder)
    found: dict[int, tuple] = {}

    def run() -> None:
        jobs.run_available(live_views.writeStream.foreachBatch(
            lambda batch, _: found.update({r.offset: (r.gender, r.viewtime) for r in batch.collect()})), f"{folder}/state")

    run()
    write_table(folder, "user_changes", [(2, at(20), "u", None, None, True), (3, at(30), "u", "OTHER", None, False)],
                "user_changes-2")
    write_table(folder, "pageviews", [(2, at(25), "u", "a", 1), (3, at(30), "u", "a", 1), (4, at(5), "u", "a", 1)],
                "pageviews-2")
    run()
    assert found == {1: ("MALE", 2**62), 2: (None, 1), 3: ("OTHER", 1), 4: ("MALE", 1)}


NESTED = json.dumps({"type": "record", "name": "Order", "namespace": "shop", "fields": [
    {"name": "lines", "type": {"type": "array", "items": {"type": "record", "name": "Line", "fields": [
        {"name": "sku", "type": "string"}, {"name": "next", "type": ["null", "Line"]}]}}},
    {"name": "tags", "type": {"type": "map", "values": ["null", "long", "string"]}},
    {"name": "size", "type": {"type": "enum", "name": "Size", "symbols": ["S", "M"]}},
    {"name": "code", "type": {"type": "fixed", "name": "Code", "size": 2}}]})


def nested_topic(folder: str) -> None:
    """Made-up records of a topic with a nested schema: two good ones, and one with a byte too many."""
    good = bytes.fromhex("04 02 61 00 02 62 02 02 63 00 00  04 02 78 02 03 02 79 04 04 c3a9 00  02 01ff")
    empty = bytes.fromhex("00 00 00 0000")
    header = bytes([0, 0, 0, 0, 9])
    values = [header + good, header + empty, header + good + b"\0"]
    rows = [{"key": b"k", "value": value, "topic": "orders", "partition": 0, "offset": offset, "timestamp": at(0),
             "timestampType": 0} for offset, value in enumerate([*values, values[0]])]
    rows[-1]["offset"] = 0  # delivered twice
    types = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()), ("partition", pa.int32()),
                       ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32())])
    assert types.names == TOPIC_RECORDS.fieldNames()
    pq.write_table(pa.Table.from_pylist(rows, types), f"{folder}/topic_records.parquet")
    registry = {"schema_id": pa.array([9], pa.int32()), "subject": ["orders-value"], "version": pa.array([1], pa.int32()),
                "schema_type": ["AVRO"], "schema": [NESTED]}
    pq.write_table(pa.table(registry), f"{folder}/registry_schemas.parquet")


def test_nested_records_are_archived_as_json(spark):
    folder = tempfile.mkdtemp(prefix="pagepulse-live-")
    nested_topic(folder)
    found = {r.offset: r.json for r in jobs.archive_topics_stream(spark, folder).collect()}
    assert found == {
        0: '{"lines":[{"sku":"a","next":null},{"sku":"b","next":{"sku":"c","next":null}}],'
           '"tags":{"x":-2,"y":"é"},"size":"M","code":"Af8="}',
        1: '{"lines":[],"tags":{},"size":"S","code":"AAA="}'}
    assert [tuple(r) for r in jobs.archive_rejects(spark, folder).collect()] == [("orders", 0, 2, "body")]
    assert [tuple(r) for r in undecodable_records(spark, folder).collect()] == [("orders", 0, 2, "body")]


def test_archive_and_quarantine_cover_every_record(spark, small_dir):
    archived = jobs.archive_topics_stream(spark, small_dir)
    keys = ["topic", "partition", "offset"]
    rejects = undecodable_records(spark, small_dir)
    assert normalized(jobs.archive_rejects(spark, small_dir).collect()) == normalized(rejects.collect())
    records = spark.read.parquet(f"{small_dir}/topic_records.parquet").select(keys).distinct()
    assert archived.select(keys).union(rejects.select(keys)).exceptAll(records).count() == 0
    assert archived.count() + rejects.count() == records.count()


def test_sources_and_sinks_by_settings(spark, small_dir):
    """The same job reads JSON files in bounded micro-batches, and also writes to another format."""
    folder = next(deliveries(small_dir, [0, 1]))
    out = tempfile.mkdtemp(prefix="pagepulse-sink-")
    spark.read.parquet(f"{folder}/user_changes.parquet").repartition(2).write.json(f"{out}/changes")
    settings = {"source.user_changes.format": "json", "source.user_changes.option.path": f"{out}/changes",
                "sink.pageviews_by_gender_stream.format": "orc",
                "sink.pageviews_by_gender_stream.option.path": f"{out}/sent"}
    for name, value in settings.items():
        spark.conf.set(f"spark.pagepulse.{name}", value)
    try:
        records = live.pageviews_by_gender_stream(spark, folder)
    finally:
        for name in settings:
            spark.conf.unset(f"spark.pagepulse.{name}")
    assert records.count() == users.valid_pageviews(spark, small_dir).count()
    assert normalized(spark.read.orc(f"{out}/sent").collect()) == normalized(records.collect())
