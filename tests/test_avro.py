"""Registry-framed Avro records: known bytes, round trips and quarantine reasons."""

from __future__ import annotations

import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from pagepulse.functions.avro import AvroError, decode_body, decode_values, framed_value, record_fields
from pagepulse.plans import records
from tests.tables import at

VIEW_GENDER = json.dumps({"type": "record", "name": "PageViewGender", "fields": [
    {"name": "userid", "type": "string"}, {"name": "pageid", "type": "string"},
    {"name": "viewtime", "type": "long"}, {"name": "gender", "type": "string"}]})
USER_COUNT = json.dumps({"type": "record", "name": "PageViewUserCount", "fields": [
    {"name": "gender", "type": "string"}, {"name": "pageid", "type": "string"},
    {"name": "totalviewtime", "type": "long"}, {"name": "usercount", "type": "int"}]})
VIEW_V1 = json.dumps({"type": "record", "name": "PageView", "fields": [
    {"name": "viewtime", "type": "long"}, {"name": "userid", "type": "string"},
    {"name": "pageid", "type": "string"}]})
VIEW_V2 = json.dumps({"type": "record", "name": "PageView", "fields": [
    {"name": "viewtime", "type": "long"}, {"name": "userid", "type": "string"},
    {"name": "pageid", "type": "string"},
    {"name": "referrer", "type": ["null", "string"], "default": None}]})
USER = json.dumps({"type": "record", "name": "UserProfile", "fields": [
    {"name": "registertime", "type": "long"}, {"name": "userid", "type": "string"},
    {"name": "regionid", "type": "string"}, {"name": "gender", "type": "string"}]})

KNOWN_VIEW_GENDER = bytes.fromhex("00" "00000001" "04" "7531" "04" "7031" "14" "08" "4d414c45")
KNOWN_USER_COUNT = bytes.fromhex("00" "00000002" "08" "4d414c45" "04" "7032" "c801" "02")


def test_known_bytes_decode():
    assert decode_body(KNOWN_VIEW_GENDER, record_fields(VIEW_GENDER)) == {
        "userid": "u1", "pageid": "p1", "viewtime": 10, "gender": "MALE"}
    assert decode_body(KNOWN_USER_COUNT, record_fields(USER_COUNT)) == {
        "gender": "MALE", "pageid": "p2", "totalviewtime": 100, "usercount": 1}


def test_left_over_and_truncated_bytes_fail():
    fields = record_fields(USER_COUNT)
    for bad in (KNOWN_USER_COUNT + b"\x00", KNOWN_USER_COUNT[:-1]):
        try:
            decode_body(bad, fields)
        except AvroError:
            continue
        raise AssertionError("decoded a malformed value")


def test_encoding_matches_known_bytes_and_round_trips(spark):
    fields = record_fields(USER_COUNT)
    df = spark.createDataFrame(
        [("MALE", "p2", 100, 1), ("Ünïcode", "p", -3_000_000_000, -1), ("", "", 0, 0),
         ("x", "y", 2 ** 62, 2 ** 31 - 1), ("x", "y", -(2 ** 63), -(2 ** 31)),
         ("x", "y" * 300, 2 ** 55, 64)],
        "gender string, pageid string, totalviewtime long, usercount int")
    cols = {n: F.col(n) for n, _ in fields}
    rows = df.select("*", framed_value(2, fields, cols).alias("value")).collect()
    assert bytes(rows[0].value) == KNOWN_USER_COUNT
    for r in rows:
        assert decode_body(bytes(r.value), fields) == {
            "gender": r.gender, "pageid": r.pageid, "totalviewtime": r.totalviewtime,
            "usercount": r.usercount}


def _frame(schema_id: int, body: bytes) -> bytes:
    return b"\x00" + schema_id.to_bytes(4, "big") + body


def _write_topic(folder: str) -> None:
    registry = pa.table({
        "schema_id": pa.array([1, 2, 3, 5], pa.int32()),
        "subject": ["pageviews-value", "users-value", "pageviews-value", "top_pages-value"],
        "version": pa.array([1, 1, 2, 1], pa.int32()), "schema_type": ["AVRO"] * 4,
        "schema": [VIEW_V1, USER, VIEW_V2, USER_COUNT]})
    pq.write_table(registry, os.path.join(folder, "registry_schemas.parquet"))
    v1 = _frame(1, bytes.fromhex("14" "04" "7531" "04" "7031"))
    v2_null = _frame(3, bytes.fromhex("14" "04" "7531" "04" "7031" "00"))
    v2_ref = _frame(3, bytes.fromhex("14" "04" "7531" "04" "7031" "02" "02" "78"))
    user = _frame(2, bytes.fromhex("02" "04" "7531" "02" "72" "02" "46"))
    # Deliberately corrupted values, made up for this test.
    rows = [
        (b"u1", v1, "pageviews", 0, 0), (b"u1", v1, "pageviews", 0, 0),
        (None, v2_null, "pageviews", 0, 1), (b"u1", v2_ref, "pageviews", 0, 2),
        (None, None, "pageviews", 0, 3), (None, b"\x01" + v1[1:], "pageviews", 0, 4),
        (None, v1[:4], "pageviews", 0, 5), (None, _frame(9, v1[5:]), "pageviews", 0, 6),
        (None, v1 + b"\x00", "pageviews", 0, 7), (None, _frame(2, v1[5:]), "pageviews", 0, 8),
        (b"u1", user, "users", 1, 0), (b"u1", None, "users", 1, 1),
        (b"u1", user[:-1], "users", 1, 2),
    ]
    table = pa.table({
        "key": pa.array([r[0] for r in rows], pa.binary()),
        "value": pa.array([r[1] for r in rows], pa.binary()),
        "topic": [r[2] for r in rows], "partition": pa.array([r[3] for r in rows], pa.int32()),
        "offset": pa.array([r[4] for r in rows], pa.int64()),
        "timestamp": pa.array([at(r[4]) for r in rows], pa.timestamp("us", tz="UTC")),
        "timestampType": pa.array([0] * len(rows), pa.int32())})
    pq.write_table(table, os.path.join(folder, "topic_records.parquet"))


def test_decoding_and_quarantine(spark):
    folder = tempfile.mkdtemp(prefix="pagepulse-avro-")
    _write_topic(folder)
    views = {r.offset: (r.schema_id, r.viewtime, r.userid, r.pageid, r.referrer, r.key)
             for r in records.decode_pageview_records(spark, folder).collect()}
    assert views == {0: (1, 10, "u1", "p1", None, "u1"), 1: (3, 10, "u1", "p1", None, None),
                     2: (3, 10, "u1", "p1", "x", "u1")}
    profiles = {r.offset: (r.schema_id, r.userid, r.gender, r.deleted)
                for r in records.decode_user_records(spark, folder).collect()}
    assert profiles == {0: (2, "u1", "F", False), 1: (None, None, None, True)}
    reasons = {(r.topic, r.offset): r.reason
               for r in records.undecodable_records(spark, folder).collect()}
    assert reasons == {("pageviews", 3): "null_value", ("pageviews", 4): "header",
                       ("pageviews", 5): "header", ("pageviews", 6): "unknown_schema",
                       ("pageviews", 7): "body", ("pageviews", 8): "unknown_schema",
                       ("users", 2): "body"}


def test_published_records_decode_to_the_top_pages(spark, small_dir):
    schema_id, fields = records.result_schema(spark, small_dir)
    published = records.top_pages_records(spark, small_dir).collect()
    decoded = sorted((r.key, tuple(decode_body(bytes(r.value), fields).values()))
                     for r in published)
    from pagepulse.functions.labels import window_label
    from pagepulse.plans.top_pages import top_pages
    expected = sorted(
        (r.key, (r.g, r.pageid, r.totalviewtime, r.usercount))
        for r in top_pages(spark, small_dir).select(
            window_label().alias("key"), F.coalesce("gender", F.lit("UNKNOWN")).alias("g"),
            "pageid", "totalviewtime", "usercount").collect())
    assert decoded == expected
    assert all(bytes(r.value)[1:5] == schema_id.to_bytes(4, "big") for r in published)


def test_a_batch_decodes_value_by_value():
    fields = [("a", ["null", "string"]), ("b", "int"), ("c", "long"), ("d", "double"), ("e", "boolean"), ("f", "bytes")]
    tail = bytes(8) + b"\x01" + b"\x02\xff"
    good = [b"\x02\x04\xc3\xa9" + b"\x03" + b"\xff" * 9 + b"\x01" + tail, b"\x00" + b"\x04" + b"\x02" + tail]
    # Malformed on purpose: not UTF-8, no such branch, numbers out of range, a length beyond the end,
    # a wrong truth value, a byte too few and one too many.
    bad = [b"\x02\x04\xff\xff" + good[1][1:], b"\x04" + good[1][1:], b"\x00" + b"\xff" * 4 + b"\x10\x02" + tail,
           b"\x00\x04" + b"\xff" * 9 + b"\x02" + tail, b"\x02\x7e" + good[1][1:],
           good[1][:-3] + b"\x02" + good[1][-2:], good[1][:-1], good[1] + b"\x00", b""]
    values = [_frame(1, body) for body in (bad[0], good[0], *bad[1:], good[1])]
    valid, columns = decode_values(pa.array([b"", *values], pa.binary())[1:], fields)
    assert valid.to_pylist() == [False, True, *[False] * len(bad[1:]), True]
    rows = list(zip(*(columns[name].to_pylist() for name, _ in fields)))
    assert rows[1] == ("é", -2, -(2 ** 63), 0.0, True, b"\xff") and rows[-1] == (None, 2, 1, 0.0, True, b"\xff")
    assert all(value is None for row in (rows[0], *rows[2:-1]) for value in row)
