"""Tables may be single files or folders of part files, for batch and streaming jobs alike."""

from __future__ import annotations

import pytest

from pagepulse.functions.avro import AvroError, decode_body, record_fields
from pagepulse.plans import users
from pagepulse.streaming import jobs


def test_streams_read_folder_tables(spark, small_dir, tmp_path):
    for name in ("pageviews", "user_changes"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    landed = jobs.land_pageviews_stream(spark, str(tmp_path))
    expected = users.valid_pageviews(spark, small_dir)
    assert landed.count() == expected.count() > 0
    assert landed.exceptAll(expected).count() == 0


def test_result_settings_have_their_own_state(spark, small_dir):
    ten = jobs.top_pages_stream(spark, small_dir)
    assert ten.where("rank > 1").count() > 0
    one = jobs.top_pages_stream(spark, small_dir, n=1)
    assert one.where("rank > 1").count() == 0
    assert one.count() == ten.where("rank = 1").count()


def test_numbers_beyond_their_type_are_errors():
    fields = record_fields('{"type": "record", "name": "r", "fields": [{"name": "n", "type": "long"}]}')
    # Made up for the test: ten bytes that spell more than 64 bits.
    with pytest.raises(AvroError):
        decode_body(bytes(5) + b"\xff" * 9 + b"\x7f", fields)


def test_annotated_strings_are_strings():
    schema = ('{"type": "record", "name": "r", "fields": [{"name": "s", '
              '"type": {"type": "string", "avro.java.string": "String"}}]}')
    assert record_fields(schema) == [("s", "string")]
