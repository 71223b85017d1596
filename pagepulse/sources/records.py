"""Raw broker records: registry-framed Avro values decoded into typed rows.

Checks run in a fixed order and the first failure is the record's reason:
a null value outside the users topic (where null is a tombstone), a short
value or a wrong magic byte, a schema id the registry does not list under the
topic's subject, and finally a body that is not exactly one record of that
schema. The first three are column expressions; bodies are decoded on the
executors, an Arrow batch at a time, or value by value where their schema has
nested types.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

from pagepulse.functions.avro import AS_JSON, AvroError, decode_values, record_fields, spark_type
from pagepulse.functions.avro_values import as_json, read_framed, reader

# The topic whose null values are deletions rather than errors.
TOMBSTONE_TOPIC = "users"
RECORD_KEYS = ("topic", "partition", "offset")


def subject_schemas(registry: DataFrame, subject: str) -> dict[int, list[tuple[str, object]]]:
    """Fields by schema id of all versions of one subject."""
    rows = _avro_schemas(registry).where(F.col("_subject") == subject).toLocalIterator()
    return {row["_id"]: record_fields(row["_schema"]) for row in rows}


def subject_fields(registry: DataFrame, subject: str) -> list[tuple[str, object]]:
    """Every field any version of ``subject`` declares, first declaration first."""
    seen: dict[str, object] = {}
    for _, fields in sorted(subject_schemas(registry, subject).items()):
        for name, ftype in fields:
            seen.setdefault(name, ftype)
    return list(seen.items())


def _avro_schemas(registry: DataFrame) -> DataFrame:
    return (registry.where(F.upper(F.coalesce("schema_type", F.lit("AVRO"))) == "AVRO")
            .select(F.col("schema_id").cast("long").alias("_id"), F.col("subject").alias("_subject"),
                    F.col("schema").alias("_schema"))
            .dropDuplicates(["_id", "_subject"]))


def _checked(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Distinct records with the header checks applied and their schema joined on."""
    header_ok = (F.octet_length("value") >= 5) & (F.hex(F.substring("value", 1, 1)) == "00")
    schema_id = F.conv(F.hex(F.substring("value", 2, 4)), 16, 10).cast("long")
    rows = (records.select("key", "value", "topic", "partition", "offset", "timestamp").distinct()
            .withColumn("_sid", F.when(header_ok, schema_id)))
    reason = (F.when(F.col("value").isNull() & (F.col("topic") != TOMBSTONE_TOPIC), "null_value")
              .when(F.col("value").isNull(), F.lit(None))
              .when(F.col("_sid").isNull(), "header")
              .when(F.col("_schema").isNull(), "unknown_schema"))
    return (rows.join(_avro_schemas(registry), (F.col("_sid") == F.col("_id"))
                      & (F.concat("topic", F.lit("-value")) == F.col("_subject")), "left")
            .select("topic", "partition", "offset", "timestamp",
                    F.col("key").cast("string").alias("key"), "value", "_sid", "_schema", reason.alias("reason")))


def decode_records(records: DataFrame, registry_table: DataFrame, *, topic: str | None = None,
                   fields: Sequence[tuple[str, object]] | None = None) -> DataFrame:
    """One row per distinct record: its reason (null when it decodes) and fields.

    ``fields`` are the decoded columns to return; by default all fields the
    topic's subject declares over its versions (a field missing from a
    record's writer schema is null).
    """
    if topic is not None:
        records = records.where(F.col("topic") == topic)
        if fields is None:
            fields = subject_fields(registry_table, f"{topic}-value")
    fields = list(fields or [])
    names = [n for n, _ in fields]

    out_schema = StructType(
        [StructField("topic", StringType()), StructField("partition", IntegerType()),
         StructField("offset", LongType()), StructField("timestamp", TimestampType()),
         StructField("key", StringType()), StructField("schema_id", IntegerType()),
         StructField("reason", StringType()), StructField("is_null", BooleanType())]
        + [StructField(n, spark_type(t)) for n, t in fields])
    arrow_schema = pa.schema([
        ("topic", pa.string()), ("partition", pa.int32()), ("offset", pa.int64()),
        ("timestamp", pa.timestamp("us", tz="UTC")), ("key", pa.string()),
        ("schema_id", pa.int32()), ("reason", pa.string()), ("is_null", pa.bool_())]
        + [(n, _arrow_type(t)) for n, t in fields])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields_of = lru_cache(maxsize=1024)(record_fields)
        for batch in batches:
            has_body = pc.and_(pc.is_null(batch["reason"]), pc.is_valid(batch["value"]))
            yield finished(batch.filter(pc.invert(has_body)), {})
            bodies = batch.filter(has_body)
            for schema in pc.unique(bodies["_schema"]):
                rows = bodies.filter(pc.equal(bodies["_schema"], schema))
                # A schema that can't be read fails the job; its records aren't at fault.
                types = fields_of(schema.as_py())
                if any(ftype == AS_JSON for _, ftype in types):
                    good, columns = _decode_each(rows["value"], schema.as_py(), dict(types))
                else:
                    good, columns = decode_values(rows["value"], types)
                reason = pc.if_else(good, pa.scalar(None, pa.string()), "body")
                columns |= {"reason": reason, "schema_id": pc.if_else(good, rows["_sid"], pa.scalar(None, pa.int64()))}
                yield finished(rows, columns)

    def finished(rows: pa.RecordBatch, columns: dict[str, pa.Array]) -> pa.RecordBatch:
        kept = {name: rows[name] for name in ("topic", "partition", "offset", "timestamp", "key", "reason")}
        columns = kept | {"is_null": pc.is_null(rows["value"])} | columns
        return pa.RecordBatch.from_arrays(
            [columns[field.name].cast(field.type) if field.name in columns else pa.nulls(rows.num_rows, field.type)
             for field in arrow_schema], schema=arrow_schema)

    return _checked(records, registry_table).mapInArrow(decode, out_schema)


def _read_all(values: pa.Array, schema: str) -> list[Any]:
    """Each value as one record of the schema, or None where it isn't."""
    read, found = reader(json.loads(schema)), []
    for value in values:
        try:
            found.append(read_framed(value.as_py(), read))
        except AvroError:
            found.append(None)
    return found


def _decode_each(values: pa.Array, schema: str, types: dict[str, object]) -> tuple[pa.Array, dict[str, pa.Array]]:
    """As ``decode_values``, for a schema with nested types."""
    rows = [None if record is None else dict(record) for record in _read_all(values, schema)]
    columns = {}
    for name, ftype in types.items():
        found = [None if row is None else row[name] for row in rows]
        if ftype == AS_JSON:
            found = [None if value is None else as_json(value) for value in found]
        columns[name] = pa.array(found, _arrow_type(ftype))
    return pa.array([row is not None for row in rows]), columns


def records_as_json(records: DataFrame, registry_table: DataFrame) -> DataFrame:
    """Each distinct record of any topic, its value as JSON text under its registered schema.

    ``reason`` says why a value can't be decoded, as in :func:`decode_records`;
    such records, and deletions, have neither ``schema_id`` nor ``json``.
    """
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts: list[str | None] = [None] * batch.num_rows
            reasons = batch["reason"].to_pylist()
            has_body = pc.and_(pc.is_null(batch["reason"]), pc.is_valid(batch["value"]))
            for schema in pc.unique(batch["_schema"].filter(has_body)):
                rows = pc.indices_nonzero(pc.fill_null(pc.and_(has_body, pc.equal(batch["_schema"], schema)), False))
                for row, record in zip(rows.to_pylist(), _read_all(batch["value"].take(rows), schema.as_py())):
                    texts[row] = None if record is None else as_json(record)
                    reasons[row] = "body" if record is None else None
            json_text = pa.array(texts, pa.string())
            kept = {name: batch[name] for name in ("topic", "partition", "offset", "timestamp", "key")}
            yield pa.record_batch(kept | {
                "schema_id": pc.if_else(pc.is_valid(json_text), batch["_sid"], None).cast(pa.int32()),
                "json": json_text, "reason": pa.array(reasons, pa.string())})

    return _checked(records, registry_table).mapInArrow(
        convert, "topic string, partition int, offset long, timestamp timestamp, key string, schema_id int, "
                 "json string, reason string")


def _arrow_type(ftype):
    base = ftype
    if isinstance(ftype, list):
        base = [b for b in ftype if b != "null"][0]
    return {AS_JSON: pa.string(), "boolean": pa.bool_(), "int": pa.int32(), "long": pa.int64(), "float": pa.float32(),
            "double": pa.float64(), "bytes": pa.binary(), "string": pa.string()}[base]
