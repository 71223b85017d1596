"""Declared schemas of the topics the jobs read. Nothing is inferred."""

from pyspark.sql.types import (BinaryType, BooleanType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# The page-view stream: offset is the record's position in its topic.
PAGEVIEWS = _struct(("offset", LongType()), ("ts", TimestampType()), ("userid", StringType()),
                    ("pageid", StringType()), ("viewtime", LongType()))

# The users changelog, keyed by userid; deleted marks a tombstone.
USER_CHANGES = _struct(("offset", LongType()), ("ts", TimestampType()), ("userid", StringType()),
                       ("gender", StringType()), ("regionid", StringType()),
                       ("deleted", BooleanType()))

# Raw broker records: binary key and registry-framed binary value.
TOPIC_RECORDS = _struct(("key", BinaryType()), ("value", BinaryType()), ("topic", StringType()),
                        ("partition", IntegerType()), ("offset", LongType()),
                        ("timestamp", TimestampType()), ("timestampType", IntegerType()))

# Writer schemas by id, as a schema registry serves them.
REGISTRY_SCHEMAS = _struct(("schema_id", IntegerType()), ("subject", StringType()),
                           ("version", IntegerType()), ("schema_type", StringType()),
                           ("schema", StringType()))

# A stream of text lines.
TEXT_LINES = _struct(("offset", LongType()), ("ts", TimestampType()), ("key", StringType()),
                     ("line", StringType()))

# Revisions of windowed page statistics as an updating job emits them.
PAGE_STAT_UPDATES = _struct(("offset", LongType()), ("ts", TimestampType()),
                            ("window_start", TimestampType()), ("window_end", TimestampType()),
                            ("gender", StringType()), ("pageid", StringType()),
                            ("totalviewtime", LongType()), ("usercount", IntegerType()))

TABLES = {
    "pageviews": PAGEVIEWS,
    "user_changes": USER_CHANGES,
    "topic_records": TOPIC_RECORDS,
    "registry_schemas": REGISTRY_SCHEMAS,
    "text_lines": TEXT_LINES,
    "page_stat_updates": PAGE_STAT_UPDATES,
}
