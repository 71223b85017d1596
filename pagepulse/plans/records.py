"""Jobs that read and publish raw topic records.

Reading turns framed Avro values into typed rows with the writer schema the
registry lists for each value's id, including evolved versions; values that
do not decode are quarantined with a reason. Publishing turns result rows
into the text key and framed value the result topic carries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.functions.avro import with_framed_value
from pagepulse.functions.labels import gender_or_unknown, window_label
from pagepulse.plans.top_pages import top_pages
from pagepulse.sources.records import decode_records, subject_schemas
from pagepulse.sources.tables import read_table

# The subject the published page statistics are registered under.
RESULT_SUBJECT = "top_pages-value"


def _decoded(spark: SparkSession, data_dir: str, topic: str | None) -> DataFrame:
    return decode_records(read_table(spark, data_dir, "topic_records"),
                          read_table(spark, data_dir, "registry_schemas"), topic=topic)


def decode_pageview_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """View records that decode, with the fields of every registered version."""
    return (_decoded(spark, data_dir, "pageviews").where(F.col("reason").isNull())
            .select("partition", "offset", "timestamp", "key", "schema_id", "viewtime", "userid",
                    "pageid", "referrer"))


def decode_user_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile changes from the users topic; a null value is a deletion."""
    return (_decoded(spark, data_dir, "users").where(F.col("reason").isNull())
            .select("partition", "offset", "timestamp", "key", "schema_id", "registertime",
                    "userid", "regionid", "gender", F.col("is_null").alias("deleted")))


def undecodable_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of any topic whose value cannot be decoded, with the first reason."""
    return (_decoded(spark, data_dir, None).where(F.col("reason").isNotNull())
            .select("topic", "partition", "offset", "reason"))


def result_schema(spark: SparkSession, data_dir: str, subject: str = RESULT_SUBJECT):
    """(schema id, fields) of the latest registered version of ``subject``."""
    registry = read_table(spark, data_dir, "registry_schemas")
    versions = (registry.where(F.col("subject") == subject)
                .orderBy(F.col("version").desc()).select("schema_id").limit(1).collect())
    if not versions:
        raise ValueError(f"no schema registered under {subject}")
    schema_id = int(versions[0].schema_id)
    return schema_id, subject_schemas(registry, subject)[schema_id]


def encode_stats(stats: DataFrame, schema_id: int, fields) -> DataFrame:
    """Key each statistics row by its window label and frame its value.

    A missing gender is written as the unknown label in both key and value,
    since the result schema's gender cannot be null.
    """
    columns = {name: F.col(name) for name, _ in fields if name in stats.columns}
    columns["gender"] = gender_or_unknown("gender")
    return with_framed_value(stats.withColumn("key", window_label()), "value", schema_id,
                             fields, columns)


def encode_page_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page-statistics revision as a keyed, framed record."""
    schema_id, fields = result_schema(spark, data_dir)
    updates = read_table(spark, data_dir, "page_stat_updates").distinct()
    return encode_stats(updates, schema_id, fields).select("offset", "key", "value")


def top_pages_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship's rows as the result topic carries them: one record per page."""
    schema_id, fields = result_schema(spark, data_dir)
    return encode_stats(top_pages(spark, data_dir), schema_id, fields).select("key", "value")
