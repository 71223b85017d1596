"""Where topics come from and results go, by session settings.

    spark.pagepulse.source.topic_records.format                           kafka
    spark.pagepulse.source.topic_records.option.subscribe                 pageviews,users
    spark.pagepulse.source.topic_records.option.kafka.bootstrap.servers   broker:9092
    spark.pagepulse.sink.pageviews_by_gender_stream.format                kafka

Any format that Spark has on its classpath will do. Without settings, jobs read
and write Parquet tables; options alone, such as ``maxFilesPerTrigger``, apply
to those.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Formats that need to be told their columns.
FILE_FORMATS = ("parquet", "orc", "json", "csv", "avro")


def connector(spark: SparkSession, side: str, name: str) -> tuple[str | None, dict[str, str]]:
    """Format and options of a topic's ``source`` or a job's ``sink``."""
    start = f"spark.pagepulse.{side}.{name}."
    settings = {key.removeprefix(start): value for key, value in spark.conf.getAll.items() if key.startswith(start)}
    return settings.get("format"), {key.removeprefix("option."): value for key, value in settings.items()
                                    if key.startswith("option.")}
