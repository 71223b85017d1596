"""Tables that a streaming job writes itself, one folder for each micro-batch.

A micro-batch that Spark repeats after a failure has the same number and the
same rows, and takes the place of its first attempt. Each row carries its
micro-batch's number in the column ``batch``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagepulse.sources.connectors import connector

BATCH = "batch"


def write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write the rows of one micro-batch."""
    rows.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: str, batches: range | None = None) -> DataFrame:
    """The rows of all micro-batches, or of some; without any, no rows.

    With a range, only these folders are looked at, however many there are.
    """
    if batches is not None and not batches:
        return spark.createDataFrame([], f"{schema}, {BATCH} long")
    folders = [path] if batches is None else [f"{path}/{BATCH}={batch}" for batch in batches]
    return spark.read.schema(f"{schema}, {BATCH} long").option("basePath", path).parquet(*folders)


def send(rows: DataFrame, job: str) -> None:
    """Append rows to the sink that the settings name for a job, if any.

    A micro-batch repeated after a failure is sent again.
    """
    kind, options = connector(rows.sparkSession, "sink", job)
    if kind:
        rows.write.format(kind).options(**options).mode("append").save()
