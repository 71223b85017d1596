"""Parquet stand-ins for the input topics, read with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.schemas import TABLES
from pagepulse.sources.connectors import FILE_FORMATS, connector


def file_pattern(name: str) -> str:
    """Files of one topic: ``<name>.parquet`` plus parts ``<name>-<anything>.parquet``."""
    return f"{{{name}.parquet,{name}-*.parquet}}"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{file_pattern(name)}"


def table_files(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    """The paths (files or folders) holding one topic's table, resolved by glob."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    matches = fs.globStatus(pattern) or []
    paths = sorted(st.getPath().toString() for st in matches)
    if not paths:
        raise FileNotFoundError(f"no {name} table under {data_dir}")
    return paths


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one topic's table from ``data_dir`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(*table_files(spark, data_dir, name))


def read_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one topic as an unbounded stream with its declared columns.

    By default its files are read: like :func:`read_table` this takes files and
    folders named after the topic (see :func:`file_pattern`), and new ones are
    read by later micro-batches. The settings of
    :mod:`pagepulse.sources.connectors` name another source, or bound how much
    one micro-batch reads.
    """
    kind, options = connector(spark, "source", name)
    reader = spark.readStream.options(**options)
    if kind is None:
        return reader.schema(TABLES[name]).parquet(table_path(data_dir, name))
    if kind in FILE_FORMATS:
        reader = reader.schema(TABLES[name])
    return reader.format(kind).load().select(*(F.col(f.name).cast(f.dataType) for f in TABLES[name]))
