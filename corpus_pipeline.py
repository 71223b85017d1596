"""From raw documents to training tokens, in stages that each write a table.

    run(spark, data_dir)

removes toxic documents, repeated lines, near duplicates and documents with
benchmark text, then encodes the rest. A stage takes (spark, docs, data_dir)
and returns a DataFrame; its result is written as Parquet and read again by the
next one, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.llm import bpe, decontamination, jaccard_join, jobs, line_dedup, toxicity
from pagepulse.session import state_root


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity network lets pass."""
    model = jobs.toxicity_model(docs, jobs.table(spark, data_dir, "labels"))
    return toxicity.drop_toxic(docs, model)


def delete_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without later copies of repeated line runs, and without those of which nothing is left."""
    jobs.prepare_checkpoints(spark)
    cut = line_dedup.delete_repeated_lines(docs).where(
        (F.col("deleted_lines") == 0) | F.col("text").rlike(r"[^ \t-\r]"))
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    jobs.prepare_checkpoints(spark)
    return jaccard_join.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a substantial share of benchmark text."""
    return decontamination.decontaminate(docs, jobs.table(spark, data_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their token ids, and whether these decode to the text's bytes."""
    known = jobs.vocabulary()
    encoded = docs.withColumn("token_ids", bpe.encode(F.col("text"), known))
    same = bpe.decode(F.col("token_ids"), known) == F.coalesce("text", F.lit("")).cast("binary")
    return encoded.withColumns({"n_tokens": F.size("token_ids"), "decodes": same})


STAGES = [
    ("toxicity", drop_toxic),
    ("line deduplication", delete_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the last one's table.

    Tables go to a new folder under the session's shared checkpoint folder.
    """
    docs = jobs.table(spark, data_dir, "documents")
    folder = f"{state_root(spark)}/corpus/{uuid.uuid4().hex}"
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '_')}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
