"""The corpus operators applied to the tables of a folder.

Each job takes (spark, data_dir) and returns one DataFrame over the whole
table: ``documents``, ``benchmark``, ``labels``, ``conversations`` or
``embeddings``, each ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.llm import bpe, chat, decontamination, jaccard_join, language_model, licences
from pagepulse.llm import lexical_search, line_dedup, passage_dedup, perplexity, toxicity, vector_join
from pagepulse.session import prepare_checkpoints

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
TOXICITY_FOLDS = 5
LANGUAGE_FOLDS = 10


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    prepare_checkpoints(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(id_col: str, folds: int) -> Column:
    """Whether a row belongs to the fold that models never learn from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == 0, F.lit(False))


def vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """The byte-level vocabulary of a tokenizer folder, by default that named by TOKENIZER_DIR."""
    return bpe.load_vocabulary(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE))


def toxicity_model(documents: DataFrame, labels: DataFrame) -> toxicity.Network:
    """A network fitted to a sample of the labelled documents outside the held-out fold."""
    known = documents.where(~held_out("doc_id", TOXICITY_FOLDS))
    return toxicity.fit(toxicity.sample_labelled(known, labels))


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 likelihood of each document under a language model of all documents but a tenth."""
    documents = table(spark, data_dir, "documents").select(
        "doc_id", "text", held_out("doc_id", LANGUAGE_FOLDS).alias("held_out"))
    return language_model.score_texts(documents, F.col("held_out")).drop("text")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that several documents share."""
    return passage_dedup.repeated_passages(table(spark, data_dir, "documents"))


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named in documents, with the notice and its likeness to the template."""
    return licences.find_licences(table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of five-word shingles are at least 80 % alike."""
    return jaccard_join.near_duplicates(table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that each document is toxic, from a network trained on labelled documents."""
    documents = table(spark, data_dir, "documents")
    model = toxicity_model(documents, table(spark, data_dir, "labels"))
    return (documents.select("doc_id", held_out("doc_id", TOXICITY_FOLDS).alias("held_out"),
                             toxicity.score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")))


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of each document, and digests of its token ids and of the bytes they decode to."""
    known = vocabulary(tokenizer_dir)
    return (table(spark, data_dir, "documents")
            .select("doc_id", bpe.encode(F.col("text"), known).alias("ids"))
            .select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                    F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
                    F.sha2(bpe.decode(F.col("ids"), known), 256).alias("decoded_sha256")))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without later copies of line runs that hold 50 words or more."""
    return line_dedup.delete_repeated_lines(table(spark, data_dir, "documents")).select(
        "doc_id", "deleted_lines", "text")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document belongs to benchmark items, and to which."""
    items = decontamination.collect_items(table(spark, data_dir, "benchmark"))
    found = F.col("found")
    return (table(spark, data_dir, "documents")
            .select("doc_id", decontamination.find_items(F.col("text"), items).alias("found"))
            .select("doc_id", "found.n_words", decontamination.hit_words(found).alias("n_hit"),
                    F.size("found.items").cast("long").alias("n_items"),
                    F.sha2(F.array_join("found.items", ",").cast("binary"), 256).alias("items_sha256"),
                    decontamination.is_contaminated(found).alias("contaminated")))


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training texts of logged conversations, without snapshots of unfinished ones."""
    return chat.format_conversations(table(spark, data_dir, "conversations"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings linked by cosines of at least 0.9."""
    return vector_join.near_vectors(table(spark, data_dir, "embeddings"))


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the base rules and lie in their language's band of perplexity."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return perplexity.rate_texts(documents).drop("text", "lang")


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by its words."""
    documents = table(spark, data_dir, "documents")
    items = table(spark, data_dir, "benchmark").select("item_id", "text").distinct()
    totals = lexical_search.count_terms(documents)
    return lexical_search.search(lexical_search.build_index(documents, totals), items, totals)
