"""Word counting over a stream of text lines.

Lines are lower-cased and split into words; a redelivered line (same
offset) counts once, equal lines under different offsets count separately.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.functions.text import words
from pagepulse.operators.running import running_aggregate
from pagepulse.sources.tables import read_table


def tokens(lines: DataFrame) -> DataFrame:
    """One row per word occurrence: the line's offset, 1-based position, word.

    ``lines`` must hold each offset once.
    """
    return (lines.select("offset", F.posexplode(words("line")).alias("_pos", "word"))
            .select("offset", (F.col("_pos") + 1).cast("int").alias("position"), "word"))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Each line once: rows sharing an offset are redeliveries of one line."""
    return lines.select("offset", "line").distinct()


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tokens(distinct_lines(read_table(spark, data_dir, "text_lines")))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences per word; counts combine map-side, so common words are cheap."""
    return tokenize_lines(spark, data_dir).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every revision of the running counts, one per occurrence in arrival order.

    A running count per word, computed in blocks of arrival order so that a
    word as common as "the" is counted by many tasks, not one.
    """
    raw = read_table(spark, data_dir, "text_lines").select("offset")
    return (running_aggregate(tokenize_lines(spark, data_dir), values={"count": F.lit(1)},
                              agg="sum", order_by=["offset", "position"], keys=["word"],
                              bounds=raw, expansion=16)
            .select("offset", "position", "word", F.col("count").cast("long").alias("count")))


_TOKENS = """
WITH lines AS (SELECT DISTINCT ON ("offset") "offset", line FROM text_lines),
split AS (
  SELECT "offset",
         regexp_extract_all(translate(line, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                      'abcdefghijklmnopqrstuvwxyz'), '[a-z0-9_]+') AS ws
  FROM lines
),
toks AS (
  SELECT "offset", CAST(generate_subscripts(ws, 1) AS INTEGER) AS position, unnest(ws) AS word
  FROM split
)"""

TOKENIZE_LINES_SQL = _TOKENS + """
SELECT "offset", position, word FROM toks"""

WORD_COUNT_SQL = _TOKENS + """
SELECT word, count(*) AS count FROM toks GROUP BY word"""

WORD_COUNT_REVISIONS_SQL = _TOKENS + """
SELECT "offset", position, word,
       count(*) OVER (PARTITION BY word ORDER BY "offset", position
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS count
FROM toks"""
