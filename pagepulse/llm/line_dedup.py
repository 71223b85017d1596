"""Removal of repeated runs of lines across documents.

Suffixes of the corpus's line sequences that begin with the same lines lie in
one interval of its suffix array. Prefix doubling names them without sorting:
equal runs of 1, 2, 4, ... lines get equal names, each name made of two of half
the length, and the names of a few such runs name a run of any length. Here
each line names the shortest run from it, and the shortest run up to it, that
holds enough words. Documents meet by these names; all occurrences of a run but
the first are deleted. Together these runs cover every maximal repeated run
that holds enough words, and nothing else.

All steps are column expressions, aggregations and joins.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MIN_WORDS = 50


def _joined(names: Column, place: Column, size: int) -> Column:
    """A run's name from those of its halves; null where the text ends before."""
    return F.xxhash64(names[place], names[place + size])


def _named_runs(lines: DataFrame, min_words: int) -> DataFrame:
    """For each line the shortest runs with enough words that begin and that end there, with their names."""
    levels = max(min_words - 1, 1).bit_length()  # each line counts as a word at least
    frame = (lines.withColumn("_name0", F.transform("_lines", lambda line: F.xxhash64(line)))
             .withColumn("_words0", F.transform("_lines", lambda line: F.greatest(
                 F.regexp_count(line, F.lit(r"[^ \t-\r]+")), F.lit(1)))))
    for level in range(1, levels):
        half = 1 << (level - 1)
        name, words = F.col(f"_name{level - 1}"), F.col(f"_words{level - 1}")
        starts = F.when(F.size("_lines") >= 2 * half, F.sequence(F.lit(0), F.size("_lines") - 2 * half)).otherwise(
            F.array().cast("array<int>"))
        frame = (frame.withColumn(f"_name{level}", F.transform(starts, lambda i: _joined(name, i, half)))
                 .withColumn(f"_words{level}", F.transform(starts, lambda i: words[i] + words[i + half])))

    def shortest(line: Column, forward: bool) -> Column:
        """Take ever shorter runs while words are still missing, then one more line."""
        run = F.struct(F.lit(0).alias("n"), F.lit(0).alias("words"), F.lit(int(forward)).cast("long").alias("name"))

        def extended(run: Column, level: int, last: bool) -> Column:
            at = line + run["n"] if forward else line - run["n"] - (1 << level) + 1
            inside = (at >= 0) & (at < F.size(f"_words{level}"))
            words = F.when(inside, F.get(F.col(f"_words{level}"), at))
            longer = F.struct((run["n"] + (1 << level)).alias("n"), (run["words"] + words).alias("words"),
                              F.xxhash64(run["name"], F.get(F.col(f"_name{level}"), at)).alias("name"))
            return F.when(inside if last else inside & (run["words"] + words < min_words), longer).otherwise(run)

        # A step is a transform of one element, which computes its result once.
        steps = F.array(run)
        for level in range(levels - 1, -1, -1):
            steps = F.transform(steps, partial_step(extended, level, False))
        return F.transform(steps, partial_step(extended, 0, True))[0]

    def both(line: Column) -> Column:
        forward, backward = shortest(line, True), shortest(line, False)
        return F.concat(
            F.transform(F.array(forward), lambda run: F.struct(line.alias("first"), run.alias("run"))),
            F.transform(F.array(backward), lambda run: F.struct((line - run["n"] + 1).alias("first"), run.alias("run"))))

    return frame.select("_run_id", "_run_text", F.explode(F.flatten(
        F.transform(F.sequence(F.lit(0), F.size("_lines") - 1), both))).alias("at")).select(
        "_run_id", "_run_text", "at.first", (F.col("at.first") + F.col("at.run.n")).alias("end"),
        F.col("at.run.words").alias("words"), F.col("at.run.name").alias("name")).where(F.col("words") >= min_words)


def partial_step(step: Callable[[Column, int, bool], Column], level: int, last: bool) -> Callable[[Column], Column]:
    return lambda run: step(run, level, last)


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   min_words: int = MIN_WORDS) -> DataFrame:
    """Lines to delete, as ranges (first, end) in ``cuts``, by id and hash of the text."""
    runs = _named_runs(docs.where(F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("_run_id"), F.xxhash64(text_col).alias("_run_text"),
        F.split(text_col, "\n").alias("_lines")), min_words)
    key, place = ["name", "words"], F.struct("_run_id", "_run_text", "first")
    origins = runs.groupBy(*key).agg(F.min(place).alias("origin"), F.count("*").alias("n")).where("n > 1")
    later = runs.join(origins, key).where(~place.eqNullSafe(F.col("origin")))
    doc = Window.partitionBy("_run_id", "_run_text").orderBy("first", "end")
    before = F.max("end").over(doc.rowsBetween(Window.unboundedPreceding, -1))
    return (later.select("_run_id", "_run_text", "first", "end")
            .withColumn("begins", F.coalesce(F.col("first") > before, F.lit(True)).cast("int"))
            .withColumn("part", F.sum("begins").over(doc))
            .groupBy("_run_id", "_run_text", "part").agg(F.min("first").alias("first"), F.max("end").alias("end"))
            .groupBy("_run_id", "_run_text").agg(F.collect_list(F.struct("first", "end")).alias("_run_cuts")))


def delete_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          min_words: int = MIN_WORDS) -> DataFrame:
    """Documents with later copies of repeated line runs deleted from their text.

    A run is a sequence of whole lines with at least ``min_words`` words, where
    a blank line counts as one. Its first occurrence, by id and line, stays.
    Returns all columns and ``deleted_lines``, which replaces any of that name; a
    text that is all copied becomes empty, null stays null. Rows alike in id and
    text count as one document, so they don't delete each other's lines.
    """
    cuts = repeated_lines(docs, id_col, text_col, min_words)
    keyed = docs.select(F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("doc"),
                        F.col(id_col).alias("_doc_id"), F.xxhash64(text_col).alias("_doc_text"))
    joined = keyed.join(cuts, F.col("_doc_id").eqNullSafe(F.col("_run_id"))
                        & (F.col("_doc_text") == F.col("_run_text")), "left")
    columns = {name: F.col(f"doc.`{name}`") for name in docs.columns}
    inside = lambda i: F.exists("_run_cuts", lambda cut: (i >= cut["first"]) & (i < cut["end"]))
    kept = F.array_join(F.filter(F.split(columns[text_col], "\n"), lambda _, i: ~inside(i)), "\n")
    deleted = F.aggregate("_run_cuts", F.lit(0), lambda n, cut: n + cut["end"] - cut["first"])
    columns |= {text_col: F.when(F.col("_run_cuts").isNull(), columns[text_col]).otherwise(kept),
                "deleted_lines": F.coalesce(deleted, F.lit(0))}
    return joined.select(*(column.alias(name) for name, column in columns.items()))
