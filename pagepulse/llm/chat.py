"""Chat transcripts from logged conversation snapshots.

A chat service logs a conversation again after each turn, so the log holds
many conversations that are only the beginning of a longer one. They are found
by hashes of turn prefixes, dropped, and the rest rendered as training text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"


def prefix_hashes(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Each turn with its place in the conversation and a hash of all turns up to it.

    Turns go by ``turn``, then role and text; repeated rows count once. The
    hash joins those of (place, role, text) bit by bit, so it runs along the
    conversation without holding it. A null role or text counts as empty.
    Rows without a conversation id are left out.
    """
    rows = turns.select(F.col(id_col).alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.where(F.col("conv_id").isNotNull()).distinct()
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("place", F.row_number().over(order))
    return rows.select(
        "conv_id", "place", "role", "text",
        F.bit_xor(F.xxhash64("place", "role", "text")).over(so_far).alias("hash_a"),
        F.bit_xor(F.xxhash64("text", "place", "role")).over(so_far).alias("hash_b"),
        F.lead("place").over(order).isNull().alias("is_last"))


def maximal_conversations(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Conversations that no longer one begins with: ``conv_id``, ``n_turns``, ``n_copies``.

    Of equal conversations the one with the smallest id stays, and ``n_copies``
    counts them all.
    """
    rows = prefix_hashes(turns, id_col)
    key = ["place", "hash_a", "hash_b"]
    whole = rows.where("is_last").groupBy(*key).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
    begun = rows.where(~F.col("is_last")).select(*key).distinct()
    return whole.join(begun, key, "left_anti").select(
        "conv_id", F.col("place").cast("long").alias("n_turns"), "n_copies")


def _unmarked(text: Column) -> Column:
    """Text in which turn marks are broken up, so that no text can open or close a turn."""
    return F.replace(text, F.lit("<|im_"), F.lit("<| im_"))


def format_conversations(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One training text per maximal conversation, its turns in order between turn marks.

    Returns ``conv_id``, ``n_turns``, ``n_copies`` and ``text``; an empty table
    gives an empty result.
    """
    line = F.concat(F.lit(TURN_START), _unmarked(F.col("role")), F.lit("\n"),
                    _unmarked(F.col("text")), F.lit(TURN_END + "\n"))
    kept = maximal_conversations(turns, id_col)
    return (prefix_hashes(turns, id_col).join(kept, "conv_id").groupBy("conv_id", "n_turns", "n_copies")
            .agg(F.sort_array(F.collect_list(F.struct("place", line.alias("line")))).alias("lines"))
            .select("conv_id", "n_turns", "n_copies", F.array_join("lines.line", "").alias("text")))
