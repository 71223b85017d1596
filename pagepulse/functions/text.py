"""Splitting text lines into words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Only ASCII capitals are folded; other characters are separators anyway, and
# full Unicode folding could turn some of them into ASCII letters.
ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"
# A word is a maximal run of these characters; everything else separates.
NON_WORD = "[^a-z0-9_]+"


def words(line: str | Column = "line") -> Column:
    """The line's words, lower-cased, in order; empty tokens removed."""
    col = F.col(line) if isinstance(line, str) else line
    pieces = F.split(F.translate(col, ASCII_UPPER, ASCII_LOWER), NON_WORD)
    return F.filter(pieces, lambda w: F.length(w) > 0)
