"""Word counts of payment messages, with an optional blocklist."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import text as tx


def word_counts(messages: DataFrame, column: str = "message", keep=()) -> DataFrame:
    """(word, n): split on single spaces, case and empty tokens kept."""
    words = messages.select(*keep, F.explode(tx.words(F.col(column))).alias("word"))
    return words.groupBy(*keep, "word").agg(F.count(F.lit(1)).alias("n"))


def remove_blocked(counts: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Counts whose word is not exactly a blocklisted word.

    Spark broadcasts the blocklist when its statistics show it is small (a
    fixed table of a few dozen words) and otherwise shuffles both sides.
    """
    return counts.join(blocklist.select("word"), "word", "left_anti")


def blocked_total(counts: DataFrame, blocklist: DataFrame) -> DataFrame:
    """(dropped_total): occurrences of blocklisted words; 0 when none."""
    hits = counts.join(blocklist.select("word"), "word", "left_semi")
    return hits.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("dropped_total"))
