"""Small tables for the payment tests, made from plain lists."""

from __future__ import annotations


def lines_df(spark, values):
    """An archive-shaped DataFrame (line_id, archive_month, value) from JSON texts."""
    rows = [(i + 1, "2020_01", v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "line_id bigint, archive_month string, value string")


def edges_df(spark, pairs, category="food"):
    """Labelled directed edges (category, from_id, to_id, seq) with seq = position."""
    rows = [(category, a, b, i) for i, (a, b) in enumerate(pairs)]
    return spark.createDataFrame(rows, "category string, from_id bigint, to_id bigint, seq bigint")
