"""Small documents for the operators' tests, as rows of the documents table."""

from __future__ import annotations

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def documents(spark, texts, first=0):
    """Rows like those of the documents table, numbered from ``first``."""
    return spark.createDataFrame([(first + i, t, None, "s", 0) for i, t in enumerate(texts)], SCHEMA).repartition(3)
