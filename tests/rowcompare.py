"""Compare query results as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = (
    "payment_archive",
    "payment_feed",
    "stored_profiles",
    "profile_lookups",
    "metric_history",
    "label_keywords",
    "emoji_aliases",
    "word_blocklist",
    "seed_word_counts",
)


def norm(value, digits: int = 6):
    """A hashable, order-free form of one value: floats rounded, structs as tuples."""
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, digits) + 0.0
    if isinstance(value, dict):
        return tuple(norm(v, digits) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(norm(v, digits) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v, digits) for v in value)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def rows_of(rows, digits: int = 6) -> Counter:
    return Counter(tuple(norm(v, digits) for v in row) for row in rows)


def duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def diff(spark_rows, sql_rows, digits: int = 6, show: int = 5) -> str:
    """Empty when the multisets are equal, else a short description."""
    a, b = rows_of(spark_rows, digits), rows_of(sql_rows, digits)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:show]
    only_b = list((b - a).elements())[:show]
    return f"spark={sum(a.values())} sql={sum(b.values())}\n only spark: {only_a}\n only sql: {only_b}"
