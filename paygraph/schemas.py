"""Declared, all-nullable schemas of the tables the jobs read and write."""

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


ARCHIVE = _schema(("line_id", LongType()), ("archive_month", StringType()), ("value", StringType()))

FEED = _schema(
    ("feed_offset", LongType()),
    ("feed_partition", IntegerType()),
    ("arrival_time", TimestampType()),
    ("value", StringType()),
)

BUS_FEED = _schema(
    ("feed_offset", LongType()),
    ("feed_partition", IntegerType()),
    ("bus_offset", LongType()),
    ("arrival_time", TimestampType()),
    ("value", StringType()),
)

NEIGHBOR_COLUMNS = (
    "food_neighbors",
    "drinks_neighbors",
    "transportation_neighbors",
    "bills_neighbors",
    "uncategorized_neighbors",
)

PROFILE_ATTRIBUTES = ("username", "firstname", "lastname", "picture")

STORED_PROFILES = _schema(
    ("id", LongType()),
    *[(c, StringType()) for c in PROFILE_ATTRIBUTES],
    ("num_transactions", LongType()),
    *[(c, ArrayType(LongType(), True)) for c in NEIGHBOR_COLUMNS],
    ("updated_at", TimestampType()),
)

PROFILE_LOOKUPS = _schema(("request_id", LongType()), ("user_id", LongType()), ("requested_at", TimestampType()))

METRIC_HISTORY = _schema(
    ("record_id", LongType()),
    ("metric", StringType()),
    ("category", StringType()),
    ("value", DoubleType()),
    ("batch_id", LongType()),
    ("written_at", TimestampType()),
)

LABEL_KEYWORDS = _schema(("keyword_id", IntegerType()), ("category", StringType()), ("keyword", StringType()))

EMOJI_ALIASES = _schema(("emoji", StringType()), ("alias", StringType()))

WORD_BLOCKLIST = _schema(("word", StringType()))

SEED_WORD_COUNTS = _schema(("word", StringType()), ("n", LongType()))

BY_TABLE = {
    "payment_archive": ARCHIVE,
    "payment_feed": FEED,
    "stored_profiles": STORED_PROFILES,
    "profile_lookups": PROFILE_LOOKUPS,
    "metric_history": METRIC_HISTORY,
    "label_keywords": LABEL_KEYWORDS,
    "emoji_aliases": EMOJI_ALIASES,
    "word_blocklist": WORD_BLOCKLIST,
    "seed_word_counts": SEED_WORD_COUNTS,
}

# Columns of the flattened payment produced by parse_payments.
PAYMENT_COLUMNS = (
    "line_id",
    "payment_id",
    "from_id",
    "from_firstname",
    "from_lastname",
    "from_username",
    "from_picture",
    "to_id",
    "to_firstname",
    "to_lastname",
    "to_username",
    "to_picture",
    "message",
    "created_time",
    "is_business",
)
