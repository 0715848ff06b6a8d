"""Column expressions that read payment records out of JSON text.

Each line is parsed once into a VARIANT.  Unlike ``from_json`` this parse is
strict (truncated text, single quotes or NaN are rejected) and it keeps the
difference between a key that is absent (SQL NULL from ``try_variant_get``) and
a key that holds JSON null (a variant null), which the validation rules need.
All expressions are JVM built-ins and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Keys every party of a valid payment must carry.
USER_KEYS = ("id", "username", "firstname", "lastname", "picture", "is_business")

ACTOR_PATH = "$.actor"
TARGET_PATH = "$.transactions[0].target"

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
# ``\A`` and ``\z`` anchor at the very ends: ``$`` would also accept a final newline.
_TIME_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
_ID_TEXT = r"\A-?[0-9]+\z"


def parse(value: Column) -> Column:
    """The record as a VARIANT to be read with ``field``, or NULL when the text is no JSON at all.

    The parser stops after the first value, so the text is read as the first
    element of an array that ends with a hash of the text: only a text that is
    one whole value leaves the hash in second place, which ``is_json_object``
    checks.  Of repeated keys in an object the last counts.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return F.try_parse_json(F.concat(F.lit("["), value, F.lit(","), F.xxhash64(value).cast("string"), F.lit("]")))


def is_json_object(value: Column, parsed: Column) -> Column:
    """True when the text is exactly one valid JSON object (never NULL)."""
    whole = F.try_variant_get(parsed, "$[1]", "bigint") == F.xxhash64(value)
    return F.coalesce(whole & value.rlike(r"^\s*\{"), F.lit(False))


def field(parsed: Column, path: str) -> Column:
    """What a record from ``parse`` has at ``path``: SQL NULL if absent, variant null if JSON null."""
    return node(parsed, path.replace("$", "$[0]", 1))


def node(parsed: Column, path: str) -> Column:
    """Sub-document at ``path``: SQL NULL if absent, variant null if JSON null."""
    return F.try_variant_get(parsed, path, "variant")


def text(v: Column) -> Column:
    """A variant read as text: strings as themselves, numbers as their digits,
    objects and arrays as JSON, JSON null as NULL."""
    return F.try_variant_get(v, "$", "string")


def id_text(v: Column) -> Column:
    """An id as text: a JSON string, or the digits of a JSON integer; NULL for JSON null and the text of no other type."""
    return F.when(F.schema_of_variant(v).isin("STRING", *_INTEGER_TYPES), text(v))


def is_string(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v) == F.lit("STRING"), F.lit(False))


def integer(v: Column) -> Column:
    """A JSON integer number as bigint; NULL for anything else."""
    return F.when(F.schema_of_variant(v).isin(*_INTEGER_TYPES), F.try_variant_get(v, "$", "bigint"))


def flag(v: Column) -> Column:
    """True only for the JSON boolean true; NULL, absence and other types are false."""
    is_bool = F.schema_of_variant(v) == F.lit("BOOLEAN")
    return F.coalesce(is_bool & F.try_variant_get(v, "$", "boolean"), F.lit(False))


def id_text_ok(id_text: Column) -> Column:
    """Optional minus sign and digits, within the signed 64-bit range."""
    return F.coalesce(id_text.rlike(_ID_TEXT) & id_text.try_cast("bigint").isNotNull(), F.lit(False))


def id_value(id_text: Column) -> Column:
    return F.when(id_text_ok(id_text), id_text.try_cast("bigint"))


def utc_time(time_text: Column) -> Column:
    """'YYYY-MM-DDTHH:MM:SSZ' read as a UTC instant, NULL for any other form.

    The zone comes from the text, so the result does not depend on the session
    time zone.
    """
    return F.when(
        time_text.rlike(_TIME_TEXT),
        F.try_to_timestamp(time_text, F.lit("yyyy-MM-dd'T'HH:mm:ssX")),
    )


def utc_month(time_text: Column) -> Column:
    """'YYYY-MM' of a valid UTC time text; NULL when the time is invalid."""
    return F.when(utc_time(time_text).isNotNull(), F.substring(time_text, 1, 7))
