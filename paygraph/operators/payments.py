"""Parse, validate and flatten payment records.

Two parsers share one JSON parse:

* the strict path (``validate_payments`` -> ``parse_payments`` ->
  ``drop_business_payments``) needs every required key of the record and of
  both parties, and quarantines everything else with a reason;
* the lenient path (``undirected_pairs``) needs only the two user ids and
  keeps business payments.

All functions take a DataFrame with a ``value`` string column (an archive
table, a feed table or a streaming DataFrame) and keep its other columns, so
the same code serves batch and streaming jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import json_fields as jf
from ..functions.planning import computed_once

MALFORMED = "malformed_json"
MISSING = "missing_field"
BAD_ID = "bad_id"
REJECT_REASONS = (MALFORMED, MISSING, BAD_ID)

_SIDES = (("from", "_actor"), ("to", "_target"))


def _missing_any() -> Column:
    required = [F.col("_message"), F.col("_created")]
    required += [F.col(f"{obj}_{key}") for _, obj in _SIDES for key in jf.USER_KEYS]
    missing = F.lit(False)
    for c in required:
        missing = missing | c.isNull()
    return missing


def judge_payments(lines: DataFrame, more_times=()) -> DataFrame:
    """Every input row with its flattened fields and ``reject_reason``.

    ``reject_reason`` is checked in order: ``malformed_json`` when the text is
    not one JSON object; ``missing_field`` when a required key is absent (a
    key holding null is present); ``bad_id`` when either id, read as text, is
    not an optional minus sign and digits within the signed 64-bit range;
    otherwise NULL.  ``more_times`` names further keys to read like ``created_time``.

    The text is parsed once; each later layer reads the layer before it and is
    pinned with ``computed_once`` so that filters on the result never copy the
    parse into their predicates.
    """
    cols = list(lines.columns)
    parsed = computed_once(lines, cols, [jf.parse(F.col("value")).alias("_v")])
    v = F.col("_v")
    top = computed_once(
        parsed,
        cols,
        [
            jf.is_json_object(F.col("value"), v).alias("_is_object"),
            jf.field(v, jf.ACTOR_PATH).alias("_actor"),
            jf.field(v, jf.TARGET_PATH).alias("_target"),
            jf.field(v, "$.message").alias("_message"),
            jf.field(v, "$.created_time").alias("_created"),
            jf.field(v, "$.payment_id").alias("_payment_id"),
            *[jf.text(jf.field(v, f"$.{key}")).alias(f"_{key}") for key in more_times],
        ],
    )
    top_cols = [*cols, "_is_object", "_message", "_created", "_payment_id", *[f"_{key}" for key in more_times]]
    users = computed_once(
        top,
        top_cols,
        [jf.node(F.col(obj), f"$.{key}").alias(f"{obj}_{key}") for _, obj in _SIDES for key in jf.USER_KEYS],
    )
    user_cols = [f"{obj}_{key}" for _, obj in _SIDES for key in jf.USER_KEYS]
    texts = computed_once(
        users,
        [*top_cols, *user_cols],
        [
            jf.id_text(F.col("_actor_id")).alias("_from_id_text"),
            jf.id_text(F.col("_target_id")).alias("_to_id_text"),
            jf.text(F.col("_created")).alias("_created_text"),
        ],
    )
    from_ok = jf.id_text_ok(F.col("_from_id_text"))
    to_ok = jf.id_text_ok(F.col("_to_id_text"))
    reason = (
        F.when(~F.col("_is_object"), F.lit(MALFORMED))
        .when(_missing_any(), F.lit(MISSING))
        .when(~(from_ok & to_ok), F.lit(BAD_ID))
    )
    fields = [
        jf.integer(F.col("_payment_id")).alias("payment_id"),
        jf.id_value(F.col("_from_id_text")).alias("from_id"),
    ]
    for side, obj in _SIDES:
        if side == "to":
            fields.append(jf.id_value(F.col("_to_id_text")).alias("to_id"))
        for key in ("firstname", "lastname", "username", "picture"):
            fields.append(jf.text(F.col(f"{obj}_{key}")).alias(f"{side}_{key}"))
    fields += [
        jf.text(F.col("_message")).alias("message"),
        jf.utc_time(F.col("_created_text")).alias("created_time"),
        jf.utc_month(F.col("_created_text")).alias("created_month"),
        (jf.flag(F.col("_actor_is_business")) | jf.flag(F.col("_target_is_business"))).alias("is_business"),
        reason.alias("reject_reason"),
        *[jf.utc_time(F.col(f"_{key}")).alias(key) for key in more_times],
    ]
    return computed_once(texts, cols, fields)


def validate_payments(lines: DataFrame) -> DataFrame:
    """One row per line with its reject reason (NULL for valid payments)."""
    return judge_payments(lines).select("line_id", "archive_month", "reject_reason")


def rejected_payments(lines: DataFrame) -> DataFrame:
    """The quarantine: rejected lines with their reason and raw text."""
    judged = judge_payments(lines)
    return judged.where(F.col("reject_reason").isNotNull()).select(
        "line_id", "archive_month", "reject_reason", "value"
    )


def _valid(judged: DataFrame) -> DataFrame:
    return judged.where(F.col("reject_reason").isNull())


PARSED_COLUMNS = (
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


def parse_payments(lines: DataFrame, keep=("line_id",)) -> DataFrame:
    """Flatten each valid line into payer and first-payee fields.

    The actor is the payer whatever ``type`` says; later targets are ignored.
    """
    return _valid(judge_payments(lines)).select(*keep, *PARSED_COLUMNS)


def drop_business(payments: DataFrame) -> DataFrame:
    """Keep payments in which neither party is a business account."""
    return payments.where(~F.col("is_business"))


def strict_payments(lines: DataFrame, keep=("line_id",), extra=()) -> DataFrame:
    """Valid personal payments: the population every strict report uses."""
    judged = judge_payments(lines)
    return drop_business(_valid(judged)).select(*keep, *PARSED_COLUMNS, *extra)


def drop_business_payments(lines: DataFrame) -> DataFrame:
    return strict_payments(lines).select("line_id", "payment_id", "from_id", "to_id", "message", "created_time")


def fill_missing_names(payments: DataFrame) -> DataFrame:
    """Names and usernames of both parties, with NULL or '' replaced by 'N/A'."""
    names = [f"{side}_{key}" for side in ("from", "to") for key in ("firstname", "lastname", "username")]
    return payments.select(
        "line_id", *[F.coalesce(F.nullif(F.col(c), F.lit("")), F.lit("N/A")).alias(c) for c in names]
    )


def undirected_pairs(lines: DataFrame, keep=("line_id",)) -> DataFrame:
    """Lenient parse: sorted id pair and message, needing only the two ids.

    Both ids are checked for NULL before ``least``/``greatest``, which would
    otherwise skip a missing id and turn the row into a self-loop.
    """
    parsed = computed_once(lines, [*keep, "value"], [jf.parse(F.col("value")).alias("_v")])
    v = F.col("_v")
    ids = computed_once(
        parsed,
        keep,
        [
        jf.is_json_object(F.col("value"), v).alias("_ok"),
        jf.id_value(jf.id_text(jf.field(v, f"{jf.ACTOR_PATH}.id"))).alias("_a"),
        jf.id_value(jf.id_text(jf.field(v, f"{jf.TARGET_PATH}.id"))).alias("_b"),
        jf.integer(jf.field(v, "$.payment_id")).alias("payment_id"),
        jf.text(jf.field(v, "$.message")).alias("message"),
        ],
    )
    ids = ids.where(F.col("_ok") & F.col("_a").isNotNull() & F.col("_b").isNotNull())
    return ids.select(
        *keep,
        "payment_id",
        F.least("_a", "_b").alias("u"),
        F.greatest("_a", "_b").alias("v"),
        "message",
    )


def sender_messages(lines: DataFrame, keep=("line_id",)) -> DataFrame:
    """Payer display name, username and message of every line with an actor object."""
    parsed = computed_once(lines, [*keep, "value"], [jf.parse(F.col("value")).alias("_v")])
    v = F.col("_v")
    out = computed_once(
        parsed,
        keep,
        [
            jf.is_json_object(F.col("value"), v).alias("_ok"),
            jf.field(v, jf.ACTOR_PATH).alias("_actor"),
            jf.integer(jf.field(v, "$.payment_id")).alias("payment_id"),
            jf.text(jf.field(v, "$.message")).alias("message"),
        ],
    )
    actor = F.col("_actor")
    out = computed_once(
        out,
        [*keep, "_ok", "payment_id", "message"],
        [
            F.coalesce(F.schema_of_variant(actor).startswith("OBJECT"), F.lit(False)).alias("_is_object"),
            jf.text(jf.node(actor, "$.name")).alias("name"),
            jf.text(jf.node(actor, "$.username")).alias("username"),
        ],
    )
    out = out.where(F.col("_ok") & F.col("_is_object"))
    return out.select(*keep, "payment_id", "name", "username", "message")


def string_messages(lines: DataFrame, keep=()) -> DataFrame:
    """The message of every line that is a JSON object whose message is a string."""
    parsed = computed_once(lines, [*keep, "value"], [jf.parse(F.col("value")).alias("_v")])
    v = F.col("_v")
    out = computed_once(
        parsed, keep, [jf.is_json_object(F.col("value"), v).alias("_ok"), jf.field(v, "$.message").alias("_m")]
    )
    out = computed_once(
        out,
        keep,
        [(F.col("_ok") & jf.is_string(F.col("_m"))).alias("_keep"), jf.text(F.col("_m")).alias("message")],
    )
    return out.where(F.col("_keep")).select(*keep, "message")


def object_messages(lines: DataFrame, keep=()) -> DataFrame:
    """The message of every line that is a JSON object; NULL when absent or not text-like."""
    parsed = computed_once(lines, [*keep, "value"], [jf.parse(F.col("value")).alias("_v")])
    v = F.col("_v")
    out = computed_once(
        parsed,
        keep,
        [jf.is_json_object(F.col("value"), v).alias("_ok"), jf.text(jf.field(v, "$.message")).alias("message")],
    )
    return out.where(F.col("_ok")).select(*keep, "message")
