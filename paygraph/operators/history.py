"""Histories: each payment in its latest version, and every version of each user's profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.planning import staged
from ..schemas import PROFILE_ATTRIBUTES
from . import payments as pm
from .profiles import party_rows

NO_PAYMENT_ID = "no_payment_id"
PAYMENT_FIELDS = ("from_id", "to_id", "message", "created_time", "updated_time", "is_business")


def judge_copies(archive: DataFrame, feed: DataFrame) -> DataFrame:
    """Every archived line and feed message with its fields and reject reason.

    ``live`` tells feed messages from archived lines, and ``position`` is the
    feed offset or line id.  A valid record without a payment id is rejected too.
    """
    def source(lines: DataFrame, position: str, live: bool) -> DataFrame:
        return lines.select(F.lit(live).alias("live"), F.col(position).alias("position"), "value")

    records = source(archive, "line_id", False).unionByName(source(feed, "feed_offset", True))
    judged = pm.judge_payments(records, more_times=("updated_time",))
    reason = F.when(F.col("reject_reason").isNull() & F.col("payment_id").isNull(), NO_PAYMENT_ID).otherwise(F.col("reject_reason"))
    return judged.select("live", "position", "value", "payment_id", *PAYMENT_FIELDS, reason.alias("reject_reason"))


def latest_payments(copies: DataFrame) -> DataFrame:
    """One row per payment id: the fields of its latest copy, and the number of copies.

    The greatest ``updated_time`` is the latest (NULL lowest); of equal times a
    feed message wins over an archived line, then the larger position.
    """
    latest = F.max_by(F.struct(*PAYMENT_FIELDS), F.struct("updated_time", "live", "position"))
    kept = copies.where(F.col("reject_reason").isNull()).groupBy("payment_id").agg(latest.alias("p"), F.count(F.lit(1)).alias("copies"))
    return kept.select("payment_id", "p.*", "copies")


def profile_history(payments: DataFrame) -> DataFrame:
    """Every version of each user's names and picture, with the period in which it was current.

    An empty or missing field keeps the user's last known value.  A user may
    take part in a large share of all payments, so appearances are ordered
    within each user and day only.  What a day ends with is one small row, and
    these rows carry values and version numbers from day to day.
    """
    order = ("created_time", "payment_id", "line_id")
    rows = party_rows(payments.where(F.col("created_time").isNotNull()), order)
    known = [F.nullif(F.col(a), F.lit("")).alias(a) for a in PROFILE_ATTRIBUTES]
    # The payer comes before the payee of the same payment.
    rows = rows.select("id", *order, (-F.col("side_rank")).alias("side"), F.date_trunc("day", "created_time").alias("day"), *known)
    rows = staged(rows, "appearances")

    position = F.struct(*order, "side")
    last = [F.max_by(a, F.when(F.col(a).isNotNull(), position)).alias(a) for a in PROFILE_ATTRIBUTES]
    earlier_days = Window.partitionBy("id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy("id", "day").agg(*last)
    before = days.select(
        "id", "day", F.count(F.lit(1)).over(earlier_days).alias("days_before"),
        *[F.last(a, ignorenulls=True).over(earlier_days).alias(f"{a}_before") for a in PROFILE_ATTRIBUTES],
    )

    in_day = Window.partitionBy("id", "day").orderBy(*order, "side")
    so_far = in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = rows.join(before, ["id", "day"]).select(
        "id", "day", *order, "side", "days_before",
        F.struct(*[F.coalesce(F.last(a, ignorenulls=True).over(so_far), f"{a}_before").alias(a) for a in PROFILE_ATTRIBUTES]).alias("now"),
        F.struct(*[F.col(f"{a}_before").alias(a) for a in PROFILE_ATTRIBUTES]).alias("day_start"),
    )
    previous = F.coalesce(F.lag("now").over(in_day), "day_start")
    first_ever = (F.col("days_before") == 0) & (F.row_number().over(in_day) == 1)
    changes = filled.withColumn("new", (first_ever | ~F.col("now").eqNullSafe(previous)).cast("int"))
    runs = changes.withColumn("run", F.sum("new").over(so_far)).groupBy("id", "day", "run").agg(
        F.any_value("now").alias("now"), F.min("created_time").alias("valid_from"), F.count(F.lit(1)).alias("appearances"), F.max("new").alias("new")
    )
    # The first run of a day may go on with the version that the day before ended with.
    version = F.sum("new").over(Window.partitionBy("id").orderBy("day", "run").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    versions = runs.withColumn("version", version.cast("int")).groupBy("id", "version").agg(
        F.any_value("now").alias("now"), F.min("valid_from").alias("valid_from"), F.sum("appearances").alias("appearances")
    )
    valid_to = F.lead("valid_from").over(Window.partitionBy("id").orderBy("version"))
    return versions.select("id", "version", "now.*", "valid_from", valid_to.alias("valid_to"), "appearances")
