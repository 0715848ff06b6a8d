"""Counts, shares and metric-table maintenance.

Every aggregate here has a map-side partial step, so a
hot key (one category, one month) costs one partial row per task rather than
a skewed shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import CATEGORIES, UNCATEGORIZED


def category_counts(edges: DataFrame) -> DataFrame:
    """Labelled payments per category: (category, n); repeats count again."""
    return edges.groupBy("category").agg(F.count(F.lit(1)).alias("n"))


def label_coverage(categorized: DataFrame) -> DataFrame:
    """(labelled, missed, coverage) over rows with a ``categories`` column."""
    missed = F.array_contains("categories", UNCATEGORIZED)
    return label_coverage_of(categorized.select((~missed).alias("_labelled")))


def label_coverage_of(flags: DataFrame) -> DataFrame:
    """Coverage from a boolean ``_labelled`` column; NULL coverage with no rows."""
    agg = flags.agg(
        F.count_if(F.col("_labelled")).alias("labelled"),
        F.count_if(~F.col("_labelled")).alias("missed"),
    )
    total = F.col("labelled") + F.col("missed")
    return agg.select(
        F.col("labelled").cast("bigint").alias("labelled"),
        F.col("missed").cast("bigint").alias("missed"),
        F.try_divide(F.col("labelled").cast("double"), total.cast("double")).alias("coverage"),
    )


def category_ratios(counts: DataFrame, coverage: DataFrame) -> DataFrame:
    """(category, n, est_total, ratio): est_total = sum(n) / coverage, ratio = n / est_total.

    A payment with two labels counts in both, so the ratios sum to the
    coverage rather than to 1.  Zero coverage or a zero sum gives NULLs.
    """
    counts = counts.where(F.col("category").isin(*CATEGORIES) & (F.col("n") > 0))
    # Both totals are one-row scalar subqueries.
    total = counts.agg(F.sum("n")).scalar()
    cover = coverage.select("coverage").scalar()
    est_total = F.when((total > 0) & (cover > 0), total.cast("double") / cover)
    out = counts.select("category", F.col("n").cast("bigint").alias("n"), est_total.alias("est_total"))
    return out.withColumn("ratio", F.try_divide(F.col("n").cast("double"), F.col("est_total")))


def weekly_category_shares(categorized: DataFrame) -> DataFrame:
    """(week, category, n, share): payments per category and ISO week of ``created_time``, in UTC.

    ``share`` is the ratio of ``category_ratios`` for that week alone, so a
    week's shares sum to its label coverage.  Every week with a payment has a
    row for each category.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("created_time") / 86400).cast("int"))
    week = F.format_string("%04d-W%02d", F.date_part(F.lit("YEAROFWEEK"), day), F.weekofyear(day))
    weeks = categorized.where(F.col("created_time").isNotNull()).groupBy(week.alias("week")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_if(~F.array_contains("categories", UNCATEGORIZED)).alias("labelled"),
        *[F.count_if(F.array_contains("categories", c)).alias(c) for c in CATEGORIES],
    )
    total = sum((F.col(c) for c in CATEGORIES), F.lit(0)).cast("double")
    share = lambda c: F.coalesce(F.try_divide(F.col(c), total) * F.col("labelled") / F.col("payments"), F.lit(0.0))
    rows = [F.struct(F.lit(c).alias("category"), F.col(c).alias("n"), share(c).alias("share")) for c in CATEGORIES]
    return weeks.select("week", F.inline(F.array(*rows)))


def monthly_category_counts(edges: DataFrame) -> DataFrame:
    """(month, category, n) with ``month`` the UTC created month of each edge."""
    dated = edges.where(F.col("month").isNotNull())
    return dated.groupBy("month", "category").agg(F.count(F.lit(1)).alias("n"))


def category_edge_lists(edges: DataFrame, buckets: int = 16) -> DataFrame:
    """Directed edges gathered into sorted lists per category and payer bucket."""
    bucket = F.pmod(F.col("from_id"), F.lit(buckets)).cast("int")
    grouped = edges.groupBy("category", bucket.alias("bucket")).agg(
        F.sort_array(F.collect_list(F.struct("from_id", "to_id"))).alias("edges")
    )
    return grouped


def category_edge_chunks(edges: DataFrame, most: int = 5_000) -> DataFrame:
    """Directed edges in lists of about ``most`` per category, however many there are and whoever paid: (category, bucket, edges)."""
    sizes = edges.groupBy("category").agg(F.ceil(F.count(F.lit(1)) / most).alias("_chunks"))
    chunk = F.pmod(F.xxhash64("from_id", "to_id", "seq"), F.col("_chunks")).alias("bucket")
    dealt = edges.join(F.broadcast(sizes), "category")  # one row per category
    return dealt.groupBy("category", chunk).agg(F.sort_array(F.collect_list(F.struct("from_id", "to_id"))).alias("edges"))


def edge_weights(edges: DataFrame) -> DataFrame:
    """Payments between each unordered pair per category, with direction counts."""
    u = F.least("from_id", "to_id")
    forward = F.col("from_id") <= F.col("to_id")
    return edges.groupBy("category", u.alias("u"), F.greatest("from_id", "to_id").alias("v")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_if(forward).cast("bigint").alias("forward"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )


def pair_reciprocity(edges: DataFrame) -> DataFrame:
    """(category, pairs, reciprocal_pairs, reciprocity) over pairs of distinct users.

    A pair is reciprocal when payments went both ways in that category.
    Built on the pair weights, so the edges are aggregated once per pair
    (with a map-side partial step) before the per-category totals.
    """
    weights = edge_weights(edges).where(F.col("u") != F.col("v"))
    both_ways = (F.col("forward") > 0) & (F.col("payments") > F.col("forward"))
    out = weights.groupBy("category").agg(
        F.count(F.lit(1)).alias("pairs"), F.count_if(both_ways).cast("bigint").alias("reciprocal_pairs")
    )
    return out.withColumn("reciprocity", F.col("reciprocal_pairs").cast("double") / F.col("pairs").cast("double"))


def repeat_edge_share(edges: DataFrame, graph: DataFrame) -> DataFrame:
    """(category, payments, pairs, repeat_share = 1 - pairs / payments)."""
    payments = category_counts(edges).withColumnRenamed("n", "payments")
    pairs = graph.groupBy("category").agg(F.count(F.lit(1)).alias("pairs"))
    out = payments.join(pairs, "category", "left").select(
        "category", "payments", F.coalesce("pairs", F.lit(0)).cast("bigint").alias("pairs")
    )
    share = F.lit(1.0) - F.col("pairs").cast("double") / F.col("payments").cast("double")
    return out.where(F.col("payments") > 0).withColumn("repeat_share", share)


def validation_summary(judged: DataFrame) -> DataFrame:
    """(archive_month, outcome, n): reject reason, or 'business' / 'ok'."""
    outcome = F.coalesce(
        F.col("reject_reason"), F.when(F.col("is_business"), F.lit("business")).otherwise(F.lit("ok"))
    )
    return judged.groupBy("archive_month", outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("n"))


def latest_metrics(history: DataFrame) -> DataFrame:
    """Latest value per (metric, category): largest batch_id, then written_at, then record_id.

    NULL values are failed writes and are ignored; a NULL category is a key
    of its own.  ``max_by`` over a struct is a bounded-state aggregate, so no
    group is ever collected.
    """
    ok = history.where(F.col("value").isNotNull())
    order = F.struct("batch_id", "written_at", "record_id")
    latest = ok.groupBy("metric", "category").agg(F.max_by(F.struct("value", "batch_id"), order).alias("_m"))
    return latest.select("metric", "category", "_m.value", "_m.batch_id")


def latest_by_batch(history: DataFrame) -> DataFrame:
    """``latest_metrics`` of each batch by itself; a batch in which every write failed keeps one row without a value."""
    order = F.struct(F.col("value").isNotNull(), "written_at", "record_id")
    return history.groupBy("metric", "category", "batch_id").agg(F.max_by("value", order).alias("value"))


def keep_latest(rows: DataFrame) -> DataFrame:
    """One row per (metric, category): the one with the largest batch_id.

    Used to merge new metric rows into a metric snapshot; NULL values are
    dropped as failed writes, and a NULL category is a key of its own.
    """
    ok = rows.where(F.col("value").isNotNull())
    latest = ok.groupBy("metric", "category").agg(F.max_by(F.struct("value", "batch_id"), F.col("batch_id")).alias("_m"))
    return latest.select("metric", "category", "_m.value", "_m.batch_id")


def metric_rows(df: DataFrame, metric: str, value_col: str, batch_id: int, category_col: str | None = "category"):
    """Shape a result as metric-table rows (metric, category, value, batch_id)."""
    category = F.col(category_col) if category_col else F.lit(None).cast("string")
    return df.select(
        F.lit(metric).alias("metric"),
        category.alias("category"),
        F.col(value_col).cast("double").alias("value"),
        F.lit(batch_id).cast("bigint").alias("batch_id"),
    )
