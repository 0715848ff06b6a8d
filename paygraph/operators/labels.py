"""Label payments by keyword and emoji, and fan them out to category edges."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import UNCATEGORIZED
from ..functions import text as tx
from ..functions.planning import computed_once
from ..sources.tables import read_table


@dataclass(frozen=True)
class LabelRules:
    """Keyword rules as (category, keyword) and emoji names as (emoji, alias)."""

    keywords: tuple[tuple[str, str], ...]
    emoji: tuple[tuple[str, str], ...]

    @classmethod
    def from_tables(cls, keywords: DataFrame, emoji: DataFrame) -> LabelRules:
        kw = keywords.select("category", "keyword").orderBy("keyword_id").collect()
        em = emoji.select("emoji", "alias").collect()
        # Longer symbols first, so a sequence is rewritten before any symbol inside it.
        em = sorted(em, key=lambda r: (-len(r.emoji), r.emoji))
        return cls(tuple((r.category, r.keyword) for r in kw), tuple((r.emoji, r.alias) for r in em))

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> LabelRules:
        return cls.from_tables(read_table(spark, data_dir, "label_keywords"), read_table(spark, data_dir, "emoji_aliases"))


def normalize_messages(payments: DataFrame, rules: LabelRules) -> DataFrame:
    """Add ``message_norm``: emoji as '[:alias]' tokens, then lower case."""
    return computed_once(
        payments, payments.columns, [tx.normalized(F.col("message"), rules.emoji).alias("message_norm")]
    )


def categorize_payments(payments: DataFrame, rules: LabelRules) -> DataFrame:
    """Add ``categories``: every category with a keyword in the normalized message.

    Both the normalized text and the label list are pinned with
    ``computed_once``: a later filter on the labels (``explode`` implies a
    non-empty list, and callers drop the fallback label) would otherwise be
    pushed below this projection with the whole rewrite-and-match expression
    copied into it, labelling every message twice.
    """
    cols = payments.columns
    normed = computed_once(payments, cols, [tx.normalized(F.col("message"), rules.emoji).alias("_norm")])
    labels = tx.or_uncategorized(tx.category_hits(F.col("_norm"), rules.keywords))
    return computed_once(normed, cols, [labels.alias("categories")])


def category_edges(labelled: DataFrame, seq_col: str = "payment_id") -> DataFrame:
    """One directed payer-to-payee edge per label, uncategorized included."""
    return labelled.select(
        *[c for c in labelled.columns if c not in ("categories",)],
        F.explode("categories").alias("category"),
        F.col(seq_col).alias("seq"),
    )


def drop_uncategorized(edges: DataFrame) -> DataFrame:
    return edges.where(F.col("category") != F.lit(UNCATEGORIZED))


def labelled_edges_of(strict: DataFrame, rules: LabelRules, keep=("line_id",)) -> DataFrame:
    """Strict payments to labelled edges (category, from_id, to_id, seq)."""
    cats = categorize_payments(strict.select(*keep, "payment_id", "from_id", "to_id", "message"), rules)
    edges = category_edges(cats)
    return drop_uncategorized(edges).select(*keep, "category", "from_id", "to_id", "seq")


def keyword_rule_audit(normalized: DataFrame, keywords: DataFrame) -> DataFrame:
    """What each rule contributes: payments it ``matched``, and those with no other rule of its category (``sole``)."""
    kind = "array<struct<keyword_id:int,category:string,keyword:string>>"
    rules = tx.constant([r.asDict() for r in keywords.select("keyword_id", "category", "keyword").collect()], kind)
    hits = normalized.select(F.filter(rules, lambda r: F.contains(F.col("message_norm"), r.keyword)).alias("hits"))
    same = lambda hit: F.size(F.filter("hits", lambda other: other.category == hit.category))
    each = hits.select(F.explode(F.transform("hits", lambda r: F.struct(r.keyword_id.alias("keyword_id"), (same(r) == 1).alias("alone")))).alias("hit"))
    counts = each.groupBy("hit.keyword_id").agg(F.count(F.lit(1)).alias("matched"), F.count_if("hit.alone").alias("sole"))
    return keywords.join(counts, "keyword_id", "left").select(
        "keyword_id", "category", "keyword", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("matched", "sole")]
    )
