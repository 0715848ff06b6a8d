"""Archive queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding the tables as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import text as tx
from ..functions.planning import staged
from ..operators import graph as g
from ..operators import labels as lb
from ..operators import metrics as mt
from ..operators import payments as pm
from ..operators import sampling as sp
from ..operators import words as wd
from ..operators.learned_labels import suggest_labels
from ..sources.tables import scan_archive
from .inputs import Archive

SCAN_MONTHS = ("2016_06", "2016_07")


def parse_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return pm.parse_payments(Archive(spark, data_dir).lines())


def drop_business_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return pm.drop_business_payments(Archive(spark, data_dir).lines())


def fill_missing_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return pm.fill_missing_names(Archive(spark, data_dir).strict())


def undirected_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return pm.undirected_pairs(Archive(spark, data_dir).lines())


def sender_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return pm.sender_messages(Archive(spark, data_dir).lines()).drop("payment_id")


def scan_archive_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_archive(spark, data_dir, SCAN_MONTHS)


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.validation_summary(Archive(spark, data_dir).judged())


def normalize_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    a = Archive(spark, data_dir)
    return lb.normalize_messages(a.strict(), a.rules).select("line_id", "message_norm")


def categorize_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return Archive(spark, data_dir).categorized().select("line_id", "payment_id", "categories")


def learned_message_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """A suggested category for each payment that no keyword matches."""
    a = Archive(spark, data_dir)
    normalized = lb.normalize_messages(a.strict().select("line_id", "message"), a.rules)
    labels = tx.or_uncategorized(tx.category_hits(F.col("message_norm"), a.rules.keywords))
    return suggest_labels(normalized.select("line_id", "message_norm", labels.alias("categories")))


def category_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return Archive(spark, data_dir).category_edges().select("line_id", "category", "from_id", "to_id", "seq")


def labelled_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return Archive(spark, data_dir).labelled_edges().select("line_id", "category", "from_id", "to_id", "seq")


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.label_coverage(Archive(spark, data_dir).categorized())


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.category_counts(Archive(spark, data_dir).labelled_edges())


def category_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    a = Archive(spark, data_dir)
    return mt.category_ratios(mt.category_counts(a.labelled_edges()), mt.label_coverage(a.categorized()))


def monthly_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    edges = Archive(spark, data_dir).labelled_edges().withColumnRenamed("created_month", "month")
    return mt.monthly_category_counts(edges).select("month", "category", "n")


def weekly_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.weekly_category_shares(Archive(spark, data_dir).categorized())


def keyword_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    a = Archive(spark, data_dir)
    return lb.keyword_rule_audit(lb.normalize_messages(a.strict(), a.rules), a.table("label_keywords"))


def category_edge_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.category_edge_lists(Archive(spark, data_dir).labelled_edges(), buckets=16)


def edge_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.edge_weights(Archive(spark, data_dir).labelled_edges())


def _graph(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.simple_graph(Archive(spark, data_dir).labelled_edges())


def _stored_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """The simple graph written once, for plans that read it several times."""
    return staged(_graph(spark, data_dir), "simple_graph")


def simple_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    return _graph(spark, data_dir)


def node_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.node_degrees(_graph(spark, data_dir))


def wedges(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.wedges(_stored_graph(spark, data_dir))


def closed_wedges(spark: SparkSession, data_dir: str) -> DataFrame:
    graph = _stored_graph(spark, data_dir)
    return g.closed_wedges(g.wedges(graph), graph)


def exact_transitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.exact_transitivity(_stored_graph(spark, data_dir))


def node_triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.node_triangle_counts(_stored_graph(spark, data_dir))


def local_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.local_clustering(_stored_graph(spark, data_dir))


def top_degree_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.top_degree_users(_graph(spark, data_dir), k=10)


def cross_category_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.cross_category_pairs(_graph(spark, data_dir))


def pair_reciprocity(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.pair_reciprocity(Archive(spark, data_dir).labelled_edges())


def repeat_edge_share(spark: SparkSession, data_dir: str) -> DataFrame:
    edges = staged(Archive(spark, data_dir).labelled_edges(), "labelled_edges")
    return mt.repeat_edge_share(edges, g.simple_graph(edges))


def graph_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.graph_export(_stored_graph(spark, data_dir))


def graph_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.graph_nodes(graph_links(spark, data_dir))


def sample_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return sp.sample_edges(_stored_graph(spark, data_dir), sp.DEFAULT_K_EDGES, sp.DEFAULT_SEED)


def sample_wedges(spark: SparkSession, data_dir: str) -> DataFrame:
    edges = sp.sample_edges(_stored_graph(spark, data_dir), sp.DEFAULT_K_EDGES, sp.DEFAULT_SEED)
    return sp.sample_wedges(edges, sp.DEFAULT_K_WEDGES, sp.DEFAULT_SEED)


def approx_transitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    return sp.approx_transitivity(_stored_graph(spark, data_dir))


def transitivity_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact and estimated transitivity side by side, rounded half away from zero."""
    graph = _stored_graph(spark, data_dir)
    exact = g.exact_transitivity(graph).select("category", "transitivity")
    approx = sp.approx_transitivity(graph).select("category", "estimate")
    out = exact.join(approx, "category", "left")
    return out.select(
        "category",
        F.round("transitivity", 3).alias("exact"),
        F.round(F.coalesce("estimate", F.lit(0.0)), 3).alias("approx"),
    )


def monthly_exact_transitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact transitivity of each (created month, category) graph.

    The month is folded into the graph key, so all month graphs are computed
    by one plan, partitioned by month, category and node.
    """
    edges = Archive(spark, data_dir).labelled_edges().where(F.col("created_month").isNotNull())
    keyed = edges.withColumn("category", F.concat_ws("|", "created_month", "category"))
    out = g.exact_transitivity(staged(g.simple_graph(keyed), "monthly_simple_graph"))
    parts = F.split("category", r"\|")
    return out.select(
        parts.getItem(0).alias("month"),
        parts.getItem(1).alias("category"),
        "edges",
        "wedges",
        "triangles",
        "transitivity",
    )


def message_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return wd.word_counts(pm.string_messages(Archive(spark, data_dir).lines()))


def blocklist_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    a = Archive(spark, data_dir)
    return wd.remove_blocked(wd.word_counts(pm.string_messages(a.lines())), a.table("word_blocklist"))


def blocked_word_total(spark: SparkSession, data_dir: str) -> DataFrame:
    a = Archive(spark, data_dir)
    return wd.blocked_total(wd.word_counts(pm.string_messages(a.lines())), a.table("word_blocklist"))
