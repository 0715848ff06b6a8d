"""Per-category user graphs and their exact clustering measures.

All graphs live in one DataFrame keyed by ``category``; every join key
includes it, so one plan covers every category and the work is partitioned by
category *and* node or edge rather than by category alone.

Exact triangles use degree ordering (Suri and Vassilvitskii, WWW 2011): each
loop-free edge points from its lower ``(degree, id)`` end to its higher one,
pairs of out-neighbours are formed at each node, and a pair is a triangle when
the closing edge exists.  Each triangle is found once, at its lowest-ranked
node, in O(m^1.5) work, and no node has more than sqrt(2m) out-neighbours, so
hubs do not dominate.  Wedges are counted from degrees, never listed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.planning import staged
from . import skew


def simple_graph(edges: DataFrame) -> DataFrame:
    """Undirected simple graph per category: (category, u, v, seq), u <= v.

    Direction and repeats collapse (with a map-side partial aggregate);
    ``seq`` is the smallest seq of the pair; self-loops are kept.
    """
    return edges.groupBy(
        "category",
        F.least("from_id", "to_id").alias("u"),
        F.greatest("from_id", "to_id").alias("v"),
    ).agg(F.min("seq").alias("seq"))


def loop_free(graph: DataFrame) -> DataFrame:
    return graph.where(F.col("u") != F.col("v"))


def node_degrees(graph: DataFrame) -> DataFrame:
    """Degree of every node in the simple graph; a self-loop adds 2."""
    ends = graph.select("category", F.explode(F.array("u", "v")).alias("node"))
    return ends.groupBy("category", "node").agg(F.count(F.lit(1)).alias("degree"))


def adjacency(graph: DataFrame) -> DataFrame:
    """Both directions of each edge: (category, node, nbr, seq)."""
    both = F.explode(
        F.array(
            F.struct(F.col("u").alias("node"), F.col("v").alias("nbr")),
            F.struct(F.col("v").alias("node"), F.col("u").alias("nbr")),
        )
    )
    return graph.select("category", "seq", both.alias("_e")).select("category", "_e.node", "_e.nbr", "seq")


def wedges(graph: DataFrame, **skew_opts) -> DataFrame:
    """Every wedge of the loop-free graph: (category, a, centre, b, seq), a < b.

    ``seq`` is the larger seq of the two edges.  Hub centres are salted so
    that their quadratic number of wedges is spread over many tasks.
    """
    adj = staged(adjacency(loop_free(graph)), "adjacency")
    pairs = skew.pairs_within(adj, ["category", "node"], "nbr", ["nbr", "seq"], ["nbr", "seq"], **skew_opts)
    return pairs.select(
        "category",
        F.col("l_nbr").alias("a"),
        F.col("node").alias("centre"),
        F.col("r_nbr").alias("b"),
        F.greatest("l_seq", "r_seq").alias("seq"),
    )


def closed_wedges(wedge_rows: DataFrame, graph: DataFrame) -> DataFrame:
    """Flag wedges whose ends are linked, and whether that link came later."""
    closing = loop_free(graph).select(
        "category", F.col("u").alias("a"), F.col("v").alias("b"), F.col("seq").alias("_closing_seq"),
        F.lit(True).alias("_closed"),
    )
    joined = wedge_rows.join(closing.hint("merge"), ["category", "a", "b"], "left")  # no broadcast: it grows with the graph
    closed = F.coalesce(F.col("_closed"), F.lit(False))
    later = closed & F.coalesce(F.col("_closing_seq") > F.col("seq"), F.lit(False))
    return joined.select("category", "a", "centre", "b", closed.alias("closed"), later.alias("closed_later"))


def oriented_edges(graph: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Loop-free edges pointed from the lower (degree, id) end: (category, src, dst) and the columns ``keep``."""
    lf = loop_free(graph).select("category", "u", "v", *keep)
    deg = node_degrees(lf)
    du = deg.select("category", F.col("node").alias("u"), F.col("degree").alias("du"))
    dv = deg.select("category", F.col("node").alias("v"), F.col("degree").alias("dv"))
    e = lf.join(du, ["category", "u"]).join(dv, ["category", "v"])
    u_first = (F.col("du") < F.col("dv")) | ((F.col("du") == F.col("dv")) & (F.col("u") < F.col("v")))
    return e.select(
        "category",
        F.when(u_first, F.col("u")).otherwise(F.col("v")).alias("src"),
        F.when(u_first, F.col("v")).otherwise(F.col("u")).alias("dst"),
        *keep,
    )


def triangles(graph: DataFrame, **skew_opts) -> DataFrame:
    """Every triangle once: (category, x, y, z, middle), x its lowest-ranked node, y < z, middle the lower-ranked of both."""
    out = staged(oriented_edges(graph), "oriented_edges")
    pairs = skew.pairs_within(out, ["category", "src"], "dst", ["dst"], ["dst"], **skew_opts)
    candidates = pairs.select("category", F.col("src").alias("x"), F.col("l_dst").alias("y"), F.col("r_dst").alias("z"))
    closing = out.select("category", F.least("src", "dst").alias("y"), F.greatest("src", "dst").alias("z"), F.col("src").alias("middle"))
    return candidates.join(closing, ["category", "y", "z"]).select("category", "x", "y", "z", "middle")


def exact_transitivity(graph: DataFrame, **skew_opts) -> DataFrame:
    """(category, edges, wedges, triangles, transitivity) per category with edges.

    wedges = sum over nodes of d(d-1)/2 in the loop-free graph; transitivity =
    3 * triangles / wedges, 0 without triangles.
    """
    graph = graph.select("category", "u", "v", "seq")
    cats = graph.select("category").distinct()
    lf = loop_free(graph)
    n_edges = lf.groupBy("category").agg(F.count(F.lit(1)).alias("edges"))
    deg = node_degrees(lf)
    n_wedges = deg.groupBy("category").agg(
        F.sum(F.expr("degree * (degree - 1) div 2")).cast("bigint").alias("wedges")
    )
    n_tri = triangles(graph, **skew_opts).groupBy("category").agg(F.count(F.lit(1)).alias("triangles"))
    out = cats.join(n_edges, "category", "left").join(n_wedges, "category", "left").join(n_tri, "category", "left")
    out = out.select(
        "category",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("edges", "wedges", "triangles")],
    )
    return out.withColumn("transitivity", transitivity(F.col("triangles"), F.col("wedges")))


def transitivity(n_triangles, n_wedges):
    """3 * triangles / wedges as a double, 0 when there are no triangles."""
    ratio = F.try_divide((F.lit(3) * n_triangles).cast("double"), n_wedges.cast("double"))
    return F.when(n_triangles > 0, ratio).otherwise(F.lit(0.0))


def node_triangle_counts(graph: DataFrame, **skew_opts) -> DataFrame:
    """Triangles at each node with at least one: (category, node, triangles)."""
    tri = triangles(graph, **skew_opts)
    nodes = tri.select("category", F.explode(F.array("x", "y", "z")).alias("node"))
    return nodes.groupBy("category", "node").agg(F.count(F.lit(1)).alias("triangles"))


def local_clustering(graph: DataFrame, **skew_opts) -> DataFrame:
    """Local clustering of every node with loop-free degree >= 2."""
    deg = node_degrees(loop_free(graph)).where(F.col("degree") >= 2)
    tri = node_triangle_counts(graph, **skew_opts)
    out = deg.join(tri, ["category", "node"], "left")
    pairs = (F.col("degree") * (F.col("degree") - 1) / 2).cast("double")
    clustering = F.coalesce(F.col("triangles"), F.lit(0)).cast("double") / pairs
    return out.select("category", "node", "degree", clustering.alias("clustering"))


def top_degree_users(graph: DataFrame, k: int = 10) -> DataFrame:
    """The k largest degrees per category, ties by smaller node id.

    The ``row_number() <= k`` filter lets Spark insert a map-side group limit
    before the shuffle, so each task sends at most k rows per category.
    """
    deg = node_degrees(graph)
    w = Window.partitionBy("category").orderBy(F.col("degree").desc(), F.col("node").asc())
    ranked = deg.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("category", F.col("rank").cast("int").alias("rank"), "node", "degree")


def cross_category_pairs(graph: DataFrame) -> DataFrame:
    """Pairs linked in two or more categories, with the sorted category list."""
    shared = graph.groupBy("u", "v").agg(F.sort_array(F.collect_set("category")).alias("categories"))
    shared = shared.withColumn("n_categories", F.size("categories").cast("int"))
    return shared.where(F.col("n_categories") >= 2).select("u", "v", "categories", "n_categories")


def prune_isolated_edges(graph: DataFrame) -> DataFrame:
    """Drop edges whose ends both have degree < 2 (a self-loop adds 2); one pass."""
    deg = node_degrees(graph)
    du = deg.select("category", F.col("node").alias("u"), F.col("degree").alias("du"))
    dv = deg.select("category", F.col("node").alias("v"), F.col("degree").alias("dv"))
    e = graph.join(du, ["category", "u"]).join(dv, ["category", "v"])
    return e.where((F.col("du") >= 2) | (F.col("dv") >= 2)).select("category", "u", "v", "seq")


def graph_export(graph: DataFrame) -> DataFrame:
    """Links for display: (category, source, target) of the pruned graph."""
    kept = prune_isolated_edges(graph)
    return kept.select("category", F.col("u").alias("source"), F.col("v").alias("target"))


def graph_nodes(links: DataFrame) -> DataFrame:
    """Distinct endpoints of exported links: (category, node)."""
    ends = links.select("category", F.explode(F.array("source", "target")).alias("node"))
    return ends.distinct()
