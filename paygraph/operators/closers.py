"""Which kinds of payment complete triangles in the graph of all payments.

Two users are linked by the first payment between them, whatever its label, so a
triangle can mix categories: pizza, then rent, then the taxi that closes it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.planning import staged
from . import graph as g
from . import labels as lb
from . import skew


def first_payments(strict: DataFrame) -> DataFrame:
    """The first payment between each two different users: (u, v, seq, message).

    ``seq`` orders payments by id, those without one last, then by line.
    """
    seq = F.struct(F.col("payment_id").isNull().alias("no_id"), "payment_id", "line_id")
    between = strict.where("from_id != to_id").groupBy(F.least("from_id", "to_id").alias("u"), F.greatest("from_id", "to_id").alias("v"))
    return between.agg(F.min(F.struct(seq.alias("seq"), "message")).alias("first")).select("u", "v", "first.seq", "first.message")


def closed_triangles(links: DataFrame, **skew_opts) -> DataFrame:
    """How many triangles each link is the latest of: (u, v, triangles), only links that close any.

    ``links`` has each pair u < v once, with a ``seq`` of its own.  Triangles are
    found as in ``graph.triangles``, each once, and counted right away.
    """
    out = staged(g.oriented_edges(links.withColumn("category", F.lit("all")), keep=("seq",)), "oriented_links")
    pairs = skew.pairs_within(out, ["category", "src"], "dst", ["dst", "seq"], ["dst", "seq"], **skew_opts)

    def link(seq: str, a: str, b: str) -> Column:
        return F.struct(F.col(seq).alias("seq"), F.least(a, b).alias("u"), F.greatest(a, b).alias("v"))

    two = pairs.select(F.col("l_dst").alias("y"), F.col("r_dst").alias("z"), F.greatest(link("l_seq", "src", "l_dst"), link("r_seq", "src", "r_dst")).alias("later"))
    third = out.select(F.least("src", "dst").alias("y"), F.greatest("src", "dst").alias("z"), link("seq", "src", "dst").alias("third"))
    latest = two.join(third, ["y", "z"]).select(F.greatest("later", "third").alias("latest"))
    return latest.groupBy("latest.u", "latest.v").agg(F.count(F.lit(1)).alias("triangles"))


def triangle_closers(strict: DataFrame, rules: lb.LabelRules, **skew_opts) -> DataFrame:
    """Per category, its links and the triangles that they close: (category, links, triangles).

    A link has the categories of its first payment, uncategorized included, and
    counts in each of them.  Only first payments are labelled.
    """
    links = staged(lb.categorize_payments(first_payments(strict), rules).select("u", "v", "seq", "categories"), "links")
    counted = links.join(closed_triangles(links.select("u", "v", "seq"), **skew_opts), ["u", "v"], "left")
    by_category = counted.select(F.explode("categories").alias("category"), "triangles").groupBy("category")
    return by_category.agg(F.count(F.lit(1)).alias("links"), F.coalesce(F.sum("triangles"), F.lit(0)).cast("bigint").alias("triangles"))
