"""Connected components of a graph given as pairs of nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.planning import staged


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links`` (a, b); nodes have equal roots if a path joins them.

    Nodes may be of any type that can be compared.  Links from a node to itself are ignored.

    Each round every node joins the neighbour that comes first in a random order,
    and the links are rewritten between the nodes that others have joined.  That
    shrinks any graph by a constant factor, long chains too, so the rounds grow
    with the logarithm of its size.  A node with very many links is aggregated
    before the shuffle, and joins on it are split at run time.
    """
    links = staged(links.where("a != b").select("a", "b"), "links")
    roots, turn = None, 0
    while not links.isEmpty():
        turn += 1
        first = lambda c: F.struct(F.xxhash64(c, F.lit(turn)).alias("h"), F.col(c).alias("id"))
        ways = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        joined = ways.groupBy("a").agg(F.min(first("b")).alias("best"))
        joined = staged(joined.select(F.col("a").alias("node"), F.least(first("a"), "best")["id"].alias("root")), "roots")
        to = lambda c: joined.select(F.col("node").alias(c), F.col("root").alias(f"{c}_root"))
        links = links.join(to("a"), "a").join(to("b"), "b").where("a_root != b_root")
        links = staged(links.select(F.least("a_root", "b_root").alias("a"), F.greatest("a_root", "b_root").alias("b")).distinct(), "links")
        if roots is None:
            roots = joined
        else:
            after = joined.select(F.col("node").alias("root"), F.col("root").alias("next"))
            roots = staged(roots.join(after, "root", "left").select("node", F.coalesce("next", "root").alias("root")), "roots")
    return roots if roots is not None else links.select(F.col("a").alias("node"), F.col("b").alias("root"))
