"""Fixed-size seeded samples of edges and wedges, and the transitivity estimate.

The estimator follows Jha, Seshadhri and Pinar (KDD 2013): sample edges,
sample wedges among them, and count the sampled wedges that a *later* edge
closes.  Under any strict order of edges exactly one of a triangle's three
wedges is closed later, so 3 x closed / sampled estimates 3 x triangles /
wedges.

Edges are sampled bottom-k by a seeded 64-bit hash of the row key, which gives a
uniform sample without replacement that is reproducible for a seed and that
merges exactly (the bottom k of a union is the bottom k of the parts' bottom
k).  To avoid sorting a whole category in one task, a histogram of the hash's
top 16 bits finds, per category, the bucket holding the k-th smallest hash;
only rows up to that bucket (about k + n / 65536 rows) reach the final
``row_number``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.planning import staged
from . import graph as g

DEFAULT_K_EDGES = 40_000
DEFAULT_K_WEDGES = 40_000
DEFAULT_SEED = 7

_BUCKET_SHIFT = 48  # keeps the top 16 bits: 65,536 buckets per group


def seeded_hash(seed: int, cols: Sequence[str]) -> Column:
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])


def bottom_k(df: DataFrame, group_col: str, hash_col: str, k: int, tie_cols: Sequence[str]) -> DataFrame:
    """The k rows with the smallest ``hash_col`` per group (all rows if fewer)."""
    bucket = F.shiftright(F.col(hash_col), _BUCKET_SHIFT)
    hist = df.groupBy(group_col, bucket.alias("_bucket")).agg(F.count(F.lit(1)).alias("_n"))
    upto = Window.partitionBy(group_col).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cumulative = hist.withColumn("_cum", F.sum("_n").over(upto))
    cut = cumulative.where(F.col("_cum") >= k).groupBy(group_col).agg(F.min("_bucket").alias("_cut"))
    # One row per group: bounded by the number of categories.
    kept = df.join(F.broadcast(cut), group_col, "left").where(F.col("_cut").isNull() | (bucket <= F.col("_cut")))
    order = Window.partitionBy(group_col).orderBy(F.col(hash_col), *[F.col(c) for c in tie_cols])
    ranked = kept.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= k)
    return ranked.drop("_cut", "_rank")


def sample_edges(graph: DataFrame, k: int = DEFAULT_K_EDGES, seed: int = DEFAULT_SEED) -> DataFrame:
    """min(k, m) loop-free edges per category, uniformly without replacement.

    Reads ``graph`` twice, so it should be a written table.
    """
    lf = g.loop_free(graph).select("category", "u", "v", "seq")
    hashed = lf.withColumn("_h", seeded_hash(seed, ["category", "u", "v"]))
    return bottom_k(hashed, "category", "_h", k, ["u", "v"]).select("category", "u", "v", "seq")


def draw_numbers(totals: DataFrame, k: int, seed: int) -> DataFrame:
    """min(k, total) distinct whole numbers below ``total`` per category, uniformly: (category, number).

    Few numbers are all listed and shuffled.  From many, the first k different ones
    of 2k draws are taken; so many draws nearly always hold k different ones.
    """
    i = F.col("i")
    tries = totals.where("total > 0").select("category", "total", F.explode(F.sequence(F.lit(0), F.least(F.col("total"), F.lit(2 * k)) - 1)).alias("i"))
    drawn = F.xxhash64(F.lit(seed), "category", i)
    few = F.col("total") <= 2 * k
    tries = tries.select("category", F.when(few, i).otherwise(F.pmod(drawn, "total")).alias("number"), F.when(few, drawn).otherwise(i).alias("turn"))
    first = tries.groupBy("category", "number").agg(F.min("turn").alias("turn"))
    order = Window.partitionBy("category").orderBy("turn", "number")
    return first.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).select("category", "number")


def ranked_ends(edges: DataFrame) -> DataFrame:
    """Both ends of each edge with their places among the node's neighbours: old edges first, then in order of id.

    ``edges`` has (category, u, v, seq, is_new).  A node's wedges are the pairs of
    places i < j, numbered j(j-1)/2 + i, so those with a new edge come last.
    """
    adj = edges.select("category", "seq", "is_new", F.inline(F.array(
        F.struct(F.col("u").alias("node"), F.col("v").alias("nbr")), F.struct(F.col("v").alias("node"), F.col("u").alias("nbr"))
    )))
    return adj.withColumn("place", F.row_number().over(Window.partitionBy("category", "node").orderBy("is_new", "nbr")).cast("bigint") - 1)


def wedge_ranges(ends: DataFrame) -> DataFrame:
    """Per node with new wedges where their numbers begin in the category (``start``), how many there are, and how many old ones."""
    sizes = ends.groupBy("category", "node").agg(F.count(F.lit(1)).alias("all"), F.count_if(~F.col("is_new")).alias("old"))
    pairs = lambda c: F.expr(f"`{c}` * (`{c}` - 1) div 2")
    counted = sizes.select("category", "node", pairs("old").alias("old_wedges"), (pairs("all") - pairs("old")).alias("new_wedges"))
    before = Window.partitionBy("category").orderBy("node").rowsBetween(Window.unboundedPreceding, -1)
    return counted.withColumn("start", F.coalesce(F.sum("new_wedges").over(before), F.lit(0)))


def numbered_wedges(numbers: DataFrame, ranges: DataFrame, ends: DataFrame) -> DataFrame:
    """The new wedges that carry ``numbers``: (category, a, centre, b, seq), a < b, seq the larger of both edges'."""
    starts = ranges.where("new_wedges > 0").select("category", F.col("start").alias("number"), F.struct("node", "start", "old_wedges").alias("at"))
    asked = numbers.select("category", "number", F.lit(None).cast(starts.schema["at"].dataType).alias("at"), F.lit(1).alias("asks"))
    # In order of number, each asked number belongs to the last node that began before it.
    upto = Window.partitionBy("category").orderBy("number", "asks").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = starts.withColumn("asks", F.lit(0)).unionByName(asked).withColumn("at", F.last("at", ignorenulls=True).over(upto)).where("asks = 1")
    local = placed.select("category", F.col("at.node").alias("node"), (F.col("number") - F.col("at.start") + F.col("at.old_wedges")).alias("n"))
    # The place j of the later neighbour is the largest with j(j-1)/2 <= n; the square root may be off by one.
    local = local.withColumn("j", F.floor((1 + F.sqrt(1 + 8 * F.col("n").cast("double"))) / 2))
    local = local.withColumn("j", F.expr("CASE WHEN j * (j - 1) div 2 > n THEN j - 1 WHEN j * (j + 1) div 2 <= n THEN j + 1 ELSE j END"))
    local = local.withColumn("i", F.expr("n - j * (j - 1) div 2"))
    end = lambda place, name: ends.select("category", "node", F.col("place").alias(place), F.col("nbr").alias(name), F.col("seq").alias(f"{name}_seq"))
    pairs = local.join(end("i", "x"), ["category", "node", "i"]).join(end("j", "y"), ["category", "node", "j"])
    return pairs.select("category", F.least("x", "y").alias("a"), F.col("node").alias("centre"), F.greatest("x", "y").alias("b"), F.greatest("x_seq", "y_seq").alias("seq"))


def sample_wedges(edge_sample: DataFrame, k: int = DEFAULT_K_WEDGES, seed: int = DEFAULT_SEED) -> DataFrame:
    """min(k, w) of the wedges formed among sampled edges, per category, uniformly without replacement.

    Wedges are numbered through the degrees of their centres, never listed: distinct
    numbers are drawn and only these become wedges.  Work grows with the two samples,
    however many wedges a hub forms.
    """
    ends = staged(ranked_ends(edge_sample.withColumn("is_new", F.lit(True))), "edge_ends")
    ranges = staged(wedge_ranges(ends), "wedge_ranges")
    totals = ranges.groupBy("category").agg(F.sum("new_wedges").alias("total"))
    return numbered_wedges(draw_numbers(totals, k, seed), ranges, ends)


def closed_later_counts(wedge_sample: DataFrame, graph: DataFrame) -> DataFrame:
    """(category, sampled, closed) for a wedge sample checked against all edges.

    The sample holds at most k wedges per category, so it is broadcast and the
    full edge table is streamed past it once.
    """
    sampled = wedge_sample.groupBy("category").agg(F.count(F.lit(1)).alias("sampled"))
    closing = g.loop_free(graph).select("category", F.col("u").alias("a"), F.col("v").alias("b"), F.col("seq").alias("_cseq"))
    hits = closing.join(F.broadcast(wedge_sample), ["category", "a", "b"], "inner").where(F.col("_cseq") > F.col("seq"))
    closed = hits.groupBy("category").agg(F.count(F.lit(1)).alias("closed"))
    return sampled.join(closed, "category", "left").select(
        "category", "sampled", F.coalesce("closed", F.lit(0)).cast("bigint").alias("closed")
    )


def estimate(closed: Column, sampled: Column) -> Column:
    return F.when(sampled > 0, (F.lit(3) * closed).cast("double") / sampled.cast("double")).otherwise(F.lit(0.0))


def approx_transitivity(
    graph: DataFrame,
    k_edges: int = DEFAULT_K_EDGES,
    k_wedges: int = DEFAULT_K_WEDGES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """(category, sampled, closed, estimate) for every category with edges."""
    cats = graph.select("category").distinct()
    ws = staged(sample_wedges(sample_edges(graph, k_edges, seed), k_wedges, seed), "wedge_sample")
    counts = closed_later_counts(ws, graph)
    out = cats.join(counts, "category", "left").select(
        "category",
        F.coalesce("sampled", F.lit(0)).cast("bigint").alias("sampled"),
        F.coalesce("closed", F.lit(0)).cast("bigint").alias("closed"),
    )
    return out.withColumn("estimate", estimate(F.col("closed"), F.col("sampled")))
