"""Communities in the payment graphs: groups connected through payments, and maximal cliques."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.planning import staged
from .components import connected_components
from .graph import triangles

#: Cliques in one Arrow batch of results.
BATCH_ROWS = 10_000


def connected_groups(graph: DataFrame) -> DataFrame:
    """(category, node, group_id, group_size) for every user of the simple graph.

    A group holds all users that a chain of the category's edges joins; its id
    is the smallest user id in it.  A user linked only to themself is a group of one.
    """
    end = lambda c: F.struct("category", F.col(c).alias("node"))
    roots = connected_components(graph.select(end("u").alias("a"), end("v").alias("b")))
    nodes = graph.select(F.explode(F.array(end("u"), end("v"))).alias("node")).distinct()
    members = staged(nodes.join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("root")), "members")
    groups = members.groupBy("root").agg(F.min("node.node").alias("group_id"), F.count(F.lit(1)).alias("group_size"))
    return members.join(groups, "root").select("node.category", "node.node", "group_id", "group_size")


def maximal_cliques(graph: DataFrame, **skew_opts) -> DataFrame:
    """(category, members, size) of every maximal clique of three or more users.

    Users are ranked by degree, and each clique is found at its lowest-ranked
    user ``x``, among the at most sqrt(2m) contacts that rank above.  A clique
    found there can still be extended by a user ranked below ``x``.  Such users
    are known from the triangles in which ``x`` ranks second, and only the
    distinct sets of higher-ranked contacts they share with ``x`` matter, so
    the many low-ranked contacts of a hub collapse into few sets.
    """
    tri = staged(triangles(graph, **skew_opts), "triangles")
    by_user = tri.select("category", "x", "y", "z").repartition("category", "x").sortWithinPartitions("category", "x")
    found = by_user.mapInArrow(_cliques_above, "category string, x bigint, others array<bigint>")

    top = F.when(F.col("middle") == F.col("y"), F.col("z")).otherwise(F.col("y"))
    shared = tri.groupBy("category", "middle", "x").agg(F.sort_array(F.collect_set(top)).alias("shared"))
    shared = shared.where(F.size("shared") >= 2).select("category", F.col("middle").alias("x"), "shared").distinct()
    shared = shared.select("category", "x", "shared", F.explode("shared").alias("first"))

    found = found.withColumn("first", F.element_at("others", 1))
    extended = F.size(F.array_except("others", "shared")) == 0
    f, s = found.alias("f"), shared.alias("s")
    same = (F.col("f.category") == F.col("s.category")) & (F.col("f.x") == F.col("s.x")) & (F.col("f.first") == F.col("s.first"))
    kept = f.join(s, same & extended, "left_anti")
    members = F.array_sort(F.concat(F.array("x"), "others"))
    return kept.select("category", members.alias("members"), (F.size("others") + 1).alias("size"))


def _cliques_above(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Maximal cliques among the higher-ranked contacts of each user, from the edges between those contacts.

    A user's edges follow each other, in one batch or several.  Most users have very
    few, so results are gathered over many users before they are sent.
    """
    for part in batched(_found_cliques(batches), BATCH_ROWS):
        category, x, others = zip(*part)
        columns = [pa.array(category, pa.string()), pa.array(x, pa.int64()), pa.array(others, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, names=["category", "x", "others"])


def _found_cliques(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, list[int]]]:
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for (category, x), edges in groupby(rows, key=itemgetter(0, 1)):
        contacts: dict[int, set[int]] = {}
        for _, _, y, z in edges:
            contacts.setdefault(y, set()).add(z)
            contacts.setdefault(z, set()).add(y)
        for clique in cliques_of(contacts):
            yield category, x, sorted(clique)


def cliques_of(contacts: dict[int, set[int]]) -> Iterator[tuple[int, ...]]:
    """Maximal cliques of a small graph by Bron and Kerbosch's search with pivots, without recursion."""
    todo = [((), set(contacts), set())]
    while todo:
        clique, more, done = todo.pop()
        if not more and not done:
            yield clique
        if not more:
            continue
        pivot = max(more | done, key=lambda n: len(contacts[n] & more))
        for n in more - contacts[pivot]:
            todo.append(((*clique, n), more & contacts[n], done & contacts[n]))
            more.remove(n)
            done.add(n)
