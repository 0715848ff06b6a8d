"""Connected groups and maximal cliques against plain searches over small random graphs."""

from __future__ import annotations

import random
from itertools import combinations

import pyarrow as pa
from payment_rows import edges_df

from paygraph.operators import communities as cm
from paygraph.operators import graph as g


def random_pairs(seed: int, nodes: int, edges: int):
    rng = random.Random(seed)
    return [(rng.randrange(nodes), rng.randrange(nodes)) for _ in range(edges)]


def contacts_of(pairs):
    out = {}
    for a, b in pairs:
        out.setdefault(a, set()).add(b)
        out.setdefault(b, set()).add(a)
    return out


def graph_of(spark, by_category):
    frames = [edges_df(spark, pairs, category) for category, pairs in by_category.items()]
    edges = frames[0]
    for f in frames[1:]:
        edges = edges.unionByName(f)
    return g.simple_graph(edges)


def test_groups_equal_a_search(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    graphs = {"food": random_pairs(1, 60, 35) + chain + [(-5, -5)], "bills": random_pairs(2, 60, 25)}
    expected = set()
    for category, pairs in graphs.items():
        contacts = contacts_of(pairs)
        for start in contacts:
            group, todo = {start}, [start]
            while todo:
                fresh = contacts[todo.pop()] - group
                group |= fresh
                todo += fresh
            expected.add((category, start, min(group), len(group)))
    got = cm.connected_groups(graph_of(spark, graphs)).collect()
    assert len(got) == len(expected)
    assert {tuple(r) for r in got} == expected


def test_no_groups_or_cliques_without_edges(spark):
    graph = g.simple_graph(edges_df(spark, [(1, 1)]))
    assert [tuple(r) for r in cm.connected_groups(graph).collect()] == [("food", 1, 1, 1)]
    assert cm.connected_groups(graph.where("false")).collect() == []
    assert cm.maximal_cliques(graph).collect() == []


def test_cliques_equal_trying_all_sets(spark):
    # A full group of nine, a hub that everyone pays, and random pairs around them.
    full = list(combinations(range(20, 29), 2))
    graphs = {"food": random_pairs(3, 14, 60) + [(99, n) for n in range(14)], "bills": full + [(20, 1), (21, 1), (1, 2)] + [(5, 5)]}
    expected = set()
    for category, pairs in graphs.items():
        contacts = {n: c - {n} for n, c in contacts_of(pairs).items()}
        level = {frozenset([n]) for n in contacts}
        while level:
            grown = {c | {n} for c in level for n in set.intersection(*[contacts[m] for m in c])}
            for clique in level:
                if len(clique) >= 3 and not set.intersection(*[contacts[m] for m in clique]):
                    expected.add((category, tuple(sorted(clique)), len(clique)))
            level = grown
    got = cm.maximal_cliques(graph_of(spark, graphs)).collect()
    assert len(got) == len(expected)
    assert {(r.category, tuple(r.members), r.size) for r in got} == expected


def test_users_share_a_batch_of_cliques():
    # Each user x has the edges of a square with one diagonal among their contacts; batches end within users.
    square = [(1, 2), (2, 3), (3, 4), (1, 4), (1, 3)]
    rows = [{"category": c, "x": x, "y": y, "z": z} for c in ("bills", None) for x in range(10, 40) for y, z in square]
    schema = pa.schema({"category": pa.string(), "x": pa.int64(), "y": pa.int64(), "z": pa.int64()})
    batches = [pa.RecordBatch.from_pylist(rows[i : i + 7], schema) for i in range(0, len(rows), 7)]
    (found,) = cm._cliques_above(iter(batches))
    got = sorted((str(r["category"]), r["x"], r["others"]) for r in found.to_pylist())
    assert got == sorted((c, x, others) for c in ("bills", "None") for x in range(10, 40) for others in ([1, 2, 3], [1, 3, 4]))
    assert list(cm._cliques_above(iter([]))) == []


def test_cliques_ignore_repeats_and_edges_without_category(spark):
    pairs = [(1, 2), (2, 1), (2, 3), (2, 3), (3, 1), (3, 3)]
    edges = edges_df(spark, pairs).unionByName(edges_df(spark, pairs).selectExpr("cast(null as string) AS category", "from_id", "to_id", "seq"))
    assert [tuple(r) for r in cm.maximal_cliques(g.simple_graph(edges)).collect()] == [("food", [1, 2, 3], 3)]
