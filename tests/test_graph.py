"""Graph operators on toy graphs and against brute force on random graphs."""

from __future__ import annotations

import itertools
from collections import Counter

import pytest
from payment_rows import edges_df
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from paygraph.operators import graph as g
from paygraph.operators import sampling as sp

# Edges, wedges, triangles, transitivity, and edges left after pruning.
TOYS = {
    "fan": ([(10, leaf) for leaf in range(11, 16)] + [(11, 12), (13, 14)], 14, 2, 0.428571, 7),
    "square_with_diagonal": ([(21, 22), (22, 23), (23, 24), (24, 21), (21, 23), (25, 26), (24, 27)], 10, 2, 0.6, 6),
    "repeat_and_loop": ([(1, 2), (2, 1), (2, 3), (1, 3), (3, 3)], 3, 1, 1.0, 4),
    "path_and_pair": ([(1, 2), (2, 3), (8, 9)], 1, 0, 0.0, 2),
    "single": ([(1, 2)], 0, 0, 0.0, 0),
}


@pytest.mark.parametrize("name", sorted(TOYS))
def test_toy_graphs(spark, name):
    pairs, wedges, triangles, transitivity, kept = TOYS[name]
    graph = g.simple_graph(edges_df(spark, pairs))
    row = g.exact_transitivity(graph).collect()[0]
    assert (row.wedges, row.triangles, round(row.transitivity, 6)) == (wedges, triangles, transitivity)
    assert g.graph_export(graph).count() == kept
    assert g.wedges(graph).count() == wedges
    closed = g.closed_wedges(g.wedges(graph), graph).collect()
    assert sum(r.closed_later for r in closed) == triangles
    assert sum(r.closed for r in closed) == 3 * triangles


def brute_force(pairs):
    adj = {}
    for a, b in pairs:
        if a != b:
            adj.setdefault(a, set()).add(b)
            adj.setdefault(b, set()).add(a)
    wedges = sum(len(n) * (len(n) - 1) // 2 for n in adj.values())
    tri = sum(1 for a, b, c in itertools.combinations(sorted(adj), 3) if b in adj[a] and c in adj[a] and c in adj[b])
    return wedges, tri


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 9), st.integers(0, 9)), min_size=1, max_size=40))
def test_exact_matches_brute_force_and_full_sample(spark, pairs):
    graph = g.simple_graph(edges_df(spark, pairs))
    wedges, tri = brute_force(pairs)
    row = g.exact_transitivity(graph).collect()[0]
    assert (row.wedges, row.triangles) == (wedges, tri)
    approx = sp.approx_transitivity(graph, 1000, 1000, seed=3).collect()[0]
    assert approx.sampled == wedges
    assert round(approx.estimate, 9) == round(row.transitivity, 9)
    flipped = g.exact_transitivity(g.simple_graph(edges_df(spark, [(b, a) for a, b in pairs] * 2))).collect()[0]
    assert (flipped.wedges, flipped.triangles) == (wedges, tri)


def test_hub_salting_gives_the_same_pairs(spark):
    star = [(0, i) for i in range(1, 60)] + [(i, i + 1) for i in range(1, 59, 2)]
    graph = g.simple_graph(edges_df(spark, star))
    plain = g.exact_transitivity(graph).collect()[0]
    salted = g.exact_transitivity(graph, max_hot_groups=4).collect()[0]
    # Hub wedges plus one wedge at each of the 58 paired leaves (degree 2).
    expected = 59 * 58 // 2 + 58
    assert (plain.wedges, plain.triangles) == (salted.wedges, salted.triangles) == (expected, 29)
    assert g.wedges(graph, max_hot_groups=4).count() == expected


def test_degrees_count_loops_twice(spark):
    graph = g.simple_graph(edges_df(spark, [(1, 1), (1, 2), (2, 1)]))
    assert sorted((r.node, r.degree) for r in g.node_degrees(graph).collect()) == [(1, 3), (2, 1)]


def test_local_clustering_and_node_triangles(spark):
    graph = g.simple_graph(edges_df(spark, TOYS["fan"][0]))
    tri = {r.node: r.triangles for r in g.node_triangle_counts(graph).collect()}
    assert sum(tri.values()) == 6
    lc = {r.node: r.clustering for r in g.local_clustering(graph).collect()}
    assert lc[10] == pytest.approx(2 / 10)


def test_sampling_sizes_and_determinism(spark):
    pairs = [(i, j) for i in range(12) for j in range(i + 1, 12) if (i * j) % 3]
    graph = g.simple_graph(edges_df(spark, pairs))
    m = graph.count()
    a = sp.sample_edges(graph, k=10, seed=5).collect()
    b = sp.sample_edges(graph, k=10, seed=5).collect()
    assert len(a) == 10 and sorted(a) == sorted(b)
    assert sp.sample_edges(graph, k=10_000, seed=5).count() == m
    ws = sp.sample_wedges(sp.sample_edges(graph, k=10_000, seed=5), k=7, seed=5)
    assert ws.count() == 7 and ws.select("category", "a", "centre", "b").distinct().count() == 7


def test_wedge_draws_are_uniform_over_the_full_list(spark):
    # A hub and some triangles; 30 draws of 25 wedges each should reach all wedges about equally often.
    pairs = [(0, i) for i in range(1, 12)] + [(i, i + 1) for i in range(1, 11)]
    graph = g.simple_graph(edges_df(spark, pairs))
    everything = {tuple(r) for r in g.wedges(graph).collect()}
    drawn = Counter()
    for seed in range(30):
        sample = [tuple(r) for r in sp.sample_wedges(graph, k=25, seed=seed).collect()]
        assert len(sample) == len(set(sample)) == 25 and set(sample) <= everything
        drawn.update(sample)
    mean = 30 * 25 / len(everything)
    # The sum of squared deviations over the mean stays near the number of wedges.
    assert sum((drawn[w] - mean) ** 2 for w in everything) / mean < 1.5 * len(everything)
    assert {tuple(r) for r in sp.sample_wedges(graph, k=1000).collect()} == everything


def test_a_hub_costs_no_more_than_the_sample(spark):
    star = spark.range(1, 30_001).selectExpr("'food' AS category", "0L AS u", "id AS v", "id AS seq")
    sample = sp.sample_wedges(star, k=500)
    assert sample.where("centre = 0 AND a < b AND seq = b").distinct().count() == 500


def test_wedge_joins_broadcast_no_edges(spark):
    graph = g.simple_graph(edges_df(spark, TOYS["fan"][0]))
    wedges = g.wedges(graph)
    for listed, joins in ((wedges, 1), (g.closed_wedges(wedges, graph), 2)):
        plan = listed._jdf.queryExecution().sparkPlan().toString()
        assert plan.count("SortMergeJoin") == joins
