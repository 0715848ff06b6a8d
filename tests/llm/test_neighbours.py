from __future__ import annotations

import numpy as np

from paygraph.llm.neighbours import nearest, usable

SCHEMA = "vec_id bigint, embedding array<float>"


def search(spark, rows, k=5):
    vectors = usable(spark.createDataFrame(rows, SCHEMA).repartition(3))
    return nearest(vectors, vectors.where("vec_id % 4 = 0"), k).orderBy("query_id", "rank").collect()


def test_recall_against_brute_force_with_copies_and_norms(spark):
    rng = np.random.default_rng(1)
    x = (rng.normal(size=(800, 16)) * rng.uniform(0.2, 3, (800, 1))).astype(np.float32)
    x[500:640] = x[500]
    rows = search(spark, list(enumerate(x.tolist())))
    exact = x.astype(float) @ x.astype(float).T
    want = {(q, int(v)) for q in range(0, 800, 4) for v in [v for v in np.lexsort((np.arange(800), -exact[q])) if v != q][:5]}
    assert len(want & {(r.query_id, r.vec_id) for r in rows}) >= 0.9 * len(want)
    assert all(abs(r.score - exact[r.query_id, r.vec_id]) < 1e-9 for r in rows)
    assert len(rows) == 1000


def test_unusable_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [1.0, 1.0]), (1, [1.0, 1.0]), (2, None), (3, [nan, 1.0]), (4, [0.0, 0.0]), (5, [inf, 1.0]), (6, [1.0, None]), (None, [1.0, 1.0]), (7, [1.0])]
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in search(spark, rows)] == [(0, 1, 1, 1.0)]
    assert search(spark, []) == []


def test_lone_vectors_among_dense_groups_get_all_their_neighbours(spark):
    rng = np.random.default_rng(2)
    groups = np.repeat(rng.normal(size=(4, 16)), 400, axis=0)
    x = np.vstack([rng.normal(size=(60, 16)), groups + rng.normal(size=groups.shape) * 1e-4])
    x = (x / np.linalg.norm(x, axis=1, keepdims=True)).astype(np.float32)
    rows = search(spark, list(enumerate(x.tolist())), k=20)
    exact = x.astype(float) @ x.astype(float).T
    found = {q: [r.vec_id for r in rows if r.query_id == q] for q in range(0, len(x), 4)}
    assert all(len(f) == 20 for f in found.values())
    for q in range(0, 60, 4):
        assert found[q] == [v for v in np.lexsort((np.arange(len(x)), -exact[q])) if v != q][:20]
