from __future__ import annotations

import random

import numpy as np
from sample_docs import documents

from paygraph.llm.periodic_runs import collapse_runs, find_runs


def plain_runs(words, times, shortest):
    """All runs as (start, length, period), by walking along every period."""
    found = {}
    for period in range(1, len(words) // times + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end - start + period >= max(shortest, times * period):
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def test_equals_a_walk_along_every_period():
    rnd = random.Random(1)
    for _ in range(150):
        words = [1]
        for _ in range(rnd.randint(0, 5)):
            part = [rnd.randint(1, rnd.choice([1, 2, 3, 9])) for _ in range(rnd.randint(1, 14))]
            words += part * rnd.randint(1, 9) + [rnd.randint(1, 3) for _ in range(rnd.randint(0, 20))]
        times, shortest = rnd.choice([2, 3, 4]), rnd.choice([2, 24])
        assert sorted(map(tuple, find_runs(np.array(words), len(words), times, shortest).tolist())) == plain_runs(words, times, shortest)


def test_collapses_what_texts_repeat(spark, odd_texts):
    stuck = "so it goes\n" + "round and round " * 20 + "until it ends"
    docs = documents(spark, [stuck, stuck, "no " * 23, "no " * 24, *odd_texts]).withColumnRenamed("source", "runs")
    rows = {r.doc_id: r for r in collapse_runs(docs).collect()}
    assert rows[0].collapsed == rows[1].collapsed == "so it goes round and round until it ends"
    assert [tuple(r) for r in rows[0].runs] == [(3, 60, 3)]
    assert (rows[2].runs, rows[3].collapsed, [tuple(r) for r in rows[3].runs]) == ([], "no", [(0, 24, 1)])
    for i, text in enumerate(odd_texts):
        words = [w.decode() for w in (text or "").encode().split()]
        if len(words) < 2000:
            assert [tuple(r) for r in rows[4 + i].runs] == plain_runs(words, 3, 24)
            assert rows[4 + i].runs or rows[4 + i].collapsed == " ".join(words)
    assert collapse_runs(docs.limit(0)).count() == 0
