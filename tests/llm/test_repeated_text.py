from __future__ import annotations

import random
import time

import numpy as np
from sample_docs import documents

from paygraph.llm.repeated_text import LENGTH, among, cut_repeated


def plain_cut(rows):
    """Removed positions per row, straight from the definition."""
    first = {}
    for doc_id, text in rows:
        for i in range(len(text) - LENGTH + 1):
            part = text[i : i + LENGTH]
            first[part] = min(first.get(part, doc_id), doc_id)
    out = []
    for doc_id, text in rows:
        gone = {i + j for i in range(len(text) - LENGTH + 1) if first[text[i : i + LENGTH]] < doc_id for j in range(LENGTH)}
        out.append((doc_id, bytes(b for i, b in enumerate(text) if i not in gone), sum(i - 1 not in gone for i in gone)))
    return sorted(out)


def check(spark, texts, ids=None):
    docs = documents(spark, texts)
    ids = ids or range(len(texts))
    if list(ids) != list(range(len(texts))):
        docs = spark.createDataFrame(list(zip(ids, texts)), "doc_id bigint, text string").repartition(3)
    want = plain_cut([(i, (t or "").encode()) for i, t in zip(ids, texts)])
    rows = cut_repeated(docs).collect()
    assert sorted((r.doc_id, bytes(r.kept), len(r.removed)) for r in rows) == want
    return want


def test_equals_the_definition_on_odd_texts(spark, odd_texts):
    check(spark, [t for t in odd_texts if len(t or "") < 10_000])


def test_shared_passages_of_all_lengths_and_places(spark):
    rnd = random.Random(2)
    word = lambda: "".join(rnd.choice("abcdeé ") for _ in range(rnd.randint(3, 90)))
    passages = [(word() + word() + word())[: rnd.randint(40, 130)] for _ in range(12)] + ["=" * 120, "ab" * 60, "\0" * 70, "x" * 49]
    texts = ["".join(rnd.choice([word, lambda: rnd.choice(passages)])() for _ in range(rnd.randint(1, 9))) for _ in range(120)]
    want = check(spark, texts, [(i * 7919) % 120 - 40 + (i % 3 << 33) for i in range(120)])
    assert sum(n > 0 for _, _, n in want) > 50


def test_rows_with_equal_or_null_ids(spark):
    text = "a passage of more than fifty bytes that several of these rows share, "
    rows = [(1, text + "one"), (1, "two " + text), (2, text + "two"), (None, text), (2, text + "two")]
    out = cut_repeated(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    kept = sorted((r.doc_id or 0, bytes(r.kept).decode()) for r in out)
    assert kept == [(0, text), (1, text + "one"), (1, "two " + text), (2, "two"), (2, "two")]


def test_empty_table(spark):
    assert cut_repeated(documents(spark, ["a"]).limit(0)).count() == 0


def test_looking_up_a_slice_of_text_costs_no_pass_over_all_marks():
    marks = np.arange(0, 8_000_000, 2, dtype=np.uint64) * np.uint64(1 << 40)
    began = time.perf_counter()
    for i in range(300):
        near = marks[i * 9000 : i * 9000 + 500]
        assert among(near, marks).all() and not among(near + np.uint64(1), marks).any()
    assert time.perf_counter() - began < 10  # a pass for each lookup takes over a minute
    assert not among(marks[-1:] + np.uint64(1), marks).any() and not among(marks[:3], marks[:0]).any()
