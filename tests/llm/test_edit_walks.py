from __future__ import annotations

import random

import numpy as np
import pytest
from sample_docs import documents
from test_decontamination import plain_distance

from paygraph.llm.decontamination import key_table
from paygraph.llm.edit_walks import drop_contaminated, find_leaks

EDITS = 0.2


def items_and_texts(lengths, copies, edited):
    """Invented items, and a text around an edited copy of each."""
    rnd = random.Random(12)
    words = lambda n: [f"w{rnd.randrange(3000)}" for _ in range(n)]
    items = [words(n) for n in lengths for _ in range(copies)]
    texts = []
    for item in items:
        copy, edits = list(item), int(EDITS * len(item)) if edited else 0
        # Edits at even distances leave the shortest unedited stretches.
        for e in range(edits):
            at = (e + 1) * len(item) // (edits + 1)
            copy[at] = rnd.choice(["", f"{copy[at]} new{e}", f"new{e}"])
        texts.append(" ".join(words(rnd.randint(0, 60)) + copy + words(rnd.randint(0, 60))))
    return items, texts


@pytest.mark.parametrize("edited", [False, True])
def test_recall_by_item_length_and_distance(spark, edited):
    lengths, copies = (1, 3, 5, 13, 14, 20, 21, 30, 31, 46, 60, 150), 60
    items, texts = items_and_texts(lengths, copies, edited)
    benchmark = spark.createDataFrame([*enumerate(map(" ".join, items))], "item_id bigint, text string")
    found = {r.doc_id: {x.item_id: x.distance for x in r.leaks} for r in find_leaks(documents(spark, texts), benchmark).collect()}
    for i, length in enumerate(lengths):
        own = range(i * copies, (i + 1) * copies)
        recall = np.mean([j in found[j] for j in own])
        assert recall >= (0.9 if edited and length >= 14 else 1), length
    for i in range(0, len(texts), 7):
        for item, distance in found[i].items():
            assert distance == plain_distance(items[item], texts[i].split()) <= EDITS * len(items[item])


def test_clean_and_odd_documents_stay(spark, odd_texts):
    items, texts = items_and_texts((20, 40), 10, edited=False)
    rows = [*enumerate(map(" ".join, items)), (97, ""), (98, None), (None, "x")]
    benchmark = spark.createDataFrame(rows, "item_id bigint, text string")
    docs = documents(spark, texts + odd_texts)
    kept = {r.doc_id for r in drop_contaminated(docs, benchmark).collect()}
    assert kept == {r.doc_id for r in docs.collect()} - set(range(len(texts)))
    assert drop_contaminated(docs, benchmark.limit(0)).count() == docs.count()
    assert drop_contaminated(docs.limit(0), benchmark).count() == 0


def test_tables_of_few_keys_are_small():
    keys = np.random.default_rng(4).integers(0, 1 << 64, 1000, np.uint64)
    table = key_table(keys)
    assert table[keys >> np.uint64(65 - len(table).bit_length())].all()
    assert 32 * len(keys) <= len(table) <= 64 * len(keys)
