from __future__ import annotations

import random

import numpy as np
from sample_docs import documents

from paygraph.llm.decontamination import drop_contaminated, edit_distance_within, find_leaks

rnd = random.Random(8)
WORDS = ["".join(rnd.choice("abcdefgh") for _ in range(rnd.randint(1, 6))) for _ in range(2000)]


def words(n):
    return [rnd.choice(WORDS) for _ in range(n)]


def plain_distance(item, region):
    row = [0] * (len(region) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(region, 1):
            new.append(min(row[j] + 1, new[j - 1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_edit_distance():
    for _ in range(200):
        item, region = ([rnd.randrange(4) for _ in range(rnd.randint(a, 9))] for a in (1, 0))
        assert edit_distance_within(np.array(item), np.array(region, np.int64)) == plain_distance(item, region)


def test_finds_edited_items_and_leaves_clean_documents(spark, odd_texts):
    items = [words(rnd.randint(15, 60)) for _ in range(60)]
    texts = []
    for item in items:
        copy = [rnd.choice(WORDS) if rnd.random() < 0.08 else w for w in item]
        texts.append(" ".join(words(50)) + ". " + " ".join(copy).upper() + "! " + " ".join(words(80)))
    benchmark = spark.createDataFrame([*enumerate(map(" ".join, items)), (97, ""), (98, None), (None, "x")], "item_id bigint, text string")
    docs = documents(spark, texts + odd_texts)
    found = {r.doc_id: [x.item_id for x in r.leaks] for r in find_leaks(docs, benchmark).collect()}
    assert sum(found[i] == [i] for i in range(60)) >= 57
    assert not any(found[i] for i in range(60, len(found)))
    assert drop_contaminated(docs, benchmark).count() == sum(not x for x in found.values())
    assert drop_contaminated(docs, benchmark.limit(0)).count() == len(found)
    assert drop_contaminated(docs.limit(0), benchmark).count() == 0


def test_finds_all_items_up_to_the_edit_limit_at_any_length(spark):
    items = [words(n) for n in range(1, 41) for _ in range(3)]
    texts = []
    for item in items:
        copy = list(item)
        # Edits at even distances leave the shortest unedited stretches.
        edits = len(item) // 5
        for e in range(edits):
            at = (e + 1) * len(item) // (edits + 1)
            copy[at] = rnd.choice(["", f"{copy[at]} new{e}", f"new{e}"])
        texts.append(" ".join(words(30) + copy + words(30)))
    benchmark = spark.createDataFrame([*enumerate(map(" ".join, items))], "item_id bigint, text string")
    found = {r.doc_id: {x.item_id: x.distance for x in r.leaks} for r in find_leaks(documents(spark, texts), benchmark).collect()}
    for i, text in enumerate(texts):
        near = {j: plain_distance(item, text.split()) for j, item in enumerate(items)} if i % 10 == 0 else {i: plain_distance(items[i], text.split())}
        assert near[i] <= len(items[i]) // 5
        assert {j: d for j, d in near.items() if d <= len(items[j]) // 5}.items() <= found[i].items()
        assert i % 10 or len(found[i]) == sum(d <= len(items[j]) // 5 for j, d in near.items())
