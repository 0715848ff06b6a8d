from __future__ import annotations

import zlib
from collections import defaultdict

from sample_docs import documents

from paygraph.llm.sharding import shard_documents


def test_every_row_has_a_place_and_sizes_are_near_equal(spark, odd_texts):
    texts = [t for t in odd_texts if len(t or "") < 10_000] * 20 + ["one common text"] * 1500
    rows = shard_documents(documents(spark, texts), 4).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    slots, sizes, shards = defaultdict(list), defaultdict(int), defaultdict(set)
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 1, zlib.crc32(data))
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
        shards[data].add(r.shard)
    assert set(slots) == {0, 1, 2, 3}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) < 1.1 * min(sizes.values())
    # Only a text that overfills ranges, or fewer texts than there are borders, lie in several shards.
    assert sum(len(s) > 1 for s in shards.values()) <= 3


def test_few_rows_and_none(spark):
    assert [(r.shard, r.slot) for r in shard_documents(documents(spark, [None]), 16).collect()] == [(0, 0)]
    assert shard_documents(documents(spark, ["a"]).limit(0), 16).count() == 0


def test_small_groups_stay_whole_beside_a_frequent_text(spark):
    # Every third document is the same; the others come in groups that are far smaller than a range.
    texts = [("one common text %5d" % (0 if i % 3 == 0 else 1 + i % 4000)) for i in range(48_000)]
    shards = defaultdict(set)
    sizes = defaultdict(int)
    for r in shard_documents(documents(spark, texts), 16).collect():
        shards[texts[r.doc_id]].add(r.shard)
        sizes[r.shard] += r.size
    assert [t for t, s in shards.items() if len(s) > 1] == [texts[0]]
    assert max(sizes.values()) < 1.1 * min(sizes.values())
