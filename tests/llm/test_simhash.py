from __future__ import annotations

import random

import numpy as np
import xxhash
from sample_docs import documents

from paygraph.llm.simhash import drop_near_duplicates, fingerprint, near_duplicate_groups, trie_self_join
from paygraph.operators.components import connected_components


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints(odd_texts):
    for text in odd_texts:
        if len(text or "") < 10_000:
            assert fingerprint(text) == plain_fingerprint(text)


def test_trie_join_finds_every_close_pair():
    rnd = random.Random(1)
    near = rnd.getrandbits(64)
    values = list({near ^ (1 << rnd.randrange(64)) ^ (1 << rnd.randrange(64)) for _ in range(150)} | {rnd.getrandbits(64) for _ in range(50)})
    a, b = trie_self_join(np.array(values, np.uint64), np.zeros(len(values), np.int64), list(range(63, -1, -1)), 2)
    found = sorted(tuple(sorted(p)) for p in zip(a.tolist(), b.tolist()))
    n = range(len(values))
    assert found == [(i, j) for i in n for j in n if i < j and (values[i] ^ values[j]).bit_count() <= 2]


def components(nodes, links):
    best = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            best[a] = best[b] = min(best[a], best[b])
    return best


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(30)] + [(200, 201), (201, 202), (202, 200), (300, 300)]
    rows = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    roots = {r.node: r.root for r in rows}
    nodes = {x for p in links for x in p if p[0] != p[1]}
    assert set(roots) == nodes
    want = components(nodes, [p for p in links if p[0] != p[1]])
    assert len(set(roots.values())) == len(set(want.values()))
    assert len({(roots[n], want[n]) for n in nodes}) == len(set(want.values()))


def test_groups_equal_brute_force(spark, odd_texts):
    rnd = random.Random(3)
    base = " ".join(rnd.choice(["red", "blue", "green", "pay", "rent"]) + str(rnd.randrange(99)) for _ in range(400)).split()
    copies = [" ".join([*base[:i], "new", *base[i + 1 :]]) for i in range(0, 400, 20)]
    texts = [t for t in odd_texts if len(t or "") < 10_000] + copies + ["x", "X"]
    prints = [plain_fingerprint(t) for t in texts]
    n = range(len(texts))
    want = components(n, [(i, j) for i in n for j in n if i < j and (prints[i] ^ prints[j]).bit_count() <= 2])
    docs = documents(spark, texts)
    rows = near_duplicate_groups(docs).collect()
    assert {r.doc_id: r.component_id for r in rows} == want
    assert len({want[i] for i in n if texts[i] in copies}) < len(copies)
    assert {r.doc_id for r in drop_near_duplicates(docs).collect()} == set(want.values())
    assert drop_near_duplicates(docs.limit(0)).count() == 0
