from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sample_docs import documents

from paygraph.llm import fluency

WORD = re.compile("[^\x20\x09-\x0D]+")


def plain_statistics(text):
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    threes = list(zip(words, words[1:], words[2:]))
    often = {t for t, n in Counter(threes).items() if n > 1}
    marked = {i + k for i, t in enumerate(threes) if t in often for k in range(3)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(marked)


def plain_logarithms(texts):
    """Mean negative logarithm of each text's word pairs under a Kneser-Ney model of all texts, kept in dictionaries.

    A text's own pairs are taken off before it is scored.
    """
    texts = [WORD.findall(t or "") for t in texts]
    pairs = Counter(p for t in texts for p in zip(t, t[1:]))
    begun, ended, kinds = Counter(), Counter(b for _, b in pairs), Counter()
    for (a, _), n in pairs.items():
        begun[a] += n
        kinds[a, min(n, 3)] += 1
    cuts = lambda counts: [0, *fluency._discounts([sum(v == k for v in counts.values()) for k in range(1, 5)])]
    of_pairs, of_ends = cuts(pairs), cuts(ended)
    spare = sum(of_ends[min(n, 3)] for n in ended.values()) / 2**fluency.CLASS_BITS

    def logarithm(a, b, own):
        single = (ended[b] - of_ends[min(ended[b], 3)] + spare) / len(pairs)
        left = sum(of_pairs[k] * kinds[a, k] for k in (1, 2, 3)) / begun[a]
        others = pairs[a, b] - own
        return math.log((others - of_pairs[min(others, 3)]) / begun[a] + left * single)

    own = [Counter(zip(t, t[1:])) for t in texts]
    return [-sum(n * logarithm(*p, n) for p, n in o.items()) / (len(t) - 1) if len(t) > 1 else None for t, o in zip(texts, own)]


@pytest.fixture
def prose():
    """Made-up sentences of few words that follow each other in fixed ways."""
    rnd = random.Random(6)
    after = {w: rnd.sample(range(150), 8) for w in range(150)}

    def text(n=120):
        word, out = rnd.randrange(150), []
        for _ in range(n):
            out.append(f"w{word}")
            word = rnd.choice(after[word])
        return " ".join(out)

    return text


def test_statistics_and_perplexity_equal_plain_ones(spark, odd_texts, prose, monkeypatch):
    texts = [*odd_texts, *[prose() for _ in range(60)], "a\na\n\n a\na", "x y z x y z\n"]
    for often in (fluency.FREQUENT, 50):
        monkeypatch.setattr(fluency, "FREQUENT", often)
        rows = {r.doc_id: r for r in fluency.perplexities(documents(spark, texts).coalesce(1)).collect()}
        assert len(rows) == len(texts)
        for i, (text, want) in enumerate(zip(texts, plain_logarithms(texts))):
            assert tuple(rows[i][c] for c in fluency.STATISTICS) == plain_statistics(text)
            assert rows[i].log_perplexity == (None if want is None else pytest.approx(want, abs=0.02))


def test_gibberish_goes_and_prose_stays_with_its_copies(spark, prose):
    rnd = random.Random(7)
    good = [prose() for _ in range(150)]
    gibberish = [" ".join(str(rnd.random()) for _ in range(120)) for _ in range(5)]
    texts = [*good, *good[:1] * 60, *gibberish, "w1 w2 w3", None]
    docs = documents(spark, texts).withColumnRenamed("source", "kept").coalesce(2)
    rows = {r.doc_id: r for r in fluency.judge_fluency(docs).collect()}
    assert [(i, rows[i].log_perplexity) for i in range(210) if not rows[i].kept] == []
    assert not any(rows[i].kept for i in range(210, 217))
    assert [rows[i].base_failed for i in (0, 210, 215, 216)] == [False, False, True, True]
    assert fluency.judge_fluency(docs.limit(0)).count() == 0


def test_sums_of_many_buckets_stay_small():
    rnd = np.random.default_rng(8)
    documents, buckets = 2_000, 40
    want, found = np.zeros(documents), []
    for _ in range(buckets):
        row, logs = np.sort(rnd.integers(0, documents - 1, 400)).astype(np.uint64), -rnd.random(400)
        np.add.at(want, row.astype(int), logs)
        found.append(fluency._sums_by_document(row, logs))
    found.append(fluency._sums_by_document(np.zeros(0, np.uint64), np.zeros(0)))
    table = pa.table(dict(zip(("n", "rows", "sums"), zip(*found))))
    assert fluency._total_by_document(table, documents) == pytest.approx(want, abs=1e-5)
    # A sum takes four bytes; the document it belongs to adds little.
    assert sum(len(rows) + len(sums) for _, rows, sums in found) < 5 * sum(n for n, _, _ in found)


def test_repeated_ids_and_texts_without_pairs_keep_their_rows(spark, prose):
    texts = [prose(), None, "", "word", prose(), "two words"]
    docs = documents(spark, texts).withColumn("doc_id", F.expr("doc_id div 2")).withColumn("lang", F.expr("nullif(lang, lang)"))
    rows = sorted((r.doc_id, r.n_words, r.log_perplexity) for r in fluency.perplexities(docs.coalesce(1)).collect())
    logs = [None if x is None else pytest.approx(x, abs=0.02) for x in plain_logarithms(texts)]
    assert rows == [(0, 0, None), (0, 120, logs[0]), (1, 0, None), (1, 1, None), (2, 2, logs[5]), (2, 120, logs[4])]
