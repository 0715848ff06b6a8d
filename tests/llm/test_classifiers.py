from __future__ import annotations

import random

import pytest
from sample_docs import documents

from paygraph.llm.quality import add_quality
from paygraph.llm.toxicity import add_toxicity

#: Made-up texts: label 1 has plain sentences or a mild insult, as the operator needs.
rnd = random.Random(4)
WORDS = ["".join(rnd.choice("aeioulnrst") for _ in range(rnd.randint(2, 7))) for _ in range(400)]


def sentence(n=40):
    return " ".join(rnd.choice(WORDS) for _ in range(n))


def held_out_accuracy(spark, add, texts, labels):
    known = spark.createDataFrame([(i, v) for i, v in enumerate(labels) if i % 4], "doc_id bigint, label int")
    rows = add(documents(spark, texts), known).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    assert all(0 <= r.score <= 1 for r in rows)
    held = [r for r in rows if r.doc_id % 4 == 0 and labels[r.doc_id] is not None]
    return sum((r.score >= 0.5) == labels[r.doc_id] for r in held) / len(held)


def test_quality_tells_prose_from_shouting(spark, odd_texts):
    good, bad = [sentence() for _ in range(200)], [sentence().upper().replace(" ", "!! ") for _ in range(200)]
    assert held_out_accuracy(spark, add_quality, good + bad + odd_texts, [1] * 200 + [0] * 200 + [None] * len(odd_texts)) > 0.95


def test_toxicity_finds_a_few_words(spark, odd_texts):
    clean, toxic = [sentence() for _ in range(300)], [f"{sentence(20)} you {rnd.choice(['wretch', 'Blockhead'])} {sentence(20)}" for _ in range(100)]
    assert held_out_accuracy(spark, add_toxicity, clean + toxic + odd_texts, [0] * 300 + [1] * 100 + [None] * len(odd_texts)) > 0.95


def test_toxicity_finds_rare_wording_among_much_common_wording(spark):
    rude = ["".join(rnd.choice("bdgkmpvz") for _ in range(7)) for _ in range(600)]
    texts = [sentence() for _ in range(300)] + [" ".join(rnd.choices(rude, k=40)) for _ in range(100)]
    texts += [f"{sentence(10)} clodhopper {sentence(10)}" for _ in range(12)]
    known = spark.createDataFrame([(i, int(i >= 300)) for i in range(len(texts) - 2)], "doc_id bigint, label int")
    score = {r.doc_id: r.score for r in add_toxicity(documents(spark, texts + [sentence(20)]), known).collect()}
    assert min(score[len(texts) - 2], score[len(texts) - 1]) > 0.5 > score[len(texts)]


@pytest.mark.parametrize("add", [add_quality, add_toxicity])
def test_one_label_none_and_no_documents(spark, add):
    docs = documents(spark, ["a b", None]).withColumnRenamed("source", "score")
    labels = lambda rows: spark.createDataFrame(rows, "doc_id bigint, label int")
    assert {r.score for r in add(docs, labels([(0, 1), (1, None), (None, 0)])).collect()} == {1.0}
    assert {r.score for r in add(docs, labels([])).collect()} == {0.5}
    assert add(docs.limit(0), labels([(0, 1)])).count() == 0
