"""Labelling cases: substring rules, emoji tokens, case folding."""

from __future__ import annotations

import pytest

from paygraph.operators import labels as lb

CASES = [
    ("Pizza night", ["food"]),
    ("dinner, wine and taxi", ["drinks", "food", "transportation"]),
    ("BEER", ["drinks"]),
    ("alcohol", ["drinks"]),
    ("at the bar", ["drinks"]),
    ("bar tab", ["uncategorized"]),
    ("for my parents", ["bills"]),
    ("gift for the bride", ["transportation"]),
    ("car", ["uncategorized"]),
    ("\U0001F697", ["transportation"]),
    ("\U0001F355", ["food"]),
    ("PG&E", ["bills"]),
    ("[:CAR]", ["transportation"]),
    ("", ["uncategorized"]),
    (None, ["uncategorized"]),
    ("lunch\nrent", ["bills", "food"]),
]


@pytest.fixture(scope="module")
def rules(spark, sf_small):
    return lb.LabelRules.load(spark, sf_small)


def test_labelling_cases(spark, rules):
    df = spark.createDataFrame([(i, m) for i, (m, _) in enumerate(CASES)], "line_id bigint, message string")
    got = {r.line_id: r.categories for r in lb.categorize_payments(df, rules).collect()}
    assert [got[i] for i in range(len(CASES))] == [c for _, c in CASES]


def test_raw_emoji_and_token_normalise_alike(spark, rules):
    df = spark.createDataFrame([(1, "Taxi \U0001F695"), (2, "taxi [:taxi]"), (3, "TAXI [:TAXI]")],
                               "line_id bigint, message string")
    norms = {r.line_id: r.message_norm for r in lb.normalize_messages(df, rules).collect()}
    assert norms[1] == norms[2] == norms[3] == "taxi [:taxi]"


def test_category_edges_fan_out(spark, rules):
    df = spark.createDataFrame([(1, 10, 5, 6, "wine and pizza"), (2, 11, 5, 5, "thanks")],
                               "line_id bigint, payment_id bigint, from_id bigint, to_id bigint, message string")
    edges = lb.category_edges(lb.categorize_payments(df, rules)).collect()
    assert sorted((r.category, r.from_id, r.to_id, r.seq) for r in edges) == [
        ("drinks", 5, 6, 10), ("food", 5, 6, 10), ("uncategorized", 5, 5, 11)]
    assert lb.drop_uncategorized(lb.category_edges(lb.categorize_payments(df, rules))).count() == 2


def test_more_rules_than_a_plan_could_spell_out(spark):
    keywords = tuple(("food" if i % 2 else "bills", f"key{i}.") for i in range(12_000))
    emoji = tuple((f"<{i}>", f"key{i}.") for i in range(12_000))
    payments = spark.createDataFrame([("a KEY11999. b",), ("<4>",), ("none",)], "message string")
    labelled = lb.categorize_payments(payments, lb.LabelRules(keywords, emoji)).collect()
    assert [r.categories for r in labelled] == [["food"], ["bills"], ["uncategorized"]]
