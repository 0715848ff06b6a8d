"""Learned categories on messages made up for the test."""

from __future__ import annotations

import math

from paygraph.operators.learned_labels import suggest_labels
from paygraph.plans import archive_queries as aq

SCHEMA = "line_id bigint, message_norm string, categories array<string>"


def test_words_that_go_with_a_category_suggest_it(spark):
    rows = [(i, f"pizza at luigi's {i}", ["food"]) for i in range(6)]
    rows += [(10 + i, f"taxi to the airport {i}", ["transportation"]) for i in range(4)]
    rows += [(20, "dinner, Luigi!".lower(), ["uncategorized"]), (21, "airport", ["uncategorized"])]
    rows += [(22, "", ["uncategorized"]), (23, None, ["uncategorized"]), (24, "zzz", ["uncategorized"])]
    got = {r.line_id: r for r in suggest_labels(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {i: r.category for i, r in got.items()} == {20: "food", 21: "transportation", 22: "food", 23: "food", 24: "food"}
    assert [got[i].known_words for i in range(20, 25)] == [1, 1, 0, 0, 0]
    assert math.isclose(got[22].probability, 7 / 14)
    # luigi is in 6 of 6 food messages and in none of the others, with one more added to each count.
    scores = [7 / 14 * 7 / 8, 5 / 14 * 1 / 6, 1 / 14 * 1 / 2, 1 / 14 * 1 / 2]
    assert math.isclose(got[20].probability, scores[0] / sum(scores))


def test_nothing_to_learn_from(spark):
    rows = [(1, "abc", ["uncategorized"])]
    assert suggest_labels(spark.createDataFrame(rows, SCHEMA)).first().probability == 0.25
    assert suggest_labels(spark.createDataFrame([], SCHEMA)).collect() == []


def test_every_uncategorized_payment_gets_a_suggestion(spark, sf_small):
    missed = aq.categorize_payments(spark, sf_small).where("array_contains(categories, 'uncategorized')")
    got = aq.learned_message_labels(spark, sf_small)
    assert sorted(r.line_id for r in got.collect()) == sorted(r.line_id for r in missed.collect())
