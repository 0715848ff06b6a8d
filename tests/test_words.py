"""Word counts split on single spaces only, with an exact blocklist."""

from __future__ import annotations

from paygraph.operators import words as wd


def test_split_rules_and_blocklist(spark):
    msgs = spark.createDataFrame([("a  b",), ("a\tb c",), ("",), ("The the",), ("Pizza pizza",)], "message string")
    counts = {r.word: r.n for r in wd.word_counts(msgs).collect()}
    assert counts == {"a": 1, "": 2, "b": 1, "a\tb": 1, "c": 1, "The": 1, "the": 1, "Pizza": 1, "pizza": 1}
    blocklist = spark.createDataFrame([("the",), ("",), ("Pizza",)], "word string")
    kept = {r.word: r.n for r in wd.remove_blocked(wd.word_counts(msgs), blocklist).collect()}
    assert kept == {"a": 1, "b": 1, "a\tb": 1, "c": 1, "The": 1, "pizza": 1}
    assert wd.blocked_total(wd.word_counts(msgs), blocklist).collect()[0].dropped_total == 4
    nothing = spark.createDataFrame([("zzz",)], "word string")
    assert wd.blocked_total(wd.word_counts(msgs), nothing).collect()[0].dropped_total == 0
