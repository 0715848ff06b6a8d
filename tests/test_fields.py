"""The inventory of JSON fields, over texts made up for the test."""

from __future__ import annotations

from paygraph.operators import fields as fd


def test_fields_at_every_depth_and_texts_that_are_no_object():
    text = '{"a": [{"b": 1}, {"b": null}, [2.5, "x"]], "c": {}, "d": true, "E": ' + "9" * 5000 + "}"
    assert fd.fields_of(text) == {
        ("a", "array"), ("a[]", "object"), ("a[].b", "number"), ("a[].b", "null"), ("a[]", "array"), ("a[][]", "number"),
        ("a[][]", "string"), ("c", "object"), ("d", "boolean"), ("E", "number"),
    }
    for other in (None, "", "[1]", "7", "null", '{"a": NaN}', '{"a": 1', '{"a": 1} x', "{}", "[" * 200_000):
        assert fd.fields_of(other) == set()


def test_lines_count_once_per_field_and_again_when_repeated(spark, monkeypatch):
    monkeypatch.setattr(fd, "MOST_HELD", 1)
    rows = [("2020_02", '{"a": [1, 2, 3]}'), ("2020_01", '{"a": [4]}'), ("2020_01", '{"a": [4]}'), ("2020_03", '{"a": "\\ud800"}'), ("2020_04", "junk"), ("2020_04", None)]
    lines = spark.createDataFrame(rows, "archive_month string, value string")
    got = sorted(tuple(r) for r in fd.field_inventory(lines).collect())
    assert got == [("a", "array", 3, "2020_01", "2020_02"), ("a", "string", 1, "2020_03", "2020_03"), ("a[]", "number", 3, "2020_01", "2020_02")]
    assert fd.field_inventory(lines.limit(0)).count() == 0
