"""Inventory of the JSON fields that archived records hold, to notice when their shape changes."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A task passes its counts on whenever it holds this many, so keys that never repeat need no more memory.
MOST_HELD = 100_000
_TYPES = {dict: "object", list: "array", str: "string", int: "number", float: "number", bool: "boolean", type(None): "null"}


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def fields_of(text: str | None) -> set[tuple[str, str]]:
    """Every (path, type) in the text of one JSON object; nothing for other texts.

    Numbers are read as floats, since whole numbers of any length would take long to read.
    """
    try:
        record = json.loads(text or "", parse_constant=_refuse, parse_int=float, parse_float=float)
    except (ValueError, RecursionError):
        return set()
    if not isinstance(record, dict):
        return set()
    found, open_values = set(), [("", record)]
    while open_values:
        path, value = open_values.pop()
        if isinstance(value, dict):
            inner = [(f"{path}.{key}" if path else key, v) for key, v in value.items()]
        else:
            inner = [(f"{path}[]", v) for v in value]
        found.update((p, _TYPES[type(v)]) for p, v in inner)
        open_values.extend((p, v) for p, v in inner if isinstance(v, (dict, list)))
    return found


def field_inventory(lines: DataFrame) -> DataFrame:
    """Fields at every depth of ``lines`` (archive_month, value): (path, json_type, lines, first_month, last_month).

    A path joins keys with ``.`` and has ``[]`` for any element of an array.  A line
    counts once per path and type.  Tasks count before the shuffle, so it
    carries fields and months instead of records.  Texts nested too deeply to be read are left out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[tuple[str, str, str]] = Counter()

        def passed_on() -> pa.RecordBatch:
            paths, types, months = zip(*held)
            # Half of a surrogate pair, which JSON can escape in a key, has no UTF-8 form.
            names = [p.encode("utf-8", "replace").decode() for p in paths]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in (names, types, months, list(held.values()))], names=["path", "json_type", "month", "n"])

        for batch in batches:
            for month, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                held.update((*field, month) for field in fields_of(text))
                if len(held) >= MOST_HELD:
                    yield passed_on()
                    held.clear()
        if held:
            yield passed_on()

    counted = lines.select("archive_month", "value").mapInArrow(count, "path string, json_type string, month string, n bigint")
    return counted.groupBy("path", "json_type").agg(F.sum("n").alias("lines"), F.min("month").alias("first_month"), F.max("month").alias("last_month"))
