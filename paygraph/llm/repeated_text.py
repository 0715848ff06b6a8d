"""Removes byte strings that an earlier document already has, by prefix-free parsing.

A rolling hash cuts texts into overlapping phrases, so that every string of the
wanted length lies inside one phrase and equal strings are cut alike wherever they
stand.  Repeated text therefore gives repeated phrases, and only distinct ones
need their suffixes sorted:

1. The parse: all phrase occurrences are sorted by trigger, phrase and document.
   An occurrence is a copy if an earlier document has the same phrase.
2. The dictionary: distinct phrases that share a trigger with others are fetched
   as text, and their sorted suffixes show which strings they have in common.

Phrases carry all the text that a string starting in them reaches, so the order of
their suffixes is that of the corpus, to the depth that matters.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.planning import staged
from .arrow_text import SpanHasher, add_columns, by_bytes, flat_bytes, mixed

#: Bytes of a string that counts as repeated, and of the rolling hash inside it.
LENGTH = 50
ROLL = 20
#: Phrase occurrences that a task gathers before it hands them on.
FLUSH = 1_000_000
#: Bytes of suffixes that are sorted at once.
SORT_BYTES = 32_000_000
# Room for positions in the texts of one pass, the same for all, so that equal strings are cut alike everywhere.
_POSITIONS = np.uint64((1 << 31) - 1)


def parse(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Triggers, phrase hashes, starts and ends of all phrases of the texts in ``data``.

    Each string of ``length`` bytes belongs to the trigger with its smallest
    rolling hash.  A phrase spans the neighbouring strings of one trigger.
    """
    hasher = SpanHasher(data)
    rolled = hasher.all_of(ROLL)
    strings = len(data) - length + 1
    if strings < 1:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64))
    # The position takes the low bits, so a minimum tells where it stands; ties go to the first.
    least, reach, want = (rolled & ~_POSITIONS) | np.arange(len(rolled), dtype=np.uint64), 1, length - ROLL + 1
    while reach < want:
        step = min(reach, want - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    trigger = (least & _POSITIONS).astype(np.int64)
    doc_end = np.repeat(offsets[1:], np.diff(offsets))[:strings]
    whole = np.arange(strings) + length <= doc_end
    change = np.ones(strings, bool)
    change[1:] = (trigger[1:] != trigger[:-1]) | (whole[1:] != whole[:-1]) | (doc_end[1:] != doc_end[:-1])
    starts = np.flatnonzero(change)
    ends = np.append(starts[1:], strings) + length - 1
    use = whole[starts]
    starts, ends = starts[use], ends[use]
    return rolled[trigger[starts]], hasher(starts, ends), starts, ends


def _keys(triggers: np.ndarray, phrases: np.ndarray) -> np.ndarray:
    """24 bits of the trigger, whose other bits choose the bucket, then 40 bits of the phrase."""
    return (triggers & np.uint64(0xFFFFFF)) << np.uint64(40) | phrases >> np.uint64(24)


def _split(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by ``values``, and the borders between equal ones."""
    order = np.argsort(values, kind="stable")
    ordered = values[order]
    return order, np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1], [True]])) if len(values) else np.zeros(1, np.int64)


def _packed(group: np.ndarray, *columns: np.ndarray) -> list[pa.Array]:
    """Rows of one group each: the group, and the columns as bytes."""
    order, borders = _split(group)
    out = [pa.array(group[order][borders[:-1]].astype(np.int64))]
    for column in columns:
        column = column[order]
        out.append(pa.array([column[a:b].tobytes() for a, b in zip(borders[:-1], borders[1:])], pa.binary()))
    return out


def _unpacked(table: pa.Table, name: str, kind) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)


def among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which ``values`` occur in ``ordered``, an ascending array; costs no pass over the latter."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def _runs(starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximal runs of the bytes that the spans cover, none across ``offsets``."""
    change = np.zeros(int(offsets[-1]) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, ends, -1)
    inside = np.cumsum(change)[:-1] > 0
    border = np.zeros(len(inside) + 1, bool)
    border[offsets] = True
    first = inside & (border[:-1] | ~np.concatenate([[False], inside[:-1]])[: len(inside)])
    last = inside & (border[1:] | ~np.concatenate([inside[1:], [False]])[: len(inside)])
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id``, ``text_hash``, ``start`` and ``end`` of bytes covered by strings of earlier documents.

    Spans of one document may overlap.  ``text_hash`` tells rows with equal ids apart.
    """
    spark = docs.sparkSession
    # Buckets follow the partitions that the cluster was sized for, and so does the memory that one takes.
    # Phrases go from each bucket to each group of documents, so more buckets would mean many more, smaller rows.
    buckets = 2 * int(spark.conf.get("spark.sql.shuffle.partitions")) + 1
    docs = docs.where("doc_id IS NOT NULL").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def flush() -> pa.RecordBatch:
            triggers, keys, ids = (np.concatenate(x) for x in zip(*held))
            held.clear()
            group = (triggers >> np.uint64(24)) % np.uint64(buckets)
            # Ids are sent as their low halves, in rows that share the high half.
            high, place = np.unique(ids >> 32, return_inverse=True)
            columns = _packed(group.astype(np.int64) * len(high) + place, keys, (ids & 0xFFFFFFFF).astype(np.uint32))
            both = columns[0].to_numpy()
            columns[0] = pa.array(both // len(high))
            return pa.RecordBatch.from_arrays([columns[0], pa.array(high[both % len(high)]), *columns[1:]], names=["bucket", "high", "keys", "ids"])

        for batch in batches:
            for part in by_bytes(batch, "text"):
                data, offsets = flat_bytes(part.column(1))
                triggers, phrases, starts, _ = parse(data, offsets, length)
                rows = np.searchsorted(offsets, starts, side="right") - 1
                held.append((triggers, _keys(triggers, phrases), part.column(0).to_numpy()[rows]))
                if sum(len(h[0]) for h in held) > FLUSH:
                    yield flush()
        if held:
            yield flush()

    def compare(table: pa.Table) -> pa.Table:
        """Copies of earlier phrases, and the first of each phrase whose trigger has several."""
        keys, low = _unpacked(table, "keys", np.uint64), _unpacked(table, "ids", np.uint32).astype(np.int64)
        sizes = [len(x) // 8 for x in table.column("keys").to_pylist()]
        ids = np.repeat(table.column("high").to_numpy(), sizes) << 32 | low
        order = np.lexsort((ids, keys))
        keys, ids = keys[order], ids[order]
        fresh = np.concatenate([[True], keys[1:] != keys[:-1]])
        copied = ids > ids[fresh][np.cumsum(fresh) - 1]
        distinct = keys[fresh]
        _, which, n = np.unique(distinct >> np.uint64(40), return_inverse=True, return_counts=True)
        shared = np.zeros(len(keys), bool)
        shared[fresh] = n[which] > 1
        use = copied | shared
        names = ["part", "ids", "keys", "copied"]
        return pa.Table.from_arrays(_packed(ids[use] % buckets, ids[use], keys[use], copied[use]), names=names)

    parsed = docs.mapInArrow(occurrences, "bucket long, high long, keys binary, ids binary")
    marks = staged(parsed.groupBy("bucket").applyInArrow(compare, "part long, ids binary, keys binary, copied binary"), "phrase_marks")

    names = ["doc_id", "text_hash", "start", "end", "trigger", "phrase"]

    def locate(texts: pa.Table, marks: pa.Table) -> pa.Table:
        """Spans of copied phrases, and the text of phrases to compare."""
        ids, keys = _unpacked(marks, "ids", np.int64), _unpacked(marks, "keys", np.uint64)
        copied = _unpacked(marks, "copied", bool)
        marked = keys ^ mixed(ids.view(np.uint64))
        # A group has many slices of text and up to one mark per phrase, so the marks are sorted once for all slices.
        copies, others = np.sort(marked[copied]), np.sort(marked[~copied])
        out = []
        for batch in texts.select(["text", "doc_id", "text_hash"]).combine_chunks().to_batches() if len(ids) else []:
            for part in by_bytes(batch, "text"):
                data, offsets = flat_bytes(part.column(0))
                triggers, phrases, starts, ends = parse(data, offsets, length)
                rows = np.searchsorted(offsets, starts, side="right") - 1
                own = _keys(triggers, phrases) ^ mixed(part.column(1).to_numpy().view(np.uint64)[rows])
                copy = among(own, copies)
                a, b = _runs(*(x[copy] for x in (starts, ends)), offsets)
                n, fetch = len(a), np.flatnonzero(among(own, others))
                a, b = np.concatenate([a, starts[fetch]]), np.concatenate([b, ends[fetch]])
                row = np.searchsorted(offsets, a, side="right") - 1
                text = data.tobytes()
                out.append(pa.Table.from_arrays([
                    part.column(1).take(pa.array(row)), part.column(2).take(pa.array(row)), pa.array(a - offsets[row]), pa.array(b - offsets[row]),
                    pa.concat_arrays([pa.nulls(n, pa.int64()), pa.array((triggers[fetch] >> np.uint64(1)).astype(np.int64))]),
                    pa.array([None] * n + [text[x:y] for x, y in zip(a[n:].tolist(), b[n:].tolist())], pa.binary()),
                ], names=names))
        kinds = [pa.int64()] * 5 + [pa.binary()]
        return pa.concat_tables(out) if out else pa.Table.from_arrays([pa.nulls(0, k) for k in kinds], names=names)

    texts = docs.withColumn("text_hash", F.xxhash64("text")).withColumn("part", F.pmod("doc_id", F.lit(buckets)))
    schema = "doc_id long, text_hash long, start long, end long, trigger long, phrase binary"
    found = staged(texts.groupBy("part").cogroup(marks.groupBy("part")).applyInArrow(locate, schema), "phrases")

    def sort_suffixes(table: pa.Table) -> pa.Table:
        """Strings of these phrases that a phrase of an earlier document has too."""
        data, offsets = flat_bytes(table.column("phrase").combine_chunks())
        ids = table.column("doc_id").to_numpy()
        starts = np.arange(len(data) - length + 1)
        row = np.searchsorted(offsets, starts, side="right") - 1
        inside = starts + length <= offsets[row + 1]
        starts, row = starts[inside], row[inside]
        # Equal strings have equal bytes at a few places, so each share by these can be sorted by itself.
        windows = np.lib.stride_tricks.sliding_window_view(data, length) if len(starts) else None
        share = np.zeros(len(starts), np.uint32)
        for place in range(0, length, 7):
            share = share * np.uint32(0x9E3779B1) + data[starts + place]
        share = (share >> np.uint32(8)) % np.uint32(len(starts) * length // SORT_BYTES + 1)
        copied = np.zeros(len(starts), bool)
        for number in np.unique(share):
            here = np.flatnonzero(share == number)
            suffixes = np.ascontiguousarray(windows[starts[here]]).view(f"S{length}").ravel()
            order = np.argsort(suffixes, kind="stable")
            suffixes, here = suffixes[order], here[order]
            group = np.cumsum(np.concatenate([[False], suffixes[1:] != suffixes[:-1]]))
            first = np.minimum.reduceat(ids[row[here]], np.flatnonzero(np.diff(group, prepend=-1)))
            copied[here] = ids[row[here]] > first[group]
        copied = starts[copied]
        a, b = _runs(copied, copied + length, offsets)
        row = np.searchsorted(offsets, a, side="right") - 1
        base = table.column("start").to_numpy()[row] - offsets[row]
        columns = [table.column(c).combine_chunks().take(pa.array(row)) for c in ("doc_id", "text_hash")]
        return pa.Table.from_arrays([*columns, pa.array(a + base), pa.array(b + base)], names=names[:4])

    compared = (
        found.where("phrase IS NOT NULL").withColumn("bucket", F.pmod("trigger", F.lit(buckets))).groupBy("bucket")
        .applyInArrow(sort_suffixes, "doc_id long, text_hash long, start long, end long")
    )
    return found.where("phrase IS NULL").select(*names[:4]).unionByName(compared)


def _cut(docs: DataFrame, length: int, schema: str, result: Callable[[pa.Array, pa.Array], list]) -> DataFrame:
    """Add the columns that ``result`` makes of each text's remaining bytes and of the runs cut out."""
    spans = repeated_spans(docs, length).groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    # One struct carries what the join needs, under a name that no column of the caller has.
    own = "_cut"
    while own in (c.lower() for c in docs.columns):
        own += "_"
    spans = spans.select(F.struct("doc_id", "text_hash", "spans").alias(own))
    same = (docs["doc_id"] == F.col(f"{own}.doc_id")) & (F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == F.col(f"{own}.text_hash"))
    run = pa.struct([("start", pa.int64()), ("end", pa.int64())])

    def make():
        def columns(batch: pa.RecordBatch) -> list:
            data, offsets = flat_bytes(batch.column(batch.schema.get_field_index("text")))
            spans = batch.column(batch.schema.get_field_index(own))
            rows = np.repeat(np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy())
            ends = [spans.flatten().field(i).to_numpy() + offsets[rows] for i in (0, 1)]
            a, b = _runs(*ends, offsets)
            row = np.searchsorted(offsets, a, side="right") - 1
            counts = np.bincount(row, minlength=len(spans))
            removed = pa.StructArray.from_arrays([pa.array(a - offsets[row]), pa.array(b - offsets[row])], fields=list(run))
            removed = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), removed)
            change = np.zeros(len(data) + 1, np.int8)
            change[a] += 1
            np.subtract.at(change, b, 1)
            stay = np.cumsum(change, dtype=np.int8)[:-1] == 0
            left = np.concatenate([[0], np.cumsum(stay)])[offsets]
            kept = pa.Array.from_buffers(pa.large_binary(), len(spans), [None, pa.py_buffer(left.astype(np.int64)), pa.py_buffer(data[stay])])
            return result(kept, removed)

        return columns

    joined = docs.join(spans, same, "left").withColumn(own, F.col(f"{own}.spans"))
    return add_columns(joined, schema, make).drop(own)


def cut_repeated(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Add ``kept`` (the remaining bytes) and ``removed`` (the maximal runs cut out, as structs of start and end).

    A byte goes if a string of ``length`` bytes around it also stands in a
    document with a smaller ``doc_id``, as the texts were before any cut.
    Matches never cross documents.  Null texts are empty.  Rows that share an id
    are not earlier than each other, and rows without one neither lose nor
    remove anything.  Columns named like the new ones are replaced.
    """
    schema = "kept binary, removed array<struct<start:bigint,end:bigint>>"
    return _cut(docs, length, schema, lambda kept, removed: [kept.cast(pa.binary()), removed])


def without_repeated_text(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """All documents with their repeated bytes cut from ``text``; characters that a cut leaves incomplete go too."""
    decoded = lambda kept, _: [pa.array([k.decode(errors="ignore") for k in kept.to_pylist()], pa.string())]
    return _cut(docs, length, "text string", decoded).select(*docs.columns)
