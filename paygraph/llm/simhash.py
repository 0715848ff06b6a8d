"""Near-duplicate documents by SimHash fingerprints, joined through a binary trie.

Fingerprints within ``distance`` bits of each other agree on all but ``distance``
of any ``distance + 2`` equal parts, so at least two parts are equal.  For every
choice of two parts, fingerprints that agree on them meet in one task, where a
trie over the remaining bits is joined with itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.planning import staged
from ..operators.components import connected_components
from .arrow_text import add_columns


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """64 bits, each set if it is set in over half the XXH64 hashes of the text's word shingles."""
    import xxhash

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle + 1)
    spans = zip(starts[:n].tolist(), ends[min(shingle, len(words)) - 1 :].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], seed) for a, b in spans), "<u8", n)
    ones = np.zeros(64, np.int64)
    for first in range(0, n, 4096):
        bits = np.unpackbits(hashes[first : first + 4096].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def add_fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Add ``fingerprint`` (long with the 64 bits); texts without words have fingerprint zero."""

    def make():
        def columns(batch: pa.RecordBatch) -> list:
            texts = batch.column(batch.schema.get_field_index("text")).to_pylist()
            return [pa.array(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))]

        return columns

    return add_columns(docs, "fingerprint long", make)


def trie_self_join(values: np.ndarray, groups: np.ndarray, bits: list[int], budget: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of ``values`` in one group that differ in at most ``budget`` of ``bits``.

    The trie is implicit: a node is a run of the values sorted by these bits.
    All pairs of nodes on a level go down together, and a pair ends where the
    bits that differ so far exceed the budget.
    """
    keys = np.zeros(len(values), np.uint64)
    for bit in bits:
        keys = (keys << np.uint64(1)) | ((values >> np.uint64(bit)) & np.uint64(1))
    order = np.lexsort((keys, groups))
    keys, groups = keys[order], groups[order]
    start = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1]])) if len(keys) else np.zeros(0, np.int64)
    end = np.append(start[1:], len(keys))[: len(start)]
    many = end - start > 1
    a0, a1, b0, b1 = start[many], end[many], start[many], end[many]
    spent = np.zeros(len(a0), np.int64)
    for level in range(len(bits)):
        bit = (keys >> np.uint64(len(bits) - 1 - level)) & np.uint64(1)
        ones = np.concatenate([[0], np.cumsum(bit.astype(np.int64))])
        a, b = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
        same = a0 == b0
        children = [
            (a0, a, b0, b, spent, None), (a, a1, b, b1, spent, None),
            (a0, a, b, b1, spent + 1, None), (a, a1, b0, b, spent + 1, ~same),
        ]
        parts = []
        for x0, x1, y0, y1, cost, use in children:
            # A node joined with itself needs two values to hold a pair.
            keep = (x0 < x1) & (y0 < y1) & (cost <= budget) & ((x0 != y0) | (x1 - x0 > 1))
            keep = keep if use is None else keep & use
            parts.append([x[keep] for x in (x0, x1, y0, y1, cost)])
        a0, a1, b0, b1, spent = (np.concatenate(x) for x in zip(*parts))
    # Values are distinct, so every leaf of a group holds one.
    return order[a0], order[b0]


def fingerprint_links(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints at most ``distance`` bits apart, some of them repeated.

    ``fingerprints`` has one row per distinct value.  A value has no more
    neighbours than there are ways to flip so many bits, so the links grow in
    proportion to the values however close together they lie.
    """
    parts = distance + 2
    edges = [64 * i // parts for i in range(parts + 1)]
    masks, rest = [], []
    for x, y in combinations(range(parts), 2):
        same = [*range(edges[x], edges[x + 1]), *range(edges[y], edges[y + 1])]
        masks.append(sum(1 << b for b in same))
        rest.append([b for b in range(63, -1, -1) if b not in same])
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    choices = F.array(*[F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("part")) for i, m in enumerate(signed)])
    dealt = fingerprints.select("fingerprint", F.inline(choices)).repartition("choice", "part")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        for choice, bits in enumerate(rest):
            here = table.column(1).to_numpy() == choice
            values = table.column(0).to_numpy()[here].view(np.uint64)
            a, b = trie_self_join(values, table.column(2).to_numpy()[here], bits, distance)
            yield pa.RecordBatch.from_arrays([pa.array(values[a].view(np.int64)), pa.array(values[b].view(np.int64))], names=["a", "b"])

    return dealt.mapInArrow(run, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """Per document its ``fingerprint`` and ``component_id``, the smallest ``doc_id`` that links lead to.

    Documents link if their fingerprints differ in at most ``distance`` bits.
    Texts without words share fingerprint zero and link like any others.  Null
    ids are never the smallest; a group of them alone has a null component.
    """
    marked = staged(add_fingerprints(docs.select("doc_id", "text"), shingle).select("doc_id", "fingerprint"), "fingerprints")
    distinct = staged(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct_fingerprints")
    roots = connected_components(fingerprint_links(distinct.select("fingerprint"), distance))
    rooted = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    rooted = rooted.withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return marked.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """The document with the smallest ``doc_id`` of each group of near-duplicates, with all its columns.

    Rows that share a ``doc_id`` are kept or dropped together; rows with a null id stay.
    """
    groups = near_duplicate_groups(docs, shingle, distance)
    dropped = groups.where("doc_id > component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti")
