"""Benchmark passages in documents, edited ones included, found by the pieces that edits leave whole.

An item that may differ by d word edits is cut into d + 1 pieces.  However the
edits fall, they miss at least one piece, so every such copy of the item holds a
piece word for word.  Each place that shares a piece is a candidate, and the edit
distance between the item and the words around it decides.
"""

from __future__ import annotations

from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrow_text import add_columns, keep_where, mixed, word_hashes

#: Words by which a piece is looked up at most; the edit distance covers the rest of a longer one.
LONGEST_PIECE = 6
#: Items whose pieces are sent to the tasks at once; a larger benchmark takes several passes.
BLOCK_ITEMS = 5_000
#: Words around candidates that are compared at once.
_REGION_WORDS = 200_000
#: The largest table of keys has two to the power of this many places.
_TABLE_BITS = 22


def run_keys(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` words."""
    n = max(0, len(words) - length + 1)
    keys = np.zeros(n, np.uint64)
    for i in range(length):
        keys = keys * np.uint64(0x9E3779B97F4A7C15) + words[i : i + n]
    return mixed(keys)


def edit_distance_within(item: np.ndarray, region: np.ndarray) -> np.ndarray:
    """The fewest word edits that turn ``item`` into any run of words of ``region``; for matrices, row by row."""
    row = np.zeros((*region.shape[:-1], region.shape[-1] + 1), np.int32)
    steps = np.arange(row.shape[-1], dtype=np.int32)
    for n in range(1, item.shape[-1] + 1):
        new = row + 1
        np.minimum(new[..., 1:], row[..., :-1] + (region != item[..., n - 1 : n]), out=new[..., 1:])
        # Words of the region that the item lacks cost one each, along the row.
        row = np.minimum.accumulate(new - steps, axis=-1) + steps
    return row.min(axis=-1)


class Pieces(NamedTuple):
    """The sorted keys of all pieces of one length, their items and places in them, and a table that rules out most other keys."""

    keys: np.ndarray
    items: np.ndarray
    places: np.ndarray
    table: np.ndarray

    def near(self, keys: np.ndarray) -> np.ndarray:
        """Where ``keys`` has those that the table does not rule out."""
        return np.flatnonzero(self.table[keys >> np.uint64(65 - len(self.table).bit_length())])


def key_table(keys: np.ndarray) -> np.ndarray:
    """Marks the first bits of ``keys``.  It has 32 places or more for each key up to its largest size; small tables stay in the processor's cache."""
    bits = min(_TABLE_BITS, max(10, len(keys).bit_length() + 5))
    table = np.zeros(1 << bits, bool)
    table[keys >> np.uint64(64 - bits)] = True
    return table


class Items(NamedTuple):
    """Benchmark items as word hashes, with the most edits that each may have and the pieces by length."""

    ids: list[int]
    words: list[np.ndarray]
    limits: np.ndarray
    pieces: dict[int, list[tuple[int, int, int]]]

    @classmethod
    def prepare(cls, rows: list, edits: float) -> Items:
        hashes, offsets = word_hashes(pa.array([r.text for r in rows], pa.string()))
        words = [hashes[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
        limits = np.array([int(edits * len(w)) for w in words])
        pieces: dict[int, list] = {}
        for i, (own, limit) in enumerate(zip(words, limits.tolist())):
            for places in np.array_split(np.arange(len(own)), limit + 1) if len(own) else []:
                places = places[:LONGEST_PIECE]
                pieces.setdefault(len(places), []).append((int(run_keys(own[places], len(places))[0]), i, int(places[0])))
        return cls([r.item_id for r in rows], words, limits, pieces)

    def lookups(self) -> dict[int, Pieces]:
        out = {}
        for length, found in self.pieces.items():
            keys, items, places = (np.array(x, kind) for x, kind in zip(zip(*sorted(found)), (np.uint64, np.int64, np.int64)))
            out[length] = Pieces(keys, items, places, key_table(keys))
        return out

    def candidates(self, words: np.ndarray, offsets: np.ndarray, lookups: dict[int, Pieces]) -> np.ndarray:
        """Distinct rows (item, text, stretch) for all shared pieces.

        The item would start in that stretch of the text, counted in steps of its limit plus one word.
        """
        found = [np.zeros((3, 0), np.int64)]
        for length, pieces in lookups.items():
            keys = run_keys(words, length)
            at = pieces.near(keys)
            first = np.searchsorted(pieces.keys, keys[at], side="left")
            n = np.searchsorted(pieces.keys, keys[at], side="right") - first
            which, at = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum()), np.repeat(at, n)
            item, text = pieces.items[which], np.searchsorted(offsets, at, side="right") - 1
            found.append(np.stack([item, text, (at - offsets[text] - pieces.places[which]) // (self.limits[item] + 1)]))
        rows = np.concatenate(found, axis=1)
        rows = rows[:, np.lexsort(rows)]
        return rows[:, np.append(True, (np.diff(rows, axis=1) != 0).any(axis=0))[: rows.shape[1]]].T


def find_leaks(docs: DataFrame, benchmark: DataFrame, edits: float = 0.2, kind_of_items: type[Items] = Items) -> DataFrame:
    """Add ``leaks``: the benchmark items in each document, as structs of ``item_id``, ``distance`` and ``words``.

    An item counts if at most the share ``edits`` of its ``words`` must change to
    give a run of words of the document.  ``benchmark`` has ``item_id`` and
    ``text``; items without words are in no document.  Texts without words hold
    no items, and an empty benchmark leaves every document clean.  ``kind_of_items`` says
    how candidates are looked up.
    """
    if not 0 <= edits < 1:
        raise ValueError("edits must be at least 0 and below 1")
    schema = "leaks array<struct<item_id:bigint,distance:int,words:int>>"
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("distance", pa.int32()), ("words", pa.int32())]))
    rows = benchmark.select("item_id", "text").where("item_id IS NOT NULL AND text IS NOT NULL").toLocalIterator()
    out = docs.withColumn("leaks", F.expr("cast(array() as array<struct<item_id:bigint,distance:int,words:int>>)"))
    while block := list(islice(rows, BLOCK_ITEMS)):
        items = kind_of_items.prepare(block, edits)
        earlier = out.withColumnRenamed("leaks", "_earlier")
        out = add_columns(earlier, schema, lambda items=items: _finder(items, kind))
        out = out.withColumn("leaks", F.concat("_earlier", "leaks")).drop("_earlier")
    return out


def _finder(items: Items, kind: pa.DataType):
    lookups = items.lookups()
    sizes = np.array([len(w) for w in items.words])

    def columns(batch: pa.RecordBatch) -> list:
        words, offsets = word_hashes(batch.column(batch.schema.get_field_index("text")))
        leaks: list[dict] = [{} for _ in range(batch.num_rows)]
        candidates = items.candidates(words, offsets, lookups)
        candidate_sizes = sizes[candidates[:, 0]]
        for size in np.unique(candidate_sizes).tolist():
            same, limit = candidates[candidate_sizes == size], int(items.limits[sizes == size][0])
            block = max(1, _REGION_WORDS // size)
            for first in range(0, len(same), block):
                item, text, stretch = same[first : first + block].T
                wanted = np.stack([items.words[i] for i in item.tolist()])
                region = _regions(words, offsets, text, stretch * (limit + 1), size, limit)
                # Item words that are nowhere in the region cost an edit each; most candidates end here.
                missing = np.zeros(len(item), np.int64)
                for n in range(size):
                    missing += ~(region == wanted[:, n : n + 1]).any(axis=1)
                near = np.flatnonzero(missing <= limit)
                for i, distance in zip(near.tolist(), edit_distance_within(wanted[near], region[near]).tolist()):
                    if distance <= limit:
                        own = leaks[text[i]]
                        own[int(item[i])] = min(distance, own.get(int(item[i]), distance))
        found = [[{"item_id": items.ids[i], "distance": d, "words": len(items.words[i])} for i, d in sorted(x.items())] for x in leaks]
        return [pa.array(found, kind)]

    return columns


def _regions(words: np.ndarray, offsets: np.ndarray, text: np.ndarray, start: np.ndarray, size: int, limit: int) -> np.ndarray:
    """The words that an item may cover which starts within ``limit`` words after ``start``; zeros outside its text."""
    # Edits before the shared piece shift the start, and all edits together the end, by up to the limit.
    at = (offsets[text] + start)[:, None] + np.arange(-limit, size + 2 * limit)
    inside = (at >= offsets[text][:, None]) & (at < offsets[text + 1][:, None])
    return np.where(inside, words[np.clip(at, 0, len(words) - 1)], np.uint64(0))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, edits: float = 0.2, kind_of_items: type[Items] = Items) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    return keep_where(docs, lambda texts: find_leaks(texts, benchmark, edits, kind_of_items), F.size("leaks") == 0)
