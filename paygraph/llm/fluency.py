"""Quality rules: word counts of each text, and the perplexity of its language model.

The model is a bigram model with modified Kneser-Ney smoothing over all documents.
Words fall into classes by their hash; the counts of single classes are a table of
fixed size, while the table of word pairs grows with the corpus.  So pairs are never
gathered in one place:

1. Texts are read in chunks, and each chunk sends its sorted distinct pairs to
   buckets.  These add up what the smoothing needs to know of each class, and the
   pairs that are so frequent that few of them can exist.
2. Chunks score frequent pairs by themselves and send the others to the same
   buckets, with the documents that hold them.  A bucket's sorted pairs and their
   counts are its part of the model; it sends each document's sum back.

What a document says itself doesn't count as usual: its own pairs are taken off
before it is scored, or words that nobody else has would look certain.

Documents are rejected if their perplexity lies far outside of what is usual for
their language: above for gibberish, below for endless repetition.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.planning import staged
from .arrow_text import SpanHasher, by_bytes, flat_bytes, mixed

#: Classes of words, as a power of two.
CLASS_BITS = 20
#: Word pairs that a task gathers before it sends them on.
CHUNK = 1_000_000
#: A pair is frequent if it makes up more than one in so many of all pairs.
FREQUENT = 1 << 16
#: Texts with fewer words, or with a larger share of words in repeated three-word windows, fail the base rules.
LEAST_WORDS = 50
MOST_REPEATED = 0.5
#: How many times the distance between the quartiles a document may lie below and above them, and the least such distance.
#: Copies of a text make it look easy without making it bad, so only very low values count.
REACH_BELOW, REACH_ABOVE = 5.0, 1.5
LEAST_DISTANCE = 0.5

_PAIR_BITS = 2 * CLASS_BITS
_PAIR_MASK = np.uint64((1 << _PAIR_BITS) - 1)
# An odd factor scatters pairs evenly over their range and can be undone.
_SCATTER = 0x9E3779B97F4A7C15 | 1
_GATHER = pow(_SCATTER, -1, 1 << _PAIR_BITS)
_SPACES = np.isin(np.arange(256), [32, *range(9, 14)])
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
# Sums over classes travel in blocks of this many classes; other results have numbers below zero.
_BLOCK_BITS = CLASS_BITS - 4
_KINDS, _OFTEN = -1, -2

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeated(row: np.ndarray, hashes: np.ndarray, first_too: bool) -> np.ndarray:
    """Which of the hashes occur twice in their row; without ``first_too`` only from the second time on."""
    keys = mixed(hashes + mixed(row.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = keys[order[1:]] == keys[order[:-1]] if len(keys) else []
    out = np.zeros(len(keys), bool)
    out[order] = same[:-1] | same[1:] if first_too else same[:-1]
    return out


class Words:
    """The words of all texts of a column: their hashes, the texts they stand in, and how often each text has what."""

    def __init__(self, column: pa.Array):
        self.data, self.offsets = flat_bytes(column)
        self.hasher, self.n = SpanHasher(self.data), len(column)
        self.text = np.repeat(np.arange(self.n), np.diff(self.offsets))
        self.inside = ~_SPACES[self.data]
        border = np.zeros(len(self.data) + 1, bool)
        border[self.offsets] = True
        self.starts = np.flatnonzero(self.inside & (border[:-1] | ~np.append(False, self.inside)[:-1]))
        ends = np.flatnonzero(self.inside & (border[1:] | ~np.append(self.inside, False)[1:])) + 1
        self.hashes, self.row = self.hasher(self.starts, ends), self.text[self.starts]

    def statistics(self) -> list[np.ndarray]:
        """The ``STATISTICS`` of each text."""
        # UTF-8 continues a character with bytes from 128 to 191.
        characters = self.text[self.inside & (self.data & 0xC0 != 0x80)]
        rows = (self.row, characters, self.text[_SYMBOLS[self.data]], self._repeated_lines(), self._repeated_words())
        return [np.bincount(r, minlength=self.n) for r in rows]

    def _repeated_lines(self) -> np.ndarray:
        """The text of each line with a word that an earlier line equals."""
        breaks = np.flatnonzero(self.data == 10)
        starts = np.union1d(self.offsets[:-1], breaks + 1)
        starts = starts[starts < len(self.data)]
        # A line ends at the next break or with its text.
        ends = np.minimum(np.append(breaks, len(self.data))[np.searchsorted(breaks, starts)], self.offsets[self.text[starts] + 1])
        filled = np.searchsorted(self.starts, ends) > np.searchsorted(self.starts, starts)
        starts, ends = starts[filled], ends[filled]
        row = self.text[starts]
        return row[_repeated(row, self.hasher(starts, ends), False)]

    def _repeated_words(self) -> np.ndarray:
        """The text of each word in a window of three words that the text has twice."""
        first = np.flatnonzero(self.row[2:] == self.row[:-2]) if self.n else np.zeros(0, np.int64)
        odd, words = np.uint64(_SCATTER), self.hashes
        windows = mixed(mixed(words[first] * odd + words[first + 1]) * odd + words[first + 2])
        twice = first[_repeated(self.row[first], windows, True)]
        marked = np.zeros(len(words), bool)
        for step in range(3):
            marked[twice + step] = True
        return self.row[marked]

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Scattered pairs of neighbouring words' classes, and their texts."""
        classes = self.hashes >> np.uint64(64 - CLASS_BITS)
        near = np.flatnonzero(self.row[1:] == self.row[:-1])
        pairs = classes[near] << np.uint64(CLASS_BITS) | classes[near + 1]
        return pairs * np.uint64(_SCATTER) & _PAIR_MASK, self.row[near]


def _classes(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    plain = (pairs * np.uint64(_GATHER) & _PAIR_MASK).astype(np.int64)
    return plain >> CLASS_BITS, plain & ((1 << CLASS_BITS) - 1)


def _pack(values: np.ndarray) -> bytes:
    """Whole numbers below 2**48, compressed byte place by byte place."""
    places = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]
    return pa.compress(np.ascontiguousarray(places.T).tobytes(), codec="zstd", asbytes=True)


def _unpack(packed: bytes, n: int) -> np.ndarray:
    places = np.frombuffer(pa.decompress(packed, 6 * n, codec="zstd", asbytes=True), np.uint8).reshape(6, n)
    out = np.zeros((n, 8), np.uint8)
    out[:, :6] = places.T
    return out.view("<u8").ravel()


def _unpack_all(column: pa.ChunkedArray, sizes: list[int]) -> list[np.ndarray]:
    """The numbers of each row of a packed column; where there are none, the bytes are not looked at."""
    return [_unpack(packed, n) if n else np.zeros(0, np.uint64) for packed, n in zip(column.to_pylist(), sizes)]


def _distinct(pairs: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct pairs and their total counts."""
    if counts is None:
        return np.unique(pairs, return_counts=True)
    order = np.argsort(pairs, kind="stable")
    pairs = pairs[order]
    first = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1])[: len(pairs)])
    return pairs[first], np.add.reduceat(counts[order], first) if len(first) else counts


def _bucket_borders(pairs: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket's part of the sorted pairs begins, and the end."""
    edges = np.array([-(-(b << _PAIR_BITS) // buckets) for b in range(buckets + 1)], np.uint64)
    return np.searchsorted(pairs, edges)


class Model:
    """Smoothed probabilities of word pairs from the counts of single classes and of the pair itself.

    ``sums`` has five rows over all classes: how often each begins a pair, how many
    distinct pairs it begins that occur once, twice and more often, and how many
    distinct pairs it ends.  ``kinds`` tells how many distinct pairs occur 1, 2, 3 and 4 times.
    """

    def __init__(self, sums: np.ndarray, kinds: np.ndarray):
        begun, *begins, ended = sums.astype(float)
        self.total = int(begun.sum())
        cuts = _discounts(kinds)
        self.cuts = np.array([0, *cuts], np.float32)
        self.unit = (1 / np.maximum(begun, 1)).astype(np.float32)
        # A class that begins no pair leaves everything to the single classes.
        self.left = np.where(begun > 0, sum(c * k for c, k in zip(cuts, begins)) / np.maximum(begun, 1), 1).astype(np.float32)
        cut = np.array([0, *_discounts([(ended == k).sum() for k in range(1, 5)])])[np.minimum(ended, 3).astype(int)]
        all_ends = max(ended.sum(), 1)
        self.single = ((ended - cut + cut.sum() / len(ended)) / all_ends + 1e-12).astype(np.float32)

    def logarithms(self, pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Natural logarithms of the probability that each pair's first word is followed by its second."""
        first, second = _classes(pairs)
        seen = (counts - self.cuts[np.minimum(counts, 3)]) * self.unit[first]
        return np.log(np.minimum(seen + self.left[first] * self.single[second], 1))


def _discounts(kinds) -> list[float]:
    """What to take off counts of 1, of 2, and of 3 and more, from how many distinct things occur 1, 2, 3 and 4 times."""
    n = [max(float(k), 1.0) for k in kinds]
    share = n[0] / (n[0] + 2 * n[1])
    return [min(max(k - (k + 1) * share * n[k] / n[k - 1], 0.1), k - 0.1) for k in (1, 2, 3)]


def _held(batches: Iterator[pa.RecordBatch]) -> tuple[pa.Table | None, list[np.ndarray]]:
    """The rows of a partition, and which of them belong to each bucket."""
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return None, []
    table = pa.Table.from_batches(batches)
    bucket = table.column("bucket").to_numpy()
    order = np.argsort(bucket, kind="stable")
    return table, np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1)


def _sums_by_document(row: np.ndarray, logs: np.ndarray) -> tuple[int, bytes, bytes]:
    """How many documents the logarithms belong to, the steps from one's row to the next, packed, and their sums.

    The more buckets there are, the more of these small sums each document gets, and
    plain row numbers would take as much room as the sums.
    """
    rows, which = np.unique(row, return_inverse=True)
    return len(rows), _pack(np.diff(rows, prepend=np.uint64(0))), np.bincount(which, logs, len(rows)).astype(np.float32).tobytes()


def _total_by_document(found: pa.Table, documents: int) -> np.ndarray:
    """What the ``n``, ``rows`` and ``sums`` of all buckets add up to for each document."""
    steps = _unpack_all(found.column("rows"), found.column("n").to_pylist())
    rows = np.concatenate([np.cumsum(s, dtype=np.int64) for s in steps])
    return np.bincount(rows, np.frombuffer(b"".join(found.column("sums").to_pylist()), np.float32), documents)


def fit(docs: DataFrame, buckets: int) -> tuple[Model, np.ndarray, np.ndarray]:
    """The model of single classes over all texts, and the frequent pairs with their counts.

    The result has the same size for any corpus.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            pairs, counts = _distinct(np.concatenate(held))
            held.clear()
            borders = _bucket_borders(pairs, buckets)
            some = np.flatnonzero(np.diff(borders))
            parts = [slice(borders[b], borders[b + 1]) for b in some]
            steps = [np.diff(pairs[p], prepend=np.uint64(0)) for p in parts]
            return pa.RecordBatch.from_arrays(
                [pa.array(some.astype(np.int32)), pa.array([len(s) for s in steps], pa.int32()),
                 pa.array([_pack(s) for s in steps], pa.binary()), pa.array([_pack(counts[p]) for p in parts], pa.binary())],
                names=["bucket", "n", "pairs", "counts"],
            )

        for batch in batches:
            for part in by_bytes(batch, "text"):
                held.append(Words(part.column(0)).pairs()[0])
                if sum(map(len, held)) > CHUNK:
                    yield flush()
        if held:
            yield flush()

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, groups = _held(batches)
        if table is None:
            return
        sums, kinds, often = np.zeros((5, 1 << CLASS_BITS), np.int64), np.zeros(4, np.int64), []
        sizes, packed = table.column("n").to_pylist(), [table.column(c) for c in ("pairs", "counts")]
        for rows in groups:
            steps, counts = ([_unpack(p[i].as_py(), sizes[i]) for i in rows.tolist()] for p in packed)
            pairs, counts = _distinct(np.concatenate([np.cumsum(s, dtype=np.uint64) for s in steps]), np.concatenate(counts).astype(np.int64))
            first, second = _classes(pairs)
            np.add.at(sums[0], first, counts)
            for row, here in enumerate((counts == 1, counts == 2, counts > 2)):
                np.add.at(sums[row + 1], first[here], 1)
            np.add.at(sums[4], second, 1)
            kinds += np.bincount(np.minimum(counts, 5), minlength=6)[1:5]
            # All pairs are more than those so far, so a pair that is not frequent among these is not at all.
            use = counts * FREQUENT > sums[0].sum()
            often.append((pairs[use], counts[use]))
        pairs, counts = (np.concatenate(x) for x in zip(*often))
        use = counts * FREQUENT > sums[0].sum()
        blocks = [b.ravel() for b in sums.reshape(5, -1, 1 << _BLOCK_BITS).transpose(1, 0, 2)]
        rows = [*((i, len(b), _pack(b), b"") for i, b in enumerate(blocks)), (_KINDS, 4, _pack(kinds), b""), (_OFTEN, int(use.sum()), _pack(pairs[use]), _pack(counts[use]))]
        arrays = [pa.array(c, k) for c, k in zip(zip(*rows), (pa.int32(), pa.int32(), pa.binary(), pa.binary()))]
        yield pa.RecordBatch.from_arrays(arrays, names=["bucket", "n", "pairs", "counts"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                blocks[row["bucket"]] = blocks.get(row["bucket"], 0) + _unpack(row["pairs"], row["n"])
        yield pa.RecordBatch.from_arrays([pa.array(list(blocks), pa.int32()), pa.array([b.tobytes() for b in blocks.values()], pa.binary())], names=["bucket", "sums"])

    schema = "bucket int, n int, pairs binary, counts binary"
    sent = docs.select("text").mapInArrow(send, schema).repartition("bucket")
    added = staged(sent.mapInArrow(add_up, schema), "word_pairs")
    merged = added.where(F.col("bucket") != _OFTEN).repartition("bucket").mapInArrow(merge, "bucket int, sums binary")
    sums = {row["bucket"]: np.frombuffer(row["sums"], np.uint64) for row in merged.toArrow().to_pylist()}
    blocks = [sums.get(b, np.zeros(5 << _BLOCK_BITS)).reshape(5, -1) for b in range(1 << CLASS_BITS - _BLOCK_BITS)]
    model = Model(np.hstack(blocks), sums.get(_KINDS, np.zeros(4)))
    least = model.total / FREQUENT

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                pairs, counts = (_unpack(row[c], row["n"]).astype(np.int64) for c in ("pairs", "counts"))
                use = counts > least
                yield pa.RecordBatch.from_arrays([pa.array(pairs[use]), pa.array(counts[use])], names=["pair", "n"])

    often = added.where(F.col("bucket") == _OFTEN).mapInArrow(frequent, "pair long, n long").orderBy("pair").toArrow()
    return model, often.column("pair").to_numpy().astype(np.uint64), often.column("n").to_numpy()


_DOC = ("doc_id", "text_hash", "lang", *STATISTICS, "n_pairs", "frequent_sum")
_DOC_SCHEMA = "doc_id:bigint,text_hash:bigint,lang:string," + ",".join(f"{c}:bigint" for c in (*STATISTICS, "n_pairs")) + ",frequent_sum:double"


def perplexities(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash``, ``lang``, the ``STATISTICS`` and ``log_perplexity`` of each document.

    The last is null for texts of fewer than two words.  Rows of ``docs`` must come in
    the same order when a lost task runs again, as those of a stored table do.
    """
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(
        F.coalesce("text", F.lit("")).alias("text"), F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), F.col("lang").cast("string")
    )
    model, often, often_counts = fit(texts, buckets)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        numbers = count()

        def flush() -> pa.RecordBatch:
            sizes = [len(h[0]) for h in held]
            about = pa.concat_arrays([h[0] for h in held])
            pairs = np.concatenate([h[1] for h in held])
            row = np.concatenate([h[2] + first for h, first in zip(held, np.cumsum([0, *sizes]))])
            held.clear()
            chunk = TaskContext.get().partitionId() << 32 | next(numbers)
            order = np.argsort(pairs, kind="stable")
            pairs, row = pairs[order], row[order]
            fresh = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1])[: len(pairs)])
            counts = np.diff(np.append(fresh, len(pairs)))
            borders = _bucket_borders(pairs[fresh], buckets)
            some = np.flatnonzero(np.diff(borders))
            parts = [slice(borders[b], borders[b + 1]) for b in some]
            ends = np.append(fresh, len(pairs))
            columns = [
                (len(pairs[fresh[p]]), int(ends[p.stop] - ends[p.start]), _pack(np.diff(pairs[fresh[p]], prepend=np.uint64(0))), _pack(counts[p]), _pack(row[ends[p.start] : ends[p.stop]]))
                for p in parts
            ]
            # One more row tells who the documents are; it passes through a bucket on its way.
            columns.append((0, 0, b"", b"", b""))
            kinds = [pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
            lists = pa.ListArray.from_arrays(pa.array([0] * len(columns) + [len(about)], pa.int32()), about)
            return pa.RecordBatch.from_arrays(
                [pa.array(np.append(some, chunk % buckets).astype(np.int32)), pa.array([chunk] * len(columns), pa.int64()),
                 *[pa.array(c, k) for c, k in zip(zip(*columns), kinds)], lists],
                names=["bucket", "chunk", "n", "places", "pairs", "counts", "rows", "docs"],
            )

        for batch in batches:
            for part in by_bytes(batch, "text"):
                words = Words(part.column(0))
                pairs, row = words.pairs()
                n = np.bincount(row, minlength=part.num_rows)
                at = np.minimum(np.searchsorted(often, pairs), max(len(often) - 1, 0))
                known = often[at] == pairs if len(often) else np.zeros(len(pairs), bool)
                # Each frequent pair of a text once, with how often the text has it.
                own, times = np.unique(row[known] * len(often) + at[known], return_counts=True)
                own_row, own_at = np.divmod(own, max(len(often), 1))
                logs = times * model.logarithms(often[own_at], often_counts[own_at] - times)
                sums = np.bincount(own_row, logs, part.num_rows)
                columns = [*part.columns[1:], *map(pa.array, words.statistics()), pa.array(n), pa.array(sums.astype(float))]
                held.append((pa.StructArray.from_arrays(columns, names=_DOC), pairs[~known], row[~known]))
                if sum(len(h[1]) for h in held) > CHUNK:
                    yield flush()
        if held:
            yield flush()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, groups = _held(batches)
        names = ["chunk", "n", "rows", "sums", "docs"]
        for rows in groups:
            part = table.take(pa.array(rows)).combine_chunks()
            n, places = part.column("n").to_pylist(), part.column("places").to_pylist()
            pairs = [np.cumsum(s, dtype=np.uint64) for s in _unpack_all(part.column("pairs"), n)]
            counts = [c.astype(np.int64) for c in _unpack_all(part.column("counts"), n)]
            distinct, totals = _distinct(np.concatenate(pairs), np.concatenate(counts))
            found = []
            for p, c, r in zip(pairs, counts, _unpack_all(part.column("rows"), places)):
                # Places are sorted by pair, then document; a run of equal ones is how often a document has a pair.
                pair = np.repeat(np.searchsorted(distinct, p), c)
                first = np.flatnonzero(np.append(True, (pair[1:] != pair[:-1]) | (r[1:] != r[:-1]))[: len(r)])
                times, pair = np.diff(np.append(first, len(r))), pair[first]
                logs = times * model.logarithms(distinct[pair], totals[pair] - times)
                found.append(_sums_by_document(r[first], logs))
            sums = [pa.array(c, k) for c, k in zip(zip(*found), (pa.int32(), pa.binary(), pa.binary()))]
            yield pa.RecordBatch.from_arrays([part.column("chunk").chunk(0), *sums, part.column("docs").chunk(0)], names=names)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        table = pa.Table.from_batches(batches).combine_chunks()
        chunk = table.column("chunk").to_numpy()
        order = np.argsort(chunk, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(chunk[order])) + 1):
            part = table.take(pa.array(rows)).combine_chunks()
            about = part.column("docs").chunk(0).flatten()
            fields = dict(zip(_DOC, about.flatten()))
            sums = fields["frequent_sum"].to_numpy()
            sums = sums + _total_by_document(part, len(sums))
            n = fields["n_pairs"].to_numpy()
            logs = pa.array(-sums / np.maximum(n, 1), mask=n == 0)
            yield pa.RecordBatch.from_arrays([*[fields[c] for c in _DOC[:-2]], logs], names=[*_DOC[:-2], "log_perplexity"])

    docs_type = f"docs array<struct<{_DOC_SCHEMA}>>"
    sent = texts.mapInArrow(send, f"bucket int, chunk long, n int, places int, pairs binary, counts binary, rows binary, {docs_type}")
    scored = sent.repartition("bucket").mapInArrow(score, f"chunk long, n int, rows binary, sums binary, {docs_type}")
    out = "doc_id long, text_hash long, lang string, " + ", ".join(f"{c} long" for c in STATISTICS) + ", log_perplexity double"
    return scored.repartition("chunk").mapInArrow(gather, out)


def _fails_base() -> Column:
    return (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


def judge_fluency(docs: DataFrame) -> DataFrame:
    """Per document its ``STATISTICS``, ``log_perplexity``, ``base_failed`` and ``kept``.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; other columns are not read, and
    documents without a language are judged as one of their own.  Words are what
    stands between white space; null and empty texts have none and fail.  A language's
    band reaches ``REACH_BELOW`` and ``REACH_ABOVE`` times the distance between its quartiles beyond them.  Equal
    texts count once for the band, so mass copies don't narrow it.  Repeated
    rows are judged alike.
    """
    judged = staged(perplexities(docs), "perplexities").withColumn("base_failed", _fails_base())
    usual = judged.where("NOT base_failed").groupBy("lang", "text_hash").agg(F.min("log_perplexity").alias("value"))
    quartiles = usual.groupBy("lang").agg(F.percentile_approx("value", [0.25, 0.75]).alias("q"))
    wide = F.greatest(F.col("q")[1] - F.col("q")[0], F.lit(LEAST_DISTANCE))
    bands = quartiles.select(
        F.col("lang").alias("of"), (F.col("q")[0] - REACH_BELOW * wide).alias("low"), (F.col("q")[1] + REACH_ABOVE * wide).alias("high")
    )
    fits = F.coalesce(F.col("log_perplexity").between(F.col("low"), F.col("high")), F.lit(False))
    placed = judged.join(bands, F.col("lang").eqNullSafe(F.col("of")), "left")
    return placed.select("doc_id", "lang", *STATISTICS, "log_perplexity", "base_failed", (~F.col("base_failed") & fits).alias("kept"))
