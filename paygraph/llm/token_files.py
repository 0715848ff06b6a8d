"""Token files: ids of a corpus in document order, coded by how often each id occurs.

A file set is a folder with two Parquet tables.  ``blocks`` holds runs of whole
documents in ascending ``doc_id`` order: their ids, their lengths and one bit
string of canonical Huffman codes.  Every ``CHECKPOINT`` tokens a block notes
its bit offset, so it decodes from all checkpoints at once and needs no other
block.  ``code`` gives the code length of each id, from which the canonical
codes follow.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .arrow_text import by_bytes
from ..sources.stores import new_run_dir

#: Longest code in bits; the decoding table has one entry for each value of so many bits.
MAX_BITS = 20
CHECKPOINT = 128
#: Bytes of text in a block; a longer document has a block of its own.
BLOCK_BYTES = 400_000
#: Words kept by a worker's table of encoded words; it starts afresh beyond them.
TABLE_WORDS = 1_500_000


# Code ------------------------------------------------------------------------

def code_lengths(counts: np.ndarray, limit: int = MAX_BITS) -> np.ndarray:
    """Optimal prefix-code lengths of at most ``limit`` bits (package-merge); 0 for unused symbols."""
    lengths = np.zeros(len(counts), np.uint8)
    used = np.flatnonzero(counts)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} symbols do not fit codes of {limit} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    weights = counts[used].astype(np.float64)
    levels, packages = [], np.zeros(0)
    for _ in range(limit):
        merged = np.concatenate([weights, packages])
        order = np.argsort(merged, kind="stable")
        levels.append(order < len(weights))
        merged = merged[order]
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
    take = 2 * len(used) - 2
    for single in reversed(levels):
        singles = int(single[:take].sum())
        lengths[used[:singles]] += 1
        take = 2 * (take - singles)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in the order of (length, symbol), each the one before it plus one at its length."""
    codes = np.zeros(len(lengths), np.uint64)
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    # As fractions of the code space, codes are sums of the shares of those before them.
    shares = np.uint64(1) << (np.uint64(MAX_BITS) - lengths[order].astype(np.uint64))
    starts = np.cumsum(shares) - shares
    codes[order] = starts >> (np.uint64(MAX_BITS) - lengths[order].astype(np.uint64))
    return codes


def pack(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The bit string of ``ids`` and its bit offset at every ``CHECKPOINT``-th of them."""
    size, code = lengths[ids], codes[ids]
    # Codes are joined in pairs, which still fit a word; an odd number of them ends with an empty code.
    if len(ids) % 2:
        size, code = np.append(size, np.uint8(0)), np.append(code, np.uint64(0))
    code = code[::2] << size[1::2].astype(np.uint64) | code[1::2]
    size = (size[::2] + size[1::2]).astype(np.int64)
    ends = np.cumsum(size)
    starts = ends - size
    words = np.zeros((int(ends[-1]) if len(ids) else 0) // 64 + 2, np.uint64)
    word, room = starts >> 6, 64 - (starts & 63) - size
    over = np.flatnonzero(room < 0)
    whole = code << np.maximum(room, 0).astype(np.uint64)
    whole[over] = code[over] >> (-room[over]).astype(np.uint64)
    first = np.flatnonzero(np.diff(word, prepend=-1))
    if len(ids):
        words[word[first]] = np.bitwise_or.reduceat(whole, first)
        words[word[over] + 1] |= code[over] << (64 + room[over]).astype(np.uint64)
    return words.astype(">u8").tobytes(), starts[:: CHECKPOINT // 2]


class Decoder:
    """Decodes by a table that maps the next ``MAX_BITS`` bits to an id and its code length."""

    def __init__(self, lengths: np.ndarray):
        order = np.lexsort((np.arange(len(lengths)), lengths))
        order = order[lengths[order] > 0]
        repeats = 1 << (MAX_BITS - lengths[order].astype(np.int64))
        self.ids = np.zeros(1 << MAX_BITS, np.uint32)
        self.sizes = np.zeros(1 << MAX_BITS, np.int64)
        self.ids[: repeats.sum()] = np.repeat(order, repeats)
        self.sizes[: repeats.sum()] = np.repeat(lengths[order], repeats)

    def unpack(self, data: bytes, checkpoints: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` ids of a bit string, one step of all checkpoints at a time."""
        words = np.frombuffer(data, ">u8").astype(np.uint64)
        # A 64-bit word at every 32 bits, so that a code never straddles two.
        halves = np.empty(2 * len(words), np.uint64)
        halves[::2] = words
        halves[1::2] = words << np.uint64(32)
        halves[1:-1:2] |= words[1:] >> np.uint64(32)
        at = checkpoints.astype(np.int64)
        out = np.zeros((CHECKPOINT, len(at)), np.uint32)
        last = len(words) * 64 - 64
        for step in range(CHECKPOINT if len(at) > 1 else min(n, CHECKPOINT)):
            shift = (64 - MAX_BITS - (at & 31)).astype(np.uint64)
            key = (halves[at >> 5] >> shift) & np.uint64((1 << MAX_BITS) - 1)
            out[step] = self.ids[key]
            at = np.minimum(at + self.sizes[key], last)
        return out.T.reshape(-1)[:n]


# Tokens ------------------------------------------------------------------------

#: Byte-level vocabularies write printable Latin-1 bytes as themselves and the others, in order, from U+0100 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_LETTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


class _Words(dict):
    """Ids of single words as packed bytes, encoded when first seen."""

    def __init__(self, tokenizer_path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.encoder = Tokenizer.from_file(tokenizer_path)
        self.model = self.encoder.model
        # Most new words are plain letters, perhaps with marks behind them.  Where the steps before the
        # model only lower their case, write them as bytes and split off the marks, the model gets them directly.
        self.direct = self._letters("abcé") + self._letters("abc") == self._whole("aBcé") + self._whole("Abc")
        self.splits = self._whole("abé,") == self._whole("abé") + self._whole(",")

    def _whole(self, word: str) -> bytes:
        return np.array(self.encoder.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def _letters(self, word: str) -> bytes:
        word = word if word.isascii() else word.encode().decode("latin-1").translate(_BYTE_LETTERS)
        return array("I", [t.id for t in self.model.tokenize(word)]).tobytes()

    def __missing__(self, word: str) -> bytes:
        if self.splits and word[-1:] in {",", ".", "!"} and (letters := word.rstrip(",.!")).lower().isalpha():
            packed = self[letters] + self[word[len(letters) :]]
        elif self.direct and word.isalpha() and (word.isascii() or is_normalized("NFC", word) and word.lower().isalpha() and "Σ" not in word):
            packed = self._letters(word) if word == word.lower() else self[word.lower()]
        else:
            packed = self._whole(word)
        self[word] = packed
        return packed

    def encode(self, text: str | None) -> bytes:
        if len(self) > TABLE_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" ")))


_words: dict[str, _Words] = {}


def tokenize(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Blocks of documents in ascending ``doc_id`` order, with their ids still uncoded.

    ``part`` numbers the range of ``doc_id`` that a block belongs to, and
    ``before`` counts the ids of that range before the block.

    ``tokenizer_path`` is a file of the tokenizers library, present on every
    machine, whose pre-tokenizer drops white space: words between blanks are
    then encoded independently, and each worker encodes a word once.  The last row
    of each range has no documents but ``counts``, how often the range has each id.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_path not in _words:
            _words[tokenizer_path] = _Words(tokenizer_path)
        words = _words[tokenizer_path]
        end, before, counts = np.array([end_id], "<u4").tobytes(), 0, np.zeros(words.encoder.get_vocab_size(), np.int64)
        names = ["part", "before", "doc_ids", "sizes", "ids", "counts"]
        longs = pa.list_(pa.int64())
        for batch in batches:
            for part in by_bytes(batch.select(["doc_id", "text", "part"]), "text", BLOCK_BYTES):
                ids = [words.encode(t) + end for t in part.column(1).to_pylist()]
                sizes = pa.array([[len(x) // 4 for x in ids]], pa.list_(pa.int64()))
                doc_ids = pa.array([part.column(0).to_pylist()], pa.list_(pa.int64()))
                tokens = np.frombuffer(b"".join(ids), "<u4")
                small = tokens.astype("<u2") if not len(tokens) or tokens.max() < 1 << 16 else tokens
                yield pa.RecordBatch.from_arrays(
                    [part.column(2)[:1], pa.array([before], pa.int64()), doc_ids, sizes, pa.array([small.tobytes()], pa.binary()), pa.nulls(1, longs)],
                    names=names,
                )
                before += len(tokens)
                seen = np.bincount(small, minlength=len(counts))
                seen[: len(counts)] += counts
                counts = seen
        last = [pa.nulls(1, pa.int32()), pa.nulls(1, pa.int64()), pa.nulls(1, longs), pa.nulls(1, longs), pa.nulls(1, pa.binary()), pa.array([counts], longs)]
        yield pa.RecordBatch.from_arrays(last, names=names)

    return ordered.withColumn("part", F.spark_partition_id()).mapInArrow(
        run, "part int, before long, doc_ids array<long>, sizes array<long>, ids binary, counts array<long>"
    )


def _unpacked(ids: bytes, sizes: list[int]) -> np.ndarray:
    """Ids of a block, which take two bytes each if all of them fit."""
    return np.frombuffer(ids, "<u2" if len(ids) == 2 * sum(sizes) else "<u4")


def count_ids(blocks: DataFrame) -> np.ndarray:
    """Occurrences of each id over all blocks; one row per id of the vocabulary reaches the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranges = [np.array(c) for batch in batches for c in batch.column(0).to_pylist()]
        total = np.zeros(max(map(len, ranges), default=0), np.int64)
        for counts in ranges:
            total[: len(counts)] += counts
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["id", "n"])

    parts = blocks.where("counts IS NOT NULL").select("counts").mapInArrow(run, "id long, n long")
    rows = parts.groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(rows.id.max()) + 1 if len(rows) else 0, np.int64)
    counts[rows.id] = rows.n
    return counts


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Encode all documents and write their token files to the new folder ``path``.

    A null or empty text gives the end id only.  Rows that share a ``doc_id``
    are all written, next to each other; null ids come first.
    """
    spark = docs.sparkSession
    raw = new_run_dir(spark, "token_ids")
    tokenize(docs, tokenizer_path, end_id).write.parquet(raw)
    blocks = spark.read.parquet(raw)
    lengths = code_lengths(count_ids(blocks))
    codes = canonical_codes(lengths)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                data, checkpoints = pack(_unpacked(row.column(4)[0].as_py(), row.column(3)[0].as_py()), lengths, codes)
                yield pa.RecordBatch.from_arrays(
                    [*row.columns[:4], pa.array([data], pa.binary()), pa.array([checkpoints], pa.list_(pa.int64()))],
                    names=["part", "before", "doc_ids", "sizes", "bits", "checkpoints"],
                )

    blocks.where("ids IS NOT NULL").drop("counts").mapInArrow(
        run, "part int, before long, doc_ids array<long>, sizes array<long>, bits binary, checkpoints array<long>"
    ).write.option("compression", "none").parquet(f"{path}/blocks")
    table = [(int(i), int(lengths[i])) for i in np.flatnonzero(lengths)]
    spark.createDataFrame(table, "id long, bits int").coalesce(1).write.parquet(f"{path}/code")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start``, ``n_tokens`` and ``tokens``.

    ``start`` counts the ids of all documents before this one.  ``tokens`` holds
    the document's ids as little-endian unsigned 32-bit integers.
    """
    code = spark.read.parquet(f"{path}/code").toPandas()
    lengths = np.zeros(int(code.id.max()) + 1 if len(code) else 0, np.uint8)
    lengths[code.id] = code.bits
    blocks = spark.read.parquet(f"{path}/blocks")
    n = F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x)
    # One row for each range partition of the writer, so its size doesn't follow that of the corpus.
    parts = blocks.groupBy("part").agg(F.max(F.col("before") + n).alias("n"))
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("first"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(lengths)
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                n = np.array(row["sizes"], np.int64)
                ends = np.cumsum(n)
                ids = decoder.unpack(row["bits"], np.array(row["checkpoints"]), int(ends[-1])).astype("<u4").tobytes()
                tokens = [ids[4 * (e - k) : 4 * e] for e, k in zip(ends.tolist(), n.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array([row["part"]] * len(n), pa.int32()),
                     pa.array(row["before"] + ends - n), pa.array(n), pa.array(tokens, pa.binary())],
                    names=["doc_id", "part", "before", "n_tokens", "tokens"],
                )

    read = blocks.mapInArrow(run, "doc_id long, part int, before long, n_tokens long, tokens binary")
    return read.join(F.broadcast(parts), "part").select("doc_id", (F.col("first") + F.col("before")).alias("start"), "n_tokens", "tokens")
