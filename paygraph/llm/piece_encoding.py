"""SentencePiece encoding through a table of distinct words.

A BPE model whose pieces never cross a whitespace marker segments every marked
word on its own.  Texts repeat their words, so each worker segments a word once
and joins the ids of a text from that table, in the order of its words.
"""

from __future__ import annotations

import re
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrow_text import add_columns

MARK = "▁"
#: A word with the spaces before it, or the spaces at the end of a text.
_WORD = re.compile(r" +[^ ]+| +$")
#: Words kept by a worker; the table starts afresh beyond them, which costs time only.
TABLE_WORDS = 400_000


class WordTable(dict):
    """Ids of marked words, segmented by the model when first seen."""

    def __init__(self, model_path: str):
        import sentencepiece

        super().__init__()
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        pieces = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()))
        if any(MARK in p.lstrip(MARK) for p in pieces):
            raise ValueError("the model has pieces that cross a whitespace marker")

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of whole texts in one array, each text with the end id, and the n + 1 offsets of the texts."""
        texts = [_WORD.findall(" " + t.replace(MARK, " ")) if t else [] for t in texts]
        if len(self) > TABLE_WORDS:
            self.clear()
        new = list({w for words in texts for w in words if w not in self})
        # The model puts the first marker before a text by itself, but gives no ids for an empty text.
        for word, ids in zip(new, self.model.encode([w[1:] for w in new], num_threads=1)):
            self[word] = array("i", ids).tobytes()
        self[" "] = array("i", [self.model.piece_to_id(MARK)]).tobytes()
        end = array("i", [self.model.eos_id()]).tobytes()
        packed = [b"".join([self[w] for w in words]) + end for words in texts]
        offsets = np.concatenate([[0], np.cumsum([len(p) // 4 for p in packed])])
        return np.frombuffer(b"".join(packed), np.int32), offsets


_tables: dict[str, WordTable] = {}


def word_table(model_path: str) -> WordTable:
    """The worker's table for a model, kept between tasks."""
    if model_path not in _tables:
        _tables[model_path] = WordTable(model_path)
    return _tables[model_path]


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Add ``ids`` (array of int, end id last) and ``decoded`` (the text that the ids give).

    ``model_path`` is a SentencePiece BPE model present on every machine.  Ids
    equal those of the library for the whole text.  A null or empty text has
    the end id only and decodes to the empty text.
    """

    def make():
        table = word_table(model_path)

        def columns(batch: pa.RecordBatch) -> list:
            ids, offsets = table.encode(batch.column(batch.schema.get_field_index("text")).to_pylist())
            decoded = [table.model.decode(ids[a:b].tolist()) for a, b in zip(offsets[:-1], offsets[1:])]
            return [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids)), pa.array(decoded, pa.string())]

        return columns

    return add_columns(docs, "ids array<int>, decoded string", make)


def piece_digests(docs: DataFrame, model_path: str) -> DataFrame:
    """Per document the number of ids, and digests of the ids and of the decoded text.

    The digests let two encodings of a corpus be compared without moving the ids.
    """
    encoded = encode_pieces(docs.select("doc_id", "text"), model_path)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
