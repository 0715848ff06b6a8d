from __future__ import annotations

import os

import numpy as np
import pytest
from sample_docs import documents

from paygraph.llm import token_files as tf
from paygraph.sources.stores import new_run_dir

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("n", [0, 1, 2, tf.CHECKPOINT - 1, tf.CHECKPOINT, tf.CHECKPOINT + 1, 50_000])
def test_codes_round_trip(n):
    ids = (np.random.default_rng(n).zipf(1.2, n) % 49_000).astype(np.uint32)
    lengths = tf.code_lengths(np.bincount(ids) if n else np.zeros(0, np.int64))
    data, checkpoints = tf.pack(ids, lengths, tf.canonical_codes(lengths))
    assert (tf.Decoder(lengths).unpack(data, checkpoints, n) == ids).all()


def test_code_lengths_are_optimal_and_limited():
    counts = np.array([1, 1, 2, 3, 5, 8, 13, 21, 0])
    assert tf.code_lengths(counts).tolist() == [7, 7, 6, 5, 4, 3, 2, 1, 0]
    short = tf.code_lengths(counts, limit=4)
    assert short.max() == 4
    assert sum(2.0 ** -int(x) for x in short if x) == 1


def test_files_hold_every_document_in_order(spark, odd_texts):
    from tokenizers import Tokenizer

    encoder = Tokenizer.from_file(TOKENIZER)
    path = new_run_dir(spark, "test_tokens")
    tf.write_token_files(documents(spark, odd_texts, first=-3), path, TOKENIZER, end_id=1)
    rows = sorted(tf.read_token_files(spark, path).collect(), key=lambda r: r.doc_id)
    assert [r.doc_id for r in rows] == list(range(-3, len(odd_texts) - 3))
    start = 0
    for row, text in zip(rows, odd_texts):
        ids = np.frombuffer(row.tokens, "<u4").tolist()
        assert ids == encoder.encode(text or "", add_special_tokens=False).ids + [1]
        assert (row.start, row.n_tokens) == (start, len(ids))
        start += len(ids)


def test_empty_table(spark):
    path = new_run_dir(spark, "test_tokens")
    tf.write_token_files(documents(spark, ["a"]).limit(0), path, TOKENIZER, end_id=1)
    assert tf.read_token_files(spark, path).count() == 0
