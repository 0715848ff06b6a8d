from __future__ import annotations

import os

import pytest
from sample_docs import documents

from paygraph.llm.piece_encoding import encode_pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_equals_the_library_for_whole_texts(spark, odd_texts):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    for row in encode_pieces(documents(spark, odd_texts), MODEL).collect():
        want = model.encode(row.text or "") + [model.eos_id()]
        assert row.ids == want
        assert row.decoded == model.decode(want)


def test_new_columns_replace_old_ones_and_empty_tables_pass(spark):
    docs = documents(spark, ["a b"]).withColumnRenamed("source", "ids")
    out = encode_pieces(docs, MODEL)
    assert out.columns == ["doc_id", "text", "lang", "n_chars", "ids", "decoded"]
    assert out.first().decoded == "a b"
    assert encode_pieces(docs.limit(0), MODEL).count() == 0


def test_missing_model_fails(spark):
    with pytest.raises(Exception, match="no-such-model"):
        encode_pieces(documents(spark, ["a"]), "/no-such-model").collect()
