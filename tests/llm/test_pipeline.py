from __future__ import annotations

import corpus_pipeline
from pyspark.sql import functions as F


def test_every_stage_takes_effect_and_keeps_the_columns(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    # Columns named like those that the stages add must come through unharmed.
    docs = docs.select("*", *[F.lit("own").alias(c) for c in ("score", "leaks", "kept", "spans", "removed", "row", "_cut")])
    size = lambda df: df.agg(F.count("*"), F.sum(F.length("text"))).first()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, data_dir)
        assert after.dtypes == docs.dtypes
        kept = spark.createDataFrame(after.collect(), after.schema)
        (rows, length), (rows_before, length_before) = size(kept), size(docs)
        assert kept.where("score = 'own' AND leaks = 'own' AND kept = 'own' AND row = 'own'").count() == rows
        assert rows == rows_before if name == "suffix-array dedup" else 0.5 * rows_before < rows < rows_before
        assert length < length_before
        docs = kept
    ids = corpus_pipeline.encode(spark, docs, data_dir)
    assert ids.count() == docs.count() and ids.where("n_tokens < 1").count() == 0


def test_the_stages_run_one_after_the_other(spark, sf_small):
    assert corpus_pipeline.run(spark, sf_small).columns == ["doc_id", "n_tokens", "ids"]
