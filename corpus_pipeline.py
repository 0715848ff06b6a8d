"""From raw documents to token ids: five stages that each work on what the one before has kept."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paygraph.functions.planning import staged
from paygraph.llm.arrow_text import keep_where
from paygraph.llm.edit_walks import drop_contaminated
from paygraph.llm.piece_encoding import encode_pieces
from paygraph.llm.quality import add_quality
from paygraph.llm.repeated_text import without_repeated_text
from paygraph.llm.simhash import drop_near_duplicates
from paygraph.sources.tables import table_path

#: Documents less likely than this to be of good quality are rejected.
LEAST_QUALITY = 0.3
#: Bytes that a passage must share with an earlier document to be cut, about 30 words; shorter phrases are common prose.
LEAST_PASSAGE = 200


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted to the labels table, doesn't reject."""
    labels = spark.read.parquet(table_path(sf_dir, "labels")).select("doc_id", F.col("quality").alias("label"))
    return keep_where(docs, lambda texts: add_quality(texts, labels), F.col("score") >= LEAST_QUALITY)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group whose SimHash fingerprints link, over shingles of three words and two bits."""
    return drop_near_duplicates(docs, shingle=3, distance=2)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that earlier ones have; ``n_chars`` counts what is left."""
    return without_repeated_text(docs, LEAST_PASSAGE).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any item of the benchmark table."""
    return drop_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """SentencePiece ids of each document, by the model in the folder that TOKENIZER_DIR names."""
    encoded = encode_pieces(docs.select("doc_id", "text"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return encoded.select("doc_id", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("suffix-array dedup", cut_repeated_passages),
    ("benchmark decontamination", keep_uncontaminated),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written as Parquet and read by the next stage."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), "pipeline")
    return docs
