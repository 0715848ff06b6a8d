"""The operators applied to whole tables: functions of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.stores import new_run_dir
from ..sources.tables import table_path
from . import edit_walks, fluency, neighbours, piece_encoding, quality, repeated_text, sharding, simhash, token_files, toxicity, url_filter

#: Id that ends each document of the token files.
END_ID = 1
#: Rules of the URL filter, from the widest to the narrowest.
URL_RULES = (
    url_filter.Rule("org/", "allow"),
    url_filter.Rule("com/fr/", "allow"),
    url_filter.Rule("com/de/", "block"),
    url_filter.Rule("example.org/es/", "block"),
    url_filter.Rule("example.org/en/1", "block"),
)
#: A document is predicted to have label 1 from this probability on.
THRESHOLD = 0.3


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def huffman_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token files of all documents, written and read back: place, length and checksum of each document."""
    path = new_run_dir(spark, "token_files")
    token_files.write_token_files(_table(spark, data_dir, "documents"), path, _tokenizer("word_bpe_49k.json"), END_ID)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, with fingerprints as hexadecimal text."""
    groups = simhash.near_duplicate_groups(_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def size_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents in 16 shards of near-equal bytes."""
    shards = sharding.shard_documents(_table(spark, data_dir, "documents"), 16)
    return shards.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of all documents' SentencePiece ids and of the texts they decode to."""
    return piece_encoding.piece_digests(_table(spark, data_dir, "documents"), _tokenizer("piece_bpe_32k.model"))


def _fold(folds: int) -> Column:
    """An even split of documents by id, for holding some of the labels out."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds


def _labels(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    return _table(spark, data_dir, "labels").select("doc_id", F.col(label).alias("label"))


def _predictions(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all documents, learned from four fifths of the labels."""
    held_out = _fold(5) == 0
    labels = _labels(spark, data_dir, "quality").where(~held_out)
    return _predictions(quality.add_quality(_table(spark, data_dir, "documents").select("doc_id", "text"), labels), held_out)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from three quarters of the labels."""
    held_out = _fold(4) == 2
    labels = _labels(spark, data_dir, "toxic").where(~held_out)
    return _predictions(toxicity.add_toxicity(_table(spark, data_dir, "documents").select("doc_id", "text"), labels), held_out)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return url_filter.judge_urls(_table(spark, data_dir, "pages"), URL_RULES)


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by inner product."""
    vectors = neighbours.usable(_table(spark, data_dir, "embeddings").select("vec_id", "embedding"))
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), 20)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents: one row per document and item, with the word edits between them."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    leaks = edit_walks.find_leaks(docs, _table(spark, data_dir, "benchmark"))
    return leaks.select("doc_id", F.inline("leaks"))


def text_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document what is cut as repeated from earlier documents, and a digest of the rest."""
    cut = repeated_text.cut_repeated(_table(spark, data_dir, "documents").select("doc_id", "text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return cut.select(
        "doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def fluent_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts of all documents, and which of them pass the base rules and read like their language."""
    return fluency.judge_fluency(_table(spark, data_dir, "documents").select("doc_id", "text", "lang"))
