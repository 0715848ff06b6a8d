"""Streaming queries: each runs its feed job to the end of the feed and returns the final result.

Each takes ``(spark, data_dir)``.  The feed table is read as a stream with
``availableNow``, so the job processes everything there is and stops; the
output and checkpoint go to a fresh folder under the shared work folder
(``spark.checkpoint.dir``).  Run against a live source, the same jobs keep
running with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from .. import schemas
from ..functions.planning import staged
from ..operators import graph as g
from ..operators import labels as lb
from ..operators import metrics as mt
from ..sources import stores
from ..sources.tables import read_feed_stream, read_month_stream, read_table, table_path
from ..streaming import feed_jobs as fj
from ..streaming import maintenance as mn


def new_stream_run(spark: SparkSession, job: str, trigger: dict | None = None) -> fj.StreamRun:
    out = stores.new_run_dir(spark, job)
    return fj.StreamRun(out=out, checkpoint=f"{out}/_checkpoint", trigger=trigger or {"availableNow": True})


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query to finish and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def drain_and_stop(query) -> None:
    """Let a processing-time query take everything available, then stop it."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed_stream(spark, table_path(data_dir, "payment_feed"))


def _rules(spark: SparkSession, data_dir: str) -> lb.LabelRules:
    return lb.LabelRules.load(spark, data_dir)


def last_batch(log: DataFrame) -> DataFrame:
    """Rows of the newest batch of a log of complete snapshots."""
    newest = log.agg(F.max("batch_id").alias("batch_id"))
    return log.join(F.broadcast(newest), "batch_id", "left_semi")  # one row


COUNT_SCHEMA = StructType([StructField("n", LongType(), True)])
CATEGORY_COUNT_SCHEMA = StructType([StructField("category", StringType(), True), StructField("n", LongType(), True)])
COVERAGE_SCHEMA = StructType(
    [
        StructField("labelled", LongType(), True),
        StructField("missed", LongType(), True),
        StructField("coverage", DoubleType(), True),
    ]
)
LATEST_MESSAGE_SCHEMA = fj.MESSAGE_LOG_SCHEMA
WORD_COUNT_SCHEMA = StructType([StructField("word", StringType(), True), StructField("n", LongType(), True)])
PUBLISHED_SCHEMA = StructType([*schemas.FEED.fields, StructField("archive_month", StringType(), True)])


def stream_payment_count(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_stream_run(spark, "stream_payment_count")
    run_to_end(fj.payment_count_job(_feed(spark, data_dir), run))
    log = stores.read_batches(spark, run.path("counts"), COUNT_SCHEMA)
    return log.agg(F.coalesce(F.max_by("n", "batch_id"), F.lit(0)).cast("bigint").alias("n"))


def stream_label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_stream_run(spark, "stream_label_coverage")
    run_to_end(fj.label_coverage_job(_feed(spark, data_dir), _rules(spark, data_dir), run))
    log = stores.read_batches(spark, run.path("coverage"), COVERAGE_SCHEMA)
    latest = log.agg(F.max_by(F.struct("labelled", "missed", "coverage"), "batch_id").alias("_c"))
    return latest.select(
        F.coalesce("_c.labelled", F.lit(0)).cast("bigint").alias("labelled"),
        F.coalesce("_c.missed", F.lit(0)).cast("bigint").alias("missed"),
        F.col("_c.coverage").alias("coverage"),
    )


def stream_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_stream_run(spark, "stream_category_counts")
    run_to_end(fj.category_count_job(_feed(spark, data_dir), _rules(spark, data_dir), run))
    log = stores.read_batches(spark, run.path("counts"), CATEGORY_COUNT_SCHEMA)
    return last_batch(log).where(F.col("n") > 0).select("category", "n")


def stream_latest_message(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_stream_run(spark, "stream_latest_message")
    run_to_end(fj.latest_message_job(_feed(spark, data_dir), run))
    log = stores.read_batches(spark, run.path("changes"), LATEST_MESSAGE_SCHEMA)
    latest = log.groupBy("username").agg(F.max_by(F.struct("name", "message"), "latest_offset").alias("_l"))
    return latest.select("username", "_l.name", "_l.message")


def stream_batch_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_stream_run(spark, "stream_batch_word_counts", trigger={"processingTime": "1 second"})
    drain_and_stop(fj.batch_word_count_job(_feed(spark, data_dir), run))
    return stores.read_batches(spark, run.path("log"), WORD_COUNT_SCHEMA).select("batch_id", "word", "n")


def stream_running_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_stream_run(spark, "stream_running_word_counts")
    run_to_end(fj.running_word_count_job(_feed(spark, data_dir), run))
    log = stores.read_batches(spark, run.path("changes"), WORD_COUNT_SCHEMA)
    streamed = log.groupBy("word").agg(F.max_by("n", "batch_id").alias("_streamed"))
    seed = read_table(spark, data_dir, "seed_word_counts").select("word", F.col("n").alias("_seed"))
    both = seed.join(streamed, "word", "full_outer")
    total = F.coalesce("_seed", F.lit(0)) + F.coalesce("_streamed", F.lit(0))
    return both.select("word", total.cast("bigint").alias("n"))


def stream_recoverable_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_stream_run(spark, "stream_recoverable_word_counts")
    blocklist = read_table(spark, data_dir, "word_blocklist")
    run_to_end(fj.recoverable_word_count_job(_feed(spark, data_dir), blocklist, run))
    return stores.read_batches(spark, run.path("log"), WORD_COUNT_SCHEMA).select("batch_id", "word", "n")


def stream_dedup_category_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_stream_run(spark, "stream_dedup_category_edges")
    run_to_end(fj.dedup_edges_job(_feed(spark, data_dir), _rules(spark, data_dir), run))
    return fj.read_edges(spark, run)


def stream_approx_transitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_stream_run(spark, "stream_approx_transitivity")
    run_to_end(fj.transitivity_job(_feed(spark, data_dir), _rules(spark, data_dir), run))
    return fj.latest_version(spark, run.path("results"), fj.RESULT_SCHEMA).select("category", "edges", "estimate")


def stream_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_stream_run(spark, "stream_user_profiles")
    stored = read_table(spark, data_dir, "stored_profiles")
    run_to_end(fj.profile_upsert_job(_feed(spark, data_dir), _rules(spark, data_dir), stored, run))
    # A feed without messages starts no batch and leaves no store.
    return fj.read_profiles(spark, run) if stores.path_exists(spark, run.path("stored_profiles")) else stored


def stream_exact_edge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_stream_run(spark, "stream_exact_edge_counts")
    run_to_end(fj.edge_count_job(_feed(spark, data_dir), _rules(spark, data_dir), run))
    return fj.latest_version(spark, run.path("totals"), fj.EDGE_COUNT_SCHEMA)


def stream_closed_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every triangle of users in each category of the feed, with the message that completed it."""
    run = new_stream_run(spark, "stream_closed_triangles")
    run_to_end(fj.closed_triangles_job(_feed(spark, data_dir), _rules(spark, data_dir), run))
    return fj.read_triangles(spark, run)


def ingest_bus(spark: SparkSession, records: DataFrame) -> DataFrame:
    """Write all bus records there are now as a feed table and return it."""
    run = new_stream_run(spark, "stream_bus_ingest")
    run_to_end(fj.bus_ingest_job(records, run))
    return spark.read.schema(schemas.BUS_FEED).parquet(run.path("feed"))


def publish_archive(spark: SparkSession, archive_path: str, run: fj.StreamRun, files_per_trigger: int | None = None) -> None:
    """Publish the whole archive as feed messages, one month after the other.

    Each month has its own checkpoint: a rerun goes on where the last one
    stopped, and adds lines that have come since.  The list of months is one
    small row per month.  What has been published is read once, not again for each month.
    """
    archive = spark.read.schema(schemas.ARCHIVE).parquet(archive_path)
    months = sorted(r.archive_month for r in archive.select("archive_month").distinct().collect())
    numbering = fj.numbering_of(spark, run.path("feed"))
    for rank, month in enumerate(months):
        lines = read_month_stream(spark, archive_path, month, files_per_trigger, len(months))
        run_to_end(fj.backfill_job(lines, month, rank, run, numbering=numbering))


def backfill_archive_to_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_stream_run(spark, "backfill_archive_to_feed")
    publish_archive(spark, table_path(data_dir, "payment_archive"), run)
    return spark.read.schema(PUBLISHED_SCHEMA).parquet(run.path("feed")).select("archive_month", "value")


def replay_transitivity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive through the streaming estimator; set its result beside the exact value for the same edges."""
    published = new_stream_run(spark, "replay_feed")
    publish_archive(spark, table_path(data_dir, "payment_archive"), published)
    run = new_stream_run(spark, "replay_transitivity_check")
    feed = read_feed_stream(spark, published.path("feed"))
    run_to_end(fj.transitivity_job(feed, _rules(spark, data_dir), run))
    estimates = fj.latest_version(spark, run.path("results"), fj.RESULT_SCHEMA).select("category", "estimate")
    edges = fj.read_edges(spark, run).where("u != v").withColumnRenamed("first_offset", "seq")
    exact = g.exact_transitivity(staged(edges, "replayed_edges"))
    return exact.join(estimates, "category").select("category", "edges", F.col("transitivity").alias("exact"), "estimate")


def maintain_edges(spark: SparkSession, run: fj.StreamRun, grace: float = mn.GRACE) -> None:
    """Merge the batch logs of ``dedup_edges_job``."""
    for log in ("edges", "corrections"):
        mn.merge_batches(spark, run.path(log), fj.EDGE_LOG_SCHEMA, grace)


def maintain_profiles(spark: SparkSession, run: fj.StreamRun, grace: float = mn.GRACE) -> None:
    """Remove superseded buckets of ``profile_upsert_job``."""
    for table in ("feed_profiles", "profiles"):
        mn.remove_bucket_versions(spark, run.path(table), grace)


def stream_store_maintenance(spark: SparkSession, data_dir: str, batches: int = 6) -> DataFrame:
    """Write edges, profiles and metrics in many batches, maintain their stores, and count what is left: (store, rows, folders).

    The feed is first filed in ``batches`` parts, which the streams take one by one.
    Each part has several files, so that many tasks share a batch.
    """
    files = 8
    parts = stores.new_run_dir(spark, "feed_parts")
    read_table(spark, data_dir, "payment_feed").repartitionByRange(batches * files, "feed_offset").write.parquet(parts)
    feed, rules = read_feed_stream(spark, parts, max_files_per_trigger=files), _rules(spark, data_dir)

    edges = new_stream_run(spark, "maintained_edges")
    run_to_end(fj.dedup_edges_job(feed, rules, edges))
    maintain_edges(spark, edges, grace=0)

    profiles, stored = new_stream_run(spark, "maintained_profiles"), read_table(spark, data_dir, "stored_profiles")
    run_to_end(fj.profile_upsert_job(feed, rules, stored, profiles))
    maintain_profiles(spark, profiles, grace=0)
    current = fj.read_profiles(spark, profiles) if stores.path_exists(spark, profiles.path("stored_profiles")) else stored

    metrics = f"{stores.new_run_dir(spark, 'maintained_metrics')}/metrics"
    stores.upsert_metric_batches(spark, mt.latest_by_batch(read_table(spark, data_dir, "metric_history")), metrics)
    mn.remove_versions(spark, metrics, grace=0)

    left = [
        ("edges", fj.read_edges(spark, edges), mn.count_folders(spark, edges.path("edges"), edges.path("corrections"))),
        ("profiles", current, mn.count_folders(spark, profiles.path("feed_profiles"), profiles.path("profiles"))),
        ("metrics", stores.read_latest(spark, metrics, stores.METRIC_SCHEMA), mn.count_folders(spark, metrics)),
    ]
    counts = [rows.agg(F.lit(s).alias("store"), F.count(F.lit(1)).alias("rows"), F.lit(n).cast("bigint").alias("folders")) for s, rows, n in left]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])
