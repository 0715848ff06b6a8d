"""Streaming jobs over the payment feed.

Every job reads a streaming DataFrame of feed messages (``feed_offset`` and
``value`` at least), applies the same stateless operators as the archive jobs,
and keeps its results in tables under an output folder:

* running totals (payment count, label coverage, category counts, word
  counts, latest message) use Spark's own streaming aggregation, whose state
  lives in the checkpoint;
* edge de-duplication keeps one state row per edge in the state store;
* jobs that combine a batch with earlier results (the transitivity
  estimate, profile upserts, per-batch logs) run in ``foreachBatch`` and
  write each micro-batch's output as its own partition or version, named by
  the batch id.

A replayed batch (after a failure between the write and the checkpoint
commit) recomputes the same rows from the same input and state and rewrites
the same partition, so a replay changes nothing; a restart resumes from the
checkpoint without losing or repeating messages.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructField, StructType

from .. import UNCATEGORIZED, schemas
from ..operators import labels as lb
from ..operators import metrics as mt
from ..operators import payments as pm
from ..operators import profiles as pf
from ..operators import sampling as sp
from ..operators import words as wd
from ..functions import text as tx
from ..sources import stores

EDGE_LOG_SCHEMA = StructType(
    [
        StructField("category", StringType(), True),
        StructField("u", LongType(), True),
        StructField("v", LongType(), True),
        StructField("first_offset", LongType(), True),
    ]
)
MESSAGE_LOG_SCHEMA = StructType(
    [
        StructField("username", StringType(), True),
        StructField("name", StringType(), True),
        StructField("message", StringType(), True),
        StructField("latest_offset", LongType(), True),
    ]
)


#: Partitions of a job's state.  Each is opened and committed in every micro-batch, however little it got, and a
#: micro-batch of a file feed holds up to 256 MB: about 8 MB for each.
STATE_PARTITIONS = 32


@dataclass(frozen=True)
class StreamRun:
    """Where a streaming job keeps its output and checkpoint, and how it triggers.

    ``state_partitions`` counts from a checkpoint's first run on; a feed that
    needs far more state than one machine's disk per partition wants more of them.
    """

    out: str
    checkpoint: str
    trigger: dict = field(default_factory=lambda: {"availableNow": True})
    state_partitions: int = STATE_PARTITIONS

    def path(self, name: str) -> str:
        return f"{self.out}/{name}"


STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
MEMORY_STATE_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
ROCKSDB_STATE_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def disk_backed_state(spark) -> None:
    """Keep streaming state in RocksDB instead of executor memory.

    Edge de-duplication holds one state row per distinct edge, which grows
    with the data; RocksDB keeps it on disk with changelog checkpoints.  A
    session that already names another provider keeps it.  The choice is
    stored in each query's checkpoint, so it applies from a query's first run.
    """
    if spark.conf.get(STATE_PROVIDER_KEY, MEMORY_STATE_PROVIDER) == MEMORY_STATE_PROVIDER:
        spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB_STATE_PROVIDER)
        spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")


def _start(
    df: DataFrame,
    run: StreamRun,
    handler: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> StreamingQuery:
    disk_backed_state(df.sparkSession)
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", run.checkpoint)
    return writer.trigger(**run.trigger).foreachBatch(handler).start()


def _start_with_state(df: DataFrame, run: StreamRun, handler: Callable[[DataFrame, int], None], output_mode: str) -> StreamingQuery:
    """``_start`` for a query that keeps state, in ``run.state_partitions`` parts or fewer.

    The query takes the number of shuffle partitions over when it starts, for all
    that runs in a batch's own session.  That session never merges small partitions
    either, so handlers read what they have written in the session of the feed.
    """
    conf, key = df.sparkSession.conf, "spark.sql.shuffle.partitions"
    usual = conf.get(key)
    conf.set(key, str(min(int(usual), run.state_partitions)))
    try:
        return _start(df, run, handler, output_mode)
    finally:
        conf.set(key, usual)


# Stateless feed transforms ------------------------------------------------------

def feed_strict_payments(feed: DataFrame) -> DataFrame:
    """Feed messages that are valid personal payments, with ``feed_offset``."""
    judged = pm.judge_payments(feed.select("feed_offset", "value"))
    valid = judged.where(F.col("reject_reason").isNull() & ~F.col("is_business"))
    return valid.select("feed_offset", *pm.PARSED_COLUMNS)


def feed_labelled_pairs(feed: DataFrame, rules: lb.LabelRules) -> DataFrame:
    """Lenient pairs of the feed, one row per real label: (category, u, v, seq = feed_offset)."""
    pairs = pm.undirected_pairs(feed.select("feed_offset", "value"), keep=("feed_offset",))
    labelled = lb.categorize_payments(pairs, rules)
    edges = labelled.select("u", "v", F.col("feed_offset").alias("seq"), F.explode("categories").alias("category"))
    return edges.where(F.col("category") != F.lit(UNCATEGORIZED)).select("category", "u", "v", "seq")


def feed_words(feed: DataFrame) -> DataFrame:
    """Messages that are strings, from feed values that are JSON objects."""
    return pm.string_messages(feed.select("value"))


# Running totals -------------------------------------------------------------------

def _snapshot_handler(spark: SparkSession, run: StreamRun, name: str, metrics: Callable[[DataFrame, int], DataFrame] | None = None):
    """Write each batch's complete result as partition ``batch_id`` and upsert its metrics."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        stores.write_batch(batch, run.path(name), batch_id)
        if metrics is not None:
            written = spark.read.parquet(f"{run.path(name)}/batch_id={batch_id}")
            stores.upsert_metric_rows(spark, metrics(written, batch_id), run.path("metrics"), batch_id)

    return handle


def payment_count_job(feed: DataFrame, run: StreamRun) -> StreamingQuery:
    """Running number of valid personal payments; upserts ``num_payments``."""
    counts = feed_strict_payments(feed).agg(F.count(F.lit(1)).alias("n"))

    def metric(df: DataFrame, batch_id: int) -> DataFrame:
        return mt.metric_rows(df, "num_payments", "n", batch_id, category_col=None)

    return _start_with_state(counts, run, _snapshot_handler(feed.sparkSession, run, "counts", metric), "complete")


def label_coverage_job(feed: DataFrame, rules: lb.LabelRules, run: StreamRun) -> StreamingQuery:
    """Running (labelled, missed, coverage) of feed messages that are JSON objects."""
    msgs = pm.object_messages(feed.select("value"))
    norm = lb.normalize_messages(msgs, rules)
    flags = norm.select(tx.is_labelled(F.col("message_norm"), rules.keywords).alias("_labelled"))
    coverage = mt.label_coverage_of(flags)

    def metric(df: DataFrame, batch_id: int) -> DataFrame:
        return mt.metric_rows(df, "label_coverage", "coverage", batch_id, category_col=None)

    return _start_with_state(coverage, run, _snapshot_handler(feed.sparkSession, run, "coverage", metric), "complete")


def category_count_job(feed: DataFrame, rules: lb.LabelRules, run: StreamRun) -> StreamingQuery:
    """Running labelled personal payments per category; upserts ``num_labelled``."""
    strict = feed_strict_payments(feed)
    edges = lb.drop_uncategorized(lb.category_edges(lb.categorize_payments(strict, rules), seq_col="feed_offset"))
    counts = mt.category_counts(edges)

    def metric(df: DataFrame, batch_id: int) -> DataFrame:
        return mt.metric_rows(df, "num_labelled", "n", batch_id)

    return _start_with_state(counts, run, _snapshot_handler(feed.sparkSession, run, "counts", metric), "complete")


def latest_message_job(feed: DataFrame, run: StreamRun) -> StreamingQuery:
    """Latest (name, message) per payer username; each batch logs only the usernames for which one of them changed.

    Older messages that arrive late, and later ones that say the same, log nothing.
    The state is one row per username.  What was last said by those who have a newer
    message is looked up in the log of changes.
    """
    senders = pm.sender_messages(feed.select("feed_offset", "value"), keep=("feed_offset",)).where(F.col("username").isNotNull())
    seen = senders.withColumn("at", F.current_timestamp()).groupBy("username").agg(
        F.max(F.struct("feed_offset", "at", "name", "message")).alias("latest"), F.min("at").alias("since"), F.max("at").alias("last")
    )
    # All messages of a micro-batch carry its time, so the others only got older messages.
    newer = seen.where(F.col("latest.at") == F.col("last")).select(
        "username", "latest.name", "latest.message", F.col("latest.feed_offset").alias("latest_offset"), (F.col("since") == F.col("last")).alias("is_new")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            log = stores.read_batches(feed.sparkSession, run.path("changes"), MESSAGE_LOG_SCHEMA, before=batch_id)
            known = log.join(batch.where("NOT is_new").select("username"), "username", "left_semi")
            said = F.struct("name", "message")
            before = known.groupBy("username").agg(F.max_by(said, "latest_offset").alias("before"))
            changed = before.join(batch, "username", "right").where(F.col("before").isNull() | (F.col("before") != said))
            stores.write_batch(changed.select(*MESSAGE_LOG_SCHEMA.fieldNames()), run.path("changes"), batch_id)
        finally:
            batch.unpersist()

    return _start_with_state(newer, run, handle, "update")


def running_word_count_job(feed: DataFrame, run: StreamRun) -> StreamingQuery:
    """Running word counts of the feed; each batch logs the words it changed."""
    words = feed_words(feed).select(F.explode(F.split(F.col("message"), " ", -1)).alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return _start_with_state(counts, run, _snapshot_handler(feed.sparkSession, run, "changes"), "update")


# Per-batch logs ----------------------------------------------------------------

def batch_word_count_job(feed: DataFrame, run: StreamRun) -> StreamingQuery:
    """Word counts within each micro-batch, no carry-over: log (batch_id, word, n)."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        stores.write_batch(wd.word_counts(batch), run.path("log"), batch_id)

    return _start(feed_words(feed), run, handle)


def recoverable_word_count_job(feed: DataFrame, blocklist: DataFrame, run: StreamRun) -> StreamingQuery:
    """Per-batch word counts without blocklisted words, plus each batch's dropped total."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = wd.word_counts(batch).persist()
        try:
            stores.write_batch(wd.remove_blocked(counts, blocklist), run.path("log"), batch_id)
            stores.write_batch(wd.blocked_total(counts, blocklist), run.path("dropped"), batch_id)
        finally:
            counts.unpersist()

    return _start(feed_words(feed), run, handle)


# Edge de-duplication and the transitivity estimate ---------------------------------

def changed_edges(pairs: DataFrame) -> DataFrame:
    """Streaming: each (category, u, v) when first seen, and again if a smaller offset arrives later.

    ``is_new`` tells the two apart.  All messages of a micro-batch carry its
    time, so an edge is new if the first and the last time it was seen agree,
    and corrected if its smallest offset came with the last.  The state is one
    row per edge, so a micro-batch costs work in proportion to itself.
    """
    seen = pairs.withColumn("at", F.current_timestamp()).groupBy("category", "u", "v").agg(
        F.min(F.struct("seq", "at")).alias("first"), F.min("at").alias("since"), F.max("at").alias("last")
    )
    changed = seen.where(F.col("first.at") == F.col("last"))
    return changed.select("category", "u", "v", F.col("first.seq").alias("first_offset"), (F.col("since") == F.col("last")).alias("is_new"))


def _log_new_edges(spark: SparkSession, batch: DataFrame, run: StreamRun, batch_id: int) -> DataFrame:
    """Write this batch's new edges and corrected offsets as partitions ``batch_id`` of their logs; return the new edges, read by ``spark``."""
    batch = batch.persist()
    try:
        for log, rows in (("edges", batch.where("is_new")), ("corrections", batch.where("NOT is_new"))):
            stores.write_batch(rows.select(*EDGE_LOG_SCHEMA.fieldNames()), run.path(log), batch_id)
    finally:
        batch.unpersist()
    return spark.read.schema(EDGE_LOG_SCHEMA).parquet(f"{run.path('edges')}/batch_id={batch_id}")


def dedup_edges_job(feed: DataFrame, rules: lb.LabelRules, run: StreamRun) -> StreamingQuery:
    """Pass each labelled undirected pair once per category, for all time."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        _log_new_edges(feed.sparkSession, batch, run, batch_id)

    return _start_with_state(changed_edges(feed_labelled_pairs(feed, rules)), run, handle, "update")


def read_edges(spark, run: StreamRun) -> DataFrame:
    """All edges passed so far with the smallest offset that carried each, in whatever order the feed arrived."""
    logs = [stores.read_batches(spark, run.path(log), EDGE_LOG_SCHEMA) for log in ("edges", "corrections")]
    return logs[0].unionByName(logs[1]).groupBy("category", "u", "v").agg(F.min("first_offset").alias("first_offset"))


#: When an edge arrived: its batch, then its offset.
ARRIVAL = StructType().add("batch_id", LongType()).add("first_offset", LongType())
SAMPLE_SCHEMA = StructType().add("category", StringType()).add("u", LongType()).add("v", LongType()).add("seq", ARRIVAL)
WEDGE_SCHEMA = (
    StructType().add("category", StringType()).add("a", LongType()).add("centre", LongType()).add("b", LongType())
    .add("seq", ARRIVAL).add("closed_later", BooleanType())
)
RESULT_SCHEMA = (
    StructType().add("category", StringType()).add("edges", LongType()).add("sampled", LongType())
    .add("closed", LongType()).add("estimate", DoubleType())
)


def transitivity_job(
    feed: DataFrame,
    rules: lb.LabelRules,
    run: StreamRun,
    k_edges: int = sp.DEFAULT_K_EDGES,
    k_wedges: int = sp.DEFAULT_K_WEDGES,
    seed: int = sp.DEFAULT_SEED,
) -> StreamingQuery:
    """Keep each category's distinct edge count and transitivity estimate current; see ``update_estimate``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        update_estimate(_log_new_edges(feed.sparkSession, batch, run, batch_id), run, batch_id, k_edges, k_wedges, seed)

    return _start_with_state(changed_edges(feed_labelled_pairs(feed, rules)), run, handle, "update")


def update_estimate(new: DataFrame, run: StreamRun, batch_id: int, k_edges: int, k_wedges: int, seed: int) -> None:
    """Bring the samples and the estimate up to date with a batch's ``new`` edges (``EDGE_LOG_SCHEMA``).

    * The edge sample is the bottom-k of the previous one and the new edges, by a seeded hash.
    * The wedge sample covers the wedges among these edges.  Distinct numbers are
      drawn below their count.  Those of wedges with a new edge become such wedges;
      for the others, as many are kept of the previous sample.
    * A kept wedge keeps its ``closed_later`` flag, and only this batch's edges can
      newly close a wedge, so no batch reads the history of edges.

    Edges are ordered by batch, then by offset: exactly one of a triangle's wedges is
    closed later, in whatever order the feed delivers.  A batch writes the two samples
    and the results, whatever the number of wedges.  Samples that hold everything give the
    exact transitivity.  Batches without a new edge between two users change nothing.
    """
    spark = new.sparkSession
    arrival = F.struct(F.lit(batch_id).cast("bigint").alias("batch_id"), "first_offset").cast(ARRIVAL)
    new = new.where("u != v").select("category", "u", "v", arrival.alias("seq"))
    added = new.groupBy("category").agg(F.count(F.lit(1)).alias("_added")).collect()
    if not added:
        return
    earlier = _latest_below(spark, run.path("edge_sample"), SAMPLE_SCHEMA, batch_id)
    sample = _write_version(sp.sample_edges(earlier.unionByName(new), k_edges, seed), run.path("edge_sample"), batch_id, SAMPLE_SCHEMA)

    # No more rows than twice the edge sample, which several steps read.
    ends = sp.ranked_ends(sample.withColumn("is_new", F.col("seq.batch_id") == batch_id)).persist()
    try:
        ranges = sp.wedge_ranges(ends)
        totals = ranges.groupBy("category").agg(F.sum("old_wedges").alias("old"), F.sum(F.expr("old_wedges + new_wedges")).alias("total"))
        turn = seed * 1_000_003 + batch_id
        drawn = sp.draw_numbers(totals, k_wedges, turn).join(F.broadcast(totals), "category")  # one row per category
        kept = _surviving_wedges(_latest_below(spark, run.path("wedge_sample"), WEDGE_SCHEMA, batch_id), sample)
        order = Window.partitionBy("category").orderBy(sp.seeded_hash(turn, ["a", "centre", "b"]), "a", "centre", "b")
        kept = kept.withColumn("place", F.row_number().over(order))
        # If more wedges have left with their edges than chance would have it, new ones stay back in proportion.
        wanted = drawn.groupBy("category").agg(F.count_if(F.col("number") < F.col("old")).alias("n_old"))
        share = wanted.join(kept.groupBy("category").agg(F.count(F.lit(1)).alias("held")), "category", "left").select(
            "category", "n_old", F.when(F.col("n_old") > 0, F.least(F.lit(1.0), F.coalesce("held", F.lit(0)) / F.col("n_old"))).otherwise(1.0).alias("share")
        )
        kept = kept.join(F.broadcast(share), "category").where("place <= n_old").select(*WEDGE_SCHEMA.fieldNames())
        by_chance = F.pmod(sp.seeded_hash(turn + 1, ["number"]), F.lit(1 << 30)) < F.col("share") * (1 << 30)
        numbers = drawn.where("number >= old").join(F.broadcast(share), "category").where(by_chance)
        fresh = sp.numbered_wedges(numbers.select("category", (F.col("number") - F.col("old")).alias("number")), ranges, ends)
        wedges = kept.unionByName(fresh.withColumn("closed_later", F.lit(False)))
        closing = new.select("category", F.col("u").alias("a"), F.col("v").alias("b"), F.col("seq").alias("closed_at"))
        now = F.col("closed_later") | F.coalesce(F.col("closed_at") > F.col("seq"), F.lit(False))
        wedges = wedges.join(closing, ["category", "a", "b"], "left").withColumn("closed_later", now)
        wedges = _write_version(wedges, run.path("wedge_sample"), batch_id, WEDGE_SCHEMA)
    finally:
        ends.unpersist()

    counts = wedges.groupBy("category").agg(F.count(F.lit(1)).alias("sampled"), F.count_if("closed_later").alias("closed"))
    before = _latest_below(spark, run.path("results"), RESULT_SCHEMA, batch_id).select("category", F.col("edges").alias("_before"))
    added_df = spark.createDataFrame([(r.category, r._added) for r in added], "category string, _added bigint")
    edges = before.join(added_df, "category", "full_outer").select(
        "category", (F.coalesce("_before", F.lit(0)) + F.coalesce("_added", F.lit(0))).alias("edges")
    )
    result = edges.join(counts, "category", "left").select(
        "category", "edges", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("sampled", "closed")]
    )
    result = result.withColumn("estimate", sp.estimate(F.col("closed"), F.col("sampled")))
    written = _write_version(result, run.path("results"), batch_id, RESULT_SCHEMA)
    rows = mt.metric_rows(written, "num_edges", "edges", batch_id).unionByName(mt.metric_rows(written, "transitivity", "estimate", batch_id))
    stores.upsert_metric_rows(spark, rows, run.path("metrics"), batch_id)


def _surviving_wedges(wedges: DataFrame, edges: DataFrame) -> DataFrame:
    """The wedges whose two edges are still among ``edges``."""
    for end in ("a", "b"):
        held = edges.select("category", F.col("u").alias("_u"), F.col("v").alias("_v"))
        pair = wedges.withColumn("_u", F.least(end, "centre")).withColumn("_v", F.greatest(end, "centre"))
        wedges = pair.join(held, ["category", "_u", "_v"], "left_semi").drop("_u", "_v")
    return wedges


def _write_version(df: DataFrame, path: str, version: int, schema) -> DataFrame:
    """Write ``df`` as ``version`` of a versioned table (replacing a replayed one) and read it back."""
    target = f"{path}/version={version:08d}"
    stores.note_written(path, version)
    df.select(*schema.fieldNames()).write.mode("overwrite").parquet(target)
    return df.sparkSession.read.schema(schema).parquet(target)


def _latest_below(spark, path: str, schema, version: int) -> DataFrame:
    older = [v for v in stores.versions(spark, path) if v < version]
    if not older:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/version={older[-1]:08d}")


def latest_version(spark, path: str, schema) -> DataFrame:
    """The newest version of a versioned table (empty if none)."""
    return stores.read_latest(spark, path, schema)


# Profile upserts ------------------------------------------------------------------

#: Buckets of users in the profile store of a stream; fixed for the life of the store.
PROFILE_BUCKETS = 64


def _user_bucket() -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(PROFILE_BUCKETS)).cast("int").alias("bucket")


def profile_upsert_job(feed: DataFrame, rules: lb.LabelRules, stored: DataFrame, run: StreamRun) -> StreamingQuery:
    """Upsert both parties of each feed payment into the profile snapshot, which ``read_profiles`` reads.

    Users are dealt to buckets by id, and a batch rewrites only the buckets of its
    own users, as version ``batch_id``.  What the feed says about them is kept apart
    from the stored snapshot, with the offsets it comes from.  Each batch adds its part
    to that and merges the result into the stored snapshot, so the latest profiles
    are the same for any batches and order.
    """
    written: dict[str, list[str]] = {}

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if not stores.path_exists(spark, run.path("stored_profiles/_SUCCESS")):
            dealt = pf.clean_profiles(stored).select(*schemas.STORED_PROFILES.fieldNames(), _user_bucket()).repartition("bucket")
            dealt.write.mode("overwrite").partitionBy("bucket").parquet(run.path("stored_profiles"))
        strict = batch.persist()
        try:
            edges = lb.category_edges(lb.categorize_payments(strict, rules), seq_col="feed_offset")
            lists = pf.neighbor_entries(edges, ("seq",))
            new = pf.dated_profiles(strict, ("feed_offset",)).join(lists, "id", "left").withColumn("updated_at", F.current_timestamp())
            ids = strict.select(F.explode(F.array("from_id", "to_id")).alias("id"))
            touched = {r.bucket for r in ids.select(_user_bucket()).distinct().collect()}
            if not touched:
                return
            of_touched = lambda folders: [f for b, f in folders.items() if b in touched]
            earlier = of_touched(stores.newest_buckets(spark, run.path("feed_profiles"), batch_id))
            if earlier:
                new = pf.add_feed_profiles(stores.read_folders(spark, earlier, new.schema), new)
            stores.write_buckets(new.select("*", _user_bucket()), run.path("feed_profiles"), batch_id)
            so_far = stores.newest_buckets(spark, run.path("feed_profiles"), batch_id + 1)
            so_far = pf.plain_lists(stores.read_folders(spark, of_touched(so_far), new.schema)).drop("latest")
            base = stores.read_folders(spark, of_touched(_stored_buckets(spark, run)), schemas.STORED_PROFILES)
            merged = pf.merge_profiles(base, so_far, F.col("n_updated_at"))
            stores.write_buckets(merged.select("*", _user_bucket()), run.path("profiles"), batch_id)
        finally:
            strict.unpersist()
        _drop_superseded(spark, run, batch_id, touched, written)

    return _start(feed_strict_payments(feed), run, handle)


def _stored_buckets(spark, run: StreamRun) -> dict[int, str]:
    names = [n for n in stores.list_dirs(spark, run.path("stored_profiles")) if n.startswith("bucket=")]
    return {int(n.removeprefix("bucket=")): run.path(f"stored_profiles/{n}") for n in names}


def _drop_superseded(spark, run: StreamRun, batch_id: int, touched: set[int], written: dict[str, list[str]], keep: int = 3) -> None:
    """Remove what this process wrote for these buckets, but for the last versions, which readers and a replay may need."""
    for table in ("feed_profiles", "profiles"):
        for bucket in touched:
            folder = run.path(f"{table}/version={batch_id:08d}/bucket={bucket}")
            versions = written.setdefault(f"{table}/{bucket}", [])
            if folder not in versions:
                versions.append(folder)
            while len(versions) > keep:
                stores.delete_made_path(spark, versions.pop(0))


def read_profiles(spark, run: StreamRun) -> DataFrame:
    """The current profile snapshot: each bucket in its newest version, or as it was stored."""
    folders = _stored_buckets(spark, run) | stores.newest_buckets(spark, run.path("profiles"))
    return stores.read_folders(spark, folders.values(), schemas.STORED_PROFILES)


# Exact edge and wedge counts ------------------------------------------------------

EDGE_COUNT_SCHEMA = StructType(
    [
        StructField("category", StringType(), True),
        StructField("edges", LongType(), True),
        StructField("wedges", LongType(), True),
    ]
)


#: How many new edges a batch brought to a user.
NEW_ENDS_SCHEMA = StructType([StructField("category", StringType(), True), StructField("node", LongType(), True), StructField("added", LongType(), True)])


def edge_count_job(feed: DataFrame, rules: lb.LabelRules, run: StreamRun) -> StreamingQuery:
    """Keep each category's exact numbers of distinct loop-free edges and of wedges current.

    The state holds each edge seen.  Each batch logs how many new edges its users got;
    the sum of these is a user's degree, and each new edge forms a wedge with every
    other edge there.  Version ``batch_id`` of ``totals`` is the previous one plus what
    the batch adds.
    """
    new = feed_labelled_pairs(feed, rules).where("u != v").dropDuplicates(["category", "u", "v"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = feed.sparkSession
        ends = batch.select("category", F.explode(F.array("u", "v")).alias("node")).groupBy("category", "node").agg(F.count(F.lit(1)).alias("added"))
        stores.write_batch(ends, run.path("new_ends"), batch_id)
        ends = spark.read.schema(NEW_ENDS_SCHEMA).parquet(f"{run.path('new_ends')}/batch_id={batch_id}")
        earlier = stores.read_batches(spark, run.path("new_ends"), NEW_ENDS_SCHEMA, before=batch_id).join(ends, ["category", "node"], "left_semi")
        degrees = earlier.groupBy("category", "node").agg(F.sum("added").alias("degree"))
        increase = ends.join(degrees, ["category", "node"], "left").groupBy("category").agg(
            F.expr("sum(added) div 2").alias("edges"), F.expr("sum(added * coalesce(degree, 0) + added * (added - 1) div 2)").alias("wedges")
        )
        totals = _latest_below(spark, run.path("totals"), EDGE_COUNT_SCHEMA, batch_id).unionByName(increase).groupBy("category").agg(
            F.sum("edges").alias("edges"), F.sum("wedges").alias("wedges")
        )
        written = _write_version(totals, run.path("totals"), batch_id, EDGE_COUNT_SCHEMA)
        rows = mt.metric_rows(written, "num_edges", "edges", batch_id).unionByName(mt.metric_rows(written, "num_wedges", "wedges", batch_id))
        stores.upsert_metric_rows(spark, rows, run.path("metrics"), batch_id)

    return _start_with_state(new, run, handle, "append")


# Triangles as they close ----------------------------------------------------------

#: A triangle's users a < b < c, and the offsets that first carried its three pairs.
TRIANGLE_SCHEMA = StructType([StructField("category", StringType(), True), *[StructField(c, LongType(), True) for c in ("a", "b", "c", "ab", "ac", "bc")]])


def closed_triangles_job(feed: DataFrame, rules: lb.LabelRules, run: StreamRun) -> StreamingQuery:
    """Log each triangle of a category's graph once, in the batch that completes it; ``read_triangles`` reads them."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = _log_new_edges(feed.sparkSession, batch, run, batch_id)
        known = stores.read_batches(feed.sparkSession, run.path("edges"), EDGE_LOG_SCHEMA, before=batch_id + 1)
        stores.write_batch(completed_triangles(new, known, batch_id), run.path("triangles"), batch_id)

    return _start_with_state(changed_edges(feed_labelled_pairs(feed, rules)), run, handle, "update")


def completed_triangles(new: DataFrame, known: DataFrame, batch_id: int) -> DataFrame:
    """Triangles whose latest edge is among the ``new`` ones of batch ``batch_id``; ``known`` holds all edges, these included.

    Edges are ordered by batch, offset and users, so each triangle has one latest edge.
    The search goes through the contacts of that edge's end with fewer of them, so a
    payment between a hub and another user costs no more than the other user's contacts.
    """
    arrival = lambda batch: F.struct(batch.alias("batch"), "first_offset", "u", "v")
    new = new.where("u != v").select("category", "u", "v", arrival(F.lit(batch_id).cast("bigint")).alias("new"))
    known = known.where("u != v").select("category", "u", "v", arrival(F.col("batch_id")).alias("edge"))
    ends = F.explode(F.array(F.struct(F.col("u").alias("node"), F.col("v").alias("other")), F.struct(F.col("v").alias("node"), F.col("u").alias("other"))))
    touched = new.select("category", F.explode(F.array("u", "v")).alias("node")).distinct()
    contacts = known.select("category", "edge", ends.alias("e")).select("category", "e.node", "e.other", "edge").join(touched, ["category", "node"], "left_semi")
    degrees = contacts.groupBy("category", "node").agg(F.count(F.lit(1)).alias("degree"))
    for end in ("u", "v"):
        new = new.join(degrees.select("category", F.col("node").alias(end), F.col("degree").alias(f"{end}_degree")), ["category", end])
    fewer = F.col("u_degree") <= F.col("v_degree")
    new = new.select("category", "new", F.when(fewer, F.col("u")).otherwise(F.col("v")).alias("node"), F.when(fewer, F.col("v")).otherwise(F.col("u")).alias("far"))
    two = new.join(contacts.withColumnRenamed("edge", "second"), ["category", "node"]).where("second < new")
    two = two.select("category", "new", "second", F.least("far", "other").alias("u"), F.greatest("far", "other").alias("v"))
    all_three = two.join(known.withColumnRenamed("edge", "third"), ["category", "u", "v"]).where("third < new")
    pair = lambda edge: F.struct(f"{edge}.u", f"{edge}.v", f"{edge}.first_offset")
    pairs = all_three.select("category", F.array_sort(F.array(pair("new"), pair("second"), pair("third"))).alias("p"))
    at = lambda i, name: F.col("p")[i][name]
    return pairs.select(
        "category", at(0, "u").alias("a"), at(0, "v").alias("b"), at(1, "v").alias("c"), *[at(i, "first_offset").alias(c) for i, c in enumerate(("ab", "ac", "bc"))]
    )


def read_triangles(spark, run: StreamRun) -> DataFrame:
    """All triangles so far: (category, a, b, c, closed_offset), the offset of the message that completed each.

    Offsets that arrived late and are smaller than those known before count.
    """
    out = stores.read_batches(spark, run.path("triangles"), TRIANGLE_SCHEMA)
    corrections = stores.read_batches(spark, run.path("corrections"), EDGE_LOG_SCHEMA)
    corrections = corrections.groupBy("category", "u", "v").agg(F.min("first_offset").alias("smaller"))
    for u, v in ("ab", "ac", "bc"):
        smaller = corrections.select("category", F.col("u").alias(u), F.col("v").alias(v), "smaller")
        out = out.join(smaller, ["category", u, v], "left").withColumn(u + v, F.least(u + v, "smaller")).drop("smaller")
    return out.select("category", "a", "b", "c", F.greatest("ab", "ac", "bc").alias("closed_offset"))


# Message bus ----------------------------------------------------------------------

_PARTITION_BITS = 16


def bus_feed(records: DataFrame) -> DataFrame:
    """Feed messages from bus records (partition, offset, timestamp, value), the columns of Spark's ``kafka`` source.

    A bus counts offsets in each partition, and the feed needs one position for
    all.  It is made of the offset, then the partition, so it never depends on
    when a record was read.
    """
    fits = F.col("partition").between(0, (1 << _PARTITION_BITS) - 1) & F.col("offset").between(0, (1 << 63 - _PARTITION_BITS) - 1)
    position = F.shiftleft(F.col("offset").cast("bigint"), _PARTITION_BITS) + F.col("partition")
    return records.select(
        F.when(fits, position).otherwise(F.raise_error(F.lit("partition or offset out of range")).cast("bigint")).alias("feed_offset"),
        F.col("partition").cast("int").alias("feed_partition"),
        F.col("offset").cast("bigint").alias("bus_offset"),
        F.col("timestamp").alias("arrival_time"),
        F.col("value").cast("string").alias("value"),
    )


def bus_ingest_job(records: DataFrame, run: StreamRun) -> StreamingQuery:
    """Write bus records as a feed table, each exactly once: readers see only files that the sink has committed."""
    writer = bus_feed(records).writeStream.format("parquet").option("path", run.path("feed"))
    return writer.option("checkpointLocation", run.checkpoint).trigger(**run.trigger).start()


# Backfill -------------------------------------------------------------------------

#: Room for the number of a message below the rank of its month.
_NUMBER_BITS = 48


@dataclass
class Numbering:
    """The number of the next message to publish.  Jobs that fill a feed one after the other share it."""

    following: int


def numbering_of(spark, feed: str) -> Numbering:
    """Where the numbers of the feed table at ``feed`` go on.  All its messages are read for that."""
    return Numbering(_published(spark, feed))


def _published(spark, feed: str) -> int:
    """How many messages have been numbered in the feed table at ``feed``."""
    if not stores.path_exists(spark, feed):
        return 0
    numbers = spark.read.schema("feed_offset bigint").option("recursiveFileLookup", True).parquet(feed)
    return numbers.agg(F.coalesce(F.max(F.col("feed_offset").bitwiseAND((1 << _NUMBER_BITS) - 1)) + 1, F.lit(0))).first()[0]


def _numbered(lines: DataFrame, first: int) -> tuple[DataFrame, int]:
    """Number rows from ``first`` on without gaps, in a column ``number``; also return the next number.

    ``lines`` must keep its partitions from one reading to the next.
    """
    places = lines.select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("_place"))
    starts = []
    for part in places.groupBy("_part").count().orderBy("_part").collect():  # one number per file split of the batch
        starts.append((part["_part"], first))
        first += part["count"]
    starts = lines.sparkSession.createDataFrame(starts, "_part int, _first bigint")
    return places.join(F.broadcast(starts), "_part").withColumn("number", F.col("_first") + F.col("_place")).drop("_part", "_place", "_first"), first


def backfill_job(
    lines: DataFrame, month: str, rank: int, run: StreamRun, kafka_options: dict | None = None, numbering: Numbering | None = None
) -> StreamingQuery:
    """Publish one month's archived lines, unchanged, as feed messages.

    ``rank`` is the month's place among all months.  A message's position is that
    rank, then its number among all messages published, so positions are unique and
    rise from month to month, whatever the line ids are.
    With ``kafka_options`` (``kafka.bootstrap.servers`` and ``topic``) the lines
    go to a topic; otherwise to a feed table under the output folder.
    ``numbering`` is where the feed's numbers go on; without it, they are looked up in the feed.
    """
    checkpoint = f"{run.checkpoint}/archive_month={month}"
    if kafka_options:
        writer = lines.select("value").writeStream.format("kafka").options(**kafka_options)
        return writer.option("checkpointLocation", checkpoint).trigger(**run.trigger).start()
    feed = run.path("feed")
    folder, numbering = f"{feed}/archive_month={month}", numbering or numbering_of(lines.sparkSession, feed)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if stores.path_exists(batch.sparkSession, f"{folder}/batch_id={batch_id}"):
            return  # published before a stop
        batch = batch.persist()
        try:
            numbered, after = _numbered(batch, numbering.following)
            messages = numbered.select(
                (F.lit(rank << _NUMBER_BITS) + F.col("number")).alias("feed_offset"),
                F.lit(0).alias("feed_partition"),
                F.current_timestamp().alias("arrival_time"),
                "value",
            )
            stores.publish_batch(messages, folder, batch_id, run.path(f"_drafts/{uuid.uuid4().hex}"))
            numbering.following = after
        finally:
            batch.unpersist()

    return _start(lines.select("value"), replace(run, checkpoint=checkpoint), handle)
