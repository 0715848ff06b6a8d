"""Archive batch jobs: validate, quarantine, build and store.

Each job takes ``(spark, data_dir)`` plus an optional output folder (a fresh
folder under ``spark.checkpoint.dir`` by default), writes its tables there
and returns its result read back from what it wrote.  Every write replaces
its target, or writes a new version next to the one it read, so running a
job twice leaves the same tables.

The archive is parsed once per job: the judged lines are staged as Parquet
(parsed fields, reject reason and, for rejected lines only, the raw text),
and the quarantine and every later step read the staged table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators import closers as cl
from ..operators import communities as cm
from ..operators import fields as fd
from ..operators import graph as g
from ..operators import history as hs
from ..operators import labels as lb
from ..operators import metrics as mt
from ..operators import payments as pm
from ..operators import profiles as pf
from ..operators import sampling as sp
from ..sources import stores
from ..sources.kv_export import export_key_value as kv_write
from ..sources.kv_export import serving_pairs
from ..sources.tables import read_feed, read_table, scan_archive

DISPLAY_LABELS = (("Food", "food"), ("Drinks", "drinks"), ("Transportation", "transportation"), ("Bills", "bills"))


class ArchiveJob:
    """One run of an archive job: its output folder, staged lines and label rules."""

    def __init__(self, spark: SparkSession, data_dir: str, name: str, out: str | None = None, months=None):
        self.spark = spark
        self.data_dir = data_dir
        self.out = out or stores.new_run_dir(spark, name)
        self.months = months
        self._staged: DataFrame | None = None
        self._rules: lb.LabelRules | None = None

    def path(self, name: str) -> str:
        return f"{self.out}/{name}"

    @property
    def rules(self) -> lb.LabelRules:
        if self._rules is None:
            self._rules = lb.LabelRules.load(self.spark, self.data_dir)
        return self._rules

    def staged(self) -> DataFrame:
        """Judged archive lines, parsed once and written as Parquet."""
        if self._staged is None:
            judged = pm.judge_payments(scan_archive(self.spark, self.data_dir, self.months))
            keep_text = F.when(F.col("reject_reason").isNotNull(), F.col("value")).alias("value")
            cols = ["line_id", "archive_month", *pm.PARSED_COLUMNS, "created_month", "reject_reason"]
            path = self.path("_staged_lines")
            judged.select(*cols, keep_text).write.mode("overwrite").parquet(path)
            self._staged = self.spark.read.parquet(path)
        return self._staged

    def finish(self, result: DataFrame) -> DataFrame:
        """Drop the staged lines this job wrote, once its outputs are written; return ``result``.

        Every job returns its result read back from its own output folders,
        so the staged copy of the archive is no longer needed.
        """
        if self._staged is not None:
            stores.delete_made_path(self.spark, self.path("_staged_lines"))
            self._staged = None
        return result

    def quarantine(self) -> DataFrame:
        """Write rejected lines with their reason and raw text; return them."""
        rejected = self.staged().where(F.col("reject_reason").isNotNull())
        path = self.path("quarantine")
        rejected.select("line_id", "archive_month", "reject_reason", "value").write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def strict(self) -> DataFrame:
        ok = self.staged().where(F.col("reject_reason").isNull() & ~F.col("is_business"))
        return ok.select("line_id", "archive_month", *pm.PARSED_COLUMNS, "created_month")

    def category_edges(self) -> DataFrame:
        cats = lb.categorize_payments(self.strict(), self.rules)
        return lb.category_edges(cats).select(
            "line_id", "archive_month", "created_month", "category", "from_id", "to_id", "seq"
        )

    def labelled_edges(self) -> DataFrame:
        return lb.drop_uncategorized(self.category_edges())

    def categorized(self) -> DataFrame:
        return lb.categorize_payments(self.strict(), self.rules)

    def write_simple_graph(self) -> DataFrame:
        """Write the simple graph partitioned by category and return it read back."""
        path = self.path("simple_graph")
        g.simple_graph(self.labelled_edges()).write.mode("overwrite").partitionBy("category").parquet(path)
        # An archive without labels leaves no files to take a schema from.
        return self.spark.read.schema("u bigint, v bigint, seq bigint, category string").parquet(path).select("category", "u", "v", "seq")


# Jobs -------------------------------------------------------------------------

def archive_field_inventory(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write every JSON field of the archive with its types and the months in which it occurs."""
    path = f"{out or stores.new_run_dir(spark, 'archive_field_inventory')}/fields"
    inventory = fd.field_inventory(scan_archive(spark, data_dir))
    inventory.write.mode("overwrite").parquet(path)
    return spark.read.schema(inventory.schema).parquet(path)


def batch_rejected_payments(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the quarantine of archive lines that are not valid payments."""
    job = ArchiveJob(spark, data_dir, "batch_rejected_payments", out)
    return job.finish(job.quarantine())


def validate_payments(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Judge every archive line: write the rejected ones to quarantine, return all with their reject reason."""
    job = ArchiveJob(spark, data_dir, "validate_payments", out)
    job.quarantine()
    path = job.path("judged_lines")
    job.staged().select("line_id", "archive_month", "reject_reason").write.mode("overwrite").parquet(path)
    return job.finish(spark.read.parquet(path))


def batch_category_counts(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Labelled payments per category, upserted into the metric table as ``num_labelled``."""
    job = ArchiveJob(spark, data_dir, "batch_category_counts", out)
    job.quarantine()
    counts = mt.category_counts(job.labelled_edges())
    counts_path = job.path("category_counts")
    counts.write.mode("overwrite").parquet(counts_path)
    written = spark.read.parquet(counts_path)
    version = stores.next_version(spark, job.path("metrics"))
    stores.upsert_metric_rows(spark, mt.metric_rows(written, "num_labelled", "n", version), job.path("metrics"), version)
    return job.finish(written.select("category", "n"))


def batch_edge_store(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Replace the edge store (partitioned by category) with every labelled directed edge."""
    job = ArchiveJob(spark, data_dir, "batch_edge_store", out)
    job.quarantine()
    stores.write_edge_store(job.labelled_edges(), job.path("edge_store"))
    return job.finish(stores.read_edge_store(spark, job.path("edge_store")).select("category", "from_id", "to_id", "seq"))


def read_edge_store(spark: SparkSession, data_dir: str, category: str = "food") -> DataFrame:
    """Build the edge store from the whole archive and read one category back."""
    job = ArchiveJob(spark, data_dir, "read_edge_store")
    stores.write_edge_store(job.labelled_edges(), job.path("edge_store"))
    return job.finish(stores.read_edge_store(spark, job.path("edge_store"), category).select("from_id", "to_id", "seq"))


def load_month(spark: SparkSession, data_dir: str, month: str, store: str, out: str) -> None:
    """Add one month folder to the month-partitioned edge store, replacing that month."""
    job = ArchiveJob(spark, data_dir, "load_month", f"{out}/month={month}", months=[month])
    job.quarantine()
    stores.write_edge_store_month(job.labelled_edges(), store, month)
    job.finish(None)


def batch_edge_store_by_month(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Load every month folder into the store one at a time, the first two twice.

    The month list is the distinct ``archive_month`` values: one small row
    per month.
    """
    out = out or stores.new_run_dir(spark, "batch_edge_store_by_month")
    store = f"{out}/edge_store"
    months = [r.archive_month for r in scan_archive(spark, data_dir).select("archive_month").distinct().collect()]
    months = sorted(months)
    for month in months + months[:2]:
        load_month(spark, data_dir, month, store, out)
    return stores.read_month_store(spark, store).select("archive_month", "category", "from_id", "to_id", "seq")


def batch_exact_transitivity(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the simple graph per category, then its exact transitivity."""
    job = ArchiveJob(spark, data_dir, "batch_exact_transitivity", out)
    job.quarantine()
    result = g.exact_transitivity(job.write_simple_graph())
    path = job.path("exact_transitivity")
    result.write.mode("overwrite").parquet(path)
    return job.finish(spark.read.parquet(path))


def batch_graph_export(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the pruned graph's links as JSON lines, one folder per category."""
    job = ArchiveJob(spark, data_dir, "batch_graph_export", out)
    job.quarantine()
    links = g.graph_export(job.write_simple_graph())
    stores.write_graph_json(links, job.path("graph_json"))
    read = spark.read.schema("source bigint, target bigint, category string").json(job.path("graph_json"))
    return job.finish(read.select("category", "source", "target"))


def batch_connected_groups(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write each category's users with the group of users that payments connect them to."""
    job = ArchiveJob(spark, data_dir, "batch_connected_groups", out)
    job.quarantine()
    path = job.path("connected_groups")
    cm.connected_groups(job.write_simple_graph()).write.mode("overwrite").parquet(path)
    return job.finish(spark.read.parquet(path))


def batch_maximal_cliques(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the maximal cliques of each category's payment graph."""
    job = ArchiveJob(spark, data_dir, "batch_maximal_cliques", out)
    job.quarantine()
    path = job.path("maximal_cliques")
    cm.maximal_cliques(job.write_simple_graph()).write.mode("overwrite").parquet(path)
    return job.finish(spark.read.parquet(path))


def batch_triangle_closers(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write how many links each kind of payment makes, and how many triangles these complete, over all categories together."""
    job = ArchiveJob(spark, data_dir, "batch_triangle_closers", out)
    job.quarantine()
    path = job.path("triangle_closers")
    cl.triangle_closers(job.strict(), job.rules).write.mode("overwrite").parquet(path)
    return job.finish(spark.read.parquet(path))


def batch_payment_history(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Merge archive and feed into one payment table, each payment once in its latest version.

    Rejected records and those without a payment id go to quarantine with their reason.
    """
    out = out or stores.new_run_dir(spark, "batch_payment_history")
    copies = hs.judge_copies(scan_archive(spark, data_dir), read_feed(spark, data_dir))
    rejected = copies.where(F.col("reject_reason").isNotNull())
    rejected.select("live", "position", "reject_reason", "value").write.mode("overwrite").parquet(f"{out}/quarantine")
    hs.latest_payments(copies).write.mode("overwrite").parquet(f"{out}/payments")
    payments = spark.read.parquet(f"{out}/payments")
    return payments.select("payment_id", *hs.PAYMENT_FIELDS, "copies")


def batch_profile_history(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write every version of each user's names and picture with its period."""
    job = ArchiveJob(spark, data_dir, "batch_profile_history", out)
    job.quarantine()
    path = job.path("profile_history")
    hs.profile_history(job.strict()).write.mode("overwrite").parquet(path)
    return job.finish(spark.read.parquet(path))


def overview_report(graph: DataFrame, counts: DataFrame, coverage: DataFrame, spark: SparkSession) -> DataFrame:
    """The four display rows: estimated transitivity and share of payments."""
    approx = sp.approx_transitivity(graph).select("category", "estimate")
    ratios = mt.category_ratios(counts, coverage).select("category", "ratio")
    labels = spark.createDataFrame(
        [(i, label, cat) for i, (label, cat) in enumerate(DISPLAY_LABELS)], "pos int, transaction_type string, category string"
    )
    out = labels.join(approx, "category", "left").join(ratios, "category", "left")
    return out.select(
        "pos",
        "transaction_type",
        F.coalesce("estimate", F.lit(0.0)).alias("transitivity"),
        F.coalesce("ratio", F.lit(0.0)).alias("ratio"),
    )


def batch_overview_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the transitivity and ratio CSV reports; return the four-row overview."""
    job = ArchiveJob(spark, data_dir, "batch_overview_report", out)
    job.quarantine()
    graph = job.write_simple_graph()
    report = overview_report(graph, mt.category_counts(job.labelled_edges()), mt.label_coverage(job.categorized()), spark)
    path = job.path("overview")
    report.write.mode("overwrite").parquet(path)
    report = spark.read.parquet(path).orderBy("pos")
    stores.write_csv_report(report.select("transaction_type", "transitivity"), job.path("transitivity_csv"))
    stores.write_csv_report(report.select("transaction_type", "ratio"), job.path("ratio_csv"))
    return job.finish(report.select("transaction_type", "transitivity", "ratio"))


def batch_user_profiles(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the full profile table (attributes, counts, neighbour lists) keyed by id."""
    job = ArchiveJob(spark, data_dir, "batch_user_profiles", out)
    job.quarantine()
    profiles = pf.full_profiles(pf.user_profiles(job.strict()), pf.user_neighbor_lists(job.category_edges()))
    path = job.path("profiles")
    profiles.write.mode("overwrite").parquet(path)
    return job.finish(spark.read.parquet(path))


def batch_profile_upsert(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Merge archive profiles into the stored snapshot and write a new snapshot version."""
    job = ArchiveJob(spark, data_dir, "batch_profile_upsert", out)
    new = batch_user_profiles(spark, data_dir, job.path("built"))
    stored = read_table(spark, data_dir, "stored_profiles")
    merged = pf.merge_profiles(stored, new, F.current_timestamp())
    target = stores.write_new_version(spark, merged, job.path("profile_snapshots"))
    return spark.read.schema(schemas.STORED_PROFILES).parquet(target)


def upsert_metrics(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Latest value per metric key from the metric history, written as a new snapshot version."""
    out = out or stores.new_run_dir(spark, "upsert_metrics")
    latest = mt.latest_metrics(read_table(spark, data_dir, "metric_history"))
    target = stores.write_new_version(spark, latest, f"{out}/metric_snapshots")
    return spark.read.schema(stores.METRIC_SCHEMA).parquet(target)


def export_key_value(spark: SparkSession, data_dir: str, out: str | None = None, client_factory=None, partitions: int = 8) -> DataFrame:
    """Write counts, edge lists and metrics as key-value pairs, in JSON files on any shared storage.

    A category's edges are spread over as many values as keep each of them small.

    With ``client_factory`` the written pairs also go to a serving store,
    through one client per task.
    """
    job = ArchiveJob(spark, data_dir, "export_key_value", out)
    edges = job.labelled_edges()
    counts = mt.category_counts(edges)
    lists = mt.category_edge_chunks(edges)
    metrics = mt.latest_metrics(read_table(spark, data_dir, "metric_history"))
    folder = job.path("kv")
    serving_pairs(counts, lists, metrics).write.mode("overwrite").json(folder)
    pairs = spark.read.schema("key string, value string").json(folder)
    if client_factory is not None:
        kv_write(pairs, "key", "value", client_factory, partitions)
    return job.finish(pairs)


__all__ = [
    "batch_category_counts",
    "batch_connected_groups",
    "batch_edge_store",
    "batch_edge_store_by_month",
    "batch_exact_transitivity",
    "batch_graph_export",
    "batch_maximal_cliques",
    "batch_overview_report",
    "batch_payment_history",
    "batch_profile_history",
    "batch_profile_upsert",
    "batch_rejected_payments",
    "batch_user_profiles",
    "export_key_value",
    "read_edge_store",
    "upsert_metrics",
]
