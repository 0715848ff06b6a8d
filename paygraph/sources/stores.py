"""Sinks and stores: edge store, quarantine, versioned snapshots and reports.

Writes are idempotent.  A store that a job replaces is overwritten as a
whole (or one partition at a time with dynamic partition overwrite), so a
rerun never appends a second copy.  Tables that a job also reads (profile
and metric snapshots) are written as a new version next to the old one,
never over the version being read.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

_VERSION = re.compile(r"^version=(\d+)$")


# Working folders ------------------------------------------------------------

def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode (a test or a
    laptop), a fresh local folder is created and set as the checkpoint
    folder for the session.  On a cluster the setting is required, since a
    machine-local folder is not visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        checkpoint = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = checkpoint.get() if checkpoint.isDefined() else None
    if not root and spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="paygraph-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for job outputs")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job`` under the shared folder."""
    return f"{work_root(spark)}/paygraph/{job}/{uuid.uuid4().hex}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def delete_made_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (never one that came from an argument or setting)."""
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


#: Per store, the first and last batch or version that this process has written.
_written: dict[str, tuple[int, int]] = {}


def note_written(path: str, number: int) -> None:
    """Remember that this process wrote batch or version ``number`` of the store at ``path``."""
    first, last = _written.get(path, (number, number))
    _written[path] = min(first, number), max(last, number)


def written_here(path: str, number: int) -> bool:
    """Whether this process wrote that batch or version.  A store has one writer at a time, whose numbers rise."""
    first, last = _written.get(path, (0, -1))
    return first <= number <= last


def modified_at(spark: SparkSession, path: str) -> float:
    """When a folder last changed, in seconds since 1970."""
    fs, jpath = _fs(spark, path)
    return fs.getFileStatus(jpath).getModificationTime() / 1000


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory()]


# Edge store ---------------------------------------------------------------

def write_edge_store(edges: DataFrame, path: str) -> None:
    """Replace the store with ``edges`` (category, from_id, to_id, seq), by category."""
    edges.select("category", "from_id", "to_id", "seq").write.mode("overwrite").partitionBy("category").parquet(path)


def write_edge_store_month(edges: DataFrame, path: str, month: str) -> None:
    """Replace all edges of ``month``, also in categories that have none any more; other months stay."""
    folder = f"{path}/archive_month={month}"
    edges.select("from_id", "to_id", "seq", "category").write.mode("overwrite").partitionBy("category").parquet(folder)


EDGE_STORE_SCHEMA = "from_id bigint, to_id bigint, seq bigint, category string"
MONTH_STORE_SCHEMA = "from_id bigint, to_id bigint, seq bigint, archive_month string, category string"


def read_edge_store(spark: SparkSession, path: str, category: str | None = None) -> DataFrame:
    """Edges of the store; with ``category``, only that partition is listed and read."""
    store = spark.read.schema(EDGE_STORE_SCHEMA).parquet(path)
    if category is not None:
        store = store.where(F.col("category") == F.lit(category))
    return store


def read_month_store(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MONTH_STORE_SCHEMA).parquet(path)


# Plain tables ---------------------------------------------------------------

def write_table(df: DataFrame, path: str, partition_by=()) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


# Versioned snapshots --------------------------------------------------------

def versions(spark: SparkSession, path: str) -> list[int]:
    found = [_VERSION.match(name) for name in list_dirs(spark, path)]
    return sorted(int(m.group(1)) for m in found if m)


def next_version(spark: SparkSession, path: str) -> int:
    return max(versions(spark, path), default=-1) + 1


def latest_version_path(spark: SparkSession, path: str) -> str | None:
    v = versions(spark, path)
    return f"{path}/version={v[-1]:08d}" if v else None


def write_new_version(spark: SparkSession, df: DataFrame, path: str) -> str:
    """Write ``df`` as the next version of the snapshot at ``path``."""
    v = versions(spark, path)
    target = f"{path}/version={(v[-1] + 1 if v else 1):08d}"
    df.write.mode("errorifexists").parquet(target)
    return target


def read_latest(spark: SparkSession, path: str, schema) -> DataFrame:
    latest = latest_version_path(spark, path)
    if latest is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(latest)


# Snapshots in buckets -------------------------------------------------------

def write_buckets(df: DataFrame, path: str, version: int) -> None:
    """Write rows with a ``bucket`` column as ``version`` of the buckets they fall into; others keep theirs."""
    note_written(path, version)
    df.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{path}/version={version:08d}")


def newest_buckets(spark: SparkSession, path: str, below: int | None = None) -> dict[int, str]:
    """The folder of each bucket's newest version, below ``below`` if given."""
    found = {}
    for version in versions(spark, path):
        if below is None or version < below:
            folder = f"{path}/version={version:08d}"
            found |= {int(name.removeprefix("bucket=")): f"{folder}/{name}" for name in list_dirs(spark, folder) if name.startswith("bucket=")}
    return found


def read_folders(spark: SparkSession, folders, schema) -> DataFrame:
    """Rows of Parquet folders that need not have a parent in common; no rows without folders."""
    folders = sorted(folders)
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


# Reports ----------------------------------------------------------------------

def write_csv_report(report: DataFrame, path: str) -> None:
    """A small ordered report as one CSV file with a header."""
    report.coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def write_graph_json(links: DataFrame, path: str) -> None:
    """JSON lines of {source, target}, one folder per category."""
    links.select("category", "source", "target").write.mode("overwrite").partitionBy("category").json(path)


# Per-batch logs ---------------------------------------------------------------

def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as partition ``batch_id`` of a log, replacing it.

    A replayed batch rewrites the same partition, so a replay changes nothing.
    """
    note_written(path, batch_id)
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def publish_batch(df: DataFrame, path: str, batch_id: int, draft: str) -> None:
    """Write one micro-batch for readers who follow ``path``, so that they see each of its files once.

    The rows are written to ``draft``, a folder of their own, and appear under
    ``path`` all at once.  A replayed batch finds them there and leaves them as they
    are.  The storage must rename folders in one step.
    """
    publish(df, path, f"batch_id={batch_id}", draft)


def publish(df: DataFrame, path: str, name: str, draft: str) -> None:
    """Write ``df`` to ``draft`` and let it appear as folder ``name`` under ``path`` in one step, unless there is one."""
    spark = df.sparkSession
    target = f"{path}/{name}"
    if path_exists(spark, target):
        return
    df.write.parquet(draft)
    fs, folder = _fs(spark, path)
    fs.mkdirs(folder)
    if not fs.rename(_fs(spark, draft)[1], _fs(spark, target)[1]):
        raise RuntimeError(f"could not publish {target}")


def merged_path(path: str) -> str:
    """Where the merged batches of a log are; version n holds all batches up to n."""
    return f"{path}_merged"


def read_batches(spark: SparkSession, path: str, schema, before: int | None = None) -> DataFrame:
    """Rows of a per-batch log with their ``batch_id``; only batches ``< before`` if given.

    ``schema`` lists the data columns; ``batch_id`` comes from the folder names,
    and a filter on it prunes whole folders.  Batches that maintenance has merged
    are read from the merged table, whether or not their own folders are still there.
    """
    full = StructType([*schema.fields, StructField("batch_id", LongType(), True)])
    if not path_exists(spark, path) or not list_dirs(spark, path):
        return spark.createDataFrame([], full)
    merged = versions(spark, merged_path(path))
    log = spark.read.schema(full).parquet(path)
    if merged:
        log = log.where(F.col("batch_id") > F.lit(merged[-1]))
        log = log.unionByName(spark.read.schema(full).parquet(f"{merged_path(path)}/version={merged[-1]:08d}"))
    if before is not None:
        log = log.where(F.col("batch_id") < F.lit(before))
    return log


# Metric table -------------------------------------------------------------------

METRIC_SCHEMA = StructType(
    [
        StructField("metric", StringType(), True),
        StructField("category", StringType(), True),
        StructField("value", DoubleType(), True),
        StructField("batch_id", LongType(), True),
    ]
)


def upsert_metric_rows(spark: SparkSession, rows: DataFrame, path: str, version: int | None = None) -> str:
    """Merge metric rows into the metric table and write the result as ``version``, by default the next one.

    The latest version below ``version`` is read, the new rows win per
    ``(metric, category)`` key, and the merge is written as a new version, so
    a rerun of the same version rewrites it identically and the version being
    read is never overwritten.
    """
    from ..operators.metrics import keep_latest

    found = versions(spark, path)
    version = next_version(spark, path) if version is None else version
    older = [v for v in found if v < version]
    previous = (
        spark.read.schema(METRIC_SCHEMA).parquet(f"{path}/version={older[-1]:08d}")
        if older
        else spark.createDataFrame([], METRIC_SCHEMA)
    )
    target = f"{path}/version={version:08d}"
    note_written(path, version)
    keep_latest(previous.unionByName(rows.select(*METRIC_SCHEMA.fieldNames()))).write.mode("overwrite").parquet(target)
    return target


def upsert_metric_batches(spark: SparkSession, rows: DataFrame, path: str) -> None:
    """Merge the metric rows of many batches, each ``batch_id`` as a version of its own.

    The versions are those that ``upsert_metric_rows`` writes if it gets one batch
    after the other, but one job writes them all.  ``rows`` has one row per
    ``(metric, category)`` key and batch.
    """
    batches = rows.select(F.col("batch_id").alias("version")).distinct()
    ends = batches.agg(F.min("version").alias("first"), F.max("version").alias("last")).first()
    if ends.first is None:
        return
    older = [v for v in versions(spark, path) if v < ends.first]
    rows = rows.select(*METRIC_SCHEMA.fieldNames())
    if older:
        rows = rows.unionByName(spark.read.schema(METRIC_SCHEMA).parquet(f"{path}/version={older[-1]:08d}"))
    rows = rows.where(F.col("value").isNotNull())
    # Every key in every version, with the last value written up to there.
    wanted = rows.select("metric", "category").distinct().crossJoin(batches)
    written = rows.select("metric", "category", F.col("batch_id").alias("version"), F.struct("value", "batch_id").alias("_m"))
    so_far = Window.partitionBy("metric", "category").orderBy("version").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    both = wanted.unionByName(written, allowMissingColumns=True).select(
        "metric", "category", "version", F.col("_m").isNull().alias("_wanted"), F.last("_m", ignorenulls=True).over(so_far).alias("_m")
    )
    snapshots = both.where(F.col("_wanted") & F.col("_m").isNotNull())
    snapshots = snapshots.select("metric", "category", "_m.value", "_m.batch_id", F.format_string("%08d", "version").alias("version"))
    for version in (ends.first, ends.last):
        note_written(path, version)
    writer = snapshots.repartition("version").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("version").parquet(path)
