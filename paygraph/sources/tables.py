"""Readers for the Parquet tables the jobs start from.

Every table is read with its declared schema, so a drifting file schema fails
loudly instead of silently changing column types, and Catalyst can prune
columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` under ``data_dir`` with its declared schema."""
    return spark.read.schema(schemas.BY_TABLE[name]).parquet(table_path(data_dir, name))


def scan_archive(spark: SparkSession, data_dir: str, months=None) -> DataFrame:
    """Archive lines, optionally only those filed under the given month folders.

    The folder decides, not the created time.  The month filter is a plain
    column predicate, so it reaches the scan as a pushed filter (and prunes
    partitions when the archive is laid out by ``archive_month``).
    """
    lines = read_table(spark, data_dir, "payment_archive")
    if months is not None:
        lines = lines.where(F.col("archive_month").isin(list(months)))
    return lines


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "payment_feed")


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def stream_path(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch.

    A folder (or glob) is watched as it is.  A single file is turned into a
    one-file glob, since a file stream needs a folder or a pattern.
    """
    if any(ch in path for ch in "*?[{") or _is_dir(spark, path):
        return path
    return f"{path[:-1]}[{path[-1]}]"


#: Size of the new files that a micro-batch takes, unless a number of files is asked for.
BATCH_BYTES = 256 << 20


def read_table_stream(
    spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """A Parquet table read as a stream with a declared schema.

    A micro-batch costs some seconds however little it holds, so by default it
    takes files up to ``batch_bytes`` in all: many small files share one, and the
    number of batches follows the size of the table, not the number of its files.
    """
    limit = ("maxBytesPerTrigger", batch_bytes) if max_files_per_trigger is None else ("maxFilesPerTrigger", max_files_per_trigger)
    return spark.readStream.schema(schema).option(*limit).parquet(stream_path(spark, path))


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Feed messages (feed_offset, feed_partition, arrival_time, value) as a stream.

    Any streaming DataFrame with these columns works with the streaming jobs;
    ``bus_ingest_job`` writes them from a message bus.
    """
    return read_table_stream(spark, path, schemas.FEED, max_files_per_trigger)


def read_month_stream(spark: SparkSession, path: str, month: str, max_files_per_trigger: int | None = None, months: int = 1) -> DataFrame:
    """One month of the archive as a stream; of an archive laid out by month, only that month's folder is read.

    Otherwise each month reads all files and keeps about one in ``months`` of their
    lines, so a micro-batch takes as many times more of them.
    """
    folder = f"{path}/archive_month={month}"
    if _is_dir(spark, folder):
        return read_table_stream(spark, folder, "line_id bigint, value string", max_files_per_trigger)
    lines = read_table_stream(spark, path, schemas.ARCHIVE, max_files_per_trigger, BATCH_BYTES * months)
    return lines.where(F.col("archive_month") == month)


def read_bus_stream(spark: SparkSession, servers: str, topic: str, **options: str) -> DataFrame:
    """Records of a message bus topic from its start, through Spark's ``kafka`` source, whose package the session must have."""
    source = spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
    return source.options(**{"startingOffsets": "earliest"} | options).load()
