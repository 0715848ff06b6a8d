"""Maintenance of what streaming jobs write: merge batch logs and remove superseded versions.

A job that runs for months writes a folder per batch.  These functions keep the
number of folders bounded without changing what readers get, and may run in the
job's process at any time:

* The newest batches and versions stay, since a restart may write the last one again.
* What is superseded stays for another ``grace`` seconds, for readers who have begun with it.
* Only folders that this process wrote are removed.  Those of earlier processes are
  no longer read, and can be left to the storage's own retention rules.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from ..sources import stores

#: Newest batches or versions that always stay.
KEEP = 2
#: Seconds for which superseded folders stay readable.
GRACE = 3600.0


def merge_batches(spark: SparkSession, path: str, schema: StructType, grace: float = GRACE) -> None:
    """Merge all but the newest batches of a log into one table, and remove those merged ``grace`` seconds ago.

    The merged table appears in one step and holds the same rows with their
    ``batch_id``.  A run copies the log once, so run it rarely on a large one.
    """
    merged = stores.merged_path(path)
    settled = _batches(spark, path)[:-KEEP]
    done = stores.versions(spark, merged)
    if settled and settled[-1] > max(done, default=-1):
        rows = stores.read_batches(spark, path, schema, before=settled[-1] + 1)
        stores.publish(rows, merged, f"version={settled[-1]:08d}", f"{merged}_drafts/{uuid.uuid4().hex}")
        stores.note_written(merged, settled[-1])
    remove_versions(spark, merged, grace, keep=1)
    old = [v for v in stores.versions(spark, merged) if _is_over(spark, f"{merged}/version={v:08d}", grace)]
    for batch in settled:
        if batch <= max(old, default=-1) and stores.written_here(path, batch):
            stores.delete_made_path(spark, f"{path}/batch_id={batch}")


def remove_versions(spark: SparkSession, path: str, grace: float = GRACE, keep: int = KEEP) -> None:
    """Remove versions of a whole-table snapshot that ``keep`` newer ones have superseded for ``grace`` seconds."""
    found = stores.versions(spark, path)
    for version, newer in zip(found, found[keep:]):
        if stores.written_here(path, version) and _is_over(spark, f"{path}/version={newer:08d}", grace):
            stores.delete_made_path(spark, f"{path}/version={version:08d}")


def remove_bucket_versions(spark: SparkSession, path: str, grace: float = GRACE) -> None:
    """Remove superseded versions of each bucket of a snapshot in buckets, and versions without any bucket left."""
    newer: dict[str, list[str]] = {}
    for version in reversed(stores.versions(spark, path)):
        folder = f"{path}/version={version:08d}"
        buckets = [name for name in stores.list_dirs(spark, folder) if name.startswith("bucket=")]
        left = len(buckets)
        for name in buckets:
            later = newer.setdefault(name, [])
            if len(later) >= KEEP and stores.written_here(path, version) and _is_over(spark, later[-KEEP], grace):
                stores.delete_made_path(spark, f"{folder}/{name}")
                left -= 1
            else:
                later.append(f"{folder}/{name}")
        if not left and stores.written_here(path, version) and version < stores.versions(spark, path)[-1]:
            stores.delete_made_path(spark, folder)


def count_folders(spark: SparkSession, *paths: str) -> int:
    """Batch and version folders of these stores, merged ones included."""
    return sum(len(_batches(spark, p)) + len(stores.versions(spark, p)) + len(stores.versions(spark, stores.merged_path(p))) for p in paths)


def _batches(spark: SparkSession, path: str) -> list[int]:
    return sorted(int(name.removeprefix("batch_id=")) for name in stores.list_dirs(spark, path) if name.startswith("batch_id="))


def _is_over(spark: SparkSession, newer: str, grace: float) -> bool:
    """Whether what ``newer`` supersedes has been out of use for ``grace`` seconds."""
    return stores.modified_at(spark, newer) + grace <= time.time()
