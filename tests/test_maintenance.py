"""Maintenance of stores: readers get the same rows, folders stay few, and jobs go on afterwards."""

from __future__ import annotations

from paygraph.plans import stream_queries as sq
from paygraph.sources import stores
from paygraph.streaming import feed_jobs as fj
from paygraph.streaming import maintenance as mn


def edge(spark, n):
    return spark.createDataFrame([("food", n, n + 1, n)], fj.EDGE_LOG_SCHEMA)


def log_rows(spark, path):
    return sorted((r.batch_id, r.u) for r in stores.read_batches(spark, path, fj.EDGE_LOG_SCHEMA).collect())


def test_merged_log_reads_the_same_and_goes_on(spark, tmp_path):
    path = str(tmp_path / "log")
    for n in range(7):
        stores.write_batch(edge(spark, n), path, n)
    begun = stores.read_batches(spark, path, fj.EDGE_LOG_SCHEMA)
    mn.merge_batches(spark, path, fj.EDGE_LOG_SCHEMA)
    assert log_rows(spark, path) == [(n, n) for n in range(7)]
    assert begun.count() == 7  # within the grace period nothing is gone
    for _ in range(2):  # a second run changes nothing
        mn.merge_batches(spark, path, fj.EDGE_LOG_SCHEMA, grace=0)
        assert log_rows(spark, path) == [(n, n) for n in range(7)]
        assert mn.count_folders(spark, path) == mn.KEEP + 1
    # The last batch is written again after a restart, and new ones follow.
    for n in range(6, 30):
        stores.write_batch(edge(spark, n), path, n)
    mn.merge_batches(spark, path, fj.EDGE_LOG_SCHEMA, grace=0)
    assert log_rows(spark, path) == [(n, n) for n in range(30)]
    assert mn.count_folders(spark, path) == mn.KEEP + 1


def test_folders_of_other_processes_stay(spark, tmp_path):
    path = str(tmp_path / "log")
    for n in range(5):
        edge(spark, n).write.parquet(f"{path}/batch_id={n}")
    mn.merge_batches(spark, path, fj.EDGE_LOG_SCHEMA, grace=0)
    assert len(stores.list_dirs(spark, path)) == 5
    assert log_rows(spark, path) == [(n, n) for n in range(5)]


def test_each_bucket_keeps_its_newest_versions(spark, tmp_path):
    path = str(tmp_path / "buckets")
    for version in range(6):
        rows = [(version, 1)] + ([(version, 2)] if version == 1 else [])
        stores.write_buckets(spark.createDataFrame(rows, "n int, bucket int"), path, version)
    before = stores.newest_buckets(spark, path)
    for _ in range(2):
        mn.remove_bucket_versions(spark, path, grace=0)
        assert stores.newest_buckets(spark, path) == before
        assert stores.versions(spark, path) == [1, 4, 5]


def test_metric_batches_written_at_once_equal_one_after_the_other(spark, tmp_path):
    rows = [("m", "x", 1.0, 1), ("m", None, 2.0, 1), ("m", "x", None, 2), ("n", "x", 3.0, 4), ("m", "x", 5.0, 4), ("m", None, 6.0, 9)]
    history = spark.createDataFrame(rows, stores.METRIC_SCHEMA)
    paths = [str(tmp_path / name) for name in ("each", "all")]
    for path in paths:
        stores.upsert_metric_rows(spark, spark.createDataFrame([("old", "x", 7.0, 0)], stores.METRIC_SCHEMA), path, 0)
    for batch in (1, 2, 4, 9):
        stores.upsert_metric_rows(spark, history.where(f"batch_id = {batch}"), paths[0], batch)
    for _ in range(2):  # a second run changes nothing
        stores.upsert_metric_batches(spark, history, paths[1])
        read = lambda path, v: sorted(map(str, spark.read.schema(stores.METRIC_SCHEMA).parquet(f"{path}/version={v:08d}").collect()))
        assert stores.versions(spark, paths[1]) == stores.versions(spark, paths[0]) == [0, 1, 2, 4, 9]
        assert all(read(paths[1], v) == read(paths[0], v) for v in (0, 1, 2, 4, 9))


def test_maintained_stores_hold_what_the_queries_return(spark, sf_small):
    left = {r.store: r for r in sq.stream_store_maintenance(spark, sf_small, batches=4).collect()}
    assert left["edges"].rows == sq.stream_dedup_category_edges(spark, sf_small).count()
    assert left["profiles"].rows == sq.stream_user_profiles(spark, sf_small).count()
    assert left["edges"].folders <= 2 * (mn.KEEP + 1) and left["metrics"].folders <= mn.KEEP
