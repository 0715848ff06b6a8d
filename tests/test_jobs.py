"""Batch jobs: idempotent stores, month loads, snapshot merges and exports."""

from __future__ import annotations

import datetime as dt
import sys

import pytest
from pyspark.sql import functions as F

from paygraph import schemas
from paygraph.operators import metrics as mt
from paygraph.operators import profiles as pf
from paygraph.plans import archive_queries as aq
from paygraph.plans import batch_jobs as bj
from paygraph.sources import stores


def test_edge_store_rerun_replaces(spark, sf_small, tmp_path):
    out = str(tmp_path / "store")
    first = sorted(bj.batch_edge_store(spark, sf_small, out).collect())
    second = sorted(bj.batch_edge_store(spark, sf_small, out).collect())
    expected = sorted(aq.labelled_edges(spark, sf_small).drop("line_id").select("category", "from_id", "to_id", "seq").collect())
    assert first == second == expected
    assert stores.read_edge_store(spark, f"{out}/edge_store", "food").count() == sum(1 for r in expected if r.category == "food")


def test_jobs_drop_their_staged_lines(spark, sf_small, tmp_path):
    out = str(tmp_path / "counts")
    counts = bj.batch_category_counts(spark, sf_small, out)
    assert not stores.path_exists(spark, f"{out}/_staged_lines")
    assert stores.path_exists(spark, f"{out}/quarantine")
    assert counts.count() == 4


def test_month_loads_replace_only_their_month(spark, sf_small, tmp_path):
    out = str(tmp_path / "months")
    store = f"{out}/edge_store"
    bj.load_month(spark, sf_small, "2016_01", store, out)
    bj.load_month(spark, sf_small, "2016_02", store, out)
    before = sorted(stores.read_month_store(spark, store).collect())
    bj.load_month(spark, sf_small, "2016_01", store, out)
    after = sorted(stores.read_month_store(spark, store).collect())
    assert before == after
    assert {r.archive_month for r in after} == {"2016_01", "2016_02"}


def test_profile_merge_rules(spark):
    # Made-up profiles for the merge rules.
    stored = spark.createDataFrame(
        [
            (1, "old", "A", "B", "p", 3, [5, None], None, [], [], [], dt.datetime(2020, 1, 1)),
            (2, "keep", None, None, None, 1, None, [7], [], [], [], dt.datetime(2020, 1, 1)),
        ],
        schemas.STORED_PROFILES,
    )
    new = spark.createDataFrame(
        [(1, None, "A2", None, "q", 2, [6], [], [], [], [8]), (3, "n", "C", "D", "r", 1, [], [1], [], [], [])],
        "id bigint, username string, firstname string, lastname string, picture string, num_transactions bigint, "
        "food_neighbors array<bigint>, drinks_neighbors array<bigint>, transportation_neighbors array<bigint>, "
        "bills_neighbors array<bigint>, uncategorized_neighbors array<bigint>",
    )
    merged = {r.id: r for r in pf.merge_profiles(stored, new, F.lit(dt.datetime(2021, 1, 1))).collect()}
    one = merged[1]
    assert (one.username, one.firstname, one.lastname, one.picture, one.num_transactions) == ("old", "A2", "B", "q", 5)
    assert (one.food_neighbors, one.drinks_neighbors, one.uncategorized_neighbors) == ([5, 6], [], [8])
    assert merged[2].food_neighbors == [] and merged[2].drinks_neighbors == [7]
    assert merged[2].updated_at == dt.datetime(2020, 1, 1) and one.updated_at == dt.datetime(2021, 1, 1)
    assert merged[3].num_transactions == 1


def test_profile_upsert_writes_a_new_version(spark, sf_small, tmp_path):
    out = str(tmp_path / "upsert")
    first = bj.batch_profile_upsert(spark, sf_small, out)
    stored = spark.read.parquet(f"{sf_small}/stored_profiles.parquet")
    built = bj.batch_user_profiles(spark, sf_small, str(tmp_path / "built"))
    ids = {r.id for r in stored.select("id").collect()} | {r.id for r in built.select("id").collect()}
    assert {r.id for r in first.select("id").collect()} == ids
    assert stores.versions(spark, f"{out}/profile_snapshots") == [1]


def test_metric_upsert_keeps_latest(spark, tmp_path):
    path = str(tmp_path / "metrics")
    rows = spark.createDataFrame([("m", None, 1.0, 0), ("m", "food", 2.0, 0)], "metric string, category string, value double, batch_id bigint")
    stores.upsert_metric_rows(spark, rows, path, 0)
    later = spark.createDataFrame([("m", None, 3.0, 1), ("m", "food", None, 1)], "metric string, category string, value double, batch_id bigint")
    stores.upsert_metric_rows(spark, later, path, 1)
    stores.upsert_metric_rows(spark, later, path, 1)
    latest = {(r.metric, r.category): r.value for r in stores.read_latest(spark, path, stores.METRIC_SCHEMA).collect()}
    assert latest == {("m", None): 3.0, ("m", "food"): 2.0}
    history = spark.createDataFrame(
        [(1, "m", None, 1.0, 2, dt.datetime(2020, 1, 1)), (2, "m", None, 5.0, 2, dt.datetime(2020, 1, 2)),
         (3, "m", None, None, 3, dt.datetime(2020, 1, 3))],
        schemas.METRIC_HISTORY,
    )
    assert mt.latest_metrics(history).collect()[0].value == 5.0


def test_reports_and_export(spark, sf_small, tmp_path):
    out = str(tmp_path / "report")
    report = bj.batch_overview_report(spark, sf_small, out).collect()
    assert [r.transaction_type for r in report] == ["Food", "Drinks", "Transportation", "Bills"]
    csv = spark.read.option("header", True).csv(f"{out}/transitivity_csv").collect()
    assert [r.transaction_type for r in csv] == ["Food", "Drinks", "Transportation", "Bills"]
    pairs = {r.key: r.value for r in bj.export_key_value(spark, sf_small, str(tmp_path / "kv")).collect()}
    counts = {r.category: r.n for r in aq.category_counts(spark, sf_small).collect()}
    assert {k: int(v) for k, v in pairs.items() if k.startswith("num_") and ":" not in k} == {f"num_{c}": n for c, n in counts.items()}


def test_edge_chunks_stay_small_for_a_hub(spark):
    edges = spark.range(2000).selectExpr("'food' AS category", "7L AS from_id", "id AS to_id", "id AS seq")
    chunks = mt.category_edge_chunks(edges, most=100).collect()
    assert len(chunks) == 20 and max(len(c.edges) for c in chunks) < 200
    assert sorted(e.to_id for c in chunks for e in c.edges) == list(range(2000))


def test_reloading_a_month_drops_categories_it_lost(spark, tmp_path):
    store = str(tmp_path / "store")
    edges = spark.createDataFrame([(1, 2, 3, "food"), (1, 2, 4, "bills")], "from_id bigint, to_id bigint, seq bigint, category string")
    for month, rows in (("2020_01", edges), ("2020_02", edges), ("2020_01", edges.where("category = 'food'"))):
        stores.write_edge_store_month(rows, store, month)
    left = {(r.archive_month, r.category) for r in stores.read_month_store(spark, store).collect()}
    assert left == {("2020_01", "food"), ("2020_02", "food"), ("2020_02", "bills")}


def test_category_counts_keep_other_metrics(spark, sf_small, tmp_path):
    out = str(tmp_path / "counts")
    other = spark.createDataFrame([("label_coverage", None, 0.5, 0)], stores.METRIC_SCHEMA)
    stores.upsert_metric_rows(spark, other, f"{out}/metrics")
    counts = {r.category: r.n for r in bj.batch_category_counts(spark, sf_small, out).collect()}
    rows = {(r.metric, r.category): r.value for r in stores.read_latest(spark, f"{out}/metrics", stores.METRIC_SCHEMA).collect()}
    assert rows == {("label_coverage", None): 0.5} | {("num_labelled", c): n for c, n in counts.items()}


def test_graph_jobs_without_any_labelled_payment(spark, sf_small, tmp_path):
    for name in ("label_keywords", "emoji_aliases", "payment_archive"):
        table = spark.read.parquet(f"{sf_small}/{name}.parquet")
        (table.limit(0) if name == "label_keywords" else table.limit(50)).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert bj.batch_exact_transitivity(spark, str(tmp_path)).count() == 0
    assert bj.batch_graph_export(spark, str(tmp_path)).count() == 0
    report = bj.batch_overview_report(spark, str(tmp_path)).collect()
    assert [(r.transitivity, r.ratio) for r in report] == [(0.0, 0.0)] * 4


class FolderClient:
    """A stand-in for a serving store: publishes a file of keys when closed."""

    def __init__(self, folder, partition):
        self.path, self.keys = f"{folder}/{partition}", []

    def put(self, key, value):
        if key == "bad":
            raise ValueError("refused by the store")
        self.keys.append(key)

    def close(self):
        with open(self.path, "w", encoding="utf-8") as out:
            out.write("\n".join(self.keys))

    def abort(self):
        self.keys = []


def test_key_value_clients_publish_only_whole_tasks(spark, tmp_path):
    from pyspark import cloudpickle

    from paygraph.sources.kv_export import export_key_value

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    folder = str(tmp_path)
    rows = spark.createDataFrame([(f"k{i}", "v") for i in range(20)], "k string, v string")
    export_key_value(rows, "k", "v", lambda partition, attempt: FolderClient(folder, partition), 3)
    assert sorted("\n".join(f.read_text() for f in tmp_path.iterdir()).split()) == sorted(f"k{i}" for i in range(20))
    bad = rows.limit(3).unionByName(spark.createDataFrame([("bad", "v")], "k string, v string"))
    failed = tmp_path / "failed"
    failed.mkdir()
    with pytest.raises(Exception, match="refused by the store"):
        export_key_value(bad, "k", "v", lambda partition, attempt: FolderClient(str(failed), partition), 1)
    assert not list(failed.iterdir())
