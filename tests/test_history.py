"""Payment and profile histories against plain loops over the same records."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from paygraph.operators import history as hs
from paygraph.operators import payments as pm
from paygraph.plans import batch_jobs as bj
from paygraph.sources.tables import read_feed, scan_archive
from rowcompare import diff


def test_each_payment_once_in_its_latest_version(spark, sf_small, tmp_path):
    copies = hs.judge_copies(scan_archive(spark, sf_small), read_feed(spark, sf_small))
    latest, n = {}, {}
    valid = copies.where("reject_reason IS NULL").collect()
    for r in valid:
        key = (r.updated_time or datetime.min, r.live, r.position)
        n[r.payment_id] = n.get(r.payment_id, 0) + 1
        if r.payment_id not in latest or key > latest[r.payment_id][0]:
            latest[r.payment_id] = key, r
    expected = [(i, *[r[f] for f in hs.PAYMENT_FIELDS], n[i]) for i, (_, r) in latest.items()]
    for _ in range(2):  # a rerun leaves the same table
        got = bj.batch_payment_history(spark, sf_small, str(tmp_path)).collect()
        assert diff(got, expected) == ""
    rejected = spark.read.parquet(f"{tmp_path}/quarantine")
    everything = scan_archive(spark, sf_small).count() + read_feed(spark, sf_small).count()
    assert rejected.count() + len(valid) == everything
    assert rejected.where("reject_reason IS NULL").count() == 0


def plain_history(rows):
    """Versions by one pass over each user's appearances in order."""
    lowest = -(1 << 63)
    seen = {}
    for r in rows:
        for side, rank in (("from", 0), ("to", 1)):
            if r.created_time is not None:
                values = [r[f"{side}_{a}"] for a in ("username", "firstname", "lastname", "picture")]
                order = (r.created_time, lowest if r.payment_id is None else r.payment_id, r.line_id, rank)
                seen.setdefault(r[f"{side}_id"], []).append((order, values))
    out = []
    for user, appearances in seen.items():
        versions, current = [], [None] * 4
        for order, values in sorted(appearances, key=lambda a: a[0]):
            filled = [v or c for v, c in zip(values, current)]
            if not versions or filled != current:
                versions.append([filled, order[0], 0])
            versions[-1][2] += 1
            current = filled
        for i, (values, start, n) in enumerate(versions):
            end = versions[i + 1][1] if i + 1 < len(versions) else None
            out.append((user, i + 1, *values, start, end, n))
    return out


def test_profile_versions_equal_one_pass(spark, data_root):
    for folder in ("sf0.001", "odd"):
        data_dir = str(data_root / folder)
        rows = pm.strict_payments(scan_archive(spark, data_dir)).collect()
        assert diff(bj.batch_profile_history(spark, data_dir).collect(), plain_history(rows)) == ""


def test_profile_versions_across_days_with_gaps_and_ties(spark):
    rng = random.Random(5)
    start = datetime(2020, 1, 1, 22)
    pick = lambda: rng.choice([None, "", "a", "b"])
    rows = []
    for i in range(400):
        sides = [[rng.randrange(4), pick(), pick(), "l", None] for _ in range(2)]
        when = None if i % 50 == 0 else start + timedelta(hours=rng.randrange(90))
        rows.append((i, rng.choice([None, 7, 8]), when, *sides[0], *sides[1]))
    side = lambda s: f"{s}_id bigint, {s}_username string, {s}_firstname string, {s}_lastname string, {s}_picture string"
    df = spark.createDataFrame(rows, f"line_id bigint, payment_id bigint, created_time timestamp, {side('from')}, {side('to')}")
    assert diff(hs.profile_history(df).collect(), plain_history(df.collect())) == ""
    assert hs.profile_history(df.where(F.lit(False))).collect() == []
