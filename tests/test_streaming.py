"""Streaming jobs: stream equals batch, across micro-batches, a restart and a replayed batch."""

from __future__ import annotations

import json
import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from rowcompare import diff

from paygraph import schemas
from paygraph.operators import graph as g
from paygraph.operators import labels as lb
from paygraph.operators import metrics as mt
from paygraph.operators import payments as pm
from paygraph.operators import profiles as pf
from paygraph.operators import words as wd
from paygraph.plans import stream_queries as sq
from paygraph.sources import stores
from paygraph.sources.tables import read_feed_stream, read_table
from paygraph.streaming import feed_jobs as fj


BUS_SCHEMA = "partition int, offset bigint, timestamp timestamp, value binary"
DROPPED_SCHEMA = StructType([StructField("dropped_total", LongType(), True)])


def split_feed(src: str, folder: Path, parts: int = 3) -> list[Path]:
    """The feed table cut into ``parts`` files by offset range, with rising modification times."""
    table = pq.read_table(src).sort_by("feed_offset")
    size = -(-table.num_rows // parts)
    folder.mkdir(parents=True, exist_ok=True)
    files = []
    for i in range(parts):
        f = folder / f"part-{i}.parquet"
        pq.write_table(table.slice(i * size, size), f)
        os.utime(f, (1_000_000 + i * 100, 1_000_000 + i * 100))
        files.append(f)
    return files


@pytest.fixture(scope="module")
def feed_files(sf_small, tmp_path_factory):
    folder = tmp_path_factory.mktemp("feed")
    split_feed(f"{sf_small}/payment_feed.parquet", folder / "all")
    return folder


@pytest.fixture(scope="module")
def rules(spark, sf_small):
    return lb.LabelRules.load(spark, sf_small)


def run(spark, tmp_path, name):
    return fj.StreamRun(out=str(tmp_path / name), checkpoint=str(tmp_path / name / "_checkpoint"))


def stream(spark, folder):
    return read_feed_stream(spark, str(folder), max_files_per_trigger=1)


def batches(spark, path):
    return len(stores.list_dirs(spark, path))


def run_with_stop_and_replay(spark, start, run, files: list[Path], folder: Path) -> None:
    """Stop before the last file, forget that the last finished batch was committed, and go on with all files."""
    folder.mkdir()
    for f in files[:-1]:
        os.link(f, folder / f.name)
    sq.run_to_end(start(stream(spark, folder), run))
    commits = Path(run.checkpoint) / "commits"
    last = max(commits.iterdir(), key=lambda p: int(p.name) if p.name.isdigit() else -1)
    last.unlink()
    (commits / f".{last.name}.crc").unlink(missing_ok=True)
    os.link(files[-1], folder / files[-1].name)
    sq.run_to_end(start(stream(spark, folder), run))


def in_reverse(files: list[Path], folder: Path) -> list[Path]:
    """Copies of the files with modification times that deliver the last one first."""
    folder.mkdir()
    for i, f in enumerate(reversed(files)):
        (folder / f.name).write_bytes(f.read_bytes())
        os.utime(folder / f.name, (1_000_000 + i * 100, 1_000_000 + i * 100))
    return [folder / f.name for f in reversed(files)]


@pytest.fixture(params=["in order", "in reverse"])
def delivered(request, feed_files, tmp_path):
    files = sorted((feed_files / "all").iterdir())
    return files if request.param == "in order" else in_reverse(files, tmp_path / "reversed")


def first_edges(spark, sf_small, rules):
    pairs = fj.feed_labelled_pairs(read_table(spark, sf_small, "payment_feed"), rules)
    return pairs.groupBy("category", "u", "v").agg(F.min("seq").alias("seq"))


def test_dedup_edges_across_batches_restart_and_replay(spark, sf_small, delivered, rules, tmp_path):
    expected = sorted(first_edges(spark, sf_small, rules).collect())
    r = run(spark, tmp_path, "dedup")
    run_with_stop_and_replay(spark, lambda feed, r: fj.dedup_edges_job(feed, rules, r), r, delivered, tmp_path / "in")
    assert batches(spark, r.path("edges")) == 3
    assert stores.read_batches(spark, r.path("edges"), fj.EDGE_LOG_SCHEMA).count() == len(expected)
    assert sorted(fj.read_edges(spark, r).collect()) == expected


def test_exact_edge_counts_across_batches_restart_and_replay(spark, sf_small, delivered, rules, tmp_path):
    exact = g.exact_transitivity(first_edges(spark, sf_small, rules)).where("edges > 0")
    r = run(spark, tmp_path, "edge_counts")
    run_with_stop_and_replay(spark, lambda feed, r: fj.edge_count_job(feed, rules, r), r, delivered, tmp_path / "in")
    got = fj.latest_version(spark, r.path("totals"), fj.EDGE_COUNT_SCHEMA)
    assert sorted(got.collect()) == sorted(exact.select("category", "edges", "wedges").collect())


@pytest.mark.parametrize("reverse", [False, True])
def test_closed_triangles_across_batches_restart_and_replay(spark, rules, tmp_path, reverse):
    # Made-up payments within a small circle, repeats, self-payments and both directions included.
    rnd = random.Random(5)
    payments = [(n, rnd.randrange(14), rnd.randrange(14), rnd.choice(["pizza", "taxi", "pizza taxi"])) for n in range(90)]
    offsets = {}
    for n, a, b, message in payments:
        for word, category in (("pizza", "food"), ("taxi", "transportation")):
            if word in message and a != b:
                offsets.setdefault((category, min(a, b), max(a, b)), n)
    expected = sorted(
        (category, a, b, c, max(offsets[category, a, b], offsets[category, a, c], offsets[category, b, c]))
        for category, a, b in offsets
        for c in range(b + 1, 14)
        if (category, a, c) in offsets and (category, b, c) in offsets
    )
    value = lambda a, b, message: json.dumps({"actor": {"id": str(a)}, "transactions": [{"target": {"id": str(b)}}], "message": message})
    rows = [(n, 0, None, value(a, b, message)) for n, a, b, message in payments]
    spark.createDataFrame(rows, schemas.FEED).write.parquet(str(tmp_path / "made"))
    files = split_feed(str(tmp_path / "made"), tmp_path / "parts")
    files = in_reverse(files, tmp_path / "reversed") if reverse else files
    r = run(spark, tmp_path, "triangles")
    run_with_stop_and_replay(spark, lambda feed, r: fj.closed_triangles_job(feed, rules, r), r, files, tmp_path / "in")
    assert {t[0] for t in expected} == {"food", "transportation"}
    assert sorted(map(tuple, fj.read_triangles(spark, r).collect())) == expected


def test_profiles_across_batches_restart_and_replay(spark, sf_small, delivered, rules, tmp_path):
    stored = read_table(spark, sf_small, "stored_profiles")
    strict = fj.feed_strict_payments(read_table(spark, sf_small, "payment_feed"))
    edges = lb.category_edges(lb.categorize_payments(strict, rules), seq_col="feed_offset")
    new = pf.full_profiles(pf.user_profiles(strict, ("feed_offset",)), pf.user_neighbor_lists(edges, ("seq",)))
    once = pf.merge_profiles(stored, new, F.current_timestamp()).drop("updated_at")
    r = run(spark, tmp_path, "profiles")
    run_with_stop_and_replay(spark, lambda feed, r: fj.profile_upsert_job(feed, rules, stored, r), r, delivered, tmp_path / "in")
    streamed = fj.read_profiles(spark, r).drop("updated_at")
    assert diff(streamed.collect(), once.collect()) == ""


def test_name_that_turns_null_gives_way_to_the_stored_one(spark, rules, tmp_path):
    # Payments made up for this test: user 1 has a username in the first message only.
    user = lambda i, name: {"id": str(i), "username": name, "firstname": "f", "lastname": "l", "picture": "p", "is_business": False}
    message = lambda name: json.dumps(
        {"payment_id": 1, "actor": user(1, name), "transactions": [{"target": user(2, "two")}], "message": "x", "created_time": "2020-01-01T00:00:00Z"}
    )
    feed = tmp_path / "feed"
    for i, name in enumerate(["fed", None]):
        rows = spark.createDataFrame([(i, 0, None, message(name))], schemas.FEED)
        rows.coalesce(1).write.mode("append").parquet(str(feed))
    stored = spark.createDataFrame([(1, "stored", "f", "l", "p", 4, [], [], [], [], [], None)], schemas.STORED_PROFILES)
    r = run(spark, tmp_path, "null_name")
    sq.run_to_end(fj.profile_upsert_job(stream(spark, feed), rules, stored, r))
    assert len(stores.versions(spark, r.path("profiles"))) == 2
    # Two users have two buckets at most, and only these were written.
    assert len(stores.newest_buckets(spark, r.path("profiles"))) <= 2
    got = {x.id: (x.username, x.num_transactions) for x in fj.read_profiles(spark, r).collect()}
    assert got == {1: ("stored", 6), 2: ("two", 2)}


def test_bus_records_keep_their_position(spark, tmp_path):
    # Records made up for this test, delivered unevenly over two partitions.
    rows = [(0, i, None, bytearray(f"a{i}", "utf8")) for i in range(5)] + [(7, 0, None, None), (7, 1, None, bytearray())]
    source, files = tmp_path / "bus", []
    for i, part in enumerate([rows[3:6], rows[:3], rows[6:]]):
        spark.createDataFrame(part, BUS_SCHEMA).coalesce(1).write.parquet(str(tmp_path / f"part{i}"))
        files += (tmp_path / f"part{i}").glob("*.parquet")
    source.mkdir()
    r = run(spark, tmp_path, "bus")
    seen = {}
    for f in files:
        os.link(f, source / f.name)
        sq.run_to_end(fj.bus_ingest_job(spark.readStream.schema(BUS_SCHEMA).parquet(str(source)), r))
        feed = spark.read.schema(schemas.BUS_FEED).parquet(r.path("feed")).collect()
        now = {(x.feed_partition, x.bus_offset): (x.feed_offset, x.value) for x in feed}
        assert len(now) == len(feed) and seen.items() <= now.items()
        seen = now
    assert {k: v[1] for k, v in seen.items()} == {(p, o): None if v is None else v.decode() for p, o, _, v in rows}
    assert len({v[0] for v in seen.values()}) == len(rows)
    assert sorted(k for k in seen if k[0] == 0) == [k for k in sorted(seen, key=lambda k: seen[k][0]) if k[0] == 0]


@pytest.mark.parametrize("by_month", [True, False])
def test_backfill_in_month_order_goes_on_after_a_stop(spark, sf_small, tmp_path, by_month):
    archive = read_table(spark, sf_small, "payment_archive").where(F.col("archive_month") < "2016_09")
    path, r = str(tmp_path / "archive"), run(spark, tmp_path, "backfill")

    def add(lines):
        writer = lines.repartition(3).write.mode("append")
        (writer.partitionBy("archive_month") if by_month else writer).parquet(path)

    add(archive.where("line_id % 3 = 0").orderBy(F.desc("archive_month")))
    sq.publish_archive(spark, path, r, files_per_trigger=1)
    add(archive.where("line_id % 3 > 0"))
    for _ in range(2):
        sq.publish_archive(spark, path, r, files_per_trigger=2)
    feed = spark.read.schema(sq.PUBLISHED_SCHEMA).parquet(r.path("feed"))
    assert diff(feed.select("archive_month", "value").collect(), archive.select("archive_month", "value").collect()) == ""
    months = [x.archive_month for x in feed.orderBy("feed_offset").collect()]
    assert months == sorted(months) and feed.select("feed_offset").distinct().count() == len(months)

    # A month's last batch runs again; a stream that reads the feed must not see its messages twice.
    files = lambda: {f for f in Path(r.path("feed")).rglob("*.parquet")}
    before = files()
    for month in Path(r.checkpoint).iterdir():
        last = max((month / "commits").glob("[0-9]*"), key=lambda p: int(p.name))
        last.unlink()
        (month / "commits" / f".{last.name}.crc").unlink(missing_ok=True)
    sq.publish_archive(spark, path, r, files_per_trigger=1)
    assert files() == before

    counted = run(spark, tmp_path, "count")
    sq.run_to_end(fj.payment_count_job(read_feed_stream(spark, r.path("feed"), 100), counted))
    log = stores.read_batches(spark, counted.path("counts"), sq.COUNT_SCHEMA)
    assert sq.last_batch(log).collect()[0].n == pm.strict_payments(archive).count()


def test_small_files_share_a_batch(spark, sf_small, tmp_path):
    split_feed(f"{sf_small}/payment_feed.parquet", tmp_path / "feed", parts=6)
    r = run(spark, tmp_path, "count")
    sq.run_to_end(fj.payment_count_job(read_feed_stream(spark, str(tmp_path / "feed")), r))
    assert batches(spark, r.path("counts")) == 1


def test_small_archive_files_share_a_batch(spark, sf_small, tmp_path):
    path, r = str(tmp_path / "archive"), run(spark, tmp_path, "backfill")
    archive = read_table(spark, sf_small, "payment_archive").where(F.col("archive_month") < "2016_03")
    archive.repartition(12).write.parquet(path)
    sq.publish_archive(spark, path, r)
    assert [batches(spark, str(month)) for month in sorted(Path(r.path("feed")).iterdir())] == [1, 1]
    feed = spark.read.schema(sq.PUBLISHED_SCHEMA).parquet(r.path("feed"))
    assert diff(feed.select("archive_month", "value").collect(), archive.select("archive_month", "value").collect()) == ""


def test_backfill_takes_any_line_ids(spark, tmp_path):
    lines = [(-5, "2020_01", "a"), (1 << 62, "2020_01", "b"), (7, "2020_02", "c"), (1 << 41, "2020_02", "c"), (3, "2020_03", "d")]
    path, r = str(tmp_path / "archive"), run(spark, tmp_path, "backfill")
    spark.createDataFrame(lines, schemas.ARCHIVE.simpleString()).write.parquet(path)
    sq.publish_archive(spark, path, r, files_per_trigger=2)
    feed = spark.read.schema(sq.PUBLISHED_SCHEMA).parquet(r.path("feed")).orderBy("feed_offset").collect()
    assert [x.archive_month for x in feed] == sorted(m for _, m, _ in lines) and len({x.feed_offset for x in feed}) == len(lines)
    assert sorted((x.archive_month, x.value) for x in feed) == sorted((m, v) for _, m, v in lines)


def test_backfill_reads_what_it_has_published_once(spark, tmp_path, monkeypatch):
    lookups, published = [], fj._published

    def counted(session, feed):
        lookups.append(feed)
        return published(session, feed)

    monkeypatch.setattr(fj, "_published", counted)
    # Lines that come twice or have no text are messages like all others; 2020_02 comes in between later.
    first = [(1, "2020_01", "a"), (2, "2020_01", "a"), (3, "2020_03", None), (3, "2020_03", "")]
    later = [(4, "2020_02", "b"), (5, "2020_02", None), (6, "2020_03", "a")]
    path, r = str(tmp_path / "archive"), run(spark, tmp_path, "backfill")
    for runs, lines in enumerate((first, later), 1):
        spark.createDataFrame(lines, schemas.ARCHIVE.simpleString()).coalesce(1).write.mode("append").parquet(path)
        sq.publish_archive(spark, path, r)
        assert len(lookups) == runs
    feed = spark.read.schema(sq.PUBLISHED_SCHEMA).parquet(r.path("feed")).collect()
    assert sorted((x.archive_month, str(x.value)) for x in feed) == sorted((m, str(v)) for _, m, v in first + later)
    assert sorted(x.feed_offset & (1 << fj._NUMBER_BITS) - 1 for x in feed) == list(range(len(feed)))


def test_edges_and_estimate_do_not_depend_on_arrival_order(spark, sf_small, feed_files, rules, tmp_path):
    reverse = tmp_path / "reverse"
    reverse.mkdir()
    for i, f in enumerate(sorted((feed_files / "all").iterdir(), reverse=True)):
        (reverse / f.name).write_bytes(f.read_bytes())
        os.utime(reverse / f.name, (1_000_000 + i * 100, 1_000_000 + i * 100))
    pairs = fj.feed_labelled_pairs(read_table(spark, sf_small, "payment_feed"), rules)
    firsts = pairs.groupBy("category", "u", "v").agg(F.min("seq").alias("seq"))

    r = run(spark, tmp_path, "reverse_dedup")
    sq.run_to_end(fj.dedup_edges_job(stream(spark, reverse), rules, r))
    assert sorted(fj.read_edges(spark, r).collect()) == sorted(firsts.collect())
    assert stores.read_batches(spark, r.path("corrections"), fj.EDGE_LOG_SCHEMA).count() > 0

    r = run(spark, tmp_path, "reverse_estimate")
    sq.run_to_end(fj.transitivity_job(stream(spark, reverse), rules, r, 100_000, 100_000))
    got = {x.category: x.estimate for x in fj.latest_version(spark, r.path("results"), fj.RESULT_SCHEMA).collect()}
    exact = {x.category: x.transitivity for x in g.exact_transitivity(firsts).collect()}
    assert got == pytest.approx(exact)


def test_estimate_over_many_batches_is_right_on_average(spark, tmp_path):
    # Made-up graphs, the same edges in 150 categories: each category is one trial of the random samples.
    rnd = random.Random(8)
    pairs = sorted({tuple(sorted(rnd.sample(range(14), 2))) for _ in range(70)} | {(0, i) for i in range(1, 30)})
    rnd.shuffle(pairs)
    rows = [(f"t{t:03d}", u, v, 1000 - i) for t in range(150) for i, (u, v) in enumerate(pairs)]
    edges = spark.createDataFrame(rows, fj.EDGE_LOG_SCHEMA)
    exact = g.exact_transitivity(edges.where("category = 't000'").withColumnRenamed("first_offset", "seq")).first()
    for k_edges, k_wedges in ((60, 40), (1000, 100_000)):
        r = run(spark, tmp_path, f"trials{k_edges}")
        # Far along in the life of a stream, with a replayed batch and one without edges between two users.
        for i, batch_id in enumerate([1 << 23, (1 << 23) + 1, (1 << 23) + 1, 1 << 41]):
            part = [0, 1, 1, 2][i]
            batch = edges.where(F.col("first_offset") % 3 == part)
            fj.update_estimate(batch, r, batch_id, k_edges, k_wedges, seed=3)
            assert spark.read.parquet(r.path("wedge_sample") + f"/version={batch_id:08d}").groupBy("category").count().where(f"count > {k_wedges}").isEmpty()
        fj.update_estimate(edges.where("false"), r, (1 << 41) + 1, k_edges, k_wedges, seed=3)
        got = fj.latest_version(spark, r.path("results"), fj.RESULT_SCHEMA).collect()
        assert {x.edges for x in got} == {len(pairs)} and len(got) == 150
        estimates = [x.estimate for x in got]
        if k_edges == 1000:
            assert estimates == pytest.approx([exact.transitivity] * 150)
            assert {x.sampled for x in got} == {exact.wedges}
        else:
            assert sum(x.sampled for x in got) > 0.9 * 40 * 150
            assert sum(estimates) / 150 == pytest.approx(exact.transitivity, abs=0.05)


def part_files(folder: str) -> int:
    return len(list(Path(folder).glob("part-*.parquet")))


def test_state_has_as_many_parts_as_asked_for(spark, feed_files, tmp_path):
    r = fj.StreamRun(out=str(tmp_path / "words"), checkpoint=str(tmp_path / "words" / "_checkpoint"), state_partitions=3)
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    sq.run_to_end(fj.running_word_count_job(stream(spark, feed_files / "all"), r))
    assert sum(p.name.isdigit() for p in (Path(r.checkpoint) / "state" / "0").iterdir()) == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == usual != "3"


def test_triangles_with_few_parts_of_state(spark, rules, tmp_path):
    # Made-up payments in which each of eight users pays every other one.
    value = lambda a, b: json.dumps({"actor": {"id": str(a)}, "transactions": [{"target": {"id": str(b)}}], "message": "pizza"})
    rows = [(a * 8 + b, 0, None, value(a, b)) for a in range(8) for b in range(a)]
    spark.createDataFrame(rows, schemas.FEED).coalesce(1).write.parquet(str(tmp_path / "made"))
    r = fj.StreamRun(out=str(tmp_path / "out"), checkpoint=str(tmp_path / "out" / "_checkpoint"), state_partitions=3)
    sq.run_to_end(fj.closed_triangles_job(stream(spark, tmp_path / "made"), rules, r))
    assert fj.read_triangles(spark, r).count() == 56
    assert sum(p.name.isdigit() for p in (Path(r.checkpoint) / "state" / "0").iterdir()) == 3


def test_small_samples_share_a_file(spark, feed_files, rules, tmp_path):
    r = run(spark, tmp_path, "samples")
    sq.run_to_end(fj.transitivity_job(read_feed_stream(spark, str(feed_files / "all")), rules, r))
    assert part_files(f"{r.path('edge_sample')}/version=00000000") == 1


def test_estimate_stream_writes_its_metrics(spark, sf_small, feed_files, rules, tmp_path):
    r = run(spark, tmp_path, "tr")
    sq.run_to_end(fj.transitivity_job(stream(spark, feed_files / "all"), rules, r, 25, 30, seed=11))
    got = {x.category: x for x in fj.latest_version(spark, r.path("results"), fj.RESULT_SCHEMA).collect()}
    exact = {x.category: x for x in g.exact_transitivity(first_edges(spark, sf_small, rules)).collect()}
    assert {c: x.edges for c, x in got.items()} == {c: x.edges for c, x in exact.items()}
    assert all(0 < x.sampled <= 30 for x in got.values())
    metrics = stores.read_latest(spark, r.path("metrics"), stores.METRIC_SCHEMA)
    assert {m.metric for m in metrics.collect()} == {"num_edges", "transitivity"}


def test_only_changed_usernames_are_logged(spark, tmp_path):
    # Messages made up for this test: an older one comes late, and one is delivered again.
    message = lambda name, text: json.dumps({"actor": {"name": name, "username": name}, "message": text})
    feed, r = tmp_path / "feed", run(spark, tmp_path, "changed")
    for rows in ([(5, "a", "new"), (6, "b", "x")], [(3, "a", "old")], [(7, "a", "new"), (8, "c", None)], [(9, "b", "y"), (10, "b", "z")]):
        part = spark.createDataFrame([(i, 0, None, message(name, text)) for i, name, text in rows], schemas.FEED)
        part.coalesce(1).write.mode("append").parquet(str(feed))
    sq.run_to_end(fj.latest_message_job(stream(spark, feed), r))
    log = stores.read_batches(spark, r.path("changes"), sq.LATEST_MESSAGE_SCHEMA).collect()
    assert sorted((x.batch_id, x.username, x.message) for x in log if x.message) == [(0, "a", "new"), (0, "b", "x"), (3, "b", "z")]
    assert {x.batch_id for x in log if x.username == "c"} <= {2}


def test_running_word_counts_start_from_the_seed(spark, sf_small):
    expected = {r.word: r.n for r in read_table(spark, sf_small, "seed_word_counts").collect()}
    for r in wd.word_counts(fj.feed_words(read_table(spark, sf_small, "payment_feed"))).collect():
        expected[r.word] = expected.get(r.word, 0) + r.n
    assert {r.word: r.n for r in sq.stream_running_word_counts(spark, sf_small).collect()} == expected


def test_running_totals_equal_batch(spark, sf_small, feed_files, rules, tmp_path):
    feed = read_table(spark, sf_small, "payment_feed")
    files = sorted((feed_files / "all").iterdir())

    r = run(spark, tmp_path, "count")
    run_with_stop_and_replay(spark, lambda feed, r: fj.payment_count_job(feed, r), r, files, tmp_path / "payment_count_job")
    log = stores.read_batches(spark, r.path("counts"), sq.COUNT_SCHEMA)
    assert sq.last_batch(log).collect()[0].n == fj.feed_strict_payments(feed).count()

    r = run(spark, tmp_path, "cats")
    run_with_stop_and_replay(spark, lambda feed, r: fj.category_count_job(feed, rules, r), r, files, tmp_path / "category_count_job")
    got = sorted(sq.last_batch(stores.read_batches(spark, r.path("counts"), sq.CATEGORY_COUNT_SCHEMA)).select("category", "n").collect())
    strict = fj.feed_strict_payments(feed)
    edges = lb.drop_uncategorized(lb.category_edges(lb.categorize_payments(strict, rules), seq_col="feed_offset"))
    assert got == sorted(mt.category_counts(edges).collect())

    r = run(spark, tmp_path, "cov")
    run_with_stop_and_replay(spark, lambda feed, r: fj.label_coverage_job(feed, rules, r), r, files, tmp_path / "label_coverage_job")
    cov = sq.last_batch(stores.read_batches(spark, r.path("coverage"), sq.COVERAGE_SCHEMA)).collect()[0]
    msgs = lb.categorize_payments(pm.object_messages(feed.select("value")), rules)
    expected = mt.label_coverage(msgs).collect()[0]
    assert (cov.labelled, cov.missed) == (expected.labelled, expected.missed)


def test_word_count_streams(spark, sf_small, feed_files, tmp_path):
    feed = read_table(spark, sf_small, "payment_feed")
    total = {r.word: r.n for r in wd.word_counts(fj.feed_words(feed)).collect()}
    src = feed_files / "all"

    r = run(spark, tmp_path, "per_batch")
    sq.run_to_end(fj.batch_word_count_job(stream(spark, src), r))
    log = stores.read_batches(spark, r.path("log"), sq.WORD_COUNT_SCHEMA)
    assert log.select("batch_id").distinct().count() == 3
    assert log.groupBy("batch_id", "word").count().where("count > 1").count() == 0
    assert {x.word: x.n for x in log.groupBy("word").agg(F.sum("n").alias("n")).collect()} == total

    blocklist = read_table(spark, sf_small, "word_blocklist")
    r = run(spark, tmp_path, "recoverable")
    sq.run_to_end(fj.recoverable_word_count_job(stream(spark, src), blocklist, r))
    kept = stores.read_batches(spark, r.path("log"), sq.WORD_COUNT_SCHEMA).groupBy("word").agg(F.sum("n").alias("n"))
    blocked = {x.word for x in blocklist.collect()}
    assert {x.word: x.n for x in kept.collect()} == {w: n for w, n in total.items() if w not in blocked}
    dropped = stores.read_batches(spark, r.path("dropped"), DROPPED_SCHEMA)
    assert dropped.agg(F.sum("dropped_total")).collect()[0][0] == sum(n for w, n in total.items() if w in blocked)


def test_latest_message_stream(spark, sf_small, feed_files, tmp_path):
    feed = read_table(spark, sf_small, "payment_feed")
    src = feed_files / "all"

    r = run(spark, tmp_path, "latest")
    run_with_stop_and_replay(spark, fj.latest_message_job, r, sorted(src.iterdir()), tmp_path / "in")
    log = stores.read_batches(spark, r.path("changes"), sq.LATEST_MESSAGE_SCHEMA)
    got = log.groupBy("username").agg(F.max_by(F.struct("name", "message"), "latest_offset").alias("l"))
    senders = pm.sender_messages(feed.select("feed_offset", "value"), keep=("feed_offset",))
    expected = pf.latest_message_by_user(senders, order_cols=("feed_offset",))
    assert sorted((x.username, x.l.name, x.l.message) for x in got.collect()) == sorted(expected.collect())
