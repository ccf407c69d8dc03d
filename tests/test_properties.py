"""Laws the jobs must obey: idempotent upserts, incremental runs equal one run, partition independence."""

from __future__ import annotations

import datetime as dt

from tests.conftest import assert_same_rows, spark_rows
from tickwell.operators import retrieval
from tickwell.plans import snapshots
from tickwell.plans import queries as q
from tickwell.plans.models import Models, RawTables
from tickwell.session import new_run_dir
from tickwell.sources.sinks import published_set


def test_incremental_runs_equal_one_run(spark, data_root):
    tables = f"{data_root}/sf0.001"
    feats = q._feature_table(spark, tables)
    view = retrieval.PRICE_FEATURES_VIEW
    ends = snapshots.weekday_run_ends(dt.date(2024, 1, 2), dt.date(2024, 12, 31))
    store = new_run_dir(spark, "law")
    snapshots.materialize_schedule(spark, feats, view, store, ends[:40])
    snapshots.materialize_schedule(spark, feats, view, store, ends[:41])
    stepped = snapshots.materialize_schedule(spark, feats, view, store, ends)
    single = retrieval.materialize_run(feats, view, None, ends[0] - view.ttl, ends[-1])
    assert_same_rows(spark_rows(stepped), spark_rows(single))
    # Rerunning finished runs changes nothing.
    log_rows = spark.read.parquet(f"{store}/run_log").count()
    again = snapshots.materialize_schedule(spark, feats, view, store, ends)
    assert spark.read.parquet(f"{store}/run_log").count() == log_rows == len(ends)
    assert_same_rows(spark_rows(again), spark_rows(single))


def test_every_past_snapshot_can_be_read_and_only_changes_are_stored(spark):
    view = retrieval.FeatureView("prices", "ticker", "date", dt.timedelta(days=1), ["close"])
    at = lambda n: dt.datetime(2024, 1, n, 21)
    # A has a bar on every day, B only on the second.
    rows = [("A", dt.date(2024, 1, n), float(n)) for n in range(1, 10)] + [("B", dt.date(2024, 1, 2), 20.0)]
    table = spark.createDataFrame(rows, "ticker string, date date, close double")
    root = new_run_dir(spark, "history")
    assert snapshots.SnapshotStore(spark, root, view).snapshot() is None
    snapshots.materialize_schedule(spark, table, view, root, [at(n) for n in (1, 2, 3)])
    snapshots.materialize_schedule(spark, table.limit(0), view, root, [at(4)])  # a night without any bar
    snapshots.materialize_schedule(spark, table, view, root, [at(n) for n in (1, 2, 3, 4, 5, 8)])
    store = snapshots.SnapshotStore(spark, root, view)
    for day, newest in {1: 1, 2: 2, 3: 3, 4: 3, 5: 5, 6: 5, 8: 8}.items():
        want = {("A", dt.date(2024, 1, newest), float(newest))} | ({("B", dt.date(2024, 1, 2), 20.0)} if day > 1 else set())
        assert {tuple(r) for r in store.snapshot_at(at(day)).collect()} == want
    assert spark.read.parquet(store.changes_path).count() == 6
    # What a run wrote that died before its log row is never read.
    lost = spark.createDataFrame([("A", dt.date(2024, 1, 9), 9.0, at(8))], "ticker string, date date, close double, run_end timestamp_ntz")
    lost.write.parquet(f"{store.changes_path}/attempt=attempt-lost")
    assert {r["close"] for r in store.snapshot().collect()} == {8.0, 20.0}


def test_updating_features_again_reports_nothing(spark, data_root):
    tables, location = f"{data_root}/odd", new_run_dir(spark, "features")
    old = q.run_price_features(spark, tables).groupBy("ticker").count()
    changes = q.run_refresh_price_features(spark, tables, location)
    current = lambda: spark.read.parquet(published_set(spark, location)["price_features"]).drop("year")
    new = spark_rows(current())
    counts = {r["ticker"]: r["count"] for r in old.collect()}
    for r in changes.collect():
        counts[r["ticker"]] = counts.get(r["ticker"], 0) + r["added"] - r["removed"]
    assert {t: n for t, n in counts.items() if n} == {r["ticker"]: r["count"] for r in current().groupBy("ticker").count().collect()}
    assert q.run_refresh_price_features(spark, tables, location).count() == 0
    assert_same_rows(spark_rows(current()), new)


def test_results_do_not_depend_on_partitioning(spark, data_root):
    tables = f"{data_root}/sf0.001"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = spark_rows(Models(RawTables.load(spark, tables)).price_features)
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = spark_rows(Models(RawTables.load(spark, tables)).price_features)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(one, many)
