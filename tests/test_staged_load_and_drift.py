"""Laws of the staged price load, and the drift report against a plain computation."""

from __future__ import annotations

import datetime as dt
import math
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duck_rows, spark_rows
from tickwell.operators import drift
from tickwell.operators.features import FEATURE_NAMES
from tickwell.plans import queries
from tickwell.plans.reference_sql import FEATURE_DRIFT_REPORT
from tickwell.plans.refresh import changes_by_ticker
from tickwell.plans.staged_load import PriceLoads
from tickwell.session import new_run_dir
from tickwell.sources.raw import read_table


def test_staged_loads_over_several_nights(spark, data_root):
    tables = f"{data_root}/odd"
    feed, prices = read_table(spark, tables, "price_feed"), read_table(spark, tables, "stock_prices")
    days = [r[0] for r in feed.select(F.to_date("fetched_at")).distinct().sort(F.to_date("fetched_at")).collect()]
    loads = PriceLoads(spark, new_run_dir(spark, "test_loads"), prices)
    assert spark_rows(loads.prices()) == spark_rows(prices) and loads.runs().count() == 0
    for last in (days[len(days) // 2], days[-2], days[-1]):
        log = loads.load(feed.filter(F.to_date("fetched_at") <= F.lit(last)))
    assert log.select("load_id").distinct().count() == 3
    assert_same_rows(spark_rows(log.drop("load_id")), spark_rows(queries.run_staged_price_load(spark, tables)))
    assert_same_rows(spark_rows(loads.prices()), spark_rows(queries.run_ingest_price_feed(spark, tables)))
    assert log.agg(F.sum("staged_rows")).first()[0] == queries.run_normalize_price_feed(spark, tables).count()
    table, before = loads._table(log.orderBy(F.desc("run_date")).first()["load_id"]), spark_rows(log)
    assert spark_rows(loads.load(feed)) == before  # a finished run changes nothing
    assert loads.prices().inputFiles()[0].split("stock_prices/")[1].startswith(table.rsplit("/", 1)[1])


def test_a_load_that_died_before_its_log_leaves_no_trace(spark, monkeypatch):
    stamp = dt.datetime(2024, 1, 3, 20)
    columns = "batch_id long, ticker string, Date timestamp_ntz, Open double, High double, Low double, Close double, Volume double, fetched_at timestamp_ntz"
    feed = spark.createDataFrame([(1, "A", dt.datetime(2024, 1, 2), 1.0, 1.0, 1.0, 1.0, 5.0, stamp)], columns)
    prices = spark.createDataFrame([], "ticker string, date date, open double, high double, low double, close double, volume long")
    loads = PriceLoads(spark, new_run_dir(spark, "test_loads"), prices)
    with monkeypatch.context() as broken:
        broken.setattr("tickwell.plans.staged_load.run_counts", lambda *_: 1 / 0)
        try:
            loads.load(feed)
        except ZeroDivisionError:
            pass
    assert loads.prices().count() == 0
    assert [tuple(r)[1:4] for r in loads.load(feed).collect()] == [(1, 1, 0)]
    assert loads.prices().count() == 1


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_drift_of_the_feature_table(spark, data_root, tmp_path, dataset):
    table = queries.run_price_features(spark, f"{data_root}/{dataset}")
    table.write.parquet(f"{tmp_path}/stored")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW price_features AS SELECT * FROM read_parquet('{tmp_path}/stored/*.parquet')")
    got = drift.feature_drift(spark.read.parquet(f"{tmp_path}/stored"), FEATURE_NAMES)
    assert_same_rows(spark_rows(got), duck_rows(con, FEATURE_DRIFT_REPORT))
    assert queries.run_feature_drift_report(spark, f"{data_root}/{dataset}").count() == len(FEATURE_NAMES)


def plain_drift(rows, name):
    first = sorted({r["date"] for r in rows}, reverse=True)[:21][-1]
    missing = lambda v: v is None or math.isnan(v)
    sides = [[r[name] for r in rows if (r["date"] >= first) == recent] for recent in (False, True)]
    b, r = ([v for v in side if not missing(v)] for side in sides)
    psi = None
    if b and r:
        ordered = sorted(b)
        edges = [ordered[-(-k * len(b) // 10) - 1] for k in range(1, 10)]
        share = lambda side, i: max(sum(sum(e < v for e in edges) == i for v in side) / len(side), 0.0001)
        psi = sum((share(r, i) - share(b, i)) * math.log(share(r, i) / share(b, i)) for i in range(10))
    return name, float(len(sides[0]) - len(b)), float(len(sides[1]) - len(r)), psi


def test_drift_with_ties_and_missing_values(spark):
    rng = random.Random(6)
    rows = []
    for i in range(900):
        day = dt.date(2024, 1, 1) + dt.timedelta(days=i % 60)
        odd = rng.choice([None, float("nan"), 0.0, -0.0, 1.5, rng.random()])
        rows.append((day, rng.gauss(i % 60 / 30, 1), float(rng.randint(0, 3)), odd, None, 1.0 if i % 60 < 30 else None))
    names = ["smooth", "tied", "odd", "nothing", "gone"]
    table = spark.createDataFrame(rows, "date date, " + ", ".join(f"{name} double" for name in names)).repartition(5)
    collected = table.collect()
    assert_same_rows(spark_rows(drift.feature_drift(table, names)), sorted(plain_drift(collected, name) for name in names))
    assert spark_rows(drift.feature_drift(table.limit(0), ["tied"])) == [("tied", 0.0, 0.0, None)]


def test_drift_counts_only_values_near_a_decile_one_by_one(spark):
    rng = random.Random(7)
    rows = [(dt.date(2024, 1, 1) + dt.timedelta(days=i % 60), rng.gauss(0, 1)) for i in range(30_000)]
    table = spark.createDataFrame(rows, "date date, smooth double").repartition(3).localCheckpoint()
    counts = drift.feature_values(table, ["smooth"]).collect()
    assert sum(r["baseline"] + r["recent"] for r in counts) == len(rows)
    assert len(counts) < len(rows) / 5
    assert_same_rows(spark_rows(drift.feature_drift(table, ["smooth"])), [plain_drift(table.collect(), "smooth")])


def test_feature_changes_compare_whole_rows_only_where_needed(spark, tmp_path):
    day = dt.date(2024, 1, 2)
    same = dict.fromkeys(FEATURE_NAMES, 1.0)
    old = {"SAME": same, "GONE": same, "MEAN": same, "RSI": same, "NEAR": same, "NULL": same | {"ma_5": None}}
    new = {"SAME": same, "NEW": same, "MEAN": same | {"ma_50": 2.0}, "RSI": same | {"rsi_14": 2.0}}
    new |= {"NEAR": same | {"rsi_14": 1.0 + 1e-9}, "NULL": same | {"ma_20": None}}
    schema = "ticker string, date date, " + ", ".join(f"{name} double" for name in FEATURE_NAMES)
    tables = [spark.createDataFrame([(t, day, *row.values()) for t, row in side.items()], schema) for side in (old, new)]
    got = [tuple(r)[:4] for r in changes_by_ticker(*tables, str(tmp_path)).orderBy("ticker").collect()]
    assert got == [("GONE", 0, 1, 0), ("MEAN", 0, 0, 1), ("NEW", 1, 0, 0), ("NULL", 0, 0, 1), ("RSI", 0, 0, 1)]
    unclear = spark.read.parquet(f"{tmp_path}/unclear").orderBy("ticker").collect()
    assert [r["ticker"] for r in unclear] == ["NEAR", "NULL", "RSI"]
