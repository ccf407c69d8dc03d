"""Plan shape: no Python on the executors, no cartesian products, one scan of the bars, pushdown."""

from __future__ import annotations

import contextlib
import io

from tickwell import session
from tickwell.operators import direction, features, market_reports
from tickwell.operators.features import ticker_features
from tickwell.plans import ingest, jobs
from tickwell.plans import queries as q
from tickwell.plans.models import Models, RawTables


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_feature_plan_has_one_price_scan_and_no_python(spark, data_root):
    models = Models(RawTables.load(spark, f"{data_root}/sf0.001"))
    by_ticker = plan_text(ticker_features(models.bars, models.stg_companies))
    assert by_ticker.count("stock_prices.parquet") == 1, "the indicators must not be reassembled by self-joins"
    joined = plan_text(models.price_features)
    assert "stock_prices.parquet" not in joined, "the written ticker features must be read, not computed again"
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in by_ticker + joined
    # Deduplication, the ticker windows, the sector means, and the two small dimension aggregates.
    assert (by_ticker + joined).count("Exchange hashpartitioning") <= 5


def test_ticker_windows_sort_the_bars_once(spark, data_root):
    models = Models(RawTables.load(spark, f"{data_root}/sf0.001"))
    plan = ticker_features(models.raw.stock_prices, models.stg_companies)._jdf.queryExecution().executedPlan().toString()
    assert sum("Sort [ticker" in line and "date" in line for line in plan.splitlines()) == 1


def test_few_bars_in_a_task_whatever_the_number_of_shuffle_partitions(spark, monkeypatch):
    monkeypatch.setattr(features, "BARS_PER_TASK", 10)
    bars = spark.range(200).selectExpr("cast(id % 50 as string) as ticker", "id")
    assert features.by_ticker(bars).rdd.getNumPartitions() == 21


def partitions_while_writing(monkeypatch, spark, module, writer: str) -> list[int]:
    """The session's shuffle partitions at every call of the module's writer from now on, with 100 rows to a task."""
    seen, write = [], getattr(module, writer)

    def watched(df, path):
        seen.append(int(spark.conf.get(session.SHUFFLE_PARTITIONS)))
        return write(df, path)

    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(module, writer, watched)
    return seen


def test_published_models_are_shuffled_in_step_with_the_bars(spark, data_root, monkeypatch):
    seen = partitions_while_writing(monkeypatch, spark, jobs, "write_model")
    rows = {r["model"]: r["rows"] for r in q.run_publish_layers(spark, f"{data_root}/sf0.001").collect()}
    assert len(seen) == 4 and min(seen) >= rows["stg_prices"] // 100 + 1


def test_merged_bars_are_shuffled_in_step_with_both_tables(spark, data_root, monkeypatch):
    seen = partitions_while_writing(monkeypatch, spark, ingest, "write_new_table")
    q.run_ingest_price_feed(spark, f"{data_root}/sf0.001")
    count = sum(spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").count() for name in ("price_feed", "stock_prices"))
    assert seen == [count // 100 + 1]


def test_training_sets_do_not_sort_the_feature_table(spark, data_root):
    training = q.run_historical_features(spark, f"{data_root}/sf0.001")
    plan = training._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "BuildLeft" in plan


def test_ranked_features_are_shuffled_before_they_are_unfolded(spark, data_root):
    table = q._feature_table(spark, f"{data_root}/sf0.001")
    plan = market_reports.feature_signal(table, features.FEATURE_NAMES)._jdf.queryExecution().executedPlan().toString()
    shuffles = [line.split("hashpartitioning(")[1].split(", ENSURE")[0] for line in plan.splitlines() if "hashpartitioning(" in line]
    assert any(by.startswith("date#") for by in shuffles)
    assert not any("feature#" in by and "date#" in by for by in shuffles), "the unfolded rows stay where their date is"


def test_outcomes_are_added_without_another_shuffle_and_then_read(spark, data_root):
    models = Models(RawTables.load(spark, f"{data_root}/sf0.001"))
    plain, labelled = (plan_text(table).count("Exchange hashpartitioning") for table in (models.price_features, direction.with_direction(models.price_features)))
    assert plain == labelled
    scored = q.run_train_direction_model(spark, f"{data_root}/sf0.001")
    assert "Exchange" not in plan_text(scored), "every pass over the examples would shuffle them again"


def test_staging_filters_reach_the_scan(spark, data_root):
    plan = plan_text(q.run_stage_prices(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(ticker), IsNotNull(date), IsNotNull(close), GreaterThan(close,0.0)" in plan


def test_projection_prunes_columns(spark, data_root):
    plan = plan_text(q.run_safe_add(spark, f"{data_root}/sf0.001"))
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "volume" not in read_schema


def test_snapshot_runs_prune_year_partitions(spark, data_root):
    import datetime as dt

    from tickwell.operators import retrieval

    table = q._feature_table(spark, f"{data_root}/sf0.001")
    window = retrieval.rows_timed_between(
        table, retrieval.PRICE_FEATURES_VIEW, dt.datetime(2024, 3, 1, 21), dt.datetime(2024, 3, 4, 21)
    )
    plan = plan_text(window)
    assert "PartitionFilters: [isnotnull(year" in plan and "(year#" in plan


def test_training_sets_read_only_the_years_asked_for(spark, data_root):
    import datetime as dt

    from tickwell.operators import retrieval

    table = q._feature_table(spark, f"{data_root}/sf0.001")
    times = [dt.datetime(2024, 1, 1, 9), dt.datetime(2024, 3, 4, 9), None]
    requests = spark.createDataFrame(list(enumerate(["AAPL", "X", None])), "request_id long, ticker string")
    for asked, years in ((times, "2023) AND (year"), (times[2:] * 3, None)):
        rows = [(r["request_id"], r["ticker"], asked[i]) for i, r in enumerate(requests.collect())]
        asking = spark.createDataFrame(rows, "request_id long, ticker string, event_timestamp timestamp_ntz")
        found = retrieval.historical_features(asking, retrieval.PRICE_FEATURES_VIEW, table, "request_id")
        assert found.count() == 3
        if years:
            assert any("PartitionFilters" in line and "2023" in line and "2024" in line for line in plan_text(found).splitlines())
