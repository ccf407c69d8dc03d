"""Generated series, calendar spines, stage appends and the wide macro table."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickwell.functions import columns
from tickwell.operators import features, staging
from tickwell.plans import queries
from tickwell.plans.models import Models
from tickwell.session import new_run_dir
from tickwell.sources import feeds, series, sinks
from tickwell.sources.schemas import ECONOMIC_INDICATORS


def test_generate_series(spark):
    assert [r.generated_number for r in series.generate_series(spark, 10).orderBy("generated_number").collect()] == list(
        range(1, 11)
    )
    with pytest.raises(ValueError):
        series.generate_series(spark, 0)


def test_date_spine_excludes_the_end(spark):
    days = series.date_spine(spark, "day", dt.datetime(2018, 1, 1), dt.datetime(2018, 1, 10))
    got = [r.date_day for r in days.orderBy("date_day").collect()]
    assert got == [dt.datetime(2018, 1, d) for d in range(1, 10)]
    months = series.date_spine(spark, "month", dt.datetime(2018, 1, 31), dt.datetime(2018, 4, 1))
    assert [r.date_month.month for r in months.orderBy("date_month").collect()] == [1, 2, 3]
    with pytest.raises(ValueError):
        series.date_spine(spark, "day", dt.datetime(2018, 1, 2), dt.datetime(2018, 1, 2))


def test_append_stage_skips_empty_batches(spark):
    path = f"{new_run_dir(spark, 'stage')}/stage"
    rows = spark.createDataFrame([("A", 1.0)], "ticker string, close double")
    assert sinks.append_stage(rows, path, 1)
    assert not sinks.append_stage(rows.limit(0), path, 2)
    assert sinks.append_stage(rows, path, 3)
    assert sorted(r.batch_id for r in spark.read.parquet(path).collect()) == [1, 3]


def test_pivot_macro_takes_the_greatest_value(spark):
    day = dt.date(2024, 1, 2)
    stamp = dt.datetime(2024, 1, 3)
    raw = spark.createDataFrame(
        [
            ("VIXCLS", "vix", day, 10.0, stamp),
            ("vixcls", "VIX", day, 12.0, stamp),
            ("DGS10", "treasury_10y", day, 4.0, stamp),
        ],
        ECONOMIC_INDICATORS,
    )
    row = features.pivot_macro(staging.stage_macro(raw)).collect()[0]
    assert (row.vix_close, row.treasury_10y, row.fed_rate) == (12.0, 4.0, None)


def test_replacing_a_table_keeps_earlier_versions(spark):
    path = f"{new_run_dir(spark, 'versions')}/table"
    first = sinks.replace_table(spark.createDataFrame([(1,)], "x int"), path)
    second = sinks.replace_table(spark.createDataFrame([(2,), (3,)], "x int"), path)
    assert [r.x for r in first.collect()] == [1]
    assert sorted(r.x for r in second.collect()) == [2, 3]
    assert sorted(r.x for r in sinks.read_current(spark, path).collect()) == [2, 3]


def test_publish_layers_skips_models_downstream_of_a_failure(spark, data_root):
    from pyspark.sql import functions as F

    from tickwell.plans.jobs import publish_layers
    from tickwell.plans.models import Models, RawTables

    raw = RawTables.load(spark, f"{data_root}/sf0.001")
    # A made-up fault: reading the close column fails at run time.
    broken = raw.stock_prices.withColumn("close", F.expr("raise_error('unreadable close')").cast("double"))
    location = new_run_dir(spark, "publish-failure")
    models = Models(RawTables(broken, raw.company_info, raw.economic_indicators))
    report = {r.model: r.rows for r in publish_layers(spark, models, location).collect()}
    assert report["stg_companies"] is not None and report["dim_companies"] is not None and report["stg_macro"] is not None
    assert all(report[m] is None for m in ("stg_prices", "fct_daily_prices", "fct_returns", "price_features"))


def test_command_line_runner(spark, data_root, capsys):
    from tickwell.__main__ import job_names, main

    assert "price_features" in job_names() and "daily_refresh" in job_names()
    out = f"{new_run_dir(spark, 'cli')}/jumps"
    main(["check_price_jumps", f"{data_root}/sf0.001", "--out", out])
    assert spark.read.parquet(out).columns == ["ticker", "date", "close", "prev_close", "ratio"]


def test_unreadable_macro_observations_are_quarantined(spark):
    import datetime as dt

    from tickwell.sources import feeds
    from tickwell.sources.schemas import MACRO_PAYLOADS

    # Made-up payload bodies for the test: one readable, one bad value, one bad date, one missing marker.
    body = (
        '{"observations": [{"date": "2024-01-02", "value": "1.5"}, {"date": "2024-01-03", "value": "n/a"},'
        ' {"date": "not a date", "value": "2"}, {"date": "2024-01-04", "value": "."}]}'
    )
    payloads = spark.createDataFrame(
        [(1, "VIXCLS", "u", dt.datetime(2024, 1, 5), 200, body), (2, "VIXCLS", "u", dt.datetime(2024, 1, 5), 200, "{")],
        MACRO_PAYLOADS,
    )
    bad = sorted((r.value_text, r.reason) for r in feeds.unreadable_macro_observations(payloads).collect())
    assert bad == [("2", "unreadable_date"), ("n/a", "unreadable_value")]
    parsed = feeds.parse_macro_payloads(payloads).collect()
    assert len(parsed) == 3 and sum(r.value is not None for r in parsed) == 2


def test_only_single_json_objects_count(spark):
    # Deliberately odd bodies, made up for the test.
    good = ['{"a": 1}', ' {"a": "it\'s", "b": {"c": [1]}}\n', '{"a": 1, "a": 2}', "{}", '{"q": "\\"\'"}']
    bad = ['{"a": 1} {"a": 1}', '{"a": 1},{"a": 1}', "{'a': 1}", '{"a": 1', "[1]", "3", "", '{"a": \'x\'}', None, '{"a": 1}}']
    rows = spark.createDataFrame([(text,) for text in [*good, *bad]], "body string")
    assert [r[0] for r in rows.select(feeds.is_json_object(rows.body)).collect()] == [True] * len(good) + [False] * len(bad)


def test_nested_schemes_are_deleted_in_turn(spark):
    rows = spark.createDataFrame([("hthttp://tps://h.com/p?q",), ("android-app://http://h.com:80/a",)], "url string")
    assert [tuple(r) for r in rows.select(columns.url_host("url"), columns.url_path("url")).collect()] == [("h.com", "p"), ("h.com:80", "/h.com:80/a")]


def test_publishing_twice_at_one_place(spark, data_root, monkeypatch):
    place, tables = new_run_dir(spark, "published"), f"{data_root}/sf0.001"
    rows = lambda report: {r["model"]: r["rows"] for r in report.collect()}
    first = rows(queries.run_publish_layers(spark, tables, place))
    old = sinks.published_set(spark, place)
    assert set(old) == {"dim_companies", "fct_daily_prices", "fct_returns", "price_features"}
    monkeypatch.setattr(Models, "fct_returns", property(lambda self: 1 / 0))  # the second run cannot build the returns
    second = rows(queries.run_publish_layers(spark, f"{data_root}/odd", place))
    new = sinks.published_set(spark, place)
    assert second["fct_returns"] is None and second["price_features"] is None
    assert {name for name in new if new[name] == old[name]} == {"fct_returns", "price_features"}
    count = lambda path: spark.read.parquet(path).count()
    assert count(new["fct_daily_prices"]) == second["fct_daily_prices"] != first["fct_daily_prices"] == count(old["fct_daily_prices"])
