"""Hand-computed cases for the edge conditions of the operators, on rows the tests build."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tickwell.functions import columns as cols
from tickwell.operators import features, marts, quality, retrieval, staging
from tickwell.sources.schemas import COMPANY_INFO, ECONOMIC_INDICATORS, STOCK_PRICES

D = dt.date


def prices(spark, rows):
    return spark.createDataFrame(rows, STOCK_PRICES)


def bars_for(spark, ticker, closes, start=D(2024, 1, 1), volume=100):
    rows = [(ticker, start + dt.timedelta(days=i), c, c, c, c, volume) for i, c in enumerate(closes)]
    return prices(spark, rows)


def no_companies(spark):
    return staging.stage_companies(spark.createDataFrame([], COMPANY_INFO))


def no_macro(spark):
    return staging.stage_macro(spark.createDataFrame([], ECONOMIC_INDICATORS))


def test_stage_prices_rules(spark):
    raw = prices(
        spark,
        [
            (" aa ", D(2024, 1, 2), 1.0, 1.0, 1.0, 0.0, 10),  # zero close: dropped
            (" aa ", D(2024, 1, 3), 1.0, 1.0, 1.0, 2.0, None),  # NULL volume: dropped
            (" aa ", D(2024, 1, 4), 1.0, 1.0, 1.0, 2.0, 0),  # zero volume: kept
            ("b b", D(2024, 1, 4), None, None, None, float("nan"), 5),  # NaN close passes
        ],
    )
    kept = staging.stage_prices(raw).orderBy("ticker").collect()
    assert [(r.ticker, r.volume) for r in kept] == [("AA", 0), ("B B", 5)]
    reasons = sorted(r.reason for r in staging.quarantine_price_rows(raw).collect())
    assert reasons == ["close_not_positive", "null_volume"]


def test_stage_companies_casts_and_title_case(spark):
    raw = spark.createDataFrame(
        [
            (" abc ", "SERVICES-PREPACKAGED SOFTWARE", "None", " 123 ", "-", ""),
            ("x", None, "lower case", "12.5", "15.5", "d"),
            (None, "S", "I", "1", "1", "d"),
        ],
        COMPANY_INFO,
    )
    rows = staging.stage_companies(raw).orderBy("ticker").collect()
    assert [(r.ticker, r.sector, r.industry, r.market_cap, r.pe_ratio) for r in rows] == [
        ("ABC", "Services-prepackaged Software", "None", 123, None),
        ("X", None, "Lower Case", None, 15.5),
    ]


def test_one_bar_ticker_has_no_returns(spark):
    bars = marts.unique_bars(staging.stage_prices(bars_for(spark, "ONE", [5.0])))
    assert marts.log_returns(bars).count() == 0


def test_three_closes(spark):
    bars = marts.unique_bars(staging.stage_prices(bars_for(spark, "T", [10.0, 12.0, 11.0])))
    out = features.price_features(bars, no_companies(spark), no_macro(spark)).orderBy("date").collect()
    assert len(out) == 2
    assert [r.ma_5 for r in out] == pytest.approx([11.0, 11.0])
    assert [r.volatility_20d for r in out] == pytest.approx([math.sqrt(2), 1.0])
    assert [r.rsi_14 for r in out] == pytest.approx([100.0, 200.0 / 3])
    assert [r.macd for r in out] == pytest.approx([0.0, 0.0])
    assert out[0].return_1d == pytest.approx(math.log(12 / 10))


def test_flat_prices_and_zero_volume(spark):
    bars = marts.unique_bars(staging.stage_prices(bars_for(spark, "F", [3.0] * 4, volume=0)))
    out = features.price_features(bars, no_companies(spark), no_macro(spark)).collect()
    assert all(r.volume_ratio is None for r in out)
    assert all(r.rsi_14 == 100.0 for r in out)


def test_null_sectors_share_one_mean(spark):
    raw = bars_for(spark, "A", [1.0] * 6).unionByName(bars_for(spark, "B", [1.0, 1.0, 1.0, 1.0, 1.0, math.e]))
    bars = marts.unique_bars(staging.stage_prices(raw))
    out = features.price_features(bars, no_companies(spark), no_macro(spark))
    last = out.filter(F.col("date") == D(2024, 1, 6)).collect()
    assert len(last) == 2 and all(r.sector_return_1w == pytest.approx(0.5) for r in last)


def test_price_jumps(spark):
    bars = marts.unique_bars(staging.stage_prices(bars_for(spark, "J", [1.0, 10.0, 101.0, 1.0])))
    jumps = quality.check_price_jumps(bars).collect()
    assert [(r.close, r.prev_close) for r in jumps] == [(101.0, 10.0)]


def test_as_of_ttl_boundaries(spark):
    friday = D(2024, 1, 5)
    table = spark.createDataFrame(
        [("Z", D(2024, 1, 4), 1.0), ("Z", friday, None)], "ticker string, date date, vix_close double"
    )
    view = retrieval.FeatureView("v", "ticker", "date", dt.timedelta(days=1), ["vix_close"])
    stamps = {
        1: dt.datetime(2024, 1, 5, 0, 0, 0),  # Friday 00:00: hit
        2: dt.datetime(2024, 1, 6, 0, 0, 0),  # Saturday 00:00: hit (inclusive bound)
        3: dt.datetime(2024, 1, 6, 0, 0, 1),  # Saturday 00:00:01: too old
        4: dt.datetime(2024, 1, 8, 9, 0, 0),  # Monday: too old
        5: dt.datetime(2024, 1, 4, 23, 0, 0),  # Thursday evening: Thursday's row
        6: None,
    }
    requests = spark.createDataFrame(
        [(k, "Z", v) for k, v in stamps.items()] + [(7, "Z", stamps[1]), (8, None, stamps[1])],
        "request_id long, ticker string, event_timestamp timestamp_ntz",
    )
    out = {r.request_id: r for r in retrieval.historical_features(requests, view, table, "request_id").collect()}
    assert len(out) == 8
    # Friday's row is matched whole: its NULL is not filled from Thursday.
    assert out[1]["v__vix_close"] is None and out[2]["v__vix_close"] is None
    assert out[5]["v__vix_close"] == 1.0
    assert all(out[k]["v__vix_close"] is None for k in (3, 4, 6, 8))


def test_as_of_matches_brute_force(spark, data_root):
    """Every request against a scan of all its ticker's rows; no row timed after a request is used."""
    from tickwell.plans import queries as q

    tables = f"{data_root}/sf0.001"
    training = {r.request_id: r for r in q.run_historical_features(spark, tables).collect()}
    rows = {}
    for r in q._feature_table(spark, tables).collect():
        rows.setdefault(r.ticker, []).append(r)
    requests = spark.read.parquet(f"{tables}/feature_requests.parquet").collect()
    assert len(training) == len(requests)
    for req in requests:
        best = None
        if req.ticker is not None and req.event_timestamp is not None:
            for row in rows.get(req.ticker, []):
                t = dt.datetime.combine(row.date, dt.time())
                if req.event_timestamp - dt.timedelta(days=1) <= t <= req.event_timestamp:
                    best = row if best is None or row.date > best.date else best
        got = training[req.request_id]
        want = None if best is None else best.ma_5
        assert got["price_features__ma_5"] == want or (
            want is not None and got["price_features__ma_5"] == pytest.approx(want)
        )


def test_grouped_at_least_one_fails_per_group(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("b", 1.0)], "g string, v double")
    assert [r.g for r in quality.check_at_least_one(df, "v", by=["g"]).collect()] == ["a"]


def test_equality_ignores_repeats(spark):
    a = spark.createDataFrame([(1,), (1,)], "x int")
    b = spark.createDataFrame([(1,)], "x int")
    assert quality.check_equality(a, b).count() == 0


def test_url_parts(spark):
    # A made-up URL for the test.
    df = spark.createDataFrame([("http://h.com:80/a/b?xid=1&id=2",), ("h.com?x=1",), ("h.com",), (None,)], "u string")
    out = df.select(
        cols.url_host("u").alias("host"), cols.url_path("u").alias("path"), cols.url_parameter("u", "id").alias("id")
    ).collect()
    assert [tuple(r) for r in out] == [
        ("h.com:80", "a/b", "1"),
        ("h.com", "", None),
        ("h.com", "h.com", None),
        (None, None, None),
    ]


def test_width_bucket_edges(spark):
    df = spark.createDataFrame([(0.0,), (499.99,), (500.0,), (-1.0,), (None,), (float("nan"),)], "c double")
    got = [r.b for r in df.select(cols.width_bucket("c", 0.0, 500.0, 10).alias("b")).collect()]
    assert got == [1, 10, 11, 0, None, None]


def test_surrogate_key_legacy_nulls(spark):
    import hashlib

    df = spark.createDataFrame([("A", None), ("A", D(2024, 1, 2))], "t string, d date")
    got = [r.k for r in df.select(cols.surrogate_key(["t", "d"], nulls_as_empty=True).alias("k")).collect()]
    assert got == [hashlib.md5(b"A-").hexdigest(), hashlib.md5(b"A-2024-01-02").hexdigest()]


def test_exclusive_ranges(spark):
    df = spark.createDataFrame(
        [("t", 1, 1, 3), ("t", 2, 3, 5), ("t", 3, 4, 4), ("t", 4, 6, 9)], "k string, id int, lo int, hi int"
    )
    bad = quality.check_exclusive_ranges(df, "lo", "hi", ["k"], tie_breakers=["id"]).collect()
    assert sorted((r.id, r.lower_ok, r.upper_ok) for r in bad) == [(2, True, False), (3, False, True)]


def test_sequential_months(spark):
    df = spark.createDataFrame(
        [("F", D(2024, 1, 1)), ("F", D(2024, 2, 1)), ("F", D(2024, 2, 1)), ("F", D(2024, 4, 1))], "s string, d date"
    )
    bad = quality.check_sequential_values(df, "d", 1, "month", by=["s"]).collect()
    assert sorted((r.d, r.previous_d) for r in bad) == [(D(2024, 2, 1), D(2024, 2, 1)), (D(2024, 4, 1), D(2024, 2, 1))]


@pytest.mark.parametrize("length", [1, 2, 3, 7, 40])
def test_blocked_rolling_max_equals_direct_frame(spark, length):
    from pyspark.sql import Window

    from tickwell.operators import indicators

    rows = []
    for t, n in (("A", 25), ("B", 1), ("C", 13)):
        for i in range(n):
            value = float("nan") if (t, i) == ("C", 5) else float((i * 7919 + len(t) * 31) % 23)
            rows.append((t, D(2024, 1, 1) + dt.timedelta(days=i), value))
    df = spark.createDataFrame(rows, "ticker string, date date, close double")
    frame = Window.partitionBy("ticker").orderBy("date").rowsBetween(-(length - 1), 0)
    direct = df.withColumn("m", F.max("close").over(frame)).collect()
    blocked = indicators.with_rolling_max(df, length, "close", "m").collect()
    def key(r):
        return (r.ticker, r.date)

    assert len(direct) == len(blocked)
    for a, b in zip(sorted(direct, key=key), sorted(blocked, key=key)):
        assert (a.m == b.m) or (math.isnan(a.m) and math.isnan(b.m))


@pytest.mark.parametrize("direction", [1, -1])
def test_neighbor_in_pieces_equals_plain_window(spark, direction):
    rows = [("hot", i, (i * 37) % 101) for i in range(300)] + [("cold", i, i) for i in range(7)] + [(None, 1, 5)]
    df = spark.createDataFrame(rows, "g string, t int, v int")
    piece = F.floor(F.col("t") / 16)
    split = quality.neighbor_in_pieces(df, ["g"], ["t"], ["v"], piece, direction, "n_")
    plain = quality.neighbor_in_pieces(df, ["g"], ["t"], ["v"], None, direction, "n_")
    cols_ = ["g", "t", "v", "n_v", "_edge"]
    assert sorted(split.select(*cols_).collect(), key=str) == sorted(plain.select(*cols_).collect(), key=str)


def test_as_of_with_publication_delay(spark):
    # Rows become available at 18:00 on their day and live for one day.
    table = spark.createDataFrame(
        [("Z", D(2024, 1, 4), 4.0), ("Z", D(2024, 1, 5), 5.0)], "ticker string, date date, ma_5 double"
    )
    view = retrieval.FeatureView("v", "ticker", "date", dt.timedelta(days=1), ["ma_5"], dt.timedelta(hours=18))
    stamps = {
        1: dt.datetime(2024, 1, 5, 10, 0),  # Friday morning: Thursday's row (from Thu 18:00)
        2: dt.datetime(2024, 1, 5, 18, 0),  # Friday 18:00: Friday's row
        3: dt.datetime(2024, 1, 6, 18, 0),  # Saturday 18:00: Friday's row, on the bound
        4: dt.datetime(2024, 1, 6, 18, 0, 1),  # too late
        5: dt.datetime(2024, 1, 4, 17, 59),  # before Thursday's row is out
    }
    requests = spark.createDataFrame(
        list(stamps.items()), "request_id long, event_timestamp timestamp_ntz"
    ).withColumn("ticker", F.lit("Z"))
    out = {r.request_id: r["v__ma_5"] for r in retrieval.historical_features(requests, view, table, "request_id").collect()}
    assert out == {1: 4.0, 2: 5.0, 3: 5.0, 4: None, 5: None}
