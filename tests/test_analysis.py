"""Analyses on small made-up rows, against results worked out by hand or by brute force."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest

from tickwell.operators import analysis, correlation, direction

DAY = dt.date(2024, 1, 1)  # a Monday


def day(n: int) -> dt.date:
    return DAY + dt.timedelta(days=n)


def at(hour: int) -> dt.datetime:
    return dt.datetime(2024, 1, 1) + dt.timedelta(hours=hour)


def test_weekly_bars(spark):
    rows = [("A", day(0), None, 5.0, 1.0, 2.0, 10), ("A", day(6), 3.0, None, 0.5, 4.0, 5), ("A", day(21), 1.0, 1.0, 1.0, 8.0, 1)]
    bars = spark.createDataFrame(rows, "ticker string, date date, open double, high double, low double, close double, volume long")
    got = [tuple(r) for r in analysis.weekly_bars(bars).orderBy("week_start").collect()]
    assert got == [("A", day(0), None, 5.0, 0.5, 4.0, 15, 2, None), ("A", day(21), 1.0, 1.0, 1.0, 8.0, 1, 1, pytest.approx(math.log(2)))]


def test_ticker_risk(spark):
    rows = [("A", day(0), 10.0, 0.1), ("A", day(1), 5.0, -0.1), ("A", day(2), 8.0, 0.3), ("A", day(3), math.nan, 0.1), ("B", day(0), 1.0, 0.3)]
    returns = spark.createDataFrame(rows, "ticker string, date date, close double, return_1d double")
    a, b = [tuple(r)[1:] for r in analysis.ticker_risk(returns).orderBy("ticker").collect()]
    # The market moved 0.2, -0.1 and 0.3; A's covariance with it is 0.08 / 3, its variance 0.26 / 9.
    assert a == (3, pytest.approx(0.2 * math.sqrt(252)), pytest.approx(0.08 / 3 / (0.26 / 9)), 0.5)
    assert b == (1, None, None, 0.0)


def test_macd_backtest(spark):
    signals = [(1.0, 0.5), (1.0, 2.0), (None, 0.0), (3.0, 1.0), (3.0, 1.0), (9.0, 1.0)]
    rows = [("A", day(i), m, s, r) for i, ((m, s), r) in enumerate(zip(signals, [9.0, 0.1, 0.2, 0.3, 0.4, -0.5]))]
    features = spark.createDataFrame(rows, "ticker string, date date, macd double, macd_signal double, return_1d double")
    got = [tuple(r) for r in analysis.macd_backtest(features).collect()]
    assert got == [("A", 4, 3, 2, pytest.approx(math.exp(0.1 + 0.4 - 0.5)), pytest.approx(math.exp(0.1 + 0.2 + 0.4 - 0.5)))]


def test_company_history(spark):
    facts = [(1, 0, "x"), (2, 1, "x"), (3, 2, None), (4, 3, None), (5, 3, "y"), (6, 4, "x")]
    rows = [(i, at(h), "ok", "A", sector, "i", "1", None, "") for i, h, sector in facts] + [(7, at(9), "malformed", *[None] * 6)]
    names = "ticker string, sector string, industry string, market_cap string, pe_ratio string, description string"
    parsed = spark.createDataFrame(rows, f"payload_id long, fetched_at timestamp_ntz, status string, {names}")
    got = analysis.company_history(parsed).orderBy("valid_from").select("sector", "valid_from", "valid_to", "responses").collect()
    assert [tuple(r) for r in got] == [("x", at(0), at(2), 2), (None, at(2), at(3), 1), ("y", at(3), at(4), 1), ("x", at(4), None, 1)]


def test_prices_as_known_equals_looking_through_all_bars(spark):
    rng = random.Random(3)
    price = lambda: rng.choice([None, 1.0, 2.0])
    bars = [(rng.choice("AB"), day(rng.randint(0, 4)), *[price() for _ in range(4)], rng.randint(1, 3), rng.randint(1, 3), at(rng.randint(0, 90))) for _ in range(60)]
    asked = [(i, rng.choice(["A", "B", "C", None]), rng.choice([None, *[at(h) for h in range(0, 120, 5)]])) for i in range(80)]
    feed = spark.createDataFrame(bars, "ticker string, date date, open double, high double, low double, close double, volume long, batch_id long, fetched_at timestamp_ntz")
    requests = spark.createDataFrame(asked, "request_id long, ticker string, event_timestamp timestamp_ntz")
    low = lambda v: -1.0 if v is None else v
    want = {}
    for i, ticker, time in asked:
        known = [b for b in bars if time is not None and b[0] == ticker and b[8] <= time]
        best = max(known, key=lambda b: (b[1], b[8], b[7], low(b[5]), b[6], low(b[2]), low(b[3]), low(b[4])), default=None)
        want[i] = (ticker, time, *((best[1], *best[2:7], best[8]) if best else [None] * 7))
    assert {r[0]: tuple(r)[1:] for r in analysis.prices_as_known(requests, feed).collect()} == want


def test_direction_model_learns_from_earlier_days_only(spark, tmp_path):
    rng = random.Random(4)
    rows = []
    for ticker in "ABCD":
        hint = 1.0
        for i in range(100):
            rows.append((ticker, day(i), hint if rng.random() > 0.1 else math.nan, None, hint * (1 if i % 2 else -1)))
            hint = rng.choice([-1.0, 1.0])
    features = spark.createDataFrame(rows, "ticker string, date date, a double, b double, return_1d double")
    assert direction.cutoff_date(features) == day(79)
    scored = direction.score_later_days(features, ["a", "b"], str(tmp_path / "model")).collect()
    assert len(scored) == 80 and {r["date"] for r in scored} == {day(i) for i in range(80, 100)}
    assert all(0 <= r["probability"] <= 1 for r in scored) and sum(r["up"] is None for r in scored) == 4
    # Other values after the cutoff leave the model, and so the score of equal features, as they were.
    changed = spark.createDataFrame([(*r[:4], -r[4] if r[1] > day(79) else r[4]) for r in rows], features.schema)
    again = direction.score_later_days(changed, ["a", "b"], str(tmp_path / "again")).collect()
    assert {(r["ticker"], r["date"]): r["probability"] for r in again} == pytest.approx({(r["ticker"], r["date"]): r["probability"] for r in scored})


def test_correlated_tickers_equal_comparing_every_pair(spark, monkeypatch):
    rng = random.Random(5)
    market = [rng.gauss(0, 1) for _ in range(40)]
    moves = {f"T{i:02d}": {n: 0.1 * i * m + rng.gauss(0, 1) for n, m in enumerate(market) if rng.random() < 0.8} for i in range(20)}
    moves |= {"COPY": moves["T09"], "TWIN": moves["T09"], "FLAT": {n: 0.1 for n in range(40)}, "NEW": {1: 0.5}}
    moves["STEP"] = {n: 0.1 if n < 39 else 0.1 + 1e-7 for n in range(40)}  # hardly varies, and is constant without the last day
    rows = [(ticker, day(n), r) for ticker, series in moves.items() for n, r in series.items()]
    want = set()
    for a in moves:
        found = []
        for b in moves.keys() - {a}:
            u, v = zip(*[(moves[a][n], moves[b][n]) for n in moves[a].keys() & moves[b].keys()]) if moves[a].keys() & moves[b].keys() else ((), ())
            if len(u) >= 20 and len(set(u)) > 1 and len(set(v)) > 1:
                found.append((-round(float(np.corrcoef(u, v)[0, 1]), 9), b, len(u)))
        want |= {(a, rank, b, -score, n) for rank, (score, b, n) in enumerate(sorted(found)[:3], 1)}
    returns = spark.createDataFrame(rows, "ticker string, date date, return_1d double")
    for block_size in (4, 100):
        got = correlation.correlated_tickers(returns, 3, 20, block_size).collect()
        assert {(r[0], r[1], r[2], round(r[3], 9), r[4]) for r in got} == want
    assert correlation.correlated_tickers(returns.limit(0)).count() == 0
    monkeypatch.setattr(correlation, "TICKERS_PER_SLICE", 5)  # several slices in each of several blocks
    monkeypatch.setattr(correlation, "LEAST_BLOCKS", 2)
    got = correlation.correlated_tickers(returns, 3, 20, 100).collect()
    assert {(r[0], r[1], r[2], round(r[3], 9), r[4]) for r in got} == want


def test_series_are_sent_to_few_blocks(spark):
    assert [correlation.block_count(n) for n in (0, 500, 2_000, 20_000, 100_000)] == [1, 1, 4, 6, 13]
