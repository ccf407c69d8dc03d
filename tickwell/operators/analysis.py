"""Analyses of prices, signals and company facts over the staged and feature tables."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwell.operators.marts import ticker_window

TRADING_DAYS = 252
# MACD and its signal line are equal up to rounding below this.
SIGNAL_MARGIN = 1e-9


def is_number(value: Column) -> Column:
    """Neither NULL nor NaN."""
    return value.isNotNull() & ~F.isnan(value)


def weekly_bars(bars: DataFrame) -> DataFrame:
    """Daily bars, unique per ticker and date, as one bar per ticker and week from Monday.

    The open and close are those of the week's first and last bar, also when NULL; high and low
    skip NULLs. The return is taken to the ticker's previous weekly bar, however old.
    """
    weeks = bars.groupBy("ticker", F.date_trunc("week", "date").cast("date").alias("week_start")).agg(
        F.min_by("open", "date").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "date").alias("close"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("bars"),
    )
    before = F.lag("close").over(ticker_window(date="week_start"))
    return weeks.withColumn("return_1w", F.ln(F.col("close") / before))


def ticker_risk(returns: DataFrame) -> DataFrame:
    """Per ticker: yearly volatility, beta to the mean return of all tickers, and deepest fall from a peak.

    ``returns`` is read twice, so pass a written table. A ticker with one row has no volatility or
    beta, and a market that did not move gives no beta.
    """
    rows = returns.filter(is_number(F.col("close")) & is_number(F.col("return_1d"))).select("ticker", "date", "close", "return_1d")
    market = rows.groupBy("date").agg(F.avg("return_1d").alias("market"))
    peak = F.max("close").over(ticker_window().rowsBetween(Window.unboundedPreceding, 0))
    placed = rows.withColumn("fall", 1 - F.col("close") / peak).join(market, "date")
    return placed.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("bars"),
        (F.stddev_samp("return_1d") * math.sqrt(TRADING_DAYS)).alias("volatility"),
        (F.covar_pop("return_1d", "market") / F.nullif(F.var_pop("market"), F.lit(0.0))).alias("beta"),
        F.max("fall").alias("max_drawdown"),
    )


def macd_backtest(features: DataFrame) -> DataFrame:
    """Per ticker: growth from holding only the days after MACD closed above its signal line, and from always holding.

    A day's signal earns the next row's return. Rows without a signal or a next return are left
    out, and a held row after one that is not held counts as an entry. Costs are not considered.
    """
    by_date = ticker_window()
    rows = features.select("ticker", "date", "macd", "macd_signal", F.lead("return_1d").over(by_date).alias("next"))
    rows = rows.filter(is_number(F.col("macd")) & is_number(F.col("macd_signal")) & is_number(F.col("next")))
    rows = rows.withColumn("held", F.col("macd") - F.col("macd_signal") > SIGNAL_MARGIN)
    rows = rows.withColumn("entered", F.col("held") & ~F.lag("held", 1, False).over(by_date))
    return rows.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if("held").alias("held_days"),
        F.count_if("entered").alias("entries"),
        F.exp(F.sum(F.when(F.col("held"), F.col("next")).otherwise(0.0))).alias("strategy_growth"),
        F.exp(F.sum("next")).alias("hold_growth"),
    )


def company_history(parsed_payloads: DataFrame) -> DataFrame:
    """Every version of a company's facts, with the times from and to which it held.

    Of responses fetched at the same time the one with the greatest id counts. A response that
    changes any fact starts a version; the current version has no end.
    """
    facts = ["sector", "industry", "market_cap", "pe_ratio", "description"]
    usable = parsed_payloads.filter("status = 'ok'").groupBy("ticker", "fetched_at")
    seen = usable.agg(F.max_by(F.struct(*facts), "payload_id").alias("facts"))
    by_time = ticker_window(date="fetched_at")
    seen = seen.withColumns(
        {
            "place": F.row_number().over(by_time),
            "last": F.count(F.lit(1)).over(Window.partitionBy("ticker")),
            "before": F.lag("facts").over(by_time),
        }
    )
    versions = seen.filter((F.col("place") == 1) | ~F.col("facts").eqNullSafe(F.col("before")))
    following = F.coalesce(F.lead("place").over(by_time), F.col("last") + 1)
    return versions.select(
        "ticker",
        "facts.*",
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(by_time).alias("valid_to"),
        (following - F.col("place")).cast("bigint").alias("responses"),
    )


def prices_as_known(requests: DataFrame, feed: DataFrame) -> DataFrame:
    """Each request with its ticker's newest bar that had landed by then, as it was known then.

    The bar with the latest date wins, then the latest fetch. The best bar of every fetch is kept
    first, which leaves one row per fetch. Requests then take the running best of their ticker and
    day, or the best of the days before, so a much-requested ticker is spread over its days.
    """
    order = ["date", "fetched_at", "batch_id", "close", "volume", "open", "high", "low"]
    fetched = feed.groupBy("ticker", F.col("fetched_at").alias("time")).agg(F.max(F.struct(*order)).alias("bar"))
    asked = requests.select("ticker", F.col("event_timestamp").alias("time"), "request_id")
    moments = fetched.withColumn("asks", F.lit(False)).unionByName(asked.withColumn("asks", F.lit(True)), allowMissingColumns=True)
    moments = moments.withColumn("day", F.to_date("time"))

    earlier = Window.partitionBy("ticker").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = moments.groupBy("ticker", "day").agg(F.max("bar").alias("best"))
    days = days.select(F.col("ticker").alias("of"), F.col("day").alias("on"), F.max("best").over(earlier).alias("brought"))
    so_far = Window.partitionBy("ticker", "day").orderBy("time", "asks").rowsBetween(Window.unboundedPreceding, 0)
    known = moments.withColumn("bar", F.max("bar").over(so_far)).filter("asks")
    known = known.join(days, (F.col("ticker") == F.col("of")) & (F.col("day") == F.col("on")), "left")
    bar = F.greatest("bar", "brought")
    fields = ["date", "open", "high", "low", "close", "volume", "fetched_at"]
    return known.withColumn("bar", bar).select(
        "request_id", "ticker", F.col("time").alias("event_timestamp"), *[F.col(f"bar.{name}").alias(name) for name in fields]
    )
