"""Rolling technical indicators over a ticker's bars.

All indicators share one ordering, ``partitionBy(ticker).orderBy(date)``, and use
ROWS frames of the bar plus up to n-1 earlier bars (early bars use what exists).
Spark evaluates every frame over one shuffle and one sort. Each function adds
columns and expects one bar per (ticker, date).

A ticker holds at most one bar per calendar day, so a window partition is
bounded by the length of the history (about 252 rows a year), whatever the size
of the table.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwell.operators.marts import ticker_window


def trailing(n: int):
    """The bar plus up to n-1 earlier bars of the same ticker."""
    return ticker_window().rowsBetween(-(n - 1), 0)


def _ratio(num: Column, den: Column) -> Column:
    # NULL where the denominator is 0, instead of an error or an infinity.
    return F.when(den != 0, num / den)


def with_moving_averages(bars: DataFrame, lengths=(5, 20, 50), col: str = "close") -> DataFrame:
    """ma_<n>: simple mean of the close over n bars."""
    return bars.withColumns({f"ma_{n}": F.avg(col).over(trailing(n)) for n in lengths})


def with_rolling_volatility(bars: DataFrame, length: int = 20, col: str = "close") -> DataFrame:
    """volatility_<n>d: sample standard deviation of the close price (not of returns)."""
    return bars.withColumn(f"volatility_{length}d", F.stddev_samp(col).over(trailing(length)))


def with_volume_ratio(bars: DataFrame, length: int = 20) -> DataFrame:
    """volume_ratio: volume over its n-bar mean, today included; NULL when the mean is 0."""
    # The mean is a column first, so that the window is evaluated once, not once per use.
    out = bars.withColumn("_mean_volume", F.avg("volume").over(trailing(length)))
    return out.withColumn("volume_ratio", _ratio(F.col("volume"), F.col("_mean_volume"))).drop("_mean_volume")


def with_rolling_max(bars: DataFrame, length: int, col: str, out: str) -> DataFrame:
    """``out``: maximum of ``col`` over the bar and up to length-1 earlier bars.

    Spark evaluates a bounded frame by re-scanning it for every row, which costs
    ``length`` steps per row. Here the frame is put together from shorter ones: the
    maxima of about ``sqrt(length)`` bars, looked up as many times further back. All
    of it follows the ticker's one ordering, so no bar is sorted again. The result
    equals the direct frame maximum exactly, NaN included.
    """
    step = math.isqrt(length - 1) + 1
    x = bars.withColumn("_part", F.max(col).over(trailing(step)))
    earlier = [F.lag("_part", back).over(ticker_window()) for back in (*range(step, length - step, step), length - step)]
    return x.withColumn(out, F.greatest("_part", *earlier)).drop("_part")


def with_price_vs_high(bars: DataFrame, length: int = 252) -> DataFrame:
    """price_vs_52w_high: close over the rolling maximum close of n bars."""
    out = with_rolling_max(bars, length, "close", "_high")
    return out.withColumn("price_vs_52w_high", _ratio(F.col("close"), F.col("_high"))).drop("_high")


def with_bollinger_bands(bars: DataFrame, length: int = 20, k: float = 2.0) -> DataFrame:
    """bb_upper, bb_lower: the n-bar mean plus and minus k sample deviations.

    Reuses ma_<n> and volatility_<n>d when they are already columns.
    """
    mean_col, dev_col = f"ma_{length}", f"volatility_{length}d"
    out = bars
    if mean_col not in out.columns:
        out = with_moving_averages(out, (length,))
    if dev_col not in out.columns:
        out = with_rolling_volatility(out, length)
    mean, dev = F.col(mean_col), F.col(dev_col)
    out = out.withColumns({"bb_upper": mean + F.lit(k) * dev, "bb_lower": mean - F.lit(k) * dev})
    added = [c for c in (mean_col, dev_col) if c not in bars.columns]
    return out.drop(*added)


def with_rsi(bars: DataFrame, length: int = 14) -> DataFrame:
    """rsi_<n>: 100 - 100 / (1 + gain / loss) with simple n-bar means.

    The first bar's change counts as 0; a zero mean loss gives 100, also for a
    flat series.
    """
    change = F.coalesce(F.col("close") - F.lag("close", 1).over(ticker_window()), F.lit(0.0))
    staged = bars.withColumn("_change", change)
    gain = F.avg(F.greatest(F.col("_change"), F.lit(0.0))).over(trailing(length))
    loss = F.avg(F.greatest(-F.col("_change"), F.lit(0.0))).over(trailing(length))
    staged = staged.withColumns({"_gain": gain, "_loss": loss})
    rsi = F.when(F.col("_loss") == 0, F.lit(100.0)).otherwise(
        F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + F.col("_gain") / F.col("_loss"))
    )
    return staged.withColumn(f"rsi_{length}", rsi).drop("_change", "_gain", "_loss")


def with_macd(bars: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9) -> DataFrame:
    """macd: fast-bar minus slow-bar mean close; macd_signal: its signal-bar mean (simple means)."""
    macd = F.avg("close").over(trailing(fast)) - F.avg("close").over(trailing(slow))
    return bars.withColumn("macd", macd).withColumn("macd_signal", F.avg("macd").over(trailing(signal)))
