"""The flagship feature table: fourteen technical, sector and market features per ticker and day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwell.operators import indicators as ind
from tickwell.operators.marts import with_log_returns
from tickwell.session import new_run_dir
from tickwell.sources.sinks import write_new_table

FEATURE_NAMES = [
    "return_1d",
    "ma_5",
    "ma_20",
    "ma_50",
    "rsi_14",
    "volatility_20d",
    "volume_ratio",
    "bb_upper",
    "bb_lower",
    "macd",
    "macd_signal",
    "price_vs_52w_high",
    "sector_return_1w",
    "vix_close",
]


# A task of the ticker windows holds about this many bars, which take some 100 MB with their features.
BARS_PER_TASK = 250_000
# Sector means are sent to every task up to this many rows, about 40 MB.
MOST_BROADCAST_ROWS = 1_000_000

# Macro series and their column names in the wide macro table.
MACRO_COLUMNS = {"vix": "vix_close", "treasury_10y": "treasury_10y", "fed_rate": "fed_rate"}


def pivot_macro(staged_macro: DataFrame) -> DataFrame:
    """One row per date with vix_close, treasury_10y and fed_rate: each the greatest value of its indicator."""
    aggs = [F.max(F.when(F.col("indicator") == k, F.col("value"))).alias(v) for k, v in MACRO_COLUMNS.items()]
    return staged_macro.groupBy("date").agg(*aggs)


def ticker_sectors(staged_companies: DataFrame) -> DataFrame:
    """One sector per ticker: the greatest non-null staged sector."""
    return staged_companies.groupBy("ticker").agg(F.max("sector").alias("sector"))


def daily_vix(staged_macro: DataFrame) -> DataFrame:
    """One VIX value per date: the greatest staged value with indicator 'vix'."""
    return pivot_macro(staged_macro.filter(F.col("indicator") == "vix")).select("date", "vix_close")


def attach_macro(features: DataFrame, macro_wide: DataFrame, keep=("vix_close",)) -> DataFrame:
    """Left join on the exact date (no forward fill) keeping the named macro columns."""
    return features.join(macro_wide.select("date", *keep), "date", "left")


def sector_means(features: DataFrame, horizon_col: str = "return_5d") -> DataFrame:
    """sector_return_1w per sector and date: the mean non-null 5-bar return of its bars. NULL sectors are one sector."""
    return features.groupBy("sector", "date").agg(F.avg(horizon_col).alias("sector_return_1w"))


def attach_sector_days(features: DataFrame, sector_days: DataFrame) -> DataFrame:
    """Add the columns of a table with one row per sector and date.

    Unless sectors are many, that table goes to every task, so that the feature rows are not shuffled.
    """
    days = sector_days.withColumnsRenamed({"sector": "_sector", "date": "_date"})
    if days.count() <= MOST_BROADCAST_ROWS:
        days = F.broadcast(days)
    same = F.col("sector").eqNullSafe(F.col("_sector")) & (F.col("date") == F.col("_date"))
    return features.join(days, same, "left").drop("_sector", "_date")


def with_sector_return(features: DataFrame, horizon_col: str = "return_5d") -> DataFrame:
    """sector_return_1w: mean non-null 5-bar return of the date's bars of equal sector. ``features`` is read several times."""
    return attach_sector_days(features, sector_means(features, horizon_col))


def by_ticker(bars: DataFrame) -> DataFrame:
    """A written table dealt out by ticker, to so many tasks that each gets a bounded number of bars."""
    tasks = max(bars.sparkSession.sparkContext.defaultParallelism, bars.count() // BARS_PER_TASK + 1)
    return bars.repartition(tasks, "ticker")


def ticker_features(bars: DataFrame, staged_companies: DataFrame) -> DataFrame:
    """The bars with their sector and all features that come from the ticker's own bars: one window pipeline.

    The bars are sorted once, before any column is added to them. The sector joins last, in that order.
    """
    x = with_log_returns(bars, (1, 5))
    x = ind.with_moving_averages(x, (5, 20, 50))
    x = ind.with_rolling_volatility(x, 20)
    x = ind.with_volume_ratio(x, 20)
    x = ind.with_bollinger_bands(x, 20, 2.0)
    x = ind.with_rsi(x, 14)
    x = ind.with_macd(x, 12, 26, 9)
    x = ind.with_price_vs_high(x, 252)
    return x.join(ticker_sectors(staged_companies), "ticker", "left")


def price_features(bars: DataFrame, staged_companies: DataFrame, staged_macro: DataFrame) -> DataFrame:
    """Per ticker and trading day: the fourteen features of the feature table.

    ``bars`` holds one bar per (ticker, date) (see marts.unique_bars). They are written to
    the shared folder once and read twice: for the sector means, which need only the 5-bar
    return, and for the one window pipeline over the ticker ordering that gives returns,
    moving averages, volatility, volume ratio, Bollinger bands, RSI, MACD and the 52-week-high
    ratio. The sector means and the day's VIX are one small table joined to its rows.
    Rows are the bars with a non-null 1-day return, the filter applied last so
    that every bar still feeds every frame.
    """
    folder = new_run_dir(bars.sparkSession, "features")
    bars = by_ticker(write_new_table(bars, f"{folder}/bars"))
    returns = with_log_returns(bars, (5,)).join(ticker_sectors(staged_companies), "ticker", "left")
    days = attach_macro(sector_means(returns), daily_vix(staged_macro))
    days = write_new_table(days, f"{folder}/sector_days")
    x = attach_sector_days(ticker_features(bars, staged_companies), days)
    return x.filter(F.col("return_1d").isNotNull()).select("ticker", "date", *FEATURE_NAMES)


# Reference SQL (DuckDB) for the feature table over the unique bars, the staged
# companies and the staged macro rows; used by the tests.
PRICE_FEATURES_SQL = """
WITH bars AS ({bars}),
sectors AS (SELECT ticker, max(sector) AS sector FROM ({staged_companies}) GROUP BY ticker),
vix AS (SELECT date, max(value) AS vix_close FROM ({staged_macro}) WHERE indicator = 'vix' GROUP BY date),
chg AS (
  SELECT b.*, s.sector,
         coalesce(close - lag(close) OVER (PARTITION BY b.ticker ORDER BY date), 0.0) AS change
  FROM bars b LEFT JOIN sectors s USING (ticker)
),
win AS (
  SELECT ticker, date, close, sector,
    ln(close / lag(close, 1) OVER w) AS return_1d,
    ln(close / lag(close, 5) OVER w) AS return_5d,
    avg(close) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS ma_5,
    avg(close) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS ma_20,
    avg(close) OVER (w ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS ma_50,
    stddev_samp(close) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS volatility_20d,
    volume / nullif(avg(volume) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW), 0) AS volume_ratio,
    avg(greatest(change, 0.0)) OVER (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS gain,
    avg(greatest(-change, 0.0)) OVER (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS loss,
    avg(close) OVER (w ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
      - avg(close) OVER (w ROWS BETWEEN 25 PRECEDING AND CURRENT ROW) AS macd,
    close / nullif(max(close) OVER (w ROWS BETWEEN 251 PRECEDING AND CURRENT ROW), 0) AS price_vs_52w_high
  FROM chg
  WINDOW w AS (PARTITION BY ticker ORDER BY date)
),
sig AS (
  SELECT *, avg(macd) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 8 PRECEDING AND CURRENT ROW) AS macd_signal
  FROM win
),
sect AS (SELECT sector, date, avg(return_5d) AS sector_return_1w FROM win GROUP BY sector, date)
SELECT s.ticker, s.date, s.return_1d, s.ma_5, s.ma_20, s.ma_50,
       CASE WHEN s.loss = 0 THEN 100.0 ELSE 100.0 - 100.0 / (1.0 + s.gain / s.loss) END AS rsi_14,
       s.volatility_20d, s.volume_ratio,
       s.ma_20 + 2.0 * s.volatility_20d AS bb_upper, s.ma_20 - 2.0 * s.volatility_20d AS bb_lower,
       s.macd, s.macd_signal, s.price_vs_52w_high, t.sector_return_1w, v.vix_close
FROM sig s
LEFT JOIN sect t ON s.sector IS NOT DISTINCT FROM t.sector AND s.date = t.date
LEFT JOIN vix v ON s.date = v.date
WHERE s.return_1d IS NOT NULL
"""

