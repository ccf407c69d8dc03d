"""Mart models: the company dimension, the daily price fact table and returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwell.operators.staging import COMPANY_COLUMNS, PRICE_COLUMNS

RETURN_HORIZONS = (1, 5, 21)


def ticker_window(ticker: str = "ticker", date: str = "date"):
    """Rows of one ticker in date order; offsets count bars, not calendar days."""
    return Window.partitionBy(ticker).orderBy(date)


def company_dimension(staged_companies: DataFrame) -> DataFrame:
    """The six staged company columns, one row per staged company row."""
    return staged_companies.select(*COMPANY_COLUMNS)


def daily_prices(staged_prices: DataFrame, staged_companies: DataFrame) -> DataFrame:
    """Every staged bar with its company's sector (left join on the staged ticker).

    A bar whose ticker has k company rows appears k times; one without any
    appears once with a NULL sector. Spark broadcasts the company side
    when its size in bytes allows.
    """
    sectors = staged_companies.select("ticker", "sector")
    return staged_prices.join(sectors, "ticker", "left").select(*PRICE_COLUMNS, "sector")


def unique_bars(staged_prices: DataFrame) -> DataFrame:
    """One bar per (ticker, date).

    Identical rows count once; among differing rows the greatest close wins, then
    volume, open, high and low. A max over a struct is an aggregate with a
    map-side partial step, so repeated copies of a bar collapse before the shuffle.
    """
    best = F.max(F.struct("close", "volume", "open", "high", "low")).alias("bar")
    return staged_prices.groupBy("ticker", "date").agg(best).select(
        "ticker", "date", "bar.open", "bar.high", "bar.low", "bar.close", "bar.volume"
    )


def with_log_returns(bars: DataFrame, horizons=RETURN_HORIZONS) -> DataFrame:
    """Add return_<k>d = ln(close / close k bars back); NULL without k earlier bars."""
    w = ticker_window()
    return bars.withColumns(
        {f"return_{k}d": F.ln(F.col("close") / F.lag("close", k).over(w)) for k in horizons}
    )


def log_returns(bars: DataFrame, horizons=RETURN_HORIZONS) -> DataFrame:
    """Per ticker and date: close and its log returns; each ticker's first bar drops."""
    first = f"return_{horizons[0]}d"
    out = with_log_returns(bars, horizons).filter(F.col(first).isNotNull())
    return out.select("ticker", "date", "close", *[f"return_{k}d" for k in horizons])


# Reference SQL (DuckDB) over the raw tables, used by the tests.
UNIQUE_BARS_SQL = """
SELECT ticker, date, open, high, low, close, volume FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker, date
                               ORDER BY close DESC, volume DESC, open DESC, high DESC, low DESC) AS rn
  FROM ({staged})
) WHERE rn = 1
"""

DAILY_PRICES_SQL = """
SELECT p.ticker, p.date, p.open, p.high, p.low, p.close, p.volume, c.sector
FROM ({staged_prices}) p LEFT JOIN ({staged_companies}) c ON p.ticker = c.ticker
"""

LOG_RETURNS_SQL = """
SELECT * FROM (
  SELECT ticker, date, close,
         ln(close / lag(close, 1) OVER w) AS return_1d,
         ln(close / lag(close, 5) OVER w) AS return_5d,
         ln(close / lag(close, 21) OVER w) AS return_21d
  FROM ({bars})
  WINDOW w AS (PARTITION BY ticker ORDER BY date)
) WHERE return_1d IS NOT NULL
"""


def forward_returns(bars: DataFrame, horizon: int = 1) -> DataFrame:
    """Per ticker and date the log return to the bar ``horizon`` rows ahead: a prediction target.

    The same-day return_1d is a feature, not a label; this looks forward
    instead. NULL for the last ``horizon`` bars of each ticker.
    """
    w = ticker_window()
    label = F.ln(F.lead("close", horizon).over(w) / F.col("close"))
    return bars.select("ticker", "date", "close", label.alias(f"forward_return_{horizon}d"))


FORWARD_RETURNS_SQL = """
SELECT ticker, date, close, ln(lead(close, 1) OVER (PARTITION BY ticker ORDER BY date) / close) AS forward_return_1d
FROM ({bars})
"""
