"""Coverage reports over the staged tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def weekdays_between(first: str, last: str):
    """Monday-to-Friday dates from ``first`` to ``last`` inclusive, in closed form.

    Whole weeks give five weekdays each; the remaining 0 to 6 days are counted
    from the weekday of ``first``.
    """
    days = F.datediff(F.col(last), F.col(first)) + 1
    rest = days % 7
    start = F.weekday(F.col(first))  # 0 = Monday .. 6 = Sunday
    tail = F.size(
        F.filter(F.sequence(F.lit(0), F.lit(6)), lambda i: (i < rest) & (((start + i) % 7) < 5))
    )
    return (F.floor(days / 7) * 5 + tail).cast("bigint")


def ticker_coverage(staged_prices: DataFrame) -> DataFrame:
    """Per ticker: first and last bar date, distinct bar dates, and weekdays without a bar.

    Holidays count as missing; weekend bars count as bars but never as missing.
    Two aggregations (distinct days, then per ticker), both combined map-side.
    """
    days = staged_prices.select("ticker", "date").distinct()
    per_ticker = days.groupBy("ticker").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("bars"),
        F.count_if(F.weekday("date") < 5).alias("_weekday_bars"),
    )
    missing = weekdays_between("first_date", "last_date") - F.col("_weekday_bars")
    return per_ticker.select("ticker", "first_date", "last_date", "bars", missing.alias("missing_weekdays"))


def dates_missing_indicator(staged_prices: DataFrame, staged_macro: DataFrame, indicator: str) -> DataFrame:
    """Staged bar dates with no staged macro row of ``indicator`` on that exact date, with bar counts."""
    bars = staged_prices.groupBy("date").agg(F.count(F.lit(1)).alias("bars"))
    covered = staged_macro.filter(F.col("indicator") == indicator).select("date").distinct()
    return bars.join(covered, "date", "left_anti").select("date", "bars")


def feed_revisions(normalized_feed: DataFrame) -> DataFrame:
    """Per ticker and day delivered with more than one close: how many batches and closes, and their spread.

    Vendors re-send history on new adjustment bases; this shows which bars were
    revised and by how much. One aggregation, combined map-side.
    """
    out = normalized_feed.filter(F.col("ticker").isNotNull() & F.col("date").isNotNull())
    out = out.groupBy("ticker", "date").agg(
        F.count_distinct("batch_id").alias("batches"),
        F.count_distinct("close").alias("distinct_closes"),
        (F.max("close") - F.min("close")).alias("close_spread"),
    )
    return out.filter(F.col("distinct_closes") > 1)
