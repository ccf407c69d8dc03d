"""Reports that set tickers against their sector, the economy and each other's next returns."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwell.operators.analysis import is_number
from tickwell.operators.marts import ticker_window, with_log_returns

# Moves of more than tenfold up or down are bad data; the margin lets an exact tenfold move pass.
LARGEST_MOVE = math.log(10) + 1e-9
# Feature rows that a task ranks, each with all its features.
ROWS_PER_TASK = 100_000
# What vendors write for a company without a sector, as staged.
NO_SECTOR = "None"


def varied(name: str) -> Column:
    """Whether a column takes more than one value in the group."""
    return F.min(name) < F.max(name)


def correlation(a: str, b: str) -> Column:
    """Pearson correlation; NULL where either side is the same throughout (Spark's own fails there)."""
    return F.when(varied(a) & varied(b), F.covar_pop(a, b) / (F.stddev_pop(a) * F.stddev_pop(b)))


def usable_returns(bars: DataFrame) -> DataFrame:
    """(ticker, date, previous_date, return_1d) of the bars that have an earlier one, without NaN and bad moves."""
    rows = with_log_returns(bars, (1,)).withColumn("previous_date", F.lag("date").over(ticker_window()))
    rows = rows.filter(is_number(F.col("return_1d")) & (F.abs("return_1d") <= LARGEST_MOVE))
    return rows.select("ticker", "date", "previous_date", "return_1d")


def sector_index(bars: DataFrame, staged_companies: DataFrame) -> DataFrame:
    """A daily index per sector that starts from 100, its companies weighted by market capitalisation.

    Of several company rows for one ticker the greatest sector and the greatest capitalisation count.
    Tickers without a sector or a positive capitalisation belong to no index, and a ticker without a
    bar on a date does not weigh on that date.
    """
    members = staged_companies.groupBy("ticker").agg(
        F.max(F.when(F.col("sector") != NO_SECTOR, F.col("sector"))).alias("sector"),
        F.max("market_cap").cast("double").alias("weight"),
    )
    rows = usable_returns(bars).join(members.filter("sector is not null and weight > 0"), "ticker")
    days = rows.groupBy("sector", "date").agg(
        F.count(F.lit(1)).alias("tickers"),
        (F.sum(F.col("weight") * F.expm1("return_1d")) / F.sum("weight")).alias("change"),
    )
    so_far = Window.partitionBy("sector").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)  # one row a day
    return days.withColumn("level", 100 * F.product(1 + F.col("change")).over(so_far))


def daily_levels(staged_macro: DataFrame) -> DataFrame:
    """(indicator, day, level): each indicator's newest value on every day up to its last observation."""
    known = staged_macro.filter(F.col("indicator").isNotNull() & ~F.isnan("value"))
    known = known.groupBy("indicator", "date").agg(F.max("value").alias("level"))
    following = F.lead("date").over(Window.partitionBy("indicator").orderBy("date"))
    known = known.withColumn("until", F.coalesce(F.date_sub(following, 1), F.col("date")))
    return known.select("indicator", F.explode(F.sequence("date", "until")).alias("day"), "level")


def macro_sensitivity(bars: DataFrame, staged_macro: DataFrame) -> DataFrame:
    """How each ticker's daily return responds to the change of each macro indicator since its previous bar.

    Levels are carried forward from day to day, so the joins are on equal days. Days without a change
    count. ``sensitivity`` (the slope) is NULL when the indicator never changed, ``correlation`` also
    when the returns are all equal.
    """
    levels = daily_levels(staged_macro)
    now = levels.withColumnsRenamed({"day": "date", "level": "now"})
    before = levels.withColumnsRenamed({"day": "previous_date", "level": "before"})
    pairs = usable_returns(bars).join(now, "date").join(before, ["previous_date", "indicator"])
    pairs = pairs.withColumn("change", F.round(F.col("now") - F.col("before"), 6))
    slope = F.covar_pop("return_1d", "change") / F.var_pop("change")
    return pairs.groupBy("ticker", "indicator").agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(F.col("change") != 0).alias("moves"),
        F.when(varied("change"), slope).alias("sensitivity"),
        correlation("return_1d", "change").alias("correlation"),
    )


def feature_signal(table: DataFrame, features: Sequence[str]) -> DataFrame:
    """How well each feature ranks the tickers of a day by their next return, over all days.

    A date's score is the rank correlation of feature and next return among the tickers that have
    both; equal values share their mean rank. Dates on which either side is the same for all tickers
    have no score. Every feature gets a row, also without any score. Rows are dealt out by date while
    they still hold all features, so each crosses the network once and not once for every feature.
    """
    rows = table.withColumn("_next", F.lead("return_1d").over(ticker_window())).filter(is_number(F.col("_next")))
    tasks = max(table.sparkSession.sparkContext.defaultParallelism, table.count() // ROWS_PER_TASK + 1)
    rows = rows.select("date", "_next", *features).repartition(tasks, "date")
    cell = lambda name: F.struct(F.lit(name).alias("feature"), F.round(F.col(name), 9).alias("value"))
    cells = rows.select("date", F.round("_next", 9).alias("next"), F.explode(F.array(*map(cell, features))).alias("cell"))
    cells = cells.select("date", "next", "cell.*").filter(is_number(F.col("value")))

    def mean_rank(name: str) -> Column:
        by_value = Window.partitionBy("feature", "date").orderBy(name)
        equal = F.count(F.lit(1)).over(by_value.rangeBetween(Window.currentRow, Window.currentRow))
        return F.rank().over(by_value) + (equal - 1) / 2

    ranked = cells.select("feature", "date", mean_rank("value").alias("place"), mean_rank("next").alias("next_place"))
    scores = ranked.groupBy("feature", "date").agg(correlation("place", "next_place").alias("score")).groupBy("feature").agg(
        F.count("score").alias("scored"), F.avg("score").alias("mean_score"), F.stddev_samp("score").alias("score_deviation")
    )
    names = table.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, features))).alias("feature"))
    days = F.coalesce("scored", F.lit(0).cast("long")).alias("days")
    return names.join(scores, "feature", "left").select("feature", days, "mean_score", "score_deviation")
