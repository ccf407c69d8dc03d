"""Which tickers move together.

Every pair of tickers counts, so the work grows with their square. Tickers are dealt into blocks, and a
task compares two blocks as matrices of tickers by dates, which costs a few matrix products instead of a
joined row for every pair and date. Every block is sent to all others, so blocks are as large as a task can
hold; within the task they are compared in slices. A task keeps only the best peers of each ticker.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwell.session import new_run_dir
from tickwell.sources.sinks import write_new_table

PEERS = 5
LEAST_COMMON_DAYS = 60
TICKERS_PER_BLOCK = 8192  # about 130 MB with five years of returns
TICKERS_PER_SLICE = 512
LEAST_BLOCKS = 6  # of several slices each, so that few tickers are spread over the cores as well
PEER_COLUMNS = "ticker string, peer string, score double, correlation double, common_days long"


def pairwise_correlations(a: np.ndarray, b: np.ndarray, least_days: int) -> tuple[np.ndarray, np.ndarray]:
    """Correlation of each row of ``a`` with each of ``b`` where both have a value, and the number of such columns.

    NaN marks missing values, and pairs with fewer than ``least_days`` columns or with a side that is constant there.
    """
    seen_a, seen_b = (~np.isnan(x) * 1.0 for x in (a, b))
    x, y = (np.nan_to_num(m - np.nanmean(m, axis=1, keepdims=True)) for m in (a, b))
    days = seen_a @ seen_b.T
    enough = days >= least_days
    n = np.maximum(days, 1)
    sum_x, sum_y = x @ seen_b.T, seen_a @ y.T
    squares_x, squares_y = x**2 @ seen_b.T, seen_a @ (y**2).T
    spread_x, spread_y = squares_x - sum_x**2 / n, squares_y - sum_y**2 / n
    # Differences of sums are rounding noise where a side hardly varies: look at those pairs themselves.
    unsure = (spread_x <= 1e-6 * squares_x) | (spread_y <= 1e-6 * squares_y)
    sure = enough & ~unsure
    result = np.full(days.shape, np.nan)
    result[sure] = (x @ y.T - sum_x * sum_y / n)[sure] / np.sqrt(spread_x[sure] * spread_y[sure])
    for i, j in np.argwhere(enough & unsure):
        common = ~np.isnan(a[i]) & ~np.isnan(b[j])
        u, v = a[i][common], b[j][common]
        if np.ptp(u) > 0 and np.ptp(v) > 0:
            result[i, j] = np.corrcoef(u, v)[0, 1]
    return result, days


def block_count(tickers: int, block_size: int = TICKERS_PER_BLOCK) -> int:
    """The number of blocks that tickers are dealt into, which is also how often each series is sent."""
    return max(1, -(-tickers // block_size), min(LEAST_BLOCKS, -(-tickers // TICKERS_PER_SLICE)))


def best_peers(names: np.ndarray, others: np.ndarray, found: np.ndarray, days: np.ndarray, peers: int) -> pd.DataFrame:
    """The ``peers`` best columns of each row of correlations, and those that tie with the last of them to nine decimals."""
    score = np.where(np.isnan(found), -np.inf, np.round(found, 9))
    least = np.partition(score, -peers, axis=1)[:, [-peers]] if score.shape[1] > peers else -np.inf
    rows, cols = np.nonzero((score >= least) & np.isfinite(score))
    columns = [names[rows], others[cols], score[rows, cols], found[rows, cols], days[rows, cols].astype("int64")]
    return pd.DataFrame(dict(zip(["ticker", "peer", "score", "correlation", "common_days"], columns)))


def keep_best(candidates: pd.DataFrame, peers: int) -> pd.DataFrame:
    """The ``peers`` best candidates of each ticker, ties by peer."""
    ordered = candidates.sort_values(["ticker", "score", "peer"], ascending=[True, False, True])
    return ordered.groupby("ticker", sort=False).head(peers)


def correlated_tickers(returns: DataFrame, peers: int = PEERS, least_days: int = LEAST_COMMON_DAYS, block_size: int = TICKERS_PER_BLOCK) -> DataFrame:
    """Each ticker's ``peers`` most correlated others, by (ticker, date, return_1d) rows unique per ticker and date.

    Only dates on which both have a return count, and at least ``least_days`` of them are needed, so
    tickers with fewer returns are left out at once. Ties to nine decimals go to the peer first in code
    point order. The tickers' series are written to the shared folder, since they are read twice.
    """
    history = F.sort_array(F.collect_list(F.struct(F.unix_date("date").alias("day"), "return_1d")))  # one value a day
    series = returns.groupBy("ticker").agg(history.alias("rows")).filter(F.size("rows") >= least_days)
    series = series.select("ticker", F.col("rows.day").alias("days"), F.col("rows.return_1d").alias("returns"))
    series = write_new_table(series, f"{new_run_dir(returns.sparkSession, 'correlation')}/series")
    blocks = block_count(series.count(), block_size)
    series = series.withColumn("block", F.pmod(F.xxhash64("ticker"), F.lit(blocks)))
    every_block = F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))
    met = series.withColumn("other", F.explode(every_block))
    met = met.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other")

    def compare(pair: tuple, group: pd.DataFrame) -> pd.DataFrame:
        low, high = pair
        group = group.sort_values("ticker")
        dates = np.unique(np.concatenate(group["days"].to_list()))
        names, block = group["ticker"].to_numpy(dtype=object), group["block"].to_numpy()

        def slices(number: int) -> list[np.ndarray]:
            places = np.flatnonzero(block == number)
            return [places[i : i + TICKERS_PER_SLICE] for i in range(0, len(places), TICKERS_PER_SLICE)]

        def matrix(places: np.ndarray) -> np.ndarray:
            values = np.full((len(places), len(dates)), np.nan)
            for row, place in zip(values, places):
                row[np.searchsorted(dates, group["days"].iat[place])] = group["returns"].iat[place]
            return values

        best = {"ticker": [], "peer": [], "score": [], "correlation": [], "common_days": []}
        best = pd.DataFrame(best).astype({"score": float, "correlation": float, "common_days": "int64"})
        for i, left in enumerate(slices(low)):
            a, rows = matrix(left), []
            for right in slices(high)[i if low == high else 0 :]:
                found, days = pairwise_correlations(a, matrix(right), least_days)
                if right[0] == left[0]:
                    upper = np.triu(found, 1)
                    found = upper + upper.T  # one value for both directions
                    np.fill_diagonal(found, np.nan)
                else:
                    rows.append(keep_best(best_peers(names[right], names[left], found.T, days.T, peers), peers))
                rows.append(keep_best(best_peers(names[left], names[right], found, days, peers), peers))
            best = keep_best(pd.concat([best, *rows]), peers)
        return best

    candidates = met.groupBy("low", "high").applyInPandas(compare, PEER_COLUMNS)
    by_score = Window.partitionBy("ticker").orderBy(F.desc("score"), "peer")
    ranked = candidates.withColumn("rank", F.row_number().over(by_score)).filter(F.col("rank") <= peers)
    return ranked.select("ticker", "rank", "peer", "correlation", "common_days")
