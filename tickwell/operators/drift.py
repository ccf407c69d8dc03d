"""How far the distribution of each feature has moved of late.

The population stability index compares the shares of recent and earlier values in ten
bins, cut at the deciles of the earlier ones. The deciles are exact at any table size:
values near them are counted one by one, sorted over all tasks by range, and carry running
totals, so no feature's values meet in one task. All others are only counted together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwell.session import new_run_dir
from tickwell.sources.sinks import write_new_table

RECENT_DATES = 21
BINS = 10
LEAST_SHARE = 0.0001
# The rank of an approximate decile is off by about one part in this many.
ACCURACY = 1000


def by_feature(rows: DataFrame, features: Sequence[str], count: Callable) -> DataFrame:
    """(feature, value, baseline, recent) from ``count(feature, values, is_baseline, is_recent)``, called for one batch of rows at a time."""

    def counted(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sides = [batch[side].to_numpy(dtype=float) for side in ("_baseline", "_recent")]
            for feature in features:
                value, baseline, recent = count(feature, batch[feature].to_numpy(dtype=float), *sides)
                yield pd.DataFrame({"feature": feature, "value": value, "baseline": baseline, "recent": recent})

    return rows.mapInPandas(counted, "feature string, value double, baseline double, recent double")


def outline(step: int) -> Callable:
    """Every ``step``-th of a batch's baseline values in order: enough to find about where the deciles lie."""

    def pick(feature: str, values: np.ndarray, baseline: np.ndarray, recent: np.ndarray) -> tuple:
        return np.sort(values[(baseline > 0) & ~np.isnan(values)])[::step], float(step), 0.0

    return pick


def tally(ends: dict[str, np.ndarray], split: dict[str, list[float]]) -> Callable:
    """Counts of a batch's values, each under the end of its interval; in the ``split`` intervals every value stands for itself."""

    def count(feature: str, values: np.ndarray, baseline: np.ndarray, recent: np.ndarray) -> tuple:
        # NaN comes after the last end, infinity, and stays NaN.
        end = np.append(ends[feature], np.nan)[np.searchsorted(ends[feature], values)]
        found, place = np.unique(np.where(np.isin(end, split.get(feature, [])), values, end), return_inverse=True)
        return found, np.bincount(place, baseline, len(found)), np.bincount(place, recent, len(found))

    return count


def feature_values(table: DataFrame, features: Sequence[str], recent_dates: int = RECENT_DATES) -> DataFrame:
    """(feature, value, baseline, recent): how often values occur before and in the latest dates; NaN becomes NULL.

    Values near the deciles divide each feature's values into intervals, which are counted first.
    In those that hold a decile every value keeps its own row. All values of another interval lie
    in one bin, so they share a row under its upper end. Where the intervals end only decides how
    many rows there are, never the deciles.
    """
    dates = table.select("date").distinct().orderBy(F.desc("date")).limit(recent_dates)
    since = F.lit(dates.agg(F.min("date")).first()[0])
    side = lambda holds: F.coalesce(holds.cast("double"), F.lit(0.0))
    rows = table.select(side(F.col("date") < since).alias("_baseline"), side(F.col("date") >= since).alias("_recent"), *features)

    ranks = [k / BINS + off for k in range(1, BINS) for off in (-2 / ACCURACY, 2 / ACCURACY)]
    cuts = by_feature(rows, features, outline(10)).groupBy("feature").agg(F.percentile_approx("value", ranks, ACCURACY))
    ends = dict.fromkeys(features, np.array([np.inf])) | {feature: np.unique([*values, np.inf]) for feature, values in cuts.collect()}

    def totals(split: dict[str, list[float]]) -> DataFrame:
        counts = by_feature(rows, features, tally(ends, split)).groupBy("feature", F.nanvl("value", F.lit(None)).alias("value"))
        return counts.agg(*[F.sum(name).cast("long").alias(name) for name in ("baseline", "recent")])

    split: dict[str, list[float]] = {}
    intervals = totals({}).filter("value is not null").toPandas().sort_values("value")  # at most nineteen a feature
    for feature, sizes in intervals.groupby("feature"):
        up_to, total = sizes["baseline"].cumsum(), max(1, sizes["baseline"].sum())
        passed = lambda n: np.minimum(BINS - 1, BINS * n // total)
        split[feature] = list(sizes["value"][passed(up_to) > passed(up_to - sizes["baseline"])])
    return totals(split)


def running_totals(counts: DataFrame) -> DataFrame:
    """``counts`` with ``up_to``: the feature's baseline values up to and including this one.

    The sorted ranges are written first, since their bounds are sampled anew whenever the sort
    runs. Totals then run within each range, and start from those of the ranges before it, a table
    of one row per range and feature.
    """
    ranges = counts.repartitionByRange("feature", "value").withColumn("range", F.spark_partition_id())
    ranges = write_new_table(ranges, f"{new_run_dir(counts.sparkSession, 'drift')}/ranges")
    earlier = Window.partitionBy("feature").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranges.groupBy("feature", "range").agg(F.sum("baseline").alias("total"))
    before = totals.select("feature", "range", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    so_far = F.sum("baseline").over(Window.partitionBy("feature", "range").orderBy("value"))
    return ranges.withColumn("so_far", so_far).join(before, ["feature", "range"]).withColumn("up_to", F.col("before") + F.col("so_far"))


def feature_drift(table: DataFrame, features: Sequence[str], recent_dates: int = RECENT_DATES) -> DataFrame:
    """(feature, baseline_missing, recent_missing, psi) for each feature of a table with a ``date`` column.

    Recent rows are those of the ``recent_dates`` latest dates. Edge k is the smallest baseline value
    that at least k tenths of the baseline values do not exceed; a value's bin is the number of edges
    below it. Missing values (NULL or NaN) are counted apart. ``psi`` is NULL where either side has
    no values.
    """
    spark = table.sparkSession
    counts = feature_values(table, features, recent_dates)
    counts = write_new_table(counts, f"{new_run_dir(spark, 'drift')}/values")
    missing = counts.filter("value is null").select("feature", F.col("baseline").alias("lost_before"), F.col("recent").alias("lost_of_late"))
    present = running_totals(counts.filter("value is not null"))
    sums = present.groupBy("feature").agg(F.sum("baseline").alias("all_baseline"), F.sum("recent").alias("all_recent"))
    placed = present.join(F.broadcast(sums), "feature")  # one row per feature

    tenths = F.sequence(F.lit(1), F.lit(BINS - 1))
    reached = lambda total: lambda k: BINS * total >= k * F.col("all_baseline")
    here = F.filter(tenths, lambda k: reached(F.col("up_to"))(k) & ~reached(F.col("up_to") - F.col("baseline"))(k))
    cuts = placed.filter("baseline > 0").select("feature", "value", F.explode(here).alias("k"))
    edges = cuts.groupBy("feature").agg(F.collect_list("value").alias("edges"))  # nine values a feature

    binned = placed.join(F.broadcast(edges), "feature").withColumn("bin", F.size(F.filter("edges", lambda edge: edge < F.col("value"))))
    bins = binned.groupBy("feature", "all_baseline", "all_recent", "bin").agg(F.sum("baseline").alias("b"), F.sum("recent").alias("r"))
    share = lambda n, total: F.greatest(n / total, F.lit(LEAST_SHARE))
    part = lambda b, r: (r - b) * F.log(r / b)
    filled = part(share(F.col("b"), F.col("all_baseline")), share(F.col("r"), F.col("all_recent")))  # empty bins add nothing
    psi = bins.filter("all_baseline > 0 and all_recent > 0").groupBy("feature").agg(F.sum(filled).alias("psi"))

    names = spark.range(1).select(F.explode(F.array(*map(F.lit, features))).alias("feature"))
    none = F.lit(0).cast("long")
    return names.join(missing, "feature", "left").join(psi, "feature", "left").select(
        "feature", F.coalesce("lost_before", none).alias("baseline_missing"), F.coalesce("lost_of_late", none).alias("recent_missing"), "psi"
    )
