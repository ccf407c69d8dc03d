"""Point-in-time retrieval from a daily feature table: training sets, lookups, snapshots."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwell.functions.times import ntz
from tickwell.operators.features import FEATURE_NAMES
from tickwell.sources.sinks import YEAR_COLUMN, with_year_filter


@dataclass(frozen=True)
class FeatureView:
    """A daily feature table: entity key, day column, time to live and features.

    A row dated D is timed at D 00:00 plus ``available_after`` (zero by default;
    a delay keeps a day's close away from requests made that morning).
    """

    name: str
    entity: str
    date_col: str
    ttl: dt.timedelta
    features: Sequence[str] = field(default_factory=list)
    available_after: dt.timedelta = dt.timedelta(0)


# The features served from the price feature table, in serving order.
SERVED_FEATURES = [*[f for f in FEATURE_NAMES if f != "return_1d"], "return_1d"]

PRICE_FEATURES_VIEW = FeatureView("price_features", "ticker", "date", dt.timedelta(days=1), SERVED_FEATURES)


def _row_time(day: Column, view: FeatureView) -> Column:
    stamp = day.cast("timestamp_ntz")
    if view.available_after:
        stamp = stamp + F.lit(view.available_after)
    return stamp


def _years_asked_for(table: DataFrame, times: DataFrame, span: int) -> DataFrame:
    """The part of a table laid out by year that holds the ``span`` days before any of the times."""
    if YEAR_COLUMN not in table.columns:
        return table
    first, last = times.agg(F.year(F.date_sub(F.min("at"), span)), F.year(F.max("at"))).first()
    return table.filter(F.lit(False) if first is None else F.col(YEAR_COLUMN).between(first, last))


def historical_features(
    requests: DataFrame,
    view: FeatureView,
    table: DataFrame,
    row_key: str,
    timestamp_col: str = "event_timestamp",
    features: Sequence[str] | None = None,
    full_names: bool = True,
) -> DataFrame:
    """As-of join: each request gets its entity's newest row timed within [ts - ttl, ts].

    Every request row survives (``row_key`` must identify request rows), with
    NULL features when nothing matches or the key or time is NULL. The matched
    row is taken whole, so a NULL feature is never filled from an older row.

    Feature rows are daily, so only the days from ts - ttl to ts can match: each
    request expands to at most ceil(ttl / 1 day) + 1 candidate days, joined to the
    table on (entity, day) as an equi-join, and the newest hit per request wins
    (a struct max, combined map-side). The candidates are hashed and the feature
    rows stream past them: no range join, and no sort of the feature table;
    skewed keys are split by adaptive execution. Of a table laid out by
    year, only the years that the requests can match are read.
    """
    feats = list(features or view.features)
    names = [f"{view.name}__{f}" if full_names else f for f in feats]
    ts = F.col(timestamp_col)
    lead = view.available_after
    anchor = ts - F.lit(lead) if lead else ts
    span = math.ceil(view.ttl / dt.timedelta(days=1))
    table = _years_asked_for(table, requests.select(anchor.alias("at")), span)
    req_cols = requests.columns
    cands = requests.select(*req_cols, F.explode(F.sequence(F.lit(0), F.lit(span))).alias("_back"))
    cands = cands.withColumn("_day", F.date_sub(F.to_date(anchor), F.col("_back")))
    lower = ts - F.lit(view.ttl)
    cands = cands.filter((F.col("_back") == 0) | (_row_time(F.col("_day"), view) >= lower))
    rows = table.select(
        F.col(view.entity).alias("_entity"),
        F.col(view.date_col).alias("_row_day"),
        F.struct(*[F.col(f) for f in feats]).alias("_f"),
    )
    hit_time = _row_time(F.col("_row_day"), view)
    joined = cands.hint("shuffle_hash").join(
        rows, (F.col(view.entity) == F.col("_entity")) & (F.col("_day") == F.col("_row_day")), "left"
    )
    in_window = F.col("_entity").isNotNull() & (hit_time <= ts) & (hit_time >= lower)
    joined = joined.select(
        *req_cols,
        F.when(in_window, F.col("_row_day")).alias("_hit_day"),
        F.when(in_window, F.col("_f")).alias("_f"),
    )
    best = joined.groupBy(row_key).agg(
        F.max(F.struct(F.col("_hit_day"), F.struct(*[F.col(c) for c in req_cols]).alias("_r"), F.col("_f"))).alias("_b")
    )
    return best.select(
        *[F.col(f"_b._r.{c}").alias(c) for c in req_cols],
        *[F.col(f"_b._f.{f}").alias(n) for f, n in zip(feats, names)],
    )


def latest_rows(table: DataFrame, view: FeatureView, features: Sequence[str] | None = None) -> DataFrame:
    """The newest row of every entity (a struct max per entity, combined map-side)."""
    feats = list(features or view.features)
    best = table.groupBy(view.entity).agg(F.max(F.struct(F.col(view.date_col), *[F.col(f) for f in feats])).alias("_b"))
    return best.select(view.entity, *[F.col(f"_b.{c}").alias(c) for c in [view.date_col, *feats]])


def lookup_latest(
    keys: DataFrame, view: FeatureView, snapshot: DataFrame, features: Sequence[str], full_names: bool = True
) -> DataFrame:
    """Current features for a set of entity keys; unknown keys get NULLs.

    ``keys`` holds the entity column; NULL and repeated keys are dropped first.
    ``snapshot`` holds one row per entity (see latest_rows).
    """
    wanted = keys.select(view.entity).filter(F.col(view.entity).isNotNull()).distinct()
    cols = [F.col(f).alias(f"{view.name}__{f}" if full_names else f) for f in features]
    return wanted.join(snapshot.select(view.entity, *features), view.entity, "left").select(view.entity, *cols)


def rows_timed_between(table: DataFrame, view: FeatureView, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Rows timed in (start, end]. Without a delay this is a plain date range, pushed into the scan."""
    # A table laid out by year reads only the years in range.
    table = with_year_filter(table, (start - view.available_after).date(), (end - view.available_after).date())
    if not view.available_after:
        # D 00:00 > start  <=>  D > date(start);  D 00:00 <= end  <=>  D <= date(end)
        day = F.col(view.date_col)
        return table.filter((day > F.lit(start.date())) & (day <= F.lit(end.date())))
    t = _row_time(F.col(view.date_col), view)
    return table.filter((t > ntz(start)) & (t <= ntz(end)))


def materialize_run(
    table: DataFrame, view: FeatureView, snapshot: DataFrame | None, start: dt.datetime, end: dt.datetime
) -> DataFrame:
    """One incremental run: fold each entity's newest row timed in (start, end] into the snapshot.

    A stored row that is newer than the run's row stays; so runs can be applied
    in any grouping and give the same snapshot as one run over the whole range.
    """
    fresh = latest_rows(rows_timed_between(table, view, start, end), view)
    if snapshot is None:
        return fresh
    both = snapshot.select(*fresh.columns).unionByName(fresh)
    return latest_rows(both, view)


def training_set_summary(training: DataFrame, feature_cols: Sequence[str], rsi_col: str) -> DataFrame:
    """Row count, RSI range and the number of NULL feature cells of a training set."""
    nulls = sum((F.col(c).isNull().cast("bigint") for c in feature_cols), F.lit(0).cast("bigint"))
    return training.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(rsi_col).alias("rsi_min"),
        F.max(rsi_col).alias("rsi_max"),
        F.coalesce(F.sum(nulls), F.lit(0)).cast("bigint").alias("null_cells"),
    )
