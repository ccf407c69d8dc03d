"""Data checks. Each returns a DataFrame of violations; an empty result passes.

A predicate that evaluates to NULL passes unless a check says otherwise. ``by``
is an optional list of grouping columns. Grouped checks are hash aggregates with
a map-side partial step, so a hot group never moves as raw rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwell.functions.times import ntz


def _expr(e: str | Column) -> Column:
    return F.expr(e) if isinstance(e, str) else e


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return df.filter(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values that occur more than once, with their row counts."""
    counts = df.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("value"))
    return counts.agg(F.count(F.lit(1)).alias("n_records")).filter(F.col("n_records") > 1)


def check_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Each non-null value outside ``values`` (exact match) with its row count."""
    bad = df.filter(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
    return bad.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n_records"))


def check_not_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Each distinct value that occurs and is in the deny list ``values``."""
    return df.filter(F.col(column).isin(list(values))).select(F.col(column).alias("value")).distinct()


def check_expression(df: DataFrame, expression: str | Column, column: str | None = None) -> DataFrame:
    """Rows where the expression is false; with ``column`` the expression is a suffix such as '= 1'."""
    cond = F.expr(f"`{column}` {expression}") if column is not None else _expr(expression)
    return df.filter(~cond)


def check_not_empty_string(df: DataFrame, column: str, trim_whitespace: bool = True) -> DataFrame:
    """Rows whose value is '' (after removing spaces at both ends by default)."""
    value = F.trim(F.col(column)) if trim_whitespace else F.col(column)
    return df.filter(value == F.lit(""))


def check_accepted_range(
    df: DataFrame,
    column: str,
    min_value=None,
    max_value=None,
    inclusive: bool = True,
) -> DataFrame:
    """Rows whose value lies beyond either optional bound (NULL passes)."""
    col = F.col(column)
    ok = F.lit(True)
    if min_value is not None:
        ok = ok & ((col >= F.lit(min_value)) if inclusive else (col > F.lit(min_value)))
    if max_value is not None:
        ok = ok & ((col <= F.lit(max_value)) if inclusive else (col < F.lit(max_value)))
    return df.filter(~ok)


def check_not_null_proportion(
    df: DataFrame, column: str, at_least: float, at_most: float = 1.0, by: Sequence[str] = ()
) -> DataFrame:
    """Groups whose share of non-null values lies outside [at_least, at_most]."""
    share = F.try_divide(F.count(column).cast("double"), F.count(F.lit(1)).cast("double"))
    out = df.groupBy(*by).agg(share.alias("not_null_proportion"))
    p = F.col("not_null_proportion")
    return out.filter((p < F.lit(at_least)) | (p > F.lit(at_most)))


def check_at_least_one(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Groups (or the whole table) without a single non-null value."""
    out = df.groupBy(*by).agg(F.count(column).alias("non_null"))
    return out.filter(F.col("non_null") == 0)


def check_not_constant(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Groups whose non-null values are all one value (all-NULL groups pass)."""
    out = df.groupBy(*by).agg(F.count_distinct(column).alias("distinct_values"))
    return out.filter(F.col("distinct_values") == 1)


def check_unique_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Key tuples occurring more than once (NULLs group together), with their counts."""
    out = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
    return out.filter(F.col("n") > 1)


def check_recency(
    df: DataFrame,
    field: str,
    datepart: str,
    interval: int,
    now: dt.datetime,
    ignore_time: bool = False,
    by: Sequence[str] = (),
) -> DataFrame:
    """Groups whose newest ``field`` is before ``now`` minus ``interval`` dateparts.

    ``now`` is an explicit argument so that reruns are reproducible; with
    ``ignore_time`` both sides are compared as dates. An empty table passes.
    """
    threshold = F.timestamp_add(datepart, F.lit(-interval), ntz(now))
    newest = F.max(field)
    if ignore_time:
        threshold, newest = F.to_date(threshold), F.to_date(newest)
    out = df.groupBy(*by).agg(newest.alias("most_recent"))
    return out.filter(F.col("most_recent") < threshold)


def check_relationships(
    df: DataFrame,
    column: str,
    to: DataFrame,
    field: str,
    from_condition: str | Column | None = None,
    to_condition: str | Column | None = None,
) -> DataFrame:
    """Child rows whose non-null key has no parent (after filtering both sides).

    The parent keys are made distinct first (a map-side combined aggregate), so a
    parent table with many rows per key shuffles one row per key and task.
    """
    child = df if from_condition is None else df.filter(_expr(from_condition))
    parent = to if to_condition is None else to.filter(_expr(to_condition))
    keys = parent.select(F.col(field).alias("_parent_key")).filter(F.col("_parent_key").isNotNull()).distinct()
    child = child.filter(F.col(column).isNotNull())
    return child.join(keys, F.col(column) == F.col("_parent_key"), "left_anti")


def neighbor_in_pieces(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    piece: Column | None,
    direction: int,
    prefix: str,
) -> DataFrame:
    """Add ``<prefix><value>``: the value of the next (direction 1) or previous (-1) row of the group.

    Rows are ordered by ``order`` (ascending, total) within ``group``. With
    ``piece`` None this is a plain lead or lag over the group. Otherwise
    ``piece`` must not decrease along the order (for example the month of the
    first order column): the window then runs over (group, piece), so a group
    holding a large share of the rows is spread over many tasks, and the rows at
    the edges of a piece take their neighbour from a small table of one edge row
    per piece. ``_edge`` is true on rows with no neighbour in the group.
    """
    shift = F.lead if direction > 0 else F.lag
    if piece is None:
        w = Window.partitionBy(*group).orderBy(*order)
        out = df.withColumns({f"{prefix}{v}": shift(v).over(w) for v in values})
        return out.withColumn("_edge", shift(F.lit(1)).over(w).isNull())
    x = df.withColumn("_piece", piece)
    w = Window.partitionBy(*group, "_piece").orderBy(*order)
    x = x.withColumns({f"_in_{v}": shift(v).over(w) for v in values})
    x = x.withColumn("_piece_edge", shift(F.lit(1)).over(w).isNull())
    pick = F.min_by if direction > 0 else F.max_by
    edges = x.groupBy(*group, "_piece").agg(
        pick(F.struct(*[F.col(v) for v in values]), F.struct(*[F.col(o) for o in order])).alias("_edge_row")
    )
    across = Window.partitionBy(*group).orderBy("_piece")
    neighbour = shift("_edge_row").over(across)
    edges = edges.select(
        *[F.col(g).alias(f"_g_{g}") for g in group], F.col("_piece").alias("_g_piece"), neighbour.alias("_nb")
    )
    cond = F.col("_piece").eqNullSafe(F.col("_g_piece"))
    for g in group:
        cond = cond & F.col(g).eqNullSafe(F.col(f"_g_{g}"))
    joined = x.join(edges, cond, "left")
    out = joined.withColumns(
        {
            f"{prefix}{v}": F.when(F.col("_piece_edge"), F.col(f"_nb.{v}")).otherwise(F.col(f"_in_{v}"))
            for v in values
        }
    )
    out = out.withColumn("_edge", F.col("_piece_edge") & F.col("_nb").isNull())
    dropped = ["_piece", "_piece_edge", "_nb", "_g_piece", *[f"_g_{g}" for g in group], *[f"_in_{v}" for v in values]]
    return out.drop(*dropped)


def check_exclusive_ranges(
    df: DataFrame,
    lower: str,
    upper: str,
    partition_by: Sequence[str] = (),
    gaps: str = "allowed",
    zero_length: bool = False,
    tie_breakers: Sequence[str] = (),
    piece: Column | None = None,
) -> DataFrame:
    """Ranges that are empty or run into the next range of their partition.

    Needs lower < upper (<= with ``zero_length``) and, against the next range's
    lower bound: upper <= next (gaps 'allowed'), = ('not_allowed') or < ('required').
    The last range is exempt from the second rule; NULL bounds fail. Output adds
    next_lower_bound, lower_ok and upper_ok. ``piece`` splits large partitions
    (see neighbor_in_pieces).
    """
    order = [lower, upper, *tie_breakers]
    out = neighbor_in_pieces(df, list(partition_by), order, [lower], piece, 1, "_next_")
    out = out.withColumnRenamed(f"_next_{lower}", "next_lower_bound")
    lo, hi, nxt = F.col(lower), F.col(upper), F.col("next_lower_bound")
    within = (lo <= hi) if zero_length else (lo < hi)
    against = {"allowed": hi <= nxt, "not_allowed": hi == nxt, "required": hi < nxt}[gaps]
    out = out.withColumns(
        {
            "lower_ok": F.coalesce(within, F.lit(False)),
            "upper_ok": F.when(F.col("_edge"), F.lit(True)).otherwise(F.coalesce(against, F.lit(False))),
        }
    ).drop("_edge")
    return out.filter(~F.col("lower_ok") | ~F.col("upper_ok"))


def check_sequential_values(
    df: DataFrame,
    column: str,
    interval: int = 1,
    datepart: str | None = None,
    by: Sequence[str] = (),
    piece: Column | None = None,
) -> DataFrame:
    """Rows whose value is not the previous row's value plus the step.

    Numeric steps add ``interval``; with ``datepart`` ('day', 'month', ...) the
    step is a calendar interval. The first row of each group is never reported.
    ``piece`` splits large groups (see neighbor_in_pieces).
    """
    prev_name = f"previous_{column}"
    out = neighbor_in_pieces(df, list(by), [column], [column], piece, -1, "_prev_")
    out = out.withColumnRenamed(f"_prev_{column}", prev_name).drop("_edge")
    prev = F.col(prev_name)
    if datepart is None:
        expected = prev + F.lit(interval)
    elif datepart.lower() == "month":
        expected = F.add_months(prev, interval)
    elif datepart.lower() == "day" and dict(df.dtypes)[column] == "date":
        expected = F.date_add(prev, interval)
    else:
        expected = F.timestamp_add(datepart, F.lit(interval), prev)
    return out.filter(prev.isNotNull() & (F.col(column) != expected))


def _group_counts(df: DataFrame, by: Sequence[str], name: str) -> DataFrame:
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias(name))


def _paired_counts(a: DataFrame, b: DataFrame, by: Sequence[str], strict: bool) -> DataFrame:
    """count_a and count_b per group.

    By default only groups found on both sides with equal non-NULL keys are
    paired (a group on one side scores 0). With ``strict`` the keys join
    null-safely and a group missing from one side counts 0 rows there.
    """
    left, right = _group_counts(a, by, "count_a"), _group_counts(b, by, "count_b")
    if not strict:
        return left.join(right, list(by), "inner")
    right = right.select(*[F.col(c).alias(f"_b_{c}") for c in by], "count_b")
    cond = F.lit(True)
    for c in by:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_b_{c}"))
    joined = left.join(right, cond, "full_outer")
    return joined.select(
        *[F.coalesce(F.col(c), F.col(f"_b_{c}")).alias(c) for c in by],
        F.coalesce("count_a", F.lit(0)).alias("count_a"),
        F.coalesce("count_b", F.lit(0)).alias("count_b"),
    )


def check_equal_rowcount(a: DataFrame, b: DataFrame, by: Sequence[str], strict: bool = False) -> DataFrame:
    """Groups whose row counts differ, with the absolute difference.

    By default groups on one side only score 0 and are not reported (see _paired_counts).
    """
    joined = _paired_counts(a, b, by, strict)
    joined = joined.withColumn("difference", F.abs(F.col("count_a") - F.col("count_b")))
    return joined.filter(F.col("difference") > 0)


def check_fewer_rows(a: DataFrame, b: DataFrame, by: Sequence[str], strict: bool = False) -> DataFrame:
    """Groups where ``a`` is not strictly smaller than ``b``.

    excess is count_a - count_b, or 1 when they are equal. By default groups on
    one side only score 0 and are not reported (see _paired_counts).
    """
    joined = _paired_counts(a, b, by, strict)
    diff = F.col("count_a") - F.col("count_b")
    return joined.filter(diff >= 0).withColumn("excess", F.when(diff == 0, F.lit(1)).otherwise(diff).cast("bigint"))


def check_equality(a: DataFrame, b: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The symmetric set difference, each row tagged 'a_minus_b' or 'b_minus_a'; repeats are ignored."""
    cols = list(columns) if columns is not None else a.columns
    both = a.select(*cols, F.lit(1).alias("_side")).unionByName(b.select(*cols, F.lit(2).alias("_side")))
    sides = both.groupBy(*cols).agg(F.bit_or("_side").alias("_sides")).filter("_sides < 3")
    return sides.select(F.when(F.col("_sides") == 1, "a_minus_b").otherwise("b_minus_a").alias("which"), *cols)


def check_cardinality_equality(a: DataFrame, column: str, b: DataFrame, field: str) -> DataFrame:
    """(value, count) pairs found on one side only, tagged with their side."""
    left = a.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    right = b.groupBy(F.col(field).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    only_a = left.subtract(right).select(F.lit("a").alias("side"), "value", "n")
    only_b = right.subtract(left).select(F.lit("b").alias("side"), "value", "n")
    return only_a.unionByName(only_b)


def check_columns_equal(df: DataFrame, actual: str | Column, expected: str | Column) -> DataFrame:
    """Rows where two columns differ; NULL comparisons pass and NaN equals NaN."""
    return df.filter(_expr(actual) != _expr(expected))


def check_price_jumps(bars: DataFrame, max_ratio: float = 10.0) -> DataFrame:
    """Bars whose close is strictly above ``max_ratio`` times the previous bar's close.

    ``bars`` holds one bar per (ticker, date); falls and first bars are not flagged.
    """
    w = Window.partitionBy("ticker").orderBy("date")
    out = bars.withColumn("prev_close", F.lag("close").over(w))
    out = out.withColumn("ratio", F.try_divide(F.col("close"), F.col("prev_close")))
    return out.filter(F.col("ratio") > F.lit(max_ratio)).select("ticker", "date", "close", "prev_close", "ratio")


@dataclass(frozen=True)
class Check:
    """One named check of a report: its violations, or a precomputed failure count."""

    name: str
    violations: DataFrame | None = None
    failures: DataFrame | None = None  # one row, one column 'failures'
    warn_if: int = 0  # failures above this warn
    error_if: int = 0  # failures above this fail


def check(
    name: str,
    fn,
    df: DataFrame,
    *args,
    where: str | Column | None = None,
    warn_if: int = 0,
    error_if: int = 0,
    **kwargs,
) -> Check:
    """A report entry: ``fn(df, *args, **kwargs)`` on ``df`` filtered by ``where`` first."""
    src = df if where is None else df.filter(_expr(where))
    return Check(name, fn(src, *args, **kwargs), warn_if=warn_if, error_if=error_if)


def row_check_counts(df: DataFrame, predicates: dict[str, Column]) -> DataFrame:
    """Failure counts of several row-level checks over one table in a single pass.

    ``predicates`` maps a check name to a condition that is true on a failing row.
    Returns one row per check: test, failures.
    """
    aggs = [F.count_if(F.coalesce(p, F.lit(False))).alias(f"_c{i}") for i, p in enumerate(predicates.values())]
    wide = df.agg(*aggs)
    pairs = ", ".join(f"'{name}', _c{i}" for i, name in enumerate(predicates))
    return wide.select(F.expr(f"stack({len(predicates)}, {pairs}) AS (test, failures)"))


def _status(warn_if: int = 0, error_if: int = 0) -> Column:
    failures = F.col("failures")
    return (
        F.when(failures > F.lit(error_if), F.lit("error"))
        .when(failures > F.lit(warn_if), F.lit("warn"))
        .otherwise(F.lit("pass"))
    )


def quality_report(checks: Sequence[Check], fused: Sequence[DataFrame] = ()) -> DataFrame:
    """One row per check: test, failures, status ('pass', 'warn' or 'error').

    ``fused`` holds (test, failures) tables from row_check_counts, judged with the
    default thresholds; ``checks`` adds the other checks, each counted from its
    violations. By default any violation is an error.
    """
    parts = [f.select("test", F.col("failures").cast("bigint"), _status().alias("status")) for f in fused]
    for check in checks:
        if check.failures is not None:
            counted = check.failures
        else:
            counted = check.violations.agg(F.count(F.lit(1)).alias("failures"))
        parts.append(
            counted.select(
                F.lit(check.name).alias("test"),
                F.col("failures").cast("bigint"),
                _status(check.warn_if, check.error_if).alias("status"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
