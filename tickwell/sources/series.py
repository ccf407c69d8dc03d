"""Generated sequences: integer series and calendar spines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_UNITS = {"day", "week", "month", "quarter", "year", "hour", "minute", "second"}


def generate_series(spark: SparkSession, upper_bound: int) -> DataFrame:
    """generated_number = 1 .. upper_bound, inclusive; a bound below 1 is an error."""
    if upper_bound < 1:
        raise ValueError("upper_bound must be at least 1")
    return spark.range(1, upper_bound + 1).select(F.col("id").alias("generated_number"))


def periods_between(datepart: str, start: dt.datetime, end: dt.datetime) -> int:
    """Number of ``datepart`` boundaries from ``start`` to ``end`` (both truncated to the part first)."""
    part = datepart.lower()
    if part == "day":
        return (end.date() - start.date()).days
    if part == "week":
        return ((end.date() - start.date()).days) // 7
    if part in ("month", "quarter", "year"):
        months = (end.year - start.year) * 12 + (end.month - start.month)
        return {"month": months, "quarter": months // 3, "year": end.year - start.year}[part]
    seconds = {"hour": 3600, "minute": 60, "second": 1}[part]
    epoch = dt.datetime(1970, 1, 1)
    return int((end - epoch).total_seconds()) // seconds - int((start - epoch).total_seconds()) // seconds


def date_spine(spark: SparkSession, datepart: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Column ``date_<datepart>``: start plus i periods for i in 0 .. n-1; the end is excluded.

    n is the number of period boundaries between start and end; n <= 0 is an error.
    Built from ``spark.range`` (distributed), not from cross-joined powers of two.
    """
    part = datepart.lower()
    if part not in _UNITS:
        raise ValueError(f"unsupported datepart {datepart!r}")
    n = periods_between(part, start, end)
    if n <= 0:
        raise ValueError("end must be at least one period after start")
    origin: Column = F.lit(start.isoformat(sep=" ")).cast("timestamp_ntz")
    step = F.col("id").cast("int")
    if part == "week":
        value = F.timestamp_add("day", step * 7, origin)
    elif part == "quarter":
        value = F.timestamp_add("month", step * 3, origin)
    else:
        value = F.timestamp_add(part, step, origin)
    return spark.range(n).select(value.alias(f"date_{part}"))
