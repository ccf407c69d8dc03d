"""Price alerts from landed fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A fetch is what one batch brought for a ticker at one time.
FETCH = ["batch_id", "ticker", "fetched_at"]
ALERT_MOVE = 0.05


def move_alerts(fetched_bars: DataFrame, threshold: float = ALERT_MOVE) -> DataFrame:
    """Closes that are further than ``threshold`` from the close before them in the same fetch.

    ``fetched_bars`` holds one close per fetch and date. A ticker's day is reported once, as
    the earliest fetch that shows the move saw it.
    """
    before = F.lag("close").over(Window.partitionBy(*FETCH).orderBy("date"))
    moves = fetched_bars.withColumn("previous_close", before).withColumn("move", F.col("close") / F.col("previous_close") - 1)
    found = moves.filter(F.abs(F.round("move", 9)) > threshold)
    told = ["close", "previous_close", "move"]
    first = F.min(F.struct("fetched_at", "batch_id", *told)).alias("first")
    return found.groupBy("ticker", "date").agg(first).select(
        "ticker", "date", *[f"first.{name}" for name in told], "first.fetched_at", "first.batch_id"
    )
