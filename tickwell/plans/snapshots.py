"""Scheduled materialization of the latest-value feature snapshot.

A store folder holds the rows that each run changed and a run log (one row per
finished run). A run takes each entity's newest feature row timed since the
previous run's end; that row holds from the run's end until a later run changes
the entity again. An entity without a new row is not written again, so the store
grows with the changes, not with entities times runs. The snapshot after any run
is each entity's newest row among the changes up to it.

All runs that are due (ends after the last logged end) are materialized in one
Spark job, and their ends are logged after the data is written. In the nightly
steady state that is one run; after an outage or for a backfill it is many:

1. each feature row in the covered range is mapped to the run whose window
   (previous end, end] holds its time, by an equi-join on its day with a small
   broadcast table that has one row per calendar day of the schedule;
2. each entity's newest row per run is kept (a struct max, combined map-side).

Rows of a run are newer than all rows of the runs before it, so a run never reads
earlier snapshots. Re-running a logged run changes nothing. Changes are laid out by
job attempt, and the log names the attempt that finished, so a job that dies before
logging its runs is simply run again; its partial output is never read.
"""

from __future__ import annotations

import bisect
import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwell.functions.times import ntz
from tickwell.operators.retrieval import FeatureView, latest_rows, rows_timed_between
from tickwell.sources.sinks import read_log, write_new_table

RUN_COLUMN = "run_end"
ATTEMPT_COLUMN = "attempt"
RUN_LOG_SCHEMA = T.StructType(
    [T.StructField(RUN_COLUMN, T.TimestampNTZType()), T.StructField(ATTEMPT_COLUMN, T.StringType())]
)


def weekday_run_ends(first_day: dt.date, last_day: dt.date, at: dt.time = dt.time(21, 0)) -> list[dt.datetime]:
    """Run ends at ``at`` on every Monday-to-Friday from ``first_day`` to ``last_day``."""
    days = (last_day - first_day).days + 1
    stamps = (dt.datetime.combine(first_day + dt.timedelta(days=i), at) for i in range(days))
    return [s for s in stamps if s.weekday() < 5]


class SnapshotStore:
    """Changed rows and run log of a snapshot, under one folder."""

    def __init__(self, spark: SparkSession, root: str, view: FeatureView):
        self.spark = spark
        self.view = view
        self.log_path = f"{root.rstrip('/')}/run_log"
        self.changes_path = f"{root.rstrip('/')}/changes"

    def runs(self) -> DataFrame:
        """End and attempt of every finished run."""
        return read_log(self.spark, self.log_path, RUN_LOG_SCHEMA)

    def last_run(self) -> dt.datetime | None:
        """End of the newest finished run, if any."""
        return self.runs().agg(F.max(RUN_COLUMN)).first()[0]

    def snapshot_at(self, end: dt.datetime) -> DataFrame:
        """The snapshot as it was after the last run that ended by ``end``."""
        finished = self.runs().filter(F.col(RUN_COLUMN) <= ntz(end))
        changes = self.spark.read.parquet(self.changes_path).filter(F.col(RUN_COLUMN) <= ntz(end))
        return latest_rows(changes.join(finished, [RUN_COLUMN, ATTEMPT_COLUMN], "left_semi"), self.view)

    def snapshot(self) -> DataFrame | None:
        last = self.last_run()
        return None if last is None else self.snapshot_at(last)


def _day_to_run(spark: SparkSession, view: FeatureView, start: dt.datetime, ends: list[dt.datetime]) -> DataFrame:
    """One row per calendar day whose row time falls in a due run: the day and the run's end."""
    rows = []
    day = start.date() - dt.timedelta(days=1)
    while day <= ends[-1].date():
        t = dt.datetime.combine(day, dt.time()) + view.available_after
        if start < t <= ends[-1]:
            rows.append((day, ends[bisect.bisect_left(ends, t)]))
        day += dt.timedelta(days=1)
    schema = T.StructType([T.StructField("_day", T.DateType()), T.StructField(RUN_COLUMN, T.TimestampNTZType())])
    return spark.createDataFrame(rows, schema)


def materialize_schedule(
    spark: SparkSession, table: DataFrame, view: FeatureView, store_root: str, ends: list[dt.datetime]
) -> DataFrame | None:
    """Materialize every run of the schedule that is not yet logged; return the snapshot after the last run."""
    store = SnapshotStore(spark, store_root, view)
    last = store.last_run()
    due = sorted(e for e in ends if last is None or e > last)
    if not due:
        return store.snapshot()
    start = last if last is not None else due[0] - view.ttl
    attempt = f"attempt-{uuid.uuid4().hex[:12]}"

    # Calendar days of the schedule: bounded by its span, broadcast.
    days = F.broadcast(_day_to_run(spark, view, start, due))
    rows = rows_timed_between(table, view, start, due[-1])
    rows = rows.join(days, F.col(view.date_col) == F.col("_day"), "inner")
    newest = F.max(F.struct(view.date_col, *view.features)).alias("_row")
    changes = rows.groupBy(view.entity, RUN_COLUMN).agg(newest).select(view.entity, "_row.*", RUN_COLUMN)
    write_new_table(changes, f"{store.changes_path}/{ATTEMPT_COLUMN}={attempt}")
    log = spark.createDataFrame([(e, attempt) for e in due], RUN_LOG_SCHEMA)
    log.write.mode("append").parquet(store.log_path)
    return store.snapshot()
