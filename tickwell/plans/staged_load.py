"""Nightly price loads through a stage table, with a log of what every run did.

A run is one calendar day of fetches. A load appends the rows of all runs that are due
to the stage, merges them from there into the price table and logs one row per run.
Loads after an outage, or the first one, cover many runs in the same few Spark jobs: the
earliest run that holds a key is the one that inserts it, so a single aggregate tells
each run's inserted keys from its updated ones without going through the days.

Everything a load writes carries its id, and the log rows, written last, make it count.
A load that dies earlier is simply started again; its leftovers are never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwell.session import sized_tasks
from tickwell.sources.feeds import normalize_price_feed
from tickwell.sources.sinks import append_stage, read_log, write_new_table
from tickwell.sources.upsert import PRICE_KEYS, upsert_prices

RUN_LOG = "run_date date, staged_rows bigint, inserted_keys bigint, updated_keys bigint, load_id bigint"


class PriceLoads:
    """The stage, the price table and the run log under one folder."""

    def __init__(self, spark: SparkSession, location: str, initial: DataFrame) -> None:
        """``initial`` is the price table before the first load."""
        self.spark = spark
        self.location = location.rstrip("/")
        self.initial = initial

    def runs(self) -> DataFrame:
        """One row per finished run (see RUN_LOG)."""
        return read_log(self.spark, f"{self.location}/runs", RUN_LOG)

    def staged(self, load_id: int) -> DataFrame:
        """The rows that a load appended to the stage."""
        return self.spark.read.parquet(f"{self.location}/stage").filter(F.col("load_id") == load_id)

    def prices(self) -> DataFrame:
        """The price table after the last finished run."""
        newest = self.runs().orderBy(F.desc("run_date")).first()
        return self.initial if newest is None else self.spark.read.parquet(self._table(newest["load_id"]))

    def _table(self, load_id: int) -> str:
        return f"{self.location}/stock_prices/{load_id}"

    def load(self, feed: DataFrame) -> DataFrame:
        """Run every day of the landed feed after the last finished one; return the run log.

        Runs go in day order, so rows that land for a finished day later on are not picked up:
        vendors stamp a fetch when it lands. Repeating a load changes nothing.
        """
        rows = normalize_price_feed(feed).withColumn("run_date", F.to_date("fetched_at"))
        finished = self.runs().agg(F.max("run_date")).first()[0]
        due = rows if finished is None else rows.filter(F.col("run_date") > F.lit(finished))
        load_id = uuid.uuid4().int >> 66
        if append_stage(due, f"{self.location}/stage", load_id, "load_id"):
            staged, before = self.staged(load_id), self.prices()
            with sized_tasks(self.spark, staged.count() + before.count()):
                write_new_table(upsert_prices(before, staged), self._table(load_id))
            log = run_counts(staged, before).withColumn("load_id", F.lit(load_id))
            # One file, so that all runs of a load are logged or none is; it has one row per day.
            log.repartition(1).write.mode("append").parquet(f"{self.location}/runs")
        return self.runs()


def run_counts(staged: DataFrame, table: DataFrame) -> DataFrame:
    """Per run_date: its rows, its keys that neither ``table`` nor an earlier run holds, and its other keys.

    Rows whose ticker or date is NULL are staged but have no key.
    """
    touched = staged.groupBy("run_date", *PRICE_KEYS).agg(F.count(F.lit(1)).alias("n"))
    has_key = F.col("ticker").isNotNull() & F.col("date").isNotNull()
    runs = touched.groupBy("run_date").agg(F.sum("n").alias("staged_rows"), F.count_if(has_key).alias("keys"))
    first = touched.filter(has_key).groupBy(*PRICE_KEYS).agg(F.min("run_date").alias("run_date"))
    new = first.join(table.select(*PRICE_KEYS).distinct(), PRICE_KEYS, "left_anti")
    inserted = new.groupBy("run_date").agg(F.count(F.lit(1)).alias("found"))
    keys = F.coalesce("found", F.lit(0))
    return runs.join(inserted, "run_date", "left").select(
        "run_date", "staged_rows", keys.alias("inserted_keys"), (F.col("keys") - keys).alias("updated_keys")
    )
