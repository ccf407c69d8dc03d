"""Ingestion jobs: landed feeds merged into the raw tables, each version written anew.

Every job reads the landed files with their declared schema, merges them with a
set-based upsert and writes the merged table to a new location, so a reader of
the previous version is never disturbed. Replaying the same landed data gives
the same table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tickwell.session import sized_tasks
from tickwell.sources import feeds, upsert
from tickwell.sources.schemas import ECONOMIC_INDICATORS
from tickwell.sources.sinks import write_new_table


def ingest_price_feed(feed: DataFrame, target: DataFrame, out_path: str) -> DataFrame:
    """Merge every landed bar into the raw price table; write and return the merged table."""
    merged = upsert.upsert_prices(target, feeds.normalize_price_feed(feed))
    with sized_tasks(feed.sparkSession, feed.count() + target.count()):
        return write_new_table(merged, out_path)


def ingest_company_payloads(payloads: DataFrame, target: DataFrame, out_path: str, parsed_path: str) -> DataFrame:
    """Merge usable company responses into the raw company table; the others stay in quarantine.

    The bodies are parsed once and written to ``parsed_path`` by status. The merge reads only
    the usable ones there; the rest is the quarantine (see upsert.company_quarantine).
    """
    parsed = feeds.parse_company_payloads(payloads)
    parsed.write.mode("errorifexists").partitionBy("status").parquet(parsed_path)
    parsed = payloads.sparkSession.read.schema(parsed.schema).parquet(parsed_path)
    return write_new_table(upsert.upsert_companies(target, upsert.company_batch(parsed)), out_path)


def load_or_create_macro(spark: SparkSession, path: str | None) -> DataFrame:
    """The raw macro table at ``path``, or an empty one when it does not exist yet."""
    if path is None:
        return upsert.empty_macro_table(spark)
    try:
        return spark.read.schema(ECONOMIC_INDICATORS).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return upsert.empty_macro_table(spark)


def ingest_macro_payloads(payloads: DataFrame, target: DataFrame, out_path: str, now: dt.datetime) -> DataFrame:
    """Merge macro observations into the raw macro table (values only for known keys)."""
    merged = upsert.upsert_macro(target, upsert.macro_batch(payloads), now)
    return write_new_table(merged, out_path)
