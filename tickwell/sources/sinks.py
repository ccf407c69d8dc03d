"""Writing tables to shared storage and reading them back.

A written table cuts the lineage of what follows: executors lost later re-read
the files instead of recomputing the whole plan. Writers never overwrite or
delete: a table is replaced by publishing a new version next to the old ones.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Folder, inside a table's folder, of the log naming its published versions.
VERSION_LOG = "_current"
VERSION_LOG_SCHEMA = T.StructType(
    [T.StructField("version_path", T.StringType()), T.StructField("published_at", T.TimestampNTZType())]
)


def replace_table(
    df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None
) -> DataFrame:
    """Publish ``df`` as the new current version of the table at ``path``; return it read back.

    Nothing is overwritten or deleted: the rows go to a new version folder under
    ``path`` and a row naming it is appended to the table's version log, so a
    reader of the previous version is never disturbed and a failed write leaves
    the current version in place. read_current finds the newest version.
    ``partition_by`` names columns to lay the version out by (read back last).
    """
    spark = df.sparkSession
    stamp = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    version = f"{path.rstrip('/')}/v{stamp:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(version)
    entry = spark.createDataFrame([(version, stamp)], VERSION_LOG_SCHEMA)
    entry.write.mode("append").parquet(f"{path.rstrip('/')}/{VERSION_LOG}")
    return spark.read.format(fmt).load(version)


def read_current(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The newest published version of the table at ``path`` (see replace_table)."""
    log = spark.read.schema(VERSION_LOG_SCHEMA).parquet(f"{path.rstrip('/')}/{VERSION_LOG}")
    newest = log.orderBy(F.col("published_at").desc(), F.col("version_path").desc()).limit(1).collect()
    if not newest:
        raise ValueError(f"no published version under {path}")
    return spark.read.format(fmt).load(newest[0]["version_path"])


# One row per publication of a set of tables: where the current version of each lies.
PUBLISHED_LOG = "published_at timestamp_ntz, tables map<string, string>"


def publish_set(spark: SparkSession, location: str, tables: dict[str, str]) -> None:
    """Make written tables (name to folder) the current ones at ``location``, all at once.

    Tables of earlier publications that are not named stay current. One log row names the
    whole set, so readers see either the old tables or the new ones, never a mixture.
    """
    stamp = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    entry = spark.createDataFrame([(stamp, published_set(spark, location) | tables)], PUBLISHED_LOG)
    entry.write.mode("append").parquet(f"{location.rstrip('/')}/{VERSION_LOG}")


def published_set(spark: SparkSession, location: str) -> dict[str, str]:
    """The folders of the tables that are current at ``location``, by name."""
    log = read_log(spark, f"{location.rstrip('/')}/{VERSION_LOG}", PUBLISHED_LOG)
    newest = log.orderBy(F.desc("published_at"), F.desc(F.to_json("tables"))).first()
    return dict(newest["tables"]) if newest else {}


def write_new_table(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` to a location that must not exist yet and read it back."""
    df.write.mode("errorifexists").format(fmt).save(path)
    return df.sparkSession.read.format(fmt).load(path)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` as a session view (a staging model) and return the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def append_stage(df: DataFrame, path: str, batch_id: int, batch_column: str = "batch_id") -> bool:
    """Bulk-append a batch to a stage table, tagged with its batch id; an empty batch writes nothing.

    Returns whether anything was appended. The stage is laid out by the tag, so a merge reads
    only the batches it names, and a stage table that is never emptied stays correct.
    """
    tagged = df.withColumn(batch_column, F.lit(batch_id).cast("bigint"))
    if tagged.isEmpty():
        return False
    tagged.write.mode("append").partitionBy(batch_column).parquet(path)
    return True


def read_log(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """An append-only log table; one that nothing was written to yet is empty."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


# Column by which published daily tables are laid out.
YEAR_COLUMN = "year"


def write_model(df: DataFrame, path: str) -> DataFrame:
    """Write a model to a new location, laid out by year if it has a ``date``, and read it back (``year`` last)."""
    if "date" not in df.columns:
        return write_new_table(df, path)
    df.withColumn(YEAR_COLUMN, F.year("date")).write.mode("errorifexists").partitionBy(YEAR_COLUMN).parquet(path)
    return df.sparkSession.read.parquet(path)


def replace_daily_table(df: DataFrame, path: str, date_col: str = "date") -> DataFrame:
    """Publish a daily table laid out by year of ``date_col``; the read-back carries ``year`` last.

    Date-range readers that also filter on ``year`` read only the partitions in
    range (partition pruning); see with_year_filter.
    """
    return replace_table(df.withColumn(YEAR_COLUMN, F.year(date_col)), path, partition_by=[YEAR_COLUMN])


def with_year_filter(df: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Restrict a table laid out by year to the years from ``first`` to ``last``, when it has the column."""
    if YEAR_COLUMN not in df.columns:
        return df
    return df.filter(F.col(YEAR_COLUMN).between(first.year, last.year))
