"""Scans of the raw tables and landed feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwell.sources.schemas import DECLARED_COLUMNS, TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one table of ``tables_dir`` with its declared schema when it has one."""
    reader = spark.read.format(fmt)
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(table_path(tables_dir, name))


def read_raw(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read a raw table at an explicit path with the declared schema of ``name``."""
    return spark.read.format(fmt).schema(TABLE_SCHEMAS[name]).load(path)


def raw_source_report(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Row count, declared column count and missing declared columns per raw source.

    ``tables`` maps each raw source name to the table as found (not forced into
    the declared schema, so a missing column stays visible). Columns match without
    regard to case; ``missing`` lists absent declared columns in declared order.
    """
    parts = []
    for source, declared in DECLARED_COLUMNS.items():
        df = tables[source]
        present = {c.lower() for c in df.columns}
        missing = ",".join(c for c in declared if c.lower() not in present)
        parts.append(
            df.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(source).alias("source"),
                F.col("rows"),
                F.lit(len(declared)).cast("int").alias("declared"),
                F.lit(missing).alias("missing"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
