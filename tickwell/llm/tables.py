"""Intermediate tables of the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickwell.session import new_run_dir


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh folder of the shared folder and read it back.

    Later steps then re-read files instead of repeating the work when an executor is lost.
    """
    path = f"{new_run_dir(df.sparkSession, 'llm')}/{label}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
