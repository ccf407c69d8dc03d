"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir), works on every document that its predecessor
kept, and returns a DataFrame that is written as Parquet before the next stage reads it.
All stages but the last return the columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tickwell.llm.contamination import drop_contaminated
from tickwell.llm.near_duplicates import drop_near_duplicates
from tickwell.llm.packing import pack_documents
from tickwell.llm.pseudonyms import pseudonymize_documents
from tickwell.llm.quality_ledger import keep_passing, learn_insults
from tickwell.llm.tables import saved
from tickwell.sources.raw import table_path


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the current rule policy rejects."""
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    return keep_passing(docs, insults=learn_insults(docs, labels))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold benchmark text."""
    return drop_contaminated(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))


def personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data with pseudonyms."""
    return pseudonymize_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("personal_data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name)
    return docs
