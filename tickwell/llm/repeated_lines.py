"""Removal of lines that an earlier document already has.

Lines are compared by a key: the line without white space at its ends, A to Z in lower
case. Every document's keys are hashed and exploded with their positions, Spark counts
the distinct documents of each key, and a document loses the lines whose key enough
documents share, unless it is the first of them. The rest is put together by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwell.llm.tables import saved
from tickwell.sources.raw import table_path

SHORTEST_KEY = 10
MIN_DOCUMENTS = 2
# So many of the most frequent keys are looked up in a broadcast table, all others by a shuffle.
FREQUENT_KEYS = 1000

WHITE_SPACE = " \t\n\x0b\f\r"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """The form in which lines are compared. ``lower`` is the fast way where it changes only A to Z."""
    bare = F.btrim(line, F.lit(WHITE_SPACE))
    return F.when(F.octet_length(bare) == F.char_length(bare), F.lower(bare)).otherwise(F.translate(bare, CAPITALS, SMALL))


def text_lines(text: Column) -> Column:
    """The lines of a text; an empty or NULL text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def hashed_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, at, key) for each line long enough to be compared; ``key`` holds 96 hash bits."""
    keys = F.transform(text_lines(F.col("text")), line_key)
    hashes = F.transform(
        keys, lambda key: F.when(F.char_length(key) >= SHORTEST_KEY, F.struct(F.xxhash64(key).alias("high"), F.hash(key).alias("low")))
    )
    lines = docs.filter("doc_id is not null").select("doc_id", F.posexplode(hashes).alias("at", "key"))
    return lines.filter("key is not null").select("doc_id", "at", "key.high", "key.low")


def shared_keys(lines: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """(high, low, first, documents) of the keys that at least ``min_documents`` documents hold."""
    counts = lines.groupBy("high", "low").agg(F.min("doc_id").alias("first"), F.count_distinct("doc_id").alias("documents"))
    return counts.filter(F.col("documents") >= min_documents)


def dropped_lines(lines: DataFrame, shared: DataFrame) -> DataFrame:
    """(doc_id, dropped): the positions of each document's lines that an earlier document holds.

    A key may hold a third of all lines. The most frequent keys, at most FREQUENT_KEYS rows,
    are therefore broadcast, and only lines with other keys are shuffled to theirs.
    """
    ranked = shared.orderBy(F.desc("documents"), "high", "low").limit(FREQUENT_KEYS)
    frequent = F.broadcast(saved(ranked, "frequent_keys").select("high", "low", F.col("first").alias("frequent_first")))
    marked = lines.join(frequent, ["high", "low"], "left")
    rare = marked.filter("frequent_first is null").drop("frequent_first").join(shared.drop("documents"), ["high", "low"])
    found = marked.select("doc_id", "at", F.col("frequent_first").alias("first")).union(rare.select("doc_id", "at", "first"))
    return found.filter("doc_id > first").groupBy("doc_id").agg(F.collect_set("at").alias("dropped"))


def drop_repeated_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """(doc_id, n_lines, n_dropped, kept) per document; ``kept`` is the remaining text.

    Lines whose key has fewer than SHORTEST_KEY characters always stay. A NULL text counts as an
    empty one. Rows without a doc_id have no place in the order: they keep all lines and count in
    no key. Rows that repeat a doc_id count as one document, and each row loses the lines at the
    positions that any of them loses.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    lines = saved(hashed_lines(rows), "hashed_lines")
    dropped = dropped_lines(lines, saved(shared_keys(lines, min_documents), "shared_keys"))
    listed = rows.join(dropped, "doc_id", "left").withColumn("lines", text_lines(F.col("text")))
    n_lines = F.size("lines")
    stays = F.array_except(F.sequence(F.lit(0), n_lines - 1), "dropped")
    rest = F.array_join(F.transform(stays, lambda at: F.get("lines", at)), "\n")
    untouched = F.col("dropped").isNull()
    return listed.select(
        "doc_id",
        n_lines.cast("long").alias("n_lines"),
        F.when(untouched, 0).otherwise(n_lines - F.size(stays)).cast("long").alias("n_dropped"),
        F.when(untouched, F.coalesce("text", F.lit(""))).otherwise(rest).alias("kept"),
    )


def run_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines of every document repeat earlier documents, with a digest of what is left."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


REPEATED_LINES_SQL = """
WITH lines AS (
    SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
           generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS place
    FROM documents
),
keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
),
judged AS (
    SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS repeated FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (WHERE repeated) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (WHERE NOT repeated), '')) AS kept_sha256
FROM judged
GROUP BY doc_id
"""
