"""Benchmark passages in training texts, found by winnowing.

A passage counts as shared when 13 consecutive words of a benchmark item occur in a
document (or the whole item, if it is shorter). Of each 13-word window only the smallest
hash of its 5-word runs is kept as a fingerprint. Equal windows have equal fingerprints,
so every shared window is found; nearly all other windows are dismissed by looking their
fingerprint up in a fixed-size bitmap of the benchmark's fingerprints. The few hits are
extended to whole windows and joined with the benchmark's windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwell.llm.bitmaps import hash_bitmap, in_bitmap
from tickwell.llm.tables import saved
from tickwell.llm.words import ALPHANUMERIC, FOLD_ASCII, Words, find_words, text_slices, whole_windows, window_keys
from tickwell.sources.raw import table_path

WINDOW = 13
RUN = 5
# The bitmap has this many bits (4 MB) whatever the size of the benchmark; a full one only filters less.
BITMAP_BITS = 1 << 25


def fingerprints(words: Words) -> np.ndarray:
    """The smallest hash of the 5-word runs in each 13-word window."""
    runs = window_keys(words.key, RUN)
    n = len(words.key) - WINDOW + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    two = np.minimum(runs[:-1], runs[1:])
    four = np.minimum(two[:-2], two[2:])
    return np.minimum(np.minimum(four[:n], four[4 : 4 + n]), runs[8 : 8 + n])


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """(item_id, length, key, print) of every window of every item; items without words have none."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in text_slices(batch.column(1)):
                words = find_words(batch.column(1).slice(start, stop - start), ALPHANUMERIC, FOLD_ASCII)
                whole = np.flatnonzero(whole_windows(words, WINDOW))
                item, length = [words.owner()[whole]], [np.full(len(whole), WINDOW)]
                key, mark = [window_keys(words.key, WINDOW)[whole]], [fingerprints(words)[whole]]
                for short in range(1, WINDOW):
                    items = np.flatnonzero(words.counts() == short)
                    own = window_keys(words.key, short)[words.first[items]] if len(items) else np.zeros(0, np.uint64)
                    item.append(items)
                    length.append(np.full(len(items), short))
                    key.append(own)
                    mark.append(own)
                ids = batch.column(0).slice(start, stop - start).take(pa.array(np.concatenate(item)))
                columns = [np.concatenate(length).astype(np.int32), np.concatenate(key).view(np.int64), np.concatenate(mark).view(np.int64)]
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns)], ["item_id", "length", "key", "print"])

    columns = benchmark.select(benchmark["item_id"].cast("string"), benchmark["text"])
    return columns.mapInArrow(windows, "item_id string, length int, key long, print long").distinct()


def candidate_windows(docs: DataFrame, bitmap: np.ndarray, short_lengths: list[int]) -> DataFrame:
    """(row, doc_id, n_words, windows) per document: its windows whose fingerprint the bitmap holds."""
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in text_slices(batch.column(1)):
                words = find_words(batch.column(1).slice(start, stop - start), ALPHANUMERIC, FOLD_ASCII)
                found = []
                for length in (*short_lengths, WINDOW):
                    marks = fingerprints(words) if length == WINDOW else window_keys(words.key, length)
                    at = np.flatnonzero(in_bitmap(shared.value, marks))
                    at = at[whole_windows(words, length)[at]]
                    keys = window_keys(words.key, length)[at] if len(at) else np.zeros(0, np.uint64)
                    found.append((at, np.full(len(at), length), keys))
                at, length, key = map(np.concatenate, zip(*found))
                owner = np.searchsorted(words.first, at, side="right") - 1
                order = np.argsort(owner, kind="stable")
                offsets = np.searchsorted(owner[order], np.arange(stop - start + 1)).astype(np.int32)
                place = (at - words.first[owner])[order]
                parts = [place.astype(np.int32), length[order].astype(np.int32), key[order].view(np.int64)]
                spans = pa.StructArray.from_arrays(list(map(pa.array, parts)), ["start", "length", "key"])
                columns = [batch.column(0).slice(start, stop - start), pa.array(words.counts()), pa.ListArray.from_arrays(offsets, spans)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "windows"])

    schema = "doc_id long, n_words long, windows array<struct<start:int,length:int,key:long>>"
    found = docs.select(docs["doc_id"].cast("long"), docs["text"]).mapInArrow(search, schema)
    return found.withColumn("row", F.monotonically_increasing_id())


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: its words, the words inside benchmark windows, and the items those belong to.

    ``contaminated`` marks documents of which at least a twentieth is benchmark text.
    Rows with a repeated or NULL doc_id are judged each for itself; a NULL text has no words.
    """
    windows = saved(benchmark_windows(benchmark), "benchmark_windows")
    lengths = [row["length"] for row in windows.select("length").distinct().collect() if row["length"] < WINDOW]
    texts = saved(candidate_windows(docs, hash_bitmap(windows, "print", BITMAP_BITS), sorted(lengths)), "candidates")
    hits = texts.select("row", F.inline("windows")).join(windows.select("length", "key", "item_id"), ["length", "key"])
    per_text = hits.groupBy("row").agg(
        F.sort_array(F.collect_set(F.struct("start", "length"))).alias("spans"),
        F.sort_array(F.collect_set("item_id")).alias("items"),
    )
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("words")),
        lambda seen, span: F.struct(
            F.greatest(seen["end"], span["start"] + span["length"]).alias("end"),
            (
                seen["words"]
                + F.greatest(F.lit(0), span["start"] + span["length"] - F.greatest(seen["end"], span["start"]))
            ).alias("words"),
        ),
        lambda seen: seen["words"].cast("long"),
    )
    n_hit = F.coalesce(covered, F.lit(0).cast("long"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    return (
        texts.select("row", "doc_id", "n_words")
        .join(per_text, "row", "left")
        .select("doc_id", "n_words", n_hit.alias("n_hit"), items.alias("items"))
        .withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the contaminated documents; rows without a doc_id stay."""
    flagged = find_contamination(docs, benchmark).filter("contaminated").select("doc_id").distinct()
    return docs.join(flagged, "doc_id", "left_anti").select(docs.columns)


def run_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is benchmark text, with a digest of the items found in it."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    found = find_contamination(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))
    digest = F.sha2(F.concat_ws(",", "items"), 256)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), digest.alias("items_sha256"), "contaminated"
    )
