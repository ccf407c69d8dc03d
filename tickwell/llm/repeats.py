"""Removal of passages that an earlier document already has.

A word goes when it lies in a 13-word window that also starts in a document with a smaller
id. Recompression names the substrings of all documents consistently, and Spark finds the
names that occur in two documents or more. Only windows that hold such a name can repeat.
They are compared exactly: dealt out by hash, each with the documents it starts in.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwell.llm.bitmaps import hash_bitmap, in_bitmap
from tickwell.llm.recompression import recompress, window_names
from tickwell.llm.words import Words, find_words, text_slices, whole_windows, window_keys
from tickwell.sources.raw import table_path

WINDOW = 13
BITMAP_BITS = 1 << 27  # 16 MB
# Windows a task holds before it deals them out.
HELD_WINDOWS = 1 << 21
DOCUMENTS_PER_GROUP = 2000

DEALT = "bucket long, docs binary, starts binary, keys binary"
HITS = "bucket long, docs binary, starts binary"


def _names(words: Words) -> tuple[np.ndarray, np.ndarray]:
    return window_names(recompress(words), len(words.key), WINDOW)


def shared_names(docs: DataFrame) -> DataFrame:
    """Names of windows' symbols that occur in more than one document."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for start, stop in text_slices(batch.column(1)):
                words = find_words(batch.column(1).slice(start, stop - start))
                names, known = _names(words)
                owner = words.owner()[: len(names)]
                known &= whole_windows(words, WINDOW)
                known[1:] &= (names[1:] != names[:-1]) | (owner[1:] != owner[:-1])
                doc = ids[start:stop][owner[known]]
                order = np.lexsort((doc, names[known]))
                found, doc = names[known][order], doc[order]
                first = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]])[: len(found)])
                last = np.append(first[1:], len(found))[: len(first)] - 1
                columns = [found[first].view(np.int64), doc[first], doc[last]]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["name", "low", "high"])

    named = docs.mapInArrow(name, "name long, low long, high long")
    return named.groupBy("name").agg(F.min("low").alias("low"), F.max("high").alias("high")).filter("low < high").select("name")


def _repeats(keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Which (window, document) entries have the same window in a smaller document."""
    order = np.lexsort((docs, keys))
    opens = np.concatenate([[True], keys[order][1:] != keys[order][:-1]])[: len(keys)]
    lowest = docs[order][np.flatnonzero(opens)][np.cumsum(opens) - 1] if len(keys) else docs
    out = np.empty(len(keys), bool)
    out[order] = docs[order] > lowest
    return out


def _dealt(bucket: np.ndarray, docs: np.ndarray, *columns: np.ndarray) -> Iterator[tuple[int, list[bytes]]]:
    """The packed entries of each bucket."""
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[order])) + 1
    for part in np.split(order, cuts) if len(order) else []:
        yield int(bucket[part[0]]), [_steps(docs[part]).tobytes(), *[column[part].tobytes() for column in columns]]


def _steps(docs: np.ndarray) -> np.ndarray:
    """Document ids as differences, which shuffle files compress well."""
    return np.diff(docs, prepend=0)


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """All packed values of a binary column."""
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _documents(column: pa.ChunkedArray) -> np.ndarray:
    """The document ids of a column of packed differences."""
    parts = [np.cumsum(np.frombuffer(part, np.int64)) for part in column.to_pylist()]
    return np.concatenate(parts) if parts else np.zeros(0, np.int64)


def _prime_from(number: int) -> int:
    """The first prime from ``number`` on. Ids with a common factor still spread over so many groups."""
    while any(number % factor == 0 for factor in range(2, int(number**0.5) + 1)):
        number += 1
    return number


def _group_of(docs: np.ndarray, groups: int) -> np.ndarray:
    return docs % groups


def candidate_windows(docs: DataFrame, bitmap: np.ndarray, groups: int) -> DataFrame:
    """Windows that may repeat, dealt out by hash.

    Where a task itself sees a window in several documents, only the smallest one's
    entries go on; the others are settled repeats. So a passage of very many documents
    reaches its bucket once per task, not once per document.
    """
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    def deal(held: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        keys, ids, starts = map(np.concatenate, zip(*held))
        repeats = _repeats(keys, ids)
        open_keys = keys[~repeats]
        bucket = (open_keys % np.uint64(groups)).astype(np.int64)
        rows = [(at, *parts) for at, parts in _dealt(bucket, ids[~repeats], starts[~repeats], open_keys)]
        # Settled repeats carry no keys and go to buckets below zero.
        bucket = -1 - _group_of(ids[repeats], groups)
        rows += [(at, *parts, b"") for at, parts in _dealt(bucket, ids[repeats], starts[repeats])]
        kinds = [pa.int64(), pa.binary(), pa.binary(), pa.binary()]
        names = ["bucket", "docs", "starts", "keys"]
        for i in range(0, len(rows), 256):
            part = zip(*rows[i : i + 256])
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(part, kinds)], names=names)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for start, stop in text_slices(batch.column(1)):
                words = find_words(batch.column(1).slice(start, stop - start))
                names, known = _names(words)
                at = np.flatnonzero(whole_windows(words, WINDOW) & (~known | in_bitmap(shared.value, names)))
                owner = words.owner()[at]
                keys = window_keys(words.key, WINDOW)[at]
                held.append((keys, ids[start:stop][owner], (at - words.first[owner]).astype(np.int32)))
                count += len(at)
                if count >= HELD_WINDOWS:
                    yield from deal(held)
                    held, count = [], 0
        if held:
            yield from deal(held)

    return docs.mapInArrow(search, DEALT)


def repeated_windows(dealt: DataFrame, groups: int) -> DataFrame:
    """Windows that start in a smaller document too, dealt out by document."""

    def resolve(table: pa.Table) -> pa.Table:
        keys, ids, starts = _joined(table["keys"], np.uint64), _documents(table["docs"]), _joined(table["starts"], np.int32)
        again = _repeats(keys, ids) if len(keys) else np.ones(len(ids), bool)
        rows = [(at, *parts) for at, parts in _dealt(_group_of(ids[again], groups), ids[again], starts[again])]
        columns = zip(*rows) if rows else ([], [], [])
        kinds = [pa.int64(), pa.binary(), pa.binary()]
        return pa.table([pa.array(c, kind) for c, kind in zip(columns, kinds)], names=["bucket", "docs", "starts"])

    return dealt.groupBy("bucket").applyInArrow(resolve, HITS)


def _kept_words(texts: pa.Array, ids: np.ndarray, hit_docs: np.ndarray, hit_starts: np.ndarray) -> Iterator[tuple[int, int, bytes]]:
    """Words, removed words and the remaining text of each document."""
    order = np.argsort(hit_docs, kind="stable")
    hit_docs, hit_starts = hit_docs[order], hit_starts[order]
    low, high = np.searchsorted(hit_docs, ids), np.searchsorted(hit_docs, ids, side="right")
    for start, stop in text_slices(texts):
        part = texts.slice(start, stop - start)
        words = find_words(part)
        for i in range(start, stop):
            first, last = words.first[i - start], words.first[i - start + 1]
            edges = np.zeros(last - first + 1, np.int32)
            starts = np.unique(hit_starts[low[i] : high[i]])
            starts = starts[starts + WINDOW <= last - first]  # longer texts may share the doc_id
            np.add.at(edges, starts, 1)
            np.subtract.at(edges, starts + WINDOW, 1)
            kept = np.flatnonzero(np.cumsum(edges[:-1]) == 0) + first
            pieces = words.data[words.start[first] : words.end[last - 1]].tobytes() if last > first else b""
            base = words.start[first] if last > first else 0
            if len(kept) == last - first:
                text = b" ".join(pieces.split())  # bytes split at the same white space
            else:
                text = b" ".join([pieces[a:b] for a, b in zip(words.start[kept] - base, words.end[kept] - base)])
            yield int(last - first), int(last - first - len(kept)), text


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) per document; ``kept`` is the remaining words joined by spaces.

    A NULL text has no words. Rows without a doc_id have no place in the order and keep
    all their words. Rows that repeat a doc_id count as one document: each loses the words at
    the places where any of them repeats an earlier one.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    numbered = rows.filter("doc_id is not null")
    groups = _prime_from(max(200, rows.count() // DOCUMENTS_PER_GROUP))
    bitmap = hash_bitmap(shared_names(numbered), "name", BITMAP_BITS)
    hits = repeated_windows(candidate_windows(numbered, bitmap, groups), groups)

    def rebuild(texts: pa.Table, found: pa.Table) -> pa.Table:
        ids = texts["doc_id"].to_numpy()
        whole = texts["text"].combine_chunks()
        whole = whole if isinstance(whole, pa.Array) else pa.concat_arrays(whole.chunks)
        kept = list(_kept_words(whole, ids, _documents(found["docs"]), _joined(found["starts"], np.int32)))
        n_words, n_removed, text = zip(*kept) if kept else ([], [], [])
        columns = [texts["doc_id"], pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(text, pa.binary()).cast(pa.string())]
        return pa.table(columns, names=["doc_id", "n_words", "n_removed", "kept"])

    schema = "doc_id long, n_words long, n_removed long, kept string"
    placed = numbered.withColumn("bucket", F.pmod("doc_id", F.lit(groups))).groupBy("bucket")
    out = placed.cogroup(hits.groupBy("bucket")).applyInArrow(rebuild, schema)
    words = F.filter(F.split("text", r"[\x20\x09-\x0D]+", -1), lambda word: word != "")
    others = rows.filter("doc_id is null").select(
        "doc_id", F.coalesce(F.size(words), F.lit(0)).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed"), F.array_join(words, " ").alias("kept")
    )
    return out.unionByName(others)


def run_repeat_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document repeat earlier documents, with a digest of what is left."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
