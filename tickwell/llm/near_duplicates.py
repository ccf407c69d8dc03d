"""Near-duplicate documents by ProbMinHash.

A document's 5-word shingles, longer ones weighing slightly more, start one Poisson process each.
Every arrival falls on one of the signature's registers, which keeps its earliest arrival;
a shingle stops once its next arrival is later than all registers. Two documents agree in
a register with the weighted Jaccard similarity of their shingles. Documents that agree
in a band of registers are compared exactly, and links of 0.8 or more make the classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tickwell.llm.components import connected_components
from tickwell.llm.tables import saved
from tickwell.llm.words import Words, find_words, mix, text_slices, whole_windows, window_keys
from tickwell.sources.raw import table_path

SHINGLE = 5
SIMILARITY = 0.8
ROUNDING = 1e-6  # so that no whole number is missed by a fraction
# The longest shingle weighs less than this, the shortest more than 1. A pair at the threshold then has a weighted
# similarity of at least 0.8 / (0.8 + 0.2 * 1.25) = 0.76 and shares none of 24 bands of 3 registers once in a million.
HEAVIEST = 1.25
BANDS, BAND_REGISTERS = 24, 3
REGISTERS = BANDS * BAND_REGISTERS


def shingle_weights(size: np.ndarray) -> np.ndarray:
    """Weights between 1 and HEAVIEST that grow with the length, so that no single long word decides a signature."""
    return 1 + (HEAVIEST - 1) * size / (size + 32)


def shingles(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text index and length in bytes, white space left out, of all shingles; a text of fewer than five words is one shingle."""
    whole = np.flatnonzero(whole_windows(words, SHINGLE))
    keys, owner = window_keys(words.key, SHINGLE)[whole], words.owner()[whole]
    written = np.concatenate([[0], np.cumsum(words.end - words.start)])
    size = written[whole + SHINGLE] - written[whole]
    few = np.flatnonzero((words.counts() > 0) & (words.counts() < SHINGLE))
    own = np.array([window_keys(words.key[words.first[i] : words.first[i + 1]], words.counts()[i])[0] for i in few], np.uint64)
    return np.concatenate([keys, own]), np.concatenate([owner, few]), np.concatenate([size, np.full(len(few), 1)])


def signatures(keys: np.ndarray, owner: np.ndarray, weight: np.ndarray, texts: int) -> np.ndarray:
    """A row of REGISTERS shingle hashes per text; texts without shingles have zeros."""
    arrival = np.full(texts * REGISTERS, np.inf)
    holder = np.zeros(texts * REGISTERS, np.uint64)
    clock = np.zeros(len(keys))
    turn = 0
    while len(keys):
        turn += 1
        chance = mix(keys + np.uint64(turn * 0x9E3779B97F4A7C15 % 2**64))
        clock = clock - np.log(((chance >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / weight
        register = ((chance & np.uint64(0x7FF)) * np.uint64(REGISTERS) >> np.uint64(11)).astype(np.int64)
        slot = owner * REGISTERS + register
        np.minimum.at(arrival, slot, clock)
        first = clock == arrival[slot]
        holder[slot[first]] = keys[first]
        latest = arrival.reshape(texts, REGISTERS).max(axis=1)
        going = clock < latest[owner]
        keys, owner, weight, clock = keys[going], owner[going], weight[going], clock[going]
    return holder.reshape(texts, REGISTERS)


def signed_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, digest, bands) per document; bands are NULL where a text has no word."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in text_slices(batch.column(2)):
                words = find_words(batch.column(2).slice(start, stop - start))
                keys, owner, size = shingles(words)
                registers = signatures(keys, owner, shingle_weights(size), stop - start).reshape(-1, BANDS, BAND_REGISTERS)
                band = registers[:, :, 0]
                for i in range(1, BAND_REGISTERS):
                    band = mix(band * np.uint64(5) + registers[:, :, i])
                offsets = pa.array(np.arange(stop - start + 1, dtype=np.int32) * BANDS)
                bands = pa.ListArray.from_arrays(offsets, pa.array(band.ravel().view(np.int64)), mask=pa.array(words.counts() == 0))
                part = batch.slice(start, stop - start)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), bands], ["doc_id", "digest", "bands"])

    rows = docs.select(F.col("doc_id").cast("long"), F.unhex(F.md5("text")).alias("digest"), "text")
    return rows.mapInArrow(sign, "doc_id long, digest binary, bands array<long>")


def shingle_sets(docs: DataFrame) -> DataFrame:
    """(doc_id, shingles): the distinct shingle hashes of each document, cut to 32 bits and sorted."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in text_slices(batch.column(1)):
                keys, owner, _ = shingles(find_words(batch.column(1).slice(start, stop - start)))
                both = np.unique((owner.astype(np.uint64) << np.uint64(32)) | (keys >> np.uint64(32)))
                cuts = np.searchsorted(both >> np.uint64(32), np.arange(stop - start + 1))
                low = both.astype(np.uint32)
                sets = [low[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, stop - start), pa.array(sets, pa.binary())], ["doc_id", "shingles"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(collect, "doc_id long, shingles binary")


@F.pandas_udf(DoubleType())
def jaccard(left: pd.Series, right: pd.Series) -> pd.Series:
    """The Jaccard similarity of two sorted sets of 32-bit hashes."""

    def compare(a: bytes, b: bytes) -> float:
        both = np.sort(np.concatenate([np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)]), kind="stable")
        common = np.count_nonzero(both[1:] == both[:-1])
        return common / max(1, len(both) - common)

    return pd.Series([compare(a, b) for a, b in zip(left, right)], dtype=float)


def similar_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The (a, b) pairs whose documents have a similarity of at least 0.8."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right"))
    compared = pairs.join(left, "a").join(right, "b").select("a", "b", jaccard("left", "right").alias("similarity"))
    return compared.filter(F.col("similarity") >= SIMILARITY).select("a", "b")


def _led(members: DataFrame, order: Column) -> DataFrame:
    """Pairs of each member with the first of its bucket in the given order."""
    leaders = members.groupBy("band", "key").agg(F.min_by("doc_id", order).alias("b"))
    return members.join(leaders, ["band", "key"]).filter("doc_id != b").select(F.col("doc_id").alias("a"), "b")


def _with_classes(rows: DataFrame, column: str, labels: DataFrame, name: str) -> DataFrame:
    """``rows`` with the class of the document in ``column``; one without links is a class of its own."""
    named = labels.select(F.col("node").alias(column), F.col("component").alias("_class"))
    return rows.join(named, column, "left").withColumn(name, F.coalesce("_class", column)).drop("_class")


def shingle_rows(sets: DataFrame) -> DataFrame:
    """(doc_id, class, size, shingle): one row per shingle of each set, with the number of the set's shingles."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in text_slices(batch.column(2)):
                ids, classes, packed = batch.slice(start, stop - start).columns
                parts = [np.frombuffer(part, np.int32) for part in packed.to_pylist()]
                size = np.array([len(part) for part in parts], np.int32)
                row = pa.array(np.repeat(np.arange(len(parts)), size))
                columns = [ids.take(row), classes.take(row), pa.array(size).take(row), pa.array(np.concatenate(parts))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "class", "size", "shingle"])

    return sets.select("doc_id", "class", "shingles").mapInArrow(spread, "doc_id long, class long, size int, shingle int")


def _rare_shingles(rows: DataFrame) -> DataFrame:
    """The shingles by which each set can be found, with ``place``, their rank in the set from the rarest on.

    Two sets of similarity 0.8 or more share a shingle among the rarest fifth (and one) of each: were all of these
    missing in the other set, too few would be left in common. Shingles of one class alone are ranked and then left out.
    """
    spread = rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("sets"), F.min("class").alias("low"), F.max("class").alias("high"))
    held = rows.join(spread.filter("sets > 1"), "shingle")
    own = Window.partitionBy("doc_id")
    lonely = F.col("size") - F.count(F.lit(1)).over(own)  # shingles no other set has come first
    placed = held.withColumn("place", lonely + F.row_number().over(own.orderBy("sets", "shingle")) - 1)
    near_enough = F.col("size") - F.col("place") >= SIMILARITY * F.col("size") - ROUNDING
    return placed.filter(near_enough & (F.col("low") != F.col("high"))).select("shingle", "doc_id", "class", "size", "place")


def _unmerged_pairs(members: DataFrame, labels: DataFrame, sets: DataFrame) -> DataFrame:
    """All (a, b) pairs in different classes that can be similar, among the documents whose bucket holds several classes.

    A bucket may hold thousands of copies of one text that differ too much to be linked. They are therefore not
    paired by bucket but by the rare shingles they share, which are few unless two documents are nearly similar.
    Of each shingle only the documents outside its largest class look for partners.
    """
    classed = _with_classes(members, "doc_id", labels, "class")
    split = classed.groupBy("band", "key").agg(F.min("class").alias("low"), F.max("class").alias("high")).filter("low != high")
    unmerged = classed.join(split, ["band", "key"]).select("doc_id", "class").distinct()
    found = saved(_rare_shingles(saved(shingle_rows(sets.join(unmerged, "doc_id")), "shingle_rows")), "rare_shingles")
    counts = found.groupBy("shingle", "class").agg(F.count(F.lit(1)).alias("n")).groupBy("shingle")
    strays = found.join(counts.agg(F.max_by("class", "n").alias("largest")), "shingle").filter("class != largest").drop("largest")
    others = found.toDF("other_shingle", "other", "other_class", "other_size", "other_place")
    most_common = F.least(F.col("size") - F.col("place"), F.col("other_size") - F.col("other_place"))
    needed = SIMILARITY / (1 + SIMILARITY) * (F.col("size") + F.col("other_size"))
    apart = (F.col("class") != F.col("other_class")) & (most_common >= needed - ROUNDING)
    pairs = strays.join(others, (F.col("shingle") == F.col("other_shingle")) & apart)
    return pairs.select(F.least("doc_id", "other").alias("a"), F.greatest("doc_id", "other").alias("b")).distinct()


def duplicate_classes(docs: DataFrame) -> DataFrame:
    """(doc_id, class_id) per document: near duplicates share the smallest doc_id of their class.

    Equal texts form one class and take part with one representative. A bucket's members are
    compared with its smallest document first, then, where classes still differ, with two members
    drawn anew in each bucket. That merges large groups in few comparisons. Where a bucket still holds
    several classes, all pairs that share a rare shingle are compared last, so that no link is lost. A document without words is a class of its
    own; without a doc_id, its class is NULL.
    """
    signed = saved(signed_documents(docs), "signatures")
    texts = signed.filter("bands is not null and doc_id is not null").groupBy("digest")
    texts = saved(texts.agg(F.min(F.struct("doc_id", "bands")).alias("one")).select("digest", "one.*"), "texts")
    buckets = texts.select("doc_id", F.posexplode("bands").alias("band", "key"))
    full = buckets.groupBy("band", "key").agg(F.count(F.lit(1)).alias("size")).filter("size > 1").drop("size")
    members = saved(buckets.join(full, ["band", "key"]), "members")
    candidates = members.select("doc_id").distinct()
    sets = saved(shingle_sets(docs.join(candidates, "doc_id", "left_semi").dropDuplicates(["doc_id"])), "shingles")

    links = saved(similar_pairs(_led(members, F.col("doc_id")).distinct(), sets), "first_links")
    labels = connected_components(links)
    drawn = [_led(members, F.xxhash64("doc_id", "band", F.lit(i))) for i in (1, 2)]
    more = drawn[0].union(drawn[1]).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    more = _with_classes(_with_classes(more, "a", labels, "class_a"), "b", labels, "class_b")
    found = saved(similar_pairs(more.filter("class_a != class_b").select("a", "b"), sets), "drawn_links")
    if not found.isEmpty():
        links = links.union(found)
        labels = connected_components(links)
    found = saved(similar_pairs(_unmerged_pairs(members, labels, sets), sets), "last_links")
    if not found.isEmpty():
        labels = connected_components(links.union(found))

    classes = texts.join(labels, texts["doc_id"] == labels["node"], "left").select(
        "digest", F.coalesce("component", "doc_id").alias("class_id")
    )
    worded = signed.withColumn("digest", F.when(F.col("bands").isNotNull(), F.col("digest")))
    joined = worded.select("doc_id", "digest").join(classes, "digest", "left")
    return joined.select("doc_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("class_id", "doc_id")).alias("class_id"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each class, the one with the smallest doc_id; rows without a doc_id stay."""
    extra = duplicate_classes(docs).filter("doc_id != class_id").select("doc_id").distinct()
    return docs.join(extra, "doc_id", "left_anti").select(docs.columns)


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return duplicate_classes(spark.read.parquet(table_path(tables_dir, "documents")))
