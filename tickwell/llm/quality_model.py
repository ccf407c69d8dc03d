"""A quality score from a sparse ensemble of rules.

Shallow trees over text statistics supply candidate rules: every path from a root is a
conjunction of thresholds. A logistic regression with a lasso penalty weighs them and sets
most weights to zero. What is left is compiled into one Spark column expression, so scoring
needs the statistics and no model object.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwell.llm.tables import saved
from tickwell.llm.words import byte_class, find_words, text_slices
from tickwell.sources.raw import table_path

TREES, DEPTH = 12, 3
PENALTY = 0.001
KEEP_FROM = 0.3

# Shares of a text's bytes.
BYTE_SHARES = {
    "symbols": byte_class(*[(ord(c), ord(c)) for c in "#*$%&<>"]),
    "bars": byte_class((ord("|"), ord("|"))),
    "capitals": byte_class((ord("A"), ord("Z"))),
    "digits": byte_class((ord("0"), ord("9"))),
    "exclamations": byte_class((ord("!"), ord("!"))),
    "stops": byte_class((ord("."), ord("."))),
    "white_space": byte_class((9, 13), (32, 32)),
}
NOT_NEWLINE = ~byte_class((10, 10))
STATISTICS = ("n_words", "word_bytes", "repeated_words", "stuttered_words", "repeated_lines", *BYTE_SHARES)


def _repeated(keys: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """Per text, how many keys equal an earlier one of the same text."""
    # The top bits name the text, so that one sort groups keys by text.
    bits = np.uint64(64 - max(1, int(texts).bit_length()))
    tagged = np.sort((owner.astype(np.uint64) << bits) | (keys >> (np.uint64(64) - bits)))
    return np.bincount((tagged[1:][tagged[1:] == tagged[:-1]] >> bits).astype(np.int64), minlength=texts)


def text_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, *STATISTICS) per document, all 0 where a text is NULL or empty."""

    def measure(texts: pa.Array) -> list[np.ndarray]:
        words, lines = find_words(texts), find_words(texts, NOT_NEWLINE)
        n, n_bytes = len(texts), np.diff(words.text_ends, prepend=0)
        counts = words.counts()
        owner = words.owner()
        same = (words.key[1:] == words.key[:-1]) & (owner[1:] == owner[:-1])
        per_word, per_byte = np.maximum(counts, 1), np.maximum(n_bytes, 1)
        sizes = np.bincount(owner, words.end - words.start, n)
        out = [
            counts.astype(float),
            sizes / per_word,
            _repeated(words.key, owner, n) / per_word,
            np.bincount(owner[1:][same], minlength=n) / per_word,
            _repeated(lines.key, lines.owner(), n) / np.maximum(lines.counts(), 1),
        ]
        for members in BYTE_SHARES.values():
            found = np.concatenate([[0], np.cumsum(members[words.data])])
            out.append(np.diff(found[words.text_ends], prepend=0) / per_byte)
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in text_slices(batch.column(1)):
                columns = measure(batch.column(1).slice(start, stop - start))
                ids = batch.column(0).slice(start, stop - start)
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns)], ["doc_id", *STATISTICS])

    schema = "doc_id long, " + ", ".join(f"{name} double" for name in STATISTICS)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


@dataclass(frozen=True)
class Rule:
    """A conjunction of (statistic, is at most, threshold) conditions."""

    conditions: tuple[tuple[str, bool, float], ...]

    def column(self) -> Column:
        out = F.lit(True)
        for name, at_most, threshold in self.conditions:
            out = out & ((F.col(name) <= threshold) if at_most else (F.col(name) > threshold))
        return out


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; the score is the logistic function of the sum of those that hold."""

    intercept: float
    weights: tuple[tuple[Rule, float], ...]

    def score(self) -> Column:
        total = F.lit(self.intercept)
        for rule, weight in self.weights:
            total = total + F.when(rule.column(), F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def tree_rules(description: str) -> list[Rule]:
    """The rules on the paths of a tree, from Spark's printed form of it."""
    rules, path = [], []
    for line in description.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if found:
            depth = len(found[1])
            path = [step for step in path if step[0] < depth]
            path.append((depth, (STATISTICS[int(found[2])], found[3] == "<=", float(found[4]))))
            rules.append(Rule(tuple(step[1] for step in path)))
    return rules


def fit(labelled: DataFrame) -> RuleEnsemble:
    """Learn from rows of STATISTICS and a 0/1 ``label``; rows without a label are ignored.

    Without both labels there is nothing to tell apart, and the score is their share.
    """
    rows = saved(labelled.filter("label is not null").select(*STATISTICS, F.col("label").cast("double")), "labelled")
    good = rows.agg(F.avg("label")).first()[0]
    if good is None or good in (0.0, 1.0):
        return RuleEnsemble(0.0 if good is None else 10.0 * (2 * good - 1), ())
    table = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(rows)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, featureSubsetStrategy="onethird", seed=7).fit(table)
    rules = list(dict.fromkeys(rule for tree in forest.trees for rule in tree_rules(tree.toDebugString)))
    if not rules:
        return RuleEnsemble(float(np.log(good / (1 - good))), ())
    held = array_to_vector(F.array(*[rule.column().cast("double") for rule in rules]))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, standardization=False, maxIter=60)
    model = lasso.fit(rows.select("label", held.alias("features")))
    weights = zip(rules, model.coefficients.toArray().tolist())
    return RuleEnsemble(float(model.intercept), tuple((rule, weight) for rule, weight in weights if weight))


def run_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from four fifths of the labels."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    statistics = saved(text_statistics(docs), "statistics")
    labels = spark.read.parquet(table_path(tables_dir, "labels")).select("doc_id", F.col("quality").alias("label"))
    model = fit(statistics.filter(~held_out).join(labels, "doc_id"))
    scored = statistics.select("doc_id", held_out.alias("held_out"), model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_FROM).cast("int"))
