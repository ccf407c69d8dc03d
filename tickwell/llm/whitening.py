"""Whitening of embeddings along their leading principal components.

Spark sums the vectors and then the products of their centred entries; only those sums,
whose size depends on the dimension alone, reach the driver. The components are found
there by spectrum slicing, and Spark projects every vector on them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwell.llm.spectrum import leading_eigenpairs
from tickwell.sources.raw import table_path

COMPONENTS = 32
# Entries are rounded down to multiples of 1 / STEPS and moved by OFFSET, which makes sums of them exact.
STEPS, OFFSET = 64, 1_000_000
# Variances below this share of the largest one are rounding and have no component.
NO_VARIANCE = 1e-10

WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


@dataclass(frozen=True)
class Whitening:
    """What was learned from ``n`` vectors: their ``sums`` per dimension and one row of ``axes`` per component."""

    n: int
    sums: np.ndarray
    axes: np.ndarray  # unit vectors over the square root of their variance
    explained: np.ndarray
    identity_error: float = 0.0

    def project(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.sums / self.n) @ self.axes.T


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """(vec_id, vector): the embeddings without a missing, NaN or infinite entry, as whole numbers."""
    entry_is_finite = lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf"))  # NaN is above infinity
    whole = embeddings.filter(F.size("embedding") > 0).filter(F.forall("embedding", entry_is_finite))
    steps = F.transform("embedding", lambda c: F.floor(STEPS * c.cast("double")) + OFFSET)
    return whole.select(F.col("vec_id").cast("long"), steps.alias("vector"))


def _matrix(column: pa.Array) -> np.ndarray:
    """A list column of equal lengths as one row per list."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def vector_sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """The number of vectors and their exact sum per dimension; of vectors of several lengths, the commonest counts."""
    lengths = vectors.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if lengths is None:
        return 0, np.zeros(0, np.int64)
    same = vectors.filter(F.size("vector") == lengths["length"]).select("vector")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(lengths["length"], np.int64)
        for batch in batches:
            total += _matrix(batch.column(0)).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["at", "total"])

    rows = same.mapInArrow(add, "at long, total long").groupBy("at").agg(F.sum("total").alias("total")).orderBy("at").collect()
    return lengths["count"], np.array([row["total"] for row in rows], np.int64)


def covariance(vectors: DataFrame, n: int, centre: np.ndarray, fitted: Whitening | None = None) -> np.ndarray:
    """The covariance of ``n`` vectors, or of their whitened values, with entries centred before they are multiplied.

    With whole-number vectors and centre the sums of products are exact, and so do not depend on
    how the rows are dealt out; the centre's distance from the mean is made good at the end.
    """
    size = len(centre)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((size + 1, size))  # the last row holds the sums
        for batch in batches:
            rows = _matrix(batch.column(0))
            centred = (fitted.project(rows) if fitted else rows) - centre
            products += np.vstack([centred.T @ centred, centred.sum(axis=0)])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(products.size)), pa.array(products.ravel())], ["at", "total"])

    sums = vectors.select("vector").mapInArrow(multiply, "at long, total double").groupBy("at").agg(F.sum("total").alias("total"))
    table = sums.orderBy("at").toArrow()
    products = table["total"].to_numpy().reshape(size + 1, size) / n
    return products[:-1] - np.outer(products[-1], products[-1])


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """The components of (vec_id, vector) rows; there are none without two different vectors."""
    n, sums = vector_sums(vectors)
    if n == 0:
        return Whitening(0, sums, np.zeros((0, 0)), np.zeros(0))
    same = vectors.filter(F.size("vector") == len(sums))
    spread = covariance(same, n, np.round(sums / n))
    variance, axes = leading_eigenpairs(spread, components)
    real = variance > NO_VARIANCE * variance[0]
    fitted = Whitening(n, sums, axes[real] / np.sqrt(variance[real])[:, None], variance[real] / max(np.trace(spread), 1e-300))
    if not real.any():
        return fitted
    after = covariance(same, n, np.zeros(real.sum()), fitted)
    return Whitening(n, sums, fitted.axes, fitted.explained, float(np.abs(after - np.eye(len(after))).max()))


def squared_deviation(vectors: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """The exact sum over dimensions of (n * entry - sum) ** 2; NULL where it exceeds 64 bits."""
    distance = n * vectors - sums
    fits = (distance.astype(float) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
    return pa.array((distance**2).sum(axis=1), mask=~fits)


def whiten(vectors: DataFrame, fitted: Whitening) -> DataFrame:
    """One row per vector and component: the whitened value with the figures of the fit."""
    shared = vectors.sparkSession.sparkContext.broadcast(fitted)
    names = [field.split(" ")[0] for field in WHITENED.split(", ")]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fit, count = shared.value, len(shared.value.axes)
        for batch in batches:
            rows = _matrix(batch.column(1))
            each = pa.array(np.repeat(np.arange(len(rows)), count))
            columns = [
                batch.column(0).take(each),
                pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(rows))),
                pa.array(np.full(len(each), fit.n)),
                squared_deviation(rows, fit.n, fit.sums).take(each),
                pa.array(fit.project(rows).ravel()),
                pa.array(np.tile(fit.explained, len(rows))),
                pa.array(np.full(len(each), fit.identity_error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names)

    same = vectors.filter(F.size("vector") == max(len(fitted.sums), 1))
    return same.filter(F.lit(len(fitted.axes) > 0)).mapInArrow(project, WHITENED)


def whiten_embeddings(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """(vec_id, embedding) rows whitened on their leading components, fitted on all of them.

    Vectors that are NULL, empty or hold a NULL or non-finite entry are left out, as are those
    of another length than most. Repeated rows count as often as they occur. Where the vectors
    span fewer dimensions than ``components``, only as many components are returned: none for an
    empty table or equal vectors.
    """
    vectors = whole_vectors(embeddings)
    return whiten(vectors, fit_whitening(vectors, components))


def run_whitening(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the 32 leading principal components, with unit variance and no correlation."""
    return whiten_embeddings(spark.read.parquet(table_path(tables_dir, "embeddings")))
