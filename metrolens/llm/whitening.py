"""Whitening of embeddings: the leading components of their spread, each scaled to variance one.

Entries are rounded to steps of 1/256 and become whole numbers. Mean and covariance are
taken over the distinct vectors, so that copies carry no weight. Their sums are sums of
whole numbers and come out the same whatever the order of the rows. Only these sums, of a
size set by the vectors' length, reach Spark's driver, which finds the eigenvectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.llm.corpus import read_corpus, written
from metrolens.llm.spectrum import leading_eigenpairs

#: Components that are returned for each vector, at most.
COMPONENTS = 4
#: Steps per unit of an entry.
STEPS = 256


@dataclass(frozen=True)
class Whitening:
    """What was learned from the distinct vectors: their number, sums per dimension, and scaled components as rows."""

    vectors: int
    sums: list[int]
    components: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.vectors for s in self.sums])

    def project(self, x: np.ndarray) -> np.ndarray:
        """Whitened coordinates of whole-number vectors, one row each."""
        return (x - self.mean) @ self.components.T

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Exact squared distance of each vector from the mean, times the squared number of vectors; null beyond 64 bits."""
        largest = self.vectors * int(np.abs(x).max(initial=0)) + max(map(abs, self.sums), default=0)
        if largest**2 * max(x.shape[1], 1) < 2**63:
            return ((self.vectors * x - np.array(self.sums, np.int64)) ** 2).sum(axis=1).tolist()
        exact = ((self.vectors * x.astype(object) - np.array(self.sums, object)) ** 2).sum(axis=1)
        return [int(d) if d < 2**63 else None for d in exact]


def whole_steps(vector: Column) -> Column:
    """The entries as whole numbers of steps, or null if the vector is null, empty or holds a null or non-finite entry."""
    number = lambda entry: entry.cast("double")
    finite = F.forall(vector, lambda e: e.isNotNull() & ~F.isnan(number(e)) & (F.abs(number(e)) < F.lit(float("inf"))))
    return F.when(finite & (F.size(vector) > 0), F.transform(vector, lambda e: F.floor(number(e) * STEPS).cast("long")))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _added(distinct: DataFrame, size: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all vectors of the array that `part` makes of a block of them.

    Every task adds up its own; Spark adds the tasks' entries by their place. Whole numbers stay exact up to 2^53.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            total = total + part(_matrix(batch.column("x"), size)).ravel()
        if not np.isscalar(total):
            yield pa.RecordBatch.from_pydict({"place": pa.array(range(len(total)), pa.int32()), "value": pa.array(total, pa.float64())})

    rows = distinct.mapInArrow(add, "place int, value double").groupBy("place").agg(F.sum("value").alias("value")).collect()
    return np.array([r["value"] for r in sorted(rows, key=lambda r: r["place"])])


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learn from the distinct vectors in column `x`, all of one length; None if there are none.

    Directions in which the vectors do not differ have no component.
    """
    distinct = written(vectors.select("x").distinct(), "distinct-vectors")
    first = distinct.first()
    if first is None:
        return None
    size = len(first["x"])
    totals = _added(distinct, size, lambda x: np.append(x.sum(axis=0), len(x)))
    n, sums = int(totals[-1]), [int(s) for s in totals[:-1]]
    # Centred on the nearest whole numbers, the products stay small and whole; what the rounding left is taken off after.
    centre = np.array([round(s / n) for s in sums], np.int64)

    def products(x: np.ndarray) -> np.ndarray:
        centred = (x - centre).astype(float)
        return centred.T @ centred

    left = np.array([(s - n * int(c)) / n for s, c in zip(sums, centre, strict=True)])
    covariance = _added(distinct, size, products).reshape(size, size) / n - np.outer(left, left)
    values, directions = leading_eigenpairs(covariance, components)
    fitted = Whitening(n, sums, directions / np.sqrt(values)[:, None], values / np.trace(covariance) if len(values) else values)
    if not len(values):
        return fitted
    spread = _added(distinct, size, lambda x: (lambda w: w.T @ w)(fitted.project(x))).reshape(len(values), -1) / n
    return Whitening(n, sums, fitted.components, fitted.explained, float(np.abs(spread - np.eye(len(values))).max()))


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row per row of `embeddings` and component: vec_id, component, n, deviation, whitened, explained, identity_error.

    Rows whose `embedding` is null, empty or has a null or non-finite entry are left out, and
    so are those of another length than most (the longer one if equally many). Repeated rows
    and null or repeated ids are kept as they are; further columns are ignored. There are fewer
    components than asked for if the distinct vectors span fewer directions, and no rows for
    an empty table or a single distinct vector.
    """
    spark = embeddings.sparkSession
    rows = embeddings.select(F.col("vec_id").cast("long"), whole_steps(F.col("embedding")).alias("x")).where("x is not null")
    columns = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    lengths = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    fitted = fit_whitening(rows.where(F.size("x") == lengths["size"]), components) if lengths else None
    if fitted is None:
        return spark.createDataFrame([], columns)
    size, found = lengths["size"], len(fitted.components)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x"), size)
            each = np.repeat(np.arange(len(x)), found)
            yield pa.RecordBatch.from_pydict(
                {
                    "vec_id": batch.column("vec_id").take(pa.array(each)),
                    "component": pa.array(np.tile(np.arange(1, found + 1), len(x)), pa.int32()),
                    "n": pa.array(np.full(len(each), fitted.vectors), pa.int64()),
                    "deviation": pa.array(fitted.deviations(x), pa.int64()).take(pa.array(each)),
                    "whitened": pa.array(fitted.project(x).ravel()),
                    "explained": pa.array(np.tile(fitted.explained, len(x))),
                    "identity_error": pa.array(np.full(len(each), fitted.identity_error)),
                }
            )

    return rows.where(F.size("x") == size).mapInArrow(apply, columns)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten the table `embeddings` by its four leading components."""
    return whiten(read_corpus(spark, data_dir, "embeddings"))
