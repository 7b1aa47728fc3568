"""Embedding whitening: coordinates along the main directions of variation, with equal variance in each.

The rows never meet in one place.  Each task reduces its centred rows to a triangular factor, a block
at a time, and such factors are stacked and reduced again until one is left, with as many rows as a
vector has entries.  From it, a bidiagonal qd solver finds the variances and directions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatemill.llm.singular import right_singular
from estatemill.operators.pages import ship_by_value
from estatemill.sources.tables import stored, table_path

FACTORS_AT_ONCE = 16  # triangular factors that one task stacks
LARGEST_ENTRY = 1 << 52


def quantised(vector: Column, scale: int = 64, offset: int = 1_000_000) -> Column:
    """Entries as whole numbers, ``floor(scale * entry) + offset``; NULL if one is NULL or not finite.

    Entries beyond 2^52 either way are held there, where doubles stop telling whole numbers apart.
    """
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))

    def held(c: Column) -> Column:
        return F.greatest(F.least(c.cast("double") * scale, F.lit(float(LARGEST_ENTRY))), F.lit(-float(LARGEST_ENTRY)))

    return F.when(finite, F.transform(vector, lambda c: F.floor(held(c)) + offset))


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1)


class Centre:
    """Exact mean of the fitted vectors: ``(n * whole + rest) / n`` in every dimension."""

    def __init__(self, n: int, sums: list[int]):
        self.n = n
        self.whole = np.array([s // n for s in sums], np.int64)
        self.rest = np.array([s % n for s in sums], np.int64)

    def less_mean(self, x: np.ndarray) -> np.ndarray:
        return (x - self.whole) - self.rest / self.n

    def deviation(self, x: np.ndarray) -> list[int | None]:
        """Sum over dimensions of ``(n * x - sum)^2``, exact; None where a long can't hold it."""
        apart = x - self.whole
        most = (np.abs(apart).max(initial=0) + 1.0) * self.n
        if most * most * x.shape[1] < 2.0**62:
            return ((apart * self.n - self.rest) ** 2).sum(1).tolist()
        totals = [sum((self.n * int(a) - int(r)) ** 2 for a, r in zip(row, self.rest)) for row in apart]
        return [t if t < 2**63 else None for t in totals]


def _sums(fit: DataFrame) -> tuple[int, list[int]]:
    """Number of vectors and exact sum of every dimension."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = _matrix(batch.column(0))
                # Summed in halves, so that no batch can overflow.
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(x.shape[1]), pa.int32()), pa.array(np.full(x.shape[1], len(x))), pa.array((x >> 32).sum(0)), pa.array((x & 0xFFFFFFFF).sum(0))],
                    names=["i", "n", "high", "low"],
                )

    ship_by_value()
    parts = fit.mapInArrow(run, "i int, n long, high long, low long").groupBy("i")
    rows = parts.agg(*[F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("n", "high", "low")]).orderBy("i").collect()
    return int(rows[0].n) if rows else 0, [(int(r.high) << 32) + int(r.low) for r in rows]


def _triangular(rows: DataFrame, centre: Centre | None = None) -> DataFrame:
    """Per task, the rows of the triangular factor of its rows, reduced a block at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r = None
        for batch in batches:
            if len(batch):
                x = _matrix(batch.column(0))
                x = centre.less_mean(x) if centre else x
                r = np.linalg.qr(x if r is None else np.vstack([r, x]), mode="r")
        if r is not None:
            yield pa.RecordBatch.from_arrays([pa.array(list(r), pa.list_(pa.float64()))], names=["row"])

    ship_by_value()
    return rows.mapInArrow(run, "row array<double>")


def _whole_factor(fit: DataFrame, centre: Centre) -> np.ndarray:
    """Triangular factor of all centred vectors, as a square matrix."""
    d = len(centre.whole)
    factor = stored(_triangular(fit, centre), "triangular-factors")
    while (count := factor.count()) > d:
        tasks = -(-count // (FACTORS_AT_ONCE * d))
        factor = stored(_triangular(factor.repartition(tasks)), "triangular-factors")
    r = np.zeros((d, d))
    r[:count] = [row[0] for row in factor.collect()] if count else 0
    return r


def _identity_error(fit: DataFrame, centre: Centre, weights: np.ndarray) -> float:
    """Largest difference between the covariance of the whitened vectors and the identity matrix."""
    k = weights.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k + 1, k))
        for batch in batches:
            if len(batch):
                w = centre.less_mean(_matrix(batch.column(0))) @ weights
                total += np.vstack([w.T @ w, w.sum(0)])
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], names=["i", "value"])

    ship_by_value()
    sums = fit.mapInArrow(run, "i int, value double").groupBy("i").agg(F.sum("value").alias("value")).orderBy("i")
    total = np.array([r.value for r in sums.collect()]).reshape(k + 1, k) / centre.n
    return float(np.abs(total[:k] - np.outer(total[k], total[k]) - np.eye(k)).max())


def whiten(rows: DataFrame, vec_id: str = "vec_id", vector: str = "vector", components: int = 16) -> DataFrame:
    """Every row's whitened coordinate along each of the main components of whole-number vectors.

    Mean and covariance are those of the distinct vectors, so copies carry no weight.  One row per
    row and component: ``vec_id``, ``component`` from 1 by falling variance, ``n`` distinct vectors,
    ``deviation`` (squared distance from the mean times n squared, exact; NULL beyond the range of a
    long), ``whitened``, ``explained`` (the component's share of all variance) and ``identity_error``
    (how far the covariance of the whitened vectors is from the identity matrix).

    Rows whose vector is NULL are dropped, and so are those whose length isn't the most frequent one
    (of equally frequent ones, the longest).  Directions without variance are no components: fewer
    than two distinct vectors give an empty result.  Repeated rows and null ids stay.
    """
    schema = "vec_id {}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    schema = schema.format(rows.schema[vec_id].dataType.simpleString())
    rows = rows.select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector"))
    lengths = rows.filter("size(vector) > 0").groupBy(F.size("vector").alias("d")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("d")).first()
    if common is None:
        return rows.sparkSession.createDataFrame([], schema)
    rows = rows.filter(F.size("vector") == common.d)

    fit = stored(rows.select("vector").distinct(), "distinct-vectors")
    centre = Centre(*_sums(fit))
    factor = _whole_factor(fit, centre)
    values, directions = right_singular(factor, components)
    if not len(values):
        return rows.sparkSession.createDataFrame([], schema)
    weights = directions * np.sqrt(centre.n / values)
    explained, error = values / (factor**2).sum(), _identity_error(fit, centre, weights)
    k = len(values)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1)) if len(batch) else np.zeros((0, len(centre.whole)), np.int64)
            each = np.repeat(np.arange(len(x)), k)
            columns = [
                batch.column(0).take(pa.array(each)),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(each), centre.n)),
                pa.array(centre.deviation(x), pa.int64()).take(pa.array(each)),
                pa.array((centre.less_mean(x) @ weights).ravel()),
                pa.array(np.tile(explained, len(x))),
                pa.array(np.full(len(each), error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(run, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitened coordinates of every stored embedding."""
    rows = spark.read.parquet(table_path(data_dir, "embeddings"))
    return whiten(rows.select("vec_id", quantised(F.col("embedding")).alias("vector")))
