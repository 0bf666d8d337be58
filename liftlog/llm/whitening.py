"""Whitening of embeddings: leading principal components, scaled to unit variance.

Entries are rounded down to 64ths and moved to positive whole numbers, so counts
and sums are exact.  The covariance is taken over distinct vectors, which keeps
copies from steering the components.  Only sums over dimensions (not over rows)
reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftlog.llm.batches import add_columns
from liftlog.llm.contour_eigen import leading_eigenpairs
from liftlog.llm.storage import set_aside

STEPS = 64
OFFSET = 1_000_000
# Larger entries come from broken vectors and are treated like infinite ones; below it all sums here are exact.
LARGEST = float(1 << 24)


@dataclass(frozen=True)
class Whitening:
    """What whitening needs: number of distinct vectors, their sums per dimension, and the components as columns."""

    n: int
    sums: tuple[int, ...]
    variances: np.ndarray
    directions: np.ndarray
    total_variance: float
    identity_error: float = 0.0


def whole_steps(vector: str) -> Column:
    """Each entry as a whole number of steps; NULL for a vector that is NULL, empty or holds NULL, non-finite or broken entries."""
    sound = F.forall(vector, lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False)))
    return F.when(sound & (F.size(vector) > 0), F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS) + OFFSET))


def _matrix(column) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(vectors: DataFrame, make) -> np.ndarray:
    """The sum of ``make(rows)``, a matrix, over all batches: added up in every task, then row by row in Spark."""

    def run(batches):
        total = None
        for batch in batches:
            if batch.num_rows:
                part = make(_matrix(batch.column("steps")))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(list(total))], ["line", "cells"])

    kind = "bigint" if make is _column_sums else "double"
    cells = vectors.mapInArrow(run, f"line long, cells array<{kind}>").select("line", F.posexplode("cells").alias("place", "cell"))
    exact = F.col("cell").cast("decimal(38,0)") if kind == "bigint" else F.col("cell")
    lines = cells.groupBy("line", "place").agg(F.sum(exact).alias("cell")).groupBy("line").agg(F.array_sort(F.collect_list(F.struct("place", "cell"))).alias("cells"))
    return np.array([[c["cell"] for c in line["cells"]] for line in lines.orderBy("line").collect()], dtype=object)


def _column_sums(steps: np.ndarray) -> np.ndarray:
    return steps.sum(axis=0, dtype=np.int64)[None, :]


def fit_whitening(df: DataFrame, column: str = "embedding", components: int = 16) -> Whitening | None:
    """Principal components of the distinct vectors in ``column``.

    Vectors of another length than the most frequent one (the longer of equals)
    are left out.  None if there is no sound vector.  Components without variance
    do not exist, so equal vectors give none.
    """
    distinct = set_aside(df.select(whole_steps(column).alias("steps")).where(F.col("steps").isNotNull()).distinct(), "vectors")
    lengths = distinct.groupBy(F.size("steps").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if lengths is None:
        return None
    n = lengths["count"]
    vectors = distinct.where(F.size("steps") == lengths["length"])
    sums = [int(s) for s in _summed(vectors, _column_sums)[0]]
    whole, part = np.array([s // n for s in sums]), np.array([s % n / n for s in sums])

    def spread(steps: np.ndarray) -> np.ndarray:
        centred = (steps - whole) - part
        return centred.T @ centred

    covariance = _summed(vectors, spread).astype(float) / n
    variances, directions = leading_eigenpairs(covariance, components)
    model = Whitening(n, tuple(sums), variances, directions, float(np.trace(covariance)))
    if not len(variances):
        return model

    def spread_white(steps: np.ndarray) -> np.ndarray:
        white = _project(steps, model)
        # The last line holds the sums, for the means.
        return np.vstack([white.T @ white, white.sum(axis=0)])

    seen = _summed(vectors, spread_white).astype(float) / n
    error = np.abs(seen[:-1] - np.outer(seen[-1], seen[-1]) - np.eye(len(variances))).max()
    return Whitening(n, tuple(sums), variances, directions, model.total_variance, float(error))


def _project(steps: np.ndarray, model: Whitening) -> np.ndarray:
    whole, part = np.array([s // model.n for s in model.sums]), np.array([s % model.n / model.n for s in model.sums])
    return ((steps - whole) - part) @ (model.directions / np.sqrt(model.variances))


def _deviations(steps: np.ndarray, model: Whitening) -> np.ndarray:
    """Exact ``sum((n * x - S)**2)`` of each row, as Python integers."""
    n = model.n
    away = steps - np.array([s // n for s in model.sums])
    rest = np.array([s % n for s in model.sums], dtype=object)
    if np.abs(away).max(initial=0) < 1 << 20 and n < 1 << 32:
        squares, products = (away * away).sum(axis=1), away @ rest.astype(np.int64)
        return squares.astype(object) * n * n - products.astype(object) * (2 * n) + int((rest * rest).sum())
    return ((away.astype(object) * n - rest) ** 2).sum(axis=1)


def whiten(df: DataFrame, model: Whitening | None, column: str = "embedding") -> DataFrame:
    """Rows of ``df`` with a sound vector, their ``whitened`` coordinates and ``deviation``, n squared times the squared distance from the mean.

    Columns of ``df`` with these two names are replaced, others stay.  ``deviation``
    is NULL where it has over 38 digits.
    """
    length = len(model.sums) if model else -1
    made = "_whole_steps"
    sound = df.withColumn(made, whole_steps(column)).where(F.size(made) == length)

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                steps = _matrix(batch.column(made))
                away = [str(d) if d < 10**38 else None for d in _deviations(steps, model)]
                yield batch, [pa.array(list(_project(steps, model)), pa.list_(pa.float64())), pa.array(away, pa.string())]

    return add_columns(sound, "whitened array<double>, deviation string", run).drop(made).withColumn("deviation", F.col("deviation").cast("decimal(38,0)"))
