"""Whitening of whole-number vectors, with covariances from sums of squares alone.

The covariance of two dimensions follows from three variances (polarisation):
2 cov(a, b) = var(a + b) - var(a) - var(b).  So one pass adds up the squares
of every centred dimension and of every sum of two dimensions, in whole
numbers and therefore exactly, however the rows are spread over tasks.  The
matrix of covariances has the size of the vectors squared, whatever the number
of rows; its eigenvectors are found in one place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from hypemeter.llm.words import lists_of
from hypemeter.plans.scratch import stored

COMPONENTS = 16
ROWS_PER_STEP = 4_096
LONG = 2**63


class Whitening(NamedTuple):
    """``n`` distinct vectors with ``sums`` per dimension; the columns of ``directions`` are unit
    eigenvectors, ``variances`` their eigenvalues (0 where the vectors do not spread) and
    ``explained`` their share of the whole variance.  ``identity_error`` is the largest
    difference between the whitened vectors' covariance, measured over them, and the identity."""

    n: int
    sums: list[int]
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def _matrices(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[np.ndarray]:
    for batch in batches:
        for i in range(0, batch.num_rows, ROWS_PER_STEP):
            column = batch.slice(i, ROWS_PER_STEP).column("vector")
            yield column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _totals(vectors: DataFrame, width: int, summands: Callable[[np.ndarray], np.ndarray], kind: str) -> list:
    """The sums over all ``vectors`` of what ``summands`` gives for a matrix of some of them."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((summands(m).astype(object if kind != "double" else float) for m in _matrices(batches, width)), 0)
        if not isinstance(total, int):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(total))), pa.array([str(x) for x in total])], names=["place", "part"]
            )

    parts = vectors.select("vector").mapInArrow(add, "place long, part string")
    sums = parts.groupBy("place").agg(F.sum(F.col("part").cast(kind)).alias("total")).orderBy("place")
    return [row.total for row in sums.collect()]


def _squares(centred: np.ndarray) -> np.ndarray:
    """Sums of squares of every dimension, then of every sum of two dimensions a < b."""
    if np.abs(centred).max(initial=0) >= 2**24:
        centred = centred.astype(object)  # beyond what 64 bits add up exactly
    width = centred.shape[1]
    pairs = [((centred[:, a, None] + centred[:, a + 1 :]) ** 2).sum(axis=0) for a in range(width)]
    return np.concatenate([(centred**2).sum(axis=0), *pairs])


def covariances(vectors: DataFrame, width: int, n: int, sums: list[int]) -> np.ndarray:
    """The exact covariances (divisor ``n``) of whole-number vectors, rounded once at the end."""
    # whole numbers next to the means; what is missing to the means is put right below
    centre = [(2 * s + n) // (2 * n) for s in sums]
    rest = [s - n * c for s, c in zip(sums, centre, strict=True)]
    middle = np.array(centre, dtype=np.int64)
    squares = [int(x) for x in _totals(vectors, width, lambda m: _squares(m - middle), "decimal(38,0)")]
    # n squared times the variance of each dimension, and of each sum of two
    single = [n * q - r * r for q, r in zip(squares, rest, strict=False)]
    result = np.diag([v / n**2 for v in single])
    place = width
    for a in range(width):
        for b in range(a + 1, width):
            both = n * squares[place] - (rest[a] + rest[b]) ** 2
            result[a, b] = result[b, a] = (both - single[a] - single[b]) / (2 * n**2)
            place += 1
    return result


def _projected(matrix: np.ndarray, model: Whitening) -> np.ndarray:
    """Whitened rows of ``matrix``; components without spread give NaN."""
    offset = np.array([s // model.n for s in model.sums], dtype=np.int64)
    rest = np.array([s % model.n / model.n for s in model.sums])
    scale = np.where(model.variances > 0, np.sqrt(model.variances), np.nan)
    return ((matrix - offset) - rest) @ model.directions / scale


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on each distinct ``vector`` (array of longs without nulls) once.

    All vectors need the same length, that of most distinct ones (the longer
    at a tie); others are left out.  Without any vector the result is None.
    """
    distinct = stored(vectors.where(F.size("vector") > 0).select("vector").distinct(), "distinct-vectors")
    size = F.size("vector").alias("width")
    widths = distinct.groupBy(size).count().orderBy(F.desc("count"), F.desc("width")).first()
    if widths is None:
        return None
    width, n = widths["width"], widths["count"]
    distinct = distinct.where(F.size("vector") == width)
    sums = [int(x) for x in _totals(distinct, width, lambda m: m.sum(axis=0), "decimal(38,0)")]
    matrix = covariances(distinct, width, n, sums)
    variances, directions = np.linalg.eigh(matrix)
    order = np.argsort(-variances, kind="stable")[:components]
    variances, directions = variances[order], directions[:, order]
    largest = np.abs(directions).argmax(axis=0)
    directions = directions * np.sign(directions[largest, np.arange(len(order))])
    whole = np.trace(matrix)
    # what is left of a variance of 0 after rounding
    variances = np.where(variances > whole * width * np.finfo(float).eps, variances, 0.0)
    explained = variances / whole if whole > 0 else np.zeros(len(variances))
    model = Whitening(n, sums, directions, variances, explained, 0.0)
    return model._replace(identity_error=_identity_error(distinct, width, model))


def _identity_error(distinct: DataFrame, width: int, model: Whitening) -> float:
    spread = model.variances > 0
    k = int(spread.sum())
    if not k:
        return 0.0

    def moments(matrix: np.ndarray) -> np.ndarray:
        z = _projected(matrix, model)[:, spread]
        return np.concatenate([z.sum(axis=0), (z.T @ z).ravel()])

    found = np.array(_totals(distinct, width, moments, "double")) / model.n
    means = found[:k]
    return float(np.abs(found[k:].reshape(k, k) - np.outer(means, means) - np.eye(k)).max())


def _deviations(matrix: np.ndarray, model: Whitening) -> pa.Array:
    """Sums of (n x - S)^2 over the dimensions; null where 64 bits cannot hold the sum."""
    sums = np.array(model.sums, dtype=object)
    rough = ((matrix * float(model.n) - sums.astype(float)) ** 2).sum(axis=1)
    if np.abs(matrix).max(initial=0) * float(model.n) < LONG / 4 and rough.max(initial=0) < LONG / 4:
        return pa.array(((matrix * model.n - sums.astype(np.int64)) ** 2).sum(axis=1))
    exact = ((matrix.astype(object) * model.n - sums) ** 2).sum(axis=1)
    return pa.array([int(x) if x < LONG else None for x in exact], pa.int64())


def whiten(vectors: DataFrame, model: Whitening | None) -> DataFrame:
    """``vectors`` with ``whitened``, its leading components, and ``deviation``, the exact sum of
    (n x - S)^2 over the dimensions (null beyond 64 bits).

    Rows whose ``vector`` is null or has another length than the fitted ones
    are left out; repeated rows stay.  A component without spread is null.
    Columns of the same names are replaced, all others kept.
    """
    made = [StructField("deviation", LongType()), StructField("whitened", ArrayType(DoubleType()))]
    kept = vectors.drop("deviation", "whitened")
    schema = StructType([*kept.schema.fields, *made])
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)
    width, components = model.directions.shape

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, ROWS_PER_STEP):
                part = batch.slice(i, ROWS_PER_STEP)
                (matrix,) = _matrices(iter([part]), width)
                flat = pa.array(_projected(matrix, model).ravel(), from_pandas=True)
                lists = lists_of(flat, np.full(part.num_rows, components))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, _deviations(matrix, model), lists], names=schema.names
                )

    return kept.where(F.size("vector") == width).mapInArrow(project, schema)
