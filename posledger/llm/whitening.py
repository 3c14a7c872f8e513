"""Whitening of embeddings: uncorrelated components of unit variance, strongest first.

The covariance is computed in Spark from exact integer sums. Its eigenvectors are first found in single
precision, then corrected in extended precision by the iteration of Ogita and Aishima, which needs only
matrix products and doubles the correct digits each time. Eigenvalues too close for that to tell apart
are separated by solving the small problem of their own subspace, shifted so that their
differences count in full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posledger.llm.common import stored
from posledger.sources.tables import read_table

SCALE, COMPONENTS = 256, 4
#: Scaled entries from this size on aren't whole numbers that a double holds exactly.
TOO_LARGE = 2.0 ** 52
#: Components with less than this share of the variance are rounding errors.
LEAST_SHARE = 1e-14
MAX_ROUNDS = 12


def refine(matrix: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix, from approximate
    ``vectors``, both in the precision of ``matrix``."""
    size = len(matrix)
    one, exact = np.eye(size, dtype=matrix.dtype), np.finfo(matrix.dtype).eps
    norm = np.abs(matrix).sum(0).max()
    vectors = vectors.astype(matrix.dtype)
    for _ in range(MAX_ROUNDS):
        overlap = one - vectors.T @ vectors
        seen = vectors.T @ matrix @ vectors
        values = np.diag(seen) / (1 - np.diag(overlap))
        error = 2 * (np.sqrt(((seen - np.diag(values)) ** 2).sum()) + norm * np.sqrt((overlap ** 2).sum()))
        apart = values[None, :] - values[:, None]
        told = np.abs(apart) > error
        correction = np.where(told, (seen + values[None, :] * overlap) / np.where(told, apart, 1), overlap / 2)
        vectors = vectors + vectors @ correction
        for own in _clusters(values, error):
            vectors[:, own] = vectors[:, own] @ _separated(matrix, vectors[:, own])
        if np.abs(correction).max() < 4 * size * exact and error <= 64 * size * norm * exact:
            break
    values = (vectors * (matrix @ vectors)).sum(0) / (vectors ** 2).sum(0)
    order = np.argsort(-values, kind="stable")
    vectors = vectors[:, order] / np.sqrt((vectors[:, order] ** 2).sum(0))
    largest = np.take_along_axis(vectors, np.abs(vectors).argmax(0)[None], 0)
    return values[order], vectors * np.where(largest < 0, -1, 1)


def _clusters(values: np.ndarray, error: float) -> list[np.ndarray]:
    """The groups of two or more eigenvalues whose neighbours are no farther apart than ``error``."""
    order = np.argsort(values, kind="stable")
    groups = np.split(order, np.flatnonzero(np.diff(values[order]) > error) + 1)
    return [g for g in groups if len(g) > 1]


def _separated(matrix: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The rotation of ``basis`` that makes ``matrix`` diagonal on the subspace it spans."""
    inner = basis.T @ matrix @ basis
    middle = np.trace(inner) / len(inner)
    shifted = inner - middle * (basis.T @ basis)
    return np.linalg.eigh(((shifted + shifted.T) / 2).astype(np.float64))[1].astype(matrix.dtype)


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and eigenvectors of a covariance matrix in double precision."""
    scale = np.abs(matrix).max(initial=0)
    if not scale > 0:
        return np.zeros(len(matrix)), np.eye(len(matrix))
    rough = np.linalg.eigh((matrix / scale).astype(np.float32))[1]
    values, vectors = refine(matrix / scale, rough)
    return (values * scale).astype(np.float64), vectors.astype(np.float64)


def _summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray]) -> list[int]:
    """The exact sums over all vectors of the whole numbers that ``part`` gives for a block of them."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                values = part(_matrix(batch.column("x")))
                total = values if total is None else total + values
        if total is not None:
            sums = pa.array([int(v) for v in total.ravel()], pa.decimal128(38, 0))
            yield pa.record_batch([pa.array(np.arange(total.size)), sums], ["place", "value"])

    rows = vectors.select("x").mapInArrow(add, "place long, value decimal(38,0)").groupBy("place").agg(F.sum("value").alias("value"))
    return [int(r.value) for r in rows.orderBy("place").collect()]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _sums(rows: np.ndarray) -> np.ndarray:
    """The sum of each column and the number of rows."""
    safe = np.abs(rows).max() < (1 << 62) // len(rows)
    return np.array([*rows.sum(0, dtype=np.int64 if safe else object).tolist(), len(rows)], object)


def _products(rows: np.ndarray) -> np.ndarray:
    """``rows.T @ rows`` for whole numbers, exact as long as extended precision holds the sums."""
    step = int(max(1, 2 ** 53 // max(1.0, float(np.abs(rows).max(initial=0)) ** 2)))
    total = np.zeros((rows.shape[1],) * 2, np.longdouble)
    for at in range(0, len(rows), step):
        block = rows[at:at + step].astype(np.float64)
        total += block.T @ block
    return total


def whiten(vectors: DataFrame, components: int = COMPONENTS, scale: int = SCALE, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """Every vector's first ``components`` whitened values.

    Entries are scaled by ``scale`` and rounded down to whole numbers x; mean and covariance are
    those of the ``n`` distinct x. Returns a row per vector and component, with ``deviation`` (the
    squared distance of n x from the sum of all, exact; null if it passes 64 bits), ``whitened``,
    ``explained`` (the component's share of the variance) and ``identity_error``, the largest
    difference between the covariance of the whitened values and the identity.

    Vectors that are null, empty, of another length than most (of ties, the longest), or that hold
    null, non-finite or huge (2**52 after scaling) entries take no part. Repeated rows and rows without an id
    get values of their own. Components without variance are left out, so equal vectors give no
    rows. Other columns are ignored.
    """
    values = F.col(vector_col).cast("array<double>")
    sound = ~F.exists(values, lambda v: F.coalesce(F.isnan(v) | (F.abs(v * scale) >= TOO_LARGE), F.lit(True)))
    whole = F.transform(values, lambda v: F.floor(v * scale).cast("long"))
    usable = vectors.where(F.col(vector_col).isNotNull() & (F.size(vector_col) > 0) & sound).select(F.col(id_col).alias("id"), whole.alias("x"))
    kind = vectors.schema[id_col].dataType.simpleString()
    schema = (f"`{id_col}` {kind}, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    common = usable.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    if common is None:
        return vectors.sparkSession.createDataFrame([], schema)
    dims = common.dims
    usable = usable.where(F.size("x") == dims)
    fitted = stored(usable.select("x").distinct(), "distinct-vectors")

    *sums, n = _summed(fitted, _sums)
    centre = np.array([s // n for s in sums], np.int64)
    rest = np.array([s % n for s in sums], object)  # what the whole centre leaves of n times the mean
    squares = np.array(_summed(fitted, lambda x: _products(x - centre)), object).reshape(dims, dims)
    covariance = _ratio(n * squares - np.outer(rest, rest), n * n)
    variances, axes = eigenvectors(covariance)
    kept = min(components, int((variances > LEAST_SHARE * variances.sum()).sum()))
    if not kept:
        return vectors.sparkSession.createDataFrame([], schema)
    mean_rest, whitening = _ratio(rest, n).astype(np.float64), axes[:, :kept] / np.sqrt(variances[:kept])

    def projected(x: np.ndarray) -> np.ndarray:
        return (x - centre - mean_rest) @ whitening

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((kept, kept))
        for batch in batches:
            if batch.num_rows:
                own = projected(_matrix(batch.column("x")))
                total += own.T @ own
        yield pa.record_batch([pa.array(np.arange(kept * kept)), pa.array(total.ravel())], ["place", "value"])

    found = fitted.mapInArrow(spread, "place long, value double").groupBy("place").agg(F.sum("value").alias("value"))
    found = np.array([r.value for r in found.orderBy("place").collect()]).reshape(kept, kept) / n
    identity_error = float(np.abs(found - np.eye(kept)).max())
    explained = variances[:kept] / variances.sum()

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x")) if batch.num_rows else np.zeros((0, dims), np.int64)
            rows, repeat = len(x), np.repeat(np.arange(len(x)), kept)
            yield pa.record_batch([
                batch.column("id").take(pa.array(repeat)), pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), rows)),
                pa.array(np.full(rows * kept, n)), pa.array(_deviations(x - centre, rest, n), pa.int64()).take(pa.array(repeat)),
                pa.array(projected(x).ravel()), pa.array(np.tile(explained, rows)), pa.array(np.full(rows * kept, identity_error))],
                [id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return usable.mapInArrow(transform, schema)


def _ratio(numbers: np.ndarray, by: int) -> np.ndarray:
    """Whole numbers of any size divided by ``by``, in extended precision."""
    whole, rest = numbers // by, numbers % by
    return whole.astype(np.longdouble) + rest.astype(np.longdouble) / np.longdouble(by)


def _deviations(centred: np.ndarray, rest: np.ndarray, n: int) -> list[int | None]:
    """The sum of (n x - S)^2 for each row, from x less the whole centre and what that leaves of S."""
    if (n * (int(np.abs(centred).max(initial=0)) + 1)) ** 2 * centred.shape[1] < 1 << 63:
        return ((centred * n - rest.astype(np.int64)) ** 2).sum(1).tolist()
    exact = ((centred.astype(object) * n - rest) ** 2).sum(1)
    return [v if v < 1 << 63 else None for v in exact]


def run_whitening(spark: SparkSession, base: str) -> DataFrame:
    return whiten(read_table(spark, base, "embeddings"))
