"""Whiten embeddings: project them on the leading eigenvectors of their covariance, each scaled to variance one.

Spark adds up the moments of the distinct vectors; only numbers per pair of dimensions
reach the driver. There the spectrum is sliced: the signs in the LDLᵀ factorisation of the
covariance less a shift tell how many eigenvalues lie below that shift, so a few rounds of
counting isolate each leading eigenvalue. Rayleigh quotient iteration then finds it with
its eigenvector, converging cubically, and the counts on both sides certify its number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRID = 64
OFFSET = 1_000_000
_LARGEST = float(1 << 40)
_SLICES = 63


def on_grid(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id, x): each vector's entries c as whole numbers floor(64 c) + 1000000.

    Rows whose vector is null or empty, or holds a null, an infinity or NaN, are left out.
    So are vectors of another length than most rows have (of the longer one, if two are as
    frequent). Entries beyond 2^40 count as 2^40.
    """
    entries = F.col(vector_col).cast("array<double>")
    finite = F.forall(entries, lambda c: F.coalesce(F.abs(c) < F.lit(float("inf")), F.lit(False)))
    inside = lambda c: F.greatest(F.least(c, F.lit(_LARGEST)), F.lit(-_LARGEST))
    x = F.transform(entries, lambda c: F.floor(inside(c) * GRID) + OFFSET)
    rows = embeddings.filter(finite & (F.size(entries) > 0)).select(F.col(id_col).alias("id"), x.alias("x"))
    length = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows.filter(F.size("x") == (length["size"] if length else 0))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)


def _products(vectors: DataFrame, size: int, change: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of the outer products of the rows that ``change`` makes of the vectors, added up by Spark."""
    row, column = np.triu_indices(size)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                changed = change(_matrix(batch))
                total += changed.T @ changed
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(row))), pa.array(total[row, column])], ["cell", "value"])

    summed = vectors.select("x").mapInArrow(add, "cell long, value double").groupBy("cell").agg(F.sum("value")).collect()
    out = np.zeros((size, size))
    for cell, value in summed:
        out[row[cell], column[cell]] = out[column[cell], row[cell]] = value
    return out


def _tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and squared off-diagonal of a tridiagonal matrix with the same eigenvalues."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        if length > 0:
            v /= length
            a[k + 1 :, k:] -= 2 * np.outer(v, v @ a[k + 1 :, k:])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1) ** 2


def _count_above(diagonal: np.ndarray, squares: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """How many eigenvalues exceed each shift: the positive pivots of LDLᵀ of the matrix less the shift."""
    tiny = np.finfo(float).tiny ** 0.5 + np.finfo(float).eps ** 2 * np.abs(diagonal).max(initial=0)
    pivot = diagonal[0] - shifts
    above = (pivot > 0).astype(int)
    for d, s in zip(diagonal[1:], squares, strict=True):
        pivot = d - shifts - s / np.where(np.abs(pivot) < tiny, -tiny, pivot)
        above += pivot > 0
    return above


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest positive eigenvalues of a covariance matrix, falling, and their unit vectors as columns.

    Eigenvalues that are zero up to rounding are left out. Equal ones get any orthogonal
    vectors of their common space.
    """
    size = len(matrix)
    scale = float(np.abs(matrix).sum(axis=1).max(initial=0))
    if scale == 0:
        return np.empty(0), np.empty((size, 0))
    diagonal, squares = _tridiagonal(matrix)
    rounding = 4 * size * np.finfo(float).eps * scale
    values: list[float] = []
    vectors = np.empty((size, 0))
    start = np.random.default_rng(12).standard_normal(size)
    for number in range(1, min(most, size) + 1):
        low, high = 0.0, scale * (1 + 1e-9)
        if _count_above(diagonal, squares, np.array([rounding]))[0] < number:
            break
        while True:
            # Slice until the interval holds this eigenvalue alone, or cannot be told from its neighbours.
            shifts = np.linspace(low, high, _SLICES + 2)
            above = _count_above(diagonal, squares, shifts)
            cut = int(np.flatnonzero(above >= number)[-1])
            low, high = shifts[cut], shifts[min(cut + 1, _SLICES + 1)]
            alone = above[cut] == number and above[min(cut + 1, _SLICES + 1)] == number - 1
            narrow = high - low <= rounding
            if not (alone or narrow):
                continue
            value, vector = _rayleigh(matrix, (low + high) / 2, start, vectors)
            if low - rounding <= value <= high + rounding:
                break
            if narrow:
                raise ArithmeticError(f"eigenvalue {number} was not found between {low} and {high}")
        beside = _count_above(diagonal, squares, np.array([value - rounding, value + rounding]))
        if not beside[1] < number <= beside[0]:
            raise ArithmeticError(f"{value} is not eigenvalue {number}")
        values.append(value)
        vectors = np.column_stack([vectors, vector])
    return np.array(values), vectors


def _rayleigh(matrix: np.ndarray, shift: float, start: np.ndarray, found: np.ndarray) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from a shift, kept orthogonal to the vectors found before."""
    scale = np.abs(matrix).sum(axis=1).max()

    def unit(v: np.ndarray) -> np.ndarray:
        for _ in range(2):
            v = v - found @ (found.T @ v)
            v = v / np.linalg.norm(v)
        return v

    vector, best = unit(start), (np.inf, shift, start)
    for step in range(24):
        try:
            vector = unit(np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector))
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last digit
            shift += np.finfo(float).eps * scale
            continue
        value = float(vector @ matrix @ vector)
        error = float(np.linalg.norm(matrix @ vector - value * vector))
        if error >= best[0] / 2 and step > 3:
            break
        if error < best[0]:
            best = (error, value, vector)
        if step > 1:  # the first steps keep the shift, to settle on the eigenvalue nearest to it
            shift = value
    return best[1], best[2]


def whiten(points: DataFrame, components: int = 16) -> DataFrame:
    """One row per point (``id``, ``x`` as of :func:`on_grid`) and component, from 1 by falling eigenvalue.

    Each distinct ``x`` counts once in the covariance V. ``n`` is their number, ``deviation``
    the exact sum of (n x - their sum)² (null beyond the range of a long), ``whitened`` the
    centred point on the component over the root of its eigenvalue, ``explained`` the
    eigenvalue's share of the trace of V, ``identity_error`` how far the whitened vectors'
    covariance is from the identity at most. Components without variance are left out, so
    an empty table, or one of equal vectors, gives no rows. Null and repeated ids stay.
    """
    kind = points.schema["id"].dataType.simpleString()
    schema = f"id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    first = points.select(F.size("x")).first()
    if first is None:
        return points.sparkSession.createDataFrame([], schema)
    distinct = points.select("x").distinct()
    n, *sums = distinct.agg(F.count(F.lit(1)), *[F.sum(F.col("x")[j]) for j in range(first[0])]).first()
    total = np.array(sums, np.int64)
    covariance = _products(distinct, len(sums), lambda x: (n * x - total) / n) / n
    values, vectors = leading_eigenpairs(covariance, components)
    if not len(values):
        return points.sparkSession.createDataFrame([], schema)
    scaled = vectors / np.sqrt(values)
    spread = _products(distinct, len(values), lambda x: (n * x - total) / n @ scaled) / n
    identity_error = float(np.abs(spread - np.eye(len(values))).max())
    explained = values / np.trace(covariance)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for batch in batches:
            rows = batch.num_rows
            if not rows:
                continue
            centred = n * _matrix(batch) - total
            columns = [
                batch.column("id").take(pa.array(np.repeat(np.arange(rows), k))),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), rows)),
                pa.array(np.full(rows * k, n, np.int64)),
                pa.array(_squares(centred), pa.int64()).take(pa.array(np.repeat(np.arange(rows), k))),
                pa.array((centred / n @ scaled).ravel()),
                pa.array(np.tile(explained, rows)),
                pa.array(np.full(rows * k, identity_error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return points.select("id", "x").mapInArrow(project, schema)


def _squares(rows: np.ndarray) -> np.ndarray | list:
    """Each row's exact sum of squares; null where a long cannot hold it."""
    if (rows.astype(float) ** 2).sum(axis=1).max() < 2.0**62:
        return (rows**2).sum(axis=1)
    exact = [sum(int(v) ** 2 for v in row) for row in rows]
    return [v if v < 1 << 63 else None for v in exact]
