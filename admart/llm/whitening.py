"""Whitening of embeddings: uncorrelated components of unit variance.

Vectors are turned into integers first, so their sums are exact and do not
depend on how rows are spread. One pass gathers sums, a second the centred
scatter; only these, whose size depends on the number of dimensions alone,
reach the driver. There a pivoted Cholesky decomposition gives a triangular
factor of the covariance, and rotating pairs of its columns until all are
orthogonal (one-sided Jacobi) gives the principal components: the columns'
norms are the roots of the eigenvalues, their directions the components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from admart.llm.vectors import common_length, finite_vectors

#: A component c becomes the integer floor(STEPS * c) + SHIFT.
STEPS, SHIFT = 1024, 100_000
#: Components of this size and more do not become integers of 64 bits.
TOO_LARGE = 2.0**52
#: Parts of the largest variance below which a direction counts as empty.
EMPTY = 1e-13


@dataclass
class Whitening:
    """What turns vectors into whitened ones; ``components`` holds one unit column for each eigenvalue."""

    length: int
    n: int
    sums: list[int]
    components: np.ndarray
    eigenvalues: np.ndarray
    variance: float
    identity_error: float = 0.0

    @property
    def explained(self) -> np.ndarray:
        """Each component's share of the whole variance."""
        return self.eigenvalues / self.variance if self.variance else self.eigenvalues

    def apply(self, x: np.ndarray) -> np.ndarray:
        mean = np.array([s / self.n for s in self.sums])
        return (x - mean) @ self.components / np.sqrt(self.eigenvalues)


def integers(column: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(rows, x): the rows with a usable vector and its integers."""
    rows, vectors = finite_vectors(column, length)
    small = (np.abs(vectors) < TOO_LARGE).all(axis=1)
    return rows[small], np.floor(STEPS * vectors[small]).astype(np.int64) + SHIFT


def pivoted_cholesky(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(factor, order) with ``factor @ factor.T == matrix[order][:, order]``; the factor has as many columns as the rank."""
    left, order, factor = matrix.copy(), np.arange(len(matrix)), np.zeros(matrix.shape)
    least = EMPTY * max(left.diagonal().max(initial=0.0), 0.0)
    for k in range(len(matrix)):
        pivot = k + int(left.diagonal()[k:].argmax())
        if left[pivot, pivot] <= least:
            return factor[:, :k], order
        for rows in (left, left.T, order, factor):
            rows[[k, pivot]] = rows[[pivot, k]]
        factor[k:, k] = left[k:, k] / np.sqrt(left[k, k])
        left[k + 1 :, k + 1 :] -= np.outer(factor[k + 1 :, k], factor[k + 1 :, k])
    return factor, order


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal; the rotations keep ``factor @ factor.T``.

    A sweep meets every pair once, in rounds of pairs that share no column.
    """
    columns = factor.copy()
    n = columns.shape[1]
    ring = np.arange(n + n % 2)
    for _ in range(sweeps):
        turned = False
        for _ in range(len(ring) - 1):
            p, q = ring[: len(ring) // 2], ring[::-1][: len(ring) // 2]
            real = (p < n) & (q < n)
            p, q = p[real], q[real]
            a, b = columns[:, p], columns[:, q]
            aa, bb, ab = (a * a).sum(0), (b * b).sum(0), (a * b).sum(0)
            skewed = np.abs(ab) > 4e-16 * np.sqrt(aa * bb)
            if skewed.any():
                turned = True
                slope = (bb - aa)[skewed] / (2 * ab[skewed])
                tangent = np.where(slope < 0, -1, 1) / (np.abs(slope) + np.hypot(1, slope))
                cosine = 1 / np.hypot(1, tangent)
                a, b = a[:, skewed], b[:, skewed]
                columns[:, p[skewed]] = cosine * (a - tangent * b)
                columns[:, q[skewed]] = cosine * (b + tangent * a)
            ring = np.r_[ring[:1], ring[-1:], ring[1:-1]]
        if not turned:
            break
    return columns


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(eigenvalues, components) by falling eigenvalue; a component's largest entry is positive."""
    factor, order = pivoted_cholesky(covariance)
    rotated = np.empty_like(factor)
    rotated[order] = orthogonal_columns(factor)
    norms = np.sqrt((rotated * rotated).sum(axis=0))
    falling = np.argsort(-norms, kind="stable")
    components = rotated[:, falling] / norms[falling]
    signs = np.sign(components[np.abs(components).argmax(axis=0), np.arange(components.shape[1])]) if norms.size else 1.0
    return norms[falling] ** 2, components * signs


def _scatter(vectors: DataFrame, column: str, length: int, values) -> np.ndarray:
    """The sum of ``v.T @ v`` over all rows, where ``values`` turns a batch's integers into doubles v, a leading 1 added."""

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            v = values(integers(batch[0], length)[1])
            v = np.c_[np.ones(len(v)), v]
            total = total + v.T @ v
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "total"])

    sums = vectors.select(column).mapInArrow(part, "place long, total double").groupBy("place").agg(F.sum("total"))
    found = np.array([r[1] for r in sorted(sums.collect())])
    return found.reshape(int(np.sqrt(len(found))), -1)


def fit(vectors: DataFrame, column: str = "embedding", most: int = 8) -> Whitening | None:
    """Learn the first ``most`` components from all usable vectors; None if there is none.

    Vectors that are null, of another than the most common length, or that
    hold null, non-finite or huge components are not used. Directions without
    variance give no component, so there may be fewer than ``most``.
    """
    length = common_length(vectors, column)

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Upper and lower bits are summed apart, so no sum leaves 64 bits.
        n, high, low = 0, [0] * length, [0] * length
        for batch in batches:
            x = integers(batch[0], length)[1]
            n += len(x)
            high = [a + b for a, b in zip(high, (x >> 20).sum(axis=0).tolist())]
            low = [a + b for a, b in zip(low, (x & 0xFFFFF).sum(axis=0).tolist())]
        sums = [str((a << 20) + b) for a, b in zip(high, low)]
        yield pa.RecordBatch.from_arrays([pa.array(range(length), pa.int32()), pa.array(sums), pa.array([n] * length, pa.int64())], ["dim", "total", "n"])

    if not length:
        return None
    gathered = vectors.select(column).mapInArrow(totals, "dim int, total string, n long").groupBy("dim")
    found = sorted(gathered.agg(F.sum(F.col("total").cast("decimal(38,0)")), F.sum("n")).collect())
    n = found[0][2] if found else 0
    if not n:
        return None
    sums = [int(r[1]) for r in found]
    near = np.array([round(s / n) for s in sums], np.int64)
    scatter = _scatter(vectors, column, length, lambda x: (x - near).astype(float))[1:, 1:]
    # The integers were centred at a rounded mean; the rest of the shift is exact.
    rest = np.array([s - n * int(m) for s, m in zip(sums, near)], float)
    covariance = (scatter - np.outer(rest, rest / n)) / n
    eigenvalues, components = principal_components(covariance)
    model = Whitening(length, n, sums, components[:, :most], eigenvalues[:most], float(covariance.trace()))
    if len(model.eigenvalues):
        white = _scatter(vectors, column, length, model.apply) / n
        centred = white[1:, 1:] - np.outer(white[0, 1:], white[0, 1:])
        model.identity_error = float(np.abs(centred - np.eye(len(centred))).max())
    return model


def deviations(x: np.ndarray, n: int, sums: list[int]) -> list[int]:
    """Each row's exact sum of ``(n * x - sum) ** 2`` over the dimensions."""
    furthest = float(np.abs(x - np.array([s / n for s in sums])).max(initial=0.0)) + 1
    if (furthest * n) ** 2 * len(sums) < 2.0**62 and float(np.abs(x).max(initial=0)) * n < 2.0**62:
        return ((n * x - np.array(sums, np.int64)) ** 2).sum(axis=1).tolist()
    return [sum((n * a - s) ** 2 for a, s in zip(row, sums)) for row in x.tolist()]


def whiten(vectors: DataFrame, model: Whitening | None, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """(key, deviation, whitened): every usable vector's whitened components and exact distance from the mean.

    ``deviation`` is the sum over the dimensions of ``(n * x - sum) ** 2`` as
    decimal text, whole at any size. Vectors that ``fit`` does not use give
    no row; repeated rows are whitened one by one; without a model there are
    no rows. Other columns are ignored.
    """
    given = vectors.select(F.col(key).alias("key"), F.col(column).alias("vector"))
    schema = given.select(F.col("key").alias(key)).schema.add("deviation", "string").add("whitened", T.ArrayType(T.DoubleType()))
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, x = integers(batch["vector"], model.length)
            white = model.apply(x)
            ends = np.arange(len(white) + 1, dtype=np.int32) * white.shape[1]
            far = pa.array(map(str, deviations(x, model.n, model.sums)), pa.string())
            columns = [batch["key"].take(pa.array(at)), far, pa.ListArray.from_arrays(pa.array(ends), pa.array(white.ravel()))]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return given.mapInArrow(rows, schema)
