"""Whitening of embeddings on their leading principal components, found with a Jacobi-Davidson method.

The covariance matrix is never formed. All that is asked of the data are its products with a few vectors, each one a pass in
which every task centres its own vectors and multiplies them. The rest happens on matrices of some dozens of columns:

1. Rayleigh-Ritz: the best eigenvectors within the subspace spanned so far.
2. Those whose residual is at rounding level are locked and get no more work.
3. For the others a correction equation, projected off the vectors found, is solved roughly with a few steps of MINRES. All
   equations take their steps together, so a step is one pass. The corrections widen the subspace.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.storage import stored
from marketframe.session import ensure_importable

# Vectors followed beside the wanted ones, as a multiple. Wide blocks cost little and save passes.
SPARE = 2
MINRES_STEPS = 2
# Residuals relative to the largest eigenvalue.
ROUNDING = 2e-15
# Below this a residual that no longer falls is taken for rounding too.
STALLED = 1e-12


class Whitening(NamedTuple):
    """What ``fit`` finds: the number of vectors, their sums by dimension, the components (unit columns) and their eigenvalues,
    and the largest entry by which the covariance of the whitened vectors differs from the identity."""

    count: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    total_variance: float
    identity_error: float

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.count, 1)


def complete_vectors(rows: DataFrame, column: str) -> DataFrame:
    """The rows whose vector is there, holds only finite numbers and has the commonest length (of equals, the largest)."""
    finite = F.forall(column, lambda c: c.isNotNull() & ~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) < float("inf")))
    rows = rows.where(F.col(column).isNotNull() & finite)
    length = rows.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size(column) == (length[0] if length else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as the rows of a matrix."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def _summed(blocks: DataFrame, dims: int, part: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...]) -> np.ndarray:
    """The sum of ``part`` over all blocks of vectors; each task adds up its own first."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for block in batch.column(0):
                total += part(np.frombuffer(block.as_buffer()).reshape(-1, dims))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.reshape(-1))], names=["place", "value"])

    out = np.zeros(int(np.prod(shape)))
    for place, value in blocks.mapInArrow(add, "place long, value double").groupBy("place").agg(F.sum("value")).collect():
        out[place] = value
    return out.reshape(shape)


def _orthonormal(new: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``new`` adds to the orthonormal ``basis``."""
    for _ in range(2):
        new = new - basis @ (basis.T @ new)
        size = np.linalg.norm(new, axis=0)
        left, weight, _ = np.linalg.svd(new[:, size > 0] / size[size > 0], full_matrices=False)
        new = left[:, weight > 1e-10]
    return new[:, :len(new) - basis.shape[1]]


def corrections(product: Callable, found: np.ndarray, values: np.ndarray, residuals: np.ndarray, steps: int) -> np.ndarray:
    """Rough solutions t of (I - FF')(V - value)(I - FF') t = -residual, column by column, after ``steps`` of MINRES."""
    off = lambda t: t - found @ (found.T @ t)
    unit = lambda t, size: np.divide(t, size, out=np.zeros_like(t), where=size > 0)
    now = off(-residuals)
    size = np.linalg.norm(now, axis=0)
    now, before = unit(now, size), np.zeros_like(now)
    turn, turn_before = (np.ones_like(size), np.zeros_like(size)), (np.ones_like(size), np.zeros_like(size))
    way, way_before, solution, left = np.zeros_like(now), np.zeros_like(now), np.zeros_like(now), size.copy()
    for _ in range(steps):
        after = off(product(now) - now * values)
        alpha = np.sum(now * after, axis=0)
        after -= alpha * now + size * before
        size_after = np.linalg.norm(after, axis=0)
        (c, s), (c_before, s_before) = turn, turn_before
        corner = c * alpha - c_before * s * size
        diagonal = np.hypot(corner, size_after)
        way, way_before = unit(now - s_before * size * way_before - (s * alpha + c_before * c * size) * way, diagonal), way
        turn, turn_before = (unit(corner, diagonal), unit(size_after, diagonal)), turn
        solution += turn[0] * left * way
        left = -turn[1] * left
        before, now, size = now, unit(after, size_after), size_after
    return solution


def leading_eigenvectors(product: Callable[[np.ndarray], np.ndarray], dims: int, wanted: int,
                         steps: int = MINRES_STEPS) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns.

    ``product`` multiplies the matrix with the columns it is given.
    """
    wanted, block = min(wanted, dims), min((1 + SPARE) * wanted, dims)
    basis = np.linalg.qr(np.random.default_rng(0).standard_normal((dims, block)))[0]
    images, best = product(basis), np.inf
    while True:
        values, turned = np.linalg.eigh((basis.T @ images + images.T @ basis) / 2)
        values, turned = values[::-1][:block], turned[:, ::-1][:, :2 * block]
        found, found_images = basis @ turned[:, :block], images @ turned[:, :block]
        residuals = found_images - found * values
        sizes = np.linalg.norm(residuals, axis=0)
        worst = sizes[:wanted].max(initial=0.0)
        open_ = sizes > ROUNDING * max(values[0], 0.0) if len(values) else np.zeros(0, bool)
        full = basis.shape[1] == dims
        if not open_[:wanted].any() or full or (worst > best / 2 and best < STALLED * values[0]):
            return values[:wanted], found[:, :wanted]
        best = min(best, worst)
        if basis.shape[1] + block > max(6 * block, 100):  # start again from the best of the subspace
            basis, images = basis @ turned, images @ turned
        new = _orthonormal(corrections(product, found, values[open_], residuals[:, open_], steps), basis)
        basis, images = np.hstack((basis, new)), np.hstack((images, product(new)))


def fit(vectors: DataFrame, column: str, components: int = 8) -> Whitening:
    """Find the leading ``components`` of the ``complete_vectors`` in ``column``.

    There are fewer where the vectors have fewer dimensions, or vary in fewer directions.
    """
    ensure_importable(vectors.sparkSession)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array([_matrix(batch.column(0)).tobytes()], pa.binary())], names=["vectors"])

    doubles = vectors.select(F.col(column).cast("array<double>").alias("vector"), F.size(column).alias("dims"))
    row = doubles.select("dims").first()
    if not row or not row[0]:
        return Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0, 0.0)
    dims = row[0]
    blocks = stored(doubles.select("vector").mapInArrow(pack, "vectors binary"), "vectors")
    *sums, count = _summed(blocks, dims, lambda x: np.append(x.sum(axis=0), len(x)), (dims + 1,))
    mean = np.array(sums) / count
    variance = _summed(blocks, dims, lambda x: np.sum((x - mean) ** 2, keepdims=True)[0], (1,))[0] / count

    def covariance_times(p: np.ndarray) -> np.ndarray:
        return _summed(blocks, dims, lambda x: (x - mean).T @ ((x - mean) @ p), p.shape) / count

    values, found = leading_eigenvectors(covariance_times, dims, components)
    real = values > 1e-12 * variance
    values, found = values[real], found[:, real]
    axes = found / np.sqrt(values)

    def squares(x: np.ndarray) -> np.ndarray:
        z = (x - mean) @ axes
        return np.vstack((z.T @ z, z.sum(axis=0)))

    moments = _summed(blocks, dims, squares, (len(values) + 1, len(values))) / count
    error = np.abs(moments[:-1] - np.outer(moments[-1], moments[-1]) - np.eye(len(values))).max(initial=0.0)
    return Whitening(int(count), np.array(sums), found, values, variance, float(error))


def whiten(vectors: DataFrame, column: str, fitted: Whitening) -> DataFrame:
    """``row`` (each row of ``vectors`` as it came) and ``whitened``: its vector on the components, each of variance one.

    ``vectors`` are ``complete_vectors`` with the dimensions of those it was fitted on.
    """
    ensure_importable(vectors.sparkSession)
    rows = vectors.select(F.struct("*").alias("row"), F.col(column).cast("array<double>").alias("whitened"))
    mean, axes = fitted.mean, fitted.components / np.sqrt(fitted.eigenvalues)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                out = (_matrix(batch.column(1)) - mean) @ axes
                places = pa.array(np.arange(len(out) + 1) * out.shape[1], pa.int32())
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(places, pa.array(out.reshape(-1)))], names=["row", "whitened"])

    return rows.mapInArrow(project, rows.schema)
