"""Whiten embeddings with the leading eigenvectors of their covariance, found by Jacobi-Davidson.

The covariance is never formed: Spark multiplies it with a few vectors at a time, from
centred data held in blocks. A small search space on the driver gives the best
approximations (Rayleigh-Ritz). For each one that isn't exact yet, some steps of MINRES
solve the projected correction equation, and the corrections widen the search space.
Converged pairs are locked: they stay in the space and get no more corrections. The search
ends when every residual is down to double precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordmill.session import new_run_folder
from wordmill.sources.tables import save_and_reload

BLOCK_ROWS = 1024
INNER_STEPS = 6
MAX_ROUNDS = 500


def is_complete(vector: str | Column) -> Column:
    """Whether a vector holds at least one entry and only finite ones."""
    return F.coalesce(
        F.size(vector) > 0, F.lit(False)
    ) & F.coalesce(F.forall(vector, lambda c: F.abs(c) < float("inf")), F.lit(False))


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def _blocks(vectors: DataFrame) -> DataFrame:
    """``(size, block)``: up to BLOCK_ROWS vectors a row, as the bytes of a matrix."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK_ROWS):
                part = _matrix(batch.column(0).slice(first, BLOCK_ROWS))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([len(part)]), pa.array([part.tobytes()], pa.binary())], names=["size", "block"]
                )

    return vectors.mapInArrow(pack, "size long, block binary")


def _sum_over_blocks(blocks: DataFrame, work: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...]) -> np.ndarray:
    """The sum of ``work`` over all blocks. Each task adds up its own, and Spark adds the tasks' entries."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for size, block in zip(*(column.to_pylist() for column in batch.columns)):
                total += work(np.frombuffer(block).reshape(size, -1))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["at", "value"])

    sums = blocks.select("size", "block").mapInArrow(add, "at long, value double").groupBy("at").agg(F.sum("value").alias("value"))
    found = sums.toPandas()
    total = np.zeros(int(np.prod(shape)))
    total[found["at"].to_numpy()] = found["value"].to_numpy()
    return total.reshape(shape)


def _orthonormal(columns: np.ndarray, against: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what the columns add to the space of ``against``."""
    for _ in range(2):
        columns = columns - against @ (against.T @ columns)
        columns = columns / np.maximum(np.linalg.norm(columns, axis=0), 1e-300)
    left, sizes, _ = np.linalg.svd(columns, full_matrices=False)
    left = left[:, sizes > 1e-8]
    left = left - against @ (against.T @ left)
    return np.linalg.qr(left)[0][:, : max(0, len(columns) - against.shape[1])]


def _corrections(
    product: Callable[[np.ndarray], np.ndarray], found: np.ndarray, values: np.ndarray, residuals: np.ndarray
) -> np.ndarray:
    """Solve ``P (A - value) P t = -residual`` for each column by MINRES, all in the same products.

    ``P`` projects out the approximations found so far. Each column has its own Krylov
    space, built by Lanczos steps, and the combination of least residual is taken.
    """

    def project(x: np.ndarray) -> np.ndarray:
        return x - found @ (found.T @ x)

    start = project(-residuals)
    norms = np.maximum(np.linalg.norm(start, axis=0), 1e-300)
    basis, images = [start / norms], []
    for _ in range(INNER_STEPS):
        image = project(product(basis[-1]) - basis[-1] * values)
        images.append(image)
        rest = image
        for _ in range(2):
            for known in basis:
                rest = rest - known * (known * rest).sum(axis=0)
        basis.append(rest / np.maximum(np.linalg.norm(rest, axis=0), 1e-300))
    result = np.empty_like(start)
    for i in range(start.shape[1]):
        krylov = np.stack([b[:, i] for b in basis[:-1]], axis=1)
        image = np.stack([b[:, i] for b in images], axis=1)
        result[:, i] = krylov @ np.linalg.lstsq(image, start[:, i], rcond=None)[0]
    return result


def leading_eigenpairs(
    product: Callable[[np.ndarray], np.ndarray], size: int, wanted: int, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """The greatest eigenvalues of a symmetric matrix, and their eigenvectors as columns.

    The matrix is known only by its ``product`` with the columns of a matrix.
    """
    wanted = min(wanted, size)
    width = min(size, wanted + 8)
    space = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, width)))[0]
    images = product(space)
    for _ in range(MAX_ROUNDS):
        inner = space.T @ images
        values, mix = np.linalg.eigh((inner + inner.T) / 2)
        values, mix = values[::-1], mix[:, ::-1]
        best = mix[:, :wanted]
        vectors, residuals = space @ best, images @ best - (space @ best) * values[:wanted]
        tolerance = 4 * size * np.finfo(float).eps * abs(values[0])
        open_pairs = np.linalg.norm(residuals, axis=0) > tolerance
        if not open_pairs.any():
            return values[:wanted], vectors
        if space.shape[1] + open_pairs.sum() > max(4 * width, 64) and space.shape[1] > 2 * width:
            space, images = space @ mix[:, : 2 * width], images @ mix[:, : 2 * width]
        found = _corrections(product, vectors, values[:wanted][open_pairs], residuals[:, open_pairs])
        new = _orthonormal(found, space)
        if not new.shape[1]:
            # Rounding is all that is left: renew the space and its images.
            space = np.linalg.qr(space)[0]
            images = product(space)
            continue
        space, images = np.hstack([space, new]), np.hstack([images, product(new)])
    raise RuntimeError(f"{open_pairs.sum()} eigenvectors did not converge in {MAX_ROUNDS} rounds")


class Whitener:
    """Mean and components of a set of vectors; :meth:`transform` applies them to any DataFrame.

    ``n`` is the number of vectors, ``sums`` their sum, ``values`` the components' variances,
    ``explained`` their shares of the total variance, and ``identity_error`` the greatest
    absolute entry of the whitened vectors' covariance minus the identity.
    """

    def __init__(self, n: int, sums: np.ndarray, values: np.ndarray, components: np.ndarray, total: float):
        self.n, self.sums, self.values, self.components = n, sums, values, components
        self.explained = values / total if total else values
        self.identity_error = 0.0

    @property
    def scaled(self) -> np.ndarray:
        return self.components / np.sqrt(self.values)

    @classmethod
    def fit(cls, rows: DataFrame, vector: str = "embedding", components: int = 32) -> Whitener:
        """Learn from every row whose vector is complete; all must have the same length.

        Repeated rows count each. Directions without variance give no component, so there are
        none for fewer than two different vectors.
        """
        vectors = rows.where(is_complete(vector)).select(F.col(vector).cast("array<double>").alias("vector"))
        blocks = save_and_reload(_blocks(vectors), new_run_folder(rows.sparkSession, "vector-blocks"))
        n = blocks.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
        if not n:
            return cls(0, np.zeros(0), np.zeros(0), np.zeros((0, 0)), 0.0)
        size = len(blocks.select("block").first()[0]) // 8 // blocks.select("size").first()[0]
        sums = _sum_over_blocks(blocks, lambda x: x.sum(axis=0), (size,))
        mean = sums / n

        def product(columns: np.ndarray) -> np.ndarray:
            def work(x: np.ndarray) -> np.ndarray:
                centred = x - mean
                return centred.T @ (centred @ columns)

            return _sum_over_blocks(blocks, work, columns.shape) / n

        total = float(_sum_over_blocks(blocks, lambda x: ((x - mean) ** 2).sum(axis=0), (size,)).sum()) / n
        values, found = leading_eigenpairs(product, size, components)
        kept = values > 4 * size * np.finfo(float).eps * max(total, 0.0)
        fitted = cls(n, sums, values[kept], found[:, kept], total)
        if kept.any():
            fitted.identity_error = fitted._identity_error(blocks)
        return fitted

    def _identity_error(self, blocks: DataFrame) -> float:
        mean, scaled, count = self.sums / self.n, self.scaled, len(self.values)
        middle = _sum_over_blocks(blocks, lambda x: ((x - mean) @ scaled).sum(axis=0), (count,)) / self.n

        def work(x: np.ndarray) -> np.ndarray:
            white = (x - mean) @ scaled - middle
            return white.T @ white

        return float(np.abs(_sum_over_blocks(blocks, work, (count, count)) / self.n - np.eye(count)).max())

    def transform(self, rows: DataFrame, vector: str = "embedding", out: str = "whitened") -> DataFrame:
        """Add ``out``, an array with one value per component; null if the vector isn't complete."""
        mean, scaled = self.sums / max(self.n, 1), self.scaled

        @F.pandas_udf("array<double>")
        def whiten(vectors):
            white = (np.stack(vectors.to_numpy()) - mean) @ scaled if len(vectors) else vectors
            return type(vectors)(list(white), index=vectors.index, dtype=object)

        filler = F.array_repeat(F.lit(0.0), len(self.sums))
        complete = is_complete(vector)
        white = whiten(F.when(complete, F.col(vector).cast("array<double>")).otherwise(filler))
        return rows.withColumn(out, F.when(complete, white))
