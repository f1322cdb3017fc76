"""Whitening vectors: uncorrelated components of variance 1, from the leading eigenvectors of the covariance.

The covariance is never formed. Spark multiplies it with a block of vectors in one
pass over the centred data, and the Jacobi-Davidson method finds the eigenvectors
from such products: it takes the best vectors of a growing subspace (Rayleigh-Ritz),
improves them by corrections that a few MINRES steps find for all of them at once, and
sets aside those whose residual can't get smaller in double precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborstat.llm.staging import staged

INNER_STEPS = 6
ROUNDS = 100


def minres(apply: Callable[[np.ndarray], np.ndarray], right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of symmetric systems, one per column of `right`, all advanced by the same products."""

    def over(x, y):
        return np.divide(x, y, out=np.zeros(np.broadcast_shapes(np.shape(x), np.shape(y))), where=y != 0)

    beta = np.linalg.norm(right, axis=0)
    found, v_old, v = np.zeros_like(right), np.zeros_like(right), over(right, beta)
    w_old, w = np.zeros_like(right), np.zeros_like(right)
    cos_old = cos = np.ones(right.shape[1])
    sin_old = sin = np.zeros(right.shape[1])
    left, step = beta, np.zeros_like(beta)
    for _ in range(steps):
        image = apply(v)
        alpha = (v * image).sum(axis=0)
        image = image - alpha * v - step * v_old
        following = np.linalg.norm(image, axis=0)
        turned = cos * alpha - cos_old * sin * step
        length = np.hypot(turned, following)
        direction = over(v - sin_old * step * w_old - (sin * alpha + cos_old * cos * step) * w, length)
        cos_old, cos, sin_old, sin = cos, over(turned, length), sin, over(following, length)
        found = found + cos * left * direction
        left = -sin * left
        v_old, v, w_old, w, step = v, over(image, following), w, direction, following
    return found


def _added(basis: np.ndarray, new: np.ndarray) -> np.ndarray:
    """The part of `new` that is orthogonal to `basis`, as orthonormal columns; those that vanish are dropped."""
    kept = basis
    for column in new.T:
        size = np.linalg.norm(column)
        for _ in range(2):
            column = column - kept @ (kept.T @ column)
        if size and np.linalg.norm(column) > 1e-10 * size:
            column = column / np.linalg.norm(column)
            column = column - kept @ (kept.T @ column)
            kept = np.column_stack([kept, column / np.linalg.norm(column)])
    return kept[:, basis.shape[1] :]


def leading_eigenvectors(
    product: Callable[[np.ndarray], np.ndarray], size: int, wanted: int, steps: int = INNER_STEPS
) -> tuple[np.ndarray, np.ndarray]:
    """The `wanted` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns.

    `product` multiplies the size x size matrix, which must have no negative
    eigenvalue, with a block of columns.
    """
    wanted = min(wanted, size)
    rng = np.random.default_rng(0)
    locked, values = np.empty((size, 0)), []
    basis = np.linalg.qr(rng.normal(size=(size, wanted)))[0]
    images = product(basis)
    for _ in range(ROUNDS):
        inner = basis.T @ images
        ritz, turn = np.linalg.eigh((inner + inner.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        basis, images = basis @ turn, images @ turn
        residual = images - basis * ritz
        residual -= locked @ (locked.T @ residual)
        rounding = 4 * max(size, 32) * np.finfo(float).eps * max([*values, ritz[0], 0.0])
        missing = wanted - len(values)
        exact = np.linalg.norm(residual[:, :missing], axis=0) <= rounding
        n = missing if exact.all() else int(exact.argmin())
        locked, values = np.column_stack([locked, basis[:, :n]]), [*values, *ritz[:n]]
        if len(values) == wanted:
            order = np.argsort(values)[::-1]
            return np.array(values)[order], locked[:, order]
        basis, images, residual = basis[:, n:], images[:, n:], residual[:, n:missing]
        shift = ritz[n:][: residual.shape[1]]
        near = np.column_stack([locked, basis[:, : residual.shape[1]]])

        def correction(x: np.ndarray) -> np.ndarray:
            x = x - near @ (near.T @ x)
            x = product(x) - shift * x
            return x - near @ (near.T @ x)

        if basis.shape[1] > 4 * wanted:
            basis, images = basis[:, : 2 * wanted], images[:, : 2 * wanted]
        whole = locked.shape[1] + basis.shape[1] == size
        new = _added(np.column_stack([locked, basis]), np.empty((size, 0)) if whole else minres(correction, -residual, steps))
        if new.shape[1]:
            basis, images = np.column_stack([basis, new]), np.column_stack([images, product(new)])
        else:  # nothing to add: rounding in the turned images is all that is left
            basis = _added(locked, basis)
            images = product(basis)
    raise ArithmeticError(f"the eigenvectors did not settle in {ROUNDS} rounds")


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(rows: DataFrame, work: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of `work` over all vectors. Each task adds up its own part; Spark adds the parts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = work(_matrix(batch.column(0)))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([np.arange(total.size, dtype=np.int32), total.ravel()], ["place", "value"])

    parts = rows.select("vector").mapInArrow(run, f"place int, value {kind}")
    sums = parts.groupBy("place").agg(F.sum("value").alias("value")).toPandas().sort_values("place")
    return sums["value"].to_numpy()


_COLUMNS = "id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def whiten(vectors: DataFrame, components: int = 32) -> DataFrame:
    """One row per vector and component: the whitened value and how good the whitening is.

    `vectors` has an id and a `vector` of whole numbers, which keeps their sums exact.
    Columns: id; component, from 1 by falling variance; n, the number of vectors;
    deviation, the sum over the dimensions of (n * x - sum of x)^2, exact, or null where
    it exceeds 64 bits; whitened, the centred vector along the component, divided by
    the component's standard deviation; explained, the component's share of the whole
    variance; identity_error, how far the covariance of the whitened values is from
    the identity at most.

    All vectors count, repeated ones and those without an id included. Only vectors of
    the most frequent length take part (of equally frequent ones, the longest). A
    component without variance has null whitened values. No vectors, no rows.
    """
    spark = vectors.sparkSession
    rows = staged(vectors.select(F.col("id").cast("long"), F.col("vector").cast("array<long>"), F.size("vector").alias("size")), "numbers")
    common = rows.where("size > 0").groupBy("size").count().orderBy(F.desc("count"), F.desc("size")).first()
    if common is None:
        return spark.createDataFrame([], _COLUMNS)
    size, n = common
    rows = rows.where(F.col("size") == size)
    sums = _summed(rows, lambda x: x.sum(axis=0), "long")
    base, rest = np.divmod(sums, n)

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - base).astype(np.float64) - rest / n

    def product(block: np.ndarray) -> np.ndarray:
        def work(x: np.ndarray) -> np.ndarray:
            x = centred(x)
            return x.T @ (x @ block)

        return _summed(rows, work).reshape(block.shape) / n

    variance = _summed(rows, lambda x: (centred(x) ** 2).sum(axis=0)).sum() / n
    values, axes = leading_eigenvectors(product, size, components)
    real = values > 1e-13 * variance
    scaled = axes[:, real] / np.sqrt(values[real])
    error = None
    if real.any():
        mean = _summed(rows, lambda x: (centred(x) @ scaled).sum(axis=0)) / n

        def spread(x: np.ndarray) -> np.ndarray:
            x = centred(x) @ scaled - mean
            return x.T @ x

        covariance = _summed(rows, spread).reshape(len(mean), len(mean)) / n
        error = float(np.abs(covariance - np.eye(len(mean))).max())
    explained = values / variance if variance else np.full(len(values), np.nan)
    k = len(values)

    def deviations(x: np.ndarray) -> pa.Array:
        apart = (x - base).astype(object) * n - rest if np.abs(x - base).max() * float(n) * size**0.5 > 2**31 else (x - base) * n - rest
        total = (apart * apart).sum(axis=1)
        return pa.array([v if v < 1 << 63 else None for v in total.tolist()], pa.int64())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                x = _matrix(part.column(1))
                white = np.full((len(x), k), np.nan)
                white[:, real] = centred(x) @ scaled
                each = pa.array(np.repeat(np.arange(len(x)), k))
                columns = [
                    part.column(0).take(each),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(white.size, n)),
                    deviations(x).take(each),
                    pa.array(white.ravel(), from_pandas=True),
                    pa.array(np.tile(explained, len(x)), from_pandas=True),
                    pa.array([error] * white.size, pa.float64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in _COLUMNS.split(", ")])

    return rows.select("id", "vector").mapInArrow(run, _COLUMNS)
