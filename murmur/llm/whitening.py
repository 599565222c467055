"""Whitening of embeddings: projections on the main components, each scaled to a deviation of one.

The components come from Golub-Kahan-Lanczos bidiagonalisation of the centred
rows ``X``.  A step is one pass over the rows, in which each partition
multiplies its rows by a short vector (``u = X q``) and the result by its rows
again (``X^T u``).  Spark adds the partitions' sums up by place, so only one
vector of the rows' length reaches the driver.

Every left vector equals ``X w`` for some short ``w``.  The driver keeps those
``w``, so no vector as long as the table is stored, and a lost executor loses
nothing.  Both sides are orthogonalised against all earlier vectors.  The
small bidiagonal matrix's singular vectors and values then give the components
and their deviations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.llm.texts import measure_texts

# Relative to the largest singular value: what counts as nothing, and when a component has settled.
NOTHING = 1e-11
SETTLED = 1e-15


class Whitening(NamedTuple):
    """``components`` are unit rows by falling deviation; ``variance`` is the sum over all dimensions."""

    n: int
    mean: np.ndarray
    components: np.ndarray
    deviations: np.ndarray
    variance: float

    @property
    def explained(self) -> np.ndarray:
        """Each component's share of the whole variance."""
        return self.deviations**2 / self.variance

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.mean) @ self.components.T / self.deviations


def _rows(vectors: pa.Array, size: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), size)


def _sum_rows(vectors: DataFrame, column: str, size: int, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all batches of rows of ``measure``, which returns one flat vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(measure(_rows(b.column(0), size)) for b in batches if b.num_rows)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["at", "value"])

    parts = vectors.select(F.col(f"`{column}`")).mapInArrow(run, "at bigint, value double")
    found = parts.groupBy("at").agg(F.sum("value").alias("value")).toPandas()
    return found.sort_values("at")["value"].to_numpy()


def bidiagonalize(
    multiply: Callable[[np.ndarray], np.ndarray], size: int, wanted: int, whole: float
) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest singular values of ``X`` and, as rows, their right vectors.

    ``multiply(q)`` returns ``|X q|^2`` followed by ``X^T X q``; ``whole`` is the
    sum of all squared entries of ``X``.  Takes at most ``size`` steps, fewer once
    the wanted values have settled.  Where the vectors reached so far close on
    themselves, which repeated values can cause, the search goes on from a fresh
    direction until nothing of ``whole`` is left.
    """
    chance = np.random.default_rng(0)
    right = np.zeros((0, size))
    left, image = np.zeros((0, size)), np.zeros((0, size))  # w and X^T X w of each left vector X w
    small = np.zeros((size, size))
    link, largest, closed = 0.0, 0.0, False

    def orthogonal(r: np.ndarray) -> np.ndarray:
        for _ in range(2):
            r = r - right.T @ (right @ r)
        return r

    following = chance.standard_normal(size)
    for k in range(size):
        if not link:
            following = orthogonal(following)
        v = following / np.linalg.norm(following)
        right = np.vstack([right, v])
        q = v - link * left[-1] if link else v
        for _ in range(3):
            squared, *products = multiply(q)
            product = np.array(products)
            overlap = left @ product
            q, product = q - overlap @ left, product - overlap @ image
            if overlap @ overlap <= 1e-12 * squared or squared <= (NOTHING * largest) ** 2:
                break
        norm = np.sqrt(max(squared - overlap @ overlap, 0.0))
        largest = max(largest, norm, link)
        if norm <= NOTHING * largest or not norm:
            norm, q, product = 0.0, np.zeros(size), np.zeros(size)
        else:
            q, product = q / norm, product / norm
        left, image = np.vstack([left, q]), np.vstack([image, product])
        small[k, k] = norm
        if k + 1 == size:
            break
        following = orthogonal(product - norm * v)
        link = float(np.linalg.norm(following))
        if link <= NOTHING * largest or not norm:
            link, closed, following = 0.0, True, chance.standard_normal(size)
        small[k, k + 1] = link
        if closed and (small[: k + 1, : k + 1] ** 2).sum() >= (1 - size * np.finfo(float).eps) * whole:
            break
        if k + 1 >= wanted and not closed:
            sides, values, _ = np.linalg.svd(small[: k + 1, : k + 1])
            if link * np.abs(sides[-1, :wanted]).max() <= SETTLED * values[0]:
                break
    steps = len(right)
    _, values, turned = np.linalg.svd(small[:steps, :steps])
    return values[:wanted], turned[:wanted] @ right


def fit_whitening(vectors: DataFrame, column: str, components: int) -> Whitening:
    """The ``components`` directions in which the rows of the array ``column`` vary most.

    Every row counts once, so repeated vectors weigh more; pass distinct ones
    where they should not.  All vectors must be non-null, finite and of one
    length, else a ``ValueError`` or Spark's own error tells.  Directions
    without any variance are left out: an empty table, or one whose vectors
    are all equal, has no components.  The table is read once for each step,
    so pass a written or cheap one.
    """
    size = F.size(F.col(f"`{column}`"))
    n, least, most = vectors.agg(F.count(F.lit(1)), F.min(size), F.max(size)).first()
    if least != most:
        raise ValueError(f"vectors have between {least} and {most} entries")
    size = most or 0
    if not n or not size:
        return Whitening(n, np.zeros(size), np.zeros((0, size)), np.zeros(0), 0.0)
    mean = _sum_rows(vectors, column, size, lambda x: x.sum(axis=0)) / n
    variance = _sum_rows(vectors, column, size, lambda x: np.atleast_1d(((x - mean) ** 2).sum()))[0] / n

    def multiply(q: np.ndarray) -> np.ndarray:
        def products(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            u = centred @ q
            return np.concatenate([[u @ u], u @ centred])

        return _sum_rows(vectors, column, size, products)

    values, found = (
        bidiagonalize(multiply, size, min(components, size), n * variance) if variance else (np.zeros(0), np.zeros((0, size)))
    )
    varies = values > NOTHING * max(values, default=0.0)
    return Whitening(n, mean, found[varies], values[varies] / np.sqrt(n), variance)


def whiten(vectors: DataFrame, column: str, model: Whitening, keep: list[str]) -> DataFrame:
    """The ``keep`` columns of ``vectors`` and ``whitened``: one double for each component.

    A kept column named ``whitened`` gives way to the new one.
    """

    def make() -> Callable[[pa.RecordBatch], list]:
        return lambda batch: [list(model(_rows(batch.column(column), len(model.mean))))]

    return measure_texts(vectors, [column], keep, "whitened array<double>", make)


def identity_error(vectors: DataFrame, column: str, model: Whitening) -> float:
    """How far the whitened rows' covariance is from the identity: the largest difference of an entry."""
    k = len(model.components)
    if not k:
        return 0.0

    def products(x: np.ndarray) -> np.ndarray:
        y = model(x)
        return (y.T @ y).ravel()

    found = _sum_rows(vectors, column, len(model.mean), products) / model.n
    return float(np.abs(found.reshape(k, k) - np.eye(k)).max())
