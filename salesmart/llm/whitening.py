"""Whitening of embeddings: uncorrelated components of variance 1, the strongest first.

The components are leading eigenvectors of the vectors' covariance.  That
matrix is never built: a Jacobi-Davidson iteration only asks for its product
with a few directions, and each product is one pass over all vectors in which
every task centres its own before it multiplies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from salesmart.llm.vectors import finite, from_binary, longest, matrix, to_binary
from salesmart.sources.storage import RunFolder

COMPONENTS = 32
ACCURACY = 64 * np.finfo(float).eps
"""Residual of a finished eigenvector, against the greatest eigenvalue: what double precision leaves."""
INNER_STEPS = 4
"""Passes that one correction may take."""
OUTER_STEPS = 60
Product = Callable[[np.ndarray], np.ndarray]


def orthonormal(directions: np.ndarray, against: np.ndarray) -> np.ndarray:
    """Orthonormal basis of what `directions` add to the orthonormal columns `against`."""
    for _ in range(2):  # the second time removes what rounding left
        directions = directions - against @ (against.T @ directions)
        norms = np.linalg.norm(directions, axis=0)
        directions = directions[:, norms > 0] / norms[norms > 0]
        basis, scale, _ = np.linalg.svd(directions, full_matrices=False)
        directions = basis[:, scale > 1e-10]
    return directions


def minres(product: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of one symmetric system per column of `right`, all columns in step with each other."""
    norm = np.linalg.norm(right, axis=0)
    found, w1, w2 = (np.zeros_like(right) for _ in range(3))
    before, v = np.zeros_like(right), right / np.where(norm > 0, norm, 1)
    beta, c1, s1, c2, s2, rest = np.zeros(len(norm)), np.ones(len(norm)), np.zeros(len(norm)), np.ones(len(norm)), np.zeros(len(norm)), norm
    for _ in range(steps):
        u = product(v) - before * beta
        alpha = (u * v).sum(axis=0)
        u -= v * alpha
        following = np.linalg.norm(u, axis=0)
        # The tridiagonal matrix gets one column, which two earlier rotations and a new one turn upright.
        top, middle = s2 * beta, c2 * beta
        side, turned = c1 * middle + s1 * alpha, c1 * alpha - s1 * middle
        length = np.hypot(turned, following)
        safe = np.where(length > 0, length, 1)
        c2, s2, c1, s1 = c1, s1, np.where(length > 0, turned / safe, 1), following / safe
        w1, w2 = (v - w1 * side - w2 * top) / safe, w1
        found += w1 * np.where(length > 0, c1 * rest, 0)
        rest = -s1 * rest
        before, v, beta = v, u / np.where(following > 0, following, 1), following
    return found


def leading_pairs(product: Product, width: int, count: int, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The `count` greatest eigenvalues of a symmetric matrix, falling, and their eigenvectors as columns.

    `product` multiplies the matrix with some columns.  The search space grows
    by corrections of all unfinished vectors at once; finished ones are locked,
    and all later directions are kept orthogonal to them.
    """
    start = np.random.default_rng(seed).normal(size=(width, min(width, count + 4)))
    locked, values = np.zeros((width, 0)), np.zeros(0)
    space = orthonormal(start, locked)
    image = product(space)
    most = max(4 * count, 16)
    for _ in range(OUTER_STEPS):
        wanted = count - len(values)
        small = space.T @ image
        theta, turn = np.linalg.eigh((small + small.T) / 2)
        theta, turn = theta[::-1], turn[:, ::-1]
        ritz, moved = space @ turn[:, :wanted], image @ turn[:, :wanted]
        residual = moved - ritz * theta[:wanted]
        residual -= locked @ (locked.T @ residual)
        scale = max(theta[0], values.max(initial=0.0), np.finfo(float).tiny)
        open_pairs = np.linalg.norm(residual, axis=0) > ACCURACY * scale
        done = int(np.argmax(open_pairs)) if open_pairs.any() else wanted
        locked, values = np.column_stack([locked, ritz[:, :done]]), np.append(values, theta[:done])
        if done == wanted:
            break
        space, image = space @ turn[:, done:], image @ turn[:, done:]
        ritz, theta, residual = ritz[:, done:], theta[done:wanted], residual[:, done:]
        if space.shape[1] + len(theta) > most:
            space, image = space[:, : len(theta) + 4], image[:, : len(theta) + 4]
        kept = orthonormal(np.column_stack([locked, ritz]), np.zeros((width, 0)))
        project = lambda x: x - kept @ (kept.T @ x)
        correction = minres(lambda x: project(product(project(x)) - x * theta), -project(residual), INNER_STEPS)
        fresh = orthonormal(correction, np.column_stack([locked, space]))
        missing = width - locked.shape[1] - space.shape[1]
        if not fresh.shape[1] and missing:
            fresh = orthonormal(np.random.default_rng(seed + len(values)).normal(size=(width, min(missing, 4))), np.column_stack([locked, space]))
        if not fresh.shape[1]:
            # The space is complete: only rounding is left, and a fresh image removes what has piled up.
            space = orthonormal(space, locked)
            image = product(space)
            continue
        space, image = np.column_stack([space, fresh]), np.column_stack([image, product(fresh)])
    else:
        locked, values = np.column_stack([locked, ritz]), np.append(values, theta)
    order = np.argsort(-values, kind="stable")
    return values[order], locked[:, order]


@dataclass
class Whitening:
    """What turns vectors into their components."""

    count: int
    """Vectors it was fitted on."""
    origin: np.ndarray
    """One of these vectors; differences from it lose no digits, however far from zero the vectors lie."""
    shift: np.ndarray
    """Their mean, less `origin`."""
    directions: np.ndarray
    """Unit eigenvectors of the covariance as columns."""
    variances: np.ndarray
    """Eigenvalues, falling."""
    total_variance: float
    deviation: float
    """Largest entry of the components' covariance minus the identity, measured on all vectors."""

    @property
    def explained(self) -> np.ndarray:
        """Share of the total variance that each component has."""
        return self.variances / self.total_variance if self.total_variance else self.variances

    def totals(self) -> list[int]:
        """Sum of the vectors in each dimension; exact for whole numbers."""
        return [self.count * round(o) + round(self.count * s) for o, s in zip(self.origin.tolist(), self.shift.tolist())]


def fit_whitening(vectors: DataFrame, store: RunFolder, components: int = COMPONENTS) -> Whitening:
    """Fit the leading `components` on the column `vector` of all `vectors`, arrays of numbers.

    Vectors that are null or hold nulls or non-finite numbers are left out;
    shorter ones are filled up with zeros to the longest.
    Repeated rows count each time.  There are no more components than
    dimensions; without rows there are none.

    A task hands on one row per dimension and pass, which Spark adds up, and
    the driver holds a few directions only.
    """
    usable = vectors.where(finite(F.col("vector"))).select("vector")
    width = longest(usable)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([to_binary(matrix(batch.column("vector"), width))], ["x"])

    rows = store(usable.mapInArrow(packed, "x binary"), "vectors")
    first = rows.first() if width else None
    if first is None:
        none = np.zeros(0)
        return Whitening(0, none, none, np.zeros((0, 0)), none, 0.0, 0.0)
    origin = np.frombuffer(bytes(first.x))

    def summed(function: Callable[[np.ndarray], np.ndarray], columns: int) -> np.ndarray:
        """Sum over all tasks of `function`, which makes a matrix with a row per dimension of some vectors less `origin`."""

        def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((width, columns))
            for batch in batches:
                total += function(from_binary(batch.column("x"), np.float64, width) - origin)
            ends = np.arange(width + 1, dtype=np.int32) * columns
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), pa.ListArray.from_arrays(ends, total.ravel())], ["place", "sums"])

        parts = rows.mapInArrow(partial, "place bigint, sums array<double>")
        found = parts.groupBy("place").agg(F.array(*(F.sum(F.col("sums")[i]) for i in range(columns))).alias("sums")).collect()
        return np.array([r.sums for r in sorted(found, key=lambda r: r.place)])

    count, shift = summed(lambda x: np.column_stack([np.full(width, float(len(x))), x.sum(axis=0)]), 2).T
    count, shift = int(count[0]), shift / count[0]
    total = summed(lambda x: ((x - shift) ** 2).sum(axis=0)[:, None], 1).sum() / count

    def product(directions: np.ndarray) -> np.ndarray:
        def multiply(x: np.ndarray) -> np.ndarray:
            centred = x - shift
            return centred.T @ (centred @ directions)

        return summed(multiply, directions.shape[1]) / count

    values, directions = leading_pairs(product, width, min(components, width))
    spread = np.sqrt(np.where(values > ACCURACY * values[0], values, np.inf))
    covariance = directions.T @ product(directions) / np.outer(spread, spread)
    error = float(np.abs(covariance - np.diag((spread < np.inf).astype(float))).max())
    return Whitening(count, origin, shift, directions, np.maximum(values, 0), float(total), error)


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """`id` and `components`, an array of numbers, of `vectors` (`id`, `vector`), which need not be those the model saw.

    Components in which the fitted vectors do not vary are null.  Vectors that
    `fit_whitening` would leave out, or with more dimensions than it saw, give
    no row.
    """
    width = len(model.origin)
    varies = model.variances > ACCURACY * model.variances.max(initial=0)
    turn = model.directions / np.sqrt(np.where(varies, model.variances, 1))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (matrix(batch.column("vector"), width) - model.origin - model.shift) @ turn
            ends = np.arange(len(found) + 1, dtype=np.int32) * len(varies)
            values = pa.array(found.ravel(), mask=np.tile(~varies, len(found)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.ListArray.from_arrays(ends, values)], ["id", "components"])

    usable = vectors.where(finite(F.col("vector")) & (F.size("vector") <= width)).select("id", "vector")
    return usable.mapInArrow(project, usable.select("id").schema.add("components", ArrayType(DoubleType())))
