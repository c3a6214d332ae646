"""Whiten embeddings: their strongest directions, scaled so that each varies by one.

Entries are rounded down to steps of 1/256 and every distinct vector counts once, so copies
don't pull the directions towards themselves. Spark adds up the covariance of these vectors
in two passes, the second around the exact mean. What is left is a small symmetric matrix.

Its eigenvectors come from contour integration (the FEAST method): around an interval of
eigenvalues, the integral of the shifted inverse maps any vectors onto the eigenvectors of
the interval, and a small eigenproblem tells them apart. The signs of the pivots of a
shifted elimination count the eigenvalues above the shift. So they find an interval around
the largest ones and prove afterwards that none was missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.session import write_and_reread

COMPONENTS = 4
#: Steps to one that entries are rounded down to.
STEPS = 256
# An eigenvalue below this share of all variance is a rounding error.
_NOTHING = 1e-13


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric ``matrix`` are greater than ``shift``.

    Symmetric elimination keeps the number of positive eigenvalues. The pivot is the largest
    diagonal entry, or two rows with a larger entry between them: one eigenvalue of such a
    pair is positive and one negative.
    """
    left, above = matrix - shift * np.eye(len(matrix)), 0
    while len(left):
        size = np.abs(left)
        diagonal = size.diagonal().copy()
        np.fill_diagonal(size, 0)
        pivot = [int(diagonal.argmax())]
        if diagonal[pivot[0]] < 0.64 * size.max():
            pivot = [int(k) for k in np.unravel_index(size.argmax(), size.shape)]
            above += 1
        elif left[pivot[0], pivot[0]] == 0:
            break
        else:
            above += int(left[pivot[0], pivot[0]] > 0)
        rest = np.delete(np.arange(len(left)), pivot)
        across = left[np.ix_(pivot, rest)]
        left = left[np.ix_(rest, rest)] - across.T @ np.linalg.solve(left[np.ix_(pivot, pivot)], across)
    return above


def eigenpairs_between(matrix: np.ndarray, low: float, high: float, points: int = 16) -> tuple[np.ndarray, np.ndarray]:
    """The eigenvalues of a symmetric ``matrix`` in an interval, largest first, and their unit eigenvectors."""
    expected = count_above(matrix, low) - count_above(matrix, high)
    middle, radius = (low + high) / 2, (high - low) / 2
    nodes, shares = np.polynomial.legendre.leggauss(points)
    # Half a circle is enough: the other half gives the conjugate values.
    turns = np.exp(1j * np.pi * (nodes + 1) / 2)
    vectors = np.random.default_rng(1).standard_normal((len(matrix), min(len(matrix), 2 * expected + 2)))
    exact = 1e-14 * np.abs(matrix).sum(axis=1).max()
    for _ in range(50):
        basis = np.zeros_like(vectors)
        for turn, share in zip(turns, shares, strict=True):
            shifted = (middle + radius * turn) * np.eye(len(matrix)) - matrix
            basis += (share / 2 * radius * turn * np.linalg.solve(shifted, vectors)).real
        basis, _ = np.linalg.qr(basis)
        values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
        vectors = basis @ turned
        inside = (values > low) & (values <= high)
        errors = np.linalg.norm(matrix @ vectors - vectors * values, axis=0)[inside]
        if inside.sum() == expected and (errors <= exact * np.sqrt(len(matrix))).all():
            return values[inside][::-1], vectors[:, inside][:, ::-1]
    raise ArithmeticError(f"{inside.sum()} of {expected} eigenvalues between {low} and {high} were found")


def largest_eigenpairs(matrix: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``n`` largest eigenvalues of a covariance matrix and their eigenvectors; fewer if the others are zero."""
    total = float(np.trace(matrix))
    n = min(n, count_above(matrix, _NOTHING * total)) if total > 0 else 0
    if not n:
        return np.zeros(0), np.zeros((len(matrix), 0))

    def boundary(wanted: int) -> tuple[float, float]:
        """Close bounds, with ``wanted`` eigenvalues or more above the lower one and fewer above the upper one."""
        low, high = 0.0, 2 * total
        while high - low > 1e-3 * high:
            middle = (low + high) / 2
            low, high = (middle, high) if count_above(matrix, middle) >= wanted else (low, middle)
        return low, high

    low, high = boundary(n)[0], boundary(1)[1]
    low -= 0.01 * low
    values, vectors = eigenpairs_between(matrix, low, high + 0.01 * (high - low))
    return values[:n], vectors[:, :n]


def steps(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """``vec_id`` and ``x``, the vector in whole steps, of the rows that can be whitened.

    A null vector and one with a null, infinite or undefined entry can't. Nor can one with
    another number of entries than most have (of equally frequent ones, the larger counts).
    """
    value = F.transform(column, lambda c: c.cast("double"))
    finite = F.forall(value, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    usable = vectors.filter(F.col(column).isNotNull() & finite).select("vec_id", value.alias("value"))
    length = usable.groupBy(F.size("value").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    usable = usable.filter(F.size("value") == (length["length"] if length else 0))
    return usable.select("vec_id", F.transform("value", lambda c: F.floor(c * STEPS)).alias("x"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _added(fit: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``part`` over all vectors. Each task sends one row for each entry of it."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                values = part(_matrix(batch.column("x"))).ravel()
                total = values if total is None else total + values
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["entry", "value"])

    rows = fit.mapInArrow(add, f"entry long, value {kind}").groupBy("entry").agg(F.sum("value")).collect()
    return np.array([value for _, value in sorted(rows)])


def whiten(vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Each vector of ``vectors(vec_id, <column>)`` along the strongest directions of all.

    One row for each usable vector (see ``steps``) and component, from 1 on by falling
    variance: ``vec_id, component, n`` (distinct vectors), ``deviation`` (the squared distance
    from the mean, in steps and times ``n`` squared, exact; null if it exceeds a long),
    ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error`` (how far the covariance of the whitened distinct vectors is from the
    identity at most). Directions without variance are left out, so equal vectors and an
    empty table give no rows. Repeated rows each get theirs; other columns are left out.
    """
    rows = steps(vectors, column)
    fit = write_and_reread(rows.select("x").distinct(), "distinct_vectors")
    n = fit.count()
    sums = _added(fit, lambda x: x.sum(axis=0), "long")
    mean = sums / max(n, 1)

    def products(x: np.ndarray) -> np.ndarray:
        return (x - mean).T @ (x - mean)

    covariance = _added(fit, products, "double").reshape(len(sums), len(sums)) / max(n, 1)
    values, directions = largest_eigenpairs(covariance, components)
    scaled = directions / np.sqrt(values)
    explained = values / max(np.trace(covariance), 1e-300)

    def whitened_products(x: np.ndarray) -> np.ndarray:
        return ((x - mean) @ scaled).T @ ((x - mean) @ scaled)

    spread = _added(fit, whitened_products, "double").reshape(len(values), len(values)) / max(n, 1)
    error = float(np.abs(spread - np.eye(len(values))).max(initial=0))

    def deviations(x: np.ndarray) -> list:
        # 2 ** 31 is below the root of the largest long.
        far = n * np.abs(x.astype(float)).max() + np.abs(sums.astype(float)).max()
        if far * np.sqrt(len(sums)) < 2**31:
            return ((n * x - sums) ** 2).sum(axis=1).tolist()
        exact = ((n * x.astype(object) - sums.astype(object)) ** 2).sum(axis=1)
        return [value if value < 2**63 else None for value in exact]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for batch in batches:
            if not k or not batch.num_rows:
                continue
            x = _matrix(batch.column("x"))
            each = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id").take(pa.array(each)),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(each), n)),
                    pa.array(deviations(x), pa.int64()).take(pa.array(each)),
                    pa.array(((x - mean) @ scaled).ravel()),
                    pa.array(np.tile(explained, len(x))),
                    pa.array(np.full(len(each), error)),
                ],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    key = rows.schema["vec_id"].dataType.simpleString()
    columns = "component int, n long, deviation long, whitened double, explained double, identity_error double"
    return rows.mapInArrow(project, f"vec_id {key}, {columns}")


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """All embeddings along their four strongest directions."""
    return whiten(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
