"""Whitened embeddings against a full eigendecomposition."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from stowage.llm import whitening


def whitened(spark, rows):
    table = spark.createDataFrame([*enumerate(rows)], "vec_id long, embedding array<float>")
    # Columns of the operator's own names must not disturb it.
    return whitening.whiten(table.withColumn("x", F.lit(1)).withColumn("value", F.lit("y"))).collect()


def test_equals_a_full_decomposition(spark):
    chance = np.random.default_rng(2)
    vectors = (chance.standard_normal((80, 6)) * [3, 2, 1, 0.5, 0.2, 0.1]).astype("f4").tolist()
    odd = [None, [None] + [0.0] * 5, [float("nan")] * 6, [float("inf")] * 6, [1.0], vectors[0], vectors[0]]
    rows = whitened(spark, vectors + odd)
    steps = np.floor(np.array(vectors, np.float64) * 256).astype(int)
    n, sums = len(steps), steps.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(steps.T, bias=True))
    assert len(rows) == 4 * (len(vectors) + 2)
    for row in rows:
        own = steps[row["vec_id"] if row["vec_id"] < n else 0]
        at = -row["component"]
        expected = (own - sums / n) @ directions[:, at] / np.sqrt(values[at])
        assert row["n"] == n and row["deviation"] == ((n * own - sums) ** 2).sum()
        assert abs(row["whitened"]) == pytest.approx(abs(expected), abs=1e-9)
        assert row["explained"] == pytest.approx(values[at] / values.sum(), rel=1e-9)
        assert row["identity_error"] < 1e-9
    for component in range(1, 5):
        signs = {
            np.sign(r["whitened"] * ((steps[r["vec_id"]] - sums / n) @ directions[:, -component]))
            for r in rows if r["component"] == component and r["vec_id"] < n and abs(r["whitened"]) > 1e-6
        }
        assert len(signs) == 1


def test_directions_without_variance_are_left_out(spark):
    assert whitened(spark, []) == []
    assert whitened(spark, [None, []]) == []
    assert whitened(spark, [[1.0, 2.0]] * 3) == []
    assert {r["component"] for r in whitened(spark, [[1.0, 2.0], [3.0, 2.0], [2.0, 2.0]])} == {1}


def test_a_deviation_beyond_a_long_is_null(spark):
    rows = whitened(spark, [[1e12, 0.0], [-1e12, 1.0], [0.0, 5.0]])
    assert {r["deviation"] for r in rows if r["vec_id"] < 2} == {None}
    assert all(r["identity_error"] < 1e-4 for r in rows)


@pytest.mark.parametrize("shift", [-3.5, -0.5, 0.5, 1.0 - 1e-9, 1.0 + 1e-9, 40.0])
def test_pivots_count_eigenvalues(shift):
    chance = np.random.default_rng(4)
    turned, _ = np.linalg.qr(chance.standard_normal((9, 9)))
    values = np.array([-3, -3, 0, 0, 1, 1, 1, 7, 30.0])
    assert whitening.count_above(turned @ np.diag(values) @ turned.T, shift) == (values > shift).sum()
    assert whitening.count_above(np.array([[0, 1.0], [1, 0]]), 0) == 1


def test_equal_eigenvalues_are_all_found():
    values, vectors = whitening.largest_eigenpairs(np.diag([5.0, 1, 1, 1, 1, 1]), 4)
    assert values == pytest.approx([5, 1, 1, 1])
    assert vectors.T @ vectors == pytest.approx(np.eye(4), abs=1e-12)
