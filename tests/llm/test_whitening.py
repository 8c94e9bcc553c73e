"""Whitened vectors against floating-point eigenvectors, and exact parts against other exact methods."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest

from marketlake.llm import whitening


def slow_polynomial(matrix: np.ndarray) -> list[int]:
    """Coefficients, lowest first, by traces of powers."""
    size, m, coefficients = len(matrix), np.zeros_like(matrix), [1]
    for k in range(1, size + 1):
        m = matrix.dot(m) + np.diag([coefficients[0]] * size).astype(object)
        coefficients.insert(0, int(Fraction(-int(np.trace(matrix.dot(m))), k)))
    return coefficients


@pytest.mark.parametrize("rows", [[[0, 0, 1], [0, 2, 0], [1, 0, 3]], None])
def test_polynomial_and_roots(spark, rows):
    factor = np.random.default_rng(3).integers(-10**9, 10**9, (9, 12)).astype(object) if rows is None else np.array(rows, dtype=object)
    matrix = factor.dot(factor.T)
    coefficients = whitening.characteristic_polynomial(spark, matrix)
    assert coefficients == slow_polynomial(matrix)
    roots = whitening.Roots(coefficients)
    found = [roots.largest(k)[0] / 2**whitening.POINT for k in range(1, len(matrix) + 1)]
    assert np.allclose(found, np.linalg.eigvalsh(matrix.astype(float))[::-1], rtol=1e-9)


def check(found: list, vectors: dict) -> None:
    """``found`` whitens the codes of ``vectors``: exact deviations, and components of the right size and direction."""
    codes = {k: np.floor(64 * np.array(v)) + 1_000_000 for k, v in vectors.items()}
    fit = np.unique(np.stack(list(codes.values())), axis=0)
    n, mean = len(fit), fit.mean(axis=0)
    covariance = (fit - mean).T @ (fit - mean) / n
    parts = {row["vec_id"]: row for row in found}
    assert parts.keys() == codes.keys()
    whitened = np.array([parts[k]["whitened"] for k in codes])
    x = np.array(list(codes.values()))
    explained = found[0]["explained"]
    assert np.allclose(explained, np.linalg.eigvalsh(covariance)[::-1][: len(explained)] / np.trace(covariance))
    # A component is (x - mean) times an eigenvector over the root of its eigenvalue.
    directions = np.linalg.lstsq(x - mean, whitened, rcond=None)[0] * np.sqrt(np.array(explained) * np.trace(covariance))
    assert np.allclose(covariance @ directions, directions * (np.array(explained) * np.trace(covariance)), atol=1e-6)
    assert np.allclose(directions.T @ directions, np.eye(len(explained)), atol=1e-7)
    for k, row in parts.items():
        assert row["n"] == n and row["identity_error"] < 1e-9
        assert int(row["deviation"]) == sum((n * int(a) - int(s)) ** 2 for a, s in zip(codes[k], fit.sum(axis=0)))


def test_components_of_ordinary_vectors(spark):
    data = np.random.default_rng(5).normal(size=(60, 6)) * [1, 2, 3, 4, 5, 6]
    vectors = {i: v.tolist() for i, v in enumerate([*data, *data[:20]])}
    table = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<float>").withColumn("codes", whitening.quantized("embedding"))
    check(whitening.whiten(table, components=4).collect(), {k: np.array(v, np.float32).astype(float) for k, v in vectors.items()})


def test_equal_variances_give_orthogonal_components(spark):
    cross = [[1.0, 0.0, 0.0], [-1.0, 0.0, 0.0], [0.0, 1.0, 0.0], [0.0, -1.0, 0.0], [0.0, 0.0, 2.0], [0.0, 0.0, -2.0]]
    vectors = dict(enumerate(cross))
    table = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>").withColumn("codes", whitening.quantized("embedding"))
    check(whitening.whiten(table).collect(), vectors)


def test_odd_vectors(spark):
    # Made up for the test: unusable vectors, other lengths, equal ones, large numbers, and columns with clashing names.
    rows = [(1, None), (2, [1.0, None]), (3, [float("nan"), 1.0]), (4, [1e300, 1.0]), (5, [1.0]), (6, [1.0]), (7, []), (8, [1e9, 0.0]), (9, [0.0, -1e9]), (None, [0.0, 1.0])]
    table = spark.createDataFrame([(i, e, "x") for i, e in rows], "vec_id long, embedding array<double>, whitened string")
    table = table.withColumn("codes", whitening.quantized("embedding"))
    found = {row["vec_id"]: row for row in whitening.whiten(table).collect()}
    assert found.keys() == {5, 6, 7, 8, 9, None}
    assert {k: len(row["whitened"]) for k, row in found.items()} == {5: 0, 6: 0, 7: 0, 8: 2, 9: 2, None: 2}
    assert found[8]["n"] == 3 and found[5]["n"] == 1 and found[8]["identity_error"] < 1e-9
    assert whitening.whiten(table.limit(0)).count() == 0
