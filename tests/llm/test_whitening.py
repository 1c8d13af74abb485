"""Whitened embeddings against numpy's own eigenvectors and exact whole-number sums."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from examflow.llm.whitening import leading_components, usable_vectors, whiten, whitened_embeddings

SCHEMA = "vec_id long, embedding array<double>, n int"


def clustered_matrix(values: list[float], seed: int = 3) -> np.ndarray:
    basis, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))
    return (basis * values) @ basis.T


@pytest.mark.parametrize(
    "values",
    [
        [9, 7, 5, 3, 1, 0.5, 0.1, 0.01, 0.001, 0],
        [5, 5, 5, 5, 2, 2, 1, 1, 1, 0],
        [1, 1 - 1e-9, 1 - 2e-9, 1 - 3e-9, 1e-5, 1e-5, 1e-6, 0, 0, 0],
        [1e6, 1, 1, 1e-3, 0, 0, 0, 0, 0, 0],
    ],
)
def test_components_of_close_and_equal_eigenvalues(values):
    matrix = clustered_matrix(values)
    found, vectors = leading_components(matrix, 8)
    assert np.allclose(found, sorted(values, reverse=True)[:8], atol=1e-13 * max(values))
    assert np.abs(vectors.T @ vectors - np.eye(8)).max() < 1e-13
    assert np.abs(matrix @ vectors - vectors * found).max() < 2e-14 * max(values) * 10


@pytest.mark.parametrize("matrix", [np.diag([3.0, 1, 2, 2]), np.zeros((3, 3)), np.array([[4.0]]), np.full((5, 5), 2.0)])
def test_components_of_plain_matrices(matrix):
    found, vectors = leading_components(matrix, len(matrix))
    assert np.allclose(found, np.linalg.eigvalsh(matrix)[::-1], atol=1e-13)
    assert np.abs(vectors.T @ vectors - np.eye(len(matrix))).max() < 1e-13
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-13


def brute_force(vectors: list[list[float]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[int]]:
    x = np.floor(1024 * np.array(vectors)).astype(np.int64) + 100_000
    centred = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(x))
    order = np.argsort(-values)[:8]
    n, sums = len(x), x.sum(axis=0)
    exact = [sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, sums, strict=True)) for row in x]
    return centred @ directions[:, order] / np.sqrt(values[order]), values[order] / values.sum(), x, exact


def test_whitened_values_match_brute_force(spark, sf001):
    rows = usable_vectors(spark.read.parquet(f"{sf001}/embeddings.parquet")).orderBy("vec_id").collect()
    want, explained, _, exact = brute_force([row.embedding for row in rows])
    got = whitened_embeddings(spark, sf001).orderBy("vec_id", "component").collect()
    assert [row.vec_id for row in got[::8]] == [row.vec_id for row in rows]
    values = np.array([row.whitened for row in got]).reshape(-1, 8)
    signs = np.sign((values * want).sum(axis=0))
    assert np.abs(values * signs - want).max() < 1e-7
    assert np.allclose([row.explained for row in got[:8]], explained, rtol=1e-9)
    assert [row.deviation for row in got[::8]] == exact
    assert 0 <= got[0].identity_error < 1e-9


def test_odd_vectors(spark):
    usual = [[float(i % 3), float(i % 5), float(i * i % 7)] for i in range(20)]
    odd = [None, [], [1.0, None, 2.0], [1.0, float("nan"), 2.0], [float("inf"), 0.0, 0.0], [1.0, 2.0]]
    rows = [(i, v, 1) for i, v in enumerate(usual)] + [(None, usual[0], 2), (3, usual[3], 3)]
    table = spark.createDataFrame(rows + [(100 + i, v, 4) for i, v in enumerate(odd)], SCHEMA)
    got = whiten(table.withColumn("component", F.lit("x"))).collect()
    assert len(got) == 22 * 3 and {row.n for row in got} == {22}
    assert sum(row.vec_id is None for row in got) == 3 and sum(row.vec_id == 3 for row in got) == 6


def test_vectors_without_variance(spark):
    rows = whiten(spark.createDataFrame([(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 0)], SCHEMA)).collect()
    assert [(r.deviation, r.whitened, r.explained, r.identity_error) for r in rows] == [(0, None, None, None)] * 4
    line = whiten(spark.createDataFrame([(i, [float(i), 0.0], 0) for i in range(4)], SCHEMA)).orderBy("vec_id", "component")
    assert [r.whitened is None for r in line.collect()] == [False, True] * 4
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0


def test_distances_beyond_64_bits_are_null(spark):
    rows = whiten(spark.createDataFrame([(1, [1e300, 0.0], 0), (2, [0.0, 0.0], 0), (3, [0.0, 1.0], 0)], SCHEMA))
    assert {row.deviation for row in rows.collect()} == {None}
