"""Whitening against a dense eigenvalue routine."""

import numpy as np
import pytest

from moteflow.llm.whitening import eigenvalues_below, finite_vectors, fit_whitening, identity_error, leading_eigenpairs, whitened_vectors


@pytest.mark.parametrize("size", [1, 2, 33, 70])
def test_leading_eigenpairs(size):
    rows = np.random.default_rng(size).normal(size=(3 * size, size))
    matrix = rows.T @ rows
    values, vectors = leading_eigenpairs(matrix, 32)
    expected = np.linalg.eigvalsh(matrix)[::-1]
    assert np.allclose(values, expected[:32], rtol=1e-12)
    assert np.allclose(vectors @ vectors.T, np.eye(len(vectors)), atol=1e-12)
    assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-10 * expected[0])
    middle = (expected[0] + expected[-1]) / 2
    assert eigenvalues_below(matrix, middle) == np.count_nonzero(expected < middle)


def test_equal_and_zero_eigenvalues():
    values, vectors = leading_eigenpairs(np.diag([5.0, 1, 5, 0, 5, 1]), 32)
    assert np.allclose(values, [5, 5, 5, 1, 1]) and np.allclose(vectors @ vectors.T, np.eye(5), atol=1e-12)
    assert not len(leading_eigenpairs(np.zeros((3, 3)), 32)[0])


def test_whitened_rows_keep_their_columns(spark):
    rng = np.random.default_rng(2)
    made = rng.normal(size=(500, 6)) @ rng.normal(size=(6, 6)) + 1e6
    made[::3] = made[0]
    odd = [(900, None, 1.0), (901, [], 1.0), (902, [float("nan")] * 6, 1.0), (903, [None] * 6, 1.0), (904, [1.0] * 5, 1.0)]
    table = spark.createDataFrame([(i, v.tolist(), 1.0) for i, v in enumerate(made)] + odd, "vec_id long, embedding array<double>, whitened double")
    usable = finite_vectors(table)
    model = fit_whitening(usable, "embedding")
    rows = model.apply(usable, "embedding").collect()
    assert sorted(r.vec_id for r in rows) == list(range(500)) and len(rows[0].whitened) == 6
    values, vectors = np.linalg.eigh(np.cov(made.T, bias=True))
    expected = np.abs((made - made.mean(axis=0)) @ vectors[:, ::-1] / np.sqrt(values[::-1]))
    assert np.allclose(np.abs([r.whitened for r in sorted(rows, key=lambda r: r.vec_id)]), expected, atol=1e-6)
    assert identity_error(model, usable, "embedding") < 1e-6


def test_whole_table(spark, odd_dir):
    rows = whitened_vectors(spark, odd_dir).collect()
    made = {r.vec_id: np.floor(np.array(r.embedding, float) * 64).astype(int) + 1_000_000
            for r in finite_vectors(spark.read.parquet(f"{odd_dir}/embeddings.parquet")).collect()}
    total = sum(made.values())
    assert {(r.vec_id, r.component) for r in rows} == {(i, c) for i in made for c in range(1, 33)}
    assert all(r.n == len(made) and r.deviation == int(((len(made) * made[r.vec_id] - total) ** 2).sum()) for r in rows)
    assert all(r.identity_error < 1e-9 for r in rows)


def test_tables_without_components(spark, tmp_path):
    schema = "vec_id long, embedding array<float>"
    for name, rows in (("empty", []), ("one", [(1, [1.0, 2.0])]), ("equal", [(i, [1.0, 2.0]) for i in range(9)]), ("null", [(1, None)])):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}/embeddings.parquet")
        assert whitened_vectors(spark, f"{tmp_path}/{name}").count() == 0
