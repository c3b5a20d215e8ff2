"""Whitened embeddings against numpy's own eigenvalues, and what happens to odd vectors."""

import numpy as np
import pytest

from hirelens.llm.whitening import leading_eigenpairs, on_grid, whiten

SCHEMA = "vec_id long, embedding array<float>, x string, n string"


def covariance(eigenvalues, seed=1):
    q, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(eigenvalues),) * 2))
    matrix = q @ np.diag(eigenvalues) @ q.T
    return (matrix + matrix.T) / 2


@pytest.mark.parametrize(
    "eigenvalues",
    [
        np.geomspace(1, 1e-6, 40),
        [5.0, 5.0, 5.0, 3.0, 3.0, *[1.0] * 20],
        [5.0, 5 - 1e-12, 5 - 1e-9, 3.0, 3 - 1e-14, *[1e-6] * 20],
        [2.0, 1.0, 0.0, 0.0, 0.0],
        [7.0],
        [0.0, 0.0],
    ],
)
def test_eigenpairs_equal_numpys(eigenvalues):
    matrix = covariance(eigenvalues)
    values, vectors = leading_eigenpairs(matrix, 16)
    expected = [e for e in np.linalg.eigvalsh(matrix)[::-1][:16] if e > 1e-13 * max(eigenvalues)]
    np.testing.assert_allclose(values, expected, rtol=1e-9, atol=1e-13)
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
    np.testing.assert_allclose(matrix @ vectors, vectors * values, atol=1e-12)


def test_whitened_rows_equal_a_plain_projection(spark):
    draw = np.random.default_rng(5)
    vectors = draw.standard_normal((300, 6)) * [3, 2, 1, 1, 0.5, 0.1] + 20
    vectors = np.concatenate([vectors, vectors[:40], vectors[:1].repeat(50, axis=0)]).astype(np.float32)
    rows = [(i, v.tolist(), "x", "x") for i, v in enumerate(vectors)]
    odd = [[float("nan")] * 6, None, [], [1.0] * 5 + [None], [float("inf")] * 6, [1.0, 2.0]]
    rows += [(1000 + i, v, "x", "x") for i, v in enumerate(odd)]
    found = whiten(on_grid(spark.createDataFrame(rows, SCHEMA)), 4).toPandas()

    x = np.floor(64 * vectors.astype(float)).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    sums = fit.sum(axis=0)
    values, _ = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert sorted(found["id"].unique()) == list(range(len(vectors)))
    assert found.groupby("id")["component"].apply(list).map(lambda c: sorted(c) == [1, 2, 3, 4]).all()
    assert (found["n"] == len(fit)).all()
    exact = [sum((len(fit) * int(a) - int(s)) ** 2 for a, s in zip(row, sums, strict=True)) for row in x]
    assert found.drop_duplicates("id").sort_values("id")["deviation"].tolist() == exact
    table = found.pivot(index="id", columns="component", values="whitened").to_numpy()
    np.testing.assert_allclose(np.cov(np.unique(np.round(table, 9), axis=0).T, bias=True), np.eye(4), atol=1e-6)
    share = found.drop_duplicates("component").sort_values("component")["explained"]
    np.testing.assert_allclose(share, values[::-1][:4] / values.sum(), rtol=1e-9)
    assert found["identity_error"].nunique() == 1 and found["identity_error"][0] < 1e-9


def test_large_entries_and_tables_without_variance(spark):
    huge = [(1, [1e30, 0.0], "", ""), (2, [-1e30, 1.0], "", ""), (3, [0.0, 2.0], "", "")]
    found = whiten(on_grid(spark.createDataFrame(huge, SCHEMA))).collect()
    assert {r["deviation"] for r in found if r["id"] == 1} == {None}
    for rows in ([], [(1, None, "", "")], [(1, [1.0, 2.0], "", ""), (2, [1.0, 2.0], "", "")]):
        assert whiten(on_grid(spark.createDataFrame(rows, SCHEMA))).collect() == []
