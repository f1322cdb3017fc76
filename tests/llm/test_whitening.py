"""Whitening against a dense eigenvalue solver."""

import numpy as np
import pytest

from laborstat.llm.whitening import leading_eigenvectors, minres, whiten


def test_minres_solves_each_column():
    rng = np.random.default_rng(4)
    a = rng.normal(size=(12, 12))
    a, b, shift = a + a.T, rng.normal(size=(12, 3)), np.array([0.0, 0.5, 9.0])
    found = minres(lambda x: a @ x - shift * x, b, 12)
    assert np.allclose(a @ found - shift * found, b, atol=1e-6)


@pytest.mark.parametrize("size,wanted,kind", [(64, 32, "spread"), (200, 7, "spread"), (30, 5, "ties"), (10, 10, "flat"), (1, 3, "spread"), (20, 8, "zero")])
def test_eigenvectors_reach_double_precision(size, wanted, kind):
    rng = np.random.default_rng(size)
    values = {"spread": 1.1 ** -np.arange(size), "ties": np.repeat([5.0, 2.0, 1.0], size // 3 + 1)[:size], "flat": np.ones(size), "zero": np.zeros(size)}[kind]
    q = np.linalg.qr(rng.normal(size=(size, size)))[0]
    a = (q * values) @ q.T
    found, axes = leading_eigenvectors(lambda x: a @ x, size, wanted)
    wanted = min(wanted, size)
    assert np.allclose(found, values[:wanted], atol=1e-13)
    assert np.abs(a @ axes - axes * found).max() < 1e-13
    assert np.abs(axes.T @ axes - np.eye(wanted)).max() < 1e-13


def test_whitened_vectors_agree_with_a_dense_solver(spark):
    rng = np.random.default_rng(8)
    x = np.floor(rng.normal(size=(400, 9)) @ rng.normal(size=(9, 9)) * 40).astype(np.int64) + 1_000_000
    rows = [(i, v, 0) for i, v in enumerate(x.tolist())] + [(None, x[0].tolist(), 0), (1, x[1].tolist(), 0), (900, [1, 2], 0), (901, [], 0), (902, None, 0)]
    out = whiten(spark.createDataFrame(rows, "id long, vector array<long>, size int").repartition(4), components=5).toPandas()
    x = np.concatenate([x, x[:2]])
    n, sums = len(x), x.sum(axis=0)
    assert len(out) == n * 5 and set(out["n"]) == {n}
    exact = ((n * x - sums) ** 2).sum(axis=1)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    for c in range(5):
        own = out[(out["component"] == c + 1) & out["id"].notna()].drop_duplicates("id").sort_values("id")
        expected = (x[:400] - x.mean(axis=0)) @ axes[:, -1 - c] / np.sqrt(values[-1 - c])
        assert min(np.abs(own["whitened"] - s * expected).max() for s in (1, -1)) < 1e-8
        assert own["deviation"].tolist() == exact[:400].tolist()
        assert own["explained"].iloc[0] == pytest.approx(values[-1 - c] / values.sum(), rel=1e-10)
    assert out["identity_error"].max() < 1e-9


def test_vectors_without_variance_and_no_vectors(spark):
    one = whiten(spark.createDataFrame([(1, [5, 6])], "id long, vector array<long>")).collect()
    assert [(r.component, r.n, r.deviation, r.whitened, r.explained, r.identity_error) for r in one] == [(c, 1, 0, None, None, None) for c in (1, 2)]
    line = whiten(spark.createDataFrame([(i, [i, 7]) for i in range(4)], "id long, vector array<long>")).collect()
    assert {(r.component, r.whitened is None) for r in line} == {(1, False), (2, True)}
    assert whiten(spark.createDataFrame([], "id long, vector array<long>")).isEmpty()
