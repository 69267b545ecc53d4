"""Whitening against numpy's own eigenvalues, and exact integer deviations."""

from fractions import Fraction

import numpy as np
import pytest

from admart.llm import queries, whitening

SCHEMA = "vec_id long, embedding array<float>, whitened string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "taken") for i, v in vectors], SCHEMA)


def test_components_are_those_of_the_covariance():
    rng = np.random.default_rng(1)
    for n in (1, 2, 5, 16, 33):
        a = rng.normal(size=(n, max(1, n - n // 4))) * np.logspace(0, 2, max(1, n - n // 4))
        covariance = a @ a.T
        values, vectors = whitening.principal_components(covariance)
        assert len(values) == a.shape[1]
        assert np.allclose(values, np.linalg.eigvalsh(covariance)[::-1][: len(values)], rtol=1e-9, atol=1e-13 * values[0])
        assert np.allclose(covariance @ vectors, vectors * values, atol=1e-9 * values[0])
        assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)


def test_whitened_vectors_have_unit_covariance_and_exact_deviations(spark):
    rng = np.random.default_rng(2)
    good = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))).astype(np.float32)
    rows = list(enumerate(good.tolist()))
    odd = [(900, None), (901, [1.0, None, *[0.0] * 4]), (902, [float("nan")] * 6), (903, [float("inf")] + [0.0] * 5), (904, [1.0]), (905, []), (906, [1e30] * 6)]
    df = table(spark, rows + odd + [rows[5], (None, rows[7][1])])
    used = np.r_[good, good[[5]], good[[7]]].astype(float)
    model = whitening.fit(df, most=4)
    got = whitening.whiten(df, model).collect()
    assert len(got) == 302 and model.n == 302 and model.identity_error < 1e-9
    x = [[int(np.floor(1024 * c)) + 100_000 for c in v] for v in used]
    sums = [sum(c) for c in zip(*x)]
    assert sums == model.sums
    wanted = {i: sum((302 * a - s) ** 2 for a, s in zip(x[i], sums)) for i in range(300)}
    assert {r.vec_id: int(r.deviation) for r in got if r.vec_id is not None} == wanted
    values, vectors = np.linalg.eigh(np.cov(np.array(x, float).T, bias=True))
    assert np.allclose(model.eigenvalues, values[::-1][:4]) and np.allclose(model.explained, values[::-1][:4] / values.sum())
    mean = [float(Fraction(s, 302)) for s in sums]
    by_id = {r.vec_id: r.whitened for r in got}
    for j in range(4):
        own = (np.array(x[:300]) - mean) @ vectors[:, -1 - j] / np.sqrt(values[-1 - j])
        found = np.array([by_id[i][j] for i in range(300)])
        assert np.allclose(own, found, atol=1e-8) or np.allclose(own, -found, atol=1e-8)


def test_deviations_stay_exact_beyond_64_bits():
    x = np.array([[5, 10**12], [7, -(10**12)]])
    assert whitening.deviations(x, 2, [12, 0]) == [4 + 4 * 10**24] * 2


def test_tables_without_variance(spark):
    assert whitening.fit(table(spark, [])) is None
    assert whitening.whiten(table(spark, []), None).collect() == []
    same = table(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])
    model = whitening.fit(same)
    assert [(r.deviation, r.whitened) for r in whitening.whiten(same, model).collect()] == [("0", [])] * 2


def test_every_usable_vector_has_its_components(spark, odd_dir):
    got = queries.whitened_embeddings(spark, odd_dir)
    assert got.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    rows = got.collect()
    assert len(rows) == 8 * rows[0].n and {r.component for r in rows} == set(range(1, 9))
    assert rows[0].identity_error < 1e-4
    white = np.array([r.whitened for r in sorted(rows, key=lambda r: r.component)]).reshape(8, -1)
    assert np.allclose((white**2).mean(axis=1), 1)
    assert sum({r.component: r.explained for r in rows}.values()) == pytest.approx(sum({r.explained for r in rows}))
