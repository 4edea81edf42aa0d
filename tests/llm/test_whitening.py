"""Whitening against a dense eigensolver, and on odd rows."""

import numpy as np
import pytest

from tallyspark.llm.whitening import main_directions, whiten, whitening_job


@pytest.mark.parametrize("width", [1, 2, 5, 64])
def test_directions_of_dense_matrices(width):
    random = np.random.default_rng(width)
    for spread in (0, 1, 6):
        r = np.triu(random.normal(size=(width, width))) * 10.0 ** random.uniform(-spread, spread, width)
        values, directions = main_directions(r, 4)
        _, singular, right = np.linalg.svd(r)
        assert np.allclose(values, singular ** 2, rtol=1e-9, atol=1e-24 * singular[0] ** 2)
        assert np.allclose(np.abs(np.sum(directions * right[:directions.shape[1]].T, 0)), 1, atol=1e-12)


def test_directions_of_equal_values_and_of_few_ranks():
    random = np.random.default_rng(1)
    turn, _ = np.linalg.qr(random.normal(size=(6, 6)))
    for values in ([3, 3, 3, 3, 1, 1], [1] * 6, [5, 5, 0, 0, 0, 0], [2, 1, 0, 0, 0, 0]):
        r = np.linalg.qr(np.diag(np.array(values, float)) @ turn, "r")
        found, directions = main_directions(r, 4)
        assert np.allclose(found, np.array(values) ** 2, atol=1e-12)
        assert directions.shape[1] == min(4, np.count_nonzero(values))
        assert np.allclose(directions.T @ directions, np.eye(directions.shape[1]), atol=1e-12)
        assert np.allclose(r.T @ r @ directions, directions * found[:directions.shape[1]], atol=1e-10)
    assert main_directions(np.zeros((3, 3)), 2)[1].shape == (3, 0)


def reference(rows):
    kept = {k: np.floor(256 * np.array(v, np.float32).astype(float)).astype(int) for k, v in rows
            if v is not None and len(v) == 3 and all(c is not None and np.isfinite(c) for c in v)}
    fit = np.unique(list(kept.values()), axis=0)
    n, mean = len(fit), fit.mean(0)
    e, v = np.linalg.eigh(np.cov(fit.T, bias=True))
    e, v = e[::-1], v[:, ::-1]
    return {(k, c + 1): (n, int(((n * x - fit.sum(0)) ** 2).sum()), abs((x - mean) @ v[:, c] / np.sqrt(e[c])), e[c] / e.sum())
            for k, x in kept.items() for c in range(3)}


def test_rows(spark):
    random = np.random.default_rng(3)
    rows = [(k, [float(c) for c in random.normal(size=3) * (3, 1, 0.2)]) for k in range(200)]
    rows += [(k, [0.5, -0.5, 0.0]) for k in range(200, 300)]
    rows += [(300, None), (301, []), (302, [1.0, None, 2.0]), (303, [1.0, float("nan"), 2.0]), (304, [float("inf"), 0.0, 0.0]), (305, [1.0])]
    df = spark.createDataFrame([(k, v, "a", 1) for k, v in rows], "vec_id long, embedding array<float>, x string, id int").repartition(40)
    got = {(r.vec_id, r.component): r for r in whiten(df).collect()}
    expected = reference(rows)
    assert got.keys() == expected.keys()
    for key, (n, deviation, whitened, explained) in expected.items():
        r = got[key]
        assert (r.n, r.deviation) == (n, deviation) and r.identity_error < 1e-9
        assert abs(abs(r.whitened) - whitened) < 1e-9 and abs(r.explained - explained) < 1e-9
    assert whiten(df.limit(0)).count() == 0
    assert whiten(df.filter("vec_id between 200 and 210")).count() == 0


def test_table(spark, odd):
    got = whitening_job(spark, odd).collect()
    assert {r.component for r in got} == {1, 2, 3, 4} and got[0].identity_error < 1e-9
