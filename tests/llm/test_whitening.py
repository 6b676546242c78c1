"""Whitened vectors against a direct computation, on vectors made up for the tests."""

import numpy as np
import pytest

from lessonlens.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, x string, width int"


def table(spark, vectors, first_id=0):
    return spark.createDataFrame([(i, v, "x", 3) for i, v in enumerate(vectors, first_id)], SCHEMA)


@pytest.mark.parametrize("values", [np.array([[5]]), np.array([[-3, 7, 0], [2 ** 40, -1, 0], [1, 1, 0]]),
                                    np.random.default_rng(1).integers(-2 ** 46, 2 ** 46, (200, 5)),
                                    np.random.default_rng(2).integers(0, 3, (1000, 4)) + 10 ** 12])
def test_cross_products_are_exact(values):
    whole = values.astype(object)
    assert (whitening.cross_products(values.astype(np.int64)) == whole.T @ whole).all()


def test_whitened_vectors_match_direct_computation(spark):
    rng = np.random.default_rng(3)
    good = (rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6)) + 3).tolist()
    good += good[:50] + [good[0]] * 200
    bad = [None, [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] + [0.0] * 5]
    points = whitening.whole_components(table(spark, good).union(table(spark, bad, 9000)))
    fitted = whitening.fit_whitening(points, components=4)
    rows = whitening.whitened_vectors(points, fitted).orderBy("vec_id", "component").collect()

    x = np.floor(np.array(good) * 64).astype(np.int64) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = distinct - distinct.mean(axis=0)
    variances, axes = np.linalg.eigh(centred.T @ centred / n)
    white = (x - distinct.mean(axis=0)) @ axes[:, ::-1][:, :4] / np.sqrt(variances[::-1][:4])
    assert len(rows) == 4 * len(good)
    assert {r.n for r in rows} == {n} and rows[0].identity_error < 1e-9
    assert [r.deviation for r in rows[::4]] == ((n * x - sums) ** 2).sum(axis=1).tolist()
    np.testing.assert_allclose(np.abs([r.whitened for r in rows]), np.abs(white.ravel()), atol=1e-9)
    np.testing.assert_allclose([r.explained for r in rows[:4]], variances[::-1][:4] / variances.sum(), rtol=1e-9)


def test_vectors_without_variance_short_ones_and_huge_values(spark):
    same = whitening.whole_components(table(spark, [[1.0, 2.0], [1.0, 2.0]]))
    rows = whitening.whitened_vectors(same, whitening.fit_whitening(same)).collect()
    assert [(r.component, r.n, r.deviation, r.whitened, r.explained) for r in rows] == [(1, 1, 0, 0, 0), (2, 1, 0, 0, 0)] * 2
    mixed = whitening.whole_components(table(spark, [[1.0], [1.0, 0.0], [], [1e300, -1e300]]))
    assert mixed.select("x").distinct().count() == 3
    rows = whitening.whitened_vectors(mixed, whitening.fit_whitening(mixed)).collect()
    assert len(rows) == 8 and all(r.deviation is None for r in rows) and rows[0].identity_error < 1e-4


def test_no_vectors(spark):
    for vectors in ([], [None], [[]]):
        points = whitening.whole_components(table(spark, vectors))
        assert whitening.whitened_vectors(points, whitening.fit_whitening(points)).count() == 0
