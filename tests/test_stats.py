"""Column statistics against NumPy, and their null and constant-column rules."""

import math

import numpy as np

from lessonlens.operators import stats


def test_correlations_match_numpy_with_nulls_as_zero(spark):
    rows = [(1.0, 2.0, 5.0, 3.0), (2.0, None, 5.0, 1.0), (3.0, 7.0, 5.0, 4.0),
            (4.0, 8.0, 5.0, None), (4.0, 8.0, 5.0, None)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    got = {(r.col_a, r.col_b): r.corr for r in stats.correlation_matrix(df, "abcd").collect()}
    data = np.array([[0.0 if v is None else v for v in r] for r in rows])
    for i, x in enumerate("abcd"):
        for j, y in enumerate("abcd"):
            if "c" in (x, y):
                assert got[(x, y)] is None          # constant column
            else:
                assert math.isclose(got[(x, y)], np.corrcoef(data[:, i], data[:, j])[0, 1],
                                    rel_tol=1e-9)
    assert got[("a", "a")] == 1.0 and got[("a", "b")] == got[("b", "a")]
    pairwise = {(r.col_a, r.col_b): r.corr for r in
                stats.correlation_matrix(df, "ab", nulls="pairwise").collect()}
    keep = [r for r in rows if r[1] is not None]
    expected = np.corrcoef([r[0] for r in keep], [r[1] for r in keep])[0, 1]
    assert math.isclose(pairwise[("a", "b")], expected, rel_tol=1e-9)


def test_describe_and_line_fit(spark):
    df = spark.createDataFrame([(1, 3.0), (2, 5.0), (3, 7.5), (None, 1.0)], "x int, y double")
    desc = {r.column_name: r for r in stats.describe_columns(df, ["x", "y"]).collect()}
    assert desc["x"]["count"] == 3 and desc["x"]["mean"] == 2.0 and desc["x"]["stddev"] == 1.0
    assert desc["y"]["min"] == 1.0 and desc["y"]["max"] == 7.5
    fit = stats.least_squares_line(df, "x", "y").first()
    slope, intercept = np.polyfit([1, 2, 3], [3.0, 5.0, 7.5], 1)
    assert math.isclose(fit.slope, slope) and math.isclose(fit.intercept, intercept)
    assert fit.n == 3 and 0 < fit.r2 <= 1
    flat = spark.createDataFrame([(1, 2.0), (1, 3.0)], "x int, y double")
    assert stats.least_squares_line(flat, "x", "y").first().slope is None
