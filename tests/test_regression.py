import math

import numpy as np

from plotwise.functions.distributions import t_quantile, t_two_sided
from plotwise.operators import regression as REG


def test_t_distribution_closed_forms():
    # df = 1 is the Cauchy distribution; df = 2 has a closed-form tail.
    assert math.isclose(t_two_sided(1.0, 1), 0.5, rel_tol=1e-12)
    t = 1.7
    assert math.isclose(t_two_sided(t, 2), 1 - t / math.sqrt(2 + t * t), rel_tol=1e-12)
    assert math.isclose(t_quantile(0.975, 1), math.tan(math.pi * 0.475), rel_tol=1e-9)
    assert abs(t_quantile(0.975, 1e7) - 1.959963984540054) < 1e-5


def test_aliased_columns_are_dropped(spark):
    rows = [(float(a), 1.0 + 2.0 * a, 2.0 * a, 0.0) for a in range(10)]
    df = spark.createDataFrame(rows, "a double, y double, b double, c double")
    m = REG.fit(df, "y", ["a", "b", "c"])
    coef = {r[0]: r[1] for r in m.coefficients()}
    assert math.isclose(coef["intercept"], 1.0, abs_tol=1e-9)
    assert math.isclose(coef["a"], 2.0, rel_tol=1e-12)
    assert coef["b"] is None and coef["c"] is None


def test_matches_numpy_least_squares(spark):
    rng = np.random.default_rng(7)
    n = 300
    x = rng.normal(size=(n, 3)) * [1.0, 50.0, 1e4] + [0, 2000, 5e5]
    y = 3 + x @ [2.0, -0.5, 0.01] + rng.normal(size=n)
    df = spark.createDataFrame([tuple(map(float, (*x[i], y[i]))) for i in range(n)], "a double, b double, c double, y double")
    m = REG.fit(df, "y", ["a", "b", "c"])
    X = np.column_stack([np.ones(n), x])
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    resid = y - X @ beta
    sigma2 = resid @ resid / (n - 4)
    se = np.sqrt(np.diag(np.linalg.inv(X.T @ X)) * sigma2)
    got = m.coefficients()
    for (name, est, s, t, p), b, e in zip(got, beta, se):
        assert math.isclose(est, b, rel_tol=1e-8, abs_tol=1e-9)
        assert math.isclose(s, e, rel_tol=1e-6)
    assert math.isclose(m.r2, 1 - resid @ resid / ((y - y.mean()) @ (y - y.mean())), rel_tol=1e-9)
    assert m.rank == 4 and m.df_resid == n - 4


def test_fixed_effects_match_dummy_regression(spark):
    rng = np.random.default_rng(3)
    n = 200
    g = rng.integers(0, 4, size=n)
    a = rng.normal(size=n)
    const_in_group = np.array([10.0, 20.0, 30.0, 40.0])[g]
    y = np.array([1.0, 5.0, -2.0, 3.0])[g] + 1.5 * a + rng.normal(size=n) * 0.1
    rows = [(f"g{int(g[i])}", float(a[i]), float(const_in_group[i]), float(y[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "grp string, a double, t double, y double")
    fe = REG.fit_fixed_effects(df, "y", ["a", "t"], "grp")
    D = np.column_stack([(g == k).astype(float) for k in range(4)] + [a])
    beta, *_ = np.linalg.lstsq(D, y, rcond=None)
    assert math.isclose(fe.model.beta[0], beta[4], rel_tol=1e-9)
    assert math.isnan(fe.model.beta[1])
    ints = {r["grp"]: r["intercept"] for r in fe.intercepts.collect()}
    for k in range(4):
        assert math.isclose(ints[f"g{k}"], beta[k], rel_tol=1e-9, abs_tol=1e-9)


def test_kfold_fits_equal_refits(spark):
    rng = np.random.default_rng(11)
    n = 120
    x = rng.normal(size=(n, 2))
    y = 1 + x @ [0.5, -1.0] + rng.normal(size=n)
    fold = np.arange(n) % 4 + 1
    df = spark.createDataFrame([(int(fold[i]), float(x[i, 0]), float(x[i, 1]), float(y[i])) for i in range(n)],
                               "fold int, a double, b double, y double")
    fits = REG.kfold_fits(df, "y", ["a", "b"], "fold")
    for f in range(1, 5):
        tr = fold != f
        X = np.column_stack([np.ones(tr.sum()), x[tr]])
        beta, *_ = np.linalg.lstsq(X, y[tr], rcond=None)
        assert math.isclose(fits[f].intercept, beta[0], rel_tol=1e-9)
        assert np.allclose(fits[f].beta, beta[1:], rtol=1e-9)
