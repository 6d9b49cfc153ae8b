"""Split follow-up and growth models against row-by-row numpy versions."""

from __future__ import annotations

import math

import numpy as np
import pytest

from cohortlens.operators.growth import growth_models


def split_score(t, e, ch, other, beta, bounds):
    """Efron score of a Cox model whose first coefficients are effects of ``ch`` by period, a loop over event times."""
    total, last = np.zeros(len(beta)), len(bounds)
    for time in np.unique(t[e == 1]):
        period = int(np.searchsorted(bounds, time, side="left"))
        x = np.zeros((len(t), len(beta)))
        x[:, period], x[:, last + 1 :] = ch, other
        weight = np.exp(x @ beta) * (t >= time)
        dead = (t == time) & (e == 1)
        total += x[dead].sum(axis=0)
        for k in range(dead.sum()):
            w = np.where(dead, weight * (1 - k / dead.sum()), weight)
            total -= w @ x / w.sum()
    return total


def dense_criterion(x, y, subject, ratio):
    """Twice the negative restricted log likelihood from full covariance matrices, with the fit at that ratio."""
    v = np.eye(len(y)) + ratio * (subject[:, None] == subject[None])
    inverse = np.linalg.inv(v)
    info = x.T @ inverse @ x
    beta = np.linalg.solve(info, x.T @ inverse @ y)
    rest = (y - x @ beta) @ inverse @ (y - x @ beta)
    spare = len(y) - x.shape[1]
    return np.linalg.slogdet(v)[1] + np.linalg.slogdet(info)[1] + spare * math.log(rest), beta, np.sqrt(np.diag(np.linalg.inv(info)) * rest / spare), rest / spare


@pytest.mark.parametrize("spread", [3.0, 0.0])
def test_growth_model_matches_dense_matrices(spark, spread):
    draw = np.random.default_rng(6)
    subject = np.repeat(np.arange(60), draw.integers(1, 5, 60))
    years, hiv = draw.uniform(0, 6, len(subject)), (subject % 3 == 0).astype(float)
    y = 50 + 0.9 * years + 2 * hiv + 0.3 * years * hiv + spread * draw.normal(size=60)[subject] + draw.normal(size=len(subject))
    x = np.stack([np.ones(len(y)), years, hiv, years * hiv], axis=1)
    rows = [("a", int(s), *map(float, r), float(v)) for s, r, v in zip(subject, x, y)]
    df = spark.createDataFrame(rows, "key string, subject int, one double, years double, hiv double, both double, y double")
    fit = growth_models(df, "key", "subject", ["one", "years", "hiv", "both"], "y")["a"]
    value, beta, error, residual = dense_criterion(x, y, subject, fit.var_subject / fit.var_residual)
    assert np.allclose(fit.coef, beta) and np.allclose(fit.std_error, error) and fit.var_residual == pytest.approx(residual)
    assert (fit.n, fit.n_subjects) == (len(y), 60)
    ratio = fit.var_subject / fit.var_residual
    assert all(dense_criterion(x, y, subject, r)[0] >= value - 1e-9 for r in (0, ratio * 0.99, ratio * 1.01, ratio + 0.1, 100))


def test_growth_model_leaves_open_what_the_data_do_not_tell(spark):
    rows = [("no hiv", k // 2, 1.0, float(k % 2), 0.0, 0.0, float(k % 7)) for k in range(40)] + [("once", k, 1.0, float(k % 5), float(k % 2), float(k % 5 * (k % 2)), float(k % 7)) for k in range(40)]
    df = spark.createDataFrame(rows, "key string, subject int, one double, years double, hiv double, both double, y double")
    fits = growth_models(df, "key", "subject", ["one", "years", "hiv", "both"], "y")
    assert np.isnan(fits["no hiv"].coef).tolist() == [False, False, True, True] and fits["no hiv"].var_residual > 0
    once = fits["once"]
    x, y = np.array([r[2:6] for r in rows[40:]]), np.array([r[6] for r in rows[40:]])
    assert np.allclose(once.coef, np.linalg.lstsq(x, y, rcond=None)[0]) and once.var_subject is None and once.var_residual is None
