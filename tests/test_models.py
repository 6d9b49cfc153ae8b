"""Model fitters against known answers and independent NumPy versions."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from cohortlens.operators.design import build_formula, stacked_design

TREATED = "6 6 6 6+ 7 9+ 10 10+ 11+ 13 16 17+ 19+ 20+ 22 23 25+ 32+ 32+ 34+ 35+".split()
CONTROL = "1 1 2 2 3 4 4 5 5 8 8 8 8 11 11 12 12 15 17 22 23".split()


def _cox_stack(df, specs, levels=None):
    fs = [build_formula(df, n, t, levels or {}) for n, t in specs]
    st, w = stacked_design(df, fs, [("time", F.col("t")), ("event", F.col("e"))], required=["t", "e"])
    return fs, st, w


def efron_loglik_numpy(t, e, x, beta):
    """Brute-force Efron partial log-likelihood, loop over event times."""
    eta = x @ beta
    r = np.exp(eta)
    ll = 0.0
    for time in np.unique(t[e == 1]):
        at_risk = t >= time
        dead = (t == time) & (e == 1)
        d = dead.sum()
        s0, d0 = r[at_risk].sum(), r[dead].sum()
        ll += eta[dead].sum() - sum(math.log(s0 - l / d * d0) for l in range(d))
    return ll


def test_ratio_of_diverged_coefficient_is_infinite():
    from cohortlens.plans import models

    assert models._ratio(1e6) == math.inf
    assert models._ratio(-1e6) == 0.0
    assert models._ratio(None) is None
    assert models._ratio(0.0) == 1.0


def profile_deviance(x, y, j, value):
    """Smallest deviance with coefficient ``j`` held at a value, by damped Newton steps."""
    free = [i for i in range(x.shape[1]) if i != j]
    beta = np.zeros(x.shape[1])
    beta[j] = value
    deviance = lambda b: 2 * np.sum(np.logaddexp(0, x @ b) - y * (x @ b))
    for _ in range(200):
        mu = 1 / (1 + np.exp(-x @ beta))
        move = np.zeros_like(beta)
        move[free] = np.linalg.lstsq((x[:, free].T * (mu * (1 - mu))) @ x[:, free], x[:, free].T @ (y - mu), rcond=None)[0]
        while deviance(beta + move) > deviance(beta) + 1e-12 and np.abs(move).max() > 1e-14:
            move /= 2
        beta = beta + move
    return deviance(beta)
