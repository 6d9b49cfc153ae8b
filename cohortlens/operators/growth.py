"""Linear growth models with a random intercept per subject, fitted by restricted maximum likelihood.

For a given ratio of the two variances the likelihood depends on each subject only through
sums over their rows, and on all subjects with equally many rows only through totals of
those.  Spark adds these up once; the ratio is then found from a few numbers per number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RATIOS = np.concatenate([[0.0], np.logspace(-8, 8, 161)])


@dataclass
class GrowthFit:
    coef: np.ndarray
    std_error: np.ndarray
    n: int
    n_subjects: int
    var_subject: float | None
    var_residual: float | None


def subject_sums(df: DataFrame, keys: Sequence[str], subject: str, columns: Sequence[str]) -> DataFrame:
    """Per key and number of rows of a subject: ``subjects``, products of the columns within rows (``w``) and of the subjects' sums (``b``)."""
    keys, k = list(keys), len(columns)
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    x = [F.col(c).cast("double") for c in columns]
    each = df.groupBy(*keys, subject).agg(
        F.count("*").alias("size"), *(F.sum(c).alias(f"s{i}") for i, c in enumerate(x)), *(F.sum(x[i] * x[j]).alias(f"w{i}_{j}") for i, j in pairs))
    return each.groupBy(*keys, "size").agg(
        F.count("*").alias("subjects"), F.array(*(F.sum(f"w{i}_{j}") for i, j in pairs)).alias("w"),
        F.array(*(F.sum(F.col(f"s{i}") * F.col(f"s{j}")) for i, j in pairs)).alias("b"))


def _square(values: Sequence[float]) -> np.ndarray:
    k = int(np.sqrt(2 * len(values)))
    out = np.zeros((k, k))
    out[np.triu_indices(k)] = values
    return out + np.triu(out, 1).T


def fit_growth(size: np.ndarray, subjects: np.ndarray, within: np.ndarray, between: np.ndarray) -> GrowthFit:
    """Fit from ``subject_sums`` of one model, whose last column is the outcome.

    A coefficient that the data leave open is NaN.  Without any repeated row of a subject the
    two variances can't be told apart and are None; the coefficients don't depend on them then.
    """
    n, total = int(size @ subjects), within.sum(axis=0)
    k = len(total) - 1
    scale = np.sqrt(np.diag(total)[:k])
    scale[scale == 0] = 1
    level, axes = np.linalg.eigh(total[:k, :k] / np.outer(scale, scale))
    seen = level > 1e-10 * max(level.max(), 1e-300)
    basis = axes[:, seen] / scale[:, None]
    open_ends = np.abs(axes[:, ~seen]).max(axis=1, initial=0) > 1e-6
    rank = int(seen.sum())
    turn = np.zeros((rank + 1, k + 1))
    turn[:rank, :k], turn[rank, k] = basis.T, 1
    within, between = turn @ within @ turn.T, turn @ between @ turn.T
    spare = n - rank

    def at(ratio: float) -> tuple[float, float, np.ndarray, np.ndarray, float]:
        """Twice the negative log likelihood, its slope, coefficients, their inverse information and the residual sum of squares."""
        shrink = ratio / (1 + size * ratio)
        full = within.sum(axis=0) - np.tensordot(shrink, between, 1)
        inverse = np.linalg.inv(full[:rank, :rank])
        beta = inverse @ full[:rank, rank]
        rest = full[rank, rank] - full[:rank, rank] @ beta
        change = np.tensordot(1 / (1 + size * ratio) ** 2, between, 1)
        miss = np.append(-beta, 1)
        slope = subjects @ (size / (1 + size * ratio)) - np.sum(inverse * change[:rank, :rank]) - spare * (miss @ change @ miss) / rest
        value = subjects @ np.log1p(size * ratio) - np.linalg.slogdet(inverse)[1] + spare * np.log(rest)
        return value, slope, beta, inverse, rest

    empty = np.full(k, np.nan)
    if not rank or spare <= 0 or at(0)[4] <= 1e-12 * within[:, rank, rank].sum():
        coef = basis @ at(0)[2] if rank else empty
        return GrowthFit(np.where(open_ends, np.nan, coef), empty, n, int(subjects.sum()), None, None)
    told_apart, ratio = bool((size > 1).any()), 0.0
    if told_apart:
        best = int(np.argmin([at(r)[0] for r in RATIOS]))
        low, high = RATIOS[max(best - 1, 0)], RATIOS[min(best + 1, len(RATIOS) - 1)]
        if at(low)[1] < 0:
            for _ in range(200):
                ratio = (low + high) / 2
                low, high = (ratio, high) if at(ratio)[1] < 0 else (low, ratio)
    _, _, beta, inverse, rest = at(ratio)
    residual = rest / spare
    errors = np.sqrt(residual * np.einsum("ij,jk,ik->i", basis, inverse, basis))
    return GrowthFit(
        np.where(open_ends, np.nan, basis @ beta), np.where(open_ends, np.nan, errors), n, int(subjects.sum()),
        float(ratio * residual) if told_apart else None, float(residual) if told_apart else None)


def growth_models(df: DataFrame, key: str, subject: str, terms: Sequence[str], outcome: str) -> dict[str, GrowthFit]:
    """Fit one model per value of ``key`` on rows (key, subject, terms..., outcome); a few keys are expected."""
    rows = subject_sums(df, [key], subject, [*terms, outcome]).collect()  # one per key and number of rows
    out = {}
    for name in {r[key] for r in rows}:
        mine = [r for r in rows if r[key] == name]
        size, subjects = (np.array([r[c] for r in mine], float) for c in ("size", "subjects"))
        out[name] = fit_growth(size, subjects, *(np.array([_square(r[c]) for r in mine]) for c in ("w", "b")))
    return out
