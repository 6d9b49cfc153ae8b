"""Tail probabilities and small exact distributions, for use on aggregated rows.

These run on per-test summaries (a statistic, a few counts), never on
subject rows, so plain Python math is the right tool here.
"""

from __future__ import annotations

import math

Z95 = 1.959963984540054


def normal_two_sided(z: float) -> float:
    """Two-sided normal tail probability of |z|."""
    return math.erfc(abs(z) / math.sqrt(2.0))


def normal_upper(z: float) -> float:
    return 0.5 * math.erfc(z / math.sqrt(2.0))


def _gamma_series(a: float, x: float) -> float:
    """Regularised lower incomplete gamma P(a, x) by its power series."""
    term = 1.0 / a
    total = term
    n = a
    for _ in range(10000):
        n += 1.0
        term *= x / n
        total += term
        if abs(term) < abs(total) * 1e-16:
            break
    return total * math.exp(-x + a * math.log(x) - math.lgamma(a))


def _gamma_cf(a: float, x: float) -> float:
    """Regularised upper incomplete gamma Q(a, x) by a continued fraction."""
    tiny = 1e-300
    b = x + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in range(1, 10000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        if abs(d) < tiny:
            d = tiny
        c = b + an / c
        if abs(c) < tiny:
            c = tiny
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-16:
            break
    return math.exp(-x + a * math.log(x) - math.lgamma(a)) * h


def chi2_upper(x: float, df: float) -> float:
    """Upper tail probability of a chi-square variable with ``df`` degrees of freedom."""
    if x is None or df is None or df <= 0 or math.isnan(x):
        return float("nan")
    if x <= 0:
        return 1.0
    a, half = df / 2.0, x / 2.0
    if half < a + 1.0:
        return max(0.0, 1.0 - _gamma_series(a, half))
    return _gamma_cf(a, half)


def wilcoxon_exact_counts(n1: int, n2: int) -> list[int]:
    """Number of arrangements giving each Mann-Whitney statistic 0..n1*n2."""
    # counts[k] over subsets: classic recurrence f(i, j, k) = f(i-1, j, k-j) + f(i, j-1, k)
    size = n1 * n2 + 1
    table = [[0] * size for _ in range(n2 + 1)]
    for j in range(n2 + 1):
        table[j][0] = 1
    for i in range(1, n1 + 1):
        new = [[0] * size for _ in range(n2 + 1)]
        new[0][0] = 1
        for j in range(1, n2 + 1):
            prev_i, prev_j = table[j], new[j - 1]
            row = new[j]
            for k in range(size):
                v = prev_j[k]
                if k >= j:
                    v += prev_i[k - j]
                row[k] = v
        table = new
    return table[n2]


def wilcoxon_exact_p(w: float, n1: int, n2: int) -> float:
    """Two-sided exact p-value of the rank-sum statistic w (no ties)."""
    counts = wilcoxon_exact_counts(n1, n2)
    total = float(sum(counts))
    q = int(round(w))
    if w > n1 * n2 / 2.0:
        p = sum(counts[q:]) / total
    else:
        p = sum(counts[: q + 1]) / total
    return min(1.0, 2.0 * p)
