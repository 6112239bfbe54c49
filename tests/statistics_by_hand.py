"""Reference statistics on plain lists, using different formulas from the library where possible."""

import math
from bisect import bisect_right

import numpy as np


def get_non_null_values(rows, column):
    return [row[column] for row in rows if row[column] is not None]


def kolmogorov_tail(x):
    if x == 0:
        return 1.0
    terms = (math.exp(-((k * math.pi / x) ** 2) / 8) for k in range(1, 20_000, 2))
    return max(0.0, 1 - math.sqrt(2 * math.pi) / x * math.fsum(terms))


def f_tail(x, dof_between, dof_within):
    """Return the upper-tail probability of the F distribution.

    Integrates the beta density with a trigonometric substitution to avoid singularities.
    """
    a, b = dof_between / 2, dof_within / 2
    angles = np.linspace(0, math.atan(math.sqrt(x * a / b)), 200_001)
    scale = 2 * math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b))
    density = (
        scale * np.sin(angles) ** (dof_between - 1) * np.cos(angles) ** (dof_within - 1)
    )
    return max(0.0, 1 - float(np.trapezoid(density, angles)))


def ks_test(baseline, current):
    if not baseline or not current:
        return None, None
    baseline, current, n, m = (
        sorted(baseline),
        sorted(current),
        len(baseline),
        len(current),
    )
    statistic = max(
        abs(bisect_right(baseline, x) / n - bisect_right(current, x) / m)
        for x in baseline + current
    )
    return statistic, round(kolmogorov_tail(statistic * math.sqrt(n * m / (n + m))), 6)


def flag_test(baseline, current):
    """Return the chi-square statistic and p-value for a feature with at most two values."""
    if not baseline or not current:
        return None, None
    if set(current) - set(baseline):
        return None, 0.0
    expected = {
        value: baseline.count(value) / len(baseline) * len(current)
        for value in set(baseline)
    }
    statistic = sum(
        (current.count(value) - n) ** 2 / n for value, n in expected.items()
    )
    return statistic, round(math.erfc(math.sqrt(statistic / 2)), 6)


def js_distance(baseline, current):
    if not baseline or not current:
        return None
    values = sorted({*baseline, *current})
    p, q = (
        np.array([sample.count(v) / len(sample) + 1e-10 for v in values])
        for sample in (baseline, current)
    )
    p, q = p / p.sum(), q / q.sum()
    divergence = sum(float(probs @ np.log(2 * probs / (p + q))) for probs in (p, q)) / 2
    return math.sqrt(max(divergence, 0))


def errors(rows, prediction_col="predicted"):
    return np.array([row[prediction_col] - row["actual"] for row in rows])


def mae(rows, prediction_col="predicted"):
    return float(np.abs(errors(rows, prediction_col)).mean())


def rmse(rows, prediction_col="predicted"):
    return math.sqrt((errors(rows, prediction_col) ** 2).mean())


def r2(rows, prediction_col="predicted"):
    return 1 - rmse(rows, prediction_col) ** 2 / float(
        np.var(get_non_null_values(rows, "actual"))
    )
