"""Upper-tail probabilities (p-values) as Spark expressions, accurate to about nine decimal places.

The chi-square and F tails use the power series of the incomplete gamma and beta functions
(Abramowitz and Stegun, 6.5.29 and 26.5.4).
"""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A leading factor below exp(-200) means the statistic is in an extreme tail.
_NEGLIGIBLE_LOG = -200.0


def kolmogorov_tail(scaled_statistic: Column) -> Column:
    """Return P(K > ``scaled_statistic``) under the limiting Kolmogorov distribution."""

    def add_term(acc: Column, k: Column) -> Column:
        return acc + 2 * F.pow(-1.0, k - 1) * F.exp(-2 * F.pow(k * scaled_statistic, 2))

    series = F.aggregate(F.sequence(F.lit(1), F.lit(60)), F.lit(0.0), add_term)
    # Below 0.1 the series converges slowly, and the probability is 1 to 50 decimal places.
    return F.when(scaled_statistic < 0.1, 1.0).otherwise(series)


def chi_square_tail(statistic: Column, dof: Column) -> Column:
    """Return P(X > ``statistic``) for a chi-square variable with positive degrees of freedom."""

    def tail(a: Column, x: Column) -> Column:
        log_factor = a * F.log(x) - x - _log_gamma(a + 1)
        cdf = F.exp(log_factor) * _sum_series(lambda n: x / (a + n), terms=2 * x + 100)
        return (
            F.when(x <= 0, 1.0)
            .when(log_factor < _NEGLIGIBLE_LOG, (x < a).cast("double"))
            .otherwise(F.abs(1 - cdf))
        )

    return _bind_arguments(tail, dof / 2, statistic / 2)


def f_tail(statistic: Column, dof_between: Column, dof_within: Column) -> Column:
    """Return P(X > ``statistic``) for an F variable; ``dof_within`` can be in the trillions."""

    def tail(a: Column, b: Column, odds: Column) -> Column:
        x, y = odds / (1 + odds), 1 / (1 + odds)
        log_factor = (
            a * F.log(odds)
            - (a + b) * F.log1p(odds)
            + _log_gamma_ratio(b, a)
            - _log_gamma(a)
        )

        def incomplete_beta(shape: Column, point: Column) -> Column:
            terms = 4 * (a + b) * point + 200
            series = _sum_series(lambda n: point * (a + b + n - 1) / (shape + n), terms)
            return F.exp(log_factor) / shape * series

        return (
            F.when(odds <= 0, 1.0)
            .when(log_factor < _NEGLIGIBLE_LOG, (odds * b < a).cast("double"))
            .when(odds <= 1, F.abs(1 - incomplete_beta(a, x)))
            .otherwise(incomplete_beta(b, y))
        )

    odds = F.try_divide(statistic * dof_between, dof_within)
    return _bind_arguments(tail, dof_between / 2, dof_within / 2, odds)


def _bind_arguments(formula: Callable[..., Column], *arguments: Column) -> Column:
    """Apply ``formula``, evaluating each argument once instead of at every reference."""
    values = F.array(*(argument.cast("double") for argument in arguments))

    def apply(bound: Column) -> Column:
        all_non_null = F.size(F.array_compact(bound)) == len(arguments)
        return F.when(
            all_non_null, formula(*(bound[index] for index in range(len(arguments))))
        )

    return F.transform(F.array(values), apply)[0]


def _sum_series(ratio: Callable[[Column], Column], terms: Column) -> Column:
    """Evaluate 1 + r(1) + r(1) r(2) + ... from the last term backwards (Horner's method)."""
    reversed_indices = F.sequence(F.ceil(terms), F.lit(1))
    return F.aggregate(reversed_indices, F.lit(1.0), lambda acc, n: 1 + ratio(n) * acc)


def _log_gamma(x: Column) -> Column:
    return (x - 0.5) * F.log(x) - x + 0.5 * math.log(2 * math.pi) + _stirling_error(x)


def _log_gamma_ratio(x: Column, step: Column) -> Column:
    """Compute ln Gamma(x + step) - ln Gamma(x), avoiding catastrophic cancellation."""
    leading = (x - 0.5) * F.log1p(step / x) + step * F.log(x + step) - step
    return leading + _stirling_error(x + step) - _stirling_error(x)


def _stirling_error(x: Column) -> Column:
    """Compute the error in Stirling's approximation of ln Gamma(x) by recurrence from x + 20."""
    asymptotic_error = 1 / (12 * (x + 20)) - 1 / (360 * F.pow(x + 20, 3))
    steps = F.sequence(F.lit(0), F.lit(19))
    return F.aggregate(
        steps,
        asymptotic_error,
        lambda acc, k: acc + ((x + k + 0.5) * F.log1p(1 / (x + k)) - 1),
    )
