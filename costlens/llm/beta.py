"""Beta distribution quantiles as a column expression, using only built-in functions.

The CDF is log-concave in log-odds space, so Newton's method on the log-CDF converges from any
initial value without bracketing. The CDF is evaluated using continued fraction 8.17.22 of the
NIST Digital Library of Mathematical Functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from costlens.llm.expressions import let, record

_NEWTON_STEPS = 12
_STIRLING_THRESHOLD = 8


def _log_gamma(value: Column) -> Column:
    """Approximate log-gamma with Stirling's series, shifting ``value`` up for accuracy."""
    z = value + _STIRLING_THRESHOLD
    correction = (1 / 12 - (1 / 360 - 1 / (1260 * z * z)) / (z * z)) / z
    shifted = (z - 0.5) * F.log(z) - z + math.log(math.tau) / 2 + correction
    return shifted - F.log(math.prod(value + i for i in range(_STIRLING_THRESHOLD)))


def _log_sigmoid(log_odds: Column) -> Column:
    return F.least(log_odds, F.lit(0.0)) - F.log1p(F.exp(-F.abs(log_odds)))


def _tail_density_ratio(a: Column, b: Column, log_odds: Column) -> Column:
    """Return the CDF divided by the density at ``log_odds``; accurate up to about the mean."""

    def evaluate_fraction(x: Column) -> Column:
        def fold_terms(acc: Column, m: Column) -> Column:
            odd = (
                (a + (m - 1))
                * (a + b + (m - 1))
                * x
                / ((a + (2 * m - 2)) * (a + 2 * m - 1))
            )
            even = m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m))
            return 1 - odd / (1 + even / acc)

        depth = F.ceil(16 + 4 * F.cbrt(a + b))
        return 1 / (
            a * F.aggregate(F.sequence(depth, F.lit(1)), F.lit(1.0), fold_terms)
        )

    return let(F.exp(_log_sigmoid(log_odds)), evaluate_fraction)


def beta_quantile(alpha: Column, beta: Column, probability: float) -> Column:
    """Return the quantile (inverse CDF) of Beta(``alpha``, ``beta``) at ``probability``.

    The result is null unless both shape parameters are positive.

    Raises:
        ValueError: if ``probability`` is not strictly between 0 and 1.
    """
    if not 0 < probability < 1:
        raise ValueError("probability must be between 0 and 1")

    def solve(a: Column, b: Column, log_beta: Column) -> Column:
        def newton_update(log_odds: Column, _: Column) -> Column:
            log_density = (
                a * _log_sigmoid(log_odds) + b * _log_sigmoid(-log_odds) - log_beta
            )
            log_cdf_lower = log_density + F.log(_tail_density_ratio(a, b, log_odds))
            log_cdf_upper = F.log1p(
                -F.exp(log_density) * _tail_density_ratio(b, a, -log_odds)
            )
            use_lower = log_odds < F.log((a + 1) / (b + 1))

            def step(log_cdf: Column) -> Column:
                return (log_cdf - math.log(probability)) * F.exp(log_cdf - log_density)

            return log_odds - let(
                F.when(use_lower, log_cdf_lower).otherwise(log_cdf_upper), step
            )

        steps = F.array_repeat(F.lit(0), _NEWTON_STEPS)
        return F.aggregate(
            steps, F.log(a / b), newton_update, lambda x: F.exp(_log_sigmoid(x))
        )

    def compute_quantile(shape: Column) -> Column:
        a, b = shape["a"], shape["b"]
        log_beta = _log_gamma(a) + _log_gamma(b) - _log_gamma(a + b)
        return F.when(
            (a > 0) & (b > 0), let(log_beta, lambda value: solve(a, b, value))
        )

    return let(record(a=alpha.cast("double"), b=beta.cast("double")), compute_quantile)
