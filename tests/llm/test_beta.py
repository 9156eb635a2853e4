"""Test the beta quantile against binomial sums, closed forms and the normal approximation."""

import math
from itertools import product
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from costlens.llm.beta import beta_quantile
from tests.llm.corpus import table

pytestmark = pytest.mark.usefixtures("without_python_workers")


def compute_quantiles(spark, shape_params, probability):
    quantile = beta_quantile(F.col("a"), F.col("b"), probability)
    return (
        table(spark, list(shape_params), a="double", b="double")
        .select("a", "b", quantile)
        .collect()
    )


@pytest.mark.parametrize("probability", [0.001, 0.05, 0.5, 0.95])
def test_integer_parameters_match_binomial_tail(spark, probability):
    for a, b, x in compute_quantiles(
        spark, product([1, 2, 5, 40, 400], repeat=2), probability
    ):
        n = int(a + b) - 1
        cdf = sum(
            math.comb(n, k) * x**k * (1 - x) ** (n - k) for k in range(int(a), n + 1)
        )
        assert cdf == pytest.approx(probability, rel=1e-6)


def test_skewed_parameters_match_closed_forms(spark):
    shape_values = [1e-9, 1e-3, 0.3, 7.5, 1e6]
    for a, b, x in compute_quantiles(
        spark, [*product(shape_values, [1]), *product([1], shape_values)], 0.05
    ):
        assert x == pytest.approx(
            0.05 ** (1 / a) if b == 1 else 1 - 0.95 ** (1 / b), rel=1e-6
        )
    arcsine_quantile = math.sin(0.05 * math.pi / 2) ** 2
    assert compute_quantiles(spark, [(0.5, 0.5)], 0.05)[0][2] == pytest.approx(
        arcsine_quantile
    )


def test_large_parameters_match_normal_approximation(spark):
    normal_quantile = NormalDist(0.25, math.sqrt(0.25 * 0.75 / 4e9)).inv_cdf(0.05)
    quantiles = compute_quantiles(spark, [(1e9, 3e9), (1e9, 1e-9), (1e-9, 1e9)], 0.05)
    assert [x for _, _, x in quantiles] == pytest.approx(
        [normal_quantile, 1, 0], abs=1e-8
    )


def test_invalid_parameters_return_null_and_invalid_probability_raises(spark):
    assert [
        x for _, _, x in compute_quantiles(spark, [(0, 1), (1, -1), (None, 1)], 0.05)
    ] == [None] * 3
    with pytest.raises(ValueError, match="between 0 and 1"):
        beta_quantile(F.lit(1), F.lit(1), 1.0)
