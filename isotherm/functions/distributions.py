"""Gamma and normal distributions as column expressions, accurate to about three decimals of a z-score."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Polynomial coefficients, constant term first: Greenwood and Durand (1960) for the gamma shape below and above
# log(mean(x)) - mean(log(x)) = 0.5772, and Abramowitz and Stegun 26.2.23 for the normal quantile.
_LOW_SPREAD_COEFFICIENTS = (0.5000876, 0.1648852, -0.0544274)
_HIGH_SPREAD_COEFFICIENTS = (8.898919, 9.059950, 0.9775373), (17.79728, 11.968477, 1.0)
_NORMAL_QUANTILE_COEFFICIENTS = (2.515517, 0.802853, 0.010328), (
    1.0,
    1.432788,
    0.189269,
    0.001308,
)

# At or above this shape, the cube root of a gamma variable is approximately normal (Wilson and Hilferty 1931).
_NORMAL_APPROX_MIN_SHAPE = 100
_MIN_TAIL_PROBABILITY = 1e-9


def estimate_gamma_shape(log_spread: Column) -> Column:
    """Estimate the maximum-likelihood gamma shape from a sample's ``log_spread``, ``log(mean(x)) - mean(log(x))``."""
    spread = F.greatest(log_spread, F.lit(1e-300))
    return (
        F.when(
            spread <= 0.5772, _evaluate_polynomial(_LOW_SPREAD_COEFFICIENTS, spread)
        ).otherwise(_evaluate_rational(_HIGH_SPREAD_COEFFICIENTS, spread))
        / spread
    )


def gamma_cdf(shape: Column, x: Column) -> Column:
    """Evaluate the CDF of a gamma distribution with scale 1 at ``x``."""
    capped_x = F.least(x, shape + 8 * F.sqrt(shape) + 25)
    n_terms = F.ceil(F.greatest(capped_x - shape, F.lit(0)) + 7 * F.sqrt(capped_x) + 12)
    series = F.aggregate(
        F.sequence(n_terms, F.lit(1)),
        F.lit(1.0),
        lambda acc, n: 1 + acc * capped_x / (shape + n),
    )
    series_cdf = series * F.exp(
        shape * F.log(capped_x) - capped_x - _log_gamma(shape + 1)
    )
    z_score = (F.cbrt(x / shape) - 1 + 1 / (9 * shape)) * 3 * F.sqrt(shape)
    return (
        F.when(x <= 0, 0.0)
        .when(shape < _NORMAL_APPROX_MIN_SHAPE, series_cdf)
        .otherwise(_normal_cdf(z_score))
    )


def normal_quantile(probability: Column) -> Column:
    """Return the z-score for ``probability`` (inverse standard normal CDF), clamped to about -6 to 6."""
    t = F.sqrt(
        -2
        * F.log(
            F.greatest(0.5 - F.abs(probability - 0.5), F.lit(_MIN_TAIL_PROBABILITY))
        )
    )
    return F.signum(probability - 0.5) * (
        t - _evaluate_rational(_NORMAL_QUANTILE_COEFFICIENTS, t)
    )


def _normal_cdf(z_score: Column) -> Column:
    z = F.greatest(F.least(z_score, F.lit(6.0)), F.lit(-6.0))
    series = F.aggregate(
        F.sequence(F.lit(70), F.lit(1)),
        F.lit(1.0),
        lambda acc, n: 1 + acc * z * z / (2 * n + 1),
    )
    return 0.5 + z * series * F.exp(-z * z / 2) / math.sqrt(2 * math.pi)


def _log_gamma(x: Column) -> Column:
    """Approximate log-gamma with Stirling's series, evaluated at ``x + 4`` for accuracy and shifted back."""
    y = x + 4
    corrections = _evaluate_polynomial((1 / 12, -1 / 360, 1 / 1260), y**-2) / y
    stirling = (y - 0.5) * F.log(y) - y + math.log(2 * math.pi) / 2 + corrections
    return stirling - F.log(x * (x + 1) * (x + 2) * (x + 3))


def _evaluate_polynomial(coefficients: Sequence[float], x: Column) -> Column:
    return reduce(
        lambda acc, coefficient: acc * x + coefficient, reversed(coefficients)
    )


def _evaluate_rational(
    coefficients: tuple[Sequence[float], Sequence[float]], x: Column
) -> Column:
    numerator, denominator = coefficients
    return _evaluate_polynomial(numerator, x) / _evaluate_polynomial(denominator, x)
