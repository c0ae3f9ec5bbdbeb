"""Vectorized beta distribution functions for exact binomial tails and confidence limits.

Spark SQL has no incomplete beta function. Tasks call these helpers on whole Arrow batches of
counts that Spark has already aggregated.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np

_STIRLING_SERIES_THRESHOLD = 12
_TINY = 1e-300


def _stirling_remainder(z: np.ndarray) -> np.ndarray:
    """Return the remainder term of Stirling's approximation to ``ln Gamma(z)``."""
    is_small = z < _STIRLING_SERIES_THRESHOLD
    shifted = np.where(is_small, z + _STIRLING_SERIES_THRESHOLD, z)
    r = 1 / (shifted * shifted)
    remainder = (
        1 / 12 - r * (1 / 360 - r * (1 / 1260 - r * (1 / 1680 - r / 1188)))
    ) / shifted
    low, high = z[is_small], shifted[is_small]
    rising_factorial = np.prod(
        low + np.arange(_STIRLING_SERIES_THRESHOLD)[:, None], axis=0
    )
    remainder[is_small] += (
        (high - 0.5) * np.log(high)
        - (low - 0.5) * np.log(low)
        - _STIRLING_SERIES_THRESHOLD
        - np.log(rising_factorial)
    )
    return remainder


def _log_kernel_max(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Evaluate the log kernel ``ln(x^a (1-x)^b / B(a, b))`` at its maximum, ``x = a / (a + b)``."""
    remainders = (
        _stirling_remainder(a + b) - _stirling_remainder(a) - _stirling_remainder(b)
    )
    return 0.5 * np.log(a * b / (2 * math.pi * (a + b))) + remainders


def _log_kernel_offset(x: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the log kernel at ``x`` minus its maximum, in a form that is numerically stable for large counts."""
    deviation = x * b - (1 - x) * a
    with np.errstate(divide="ignore", invalid="ignore"):
        log_ratio_a = np.where(
            abs(deviation) < a / 2, np.log1p(deviation / a), np.log(x * (a + b) / a)
        )
        log_ratio_b = np.where(
            abs(deviation) < b / 2,
            np.log1p(-deviation / b),
            np.log((1 - x) * (a + b) / b),
        )
    return a * log_ratio_a + b * log_ratio_b


def _continued_fraction(x: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Evaluate the continued fraction of DLMF 8.17.22 with Lentz's method until every element converges."""
    result = np.empty_like(x)
    pending = np.arange(len(x))
    lentz_c = np.ones_like(x)
    lentz_d = 1 / (1 - (a + b) * x / (a + 1))
    value = lentz_d.copy()
    m = 0
    while len(pending):
        for _ in range(4):
            m += 1
            a_plus_2m = a + 2 * m
            even_term = m * (b - m) * x / ((a_plus_2m - 1) * a_plus_2m)
            odd_term = -(a + m) * (a + b + m) * x / (a_plus_2m * (a_plus_2m + 1))
            for term in (even_term, odd_term):
                lentz_d = 1 / (1 + term * lentz_d + _TINY)
                lentz_c = 1 + term / lentz_c + _TINY
                value *= lentz_d * lentz_c
        result[pending] = value
        unconverged = abs(lentz_d * lentz_c - 1) > 1e-14
        pending, x, a, b, lentz_c, lentz_d, value = (
            array[unconverged] for array in (pending, x, a, b, lentz_c, lentz_d, value)
        )
    return result


def _cdf_given_kernel(
    x: np.ndarray, a: np.ndarray, b: np.ndarray, kernel: np.ndarray
) -> np.ndarray:
    use_symmetry = x > (a + 1) / (a + b + 2)
    tail_a = np.where(use_symmetry, b, a)
    tail_b = np.where(use_symmetry, a, b)
    tail = (
        kernel
        * _continued_fraction(np.where(use_symmetry, 1 - x, x), tail_a, tail_b)
        / tail_a
    )
    return np.where(use_symmetry, 1 - tail, tail)


def beta_cdf(x: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return ``P(Beta(a, b) <= x)``, which equals ``P(Binomial(a + b - 1, x) >= a)``."""
    return _cdf_given_kernel(
        x, a, b, np.exp(_log_kernel_max(a, b) + _log_kernel_offset(x, a, b))
    )


def beta_quantile(probability: float, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Invert `beta_cdf` with bracketed Halley iterations, starting from a normal approximation of the log-odds."""
    result = np.where(
        a == 1, -np.expm1(math.log1p(-probability) / b), probability ** (1 / a)
    )
    pending = np.flatnonzero((a != 1) & (b != 1))
    a, b = a[pending], b[pending]
    z = NormalDist().inv_cdf(probability)
    log_odds = (
        np.log(a / b) + z * np.sqrt(1 / a + 1 / b) + (1 / b - 1 / a) * (z * z + 2) / 6
    )
    x = 1 / (1 + np.exp(-np.clip(log_odds, -35, 35)))
    log_max, low, high = _log_kernel_max(a, b), np.zeros_like(x), np.ones_like(x)
    while len(pending):
        kernel = np.exp(log_max + _log_kernel_offset(x, a, b))
        residual = _cdf_given_kernel(x, a, b, kernel) - probability
        low, high = np.where(residual < 0, x, low), np.where(residual < 0, high, x)
        with np.errstate(all="ignore"):
            newton_step = residual / kernel
            x_next = x - newton_step * x * (1 - x) / (
                1 - newton_step * ((a - 1) * (1 - x) - (b - 1) * x) / 2
            )
        # Halley's method converges cubically, so one more step is enough once the residual is small.
        converged = abs(residual) < 1e-6
        x = np.where(
            converged | ((low < x_next) & (x_next < high)), x_next, (low + high) / 2
        )
        result[pending] = x
        active = ~converged & (high - low > 1e-15 * high)
        pending, x, a, b, log_max, low, high = (
            array[active] for array in (pending, x, a, b, log_max, low, high)
        )
    return result
