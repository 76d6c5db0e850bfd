"""Tests whether a sample could be normal, from its skewness and excess kurtosis.

Both statistics have known moments for normal samples. A transformation that fits
those moments turns each into a standard normal value.
"""

from __future__ import annotations

import math


def skewness_score(skewness: float, n: int) -> float:
    """Standard normal value of a sample skewness (D'Agostino, Biometrika 57, 1970).

    Its distribution is approximated by Johnson's unbounded system, whose shape
    follows from the variance and excess kurtosis of the skewness of n normal values.
    """
    variance = 6 * (n - 2) / ((n + 1) * (n + 3))
    excess = 36 * (n - 7) * (n**2 + 2 * n - 5) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    squared = math.sqrt(2 * excess + 4) - 1
    return math.asinh(skewness * math.sqrt((squared - 1) / (2 * variance))) / math.sqrt(math.log(squared) / 2)


def kurtosis_score(excess: float, n: int) -> float:
    """Standard normal value of a sample's excess kurtosis (Anscombe and Glynn, Biometrika 70, 1983).

    The kurtosis, standardised, is taken as a shifted inverse chi-square with the same
    skewness, and its cube root as normal (Wilson and Hilferty).
    """
    mean, spread = -6 / (n + 1), math.sqrt(24 * n * (n - 2) * (n - 3) / ((n + 3) * (n + 5))) / (n + 1)
    skewness = 6 * (n**2 - 5 * n + 2) / ((n + 7) * (n + 9)) * math.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    freedom = 6 + 8 / skewness * (2 / skewness + math.hypot(1, 2 / skewness))
    ratio = 1 + (excess - mean) / spread * math.sqrt(2 / (freedom - 4))
    if ratio == 0:
        return float("nan")
    wilson_hilferty = 2 / (9 * freedom)
    return (1 - wilson_hilferty - math.cbrt((1 - 2 / freedom) / ratio)) / math.sqrt(wilson_hilferty)


def omnibus(skewness: float, excess: float, n: int) -> tuple[float, float]:
    """D'Agostino and Pearson's joint test: the sum of squared scores, and its p-value."""
    total = skewness_score(skewness, n) ** 2 + kurtosis_score(excess, n) ** 2
    return total, math.exp(-total / 2)


def jarque_bera(skewness: float, excess: float, n: int) -> tuple[float, float]:
    """The asymptotic joint test and its p-value."""
    total = n / 6 * (skewness**2 + excess**2 / 4)
    return total, math.exp(-total / 2)
