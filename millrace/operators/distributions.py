"""Tail probabilities and quantiles of Student's t and the F distribution, for model summaries.

With x = cos(u)**2, the F distribution with d1 and d2 degrees of freedom has a density
proportional to sin(u)**(d1 - 1) * cos(u)**(d2 - 1) between 0 and pi / 2 (NIST DLMF
8.17.1 after this substitution). It has one peak and is smooth, so Gauss-Legendre
quadrature over a few panels around the peak is exact to rounding. The tail is divided
by the whole, and no gamma function is needed. A squared t value has an F distribution.
"""

from __future__ import annotations

import math

import numpy as np

_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(48)
#: Panels on each side of where an integral is largest, four widths of the peak each.
_PANELS = 10


def _log_integral(low: float, d1: float, d2: float) -> float:
    """Logarithm of the density's integral from ``low`` to pi / 2."""
    peak = math.atan2(math.sqrt(max(d1 - 1, 0)), math.sqrt(max(d2 - 1, 0))) if d1 + d2 > 2 else low
    panel = 4 / math.sqrt(2 * max(d1 + d2 - 2, 1))
    largest = max(low, peak)
    start, end = max(low, largest - _PANELS * panel), min(math.pi / 2, largest + _PANELS * panel)
    edges = np.linspace(start, end, max(2, math.ceil((end - start) / panel) + 1))
    half = np.diff(edges)[:, None] / 2
    u = edges[:-1, None] + half * (1 + _NODES)
    logs = (d1 - 1) * np.log(np.sin(u)) + (d2 - 1) * np.log(np.cos(u))
    top = logs.max()
    return top + math.log((np.exp(logs - top) * _WEIGHTS * half).sum())


def f_sf(f: float, d1: float, d2: float) -> float:
    """Upper tail P(F > f) of the F distribution with (d1, d2) degrees of freedom."""
    if math.isnan(f) or d1 <= 0 or d2 <= 0:
        return float("nan")
    if f <= 0:
        return 1.0
    if math.isinf(f):
        return 0.0
    return min(1.0, math.exp(_log_integral(math.atan(math.sqrt(d1 * f / d2)), d1, d2) - _log_integral(0.0, d1, d2)))


def t_two_sided_p(t: float, df: float) -> float:
    """P(|T| > |t|) for Student t with ``df`` degrees of freedom."""
    return f_sf(t * t, 1, df)


def t_quantile(q: float, df: float) -> float:
    """The ``q`` quantile of Student t, by bisection on its tail."""
    if df <= 0:
        return float("nan")
    if q < 0.5:
        return -t_quantile(1 - q, df)
    tail, low, high = 2 * (1 - q), 0.0, 1.0
    while t_two_sided_p(high, df) > tail:
        low, high = high, 2 * high
    while (middle := (low + high) / 2) not in (low, high):
        if t_two_sided_p(middle, df) > tail:
            low = middle
        else:
            high = middle
    return middle
