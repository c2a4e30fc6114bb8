"""Binomial and beta probabilities."""

from __future__ import annotations

import math

import numpy as np


def binomial_tail(k: int, n: int, p: float) -> float:
    """P(X <= k) for X successes out of n with probability p, summed exactly."""
    i = np.arange(k + 1)
    logs = np.array([math.lgamma(n + 1) - math.lgamma(j + 1) - math.lgamma(n - j + 1) for j in i])
    return float(min(1.0, np.exp(logs + i * math.log(p) + (n - i) * math.log1p(-p)).sum()))


def beta_cdf(x: float, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """P(X <= x) for X from beta distributions, by the continued fraction of the
    incomplete beta function, to about 12 digits."""
    a, b = np.broadcast_arrays(np.asarray(a, float), np.asarray(b, float))
    swap = x > (a + 1) / (a + b + 2)  # there the fraction of the other tail is the quick one
    a, b, x = np.where(swap, b, a), np.where(swap, a, b), np.where(swap, 1 - x, x)
    log_gamma = np.vectorize(math.lgamma, otypes=[float])
    front = np.exp(log_gamma(a + b) - log_gamma(a) - log_gamma(b) + a * np.log(x) + b * np.log1p(-x)) / a
    tiny = 1e-300
    safe = lambda v: np.where(np.abs(v) < tiny, tiny, v)
    c, d = np.ones_like(a), 1 / safe(1 - (a + b) * x / (a + 1))
    value = d
    for m in range(1, 10_000):
        for term in (m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)), -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))):
            d, c = 1 / safe(1 + term * d), safe(1 + term / c)
            value = value * d * c
        if (np.abs(d * c - 1) < 1e-14).all():
            break
    return np.where(swap, 1 - front * value, front * value)
