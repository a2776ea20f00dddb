"""Exact binomial tail probabilities and confidence bounds."""

from __future__ import annotations

import math

import numpy as np

# Terms this many standard deviations from the largest term are negligible at double precision.
_TAIL_WIDTH = 40
_BISECTION_STEPS = 50


def binomial_cdf(successes: int, trials: int, p: float) -> float:
    """Return the probability of at most ``successes`` in ``trials``, given success probability ``p``."""
    if successes < 0 or (p >= 1 and successes < trials):
        return 0.0
    if successes >= trials or p <= 0:
        return 1.0
    mean = int(trials * p)
    half_width = int(_TAIL_WIDTH * (math.sqrt(trials * p * (1 - p)) + 1))
    k_min = max(min(successes, mean) - half_width, 0)
    k_max = min(successes, mean + half_width)
    log_binom_coeff = (
        math.lgamma(trials + 1)
        - math.lgamma(k_min + 1)
        - math.lgamma(trials - k_min + 1)
    )
    log_first_term = (
        log_binom_coeff + k_min * math.log(p) + (trials - k_min) * math.log1p(-p)
    )
    counts = np.arange(k_min, k_max)
    log_ratios = np.log((trials - counts) / (counts + 1) * p / (1 - p))
    return min(
        float(np.exp(np.cumsum(np.append(log_first_term, log_ratios))).sum()), 1.0
    )


def clopper_pearson_upper_bound(successes: int, trials: int, error: float) -> float:
    """Return the one-sided Clopper-Pearson upper bound on the success probability at confidence ``1 - error``."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if binomial_cdf(successes, trials, mid) > error else (low, mid)
        )
    return high
