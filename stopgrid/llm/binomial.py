"""The binomial distribution, used to derive sketch sizes and thresholds."""

from __future__ import annotations

import math


def binomial_cdf(successes: int, trials: int, probability: float) -> float:
    outcomes = range(min(successes, trials) + 1)
    return math.fsum(
        math.comb(trials, k) * probability**k * (1 - probability) ** (trials - k)
        for k in outcomes
    )
