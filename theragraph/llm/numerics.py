"""Scalar numerical helpers for parameter selection."""

import math
from collections.abc import Callable

_BISECTION_STEPS = 60


def bisect(predicate: Callable[[float], bool], low: float, high: float) -> float:
    """Return the smallest value in `[low, high]` that satisfies a monotonic predicate, or `high` if none does."""
    if predicate(low):
        return low
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high


def chi_square_cdf(value: float, degrees_of_freedom: int) -> float:
    """Compute the chi-square CDF using its recurrence in steps of two degrees of freedom."""
    half = value / 2
    base_cdf = (
        math.erf(math.sqrt(half)) if degrees_of_freedom % 2 else -math.expm1(-half)
    )
    steps = range(2 - degrees_of_freedom % 2, degrees_of_freedom, 2)
    return base_cdf - sum(
        half ** (step / 2) * math.exp(-half) / math.gamma(step / 2 + 1)
        for step in steps
    )
