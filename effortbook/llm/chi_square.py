"""Chi-square distribution functions, used to set thresholds on squared distances."""

import math


def chi_square_cdf(value: float, degrees_of_freedom: int) -> float:
    """Compute the CDF at `value` using the series expansion of the regularised lower incomplete gamma function."""
    shape, x = degrees_of_freedom / 2, value / 2
    if x <= 0:
        return 0.0
    term_indices = range(math.ceil(x + 12 * math.sqrt(x) + 40))
    return math.fsum(
        math.exp((shape + n) * math.log(x) - x - math.lgamma(shape + n + 1))
        for n in term_indices
    )


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Compute the quantile (inverse CDF) by bisection. Return infinity if `probability` is at least 1."""
    if probability >= 1:
        return math.inf
    low, high = 0.0, 4.0 * degrees_of_freedom + 200
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, degrees_of_freedom) < probability
            else (low, middle)
        )
    return high
