"""Random number generation that matches Spark ML's `LDA`, so the same seed produces the same topics."""

import math
import random
from collections.abc import Iterator

import numpy as np

_GAMMA_SHAPE = 100


def derive_seeds(seed: int, count: int) -> list[int]:
    """Return the first `count` longs generated by Java's `Random(seed)`."""
    state, int32_values = seed ^ 0x5DEECE66D, []
    for _ in range(2 * count):
        state = (state * 0x5DEECE66D + 11) % 2**48
        int32_values.append((state >> 16) - (state >> 47 << 32))
    return [
        (high << 32) + low for high, low in zip(int32_values[::2], int32_values[1::2])
    ]


def sample_gamma(seed: int, count: int) -> np.ndarray:
    """Sample `count` gamma variates with mean 1 and standard deviation 0.1 using the Marsaglia-Tsang method."""
    high, low = divmod(seed % 2**64, 2**32)
    rng = random.Random(low << 32 | high)

    def sample_uniform() -> float:
        return (rng.getrandbits(26) << 26 | rng.getrandbits(26)) / 2**52

    def generate_variates() -> Iterator[float]:
        adjusted_shape = _GAMMA_SHAPE - 1 / 3
        while True:
            angle = math.tau * sample_uniform()
            radius = math.sqrt(-2 * math.log(sample_uniform()))
            for normal in (radius * math.cos(angle), radius * math.sin(angle)):
                cube = (1 + normal / math.sqrt(9 * adjusted_shape)) ** 3
                if math.log(sample_uniform()) < normal**2 / 2 + adjusted_shape * (
                    1 - cube + math.log(cube)
                ):
                    yield adjusted_shape * cube / _GAMMA_SHAPE

    return np.fromiter(generate_variates(), float, count)
