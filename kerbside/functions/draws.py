"""Seeded random columns.

Each value is a hash of the seed, a salt and the row key. Unlike `rand(seed)`, it does not depend
on partitioning, so task retries are deterministic. Different salts give independent samples.
"""

import math
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    cos,
    get,
    lit,
    log,
    pmod,
    shiftrightunsigned,
    sqrt,
    xxhash64,
)


def random_bits(key: str | Column, salt: str, seed: int) -> Column:
    """Return 64 random bits. The hash permutes integer keys, so distinct ones never collide."""
    return xxhash64(lit(f"{seed}/{salt}"), key)


def random_uniform(key: str | Column, salt: str, seed: int) -> Column:
    """Sample uniformly from the open interval (0, 1)."""
    return (shiftrightunsigned(random_bits(key, salt, seed), 12) + 0.5) / 2.0**52


def random_uniform_int(
    key: str | Column, low: int, high: int, salt: str, seed: int
) -> Column:
    """Sample an integer uniformly from `low` (inclusive) to `high` (exclusive)."""
    return (pmod(random_bits(key, salt, seed), lit(high - low)) + low).cast("int")


def random_categorical(
    key: str | Column, weights: Mapping[int, float], salt: str, seed: int
) -> Column:
    """Sample a category code with probability proportional to its weight."""
    codes = list(weights)
    if len(set(weights.values())) == 1 and codes == list(
        range(codes[0], codes[0] + len(codes))
    ):
        return random_uniform_int(key, codes[0], codes[-1] + 1, salt, seed)
    *bounds, total_weight = accumulate(weights.values())
    sample = random_uniform(key, salt, seed) * total_weight
    index = sum((sample >= bound).cast("int") for bound in bounds)
    return get(lit(codes), index)


def random_gaussian(
    key: str | Column, mean: float, stddev: float, salt: str, seed: int
) -> Column:
    """Sample from a normal distribution using the Box-Muller transform."""
    radius = sqrt(-2 * log(random_uniform(key, f"{salt}/radius", seed)))
    angle = math.tau * random_uniform(key, f"{salt}/angle", seed)
    return mean + stddev * radius * cos(angle)
