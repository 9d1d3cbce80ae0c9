"""Numeric column expressions that are defined for every input."""

from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, shiftrightunsigned, when, xxhash64

# Avoids division by zero when a count is zero.
DECAY_EPSILON = 1e-5
# Weight of the latest value in the recency-weighted mean.
RECENT_WEIGHT = 0.6
MEAN_WEIGHT = 0.4


def indicator(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` if the denominator is positive, otherwise 0."""
    return when(denominator > 0, numerator / denominator).otherwise(0.0)


def inverse_decay(count: Column) -> Column:
    """Return a rarity score that is 0 for a ``count`` of 0, peaks at 1 and then decays."""
    inverse = 1 / (count + DECAY_EPSILON)
    return inverse * exp(-inverse)


def recency_weighted_mean(latest: Column, mean: Column) -> Column:
    """Return a weighted mean that favours the latest value over the overall mean."""
    return RECENT_WEIGHT * latest + MEAN_WEIGHT * mean


def deterministic_uniform(key: Column | str, seed: int, salt: str) -> Column:
    """Return a uniform sample from [0, 1) that depends only on the row key, seed and salt.

    Unlike ``rand()``, it is stable across task retries and repartitioning. Different salts give
    independent samples.
    """
    hashed = xxhash64(lit(f"{salt}/{seed}"), key)
    return shiftrightunsigned(hashed, 11) / float(2**53)
