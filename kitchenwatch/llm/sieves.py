"""Bloom filter pre-filtering for joins whose key set is too large to broadcast.

Joining on the keys of a subset of documents would shuffle every document's text. A Bloom filter of
those keys has a bounded size, so it can be broadcast instead. It is built and probed with Spark's
bitmap functions. The filter is blocked: all bits of a key lie in one bitmap (Putze et al., 2007).
"""

import math
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    explode,
    getbit,
    lit,
    pmod,
    shiftright,
    struct,
    substring,
    xxhash64,
)

from kitchenwatch.runtime import stage

SIEVE_BYTES = 32 * 2**20
NUM_HASHES = 2
# Gives a false positive rate of 0.4%.
BITS_PER_KEY = 32
# At this size the false positive rate reaches 40%, and the filter is no longer worth its cost.
MIN_BITS_PER_KEY = 2

# Size of the bitmaps produced by Spark's ``bitmap_construct_agg``.
_BITMAP_BITS = 2**15


class BloomSplit(NamedTuple):
    """A DataFrame split into possible matches and definite non-matches."""

    suspects: DataFrame
    cleared: DataFrame


def split_by_bloom_filter(df: DataFrame, keys: DataFrame, key: str) -> BloomSplit:
    """Split ``df``, without shuffling it, by whether ``key`` may be in the materialized ``keys``.

    Every row appears unchanged in exactly one output. Duplicate keys are allowed, and null is
    treated as a regular key. If there are too many keys for ``SIEVE_BYTES``, all rows are returned
    as possible matches.
    """
    key_count = keys.count()
    max_bits = 8 * SIEVE_BYTES
    if key_count * MIN_BITS_PER_KEY > max_bits:
        return BloomSplit(df, df.limit(0))
    bitmap_count = max(
        1, math.ceil(min(key_count * BITS_PER_KEY, max_bits) / _BITMAP_BITS)
    )
    bitmap_index = pmod(xxhash64("key"), lit(bitmap_count))
    bit_positions = [
        pmod(xxhash64("key", lit(seed)), lit(_BITMAP_BITS))
        for seed in range(NUM_HASHES)
    ]
    # Repartition before aggregating, or every task would shuffle a partial copy of every bitmap.
    bitmaps = stage(
        keys.select(col(key).cast(df.schema[key].dataType).alias("key"))
        .select(
            bitmap_index.alias("number"), explode(array(*bit_positions)).alias("bit")
        )
        .repartition("number")
        .groupBy("number")
        .agg(bitmap_construct_agg("bit").alias("bitmap"))
    )
    joined = (
        df.select(struct("*").alias("row"), col(key).alias("key"))
        .withColumn("number", bitmap_index)
        .join(broadcast(bitmaps), "number", "left")
    )
    might_match = reduce(
        and_, (_is_bit_set(col("bitmap"), bit) for bit in bit_positions)
    )
    return BloomSplit(
        *(
            joined.where(condition).select("row.*")
            for condition in (might_match, ~might_match)
        )
    )


def _is_bit_set(bitmap: Column, bit: Column) -> Column:
    """Return whether ``bit`` is set. A null bitmap (no key hashed to it) gives false."""
    byte = conv(
        F.hex(substring(bitmap, (shiftright(bit, 3) + 1).cast("int"), 1)), 16, 10
    )
    return getbit(byte.cast("int"), (bit % 8).cast("int")).eqNullSafe(1)
