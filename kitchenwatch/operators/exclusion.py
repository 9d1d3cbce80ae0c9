"""An anti join that uses a Bloom filter to avoid shuffling most non-matching rows."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

# Maximum number of 64-bit words in the Bloom filter, which bounds its broadcast size.
FILTER_WORDS = 2**20
BITS_PER_KEY = 3


def bloom_anti_join(df: DataFrame, exclusions_df: DataFrame, key: str) -> DataFrame:
    """Left anti join ``df`` with ``exclusions_df`` on ``key``.

    A Bloom filter rules out most rows map-side, so only possible matches are shuffled and joined.
    More keys raise the false positive rate, but never change the result.
    """
    key_hash = xxhash64(col(key).try_cast(df.schema[key].dataType))
    word_idx = shiftrightunsigned(key_hash, 6 * BITS_PER_KEY) % FILTER_WORDS

    def set_bit(mask: Column, i: int) -> Column:
        bit_idx = (shiftrightunsigned(key_hash, 6 * i).bitwiseAND(63)).cast("int")
        return mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("bigint"), bit_idx)
        )

    mask = reduce(set_bit, range(BITS_PER_KEY), lit(0).cast("bigint"))
    bloom_df = exclusions_df.groupBy(word_idx.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    probed_df = df.join(broadcast(bloom_df), word_idx == col("_word"), "left")
    might_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    # With a plain join key, Spark would push this join below the filter and shuffle every row.
    join_condition = when(might_match, col(key)) == col("_listed")
    keys_df = exclusions_df.select(col(key).alias("_listed")).distinct()
    false_positives_df = probed_df.where(might_match).join(
        keys_df, join_condition, "left_anti"
    )
    return (
        probed_df.where(~might_match).union(false_positives_df).drop("_word", "_bits")
    )
