"""Data skew handling: detect hot keys and distribute their rows across tasks.

A key is hot if it has more rows than one salt bucket, which is a fraction of the average task's
input. Hot keys are detected in a bounded sample. Sampling affects only partitioning, never results.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    from_json,
    get,
    lit,
    octet_length,
    pmod,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, NumericType, StringType

from kitchenwatch.functions.numeric import indicator
from kitchenwatch.functions.parsing import evaluate_once
from kitchenwatch.runtime import task_count

# Buckets are hash-partitioned. Using several per task keeps a collision from causing a straggler.
SALT_BUCKETS_PER_TASK = 4
SAMPLED_ROWS_PER_SLICE = 32
# Caps the size of samples and lookup tables, which hold a few rows per bucket.
MAX_SALT_BUCKETS = 20_000
# Sorting this many rows in one task is faster than launching the Spark jobs to split them.
MIN_SLICE_ROWS = 50_000
BROADCAST_BYTES = 32 * 2**20

_SALT = "_salt"


@dataclass(frozen=True)
class HotKeys:
    """Range boundaries that split the rows of hot keys into buckets (slices).

    Attributes:
        is_hot: Whether a row's key is hot.
        position: The sort key that orders rows across all hot keys.
        cuts: The ascending positions at which a new bucket starts, each encoded as JSON.
        cuts_type: The Spark type of an array of positions.
        most_slices: The bucket count of the largest key.
    """

    is_hot: Column
    position: Column
    cuts: Sequence[str]
    cuts_type: ArrayType
    most_slices: int

    @classmethod
    def by_draw(cls, draw: Column, num_buckets: int) -> HotKeys:
        """Treat every key as hot, with equal-width buckets over a uniform ``draw`` from [0, 1)."""
        boundaries = [str(i / num_buckets) for i in range(1, num_buckets)]
        return cls(lit(True), draw, boundaries, ArrayType(DoubleType()), num_buckets)

    def with_slices(self, df: DataFrame, name: str) -> DataFrame:
        """Add a bucket ID: the count of boundaries at or before the row, or null for non-hot keys.

        The binary search is unrolled into one projection per step, because an array loop would be
        interpreted instead of compiled. It starts with a generator so that codegen emits a separate
        Java method. Otherwise, with many boundaries, the search and its upstream steps would exceed
        the JVM's method size limit for compilation.
        """
        bucket_id = col(name)
        df = df.withColumn(name, evaluate_once(when(self.is_hot, 0)))
        for level in reversed(range(len(self.cuts).bit_length())):
            midpoints = ",".join(self.cuts[2**level - 1 :: 2 ** (level + 1)])
            midpoint = get(from_json(lit(f"[{midpoints}]"), self.cuts_type), bucket_id)
            df = df.withColumn(
                name, 2 * bucket_id + indicator(midpoint <= self.position)
            )
        return df


def slice_count(spark: SparkSession) -> int:
    """Return the number of salt buckets for a table whose rows all have the same key."""
    return min(MAX_SALT_BUCKETS, SALT_BUCKETS_PER_TASK * task_count(spark))


def sample_for_hot_keys(
    df: DataFrame, row_count: int | None = None
) -> DataFrame | None:
    """Sample ``df`` for hot key detection, or return None if it fits in one bucket.

    Pass an approximate ``row_count`` to avoid counting ``df``.
    """
    row_count = df.count() if row_count is None else row_count
    rows_per_bucket = max(MIN_SLICE_ROWS, row_count / slice_count(df.sparkSession))
    if row_count <= rows_per_bucket:
        return None
    return df.sample(min(1.0, SAMPLED_ROWS_PER_SLICE / rows_per_bucket), seed=0)


def find_hot_keys(
    sample: DataFrame | None, keys: Sequence[str], order: Sequence[str] = ()
) -> HotKeys | None:
    """Detect hot keys in a sample from `sample_for_hot_keys`, or return None if there are none.

    If ``keys`` is empty, all rows form one group.
    """
    if sample is None:
        return None
    key_hash = xxhash64(*keys) if keys else lit(0)
    sort_key = struct(key_hash.alias("_key"), *order)

    def is_bucket_boundary(row: Column, index: Column) -> Column:
        bucket_start = get("sample", index - SAMPLED_ROWS_PER_SLICE)
        return (index % SAMPLED_ROWS_PER_SLICE == 0) & (
            bucket_start["_key"] == row["_key"]
        )

    sorted_sample_df = sample.agg(sort_array(collect_list(sort_key)).alias("sample"))
    boundaries_df = sorted_sample_df.select(
        F.filter("sample", is_bucket_boundary).alias("cuts")
    )
    boundaries_json = transform("cuts", lambda boundary: to_json(boundary))
    boundary_keys, boundaries = boundaries_df.select(
        "cuts._key", boundaries_json
    ).collect()[0]
    if not boundaries:
        return None
    counts_by_key = Counter(boundary_keys)
    max_buckets = max(counts_by_key.values()) + 1
    array_type = boundaries_df.schema["cuts"].dataType
    return HotKeys(
        key_hash.isin(*counts_by_key), sort_key, boundaries, array_type, max_buckets
    )


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the memory that each row of ``df`` uses in a join, erring on the high side."""
    size = lit(16 * (len(df.columns) + 1)).cast("bigint")
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size += coalesce(octet_length(field.name), lit(0))
        elif not isinstance(field.dataType, NumericType):
            size += 4 * coalesce(octet_length(col(field.name).cast("string")), lit(0))
    return size


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "left",
    lookup_bytes: int | None = None,
    fact_keys: DataFrame | None = None,
) -> DataFrame:
    """Left or inner join possibly skewed facts to a lookup table with one row per join key.

    Broadcasts a small lookup table and otherwise falls back to `salted_join`, forwarding
    ``fact_keys``. The lookup table's size is estimated unless ``lookup_bytes`` is given.
    """
    if lookup_bytes is None:
        lookup_bytes = (
            lookup.agg(F.sum(estimate_row_bytes(lookup))).collect()[0][0] or 0
        )
    if lookup_bytes <= BROADCAST_BYTES:
        return facts.join(broadcast(lookup), key, how)
    return salted_join(facts, lookup, key, how, fact_keys)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    fact_keys: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting hot keys to spread them across tasks.

    Null can also be a hot key. If given, ``fact_keys`` is used for hot key detection: it has the
    same keys as ``facts`` but is cheaper to scan. The salt hashes the partition ID along with the
    row's values, so even duplicate rows are distributed and task retries stay deterministic.
    """
    hot_keys = find_hot_keys(
        sample_for_hot_keys(facts if fact_keys is None else fact_keys), [key]
    )
    if hot_keys is None:
        return facts.join(lookup, key, how)
    num_salts = when(hot_keys.is_hot, hot_keys.most_slices).otherwise(1)
    hash_cols = [
        c for c, dtype in facts.dtypes if "map<" not in dtype and "variant" not in dtype
    ]
    salted_df = facts.withColumn(
        _SALT, pmod(F.hash(spark_partition_id(), *hash_cols), num_salts)
    )
    replicated_df = lookup.withColumn(_SALT, explode(sequence(lit(0), num_salts - 1)))
    return salted_df.join(replicated_df, [key, _SALT], how).drop(_SALT)
