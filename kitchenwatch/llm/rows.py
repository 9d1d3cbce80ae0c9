"""Helpers for row keys, row filtering and bounded sampling."""

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    broadcast,
    coalesce,
    col,
    concat_ws,
    floor,
    lit,
    log2,
    min_by,
    sha2,
    shiftrightunsigned,
    struct,
    substring,
    to_json,
    unhex,
    xxhash64,
)

from kitchenwatch.llm.sieves import split_by_bloom_filter
from kitchenwatch.operators import skew
from kitchenwatch.runtime import stage, task_count

SEED = 42
PARTITIONS_PER_FILE = 32


def row_key(id_col: str, text_col: str) -> Column:
    """Hash a document's id and text into a 16-byte key that tolerates null or duplicate ids."""
    document = concat_ws("\n", coalesce(col(id_col).cast("string"), lit("")), text_col)
    return unhex(substring(sha2(document, 256), 1, 32))


def draw(*columns: Column | str, seed: int = SEED) -> Column:
    """Hash ``columns`` and ``seed`` to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / 2**53


def summary_file_count(spark: SparkSession) -> int:
    """Return the file count for a table much smaller than the corpus: about one per core.

    Shuffles are sized for the corpus, so writing one file per partition would produce tiny files.
    """
    return max(
        spark.sparkContext.defaultParallelism, task_count(spark) // PARTITIONS_PER_FILE
    )


def stage_summary(df: DataFrame) -> DataFrame:
    """Coalesce a narrow table, such as an aggregate, to `summary_file_count` and `stage` it."""
    return stage(df.coalesce(summary_file_count(df.sparkSession)))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a materialized table's estimated size is within the broadcast threshold."""
    return (
        df.agg(F.sum(skew.estimate_row_bytes(df))).first()[0] or 0
    ) <= skew.BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if it `is_broadcastable`."""
    return broadcast(df) if is_broadcastable(df) else df


def filter_by_verdicts(
    docs: DataFrame, verdicts: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Drop the rows of ``docs`` rejected by ``verdicts``, which has `row_key` and ``kept`` columns.

    Rows with the same id and text share a key. Keys with mixed verdicts are deduplicated to the row
    whose JSON sorts first, so the result is deterministic even if the rows differ in other columns.
    """
    rejected_keys = stage(
        verdicts.groupBy("row_key")
        .agg(bool_and("kept").alias("all_stay"), bool_or("kept").alias("one_stays"))
        .where(~col("all_stay"))
    )
    keyed = docs.select(
        struct("*").alias("row"), row_key(id_col, text_col).alias("row_key")
    )

    def filter_by_keys(keys: DataFrame, how: str) -> DataFrame:
        if is_broadcastable(keys):
            return keyed.join(broadcast(keys), "row_key", how)
        candidates, unmatched = split_by_bloom_filter(keyed, keys, "row_key")
        joined = skew.salted_join(candidates, keys, "row_key", how, fact_keys=keyed)
        return joined.unionByName(unmatched) if how == "left_anti" else joined

    retained = filter_by_keys(rejected_keys.select("row_key"), "left_anti")
    duplicate_keys = rejected_keys.where("one_stays").select("row_key")
    if not duplicate_keys.isEmpty():
        first_row = min_by("row", to_json("row")).alias("row")
        retained = retained.unionByName(
            filter_by_keys(duplicate_keys, "left_semi")
            .groupBy("row_key")
            .agg(first_row)
        )
    return retained.select("row.*")


def sampling_rate(row_count: int, sample_size: int) -> float:
    """Return a sampling fraction that almost certainly yields at least ``sample_size`` rows."""
    return min(1.0, (sample_size + 5 * math.sqrt(sample_size) + 10) / max(row_count, 1))


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` distinct rows deterministically, regardless of partitioning."""
    sample_key = draw(*df.columns)
    sampled = df.where(sample_key < sampling_rate(df.count(), max_rows))
    return sampled.distinct().orderBy(sample_key).limit(max_rows)


def sample_texts(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` of ``labels`` and materialize their distinct text-label pairs.

    ``docs`` has ``id`` and ``text`` columns, and ``labels`` has ``id`` and ``label``. Ids are
    sampled before the join, so only sampled texts are shuffled. Rows containing nulls are dropped.
    If an id has several texts, the one that sorts first is used.
    """
    sampled_ids = broadcast(bounded_sample(labels.dropna(), max_rows))
    texts = (
        docs.dropna()
        .join(sampled_ids, "id")
        .groupBy("id", "label")
        .agg(F.min("text").alias("text"))
    )
    return stage(texts.select("text", "label").distinct())


def collect_most_frequent(
    df: DataFrame, frequency_col: str, max_bytes: int
) -> pa.Table:
    """Collect the highest-frequency rows of a materialized table that fit within ``max_bytes``.

    To avoid a sort, the cutoff comes from a log-scale histogram with four buckets per doubling.
    """
    bucket_col = floor(4 * log2(col(frequency_col) + 1))
    histogram = df.groupBy(bucket_col).agg(F.sum(skew.estimate_row_bytes(df))).collect()
    for bucket, bucket_bytes in sorted(histogram, reverse=True):
        max_bytes -= bucket_bytes
        if max_bytes < 0:
            return df.where(bucket_col > bucket).toArrow()
    return df.toArrow()
