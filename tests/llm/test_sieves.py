"""Tests for the Bloom filter applied before a join: false positives are allowed, false negatives are not."""

import pytest
from pyspark.sql.functions import spark_partition_id

from kitchenwatch.llm import sieves
from kitchenwatch.llm.sieves import split_by_bloom_filter
from kitchenwatch.runtime import create_small_df
from tests.support import collect_sorted_rows

ROWS = 50_000


@pytest.mark.parametrize(
    ("sieve_bytes", "false_share"), [(sieves.SIEVE_BYTES, 0.01), (4_096, 0.1), (0, 1.0)]
)
def test_no_false_negatives_and_bounded_false_positive_rate(
    spark, monkeypatch, sieve_bytes, false_share
):
    monkeypatch.setattr(sieves, "SIEVE_BYTES", sieve_bytes)
    matching_ids = set(range(0, ROWS, 10))
    splits = split_by_bloom_filter(spark.range(ROWS), spark.range(0, ROWS, 10), "id")
    candidate_ids, unmatched_ids = (
        split_df.toArrow()["id"].to_pylist() for split_df in splits
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(ROWS))
    assert matching_ids <= set(candidate_ids)
    assert len(candidate_ids) - len(matching_ids) <= false_share * (
        ROWS - len(matching_ids)
    )


def test_preserves_nulls_duplicates_and_conflicting_column_names(spark):
    matched = [(None, "a", 1), (1, None, 2), (1, None, 2)]
    unmatched = [(2, "b", None)]
    df = create_small_df(
        spark, matched + unmatched, "number bigint, bitmap string, row int"
    )
    keys_df = create_small_df(spark, [(None,), (1,), (1,)], "number int")
    assert [
        collect_sorted_rows(split_df)
        for split_df in split_by_bloom_filter(df, keys_df, "number")
    ] == [matched, unmatched]
    assert [
        split_df.count()
        for split_df in split_by_bloom_filter(df, keys_df.limit(0), "number")
    ] == [0, 4]
    assert [
        split_df.count()
        for split_df in split_by_bloom_filter(df.limit(0), keys_df, "number")
    ] == [0, 0]


def test_preserves_input_partitioning(spark, plain_shuffles):
    df = spark.range(0, 700, 1, 7)
    for split_df in split_by_bloom_filter(df, spark.range(0, 700, 3), "id"):
        rows = collect_sorted_rows(
            split_df.select("id", spark_partition_id().alias("partition"))
        )
        assert rows and all(partition == row_id // 100 for row_id, partition in rows)
