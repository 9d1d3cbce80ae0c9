"""Tests that operators match plain Spark results and balance tasks on skewed data."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    lag,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from kitchenwatch.operators import skew
from kitchenwatch.operators.latest import flag_last, last_per_key, last_rows_per_key
from kitchenwatch.operators.ordering import Ordering
from kitchenwatch.runtime import create_small_df, task_count
from tests.support import get_physical_plan, collect_sorted_rows

ROWS = 12_000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where 40% of rows have the key "hot" and 40% have a null key."""
    id_col = col("id")
    key = when(id_col % 5 < 2, "hot").when(
        id_col % 5 == 2, (id_col % 97).cast("string")
    )
    return spark.range(ROWS).select(
        "id",
        key.alias("key"),
        (id_col * 7 % 3).alias("day"),
        when(id_col % 3 > 0, id_col % 11).alias("amount"),
    )


@pytest.mark.parametrize("keys", [[], ["key"], ["key", "amount"]])
def test_look_back_matches_plain_window(skewed, tiny_slices, keys):
    window = Window.partitionBy(*keys).orderBy("day", "id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = skewed.select(
        "*",
        coalesce(F.sum("amount").over(preceding_window), lit(0)),
        lag("amount").over(window),
    )
    actual_df = Ordering.of(skewed, keys, ["day", "id"]).look_back(
        skewed, sums={"total": col("amount")}, previous={"last": col("amount")}
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_ordering_numbers_filtered_rows_correctly(skewed):
    subset_df = skewed.where("day <> 1 and id % 7 = 0")
    position = row_number().over(Window.partitionBy("key").orderBy("day", "id")) - 1
    actual_df = Ordering.of(skewed, ["key"], ["day", "id"]).number(
        subset_df, "position"
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        subset_df.select("*", position)
    )


def test_split_by_reuses_slices(skewed):
    ordering = Ordering.of(skewed, ["key"], ["day", "id"])
    coarse_df = ordering.number(ordering.shared(skewed), "coarse")
    actual_df = (
        ordering.split_by("amount")
        .number(coarse_df, "fine")
        .drop(ordering.slice_column)
    )
    positions = [
        row_number().over(Window.partitionBy(*keys).orderBy("day", "id")) - 1
        for keys in (["key"], ["key", "amount"])
    ]
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        skewed.select("*", *positions)
    )


def test_max_slice_size_is_bounded_relative_to_rows_per_task(skewed, monkeypatch):
    monkeypatch.setattr(skew, "MIN_SLICE_ROWS", 2)
    monkeypatch.setattr(skew, "task_count", lambda spark: 30)
    ordering = Ordering.of(skewed, ["key"], ["day", "id"])
    slice_sizes_df = (
        ordering.with_slices(skewed).groupBy("key", ordering.slice_column).count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 3 * ROWS / 30


def test_plan_without_hot_keys_has_one_shuffle_and_no_join(spark):
    uniform_df = spark.range(ROWS).withColumn("key", col("id") % 500)
    plan = get_physical_plan(
        Ordering.of(uniform_df, ["key"], ["id"]).number(uniform_df, "position")
    )
    assert plan.count("Exchange") == 1
    assert "Join" not in plan


def test_slice_boundaries_are_decoded_at_planning_time(skewed):
    plan = get_physical_plan(
        Ordering.of(skewed, ["key"], ["id"]).number(skewed, "position")
    )
    assert "_slice" in plan
    assert "json" not in plan.lower()


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("limit", [0, skew.BROADCAST_BYTES])
def test_lookup_join_matches_plain_join(spark, skewed, monkeypatch, how, limit):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", limit)
    rows = [("hot", 1), ("7", 2), ("unused", 3), (None, 4)]
    lookup_df = create_small_df(spark, rows, "key string, code int")
    joined_df = skew.lookup_join(skewed, lookup_df, "key", how)
    assert ("_salt" in get_physical_plan(joined_df)) == (limit == 0)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(lookup_df, "key", how)
    )


def test_slice_boundary_count_is_bounded_by_parallelism(spark, skewed, monkeypatch):
    monkeypatch.setattr(skew, "MIN_SLICE_ROWS", 2)
    hot_keys = skew.find_hot_keys(skew.sample_for_hot_keys(skewed), ["key"], ["id"])
    assert 0 < len(hot_keys.cuts) <= skew.SALT_BUCKETS_PER_TASK * task_count(spark)


@pytest.mark.parametrize("slices", [1, 2, 7, 8, 9, 20_000])
def test_slice_index_counts_boundaries_at_or_below_value(spark, slices):
    draws_df = spark.range(1_000).withColumn("draw", col("id") / 1_000)
    sliced_df = skew.HotKeys.by_draw(col("draw"), slices).with_slices(draws_df, "slice")
    assert collect_sorted_rows(sliced_df, "id", "slice") == [
        (n, n * slices // 1_000) for n in range(1_000)
    ]


def test_last_rows_per_key_applies_limit_before_shuffle(skewed):
    latest_df = last_rows_per_key(skewed, "key", ["day", "id"], 3)
    assert "Partial" in get_physical_plan(latest_df).partition("Exchange")[2]
    hot_rows = sorted(
        skewed.where("key = 'hot'").collect(), key=lambda row: (row.day, row.id)
    )
    expected = [(recency, hot_rows[-recency].id) for recency in (1, 2, 3)]
    assert (
        collect_sorted_rows(latest_df.where("key = 'hot'"), "recency", "id") == expected
    )


def test_selects_entire_latest_row_including_nulls(spark):
    rows = [
        ("a", 1, 9, "old"),
        ("a", 2, 1, None),
        ("a", None, 99, "undated"),
        (None, 1, 5, "x"),
    ]
    df = create_small_df(spark, rows, "key string, day int, id int, note string")
    assert collect_sorted_rows(last_per_key(df, ["key"], ["day", "id"])) == [
        rows[3],
        rows[1],
    ]
    flagged_df = flag_last(df, "key", {"is_last": ["day", "id"]})
    assert collect_sorted_rows(flagged_df, "id", "is_last") == [
        (1, True),
        (5, True),
        (9, False),
        (99, False),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, tiny_slices, how):
    key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id"))
    facts_df = spark.range(300).select(key.alias("key"), (col("id") % 2).alias("side"))
    lookup_df = create_small_df(
        spark, [(0, "a"), (0, "b"), (4, "c"), (None, "d")], "key long, v string"
    )
    joined_df = skew.salted_join(facts_df, lookup_df, "key", how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        facts_df.join(lookup_df, "key", how)
    )


def test_salted_join_spreads_duplicate_rows_across_partitions(
    spark, tiny_slices, plain_shuffles
):
    tags = create_map(lit("a"), lit(1)).alias("tags")
    facts_df = spark.range(0, 640, 1, 32).select((col("id") * 0).alias("key"), tags)
    joined_df = skew.salted_join(facts_df, spark.range(3).toDF("key"), "key")
    partition_sizes = [
        count for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 640
    assert max(partition_sizes) <= 320
