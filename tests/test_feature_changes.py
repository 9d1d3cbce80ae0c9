"""Tests that the feature table diff for an update batch is correct and shuffles little data."""

from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, when

from kitchenwatch.operators import exclusion
from kitchenwatch.plans.comparisons import diff_feature_tables
from kitchenwatch.plans.features import build_features
from kitchenwatch.plans.history import HistoryBuilder
from kitchenwatch.plans.updates import merged_records
from kitchenwatch.plans.variants import DEPLOYED
from kitchenwatch.queries.features import refresh_feature_changes
from tests.support import (
    get_physical_plan,
    make_record,
    collect_sorted_rows,
    table,
    update,
    write_tables,
)


@pytest.mark.parametrize("words", [1, 16, exclusion.FILTER_WORDS])
def test_bloom_anti_join_is_exact_at_any_filter_saturation(spark, monkeypatch, words):
    monkeypatch.setattr(exclusion, "FILTER_WORDS", words)
    id_col = col("id")
    df = spark.range(2_000).select(
        when(id_col % 9 > 0, id_col % 700 - 50).alias("key"), "id"
    )
    excluded_keys_df = df.where(id_col % 7 == 0).select(col("key").cast("int"))
    expected_df = df.join(excluded_keys_df, "key", "left_anti")
    assert collect_sorted_rows(
        exclusion.bloom_anti_join(df, excluded_keys_df, "key")
    ) == collect_sorted_rows(expected_df)


def test_merge_shuffles_only_update_candidates(spark, plain_shuffles):
    raw_df = table(spark, "inspections", [make_record(1), make_record(2)])
    merged_df = merged_records(
        raw_df, table(spark, "inspection_updates", [update(1, 2, 0)])
    )
    shuffle_subplan = (
        get_physical_plan(merged_df)
        .partition("LeftAnti")[2]
        .partition("Exchange hash")[2]
    )
    assert "BroadcastHashJoin" in shuffle_subplan.partition("Scan")[0]


def test_changes_match_full_rebuild_diff_without_ranking_codes(spark, tmp_path):
    old_rows = [make_record(n, camis=str(n % 7), score=str(n % 5)) for n in range(70)]
    updates = [
        update(1, 0, 0, withdrawn=True),
        update(2, 1, 0, camis="2"),
        update(3, 99, 0),
    ]
    new_rows = [*old_rows[2:], make_record(1, camis="2"), make_record(99)]
    data_dir = write_tables(tmp_path, inspections=old_rows, inspection_updates=updates)
    with patch.object(
        HistoryBuilder,
        "with_code_rarity",
        side_effect=AssertionError("codes were ranked"),
    ):
        changes = collect_sorted_rows(refresh_feature_changes(spark, data_dir))

    builds = [
        build_features(table(spark, "inspections", rows), DEPLOYED)
        for rows in (old_rows, new_rows)
    ]
    assert changes == collect_sorted_rows(
        diff_feature_tables(*[build.table for build in builds])
    )
    assert {row[1] for row in changes} == {"added", "removed", "changed"}
