"""Tests for shared scratch storage and staged table cleanup."""

import csv
import itertools
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from kitchenwatch.runtime import (
    run_concurrently,
    release,
    releases_stages,
    new_scratch_path,
    get_shared_folder,
    create_small_df,
    stage,
)


def create_key_value_df(spark, *rows):
    return create_small_df(spark, rows, "key string, value int")


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_scratch_path(spark, "test")
    second_path = new_scratch_path(spark, "test")
    assert first_path != second_path
    assert first_path.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_job_releases_staged_tables_not_read_by_its_result(spark):
    scratch_dir = Path(new_scratch_path(spark, "test")).parent
    input_df = stage(spark.range(5))
    initial_paths = set(scratch_dir.iterdir())

    @releases_stages
    def filter_even_ids(df):
        (staged_df,) = run_concurrently(spark, lambda: stage(df))
        return stage(staged_df.where("id % 2 = 0"))

    result_df = filter_even_ids(input_df)
    assert (
        result_df.count(),
        input_df.count(),
        len(set(scratch_dir.iterdir()) - initial_paths),
    ) == (3, 5, 1)
    release(result_df)
    assert releases_stages(lambda df: filter_even_ids(df).count())(input_df) == 3
    assert set(scratch_dir.iterdir()) == initial_paths


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
