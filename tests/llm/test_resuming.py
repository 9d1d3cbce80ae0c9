"""Tests for resuming an interrupted pipeline after its last completed stage."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, raise_error, when

from kitchenwatch.llm.resuming import write_stages
from tests.support import collect_sorted_rows


def make_filter_step(condition):
    return lambda spark, docs, data_dir: docs.where(condition)


@pytest.fixture
def run(spark, tmp_path):
    spark.range(10).toDF("doc_id").write.parquet(str(tmp_path / "documents.parquet"))
    return lambda *stages: list(
        write_stages(spark, stages, str(tmp_path), str(tmp_path / "out"))
    )


def test_reruns_only_the_failed_stage(spark, run):
    evens_stage = ("evens", make_filter_step("doc_id % 2 = 0"))
    error_expr = raise_error("the disk is full")
    with pytest.raises(SparkRuntimeException):
        run(
            evens_stage,
            (
                "small",
                make_filter_step(when(col("doc_id") < 8, True).otherwise(error_expr)),
            ),
        )
    evens_result, small_result = run(
        evens_stage, ("small", make_filter_step("doc_id < 5"))
    )
    assert (evens_result.resumed, evens_result.rows_in, evens_result.rows_out) == (
        True,
        10,
        5,
    )
    assert (small_result.resumed, small_result.rows_in, small_result.rows_out) == (
        False,
        5,
        3,
    )
    assert collect_sorted_rows(spark.read.parquet(small_result.folder)) == [
        (0,),
        (2,),
        (4,),
    ]


def test_stage_output_is_not_reused_when_input_changes(run):
    small_stage = ("small", make_filter_step("doc_id < 5"))
    run(small_stage)
    _, rerun_result = run(("nothing", make_filter_step("doc_id < 0")), small_stage)
    assert (rerun_result.resumed, rerun_result.rows_in, rerun_result.rows_out) == (
        False,
        0,
        0,
    )
