"""Checkpoint pipeline stages so that an interrupted job can resume."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from kitchenwatch.llm.queries import read_table
from kitchenwatch.runtime import releases_stages
from kitchenwatch.sources import files

Step = Callable[[SparkSession, DataFrame, str], DataFrame]

# Records an attempt's input path. Written last, so it also marks the attempt as complete.
_LINEAGE_MARKER = "_MADE_FROM"


class StageResult(NamedTuple):
    """A stage's output path and row counts, and whether it reused an earlier job's output."""

    stage: str
    folder: str
    rows_in: int
    rows_out: int
    resumed: bool


def write_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Step]],
    data_dir: str,
    output_dir: str,
) -> Iterator[StageResult]:
    """Run ``stages`` on the documents in ``data_dir``, yielding each result once it is written.

    Each stage writes Parquet to ``output_dir/<name>/attempt-<id>`` and never overwrites data. A
    stage is skipped if it has a completed attempt with the same input path, so rerunning one stage
    reruns all downstream stages. Use a new ``output_dir`` if the tables or settings change.
    """
    docs, input_path = read_table(spark, data_dir, "documents"), files.join(data_dir)
    rows_in = docs.count()
    for name, step in stages:
        stage_dir = files.join(output_dir, name)
        attempts = [
            files.join(stage_dir, child) for child in files.children(spark, stage_dir)
        ]
        completed = [
            folder for folder in attempts if _read_lineage(spark, folder) == input_path
        ]
        folder = (
            completed[-1]
            if completed
            else files.join(stage_dir, f"attempt-{uuid.uuid4().hex}")
        )
        if not completed:
            _write_stage(spark, step, docs, data_dir, folder)
            files.write_text(spark, files.join(folder, _LINEAGE_MARKER), input_path)
        docs, input_path = spark.read.parquet(folder), folder
        rows_out = docs.count()
        yield StageResult(name, folder, rows_in, rows_out, bool(completed))
        rows_in = rows_out


def _read_lineage(spark: SparkSession, folder: str) -> str | None:
    marker = files.join(folder, _LINEAGE_MARKER)
    return files.read_text(spark, marker) if files.exists(spark, marker) else None


@releases_stages
def _write_stage(
    spark: SparkSession, step: Step, docs: DataFrame, data_dir: str, folder: str
) -> None:
    step(spark, docs, data_dir).write.parquet(folder)
