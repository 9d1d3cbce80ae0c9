"""Runtime helpers for the operators: shared scratch storage, parallelism and small DataFrames."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar, copy_context
from functools import wraps
from pathlib import Path
from typing import Any
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kitchenwatch.sources import files

MAX_CONCURRENT_ACTIONS = 8

# Scratch tables are fully scanned, so data-skipping statistics would only slow down the write.
_SCRATCH_OPTIONS = {
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
}
_scratch_roots: dict[str, str] = {}
_scratch_lock = threading.Lock()
# Folders created by `stage` within the innermost running `releases_stages` job.
_staged_folders: ContextVar[list[str]] = ContextVar("staged_folders")
_staged_folder_by_df: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def task_count(spark: SparkSession) -> int:
    """Return the number of partitions needed to fully utilize the cluster."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach: the session's ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and is then given a folder that lasts as long as the
    application.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = files.make_temporary_folder(
            spark, Path(tempfile.gettempdir()).as_uri()
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared folder.

    All scratch paths are under one application-specific root folder, which is deleted when the
    application exits.
    """
    with _scratch_lock:
        shared_dir = get_shared_folder(spark)
        if shared_dir not in _scratch_roots:
            _scratch_roots[shared_dir] = files.make_temporary_folder(spark, shared_dir)
        return files.join(_scratch_roots[shared_dir], f"{prefix}-{uuid.uuid4().hex}")


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a scratch Parquet table and return that table.

    This truncates the lineage and survives executor loss. Unlike a cache or a checkpoint, it allows
    column pruning in later scans and gives the planner accurate size statistics.
    """
    folder = new_scratch_path(df.sparkSession, "stage")
    df.write.options(**_SCRATCH_OPTIONS).parquet(folder)
    _staged_folders.get([]).append(folder)
    staged_df = df.sparkSession.read.schema(df.schema).parquet(folder)
    _staged_folder_by_df[staged_df] = folder
    return staged_df


def release(df: DataFrame) -> None:
    """Delete a `stage` or `checkpoint` table that is no longer read. No-op for other tables."""
    if df in _staged_folder_by_df:
        files.remove_scratch(df.sparkSession, _staged_folder_by_df.pop(df))


def restage(df: DataFrame, previous_df: DataFrame) -> DataFrame:
    """Stage the next iteration of a table in a loop, then release ``previous_df``."""
    staged_df = stage(df)
    release(previous_df)
    return staged_df


def releases_stages(job: Callable) -> Callable:
    """Decorate ``job`` to delete the tables it staged as soon as it returns.

    Its first argument must be a session or a DataFrame. If it returns a DataFrame, staged tables
    in the result's ``inputFiles`` are kept and their ownership passes to the enclosing job. No
    other reference to a staged table may be read afterwards.
    """

    @wraps(job)
    def wrapper(spark_or_df: SparkSession | DataFrame, *args, **kwargs):
        spark = (
            spark_or_df.sparkSession
            if isinstance(spark_or_df, DataFrame)
            else spark_or_df
        )
        created_folders: list[str] = []
        token = _staged_folders.set(created_folders)
        try:
            result = job(spark_or_df, *args, **kwargs)
        finally:
            _staged_folders.reset(token)
        input_files = (
            result.inputFiles()
            if created_folders and isinstance(result, DataFrame)
            else ()
        )
        referenced_folder_names = {path.split("/")[-2] for path in input_files}
        for folder in created_folders:
            if folder.rpartition("/")[2] in referenced_folder_names:
                _staged_folders.get([]).append(folder)
            else:
                files.remove_scratch(spark, folder)
        return result

    return wrapper


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder, preserving its partitioning and ordering."""
    get_shared_folder(df.sparkSession)
    checkpointed_df = df.checkpoint()
    folder = checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile()
    if folder.isDefined():
        _staged_folder_by_df[checkpointed_df] = folder.get()
    return checkpointed_df


def checkpoint_iteration(
    df: DataFrame, previous_df: DataFrame, is_first: bool
) -> DataFrame:
    """Like `restage`, but for long loops that read every column of the table.

    The first iteration is staged, and its files determine the partitioning. Later iterations are
    checkpointed, which preserves those partitions and avoids encoding and decoding every column.
    """
    materialized_df = stage(df) if is_first else checkpoint(df)
    release(previous_df)
    return materialized_df


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in argument order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        inherit_properties = inheritable_thread_target(spark)
        futures = [
            pool.submit(copy_context().run, inherit_properties(action))
            for action in actions
        ]
        return [future.result() for future in futures]
