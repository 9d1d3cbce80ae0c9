"""Base classes and helpers for streaming jobs: file source, checkpointing and output table.

No job sets a watermark. Records can arrive up to a year late and must still be counted, so state
is retained for every key. It is stored off-heap in RocksDB unless the session configures another
state store.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kitchenwatch.runtime import release, stage
from kitchenwatch.schema import TABLE_SCHEMAS
from kitchenwatch.sources import files
from kitchenwatch.sources.keyed_table import KeyedTable

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_stream(
    spark: SparkSession, path: str, table_name: str, max_files_per_trigger: int = 1_000
) -> DataFrame:
    """Read the Parquet files under ``path`` as a stream, using the input table's schema."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name])
    options = {"maxFilesPerTrigger": max_files_per_trigger, "recursiveFileLookup": True}
    return reader.options(**options).parquet(path)


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch for reuse, and unpersist it on exit so caches do not accumulate."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


@contextmanager
def staged(batch: DataFrame) -> Iterator[DataFrame]:
    """Materialize a large micro-batch in a staging table, and release it on exit.

    A cache has one block per task that read the batch, and every consumer reads entire blocks.
    A staging table is compressed, is split by size, and supports column pruning.
    """
    staged_df = stage(batch)
    try:
        yield staged_df
    finally:
        release(staged_df)


class StreamingJob(ABC):
    """Updates ``<output>/table`` from a stream, and resumes from ``<output>/checkpoint``."""

    input_table: str

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output
        self.table_folder = files.join(output, "table")

    @abstractmethod
    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Each micro-batch emits the rows that it changes."""

    @abstractmethod
    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write a micro-batch. Must be idempotent, as Spark may replay it after a restart."""

    @abstractmethod
    def current(self) -> DataFrame:
        """Return the current snapshot of the output table."""

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start the streaming query, passing ``trigger`` to ``DataStreamWriter.trigger``."""
        if self.spark.conf.get(STATE_STORE_SETTING, None) is None:
            self.spark.conf.set(STATE_STORE_SETTING, ROCKSDB)
        return (
            self.transform(stream)
            .writeStream.outputMode("update")
            .option("checkpointLocation", files.join(self.output, "checkpoint"))
            .foreachBatch(self.write_batch)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available input, stop, and return the output table."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.current()


class StreamingUpsertJob(StreamingJob):
    """Upserts each micro-batch into the output table, matching rows on ``keys``."""

    keys: Sequence[str]

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.table = KeyedTable(spark, self.table_folder, self.keys)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch, tag=str(batch_id))

    def current(self) -> DataFrame:
        return self.table.read()
