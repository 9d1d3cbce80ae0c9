"""Streaming jobs that maintain record tables from incoming feed pages and updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from kitchenwatch.plans.updates import is_withdrawn, get_latest_updates
from kitchenwatch.schema import RECORD_COLUMNS
from kitchenwatch.sources import files
from kitchenwatch.sources.feed import (
    PAGE_KEY,
    bad_fetches,
    latest_pages,
    page_records,
    parse_fetches,
)
from kitchenwatch.sources.keyed_table import KeyedTable
from kitchenwatch.sources.tables import write_quarantine
from kitchenwatch.streaming.base import StreamingUpsertJob, cached


class FeedRecordsJob(StreamingUpsertJob):
    """Maintains the records of each feed page. A newer valid fetch replaces the entire page."""

    input_table = "feed_pages"
    keys = PAGE_KEY

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self._counting_fetches = KeyedTable(
            spark, files.join(output, "pages"), PAGE_KEY
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return parse_fetches(stream)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as parsed, cached(self._news(latest_pages(parsed))) as pages:
            write_quarantine(
                bad_fetches(parsed), self.output, f"bad_fetches/batch={batch_id}"
            )
            empty_pages = pages.where(col("record_count") == 0).select(*PAGE_KEY)
            records = page_records(parsed, pages.select("fetch_id"))
            changes = records.unionByName(empty_pages, allowMissingColumns=True)
            # Commit the fetch IDs last, so a failure between the upserts replays the record write.
            self.table.upsert(changes, deletes=col("item").isNull(), tag=str(batch_id))
            self._counting_fetches.upsert(
                pages.select(*PAGE_KEY, "fetch_id"), tag=str(batch_id)
            )

    def _news(self, pages: DataFrame) -> DataFrame:
        """Return the pages that have no stored fetch or are newer than the stored one."""
        if not self._counting_fetches.exists():
            return pages
        stored = self._counting_fetches.read(only=pages).withColumnRenamed(
            "fetch_id", "stored_id"
        )
        is_newer = col("stored_id").isNull() | (col("fetch_id") > col("stored_id"))
        return pages.join(stored, list(PAGE_KEY), "left").where(is_newer)


class RecordVersionsJob(StreamingUpsertJob):
    """Maintains the latest update of each changed record. Withdrawn records are soft-deleted."""

    input_table = "inspection_updates"
    keys = ("row_id",)

    def transform(self, stream: DataFrame) -> DataFrame:
        updates = stream.select(
            "row_id",
            "update_id",
            "changed_at",
            is_withdrawn().alias("withdrawn"),
            *RECORD_COLUMNS,
        ).dropDuplicates(["update_id"])
        return get_latest_updates(updates, count("*").alias("versions")).select(
            "row_id",
            "update_id",
            "changed_at",
            "withdrawn",
            "versions",
            *RECORD_COLUMNS,
        )
