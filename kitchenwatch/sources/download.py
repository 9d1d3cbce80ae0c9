"""Download records from the paginated API on the executors and persist every response.

The API does not report a page count, so pages are requested in batches that double in size until
one reaches an empty page. Each batch writes to its own ``wave=`` folder and reads only that folder.
"""

import sys
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPException
from itertools import count
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kitchenwatch.schema import TABLE_SCHEMAS
from kitchenwatch.sources import files
from kitchenwatch.sources.feed import audit_pulls, latest_pages, parse_fetches

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAGE_LIMIT = 50_000

# Takes an offset and a limit. Returns the status code and the body, both None on a timeout.
Service = Callable[[int, int], tuple[int | None, str | None]]


class DownloadError(RuntimeError):
    """A page exhausted its retries. Earlier fetches are saved, and a rerun resumes at that page."""


@dataclass(frozen=True)
class HttpService:
    """Client for an HTTP API that paginates with ``$limit`` and ``$offset``.

    By default, ``order`` sorts by the API's own row ID, since paginating an unsorted table may
    duplicate or skip records. Pass None if the API does not support ``$order``.
    """

    url: str
    timeout_seconds: float = 300
    order: str | None = ":id"

    def __call__(self, offset: int, limit: int) -> tuple[int | None, str | None]:
        order_params = {"$order": self.order} if self.order else {}
        query_string = urlencode({**order_params, "$limit": limit, "$offset": offset})
        request_url = f"{self.url}{'&' if '?' in self.url else '?'}{query_string}"
        try:
            with urlopen(request_url, timeout=self.timeout_seconds) as response:
                return response.status, response.read().decode(errors="replace")
        except HTTPError as error:
            return error.code, error.read().decode(errors="replace")
        except (OSError, HTTPException):
            return None, None


@dataclass(frozen=True)
class Downloader:
    """Downloads from ``service`` to the ``feed_pages`` table in ``folder``, one pull at a time."""

    spark: SparkSession
    service: Service
    folder: str
    page_limit: int = PAGE_LIMIT
    parallel_requests: int = 64
    attempts: int = 3
    retry_seconds: float = 5

    def landed(self) -> DataFrame:
        """Return the persisted fetches from all pulls so far."""
        return self._read(
            *[self.folder] if files.exists(self.spark, self.folder) else []
        )

    def pull(self, pull_id: int) -> DataFrame:
        """Start or resume a pull, download until an empty page, and return the pull's fetches."""
        existing_df = self.landed()
        is_current_pull = col("pull_id") == pull_id
        max_fetch_id, pull_fetch_count = existing_df.agg(
            F.max("fetch_id"), count_if(is_current_pull)
        ).first()
        fetch_ids = count((max_fetch_id or 0) + 1)
        offset = (
            audit_pulls(existing_df.where(is_current_pull)).first().resume_offset
            if pull_fetch_count
            else 0
        )
        batch_size = min(4, self.parallel_requests)
        while offset is not None:
            offsets = range(
                offset, offset + batch_size * self.page_limit, self.page_limit
            )
            offset = (
                None
                if self._reaches_end(pull_id, list(offsets), fetch_ids)
                else offsets.stop
            )
            batch_size = min(2 * batch_size, self.parallel_requests)
        return self.landed().where(is_current_pull)

    def _read(self, *folders: str) -> DataFrame:
        reader = self.spark.read.schema(TABLE_SCHEMAS["feed_pages"])
        return reader.parquet(*folders, recursiveFileLookup=True)

    def _reaches_end(
        self, pull_id: int, offsets: list[int], fetch_ids: Iterator[int]
    ) -> bool:
        """Fetch a batch and return whether it contains an empty page.

        Failed pages are retried unless they come after the first empty page.
        """
        page_sizes: dict[int, int] = {}
        for attempt in range(self.attempts):
            time.sleep(attempt * self.retry_seconds)
            page_sizes |= self._fetch(
                pull_id, {next(fetch_ids): offset for offset in offsets}
            )
            empty_offsets = [offset for offset, size in page_sizes.items() if size == 0]
            offsets = [
                offset
                for offset in offsets
                if offset not in page_sizes
                and all(offset < empty_offset for empty_offset in empty_offsets)
            ]
            if not offsets:
                return bool(empty_offsets)
        raise DownloadError(f"pull {pull_id} got no good page at offset {offsets[0]}")

    def _fetch(self, pull_id: int, offsets_by_id: dict[int, int]) -> dict[int, int]:
        """Run one request task per fetch ID and return the valid pages' record counts by offset."""
        schema = StructType.fromDDL(TABLE_SCHEMAS["feed_pages"])
        service = self.service
        limit = self.page_limit
        arrow_schema = to_arrow_schema(schema)

        def fetch_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for fetch_id in (
                id_ for batch in batches for id_ in batch["id"].to_pylist()
            ):
                offset = offsets_by_id[fetch_id]
                fetched_at = datetime.now(UTC).replace(tzinfo=None)
                row = (
                    fetch_id,
                    pull_id,
                    offset,
                    limit,
                    fetched_at,
                    *service(offset, limit),
                )
                yield pa.record_batch([[value] for value in row], schema=arrow_schema)

        folder = files.join(self.folder, f"wave={min(offsets_by_id)}")
        requests_df = self.spark.range(
            min(offsets_by_id), max(offsets_by_id) + 1, numPartitions=len(offsets_by_id)
        )
        requests_df.mapInArrow(fetch_pages, schema).write.mode("append").parquet(folder)
        pages_df = latest_pages(parse_fetches(self._read(folder)))
        return dict(pages_df.select("page_offset", "record_count").collect())
