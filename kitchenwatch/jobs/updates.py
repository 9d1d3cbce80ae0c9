"""Incrementally merge batches of updates into stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from kitchenwatch.functions.numeric import indicator
from kitchenwatch.operators.ordering import Ordering
from kitchenwatch.plans.records import dated, is_critical
from kitchenwatch.plans.updates import UPDATE_ORDER, is_withdrawn, get_latest_updates
from kitchenwatch.runtime import run_concurrently, release, stage
from kitchenwatch.schema import STORED_COLUMNS, TIME_ORDER
from kitchenwatch.sources import files
from kitchenwatch.sources.keyed_table import KeyedTable

_HISTORY_INPUTS = ("violation_code", "critical_flag")


class RecordTable:
    """The current version of every record.

    The table tracks the last update applied to each record, including deletes, so merges are
    idempotent and batches may arrive out of order.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, ["row_id"])

    def load(self, snapshot: DataFrame) -> None:
        """Overwrite the table with a full snapshot."""
        initial_metadata = {
            "update_id": lit(None).cast("bigint"),
            "changed_at": lit(None).cast("timestamp_ntz"),
            "withdrawn": lit(False),
        }
        self._table.replace(
            snapshot.select("row_id", *STORED_COLUMNS).withColumns(initial_metadata)
        )

    def merge(self, updates: DataFrame) -> None:
        """Atomically insert, update and delete records."""
        existing = self._table.read(with_deleted=True, only=updates)
        applied = existing.where(col("update_id").isNotNull()).select(
            "row_id", struct(*UPDATE_ORDER).alias("applied")
        )
        is_newer = col("applied").isNull() | (struct(*UPDATE_ORDER) > col("applied"))
        changes = (
            get_latest_updates(updates).join(applied, "row_id", "left").where(is_newer)
        )
        self._table.upsert(changes.select(*existing.columns), deletes=is_withdrawn())

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return all records, or just those whose ``row_id`` appears in ``only``.

        ``update_id`` identifies the last applied update, and is null for records never updated.
        """
        return self._table.read(only=only).select(
            "row_id", "update_id", *STORED_COLUMNS
        )


class HistoryTable:
    """The establishment's prior inspection history for each record.

    Unlike the features, this history uses no global imputation or bounds, so an update affects
    only a record's old and new establishments. The history is keyed by establishment and stored
    with its input columns. A secondary index maps each record to its establishment.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, ["camis"])
        self._places = KeyedTable(spark, files.join(path, "places"), ["row_id"])

    def rebuild(self, records: DataFrame) -> None:
        history_inputs = _select_history_inputs(records)
        run_concurrently(
            records.sparkSession,
            lambda: self._table.replace(
                _compute_history(history_inputs, records.count())
            ),
            lambda: self._places.replace(history_inputs.select("row_id", "camis")),
        )

    def catch_up(self, records: DataFrame, updates: DataFrame) -> None:
        """Recompute the history of the establishments affected by ``updates``.

        ``records`` must contain the current version of the updated records; others are optional.
        """
        updated_ids = stage(updates.select("row_id").distinct())
        incoming = stage(
            _select_history_inputs(records).join(updated_ids, "row_id", "left_semi")
        )
        old_keys = self._places.read(only=updated_ids)
        affected_keys = stage(
            old_keys.select("camis").union(incoming.select("camis")).distinct()
        )

        unchanged = self._table.read(only=affected_keys).join(
            updated_ids, "row_id", "left_anti"
        )
        affected_rows = stage(unchanged.select(*incoming.columns).union(incoming))
        deleted_keys = affected_keys.join(
            affected_rows.select("camis").distinct(), "camis", "left_anti"
        )
        recomputed = _compute_history(affected_rows, affected_rows.count())
        changes = recomputed.unionByName(deleted_keys, allowMissingColumns=True)
        # Write the index last so a retry after a partial failure recomputes the same establishments.
        self._table.upsert(changes, deletes=col("row_id").isNull())
        index_updates = updated_ids.join(
            incoming.select("row_id", "camis"), "row_id", "left"
        )
        self._places.upsert(index_updates, deletes=col("camis").isNull())
        for staged in (updated_ids, incoming, affected_keys, affected_rows):
            release(staged)

    def read(self) -> DataFrame:
        return self._table.read().drop(*_HISTORY_INPUTS)


def _select_history_inputs(records: DataFrame) -> DataFrame:
    return dated(records, "camis").select("camis", *TIME_ORDER, *_HISTORY_INPUTS)


def _compute_history(records: DataFrame, row_count: int) -> DataFrame:
    by_establishment = Ordering.of(records, ["camis"], TIME_ORDER, row_count)
    with_prior_counts = by_establishment.look_back(
        by_establishment.shared(records),
        sums={"prior_records": lit(1), "prior_critical": indicator(is_critical())},
        previous={"prev_row_id": col("row_id")},
    )
    has_code = indicator(col("violation_code").isNotNull())
    return (
        by_establishment.split_by("violation_code")
        .look_back(with_prior_counts, sums={"prior_same_code": has_code})
        .select(
            "row_id",
            "camis",
            "inspection_date",
            "prior_records",
            "prior_critical",
            "prior_same_code",
            "prev_row_id",
            *_HISTORY_INPUTS,
        )
    )
