"""Apply batches of inserts, updates and deletes (withdrawals) to the raw records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from kitchenwatch.operators.exclusion import bloom_anti_join
from kitchenwatch.operators.latest import last_per_key

# Sort order for deduplicating a record's updates; the last is kept. Null timestamps sort first.
UPDATE_ORDER = ("changed_at", "update_id")


def is_withdrawn() -> Column:
    return col("withdrawn").eqNullSafe(True)


def get_latest_updates(updates_df: DataFrame, *aggregates: Column) -> DataFrame:
    """Return each record's latest update, followed by any ``aggregates`` over all its updates."""
    return last_per_key(updates_df, ["row_id"], UPDATE_ORDER, *aggregates)


def merged_records(raw_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert the latest updates into the raw records and drop withdrawn records."""
    unchanged_df = bloom_anti_join(raw_df, updates_df, "row_id")
    upserts_df = get_latest_updates(updates_df).where(~is_withdrawn())
    return unchanged_df.unionByName(upserts_df.select(*raw_df.columns))
