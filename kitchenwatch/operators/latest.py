"""Select the latest rows per key. Every operator here reduces rows map-side, before the shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, max_by, row_number, struct


def last_values(columns: Sequence[str], order_by: Sequence[str]) -> Column:
    """Aggregate to a struct of ``columns`` from the last row. Nulls in ``order_by`` sort first."""
    return max_by(struct(*columns), struct(*order_by))


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the full last row of each key, followed by any ``aggregates`` over all its rows."""
    value_cols = [name for name in df.columns if name not in keys]
    agg_df = df.groupBy(*keys).agg(
        last_values(value_cols, order_by).alias("_last"), *aggregates
    )
    return agg_df.select(
        *["_last.*" if name == "_last" else name for name in agg_df.columns]
    )


def last_rows_per_key(
    df: DataFrame, key: str, order_by: Sequence[str], limit: int
) -> DataFrame:
    """Return the last ``limit`` rows of each key, with ``recency`` 1 for the latest.

    Spark plans the row number filter as a window group limit on both sides of the shuffle, so a
    task emits at most ``limit`` rows per key, however many it reads.
    """
    newest_first = Window.partitionBy(key).orderBy(*[desc(name) for name in order_by])
    ranked_df = df.withColumn("recency", row_number().over(newest_first))
    return ranked_df.where(col("recency") <= limit)


def flag_last(
    df: DataFrame, key: str, sort_orders: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add a boolean column per named sort order that marks each key's last row.

    Each sort order must end in a unique column. The last rows are joined back on that column
    rather than on the key, which avoids join skew.
    """
    flagged_df = df
    for flag, order_by in sort_orders.items():
        id_col = order_by[-1]
        last_df = (
            df.groupBy(key)
            .agg(F.max(struct(*order_by))[id_col].alias(id_col))
            .select(id_col, lit(True).alias(flag))
        )
        flagged_df = flagged_df.join(last_df, id_col, "left").withColumn(
            flag, col(flag).isNotNull()
        )
    return flagged_df
