"""One-pass estimates from mergeable sketches. Only sketches are shuffled, never rows."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    call_function,
    col,
    count,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    struct,
    when,
    xxhash64,
)

# The relative rank error of an estimated percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 5_000
# 2 ** 14 registers give a standard error of 0.8%.
DISTINCT_REGISTER_BITS = 14
# With this many counters, the error in a count is less than 0.1% of the rows.
FREQUENT_VALUE_COUNTERS = 3_000


def _sketch_columns(
    columns: Sequence[str],
    build_sketch: Callable[[Column], Column],
    name_col: str,
    count_col: str,
) -> Column:
    """Aggregate to one row per column, with its name, non-null count and ``sketch``."""
    structs = [
        struct(
            lit(column).alias(name_col),
            count(column).alias(count_col),
            build_sketch(col(column)).alias("sketch"),
        )
        for column in columns
    ]
    return inline(array(*structs))


def estimate_percentiles(
    df: DataFrame, columns: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Estimate percentiles as rows of ``(measure, pct, records, estimate)``.

    Each estimate is one of the input values.
    """
    quantiles = [percent / 100 for percent in percents]

    def build_sketch(column: Column) -> Column:
        return percentile_approx(column.cast("double"), quantiles, PERCENTILE_ACCURACY)

    return (
        df.agg(_sketch_columns(columns, build_sketch, "measure", "records"))
        .select("*", posexplode(lit(list(percents))).alias("index", "pct"))
        .select("measure", "pct", "records", get("sketch", "index").alias("estimate"))
    )


def estimate_distinct(
    df: DataFrame, columns: Sequence[str], group_col: str, total_label: str
) -> DataFrame:
    """Estimate distinct counts per column by ``group_col``, plus a total labelled ``total_label``.

    Rows with a null group count only towards the total, which merges the groups' sketches.
    """

    def build_sketch(column: Column) -> Column:
        # Hash the values first, because the HLL sketch would skip empty strings.
        return hll_sketch_agg(
            when(column.isNotNull(), xxhash64(column)), DISTINCT_REGISTER_BITS
        )

    return (
        df.groupBy(group_col)
        .agg(_sketch_columns(columns, build_sketch, "column_name", "records"))
        .where(col("records") > 0)
        .withColumn(
            group_col, explode(array_compact(array(group_col, lit(total_label))))
        )
        .groupBy("column_name", group_col)
        .agg(
            F.sum("records").alias("records"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_estimate"),
        )
    )


def estimate_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.0075
) -> DataFrame:
    """Find values estimated to make up at least ``min_support`` of a column's non-null values."""

    def build_sketch(column: Column) -> Column:
        # Request one more item than the threshold allows, since null is ranked like a value.
        k = lit(math.ceil(1 / min_support) + 1)
        return call_function("approx_top_k", column, k, lit(FREQUENT_VALUE_COUNTERS))

    return (
        df.agg(_sketch_columns(columns, build_sketch, "column_name", "column_rows"))
        .select(
            "column_name",
            "column_rows",
            inline("sketch").alias("category", "rows_estimate"),
        )
        .where(col("category").isNotNull())
        .where(col("rows_estimate") >= min_support * col("column_rows"))
        .select("column_name", "category", "column_rows", "rows_estimate")
    )
