"""Modes and ordinal encoding for categorical string columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    min_by,
    raise_error,
    struct,
)

from kitchenwatch.operators.ordering import Ordering
from kitchenwatch.operators.skew import lookup_join, estimate_row_bytes
from kitchenwatch.runtime import stage

ENCODER_SCHEMA = "column_name string, category string, code bigint"


def _unpivot_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    unpivoted = df.select(*columns).unpivot(
        [], list(columns), "column_name", "category"
    )
    return unpivoted.where(col("category").isNotNull())


def compute_column_modes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's non-null count, mode and mode frequency in a single scan.

    These are returned as ``present_rows``, ``commonest`` and ``commonest_rows``. All-null columns
    are omitted. Ties go to the smallest value by code point.
    """
    counts = _unpivot_categories(df, columns).groupBy("column_name", "category").count()
    return counts.groupBy("column_name").agg(
        F.sum("count").alias("present_rows"),
        min_by("category", struct(-col("count"), "category")).alias("commonest"),
        F.max("count").alias("commonest_rows"),
    )


def fit_encoders(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build a ``(column_name, category, code)`` table of zero-based ranks in code point order.

    The encoders are a DataFrame because high-cardinality columns such as names are too large for
    ``StringIndexer``, which keeps all values in one process.
    """
    categories = stage(_unpivot_categories(df, columns).distinct())
    return Ordering.of(categories, ["column_name"], ["category"]).number(
        categories, "code"
    )


def with_codes(
    df: DataFrame, encoders: DataFrame, code_cols: Mapping[str, str]
) -> DataFrame:
    """Add each column's code under its name in ``code_cols``. Null and unseen values get null."""
    sizes = dict(
        encoders.groupBy("column_name")
        .agg(F.sum(estimate_row_bytes(encoders)))
        .collect()
    )
    encoded = df
    for column, code_col in code_cols.items():
        lookup = encoders.where(col("column_name") == column).select(
            col("category").alias(column), col("code").alias(code_col)
        )
        encoded = lookup_join(
            encoded, lookup, column, lookup_bytes=sizes.get(column, 0)
        )
    return encoded.select(*df.columns, *code_cols.values())


def required_code(column: str, code_col: str) -> Column:
    """Return ``code_col``. If it is null, fail the job with the column name and category."""
    error_message = format_string(f"the encoders lack {column} '%s'", column)
    return coalesce(code_col, raise_error(error_message))


def apply_encoders(
    df: DataFrame, encoders: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Replace ``columns`` with their `required_code`, failing on null or unseen categories."""
    code_cols = {column: f"_{column}_code" for column in columns}
    validated = {
        column: required_code(column, code_col)
        for column, code_col in code_cols.items()
    }
    return (
        with_codes(df, encoders, code_cols)
        .withColumns(validated)
        .drop(*code_cols.values())
    )
