"""Raw record preprocessing without imputation, and column expressions shared across plans."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, dayofmonth, month, when, year

from kitchenwatch.functions.numeric import indicator
from kitchenwatch.functions.parsing import parse_timestamp, evaluate_once
from kitchenwatch.functions.text import strip
from kitchenwatch.schema import CRITICAL, NOT_APPLICABLE, NOT_CRITICAL, RECORD_COLUMNS


def strip_and_drop_nulls(records: DataFrame, *required: str) -> DataFrame:
    """Strip leading and trailing whitespace, and drop rows where a ``required`` column is null."""
    text_columns = [
        c for c, dtype in records.dtypes if dtype == "string" and c in RECORD_COLUMNS
    ]
    for name in required:
        records = records.where(col(name).isNotNull())
    return records.withColumns({name: strip(name) for name in text_columns})


def dated(records: DataFrame, *required: str) -> DataFrame:
    """Parse the date as a timestamp and apply `strip_and_drop_nulls`, requiring a valid date."""
    date = evaluate_once(parse_timestamp(col("inspection_date")))
    return strip_and_drop_nulls(
        records.withColumn("inspection_date", date), *required, "inspection_date"
    )


def is_critical() -> Column:
    return col("critical_flag") == CRITICAL


def is_not_critical() -> Column:
    """``Not Applicable`` means that nothing was cited, so nothing critical either."""
    return col("critical_flag").isin(NOT_CRITICAL, NOT_APPLICABLE)


def normalized_critical_flag() -> Column:
    """The flag with ``Not Applicable`` folded into ``Not Critical``. Other words stay."""
    return when(is_not_critical(), NOT_CRITICAL).otherwise(col("critical_flag"))


def label() -> Column:
    """Return the classification label: 1 for a critical finding and 0 otherwise."""
    return indicator(is_critical()).alias("label")


def critical_ratio() -> Column:
    """Return the critical to non-critical ratio, adding 1 to the denominator to keep it nonzero."""
    return col("num_critical") / (col("num_not_critical") + 1)


def date_parts() -> dict[str, Column]:
    return {
        "inspection_year": year("inspection_date").cast("bigint"),
        "inspection_month": month("inspection_date").cast("bigint"),
        "inspection_day": dayofmonth("inspection_date").cast("bigint"),
    }
