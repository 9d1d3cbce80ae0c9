"""Data quality checks and profiling for raw records."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, concat, count, lit, struct, when

from kitchenwatch.functions.parsing import parse_number, parse_timestamp, evaluate_once
from kitchenwatch.functions.text import strip
from kitchenwatch.operators.categories import compute_column_modes
from kitchenwatch.plans.scores import (
    PUBLISHED_BANDS,
    score_to_grade,
    count_scores,
    parsed_score,
    compute_median,
)
from kitchenwatch.runtime import run_concurrently, create_small_df
from kitchenwatch.schema import (
    CRITICAL,
    LETTER_GRADES,
    NOT_APPLICABLE,
    NOT_CRITICAL,
    PENDING_GRADES,
    RECORD_COLUMNS,
)

_FLAGS = (CRITICAL, NOT_CRITICAL, NOT_APPLICABLE)
_GRADES = (*LETTER_GRADES, *PENDING_GRADES)


def _is_blank(text: Column) -> Column:
    return coalesce(text, lit("")) == ""


# Each rule is (error code, column, predicate that is true when the stripped value is invalid).
_VALIDATION_RULES = (
    ("no_camis", "camis", _is_blank),
    ("no_name", "dba", _is_blank),
    ("no_date", "inspection_date", _is_blank),
    (
        "bad_date",
        "inspection_date",
        lambda text: (text != "") & parse_timestamp(text).isNull(),
    ),
    ("bad_score", "score", lambda text: text.isNotNull() & parse_number(text).isNull()),
    ("unknown_flag", "critical_flag", lambda text: text.isNull() | ~text.isin(*_FLAGS)),
    ("unknown_grade", "grade", lambda text: ~text.isin(*_GRADES)),
)


def with_validation_errors(df: DataFrame) -> DataFrame:
    """Add ``problems``, an array of ``(problem, raw_value)`` that is empty for a valid record."""
    stripped_columns = {
        f"_{column}": strip(column) for _, column, _ in _VALIDATION_RULES
    }
    errors = [
        when(
            is_invalid(col(f"_{column}")),
            array(
                struct(lit(error_code).alias("problem"), col(column).alias("raw_value"))
            ),
        ).otherwise(array())
        for error_code, column, is_invalid in _VALIDATION_RULES
    ]
    validated_df = df.withColumns(stripped_columns).withColumn(
        "problems", evaluate_once(concat(*errors))
    )
    return validated_df.drop(*stripped_columns)


def compute_imputation_statistics(df: DataFrame) -> DataFrame:
    """Compute the missing value count and the median or mode for each record column."""
    text_columns = [name for name in RECORD_COLUMNS if name != "score"]
    row_count, score_stats, modes = run_concurrently(
        df.sparkSession,
        df.count,
        lambda: compute_median(count_scores(df), parsed_score()),
        compute_column_modes(df, text_columns).collect,
    )
    stats = {name: (0, None, None, None) for name in RECORD_COLUMNS}
    stats["score"] = (score_stats.count, *score_stats.values, None, None)
    for row in modes:
        stats[row.column_name] = (
            row.present_rows,
            None,
            row.commonest,
            row.commonest_rows,
        )
    return create_small_df(
        df.sparkSession,
        [
            (name, present, row_count - present, *fills)
            for name, (present, *fills) in stats.items()
        ],
        "column_name string, present_rows bigint, missing_rows bigint, median double, "
        "commonest string, commonest_rows bigint",
    )


def grade_band_agreement(df: DataFrame) -> DataFrame:
    """Compute the distribution of each grade's records across the published score bands."""
    grade = col("grade")
    is_known_grade = grade.isin(*_GRADES)
    grade_group = (
        when(grade.isNull(), "none").when(is_known_grade, grade).otherwise("other")
    )
    score_band = coalesce(score_to_grade(col("score"), PUBLISHED_BANDS), lit("none"))
    group_total = F.sum("records").over(Window.partitionBy("grade_group"))
    return (
        df.withColumn("score", parsed_score())
        .groupBy(grade_group.alias("grade_group"), score_band.alias("score_band"))
        .agg(count("*").alias("records"))
        .withColumn("share", col("records") / group_total)
    )
