"""Aggregations of critical findings by location, time period and previous outcome."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    inline,
    lag,
    lit,
    struct,
    to_date,
    when,
)

from kitchenwatch.functions.numeric import safe_ratio
from kitchenwatch.operators.distributions import box_stats, density_curves
from kitchenwatch.operators.ordering import Ordering
from kitchenwatch.operators.sampling import sample_per_class
from kitchenwatch.operators.scaling import LABELS
from kitchenwatch.operators.skew import lookup_join
from kitchenwatch.plans.records import (
    date_parts,
    dated,
    is_critical,
    is_not_critical,
    label,
    normalized_critical_flag,
    strip_and_drop_nulls,
)
from kitchenwatch.runtime import stage
from kitchenwatch.schema import (
    CRITICAL,
    NOT_CRITICAL,
    NOT_INSPECTED_YEAR,
    TIME_ORDER,
    UNKNOWN,
)

SAMPLE_ROWS_PER_CLASS = 1_000

# Chart name -> (category column, whether bars are split by outcome).
CHARTS = {
    "borough": ("boro", False),
    "year": ("inspection_year", False),
    "month": ("inspection_month", False),
    "month_outcome": ("inspection_month", True),
    "transition": ("prev_critical", True),
}
CHART_CATEGORIES = tuple(dict.fromkeys(category for category, _ in CHARTS.values()))


def outcome_count_aggs() -> list[Column]:
    """Return aggregate expressions for the total and critical record counts."""
    return [
        count("*").alias("records"),
        count_if(is_critical()).alias("critical_records"),
    ]


def with_critical_rate(counts_df: DataFrame) -> DataFrame:
    return counts_df.withColumn(
        "critical_rate", col("critical_records") / col("records")
    )


def borough_map(records: DataFrame, boroughs: DataFrame) -> DataFrame:
    """Join each borough's geometry to its critical count, both raw and min-max scaled to [0, 1].

    The minimum and maximum cover all ``boro`` values, including those that match no borough.
    """
    totals_df = stage(
        records.dropna(subset=["boro"])
        .groupBy(col("boro").alias("boro_name"))
        .agg(count_if(is_critical()).alias("critical_records"))
    )
    total = col("critical_records")
    bounds = totals_df.agg(
        struct(F.min(total).alias("low"), F.max(total).alias("high"))
    ).scalar()
    intensity = safe_ratio(total - bounds["low"], bounds["high"] - bounds["low"])
    return boroughs.join(totals_df, "boro_name", "left").withColumn(
        "intensity", when(total.isNotNull(), intensity)
    )


def critical_rate_by_period(raw: DataFrame) -> DataFrame:
    """Aggregate outcomes by year, month and year-month. Rolled-up date parts are set to 0."""
    year = col("inspection_year")
    month = col("inspection_month")
    rolled_up = lit(0)
    grains = {
        "year": (year, rolled_up),
        "month": (rolled_up, month),
        "year_month": (year, month),
    }
    periods = [
        struct(
            lit(grain).alias("grain"),
            year_expr.alias("inspection_year"),
            month_expr.alias("inspection_month"),
        )
        for grain, (year_expr, month_expr) in grains.items()
    ]
    count_columns = ("records", "critical_records", "not_critical_records")
    return with_critical_rate(
        dated(raw)
        .withColumns(date_parts())
        .groupBy(year, month)
        .agg(
            *outcome_count_aggs(),
            count_if(is_not_critical()).alias("not_critical_records"),
        )
        .select(inline(array(*periods)), *count_columns)
        .groupBy("grain", year, month)
        .agg(*[F.sum(name).alias(name) for name in count_columns])
    )


def outcome_transitions(raw: DataFrame) -> DataFrame:
    """Count critical flag transitions between consecutive records of the same establishment."""
    df = dated(raw, "camis", "critical_flag").withColumn(
        "critical_flag", normalized_critical_flag()
    )
    transitions_df = stage(
        Ordering.of(raw, ["camis"], TIME_ORDER, prepare=dated)
        .look_back(df, previous={"prev_critical": col("critical_flag")})
        .fillna(UNKNOWN, subset=["prev_critical"])
        .groupBy("prev_critical", "critical_flag")
        .agg(count("*").alias("records"))
    )
    totals_df = transitions_df.groupBy("prev_critical").agg(
        F.sum("records").alias("followers")
    )
    return lookup_join(transitions_df, totals_df, "prev_critical").select(
        *transitions_df.columns, (col("records") / col("followers")).alias("share")
    )


def visit_transitions(raw: DataFrame) -> DataFrame:
    """Count outcome transitions between consecutive visits, with the mean gap in days."""
    outcome = when(bool_or(is_critical()), CRITICAL).otherwise(NOT_CRITICAL)
    visits_df = (
        dated(raw, "camis")
        .groupBy("camis", to_date("inspection_date").alias("day"))
        .agg(outcome.alias("outcome"))
        .where(F.year("day") > NOT_INSPECTED_YEAR)
    )
    # An establishment has at most one visit per day, which bounds the window partition size.
    visit_window = Window.partitionBy("camis").orderBy("day")
    return (
        visits_df.select(
            lag("outcome", default=UNKNOWN).over(visit_window).alias("prev_outcome"),
            "outcome",
            datediff("day", lag("day").over(visit_window)).alias("gap_days"),
        )
        .groupBy("prev_outcome", "outcome")
        .agg(count("*").alias("visits"), avg("gap_days").alias("mean_gap_days"))
    )


def compute_code_prevalence(raw: DataFrame) -> DataFrame:
    """Rank violation codes by establishments cited, and count those cited on multiple dates."""
    records_df = strip_and_drop_nulls(raw, "camis")
    has_multiple_dates = F.min("inspection_date") < F.max("inspection_date")
    code_stats_df = stage(
        records_df.dropna(subset=["violation_code"])
        .groupBy("violation_code", "camis")
        .agg(*outcome_count_aggs(), has_multiple_dates.alias("again"))
        .groupBy("violation_code")
        .agg(
            F.sum("records").alias("records"),
            F.sum("critical_records").alias("critical_records"),
            count("*").alias("establishments"),
            count_if("again").alias("repeat_establishments"),
        )
    )
    ties_df = (
        code_stats_df.groupBy("establishments")
        .count()
        .withColumn("falling", -col("establishments"))
    )
    ranks_df = Ordering.of(ties_df, [], ["falling"]).look_back(
        ties_df, sums={"wider": col("count")}
    )
    total_establishments = records_df.agg(count_distinct("camis")).scalar()
    return lookup_join(code_stats_df, ranks_df, "establishments").select(
        *code_stats_df.columns,
        (col("establishments") / total_establishments).alias("reach"),
        (col("wider") + 1).alias("reach_rank"),
    )


def compute_chart_counts(features: DataFrame) -> DataFrame:
    """Compute the bar counts for all `CHARTS` in one pass over a feature table."""
    grouping_keys = [
        struct(
            lit(chart).alias("chart"),
            col(category).cast("string").alias("category"),
            (col("critical_flag") if by_outcome else lit("all")).alias("outcome"),
        )
        for chart, (category, by_outcome) in CHARTS.items()
    ]
    count_columns = ("records", "critical_records")
    return with_critical_rate(
        features.groupBy(*CHART_CATEGORIES, "critical_flag")
        .agg(*outcome_count_aggs())
        .select(inline(array(*grouping_keys)), *count_columns)
        .groupBy("chart", "category", "outcome")
        .agg(*[F.sum(name).alias(name) for name in count_columns])
    )


def _filter_labelled(features: DataFrame) -> DataFrame:
    """Keep rows flagged as critical or not critical, and add the binary label."""
    return features.where(col("critical_flag").isin(CRITICAL, NOT_CRITICAL)).select(
        "*", label()
    )


def _summarize_by_label(
    features: DataFrame, column: str, summarize: Callable
) -> DataFrame:
    values_df = (
        _filter_labelled(features).select("label", column).toDF("measure", "value")
    )
    return summarize(values_df, LABELS).withColumnRenamed("measure", "label")


def ratio_box_stats(features: DataFrame) -> DataFrame:
    """Compute box plot statistics of the historical critical ratio for each label."""
    return _summarize_by_label(features, "critical_to_non_critical_ratio", box_stats)


def rarity_density(features: DataFrame) -> DataFrame:
    """Compute density curves of code rarity for each label."""
    return _summarize_by_label(features, "violation_code_freq", density_curves)


def class_sample(features: DataFrame) -> DataFrame:
    """Return a class-balanced sample of code rarity values."""
    labelled_df = _filter_labelled(features).select(
        "row_id", "label", "violation_code_freq"
    )
    return sample_per_class(
        labelled_df, "row_id", "label", LABELS, SAMPLE_ROWS_PER_CLASS
    )
