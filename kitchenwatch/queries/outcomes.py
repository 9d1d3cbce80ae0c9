"""Queries that summarize inspection outcomes."""

from pyspark.sql import DataFrame, SparkSession

from kitchenwatch.jobs.report import write_outcome_report
from kitchenwatch.plans import outcomes
from kitchenwatch.plans.records import strip_and_drop_nulls
from kitchenwatch.plans.variants import EXPLORATION
from kitchenwatch.queries.inputs import build_feature_table, load_raw_records
from kitchenwatch.runtime import new_scratch_path
from kitchenwatch.sources.tables import load


def _build_features_with_flag(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return build_feature_table(spark, data_dir, EXPLORATION, *columns, "critical_flag")


def outcome_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all chart tables and return the borough, year, month and transition bar chart data."""
    raw_df = load_raw_records(spark, data_dir)
    boroughs_df = load(spark, data_dir, "boroughs")
    return write_outcome_report(raw_df, boroughs_df, new_scratch_path(spark, "report"))


def borough_critical_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each borough's geometry, critical violation count and choropleth colour value."""
    records = strip_and_drop_nulls(load_raw_records(spark, data_dir))
    return outcomes.borough_map(records, load(spark, data_dir, "boroughs"))


def critical_rate_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the critical violation rate by year, season and month."""
    return outcomes.critical_rate_by_period(load_raw_records(spark, data_dir))


def outcome_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outcome transitions between consecutive records of the same establishment."""
    return outcomes.outcome_transitions(load_raw_records(spark, data_dir))


def visit_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between consecutive visits to show whether critical violations recur."""
    return outcomes.visit_transitions(load_raw_records(spark, data_dir))


def widespread_violation_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank codes by establishments affected, to separate industry-wide problems from local ones."""
    return outcomes.compute_code_prevalence(load_raw_records(spark, data_dir))


def ratio_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of the prior critical ratio, for critical and other records."""
    return outcomes.ratio_box_stats(
        _build_features_with_flag(spark, data_dir, "critical_to_non_critical_ratio")
    )


def rarity_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute violin plot densities of code rarity, for critical and other records."""
    return outcomes.rarity_density(
        _build_features_with_flag(spark, data_dir, "violation_code_freq")
    )


def class_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample per outcome, to plot individual code rarity values."""
    return outcomes.class_sample(
        _build_features_with_flag(spark, data_dir, "row_id", "violation_code_freq")
    )
