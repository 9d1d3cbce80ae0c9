"""Queries for the feature tables, individual feature groups and outlier trimming."""

from pyspark.sql import DataFrame, SparkSession

from kitchenwatch.jobs.features import write_features
from kitchenwatch.operators.distributions import histograms
from kitchenwatch.operators.percentiles import unpivot_measures
from kitchenwatch.operators.trimming import (
    create_bounds_df,
    fit_bounds,
    count_out_of_bounds,
    trim_to_bounds,
)
from kitchenwatch.plans import comparisons, features, history
from kitchenwatch.plans.history import (
    CODE_RARITY_INPUTS,
    PREVIOUS_CODE_FEATURES,
    PREVIOUS_CODE_INPUTS,
    ESTABLISHMENT_HISTORY_INPUTS,
    HistoryBuilder,
)
from kitchenwatch.plans.variants import DEPLOYED, EXPLORATION
from kitchenwatch.queries.inputs import build_feature_table, load_raw_records
from kitchenwatch.runtime import new_scratch_path, stage
from kitchenwatch.sources.tables import load

HISTOGRAM_MEASURES = (
    "score",
    "violation_percentage",
    "num_critical",
    "num_inspections",
)


def deployed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table used to train the deployed model."""
    return write_features(
        load_raw_records(spark, data_dir), new_scratch_path(spark, "features")
    )


def exploration_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the exploration feature table, which has zip codes and also trims by code rarity."""
    output_dir = new_scratch_path(spark, "features")
    return write_features(load_raw_records(spark, data_dir), output_dir, EXPLORATION)


def establishment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each record's running counts, violation rate and critical ratio by establishment."""
    builder = HistoryBuilder(
        load_raw_records(spark, data_dir), ESTABLISHMENT_HISTORY_INPUTS
    )
    return builder.with_track_record(builder.records).select(
        "row_id",
        "camis",
        "inspection_year",
        "inspection_month",
        "inspection_day",
        "num_inspections",
        "cumulative_violations",
        "violation_percentage",
        "num_critical",
        "num_not_critical",
        "percentage_critical",
        "percentage_not_critical",
        "critical_to_non_critical_ratio",
    )


def code_rarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rarity of each record's violation code across all prior records."""
    builder = HistoryBuilder(load_raw_records(spark, data_dir), CODE_RARITY_INPUTS)
    return builder.with_code_rarity(builder.records).select(
        "row_id", "violation_code", "prior_code_count", "violation_code_freq"
    )


def previous_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each record's previous code, previous flag and code frequency by establishment."""
    builder = HistoryBuilder(load_raw_records(spark, data_dir), PREVIOUS_CODE_INPUTS)
    return builder.with_previous_codes(builder.records).select(
        "row_id", "camis", *PREVIOUS_CODE_FEATURES
    )


def rescale_code_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescale the two violation code frequency features."""
    builder = HistoryBuilder(load_raw_records(spark, data_dir), PREVIOUS_CODE_INPUTS)
    code_features_df = builder.with_previous_codes(
        builder.with_code_rarity(builder.records)
    )
    return history.rescale_code_features(
        stage(
            code_features_df.select(
                "row_id", "violation_code_freq", "violation_code_freq_by_camis"
            )
        )
    )


def outlier_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deployed variant's exact outlier bounds and count the records outside each."""
    build = features.build_features(
        load_raw_records(spark, data_dir), DEPLOYED, columns=()
    )
    return count_out_of_bounds(build.untrimmed, build.bounds)


def exploration_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the outlier bounds of the five measures used to trim the exploration variant."""
    build = features.build_features(
        load_raw_records(spark, data_dir), EXPLORATION, columns=()
    )
    return create_bounds_df(spark, build.bounds)


def trimmed_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records trimmed from the deployed variant and their out-of-bounds measures."""
    return features.find_outliers(load_raw_records(spark, data_dir))


def code_rarity_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records within the middle 98% of code rarity."""
    builder = HistoryBuilder(load_raw_records(spark, data_dir), CODE_RARITY_INPUTS)
    rarity_df = builder.with_code_rarity(builder.records).drop(
        "inspection_date", "prior_code_count"
    )
    return trim_to_bounds(rarity_df, builder.code_rarity_bounds())


def code_share_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records within the middle 98% of per-establishment code frequency."""
    measure = "violation_code_freq_by_camis"
    frequency_df = stage(
        previous_codes(spark, data_dir).select("row_id", "camis", measure)
    )
    return trim_to_bounds(frequency_df, *fit_bounds(frequency_df, [measure]))


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of four exploration measures before the final outlier trim."""
    raw_df = load_raw_records(spark, data_dir)
    untrimmed_df = features.build_untrimmed_features(
        raw_df, EXPLORATION, HISTOGRAM_MEASURES
    ).table
    staged_df = stage(untrimmed_df.select(*HISTOGRAM_MEASURES))
    return histograms(
        unpivot_measures(staged_df, HISTOGRAM_MEASURES), HISTOGRAM_MEASURES
    )


def variant_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the deployed features with those used for model selection."""
    return comparisons.compare_variants(load_raw_records(spark, data_dir))


def refresh_feature_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature rows that the update batch would add, remove or change."""
    raw_df = load_raw_records(spark, data_dir)
    updates_df = load(spark, data_dir, "inspection_updates")
    return comparisons.changes_by_delivery(raw_df, updates_df)
