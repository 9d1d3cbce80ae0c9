"""Feature pipeline: clean raw records, add historical features and trim outliers."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when

from kitchenwatch.functions.text import mend_missing
from kitchenwatch.operators.trimming import Bounds, fit_bounds, is_within_bounds
from kitchenwatch.plans.history import (
    PREVIOUS_CODE_FEATURES,
    ESTABLISHMENT_HISTORY_INPUTS,
    HistoryBuilder,
    add_violation_flag,
)
from kitchenwatch.plans.variants import DEPLOYED, Variant
from kitchenwatch.runtime import stage

# Maps each measure trimmed for outliers to its flag column in `find_outliers`.
TRIMMED_MEASURES = {
    "num_inspections": "by_inspections",
    "score": "by_score",
    "critical_to_non_critical_ratio": "by_ratio",
    "num_critical": "by_critical",
}


@dataclass(frozen=True)
class FeatureBuild:
    """A feature table with its intermediate results and rejected records.

    Attributes:
        table: The retained rows.
        untrimmed: The rows before the last trimming step.
        bounds: The bounds of all trimming steps applied so far.
        unreadable: The raw records whose date could not be parsed.
    """

    table: DataFrame
    untrimmed: DataFrame
    bounds: list[Bounds]
    unreadable: DataFrame


def build_untrimmed_features(
    raw: DataFrame, variant: Variant, columns: Sequence[str] | None = None
) -> FeatureBuild:
    """Build the variant's ``columns`` (default: all) and the still untrimmed `TRIMMED_MEASURES`.

    Fill values and hot keys are computed eagerly, before the plan is built, so Spark cannot prune
    that work. Anything that ``columns`` does not require is therefore skipped explicitly.
    """
    selected = dict.fromkeys(
        (*(variant.columns if columns is None else columns), *TRIMMED_MEASURES)
    )
    needs_rarity = variant.trims_rarity or "violation_code_freq" in selected
    needs_previous = not selected.keys().isdisjoint(PREVIOUS_CODE_FEATURES)
    code_columns = ["violation_code"] if needs_rarity or needs_previous else []

    history = HistoryBuilder(
        raw, (*selected, *ESTABLISHMENT_HISTORY_INPUTS, *code_columns)
    )
    records_df = add_violation_flag(history.records, variant)
    if needs_rarity:
        records_df = history.with_code_rarity(records_df)
    if needs_previous:
        records_df = history.shared(records_df)
    untrimmed_df = history.with_track_record(records_df, variant)
    bounds = [history.code_rarity_bounds()] if variant.trims_rarity else []
    filtered_df = untrimmed_df.where(is_within_bounds(bounds))
    df = history.with_previous_codes(filtered_df) if needs_previous else filtered_df
    return FeatureBuild(
        df.select(*selected), untrimmed_df, bounds, history.cleaner.unreadable(raw)
    )


def build_features(
    raw: DataFrame, variant: Variant, columns: Sequence[str] | None = None
) -> FeatureBuild:
    """Build the variant's feature table. Selecting only some ``columns`` yields the same rows.

    Bounds for all four measures are fitted before any are applied. Historical features are not
    recomputed afterwards, so a trimmed record still counts in the history of later records.
    """
    columns = variant.columns if columns is None else columns
    base_build = build_untrimmed_features(raw, variant, columns)
    untrimmed_df = stage(base_build.table)
    bounds = fit_bounds(untrimmed_df, list(TRIMMED_MEASURES))
    df = untrimmed_df.where(is_within_bounds(bounds)).select(
        *_output_columns(variant, columns)
    )
    return FeatureBuild(
        df, untrimmed_df, base_build.bounds + bounds, base_build.unreadable
    )


def _output_columns(
    variant: Variant, columns: Sequence[str], prefix: str = ""
) -> list[Column]:
    """Project ``columns`` from their prefixed names, normalizing text if the variant requires it."""
    to_normalize = (
        (*variant.text_features, "critical_flag") if variant.mends_stripped_text else ()
    )
    return [
        (mend_missing if c in to_normalize else col)(prefix + c).alias(c)
        for c in columns
    ]


def build_joined_variants(raw: DataFrame, variants: Mapping[str, Variant]) -> DataFrame:
    """Build the equivalent of a full outer join of the variants' `build_features` tables.

    The result has ``row_id`` and one struct per variant name, which is null where that variant
    trims the record. Variants share cleaning and shuffles, with one row per record throughout.
    """
    input_columns = [name for variant in variants.values() for name in variant.columns]
    history = HistoryBuilder(
        raw, (*input_columns, *ESTABLISHMENT_HISTORY_INPUTS, "violation_code")
    )
    df = history.shared(history.with_code_rarity(history.records))
    base_columns = df.columns
    for alias, variant in variants.items():
        rarity_bounds = [history.code_rarity_bounds()] if variant.trims_rarity else []
        history_df = history.with_track_record(df, variant).withColumn(
            "kept", is_within_bounds(rarity_bounds)
        )
        variant_df = history.with_previous_codes(
            history_df, among="kept" if rarity_bounds else None
        )
        columns = dict.fromkeys(("kept", *variant.features, *TRIMMED_MEASURES))
        df = variant_df.select(
            *df.columns, *[col(c).alias(f"{alias}_{c}") for c in columns]
        )
    untrimmed_df = stage(df.drop(*[name for name in base_columns if name != "row_id"]))

    def build_struct(alias: str, variant: Variant) -> Column:
        is_retained = col(f"{alias}_kept")
        bounds = fit_bounds(
            untrimmed_df.where(is_retained), [f"{alias}_{c}" for c in TRIMMED_MEASURES]
        )
        feature_struct = struct(
            *_output_columns(variant, variant.features, f"{alias}_")
        )
        return when(is_retained & is_within_bounds(bounds), feature_struct).alias(alias)

    joined_df = untrimmed_df.select(
        "row_id", *[build_struct(*item) for item in variants.items()]
    )
    return joined_df.dropna(how="all", subset=list(variants))


def find_outliers(raw: DataFrame) -> DataFrame:
    """Return the records that the deployed variant trims, flagging each out-of-bounds measure."""
    id_columns = ("row_id", "camis", "dba")
    build = build_features(raw, DEPLOYED, id_columns)
    flags = [
        (~bound.holds()).alias(TRIMMED_MEASURES[bound.measure])
        for bound in build.bounds
    ]
    return build.untrimmed.where(~is_within_bounds(build.bounds)).select(
        *id_columns, *flags
    )
