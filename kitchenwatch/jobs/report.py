"""Descriptive report job that builds one table per chart from raw records."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from kitchenwatch.plans import outcomes
from kitchenwatch.plans.features import build_features
from kitchenwatch.plans.variants import EXPLORATION
from kitchenwatch.runtime import run_concurrently, releases_stages, stage
from kitchenwatch.sources import files
from kitchenwatch.sources.tables import overwrite

CHARTED_COLUMNS = (
    "row_id",
    *outcomes.CHART_CATEGORIES,
    "critical_to_non_critical_ratio",
    "violation_code_freq",
    "critical_flag",
)


@releases_stages
def write_outcome_report(raw: DataFrame, boroughs: DataFrame, output: str) -> DataFrame:
    """Overwrite the tables in ``<output>/charts`` and return the counts for all bar charts."""
    features = build_features(raw, EXPLORATION, CHARTED_COLUMNS).table
    chart_counts = stage(outcomes.compute_chart_counts(features))
    chart_builders = {
        "ratio_box_stats": partial(outcomes.ratio_box_stats, features),
        "rarity_density": partial(outcomes.rarity_density, features),
        "class_sample": partial(outcomes.class_sample, features),
        "borough_map": partial(outcomes.borough_map, features, boroughs),
        **{
            chart: partial(chart_counts.where, col("chart") == chart)
            for chart in outcomes.CHARTS
        },
    }

    def write_chart(chart: str) -> None:
        overwrite(chart_builders[chart](), files.join(output, "charts", chart))

    run_concurrently(
        raw.sparkSession, *[partial(write_chart, chart) for chart in chart_builders]
    )
    return chart_counts
