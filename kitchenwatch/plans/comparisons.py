"""Row-level comparisons between feature tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from kitchenwatch.functions.numeric import indicator
from kitchenwatch.plans.features import build_features, build_joined_variants
from kitchenwatch.plans.updates import merged_records
from kitchenwatch.plans.variants import DEPLOYED, EXPLORATION
from kitchenwatch.runtime import run_concurrently, releases_stages, stage
from kitchenwatch.schema import RECORD_COLUMNS

# Absolute tolerance for numeric equality.
TOLERANCE = 1e-12
COMPARED_COLUMNS = (
    *(name for name in DEPLOYED.features if name != "violation_code_freq"),
    "critical_flag",
)


def _join_old_and_new(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    old_df = old_df.withColumn("in_old", lit(True)).alias("old")
    new_df = new_df.withColumn("in_new", lit(True)).alias("new")
    return old_df.join(new_df, "row_id", "full").withColumns(
        {name: col(name).isNotNull() for name in ("in_old", "in_new")}
    )


def _abs_diff(name: str) -> Column:
    return F.abs(col(f"old.{name}") - col(f"new.{name}")).cast("double")


def _differs(name: str) -> Column:
    if name in DEPLOYED.numeric_features:
        return _abs_diff(name) > TOLERANCE
    return col(f"old.{name}") != col(f"new.{name}")


def compare_variants(raw: DataFrame) -> DataFrame:
    """Report the mismatch count and maximum difference for each feature the variants share."""
    joined_df = build_joined_variants(raw, {"old": DEPLOYED, "new": EXPLORATION})
    in_deployed = col("old").isNotNull()
    in_exploration = col("new").isNotNull()

    def summarize_feature(name: str) -> Column:
        max_diff = lit(None).cast("double")
        if name in DEPLOYED.numeric_features:
            max_diff = coalesce(F.max(when(_differs(name), _abs_diff(name))), lit(0.0))
        return struct(
            lit(name).alias("feature"),
            count_if(in_deployed & in_exploration).alias("shared_rows"),
            count_if(~in_exploration).alias("only_deployed"),
            count_if(~in_deployed).alias("only_exploration"),
            count_if(_differs(name)).alias("differing_rows"),
            max_diff.alias("largest_gap"),
        )

    common_features = [
        name for name in DEPLOYED.features if name in EXPLORATION.features
    ]
    return joined_df.agg(inline(array(*map(summarize_feature, common_features))))


def diff_feature_tables(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the rows added, removed or changed between two deployed feature tables.

    Code rarity is excluded, since one backdated record shifts it for all later records.
    """
    change_count = sum(indicator(_differs(name)) for name in COMPARED_COLUMNS)
    change_type = (
        when(~col("in_old"), "added")
        .when(~col("in_new"), "removed")
        .when(col("changed_columns") > 0, "changed")
    )
    return (
        _join_old_and_new(old_df, new_df)
        .withColumn(
            "changed_columns", when(col("in_old") & col("in_new"), change_count)
        )
        .select(
            "row_id",
            change_type.alias("difference"),
            coalesce("new.dba", "old.dba").alias("dba"),
            "changed_columns",
        )
        .dropna(subset=["difference"])
    )


@releases_stages
def changes_by_delivery(raw: DataFrame, updates: DataFrame) -> DataFrame:
    """Run `diff_feature_tables` on the features before and after merging ``updates`` into ``raw``.

    Fill values and bounds are fitted separately for each table. Spark cannot prune columns through
    a materialized table, so columns that the comparison does not use are dropped here.
    """
    columns = ("row_id", *COMPARED_COLUMNS)
    unused_columns = set(raw.columns) - {"row_id", *RECORD_COLUMNS}
    merged_df = merged_records(raw.drop(*unused_columns), updates.drop(*unused_columns))
    old_df, new_df = run_concurrently(
        raw.sparkSession,
        lambda: build_features(raw, DEPLOYED, columns).table,
        lambda: build_features(stage(merged_df), DEPLOYED, columns).table,
    )
    return diff_feature_tables(old_df, new_df)
