"""Fast approximate queries for sizing a rebuild before running it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from kitchenwatch.functions.parsing import parse_timestamp
from kitchenwatch.operators import sketches
from kitchenwatch.plans.features import TRIMMED_MEASURES, build_untrimmed_features
from kitchenwatch.plans.records import strip_and_drop_nulls
from kitchenwatch.plans.variants import DEPLOYED
from kitchenwatch.queries.inputs import load_raw_records


def approx_outlier_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the outlier bounds and medians of six measures, with at most 0.1% rank error."""
    measures = (
        *TRIMMED_MEASURES,
        "violation_code_freq",
        "violation_code_freq_by_camis",
    )
    untrimmed_df = build_untrimmed_features(
        load_raw_records(spark, data_dir), DEPLOYED, measures
    ).table
    return sketches.estimate_percentiles(untrimmed_df, measures, [1, 50, 99])


def approx_vocabulary_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of establishments, names and categories, per year and overall."""
    date = col("inspection_date")
    year = when(parse_timestamp(date).isNotNull(), date.substr(1, 4))
    records = strip_and_drop_nulls(load_raw_records(spark, data_dir)).withColumn(
        "period", year
    )
    columns = ["camis", "dba", "zipcode", "cuisine_description", "violation_code"]
    return sketches.estimate_distinct(records, columns, "period", "all")


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values with a frequency of about 1% or more: likely fill values and skewed keys."""
    columns = [
        "camis",
        "dba",
        "boro",
        "zipcode",
        "cuisine_description",
        "action",
        "violation_code",
    ]
    return sketches.estimate_frequent_values(load_raw_records(spark, data_dir), columns)
