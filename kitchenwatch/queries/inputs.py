"""Load and build the inputs shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from kitchenwatch.jobs.serving import deploy
from kitchenwatch.models import learners
from kitchenwatch.models.dataset import Dataset
from kitchenwatch.plans.features import build_features
from kitchenwatch.plans.variants import Variant
from kitchenwatch.runtime import new_scratch_path
from kitchenwatch.sources.tables import load


def load_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "inspections")


def build_feature_table(
    spark: SparkSession, data_dir: str, variant: Variant, *columns: str
) -> DataFrame:
    """Build the variant's feature table. Pass ``columns`` to skip computing the others."""
    return build_features(
        load_raw_records(spark, data_dir), variant, columns or None
    ).table


def build_dataset(spark: SparkSession, data_dir: str, variant: Variant) -> Dataset:
    return Dataset.of(build_feature_table(spark, data_dir, variant), variant)


def create_scratch_deployment(spark: SparkSession, data_dir: str) -> str:
    """Save the features, encoders and a quick-to-train model to a scratch path, and return it."""
    deployment_dir = new_scratch_path(spark, "deployment")
    deploy(load_raw_records(spark, data_dir), deployment_dir, learners.quick_boosted)
    return deployment_dir
