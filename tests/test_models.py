"""Tests for models and experiments on synthetic data with a known signal. Ensembles use only a few trees."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql.functions import col, lit
from kitchenwatch.models import classifier
from kitchenwatch.models.classifier import Classifier
from kitchenwatch.models.dataset import Dataset
from kitchenwatch.models.forecast import forecast_last_visits
from kitchenwatch.operators.sampling import assign_stratified_folds
from kitchenwatch.runtime import stage
from kitchenwatch.sources import files
from tests.support import make_record, collect_sorted_rows, table

FEATURES = ("noise", "signal", "inspection_year")


@pytest.fixture(scope="module")
def points() -> pd.DataFrame:
    rng, size = np.random.default_rng(11), 1_500
    signal = rng.normal(size=size)
    return pd.DataFrame(
        {
            "row_id": range(size),
            "draw": 0,
            "is_test": np.arange(size) % 5 == 0,
            "label": (rng.logistic(size=size) < 4 * signal + 1).astype("int32"),
            "noise": rng.normal(size=size) * 1_000,
            "signal": signal,
            "inspection_year": rng.choice([1900, 2020, 2021, 2022], size),
        }
    )


@pytest.fixture(scope="module")
def dataset(spark, points) -> Dataset:
    return Dataset(stage(spark.createDataFrame(points)), FEATURES)


def test_training_uses_one_task_per_core_regardless_of_shuffle_partitions(
    spark, plain_shuffles
):
    cores = spark.sparkContext.defaultParallelism
    assert classifier.choose_task_count(spark, 0) == 1
    assert classifier.choose_task_count(spark, 1_000_000) == cores
    assert (
        classifier.choose_task_count(spark, cores * classifier.MAX_TASK_ROWS + 1)
        == 2 * cores
    )


def predict_with_mllib_gbt(fitted: Classifier, df) -> list:
    assembler = VectorAssembler(inputCols=list(fitted.features), outputCol="features")
    scored_df = assembler.transform(df).withColumn("votes", lit(0.0))
    for model in fitted.models:
        scored_df = classifier.add_vote(scored_df, model)
    return collect_sorted_rows(
        scored_df.select(
            "row_id", classifier.sigmoid(col("votes")).alias("probability")
        )
    )


def test_forecast_does_not_leak_last_visit_data(spark):
    rng = np.random.default_rng(2)
    risks = rng.random(200)

    def make_visit(camis: int, month: int, **values) -> dict:
        flag = "Critical" if rng.random() < risks[camis] else "Not Critical"
        values = {"camis": str(camis), "critical_flag": flag, **values}
        return make_record(camis * 12 + month, f"2022-0{month}-01", **values)

    earlier_visits = [
        make_visit(camis, month) for camis in range(1, 200) for month in range(1, 7)
    ]

    def run_forecast(**values) -> pd.DataFrame:
        last_visits = [make_visit(camis, 7, **values) for camis in range(200)]
        raw_df = table(spark, "inspections", earlier_visits + last_visits)
        return forecast_last_visits(raw_df).toPandas().sort_values("camis")

    baseline = run_forecast()
    perturbed = run_forecast(
        score="99", critical_flag="Critical", cuisine_description="Soup"
    )
    assert (len(baseline), set(baseline.earlier_visits)) == (199, {6})
    np.testing.assert_allclose(baseline.probability, perturbed.probability, rtol=1e-9)
    positive_probs, negative_probs = (
        baseline.probability[baseline.label == label].to_numpy() for label in (1, 0)
    )
    assert (positive_probs[:, None] > negative_probs).mean() > 0.65
