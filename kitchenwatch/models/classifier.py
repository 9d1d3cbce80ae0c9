"""The training set and fitted classifier types shared by all learners."""

import logging
import math
import threading
from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, exp, get, lit, nanvl, raise_error

from kitchenwatch.functions.numeric import indicator
from kitchenwatch.models.flat_forests import CategoricalSplitError, add_predictions
from kitchenwatch.operators.scaling import balanced_class_weight, count_labels
from kitchenwatch.runtime import (
    MAX_CONCURRENT_ACTIONS,
    checkpoint,
    run_concurrently,
    restage,
)
from kitchenwatch.sources import files

logger = logging.getLogger(__name__)

SEED = 42
# Maximum quantile bins per feature for tree learners. This also applies to encoded names.
BINS = 32
# Learners make hundreds of passes, and tasks below this size are mostly overhead on each pass.
MIN_TASK_ROWS = 20_000
# Learners cache each partition as one block, which has to fit in memory.
MAX_TASK_ROWS = 1_000_000
# A scoring task keeps all trees of its pass in memory, at about 200 bytes per node.
MAX_NODES_PER_PASS = 400_000
# Boosted trees are scored from arrays, at 20 bytes per node.
MAX_FLAT_NODES_PER_PASS = 2_000_000
THRESHOLD = 0.5

# Fits are submitted from nested thread pools, so they share a global concurrency limit.
_fit_semaphore = threading.Semaphore(MAX_CONCURRENT_ACTIONS)


def _assembler(features: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol="features")


def choose_task_count(
    spark: SparkSession, num_rows: int, min_task_rows: int = MIN_TASK_ROWS
) -> int:
    """Choose one task per core, unless that would make tasks too small or too large.

    In every pass of a tree learner, each task builds and shuffles statistics for all active nodes,
    regardless of its row count. Using more tasks than cores only multiplies that work.
    """
    cores = spark.sparkContext.defaultParallelism
    waves = math.ceil(num_rows / (cores * MAX_TASK_ROWS))
    return max(1, min(waves * cores, math.ceil(num_rows / min_task_rows)))


def fit_model(estimator: Estimator, df: DataFrame) -> Model:
    """Fit the estimator, blocking until fewer than `MAX_CONCURRENT_ACTIONS` fits are running."""
    with _fit_semaphore:
        return estimator.fit(df)


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _log_odds(model: LogisticRegressionModel, features: Sequence[str]) -> Column:
    """Compute log-odds from scalar feature columns. Fails on null or NaN, like the assembler."""
    terms = zip(features, model.coefficients.toArray().tolist(), strict=True)
    margin = (
        sum(col(name).cast("double") * coef for name, coef in terms) + model.intercept
    )
    return coalesce(nanvl(margin, lit(None)), raise_error("a feature is null or NaN"))


def add_vote(df: DataFrame, model: Model, weight: float = 1.0) -> DataFrame:
    """Add the weighted model output to ``votes``: log-odds for a regressor, else a probability."""
    vote = col("prediction")
    if not isinstance(model, RegressionModel):
        # A tree trained only on label 0 has no probability entry for label 1.
        vote = coalesce(get(vector_to_array(col("probability")), 1), lit(0.0))
    scored = model.transform(df).withColumn("votes", col("votes") + weight * vote)
    return scored.select(*df.columns)


@dataclass(frozen=True)
class TrainingSet:
    """Training rows with ``label``, a class-balancing ``weight`` and a ``features`` vector."""

    rows: DataFrame
    features: tuple[str, ...]
    counts: Mapping[int, int]
    source: DataFrame

    @classmethod
    def of(
        cls,
        df: "DataFrame | TrainingSet",
        features: Sequence[str],
        keep_cols: Sequence[str] = (),
        seeded: bool = True,
    ) -> "TrainingSet":
        """Build a training set from ``row_id``, ``draw``, ``label`` and the numeric ``features``.

        Learners seed their random sampling per partition, so rows are repartitioned and sorted by
        key: on a given cluster, the same rows produce the same model. An existing `TrainingSet`
        is returned unchanged, so that several learners can share it.

        A learner that is not ``seeded`` needs no such ordering. If the input is large enough to
        use all cores, it is read directly, without a shuffle or a checkpoint.
        """
        if isinstance(df, TrainingSet):
            return df
        counts = count_labels(df)
        spark = df.sparkSession
        num_rows = sum(counts.values())

        def assemble(data: DataFrame) -> DataFrame:
            weight = balanced_class_weight(counts).alias("weight")
            return (
                _assembler(features)
                .transform(data)
                .select("label", weight, "features", *keep_cols)
            )

        if (
            not seeded
            and num_rows >= MIN_TASK_ROWS * spark.sparkContext.defaultParallelism
        ):
            return cls(assemble(df), tuple(features), counts, df)
        tasks = max(2, choose_task_count(spark, num_rows))
        partitioned = df.repartition(tasks, "row_id", "draw").sortWithinPartitions(
            "row_id", "draw"
        )
        return cls(checkpoint(assemble(partitioned)), tuple(features), counts, df)

    @property
    def size(self) -> int:
        return sum(self.counts.values())

    def fit(self, estimator: Estimator) -> "Classifier":
        """Fit one probabilistic estimator."""
        return self.learn(lambda: [fit_model(estimator, self.rows)])

    def learn(self, fit_models: Callable[[], Sequence[Model]]) -> "Classifier":
        """Build a classifier from ``fit_models``, or an untrained one if there are no rows."""
        if not self.size:
            logger.warning(
                "there are no training rows, so the classifier stays untrained"
            )
        return Classifier(self.features, fit_models() if self.size else [])


@dataclass(frozen=True)
class Classifier:
    """An ensemble of fitted models and their ordered feature names.

    Probabilities from classification models are averaged, and log-odds from regression models are
    summed. A classifier with no models is untrained and gives every row a probability of 0.5.
    """

    features: tuple[str, ...]
    models: Sequence[Model]

    @property
    def is_trained(self) -> bool:
        return bool(self.models)

    def score(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``keep_cols`` with ``probability`` and ``prediction``, without a shuffle."""
        scored = self._probabilities(df, keep_cols)
        return scored.withColumn(
            "prediction", indicator(col("probability") > THRESHOLD)
        )

    def _probabilities(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        if len(self.models) == 1 and isinstance(
            self.models[0], LogisticRegressionModel
        ):
            # Assembling and unpacking vectors would cost far more than the dot product itself.
            probability = sigmoid(_log_odds(self.models[0], self.features))
            return df.select(*keep_cols, probability.alias("probability"))
        if {type(model) for model in self.models} == {RandomForestRegressionModel}:
            with suppress(CategoricalSplitError):
                summed = self._boosted_votes(df, keep_cols)
                return summed.select(
                    *keep_cols, sigmoid(col("votes")).alias("probability")
                )
        assembled = _assembler(self.features).transform(df)
        scored = staged = assembled.select(
            *keep_cols, "features", lit(0.0).alias("votes")
        )
        batch_nodes = 0
        for model in self.models:
            num_nodes = getattr(model, "totalNumNodes", 0)
            if batch_nodes and batch_nodes + num_nodes > MAX_NODES_PER_PASS:
                scored = staged = restage(scored, staged)
                batch_nodes = 0
            scored = add_vote(scored, model)
            batch_nodes = batch_nodes + num_nodes
        is_additive = all(isinstance(model, RegressionModel) for model in self.models)
        votes = col("votes")
        probability = sigmoid(votes) if is_additive else votes / len(self.models)
        return scored.select(*keep_cols, probability.alias("probability"))

    def _boosted_votes(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        columns = dict.fromkeys((*keep_cols, *self.features))
        scored, batch, batch_nodes = df.select(*columns, lit(0.0).alias("votes")), [], 0

        def score_batch() -> DataFrame:
            return scored.withColumn(
                "votes", add_predictions(col("votes"), batch, self.features)
            )

        for model in self.models:
            if batch and batch_nodes + model.totalNumNodes > MAX_FLAT_NODES_PER_PASS:
                scored, batch, batch_nodes = restage(score_batch(), scored), [], 0
            batch, batch_nodes = [*batch, model], batch_nodes + model.totalNumNodes
        return score_batch()

    def save(self, path: str) -> None:
        """Overwrite ``path`` with this classifier. Each component is a standard MLlib pipeline."""
        PipelineModel([_assembler(self.features)]).write().overwrite().save(path)
        save_actions = [
            partial(
                PipelineModel([model]).save, files.join(path, "members", f"{index:05d}")
            )
            for index, model in enumerate(self.models)
        ]
        run_concurrently(SparkSession.active(), *save_actions)

    @classmethod
    def load(cls, path: str) -> "Classifier":
        spark = SparkSession.active()
        model_dir = files.join(path, "members")
        paths = [
            path,
            *(files.join(model_dir, name) for name in files.children(spark, model_dir)),
        ]
        pipelines = run_concurrently(
            spark, *(partial(PipelineModel.load, p) for p in paths)
        )
        assembler, *models = (
            stage for pipeline in pipelines for stage in pipeline.stages
        )
        return cls(tuple(assembler.getInputCols()), models)


# Fits a classifier from training data and its feature column names.
Learner = Callable[[DataFrame | TrainingSet, Sequence[str]], Classifier]
