"""A text quality classifier trained with non-negative positive-unlabelled (nnPU) learning.

No negative examples are needed. Unlabelled text is a mixture of positives (good text) and negatives
(bad text). Given the class prior, the fraction of positives, the loss on negatives equals the loss
on unlabelled text minus the prior times the loss on trusted text. This estimate is unbiased, but
overfitting can drive it below zero, so it is clamped at zero (Kiryo et al., 2017).

The model is linear in features that measure how far a text's statistics lie above or below those
of trusted text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from kitchenwatch.llm.arrays import GOLDEN_RATIO_64, RaggedArray
from kitchenwatch.llm.fitting import log_loss, minimize, sigmoid
from kitchenwatch.llm.rows import sample_texts
from kitchenwatch.llm.texts import Words, to_lowercase_bytes, to_utf8_bytes
from kitchenwatch.llm.udfs import text_udf
from kitchenwatch.runtime import releases_stages

MAX_EXAMPLES = 20_000
# ASCII character classes, each measured as a fraction of the text's bytes.
CHARACTER_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:'\"()-",
    b"!?",
    b"#$%&*+/<=>@[\\]^_`{|}~",
    b"\n",
)
NUM_STATISTICS = len(CHARACTER_CLASSES) + 5
# Most function words in alphabetic languages are no longer than this.
SHORT_WORD_BYTES = 3
# Statistics of short texts are noisy, so deviations are shrunk: by half at this word count.
SMOOTHING_WORDS = 20
MIN_SPREAD = 0.01
L2_PENALTY = 1.0

_BYTE_TO_CLASS = np.array(
    [
        sum(
            class_id * (byte in members)
            for class_id, members in enumerate(CHARACTER_CLASSES, 1)
        )
        for byte in range(256)
    ]
)


@dataclass(frozen=True)
class ReferenceStats:
    """The median and spread of each statistic in trusted text."""

    centre: np.ndarray
    spread: np.ndarray

    @classmethod
    def of(cls, text_stats: np.ndarray) -> ReferenceStats:
        values = text_stats[:, 1:] if len(text_stats) else np.zeros((1, NUM_STATISTICS))
        low, median, high = np.percentile(values, [16, 50, 84], axis=0)
        return cls(median, np.maximum((high - low) / 2, MIN_SPREAD))

    def features(self, text_stats: np.ndarray) -> np.ndarray:
        """Return an intercept and each statistic's log-scaled excess above and below its range."""
        word_counts = text_stats[:, :1]
        shrinkage = word_counts / (word_counts + SMOOTHING_WORDS)
        deviations = shrinkage * (text_stats[:, 1:] - self.centre) / self.spread
        excess = np.maximum(np.hstack([deviations, -deviations]) - 1, 0)
        return np.hstack([np.ones_like(word_counts), np.log1p(excess)])


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier and its class prior, the fraction of unlabelled text that is good."""

    norm: ReferenceStats
    weights: np.ndarray
    prior: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is good, or 0 if it is null or has no words."""
        return text_udf(self._scores, "double")(text)

    def _scores(self, texts: pa.Array) -> pa.Array:
        text_stats = measure(texts)
        logits = (self.norm.features(text_stats) * self.weights).sum(axis=1)
        return pa.array(sigmoid(logits) * (text_stats[:, 0] > 0))


@releases_stages
def fit_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    identity: str = "doc_id",
    text: str = "text",
    prior: float | None = None,
    max_examples: int = MAX_EXAMPLES,
) -> QualityModel:
    """Fit a classifier with ``trusted_ids`` as positives and all of ``docs`` as unlabelled data.

    Samples at most ``max_examples`` documents from each set and collects only their statistics to
    the driver. Texts are deduplicated; null ids and texts without words are dropped. ``prior`` is
    estimated if not given. If there is no trusted text, every text with at least one word scores
    0.5.
    """
    texts = docs.select(col(identity).alias("id"), col(text).alias("text"))

    def collect_sample_stats(ids: DataFrame) -> np.ndarray:
        labels = ids.select(col(identity).alias("id"), lit(0).alias("label"))
        stats_col = text_udf(_statistics_as_lists, "array<double>")("text").alias(
            "measures"
        )
        sample = sample_texts(texts, labels, max_examples)
        rows = (
            sample.select(xxhash64("text").alias("order"), stats_col)
            .toArrow()
            .sort_by("order")
        )
        matrix = RaggedArray.from_arrow(rows["measures"]).values.reshape(
            -1, 1 + NUM_STATISTICS
        )
        return matrix[matrix[:, 0] > 0]

    return fit_from_statistics(
        collect_sample_stats(trusted_ids), collect_sample_stats(docs), prior
    )


def fit_from_statistics(
    trusted_stats: np.ndarray, unlabelled_stats: np.ndarray, prior: float | None
) -> QualityModel:
    """Fit a model by minimizing the non-negative risk over two samples of `measure` output."""
    reference = ReferenceStats.of(trusted_stats)
    positives = reference.features(trusted_stats)
    unlabelled = reference.features(unlabelled_stats)
    initial_weights = np.zeros(positives.shape[1])
    if not len(positives) or not len(unlabelled):
        return QualityModel(reference, initial_weights, 0.5)
    prior = estimate_prior(positives, unlabelled) if prior is None else prior
    penalties = np.append(
        0, np.full(len(initial_weights) - 1, L2_PENALTY / len(positives))
    )

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        risk, gradient = non_negative_risk(weights, positives, unlabelled, prior)
        return risk + penalties @ weights**2 / 2, gradient + penalties * weights

    return QualityModel(reference, minimize(objective, initial_weights), prior)


def non_negative_risk(
    weights: np.ndarray, positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> tuple[float, np.ndarray]:
    """Return the nnPU estimate of the expected log loss over both classes, and its gradient."""
    pos_risk = prior * _mean_loss_and_gradient(weights, positives, 1)
    neg_risk = _mean_loss_and_gradient(
        weights, unlabelled, 0
    ) - prior * _mean_loss_and_gradient(weights, positives, 0)
    risk = pos_risk + neg_risk if neg_risk[0] > 0 else pos_risk
    return risk[0], risk[1:]


def estimate_prior(positives: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimate the class prior of ``unlabelled`` by best-bin estimation (Garg et al., 2021).

    In a region with only positives, the unlabelled density is the prior times the positive density.
    That region is taken to be the top bin of out-of-fold scores from a positive-vs-unlabelled
    classifier. The estimate is reduced by its standard error: overestimating the prior hides
    negatives from the risk, while underestimating it only makes positive scores less confident.
    """
    if min(len(positives), len(unlabelled)) < 2:
        return 0.5
    positive_scores = np.zeros(len(positives))
    unlabelled_scores = np.zeros(len(unlabelled))
    for test_fold, train_fold in ((0, 1), (1, 0)):
        weights = _fit_logistic_regression(
            positives[train_fold::2], unlabelled[train_fold::2]
        )
        positive_scores[test_fold::2] = positives[test_fold::2] @ weights
        unlabelled_scores[test_fold::2] = unlabelled[test_fold::2] @ weights
    thresholds = np.unique(positive_scores)
    positive_tail = 1 - np.searchsorted(np.sort(positive_scores), thresholds) / len(
        positives
    )
    unlabelled_tail = 1 - np.searchsorted(np.sort(unlabelled_scores), thresholds) / len(
        unlabelled
    )
    std_error = np.sqrt(1 / len(positives) + 1 / len(unlabelled)) / 2
    best_bin = np.argmin((unlabelled_tail + 4 * std_error) / positive_tail)
    return float(
        np.clip(
            (unlabelled_tail[best_bin] - std_error) / positive_tail[best_bin],
            0.01,
            0.99,
        )
    )


def _fit_logistic_regression(
    positives: np.ndarray, unlabelled: np.ndarray
) -> np.ndarray:
    penalty = L2_PENALTY / len(positives)

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss = _mean_loss_and_gradient(weights, positives, 1) + _mean_loss_and_gradient(
            weights, unlabelled, 0
        )
        return loss[0] + penalty * weights @ weights / 2, loss[1:] + penalty * weights

    return minimize(objective, np.zeros(positives.shape[1]))


def _mean_loss_and_gradient(
    weights: np.ndarray, features: np.ndarray, label: int
) -> np.ndarray:
    """Return the mean log loss followed by its gradient, using ``label`` for every row."""
    losses, logit_gradients = log_loss(features @ weights, label)
    return np.append(losses.sum(), logit_gradients @ features) / len(features)


def measure(texts: pa.Array) -> np.ndarray:
    """Compute the word count of each full text, followed by its `NUM_STATISTICS` statistics.

    These are the fraction of bytes in each character class, the mean bytes per word, and the
    fractions of short words, one-byte words, consecutive duplicate words and duplicate bigrams.
    """
    text_bytes = to_utf8_bytes(texts)
    words = Words(to_lowercase_bytes(texts))
    num_classes = len(CHARACTER_CLASSES) + 1
    bin_indices = num_classes * text_bytes.row_numbers() + _BYTE_TO_CLASS.take(
        text_bytes.values
    )
    class_counts = np.bincount(
        bin_indices, minlength=num_classes * len(text_bytes)
    ).reshape(-1, num_classes)[:, 1:]

    hashes = words.hashes()
    prev_hashes = np.roll(hashes.values, 1)
    prev_hashes[hashes.starts[hashes.lengths > 0]] = 0
    distinct_bigrams = (
        hashes.with_values(prev_hashes * GOLDEN_RATIO_64 + hashes.values)
        .sorted_rows(1)
        .lengths
    )
    word_totals = np.column_stack(
        [
            hashes.sums(words.sizes),
            hashes.sums(words.sizes <= SHORT_WORD_BYTES),
            hashes.sums(words.sizes == 1),
            hashes.sums(prev_hashes == hashes.values),
            words.counts - distinct_bigrams,
        ]
    )
    return np.column_stack(
        [
            words.counts,
            class_counts / np.maximum(text_bytes.lengths, 1)[:, None],
            word_totals / np.maximum(words.counts, 1)[:, None],
        ]
    )


def _statistics_as_lists(texts: pa.Array) -> pa.Array:
    lengths = np.full(len(texts), 1 + NUM_STATISTICS)
    return RaggedArray.of_lengths(measure(texts).ravel(), lengths).to_arrow()
