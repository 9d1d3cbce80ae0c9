"""Hierarchical language identification: first the family, then the language within it.

Both steps use voting among one-vs-one linear support vector machines (SVMs) on hashed character
n-grams. The classifier for two similar languages is trained on only those two, so its weights focus
on the features that distinguish them.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    coalesce,
    col,
    lit,
    regexp_like,
    row_number,
)

from kitchenwatch.llm.arrays import RaggedArray, hash_to_slots
from kitchenwatch.llm.fitting import calibrate, minimize, sigmoid
from kitchenwatch.llm.rows import draw, sampling_rate
from kitchenwatch.llm.texts import normalize_texts
from kitchenwatch.llm.udfs import text_udf
from kitchenwatch.runtime import create_small_df, task_count

UNDETERMINED = "und"
# ISO 639-1 codes by language family. Unlisted languages share one fallback family.
FAMILIES = {
    "Baltic": ("lt", "lv"),
    "Celtic": ("br", "cy", "ga", "gd"),
    "Germanic": (
        "af",
        "da",
        "de",
        "en",
        "fo",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "Indo-Iranian": ("bn", "fa", "gu", "hi", "ku", "mr", "ne", "pa", "ps", "ur"),
    "Malayo-Polynesian": ("id", "jv", "mg", "ms", "su", "tl"),
    "Romance": ("ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"),
    "Semitic": ("am", "ar", "he", "mt"),
    "Slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "Turkic": ("az", "kk", "ky", "tk", "tr", "tt", "uz"),
    "Uralic": ("et", "fi", "hu"),
}

MAX_EXAMPLES = 1_000
MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 12
# Hashed n-gram features plus a bias term.
NUM_FEATURES = 2**FEATURE_BITS + 1
# The SVM C parameter: the penalty for margin violations.
SVM_COST = 10.0

_CODE_POINT_BITS = 21


class BinaryTask(NamedTuple):
    """A binary classification task: the languages in ``first`` versus those in ``second``."""

    first: tuple[str, ...]
    second: tuple[str, ...]


@dataclass(frozen=True)
class LanguageModel:
    """The trained languages by family, and the calibrated logit weights for each binary task."""

    families: tuple[tuple[str, ...], ...]
    machines: Mapping[BinaryTask, np.ndarray]

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the full text's predicted ``language`` and a ``score`` from 0 to 1.

        The score is the product of the lowest pairwise probabilities of the predicted family and
        language. Text that is null or has no letters is `UNDETERMINED` with score 0, as is all text
        if the model has no languages. Ties are broken by the larger logit sum, then the first code.
        """
        return text_udf(self._predict, "struct<language string, score double>")(
            text, _has_letter(text)
        )

    def _predict(self, texts: pa.Array, has_letter: pa.Array) -> pa.Array:
        features = _normalize_counts(_gram_counts(texts))
        is_classifiable = has_letter.to_numpy(False)
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.families:
            predicted_family, family_probs = self._vote(features, self.families)
            for family_index, codes in enumerate(self.families):
                rows = np.flatnonzero(
                    is_classifiable & (predicted_family == family_index)
                )
                predicted_language, language_probs = self._vote(
                    features[rows], [(code,) for code in codes]
                )
                languages[rows] = np.array(codes, object)[predicted_language]
                scores[rows] = family_probs[rows] * language_probs
        fields = [pa.array(languages, pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(fields, ["language", "score"])

    def _vote(
        self, features: np.ndarray, classes: Sequence[tuple[str, ...]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the class with the most votes and its lowest pairwise probability."""
        logits = np.zeros((len(features), len(classes), len(classes)))
        for first, second in combinations(range(len(classes)), 2):
            weights = self.machines[BinaryTask(classes[first], classes[second])]
            logits[:, first, second] = np.einsum("ij,j->i", features, weights)
            logits[:, second, first] = -logits[:, first, second]
        votes = (logits > 0).sum(axis=2)
        has_max_votes = votes == votes.max(axis=1, keepdims=True)
        predictions = np.where(has_max_votes, logits.sum(axis=2), -np.inf).argmax(
            axis=1
        )
        rows = np.arange(len(features))
        logits[rows, predictions, predictions] = np.inf
        return predictions, sigmoid(logits[rows, predictions].min(axis=1))


def fit_languages(
    docs: DataFrame,
    text: str = "text",
    language: str = "lang",
    families: Mapping[str, Sequence[str]] = FAMILIES,
    max_examples: int = MAX_EXAMPLES,
) -> LanguageModel:
    """Train a language classifier on texts with a ``language`` label and at least one letter.

    The SVMs are fitted in parallel on the executors, each on at most ``max_examples`` full texts
    per class. Texts are deduplicated within each language.
    """
    spark = docs.sparkSession
    labelled = docs.select(col(language).alias("code"), col(text).alias("text"))
    labelled = labelled.where(col("code").isNotNull() & _has_letter("text"))
    text_counts = dict(
        labelled.groupBy("code").agg(approx_count_distinct("text")).collect()
    )
    observed_families = _group_by_family(sorted(text_counts), families)
    binary_tasks = [BinaryTask(*pair) for pair in combinations(observed_families, 2)]
    for codes in observed_families:
        binary_tasks += [
            BinaryTask((first,), (second,)) for first, second in combinations(codes, 2)
        ]
    if not binary_tasks:
        return LanguageModel(observed_families, {})
    rates = [
        (code, sampling_rate(count, max_examples))
        for code, count in text_counts.items()
    ]
    assignments = [
        (
            code,
            task_id,
            class_codes == task.first,
            max(1, max_examples // len(class_codes)),
        )
        for task_id, task in enumerate(binary_tasks)
        for class_codes in task
        for code in class_codes
    ]
    assignment_schema = "code string, contest int, is_first boolean, places int"
    sparse_counts_udf = text_udf(
        _sparse_gram_counts, "array<struct<gram int, count int>>"
    )
    fitted = (
        labelled.join(
            broadcast(create_small_df(spark, rates, "code string, rate double")), "code"
        )
        .where(draw("text") < col("rate"))
        .select("code", "text")
        .distinct()
        .withColumn(
            "place", row_number().over(Window.partitionBy("code").orderBy(draw("text")))
        )
        .select("code", "place", sparse_counts_udf("text").alias("grams"))
        .join(broadcast(create_small_df(spark, assignments, assignment_schema)), "code")
        .where(col("place") <= col("places"))
        .repartition(task_count(spark), "contest")
        .groupBy("contest")
        .applyInArrow(_fit_binary_task, "contest int, weights array<double>")
        .toArrow()
    )
    weights = np.zeros((len(binary_tasks), NUM_FEATURES))
    weights[fitted["contest"].to_numpy()] = list(
        RaggedArray.from_arrow(fitted["weights"])
    )
    return LanguageModel(observed_families, dict(zip(binary_tasks, weights)))


def fit_support_vector_machine(features: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Return the weights that minimize the L2-regularized squared hinge loss."""

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        hinge_losses = np.maximum(
            1 - signs * (features @ weights.astype(features.dtype)), 0
        )
        descent_direction = (signs * hinge_losses).astype(features.dtype) @ features
        loss = weights @ weights / 2 + SVM_COST * hinge_losses @ hinge_losses
        return loss, weights - 2 * SVM_COST * descent_direction

    return minimize(objective, np.zeros(features.shape[1]), tolerance=1e-5)


def _fit_binary_task(examples: pa.Table) -> pa.Table:
    examples = examples.sort_by([("code", "ascending"), ("place", "ascending")])
    sparse_counts = examples["grams"].combine_chunks()
    is_first = examples["is_first"].to_numpy()
    grams, counts = (field.to_numpy() for field in sparse_counts.flatten().flatten())
    dense_counts = np.zeros((len(sparse_counts), NUM_FEATURES), np.float32)
    dense_counts[sparse_counts.value_parent_indices().to_numpy(), grams] = counts
    features = _normalize_counts(dense_counts)
    weights = fit_support_vector_machine(features, np.where(is_first, 1.0, -1.0))
    margins = features @ weights.astype(np.float32)
    slope = calibrate(margins, is_first, np.ones(len(margins))).slope
    return pa.table(
        {"contest": examples["contest"][:1], "weights": [max(slope, 1.0) * weights]}
    )


def _group_by_family(
    codes: Sequence[str], families: Mapping[str, Sequence[str]]
) -> tuple[tuple[str, ...], ...]:
    family_by_code = {
        code: name for name, members in families.items() for code in members
    }
    grouped: dict[str | None, list[str]] = {}
    for code in codes:
        grouped.setdefault(family_by_code.get(code), []).append(code)
    return tuple(map(tuple, grouped.values()))


def _has_letter(text: Column | str) -> Column:
    return coalesce(regexp_like(text, lit(r"\p{L}")), lit(False))


def _gram_counts(texts: pa.Array) -> np.ndarray:
    """Count the hashed character n-grams in each text."""
    characters = normalize_texts(texts).characters.padded(MAX_NGRAM_LENGTH - 1, 0)
    code_points = characters.values.astype(np.uint64)
    row_offsets = characters.row_numbers() * NUM_FEATURES
    padding_indices = np.flatnonzero(code_points == 0)
    counts = np.zeros(len(texts) * NUM_FEATURES, np.float32)
    grams = np.zeros_like(code_points)
    for length in range(1, MAX_NGRAM_LENGTH + 1):
        grams = np.roll(grams, 1) << _CODE_POINT_BITS | code_points
        columns = hash_to_slots(grams * (2 * length + 1), FEATURE_BITS)
        columns[padding_indices] = NUM_FEATURES - 1
        counts += np.bincount(row_offsets + columns, minlength=len(counts))
    counts[NUM_FEATURES - 1 :: NUM_FEATURES] = 0
    return counts.reshape(-1, NUM_FEATURES)


def _sparse_gram_counts(texts: pa.Array) -> pa.Array:
    counts = _gram_counts(texts)
    rows, grams = np.nonzero(counts)
    fields = [grams.astype(np.int32), counts[rows, grams].astype(np.int32)]
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, ["gram", "count"])
    )


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    """Convert ``counts`` in place to square-root frequencies (unit L2 norm) plus a bias term."""
    counts /= counts.sum(axis=1, keepdims=True)
    counts[:, -1] = 1
    return np.sqrt(counts, out=counts)
