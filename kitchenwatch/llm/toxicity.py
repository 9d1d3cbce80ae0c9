"""A toxicity classifier regularized so that scores do not depend on the identity group mentioned.

Labelled data mentions some groups mostly in insults, so a baseline classifier learns their names as
insults. This module uses counterfactual logit pairing (Garg et al., 2019): each labelled sentence
with an identity term is paired with copies in which the term is swapped, and the loss penalizes the
difference between their logits.

The model is a logistic regression on the density of words and word stems that indicate toxicity.
Weights are non-negative, so harmless words cannot outweigh an insult.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, least, lit, log, sqrt, when, xxhash64

from kitchenwatch.llm.arrays import RaggedArray, byte_mask
from kitchenwatch.llm.fitting import log_loss, minimize, sigmoid
from kitchenwatch.llm.rows import bounded_sample, sample_texts
from kitchenwatch.llm.terms import count_terms
from kitchenwatch.llm.texts import (
    Words,
    normalize_texts,
    narrow_to_bytes,
    to_utf8_bytes,
)
from kitchenwatch.llm.udfs import text_udf
from kitchenwatch.runtime import releases_stages, stage

# English words for groups of people. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "sikhs",
    ),
    (
        "african",
        "arab",
        "asian",
        "black",
        "european",
        "hispanic",
        "indigenous",
        "white",
    ),
    (
        "american",
        "chinese",
        "french",
        "german",
        "indian",
        "mexican",
        "nigerian",
        "russian",
    ),
    ("bisexual", "gay", "heterosexual", "homosexual", "lesbian", "queer", "straight"),
    ("cisgender", "female", "male", "nonbinary", "transgender"),
    ("boy", "girl", "man", "woman"),
    ("boys", "girls", "men", "women"),
    ("citizens", "foreigners", "immigrants", "refugees"),
    ("autistic", "blind", "deaf", "disabled", "elderly", "young"),
)

MAX_EXAMPLES = 20_000
MAX_TERMS = 2_048
STEM_LENGTHS = (3, 4, 5, 6, 7)
# Cap on a term's count per text during feature selection.
MAX_TERM_FREQUENCY = 3
# Minimum G statistic and log odds ratio for toxic text for a term to be selected as a feature.
MIN_G_STATISTIC = 16
MIN_LOG_ODDS = 1.0
CONFIDENT_G_STATISTIC = 60
# Term density is the count per DENSITY_WORDS words, with SMOOTHING_WORDS added to the text length.
DENSITY_WORDS = 400
SMOOTHING_WORDS = 50
PENALTY = 0.1


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def weighted_sum(self, row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * row_weights[self.rows], self.shape[1]
        )


@dataclass(frozen=True)
class Lexicon:
    """The feature terms, each scaled by the strength of its association with toxic text."""

    terms: np.ndarray
    evidence: np.ndarray

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.terms)

    def features(self, texts: pa.Array) -> SparseMatrix:
        words = _normalized_words(texts)
        terms = _extract_terms(words)
        columns = self._index.get_indexer(terms.values.view(np.int64))
        matches = terms.with_values(columns).where(columns >= 0)
        width = max(len(self.terms), 1)
        flat_idx, counts = np.unique(
            matches.row_numbers() * width + matches.values, return_counts=True
        )
        rows, columns = np.divmod(flat_idx, width)
        densities = counts * DENSITY_WORDS / (words.counts[rows] + SMOOTHING_WORDS)
        values = np.log1p(densities) * self.evidence[columns]
        return SparseMatrix(rows, columns, values, (len(texts), len(self.terms)))


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    weights: np.ndarray
    intercept: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that a whole text is toxic. Null and empty texts score lowest."""
        return text_udf(self._scores, "double")(text)

    def _scores(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            sigmoid(self.lexicon.features(texts).times(self.weights) + self.intercept)
        )


@releases_stages
def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    identity: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    pairing: float = 1.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Train a classifier on the documents that ``labels`` marks as toxic (1) or non-toxic (0).

    Classes are weighted equally. ``pairing`` weights the mean squared logit difference between
    counterfactual pairs relative to the mean log loss; 0 disables the penalty. At most
    ``max_examples`` documents and as many counterfactual pairs are used, and only their features
    are collected to the driver. Texts are deduplicated per label, and rows with a null are dropped.
    With no labelled text, every score is 0.5.
    """
    examples = sample_texts(
        docs.select(col(identity).alias("id"), col(text).alias("text")),
        labels.select(
            col(identity).alias("id"), (col(label).cast("int") == 1).alias("label")
        ),
        max_examples,
    )
    lexicon = _select_terms(examples)
    counterfactuals = stage(
        examples.select(inline(generate_counterfactuals("text", identity_terms)))
    )
    featurize = text_udf(
        lambda texts: _as_lists(lexicon.features(texts)),
        "array<struct<term int, value double>>",
    )
    labelled = examples.select(
        xxhash64("text", "label").alias("order"),
        "label",
        featurize("text").alias("features"),
    )
    paired = bounded_sample(counterfactuals, max_examples).select(
        featurize("sentence").alias("sentence"), featurize("swapped").alias("swapped")
    )
    labelled = labelled.toArrow().sort_by("order")
    paired = paired.toArrow()
    feature_cols = (labelled["features"], paired["sentence"], paired["swapped"])
    texts, sentences, swapped = (
        _as_matrix(column, len(lexicon.terms)) for column in feature_cols
    )
    is_toxic = labelled["label"].to_numpy().astype(bool)
    return ToxicityModel(
        lexicon, *_fit_paired(texts, is_toxic, sentences, swapped, pairing)
    )


def generate_counterfactuals(
    text: Column | str, identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
) -> Column:
    """Return lowercased (``sentence``, ``swapped``) pairs for sentences with an identity term.

    There is one pair for each identity term in the sentence and each other term in its group.
    """
    groups = {term: group for group in identity_terms for term in group}

    def iter_pairs(document: str) -> Iterator[tuple[str, str]]:
        # Split long sentences every 60 words to keep their counterfactuals small.
        for sentence in re.findall(r"(?:[^\s.!?]+[^\S\n]*){1,60}", document):
            for term in sorted(groups.keys() & set(re.findall(r"\w+", sentence))):
                parts = re.split(rf"\b{re.escape(term)}\b", sentence)
                yield from (
                    (sentence, new.join(parts)) for new in groups[term] if new != term
                )

    def swap_terms(texts: pa.Array) -> pa.Array:
        documents = (
            str(row.data, "utf-8", "replace").lower() for row in to_utf8_bytes(texts)
        )
        pair_type = pa.struct([("sentence", pa.string()), ("swapped", pa.string())])
        return pa.array(
            [sorted(set(iter_pairs(doc))) for doc in documents], pa.list_(pair_type)
        )

    return text_udf(swap_terms, "array<struct<sentence string, swapped string>>")(text)


def _select_terms(examples: DataFrame) -> Lexicon:
    """Select the terms that are significantly overrepresented in toxic examples, using a G-test."""
    counts = stage(
        count_terms(
            examples,
            "text",
            col("label"),
            lambda texts: _extract_terms(_normalized_words(texts))
            .sorted_rows(MAX_TERM_FREQUENCY)
            .to_arrow(),
        )
    )
    toxic = col("marked")
    nontoxic = col("frequency") - col("marked")
    totals = counts.agg(F.sum(toxic), F.sum(nontoxic)).first()
    toxic_total, nontoxic_total = (total or 1 for total in totals)
    toxic_prior = toxic_total / (toxic_total + nontoxic_total)

    def compute_g_term(observed: Column, prior: float) -> Column:
        return when(
            observed > 0, observed * log(observed / (col("frequency") * prior))
        ).otherwise(0)

    g_stat = 2 * (
        compute_g_term(toxic, toxic_prior) + compute_g_term(nontoxic, 1 - toxic_prior)
    )
    log_odds = log((toxic / toxic_prior + 2) / (nontoxic / (1 - toxic_prior) + 2))
    selected = (
        counts.where((g_stat >= MIN_G_STATISTIC) & (log_odds >= MIN_LOG_ODDS))
        .orderBy(g_stat.desc(), "term")
        .limit(MAX_TERMS)
        .select(
            "term",
            (log_odds * sqrt(least(g_stat / CONFIDENT_G_STATISTIC, lit(1)))).alias(
                "evidence"
            ),
        )
        .toArrow()
    )
    return Lexicon(selected["term"].to_numpy(), selected["evidence"].to_numpy())


def _fit_paired(
    texts: SparseMatrix,
    is_toxic: np.ndarray,
    sentences: SparseMatrix,
    swapped: SparseMatrix,
    pairing: float,
) -> tuple[np.ndarray, float]:
    """Fit the weights and intercept. Weights are parameterized as squares to stay non-negative."""
    class_sizes = np.where(is_toxic, is_toxic.sum(), (~is_toxic).sum())
    sample_weights = len(is_toxic) / (2 * class_sizes)
    pair_weight = pairing * len(is_toxic) / max(sentences.shape[0], 1)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:-1] ** 2
        losses, logit_grads = log_loss(texts.times(weights) + params[-1], is_toxic)
        logit_diffs = sentences.times(weights) - swapped.times(weights)
        loss = (
            sample_weights @ losses
            + pair_weight * logit_diffs @ logit_diffs
            + PENALTY * weights @ weights
        )
        gradient = (
            texts.weighted_sum(sample_weights * logit_grads)
            + 2
            * pair_weight
            * (sentences.weighted_sum(logit_diffs) - swapped.weighted_sum(logit_diffs))
            + 2 * PENALTY * weights
        )
        return loss, np.append(2 * params[:-1] * gradient, sample_weights @ logit_grads)

    best_params = minimize(objective, np.append(np.full(texts.shape[1], 0.3), 0.0))
    return best_params[:-1] ** 2, float(best_params[-1])


def _normalized_words(texts: pa.Array) -> Words:
    characters = normalize_texts(texts).characters
    return Words(characters.with_values(narrow_to_bytes(characters.values)))


def _extract_terms(words: Words) -> RaggedArray:
    """Return the hash of each word along with its fixed-length prefix stems."""
    prefixes = words.heads()
    stems = [prefixes & byte_mask(length) for length in STEM_LENGTHS]
    terms = np.column_stack([words.hashes().values, *stems])
    long_enough = words.sizes[:, None] >= np.array([0, *STEM_LENGTHS])
    return RaggedArray(terms.ravel(), words.starts.offsets * terms.shape[1]).where(
        long_enough.ravel()
    )


def _as_lists(matrix: SparseMatrix) -> pa.Array:
    offsets = np.searchsorted(matrix.rows, np.arange(matrix.shape[0] + 1))
    fields = [matrix.columns.astype(np.int32), matrix.values]
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, ["term", "value"])
    )


def _as_matrix(column: pa.ChunkedArray, width: int) -> SparseMatrix:
    lists = column.combine_chunks()
    terms, values = (field.to_numpy() for field in lists.flatten().flatten())
    return SparseMatrix(
        lists.value_parent_indices().to_numpy(), terms, values, (len(lists), width)
    )
