"""Tests for the quality, toxicity and language classifiers, evaluated on held-out texts.

The junk text, insults and languages are synthetic.
"""

import random

import numpy as np
import pytest

from kitchenwatch.llm import language, quality, toxicity
from kitchenwatch.runtime import create_small_df
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text, words

JUNK_STYLES = (
    lambda tokens: " | ".join(tokens),
    lambda tokens: "!! ".join(tokens).upper(),
    lambda tokens: " ".join(tokens[:1] * len(tokens)),
)
INSULTS = ("zorkface", "quibjaw", "hyxnose")


def evaluate_on_texts(spark, texts, column):
    return [
        row[0]
        for row in create_documents_df(spark, enumerate(texts)).select(column).collect()
    ]


def test_quality_model_learns_from_positive_and_unlabelled_data(spark):
    rng = random.Random(2)

    def make_text(doc_id: int) -> str:
        num_words = rng.randint(30, 200)
        format_junk = JUNK_STYLES[doc_id % 3]
        return (
            format_junk(words(rng, num_words))
            if doc_id % 10 < 3
            else generate_text(rng, num_words)
        )

    rows = [(n, make_text(n)) for n in range(1_500)] + [
        (None, "a"),
        (5, None),
        (7, ""),
        (7, "b"),
    ]
    trusted_ids = [(n,) for n in range(500) if n % 10 >= 3] * 2 + [(None,), (10**9,)]
    model = quality.fit_quality(
        create_documents_df(spark, rows),
        create_small_df(spark, trusted_ids, "doc_id bigint"),
        max_examples=1_000,
    )
    assert model.prior == pytest.approx(0.7, abs=0.08)

    held_out = [make_text(n) for n in range(300)]
    scores = np.array(
        evaluate_on_texts(
            spark, [*held_out, *EDGE_CASE_TEXTS, held_out[0]], model.score("text")
        )
    )
    assert ((scores[:300] >= 0.3) == (np.arange(300) % 10 >= 3)).mean() > 0.98
    assert ((0 <= scores) & (scores <= 1)).all()
    assert scores[300:303].tolist() == [0, 0, 0]
    assert scores[-1] == scores[0]


def test_negative_class_risk_is_unbiased_and_clipped_at_zero():
    positives = np.array([[1.0, 2], [1, 3]])
    negatives = np.array([[1.0, -1], [1, 0]])
    weights = np.array([0.5, 1.0])
    pos_loss = np.logaddexp(0, -positives @ weights).mean()
    neg_loss = np.logaddexp(0, negatives @ weights).mean()
    risk, _ = quality.non_negative_risk(
        weights, positives, np.vstack([positives, negatives]), 0.5
    )
    assert risk == pytest.approx((pos_loss + neg_loss) / 2)
    clipped_risk, _ = quality.non_negative_risk(weights, positives, negatives, 0.5)
    assert clipped_risk == pytest.approx(pos_loss / 2)


def test_identity_term_swaps_remove_false_positives_and_keep_true_positives(spark):
    rng = random.Random(3)

    def make_comment(*terms: str) -> str:
        return " ".join(rng.sample([*words(rng, 25), *terms], 25 + len(terms)))

    # The labels are deliberately biased: one group is mentioned only in toxic comments.
    terms = [*INSULTS, "muslim", "muslim"]
    texts = [
        make_comment("catholic" if n % 2 else rng.choice(terms)) for n in range(400)
    ]
    docs = create_documents_df(spark, [*enumerate(texts), (None, "a"), (400, None)])
    label_rows = [(n, 1 - n % 2) for n in range(401)] + [(None, 1), (3, None), (2, 1)]
    labels = create_small_df(spark, label_rows, "doc_id bigint, toxic int")
    neutral_texts = [make_comment("Muslim") for _ in range(20)]
    toxic_texts = [make_comment(f"{insult.upper()}!") for insult in INSULTS * 7]

    def fit_and_score(pairing: float) -> np.ndarray:
        model = toxicity.fit_toxicity(docs, labels, pairing=pairing)
        return np.array(
            evaluate_on_texts(
                spark,
                [*neutral_texts, *toxic_texts, *EDGE_CASE_TEXTS],
                model.score("text"),
            )
        )

    baseline_scores = fit_and_score(0.0)
    paired_scores = fit_and_score(1.0)
    assert (baseline_scores[:20] >= 0.7).all()
    assert (paired_scores[:20] < min(0.5, paired_scores.min() + 0.1)).all()
    assert (paired_scores[20:41] >= 0.7).all()
    assert (paired_scores[41:] == paired_scores.min()).all()


def test_counterfactuals_swap_one_whole_term_within_its_sentence(spark):
    counterfactuals = toxicity.generate_counterfactuals("text", [("elf", "orc", "imp")])
    assert evaluate_on_texts(
        spark, ["No one. An Elf on a shelf! Bye", None], counterfactuals
    ) == [
        [
            ("an elf on a shelf", "an imp on a shelf"),
            ("an elf on a shelf", "an orc on a shelf"),
        ],
        [],
    ]


def test_distinguishes_similar_languages_within_a_family(spark):
    germanic = ["sch", "ung", "en", "ter", "wa", "ik"]
    romance = ["ci", "on", "la", "mos", "que", "ri"]
    syllables = {
        "de": [*germanic, "ßü"],
        "nl": [*germanic, "ij"],
        "sv": [*germanic, "åk"],
        "es": [*romance, "ñe"],
        "pt": [*romance, "ão"],
        "unlisted": ["жа", "ли", "ко"],
    }
    rng = random.Random(4)
    lang_codes = [*syllables] * 50
    rows = [
        (n, generate_text(rng, 40, syllables[code]), code)
        for n, code in enumerate(lang_codes)
    ]
    rows += [(None, text, None) for text in EDGE_CASE_TEXTS] + [
        (1, "12", "digits"),
        *rows[:1] * 200,
    ]
    model = language.fit_languages(
        create_documents_df(spark, rows, ", lang string"), max_examples=40
    )
    assert model.families == (("de", "nl", "sv"), ("es", "pt"), ("unlisted",))
    assert len(model.machines) == 3 + 3 + 1

    held_out = [generate_text(rng, 40, syllables[code]) for code in lang_codes]
    predictions = evaluate_on_texts(
        spark, [*held_out, *EDGE_CASE_TEXTS], model.predict("text")
    )
    assert (
        np.mean([pred.language == code for pred, code in zip(predictions, lang_codes)])
        > 0.98
    )
    assert all(0 <= pred.score <= 1 for pred in predictions)
    undetermined = [pred == ("und", 0) for pred in predictions[len(lang_codes) :]]
    assert undetermined == [True, True, True, False, True, False, False]


def test_classifiers_handle_empty_or_minimal_training_data(spark):
    empty_df = create_documents_df(spark, [], ", lang string, toxic int")
    assert evaluate_on_texts(
        spark, ["a", None], quality.fit_quality(empty_df, empty_df).score("text")
    ) == [0.5, 0]
    assert evaluate_on_texts(
        spark, ["a b"], toxicity.fit_toxicity(empty_df, empty_df).score("text")
    ) == [0.5]
    assert evaluate_on_texts(
        spark, ["a b"], language.fit_languages(empty_df).predict("text")
    ) == [("und", 0)]
    single_language_model = language.fit_languages(
        create_documents_df(spark, [(1, "a", "en")], ", lang string")
    )
    assert evaluate_on_texts(
        spark, ["b", "1"], single_language_model.predict("text")
    ) == [("en", 1), ("und", 0)]
