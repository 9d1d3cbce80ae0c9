"""Tests for the operators' shared array utilities against pure-Python reference implementations."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from kitchenwatch.llm.arrays import RaggedArray, split_by_budget
from kitchenwatch.llm.fitting import calibrate, minimize
from kitchenwatch.llm.texts import (
    Words,
    byte_grams,
    normalize_texts,
    to_lowercase_bytes,
)
from tests.llm.corpus import ascii_lower

text_batches = st.lists(
    st.none() | st.text("aAbÉé東 \t\n\r\x0b\xa0\0.,7", max_size=40), max_size=6
)


def make_sliced_array(texts: list) -> pa.Array:
    return pa.array(["before", *texts], pa.string())[1:]


@given(text_batches)
@settings(deadline=None)
def test_words_split_on_ascii_whitespace_and_hash_without_collisions(texts):
    words = Words(to_lowercase_bytes(make_sliced_array(texts)))
    expected = [ascii_lower(text).split() for text in texts]
    assert words.to_arrow().to_pylist() == expected
    tokens = sum(expected, [])
    hashes = words.hashes().values.tolist()
    assert len(set(zip(tokens, hashes))) == len(set(tokens)) == len(set(hashes))


def test_long_word_hash_depends_on_every_byte():
    texts = ["a" * position + "b" + "a" * (39 - position) for position in range(40)]
    assert len(set(Words(to_lowercase_bytes(pa.array(texts))).hashes().values)) == 40


@given(text_batches)
@settings(deadline=None)
def test_normalization_keeps_alphanumerics_and_tracks_source_offsets(texts):
    normalized = normalize_texts(make_sliced_array(texts))
    for row, text in enumerate(texts):
        actual = "".join(map(chr, normalized.characters[row]))
        assert actual == re.sub(r"\W+", " ", f" {text or ''} ".lower())
        char_offsets = zip(actual, normalized.origins(row))
        assert all(
            char == " " or text[offset].lower() == char for char, offset in char_offsets
        )


@given(text_batches, st.integers(0, 6))
@settings(deadline=None)
def test_byte_grams_encode_context_and_next_byte(texts, context_size):
    for text, grams in zip(
        texts,
        byte_grams(to_lowercase_bytes(make_sliced_array(texts)), context_size),
        strict=True,
    ):
        padded = b"\xff" * context_size + ascii_lower(text) + b"\xff"
        windows = [
            padded[start : start + context_size + 1]
            for start in range(len(padded) - context_size)
        ]
        assert grams.tolist() == [
            int.from_bytes(window, "little") for window in windows
        ]


def test_sorted_rows_caps_duplicates_per_row():
    rows = RaggedArray.of_lengths(
        np.array([3, 1, 3, 3, 3, 3, 3, 5]), np.array([4, 0, 1, 3])
    )
    assert [row.tolist() for row in rows.sorted_rows(2)] == [
        [1, 3, 3],
        [],
        [3],
        [3, 3, 5],
    ]


def test_split_by_budget_respects_budget_and_covers_all_rows():
    slices = split_by_budget(np.array([2, 2, 9, 1, 1, 2, 1]), 4)
    assert [(row_slice.start, row_slice.stop) for row_slice in slices] == [
        (0, 2),
        (2, 3),
        (3, 6),
        (6, 7),
    ]


def test_minimize_solves_ill_conditioned_quadratic():
    scales = np.logspace(0, 3, 12)
    solution = minimize(
        lambda x: (scales @ (x - 2) ** 2, 2 * scales * (x - 2)), np.zeros(12)
    )
    np.testing.assert_allclose(solution, 2, atol=1e-4)


def test_calibration_recovers_logistic_curve():
    scores = np.tile(np.linspace(-2, 2, 21), 2)
    is_positive = np.arange(42) < 21
    probabilities = 1 / (1 + np.exp(-3 * scores + 1))
    counts = 1e6 * np.where(is_positive, probabilities, 1 - probabilities)
    np.testing.assert_allclose(
        calibrate(scores, is_positive, counts), [3, -1], atol=1e-3
    )
