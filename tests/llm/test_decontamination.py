"""Tests for benchmark decontamination. The items and their corruptions are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from kitchenwatch.llm import qgrams
from kitchenwatch.llm.decontamination import drop_contaminated, find_contamination
from kitchenwatch.llm.qgrams import BenchmarkIndex, MatchConfig
from kitchenwatch.runtime import create_small_df
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import collect_sorted_rows


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    for _ in range(num_edits):
        position = rng.randrange(len(text))
        text = (
            text[:position]
            + rng.choice(["", "q", "q" + text[position]])
            + text[position + 1 :]
        )
    return text


def min_substring_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance from ``pattern`` to any substring of ``text`` (unbanded)."""
    chars = np.array(list(text))
    positions = np.arange(len(text) + 1)
    costs = np.zeros_like(positions)
    for char in pattern:
        costs = np.append(
            costs[0] + 1, np.minimum(costs[1:] + 1, costs[:-1] + (chars != char))
        )
        costs = np.minimum.accumulate(costs - positions) + positions
    return int(costs.min())


@pytest.mark.parametrize("hits_at_once", [60, 2**19])
@pytest.mark.parametrize(
    "matching",
    [MatchConfig(40, 7, 0.15, 12, 4), MatchConfig(30, 1, 0.0, 8, 8), MatchConfig()],
)
def test_qgram_filter_finds_all_matches_within_edit_budget(
    monkeypatch, matching, hits_at_once
):
    monkeypatch.setattr(qgrams, "HITS_AT_ONCE", hits_at_once)
    rng = random.Random(5)

    def generate_string(length: int) -> str:
        return "".join(rng.choices("acgt", k=length))

    items = [generate_string(size) for size in (7, 13, 31, 40, 41, 100, 135)] + [
        "ac" * 25
    ]
    texts = []
    for _ in range(60):
        fragment = rng.choice(items)[rng.choice([0, 0, 3]) :]
        edited = apply_random_edits(rng, fragment, rng.randint(0, len(fragment) // 6))
        texts.append(
            generate_string(rng.choice([0, 30]))
            + edited
            + generate_string(rng.choice([0, 30]))
        )

    expected = {}
    for item_index, item in enumerate(items):
        window = min(len(item), matching.window_chars)
        offsets = [
            *range(0, len(item) - window, matching.window_step),
            len(item) - window,
        ]
        for row_index, text in enumerate(
            texts if len(item) >= matching.min_chars else []
        ):
            if matching.edit_rate:
                edits = min(
                    min_substring_edit_distance(item[offset:][:window], text)
                    for offset in offsets
                )
            else:
                edits = min(item[offset:][:window] not in text for offset in offsets)
            if edits <= matching.edit_budget(window):
                expected[row_index, item_index] = edits
    matches = BenchmarkIndex(pa.array(items), matching).passages(pa.array(texts))
    by_edits_desc = sorted(matches, key=lambda passage: -passage.edits)
    assert {
        (passage.row, passage.item): passage.edits for passage in by_edits_desc
    } == expected
    assert 10 < len(expected) < 60


def test_passages_are_located_despite_case_spacing_and_edits(spark):
    rng = random.Random(6)
    item_a = generate_text(rng, 45)[:-1]
    item_b = generate_text(rng, 50)[:-1]
    filler = generate_text(rng, 40)
    reformatted = item_a.upper().replace(" ", " -\n")
    long_filler = f"🍜 {filler} " * 2_000
    rows = [
        (1, f"{long_filler}{item_a}, {filler}"),
        *[(2, reformatted)] * 2,
        (None, f"{item_b}. {filler} {item_b}"),
        (4, apply_random_edits(rng, item_b, 12)),
        (5, f"{filler} {item_a[60:180]} {filler}"),
        (5, f"{filler} {item_a[60:110]} {filler} Yes"),
        *((6, text) for text in EDGE_CASE_TEXTS),
    ]
    items = [
        (10, item_a),
        (10, item_a),
        (None, item_b),
        (12, None),
        (13, ""),
        (14, "Yes"),
    ]
    docs = create_documents_df(spark, rows)
    benchmark = create_small_df(spark, items, "item_id int, text string")

    matches = find_contamination(docs, benchmark, block_bytes=400)
    repeat_offset = len(item_b) + len(filler) + 3
    assert collect_sorted_rows(
        matches.where("doc_id IS NULL OR doc_id < 3").drop("row_key")
    ) == [
        (None, None, 0, len(item_b), 0),
        (None, None, repeat_offset, repeat_offset + len(item_b), 0),
        (1, 10, len(long_filler), len(long_filler) + len(item_a), 0),
        *[(2, 10, 0, len(reformatted), 0)] * 2,
    ]
    assert collect_sorted_rows(matches.where("doc_id > 3"), "doc_id", "item_id") == [
        (4, None),
        (5, 10),
    ]
    assert collect_sorted_rows(
        drop_contaminated(docs, benchmark)
    ) == collect_sorted_rows(create_documents_df(spark, rows[6:]))
    assert drop_contaminated(docs, benchmark.limit(0)).count() == len(rows)
    assert drop_contaminated(docs.limit(0), benchmark).isEmpty()
