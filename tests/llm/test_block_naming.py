"""Tests for exact deduplication, using a group-by on the full text as the reference."""

import hashlib
import random
from collections import defaultdict

from kitchenwatch.llm import block_naming
from kitchenwatch.llm.block_naming import drop_copies, find_copies
from tests.llm.corpus import EDGE_CASE_TEXTS, ascii_lower, create_documents_df
from tests.support import collect_sorted_rows


def test_texts_share_text_name_if_and_only_if_equal(spark, monkeypatch):
    # Two buckets make nearly all hashes collide. Half the rows are sampled to find frequent values.
    monkeypatch.setattr(block_naming, "BUCKETS", 2)
    monkeypatch.setattr(block_naming, "SAMPLED_SHARE", 0.5)
    rng = random.Random(10)
    texts = ["".join(rng.choices("aAbé", k=rng.randint(0, 6))) for _ in range(400)]
    texts += (
        ["a" * size for size in range(20)]
        + ["abab" * 4] * 200
        + [None, "É", "a\0", "a\0\0"]
    )
    ids_by_text = defaultdict(list)
    for doc_id, text in enumerate(texts):
        ids_by_text[ascii_lower(text)].append(doc_id)

    actual = find_copies(
        create_documents_df(spark, enumerate(texts)), block_bytes=3
    ).collect()
    assert sorted(row[:5] for row in actual) == sorted(
        (
            doc_id,
            max(ids),
            len(ids),
            doc_id == max(ids),
            hashlib.sha256(text).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    )
    assert len({row.text_name for row in actual}) == len(ids_by_text)


def test_keeps_one_row_per_text_with_null_or_duplicate_ids(spark):
    long_text = "y" * 300_000
    expected_rows = [
        (1, "same id"),
        (1, "other text"),
        (2, "twice"),
        (None, "no id"),
        (3, "Has one"),
    ]
    expected_rows += [
        (4, long_text[:-1] + "z"),
        *enumerate(EDGE_CASE_TEXTS[1:], start=10),
    ]
    duplicates = [
        (2, "twice"),
        (None, "no id"),
        (None, "has one"),
        (5, long_text.upper()),
        (6, None),
    ]
    deduplicated = drop_copies(
        create_documents_df(spark, duplicates + expected_rows), block_bytes=100_000
    )
    assert collect_sorted_rows(deduplicated) == collect_sorted_rows(
        create_documents_df(spark, expected_rows)
    )


def test_supports_case_sensitive_matching_and_empty_input(spark):
    docs = create_documents_df(spark, [(1, "a"), (2, "A")])
    assert collect_sorted_rows(find_copies(docs, ignore_case=False), "kept") == [
        (True,),
        (True,),
    ]
    assert drop_copies(docs.limit(0)).isEmpty()
