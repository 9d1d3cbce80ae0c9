"""Tests for context-tree weighting and its term aggregation, against reference implementations."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from kitchenwatch.llm import terms
from kitchenwatch.llm.context_trees import score_documents
from kitchenwatch.llm.unigrams import word_probabilities
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    create_documents_df,
    generate_text,
)
from tests.support import collect_sorted_rows


def bits_with_context(text, depth):
    """Yield ``(prefix within the byte, (context, bit))`` per bit, with the latest context byte first."""
    padded = b"\xff" * depth + ascii_lower(text) + b"\xff"
    for byte_index in range(depth, len(padded)):
        bits = f"{padded[byte_index]:08b}"
        for bit_index, bit in enumerate(bits):
            yield bits[:bit_index], (padded[byte_index - depth : byte_index][::-1], bit)


def weighted(events) -> Fraction:
    """Return a node's KT estimate, averaged with the product of its children's probabilities if any."""
    kt_estimate = Fraction(1)
    bit_counts = Counter()
    children = defaultdict(list)
    for context, bit in events:
        kt_estimate *= Fraction(2 * bit_counts[bit] + 1, 2 * bit_counts.total() + 2)
        bit_counts[bit] += 1
        if context:
            children[context[0]].append((context[1:], bit))
    return (
        (kt_estimate + math.prod(map(weighted, children.values()))) / 2
        if children
        else kt_estimate
    )


@pytest.mark.parametrize("depth", [2, 4])
def test_code_lengths_match_recursive_definition(spark, depth):
    train_texts = ["abracadabra", "ABRA cadé", "abracadabra", "", None]
    texts = [*train_texts, "cadabra!", "🍜"]
    events_by_prefix = defaultdict(list)
    for prefix, event in (
        pair for text in train_texts for pair in bits_with_context(text, depth)
    ):
        events_by_prefix[prefix].append(event)

    scored = score_documents(
        create_documents_df(spark, enumerate(texts)), col("doc_id") < 5, depth=depth
    )
    for (_, code_bits, n_bytes, bits_per_byte), text in zip(
        collect_sorted_rows(scored), texts, strict=True
    ):
        expected = -sum(
            math.log2(
                weighted([*events_by_prefix[prefix], event])
                / weighted(events_by_prefix[prefix])
            )
            for prefix, event in bits_with_context(text, depth)
        )
        assert n_bytes == len(ascii_lower(text)) + 1
        assert (code_bits, bits_per_byte) == pytest.approx(
            (expected, expected / n_bytes)
        )


def test_held_out_text_compresses_better_than_shuffled_text(spark):
    rng = random.Random(8)
    held_out = generate_text(rng, 100)
    rows = [(1, generate_text(rng, 300)) for _ in range(20)] + [
        (None, text) for text in EDGE_CASE_TEXTS
    ]
    rows += [(2, held_out), (3, "".join(rng.sample(held_out, len(held_out))))]
    scored = collect_sorted_rows(
        score_documents(create_documents_df(spark, rows), col("doc_id") == 1)
    )
    assert len(scored) == len(rows)
    assert all(0 < code_bits < math.inf for _, code_bits, _, _ in scored)
    assert scored[-2][-1] < 2.5 < 6 < scored[-1][-1]


def test_untrained_model_scores_eight_bits_per_byte(spark):
    docs = create_documents_df(spark, [(1, "abc")])
    assert collect_sorted_rows(score_documents(docs, lit(False))) == [(1, 32, 4, 8)]
    assert score_documents(docs.limit(0), lit(True)).isEmpty()


def test_term_sums_are_independent_of_common_term_lookup_size(spark, monkeypatch):
    monkeypatch.setattr(terms, "PENDING_COUNTS", 10)
    rng = random.Random(9)
    texts = [*EDGE_CASE_TEXTS, *(generate_text(rng, 60) for _ in range(9))]
    rows = [(n % 5, text) for n, text in enumerate(texts)]
    docs = create_documents_df(spark, rows)
    term_table, total_tokens = word_probabilities(docs, col("doc_id") > 0)

    tokenized = [(doc_id, [*ascii_lower(text).split(), None]) for doc_id, text in rows]
    token_counts = Counter(
        token for doc_id, tokens in tokenized if doc_id > 0 for token in tokens
    )
    normalizer = token_counts.total() + (len(token_counts) + 1) / 2
    log_probs = {
        token: math.log10((token_counts[token] + 0.5) / normalizer)
        for _, tokens in tokenized
        for token in tokens
    }
    expected = sorted(
        (
            doc_id,
            len(tokens),
            sum(token in token_counts for token in tokens),
            sum(map(log_probs.get, tokens)),
        )
        for doc_id, tokens in tokenized
    )
    assert total_tokens == token_counts.total()
    for common_bytes in (0, 3_000, 10**7):
        actual = collect_sorted_rows(
            terms.sum_terms(docs, "text", ["doc_id"], [term_table], common_bytes)
        )
        assert actual == [pytest.approx(row) for row in expected]
