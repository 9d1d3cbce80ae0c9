"""Tests for data mixing: quota allocation, the min-cost flow solver and document sampling."""

import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql.functions import array, col, lit

from kitchenwatch.llm import quotas
from kitchenwatch.llm.mixing import SourcePool
from tests.llm.corpus import create_documents_df


def test_budget_above_source_limit_is_redistributed_by_weight():
    weights = {"a": 5, "b": 2, None: 1, "gone": 9}
    limits = {"a": 10, "b": 55, None: 99, "c": 7}
    assert quotas.allocate_budget(100, weights, limits) == {
        "a": 10,
        "b": 55,
        None: 35,
        "c": 0,
    }
    assert quotas.allocate_budget(8, weights, limits) == {
        "a": 5,
        "b": 2,
        None: 1,
        "c": 0,
    }


@pytest.mark.parametrize("seed", range(25))
def test_min_cost_max_flow_matches_brute_force(monkeypatch, seed):
    monkeypatch.setattr(quotas, "STEPS_PER_EPOCH", 1)
    rng = random.Random(seed)
    patterns = rng.sample([("a",), ("b",), ("a", "b"), ("b", "c"), ("a", "c")], 3)
    sizes = {pattern: rng.randint(1, 2) for pattern in patterns}
    targets = {source: rng.randint(0, 4) for source in "abc"}
    arcs = [(pattern, source) for pattern in patterns for source in pattern]

    def score_flow(amounts):
        """Return the total flow in words and the negated cost, where a word's n-th use costs n."""
        used, filled = Counter(), Counter()
        for (pattern, source), amount in zip(arcs, amounts):
            used[pattern] += amount
            filled[source] += amount
        if any(used[p] > 2 * sizes[p] for p in used) or any(
            filled[s] > targets[s] for s in filled
        ):
            return -1, 0
        return used.total(), -sum(
            n // sizes[p] + 1 for p in used for n in range(round(used[p]))
        )

    flows = quotas.solve_word_flow(sizes, targets, max_epochs=2)
    best_score = max(
        map(score_flow, product(*(range(targets[source] + 1) for _, source in arcs)))
    )
    assert (
        score_flow([flows[pattern].get(source, 0) for pattern, source in arcs])
        == best_score
    )


def test_overlapping_sources_meet_their_quotas_with_even_repetition(spark):
    rng = random.Random(7)
    patterns = [
        ["web"],
        ["web"],
        ["news", "web"],
        ["web", "news", "web"],
        ["news"],
        [None],
        None,
    ]
    rows = [(n, "", patterns[n % 7], rng.randint(1, 20)) for n in range(2_100)]
    rows += [(None, "", ["web"], 5)] * 3 + [
        (1, None, ["news"], None),
        (2, "", ["news"], 0),
    ]
    docs = create_documents_df(spark, rows, ", sources array<string>, words int")
    targets = {"web": 3_000, "news": 14_000, None: 10**6, "absent": 50}

    def mix(df, **options):
        pool = SourcePool.of(df, col("sources"), col("words"), **options)
        return sorted(pool.mix(targets, max_epochs=2).collect(), key=repr)

    mixed, words_by_source = mix(docs), Counter()
    assert len(mixed) == len(rows)
    assert list(mixed[0].asDict()) == [*docs.columns, "uses"]
    for row in mixed:
        assert [use.epoch for use in row.uses] == list(range(len(row.uses)))
        for use in row.uses:
            assert use.source in row.sources
            words_by_source[use.source] += row.words
    assert words_by_source["web"] == pytest.approx(3_000, abs=20)
    assert words_by_source["news"] == pytest.approx(14_000, abs=20)
    use_counts = {
        name: {len(row.uses) for row in mixed if row.words and row.sources == sources}
        for name, sources in zip("abcdefg", patterns)
    }
    assert list(use_counts.values()) == [
        {0, 1},
        {0, 1},
        {1, 2},
        {1, 2},
        {1, 2},
        {2},
        {0},
    ]
    assert mix(docs.repartition(3)) == mixed != mix(docs, seed=1)


def test_source_pool_handles_empty_input_and_rejects_too_many_patterns(spark):
    docs = create_documents_df(spark, [(1, "a"), (2, "b")])
    assert (
        SourcePool.of(docs.limit(0), array("text"), lit(1)).mix({"a": 5}, 2).isEmpty()
    )
    with pytest.raises(ValueError, match="sets of sources"):
        SourcePool.of(docs, array("text"), lit(1), max_patterns=1)
