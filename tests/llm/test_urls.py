"""Tests for the URL filter. All URLs are synthetic."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from kitchenwatch.llm import urls
from kitchenwatch.llm.queries import URL_RULES
from kitchenwatch.runtime import create_small_df
from tests.llm.corpus import with_conflicting_columns, words
from tests.support import collect_sorted_rows


def run_url_filter(spark, input_urls, rules):
    rows = [(n, url, 0) for n, url in enumerate(input_urls)]
    pages_df = create_small_df(spark, rows, "n int, url string, host int")
    return (
        urls.filter_urls(with_conflicting_columns(pages_df), rules)
        .orderBy("n")
        .collect()
    )


def test_longest_matching_rule_applies_to_host_and_subdomains(spark):
    expected = {
        "http://A.Example.COM/en/x?q=/#f": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "http://www.example.com/en/": (
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "x://É.net/fr/a://b.com/\n": ("É.net", "/fr/a://b.com/\n", "net/fr/", "block"),
        "http://a.com?b=/c": ("a.com", "", None),
        "http://a.com:80/": ("a.com:80", "/", None),
        "http://a.org/" + "p" * 300_000: ("a.org", "/" + "p" * 300_000, None),
        "example.com/en/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    results = run_url_filter(spark, [*expected] * 2, URL_RULES)
    for row, expected_fields in zip(results, [*expected.values()] * 2, strict=True):
        assert (row.host, row.path, row.rule, row.verdict)[
            : len(expected_fields)
        ] == expected_fields
        assert row.verdict in {"allow", "block"}


def test_unmatched_urls_are_classified_by_similarity_to_rule_matches(spark):
    rng = random.Random(1)

    def make_url(domain: str, is_spam: bool) -> str:
        parts = (
            words(rng, 3, ["win", "-xx", "bet", "777"]) if is_spam else words(rng, 3)
        )
        return "https://{}.{}/{}/{}".format(parts[0], domain, *parts[1:])

    matched_urls = [
        make_url(("fine.test", "spam.test")[n % 2], n % 2) for n in range(600)
    ]
    unmatched_urls = [make_url("other.test", n % 2) for n in range(100)]
    rules = [urls.Rule("allow", "fine.test"), urls.Rule("block", "spam.test")]
    results = run_url_filter(spark, unmatched_urls + matched_urls, rules)[:100]
    assert [row.verdict for row in results] == ["allow", "block"] * 50
    assert {row.rule for row in results} == {None}


def test_allows_all_urls_without_training_data(spark):
    assert [
        row.verdict for row in run_url_filter(spark, ["http://a.test/", None], [])
    ] == ["allow"] * 2
    assert run_url_filter(spark, [], URL_RULES) == []


def witten_bell_score(training_urls: list[str], url: str, order: int) -> float:
    def get_transitions(text):
        padded = "^" * order + text + "^"
        return [
            (padded[n : n + order], padded[n + order]) for n in range(len(text) + 1)
        ]

    transitions = [pair for text in training_urls for pair in get_transitions(text)]
    log_likelihood = 0.0
    for context, symbol in get_transitions(url):
        probability = 1 / 256
        for length in range(order + 1):
            counts = Counter(
                s for c, s in transitions if c.endswith(context[order - length :])
            )
            if counts:
                probability = (counts[symbol] + len(counts) * probability) / (
                    counts.total() + len(counts)
                )
        log_likelihood += math.log(probability)
    return log_likelihood / (len(url) + 1)


def test_log_ratios_match_brute_force_and_pruned_probabilities_sum_to_one(spark):
    accepted = ["abab", "abc", "abc", ""]
    rejected = ["cabba", "ccc"]
    rows = [(url, url in rejected) for url in accepted + rejected]
    train_df = create_small_df(spark, rows, "url string, rejected boolean")
    model_pair = urls.fit_markov_pair(train_df, 3, urls.MODEL_BYTES)
    test_df = create_small_df(
        spark, [(url,) for url in ("", "abc", "cab", "zzab")], "url string"
    )
    for url, ratio in collect_sorted_rows(
        test_df.withColumn("ratio", model_pair.log_ratio("url"))
    ):
        assert ratio == pytest.approx(
            witten_bell_score(rejected, url, 3) - witten_bell_score(accepted, url, 3)
        )

    pruned = urls.fit_markov_pair(train_df, 3, 1_500)
    assert 0 < sum(len(order.grams) for order in pruned.orders) <= 15
    next_byte_grams = np.arange(256) << 24 | int.from_bytes(b"cab", "little")
    np.testing.assert_allclose(pruned.probabilities(next_byte_grams).sum(axis=0), 1)


@pytest.mark.parametrize("model_bytes", [0, 1_500])
def test_log_ratio_includes_contexts_beyond_memory_limit(spark, model_bytes):
    accepted = ["abab", "abc", "abc", ""]
    rejected = ["cabba", "ccc"]
    rows = [(url, url in rejected) for url in accepted + rejected]
    train_df = create_small_df(spark, rows, "url string, rejected boolean")
    model_pair = urls.fit_markov_pair(train_df, 3, model_bytes)
    input_urls = ["", None, "abc", "abc", "cab", "cabba", "zzab"]
    test_df = create_small_df(spark, enumerate(input_urls), "n int, url string")
    scored_rows = (
        urls.with_log_ratio(test_df, model_pair, "url", "ratio").orderBy("n").collect()
    )
    assert [row.url for row in scored_rows] == input_urls
    for _, url, ratio in scored_rows:
        expected = witten_bell_score(rejected, url or "", 3) - witten_bell_score(
            accepted, url or "", 3
        )
        assert ratio == pytest.approx(expected)
