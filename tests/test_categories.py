"""Tests for categorical encoders and substring search over names."""

import random
from dataclasses import replace
from unittest.mock import patch

import pytest
from pyspark.errors import SparkRuntimeException
from kitchenwatch.models.dataset import encode_and_hold_out
from kitchenwatch.operators import skew
from kitchenwatch.operators.categories import apply_encoders, fit_encoders
from kitchenwatch.operators.substrings import count_substring_matches
from kitchenwatch.plans.variants import DEPLOYED
from kitchenwatch.runtime import create_small_df
from tests.support import (
    get_physical_plan,
    make_record,
    collect_sorted_rows,
    table,
    update,
)


def test_encoders_assign_codes_in_code_point_order(spark, tiny_slices):
    sorted_names = ["", "10", "9", "B", "N/A", "b", "é", chr(0xFF21), "🍜"]
    df = create_small_df(
        spark, [(name,) for name in reversed(sorted_names * 2)], "name string"
    )
    assert collect_sorted_rows(fit_encoders(df, ["name"]), "code", "category") == list(
        enumerate(sorted_names)
    )


def test_unseen_category_raises_error_with_column_and_value(spark):
    train_df, unseen_df = (
        create_small_df(spark, [(name,)], "name string") for name in ("ALPHA", "BETA")
    )
    with pytest.raises(SparkRuntimeException, match="the encoders lack name 'BETA'"):
        apply_encoders(unseen_df, fit_encoders(train_df, ["name"]), ["name"]).collect()


def test_substring_counts_match_brute_force(spark):
    rng = random.Random(5)

    def generate_strings(count: int, max_length: int) -> set[str]:
        return {
            "".join(rng.choices("A%🍜", k=rng.randint(1, max_length)))
            for _ in range(count)
        }

    texts = sorted({"", "A" * 70, *generate_strings(150, 40)})
    terms = {
        "B",
        "A" * 64,
        "A" * 71,
        *generate_strings(150, 9),
        *[text[3:] or "A" for text in texts[::9]],
    }
    result_df = count_substring_matches(
        create_small_df(spark, [(term,) for term in terms], "term string"),
        create_small_df(spark, enumerate(texts), "text_id int, text string"),
    )
    text_ids_by_term = {
        term: [n for n, text in enumerate(texts) if term in text]
        for term in sorted(terms)
    }
    expected = [
        (term, len(ids), min(ids, default=None))
        for term, ids in text_ids_by_term.items()
    ]
    assert collect_sorted_rows(result_df) == expected
    assert "NestedLoop" not in get_physical_plan(result_df)


def test_low_cardinality_column_is_encoded_before_shuffle_join_on_name(
    spark, tiny_slices
):
    names = [f"NAME {number:02d}" for number in range(20)] + ["NAME 20"] * 40
    records_df = table(
        spark, "inspections", [make_record(n, dba=name) for n, name in enumerate(names)]
    )
    variant = replace(DEPLOYED, features=("action", "dba"))
    encoders = fit_encoders(records_df, variant.text_features)
    with (
        patch.object(skew, "BROADCAST_BYTES", 500),
        patch.object(skew, "salted_join", side_effect=skew.salted_join) as join_spy,
    ):
        encoded_df = encode_and_hold_out(records_df, encoders, variant)

    shuffled_dtypes = [dict(call.args[0].dtypes) for call in join_spy.call_args_list]
    assert [dtypes["action"] for dtypes in shuffled_dtypes if "row_id" in dtypes] == [
        "bigint"
    ]
    expected = [(n, 0, min(n, 20), n < 20 or n == 59) for n in range(60)]
    assert (
        collect_sorted_rows(encoded_df, "row_id", "action", "dba", "is_test")
        == expected
    )
