"""Tests for cleaning and history features on a hand-computed nine-record example and degenerate tables."""

import re

import numpy as np
import pytest
from kitchenwatch.operators import skew
from kitchenwatch.operators.trimming import fit_bounds
from kitchenwatch.plans.cleaning import fit_cleaner
from kitchenwatch.plans.features import (
    build_features,
    build_joined_variants,
    build_untrimmed_features,
)
from kitchenwatch.plans.history import CODE_RARITY_INPUTS, HistoryBuilder
from kitchenwatch.plans.scores import impute_scores
from kitchenwatch.plans.variants import DEPLOYED, EXPLORATION
from kitchenwatch.queries.catalog import QUERIES
from kitchenwatch.sources.tables import load
from tests.support import (
    get_physical_plan,
    make_record,
    collect_sorted_rows,
    table,
    write_tables,
)

SECOND_ESTABLISHMENT = {"camis": "200", "boro": "South"}
GAMMA_CAFE = {"camis": "400", "dba": "Gamma Cafe", "violation_code": "02G"}
NO_VIOLATION = {"violation_code": None, "critical_flag": "Not Applicable"}
NOT_INSPECTED = {"action": None, "score": None, "grade": None, **NO_VIOLATION}
NON_CRITICAL_VIOLATION = {"violation_code": "10F", "critical_flag": "Not Critical"}
SAMPLE_RECORDS = [
    make_record(1),
    make_record(2, **NON_CRITICAL_VIOLATION),
    make_record(
        3, "2022-06-01", action="Establishment re-opened.", score="27", grade="B"
    ),
    make_record(4, "2023-03-05", score=None, grade="C"),
    make_record(
        5,
        "2022-02-01",
        dba="ALPHA\t",
        action="All well.",
        score="2",
        **SECOND_ESTABLISHMENT,
        **NO_VIOLATION,
    ),
    make_record(
        6, "2022-09-01", score="20", **SECOND_ESTABLISHMENT, **NON_CRITICAL_VIOLATION
    ),
    make_record(7, "1900-01-01", camis="300", dba="BETA", **NOT_INSPECTED),
    make_record(8, "2023-05-01", score="x", grade="Z", **GAMMA_CAFE),
    make_record(9, "2023-07-01", score="41", grade="C", **GAMMA_CAFE),
]


@pytest.fixture(scope="module")
def nine(spark):
    return table(spark, "inspections", SAMPLE_RECORDS)


def collect_column(df, name):
    return [value for _, value in collect_sorted_rows(df, "row_id", name)]


def test_deployed_features_match_hand_computed_values(nine):
    actual = (
        build_untrimmed_features(nine, DEPLOYED).table.toPandas().sort_values("row_id")
    )
    expected = {
        "score": [12, 12, 27, 34, 2, 20, 16, 16, 41],
        "num_inspections": [-1, 0, 1, 2, -1, 0, -1, -1, 0],
        "violation_percentage": [0, 0, 2, 1, 0, 0, 0, 0, 0],
        "num_critical": [0, 1, 1, 2, 0, 0, 0, 0, 1],
        "critical_to_non_critical_ratio": [0, 1, 0.5, 1, 0, 0, 0, 0, 1],
        "violation_code_freq": [
            0.367879,
            0,
            0.238843,
            0.1947,
            0.303265,
            0.367879,
            0,
            0,
            0.367879,
        ],
        "violation_code_freq_by_camis": [0, 0, 0.5, 2 / 3, 0, 0, 0, 0, 1],
        "prev_violation_code": "Unknown 04L 10F 04L Unknown 04L Unknown Unknown 02G".split(),
    }
    for name, values in expected.items():
        assert actual[name].tolist() == pytest.approx(values, abs=1e-6), name
    assert not np.signbit(actual.violation_percentage).any()


def test_exploration_variant_counts_closures_as_violations_without_offset(nine):
    history = HistoryBuilder(nine)
    rates = collect_column(
        history.with_track_record(history.records, EXPLORATION), "violation_percentage"
    )
    assert rates == [0, 1, 1, 1, 0, 0, 0, 0, 1]


def test_fallback_median_includes_scores_imputed_from_grades(spark):
    score_grade_pairs = [
        ("2", "A"),
        ("4", "A"),
        ("90", "A"),
        *[(None, grade) for grade in "CCBa"],
    ]
    rows = [
        make_record(n, score=score, grade=grade)
        for n, (score, grade) in enumerate(score_grade_pairs)
    ]
    imputed = collect_sorted_rows(impute_scores(table(spark, "inspections", rows)))
    assert [row[1:] for row in imputed[3:]] == [(90, "band")] * 2 + [
        (90, "fallback")
    ] * 2


def test_score_is_imputed_from_raw_grade(spark):
    score_grade_pairs = [
        ("2", "A"),
        ("50", "A"),
        ("90", "A"),
        (None, None),
        (None, "A"),
    ]
    rows = [
        make_record(n, score=score, grade=grade)
        for n, (score, grade) in enumerate(score_grade_pairs)
    ]
    raw_df = table(spark, "inspections", rows)
    cleaned = collect_sorted_rows(
        fit_cleaner(raw_df).clean(raw_df), "row_id", "score", "grade"
    )
    assert cleaned[3:] == [(3, 50, "A"), (4, 2, "A")]


def test_building_column_subset_skips_unneeded_steps(spark, data_dir):
    names_df = build_untrimmed_features(
        load(spark, data_dir, "inspections"), DEPLOYED, ["dba"]
    ).table
    assert not any(
        name in get_physical_plan(names_df)
        for name in ("violation_code", "cuisine", "boro")
    )


def test_cleaning_codegen_stays_below_jit_limit_with_hundreds_of_slices(
    spark, tmp_path, tiny_slices, plain_shuffles, monkeypatch, capsys
):
    monkeypatch.setattr(skew, "task_count", lambda spark: 200)
    rows = [
        make_record(n, camis=str(n), violation_code=str(n % 3)) for n in range(3_000)
    ]
    raw_df = load(spark, write_tables(tmp_path, inspections=rows), "inspections")
    for variant in (DEPLOYED, EXPLORATION):
        build_untrimmed_features(raw_df, variant).table.explain("codegen")
    method_bytes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    # The JVM interprets methods above this bytecode size instead of JIT-compiling them.
    assert max(map(int, method_bytes)) < 8_000


def test_feature_build_scans_raw_records_four_times(spark, tmp_path):
    rows = [
        make_record(n, camis=str(n % 500), violation_code=str(n % 100))
        for n in range(3_000)
    ]
    raw_df = load(spark, write_tables(tmp_path, inspections=rows), "inspections")
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    build_features(
        raw_df.mapInArrow(count_rows, raw_df.schema), DEPLOYED
    ).table.collect()
    assert rows_scanned.value == 4 * len(rows)


def test_mode_imputation_breaks_ties_by_smallest_raw_value(spark):
    names = ["b", "b", " Z", " Z", " nan", "nan", None]
    rows = [make_record(n, dba=dba, boro=None) for n, dba in enumerate(names)]
    raw_df = table(spark, "inspections", rows)
    cleaned_df = fit_cleaner(raw_df).clean(raw_df)
    assert collect_column(cleaned_df, "dba") == ["b", "b", "Z", "Z", "nan", "N/A", "Z"]
    assert set(collect_column(cleaned_df, "boro")) == {"N/A"}


@pytest.mark.parametrize(
    "totals", [[1], [2], [1, 1, 1], [101], [300, 300, 7, 2, 1], [700, 1]]
)
def test_rarity_bounds_from_counts_match_sort_based_bounds(spark, totals):
    codes = np.repeat(range(len(totals)), totals)
    rows = [make_record(n, violation_code=str(code)) for n, code in enumerate(codes)]
    history = HistoryBuilder(table(spark, "inspections", rows), CODE_RARITY_INPUTS)
    expected_bounds = fit_bounds(
        history.with_code_rarity(history.records), ["violation_code_freq"]
    )
    assert [history.code_rarity_bounds()] == expected_bounds


@pytest.mark.parametrize("rows", [[], [{"row_id": 1}], [make_record(1, score=None)]])
def test_feature_table_is_empty_without_usable_records(spark, rows):
    assert build_features(
        table(spark, "inspections", rows), EXPLORATION
    ).table.isEmpty()


def test_history_prunes_unused_columns(spark, data_dir):
    plan = get_physical_plan(QUERIES["code_rarity"](spark, data_dir))
    assert "violation_code" in plan
    assert not any(
        name in plan for name in ("dba", "score", "violation_description", "Python")
    )


def test_joined_variants_match_separate_builds(spark, tiny_slices):
    rng = np.random.default_rng(4)
    records = [
        make_record(
            row_id,
            f"2022-0{rng.integers(1, 10)}-01",
            camis=str(max(0, rng.integers(-20, 20))),
            dba=str(rng.choice(["ALPHA", " nan"])),
            action=str(
                rng.choice(["Violations were cited.", "Establishment closed.", "None."])
            ),
            violation_code=str(rng.choice(["02G", "10F"], p=[0.8, 0.2])),
            critical_flag=str(rng.choice(["Critical", "Not Critical"])),
            score=str(rng.integers(0, 99)),
        )
        for row_id in range(400)
    ]
    raw_df = table(spark, "inspections", records)
    variants = {"one": DEPLOYED, "other": EXPLORATION}
    joined_df = build_joined_variants(raw_df, variants)
    assert "Exchange" not in get_physical_plan(joined_df)
    for alias, variant in variants.items():
        expected = collect_sorted_rows(
            build_features(raw_df, variant).table, "row_id", *variant.features
        )
        assert (
            collect_sorted_rows(
                joined_df.where(f"{alias} IS NOT NULL"), "row_id", f"{alias}.*"
            )
            == expected
        )
