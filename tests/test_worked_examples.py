"""Query tests on small synthetic datasets with hand-computed expected results."""

import pytest

from kitchenwatch.queries.catalog import QUERIES
from tests.support import make_record, collect_sorted_rows, write_tables

NOT_CRITICAL_FLAG = "Not Critical"


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: collect_sorted_rows(
        QUERIES[query](spark, write_tables(tmp_path, **tables))
    )


def test_visit_is_critical_if_any_finding_is_critical(run):
    records = [
        make_record(1, "2022-01-01", critical_flag=NOT_CRITICAL_FLAG),
        make_record(2, "2022-01-01"),
        make_record(3, "2022-01-11", critical_flag=None),
        make_record(4, "2022-01-01", camis="200"),
        make_record(5, "2022-01-31", camis=" 200", critical_flag=NOT_CRITICAL_FLAG),
        make_record(6, "1900-01-01", camis="200"),
        make_record(7, camis=None),
    ]
    assert run("visit_transitions", inspections=records) == [
        ("Critical", NOT_CRITICAL_FLAG, 2, 20.0),
        ("Unknown", "Critical", 2, None),
    ]


def test_outcome_transitions_order_findings_by_date_then_row_id(run):
    records = [
        make_record(1, "2022-02-01"),
        make_record(2, "2022-01-01"),
        make_record(3, "2022-02-01", critical_flag="Not Applicable"),
        make_record(4, "2022-01-15", critical_flag=None),
        make_record(5, None),
    ]
    assert run("outcome_transitions", inspections=records) == [
        ("Critical", "Critical", 1, 0.5),
        ("Critical", NOT_CRITICAL_FLAG, 1, 0.5),
        ("Unknown", "Critical", 1, 1.0),
    ]


def test_violation_prevalence_denominator_includes_uncited_establishments(run):
    records = [
        make_record(1, "2022-01-01"),
        make_record(2, "2022-02-01", critical_flag=NOT_CRITICAL_FLAG),
        make_record(3, camis="200"),
        make_record(4, camis="200"),
        make_record(5, camis="200", violation_code="10F"),
        make_record(6, camis="300", violation_code="02B"),
        make_record(7, camis="400", violation_code=None),
        make_record(8, camis=None),
    ]
    assert run("widespread_violation_codes", inspections=records) == [
        ("02B", 1, 1, 1, 0, 0.25, 2),
        ("04L", 4, 3, 2, 1, 0.5, 1),
        ("10F", 1, 1, 1, 0, 0.25, 2),
    ]


def test_variants_differ_only_in_num_inspections_for_first_visits(run):
    records = [make_record(n, camis=str(n), violation_code=str(n)) for n in range(3)]
    metrics_by_feature = {
        name: metrics
        for name, *metrics in run("variant_comparison", inspections=records)
    }
    assert metrics_by_feature.pop("num_inspections") == [3, 0, 0, 3, 1.0]
    categorical_features = [
        "boro",
        "cuisine_description",
        "dba",
        "prev_violation_code",
        "prev_critical",
    ]
    assert [metrics_by_feature.pop(name) for name in categorical_features] == [
        [3, 0, 0, 0, None]
    ] * 5
    assert list(metrics_by_feature.values()) == [[3, 0, 0, 0, 0.0]] * 9


def test_grades_are_compared_with_published_score_bands(run):
    grade_scores = [
        ("A", "13.9"),
        ("A", " 0 "),
        ("A", "14"),
        ("A", "-1"),
        ("C", "27"),
        ("a", "2.8e1"),
    ]
    records = [
        make_record(n, grade=grade, score=score)
        for n, (grade, score) in enumerate(grade_scores)
    ]
    records.append(make_record(9, grade=None, score="x"))
    assert run("grade_band_agreement", inspections=records) == [
        ("A", "A", 2, 0.5),
        ("A", "B", 1, 0.25),
        ("A", "none", 1, 0.25),
        ("C", "B", 1, 1.0),
        ("none", "none", 1, 1.0),
        ("other", "C", 1, 1.0),
    ]


def test_borough_map_scale_includes_unmatched_boroughs(run):
    records = [
        make_record(n, boro=boro) for n, boro in enumerate(["0"] * 4 + [" North", None])
    ]
    records.append(make_record(9, boro="South", critical_flag=NOT_CRITICAL_FLAG))
    boroughs = [
        {"boro_name": name, "geometry": None} for name in ("North", "South", "West")
    ]
    assert run("borough_critical_map", inspections=records, boroughs=boroughs) == [
        ("North", None, 1, 0.25),
        ("South", None, 0, 0.0),
        ("West", None, None, None),
    ]


def test_critical_rate_is_grouped_by_year_month_of_year_and_year_month(run):
    records = [
        make_record(1, "2021-03-01"),
        make_record(2, "2022-03-05", critical_flag="Not Applicable"),
        make_record(3, "2022-03-06", critical_flag=None),
        make_record(4, "2022-03-07"),
        make_record(5, "2022-02-30"),
    ]
    assert run("critical_rate_by_period", inspections=records) == [
        ("month", 0, 3, 4, 2, 1, 0.5),
        ("year", 2021, 0, 1, 1, 0, 1.0),
        ("year", 2022, 0, 3, 1, 1, 1 / 3),
        ("year_month", 2021, 3, 1, 1, 0, 1.0),
        ("year_month", 2022, 3, 3, 1, 1, 1 / 3),
    ]
