"""Tests for k-nearest-neighbour search against brute force, and for SMOTE oversampling built on it."""

import numpy as np
import pandas as pd
import pytest

from kitchenwatch.operators import cells, neighbours
from kitchenwatch.operators.neighbours import nearest_neighbours
from kitchenwatch.operators.oversampling import minority_neighbours, oversample
from tests.support import get_physical_plan, collect_sorted_rows

FEATURES = ["code", "count", "rate"]


def make_clustered_points(size: int) -> pd.DataFrame:
    """Generate points with very large codes. A third are identical, and another third share a code."""
    rng, third = np.random.default_rng(3), size // 3
    points = pd.DataFrame(
        {
            "row_id": rng.permutation(size) * 3 - 40,
            "label": (rng.random(size) < 0.7).astype("int32"),
            "code": 10**11 + rng.integers(0, 300, size),
            "count": rng.integers(-3, 30, size),
            "rate": rng.random(size),
        }
    )
    points.loc[: 2 * third, "code"] = 10**11 + 150
    points.loc[:third, ["count", "rate"]] = [10, 0.5]
    return points


def brute_force_distances(points: pd.DataFrame) -> pd.DataFrame:
    values = points[FEATURES].to_numpy(float)
    distances = np.linalg.norm(values[:, None] - values[None], axis=2)
    np.fill_diagonal(distances, np.inf)
    return pd.DataFrame(distances, points.row_id, points.row_id)


def assert_exact_neighbours(spark, **limits):
    points = make_clustered_points(1_200)
    df = spark.createDataFrame(points)
    distances = brute_force_distances(points)
    actual = nearest_neighbours(df, "row_id", FEATURES, 5, **limits).toPandas()

    assert not actual.duplicated(["row_id", "neighbour_id"]).any()
    pairs = zip(actual.row_id, actual.neighbour_id)
    np.testing.assert_allclose(actual.distance, [distances.at[pair] for pair in pairs])
    distances_by_rank = actual.pivot(
        index="row_id", columns="nearness", values="distance"
    ).loc[points.row_id]
    np.testing.assert_allclose(distances_by_rank, np.sort(distances, axis=1)[:, :5])


@pytest.mark.parametrize("cell_points", [4, 100, 10_000])
def test_neighbours_are_exact_for_any_cell_size(spark, cell_points):
    assert_exact_neighbours(spark, cell_points=cell_points)


def test_k_smallest_indices_match_stable_argsort():
    distances = np.random.default_rng(5).choice(
        [0.0, 1e-300, 2.5, 1e22, np.inf], (500, 8)
    )
    expected = np.argsort(distances, axis=1, kind="stable")[:, :5]
    np.testing.assert_array_equal(cells._k_smallest_indices(distances, 5), expected)


def test_group_sizes_stay_bounded_when_cells_are_split_recursively(
    spark, monkeypatch, tmp_path
):
    original_search = neighbours._search_abroad

    def search_and_record_sizes(query_points, cell_members, k):
        (tmp_path / f"{len(query_points)}-{len(cell_members)}").touch()
        return original_search(query_points, cell_members, k)

    monkeypatch.setattr(neighbours, "_search_abroad", search_and_record_sizes)
    assert_exact_neighbours(spark, cell_points=24, max_split=4, max_visitors=8)
    sizes = np.array(
        [marker_file.name.split("-") for marker_file in tmp_path.iterdir()], int
    )
    # Rows are hash-partitioned, so a group may exceed its limit by a few standard deviations.
    limits = np.array([8, 24])
    assert (sizes.max(axis=0) <= limits + 4 * np.sqrt(limits)).all()


@pytest.mark.parametrize("size", [0, 1, 3])
def test_minority_class_smaller_than_k_returns_all_pairs(spark, size):
    points = make_clustered_points(10).assign(label=[1] * size + [0] * (10 - size))
    neighbours_df = minority_neighbours(spark.createDataFrame(points), FEATURES)
    minority_ids = points.row_id[:size]
    expected = sorted((a, b) for a in minority_ids for b in minority_ids if a != b)
    assert collect_sorted_rows(neighbours_df, "row_id", "neighbour_id") == expected


def test_synthetic_rows_interpolate_between_minority_class_neighbours(spark):
    points = make_clustered_points(600)
    df = spark.createDataFrame(points)
    balanced_df = oversample(df, FEATURES)
    assert collect_sorted_rows(
        balanced_df.where("draw = 0"), *df.columns
    ) == collect_sorted_rows(df)
    assert collect_sorted_rows(balanced_df) == collect_sorted_rows(
        oversample(df.repartition(5), FEATURES)
    )

    rows = balanced_df.toPandas()
    assert rows.label.value_counts().to_dict() == dict.fromkeys(
        [0, 1], points.label.sum()
    )
    synthetic = rows[rows.draw > 0]
    minority = points[points.label == 0]
    assert (
        synthetic.groupby("row_id").draw.max() == synthetic.groupby("row_id").size()
    ).all()
    assert synthetic.gap.between(0, 1, inclusive="left").all()

    distances = brute_force_distances(minority)
    values = minority.set_index("row_id")[FEATURES]
    for row in synthetic.to_dict("records"):
        base_id = row["row_id"]
        neighbour_id = row["neighbour_id"]
        assert distances.at[base_id, neighbour_id] <= np.sort(distances[base_id])[4]
        expected = values.loc[base_id] + row["gap"] * (
            values.loc[neighbour_id] - values.loc[base_id]
        )
        assert row["rate"] == pytest.approx(expected["rate"])
        assert (row["code"], row["count"]) == (
            int(expected["code"]),
            int(expected["count"]),
        )


def test_points_are_stored_as_scalar_columns(spark):
    neighbours_df = nearest_neighbours(
        spark.createDataFrame(make_clustered_points(60)), "row_id", FEATURES, 5
    )
    assert (
        "array<double>"
        not in dict(spark.read.parquet(*neighbours_df.inputFiles()).dtypes).values()
    )


def test_samples_join_neighbours_without_materialization_or_extra_shuffle(
    spark, plain_shuffles
):
    plan = get_physical_plan(
        oversample(spark.createDataFrame(make_clustered_points(60)), FEATURES)
    )
    assert "FlatMapCoGroupsInArrow" in plan
    # One shuffle each for query points, cell members, search results, samples and base rows,
    # plus one for each side of the neighbour join.
    assert plan.count("Exchange") == 7


@pytest.mark.parametrize(
    ("sizes", "quotas", "expected"),
    [
        ((4, 4), None, (4, 4)),
        ((1, 6), None, (1, 6)),
        ((9, 2), None, (9, 9)),
        ((12, 5), {0: 10, 1: 20}, (20, 40)),
    ],
)
def test_classes_with_at_least_two_rows_reach_target_counts(
    spark, sizes, quotas, expected
):
    points = make_clustered_points(sum(sizes)).assign(label=np.repeat([0, 1], sizes))
    counts_df = (
        oversample(spark.createDataFrame(points), FEATURES, quotas)
        .groupBy("label")
        .count()
    )
    assert collect_sorted_rows(counts_df) == list(enumerate(expected))
