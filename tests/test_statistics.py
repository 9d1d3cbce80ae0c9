"""Check percentiles, distributions, sampling, scaling and sketches against NumPy and exact counts."""

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, when

from kitchenwatch.operators import percentiles, sampling, scaling, sketches
from kitchenwatch.operators.distributions import box_stats, density_curves, histograms
from kitchenwatch.operators.percentiles import PercentileResult, exact_percentiles
from kitchenwatch.operators.trimming import fit_bounds, is_within_bounds
from kitchenwatch.queries.catalog import QUERIES
from kitchenwatch.queries.statements import load_statement
from kitchenwatch.runtime import create_small_df
from tests.support import run_duckdb_query, collect_sorted_rows

QUANTILES = [0, 0.01, 0.5, 0.99, 1]


def create_measures_df(spark, **values_by_measure):
    rows = [
        (measure, value)
        for measure, values in values_by_measure.items()
        for value in values
    ]
    return create_small_df(spark, rows, "measure string, value double")


@pytest.mark.parametrize("limit", [0, percentiles.MAX_COLLECTED_VALUES])
@settings(
    max_examples=6,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    values=st.lists(st.integers(-9, 40).map(lambda n: n / 4), min_size=1, max_size=80)
)
def test_percentiles_are_exact(spark, monkeypatch, tiny_slices, limit, values):
    monkeypatch.setattr(percentiles, "MAX_COLLECTED_VALUES", limit)
    df = create_measures_df(spark, a=[*values, None], b=range(101), c=[None])
    actual = exact_percentiles(df, "abc", QUANTILES)
    assert actual["a"] == PercentileResult(
        len(values), pytest.approx(np.quantile(values, QUANTILES))
    )
    assert actual["b"] == PercentileResult(101, (0, 1, 50, 99, 100))
    assert actual["c"] == PercentileResult(0, (None,) * len(QUANTILES))


def test_outlier_bounds_are_inclusive(spark):
    df = spark.range(701).select("id", (700 - col("id")).alias("mirror"))
    trimmed_df = df.where(is_within_bounds(fit_bounds(df, ["id", "mirror"])))
    assert collect_sorted_rows(trimmed_df, "id") == [
        (row_id,) for row_id in range(7, 694)
    ]


def test_whiskers_end_at_most_extreme_values_within_fences(spark):
    stats_df = box_stats(
        create_measures_df(spark, a=[-50, 1, 2, 3, 4, 5, 6, 12, 13]), ["a", "b"]
    )
    assert collect_sorted_rows(stats_df) == [("a", 9, 2, 4, 6, 1, 12, 2)]


def test_density_integrates_to_one_and_skips_constant_measures(spark):
    df = create_measures_df(
        spark, a=np.random.default_rng(1).normal(size=500).tolist(), b=[3, 3]
    )
    measures, x, density = zip(
        *collect_sorted_rows(density_curves(df, ["a", "b"]), "measure", "x", "density")
    )
    assert measures == ("a",) * 100
    assert np.sum(density) * (x[1] - x[0]) == pytest.approx(1, abs=1e-3)


@pytest.mark.parametrize("values", [[0, 1, 1, 7, 19.5, 40], [3, 3]])
def test_histograms_match_numpy(spark, values):
    counts, edges = np.histogram(values, bins=20)
    bins = collect_sorted_rows(
        histograms(create_measures_df(spark, a=values), ["a"]),
        "bin_low",
        "bin_high",
        "records",
    )
    np.testing.assert_allclose(bins, np.column_stack([edges[:-1], edges[1:], counts]))


def test_samples_and_splits_are_independent_of_partitioning_and_row_order(spark):
    df = spark.range(20_000).withColumn("label", (col("id") < 30).cast("int"))
    shuffled_df = df.repartition(7).sortWithinPartitions(desc("id"))

    def collect_sample(input_df):
        return collect_sorted_rows(
            sampling.sample_per_class(input_df, "id", "label", [0, 1], 1_000)
        )

    sampled_rows = collect_sample(df)
    assert sampled_rows == collect_sample(shuffled_df)
    assert [
        sum(label == target_label for _, label in sampled_rows)
        for target_label in (0, 1)
    ] == [1_000, 30]
    assert np.mean(
        [row_id for row_id, label in sampled_rows if not label]
    ) == pytest.approx(1e4, rel=0.06)

    split_rows = collect_sorted_rows(sampling.random_split(df, "id"), "id", "is_test")
    assert split_rows == collect_sorted_rows(
        sampling.random_split(shuffled_df, "id"), "id", "is_test"
    )
    for decile_flags in np.array(split_rows)[:, 1].reshape(10, -1):
        assert (
            abs(decile_flags.sum() - 0.2 * len(decile_flags))
            <= 2 * len(decile_flags) ** 0.5
        )


def test_random_row_numbers_are_contiguous_and_independent_of_parallelism(
    spark, monkeypatch
):
    df = spark.range(3_000)
    numbered_rows = collect_sorted_rows(
        sampling.add_random_row_number(df, [], ["id"], "place"), "place", "id"
    )
    assert [row_number for row_number, _ in numbered_rows] == list(range(3_000))
    assert abs(np.corrcoef(numbered_rows, rowvar=False)[0, 1]) < 0.1
    monkeypatch.setattr(sampling, "slice_count", lambda spark: 1_000)
    repartitioned_df = sampling.add_random_row_number(
        df.repartition(7), [], ["id"], "place"
    )
    assert collect_sorted_rows(repartitioned_df, "place", "id") == numbered_rows


def test_stratified_folds_are_balanced_within_each_class(spark):
    df = spark.range(5_000).withColumn("label", (col("id") < 15).cast("int"))
    fold_sizes_df = (
        sampling.assign_stratified_folds(df, ["id"], "label", 5)
        .groupBy("label", "fold")
        .count()
    )
    assert (
        collect_sorted_rows(fold_sizes_df, "label", "count")
        == [(0, 997)] * 5 + [(1, 3)] * 5
    )


def test_standard_scale_fits_on_training_rows_only(spark):
    df = create_small_df(
        spark, [(1, 0.1), (3, 0.1), (10, 1.1)], "a int, constant double"
    )
    scaled_df = scaling.standard_scale(df, df.where("a < 10"), df.columns)
    np.testing.assert_allclose(
        collect_sorted_rows(scaled_df), [(-1, 0), (1, 0), (8, 1)]
    )
    assert (
        collect_sorted_rows(scaling.standard_scale(df, df.limit(0), df.columns))
        == [(None, None)] * 3
    )


def test_single_class_has_weight_one(spark):
    df = create_small_df(spark, [(1,), (1,)], "label int")
    weight = scaling.balanced_class_weight(scaling.count_labels(df))
    assert collect_sorted_rows(df.select(weight.alias("weight"))) == [(1,), (1,)]


def test_finds_frequent_values_in_high_cardinality_column(spark):
    id_col = col("id")
    value = when(id_col % 95 == 0, "frequent").when(id_col % 210 == 1, "rare")
    df = spark.range(400_000).select(
        when(id_col < 200_000, value.otherwise(id_col.cast("string"))).alias("value")
    )
    ((_, category, non_null_count, estimate),) = sketches.estimate_frequent_values(
        df, ["value"]
    ).collect()
    assert (category, non_null_count) == ("frequent", 200_000)
    assert estimate == pytest.approx(200_000 / 95, abs=200)


def test_approx_frequent_values_are_within_error_bound(spark, data_dir):
    inspections_pdf = run_duckdb_query(
        data_dir, "SELECT * FROM inspections"
    ).to_pandas()
    estimates_pdf = QUERIES["approx_frequent_values"](spark, data_dir).toPandas()
    assert estimates_pdf.column_name.nunique() == 7
    for column, group in estimates_pdf.groupby("column_name"):
        counts = inspections_pdf[column].value_counts()
        non_null_count = inspections_pdf[column].count()
        assert (group.column_rows == non_null_count).all()
        assert set(counts[counts > 0.01 * non_null_count].index) <= set(group.category)
        assert (counts[group.category] >= 0.005 * non_null_count).all()
        assert (
            abs(counts[group.category].values - group.rows_estimate)
            <= 0.005 * non_null_count
        ).all()


def test_approx_vocabulary_sizes_are_within_error_bound(spark, data_dir):
    records_pdf = run_duckdb_query(
        data_dir, load_statement("stripped_records")
    ).to_pandas()
    records_by_period = {"all": records_pdf} | dict(
        list(records_pdf.groupby(records_pdf.moment.dt.strftime("%Y")))
    )
    estimates = QUERIES["approx_vocabulary_sizes"](spark, data_dir).collect()
    assert {row.period for row in estimates} == records_by_period.keys()
    for column, period, non_null_count, estimate in estimates:
        values = records_by_period[period][column]
        assert non_null_count == values.count()
        assert abs(estimate - values.nunique()) <= max(2, 0.05 * values.nunique())


def test_approx_outlier_bounds_are_within_rank_error(spark, data_dir):
    measures_pdf = run_duckdb_query(
        data_dir, load_statement("measured_records")
    ).to_pandas()
    estimates = QUERIES["approx_outlier_bounds"](spark, data_dir).collect()
    assert len(estimates) == 18
    for measure, percentile, non_null_count, estimate in estimates:
        values = measures_pdf[measure]
        assert non_null_count == values.count()
        assert (values < estimate - 1e-12).sum() <= (
            percentile / 100 + 0.001
        ) * non_null_count + 1
        assert (values <= estimate + 1e-12).sum() >= (
            percentile / 100 - 0.001
        ) * non_null_count - 1


def test_class_sample_is_balanced_and_matches_source_rows(spark, data_dir):
    features_pdf = (
        run_duckdb_query(data_dir, load_statement("exploration_features"))
        .to_pandas()
        .set_index("row_id")
    )
    sample_pdf = QUERIES["class_sample"](spark, data_dir).toPandas().set_index("row_id")
    expected_pdf = features_pdf.loc[sample_pdf.index]
    assert sample_pdf.index.is_unique
    assert expected_pdf.critical_flag.value_counts().to_dict() == {
        "Critical": 1_000,
        "Not Critical": 1_000,
    }
    assert (sample_pdf.label == (expected_pdf.critical_flag == "Critical")).all()
    np.testing.assert_allclose(
        sample_pdf.violation_code_freq, expected_pdf.violation_code_freq
    )
