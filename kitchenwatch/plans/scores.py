"""Impute missing scores based on each record's grade."""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, when

from kitchenwatch.functions.parsing import parse_number
from kitchenwatch.operators.percentiles import PercentileResult, exact_percentiles
from kitchenwatch.runtime import (
    run_concurrently,
    releases_stages,
    create_small_df,
    stage,
)
from kitchenwatch.schema import PENDING_GRADES

Bands = Mapping[str, tuple[float, float]]

# Half-open score range [low, high) for each grade, as used for imputation and as published to
# users. The two scales assign different grades to a score of 27.
IMPUTATION_BANDS: Bands = {"A": (0, 14), "B": (14, 27), "C": (27, math.inf)}
PUBLISHED_BANDS: Bands = {"A": (0, 14), "B": (14, 28), "C": (28, math.inf)}

ALL_SCORES = "all"


def parsed_score() -> Column:
    return parse_number(col("score"))


def score_to_grade(score: Column, bands: Bands) -> Column:
    """Return the grade whose band contains the score, or null if no band matches."""
    return coalesce(
        *[
            when((score >= low) & (score < high), grade)
            for grade, (low, high) in bands.items()
        ]
    )


@dataclass(frozen=True)
class ScoreFillValues:
    """Per-band, overall and fallback medians used to impute missing scores."""

    medians: Mapping[str, float | None]
    fallback: float | None
    fitted_rows: int

    def _sources(self) -> dict[str, Column]:
        grade = col("grade")
        band_medians = [
            when(grade == band, self.medians[band]) for band in IMPUTATION_BANDS
        ]
        is_ungraded = grade.isNull() | grade.isin(*PENDING_GRADES)
        return {
            "given": parsed_score(),
            "band": coalesce(*band_medians),
            "overall": when(is_ungraded, self.medians[ALL_SCORES]),
            "fallback": lit(self.fallback),
        }

    def score(self) -> Column:
        """Return a raw record's numeric score, taken from the first non-null source."""
        return coalesce(*self._sources().values())

    def origin(self) -> Column:
        """Return the name of the source used by `score`."""
        return coalesce(
            *[
                when(value.isNotNull(), origin)
                for origin, value in self._sources().items()
            ]
        )


def count_scores(records: DataFrame) -> DataFrame:
    """Count records by raw ``grade`` and ``score``. The fill values depend only on these counts."""
    return records.groupBy("grade", "score").count()


def compute_median(counts_df: DataFrame, score: Column) -> PercentileResult:
    """Compute the weighted median of a ``score`` expression over the output of `count_scores`."""
    scores_df = counts_df.select(
        lit(ALL_SCORES).alias("measure"), score.alias("value"), "count"
    )
    return exact_percentiles(scores_df, [ALL_SCORES], [0.5], "count")[ALL_SCORES]


def _compute_medians_by_band(counts_df: DataFrame) -> dict[str, PercentileResult]:
    bands = explode(
        array(lit(ALL_SCORES), score_to_grade(col("value"), IMPUTATION_BANDS))
    )
    scores_df = counts_df.select(parsed_score().alias("value"), "count").withColumn(
        "measure", bands
    )
    return exact_percentiles(scores_df, [ALL_SCORES, *IMPUTATION_BANDS], [0.5], "count")


def compute_band_medians(records: DataFrame) -> DataFrame:
    """Compute the count and median of the observed scores, overall and per band."""
    medians = _compute_medians_by_band(count_scores(records))
    rows = [(band, result.count, *result.values) for band, result in medians.items()]
    return create_small_df(
        records.sparkSession, rows, "band string, scored_rows bigint, median double"
    )


@releases_stages
def fit_score_fills(records: DataFrame) -> ScoreFillValues:
    """Fit the score fill values in a single pass over the records.

    The fallback is the median score after grade-based imputation.
    """
    counts_df = stage(count_scores(records))
    band_medians, (row_count,) = run_concurrently(
        records.sparkSession,
        lambda: _compute_medians_by_band(counts_df),
        counts_df.agg(F.sum("count")).first,
    )
    grade_fills = ScoreFillValues(
        {band: result.values[0] for band, result in band_medians.items()}, None, 0
    )
    (fallback,) = compute_median(counts_df, grade_fills.score()).values
    return ScoreFillValues(grade_fills.medians, fallback, row_count or 0)


def impute_scores(records: DataFrame) -> DataFrame:
    """Return each record's numeric score, imputed if missing, along with its source."""
    fills = fit_score_fills(records)
    return records.select(
        "row_id", fills.score().alias("score"), fills.origin().alias("origin")
    )
