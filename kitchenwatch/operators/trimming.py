"""Outlier trimming that keeps each measure between its 1st and 99th percentiles."""

import operator
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, inline, lit, struct

from kitchenwatch.operators.percentiles import unpivot_measures, exact_percentiles
from kitchenwatch.runtime import create_small_df

TRIM_QUANTILES = (0.01, 0.99)


class Bounds(NamedTuple):
    """Inclusive trim bounds for a measure. Both are None if the measure has no values."""

    measure: str
    low: float | None
    high: float | None

    def holds(self) -> Column:
        """Return whether the row's value is within the bounds. Nulls evaluate to false."""
        return col(self.measure).between(self.low, self.high).eqNullSafe(True)

    def columns(self) -> list[Column]:
        """Return the bounds as the literal columns ``low`` and ``high``."""
        return [
            lit(self.low).cast("double").alias("low"),
            lit(self.high).cast("double").alias("high"),
        ]


def fit_bounds(
    df: DataFrame,
    measures: Sequence[str],
    quantiles: tuple[float, float] = TRIM_QUANTILES,
) -> list[Bounds]:
    """Compute exact quantile bounds for all measures in one pass, each over all rows."""
    percentiles = exact_percentiles(unpivot_measures(df, measures), measures, quantiles)
    return [Bounds(measure, *percentiles[measure].values) for measure in measures]


def is_within_bounds(bounds: Sequence[Bounds]) -> Column:
    """Return whether a row is within the bounds of every measure."""
    return reduce(operator.and_, (bound.holds() for bound in bounds), lit(True))


def trim_to_bounds(df: DataFrame, bounds: Bounds) -> DataFrame:
    """Filter to rows within one measure's bounds, adding the bounds as ``low`` and ``high``."""
    return df.where(bounds.holds()).select("*", *bounds.columns())


def create_bounds_df(spark: SparkSession, bounds: Sequence[Bounds]) -> DataFrame:
    return create_small_df(spark, bounds, "measure string, low double, high double")


def count_out_of_bounds(df: DataFrame, bounds: Sequence[Bounds]) -> DataFrame:
    """Return each measure's bounds with the number of rows strictly below and above them."""
    summaries = [
        struct(
            lit(bound.measure).alias("measure"),
            *bound.columns(),
            count_if(col(bound.measure) < bound.low).alias("rows_below"),
            count_if(col(bound.measure) > bound.high).alias("rows_above"),
        )
        for bound in bounds
    ]
    return df.agg(inline(array(*summaries)))
