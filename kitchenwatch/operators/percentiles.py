"""Exact percentiles for any number of distinct values.

Spark's ``percentile`` gathers every distinct value in one task. Here the values are counted first.
A small table of counts is collected directly. A large one is ranked in parallel, and only the
values at the required ranks are collected.
"""

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Hashable, Iterable, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from kitchenwatch.operators.ordering import Ordering
from kitchenwatch.runtime import stage

MAX_COLLECTED_VALUES = 100_000

# A run of equal values in the sorted order of a measure: (measure, rank of its first row, value).
_Run = tuple[Hashable, int, float]


@dataclass(frozen=True)
class PercentileResult:
    """A measure's non-null count and its percentiles, which are None if it has no values."""

    count: int
    values: tuple[float | None, ...]


@dataclass(frozen=True)
class Place:
    """A percentile's position in sorted values: its bounding ranks and interpolation weight."""

    below: int
    above: int
    way: Fraction

    @classmethod
    def of(cls, quantile: float, size: int) -> "Place":
        # Use Fraction because in floating point 0.01 * 700 would be slightly above rank 7.
        position = Fraction(str(quantile)) * (size - 1)
        return cls(math.floor(position), math.ceil(position), position % 1)

    def between(self, low: float, high: float) -> float:
        """Interpolate linearly between the values at the two ranks."""
        return float(Fraction(low) + self.way * (Fraction(high) - Fraction(low)))


def unpivot_measures(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot numeric columns into rows of ``(measure, value)``."""
    doubles_df = df.select(*[col(name).cast("double") for name in columns])
    return doubles_df.unpivot([], list(columns), "measure", "value")


def exact_percentiles(
    values: DataFrame,
    measures: Iterable[Hashable],
    quantiles: Sequence[float],
    frequency_col: str | None = None,
) -> dict[Hashable, PercentileResult]:
    """Compute percentiles of the given measures from rows of ``(measure, value)``, ignoring nulls.

    Quantile q of n sorted values lies at position q * (n - 1), interpolated linearly. If the values
    are pre-aggregated, ``frequency_col`` names the column with their counts.
    """
    measures = list(measures)
    counts_df = (
        values.where(col("measure").isin(measures) & col("value").isNotNull())
        .groupBy("measure", "value")
        .agg(F.sum(frequency_col or lit(1)).alias("count"))
    )
    head = counts_df.limit(MAX_COLLECTED_VALUES + 1).toArrow()
    if head.num_rows <= MAX_COLLECTED_VALUES:
        sizes, runs = _collect_all_runs(
            zip(*head.sort_by("value").to_pydict().values())
        )
    else:
        sizes, runs = _collect_percentile_runs(stage(counts_df), quantiles)
    return {
        measure: (
            _interpolate(
                [run for run in runs if run[0] == measure], sizes[measure], quantiles
            )
            if measure in sizes
            else PercentileResult(0, (None,) * len(quantiles))
        )
        for measure in measures
    }


def _collect_all_runs(
    counts: Iterable[tuple],
) -> tuple[dict[Hashable, int], list[_Run]]:
    sizes, runs = defaultdict(int), []
    for measure, value, count in counts:
        runs.append((measure, sizes[measure], value))
        sizes[measure] += count
    return sizes, runs


def _collect_percentile_runs(
    counts_df: DataFrame, quantiles: Sequence[float]
) -> tuple[dict[Hashable, int], list[_Run]]:
    sizes = dict(counts_df.groupBy("measure").sum("count").collect())
    ranked_df = Ordering.of(counts_df, ["measure"], ["value"]).look_back(
        counts_df, sums={"first_rank": col("count")}
    )
    rank_filter = lit(False)
    for measure, size in sizes.items():
        for position in (Place.of(q, size) for q in quantiles):
            rank_filter |= (
                (col("measure") == measure)
                & (col("first_rank") <= position.above)
                & (col("first_rank") + col("count") > position.below)
            )
    return sizes, sorted(
        ranked_df.where(rank_filter).select("measure", "first_rank", "value").collect()
    )


def _interpolate(
    runs: Sequence[_Run], size: int, quantiles: Sequence[float]
) -> PercentileResult:
    _, first_ranks, values = zip(*runs)

    def interpolate_at(position: Place) -> float:
        ranks = (position.below, position.above)
        return position.between(
            *[values[bisect_right(first_ranks, rank) - 1] for rank in ranks]
        )

    return PercentileResult(
        size, tuple(interpolate_at(Place.of(q, size)) for q in quantiles)
    )
