"""Summary statistics for box plots, violin plots and histograms.

Each operator takes rows of ``(measure, value)`` and a short list of measures. A first pass computes
a few statistics per measure, and a second pass uses them to aggregate the values.
"""

import math
from collections.abc import Hashable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    stddev_samp,
    try_divide,
    when,
)

from kitchenwatch.operators.percentiles import exact_percentiles
from kitchenwatch.runtime import create_small_df

WHISKER_IQR_FACTOR = 1.5
# Prevents rounding error from turning a value on an IQR fence into an outlier.
FENCE_TOLERANCE = 1e-9

# In bandwidths: how far the curve extends beyond the data, and where a kernel underflows to zero.
CURVE_MARGIN = 2
KERNEL_CUTOFF = 39
NEGLIGIBLE_DENSITY = 1e-12


def _filter_measures(values: DataFrame, measures: Sequence[Hashable]) -> DataFrame:
    return values.where(col("measure").isin(*measures) & col("value").isNotNull())


def _create_measure_table(
    values: DataFrame, rows: Sequence[Sequence], ddl: str
) -> DataFrame:
    measure_type = values.schema["measure"].dataType.simpleString()
    return create_small_df(values.sparkSession, rows, f"measure {measure_type}, {ddl}")


def box_stats(values: DataFrame, measures: Sequence[Hashable]) -> DataFrame:
    """Compute exact quartiles, whiskers and the outlier count for each non-empty measure."""
    percentiles = exact_percentiles(values, measures, [0.25, 0.5, 0.75])
    quartiles_df = _create_measure_table(
        values,
        [
            (measure, summary.count, *summary.values)
            for measure, summary in percentiles.items()
        ],
        "records bigint, q1 double, median double, q3 double",
    )
    value = col("value")
    q1 = col("q1")
    q3 = col("q3")
    margin = WHISKER_IQR_FACTOR * (q3 - q1)
    is_inlier = value.between(
        q1 - margin - FENCE_TOLERANCE, q3 + margin + FENCE_TOLERANCE
    )
    return (
        values.join(broadcast(quartiles_df.where("records > 0")), "measure")
        .groupBy(*quartiles_df.columns)
        .agg(
            least(q1, F.min(when(is_inlier, value))).alias("low_whisker"),
            greatest(q3, F.max(when(is_inlier, value))).alias("high_whisker"),
            count_if(~is_inlier).alias("outliers"),
        )
    )


def density_curves(
    values: DataFrame, measures: Sequence[Hashable], points: int = 100
) -> DataFrame:
    """Compute a Gaussian kernel density estimate (Scott's rule) for each non-constant measure.

    Equal values share one kernel, which is evaluated only at the grid points where it is nonzero.
    """
    summaries = (
        _filter_measures(values, measures)
        .groupBy("measure")
        .agg(count("*"), stddev_samp("value"), F.min("value"), F.max("value"))
        .collect()
    )
    grid_specs = []
    for measure, size, stddev, min_value, max_value in summaries:
        if min_value < max_value:
            bandwidth = stddev * size**-0.2
            start = min_value - CURVE_MARGIN * bandwidth
            end = max_value + CURVE_MARGIN * bandwidth
            grid_specs.append(
                (measure, size, bandwidth, start, (end - start) / (points - 1))
            )
    grids_df = _create_measure_table(
        values, grid_specs, "size bigint, bandwidth double, start double, step double"
    )

    value, bandwidth, start, step = map(col, ["value", "bandwidth", "start", "step"])
    x = start + col("point") * step
    centre = (value - start) / step
    radius = KERNEL_CUTOFF * bandwidth / step
    first_point = greatest(floor(centre - radius), lit(0)).cast("int")
    last_point = least(ceil(centre + radius), lit(points - 1)).cast("int")
    kernel = exp(-(((x - value) / bandwidth) ** 2) / 2) / (
        bandwidth * math.sqrt(2 * math.pi)
    )
    densities_df = (
        _filter_measures(values, measures)
        .groupBy("measure", "value")
        .count()
        .join(broadcast(grids_df), "measure")
        .withColumn("point", explode(sequence(first_point, last_point)))
        .groupBy("measure", "point")
        .agg(F.sum(kernel * col("count") / col("size")).alias("density"))
    )
    density = when(col("density") >= NEGLIGIBLE_DENSITY, col("density")).otherwise(0.0)
    return (
        grids_df.withColumn("point", explode(sequence(lit(0), lit(points - 1))))
        .join(densities_df, ["measure", "point"], "left")
        .select("measure", "point", x.alias("x"), density.alias("density"))
    )


def histograms(
    values: DataFrame, measures: Sequence[Hashable], bins: int = 20
) -> DataFrame:
    """Count values in equal-width bins from each measure's min to its max, including empty bins.

    A constant measure gets a range of width 1 centred on its value.
    """
    values = _filter_measures(values, measures)
    bounds = values.groupBy("measure").agg(F.min("value"), F.max("value")).collect()
    ranges_df = _create_measure_table(
        values,
        [
            (measure, low, high) if low < high else (measure, low - 0.5, high + 0.5)
            for measure, low, high in bounds
        ],
        "low double, high double",
    )
    low = col("low")
    width = col("high") - col("low")
    bin_idx = least(
        floor(try_divide(bins * (col("value") - low), width)), lit(bins - 1)
    )
    counts_df = (
        values.join(broadcast(ranges_df), "measure")
        .groupBy("measure", bin_idx.cast("int").alias("bin"))
        .count()
    )
    return (
        ranges_df.withColumn("bin", explode(sequence(lit(0), lit(bins - 1))))
        .join(counts_df, ["measure", "bin"], "left")
        .select(
            "measure",
            "bin",
            (low + col("bin") * width / bins).alias("bin_low"),
            (low + (col("bin") + 1) * width / bins).alias("bin_high"),
            coalesce("count", lit(0)).alias("records"),
        )
    )
