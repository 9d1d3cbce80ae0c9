"""Synthetic minority oversampling: SMOTE (Chawla, Bowyer, Hall and Kegelmeyer, 2002).

The input has a unique ``row_id`` of any sortable type, a ``label`` of 0 or 1 and numeric features.
It is read several times, so it should be materialized.
"""

import math
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, get, lit, struct

from kitchenwatch.functions.numeric import deterministic_uniform
from kitchenwatch.operators.neighbours import nearest_neighbours, neighbour_lists
from kitchenwatch.operators.ordering import Ordering
from kitchenwatch.operators.sampling import add_random_row_number
from kitchenwatch.operators.scaling import LABELS, count_labels
from kitchenwatch.runtime import run_concurrently, stage, task_count

NEIGHBOURS = 5
SEED = 512


def minority_neighbours(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Find nearest neighbours within the minority class (label 0 if the counts are equal)."""
    counts = count_labels(df)
    minority_df = df.where(col("label") == min(LABELS, key=counts.get))
    return nearest_neighbours(minority_df, "row_id", features, NEIGHBOURS)


def oversample(
    df: DataFrame,
    features: Sequence[str],
    class_ratio: Mapping[int, int] | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Return the original rows plus synthetic rows that bring each label up to its target count.

    The targets are the smallest integer multiple of ``class_ratio`` that no label already exceeds,
    so by default both labels end up with the majority class count. A label with fewer than two rows
    has no pair to interpolate and is left unchanged.

    Original rows have ``draw`` 0. A synthetic row has the ``row_id`` of its base row, its sequence
    number for that base in ``draw``, and the interpolation factor towards ``neighbour_id`` in
    ``gap``.
    """
    counts = count_labels(df)
    class_ratio = class_ratio or dict.fromkeys(LABELS, 1)
    multiplier = max(
        1, *(math.ceil(counts[label] / class_ratio[label]) for label in LABELS)
    )
    synthesis_jobs = [
        partial(
            _synthesize,
            df.where(col("label") == label),
            features,
            size,
            target - size,
            seed,
        )
        for label, size in counts.items()
        if 2 <= size < (target := multiplier * class_ratio[label])
    ]
    original_df = df.select(
        "row_id",
        lit(0).cast("bigint").alias("draw"),
        lit(None).cast(df.schema["row_id"].dataType).alias("neighbour_id"),
        lit(None).cast("double").alias("gap"),
        "label",
        *features,
    )
    return reduce(
        DataFrame.unionByName,
        run_concurrently(df.sparkSession, *synthesis_jobs),
        original_df,
    )


def _synthesize(
    members: DataFrame, features: Sequence[str], size: int, amount: int, seed: int
) -> DataFrame:
    """Generate ``amount`` synthetic rows from the ``size`` rows of one class."""
    spark = members.sparkSession
    k = min(NEIGHBOURS, size - 1)
    draws_df = spark.range(amount, numPartitions=task_count(spark)).select(
        col("id").alias("ticket"),
        floor(deterministic_uniform("id", seed, "base") * size).alias("member"),
    )
    # Compute the other random values where they are used, since they do not compress in a shuffle.
    neighbour_idx = floor(deterministic_uniform("ticket", seed, "neighbour") * k).cast(
        "int"
    )
    gap = deterministic_uniform("ticket", seed, "gap")
    base_ids_df = draws_df.select("member", lit(True).alias("is_drawn")).distinct()
    members = members.select("row_id", "label", *features)
    numbered_df = stage(
        add_random_row_number(members, [], ["row_id"], "member", seed).join(
            base_ids_df, "member", "left"
        )
    )
    neighbours_df = neighbour_lists(
        numbered_df, "member", features, NEIGHBOURS, wanted=col("is_drawn").isNotNull()
    )

    # The row numbering, neighbours and base rows are all keyed by member, so each is shuffled once.
    pairs_df = (
        Ordering.of(draws_df, ["member"], ["ticket"], amount)
        .number(draws_df, "earlier_draws")
        .join(neighbours_df, "member")
        .withColumn("neighbour_id", get("neighbours.neighbour_id", neighbour_idx))
    )

    def build_lookup(df: DataFrame, join_key: str, struct_col: str) -> DataFrame:
        values = struct("row_id", "label", *features)
        return df.select(col("member").alias(join_key), values.alias(struct_col))

    def interpolate_feature(name: str) -> Column:
        base = col("base")[name]
        neighbour = col("neighbour")[name]
        return (base + col("gap") * (neighbour - base)).cast(
            members.schema[name].dataType
        )

    return (
        pairs_df.join(
            build_lookup(numbered_df.where("is_drawn"), "member", "base"), "member"
        )
        .join(build_lookup(numbered_df, "neighbour_id", "neighbour"), "neighbour_id")
        .withColumn("gap", gap)
        .select(
            "base.row_id",
            (col("earlier_draws") + 1).alias("draw"),
            col("neighbour.row_id").alias("neighbour_id"),
            "gap",
            "base.label",
            *[interpolate_feature(name).alias(name) for name in features],
        )
    )
