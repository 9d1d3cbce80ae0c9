"""Deterministic sampling based on row IDs, independent of row order and partitioning."""

import math
from collections.abc import Hashable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lit, row_number, struct

from kitchenwatch.functions.numeric import deterministic_uniform
from kitchenwatch.operators.ordering import Ordering
from kitchenwatch.operators.skew import HotKeys, slice_count

SEED = 42


def random_split(
    df: DataFrame, id_col: str, test_fraction: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Add ``is_test``, true with probability ``test_fraction`` for each row independently."""
    return df.withColumn(
        "is_test", deterministic_uniform(id_col, seed, "split") < test_fraction
    )


def sample_per_class(
    df: DataFrame,
    id_col: str,
    class_col: str,
    classes: Sequence[Hashable],
    size: int,
    seed: int = SEED,
) -> DataFrame:
    """Sample ``size`` rows from each of ``classes``, or all rows if a class has fewer.

    The rows with the lowest random values are selected. Only rows below a threshold are ranked, so
    a task never sorts much more than the sample. The threshold leaves a margin of over ten standard
    deviations.
    """
    filtered_df = df.where(col(class_col).isin(*classes))
    num_candidates = size + 10 * math.sqrt(size) + 100
    random_value = deterministic_uniform(id_col, seed, "sample")
    is_candidate = lit(False)
    for label, row_count in filtered_df.groupBy(class_col).count().collect():
        is_candidate |= (col(class_col) == label) & (
            random_value < num_candidates / row_count
        )
    rank = row_number().over(
        Window.partitionBy(class_col).orderBy(random_value, id_col)
    )
    ranked_df = filtered_df.where(is_candidate).withColumn("_place", rank)
    return ranked_df.where(col("_place") <= size).drop("_place")


def add_random_row_number(
    df: DataFrame,
    keys: Sequence[str],
    id_cols: Sequence[str],
    name: str,
    seed: int = SEED,
) -> DataFrame:
    """Add column ``name``: a zero-based row number within each key, in random order.

    The random values are uniform, so they slice a key of any size evenly without scanning the data.
    Every key is sliced, so the keys should have low cardinality, such as class labels.
    """
    hot_keys = HotKeys.by_draw(col("_draw"), slice_count(df.sparkSession))
    random_df = df.withColumn(
        "_draw", deterministic_uniform(struct(*id_cols), seed, name)
    )
    return (
        Ordering(keys, ["_draw", *id_cols], hot_keys)
        .number(random_df, name)
        .drop("_draw")
    )


def assign_stratified_folds(
    df: DataFrame,
    id_cols: Sequence[str],
    class_col: str,
    num_folds: int,
    seed: int = SEED,
) -> DataFrame:
    """Add ``fold``, assigned round-robin in random order within each class in ``class_col``."""
    numbered_df = add_random_row_number(df, [class_col], id_cols, "fold", seed)
    return numbered_df.withColumn("fold", (col("fold") % num_folds).cast("int"))
