"""Feature standardization and class weighting."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    get,
    lit,
    stddev_pop,
    try_divide,
    when,
)

LABELS = (0, 1)


def standard_scale(
    df: DataFrame, train_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Standardize ``columns`` of ``df`` with the training mean and population standard deviation.

    A column that is constant in ``train_df`` is only centred. If ``train_df`` is empty, all scaled
    values are null.
    """
    moments = train_df.agg(
        *[
            array(
                avg(name),
                when(F.min(name) < F.max(name), stddev_pop(name)).otherwise(1.0),
            )
            for name in columns
        ]
    ).collect()[0]
    return df.withColumns(
        {
            name: try_divide(col(name) - lit(mean).cast("double"), lit(stddev))
            for name, (mean, stddev) in zip(columns, moments)
        }
    )


def count_labels(df: DataFrame) -> dict[int, int]:
    """Count the rows with ``label`` 0 and with ``label`` 1."""
    counts = df.agg(*[count_if(col("label") == label) for label in LABELS]).collect()[0]
    return dict(zip(LABELS, counts))


def balanced_class_weight(counts: Mapping[int, int]) -> Column:
    """Return row weights that balance the non-empty classes and sum to the total row count."""
    total = sum(counts.values())
    num_classes = sum(1 for count in counts.values() if count)
    weights = [
        total / (num_classes * counts[label]) if counts[label] else 0.0
        for label in LABELS
    ]
    return get(lit(weights), "label")
