"""Build a numeric dataset from a feature table: encode categories, add labels, flag the holdout."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, lit, size, struct, when

from kitchenwatch.functions.text import mend_missing, strip
from kitchenwatch.operators.categories import (
    apply_encoders,
    fit_encoders,
    required_code,
    with_codes,
)
from kitchenwatch.operators.latest import flag_last
from kitchenwatch.operators.oversampling import oversample
from kitchenwatch.operators.skew import lookup_join
from kitchenwatch.plans.cleaning import CONSTANT_FILL_VALUES
from kitchenwatch.plans.records import label
from kitchenwatch.plans.updates import is_withdrawn
from kitchenwatch.plans.variants import Variant
from kitchenwatch.runtime import stage

# The non-feature columns of a dataset. The first two form the row key.
ROW_COLUMNS = ("row_id", "draw", "is_test", "label")

# Text features that do not depend on a record's history, mapped to their encoded column names.
DELIVERED_CODES = {
    "action": "action_code",
    "boro": "boro_code",
    "cuisine_description": "cuisine_code",
    "dba": "dba_code",
}


def encode(df: DataFrame, encoders: DataFrame, variant: Variant) -> DataFrame:
    """Replace text features with their category codes and add ``label``."""
    return apply_encoders(df, encoders, variant.text_features).select("*", label())


def flag_holdout(df: DataFrame, variant: Variant) -> DataFrame:
    """Add ``is_test``, which is true for the last record of each business name (``dba``)."""
    return flag_last(df, "dba", {"is_test": variant.holdout_order})


def encode_and_hold_out(
    df: DataFrame, encoders: DataFrame, variant: Variant
) -> DataFrame:
    """Combine `encode` and `flag_holdout`, using one join for each name's code and last row ID.

    With many distinct names that join shuffles all records, so other text is encoded first.
    """
    last_id = F.max(struct(*variant.holdout_order))["row_id"].alias("_last")
    dba_lookup = stage(
        with_codes(df.groupBy("dba").agg(last_id), encoders, {"dba": "_code"})
    )
    exprs = {
        "is_test": col("row_id") == col("_last"),
        "dba": required_code("dba", "_code"),
    }
    other_cols = [name for name in variant.text_features if name != "dba"]
    encoded = apply_encoders(df, encoders, other_cols)
    joined = lookup_join(encoded, dba_lookup, "dba", fact_keys=df.select("dba"))
    return joined.withColumns(exprs).drop("_last", "_code").select("*", label())


@dataclass(frozen=True)
class Dataset:
    """Staged rows with `ROW_COLUMNS` and numeric ``features``. ``draw`` is 0 for original rows."""

    rows: DataFrame
    features: tuple[str, ...]

    @classmethod
    def of(
        cls, df: DataFrame, variant: Variant, encoders: DataFrame | None = None
    ) -> "Dataset":
        """Encode and split a feature table, fitting encoders on it if none are provided."""
        if encoders is None:
            encoders = stage(fit_encoders(df, variant.text_features))
        encoded = encode_and_hold_out(df, encoders, variant).select(
            "row_id",
            lit(0).cast("bigint").alias("draw"),
            "is_test",
            "label",
            *variant.features
        )
        return cls(stage(encoded), variant.features)

    @property
    def training(self) -> DataFrame:
        return self.rows.where(~col("is_test"))

    def balanced(self) -> "Dataset":
        """Return a copy with synthetic training rows added to balance the two classes."""
        synthetic = oversample(self.training, self.features).where(col("draw") > 0)
        aligned = synthetic.withColumn("is_test", lit(False)).select(*self.rows.columns)
        return Dataset(self.rows.union(stage(aligned)), self.features)


def encode_updates(updates: DataFrame, encoders: DataFrame) -> DataFrame:
    """Encode incoming records and list their null or unseen categories in ``faults``."""
    cleaned = (
        updates.where(~is_withdrawn())
        .select("update_id", "row_id", *DELIVERED_CODES)
        .distinct()
        .fillna(CONSTANT_FILL_VALUES)
        .withColumns({name: strip(name) for name in DELIVERED_CODES})
        .withColumns({name: mend_missing(name) for name in DELIVERED_CODES})
    )
    errors = [
        when(
            col(code_col).isNull(),
            struct(lit(name).alias("column_name"), col(name).alias("value")),
        )
        for name, code_col in DELIVERED_CODES.items()
    ]
    return (
        with_codes(cleaned, encoders, DELIVERED_CODES)
        .withColumn("faults", array_compact(array(*errors)))
        .withColumn("accepted", size("faults") == 0)
    )
