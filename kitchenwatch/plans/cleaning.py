"""Cleaning and imputation of raw records for the feature jobs. No record column is left null."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

from kitchenwatch.functions.parsing import parse_timestamp, evaluate_once
from kitchenwatch.functions.text import mend_missing, strip
from kitchenwatch.operators.categories import compute_column_modes
from kitchenwatch.plans.records import normalized_critical_flag
from kitchenwatch.plans.scores import ScoreFillValues, fit_score_fills
from kitchenwatch.runtime import run_concurrently
from kitchenwatch.schema import MISSING, RECORD_COLUMNS, require_columns

# Fill values for columns where null has a specific meaning.
CONSTANT_FILL_VALUES = {"action": "Not Yet Inspected", "cuisine_description": "Other"}


@dataclass(frozen=True)
class Cleaner:
    """Fill values fitted on one table, which can be used to clean that table or any other."""

    columns: tuple[str, ...]
    text_fills: Mapping[str, str]
    score_fills: ScoreFillValues | None
    fitted_rows: int

    def _date(self) -> Column:
        fill_value = lit(self.text_fills.get("inspection_date", MISSING))
        return parse_timestamp(coalesce("inspection_date", fill_value))

    def clean(self, df: DataFrame) -> DataFrame:
        """Impute nulls, strip and normalize text, cast types and drop rows with invalid dates."""
        typed_df = df.withColumn("inspection_date", evaluate_once(self._date()))
        if self.score_fills:
            # Impute the score first, since it depends on the raw grade.
            typed_df = typed_df.withColumn("score", self.score_fills.score())
        text_columns = [
            name for name in self.columns if name not in {"score", "inspection_date"}
        ]
        cleaned_df = (
            typed_df.select("row_id", *self.columns)
            .dropna(subset=["inspection_date"])
            .fillna({name: self.text_fills.get(name, MISSING) for name in text_columns})
            .withColumns(
                {name: mend_missing(name, strip(name)) for name in text_columns}
            )
        )
        if "critical_flag" in self.columns:
            cleaned_df = cleaned_df.withColumn(
                "critical_flag", normalized_critical_flag()
            )
        return cleaned_df

    def unreadable(self, df: DataFrame) -> DataFrame:
        """Return the raw records that `clean` drops because their date cannot be parsed."""
        return df.where(self._date().isNull())


def fit_cleaner(df: DataFrame, columns: Sequence[str] = RECORD_COLUMNS) -> Cleaner:
    """Fit fill values for ``columns`` and the inspection date. Other columns are not read."""
    require_columns(df, ["row_id", *RECORD_COLUMNS])
    columns = tuple(
        name for name in RECORD_COLUMNS if name in {*columns, "inspection_date"}
    )
    mode_columns = [
        name for name in columns if name not in {"score", *CONSTANT_FILL_VALUES}
    ]
    modes, score_fills = run_concurrently(
        df.sparkSession,
        compute_column_modes(df, mode_columns)
        .select("column_name", "commonest")
        .collect,
        lambda: fit_score_fills(df) if "score" in columns else None,
    )
    row_count = score_fills.fitted_rows if score_fills else df.count()
    return Cleaner(columns, CONSTANT_FILL_VALUES | dict(modes), score_fills, row_count)
