"""Historical features for cleaned records, by establishment and by violation code.

Records are ordered by ``(inspection_date, row_id)``, so a record's history includes rows from the
same visit that have a lower ``row_id``.
"""

import operator
from bisect import bisect_right
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, log1p, try_divide

from kitchenwatch.functions.numeric import indicator, inverse_decay, safe_ratio
from kitchenwatch.operators.ordering import Ordering
from kitchenwatch.operators.percentiles import Place
from kitchenwatch.operators.skew import find_hot_keys, sample_for_hot_keys
from kitchenwatch.operators.trimming import TRIM_QUANTILES, Bounds
from kitchenwatch.plans.cleaning import fit_cleaner
from kitchenwatch.plans.records import (
    critical_ratio,
    date_parts,
    is_critical,
    is_not_critical,
)
from kitchenwatch.plans.variants import DEPLOYED, Variant
from kitchenwatch.runtime import run_concurrently, create_small_df
from kitchenwatch.schema import RECORD_COLUMNS, TIME_ORDER, UNKNOWN

# Input columns for each step, in addition to the inspection date.
ESTABLISHMENT_HISTORY_INPUTS = ("camis", "action", "critical_flag")
CODE_RARITY_INPUTS = ("violation_code",)
PREVIOUS_CODE_INPUTS = ("camis", "violation_code", "critical_flag")

PREVIOUS_CODE_FEATURES = (
    "violation_code_freq_by_camis",
    "prev_violation_code",
    "prev_critical",
)

_IS_VIOLATION = "_is_violation"


def add_violation_flag(df: DataFrame, variant: Variant) -> DataFrame:
    """Derive a violation flag from ``action`` so that its text does not need to be shuffled."""
    conditions = (
        col("action").contains(phrase) for phrase in variant.violation_phrases
    )
    return df.withColumn(_IS_VIOLATION, reduce(operator.or_, conditions))


class HistoryBuilder:
    """Cleans raw records and provides transformations that add historical features.

    Each transformation takes `records`, or a DataFrame derived from it by filters and the other
    transformations. The output may include a leftover helper column.
    """

    def __init__(self, raw: DataFrame, columns: Sequence[str] = RECORD_COLUMNS):
        self.cleaner = fit_cleaner(raw, columns)
        self.records = self.cleaner.clean(raw)
        keys = [key for key in ("camis", "violation_code") if key in columns]
        sample_df = sample_for_hot_keys(raw, self.cleaner.fitted_rows)
        if sample_df is not None:
            sample_df = self.cleaner.clean(sample_df).select(*keys, *TIME_ORDER)
            # The sample size is bounded, so collect it once and reuse it for all keys.
            sample_df = raw.sparkSession.createDataFrame(
                sample_df.toArrow(), sample_df.schema
            )
        hot_key_jobs = (
            partial(find_hot_keys, sample_df, [key], TIME_ORDER) for key in keys
        )
        self._by = {
            key: Ordering([key], TIME_ORDER, hot_keys)
            for key, hot_keys in zip(
                keys, run_concurrently(raw.sparkSession, *hot_key_jobs)
            )
        }

    def shared(self, df: DataFrame) -> DataFrame:
        """Prepare ``df`` so that both establishment-level transformations share one shuffle."""
        return self._by["camis"].shared(df)

    def with_track_record(
        self, df: DataFrame, variant: Variant = DEPLOYED
    ) -> DataFrame:
        """Add the establishment's running record count, violation rate and critical ratios."""
        totals_df = self._by["camis"].look_back(
            df if _IS_VIOLATION in df.columns else add_violation_flag(df, variant),
            sums={
                "num_inspections": lit(1),
                "cumulative_violations": indicator(col(_IS_VIOLATION)),
                "num_critical": indicator(is_critical()),
                "num_not_critical": indicator(is_not_critical()),
            },
        )
        num_inspections = col("num_inspections") + variant.count_offset
        num_flagged = col("num_critical") + col("num_not_critical")
        return totals_df.drop(_IS_VIOLATION).withColumns(
            {
                **date_parts(),
                "num_inspections": num_inspections,
                "violation_percentage": safe_ratio(
                    col("cumulative_violations"), num_inspections
                ),
                "percentage_critical": safe_ratio(col("num_critical"), num_flagged),
                "percentage_not_critical": safe_ratio(
                    col("num_not_critical"), num_flagged
                ),
                "critical_to_non_critical_ratio": critical_ratio(),
            }
        )

    def with_code_rarity(self, df: DataFrame) -> DataFrame:
        """Add the code's prior citation count across all establishments and the derived rarity."""
        counts_df = self._by["violation_code"].number(df, "prior_code_count")
        return counts_df.withColumn(
            "violation_code_freq", inverse_decay(col("prior_code_count"))
        )

    def code_rarity_bounds(self) -> Bounds:
        """Compute exact trim bounds for code rarity over all `records` without sorting them.

        A code cited n times has prior counts 0 to n - 1, so the per-code totals determine the full
        rarity distribution. N records produce at most sqrt(2N) distinct totals.
        """
        totals_df = self.records.groupBy("violation_code").agg(
            count("*").alias("total")
        )
        histogram = dict(totals_df.groupBy("total").count().collect())
        if not histogram:
            return Bounds("violation_code_freq", None, None)
        row_count = sum(total * num_codes for total, num_codes in histogram.items())

        def count_repeats_up_to(limit: int) -> int:
            return sum(
                min(total - 1, limit) * num_codes
                for total, num_codes in histogram.items()
            )

        def get_prior_count(rank: int) -> int:
            # First citations have the lowest rarity. For repeats, rarity falls as the count rises.
            if rank < sum(histogram.values()):
                return 0
            return bisect_right(
                range(row_count), row_count - 1 - rank, key=count_repeats_up_to
            )

        positions = [Place.of(quantile, row_count) for quantile in TRIM_QUANTILES]
        counts_df = create_small_df(
            self.records.sparkSession,
            [
                (get_prior_count(pos.below), get_prior_count(pos.above))
                for pos in positions
            ],
            "below bigint, above bigint",
        )
        # Evaluate in Spark so that each bound is bit-identical to the rarity of rows at that bound.
        rarities = counts_df.select(
            *[inverse_decay(col(c)) for c in counts_df.columns]
        ).collect()
        bound_values = [pos.between(*pair) for pos, pair in zip(positions, rarities)]
        return Bounds("violation_code_freq", *bound_values)

    def with_previous_codes(self, df: DataFrame, among: str | None = None) -> DataFrame:
        """Add the establishment's previous code and flag, and this code's share of its history.

        If ``among`` names a column, the history is also partitioned by that column.
        """
        lag_columns = {
            "prev_violation_code": col("violation_code"),
            "prev_critical": col("critical_flag"),
        }
        by_establishment = (
            self._by["camis"].split_by(among) if among else self._by["camis"]
        )
        lagged_df = by_establishment.look_back(
            self.shared(df), {"earlier": lit(1)}, lag_columns
        )
        return (
            by_establishment.split_by("violation_code")
            .number(lagged_df, "same_code")
            .withColumn(
                "violation_code_freq_by_camis",
                safe_ratio(col("same_code"), col("earlier")),
            )
            .fillna(UNKNOWN, subset=list(lag_columns))
            .drop("earlier", "same_code")
        )


def rescale_code_features(df: DataFrame) -> DataFrame:
    """Log-transform both code frequency features and scale rarity by its maximum."""
    max_rarity = df.agg(F.max("violation_code_freq")).scalar()
    return df.select(
        "row_id",
        log1p("violation_code_freq").alias("log_freq"),
        log1p("violation_code_freq_by_camis").alias("log_share"),
        try_divide("violation_code_freq", max_rarity).alias("scaled_freq"),
    )
