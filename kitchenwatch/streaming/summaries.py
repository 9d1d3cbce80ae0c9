"""Streaming jobs that maintain running aggregates of inspection records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from kitchenwatch.functions.numeric import indicator, recency_weighted_mean
from kitchenwatch.functions.text import array_mode
from kitchenwatch.operators.latest import last_rows_per_key, last_values
from kitchenwatch.plans.names import RECENT_RECORDS
from kitchenwatch.plans.outcomes import outcome_count_aggs, with_critical_rate
from kitchenwatch.plans.records import (
    critical_ratio,
    date_parts,
    dated,
    is_critical,
    is_not_critical,
)
from kitchenwatch.plans.scores import parsed_score
from kitchenwatch.schema import MISSING, TIME_ORDER, VIOLATIONS_CITED
from kitchenwatch.streaming.base import StreamingUpsertJob, staged


class EstablishmentStatesJob(StreamingUpsertJob):
    """Maintains each establishment's totals and latest record as history for its next visit."""

    input_table = "inspections"
    keys = ("camis",)

    def transform(self, stream: DataFrame) -> DataFrame:
        is_violation = col("action").contains(VIOLATIONS_CITED)
        latest = last_values(
            ["inspection_date", "violation_code", "critical_flag"], TIME_ORDER
        )
        return (
            dated(stream, "camis")
            .groupBy("camis")
            .agg(
                count("*").alias("num_records"),
                avg(indicator(is_violation)).alias("violation_rate"),
                count_if(is_critical()).alias("num_critical"),
                count_if(is_not_critical()).alias("num_not_critical"),
                latest.alias("last"),
            )
            .withColumns(
                {
                    "critical_to_non_critical_ratio": critical_ratio(),
                    "last_date": col("last.inspection_date"),
                    "last_code": col("last.violation_code"),
                    "last_flag": col("last.critical_flag"),
                }
            )
            .drop("last")
        )


class MonthlyOutcomesJob(StreamingUpsertJob):
    """Maintains counts and the critical rate per borough and month. Late data is never dropped."""

    input_table = "inspections"
    keys = ("boro", "inspection_year", "inspection_month")

    def transform(self, stream: DataFrame) -> DataFrame:
        records = (
            dated(stream).fillna(MISSING, subset=["boro"]).withColumns(date_parts())
        )
        return with_critical_rate(
            records.groupBy(*self.keys).agg(*outcome_count_aggs())
        )


class NameProfilesJob(StreamingUpsertJob):
    """Maintains each business name's recency-weighted score and most frequent recent categories.

    Spark has no streaming aggregate for the last ten records, so the output table holds the state
    as one fixed-size partial aggregate per name. Each incoming record becomes a partial aggregate
    of its own, and these can be merged in any order.
    """

    input_table = "inspections"
    keys = ("dba",)
    recent_categories = {
        "boro": "recent_boro",
        "cuisine_description": "recent_cuisine",
        "violation_code": "recent_code",
    }

    def transform(self, stream: DataFrame) -> DataFrame:
        records = dated(stream, "dba").withColumn("score", parsed_score())
        return records.select("dba", *TIME_ORDER, "score", *self.recent_categories)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        # The merge is additive, so skip a batch committed before a restart to avoid double counting.
        if self.table.last_tag() == str(batch_id):
            return
        with staged(batch) as records:
            partial_aggs = self._summaries_of_one(records)
            if self.table.exists():
                partial_aggs = partial_aggs.unionByName(self.table.read(only=records))
            super().write_batch(self._merge(partial_aggs), batch_id)

    def _summaries_of_one(self, records: DataFrame) -> DataFrame:
        is_scored = col("score").isNotNull()
        return records.select(
            "dba",
            lit(1).alias("num_records"),
            indicator(is_scored).alias("num_scores"),
            col("score").alias("score_sum"),
            when(is_scored, struct(*TIME_ORDER, "score")).alias("last_scored"),
            array(struct(*TIME_ORDER, *self.recent_categories)).alias("recent"),
        )

    def _merge(self, partial_aggs: DataFrame) -> DataFrame:
        totals = partial_aggs.groupBy("dba").agg(
            *[
                F.sum(name).alias(name)
                for name in ("num_records", "num_scores", "score_sum")
            ],
            F.max("last_scored").alias("last_scored"),
        )
        candidates = partial_aggs.select("dba", inline("recent"))
        recent = (
            last_rows_per_key(candidates, "dba", TIME_ORDER, RECENT_RECORDS)
            .groupBy("dba")
            .agg(
                collect_list(struct(*TIME_ORDER, *self.recent_categories)).alias(
                    "recent"
                )
            )
        )
        return totals.join(recent, "dba")

    def current(self) -> DataFrame:
        blended_score = recency_weighted_mean(
            col("last_scored.score"), try_divide("score_sum", "num_scores")
        )
        modes = [
            array_mode(col("recent")[column]).alias(name)
            for column, name in self.recent_categories.items()
        ]
        return self.table.read().select(
            "dba", "num_records", blended_score.alias("blended_score"), *modes
        )
