"""Forecast each establishment's latest visit without target leakage.

The deployed features come from the same record as the label: its score, action and code. Their
accuracy therefore says little about future visits. Here each visit is predicted from earlier visits
only, and last visits are excluded when fitting imputation values, clipping bounds, encoders and
coefficients.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    log,
    struct,
    try_divide,
    year,
)

from kitchenwatch.functions.numeric import indicator
from kitchenwatch.models import learners
from kitchenwatch.operators.latest import flag_last
from kitchenwatch.operators.ordering import Ordering
from kitchenwatch.operators.percentiles import unpivot_measures, exact_percentiles
from kitchenwatch.operators.skew import lookup_join
from kitchenwatch.plans.records import dated, is_critical
from kitchenwatch.plans.scores import parsed_score
from kitchenwatch.runtime import stage
from kitchenwatch.schema import NOT_INSPECTED_YEAR, TIME_ORDER

_HISTORY_FEATURES = (
    "log_visits",
    "past_critical_visits",
    "past_critical_findings",
    "past_findings",
    "past_score",
    "prev_label",
    "prev_findings",
    "prev_score",
)
# Smoothing weight: beyond this many training visits, a cuisine's rate outweighs the global rate.
PRIOR_VISITS = 50


def _visits_with_history(raw: DataFrame) -> DataFrame:
    """Return visits after each establishment's first, with ``label`` and `_HISTORY_FEATURES`."""
    records = dated(raw, "camis").where(year("inspection_date") > NOT_INSPECTED_YEAR)
    visits = stage(
        records.groupBy("camis", "inspection_date").agg(
            F.max(indicator(is_critical())).alias("label"),
            count("*").alias("findings"),
            count_if(is_critical()).alias("critical"),
            F.max(parsed_score()).alias("score"),
            F.min("cuisine_description").alias("cuisine"),
        )
    ).withColumns({"row_id": struct("camis", "inspection_date"), "draw": lit(0)})
    history = Ordering.of(visits, ["camis"], ["inspection_date"]).look_back(
        flag_last(visits, "camis", {"is_test": TIME_ORDER}),
        sums={
            "earlier_visits": lit(1),
            "scored_visits": indicator(col("score").isNotNull()),
            **{
                f"sum_{name}": col(name)
                for name in ("label", "findings", "critical", "score")
            },
        },
        previous={
            f"prev_{name}": col(name)
            for name in ("label", "findings", "score", "cuisine")
        },
    )
    return history.where(col("earlier_visits") > 0).withColumns(
        {
            "log_visits": log("earlier_visits"),
            "past_critical_visits": try_divide("sum_label", "earlier_visits"),
            "past_critical_findings": try_divide("sum_critical", "sum_findings"),
            "past_findings": try_divide("sum_findings", "earlier_visits"),
            "past_score": try_divide("sum_score", "scored_visits"),
        }
    )


def _impute_and_clip(visits: DataFrame, training: DataFrame) -> DataFrame:
    """Impute features with the training median and clip to training percentiles 1 and 99."""
    percentiles = exact_percentiles(
        unpivot_measures(training, _HISTORY_FEATURES),
        _HISTORY_FEATURES,
        [0.01, 0.5, 0.99],
    )
    for name in _HISTORY_FEATURES:
        low, median, high = (lit(value or 0.0) for value in percentiles[name].values)
        visits = visits.withColumn(
            name, least(greatest(coalesce(name, median), low), high)
        )
    return visits


def _encode_cuisine(visits: DataFrame, training: DataFrame) -> DataFrame:
    """Target-encode cuisine as ``cuisine_risk``: its smoothed training rate minus the global rate."""
    global_rate = training.agg(avg("label")).collect()[0][0] or 0.0
    excess_rate = (F.sum("label") - global_rate * count("*")) / (
        count("*") + PRIOR_VISITS
    )
    risks = stage(
        training.groupBy("prev_cuisine").agg(excess_rate.alias("cuisine_risk"))
    )
    return lookup_join(visits, risks, "prev_cuisine").fillna(
        0.0, subset=["cuisine_risk"]
    )


def forecast_last_visits(raw: DataFrame) -> DataFrame:
    """Predict the probability of a critical last visit for establishments with multiple visits."""
    visits = stage(_visits_with_history(raw))
    is_training = ~col("is_test")
    training = visits.where(is_training)
    prepared = _encode_cuisine(_impute_and_clip(visits, training), training)
    classifier = learners.logistic(
        prepared.where(is_training),
        (*_HISTORY_FEATURES, "cuisine_risk"),
        balanced=False,
    )
    output_cols = ["camis", "inspection_date", "earlier_visits", "label"]
    return classifier.score(prepared.where(~is_training), output_cols).drop(
        "prediction"
    )
