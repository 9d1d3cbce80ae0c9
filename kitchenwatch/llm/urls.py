"""A URL filter: explicit rules, with a character-level likelihood ratio as the fallback.

One variable-order Markov model is trained on accepted URLs and one on rejected URLs, each with
Witten-Bell smoothing over all observed contexts. A URL's score is its per-character log-likelihood
ratio, calibrated to a probability on held-out URLs. The most frequent contexts are looked up in
memory and the rest through a join, so model size is not limited by memory.
Non-ASCII characters are treated as their UTF-8 bytes, as in a percent-encoded URL.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    exp,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    log,
    map_from_entries,
    monotonically_increasing_id,
    regexp_extract,
    sequence,
    shiftright,
    sort_array,
    struct,
    translate,
    try_element_at,
    when,
)

from kitchenwatch.llm.arrays import byte_mask
from kitchenwatch.llm.fitting import Calibration, calibrate
from kitchenwatch.llm.rows import draw, collect_most_frequent
from kitchenwatch.llm.terms import count_terms
from kitchenwatch.llm.texts import byte_grams, to_lowercase_bytes
from kitchenwatch.llm.udfs import text_udf
from kitchenwatch.operators.skew import lookup_join, salted_join
from kitchenwatch.runtime import release, releases_stages, stage

ALLOW, BLOCK = "allow", "block"
MAX_ORDER = 5
MODEL_BYTES = 128 * 2**20
CALIBRATION_FRACTION = 0.2
# Ratios are clipped and rounded to bound the size of the calibration histogram.
MAX_LOG_RATIO = 20
RATIO_DECIMALS = 3

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_RULE_TYPE = "struct<name string, verdict string>"
_MODELS = ("accepted", "rejected")


class Rule(NamedTuple):
    """A ``verdict`` for a host and its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


class _OrderCounts:
    """Both models' counts for one context length. Index -1 represents unseen entries."""

    def __init__(self, length: int, ngrams: np.ndarray, counts: np.ndarray):
        contexts, context_indices = np.unique(
            ngrams & byte_mask(length), return_inverse=True
        )
        self.length = length
        self.grams = pd.Index(ngrams)
        self.contexts = pd.Index(contexts)
        self.counts = np.vstack([counts, np.zeros(2)])
        self.totals, self.followers = np.zeros((2, len(contexts) + 1, 2))
        np.add.at(self.totals, context_indices, counts)
        np.add.at(self.followers, context_indices, counts > 0)

    def refine(self, ngrams: np.ndarray, backoff_probs: np.ndarray) -> np.ndarray:
        """Interpolate these counts with the lower-order ``backoff_probs`` (Witten-Bell)."""
        context_idx = self.contexts.get_indexer(ngrams & byte_mask(self.length))
        num_types = np.maximum(self.followers[context_idx], 1)
        counts = self.counts[self.grams.get_indexer(ngrams)]
        return (counts + num_types * backoff_probs) / (
            self.totals[context_idx] + num_types
        )


@dataclass(frozen=True)
class MarkovPair:
    """The Markov models for accepted and rejected URLs.

    Attributes:
        orders: Counts for the in-memory contexts, ordered by context length from zero.
        rare: A staged table of the remaining contexts, or None if there are none. A context is
            never more frequent than its suffix, so an n-gram's rare contexts are its longest.
    """

    orders: Sequence[_OrderCounts]
    rare: DataFrame | None = None

    def _shortened(self, ngrams: np.ndarray, order: _OrderCounts) -> np.ndarray:
        return ngrams >> 8 * (len(self.orders) - 1 - order.length)

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return both models' probabilities for `byte_grams`, using only in-memory contexts."""
        probabilities = np.full((len(ngrams), 2), 1 / 256)
        for order in self.orders:
            probabilities = order.refine(self._shortened(ngrams, order), probabilities)
        return probabilities

    def _holds(self, ngrams: np.ndarray, order: _OrderCounts) -> np.ndarray:
        contexts = self._shortened(ngrams, order) & byte_mask(order.length)
        return order.contexts.get_indexer(contexts) >= 0

    def log_ratio(self, url: Column | str) -> Column:
        """Return the log-likelihood ratio of the rejected model to the accepted model.

        The ratio is in nats per character, counting the end of the URL as a character.
        """
        if self.rare is not None:
            raise ValueError("these models do not fit in memory; use with_log_ratio")

        def compute_ratios(urls: pa.Array) -> pa.Array:
            ngrams = byte_grams(to_lowercase_bytes(urls), len(self.orders) - 1)
            accepted, rejected = np.log(self.probabilities(ngrams.values)).T
            return pa.array(ngrams.sums(rejected - accepted) / ngrams.lengths)

        return text_udf(compute_ratios, "double")(url)


def with_log_ratio(
    df: DataFrame, pair: MarkovPair, url: Column | str, name: str
) -> DataFrame:
    """Add each URL's `MarkovPair.log_ratio` as column ``name``, for models of any size."""
    if pair.rare is None:
        return df.withColumn(name, pair.log_ratio(url))
    keyed = df.select(struct("*").alias("row"), coalesce(url, lit("")).alias("url"))
    scored = lookup_join(
        keyed, _compute_ratios_by_join(keyed.select("url").distinct(), pair), "url"
    )
    return scored.select(col("row").withField(name, col("ratio")).alias("row")).select(
        "row.*"
    )


@releases_stages
def _compute_ratios_by_join(urls: DataFrame, pair: MarkovPair) -> DataFrame:
    """Compute ``ratio`` per distinct ``url``, shuffling only n-grams not resolved in memory."""
    in_memory = MarkovPair(pair.orders)
    max_order = len(pair.orders) - 1

    def score_in_memory(texts: pa.Array) -> pa.Array:
        ngrams = byte_grams(to_lowercase_bytes(texts), max_order)
        is_resolved = in_memory._holds(ngrams.values, in_memory.orders[-1])
        accepted, rejected = np.log(in_memory.probabilities(ngrams.values)).T
        resolved_sums = ngrams.sums(np.where(is_resolved, rejected - accepted, 0.0))
        fields = [resolved_sums, ngrams.lengths, ngrams.where(~is_resolved).to_arrow()]
        return pa.StructArray.from_arrays(fields, ["settled", "size", "open"])

    score_udf = text_udf(
        score_in_memory, "struct<settled double, size bigint, open array<bigint>>"
    )
    row_id = monotonically_increasing_id().alias("row")
    partial_scores = stage(urls.select(row_id, "url", score_udf("url").alias("grams")))
    unresolved = partial_scores.select("row", explode("grams.open").alias("gram"))
    ratios = stage(_gram_ratios(unresolved.select("gram").distinct(), pair))
    sums = (
        lookup_join(unresolved, ratios, "gram")
        .groupBy("row")
        .agg(F.sum("ratio").alias("rest"))
    )
    ratio = (col("grams.settled") + coalesce("rest", lit(0.0))) / col("grams.size")
    return stage(
        partial_scores.join(sums, "row", "left").select("url", ratio.alias("ratio"))
    )


def _gram_ratios(ngrams: DataFrame, pair: MarkovPair) -> DataFrame:
    """Compute the log ``ratio`` per distinct ``gram`` whose longest context is not in memory."""
    in_memory = MarkovPair(pair.orders)
    max_order = len(pair.orders) - 1

    @arrow_udf("struct<accepted double, rejected double, orders bigint>")
    def lookup_in_memory(packed: pa.Array) -> pa.Array:
        values = packed.to_numpy()
        num_orders = sum(in_memory._holds(values, order) for order in in_memory.orders)
        fields = [*in_memory.probabilities(values).T, num_orders]
        return pa.StructArray.from_arrays(fields, [*_MODELS, "orders"])

    base_probs = stage(ngrams.select("gram", lookup_in_memory("gram").alias("start")))
    lengths = explode(sequence("start.orders", lit(max_order))).alias("length")
    context_keys = base_probs.select("gram", lengths).withColumn(
        "context", _context_key(f"shiftright(gram, int(8 * ({max_order} - length)))")
    )
    counts = try_element_at("next", shiftright("gram", 8 * max_order)).alias("seen")
    smoothing_steps = (
        salted_join(context_keys, pair.rare, "context")
        .groupBy("gram")
        .agg(
            sort_array(collect_list(struct("length", counts, *_MODELS))).alias("steps")
        )
    )

    def log_probability(model: str) -> Column:
        def interpolate(backoff_prob: Column, step: Column) -> Column:
            count = coalesce(step["seen"][model], lit(0))
            num_types = step[model]["novelty"]
            return (count + num_types * backoff_prob) / (
                step[model]["total"] + num_types
            )

        base_prob = col("start")[model]
        return log(coalesce(aggregate("steps", base_prob, interpolate), base_prob))

    ratio = log_probability("rejected") - log_probability("accepted")
    return base_probs.join(smoothing_steps, "gram", "left").select(
        "gram", ratio.alias("ratio")
    )


def _context_key(ngram_expr: str) -> Column:
    """Build a join key from a SQL n-gram's ``length`` context bytes and a leading sentinel bit."""
    sentinel = "shiftleft(1L, int(8 * length))"
    return expr(f"({ngram_expr} & ({sentinel} - 1)) | {sentinel}")


def _aggregate_by_context(counts: DataFrame) -> DataFrame:
    """Aggregate each model's total and number of distinct next bytes per ``context``.

    The ``next`` map holds the counts per next byte, so it has at most 256 entries.
    """
    counts = counts.withColumn("accepted", col("both") - col("rejected"))
    entry = struct(expr("shiftright(gram, 8 * length)"), struct(*_MODELS))
    totals = [
        struct(
            F.sum(model).alias("total"),
            greatest(count_if(col(model) > 0), lit(1)).alias("novelty"),
        ).alias(model)
        for model in _MODELS
    ]
    by_context = counts.groupBy(_context_key("gram").alias("context"))
    return by_context.agg(map_from_entries(collect_list(entry)).alias("next"), *totals)


class UrlModel(NamedTuple):
    pair: MarkovPair
    calibration: Calibration

    def with_block_probability(self, df: DataFrame, url: Column | str) -> DataFrame:
        """Add each URL's calibrated ``block_probability``. Null URLs are treated as empty."""
        (slope, intercept), name = self.calibration, "block_probability"
        scored = with_log_ratio(df, self.pair, url, name)
        return scored.withColumn(name, 1 / (1 + exp(-slope * col(name) - intercept)))


def filter_urls(
    pages: DataFrame, rules: Sequence[Rule], url: str = "url", threshold: float = 0.5
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``block_probability`` and ``verdict`` to ``pages``.

    The longest matching rule applies, with ties going to block rules. Matched URLs are the training
    data for the models, which block unmatched URLs whose probability exceeds ``threshold``.
    If no rule matches any URL, all are allowed. A URL that is null or lacks ``://`` has an empty
    host and path. Rows are classified independently, and existing output columns are overwritten.
    """
    host, path = extract_host(url), extract_path(url)
    rule = _match_longest_rule(host, path, rules)
    labelled = pages.select(
        col(url).alias("url"), (rule["verdict"] == BLOCK).alias("rejected")
    )
    nested = pages.select(struct("*").alias("page"), col(url).alias("url"))
    page = (
        col("page")
        .withField("host", extract_host("url"))
        .withField("path", extract_path("url"))
        .withField("block_probability", col("block_probability"))
    )
    scored = (
        fit_url_model(labelled)
        .with_block_probability(nested, "url")
        .select(page.alias("page"))
        .select("page.*")
        .withColumn("rule", _match_longest_rule(col("host"), col("path"), rules))
    )
    model_verdict = when(col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    return scored.withColumns(
        {"verdict": coalesce("rule.verdict", model_verdict), "rule": col("rule.name")}
    )


def fit_url_model(
    labelled: DataFrame,
    url: str = "url",
    label_col: str = "rejected",
    max_order: int = MAX_ORDER,
    model_bytes: int = MODEL_BYTES,
) -> UrlModel:
    """Fit and calibrate a URL model on rows where the boolean ``label_col`` is not null.

    A fifth of the URLs are held out for calibration; duplicate URLs stay in the same split. The
    models keep every context of up to ``max_order`` characters. ``model_bytes`` limits only the
    portion held in memory.
    """
    known = labelled.select(col(url).alias("url"), col(label_col).alias("rejected"))
    known = known.where(col("rejected").isNotNull())
    is_holdout = draw("url") < CALIBRATION_FRACTION
    pair = fit_markov_pair(known.where(~is_holdout), max_order, model_bytes)
    return UrlModel(pair, _fit_calibration(known.where(is_holdout), pair))


@releases_stages
def _fit_calibration(known: DataFrame, pair: MarkovPair) -> Calibration:
    clipped = greatest(lit(-MAX_LOG_RATIO), least(lit(MAX_LOG_RATIO), "ratio"))
    histogram = (
        with_log_ratio(known, pair, "url", "ratio")
        .groupBy(F.round(clipped, RATIO_DECIMALS).alias("ratio"), "rejected")
        .count()
        .toArrow()
        .sort_by([("ratio", "ascending"), ("rejected", "ascending")])
    )
    ratios, is_rejected, counts = (column.to_numpy() for column in histogram.columns)
    return calibrate(ratios, is_rejected.astype(bool), counts)


def fit_markov_pair(known: DataFrame, max_order: int, model_bytes: int) -> MarkovPair:
    """Fit both models by counting character n-grams in ``url`` per boolean ``rejected`` label."""
    if not 0 <= max_order <= 6:
        raise ValueError(f"max_order must be from 0 to 6, not {max_order}")

    def extract_ngrams(urls: pa.Array) -> pa.ListArray:
        return byte_grams(to_lowercase_bytes(urls), max_order).to_arrow()

    max_order_counts = count_terms(known, "url", col("rejected"), extract_ngrams)
    ngrams_by_order = [
        struct(
            lit(length).alias("length"),
            (ngram := shiftright("term", 8 * (max_order - length))).alias("gram"),
            ngram.bitwiseAND(byte_mask(length)).alias("context"),
        )
        for length in range(max_order + 1)
    ]
    by_context = Window.partitionBy("length", "context")
    counts = stage(
        max_order_counts.select(inline(array(*ngrams_by_order)), "frequency", "marked")
        .groupBy("length", "context", "gram")
        .agg(F.sum("frequency").alias("both"), F.sum("marked").alias("rejected"))
        .select(
            "length",
            "gram",
            "both",
            "rejected",
            F.sum("both").over(by_context).alias("uses"),
        )
    )
    frequent = collect_most_frequent(counts, "uses", model_bytes)
    lengths, ngrams, totals, rejected, support = (
        column.to_numpy() for column in frequent.columns
    )
    class_counts = np.column_stack([totals - rejected, rejected])
    orders = [
        _OrderCounts(length, ngrams[lengths == length], class_counts[lengths == length])
        for length in range(max_order + 1)
    ]
    rare_counts = (
        counts.where(col("uses") < int(support.min())) if len(support) else counts
    )
    rare = (
        stage(_aggregate_by_context(rare_counts))
        if counts.count() > len(frequent)
        else None
    )
    release(counts)
    return MarkovPair(orders, rare)


def extract_host(url: Column | str) -> Column:
    """Extract the text after the first ``://``, up to ``/``, ``?`` or ``#``, lowercasing A-Z."""
    return translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def extract_path(url: Column | str) -> Column:
    """Extract the text after the host, up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def _extract_url_part(url: Column | str, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, group)


def _match_longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule, or null if none match."""
    dotted_host = concat(lit("."), host)
    ranked = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
    )
    matches = [
        when(
            dotted_host.endswith(f".{rule.host}") & path.startswith(rule.path),
            struct(lit(rule.host + rule.path), lit(rule.verdict)).cast(_RULE_TYPE),
        )
        for rule in ranked
    ]
    return coalesce(*matches, lit(None).cast(_RULE_TYPE))
