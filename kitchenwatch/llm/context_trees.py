"""Language-model scoring by context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

Each byte is encoded as eight binary decisions, and each of the 255 possible decisions has a context
tree over the preceding bytes. A node predicts its bit with the Krichevsky-Trofimov estimator, and
is weighted against its children by likelihood on the training text. This mixes all context depths.

A byte's code length depends only on the byte and its context, which together form an n-gram. It is
computed once per distinct n-gram in the corpus, in a table that stays distributed:

1. Group n-grams by their two most recent context bytes. A group holds complete subtrees, and its
   size is bounded by the alphabet, however frequent those two bytes are.
2. Aggregate the groups' subtree roots into the top two levels: at most 65,535 nodes.
3. Use the top levels to compute the code lengths within each group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, shiftright, xxhash64

from kitchenwatch.llm.arrays import byte_mask, find_runs
from kitchenwatch.llm.terms import TermTable, count_terms, sum_terms
from kitchenwatch.llm.texts import byte_grams, to_lowercase_bytes
from kitchenwatch.runtime import releases_stages, stage, task_count

DEPTH = 4
SUBTREE_DEPTH = 2
# Batch subtrees to about this many n-grams, as most are too small to justify their own UDF call.
GRAMS_PER_BATCH = 2_000


class TreeLevel(NamedTuple):
    """The nodes at one tree depth, in ascending order.

    A node id packs a leading 1, the bits of the current byte so far, and the context from newest
    byte to oldest, so shifting it right by 8 bits gives its parent. ``log_split`` is the natural
    log of the probability that the node's children assign to its training bits.
    """

    nodes: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_split: np.ndarray

    def log_weighted(self) -> np.ndarray:
        return np.logaddexp(
            _kt_log_probability(self.zeros, self.ones), self.log_split
        ) - math.log(2)

    def parents(self) -> TreeLevel:
        run_starts, _ = find_runs(self.nodes >> 8)
        stats = self.zeros, self.ones, self.log_weighted()
        return TreeLevel(
            self.nodes[run_starts] >> 8,
            *(np.add.reduceat(stat, run_starts) for stat in stats),
        )

    def predict(self, nodes: np.ndarray, child_probs: np.ndarray | None) -> np.ndarray:
        """Return the probability of a 1 bit at ``nodes``, mixed with ``child_probs`` if given."""
        indices = np.searchsorted(self.nodes, nodes)
        kt_probs = ((self.ones + 0.5) / (self.zeros + self.ones + 1))[indices]
        if child_probs is None:
            return kt_probs
        log_odds = _kt_log_probability(self.zeros, self.ones) - self.log_split
        return child_probs + np.exp(-np.logaddexp(0, -log_odds))[indices] * (
            kt_probs - child_probs
        )


@releases_stages
def score_documents(
    docs: DataFrame,
    learn_from: Column,
    keep: Sequence[str] = ("doc_id",),
    text: str = "text",
    depth: int = DEPTH,
) -> DataFrame:
    """Return each row's ``keep`` columns with ``code_bits``, ``n_bytes`` and ``bits_per_byte``.

    The model is trained on rows where ``learn_from`` is true and is not updated during scoring.
    Each full text is encoded as UTF-8, with A-Z lowercased, plus an end marker that counts as one
    byte. Null text is treated as empty. Duplicate rows are trained on and scored each time. With no
    training text, every byte costs 8 bits. Other columns are ignored.
    """
    scored = sum_terms(
        docs, text, keep, [compute_code_lengths(docs, learn_from, text, depth)]
    )
    return scored.withColumn("bits_per_byte", col("code_bits") / col("n_bytes"))


def compute_code_lengths(
    docs: DataFrame, learn_from: Column, text: str = "text", depth: int = DEPTH
) -> TermTable:
    """Compute ``code_bits`` for every n-gram in ``docs``, using up to ``depth`` context bytes."""
    if not SUBTREE_DEPTH <= depth <= 6:
        raise ValueError(f"depth must be from {SUBTREE_DEPTH} to 6, not {depth}")

    def extract_grams(texts: pa.Array) -> pa.ListArray:
        return byte_grams(to_lowercase_bytes(texts), depth).to_arrow()

    grams = stage(count_terms(docs, text, learn_from, extract_grams))
    subtree_key = shiftright("term", 8 * (depth - SUBTREE_DEPTH)).bitwiseAND(
        byte_mask(SUBTREE_DEPTH)
    )
    num_tasks = task_count(docs.sparkSession)
    batch_id = pmod(
        xxhash64(subtree_key), lit(max(8 * num_tasks, grams.count() // GRAMS_PER_BATCH))
    )
    batches = (
        grams.withColumn("lot", batch_id).repartition(num_tasks, "lot").groupBy("lot")
    )
    root_stats = (
        batches.applyInArrow(
            lambda group: _compute_subtree_roots(group, depth),
            "nodes bigint, zeros bigint, ones bigint, log_split double",
        )
        .groupBy("nodes")
        .agg(*(F.sum(name) for name in TreeLevel._fields[1:]))
        .toArrow()
        .sort_by("nodes")
    )
    first_level = TreeLevel(*(column.to_numpy() for column in root_stats.columns))
    top_levels = _TopLevels.of(first_level)
    code_lengths = batches.applyInArrow(
        lambda group: _compute_gram_code_lengths(group, depth, top_levels),
        "term bigint, frequency bigint, code_bits double",
    )
    rows = stage(code_lengths).withColumn("n_bytes", lit(1).cast("bigint"))
    return TermTable(rows, ("code_bits", "n_bytes"), extract_grams)


class _TopLevels(NamedTuple):
    """The top two tree levels, precomputed as an affine function of a subtree's probability."""

    nodes: np.ndarray
    at_zero: np.ndarray
    at_one: np.ndarray

    @classmethod
    def of(cls, first_level: TreeLevel) -> _TopLevels:
        roots = first_level.parents()
        endpoints = (np.full(len(first_level.nodes), p) for p in (0.0, 1.0))
        probs = (
            roots.predict(
                first_level.nodes >> 8, first_level.predict(first_level.nodes, p)
            )
            for p in endpoints
        )
        return cls(first_level.nodes, *probs)

    def predict(self, nodes: np.ndarray, child_probs: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self.nodes, nodes)
        return (
            self.at_zero[indices] * (1 - child_probs)
            + self.at_one[indices] * child_probs
        )


def _iter_bit_decisions(
    grams: pa.Table, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray, list[TreeLevel]]]:
    """Yield the n-grams' leaves, bit values and bottom-up subtree levels for each bit position."""
    terms = grams["term"].to_numpy()
    counts = grams["marked"].to_numpy()
    prefixed_bytes = 256 | terms >> 8 * depth
    contexts = terms & byte_mask(depth)
    for bit_position in reversed(range(8)):
        leaves = (prefixed_bytes >> (bit_position + 1)) << 8 * depth | contexts
        bits = (prefixed_bytes >> bit_position) & 1
        order = np.argsort(leaves)
        run_starts, _ = find_runs(leaves[order])
        zeros, ones = (
            np.add.reduceat((counts * (bits == bit))[order], run_starts)
            for bit in (0, 1)
        )
        levels = [
            TreeLevel(
                leaves[order[run_starts]], zeros, ones, _kt_log_probability(zeros, ones)
            )
        ]
        for _ in range(depth - SUBTREE_DEPTH):
            levels.append(levels[-1].parents())
        yield leaves, bits, levels


def _compute_subtree_roots(grams: pa.Table, depth: int) -> pa.Table:
    parent_levels = (
        levels[-1].parents() for _, _, levels in _iter_bit_decisions(grams, depth)
    )
    return pa.concat_tables([pa.table(level._asdict()) for level in parent_levels])


def _compute_gram_code_lengths(
    grams: pa.Table, depth: int, top_levels: _TopLevels
) -> pa.Table:
    code_bits = np.zeros(len(grams))
    for nodes, bits, levels in _iter_bit_decisions(grams, depth):
        prob_one = None
        for level in levels:
            prob_one = level.predict(nodes, prob_one)
            nodes = nodes >> 8
        prob_one = top_levels.predict(nodes, prob_one)
        code_bits -= np.log2(np.where(bits, prob_one, 1 - prob_one))
    return grams.select(["term", "frequency"]).append_column("code_bits", [code_bits])


def _kt_log_probability(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Return the natural log of a sequence's Krichevsky-Trofimov probability, given bit counts."""
    unique_args, inverse = np.unique(
        [zeros + 0.5, ones + 0.5, zeros + ones + 1], return_inverse=True
    )
    log_gamma = np.array([math.lgamma(arg) for arg in unique_args.tolist()])
    lgamma_zeros, lgamma_ones, lgamma_total = log_gamma[inverse.reshape(3, -1)]
    return lgamma_zeros + lgamma_ones - lgamma_total - math.log(math.pi)
