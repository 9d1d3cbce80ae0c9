"""Mix sources to target sizes when a document can belong to several of them.

Documents with the same set of sources form a pattern. A flow that minimizes repetition
(`quotas.solve_word_flow`) allocates each pattern's words to its sources. A pattern's documents are
then concatenated in a seeded order, once per epoch, and its sources take consecutive intervals of
that sequence. No document is therefore repeated before all others in its pattern have been used.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    broadcast,
    coalesce,
    col,
    concat,
    floor,
    lit,
    struct,
    transform,
)

from kitchenwatch.llm.quotas import Pattern, Source, solve_word_flow, source_order
from kitchenwatch.llm.rows import SEED, draw
from kitchenwatch.operators.skew import slice_count
from kitchenwatch.runtime import create_small_df, stage

MAX_PATTERNS = 100_000

_INTERVALS_TYPE = "array<struct<source string, low double, high double>>"


@dataclass(frozen=True)
class SourcePool:
    """Documents with a seeded random sort key, and their word totals by pattern.

    The key range is split into slices, and word counts are pre-aggregated per slice. A document's
    offset then needs a running sum over only its own slice, however large its source is.
    """

    rows: DataFrame
    slices: DataFrame
    pattern_sizes: Mapping[Pattern, int]

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        sources: Column,
        size: Column,
        identity: Sequence[str] = ("doc_id",),
        seed: int = SEED,
        max_patterns: int = MAX_PATTERNS,
    ) -> SourcePool:
        """Build a pool from ``docs``, given each one's ``sources`` array and ``size`` in words.

        The ``identity`` columns and the seed determine the order. A null source is treated like any
        other, a null array means no sources, and a null size is 0. The flow is solved on the driver
        from one total per pattern, so exceeding ``max_patterns`` raises a ValueError.
        """
        spark = docs.sparkSession
        random_key = draw(*identity, seed=seed)
        source_array = coalesce(sources, array()).cast("array<string>")
        rows = docs.select(
            struct("*").alias("row"),
            array_sort(array_distinct(source_array)).alias("pattern"),
            coalesce(size, lit(0)).cast("bigint").alias("size"),
            random_key.alias("luck"),
            floor(random_key * slice_count(spark)).alias("slice"),
        )
        slices = stage(
            rows.groupBy("pattern", "slice").agg(F.sum("size").alias("words"))
        )
        totals = (
            slices.groupBy("pattern")
            .agg(F.sum("words"))
            .limit(max_patterns + 1)
            .collect()
        )
        if len(totals) > max_patterns:
            raise ValueError(
                f"the documents have more than {max_patterns} sets of sources"
            )
        totals.sort(
            key=lambda total: [source_order(source) for source in total.pattern]
        )
        return cls(rows, slices, {tuple(pattern): words for pattern, words in totals})

    @property
    def source_sizes(self) -> dict[Source, int]:
        """The word count each source can supply without repetition, sorted by `source_order`."""
        sizes: Counter[Source] = Counter()
        for pattern, words in self.pattern_sizes.items():
            sizes.update(dict.fromkeys(pattern, words))
        return {source: sizes[source] for source in sorted(sizes, key=source_order)}

    def mix(
        self, quotas: Mapping[Source, float], max_epochs: int, output: str = "uses"
    ) -> DataFrame:
        """Return every document, with the ``epoch`` and ``source`` of each use in ``output``.

        Documents are sampled whole, at most ``max_epochs`` times, and never if they have no words.
        Each use is assigned to the interval containing its midpoint, so intervals are accurate to
        half a document at either end. Duplicate rows are separate documents. An existing ``output``
        column is replaced. The result does not depend on how the documents are partitioned.
        """
        flows = solve_word_flow(self.pattern_sizes, quotas, max_epochs)
        plan_rows = []
        for pattern, allocation in flows.items():
            bounds = [0.0, *accumulate(allocation.values())]
            plan_rows.append(
                (
                    pattern,
                    self.pattern_sizes[pattern],
                    list(zip(allocation, bounds, bounds[1:])),
                )
            )
        plan_schema = (
            f"pattern array<string>, epoch_words bigint, stretches {_INTERVALS_TYPE}"
        )
        plan = create_small_df(self.rows.sparkSession, plan_rows, plan_schema)

        cumulative_words = F.sum("words").over(
            Window.partitionBy("pattern").orderBy("slice")
        )
        offsets = self.slices.withColumn("offset", cumulative_words - col("words"))
        slice_window = Window.partitionBy("pattern", "slice").orderBy("luck", "size")
        end_offset = col("offset") + F.sum("size").over(
            slice_window.rowsBetween(Window.unboundedPreceding, 0)
        )

        def get_epoch_uses(epoch: int) -> Column:
            position = col("middle") + epoch * col("epoch_words")
            matching_intervals = F.filter(
                "stretches",
                lambda interval: (col("size") > 0)
                & (interval["low"] <= position)
                & (position < interval["high"]),
            )
            epoch_col = lit(epoch).alias("epoch")
            return transform(
                matching_intervals,
                lambda interval: struct(epoch_col, interval["source"].alias("source")),
            )

        return (
            self.rows.join(offsets, ["pattern", "slice"])
            .withColumn("middle", end_offset - col("size") / 2)
            .join(broadcast(plan), "pattern")
            .select(
                col("row").withField(
                    output, concat(*map(get_epoch_uses, range(max_epochs)))
                )
            )
            .toDF("row")
            .select("row.*")
        )
