"""Running sums, previous values and positions per key, without sending a hot key to one task.

A window partitioned by a key sorts all of the key's rows in one task, and adaptive execution does
not split it. Here a hot key is cut into consecutive slices. Each slice is its own window partition
and inherits a summary of the slices before it. Without hot keys the plan is one plain window.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    lit,
    max_by,
    struct,
    when,
)

from kitchenwatch.operators.skew import HotKeys, find_hot_keys, sample_for_hot_keys
from kitchenwatch.runtime import stage

Columns = Mapping[str, Column]

_ROWS_BEFORE = "_rows_before"
_CARRY_TARGET = "_heir"
_CARRIED = "_inherited"


def _build_window_columns(
    window: WindowSpec, sums: Columns, previous: Columns
) -> dict[str, Column]:
    earlier = window.rowsBetween(Window.unboundedPreceding, -1)
    return {
        **{
            name: coalesce(F.sum(value).over(earlier), lit(0))
            for name, value in sums.items()
        },
        **{name: lag(value).over(window) for name, value in previous.items()},
    }


@dataclass(frozen=True)
class Ordering:
    """The rows of each key in rising ``order``, which must not tie within a key.

    An ordering gives right results on any table with its columns. It balances the work for the
    table it was made from, and for any subset of that table.
    """

    keys: Sequence[str]
    order: Sequence[str]
    hot: HotKeys | None
    slice_column: str = field(default_factory=lambda: f"_slice_{uuid.uuid4().hex[:8]}")
    is_split: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        rows: int | None = None,
        prepare: Callable[[DataFrame], DataFrame] | None = None,
    ) -> Ordering:
        """Plan the ordering of ``df``, or of what the row-by-row step ``prepare`` makes of it.

        Planning prepares only a sample. ``rows`` is the rough size of ``df``, and saves a count.
        """
        sample = sample_for_hot_keys(df, rows)
        if sample is not None and prepare:
            sample = prepare(sample)
        return cls(keys, order, find_hot_keys(sample, keys, order))

    def split_by(self, key: str) -> Ordering:
        """The same order and slices, within the finer groups that one more key makes."""
        return replace(self, keys=(*self.keys, key), is_split=True)

    def with_slices(self, df: DataFrame) -> DataFrame:
        """Add the `slice_column`, if one is needed and is not there yet."""
        return (
            self.hot.with_slices(df, self.slice_column)
            if self._lacks_slices(df)
            else df
        )

    def shared(self, df: DataFrame) -> DataFrame:
        """Prepare ``df`` for several steps in a row, which will then share one shuffle.

        With hot keys a step reads its input twice, so each further step would double the work
        before it. The input is therefore stored, together with the `slice_column`.
        """
        return stage(self.with_slices(df)) if self._lacks_slices(df) else df

    def _lacks_slices(self, df: DataFrame) -> bool:
        return self.hot is not None and self.slice_column not in df.columns

    def number(self, df: DataFrame, name: str) -> DataFrame:
        """Add each row's position within its key, from 0: the count of its earlier rows."""
        return self.look_back(df, sums={name: lit(1)})

    def look_back(
        self,
        df: DataFrame,
        sums: Columns | None = None,
        previous: Columns | None = None,
    ) -> DataFrame:
        """Add columns about each row's earlier rows of the same key.

        ``sums`` are totalled over all earlier rows, and are 0 on the first row. ``previous`` are
        taken from the row just before, and are null on the first row.
        """
        sums, previous = sums or {}, previous or {}
        if self.hot is None:
            by_key = Window.partitionBy(*self.keys).orderBy(*self.order)
            return df.withColumns(_build_window_columns(by_key, sums, previous))

        sliced = self.with_slices(df)
        partition = (*self.keys, self.slice_column)
        by_slice = Window.partitionBy(*partition).orderBy(*self.order)
        inherited = col(_CARRIED)
        opens_slice = col(_ROWS_BEFORE) == 0
        completed = {
            name: col(name) + coalesce(inherited[name], lit(0)) for name in sums
        } | {
            name: when(opens_slice, inherited[name]).otherwise(col(name))
            for name in previous
        }
        is_heir = struct(*partition) == col(_CARRY_TARGET)
        return (
            sliced.withColumns(
                _build_window_columns(
                    by_slice, {**sums, _ROWS_BEFORE: lit(1)}, previous
                )
            )
            .join(self._inheritance(sliced, sums, previous), is_heir, "left")
            .withColumns(completed)
            .select(*df.columns, *completed)
        )

    def _inheritance(
        self, sliced: DataFrame, sums: Columns, previous: Columns
    ) -> DataFrame:
        """What precedes each slice of a hot key."""
        position = struct(*self.order)
        heir = col(_CARRY_TARGET)
        summaries = (
            sliced.where(self.hot.is_hot)
            .groupBy(struct(*self.keys, self.slice_column).alias(_CARRY_TARGET))
            .agg(
                *[F.sum(value).alias(name) for name, value in sums.items()],
                *[
                    max_by(value, position).alias(name)
                    for name, value in previous.items()
                ],
            )
        )
        before = _build_window_columns(
            Window.partitionBy(*[heir[key] for key in self.keys]).orderBy(
                heir[self.slice_column]
            ),
            {name: col(name) for name in sums},
            {name: col(name) for name in previous},
        )
        table = summaries.withColumns(before).select(
            heir, struct(*before).alias(_CARRIED)
        )
        # There are at most about two slices per task. A split multiplies them by an unknown
        # number, so then the join is left to be chosen by the measured size.
        return table if self.is_split else broadcast(table)
