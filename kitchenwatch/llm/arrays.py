"""NumPy helpers for vectorized operations on batches of variable-length rows."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows in a flat array: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        return cls(values, np.append(0, np.cumsum(lengths, dtype=np.int64)))

    @classmethod
    def from_arrow(cls, lists: pa.ListArray | pa.ChunkedArray) -> RaggedArray:
        if isinstance(lists, pa.ChunkedArray):
            lists = lists.combine_chunks()
        return cls.of_lengths(
            lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
        )

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array. Spark has no unsigned types, so uint64 becomes int64."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(self.offsets, values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self[row] for row in range(len(self)))

    @property
    def starts(self) -> np.ndarray:
        return self.offsets[:-1]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def with_values(self, values: np.ndarray) -> RaggedArray:
        return RaggedArray(values, self.offsets)

    def sums(self, addends: np.ndarray) -> np.ndarray:
        """Return the per-row sums of ``addends``, which has one element per value."""
        totals = np.zeros(len(self), np.result_type(addends.dtype, np.int64))
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            addends, self.starts[non_empty], dtype=totals.dtype
        )
        return totals

    def where(self, mask: np.ndarray) -> RaggedArray:
        return RaggedArray.of_lengths(self.values[mask], self.sums(mask))

    def slices(self, starts: np.ndarray | int, lengths: np.ndarray) -> RaggedArray:
        """Return a slice of each row."""
        return RaggedArray.of_lengths(
            self.values[concat_ranges(self.starts + starts, lengths)], lengths
        )

    def padded(self, before: int, after: int, fill: int = 0) -> RaggedArray:
        """Pad both ends of each row with ``fill``."""
        prefix, suffix = (
            np.full(count, fill, self.values.dtype) for count in (before, after)
        )
        segments = [segment for row in self for segment in (prefix, row, suffix)]
        values = np.concatenate([self.values[:0], *segments])
        return RaggedArray.of_lengths(values, self.lengths + before + after)

    def sorted_rows(self, max_repeats: int) -> RaggedArray:
        """Sort each row in ascending order, keeping each value at most ``max_repeats`` times."""
        ordered = self.with_values(self.values.copy())
        for row in ordered:
            row.sort()
        mask = np.ones(len(self.values), bool)
        mask[max_repeats:] = (
            ordered.values[max_repeats:] != ordered.values[:-max_repeats]
        )
        mask[concat_ranges(self.starts, np.minimum(self.lengths, max_repeats))] = True
        return ordered.where(mask)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= _HASH_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _HASH_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def hash_to_slots(keys: np.ndarray, bits: int) -> np.ndarray:
    """Map unsigned 64-bit keys to slots in a hash table of size ``2 ** bits``."""
    hashed = keys * GOLDEN_RATIO_64
    hashed >>= 64 - bits
    return hashed.view(np.int64)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    ends = np.cumsum(lengths, dtype=np.int64)
    indices = np.repeat(starts - (ends - lengths), lengths)
    indices += np.arange(len(indices))
    return indices


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive rows equal in all ``columns``."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(is_start))


def split_by_budget(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield row slices costing at most ``budget``. A row over budget gets its own slice."""
    cum_costs = np.append(0, np.cumsum(costs, dtype=np.int64))
    start = 0
    while start < len(costs):
        end = max(
            start + 1,
            int(np.searchsorted(cum_costs, cum_costs[start] + budget, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each byte offset as a little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def byte_mask(num_bytes: int) -> int:
    """Return a bitmask for the lowest ``num_bytes`` bytes of an integer."""
    return (1 << 8 * num_bytes) - 1
