"""Task-local search for benchmark passages: a q-gram filter followed by banded alignment.

By the q-gram lemma, a window of ``w`` characters that occurs in a text with ``k`` edits shares at
least ``w + 1 - q (k + 1)`` q-grams with it, and they lie on ``k + 1`` adjacent diagonals of the
comparison matrix. Diagonals are grouped into strips of that width, and two adjacent strips form a
band, so one band contains all of them. The filter therefore has no false negatives
(Rasmussen et al., 2006).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from kitchenwatch.llm.arrays import (
    byte_mask,
    sliding_uint64,
    split_by_budget,
    concat_ranges,
    find_runs,
    hash_to_slots,
)
from kitchenwatch.llm.texts import normalize_texts, narrow_to_bytes

# Batch sizes that bound per-task memory, however long or repetitive a text is.
HITS_AT_ONCE = 2**19
ALIGNMENT_BATCH_SIZE = 2**12

# A hit is packed into one integer: text position in these low bits, diagonal in the high bits.
_POSITION_BITS = 21
# An alignment score is packed likewise: starting diagonal in these low bits, edit count above.
_ORIGIN_BITS = 12


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for matching a text against a benchmark item, after both are normalized.

    Attributes:
        window_chars: Number of item characters that must match. Shorter items must match in full.
        window_step: Stride between consecutive windows of an item.
        edit_rate: Edits allowed per window character, capped so that one q-gram stays intact.
        min_chars: Minimum item length. Shorter items are skipped to avoid false positives.
        q: The length of a q-gram, at most 8.
    """

    window_chars: int = 100
    window_step: int = 10
    edit_rate: float = 0.1
    min_chars: int = 30
    q: int = 8

    def __post_init__(self):
        if not 1 <= self.q <= min(8, self.min_chars, self.window_chars):
            raise ValueError(
                "q must be from 1 to 8, and no more than min_chars and window_chars"
            )
        if self.window_step < 1 or not 0 <= self.edit_rate * self.window_chars < 1_000:
            raise ValueError(
                "window_step must be positive, and a window allow 0 to 999 edits"
            )

    def edit_budget(self, window_size: np.ndarray | int) -> np.ndarray:
        edits_by_rate = np.floor(window_size * self.edit_rate + 1e-9).astype(int)
        return np.minimum(edits_by_rate, window_size // self.q - 1)


class Passage(NamedTuple):
    """A text span, from code point ``start`` to ``end``, covered by one item's matching windows."""

    row: int
    item: int
    start: int
    end: int
    edits: int


class BenchmarkIndex:
    """An inverted q-gram index of benchmark items, each with a disjoint range of diagonals."""

    def __init__(self, texts: pa.Array, config: MatchConfig):
        normalized = normalize_texts(texts).characters
        lengths = np.where(
            normalized.lengths - 2 >= config.min_chars, normalized.lengths - 2, 0
        )
        self.matching = config
        self.items = normalized.slices(1, lengths)
        self.strip = int(config.edit_budget(config.window_chars)) + 1
        self.windows = np.minimum(lengths, config.window_chars)
        self.least_hits = (
            self.windows + 1 - config.q * (config.edit_budget(self.windows) + 1)
        )
        self.fewest_hits = self.least_hits[lengths > 0].min(initial=config.window_chars)

        spans = ((lengths + 2**_POSITION_BITS) // self.strip + 3) * self.strip
        self.first_diagonals = np.cumsum(spans) - spans
        self.main_diagonals = self.first_diagonals + lengths

        gram_counts = np.maximum(lengths - config.q + 1, 0)
        item = np.repeat(np.arange(len(lengths)), gram_counts)
        offset = concat_ranges(0, gram_counts)
        self.bits = min(24, (16 * len(item) + 1).bit_length())
        slot = self._slots(self.items.values)[self.items.starts[item] + offset]
        diagonals = self.main_diagonals[item] - offset
        self.postings = diagonals[np.argsort(slot, kind="stable")] << _POSITION_BITS
        self.slot_sizes = np.bincount(slot, minlength=2**self.bits).astype(np.int32)
        self.slot_starts = np.cumsum(self.slot_sizes, dtype=np.int32) - self.slot_sizes

    def passages(self, texts: pa.Array) -> list[Passage]:
        """Find benchmark passages in ``texts``, each with the edit distance of its best window."""
        normalized = normalize_texts(texts)
        # No alignment can span this much padding, so the texts can be searched as one array.
        padding = 4 * self.strip
        padded = normalized.characters.padded(padding, padding)
        matches: list[Passage] = []
        for item, start, end, edits in _merge(
            self._matching_windows(padded.values)
        ).T.tolist():
            row = int(np.searchsorted(padded.offsets, start, "right")) - 1
            origins = normalized.origins(row)
            row_start = padded.offsets[row] + padding
            start, last = np.clip(
                [start - row_start, end - 1 - row_start], 1, len(origins) - 2
            )
            matches.append(
                Passage(row, item, int(origins[start]), int(origins[last]) + 1, edits)
            )
        return matches

    def _slots(self, characters: np.ndarray) -> np.ndarray:
        """Hash q-grams to slots. Collisions cause false hits, which only cost alignment time."""
        return hash_to_slots(
            sliding_uint64(narrow_to_bytes(characters)) & byte_mask(self.matching.q),
            self.bits,
        )

    def _matching_windows(self, text: np.ndarray) -> np.ndarray:
        """Return rows of item, start, end and edits, with one column per match in ``text``."""
        matches = [np.zeros((4, 0), np.int64)]
        for chunk_start, hits in self._hits(text):
            item, offset, position = self._promising_windows(hits)
            for window_size in np.unique(self.windows[item]).tolist():
                indices = np.flatnonzero(self.windows[item] == window_size)
                for batch in np.array_split(
                    indices, len(indices) // ALIGNMENT_BATCH_SIZE + 1
                ):
                    starts = chunk_start + position[batch]
                    matches.append(
                        self._align(
                            text, item[batch], offset[batch], starts, window_size
                        )
                    )
        return np.hstack(matches)

    def _hits(self, text: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the start offset and sorted hits of each chunk. Chunks overlap by a window."""
        slot = self._slots(text)
        sizes = self.slot_sizes.take(slot)
        overlap = self.matching.window_chars + self.strip
        for batch in split_by_budget(sizes + 1, HITS_AT_ONCE):
            chunk = slice(batch.start, batch.stop + overlap)
            positions = np.flatnonzero(sizes[chunk] > 0)
            counts = sizes[chunk][positions]
            hits = self.postings.take(
                concat_ranges(self.slot_starts[slot[chunk][positions]], counts)
            )
            hits += np.repeat(positions * (2**_POSITION_BITS + 1), counts)
            hits.sort()
            yield batch.start, hits

    def _promising_windows(
        self, hits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find candidate windows that have enough matching q-grams within a band.

        Returns each window's item, its offset in the item, and the text position that corresponds
        to that offset on the band's lowest diagonal.
        """
        strips = hits // (self.strip << _POSITION_BITS)
        # Hits are sorted, so a band has n hits if the n-th is at most one strip past the first.
        nth_strips = strips[self.fewest_hits - 1 :]
        bands = np.unique(
            strips[np.flatnonzero(nth_strips - strips[: len(nth_strips)] <= 1)]
        )
        starts = np.searchsorted(strips, bands)
        sizes = np.searchsorted(strips, bands + 2) - starts
        item = np.searchsorted(self.first_diagonals, bands * self.strip, "right") - 1

        band = np.repeat(np.arange(len(bands)), sizes)
        diagonal, position = np.divmod(
            hits[concat_ranges(starts, sizes)], 2**_POSITION_BITS
        )
        hit_keys = np.unique(
            band << 32 | self.main_diagonals[item[band]] + position - diagonal
        )
        run_starts, counts = find_runs(hit_keys >> 32)
        first_hit = hit_keys[run_starts] % 2**32
        last_hit = hit_keys[run_starts + counts - 1] % 2**32

        step = self.matching.window_step
        last_offsets = self.items.lengths - self.windows
        first_steps = np.maximum(first_hit - self.windows[item], 0) // step
        step_counts = (
            -(-np.minimum(last_hit, last_offsets[item]) // step) + 1 - first_steps
        )
        band = np.repeat(np.arange(len(bands)), step_counts)
        item = item[band]
        offset = np.minimum(
            concat_ranges(first_steps, step_counts) * step, last_offsets[item]
        )
        low = band << 32 | offset
        high = low + self.windows[item] - self.matching.q + 1
        hit_counts = np.searchsorted(hit_keys, high) - np.searchsorted(hit_keys, low)
        is_candidate = hit_counts >= self.least_hits[item]
        position = bands[band] * self.strip - self.main_diagonals[item] + offset
        return item[is_candidate], offset[is_candidate], position[is_candidate]

    def _align(
        self,
        text: np.ndarray,
        item: np.ndarray,
        offset: np.ndarray,
        start: np.ndarray,
        window_size: int,
    ) -> np.ndarray:
        """Verify candidates by edit distance in bands widened by the edit budget on both sides."""
        max_edits = int(self.matching.edit_budget(window_size))
        edit_cost = np.int32(2**_ORIGIN_BITS)
        start = start - max_edits
        width = 2 * self.strip + 2 * max_edits
        item_chars = self.items.values[
            self.items.starts[item] + offset + np.arange(window_size)[:, None]
        ]
        text_chars = text.take(
            start + np.arange(window_size + width)[:, None], mode="clip"
        )
        diagonals = np.arange(width, dtype=np.int32)[:, None]
        scores, active = np.repeat(diagonals, len(item), axis=1), np.arange(len(item))
        for row in range(window_size):
            deletion_scores = scores[1:] + edit_cost
            scores += edit_cost * (text_chars[row : row + width] != item_chars[row])
            np.minimum(scores[:-1], deletion_scores, out=scores[:-1])
            scores = (
                np.minimum.accumulate(scores - edit_cost * diagonals)
                + edit_cost * diagonals
            )
            if row % self.strip == 0 or row == window_size - 1:
                in_budget = scores.min(axis=0) < edit_cost * (max_edits + 1)
                scores, item_chars, text_chars = (
                    arr[:, in_budget] for arr in (scores, item_chars, text_chars)
                )
                active = active[in_budget]
                if not len(active):
                    break
        edits, start_diagonal = np.divmod(scores.min(axis=0), edit_cost)
        end = start[active] + window_size + scores.argmin(axis=0)
        return np.array([item[active], start[active] + start_diagonal, end, edits])


def _merge(windows: np.ndarray) -> np.ndarray:
    """Merge windows of the same item that overlap in the text."""
    item, start, end, edits = windows[:, np.lexsort(windows[1::-1])]
    running_max_end = np.maximum.accumulate(item << 32 | end)
    group_starts = np.flatnonzero(
        np.append(-1, running_max_end)[:-1] < (item << 32 | start)
    )
    ends = np.maximum.reduceat(end, group_starts)
    min_edits = np.minimum.reduceat(edits, group_starts)
    return np.array([item[group_starts], start[group_starts], ends, min_edits])
