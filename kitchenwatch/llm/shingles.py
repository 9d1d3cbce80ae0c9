"""Word shingle sets, and sketches that bound their pairwise overlap."""

import hashlib
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa

from kitchenwatch.llm.arrays import GOLDEN_RATIO_64, RaggedArray, mix
from kitchenwatch.llm.texts import Words, as_binary, to_lowercase_bytes

# A set's bitmap has this many bits per shingle, with the total rounded up to a power of two.
BITS_PER_SHINGLE = 2
# Signature bitmaps have a fixed number of 64-bit words, so a tile can stack them into a matrix.
SIGNATURE_WORDS = 32

SKETCH_TYPE = "struct<size bigint, digest binary, bitmap binary, signature binary, prefix array<bigint>>"


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> RaggedArray:
    """Return the sorted, distinct 64-bit hashes of each text's ``shingle_size``-word shingles.

    A shorter text yields a single shingle of all its words. A text without words yields none.
    """
    word_hashes = Words(to_lowercase_bytes(texts)).hashes()
    padded = word_hashes.padded(0, shingle_size - 1)
    rolling_hashes = padded.values.copy()
    for offset in range(1, shingle_size):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes[:-offset] += padded.values[offset:]
    counts = np.maximum(
        word_hashes.lengths - shingle_size + 1, np.minimum(word_hashes.lengths, 1)
    )
    return padded.with_values(mix(rolling_hashes)).slices(0, counts).sorted_rows(1)


def min_required_overlap(
    size: np.ndarray, other_size: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return the minimum overlap for sets of these sizes to reach the Jaccard ``threshold``."""
    return -(
        -(size + other_size) * threshold.numerator // sum(threshold.as_integer_ratio())
    )


def build_sketches(
    sets: RaggedArray, frequent_shingles: pd.Index, threshold: Fraction
) -> pa.Array:
    """Build a `SKETCH_TYPE` sketch of each set for the similarity join.

    Prefix filtering needs a global shingle order: by hash, with ``frequent_shingles`` last in the
    order given. The prefixes of two similar sets then share a shingle (Chaudhuri et al., 2006).
    """
    sizes = sets.lengths
    ranks = frequent_shingles.get_indexer(sets.values.view(np.int64)) + 1
    rarest_first = sets.values[
        np.argsort(sets.row_numbers() << 32 | ranks, kind="stable")
    ]
    max_unmatched = (
        sizes * (threshold.denominator - threshold.numerator) // threshold.denominator
    )
    bitmap_words = 2 ** np.ceil(
        np.log2(np.maximum(BITS_PER_SHINGLE * sizes / 64, 1))
    ).astype(np.int64)
    fields = {
        "size": pa.array(sizes),
        "digest": pa.array(
            [hashlib.sha256(row).digest()[:16] for row in sets], pa.binary()
        ),
        "bitmap": as_binary(build_bitmaps(sets, bitmap_words)),
        "signature": as_binary(
            build_bitmaps(sets, np.full(len(sets), SIGNATURE_WORDS))
        ),
        "prefix": sets.with_values(rarest_first)
        .slices(0, max_unmatched + (sizes > 0))
        .to_arrow(),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def build_bitmaps(sets: RaggedArray, bitmap_words: np.ndarray) -> RaggedArray:
    """Build an XOR bitmap of ``bitmap_words`` 64-bit words (a power of two) for each set.

    Each shingle flips one bit. Shared shingles cancel out, so the Hamming distance between two
    bitmaps is at most the size of the sets' symmetric difference. This gives an upper bound on
    their overlap (Sandes et al., 2020).
    """
    bitmaps = RaggedArray.of_lengths(
        np.zeros(bitmap_words.sum(), np.uint64), bitmap_words
    )
    word_indices = (sets.values >> 6).view(np.int64) & np.repeat(
        bitmap_words - 1, sets.lengths
    )
    word_indices += np.repeat(bitmaps.starts, sets.lengths)
    np.bitwise_xor.at(bitmaps.values, word_indices, np.uint64(1) << (sets.values & 63))
    return bitmaps


def differing_bits(first: bytes, second: bytes) -> int:
    """Return the Hamming distance after XOR-folding the wider bitmap to the narrower width."""
    width = min(len(first), len(second))
    difference = 0
    for bitmap in (first, second):
        for start in range(0, len(bitmap), width):
            difference ^= int.from_bytes(bitmap[start : start + width])
    return difference.bit_count()


def intersection_sizes(left_sets: RaggedArray, right_sets: RaggedArray) -> np.ndarray:
    """Compute the exact intersection size of each pair by merging its two sorted arrays."""
    merged = (
        np.sort(np.concatenate(pair), kind="stable")
        for pair in zip(left_sets, right_sets)
    )
    return np.array(
        [np.count_nonzero(hashes[1:] == hashes[:-1]) for hashes in merged], np.int64
    )
