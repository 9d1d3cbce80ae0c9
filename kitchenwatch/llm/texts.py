"""Convert batches of texts to byte, character and word arrays. Nulls are treated as empty."""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kitchenwatch.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    byte_mask,
    mix,
    sliding_uint64,
    concat_ranges,
)

SPACE = 0x20
# This byte never occurs in valid UTF-8, so it is a safe start-of-text and end-of-text sentinel.
BOUNDARY = 0xFF

_MASKS = np.array([byte_mask(count) for count in range(9)], np.uint64)


def to_utf8_bytes(texts: pa.Array) -> RaggedArray:
    """Return the UTF-8 bytes of each text."""
    filled = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = filled.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(filled) + 1, 8 * filled.offset)
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def to_lowercase_bytes(texts: pa.Array) -> RaggedArray:
    """Return the UTF-8 bytes of each text, with ASCII letters lowercased."""
    return to_utf8_bytes(pc.ascii_lower(texts))


def as_binary(rows: RaggedArray) -> pa.Array:
    """Return the raw bytes of each row as one Arrow binary value."""
    offsets = (rows.offsets * rows.values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(np.ascontiguousarray(rows.values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(rows), buffers)


class Words:
    """The words in each row of ``data``, split on ASCII whitespace."""

    def __init__(self, data: RaggedArray):
        self._bytes = data.padded(1, 1, SPACE)
        self._in_word = (self._bytes.values != SPACE) & (
            self._bytes.values - np.uint8(9) > 4
        )
        bounds = np.flatnonzero(self._in_word[1:] != self._in_word[:-1]) + 1
        self.starts = RaggedArray(
            bounds[::2], np.searchsorted(bounds[::2], self._bytes.offsets)
        )
        self.sizes = bounds[1::2] - bounds[::2]

    @property
    def counts(self) -> np.ndarray:
        return self.starts.lengths

    def heads(self) -> np.ndarray:
        """Return the first eight bytes of each word, packed into an integer."""
        return sliding_uint64(self._bytes.values)[self.starts.values] & _MASKS.take(
            self.sizes, mode="clip"
        )

    def hashes(self) -> RaggedArray:
        """Return a 64-bit hash of each full word."""
        hashes = mix(self.heads()) + self.sizes.view(np.uint64) * GOLDEN_RATIO_64
        long_word_idx = np.flatnonzero(self.sizes > 8)
        tail_counts = (self.sizes[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, tail_counts)
        offsets = 8 * concat_ranges(1, tail_counts)
        tails = sliding_uint64(self._bytes.values)[
            self.starts.values[word_idx] + offsets
        ]
        tails &= _MASKS.take(self.sizes[word_idx] - offsets, mode="clip")
        np.add.at(hashes, word_idx, mix(mix(tails) + offsets.view(np.uint64)))
        return self.starts.with_values(hashes)

    def to_arrow(self) -> pa.ListArray:
        """Return the words of each row as a list of binary values."""
        words = RaggedArray.of_lengths(self._bytes.values[self._in_word], self.sizes)
        return pa.ListArray.from_arrays(self.starts.offsets, as_binary(words))


def byte_grams(data: RaggedArray, context: int) -> RaggedArray:
    """Pack each byte and the end marker into an n-gram with the preceding ``context`` bytes.

    The earliest byte is the least significant, so shifting right by 8 bits shortens the context.
    """
    padded = data.padded(context, 1, BOUNDARY)
    is_ngram_start = np.ones(len(padded.values), bool)
    is_ngram_start[
        concat_ranges(padded.offsets[1:] - context, np.full(len(data), context))
    ] = False
    ngrams = (sliding_uint64(padded.values) & byte_mask(context + 1))[is_ngram_start]
    return RaggedArray.of_lengths(ngrams.view(np.int64), data.lengths + 1)


class NormalizedTexts(NamedTuple):
    """Texts as lowercase letters and digits, with one space between words and at both ends."""

    characters: RaggedArray
    kept: RaggedArray

    def origins(self, row: int) -> np.ndarray:
        """Return the code point offset in the original text of each character in a row."""
        return np.flatnonzero(self.kept[row]) - 1


def normalize_texts(texts: pa.Array) -> NormalizedTexts:
    """Lowercase texts in any script and collapse punctuation and whitespace to single spaces."""
    padded = [f" {str(row.data, 'utf-8', 'replace')} " for row in to_utf8_bytes(texts)]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    alphabet = np.append(np.arange(256), np.unique(code_points[code_points > 255]))
    lookup = np.zeros(alphabet[-1] + 1, np.uint32)
    lookup[alphabet] = [
        _normalize_character(chr(code_point)) for code_point in alphabet.tolist()
    ]
    normalized = RaggedArray.of_lengths(
        lookup.take(code_points), np.array([len(text) for text in padded])
    )
    keep_mask = normalized.values != SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[normalized.starts] = True
    return NormalizedTexts(
        normalized.where(keep_mask), normalized.with_values(keep_mask)
    )


def _normalize_character(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LMN"
        else SPACE
    )


def narrow_to_bytes(code_points: np.ndarray) -> np.ndarray:
    """Map each code point to one byte. Letters may collide across alphabets, but not within one."""
    narrowed = code_points.astype(np.uint8)
    wide = np.flatnonzero(code_points > 255)
    narrowed[wide] = (code_points[wide] + 37 * (code_points[wide] >> 7)).astype(
        np.uint8
    ) | 0x80
    return narrowed
