"""Vectorized word splitting and hashing for a batch of texts, without creating a Python object per word."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from readflow.kernels.spans import ragged_range
from readflow.llm.kernels.arrays import (
    to_binary_column,
    to_byte_buffer,
    counts_to_offsets,
    concat_ranges,
)

# The increment and the two multipliers of the SplitMix64 generator. Any odd numbers with well-mixed bits would do.
HASH_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * HASH_MULTIPLIERS[1]
    values = (values ^ (values >> 27)) * HASH_MULTIPLIERS[2]
    return values ^ (values >> 31)


def window_hashes(
    hashes: np.ndarray, length: int, base: int = HASH_MULTIPLIERS[0]
) -> np.ndarray:
    """Return the polynomial hash of each sliding window of ``length`` hashes, indexed by window start.

    Computed by recursive doubling.
    """
    if length == 1:
        return hashes
    half = length // 2
    half_hashes = window_hashes(hashes, half, base)
    combined = half_hashes[:-half] * pow(base, half, 1 << 64) + half_hashes[half:]
    return combined[:-1] * base + hashes[length - 1 :] if length % 2 else combined


class Words(NamedTuple):
    """Word boundaries for a batch of texts, with words indexed consecutively across the batch."""

    data: np.ndarray  # concatenated text bytes, with one space after each text
    text_offsets: np.ndarray  # byte offsets into data
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray  # text i contains the words in [offsets[i], offsets[i + 1])

    @staticmethod
    def of(texts: pa.Array) -> Words:
        texts = texts.cast(pa.large_string()).fill_null("")
        padded = pc.binary_join_element_wise(
            texts, pa.scalar("", texts.type), pa.scalar(" ", texts.type)
        )
        data, text_offsets = to_byte_buffer(padded)
        in_word = (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)
        starts, ends = (
            np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
        )
        return Words(
            data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word, computed in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        sums = mix64(
            uint64_view[self.starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        long_word_idx, chunk_no = ragged_range((lengths[long_words] - 1) // 8)
        word_idx = long_words[long_word_idx]
        byte_offset = 8 * (chunk_no + 1)
        chunks = (
            uint64_view[self.starts[word_idx] + byte_offset]
            & _BYTE_PREFIX_MASKS[np.minimum(lengths[word_idx] - byte_offset, 8)]
        )
        np.add.at(sums, word_idx, mix64(mix64(chunks) + byte_offset.view(np.uint64)))
        return mix64(sums)

    def excerpts(self, first_word: np.ndarray, n_words: np.ndarray) -> pa.Array:
        """Extract ``n_words`` words starting at each ``first_word``, preserving the whitespace between them."""
        starts = self.starts[first_word]
        sizes = self.ends[first_word + n_words - 1] - starts
        return to_binary_column(
            self.data[concat_ranges(starts, sizes)], counts_to_offsets(sizes)
        )
