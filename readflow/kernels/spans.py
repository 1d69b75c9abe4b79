"""Batches of base sequences stored as views into a shared NumPy buffer."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

N = 4  # A, C, G and T are encoded as 0 to 3
_LETTERS = np.frombuffer(b"ACGTN", np.uint8)
_CODES = bytes(
    b"ACGT".index(letter) if letter in b"ACGT" else N for letter in range(256)
)


def ragged_range(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand each index i into ``counts[i]`` entries and return their parent indices and zero-based offsets."""
    parent_idx = np.repeat(np.arange(len(counts)), counts)
    return parent_idx, np.arange(len(parent_idx)) - np.repeat(
        np.cumsum(counts) - counts, counts
    )


def chunk_rows(rows: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Split ``rows`` into chunks of at most ``size`` to limit memory use per step."""
    size = max(1, size)
    return (rows[start : start + size] for start in range(0, len(rows), size))


def group_row_indices(*keys: np.ndarray) -> list[np.ndarray]:
    """Return the row indices for each distinct combination of ``keys``."""
    order = np.lexsort(keys)
    is_boundary = np.any([np.diff(key[order]) != 0 for key in keys], axis=0)
    return np.split(order, np.flatnonzero(is_boundary) + 1) if len(order) else []


def length_bucket(length: np.ndarray) -> np.ndarray:
    """Assign lengths to power-of-two buckets to limit the padding needed within each bucket."""
    return np.ceil(np.log2(np.maximum(length, 8)))


def running_sum(values: np.ndarray) -> np.ndarray:
    """Compute the cumulative sum along the first axis in place. Unlike ``cumsum``, adding whole rows is vectorized."""
    if values.shape[1] < 200:
        return np.cumsum(values, axis=0, out=values)
    for prev_row, row in zip(values, values[1:]):
        row += prev_row
    return values


class Spans(NamedTuple):
    """Encoded sequences, where sequence i is ``codes[start[i] : start[i] + length[i]]``."""

    codes: np.ndarray
    start: np.ndarray
    length: np.ndarray

    @staticmethod
    def of(strings: pa.Array) -> Spans:
        """Encode a column of normalized bases."""
        strings = strings.cast(pa.large_string())
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            strings.offset : strings.offset + len(strings) + 1
        ]
        text = data[offsets[0] : offsets[-1]].to_pybytes() + b"N"
        return Spans(
            np.frombuffer(text.translate(_CODES), np.uint8),
            offsets[:-1] - offsets[0],
            np.diff(offsets),
        )

    def flipped(self, mask: np.ndarray | bool = True) -> Spans:
        """Reverse-complement the sequences selected by ``mask``, leaving the others unchanged."""
        both_strands = np.concatenate([self.codes, np.minimum(3 - self.codes[::-1], N)])
        return Spans(
            both_strands,
            np.where(mask, len(both_strands) - self.start - self.length, self.start),
            self.length,
        )

    def take(self, rows: np.ndarray) -> Spans:
        return Spans(self.codes, self.start[rows], self.length[rows])

    def between(self, begin: np.ndarray | int, end: np.ndarray) -> Spans:
        return Spans(self.codes, self.start + begin, end - begin)

    def after(self, offset: np.ndarray) -> Spans:
        return self.between(offset, self.length)

    def backwards_from(self, offset: np.ndarray) -> Spans:
        """Reverse the bases before ``offset``. They are also complemented, which does not affect comparing two results."""
        return self.between(0, offset).flipped()

    def around(self, begin: np.ndarray, end: np.ndarray) -> Spans:
        """Return the flanks of each interval: all left flanks (reverse-complemented), then all right flanks."""
        start = np.append(self.start, self.start + end)
        length = np.append(begin, self.length - end)
        return Spans(self.codes, start, length).flipped(
            np.arange(len(start)) < len(begin)
        )

    def at_most(self, max_length: np.ndarray | int) -> Spans:
        return self.between(0, np.minimum(self.length, max_length))

    def matrix(self, fill_value: int, height: int | None = None) -> np.ndarray:
        """Return a matrix with one sequence per column, padded with ``fill_value``."""
        offsets = np.arange(max(1, self.length.max()) if height is None else height)[
            :, None
        ]
        codes = self.codes.take(self.start + offsets, mode="clip")
        return np.where(offsets < self.length, codes, np.uint8(fill_value))

    def flat(self) -> np.ndarray:
        """Concatenate all sequences into one array."""
        shifts = self.start - (np.cumsum(self.length) - self.length)
        return self.codes[np.repeat(shifts, self.length) + np.arange(self.length.sum())]

    def strings(self) -> pa.Array:
        offsets = np.concatenate([[0], np.cumsum(self.length)]).astype(np.int32)
        return pa.StringArray.from_buffers(
            len(self.length), pa.py_buffer(offsets), pa.py_buffer(_LETTERS[self.flat()])
        )
