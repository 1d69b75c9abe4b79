"""Per-passage kernels for substring deduplication. A window is identified by the index of its first word."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from readflow.kernels.batches import KernelOutput, to_int_arrays
from readflow.kernels.spans import ragged_range
from readflow.llm.kernels.arrays import (
    to_binary_column,
    interval_mask,
    counts_to_offsets,
    run_offsets,
)
from readflow.llm.kernels.words import HASH_MULTIPLIERS, Words, window_hashes

_POSITION_MASK = np.uint64(0xFFFFFFFF)


def witnesses(
    batch: pa.RecordBatch, window: int, lengths: Sequence[int]
) -> KernelOutput:
    """Yield the hash of each witness of ``lengths[-1]`` words, with the run of windows that share it.

    A window's witness is its minimizer (the n-gram of ``lengths[0]`` words with the smallest hash), extended within
    the window to each subsequent length.
    """
    words = Words.of(batch["text"])
    hashes = words.hashes()
    row, position, start = _enumerate_windows(words, window)
    witness = _sliding_argmin(
        window_hashes(hashes, lengths[0]), window - lengths[0] + 1
    )[start]
    for length, next_length in pairwise(lengths):
        fits = witness + next_length <= start + window
        witness = np.where(
            fits, witness, np.maximum(start, witness + length - next_length)
        )
    runs = run_offsets(witness)
    first_window = runs[:-1]
    witness_start = witness[runs[:-1]]
    # A hash collision on a short witness only keeps a false candidate longer. A collision on a full window would
    # remove text, so full windows get a second hash.
    is_full_window = lengths[-1] == window
    second_hash = (
        window_hashes(hashes, window, HASH_MULTIPLIERS[1])[witness_start]
        if is_full_window
        else np.zeros(len(witness_start), np.uint64)
    )
    columns = {
        "hash": window_hashes(hashes, lengths[-1])[witness_start].view(np.int64),
        "second_hash": second_hash.view(np.int64),
    }
    yield row[first_window], {
        **columns,
        "first": position[first_window],
        "n": np.diff(runs),
    }


def surviving_passages(batch: pa.RecordBatch, window: int) -> KernelOutput:
    """Split each passage into runs of windows that are still duplicate candidates, i.e. not in ``cleared``."""
    words = Words.of(batch["text"])
    row, position, start = _enumerate_windows(words, window)
    candidates = np.flatnonzero(~_run_mask(words, batch["cleared"])[start])
    runs = run_offsets(start[candidates] - np.arange(len(candidates)), row[candidates])
    first_window = candidates[runs[:-1]]
    n_words = np.diff(runs) + window - 1
    new_start = batch["start"].to_numpy()[row[first_window]] + position[first_window]
    yield row[first_window], {
        "start": new_start,
        "n_words": n_words,
        "text": words.excerpts(start[first_window], n_words),
    }


def cut_runs(texts: pa.Array, runs: pa.ListArray) -> pa.StructArray:
    """Remove the words in ``runs``, and their trailing whitespace, from each text.

    Returns the remaining text with the original and removed word counts.
    """
    words = Words.of(texts)
    removed_words = np.flatnonzero(_run_mask(words, runs))
    row = np.searchsorted(words.offsets, removed_words, "right") - 1
    text_ends = words.text_offsets[1:] - 1
    starts = words.starts[removed_words]
    ends = np.minimum(
        np.append(words.starts, len(words.data))[removed_words + 1], text_ends[row]
    )
    edges = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(words.data)]]
    )
    keep_mask = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
    keep_mask[text_ends] = False
    sizes = (
        np.diff(words.text_offsets)
        - 1
        - np.bincount(row, ends - starts, len(texts)).astype(np.int64)
    )
    text = to_binary_column(words.data[keep_mask], counts_to_offsets(sizes)).cast(
        pa.string()
    )
    columns = [text, words.counts(), np.bincount(row, minlength=len(texts))]
    return pa.StructArray.from_arrays(columns, ["text", "n_words", "n_removed"])


def _enumerate_windows(
    words: Words, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each window's text index, its position in that text, and the batch-wide index of its first word."""
    row, position = ragged_range(np.maximum(words.counts() - window + 1, 0))
    return row, position, words.offsets[row] + position


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window of ``width`` hashes. Ties go to the lowest index."""
    minima = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < width:
        step = min(span, width - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    return (minima & _POSITION_MASK).view(np.int64)


def _run_mask(words: Words, runs: pa.ListArray) -> np.ndarray:
    """Return a mask of the words covered by their text's (first, n) runs."""
    starts, lengths = to_int_arrays(runs.flatten(), "first", "n")
    starts = starts + np.repeat(
        words.offsets[:-1], runs.value_lengths().fill_null(0).to_numpy()
    )
    return interval_mask(len(words.starts), starts, starts + lengths)
