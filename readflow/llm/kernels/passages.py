"""Extract a fixed-size, language-agnostic feature vector for each passage in a batch of texts."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from readflow.kernels.spans import ragged_range
from readflow.llm.kernels.arrays import to_binary_column, counts_to_offsets
from readflow.llm.kernels.words import Words, mix64, window_hashes

# Byte classes for the histogram: one per punctuation mark, then the groups below, then a catch-all class.
_BYTE_GROUPS = [
    *(mark.encode() for mark in string.punctuation),
    *(
        chars.encode()
        for chars in (
            "aeiou",
            "bcdfghjklmnpqrstvwxyz",
            string.ascii_uppercase,
            string.digits,
        )
    ),
    b" ",
    b"\n",
    b"\t\r",
    bytes(range(0x80, 0xC0)),
    bytes(range(0xC0, 0xE0)),
    bytes(range(0xE0, 0x100)),
]
_BYTE_CLASS = np.array(
    [
        next(
            (i for i, group in enumerate(_BYTE_GROUPS) if byte in group),
            len(_BYTE_GROUPS),
        )
        for byte in range(256)
    ],
    np.uint8,
)
_MAX_WORD_LENGTH = 20
_WORD_BUCKETS = 64
N_FEATURES = len(_BYTE_GROUPS) + 1 + _MAX_WORD_LENGTH + _WORD_BUCKETS + 6


def passage_features(
    texts: pa.Array, passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split each text evenly into passages of at most ``passage_words`` words and compute their features.

    Returns the feature matrix and each text's row offset into it. The features are the square roots of the relative
    frequencies of byte classes, word lengths and word hash buckets, repetition rates within the passage and its
    text, and the log-scaled word counts of both. A text with no words produces a single all-zero passage.
    """
    words = Words.of(texts)
    hashes, n_words = words.hashes(), words.counts()
    n_passages = np.maximum(-(-n_words // passage_words), 1)
    text_idx, passage_no = ragged_range(n_passages)
    sizes = np.diff(
        np.append(
            words.offsets[text_idx]
            + passage_no * n_words[text_idx] // n_passages[text_idx],
            len(hashes),
        )
    )
    passage_idx = np.repeat(np.arange(len(sizes)), sizes)
    first_byte = np.where(
        passage_no > 0,
        np.append(words.starts, 0)[counts_to_offsets(sizes)[:-1]],
        words.text_offsets[text_idx],
    )
    byte_passage_idx = np.repeat(
        np.arange(len(sizes), dtype=np.int32),
        np.diff(np.append(first_byte, len(words.data))),
    )

    trigrams = mix64(window_hashes(hashes, 3))
    in_passage = passage_idx[:-2] == passage_idx[2:]
    in_text = text_idx[passage_idx[:-2]] == text_idx[passage_idx[2:]]
    adjacent_repeats = passage_idx[1:][
        (hashes[1:] == hashes[:-1]) & (passage_idx[1:] == passage_idx[:-1])
    ]
    repetition_rates = [
        np.bincount(adjacent_repeats, minlength=len(sizes)) / np.maximum(sizes, 1),
        _duplicate_fraction(passage_idx, hashes, len(sizes)),
        _duplicate_fraction(
            passage_idx[:-2][in_passage], trigrams[in_passage], len(sizes)
        ),
        _duplicate_fraction(
            text_idx[passage_idx[:-2][in_text]], trigrams[in_text], len(texts)
        )[text_idx],
    ]
    features = np.column_stack(
        [
            _sqrt_frequencies(
                byte_passage_idx,
                _BYTE_CLASS[words.data],
                len(sizes),
                len(_BYTE_GROUPS) + 1,
            ),
            _sqrt_frequencies(
                passage_idx,
                np.minimum(words.ends - words.starts, _MAX_WORD_LENGTH) - 1,
                len(sizes),
                _MAX_WORD_LENGTH,
            ),
            _sqrt_frequencies(
                passage_idx,
                (hashes % _WORD_BUCKETS).view(np.int64),
                len(sizes),
                _WORD_BUCKETS,
            ),
            *repetition_rates,
            np.log1p(sizes) / np.log1p(passage_words),
            np.log1p(n_words[text_idx]) / 10,
        ]
    )
    return (features * (sizes > 0)[:, None]).astype(np.float32), counts_to_offsets(
        n_passages
    )


def packed_features(texts: pa.Array, passage_words: int) -> pa.Array:
    """Serialize each text's passage feature matrix as float16 bytes."""
    features, offsets = passage_features(texts, passage_words)
    return to_binary_column(features.astype("<f2").ravel(), offsets * N_FEATURES).cast(
        pa.binary()
    )


def _sqrt_frequencies(
    group_ids: np.ndarray, bin_ids: np.ndarray, n_groups: int, n_bins: int
) -> np.ndarray:
    counts = np.bincount(
        group_ids * n_bins + bin_ids, minlength=n_groups * n_bins
    ).reshape(n_groups, n_bins)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _duplicate_fraction(
    group_ids: np.ndarray, hashes: np.ndarray, n_groups: int
) -> np.ndarray:
    """Return the fraction of each group's hashes that duplicate an earlier hash in the group."""
    keys = np.sort((group_ids << 36) | (hashes >> 28).view(np.int64))
    n_duplicates = np.bincount(
        keys[1:][keys[1:] == keys[:-1]] >> 36, minlength=n_groups
    )
    return n_duplicates / np.maximum(np.bincount(group_ids, minlength=n_groups), 1)
