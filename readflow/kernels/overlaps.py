"""Kernel that classifies mate overlaps to determine whether a read pair can be merged."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa

from readflow.kernels import dynamic
from readflow.kernels.batches import KernelOutput
from readflow.kernels.spans import Spans, group_row_indices, length_bucket
from readflow.options import MergeOptions, Scoring

# Merge outcomes, indexed by status code.
OUTCOMES = (
    "merged",
    "low_score",
    "long_left_end",
    "long_right_end",
    "large_second_score",
    "gapped_overlap",
    "inconsistent_overlap",
    "tandem_overlap",
    "high_error_sum",
)


def classify_overlaps(batch: pa.RecordBatch, options: MergeOptions) -> KernelOutput:
    """Compute the outcome ``code`` for normalized mates ``bases1`` and ``bases2``, plus the ``overlap`` length for code 0."""
    read1 = Spans.of(batch["bases1"])
    read2 = Spans.of(batch["bases2"]).flipped()
    scoring = options.scoring
    ratio = Fraction(str(options.ambiguity_ratio))

    def is_ambiguous(other_score: np.ndarray, best_score: np.ndarray) -> np.ndarray:
        return other_score * ratio.denominator >= best_score * ratio.numerator

    score, end1, end2, suboptimal_score = _find_best_ends(read1, read2, scoring)
    length1, length2 = _min_lengths_for_score(
        read1.backwards_from(end1), read2.backwards_from(end2), score, options
    )
    offset = (end1 - length1) - (end2 - length2)
    reject_masks = [
        score < options.min_score,
        offset < 0,
        read1.length - end1 > read2.length - end2,
        is_ambiguous(suboptimal_score, score),
        length1 != length2,
    ]
    best_score, overlap, second_score, second_overlap = _gapless_overlaps(
        read1, read2, ~np.any(reject_masks, axis=0), scoring
    )
    length_adjusted_score = second_score + scoring.match * (overlap - second_overlap)
    has_shorter_repeat = (second_score >= options.min_score) & is_ambiguous(
        length_adjusted_score, best_score
    )
    reject_masks += [
        (best_score < options.min_score) | (read1.length - overlap != offset),
        np.where(
            second_overlap < overlap,
            has_shorter_repeat,
            is_ambiguous(second_score, best_score),
        ),
    ]
    code = np.select(reject_masks, range(1, len(reject_masks) + 1), default=0)
    yield np.arange(batch.num_rows), {
        "code": code,
        "overlap": pa.array(overlap, mask=code != 0),
    }


def _find_best_ends(read1: Spans, read2: Spans, scoring: Scoring) -> np.ndarray:
    """Return the best local score, its earliest end in each read, and the best score at a distant end position."""
    result = np.zeros((4, len(read1.length)), np.int64)
    for rows, matrices in dynamic.fill_matrix_batches(read1, read2, scoring, None):
        score = matrices.row_best.max(axis=0)
        end = matrices.row_best.argmax(axis=0)
        is_distant = np.abs(np.arange(len(matrices.row_best))[:, None] - end) > -(
            -score // scoring.match
        )
        result[:, rows] = (
            score,
            end,
            matrices.best_column(end),
            np.where(is_distant, matrices.row_best, 0).max(axis=0),
        )
    return result


def _min_lengths_for_score(
    read1: Spans, read2: Spans, score: np.ndarray, options: MergeOptions
) -> np.ndarray:
    """Return the minimum length of each read needed to reach ``score``, measured back from the alignment end."""
    scoring = options.scoring
    result = np.zeros((2, len(score)), np.int64)
    gap_budget = scoring.match * np.minimum(read1.length, read2.length) - score
    bands = dynamic.round_up_bands(
        gap_budget // min(scoring.insertion_extend, scoring.deletion_extend) + 1
    )
    for rows, matrices in dynamic.fill_matrix_batches(
        read1, read2, scoring, bands * (score >= options.min_score)
    ):
        length = matrices.row_best.argmax(axis=0)
        result[:, rows] = length, matrices.best_column(length)
    return result


def _gapless_overlaps(
    read1: Spans, read2: Spans, is_candidate: np.ndarray, scoring: Scoring
) -> np.ndarray:
    """Return the score and length of the two best suffix-prefix overlaps that are shorter than both reads."""
    result = np.zeros((4, len(is_candidate)), np.int64)
    limit = np.minimum(read1.length, read2.length)
    for bucket in group_row_indices(length_bucket(limit[is_candidate])):
        rows = np.flatnonzero(is_candidate)[bucket]
        height = max(2, limit[rows].max())
        suffixes = read1.after(read1.length - height).take(rows).matrix(dynamic.PAD)
        prefixes = read2.take(rows).matrix(dynamic.PAD, height)
        scores = np.zeros((height, len(rows)), np.int64)
        for length in range(1, height):
            overlap_score = dynamic.substitution_scores(
                suffixes[-length:], prefixes[:length], scoring
            ).sum(axis=0)
            scores[length] = np.where(length < limit[rows], overlap_score, 0)
        best_length, second_length = np.argsort(-scores, axis=0, kind="stable")[:2]
        pair = np.arange(len(rows))
        result[:, rows] = (
            scores[best_length, pair],
            best_length,
            scores[second_length, pair],
            second_length,
        )
    return result
