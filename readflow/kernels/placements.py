"""Kernels for the bounded-difference search: generate lookup keys for reads and verify candidate positions."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from readflow.kernels.alignment import PlacedPaths, get_read_and_window
from readflow.kernels.batches import KernelOutput, is_reverse, to_int_arrays
from readflow.kernels.paths import DELETE, INSERT, MATCH, Paths
from readflow.kernels.spans import (
    N,
    Spans,
    group_row_indices,
    chunk_rows,
    ragged_range,
    length_bucket,
)
from readflow.options import BacktrackOptions

SEED_PROBE = -1
_KEY_BASES_PER_BATCH = 1 << 22


def _enumerate_variants(
    k: int, max_diff: int, min_gap_pos: int, n_read_bases: int
) -> tuple[np.ndarray, np.ndarray]:
    """Enumerate the alignments of k reference bases to ``n_read_bases`` read bases within ``max_diff`` differences.

    For each variant and reference base, return the read position and the delta to add to that base's code.
    """
    variants = []
    gaps = [
        (0, 0),
        *product(
            range(min_gap_pos, k),
            (gap for gap in range(-max_diff, max_diff + 1) if gap),
        ),
    ]
    for gap_pos, gap in gaps:
        read_positions = [pos if pos < gap_pos else pos - gap for pos in range(k)]
        wildcards = [
            pos
            for pos in range(k)
            if gap_pos <= pos < gap_pos + gap or read_positions[pos] >= n_read_bases
        ]
        for n_mismatches in range(max_diff - abs(gap) + 1):
            for mismatch_positions in combinations(
                sorted(set(range(k)) - set(wildcards)), n_mismatches
            ):
                for increments in product(
                    *[range(4)] * len(wildcards), *[range(1, 4)] * n_mismatches
                ):
                    deltas = dict(zip([*wildcards, *mismatch_positions], increments))
                    variants.append(
                        (read_positions, [deltas.get(pos, 0) for pos in range(k)])
                    )
    read_positions, deltas = (np.array(column) for column in zip(*variants))
    return read_positions.clip(0, n_read_bases - 1), deltas


def search_keys(
    batch: pa.RecordBatch, k: int, options: BacktrackOptions, thorough: bool
) -> KernelOutput:
    """Generate each read's probe k-mers. Any d + 1 probes, taken cheapest first, find all placements with d differences.

    Each k-base segment is a probe. If ``thorough``, the segment and its one-difference variants form a second probe.
    SEED_PROBE alone finds every placement: it covers the read prefix and all variants allowed in the seed. It is
    always emitted for reads with too few segments.
    """
    seq, (max_diff,) = Spans.of(batch["seq"]), to_int_arrays(batch, "max_diff")
    weights = 4 ** np.arange(k)

    def emit_keys(
        rows: np.ndarray,
        offset: np.ndarray | int,
        probe: np.ndarray | int,
        *variant_args: int,
    ) -> KernelOutput:
        if len(rows) == 0:
            return
        (positions, deltas), (rows, offset, probe) = _enumerate_variants(
            k, *variant_args
        ), np.broadcast_arrays(rows, offset, probe)
        for chunk in chunk_rows(
            np.arange(len(rows)), _KEY_BASES_PER_BATCH // positions.size
        ):
            bases = (
                seq.codes[(seq.start[rows] + offset)[chunk, None, None] + positions]
                + deltas
            ).reshape(-1, k) & 3
            forward = bases @ weights[::-1]
            revcomp = (3 - bases) @ weights
            idx = np.repeat(chunk, len(positions))
            kmer = np.minimum(forward, revcomp)
            flipped = revcomp < forward
            yield rows[idx], {
                "probe": probe[idx],
                "offset": offset[idx],
                "kmer": kmer,
                "flipped": flipped,
            }

    exact_args = 0, 0, k
    rows, segment = ragged_range(seq.length // k)
    yield from emit_keys(rows, segment * k, 2 * segment, *exact_args)
    # An insertion variant needs the reference base after its segment, so the read must extend past the segment.
    has_variants = ((segment + 1) * k < seq.length[rows]) & thorough
    yield from emit_keys(
        rows[has_variants],
        segment[has_variants] * k,
        2 * segment[has_variants] + 1,
        1,
        1,
        k,
    )

    # If the seed fits a second, exact k-mer, the first needs one fewer difference.
    max_seed_diff = options.max_seed_differences
    second_offset = k + max_seed_diff - 1
    needs_seed = (seq.length // k <= max_diff) | thorough
    fits_second = (np.minimum(seq.length, options.seed_length) >= second_offset + k) & (
        max_seed_diff > 0
    )
    two_kmer_rows = np.flatnonzero(needs_seed & fits_second)
    one_kmer_rows = np.flatnonzero(needs_seed & ~fits_second)
    yield from emit_keys(two_kmer_rows, second_offset, SEED_PROBE, *exact_args)
    yield from emit_keys(
        two_kmer_rows,
        0,
        SEED_PROBE,
        max_seed_diff - 1,
        options.gap_margin,
        second_offset,
    )
    yield from emit_keys(
        one_kmer_rows,
        0,
        SEED_PROBE,
        max_seed_diff,
        options.gap_margin,
        k + max_seed_diff,
    )


class _Placements(NamedTuple):
    """Placements for some ``candidates`` of a batch. ``gap`` is positive for a deletion, negative for an insertion."""

    candidates: np.ndarray
    first_shift: (
        np.ndarray | int
    )  # diagonal of the first base, relative to the candidate's diagonal
    gap: np.ndarray | int
    gap_at: np.ndarray
    mismatches: np.ndarray


class _CandidateBatch:
    """Candidates with similar read lengths, one per column. ``start`` is each diagonal's offset in its window."""

    def __init__(
        self,
        query: Spans,
        target: Spans,
        start: np.ndarray,
        reverse: np.ndarray,
        options: BacktrackOptions,
    ):
        self.length = query.length
        self.start = start
        self.window_length = target.length
        self.options = options
        self.reach = options.max_gap_length
        self.ours = query.matrix(N)
        flanked_target = target.between(
            start - self.reach, start + self.length + self.reach
        )
        self.theirs = flanked_target.matrix(N, len(self.ours) + 2 * self.reach)
        pos = np.arange(len(self.ours))[:, None]
        self.in_read, self.unknown = pos < self.length, self.ours == N
        self.in_seed = self.in_read & (
            np.where(reverse, self.length - 1 - pos, pos) < options.seed_length
        )

    def _mismatches(self, shift: int) -> np.ndarray:
        target_bases = self.theirs[self.reach + shift :][: len(self.ours)]
        return ((self.ours != target_bases) | self.unknown) & self.in_read

    def _is_inside(self, first_shift: int, last_shift: int) -> np.ndarray:
        return (self.start + first_shift >= 0) & (
            self.start + last_shift + self.length <= self.window_length
        )

    def placements(self, max_diff: np.ndarray) -> Iterator[_Placements]:
        """Yield placements within ``max_diff`` differences, trying gaps only if they could approach the ungapped score."""
        options = self.options
        ungapped = self._mismatches(0)
        n_mismatches = ungapped.sum(axis=0)
        n_seed_mismatches = (ungapped & self.in_seed).sum(axis=0)
        is_valid = (
            (n_mismatches <= max_diff)
            & (n_seed_mismatches <= options.max_seed_differences)
            & self._is_inside(0, 0)
        )
        yield _Placements(
            np.flatnonzero(is_valid),
            0,
            0,
            self.length[is_valid],
            n_mismatches[is_valid],
        )

        min_gap_penalty = options.gap_open_penalty + options.gap_extend_penalty
        try_gaps = ~is_valid | (
            (n_mismatches + 1) * options.mismatch_penalty >= min_gap_penalty
        )
        for gap_length, sign in product(
            range(1, min(self.reach, max_diff.max()) + 1), (-1, 1)
        ):
            shift = sign * gap_length
            shifted = self._mismatches(sign * gap_length)
            is_feasible = (
                try_gaps
                & (gap_length <= max_diff)
                & ((ungapped & shifted).sum(axis=0) <= max_diff)
            )
            for first_shift, last_shift, head, tail in (
                (0, shift, ungapped, shifted),
                (shift, 0, shifted, ungapped),
            ):
                idx = np.flatnonzero(
                    is_feasible & self._is_inside(first_shift, last_shift)
                )
                if len(idx):
                    masks = head[:, idx], tail[:, idx], self.in_seed[:, idx]
                    gap_pos, mismatches = _find_best_gap(
                        *masks, self.length[idx], last_shift - first_shift, options
                    )
                    keep = mismatches + gap_length <= max_diff[idx]
                    yield _Placements(
                        idx[keep],
                        first_shift,
                        last_shift - first_shift,
                        gap_pos[keep],
                        mismatches[keep],
                    )


def check_candidates(batch: pa.RecordBatch, options: BacktrackOptions) -> KernelOutput:
    """Yield the valid placements that start or end on each row's ``diagonal``, with the penalty as ``score``.

    Placements more than one mismatch worse than their read's best in the batch cannot be near-best and are dropped.
    """
    query, target = get_read_and_window(batch)
    read_id, diagonal, window_start, max_diff = to_int_arrays(
        batch, "read_id", "diagonal", "window_start", "max_diff"
    )
    start = diagonal - window_start
    reverse = is_reverse(batch)
    for bucket in group_row_indices(length_bucket(query.length)):
        candidates = _CandidateBatch(
            query.take(bucket),
            target.take(bucket),
            start[bucket],
            reverse[bucket],
            options,
        )
        hits = _Placements(
            *np.hstack(
                [
                    np.broadcast_arrays(*part)
                    for part in candidates.placements(max_diff[bucket])
                ]
            )
        )
        hits, penalty = _filter_near_best(
            hits, read_id[bucket[hits.candidates]], options
        )
        rows, hit_idx, n_inserted = (
            bucket[hits.candidates],
            np.arange(len(hits.gap)),
            np.maximum(-hits.gap, 0),
        )
        tail_length = query.length[rows] - hits.gap_at - n_inserted
        operations = (
            (MATCH, hits.gap_at),
            (INSERT, n_inserted),
            (DELETE, hits.gap),
            (MATCH, tail_length),
        )
        paths = Paths.joined(
            *(Paths.single(hit_idx, op, lengths) for op, lengths in operations)
        )
        alignments = PlacedPaths(
            rows,
            query.take(rows),
            target.take(rows),
            0 * hit_idx,
            start[rows] + hits.first_shift,
            paths,
        )
        yield alignments.report(batch, penalty)


def _filter_near_best(
    hits: _Placements, read_id: np.ndarray, options: BacktrackOptions
) -> tuple[_Placements, np.ndarray]:
    """Return the placements within one mismatch of their read's minimum penalty in ``hits``, and their penalties."""
    gap_penalty = (
        options.gap_open_penalty + options.gap_extend_penalty * np.abs(hits.gap)
    ) * (hits.gap != 0)
    penalty = hits.mismatches * options.mismatch_penalty + gap_penalty
    _, first_idx, read_idx = np.unique(read_id, return_index=True, return_inverse=True)
    min_penalty = penalty[first_idx]
    np.minimum.at(min_penalty, read_idx, penalty)
    is_near_best = penalty <= min_penalty[read_idx] + options.mismatch_penalty
    return (
        _Placements(*(column[is_near_best] for column in hits)),
        penalty[is_near_best],
    )


def _find_best_gap(
    head: np.ndarray,
    tail: np.ndarray,
    in_seed: np.ndarray,
    length: np.ndarray,
    gap: int,
    options: BacktrackOptions,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position of the deletion (positive ``gap``) or insertion that minimizes mismatches, and their count.

    ``head`` and ``tail`` are the mismatch masks for the diagonals before and after the gap.
    """
    gap_start = np.arange(len(head) + 1)
    gap_end = np.minimum(gap_start + max(-gap, 0), len(head))

    def prefix_sum(mask: np.ndarray) -> np.ndarray:
        return np.cumulative_sum(mask, axis=0, dtype=np.int32, include_initial=True)

    def count_outside_gap(head_mask: np.ndarray, tail_mask: np.ndarray) -> np.ndarray:
        tail_counts = prefix_sum(tail_mask)
        return prefix_sum(head_mask) + tail_counts[-1] - tail_counts[gap_end]

    seed_counts = prefix_sum(in_seed)
    between_seed_bases = np.pad(in_seed[:-1] & in_seed[1:], ((1, 1), (0, 0)))
    seed_gap_length = (
        gap * between_seed_bases if gap > 0 else seed_counts[gap_end] - seed_counts
    )
    is_valid = (
        count_outside_gap(head & in_seed, tail & in_seed) + seed_gap_length
        <= options.max_seed_differences
    )
    is_valid &= (gap_start[:, None] >= options.gap_margin) & (
        gap_start[:, None] + max(-gap, 0) <= length - options.gap_margin
    )
    mismatches = np.where(
        is_valid, count_outside_gap(head, tail), np.iinfo(np.int32).max // 2
    )
    return mismatches.argmin(axis=0), mismatches.min(axis=0)
