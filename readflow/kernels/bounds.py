"""Exact upper bounds on alignment scores, used to prune most of the dynamic programming.

A run of matches no longer than mismatch/match gains nothing after the following mismatch penalty. An alignment's
score is therefore bounded by the longer k-mers it shares with the target, minus the gap cost of reaching their
diagonals. These k-mers are counted per diagonal with bitwise operations, about 30 bases at a time.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from readflow.kernels.spans import (
    N,
    Spans,
    group_row_indices,
    chunk_rows,
    ragged_range,
    running_sum,
    length_bucket,
)
from readflow.kernels.words import pack_kmers
from readflow.options import Scoring

_WORD = 31
_DIAGONALS_AT_ONCE = 1 << 15
_SHIFTS_AT_ONCE = 1 << 12
_FEWEST_SHIFTS = 4  # fewer shifts do not justify a separate counting pass
_MAX_USEFUL_LENGTH = 1024  # longer sequences share so many k-mers by chance that the bounds are too loose to help


def _max_zero_gain_run(scoring: Scoring) -> int:
    """Return the length of the longest match run between two edits that gives no net score gain."""
    return min(
        min(scoring.mismatch, scoring.cheapest_gap[0]) // scoring.match, _WORD // 2
    )


def _can_apply_bounds(query: Spans, scoring: Scoring) -> np.ndarray:
    return (query.length <= _MAX_USEFUL_LENGTH) & (_max_zero_gain_run(scoring) >= 3)


def _diagonal_gains(
    ours: np.ndarray, length: np.ndarray, theirs: np.ndarray, scoring: Scoring
) -> np.ndarray:
    """Return the maximum score gain per diagonal. Diagonal d aligns query ``ours[0]`` with target ``theirs[d]``."""
    max_run = _max_zero_gain_run(scoring)
    n_diagonals = len(theirs) - len(ours) + 1
    query_kmers = pack_kmers(ours, _WORD)
    target_kmers = pack_kmers(theirs, _WORD)
    counts = np.zeros((n_diagonals, len(length)), np.int16)
    for offset in range(0, len(ours) - max_run, _WORD - max_run):
        overhang = np.clip(offset + _WORD - length, 0, _WORD)
        mismatch_bits = (
            target_kmers[offset : offset + n_diagonals] ^ query_kmers[offset]
        )
        mismatch_bits |= mismatch_bits >> 1
        match_bits = ~mismatch_bits & ((4**_WORD - 4**overhang) // 3)
        run_len = 1
        while run_len <= max_run:
            step = min(run_len, max_run + 1 - run_len)
            match_bits &= match_bits >> (2 * step)
            run_len += step
        counts += np.bitwise_count(match_bits)
    return scoring.match * (counts.astype(np.int32) + max_run) - scoring.cheapest_gap[0]


def _ambiguity_slack(
    ours: np.ndarray, theirs: np.ndarray, scoring: Scoring
) -> np.ndarray:
    """Return the slack the bounds need for N bases, which may be penalized less than a mismatch."""
    slack_per_base = max(
        scoring.match * _max_zero_gain_run(scoring) - scoring.ambiguous, 0
    )
    return slack_per_base * (
        np.count_nonzero(ours == N, axis=0) + np.count_nonzero(theirs == N, axis=0)
    )


def narrow_bands(
    query: Spans,
    target: Spans,
    scoring: Scoring,
    bands: np.ndarray,
    ungapped_score: np.ndarray,
    to_beat: np.ndarray,
) -> np.ndarray:
    """Narrow each band to the diagonals that an alignment from the origin can reach while scoring above ``to_beat``.

    ``ungapped_score`` is the best score on the main diagonal.
    """
    bands = _narrow_shifted_bands(
        query, target, scoring, bands, ungapped_score, to_beat
    )
    eligible = np.flatnonzero((bands > 0) & _can_apply_bounds(query, scoring))
    for bucket in group_row_indices(
        length_bucket(query.length[eligible]), length_bucket(bands[eligible])
    ):
        max_band = bands[eligible[bucket]].max()
        for rows in chunk_rows(eligible[bucket], _DIAGONALS_AT_ONCE // max_band):
            query_codes = query.take(rows).matrix(0)
            target_codes = np.pad(
                target.take(rows).matrix(0, len(query_codes) + max_band),
                ((max_band, 0), (0, 0)),
            )
            gains = _diagonal_gains(
                query_codes, query.length[rows], target_codes, scoring
            )
            threshold = to_beat[rows] - _ambiguity_slack(
                query_codes, target_codes, scoring
            )
            bands[rows] = _viable_band_widths(
                gains,
                query_codes,
                target_codes[max_band:],
                scoring,
                bands[rows],
                ungapped_score[rows],
                threshold,
            )
    return bands


def _narrow_shifted_bands(
    query: Spans,
    target: Spans,
    scoring: Scoring,
    bands: np.ndarray,
    ungapped_score: np.ndarray,
    to_beat: np.ndarray,
) -> np.ndarray:
    """Run a first band-narrowing pass for queries that are suffixes of one another and have the same target.

    A tandem repeat in a read produces one such query per shift. The longest query contains every k-mer that the others
    share with the target, so k-mers are counted once per group.
    """
    bands = bands.copy()
    query_end = query.start + query.length
    max_run = _max_zero_gain_run(scoring)
    eligible = np.flatnonzero((bands > 0) & _can_apply_bounds(query, scoring))
    eligible = eligible[np.lexsort((query.start[eligible], target.start[eligible]))]
    is_group_start = np.diff(
        [query_end[eligible], target.start[eligible], target.length[eligible]],
        prepend=-1,
    ).any(axis=0)
    group_starts = np.flatnonzero(is_group_start)
    n_shifts = np.diff(group_starts, append=len(eligible))
    group_starts = group_starts[n_shifts >= _FEWEST_SHIFTS]
    n_shifts = n_shifts[n_shifts >= _FEWEST_SHIFTS]
    for groups in group_row_indices(
        np.cumsum(n_shifts) // _SHIFTS_AT_ONCE,
        length_bucket(query.length[eligible[group_starts]]),
    ):
        (group, offset), longest = (
            ragged_range(n_shifts[groups]),
            eligible[group_starts[groups]],
        )
        rows = eligible[group_starts[groups][group] + offset]
        query_codes = query.take(longest).matrix(0)
        max_band = bands[rows].max()
        target_codes = np.pad(
            target.take(longest).matrix(0, len(query_codes) + max_band),
            ((len(query_codes) + max_band, 0), (0, 0)),
        )
        group_gains = np.ascontiguousarray(
            _diagonal_gains(query_codes, query.length[longest], target_codes, scoring).T
        )
        lowest_diagonal = len(query_codes) - (
            query.start[rows] - query.start[longest][group]
        )
        gains = np.ascontiguousarray(
            sliding_window_view(group_gains, 2 * max_band + 1, axis=1)[
                group, lowest_diagonal
            ].T
        )
        prefixes = (spans.take(rows).matrix(0, max_run) for spans in (query, target))
        threshold = (
            to_beat[rows] - _ambiguity_slack(query_codes, target_codes, scoring)[group]
        )
        bands[rows] = _viable_band_widths(
            gains, *prefixes, scoring, bands[rows], ungapped_score[rows], threshold
        )
    return bands


def _viable_band_widths(
    gains: np.ndarray,
    ours: np.ndarray,
    theirs: np.ndarray,
    scoring: Scoring,
    bands: np.ndarray,
    ungapped_score: np.ndarray,
    to_beat: np.ndarray,
) -> np.ndarray:
    """Return the maximum distance from the center diagonal of ``gains`` at which a score can exceed ``to_beat``."""
    max_band = len(gains) // 2
    gap_extend = scoring.cheapest_gap[1]
    max_run = _max_zero_gain_run(scoring)
    prefix_matches = np.logical_and.accumulate(
        ours[:max_run] == theirs[: len(ours[:max_run])]
    ).sum(axis=0)
    main_diagonal_bound = np.maximum(
        ungapped_score, scoring.match * prefix_matches + gains[max_band] - gap_extend
    )

    lower_gains = gains[max_band - 1 :: -1]
    upper_gains = gains[max_band + 1 :]
    distance = np.arange(1, max_band + 1, dtype=np.int32)[:, None]
    cumulative_gains = running_sum(
        lower_gains.clip(0) + upper_gains.clip(0)
    ) + np.maximum(lower_gains, upper_gains).clip(max=0)
    is_viable = cumulative_gains - gap_extend * distance > to_beat - main_diagonal_bound
    return (distance * (is_viable & (distance <= bands))).max(axis=0)


def narrow_targets(
    query: Spans, target: Spans, scoring: Scoring, least: np.ndarray
) -> Spans:
    """Trim each target to the (possibly empty) region containing all local alignments that score ``least`` or more."""
    start, end, (gap_open, gap_extend) = (
        0 * target.length,
        target.length.copy(),
        scoring.cheapest_gap,
    )
    eligible = np.flatnonzero(_can_apply_bounds(query, scoring))
    for bucket in group_row_indices(
        length_bucket(query.length[eligible]), length_bucket(target.length[eligible])
    ):
        sorted_rows = eligible[bucket][np.argsort(target.length[eligible[bucket]])]
        for rows in chunk_rows(
            sorted_rows, 2 * _DIAGONALS_AT_ONCE // (target.length[sorted_rows[-1]] + 1)
        ):
            query_codes = query.take(rows).matrix(0)
            target_codes = np.pad(
                target.take(rows).matrix(0),
                ((len(query_codes), len(query_codes)), (0, 0)),
            )
            gains = (
                _diagonal_gains(
                    query_codes, query.length[rows], target_codes, scoring
                ).clip(0)
                - gap_extend
            )
            sums = np.pad(gains.T.cumsum(axis=1, dtype=np.int32), ((0, 0), (1, 0)))
            suffix_max = np.maximum.accumulate(sums[:, :0:-1], axis=1)[:, ::-1]
            upper_bound = suffix_max - np.minimum.accumulate(sums[:, :-1], axis=1)
            is_viable = (
                upper_bound
                >= (
                    least[rows]
                    - gap_open
                    - gap_extend
                    - _ambiguity_slack(query_codes, target_codes, scoring)
                )[:, None]
            )
            end[rows] = np.minimum(
                len(gains) - is_viable[:, ::-1].argmax(axis=1), end[rows]
            ) * is_viable.any(axis=1)
            start[rows] = np.clip(
                is_viable.argmax(axis=1) - len(query_codes), 0, end[rows]
            )
    return target.between(start, end)
