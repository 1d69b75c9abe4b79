"""Colinear chaining: select the sets of seeds within each chain that a single alignment can pass through.

Seeds must be sorted by chain and read position. Each vectorized step processes the n-th seed of every chain.
"""

from __future__ import annotations

import numpy as np

from readflow.kernels.spans import group_row_indices, ragged_range
from readflow.options import SearchOptions


def find_colinear_sets(
    chain_ids: np.ndarray,
    read_pos: np.ndarray,
    ref_pos: np.ndarray,
    length: np.ndarray,
    options: SearchOptions,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the anchor seeds, grouped by colinear set, and a mask of the first seed in each set.

    Keeps each chain's best set, plus any set that has a competitive score or lies mostly outside the best set.
    """
    # Offset the chains into well-separated coordinate ranges so that a single search covers all of them.
    start = read_pos + chain_ids * (
        (read_pos + length).max() + options.max_chain_gap + 1
    )
    end = start + length
    steps = group_row_indices(
        np.arange(len(chain_ids)) - np.searchsorted(chain_ids, chain_ids)
    )
    score, predecessor = _best_predecessors(
        start, end, ref_pos + length, steps, options
    )

    # Assign each seed to the set of the highest-scoring seed whose traceback reaches it.
    set_ids = np.argsort(np.argsort(-score, kind="stable"))
    for seeds in reversed(steps):
        linked = seeds[predecessor[seeds] >= 0]
        np.minimum.at(set_ids, predecessor[linked], set_ids[linked])
    seeds = np.lexsort((set_ids, chain_ids))
    is_set_start = np.diff(set_ids[seeds], prepend=-1) != 0
    first = seeds[is_set_start]
    last = seeds[np.roll(is_set_start, -1)]
    set_idx = np.cumsum(is_set_start) - 1

    best_set = np.searchsorted(chain_ids[first], chain_ids[first])
    match_score = options.scoring.match
    set_score = score[last] - score[first] + match_score * length[first]
    is_competitive = (set_score >= options.drop_ratio * set_score[best_set]) | (
        set_score[best_set] - set_score < 2 * options.seed_score
    )
    overlap = np.minimum(end[last], end[last[best_set]]) - np.maximum(
        start[first], start[first[best_set]]
    )
    has_low_overlap = overlap < options.rival_overlap * (end[last] - start[first])

    # In a tandem repeat a short seed matches on several diagonals, so avoid anchoring the path to any one of them.
    midpoint = start + length // 2
    coverage = np.searchsorted(start, midpoint, "right") - np.searchsorted(
        np.sort(end), midpoint, "right"
    )
    is_anchor = (coverage == 1) | (length >= options.band)
    is_anchor[seeds[np.lexsort((-length[seeds], set_idx))][is_set_start]] = True
    seeds = seeds[is_anchor[seeds] & (is_competitive | has_low_overlap)[set_idx]]
    return seeds, np.diff(set_ids[seeds], prepend=-1) != 0


def _best_predecessors(
    start: np.ndarray,
    end: np.ndarray,
    ref_end: np.ndarray,
    steps: list[np.ndarray],
    options: SearchOptions,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the estimated score of the best path ending at each seed, and the seed's predecessor (-1 if none)."""
    scoring, length = options.scoring, end - start
    first_candidate = np.searchsorted(
        np.maximum.accumulate(end), start - options.max_chain_gap
    )
    score = length * scoring.match
    predecessor = np.full(len(start), -1)
    for seeds in steps:
        seeds = seeds[first_candidate[seeds] < seeds]
        group, offset = ragged_range(seeds - first_candidate[seeds])
        seed = seeds[group]
        candidate = first_candidate[seed] + offset
        read_distance = end[seed] - end[candidate]
        ref_distance = ref_end[seed] - ref_end[candidate]
        min_distance = np.minimum(read_distance, ref_distance)
        gap_len = np.abs(read_distance - ref_distance)
        # Bases between two seeds are assumed to score half as much as bases within a seed.
        gain = (
            scoring.match * (min_distance + np.minimum(min_distance, length[seed])) // 2
        )
        gap_cost = (scoring.deletion_open + scoring.deletion_extend * gap_len) * (
            gap_len > 0
        )
        candidate_score = np.where(
            (min_distance > 0) & (gap_len <= options.max_gap),
            score[candidate] + gain - gap_cost,
            0,
        )
        packed_best = np.maximum.reduceat(
            candidate_score * len(start) + candidate, np.flatnonzero(offset == 0)
        )
        best_score, best_candidate = np.divmod(packed_best, len(start))
        is_better = best_score > score[seeds]
        score[seeds[is_better]], predecessor[seeds[is_better]] = (
            best_score[is_better],
            best_candidate[is_better],
        )
    return score, predecessor
