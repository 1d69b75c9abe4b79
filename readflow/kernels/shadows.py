"""Greedy filtering of ranked chains, vectorized over all reads in a batch.

Each search stops at the first matching chain, and chains with identical intervals are tested only once.
For a read with a chain at every copy of a repeat, the cost is therefore linear rather than quadratic in its chains.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa

from readflow.kernels.batches import KernelOutput, to_int_arrays
from readflow.kernels.spans import chunk_rows, ragged_range
from readflow.options import SearchOptions

_PAIRS_PER_BATCH = 1 << 18


def _find_first_match(
    begin: np.ndarray, end: np.ndarray, predicate: Callable
) -> np.ndarray:
    """For each i, return the first j in ``range(begin[i], end[i])`` that satisfies ``predicate(i, j)``, or -1."""
    result = np.full(len(begin), -1)
    active = np.flatnonzero(begin < end)
    step = 1
    while len(active):
        for chunk in chunk_rows(active, _PAIRS_PER_BATCH // step):
            scan_start = begin[chunk] + step - 1
            parent_idx, offset = ragged_range(np.minimum(end[chunk] - scan_start, step))
            matches = np.flatnonzero(
                predicate(chunk[parent_idx], scan_start[parent_idx] + offset)
            )
            first_match = matches[np.diff(parent_idx[matches], prepend=-1) != 0]
            result[chunk[parent_idx[first_match]]] = (
                scan_start[parent_idx[first_match]] + offset[first_match]
            )
        step *= 2
        active = active[(result[active] < 0) & (begin[active] + step <= end[active])]
    return result


def _label_chain_groups(batch: pa.RecordBatch) -> np.ndarray:
    """Return two IDs per chain: one for its overlap cluster, and one for its (read, interval, ALT flag) combination."""
    read_id, on_alt, *bounds = to_int_arrays(
        batch, "read_id", "on_alt", "q_start", "q_end", "q_latest", "q_earliest"
    )
    # Shift each read into its own coordinate range so that a single sweep handles all reads.
    bounds = np.array(bounds) + np.cumsum(np.diff(read_id, prepend=read_id[0]) != 0) * (
        bounds[1].max() + 1
    )
    order = np.lexsort((on_alt, bounds[1], bounds[0]))
    start, end, max_start, min_end = bounds[:, order]
    ends_before_overlap = (
        np.maximum.accumulate(end)[:-1] < np.minimum.accumulate(min_end[::-1])[::-1][1:]
    )
    labels = np.zeros((2, len(batch)), np.int64)
    labels[0, order[1:]] = np.cumsum(
        ends_before_overlap & (np.maximum.accumulate(max_start)[:-1] < start[1:])
    )
    labels[1, order[1:]] = np.cumsum(np.diff([start, end, on_alt[order]]).any(axis=0))
    return labels


def judge_chains(batch: pa.RecordBatch, options: SearchOptions) -> KernelOutput:
    """Filter chains and assign a ``status`` to those retained. The batch must contain all chains of its reads."""
    labels = _label_chain_groups(batch)
    drop_ratio = Fraction(str(options.drop_ratio))
    order = np.lexsort((*to_int_arrays(batch, "chain_rank"), labels[0]))
    fields = to_int_arrays(
        batch,
        "weight",
        "own_claim",
        "on_alt",
        "q_start",
        "q_end",
        "q_latest",
        "q_earliest",
    )
    (
        cluster_id,
        interval_id,
        weight,
        effective_weight,
        on_alt,
        start,
        end,
        max_start,
        min_end,
    ) = (field[order] for field in (*labels, *fields))
    is_short = end - start < options.max_chain_gap

    def overlaps(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        covers_a, covers_b = (
            (start[j] <= max_start[i]) & (end[j] >= min_end[i])
            for i, j in ((a, b), (b, a))
        )
        return (
            (covers_a | covers_b)
            & (on_alt[a] <= on_alt[b])
            & (is_short[a] | is_short[b])
        )

    def dominates(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        below_drop_ratio = (
            drop_ratio.denominator * effective_weight[b]
            < drop_ratio.numerator * weight[a]
        )
        return below_drop_ratio & (
            weight[a] - effective_weight[b] >= 2 * options.seed_length
        )

    def deduplicate_by_interval(chains: np.ndarray) -> np.ndarray:
        return chains[np.sort(np.unique(interval_id[chains], return_index=True)[1])]

    def find_dominators(kept: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        distinct = deduplicate_by_interval(kept)
        bounds = (
            np.searchsorted(cluster_id[distinct], cluster_id[candidates], side)
            for side in ("left", "right")
        )
        idx = _find_first_match(
            *bounds,
            lambda b, a: overlaps(distinct[a], candidates[b])
            | ~dominates(distinct[a], candidates[b]),
        )
        return np.where(
            (idx >= 0) & dominates(distinct[idx], candidates), distinct[idx], -1
        )

    # A chain not yet rejected by a kept chain can only be dropped if its cluster's top pending chain dominates it.
    is_kept = np.zeros(len(batch), bool)
    pending = np.arange(len(batch))
    while len(pending):
        top_chain = pending[np.searchsorted(cluster_id[pending], cluster_id[pending])]
        is_dominated = dominates(top_chain, pending) & (pending != top_chain)
        accepted = pending[~is_dominated]
        dominated = pending[is_dominated]
        is_kept[accepted], pending = (
            True,
            dominated[find_dominators(accepted, dominated) < 0],
        )

    kept = np.flatnonzero(is_kept)
    dropped = np.flatnonzero(~is_kept)
    distinct_kept = deduplicate_by_interval(kept)
    earlier_bounds = np.searchsorted(
        cluster_id[distinct_kept], cluster_id[kept]
    ), np.searchsorted(distinct_kept, kept)
    is_overlapping = (
        _find_first_match(
            *earlier_bounds, lambda b, a: overlaps(distinct_kept[a], kept[b])
        )
        >= 0
    )

    dominators, first_dropped = np.unique(
        find_dominators(kept, dropped), return_index=True
    )
    later_bounds = np.searchsorted(kept, dominators, "right"), np.searchsorted(
        cluster_id[kept], cluster_id[dominators], "right"
    )
    runners_up = dropped[
        first_dropped[
            _find_first_match(
                *later_bounds, lambda a, b: overlaps(dominators[a], kept[b])
            )
            < 0
        ]
    ]
    status = pa.array(["clear", "overlapping", "runner_up"]).take(
        np.append(is_overlapping, np.full(len(runners_up), 2))
    )
    rows = order[np.append(kept, runners_up)]
    yield np.sort(rows), {"status": status.take(np.argsort(rows))}
