"""Greedy hit selection, vectorized over all reads in a batch.

A batch must contain all hits for its reads, sorted best first within each group, with the interval bounds from
``greedy.interval_fields``.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from readflow.kernels.batches import KernelOutput, to_int_arrays
from readflow.kernels.spans import ragged_range


def _assign_group_ids(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Assign an increasing group ID to each run of consecutive rows with equal ``keys``."""
    codes = np.array(
        [pc.dictionary_encode(batch[key], "encode").indices for key in keys]
    )
    return np.cumsum(np.diff(codes, prepend=0).any(axis=0))


def _offset_bounds_by_group(group_ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Shift each group's bounds into a disjoint range so one sweep handles all groups. Ranking keeps the values small."""
    return np.unique(bounds, return_inverse=True)[1] + group_ids * bounds.size


def _assign_island_ids(bounds: np.ndarray) -> np.ndarray:
    """Assign island IDs so that no two intervals in different islands meet the overlap threshold."""
    order = np.argsort(bounds[0])
    start, end, latest, earliest = bounds[:, order]
    is_separated = (
        np.maximum.accumulate(end)[:-1]
        < np.minimum.accumulate(earliest[::-1])[::-1][1:]
    )
    island_ids = np.zeros_like(order)
    island_ids[order[1:]] = np.cumsum(
        is_separated & (np.maximum.accumulate(latest)[:-1] < start[1:])
    )
    return island_ids


def _find_covering_rows(
    batch: pa.RecordBatch, group_ids: np.ndarray, *axes: str
) -> np.ndarray:
    """Map each row to the first selected row in its group that meets the overlap threshold on all ``axes``.

    Selected rows map to themselves. Each iteration selects the best pending row in every island and compares it
    with its neighbours on the first axis.
    """
    intervals = [
        to_int_arrays(
            batch, f"{axis}_start", f"{axis}_end", f"{axis}_latest", f"{axis}_earliest"
        )
        for axis in axes
    ]
    for bounds in intervals:
        group_ids = _assign_island_ids(
            _offset_bounds_by_group(group_ids, np.array(bounds))
        )
    starts, ends = _offset_bounds_by_group(group_ids, np.array(intervals[0][:2]))
    order = np.argsort(starts)
    first_candidate = np.searchsorted(np.maximum.accumulate(ends[order]), starts)
    n_candidates = np.searchsorted(starts[order], ends, "right") - first_candidate

    covered_by = np.arange(len(batch))
    is_pending = np.ones(len(batch), bool)
    pending = np.argsort(group_ids, kind="stable")
    while len(pending):
        island_ids = group_ids[pending]
        best = pending[np.append(True, island_ids[1:] != island_ids[:-1])]
        is_pending[best] = False
        best_idx, offset = ragged_range(np.maximum(n_candidates[best], 0))
        selected = best[best_idx]
        candidates = order[first_candidate[best][best_idx] + offset]
        is_covered, directions = is_pending[candidates], (
            (selected, candidates),
            (candidates, selected),
        )
        for start, end, latest, earliest in intervals:
            is_covered &= np.logical_or(
                *(
                    (start[b] <= latest[a]) & (end[b] >= earliest[a])
                    for a, b in directions
                )
            )
        covered_by[candidates[is_covered]], is_pending[candidates[is_covered]] = (
            selected[is_covered],
            False,
        )
        pending = pending[is_pending[pending]]
    return covered_by


def _take_from_other_rows(column: pa.Array, indices: np.ndarray) -> pa.Array:
    """Take ``column`` values at ``indices``, returning null where a row points to itself."""
    return column.take(pa.array(indices, mask=indices == np.arange(len(indices))))


def absorb_hits(batch: pa.RecordBatch, keys: Sequence[str]) -> KernelOutput:
    """Compute ``absorbed_by``: the selected hit with the same ``keys`` that covers each hit on both contig and read."""
    covered_by = _find_covering_rows(batch, _assign_group_ids(batch, keys), "ref", "q")
    yield np.arange(len(batch)), {
        "absorbed_by": _take_from_other_rows(batch["hit_id"], covered_by)
    }


def rank_hits(batch: pa.RecordBatch, keys: Sequence[str], close: int) -> KernelOutput:
    """Compute the columns for ``hits.mark_primary``. ``n_close`` counts children within ``close`` of the parent's score."""
    rows, group_ids, (score,) = (
        np.arange(len(batch)),
        _assign_group_ids(batch, keys),
        to_int_arrays(batch, "score"),
    )
    is_alt = batch["is_alt"].to_numpy(zero_copy_only=False)
    overall_parent, parent_by_alt = (
        _find_covering_rows(batch, ids, "q")
        for ids in (group_ids, 2 * group_ids + is_alt)
    )
    parent = np.where(is_alt, overall_parent, parent_by_alt)

    def aggregate_children(covered_by: np.ndarray) -> np.ndarray:
        child = np.flatnonzero(covered_by != rows)
        stats = np.zeros((2, len(batch)), np.int64)
        np.maximum.at(stats[0], covered_by[child], score[child])
        stats[1] = np.bincount(
            covered_by[child],
            score[covered_by[child]] - score[child] <= close,
            len(batch),
        )
        return stats

    sub_score, n_close = np.where(
        is_alt, aggregate_children(overall_parent), aggregate_children(parent_by_alt)
    )
    sibling_key = 2 * overall_parent + is_alt
    order = np.argsort(sibling_key, kind="stable")
    sibling_no = np.zeros_like(rows)
    sibling_no[order] = rows - np.searchsorted(sibling_key[order], sibling_key[order])
    columns = {
        "hit_rank": rows - np.searchsorted(group_ids, group_ids) + 1,
        "parent_id": _take_from_other_rows(batch["hit_id"], parent),
        "parent_score": _take_from_other_rows(batch["score"], parent),
        "family_id": batch["hit_id"].take(overall_parent),
        "family_score": batch["score"].take(overall_parent),
        "alt_score": _take_from_other_rows(
            batch["score"],
            np.where(is_alt[overall_parent] & ~is_alt, overall_parent, rows),
        ),
        "sub_score": sub_score,
        "n_close": n_close,
        "sibling_no": sibling_no,
    }
    yield rows, columns
