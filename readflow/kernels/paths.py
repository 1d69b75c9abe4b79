"""Batched alignment paths: concatenation, trimming and conversion to CIGAR, NM and MD."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from readflow.kernels.spans import N, Spans
from readflow.options import Scoring

LETTERS = "MIDNSH"
MATCH, INSERT, DELETE, SKIP, SOFT_CLIP, HARD_CLIP = range(len(LETTERS))
ANCHOR_BASES = 19
_END = -1
_USES_QUERY = np.array([letter in "MIS" for letter in LETTERS])
_USES_TARGET = np.array([letter in "MDN" for letter in LETTERS])


class Paths(NamedTuple):
    """CIGAR operations for many alignments, keyed by ``item``. Each item's operations are in path order."""

    item: np.ndarray
    op: np.ndarray
    length: np.ndarray

    @staticmethod
    def single(items: np.ndarray, op: int, lengths: np.ndarray) -> Paths:
        return Paths(items, np.full(len(items), op), lengths)

    @staticmethod
    def joined(*parts: Paths) -> Paths:
        """Concatenate ``parts`` in order, sort by item, drop empty operations and merge adjacent ones of the same type."""
        empty = Paths(*np.zeros((3, 0), np.int64))
        item, op, length = (np.concatenate(columns) for columns in zip(empty, *parts))
        order = np.argsort(item, kind="stable")
        order = order[length[order] > 0]
        item = item[order]
        op = op[order]
        length = length[order]
        run_starts = np.flatnonzero(np.diff(item * len(LETTERS) + op, prepend=-1))
        return Paths(
            item[run_starts], op[run_starts], np.add.reduceat(length, run_starts)
        )

    def reversed(self) -> Paths:
        return Paths(*(column[::-1] for column in self))

    def renumbered(self, items: np.ndarray) -> Paths:
        """Map item i to ``items[i]``, dropping it if the new index is negative."""
        item = items[self.item]
        return Paths(item[item >= 0], self.op[item >= 0], self.length[item >= 0])

    def consumed(self, n_items: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of query and target bases consumed by each item's path."""
        return tuple(
            _sum_by_item(self.item, self.length * uses[self.op], n_items)
            for uses in (_USES_QUERY, _USES_TARGET)
        )

    def places(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset of each operation in its item's query and target."""
        return tuple(
            _exclusive_cumsum_by_item(self.item, self.length * uses[self.op])
            for uses in (_USES_QUERY, _USES_TARGET)
        )

    def columns(self, start: np.ndarray, end: np.ndarray | None = None) -> Paths:
        """Slice each path from alignment column ``start`` to ``end`` (exclusive), defaulting to the end of the path."""
        op_start = _exclusive_cumsum_by_item(self.item, self.length)
        op_end = (
            op_start + self.length
            if end is None
            else np.minimum(op_start + self.length, end[self.item])
        )
        return Paths.joined(
            Paths(self.item, self.op, op_end - np.maximum(op_start, start[self.item]))
        )


def _sum_by_item(item: np.ndarray, values: np.ndarray, n_items: int) -> np.ndarray:
    return np.bincount(item, values, n_items).astype(np.int64)


def _exclusive_cumsum_by_item(item: np.ndarray, values: np.ndarray) -> np.ndarray:
    prefix_sum = np.cumsum(values) - values
    return prefix_sum - np.maximum.accumulate(
        np.where(np.diff(item, prepend=-1) != 0, prefix_sum, 0)
    )


class _Edits(NamedTuple):
    """Mismatches and gaps for all paths in path order, with an end sentinel after each item."""

    item: np.ndarray
    op: np.ndarray  # MATCH represents a single mismatched base
    length: np.ndarray
    matches_before: np.ndarray  # Matching bases since the previous entry
    target_at: np.ndarray  # Offset into the target buffer
    ambiguous: np.ndarray


def _extract_edits(paths: Paths, query: Spans, target: Spans) -> _Edits:
    n_items = len(query.length)
    query_pos, target_pos = (
        spans.start[paths.item] + offset
        for spans, offset in zip((query, target), paths.places())
    )
    n_aligned = np.where(paths.op == MATCH, paths.length, 0)
    aligned_offsets = np.concatenate([[0], np.cumsum(n_aligned)])
    query_codes = Spans(query.codes, query_pos, n_aligned).flat()
    target_codes = Spans(target.codes, target_pos, n_aligned).flat()

    mismatches = np.flatnonzero((query_codes != target_codes) | (query_codes == N))
    mismatch_op = np.searchsorted(aligned_offsets, mismatches, side="right") - 1
    gap_op = np.flatnonzero((paths.op == INSERT) | (paths.op == DELETE))
    end_op = np.searchsorted(paths.item, np.arange(n_items), side="right")
    order = np.argsort(np.concatenate([end_op, mismatch_op, gap_op]), kind="stable")

    def interleave(end_values, mismatch_values, gap_values) -> np.ndarray:
        parts = zip(
            (end_values, mismatch_values, gap_values), (end_op, mismatch_op, gap_op)
        )
        return np.concatenate(
            [np.broadcast_to(values, len(ops)) for values, ops in parts]
        )[order]

    op = interleave(_END, MATCH, paths.op[gap_op])
    aligned_pos = interleave(
        aligned_offsets[end_op], mismatches, aligned_offsets[gap_op]
    )
    return _Edits(
        item=interleave(
            np.arange(n_items), paths.item[mismatch_op], paths.item[gap_op]
        ),
        op=op,
        length=interleave(0, 1, paths.length[gap_op]),
        matches_before=aligned_pos
        - np.concatenate([[0], aligned_pos + (op == MATCH)])[:-1],
        target_at=interleave(
            0,
            target_pos[mismatch_op] + mismatches - aligned_offsets[mismatch_op],
            target_pos[gap_op],
        ),
        ambiguous=interleave(
            False,
            (query_codes[mismatches] == N) | (target_codes[mismatches] == N),
            False,
        ),
    )


def _concat_by_item(item: np.ndarray, n_items: int, *columns: pa.Array) -> pa.Array:
    """Concatenate ``columns`` element-wise, then combine the results into one string per item."""
    tokens = pc.binary_join_element_wise(
        *(column.cast(pa.string()) for column in columns), ""
    )
    offsets = np.searchsorted(item, np.arange(n_items + 1)).astype(np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), "")


def compute_alignment_columns(
    paths: Paths, query: Spans, target: Spans
) -> dict[str, np.ndarray | pa.Array]:
    """Compute the ``cigar``, ``nm`` and ``md`` columns for paths that start at the first base of both sequences.

    ``n_anchors`` counts a path's runs of at least ``ANCHOR_BASES`` consecutive matching bases.
    """
    n_items = len(query.length)
    edits = _extract_edits(paths, query, target)
    md_mask = edits.op != INSERT
    matches = np.diff(np.cumsum(edits.matches_before)[md_mask], prepend=0)
    caret = pc.if_else(pa.array(edits.op[md_mask] == DELETE), "^", "")
    bases = Spans(
        target.codes, edits.target_at[md_mask], edits.length[md_mask]
    ).strings()
    return {
        "cigar": _concat_by_item(
            paths.item,
            n_items,
            pa.array(paths.length),
            pa.array(LETTERS).take(paths.op),
        ),
        "nm": _sum_by_item(edits.item, edits.length, n_items),
        "md": _concat_by_item(
            edits.item[md_mask], n_items, pa.array(matches), caret, bases
        ),
        "n_anchors": _sum_by_item(
            edits.item, edits.matches_before >= ANCHOR_BASES, n_items
        ),
    }


def find_best_segment(
    paths: Paths, query: Spans, target: Spans, scoring: Scoring
) -> tuple[np.ndarray, ...]:
    """Return the score, start column and end column of each path's highest-scoring segment."""
    edits = _extract_edits(paths, query, target)
    penalty = np.select(
        [edits.ambiguous, edits.op == MATCH, edits.op == INSERT, edits.op == DELETE],
        [
            scoring.ambiguous,
            scoring.mismatch,
            scoring.insertion_open + scoring.insertion_extend * edits.length,
            scoring.deletion_open + scoring.deletion_extend * edits.length,
        ],
        default=scoring.match * edits.matches_before.sum()
        + 1,  # Prevent segments from crossing item boundaries
    )
    # Every segment starts and ends with a block of matches; block i immediately precedes edit i.
    match_score = scoring.match * edits.matches_before
    prefix_score = np.cumsum(match_score - penalty) - (match_score - penalty)
    min_prefix_score = np.minimum.accumulate(prefix_score)
    blocks = np.arange(len(match_score))
    start_block = np.maximum.accumulate(
        np.where(prefix_score == min_prefix_score, blocks, 0)
    )
    score = prefix_score + match_score - min_prefix_score
    end_block = np.lexsort((-score, edits.item))[
        np.searchsorted(edits.item, np.arange(len(query.length)))
    ]
    column = _exclusive_cumsum_by_item(edits.item, edits.matches_before + edits.length)
    return (
        score[end_block],
        column[start_block[end_block]],
        column[end_block] + edits.matches_before[end_block],
    )


def left_align_gaps(paths: Paths, query: Spans, target: Spans) -> Paths:
    """Left-align gaps within repeats so equivalent variants get identical CIGARs. Scores are unchanged."""
    length = paths.length.copy()
    between_matches = (
        (paths.op[:-2] == MATCH)
        & (paths.op[2:] == MATCH)
        & (paths.item[:-2] == paths.item[2:])
    )
    for op, spans, offsets in zip((INSERT, DELETE), (query, target), paths.places()):
        gaps = np.flatnonzero(between_matches & (paths.op[1:-1] == op)) + 1
        pos = spans.start[paths.item[gaps]] + offsets[gaps]
        while len(gaps):
            can_shift = (length[gaps - 1] > 1) & (
                spans.codes[pos - 1] == spans.codes[pos - 1 + length[gaps]]
            )
            gaps, pos = gaps[can_shift], pos[can_shift] - 1
            length[gaps - 1] -= 1
            length[gaps + 1] += 1
    return Paths(paths.item, paths.op, length)
