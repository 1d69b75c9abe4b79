"""Kernels that align a read (``seq`` on ``strand``) to the reference ``window`` that Spark has joined to it.

Alignments are reported as ``ref_start`` and ``ref_end`` on the contig, ``left`` and ``right`` for the aligned
interval of the oriented read, and the ``cigar`` (without clips), ``nm`` and ``md`` of that interval. If a batch has
``piece_start`` and ``piece_end``, its ``seq`` contains only that slice of the oriented read.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from readflow.kernels import dynamic
from readflow.kernels.batches import KernelOutput, is_reverse, to_int_arrays
from readflow.kernels.bounds import narrow_targets
from readflow.kernels.colinear import find_colinear_sets
from readflow.kernels.paths import (
    DELETE,
    LETTERS,
    MATCH,
    SKIP,
    Paths,
    find_best_segment,
    compute_alignment_columns,
    left_align_gaps,
)
from readflow.kernels.spans import N, Spans, group_row_indices, length_bucket
from readflow.options import Scoring, SearchOptions

PLACEMENT = "score int, ref_start bigint, ref_end bigint, left int, right int, cigar string, nm int, md string"
HIT = f"{PLACEMENT}, n_anchors int, tandem_score int"
_PATH_BASES_AT_ONCE = 1 << 21


class PlacedPaths(NamedTuple):
    """Alignment paths that begin at ``query_start`` and ``target_start`` in the sequences of batch row ``row``."""

    row: np.ndarray
    query: Spans
    target: Spans
    query_start: np.ndarray
    target_start: np.ndarray
    paths: Paths

    def ends(self) -> tuple[np.ndarray, np.ndarray]:
        query_consumed, target_consumed = self.paths.consumed(len(self.row))
        return self.query_start + query_consumed, self.target_start + target_consumed

    def from_start(self) -> tuple[Paths, Spans, Spans]:
        return (
            self.paths,
            self.query.after(self.query_start),
            self.target.after(self.target_start),
        )

    def flanks(self) -> tuple[Spans, Spans]:
        """Return the query and target flanks, read outward from the paths: all left flanks, then all right flanks."""
        query_end, target_end = self.ends()
        return self.query.around(self.query_start, query_end), self.target.around(
            self.target_start, target_end
        )

    def lengthened(self, flank_paths: Paths) -> PlacedPaths:
        items = np.arange(len(self.row))
        excluded = np.full(len(self.row), -1)
        left_paths, right_paths = (
            flank_paths.renumbered(np.append(*pair))
            for pair in ((items, excluded), (excluded, items))
        )
        query_consumed, target_consumed = left_paths.consumed(len(self.row))
        paths = Paths.joined(left_paths.reversed(), self.paths, right_paths)
        return PlacedPaths(
            *self[:3],
            self.query_start - query_consumed,
            self.target_start - target_consumed,
            paths,
        )

    def followed_by(self, other: PlacedPaths) -> PlacedPaths:
        """Concatenate two sets of paths. Their sequences must share the same buffers."""
        query, target = (
            Spans(
                first.codes,
                np.append(first.start, second.start),
                np.append(first.length, second.length),
            )
            for first, second in (
                (self.query, other.query),
                (self.target, other.target),
            )
        )
        starts = np.append(self.query_start, other.query_start), np.append(
            self.target_start, other.target_start
        )
        paths = Paths.joined(
            self.paths, other.paths._replace(item=other.paths.item + len(self.row))
        )
        return PlacedPaths(
            np.append(self.row, other.row), query, target, *starts, paths
        )

    def columns(self, start: np.ndarray, end: np.ndarray | None = None) -> PlacedPaths:
        query_consumed, target_consumed = self.paths.columns(0 * start, start).consumed(
            len(self.row)
        )
        paths = self.paths.columns(start, end)
        return PlacedPaths(
            *self[:3],
            self.query_start + query_consumed,
            self.target_start + target_consumed,
            paths,
        )

    def where(self, keep: np.ndarray) -> PlacedPaths:
        paths = self.paths.renumbered(np.where(keep, np.cumsum(keep) - 1, -1))
        sequences = self.query.take(keep), self.target.take(keep)
        return PlacedPaths(
            self.row[keep],
            *sequences,
            self.query_start[keep],
            self.target_start[keep],
            paths,
        )

    def report(
        self, batch: pa.RecordBatch, score: np.ndarray, **row_columns: np.ndarray
    ) -> tuple[np.ndarray, dict]:
        """Convert the paths to kernel output. ``row_columns`` are extra columns with one value per batch row."""
        window_start = to_int_arrays(batch, "window_start")[0][self.row]
        piece_start = _piece_start(batch)[self.row]
        query_end, target_end = self.ends()
        ref_coords = {
            "ref_start": window_start + self.target_start,
            "ref_end": window_start + target_end,
        }
        read_coords = {
            "left": piece_start + self.query_start,
            "right": piece_start + query_end,
        }
        extra_columns = {name: values[self.row] for name, values in row_columns.items()}
        return self.row, {
            "score": score,
            **ref_coords,
            **read_coords,
            **compute_alignment_columns(*self.from_start()),
            **extra_columns,
        }


def get_read_and_window(batch: pa.RecordBatch) -> tuple[Spans, Spans]:
    return Spans.of(batch["seq"]).flipped(is_reverse(batch)), Spans.of(batch["window"])


def _piece_start(batch: pa.RecordBatch) -> np.ndarray:
    return (
        to_int_arrays(batch, "piece_start")[0]
        if "piece_start" in batch.column_names
        else np.zeros(len(batch), np.int64)
    )


def _extends_past_piece(batch: pa.RecordBatch, reaches_end: np.ndarray) -> np.ndarray:
    """Check whether each row reaches a slice boundary inside its read. ``reaches_end`` lists left ends, then right."""
    start, end, read_len = to_int_arrays(batch, "piece_start", "piece_end", "read_len")
    return (reaches_end.reshape(2, -1) & [start > 0, end < read_len]).any(axis=0)


def _find_local_alignments(
    query: Spans, target: Spans, region: Spans, scoring: Scoring, least: int
) -> tuple[PlacedPaths, np.ndarray, np.ndarray]:
    """Find the best local alignment within each ``region`` of ``target``, dropping those scoring below ``least``.

    Returns the alignments, their scores, and the tandem score of every row (0 if below ``least``).
    """
    region = narrow_targets(query, region, scoring, np.full(len(query.length), least))
    best = dynamic.align_locally(query, region, scoring)
    query_consumed, target_consumed = best.paths.consumed(len(best.score))
    starts = (
        best.query_end - query_consumed,
        region.start - target.start + best.target_end - target_consumed,
    )
    alignments = PlacedPaths(
        np.arange(len(best.score)), query, target, *starts, best.paths
    )
    meets_threshold = best.score >= least
    return (
        alignments.where(meets_threshold),
        best.score[meets_threshold],
        best.tandem_score * (best.tandem_score >= least),
    )


def _extension_limits(options: SearchOptions) -> tuple[Scoring, int, int]:
    return (
        options.scoring,
        options.band,
        options.score_drop + options.scoring.one_difference,
    )


def _clip_penalties(
    reverse: np.ndarray, scoring: Scoring
) -> tuple[np.ndarray, np.ndarray]:
    """Return the clipping penalties for the left and right ends of the oriented read."""
    return np.where(reverse, scoring.clip3, scoring.clip5), np.where(
        reverse, scoring.clip5, scoring.clip3
    )


def _extend_to_read_ends(
    alignments: PlacedPaths, batch: pa.RecordBatch, options: SearchOptions
) -> PlacedPaths:
    """Extend the alignments to each end of the read where that costs less than the clipping penalty."""
    clip_penalties = np.append(
        *_clip_penalties(is_reverse(batch)[alignments.row], options.scoring)
    )
    extensions = dynamic.extend_to_query_end(
        *alignments.flanks(),
        options.scoring,
        options.band,
        options.score_drop,
        clip_penalties,
    )
    return alignments.lengthened(extensions)


def _paths_to_hits(
    alignments: PlacedPaths, batch: pa.RecordBatch, options: SearchOptions
) -> tuple[PlacedPaths, np.ndarray, np.ndarray]:
    """Extend the paths and return their maximal-scoring segments that reach ``options.seed_score``, with scores.

    A segment split from its path may have a better extension, so it is extended once more. The last return value
    indicates, for each side and batch row, whether an extension was still active at the end of ``seq``.
    """
    segments = []
    scores = []
    is_alive = np.zeros((2, batch.num_rows), bool)
    for allow_split in (True, False):
        best = dynamic.extend_with_adaptive_band(
            *alignments.flanks(), *_extension_limits(options)
        )
        side, path_idx = np.nonzero(best.is_alive.reshape(2, -1))
        is_alive[side, alignments.row[path_idx]] = True
        alignments = alignments.lengthened(best.paths)
        alignments = alignments._replace(
            paths=left_align_gaps(*alignments.from_start())
        )
        split_segments = []
        while True:
            score, start, end = find_best_segment(
                *alignments.from_start(), options.scoring
            )
            segment = alignments.columns(start, end)
            meets_threshold = score >= options.seed_score
            segments.append(segment.where(meets_threshold))
            scores.append(score[meets_threshold])
            has_prefix = meets_threshold & (start > 0)
            has_suffix = meets_threshold & (segment.ends()[0] < alignments.ends()[0])
            if not (allow_split and np.any(has_prefix | has_suffix)):
                break
            split_segments.append(segment.where(has_prefix | has_suffix))
            alignments = (
                alignments.columns(0 * start, start)
                .where(has_prefix)
                .followed_by(alignments.columns(end).where(has_suffix))
            )
        if not split_segments:
            break
        alignments = reduce(PlacedPaths.followed_by, split_segments)
    return (
        _extend_to_read_ends(reduce(PlacedPaths.followed_by, segments), batch, options),
        np.concatenate(scores),
        is_alive,
    )


def align_chains(batch: pa.RecordBatch, options: SearchOptions) -> KernelOutput:
    """Yield hits through each row's ``seeds``, with the row's ``is_open`` flag. Only bases around seeds are aligned."""
    query, target = get_read_and_window(batch)
    row = pc.list_parent_indices(batch["seeds"]).to_numpy()
    offset, diagonal, length = to_int_arrays(
        batch["seeds"].flatten(), "offset", "diagonal", "n_bases"
    )
    read_pos = offset - _piece_start(batch)[row]
    ref_pos = offset + diagonal - to_int_arrays(batch, "window_start")[0][row]
    seeds, is_set_start = find_colinear_sets(row, read_pos, ref_pos, length, options)
    anchors = np.array([row[seeds], read_pos[seeds], ref_pos[seeds], length[seeds]])

    # Chunk the paths: in a tandem repeat a chain has one per shift, so batch size does not bound their total length.
    chunk_ids = (
        np.cumsum(query.length[row[seeds]] * is_set_start) // _PATH_BASES_AT_ONCE
    )
    outputs = []
    is_alive = np.zeros((2, len(batch)), bool)
    for chunk in group_row_indices(chunk_ids):
        alignments = _align_through_seeds(
            query, target, anchors[:, chunk], is_set_start[chunk], options
        )
        hits, score, chunk_is_alive = _paths_to_hits(alignments, batch, options)
        outputs.append(
            hits.report(batch, score, tandem_score=np.zeros(len(batch), np.int64))
        )
        is_alive |= chunk_is_alive
    is_open = _extends_past_piece(batch, is_alive)
    for rows, columns in outputs:
        yield rows, columns | {"is_open": is_open[rows]}


def _align_through_seeds(
    query: Spans,
    target: Spans,
    anchors: np.ndarray,
    is_set_start: np.ndarray,
    options: SearchOptions,
) -> PlacedPaths:
    """Build a path through each seed set. ``anchors`` holds batch rows, query starts, target starts and lengths."""
    row, read_pos, ref_pos, length = anchors
    read_gap_start, ref_gap_start = (
        np.where(is_set_start, start, np.roll(start + length, 1))
        for start in (read_pos, ref_pos)
    )
    overlap = np.maximum(
        np.maximum(read_gap_start - read_pos, ref_gap_start - ref_pos), 0
    )
    gaps = query.take(row).between(read_gap_start, read_pos + overlap), target.take(
        row
    ).between(ref_gap_start, ref_pos + overlap)
    gap_paths = dynamic.align_globally(
        *gaps, options.scoring, max_detour=options.max_gap
    ).paths
    seed_paths = Paths.joined(
        gap_paths, Paths.single(np.arange(len(row)), MATCH, length - overlap)
    )
    paths = Paths.joined(seed_paths.renumbered(np.cumsum(is_set_start) - 1))
    row = row[is_set_start]
    return PlacedPaths(
        row,
        query.take(row),
        target.take(row),
        read_pos[is_set_start],
        ref_pos[is_set_start],
        paths,
    )


def extend_anchors(batch: pa.RecordBatch, options: SearchOptions) -> KernelOutput:
    """Yield the best alignment that fully contains each row's ``anchor``."""
    read_pos, diagonal, length = to_int_arrays(
        batch["anchor"], "offset", "diagonal", "n_bases"
    )
    ref_pos = read_pos + diagonal - to_int_arrays(batch, "window_start")[0]
    rows = np.arange(batch.num_rows)
    anchors = PlacedPaths(
        rows,
        *get_read_and_window(batch),
        read_pos,
        ref_pos,
        Paths.single(rows, MATCH, length),
    )
    best = dynamic.extend(*anchors.flanks(), *_extension_limits(options))
    score = length * options.scoring.match + best.score.reshape(2, -1).sum(axis=0)
    yield _extend_to_read_ends(anchors.lengthened(best.paths), batch, options).report(
        batch, score
    )


def extend_diagonals(batch: pa.RecordBatch, scoring: Scoring) -> KernelOutput:
    """Yield the best ungapped segment on each row's ``diagonal``, extended to the read ends if cheaper than clipping."""
    query, target = get_read_and_window(batch)
    rows = np.arange(batch.num_rows)
    query_offset = np.subtract(*to_int_arrays(batch, "window_start", "diagonal"))
    overlap = query.after(query_offset).at_most(target.length)
    score, start, end, prefix_score, suffix_score = np.zeros(
        (5, batch.num_rows), np.int64
    )
    for bucket in group_row_indices(length_bucket(overlap.length)):
        scores = dynamic.substitution_scores(
            *(s.take(bucket).matrix(dynamic.PAD) for s in (overlap, target)), scoring
        )
        sums = np.pad(scores.cumsum(axis=0), ((1, 0), (0, 0)))
        pair_idx = np.arange(len(bucket))
        gains = sums - np.minimum.accumulate(sums)
        score[bucket], end[bucket] = gains.max(axis=0), gains.argmax(axis=0)
        prefix_score[bucket], suffix_score[bucket] = (
            sums[end[bucket], pair_idx] - score[bucket],
            sums[-1] - sums[end[bucket], pair_idx],
        )
        start[bucket] = (sums == prefix_score[bucket]).argmax(axis=0)
    left_penalty, right_penalty = _clip_penalties(is_reverse(batch), scoring)
    start[(query_offset == 0) & (prefix_score > -left_penalty)] = 0
    end = np.where(
        (query_offset + overlap.length == query.length)
        & (suffix_score > -right_penalty),
        overlap.length,
        end,
    )
    yield PlacedPaths(
        rows,
        query,
        target,
        query_offset + start,
        start,
        Paths.single(rows, MATCH, end - start),
    ).report(batch, score)


def score_in_windows(batch: pa.RecordBatch, scoring: Scoring) -> KernelOutput:
    """Yield ``best``, the best local alignment score of the full read against the full window."""
    best = np.zeros(batch.num_rows, np.int64)
    for rows, matrices in dynamic.fill_matrix_batches(
        *get_read_and_window(batch), scoring, None
    ):
        best[rows] = matrices.row_best.max(axis=0)
    yield np.arange(batch.num_rows), {"best": best}


def align_in_windows(
    batch: pa.RecordBatch, scoring: Scoring, least: int
) -> KernelOutput:
    """Yield the best local alignment of the full read against the full window, unless it scores below ``least``."""
    query, target = get_read_and_window(batch)
    alignments, score, tandem_score = _find_local_alignments(
        query, target, target, scoring, least
    )
    yield alignments.report(batch, score, tandem_score=tandem_score)


def score_tandems(batch: pa.RecordBatch, scoring: Scoring, least: int) -> KernelOutput:
    """Yield ``score`` and ``tandem_score`` for rows scoring ``least`` or more. ``backwards`` sets the scan direction."""
    backwards = batch["backwards"].to_numpy(zero_copy_only=False)
    best = dynamic.align_locally(
        *(spans.flipped(backwards) for spans in get_read_and_window(batch)), scoring
    )
    rows = np.flatnonzero(best.score >= least)
    tandem_score = best.tandem_score * (best.tandem_score >= least)
    yield rows, {"score": best.score[rows], "tandem_score": tandem_score[rows]}


def search_windows(batch: pa.RecordBatch, options: SearchOptions) -> KernelOutput:
    """Yield hits by extending the best local alignment between contig positions ``search_start`` and ``search_end``."""
    query, target = get_read_and_window(batch)
    window_start, *bounds = to_int_arrays(
        batch, "window_start", "search_start", "search_end"
    )
    region = target.between(
        *(np.clip(bound - window_start, 0, target.length) for bound in bounds)
    )
    alignments, _, tandem_score = _find_local_alignments(
        query, target, region, options.scoring, options.seed_score
    )
    if len(alignments.row):
        hits, score, _ = _paths_to_hits(alignments, batch, options)
        yield hits.report(batch, score, tandem_score=tandem_score)


def align_end_to_end(batch: pa.RecordBatch, scoring: Scoring) -> KernelOutput:
    """Globally align the read slice to the window, trimming leading and trailing deletions."""
    query, target = get_read_and_window(batch)
    best = dynamic.align_globally(query, target, scoring)
    item, op, length = best.paths
    leading, trailing = (
        is_boundary & (op == DELETE) for is_boundary in _group_boundary_masks(item)
    )
    target_start = np.bincount(item, length * leading, batch.num_rows).astype(np.int64)
    paths = Paths.joined(Paths(item, op, length * ~(leading | trailing)))
    yield PlacedPaths(
        np.arange(batch.num_rows), query, target, 0 * target_start, target_start, paths
    ).report(batch, best.score)


def compare_by_cigar(batch: pa.RecordBatch) -> KernelOutput:
    """Compute ``nm`` and ``md`` for ``seq`` aligned to the window by ``operations``, ignoring terminal deletions."""
    item = pc.list_parent_indices(batch["operations"]).to_numpy()
    operations = batch["operations"].flatten()
    op = pc.index_in(operations.field("op"), pa.array(LETTERS)).to_numpy()
    op = np.where(
        np.logical_or(*_group_boundary_masks(item)) & (op == DELETE), SKIP, op
    )
    paths = Paths(item, op, to_int_arrays(operations, "length")[0])
    yield np.arange(batch.num_rows), compute_alignment_columns(
        paths, Spans.of(batch["seq"]), Spans.of(batch["window"])
    )


def lengthen_matches(batch: pa.RecordBatch) -> KernelOutput:
    """Extend each exact match in both directions and yield its ``offset``, ``n_bases`` and ``is_open`` flag."""
    offset, diagonal, length, window_start = to_int_arrays(
        batch, "offset", "diagonal", "n_bases", "window_start"
    )
    rows = np.arange(batch.num_rows)
    starts = (offset - _piece_start(batch), offset + diagonal - window_start)
    query, target = PlacedPaths(
        rows, *get_read_and_window(batch), *starts, Paths.single(rows, MATCH, length)
    ).flanks()
    extension_len = _common_prefix(query, target)
    (left, right), is_open = extension_len.reshape(2, -1), _extends_past_piece(
        batch, extension_len == query.length
    )
    yield rows, {
        "offset": offset - left,
        "n_bases": left + length + right,
        "is_open": is_open,
    }


def _group_boundary_masks(item: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.diff(item, prepend=-1) != 0, np.diff(item, append=-1) != 0


def _common_prefix(query: Spans, target: Spans) -> np.ndarray:
    prefix_len = np.minimum(query.length, target.length)
    for rows in group_row_indices(length_bucket(prefix_len)):
        query_codes, target_codes = (
            spans.take(rows).matrix(N, prefix_len[rows].max() + 1)
            for spans in (query, target)
        )
        prefix_len[rows] = ((query_codes != target_codes) | (query_codes == N)).argmax(
            axis=0
        )
    return prefix_len
