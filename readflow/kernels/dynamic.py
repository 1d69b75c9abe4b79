"""Affine-gap dynamic programming, vectorized over many sequence pairs.

Pairs of similar size are stacked along the last array axis, so one numpy call advances a matrix row for all of
them. Each pair's band is chosen independently, so results do not depend on how pairs are batched.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from readflow.kernels.bounds import narrow_bands
from readflow.kernels.paths import DELETE, INSERT, MATCH, Paths
from readflow.kernels.spans import (
    N,
    Spans,
    group_row_indices,
    running_sum,
    length_bucket,
)
from readflow.options import Scoring

PAD = 5
_FULL_BAND = 1 << 30  # Sentinel for an unbanded matrix
_CELLS_PER_BATCH = 1 << 24
_CACHED_CELLS = 1 << 16
_TRACE_STRIDE = 24
_INITIAL_BAND_MARGIN = 24


class PairwiseAlignments(NamedTuple):
    """Alignment results with exclusive end offsets ``query_end`` and ``target_end``.

    For extensions, ``is_alive`` indicates that more bases could lengthen the alignment. ``tandem_score`` is set only
    for local alignments.
    """

    score: np.ndarray
    query_end: np.ndarray
    target_end: np.ndarray
    paths: Paths
    is_alive: np.ndarray | None = None
    tandem_score: np.ndarray | None = None


def substitution_scores(
    query_codes: np.ndarray, target_codes: np.ndarray, scoring: Scoring
) -> np.ndarray:
    """Return the substitution score for each pair of base codes, or 0 where either is padding."""
    table = np.zeros((PAD + 1, PAD + 1), np.int32)
    table[:PAD, :PAD] = -scoring.ambiguous
    table[:N, :N] = np.where(np.eye(N), scoring.match, -scoring.mismatch)
    return table.ravel().take(query_codes * np.uint8(PAD + 1) + target_codes)


class ScoreMatrices:
    """Score matrices for a batch of pairs, filled within ``band`` of the main diagonal.

    Alignments start at the origin, or anywhere if ``local``. If ``drop`` is set, filling stops once every pair has
    fallen more than that below its best score (X-drop). Cells are stored with cumulative gap extension penalties
    added back. A gap of any length then costs only its opening penalty, so the best gap into a cell is a running
    maximum.
    """

    def __init__(
        self,
        query: Spans,
        target: Spans,
        scoring: Scoring,
        band: int,
        local: bool,
        drop: int | None,
    ):
        self.query = query.matrix(PAD)
        self.target = target.matrix(PAD)
        self.scoring = scoring
        self.band = band
        self.local = local
        (height, n_pairs), self.slope = self.query.shape, int(band < _FULL_BAND)
        width = 2 * band + 1 if self.slope else len(self.target) + 1
        per_base = (
            scoring.one_difference + scoring.insertion_extend + scoring.deletion_extend
        )
        dtype = (
            np.int16
            if (height + 3) * per_base + width * scoring.deletion_extend < 15_000
            else np.int32
        )
        self.outside = np.iinfo(dtype).min // 2
        self.cells = np.empty((height + 1, width, n_pairs), dtype)
        self.row_best = np.full((height + 1, n_pairs), self.outside, np.int64)
        self._fill(query.length, drop)
        self.row_best[np.arange(height + 1)[:, None] > query.length] = self.outside

    def _first_column(self, row: np.ndarray | int) -> np.ndarray | int:
        return self.slope * (row - self.band)

    def _added_back(
        self, row: np.ndarray | int, column: np.ndarray | int
    ) -> np.ndarray:
        return (
            self.scoring.insertion_extend * row + self.scoring.deletion_extend * column
        )

    def _by_row(self, by_column: np.ndarray) -> np.ndarray:
        """Return a view of per-target-base values with the same layout as ``cells``."""
        if self.slope:
            return sliding_window_view(
                by_column, self.cells.shape[1], axis=0
            ).transpose(0, 2, 1)
        return np.broadcast_to(by_column, self.cells.shape)

    def _fill(self, query_length: np.ndarray, drop: int | None) -> None:
        scoring = self.scoring
        cells = self.cells
        dtype = self.cells.dtype.type
        slope = self.slope
        (n_rows, width, n_pairs), origin = cells.shape, -self._first_column(0)
        bases = np.full((width + slope * (n_rows - 1), n_pairs), PAD, np.uint8)
        bases[: origin + 1] = N
        bases[origin + 1 :][: len(self.target)] = self.target[: len(bases) - origin - 1]
        step = self._added_back(1, 1)
        ambiguous_scores = np.where(
            bases == PAD, dtype(self.outside), dtype(step - scoring.ambiguous)
        )
        mismatch_scores = self._by_row(
            np.where(bases < N, dtype(step - scoring.mismatch), ambiguous_scores)
        )
        ambiguous_scores = self._by_row(ambiguous_scores)
        bases = self._by_row(np.where(bases < N, bases, np.uint8(PAD + 1)))
        column_offsets = np.repeat(
            self._added_back(0, np.arange(width)).astype(dtype)[:, None],
            n_pairs,
            axis=1,
        )
        insertion_open = dtype(scoring.insertion_open)
        deletion_open = dtype(scoring.deletion_open)

        cells[0] = column_offsets if self.local else -deletion_open
        cells[0, :origin], cells[0, origin], self.row_best[0] = self.outside, 0, 0
        column_best = np.full((width + slope * n_rows, n_pairs), self.outside, dtype)
        column_best[:width] = cells[0]
        best = np.zeros(n_pairs, np.int64)
        rows_per_block = min(max(_CACHED_CELLS // (width * n_pairs), 1), 64)

        for start in range(1, n_rows, rows_per_block):
            block = slice(start, min(start + rows_per_block, n_rows))
            query_codes = self.query[start - 1 : block.stop - 1, None]
            np.multiply(
                bases[block] == query_codes,
                dtype(scoring.match + scoring.mismatch),
                out=cells[block],
            )
            cells[block] += mismatch_scores[block]
            row_idx, _, pair_idx = np.nonzero(query_codes == N)
            cells[start + row_idx, :, pair_idx] = ambiguous_scores[
                start + row_idx, :, pair_idx
            ]
            for row in range(start, block.stop):
                current = cells[row]
                best_above = column_best[slope * row : slope * row + width]
                if slope:
                    current += cells[row - 1]
                else:
                    current[1:] += cells[row - 1, :-1]
                    current[0] = self.outside
                np.maximum(current, best_above - insertion_open, out=current)
                if self.local:
                    np.maximum(
                        current,
                        column_offsets + dtype(scoring.insertion_extend * row),
                        out=current,
                    )
                np.maximum(
                    current, _running_maximum(current - deletion_open), out=current
                )
                np.maximum(best_above, current, out=best_above)
            rows = np.arange(start, block.stop)[:, None]
            self.row_best[block] = (cells[block] - column_offsets).max(
                axis=1
            ) - self._added_back(rows, self._first_column(rows))
            if drop is not None:
                best = np.maximum(best, self.row_best[block].max(axis=0))
                if np.all((self.row_best[row] < best - drop) | (query_length <= row)):
                    break

    def at(self, row: np.ndarray, column: np.ndarray, pair: np.ndarray) -> np.ndarray:
        """Return cell scores, or a large negative sentinel for cells outside the matrix or band."""
        (_, width, n_pairs), band_column = (
            self.cells.shape,
            column - self._first_column(row),
        )
        in_bounds = (
            (row >= 0)
            & (np.minimum(column, band_column) >= 0)
            & (column <= len(self.target))
            & (band_column < width)
        )
        scores = self.cells.take(
            (row * width + band_column) * n_pairs + pair, mode="clip"
        ) - self._added_back(row, column)
        return np.where(in_bounds, scores, self.outside)

    def best_column(self, row: np.ndarray) -> np.ndarray:
        """Return the first column with the maximum score in each pair's given row."""
        scores = self.cells[row, :, np.arange(len(row))] - self._added_back(
            0, np.arange(self.cells.shape[1])
        )
        return self._first_column(row) + scores.argmax(axis=1)

    def column_best(self, query_length: np.ndarray) -> np.ndarray:
        """Return each pair's best alignment score ending at each target base. Requires unbanded matrices."""
        best = np.full_like(self.cells[0], self.outside)
        for row, cells in enumerate(self.cells):
            row_offset = np.where(
                row <= query_length, self._added_back(row, 0), -self.outside
            ).astype(best.dtype)
            np.maximum(best, cells - row_offset, out=best)
        return (best - self._added_back(0, np.arange(len(best)))[:, None])[1:]

    def trace(self, row: np.ndarray, column: np.ndarray) -> Paths:
        """Trace back an optimal path from each pair's given cell. Ties prefer diagonal steps, which places gaps early."""
        scoring = self.scoring
        pair = np.flatnonzero(row + column)
        parts = []
        row = row[pair]
        column = column[pair]
        offsets = np.arange(_TRACE_STRIDE + 1)[:, None]
        gap = np.arange(
            1, min(2 * self.band, max(len(self.query), len(self.target))) + 1
        )[:, None]
        while len(pair):
            rows, columns = row - offsets, column - offsets
            cells = self.at(rows, columns, pair)
            bases = (
                self.query[np.maximum(rows[1:], 0), pair],
                self.target[np.maximum(columns[1:], 0), pair],
            )
            is_diagonal = (
                cells[1:] + substitution_scores(*bases, scoring) == cells[:-1]
            ) & (cells[1:] > self.outside)
            steps = np.logical_and.accumulate(
                is_diagonal & (cells[:-1] > 0) if self.local else is_diagonal
            ).sum(axis=0)
            parts.append(Paths.single(pair, MATCH, steps))
            row = row - steps
            column = column - steps
            current_score = cells[steps, np.arange(len(pair))]
            is_active = current_score > 0 if self.local else (row > 0) | (column > 0)

            gap_idx = np.flatnonzero(is_active & (steps < _TRACE_STRIDE))
            if len(gap_idx):
                i = row[gap_idx]
                j = column[gap_idx]
                gap_pairs = pair[gap_idx]
                score = current_score[gap_idx]
                is_deletion = (
                    self.at(i, j - gap, gap_pairs)
                    - scoring.deletion_open
                    - scoring.deletion_extend * gap
                    == score
                )
                is_insertion = (
                    self.at(i - gap, j, gap_pairs)
                    - scoring.insertion_open
                    - scoring.insertion_extend * gap
                    == score
                )
                n_deleted = np.where(
                    is_deletion.any(axis=0), is_deletion.argmax(axis=0) + 1, 0
                )
                n_inserted = np.where(
                    n_deleted == 0, is_insertion.argmax(axis=0) + 1, 0
                )
                parts += [
                    Paths.single(gap_pairs, DELETE, n_deleted),
                    Paths.single(gap_pairs, INSERT, n_inserted),
                ]
                row[gap_idx] -= n_inserted
                column[gap_idx] -= n_deleted
            row = row[is_active]
            column = column[is_active]
            pair = pair[is_active]
        return Paths.joined(*parts[::-1])


def _running_maximum(values: np.ndarray) -> np.ndarray:
    """Return the running maximum along the first axis. May overwrite ``values``.

    Large inputs use a row-wise or doubling scan because, unlike ``accumulate``, those vectorize.
    """
    if values.size < 2_000:
        return np.maximum.accumulate(values, out=values)
    if values.shape[1] >= 1_000:
        for previous, current in zip(values, values[1:]):
            np.maximum(previous, current, out=current)
        return values
    buffer, step = np.empty_like(values), 1
    while step < len(values):
        buffer[:step] = values[:step]
        np.maximum(values[step:], values[:-step], out=buffer[step:])
        values, buffer, step = buffer, values, 2 * step
    return values


def fill_matrix_batches(
    query: Spans,
    target: Spans,
    scoring: Scoring,
    bands: np.ndarray | None,
    drop: int | None = None,
) -> Iterator[tuple[np.ndarray, ScoreMatrices]]:
    """Yield batches of row indices and score matrices for pairs with a positive band.

    If ``bands`` is None, fill unbanded local alignment matrices instead.
    """
    local = bands is None
    bands = _FULL_BAND * np.sign(query.length * target.length) if local else bands
    bands = np.where((bands > 0) & (2 * bands >= target.length), _FULL_BAND, bands)
    for band in np.unique(bands[bands > 0]).tolist():
        rows = np.flatnonzero(bands == band)
        height = query.length[rows] + 1
        width = np.minimum(target.length[rows], 2 * band) + 1
        order = np.lexsort(
            (-width, -length_bucket(height) if band == _FULL_BAND else -height)
        )
        while len(order):
            batch_idx = order[: _choose_batch_size(height[order], width[order])]
            order = order[len(batch_idx) :]
            batch_rows = rows[batch_idx]
            yield batch_rows, ScoreMatrices(
                query.take(batch_rows),
                target.take(batch_rows),
                scoring,
                band,
                local,
                drop,
            )


def _choose_batch_size(height: np.ndarray, width: np.ndarray) -> int:
    """Return how many leading pairs fit in memory together before padding costs more than starting a new batch."""
    max_height = np.maximum.accumulate(height)
    row_cells = np.maximum.accumulate(width) * np.arange(1, len(width) + 1)
    padding = max_height * row_cells - np.cumsum(height * width)
    fits = (
        (row_cells <= _CACHED_CELLS)
        & (max_height * row_cells <= _CELLS_PER_BATCH)
        & (padding <= max_height * 4_000)
    )
    return max(1, np.count_nonzero(np.logical_and.accumulate(fits)))


def _score_gapless(query: Spans, target: Spans, scoring: Scoring) -> np.ndarray:
    """Return the best prefix score, that prefix's length, and the total score along the main diagonal."""
    length = np.minimum(query.length, target.length)
    result = np.zeros((3, len(length)), np.int64)
    nonempty = np.flatnonzero(length)
    for rows in (
        nonempty[bucket]
        for bucket in group_row_indices(length_bucket(length[nonempty]))
    ):
        bases = (
            spans.take(rows).matrix(PAD, length[rows].max())
            for spans in (query, target)
        )
        sums = running_sum(substitution_scores(*bases, scoring))
        best = np.maximum(sums.max(axis=0), 0)
        result[:, rows] = best, np.where(best > 0, sums.argmax(axis=0) + 1, 0), sums[-1]
    return result


def round_up_bands(min_bands: np.ndarray) -> np.ndarray:
    """Round bands up to a few fixed sizes so more pairs share a batch.

    Wide bands already fill a batch, so their sizes grow by a smaller factor.
    """
    sizes = np.append([0, 2, 8, 32, 64], np.outer(1 << np.arange(6, 29), [2, 3]))
    return sizes[np.searchsorted(sizes, min_bands)]


def align_globally(
    query: Spans, target: Spans, scoring: Scoring, max_detour: int | None = None
) -> PairwiseAlignments:
    """Compute optimal global alignments, widening the band until the score proves a wider one cannot improve it.

    If set, ``max_detour`` caps the required band at that much beyond the difference in sequence length.
    """
    gap_open, gap_extend = scoring.cheapest_gap
    min_length = np.minimum(query.length, target.length)
    length_diff = np.abs(query.length - target.length)
    score = _score_gapless(query, target, scoring)[2] - np.where(
        query.length > target.length,
        scoring.insertion_open + scoring.insertion_extend * length_diff,
        (scoring.deletion_open + scoring.deletion_extend * length_diff)
        * (length_diff > 0),
    )
    upper_bound = scoring.match * min_length - 2 * gap_open - gap_extend * length_diff

    def get_required_band(rows: np.ndarray | slice) -> np.ndarray:
        return length_diff[rows] + np.clip(
            (upper_bound[rows] - score[rows]) // (scoring.match + 2 * gap_extend),
            0,
            max_detour,
        )

    bands = get_required_band(slice(None))
    margin = _INITIAL_BAND_MARGIN
    parts = [Paths.single(np.flatnonzero(bands == 0), MATCH, min_length[bands == 0])]
    while bands.any():
        for rows, matrices in fill_matrix_batches(
            query,
            target,
            scoring,
            round_up_bands(np.minimum(bands, length_diff + margin)),
        ):
            score[rows] = matrices.at(
                query.length[rows], target.length[rows], np.arange(len(rows))
            )
            converged = get_required_band(rows) <= matrices.band
            bands[rows] = get_required_band(rows) * ~converged
            parts.append(
                matrices.trace(
                    query.length[rows] * converged, target.length[rows] * converged
                ).renumbered(rows)
            )
        margin *= 4
    return PairwiseAlignments(score, query.length, target.length, Paths.joined(*parts))


def extend(
    query: Spans, target: Spans, scoring: Scoring, band: int, drop: int
) -> PairwiseAlignments:
    """Compute the best alignments that start at the first base of both sequences and end anywhere."""
    gap_open, gap_extend = scoring.cheapest_gap
    score, query_end, _ = _score_gapless(query, target, scoring)
    target_end = query_end.copy()
    is_alive = query.length <= target.length + band
    gap_budget = (
        scoring.match * np.minimum(query.length, target.length) - gap_open - score - 1
    )
    min_bands = narrow_bands(
        query,
        target,
        scoring,
        np.minimum(gap_budget // gap_extend, band),
        score,
        to_beat=score,
    )
    bands = np.minimum(round_up_bands(min_bands), band)
    parts = [Paths.single(np.flatnonzero(bands == 0), MATCH, query_end[bands == 0])]
    query, target = query.at_most(target.length + bands), target.at_most(
        query.length + bands
    )
    for rows, matrices in fill_matrix_batches(query, target, scoring, bands, drop):
        best = matrices.row_best
        has_dropped = np.logical_or.accumulate(
            best < np.maximum.accumulate(best) - drop
        )
        best[has_dropped] = -1
        is_alive[rows] &= ~has_dropped[query.length[rows], np.arange(len(rows))]
        score[rows], query_end[rows] = best.max(axis=0), best.argmax(axis=0)
        target_end[rows] = matrices.best_column(query_end[rows])
        parts.append(matrices.trace(query_end[rows], target_end[rows]).renumbered(rows))
    return PairwiseAlignments(
        score, query_end, target_end, Paths.joined(*parts), is_alive
    )


def extend_with_adaptive_band(
    query: Spans, target: Spans, scoring: Scoring, band: int, drop: int
) -> PairwiseAlignments:
    """Run ``extend``, retrying once with double the band for pairs whose path approaches the band edge."""
    best = extend(query, target, scoring, band, drop)
    needs_retry = np.zeros(len(query.length), bool)
    needs_retry[
        best.paths.item[4 * np.abs(np.subtract(*best.paths.places())) >= 3 * band]
    ] = True
    if not needs_retry.any():
        return best
    retried = extend(
        query.take(needs_retry), target.take(needs_retry), scoring, 2 * band, drop
    )
    for name in ("score", "query_end", "target_end", "is_alive"):
        getattr(best, name)[needs_retry] = getattr(retried, name)
    unchanged_paths = best.paths.renumbered(
        np.where(needs_retry, -1, np.arange(len(needs_retry)))
    )
    return best._replace(
        paths=Paths.joined(
            unchanged_paths, retried.paths.renumbered(np.flatnonzero(needs_retry))
        )
    )


def extend_to_query_end(
    query: Spans,
    target: Spans,
    scoring: Scoring,
    band: int,
    drop: int,
    budget: np.ndarray,
) -> Paths:
    """Return paths from the start of both sequences to the query end, for pairs whose penalty is below ``budget``.

    Pairs that reach a positive score are skipped, as that indicates a separate alignment rather than the end of
    the current one.
    """
    gap_open, gap_extend = scoring.cheapest_gap
    query = query.at_most(
        query.length * ((budget > 0) & (query.length <= target.length + band))
    )
    gapless_best, _, gapless_score = _score_gapless(query, target, scoring)
    is_candidate = (query.length > 0) & (gapless_best == 0)
    is_gapless = (
        is_candidate & (query.length <= target.length) & (gapless_score > -budget)
    )
    gap_budget = (
        scoring.match * np.minimum(query.length, target.length) - gap_open + budget - 1
    )
    max_bands = np.where(
        is_candidate & ~is_gapless, np.minimum(gap_budget // gap_extend, band), 0
    )
    bands = np.minimum(
        round_up_bands(
            narrow_bands(
                query, target, scoring, max_bands, gapless_best, to_beat=-budget
            )
        ),
        band,
    )
    bands[query.length > target.length + bands] = 0
    parts = [Paths.single(np.flatnonzero(is_gapless), MATCH, query.length[is_gapless])]
    for rows, matrices in fill_matrix_batches(
        query, target.at_most(query.length + bands), scoring, bands, drop
    ):
        best = matrices.row_best
        last = (query.length[rows], np.arange(len(rows)))
        is_valid = (
            (best[last] > -budget[rows])
            & (best.max(axis=0) == 0)
            & (np.minimum.accumulate(best)[last] >= -drop)
        )
        last_row = query.length[rows] * is_valid
        parts.append(
            matrices.trace(last_row, matrices.best_column(last_row)).renumbered(rows)
        )
    return Paths.joined(*parts)


def align_locally(query: Spans, target: Spans, scoring: Scoring) -> PairwiseAlignments:
    """Compute unbanded local (Smith-Waterman) alignments, breaking ties by earliest end position.

    ``tandem_score`` is the best score of another alignment that the next target base does not improve and that ends
    more than ``score / scoring.match`` target bases from the first best end position.
    """
    score, query_end, target_end, tandem_score = np.zeros(
        (4, len(query.length)), np.int64
    )
    parts = []
    for rows, matrices in fill_matrix_batches(query, target, scoring, None):
        score[rows], query_end[rows] = matrices.row_best.max(
            axis=0
        ), matrices.row_best.argmax(axis=0)
        target_end[rows] = matrices.best_column(query_end[rows])
        parts.append(matrices.trace(query_end[rows], target_end[rows]).renumbered(rows))
        end_scores = matrices.column_best(query.length[rows])
        positions = np.arange(len(end_scores))[:, None]
        end_scores *= positions < target.length[rows]
        is_distant = (
            scoring.match * np.abs(positions - end_scores.argmax(axis=0)) > score[rows]
        )
        tandem_score[rows] = (
            end_scores * (is_distant & (np.diff(end_scores, axis=0, append=0) <= 0))
        ).max(axis=0)
    return PairwiseAlignments(
        score, query_end, target_end, Paths.joined(*parts), tandem_score=tandem_score
    )
