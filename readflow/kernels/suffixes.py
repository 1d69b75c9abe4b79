"""Suffix-sort kernels: build sort keys, compute longest common prefixes (LCP), and count per-base coverage."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from readflow.kernels.batches import KernelOutput, to_int_arrays
from readflow.kernels.spans import N, Spans, chunk_rows, ragged_range
from readflow.kernels.words import owned_starts, pack_kmers

MAX_LENGTH = 255
HEAD_LENGTH = 24  # this many packed bases plus a length byte fit in a bigint
_KEYS_PER_BATCH = 1 << 17


def _packed_bytes(longest: int) -> int:
    return (longest + 3) // 4


def _keys_to_column(keys: np.ndarray) -> pa.Array:
    """Encode rows of bytes as a column with the same sort order: int64 if they fit, otherwise binary."""
    width = keys.shape[1]
    if width < 8:
        return pa.array(
            np.pad(keys, ((0, 0), (8 - width, 0))).ravel().view(">i8").astype(np.int64)
        )
    return pa.FixedSizeBinaryArray.from_buffers(
        pa.binary(width), len(keys), [None, pa.py_buffer(keys.ravel())]
    )


def _keys_to_bytes(keys: pa.Array, width: int) -> np.ndarray:
    if width < 8:
        return keys.to_numpy().astype(">i8").view(np.uint8).reshape(-1, 8)[:, -width:]
    keys = keys.cast(pa.binary(width))
    return np.frombuffer(
        keys.buffers()[1], np.uint8, len(keys) * width, keys.offset * width
    ).reshape(-1, width)


def suffix_keys(
    batch: pa.RecordBatch, shortest: int, longest: int, initials: range = range(N)
) -> KernelOutput:
    """Build a lexicographic sort ``key`` for each suffix, truncated at the first N or after ``longest`` bases.

    A key holds the 2-bit packed bases, zero-padded, followed by their count, which is at least ``shortest``.
    Tiles marked ``in_reference`` also emit ``flipped`` keys for the reverse strand. ``position`` is the key's start
    on the forward strand. Only keys whose first base code is in ``initials`` are emitted.
    """
    seq = Spans.of(batch["seq"])
    rows, offset = owned_starts(batch, seq, 1)
    first_base = seq.codes[seq.start[rows] + offset]
    in_reference = batch["in_reference"].to_numpy(zero_copy_only=False)[rows]
    forward = np.isin(first_base, initials)
    reverse = np.isin(3 - first_base, initials) & in_reference
    strands = (seq, rows[forward], offset[forward], False), (
        seq.flipped(),
        rows[reverse],
        offset[reverse],
        True,
    )
    (origin,), width = to_int_arrays(batch, "origin"), _packed_bytes(longest)
    masks = np.packbits(
        np.arange(8 * width) < 2 * np.arange(longest + 1)[:, None], axis=1
    )

    for spans, rows, offset, flipped in strands:
        strand_offset = spans.length[rows] - 1 - offset if flipped else offset
        start = spans.start[rows] + strand_offset
        ambiguous_pos = np.append(np.flatnonzero(spans.codes == N), len(spans.codes))
        unambiguous_length = (
            ambiguous_pos[np.searchsorted(ambiguous_pos, start)] - start
        )
        length = np.minimum(
            unambiguous_length, spans.length[rows] - strand_offset
        ).clip(max=longest)
        position = origin[rows] + offset - flipped * (length - 1)
        four_mers = np.append(
            pack_kmers(spans.codes, 4).astype(np.uint8), np.zeros(4 * width, np.uint8)
        )
        packed = np.lib.stride_tricks.sliding_window_view(four_mers, 4 * width)[:, ::4]
        for chunk in chunk_rows(np.flatnonzero(length >= shortest), _KEYS_PER_BATCH):
            keys = np.column_stack(
                [
                    packed[start[chunk]] & masks[length[chunk]],
                    length[chunk].astype(np.uint8),
                ]
            )
            columns = {
                "key": _keys_to_column(keys),
                "position": position[chunk],
                "flipped": np.full(len(chunk), flipped),
            }
            yield rows[chunk], columns


def _adjacent_lcp(keys: np.ndarray) -> np.ndarray:
    """Return the LCP length of each pair of adjacent keys."""
    diff = keys[:-1] ^ keys[1:]
    diff[:, -1] = 0xFF
    first_diff_byte = (diff != 0).argmax(axis=1)
    diff_bits = diff[np.arange(len(first_diff_byte)), first_diff_byte]
    lcp = 4 * first_diff_byte + (diff_bits < 64) + (diff_bits < 16) + (diff_bits < 4)
    return np.minimum(lcp, np.minimum(keys[:-1, -1], keys[1:, -1]))


def _segmented_running_min(
    values: np.ndarray, is_segment_start: np.ndarray
) -> np.ndarray:
    segment_offset = np.cumsum(is_segment_start) * (MAX_LENGTH + 1)
    return np.minimum.accumulate(values - segment_offset) + segment_offset


def _max_lcp_with_marked(marked: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return each sorted suffix's maximum LCP with another ``marked`` suffix, using the nearest one on each side."""
    lcp_before = _segmented_running_min(
        np.pad(lcp, (1, 0)), np.append(True, marked[:-1])
    ).astype(np.uint8)
    lcp_after = _segmented_running_min(
        np.pad(lcp[::-1], (1, 0)), np.append(True, marked[:0:-1])
    ).astype(np.uint8)
    return np.maximum(lcp_before, lcp_after[::-1])


def find_nearest_matches(
    block: pa.Table, longest: int, within_reference: bool, tile_size: int
) -> tuple[pa.Table, pa.Table]:
    """Return a sorted suffix block's ``matches`` grouped by tile, and the boundary suffixes to compare across blocks.

    The match length of a suffix with a ``position`` is its maximum LCP with another ``in_reference`` suffix. Unless
    ``within_reference`` is set, a reference suffix instead matches its full key, and only if a read has the same key.
    """
    width = _packed_bytes(longest) + 1
    chunks = (
        block["key"].slice(start, _KEYS_PER_BATCH + 1)
        for start in range(0, len(block), _KEYS_PER_BATCH)
    )
    lcp = np.concatenate(
        [
            _adjacent_lcp(_keys_to_bytes(keys.combine_chunks(), width)).astype(np.uint8)
            for keys in chunks
        ]
    )
    in_reference = block["in_reference"].to_numpy()
    length = _max_lcp_with_marked(in_reference, lcp)
    boundary_masks = [(in_reference[:-1], in_reference[1:])]
    if not within_reference:
        length[in_reference] = longest * (
            _max_lcp_with_marked(~in_reference, lcp)[in_reference] == longest
        )
        boundary_masks.append((lcp < longest, lcp < longest))

    is_resolved = np.ones(len(block), bool)
    for left_mask, right_mask in boundary_masks:
        is_resolved &= np.logical_or.accumulate(np.append(False, left_mask))
        is_resolved &= np.logical_or.accumulate(np.append(False, right_mask[::-1]))[
            ::-1
        ]
    has_match = (block["position"].to_numpy() >= 0) & (length > 0)
    return _group_matches_by_tile(
        block.drop_columns("key").filter(has_match), length[has_match], tile_size
    ), block.filter(~is_resolved)


def _group_matches_by_tile(
    match_starts: pa.Table, length: np.ndarray, tile_size: int
) -> pa.Table:
    """Group ``matches`` by the tiles they overlap, in the encoding that ``cover_tiles`` expects."""
    position = match_starts["position"].to_numpy()
    cross_tile_rows = np.flatnonzero(position % tile_size + length > tile_size)
    rows = np.append(np.arange(len(position)), cross_tile_rows)
    group_keys = {
        name: match_starts[name].to_numpy()[rows]
        for name in ("in_reference", "sequence_no")
    }
    group_keys["tile"] = (
        np.append(position, position[cross_tile_rows] + tile_size) // tile_size
    )
    matches = (
        (position[rows] - group_keys["tile"] * tile_size + MAX_LENGTH) * 256
        + length[rows]
    ).astype(np.int32)

    order = np.lexsort(list(group_keys.values()))
    is_group_start = np.ones(len(rows), bool)
    is_group_start[1:] = np.any(
        [np.diff(key[order]) != 0 for key in group_keys.values()], axis=0
    )
    match_lists = pa.ListArray.from_arrays(
        np.append(np.flatnonzero(is_group_start), len(rows)).astype(np.int32),
        matches[order],
    )
    return pa.table(
        {name: key[order[is_group_start]] for name, key in group_keys.items()}
        | {"matches": match_lists}
    )


def match_block(
    batches: Iterator[pa.RecordBatch], **settings
) -> Iterator[pa.RecordBatch]:
    """Run ``find_nearest_matches`` on a sorted partition and union both results, filling missing columns with nulls."""
    if batches := [batch for batch in batches if len(batch)]:
        results = find_nearest_matches(pa.Table.from_batches(batches), **settings)
        yield from pa.concat_tables(results, promote_options="default").to_batches(
            _KEYS_PER_BATCH
        )


def cover_tiles(batch: pa.RecordBatch, tile_size: int, cap: int) -> KernelOutput:
    """Compute ``counts`` for each tile: a histogram of its bases by longest covering match, from 1 to ``cap``.

    In the output ``seq``, bases whose longest match is shorter than ``cap`` are masked with N.

    ``matches`` are encoded as start * 256 + length, where start is the tile offset plus MAX_LENGTH. As in a sparse
    table, each match is stored as two power-of-two blocks, which are then repeatedly halved down to single bases.
    """
    width = tile_size + 2 * MAX_LENGTH
    matches = batch["matches"].flatten().to_numpy()
    start = pc.list_parent_indices(batch["matches"]).to_numpy().astype(
        np.int64
    ) * width + (matches >> 8)
    length = (matches & 0xFF).astype(np.uint8)
    longest = np.zeros(batch.num_rows * width, np.uint8)
    for block_size in (1 << level for level in reversed(range(8))):
        longest[block_size:] = np.maximum(longest[block_size:], longest[:-block_size])
        in_level = length // block_size == 1
        np.maximum.at(longest, start[in_level], length[in_level])
        np.maximum.at(
            longest, start[in_level] + length[in_level] - block_size, length[in_level]
        )
    longest_in_tile = longest.reshape(-1, width)[:, MAX_LENGTH : MAX_LENGTH + tile_size]
    counts = np.stack(
        [np.bincount(tile, minlength=cap + 1) for tile in longest_in_tile]
    )[:, 1:]
    seq = Spans.of(batch["seq"])
    masked = seq._replace(
        codes=np.where(
            longest_in_tile[ragged_range(seq.length)] == cap, seq.flat(), np.uint8(N)
        )
    )
    columns = {
        "counts": pa.FixedSizeListArray.from_arrays(pa.array(counts.ravel()), cap),
        "seq": masked.strings(),
    }
    yield np.arange(batch.num_rows), columns
