"""Extract k-mers from sequences for use as Spark join, aggregation and sort keys."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from readflow.kernels.batches import KernelOutput, to_int_arrays
from readflow.kernels.spans import N, Spans, ragged_range


def pack_kmers(codes: np.ndarray, k: int) -> np.ndarray:
    """Pack the k-mer at each position on the first axis into an integer, first base most significant. N counts as A."""
    packed = np.concatenate([codes & 3, np.zeros((31, *codes.shape[1:]), np.uint8)])
    for n_bases, dtype in (
        (1, np.uint8),
        (2, np.uint8),
        (4, np.uint16),
        (8, np.uint32),
        (16, np.uint64),
    ):
        packed = (packed[:-n_bases].astype(dtype) << (2 * n_bases)) | packed[n_bases:]
    return (packed >> (64 - 2 * k)).view(np.int64)


def owned_starts(
    batch: pa.RecordBatch, seq: Spans, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's row and offset. Overlapping tiles emit only the offsets in ``[own_start, own_end)``."""
    end = seq.length - k + 1
    if "own_start" not in batch.column_names:
        return ragged_range(np.maximum(end, 0))
    own_start, own_end = to_int_arrays(batch, "own_start", "own_end")
    rows, offset = ragged_range(np.maximum(np.minimum(end, own_end) - own_start, 0))
    return rows, offset + own_start[rows]


def kmers(
    batch: pa.RecordBatch, k: int, max_ambiguous: int = 0, as_reference: bool = False
) -> KernelOutput:
    """Yield the canonical k-mers of ``seq``, with ``flipped`` set where the reverse complement is the smaller one.

    ``before`` and ``after`` are the flanking base codes in the canonical orientation, or N at a sequence boundary.
    With ``as_reference``, palindromic k-mers are emitted for both strands.
    """
    seq = Spans.of(batch["seq"])
    rows, offset = owned_starts(batch, seq, k)
    start = seq.start[rows] + offset
    ambiguous_cumsum = np.concatenate([[0], np.cumsum(seq.codes == N, dtype=np.int32)])
    forward = pack_kmers(seq.codes, k)
    revcomp = np.roll(pack_kmers(3 - (seq.codes[::-1] & 3), k)[::-1], 1 - k)
    canonical = np.minimum(forward, revcomp)

    valid_idx = np.flatnonzero(
        (ambiguous_cumsum[k:] - ambiguous_cumsum[:-k] <= max_ambiguous)[start]
    )
    flipped = (revcomp < forward)[start[valid_idx]]
    if as_reference:
        palindromes = valid_idx[(revcomp == forward)[start[valid_idx]]]
        valid_idx = np.append(valid_idx, palindromes)
        flipped = np.append(flipped, np.ones(len(palindromes), bool))
    rows = rows[valid_idx]
    offset = offset[valid_idx]
    start = start[valid_idx]

    left = np.where(offset > 0, seq.codes[start - 1], np.uint8(N))
    right = np.where(offset + k < seq.length[rows], seq.codes[start + k], np.uint8(N))
    columns = {
        "offset": offset,
        "kmer": canonical[start],
        "flipped": flipped,
        "before": np.where(flipped, np.minimum(3 - right, N), left),
        "after": np.where(flipped, np.minimum(3 - left, N), right),
    }
    yield rows, columns


def heavy_hitters(
    batches: Iterator[pa.RecordBatch], k: int, counters: int
) -> Iterator[pa.RecordBatch]:
    """Compute a Misra-Gries summary of a partition's k-mers, plus a row with a null k-mer and the total window count.

    Each count underestimates the true count by at most the partition's window count divided by ``counters + 1``.
    """
    tracked_kmers = np.zeros(0, np.int64)
    counts = np.zeros(0, np.int64)
    n_windows = 0
    for batch in batches:
        for _, columns in kmers(batch, k):
            n_windows += len(columns["kmer"])
            batch_kmers, batch_counts = np.unique(columns["kmer"], return_counts=True)
            tracked_kmers, inverse = np.unique(
                np.append(tracked_kmers, batch_kmers), return_inverse=True
            )
            counts = np.bincount(
                inverse, np.append(counts, batch_counts), len(tracked_kmers)
            ).astype(np.int64)
            if len(tracked_kmers) > counters:
                counts -= np.partition(counts, -counters - 1)[-counters - 1]
                tracked_kmers = tracked_kmers[counts > 0]
                counts = counts[counts > 0]
    kmer = pa.concat_arrays([pa.array(tracked_kmers), pa.nulls(1, pa.int64())])
    yield pa.record_batch({"kmer": kmer, "n_windows": np.append(counts, n_windows)})
