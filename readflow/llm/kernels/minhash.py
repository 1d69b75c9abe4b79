"""MinHash signatures and per-block document comparison: signature pruning followed by exact verification."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, count, pairwise

import numpy as np
import pyarrow as pa

from readflow.kernels.batches import to_int_arrays, split_batch
from readflow.kernels.graphs import connected_components
from readflow.kernels.spans import chunk_rows
from readflow.llm.kernels.arrays import (
    to_binary_column,
    to_byte_buffer,
    counts_to_offsets,
    concat_ranges,
    run_offsets,
    rebatch_by_key,
)
from readflow.llm.kernels.words import HASH_MULTIPLIERS, Words, mix64, window_hashes

VALUE_BYTES = 2
_PAIRS_PER_BATCH = 1 << 17
_SHINGLES_PER_BATCH = 1 << 16
_BITSET_WORDS_PER_BATCH = 1 << 20

Pairs = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and false-negative tolerance for linking two texts.

    ``tolerance`` bounds both the probability that candidate generation misses a pair at the threshold, and a pruned
    candidate's posterior probability of reaching the threshold. The signature length is chosen to meet this tolerance.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    tolerance: float = 1e-8
    band_size: int = 5
    common_bands: int = (
        3  # matching bands needed to guarantee that a pair becomes a candidate
    )
    step: int = 32  # MinHash values compared between posterior checks

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.tolerance < 1):
            raise ValueError("threshold must lie in (0, 1] and tolerance in (0, 1)")

    @cached_property
    def n_bands(self) -> int:
        def miss_probability(n_bands: int) -> float:
            return sum(
                _binomial_pmf(n, n_bands, self.threshold**self.band_size)
                for n in range(self.common_bands)
            )

        return next(
            n_bands
            for n_bands in count(self.common_bands)
            if miss_probability(n_bands) <= self.tolerance
        )

    @property
    def n_values(self) -> int:
        return self.n_bands * self.band_size

    def least_matches(self) -> dict[int, int]:
        """Return the minimum matches needed to keep a pair, keyed by the number of values compared.

        Under a uniform prior, m matches in n give the similarity the posterior Beta(m + 1, n - m + 1), whose mass
        above t equals the probability of at most m successes in n + 1 trials of probability t.
        """
        t, min_matches = self.threshold, {}
        for n in [*range(self.step, self.n_values, self.step), self.n_values]:
            posteriors = accumulate(_binomial_pmf(m, n + 1, t) for m in range(n))
            min_matches[n] = sum(posterior < self.tolerance for posterior in posteriors)
        return min_matches


def _binomial_pmf(successes: int, trials: int, p: float) -> float:
    if p == 1:
        return float(successes == trials)
    log_comb = math.log(math.comb(trials, successes))
    return math.exp(
        log_comb + successes * math.log(p) + (trials - successes) * math.log1p(-p)
    )


def hash_shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all 64-bit shingle hashes and the count per text. A text with fewer than ``size`` words forms one shingle."""
    words = Words.of(texts)
    n_words = words.counts()
    starts = words.offsets[:-1] + (size - 1) * np.arange(len(texts))
    padded = np.zeros(len(words.starts) + (size - 1) * len(texts), np.uint64)
    padded[concat_ranges(starts, n_words)] = words.hashes()
    counts = np.maximum(n_words - size + 1, np.minimum(n_words, 1))
    return mix64(window_hashes(padded, size)[concat_ranges(starts, counts)]), counts


def sign(texts: pa.Array, similarity: SimilarityConfig) -> pa.StructArray:
    """Compute each text's shingle count and MinHash signature, reducing each permutation's minimum hash to 16 bits."""
    hashes, counts = hash_shingles(texts, similarity.shingle_words)
    values = (hashes >> 32).astype(np.uint32)
    text_idx = np.repeat(np.arange(len(texts)), counts)
    multipliers = (
        mix64(
            np.arange(1, similarity.n_values + 1, dtype=np.uint64) * HASH_MULTIPLIERS[0]
        ).astype(np.uint32)
        | 1
    )
    min_hashes = np.full((len(texts), len(multipliers)), 0xFFFFFFFF, np.uint32)
    for offset in range(0, len(values), _SHINGLES_PER_BATCH):
        chunk, chunk_text_idx = (
            values[offset : offset + _SHINGLES_PER_BATCH] | 1,
            text_idx[offset : offset + _SHINGLES_PER_BATCH],
        )
        starts = run_offsets(chunk_text_idx)[:-1]
        chunk_mins = np.column_stack(
            [
                np.minimum.reduceat(chunk * multiplier, starts)
                for multiplier in multipliers
            ]
        )
        min_hashes[chunk_text_idx[starts]] = np.minimum(
            min_hashes[chunk_text_idx[starts]], chunk_mins
        )
    signatures = mix64(min_hashes.astype(np.uint64)).astype("<u2").ravel()
    column = to_binary_column(
        signatures, np.arange(len(texts) + 1) * len(multipliers)
    ).cast(pa.binary())
    return pa.StructArray.from_arrays([counts, column], ["n_shingles", "signature"])


def prune_buckets(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Prune the pairs in each bucket block and yield (node, partner_tile) rows, skipping pairs within a precluster."""
    min_matches = similarity.least_matches()
    for batch, block_offsets in rebatch_by_key(batches, "block"):
        node, tile, precluster, band, side = to_int_arrays(
            batch, "node", "tile", "crowd", "band", "side"
        )
        signatures = _to_matrix(batch["signature"])
        band_keys = _band_keys(signatures, batch["unused_bands"], similarity)
        tiles, tile_code = np.unique(tile, return_inverse=True)
        for left, right in _block_pairs(block_offsets, side):
            is_cross_cluster = precluster[left] != precluster[right]
            left, right = _deduplicate_band_pairs(
                left[is_cross_cluster], right[is_cross_cluster], band, band_keys
            )
            left, right = _prune_by_signature(left, right, signatures, min_matches)
            row_tile_keys = np.append(
                left * len(tiles) + tile_code[right],
                right * len(tiles) + tile_code[left],
            )
            row, partner = np.divmod(np.unique(row_tile_keys), len(tiles))
            yield pa.record_batch({"node": node[row], "partner_tile": tiles[partner]})


def verify_tiles(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Verify pairs in blocks of one or two tiles, yielding each node's link statistics and minimum reachable node."""
    min_matches = similarity.least_matches()
    for batch, block_offsets in rebatch_by_key(
        (chunk for input_batch in batches for chunk in split_batch(input_batch)),
        "block",
    ):
        node, copies, side = to_int_arrays(batch, "node", "copies", "side")
        signatures = _to_matrix(batch["signature"])
        hashes, counts = hash_shingles(batch["text"], similarity.shingle_words)
        offsets = counts_to_offsets(counts)
        n_links, n_texts = np.zeros((2, len(node)), np.int64)
        max_jaccard = np.zeros(len(node))
        root = np.arange(len(node))
        for start, end in pairwise(block_offsets):
            shingle_sets = ShingleSets(
                hashes[offsets[start] : offsets[end]], counts[start:end]
            )
            components = np.arange(end - start)
            for candidates in _block_pairs(np.array([0, end - start]), side[start:end]):
                left, right = _prune_by_signature(
                    *candidates, signatures[start:end], min_matches
                )
                jaccard = shingle_sets.jaccard(left, right)
                left, right, jaccard = (
                    column[jaccard >= similarity.threshold]
                    for column in (left, right, jaccard)
                )
                components = connected_components(
                    end - start, components[left], components[right]
                )[components]
                src = start + np.append(left, right)
                dst = start + np.append(right, left)
                np.add.at(n_links, src, copies[dst])
                np.add.at(n_texts, src, 1)
                np.maximum.at(max_jaccard, src, np.tile(jaccard, 2))
            root[start:end] = start + components
        summary = {
            "node": node,
            "n_links": n_links,
            "n_texts": n_texts,
            "best": max_jaccard,
            "parent": node[root],
        }
        yield pa.record_batch(summary).filter(n_texts > 0)


class ShingleSets:
    """The shingle sets of a block's texts, stored as bitsets over the shingles that occur in more than one text."""

    def __init__(self, hashes: np.ndarray, counts: np.ndarray):
        order = np.argsort(hashes, kind="stable")
        hashes = hashes[order]
        text_idx = np.repeat(np.arange(len(counts)), counts)[order]
        distinct_idx = run_offsets(hashes, text_idx)[:-1]
        hashes = hashes[distinct_idx]
        text_idx = text_idx[distinct_idx]
        doc_freq = np.diff(run_offsets(hashes))
        shared_freq = doc_freq[doc_freq > 1]
        bit = np.repeat(np.arange(len(shared_freq), dtype=np.uint64), shared_freq)
        self.sizes = np.bincount(text_idx, minlength=len(counts))
        self.bits = np.zeros((len(counts), len(shared_freq) // 64 + 1), np.uint64)
        np.bitwise_or.at(
            self.bits,
            (text_idx[np.repeat(doc_freq > 1, doc_freq)], bit >> 6),
            1 << (bit & 63),
        )

    def jaccard(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        intersection = np.zeros(len(left), np.int64)
        for chunk in chunk_rows(
            np.arange(len(left)), _BITSET_WORDS_PER_BATCH // self.bits.shape[1]
        ):
            intersection[chunk] = np.bitwise_count(
                self.bits[left[chunk]] & self.bits[right[chunk]]
            ).sum(axis=1)
        return intersection / (self.sizes[left] + self.sizes[right] - intersection)


def _to_matrix(signatures: pa.Array) -> np.ndarray:
    return to_byte_buffer(signatures)[0].view("<u2").reshape(len(signatures), -1)


def _band_keys(
    signatures: np.ndarray, unused_bands: pa.ListArray, similarity: SimilarityConfig
) -> np.ndarray:
    """Compute one key per band and row. Rows that share a band's bucket have the same key."""
    weights = mix64(np.arange(1, similarity.band_size + 1, dtype=np.uint64))
    keys = (
        signatures.reshape(len(signatures), -1, similarity.band_size) @ weights
    ).T.copy()
    rows = np.repeat(
        np.arange(len(signatures)), unused_bands.value_lengths().to_numpy()
    )
    keys[unused_bands.flatten().to_numpy(), rows] = rows
    return keys


def _block_pairs(block_offsets: np.ndarray, side: np.ndarray) -> Iterator[Pairs]:
    """Yield the row index pairs of each block in bounded batches.

    A block is either a self-join (all rows have side 0) or a cross join of side 1 with the side 2 rows that follow it.
    """
    rows = np.arange(len(side))
    sizes = np.diff(block_offsets)
    ends = np.repeat(block_offsets[1:], sizes)
    n_right = np.repeat(np.add.reduceat(side // 2, block_offsets[:-1]), sizes)
    counts = np.choose(side, [ends - rows - 1, n_right, 0])
    for start, end in pairwise(run_offsets(np.cumsum(counts) // _PAIRS_PER_BATCH)):
        batch_counts = counts[start:end]
        yield np.repeat(rows[start:end], batch_counts), concat_ranges(
            ends[start:end] - batch_counts, batch_counts
        )


def _deduplicate_band_pairs(
    left: np.ndarray, right: np.ndarray, band: np.ndarray, band_keys: np.ndarray
) -> Pairs:
    """Drop pairs that also share a bucket in an earlier band."""
    for earlier_band in range(band[left].max(initial=0)):
        is_new = (band_keys[earlier_band][left] != band_keys[earlier_band][right]) | (
            band[left] <= earlier_band
        )
        left, right = left[is_new], right[is_new]
    return left, right


def _prune_by_signature(
    left: np.ndarray,
    right: np.ndarray,
    signatures: np.ndarray,
    min_matches: dict[int, int],
) -> Pairs:
    """Compare signatures incrementally, dropping a pair as soon as it has fewer matches than ``min_matches`` requires."""
    matches = np.zeros(len(left), np.int32)
    for start, end in pairwise([0, *min_matches]):
        values = signatures[:, start:end]
        matches += (values[left] == values[right]).sum(axis=1, dtype=np.int32)
        is_candidate = matches >= min_matches[end]
        left = left[is_candidate]
        right = right[is_candidate]
        matches = matches[is_candidate]
    return left, right
