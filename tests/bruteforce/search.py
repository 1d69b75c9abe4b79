"""Brute-force implementations of reference indexing, seeding, chaining and read alignment."""

import math
import re
from collections import Counter
from functools import cache
from itertools import accumulate

import numpy as np

from tests.bruteforce.basics import (
    Row,
    substitution_score,
    orient_interval,
    group_by,
    local_score,
    round_nearest,
    orient,
    revcomp,
    overlap_length,
)
from tests.bruteforce.reads import cleaned, count_kmers, max_diff, read_group

K, CAP = 19, 500


def offsets(tables):
    return dict(
        zip(tables.contigs, accumulate(map(len, tables.contigs.values()), initial=0))
    )


def reference_holes(tables):
    for name, offset in offsets(tables).items():
        for run in re.finditer(
            r"([^ACGTacgt])\1*", tables.contig_records[name].letters
        ):
            yield name, run.start(), len(run[0]), run[1], offset + run.start()


def reference_index_build(tables):
    hole_counts = Counter(hole[0] for hole in reference_holes(tables))
    for contig_no, (name, offset) in enumerate(offsets(tables).items()):
        seq = tables.contigs[name]
        metadata = (
            contig_no,
            name,
            tables.contig_records[name].comment,
            len(seq),
            offset,
            seq.count("N"),
            hole_counts[name],
        )
        yield *metadata, name in tables.alt_names, count_kmers(
            [seq]
        ).total(), seq.count("G") + seq.count("C")


def repeated_kmers(tables):
    contig_counts = Counter(
        kmer for seq in tables.contigs.values() for kmer in count_kmers([seq])
    )
    for kmer, count in count_kmers(tables.contigs.values()).items():
        if count > 1:
            yield kmer, count, contig_counts[kmer], count > CAP


def sam_header(tables):
    sq_lines = [
        f"@SQ\tSN:{n}\tLN:{len(seq)}" + "\tAH:*" * (n in tables.alt_names)
        for n, seq in tables.contigs.items()
    ]
    for run in tables.seq_runs:
        for line_no, line in enumerate(filter(None, [*sq_lines, read_group(run)[0]])):
            yield run.run_id, line_no, line


def longest_match_per_base(tables, sequences, min_occ):
    """Return the length of the longest exact match covering each base, capped at 255.

    Extend k-mers one base at a time, keeping those that occur at least ``min_occ`` times across both reference strands.
    """
    targets = [
        orient(seq, strand) for seq in tables.contigs.values() for strand in "+-"
    ]
    ref_starts = [(seq, pos) for seq in targets for pos in range(len(seq))]
    query_starts = [
        (i, pos) for i, seq in enumerate(sequences) for pos in range(len(seq))
    ]
    max_lengths = [np.zeros(len(seq), int) for seq in sequences]
    for length in range(1, 256):
        counts = Counter(seq[pos : pos + length] for seq, pos in ref_starts)
        kmers = {
            kmer
            for kmer, count in counts.items()
            if count >= min_occ and len(kmer) == length and "N" not in kmer
        }
        query_starts = [
            (i, pos)
            for i, pos in query_starts
            if sequences[i][pos : pos + length] in kmers
        ]
        kmers = {sequences[i][pos : pos + length] for i, pos in query_starts}
        ref_starts = [
            (seq, pos) for seq, pos in ref_starts if seq[pos : pos + length] in kmers
        ]
        for i, pos in query_starts:
            max_lengths[i][pos : pos + length] = length
    return max_lengths


def reference_repeat_histogram(tables):
    max_lengths = longest_match_per_base(tables, list(tables.contigs.values()), 2)
    return enumerate(np.bincount(np.concatenate(max_lengths), minlength=256).tolist())


def longest_match_histogram(tables):
    max_lengths = longest_match_per_base(
        tables, [read.bases for read in tables.long_ones], 1
    )
    for kind in {read.kind for read in tables.long_ones}:
        lengths = np.concatenate(
            [
                values
                for read, values in zip(tables.long_ones, max_lengths)
                if read.kind == kind
            ]
        )
        yield from (
            (kind, *entry)
            for entry in enumerate(np.bincount(lengths, minlength=256).tolist())
        )


@cache
def window_counts(tables, bases, k=K):
    kmers = (bases[pos : pos + k] for pos in range(len(bases) - k + 1))
    return [
        len(tables.forward_places(kmer)) + len(tables.forward_places(revcomp(kmer)))
        for kmer in kmers
    ]


def seed_diagonal_votes(tables):
    for read in tables.reads:
        votes, sampled_votes = Counter(), Counter()
        for pos in range(len(read.bases) - K + 1):
            occurrences = sorted(tables.occurrences(read.bases[pos : pos + K]))
            for contig, start, strand in occurrences[
                :: max(1, len(occurrences) // CAP)
            ][:CAP]:
                key = (
                    contig,
                    strand,
                    start - orient_interval(pos, pos + K, len(read.bases), strand)[0],
                )
                votes[key] += 1
                sampled_votes[key] += len(occurrences) > CAP
        yield from (
            (*read.key, *key, count, sampled_votes[key]) for key, count in votes.items()
        )


def repeat_fraction(tables):
    for read in tables.reads:
        counts = window_counts(tables, read.bases)
        covered = {
            pos + offset
            for pos, count in enumerate(counts)
            if count > CAP
            for offset in range(K)
        }
        yield *read.key, len(read.bases), len(covered), len(covered) / len(
            read.bases
        ), max(counts, default=0)


@cache
def seeds_of(tables, bases, k=K):
    seeds = []
    for strand in "+-":
        seq = orient(bases, strand)
        counts, diagonal_ends = window_counts(tables, seq, k), {}
        for pos in (pos for pos, count in enumerate(counts) if count <= CAP):
            for name, ref_pos in tables.forward_places(seq[pos : pos + k]):
                contig = tables.contigs[name]
                diagonal = ref_pos - pos
                start = pos
                end = pos + k
                if end <= diagonal_ends.get((name, diagonal), 0):
                    continue
                while (
                    min(start, start + diagonal) > 0
                    and seq[start - 1] == contig[start + diagonal - 1] != "N"
                ):
                    start -= 1
                while (
                    end < min(len(seq), len(contig) - diagonal)
                    and seq[end] == contig[end + diagonal] != "N"
                ):
                    end += 1
                diagonal_ends[name, diagonal] = end
                seed = Row(
                    contig=name,
                    strand=strand,
                    diagonal=diagonal,
                    start=start,
                    end=end,
                    n_bases=end - start,
                )
                seed.ref_start, seed.ref_end = start + diagonal, end + diagonal
                seed.q_start, seed.q_end = orient_interval(start, end, len(seq), strand)
                seed.min_occ = min(counts[start : end - k + 1])
                seeds.append(seed)
    return seeds


def exact_match_seeds(tables):
    for read in tables.reads:
        for s in seeds_of(tables, read.bases):
            yield *read.key, s.contig, s.strand, s.ref_start, s.q_start, s.n_bases, s.min_occ


def maximal_intervals(tables, bases, least, occ_threshold=0, required_pos=None):
    """Yield maximal match intervals of at least ``least`` bases with more than ``occ_threshold`` occurrences.

    If ``required_pos`` is given, yield only the intervals that contain it.
    """
    prev_end = 0
    for start in range(len(bases) - least + 1):
        end = max(prev_end, start + least - 1)
        while (
            end < len(bases)
            and len(tables.occurrences(bases[start : end + 1], least)) > occ_threshold
        ):
            end += 1
        if end > prev_end and end - start >= least:
            prev_end = end
            if required_pos is None or start <= required_pos < end:
                yield start, end


def supermaximal_matches(tables):
    for read in tables.reads:
        for start, end in maximal_intervals(tables, read.bases, 17):
            occurrences = sorted(tables.occurrences(read.bases[start:end], 17))
            loci = " ".join(
                f"{contig}:{strand}{ref_pos + 1}"
                for contig, ref_pos, strand in occurrences
            )
            yield *read.key, start, end, len(occurrences), (
                loci if len(occurrences) <= 20 else None
            )


def reseed_reads(tables):
    for read in tables.reads:
        yield from ((*read.key, *interval) for interval in reseed(tables, read.bases))


def reseed(tables, bases):
    def count_occurrences(start, end):
        return len(tables.occurrences(bases[start:end], K))

    pass_by_interval = dict.fromkeys(maximal_intervals(tables, bases, K), 1)
    for start, end in list(pass_by_interval):
        if end - start >= 28 and count_occurrences(start, end) <= 10:
            for interval in maximal_intervals(
                tables, bases, K, count_occurrences(start, end), (start + end) // 2
            ):
                pass_by_interval.setdefault(interval, 2)
    start = 0
    for end in range(1, len(bases) + 1):
        if bases[end - 1] == "N":
            start = end
        elif end - start >= 20 and count_occurrences(start, end) < 20:
            if count_occurrences(start, end):
                pass_by_interval.setdefault((start, end), 3)
            start = end
    return [
        (*interval, count_occurrences(*interval), pass_no)
        for interval, pass_no in pass_by_interval.items()
    ]


@cache
def chains_of(tables, bases, band=100):
    def can_chain(a, b):
        gap = -min(
            overlap_length(a.start, a.end, b.start, b.end),
            overlap_length(a.ref_start, a.ref_end, b.ref_start, b.ref_end),
        )
        return abs(a.diagonal - b.diagonal) <= band and gap < 10_000

    chains = []
    for (contig, strand), unchained in group_by(
        seeds_of(tables, bases), lambda seed: (seed.contig, seed.strand)
    ).items():
        while unchained:
            seeds = [unchained.pop()]
            for seed in seeds:
                seeds += [other for other in unchained if can_chain(seed, other)]
                unchained = [other for other in unchained if not can_chain(seed, other)]
            chain = Row(contig=contig, strand=strand, seeds=seeds)
            for field, agg_func in dict(
                diagonal=min, ref_start=min, ref_end=max, q_start=min, q_end=max
            ).items():
                setattr(chain, field, agg_func(getattr(seed, field) for seed in seeds))
            query_positions = {
                pos for seed in seeds for pos in range(seed.start, seed.end)
            }
            ref_positions = {
                pos for seed in seeds for pos in range(seed.ref_start, seed.ref_end)
            }
            chain.weight, chain.key = min(len(query_positions), len(ref_positions)), (
                contig,
                strand,
                chain.diagonal,
                chain.ref_start,
            )
            chains.append(chain)
    return chains


def chain_seeds(tables):
    for read in tables.reads:
        for c in chains_of(tables, read.bases):
            yield *read.key, *c.key, c.ref_end, c.q_start, c.q_end, len(
                c.seeds
            ), c.weight


def get_passing_chains(tables, bases):
    """Return (rank, chain, status) for each chain that passes the filter."""
    chains = sorted(
        chains_of(tables, bases), key=lambda chain: (-chain.weight, chain.key)
    )
    status_by_rank, first_overlapping = {}, {}
    for rank, chain in enumerate(chains):
        status = "clear"
        for other_rank in status_by_rank:
            other = chains[other_rank]
            min_length = min(other.q_end - other.q_start, chain.q_end - chain.q_start)
            is_exempt = (
                other.contig in tables.alt_names
                and chain.contig not in tables.alt_names
            )
            overlap = overlap_length(
                other.q_start, other.q_end, chain.q_start, chain.q_end
            )
            if 2 * overlap >= min_length and min_length < 10_000 and not is_exempt:
                first_overlapping.setdefault(other_rank, rank)
                status = "overlapping"
                if (
                    other.weight > 2 * chain.weight
                    and other.weight - chain.weight >= 38
                ):
                    break
        else:
            status_by_rank[rank] = status
    status_by_rank = (
        dict.fromkeys(first_overlapping.values(), "runner_up") | status_by_rank
    )
    return [(rank + 1, chains[rank], status) for rank, status in status_by_rank.items()]


def filter_chains(tables):
    for read in tables.reads:
        for rank, chain, status in get_passing_chains(tables, read.bases):
            yield *read.key, rank, *chain.key, chain.weight, status


def filter_weak_long_chains(tables):
    for read in tables.long_ones:
        chains = chains_of(tables, read.bases, 50)
        for c in chains:
            stronger = [o for o in chains if len(o.seeds) > 10 * len(c.seeds)]
            is_dropped = len(c.seeds) < 10 and any(
                o.q_start <= c.q_start and c.q_end <= o.q_end for o in stronger
            )
            yield read.long_id, *c.key, c.q_start, c.q_end, len(c.seeds), is_dropped


def rescore_long_read_seeds(tables):
    for read in tables.long_ones:
        min_score = 5.5 * math.log(len(read.bases))
        for s in (
            seeds_of(tables, read.bases) if min_score <= 0.05 * len(read.bases) else ()
        ):
            query_window = orient(read.bases, s.strand)[
                max(s.start - 50, 0) : s.end + 50
            ]
            ref_window = tables.contigs[s.contig][
                max(s.ref_start - 50, 0) : s.ref_end + 50
            ]
            is_long = max(len(query_window), len(ref_window)) >= 200
            score = s.n_bases if is_long else local_score(query_window, ref_window)
            passes_filter = is_long or score >= round_nearest(min_score)
            yield read.long_id, s.contig, s.strand, s.ref_start, s.q_start, s.n_bases, score, passes_filter


def extend_ungapped(tables):
    for read in tables.reads:
        for name, strand, diagonal in {
            (s.contig, s.strand, s.diagonal) for s in seeds_of(tables, read.bases)
        }:
            seq, contig = orient(read.bases, strand), tables.contigs[name]
            first, last = max(0, -diagonal), min(len(seq), len(contig) - diagonal)
            scores = [
                substitution_score(seq[pos], contig[pos + diagonal])
                for pos in range(first, last)
            ]
            prefix_sums = np.cumsum([0, *scores])
            span_scores = np.triu(prefix_sums[None, :] - prefix_sums[:, None])
            start, end = map(
                int, np.unravel_index(span_scores.argmax(), span_scores.shape)
            )
            start = 0 if first == 0 and sum(scores[:start]) > -5 else start
            end = len(scores) if last == len(seq) and sum(scores[end:]) > -5 else end
            ref_interval = first + start + diagonal, first + end + diagonal
            coords = *ref_interval, *orient_interval(
                first + start, first + end, len(seq), strand
            )
            yield *read.key, name, strand, diagonal, span_scores.max(), *coords, sum(
                s < 0 for s in scores[start:end]
            )


@cache
def placements_of(tables, bases):
    """Return reportable placements by scanning each diagonal where a third of the read's seed matches exactly."""
    length = len(bases)
    max_edits = max_diff(len(bases))
    best_by_locus = {}
    k = min(length, 32) // 3
    for strand in "+-" if length >= 17 else "":
        seq = orient(bases, strand)
        seed_start, seed_end = orient_interval(0, min(32, length), length, strand)
        starts = (seed_start + k * i for i in range(3))
        diagonals = {
            (c, ref_pos - pos)
            for pos in starts
            for c, ref_pos in tables.forward_places(seq[pos : pos + k])
        }
        for name, diagonal in diagonals:
            for start, alignment in near_diagonal(
                seq,
                tables.contigs[name],
                diagonal,
                range(seed_start, seed_end),
                max_edits,
            ):
                best_by_locus[name, strand, start] = min(
                    alignment, best_by_locus.get((name, strand, start), alignment)
                )
    placements = [
        Row(
            contig=name,
            strand=strand,
            ref_start=start,
            penalty=penalty,
            gap_len=gap,
            ref_end=end,
            n_mismatch=n_mismatch,
        )
        for (name, strand, start), (
            penalty,
            gap,
            end,
            n_mismatch,
        ) in best_by_locus.items()
    ]
    min_penalty = min((p.penalty for p in placements), default=0)
    best_edits = [
        p.n_mismatch + p.gap_len for p in placements if p.penalty == min_penalty
    ]
    tolerance = 0 if len(best_edits) > 30 else 3
    return [
        p
        for p in placements
        if p.penalty <= min_penalty + tolerance
        and p.n_mismatch + p.gap_len <= min(best_edits) + 1
    ]


def near_diagonal(seq, contig, diagonal, seed, max_edits):
    @cache
    def find_mismatches(start):
        return [
            i
            for i, base in enumerate(seq)
            if base == "N" or contig[max(start + i, 0) : start + i + 1] != base
        ]

    for gap in range(-min(7, max_edits), min(7, max_edits) + 1):
        n_inserted = max(-gap, 0)
        for start in {diagonal, diagonal - gap}:
            if start < 0 or start + len(seq) + gap > len(contig):
                continue
            head, tail = find_mismatches(start), find_mismatches(start + gap)
            if len(set(head) & set(tail)) > max_edits:
                continue
            for split in range(5, len(seq) - n_inserted - 4) if gap else [0]:
                mismatches = [i for i in head if i < split] + [
                    i for i in tail if i >= split + n_inserted
                ]
                seed_edits = sum(
                    i in seed for i in [*mismatches, *range(split, split + n_inserted)]
                )
                seed_edits += (
                    gap if gap > 0 and split - 1 in seed and split in seed else 0
                )
                if len(mismatches) + abs(gap) <= max_edits and seed_edits <= 2:
                    penalty = 3 * len(mismatches) + (7 + 4 * abs(gap) if gap else 0)
                    yield start, (
                        penalty,
                        abs(gap),
                        start + len(seq) + gap,
                        len(mismatches),
                    )


def backtrack_placements(tables):
    for key, read in cleaned(tables).items():
        for p in placements_of(tables, read.bases):
            yield *key, p.contig, p.strand, p.ref_start, p.ref_end, p.n_mismatch, p.gap_len, p.penalty
