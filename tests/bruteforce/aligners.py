"""Reference aligners that run full dynamic programming around every seed, and validation of reported alignments."""

import math
from functools import cache
from itertools import count, permutations, product

from tests.bruteforce import hits as stored
from tests.bruteforce.basics import (
    DEFAULT_SCORES,
    Row,
    clips,
    orient_interval,
    group_by,
    round_nearest,
    orient,
    parse_cigar,
    replay_alignment,
    score_rows,
)
from tests.bruteforce.reads import max_diff
from tests.bruteforce.search import CAP, placements_of, seeds_of, window_counts

SW_SCORES = (1, 3, 3, 5, 2)
NOISY_READ_SCORES = (1, 1, 1, 1, 1)
STRICT_SCORES = (1, 9, 1, 16, 1)
_hit_ids = count()


def find_best_cell(query, target, scores, local):
    """Return the maximum score in the scoring matrix and the row and column of its first occurrence."""
    rows = enumerate(score_rows(query, target, scores, local))
    score, row, column = max(
        (int(cells.max()), -row_index, int(cells.argmax())) for row_index, cells in rows
    )
    return score, -row, column


def find_best_hit(
    tables,
    bases,
    contig,
    strand,
    start,
    end,
    scores=DEFAULT_SCORES,
    query_range=(0, None),
):
    """Return the best local alignment of the oriented read, or its ``query_range``, within a reference window."""
    seq = orient(bases, strand)[slice(*query_range)]
    window = tables.contigs[contig][start:end]
    score, row, column = find_best_cell(seq, window, scores, local=True)
    _, n_rows, n_columns = find_best_cell(
        seq[:row][::-1], window[:column][::-1], scores, local=False
    )
    hit = Row(
        contig=contig,
        strand=strand,
        ref_start=start + column - n_columns,
        ref_end=start + column,
        score=score,
    )
    hit.q_start, hit.q_end = orient_interval(
        query_range[0] + row - n_rows, query_range[0] + row, len(bases), strand
    )
    hit.hit_id, hit.is_alt, hit.tandem_score = (
        next(_hit_ids),
        contig in tables.alt_names,
        0,
    )
    return hit


@cache
def seeded_hits(tables, bases, scores=DEFAULT_SCORES, k=19, least_cover=0):
    """Return the best local alignment around each diagonal band of seeds."""
    hits = []
    for (contig, strand), seeds in group_by(
        seeds_of(tables, bases, k), lambda seed: (seed.contig, seed.strand)
    ).items():
        bands = []
        for seed in sorted(seeds, key=lambda seed: seed.diagonal):
            if not bands or seed.diagonal - bands[-1][-1].diagonal > 100:
                bands.append([])
            bands[-1].append(seed)
        for band in bands:
            if (
                len({pos for seed in band for pos in range(seed.start, seed.end)})
                >= least_cover
            ):
                left = max(0, min(seed.start for seed in band) - 400)
                right = min(len(bases), max(seed.end for seed in band) + 400)
                window = (
                    max(0, left + band[0].diagonal - 100),
                    right + band[-1].diagonal + 100,
                )
                hits.append(
                    find_best_hit(
                        tables, bases, contig, strand, *window, scores, (left, right)
                    )
                )
    return hits


def is_in_frequent_repeat(tables, bases, scores=DEFAULT_SCORES):
    """Return whether the read has k-mers over the occurrence cap and neither end of its best alignment is seeded."""
    if max(window_counts(tables, bases), default=0) <= CAP:
        return False
    diagonals = {
        (seed.contig, seed.strand, seed.diagonal) for seed in seeds_of(tables, bases)
    }
    best = max(
        seeded_hits(tables, bases, scores), key=lambda hit: hit.score, default=None
    )
    ends = (
        zip(
            (best.ref_start, best.ref_end),
            orient_interval(best.q_start, best.q_end, len(bases), best.strand),
        )
        if best
        else ()
    )
    return not any(
        (best.contig, best.strand, ref_pos - query_pos) in diagonals
        for ref_pos, query_pos in ends
    )


def extend_to_read_ends(tables, bases, hit):
    """Return a copy of the hit, extended to each end of the read where the score drops by less than 5."""
    hit, seq, contig = (
        Row(**vars(hit)),
        orient(bases, hit.strand),
        tables.contigs[hit.contig],
    )
    left, right = orient_interval(hit.q_start, hit.q_end, len(seq), hit.strand)
    *_, left_scores = score_rows(
        seq[:left][::-1], contig[max(0, hit.ref_start - 2 * left) : hit.ref_start][::-1]
    )
    *_, right_scores = score_rows(
        seq[right:], contig[hit.ref_end : hit.ref_end + 2 * (len(seq) - right)]
    )
    if left_scores.max() > -5:
        left, hit.ref_start = 0, hit.ref_start - int(left_scores.argmax())
    if right_scores.max() > -5:
        right, hit.ref_end = len(seq), hit.ref_end + int(right_scores.argmax())
    hit.q_start, hit.q_end = orient_interval(left, right, len(seq), hit.strand)
    return hit


def expected_primary_score(hits, min_score=30, prefer_primary=True):
    """Return the expected score of a read's primary alignment, or None if the read should be unmapped."""
    candidates = [hit for hit in hits if hit.score >= min_score]
    preferred = [
        hit for hit in candidates if not (prefer_primary and hit.is_alt)
    ] or candidates
    return max((hit.score for hit in preferred), default=None)


def validate_alignment(tables, bases, record, scores=DEFAULT_SCORES, clip_penalty=5):
    """Validate a SAM record's alignment, score and edit distance, and return it as a hit, or None if unmapped."""
    if record.flag & 4:
        assert (record.mapq, record.cigar, record.nm, record.score) == (
            0,
            None,
            None,
            None,
        ), record
        return None
    strand = "+-"[record.flag >> 4 & 1]
    operations = parse_cigar(record.cigar.replace("H", "S"))
    seq, contig, (left, right) = (
        orient(bases, strand),
        tables.contigs[record.contig],
        clips(operations),
    )
    replay = replay_alignment(seq, contig, record.pos - 1, operations, scores)
    assert (replay.used, replay.nm, replay.best) == (
        len(seq),
        record.nm,
        record.score,
    ), (record, replay)
    assert replay.best - replay.total <= max(clip_penalty - 1, 0) * (
        2 - bool(left) - bool(right)
    ), record
    flanks = (seq[:left][::-1], contig[: record.pos - 1][::-1]), (
        seq[len(seq) - right :],
        contig[replay.end :],
    )
    for clipped, ref_flank in flanks:
        if 0 < len(clipped) < 300 and clip_penalty:
            max_scores = [
                row.max()
                for row in score_rows(clipped, ref_flank[: len(clipped) + 100], scores)
            ]
            is_extendable_supplementary = record.flag & 2048 and max(max_scores) > 0
            assert (
                max_scores[-1] <= -clip_penalty or is_extendable_supplementary
            ), record
    hit = Row(
        contig=record.contig,
        strand=strand,
        ref_start=record.pos - 1,
        ref_end=replay.end,
        score=record.score,
        md=replay.md,
    )
    hit.q_start, hit.q_end = orient_interval(left, len(seq) - right, len(seq), strand)
    return hit


def align_read(tables, bases, run_id=None):
    """Return a read with its seeded hits, selected and scored using the rules for stored hits."""
    hits = [
        extend_to_read_ends(tables, bases, hit) for hit in seeded_hits(tables, bases)
    ]
    read = Row(
        run_id=run_id,
        bases=bases,
        repeats=compute_repeat_fraction(tables, bases),
        hits=hits,
    )
    stored.select(read)
    return read


def compute_repeat_fraction(tables, bases):
    counts = window_counts(tables, bases)
    return len(
        {
            pos + offset
            for pos, count in enumerate(counts)
            if count > CAP
            for offset in range(19)
        }
    ) / len(bases)


@cache
def unseeded_score(tables, bases, scores=DEFAULT_SCORES):
    """Compute ``expected_primary_score`` by full dynamic programming around every 19-mer match, however frequent."""
    kmers = {
        (strand, orient(bases, strand)[pos : pos + 19])
        for strand in "+-"
        for pos in range(len(bases) - 18)
    }
    bins = {
        (contig, strand, start // 500)
        for strand, kmer in kmers
        for contig, start in tables.forward_places(kmer)
    }
    windows = (
        (contig, strand, max(0, 500 * bin_no - 300), 500 * bin_no + 800)
        for contig, strand, bin_no in bins
    )
    return expected_primary_score(
        [find_best_hit(tables, bases, *window, scores) for window in windows]
    )


def select_paired_hits(tables, pairs):
    """For each (run_id, bases, bases) pair, yield both mates' (hit, proper, mapq) using the rules for stored hits."""
    aligned_pairs = []
    for run_id, *mates in pairs:
        aligned_pairs.append([align_read(tables, bases, run_id) for bases in mates])
    models = stored.resolve_insert_size_models(tables, aligned_pairs)
    for pair in aligned_pairs:
        for read, mate in permutations(pair):
            for anchor, _, strand, *window in stored.rescue_windows(
                tables, read, mate, models[read.run_id]
            ):
                hit = find_best_hit(tables, mate.bases, anchor.contig, strand, *window)
                if hit.score >= 19:
                    mate.hits.append(extend_to_read_ends(tables, mate.bases, hit))
        for read in pair:
            stored.select(read)
        yield stored.select_mate_hits(pair, models[pair[0].run_id])


def evaluate_placements(tables, bases):
    """Return a cleaned read's placements, those with the lowest penalty, and its mapping quality."""
    placements = placements_of(tables, bases)
    min_penalty = min((placement.penalty for placement in placements), default=None)
    best = [placement for placement in placements if placement.penalty == min_penalty]
    n_suboptimal = len(placements) - len(best)
    if len(best) != 1:
        return placements, best, 0
    if best[0].n_mismatch == max_diff(len(bases)):
        return placements, best, 25
    return (
        placements,
        best,
        (
            max(0, 23 - int(4.343 * math.log(min(n_suboptimal, 255)) + 0.5))
            if n_suboptimal
            else 37
        ),
    )


def placement_combinations(tables, bases1, bases2, model):
    """Yield (cost, contig, pos1, pos2) for each inward-facing pair; ``model`` is (mean, std, max_size) or all None."""
    mean, std, max_size = model
    for a, b in product(placements_of(tables, bases1), placements_of(tables, bases2)):
        forward, reverse = (a, b) if a.strand == "+" else (b, a)
        insert_size = reverse.ref_end - forward.ref_start
        is_inward_facing = (
            a.contig == b.contig
            and a.strand != b.strand
            and reverse.ref_start > forward.ref_start
        )
        if is_inward_facing and max(len(bases1), len(bases2)) <= insert_size <= (
            max_size or 500
        ):
            tail_prob = (
                math.erfc(abs(insert_size - mean) / (std * math.sqrt(2))) / 2
                if max_size
                else 1
            )
            size_cost = (
                min(1000, round_nearest(-4.343 * math.log(tail_prob)))
                if tail_prob
                else 1000
            )
            yield 10 * (
                a.penalty + b.penalty
            ) + size_cost, a.contig, a.ref_start + 1, b.ref_start + 1
