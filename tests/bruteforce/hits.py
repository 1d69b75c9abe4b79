"""Brute-force implementations of hit selection, scoring and pairing."""

import math
from fractions import Fraction
from functools import cache
from itertools import permutations, product
from statistics import fmean, pstdev

from tests.bruteforce.basics import (
    Row,
    orient_interval,
    global_score,
    group_by,
    local_score,
    round_nearest,
    normalize,
    orient,
    score_rows,
    overlap_length,
)
from tests.bruteforce.reads import min_sw_score


def finding(hit):
    return (
        hit.contig,
        hit.strand,
        hit.ref_start,
        hit.ref_end,
        hit.q_start,
        hit.q_end,
        hit.score,
    )


def on_read(a, b):
    return overlap_length(a.q_start, a.q_end, b.q_start, b.q_end), min(
        a.q_end - a.q_start, b.q_end - b.q_start
    )


def on_contig(a, b):
    lengths = a.ref_end - a.ref_start, b.ref_end - b.ref_start
    return overlap_length(a.ref_start, a.ref_end, b.ref_start, b.ref_end), min(lengths)


def overlap_on_query(a, b):
    overlap, min_length = on_read(a, b)
    return 2 * overlap >= min_length


def five_prime(hit):
    return hit.ref_start if hit.strand == "+" else hit.ref_end - 1


def get_orientation_and_distance(a, b):
    """Return the pair orientation of two hits and the distance between their 5' ends."""
    offset = five_prime(b) - five_prime(a)
    is_downstream = offset > 0 if a.strand == "+" else offset < 0
    return (
        ("FF" if is_downstream else "RR")
        if a.strand == b.strand
        else ("FR" if is_downstream else "RF")
    ), abs(offset)


def is_usable(hit, read):
    if None in finding(hit) or hit.strand not in ("+", "-"):
        return False
    return (
        hit.score > 0
        and 0 <= hit.q_start < hit.q_end <= len(read.seq)
        and 0 <= hit.ref_start < hit.ref_end
    )


@cache
def searched(tables):
    """Return the searched reads annotated with their hits.

    ``hits`` holds the valid hits, ``kept`` the deduplicated hits with ranks and parents assigned, and ``lines``
    the reported alignments.
    """
    hits_by_read = group_by(tables.candidate_hits, lambda hit: hit.read_id)
    reads = [
        Row(**vars(read), bases=normalize(read.seq)) for read in tables.searched_reads
    ]
    for read in reads:
        read.repeats = (
            read.repeat_frac
            if read.repeat_frac is not None and 0 <= read.repeat_frac <= 1
            else 0
        )
        valid_hits = [hit for hit in hits_by_read[read.read_id] if is_usable(hit, read)]
        read.n_unusable = len(hits_by_read[read.read_id]) - len(valid_hits)
        read.hits = [
            Row(**vars(hit), is_alt=hit.contig in tables.alt_names)
            for hit in valid_hits
        ]
        select(read)
    return reads


def select(read):
    read.hits.sort(key=lambda hit: (-hit.score, hit.hit_id))
    read.kept = []
    for hit in read.hits:
        candidates = (
            other
            for other in read.kept
            if (other.contig, other.strand) == (hit.contig, hit.strand)
        )
        duplicates = (
            o
            for o in candidates
            if all(100 * x > 95 * y for x, y in (on_read(o, hit), on_contig(o, hit)))
        )
        hit.absorbed_by = next((other.hit_id for other in duplicates), None)
        if hit.absorbed_by is None:
            read.kept.append(hit)

    ranked = sorted(read.kept, key=lambda hit: (-hit.score, hit.is_alt, hit.hit_id))
    assign_parents(ranked)
    for rank, hit in enumerate(ranked, start=1):
        hit.rank, hit.alt_score = rank, (
            hit.parent.score if hit.parent and hit.parent.is_alt > hit.is_alt else None
        )
    assign_parents([hit for hit in ranked if not hit.is_alt])

    reportable = (
        hit
        for hit in ranked
        if not hit.parent or (not hit.is_alt and 2 * hit.score >= hit.parent.score)
    )
    read.lines = sorted(
        (hit for hit in reportable if hit.score >= 30), key=lambda hit: hit.is_alt
    )
    for line_no, hit in enumerate(read.lines):
        hit.role = (
            "secondary" if hit.parent else "supplementary" if line_no else "primary"
        )
        hit.mapq = 0 if hit.parent else quality(hit, hit.sub_score, read.repeats)
        if not hit.is_alt:
            hit.mapq = min(hit.mapq, read.lines[0].mapq)


def assign_parents(ranked):
    for i, hit in enumerate(ranked):
        hit.parent = next(
            (
                other
                for other in ranked[:i]
                if not other.parent and overlap_on_query(other, hit)
            ),
            None,
        )
    for hit in ranked:
        scores = [other.score for other in ranked if other.parent is hit]
        hit.sub_score, hit.n_close = max(scores, default=0), sum(
            hit.score - score <= 7 for score in scores
        )


def quality(hit, sub_score, repeats):
    suboptimal = max(hit.tandem_score or 0, sub_score or 19)
    length = max(hit.q_end - hit.q_start, hit.ref_end - hit.ref_start)
    scale = (1 - (length - hit.score) / (5 * length)) ** 2 * (
        3 / math.log(length) if length >= 50 else 1
    )
    mapq = round_nearest(6.02 * (hit.score - suboptimal) * scale**2) - round_nearest(
        4.343 * math.log(hit.n_close + 1)
    )
    return (
        0
        if suboptimal >= hit.score
        else round_nearest(min(max(mapq, 0), 60) * (1 - repeats))
    )


def is_within_contig(tables, hit):
    return hit.ref_end <= len(tables.contigs.get(hit.contig, ""))


def attach_hits(tables):
    for read in searched(tables):
        scores = [alignment[-1] for alignment in set(map(finding, read.hits))]
        best_score = max(scores, default=None)
        counts = scores.count(best_score), len(scores) - scores.count(best_score)
        n_reportable = sum(score >= 30 for score in scores)
        yield read.read_id, read.read_name, best_score, *counts, "NUR"[
            min(counts[0], 2)
        ], n_reportable, read.n_unusable


def support(read, hit):
    scans = {
        2 if other.scan_no == 2 else 1
        for other in read.hits
        if finding(other) == finding(hit)
    }
    return sum(scans) if any(other.scan_no == 2 for other in read.hits) else 0


def scan_support(tables):
    for read in searched(tables):
        for duplicates in group_by(read.hits, finding).values():
            yield duplicates[0].hit_id, read.read_id, len(duplicates), support(
                read, duplicates[0]
            )


def drop_redundant_hits(tables):
    return [
        (h.hit_id, h.read_id, h.absorbed_by is None, h.absorbed_by)
        for r in searched(tables)
        for h in r.hits
    ]


def mark_primary_hits(tables):
    for h in (hit for read in searched(tables) for hit in read.kept):
        yield h.hit_id, h.read_id, h.rank, h.parent and h.parent.hit_id, h.sub_score, h.n_close, h.alt_score


def single_end_mapq(tables):
    return [
        (h.hit_id, h.read_id, i, h.role, h.mapq)
        for r in searched(tables)
        for i, h in enumerate(r.lines)
    ]


def mapq_accuracy_report(tables):
    reads = [
        r
        for r in searched(tables)
        if r.lines and not any(hit.is_alt and hit.is_origin for hit in r.hits)
    ]
    primary_hits = [
        read.lines[0] for read in reads if read.lines[0].is_origin is not None
    ]
    for mapq_bin, group in group_by(
        primary_hits, lambda hit: hit.mapq // 10 * 10
    ).items():
        cum_hits = [hit for hit in primary_hits if hit.mapq >= mapq_bin]
        n_errors, cum_errors = (
            sum(not hit.is_origin for hit in hits) for hits in (group, cum_hits)
        )
        yield mapq_bin, len(group), n_errors, sum(
            10 ** (-hit.mapq / 10) for hit in group
        ), len(cum_hits), cum_errors


def survivors(read):
    """Resolve query overlaps and return each retained hit with its highest conflicting score (0 if none)."""
    retained = []
    for hit in read.kept:
        has_conflict = False
        for other, scores in retained:
            overlap, min_length = on_read(other, hit)
            is_staggered = (
                other.contig == hit.contig
                and on_contig(other, hit)[0] > 0
                and overlap < min_length
            )
            if overlap_on_query(other, hit) and not is_staggered:
                has_conflict = True
                scores.append(hit.score)
        if not has_conflict:
            retained.append((hit, [0]))
    return [(hit, max(scores)) for hit, scores in retained]


def resolve_query_overlaps(tables):
    for read in searched(tables):
        for hit, sub in survivors(read):
            scale = (0.5 if support(read, hit) in (1, 2) else 1) * (
                0.2 if (hit.n_anchors or 0) < 2 else 1
            )
            mapq = round_nearest(
                scale
                * (hit.score - max(sub, min_sw_score(len(read.seq))))
                * (250 / hit.score + 0.03)
            )
            yield hit.hit_id, read.read_id, sub, min(max(mapq, 0), 250)


def fetch_hit_windows(tables):
    for read in searched(tables):
        for hit in (hit for hit in read.hits if is_within_contig(tables, hit)):
            q_start, q_end = orient_interval(
                hit.q_start, hit.q_end, len(read.seq), hit.strand
            )
            left_pad, right_pad = (
                n + min(200, max(1, n - 5)) for n in (q_start, len(read.seq) - q_end)
            )
            contig = tables.contigs[hit.contig]
            start = max(hit.ref_start - left_pad, 0)
            end = min(hit.ref_end + right_pad, len(contig))
            yield hit.hit_id, start, end, orient(contig[start:end], hit.strand)


def patch_colinear_hits(tables):
    for read in searched(tables):
        for a, b in permutations(
            [hit for hit in read.kept if is_within_contig(tables, hit)], 2
        ):
            (a0, a1), (b0, b1) = (
                orient_interval(hit.q_start, hit.q_end, len(read.seq), hit.strand)
                for hit in (a, b)
            )
            is_colinear = (
                a.ref_start < b.ref_start
                and a.ref_end < b.ref_end
                and a0 < b0
                and a1 < b1
            )
            if (a.contig, a.strand) != (b.contig, b.strand) or not is_colinear:
                continue
            dr = a.ref_end - b.ref_start
            dq = a1 - b0
            ref_span = b.ref_end - a.ref_start
            query_span = b1 - a0
            tolerance = 2 if dr >= 0 and dq >= 0 else 1
            skew = abs(Fraction(dr, ref_span) - Fraction(dq, query_span))
            if abs(dr - dq) <= 200 * tolerance and skew < Fraction(tolerance, 20):
                window = tables.contigs[a.contig][a.ref_start : b.ref_end]
                score = global_score(orient(read.bases, a.strand)[a0:b1], window)
                span_ratio = max(
                    ref_span / (ref_span + dr), query_span / (query_span + dq)
                )
                expected = round_nearest((a.score + b.score) * span_ratio)
                if 10 * score >= 9 * expected:
                    yield a.hit_id, b.hit_id, score, expected


def get_read_pairs(tables):
    templates = group_by(searched(tables), lambda read: (read.run_id, read.template_no))
    mates = ({read.mate: read for read in reads} for reads in templates.values())
    return [(reads[1], reads[2]) for reads in mates if 1 in reads and 2 in reads]


def get_unique_best_hit(read):
    if read.kept:
        best, *others = read.kept
        if (
            5
            * max(
                (hit.score for hit in others if overlap_on_query(best, hit)), default=19
            )
            <= 4 * best.score
        ):
            return best
    return None


def estimate_insert_size_models(pairs):
    best_hits = [
        (a.run_id, get_unique_best_hit(a), get_unique_best_hit(b)) for a, b in pairs
    ]
    samples = [
        (run_id, *get_orientation_and_distance(a, b))
        for run_id, a, b in best_hits
        if a and b and a.contig == b.contig
    ]
    groups = group_by(
        (row for row in samples if 1 <= row[2] <= 10_000), lambda row: row[:2]
    )
    for (run_id, orientation), rows in groups.items():
        sizes, max_count = sorted(row[2] for row in rows), max(
            len(v) for key, v in groups.items() if key[0] == run_id
        )
        if len(sizes) < 10 or 20 * len(sizes) < max_count:
            yield run_id, orientation, len(sizes), False, *[None] * 7
            continue
        p25, p50, p75 = (
            sizes[round_nearest(q * len(sizes))] for q in (0.25, 0.5, 0.75)
        )
        inliers = [
            size
            for size in sizes
            if p25 - 2 * (p75 - p25) <= size <= p75 + 2 * (p75 - p25)
        ]
        mean, std = fmean(inliers), pstdev(inliers)
        low = max(
            1, min(round_nearest(p25 - 3 * (p75 - p25)), round_nearest(mean - 4 * std))
        )
        high = max(round_nearest(p75 + 3 * (p75 - p25)), round_nearest(mean + 4 * std))
        yield run_id, orientation, len(sizes), True, p25, p50, p75, mean, std, low, high


def insert_size_model(tables):
    return estimate_insert_size_models(get_read_pairs(tables))


def insert_size_sw(tables):
    samples = []
    for pair in get_read_pairs(tables):
        hits_by_mate = [survivors(read) for read in pair]
        if all(
            len(hits) == 1 and 5 * hits[0][1] <= 4 * hits[0][0].score
            for hits in hits_by_mate
        ):
            a, b = (hits[0][0] for hits in hits_by_mate)
            size = max(a.ref_end, b.ref_end) - min(a.ref_start, b.ref_start)
            if a.contig == b.contig and size < 20_000:
                samples.append(
                    (
                        pair[0].run_id,
                        size,
                        max(a.q_end - a.q_start, b.q_end - b.q_start),
                    )
                )
    for run_id, rows in group_by(samples, lambda row: row[0]).items():
        sizes, max_span = sorted(row[1] for row in rows), max(row[2] for row in rows)
        p25, p75 = (
            sizes[min(round_nearest(q * len(sizes)), len(sizes) - 1)]
            for q in (0.25, 0.75)
        )
        inliers = [
            size
            for size in sizes
            if max(max_span, p25 - 2 * (p75 - p25)) <= size <= p75 + 2 * (p75 - p25)
        ]
        if len(sizes) < 8 or not inliers:
            yield run_id, len(sizes), False, None, None, None, None
        else:
            high = max(
                p75 + 3 * (p75 - p25),
                round_nearest(fmean(inliers) + 4 * pstdev(inliers)),
            )
            yield run_id, len(sizes), True, fmean(inliers), pstdev(inliers), max(
                max_span, p25 - 3 * (p75 - p25)
            ), high


def resolve_insert_size_models(tables, pairs):
    """Return (mean, std, low, high) by run and orientation, preferring configured insert sizes to estimates."""
    models = {run_id: {} for run_id in {a.run_id for a, _ in pairs}}
    for run_id, orientation, _, is_valid, *stats in estimate_insert_size_models(pairs):
        if is_valid:
            models[run_id][orientation] = stats[3:]
    for run in tables.seq_runs:
        if (run.insert_mean or 0) > 0:
            mean = run.insert_mean
            std = run.insert_std if (run.insert_std or 0) > 0 else run.insert_mean / 10
            models[run.run_id] = {
                "FR": (
                    mean,
                    std,
                    max(1, round_nearest(mean - 4 * std)),
                    round_nearest(mean + 4 * std),
                )
            }
    return models


def is_proper_pair(a, b, models):
    orientation, distance = get_orientation_and_distance(a, b)
    low, high = models.get(orientation, (0, 0, 1, 0))[2:]
    return a.contig == b.contig and low <= distance <= high


def combinations(first, second, models):
    """Return (score, first hit, second hit) for each proper pair of non-ALT hits, by descending score."""
    scored_pairs = []
    for a, b in product(first.kept, second.kept):
        if not a.is_alt and not b.is_alt and is_proper_pair(a, b, models):
            orientation, distance = get_orientation_and_distance(a, b)
            mean, std, *_ = models[orientation]
            p_value = math.erfc(abs(distance - mean) / std / math.sqrt(2)) if std else 1
            scored_pairs.append(
                (
                    (
                        max(
                            0,
                            round_nearest(
                                a.score + b.score + 0.721 * math.log(2 * p_value)
                            ),
                        )
                        if p_value
                        else 0
                    ),
                    a,
                    b,
                )
            )
    return sorted(scored_pairs, key=lambda row: (-row[0], row[1].hit_id, row[2].hit_id))


def runner_up(scored_pairs):
    second_score = scored_pairs[1][0] if len(scored_pairs) > 1 else 0
    return second_score, sum(
        score >= second_score - 7 for score, _, _ in scored_pairs[1:]
    )


def best_hit_pairs(tables):
    models = resolve_insert_size_models(tables, get_read_pairs(tables))
    for first, second in get_read_pairs(tables):
        if scored_pairs := combinations(first, second, models[first.run_id]):
            score, a, b = scored_pairs[0]
            yield first.run_id, first.template_no, a.hit_id, b.hit_id, *get_orientation_and_distance(
                a, b
            ), score, *runner_up(
                scored_pairs
            )


def select_mate_hits(pair, models):
    """Return the selected hit, proper-pair flag and MAPQ for each mate."""
    scored_pairs = combinations(*pair, models)
    is_split = any(
        hit.role == "supplementary" and not hit.is_alt
        for read in pair
        for hit in read.lines
    )
    unpaired_score = (
        sum(
            max((hit.score for hit in read.kept if not hit.is_alt), default=0)
            for read in pair
        )
        - 17
    )
    if not scored_pairs or is_split or scored_pairs[0][0] <= max(0, unpaired_score):
        hits = [read.lines[0] if read.lines else None for read in pair]
        return [
            (hit, all(hits) and is_proper_pair(*hits, models), hit.mapq if hit else 0)
            for hit in hits
        ]
    (score, *hits), (second_score, n_second) = scored_pairs[0], runner_up(scored_pairs)
    raw_mapq = round_nearest(
        6.02 * (score - max(second_score, unpaired_score))
    ) - round_nearest(4.343 * math.log(n_second + 1))
    pair_mapq = round_nearest(
        min(max(raw_mapq, 0), 60) * (1 - (pair[0].repeats + pair[1].repeats) / 2)
    )
    selected = []
    for read, hit in zip(pair, hits):
        single_mapq = quality(
            hit, hit.parent.score if hit.parent else hit.sub_score, read.repeats
        )
        max_mapq = max(0, round_nearest(6.02 * (hit.score - (hit.tandem_score or 0))))
        selected.append(
            (
                hit,
                True,
                min(max(single_mapq, min(pair_mapq, single_mapq + 40)), max_mapq),
            )
        )
    return selected


def paired_mapq(tables):
    models = resolve_insert_size_models(tables, get_read_pairs(tables))
    for pair in get_read_pairs(tables):
        for read, (hit, proper, mapq) in zip(
            pair, select_mate_hits(pair, models[pair[0].run_id])
        ):
            yield read.read_id, hit and hit.hit_id, proper, mapq


def sam_fields(mate, own, other, proper, inherit=True):
    """Return the SAM fields (flag, contig, pos, mate_contig, mate_pos, tlen) for one mate."""
    reported_hits = [own or other, other or own] if inherit else [own, other]
    is_reverse = [bool(hit) and hit.strand == "-" for hit in reported_hits]
    flag = (
        1
        + 2 * proper
        + 4 * (not own)
        + 8 * (not other)
        + 16 * is_reverse[0]
        + 32 * is_reverse[1]
        + 64 * mate
    )
    offset = (
        five_prime(other) - five_prime(own)
        if own and other and own.contig == other.contig
        else 0
    )
    loci = [
        (hit.contig, hit.ref_start + 1) if hit else (None, None)
        for hit in reported_hits
    ]
    return flag, *loci[0], *loci[1], offset + (offset > 0) - (offset < 0)


def mate_fields(tables):
    models = resolve_insert_size_models(tables, get_read_pairs(tables))
    for pair in get_read_pairs(tables):
        (a, proper, _), (b, _, _) = select_mate_hits(pair, models[pair[0].run_id])
        yield pair[0].read_id, *sam_fields(1, a, b, proper)
        yield pair[1].read_id, *sam_fields(2, b, a, proper)


def rescue_windows(tables, read, other, models):
    """Yield (anchor, orientation, strand, start, end) for each reference window to search for the mate ``other``."""
    anchors = [
        hit
        for hit in read.kept[:50]
        if hit.score >= read.kept[0].score - 17 and is_within_contig(tables, hit)
    ]
    for anchor, (orientation, model) in product(anchors, models.items()):
        if not any(
            is_proper_pair(anchor, hit, {orientation: model}) for hit in other.kept
        ):
            strand = (
                anchor.strand
                if orientation in ("FF", "RR")
                else "+-"[anchor.strand == "+"]
            )
            sign = 1 if (orientation[0] == "F") == (anchor.strand == "+") else -1
            ends = [five_prime(anchor) + sign * distance for distance in model[2:]]
            ends += [
                end + (len(other.bases) - 1) * (1 if strand == "+" else -1)
                for end in ends
            ]
            yield anchor, orientation, strand, max(min(ends), 0), max(max(ends) + 1, 0)


def find_mate_rescues(tables):
    """Map (anchor hit ID, orientation) to (read, strand, score, contig, start, end) for each successful rescue."""
    models = resolve_insert_size_models(tables, get_read_pairs(tables))
    rescues = {}
    for read, other in (
        mates for pair in get_read_pairs(tables) for mates in permutations(pair)
    ):
        for anchor, orientation, strand, start, end in rescue_windows(
            tables, read, other, models[read.run_id]
        ):
            score = local_score(
                orient(other.bases, strand), tables.contigs[anchor.contig][start:end]
            )
            if score >= 19:
                rescues[anchor.hit_id, orientation] = (
                    other,
                    strand,
                    score,
                    anchor.contig,
                    start,
                    end,
                )
    return rescues


def rescue_tandem_scores(tables):
    anchors = {hit.hit_id: hit for hit in tables.candidate_hits}
    for (anchor_id, orientation), (
        read,
        strand,
        score,
        contig,
        start,
        end,
    ) in find_mate_rescues(tables).items():
        step = 1 if anchors[anchor_id].strand == "+" else -1
        mate, window = (
            orient(read.bases, strand)[::step],
            tables.contigs[contig][start:end][::step],
        )
        col_max = [
            max(column)
            for column in zip(
                *(row.tolist() for row in score_rows(mate, window, local=True))
            )
        ][1:]
        distant_cols = (
            i for i in range(len(col_max)) if abs(i - col_max.index(score)) > score
        )
        tandem_score = max(
            (
                col_max[i]
                for i in distant_cols
                if col_max[i] >= max(19, *col_max[i : i + 2])
            ),
            default=0,
        )
        yield anchor_id, orientation, read.read_id, score, tandem_score, round_nearest(
            6.02 * (score - tandem_score)
        )
