"""Brute-force reference implementations of allele typing."""

import re
from functools import cache
from itertools import combinations_with_replacement

from tests.bruteforce.basics import NUMBER, Row, clips, group_by, parse_cigar, total


@cache
def genes(tables):
    """Map each (donor_id, gene) to its primary exon numbers and valid exon matches."""
    rows = []
    for row in tables.exon_matches:
        if parsed := re.fullmatch(rf"(([^*]*)\*.*)_({NUMBER})", row.exon_name):
            rows.append(
                Row(
                    **vars(row),
                    allele=parsed[1],
                    gene=parsed[2],
                    exon_no=int(parsed[3]),
                )
            )
    by_gene = {}
    for key, matches in group_by(rows, lambda row: (row.donor_id, row.gene)).items():
        counts = {
            exon: len({row.allele for row in group})
            for exon, group in group_by(matches, lambda r: r.exon_no).items()
        }
        by_gene[key] = {
            exon for exon, n in counts.items() if n == max(counts.values())
        }, list(filter(measure, matches))
    return by_gene


def measure(row):
    """Add alignment metrics to a well-formed row in place and return whether it is a valid match."""
    operations = parse_cigar(row.cigar)
    if None in (row.contig, row.contig_len, operations) or (row.pos or 0) < 1:
        return False
    row.span, row.length, (left, right) = (
        total(operations, "MDN"),
        total(operations, "MISH"),
        clips(operations),
    )
    trailing_bases = row.contig_len - (row.pos - 1 + row.span)
    row.errors = (
        max(row.nm or 0, 0) + min(left, row.pos - 1) + min(right, trailing_bases)
    )
    row.clips = (right, left) if row.flag & 16 else (left, right)
    return trailing_bases >= 0


def judge(primary, matches):
    """Return perfect primary exon counts per allele, the inconsistent contigs and their fraction of total weight."""
    n_perfect = dict.fromkeys((match.allele for match in matches), 0)
    for (allele, exon_no), group in group_by(
        matches, lambda match: (match.allele, match.exon_no)
    ).items():
        length = max(match.length for match in group)
        covered = {
            pos
            for m in group
            if m.errors == 0
            for pos in range(m.clips[0], length - m.clips[1])
        }
        n_perfect[allele] += exon_no in primary and len(covered) == length
    weights, inconsistent = {}, set()
    for contig, group in group_by(
        (m for m in matches if m.exon_no in primary), lambda match: match.contig
    ).items():
        exons = group_by(group, lambda match: match.exon_no).values()
        weights[contig] = sum(
            max(1, *(match.span - match.errors for match in exon)) for exon in exons
        )
        if not any(
            match.errors == 0 and n_perfect[match.allele] == len(primary)
            for match in group
        ):
            inconsistent.add(contig)
    inconsistent_ratio = (
        sum(weights[contig] for contig in inconsistent) / sum(weights.values())
        if weights
        else None
    )
    return n_perfect, inconsistent, inconsistent_ratio


def perfect_alleles(tables):
    for (donor_id, gene), (primary, matches) in genes(tables).items():
        n_perfect, _, inconsistent_ratio = judge(primary, matches)
        for allele, count in n_perfect.items():
            yield donor_id, allele, gene, len(primary), count, count == len(
                primary
            ), inconsistent_ratio


def pair_costs(primary, matches):
    """Map each (exon_no, allele1, allele2) to (n_contigs, cost)."""
    costs = {}
    for exon_no, group in group_by(matches, lambda match: match.exon_no).items():
        alleles, max_span, contigs = (
            sorted({match.allele for match in group}),
            max(match.span for match in group),
            [],
        )
        for contig_matches in group_by(group, lambda match: match.contig).values():
            cost = {
                allele: min(
                    [255] + [m.errors for m in contig_matches if m.allele == allele]
                )
                for allele in alleles
            }
            span = max(match.span for match in contig_matches)
            if min(cost.values()) <= 5 and not (span < 50 and 5 * span < 4 * max_span):
                contigs.append(cost)
        for a1, a2 in combinations_with_replacement(alleles, 2):
            candidate, other = (a1, a2) if exon_no in primary else (a2, a1)
            n_supporting = sum(cost[candidate] < cost[other] for cost in contigs)
            pair_cost = min(255, sum(min(cost[a1], cost[a2]) for cost in contigs))
            costs[exon_no, a1, a2] = len(contigs), (
                pair_cost if a1 == a2 or 0 < n_supporting < len(contigs) else 255
            )
    return costs


def allele_pair_scores(tables):
    for key, (primary, matches) in genes(tables).items():
        for pair_key, metrics in pair_costs(primary, matches).items():
            yield *key, *pair_key, pair_key[0] in primary, *metrics


def candidates(primary, matches):
    """Return (primary_cost, total_cost, n_exons, allele1, allele2) for the pairs with the lowest primary cost."""
    by_pair = {}
    for (exon_no, *pair), (_, cost) in pair_costs(primary, matches).items():
        by_pair.setdefault(tuple(pair), {})[exon_no] = cost
    primary_costs = {
        pair: min(255, sum(costs[exon] for exon in primary))
        for pair, costs in by_pair.items()
        if primary <= costs.keys()
    }
    best_pairs = [
        pair
        for pair, cost in primary_costs.items()
        if cost == min(primary_costs.values())
    ]
    scored_exons = primary | {
        exon
        for pair in best_pairs
        for exon, cost in by_pair[pair].items()
        if cost < 255
    }
    exon_costs = {
        pair: [cost for exon, cost in by_pair[pair].items() if exon in scored_exons]
        for pair in best_pairs
    }
    return [
        (primary_costs[pair], min(255, sum(costs)), len(costs), *pair)
        for pair, costs in exon_costs.items()
    ]


def genotype_alleles(tables):
    def get_sort_key(call):
        second_fields = (re.match("[^:]*:([0-9]+)", name) for name in call[3:])
        n_suffixes = sum("A" <= name[-1] <= "Z" for name in call[3:])
        return (
            call[1],
            -call[2],
            n_suffixes,
            sum(int(field[1]) for field in second_fields if field),
            call[3:],
        )

    for key, (primary, matches) in genes(tables).items():
        calls, perfect_mode = candidates(primary, matches), False
        n_perfect, inconsistent, inconsistent_ratio = judge(primary, matches)
        if inconsistent_ratio is not None and inconsistent_ratio < 0.33:
            filtered = [
                m
                for m in matches
                if n_perfect[m.allele] == len(primary) and m.contig not in inconsistent
            ]
            perfect_calls = candidates(primary, filtered)
            if perfect_calls and min(perfect_calls)[:2] < min(calls)[:2]:
                calls, perfect_mode = perfect_calls, True
        top_calls = [call for call in calls if call[1] <= min(calls)[1] + 1]
        for rank, call in enumerate(sorted(top_calls, key=get_sort_key), start=1):
            yield *key, rank, *call[3:], *call[:3], perfect_mode
