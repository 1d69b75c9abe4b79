"""Brute-force reference implementations of the SAM alignment transformations."""

import math
import re
from collections import defaultdict
from functools import cache
from statistics import fmean

from tests.bruteforce.basics import (
    NUMBER,
    Row,
    clips,
    group_by,
    round_nearest,
    normalize,
    orient,
    parse_cigar,
    replay_alignment,
    overlap_length,
    total,
)
from tests.bruteforce.search import reference_holes


def parse_sam_line(text):
    """Parse a SAM line into an alignment record, or return None for a header or malformed line."""
    fields = text.split("\t")
    if text.startswith("@") or len(fields) < 11 or not all(fields[:11]):
        return None
    name, flag, contig, pos, mapq, cigar, mate_contig, mate_pos, tlen, seq, qual = (
        fields[:11]
    )
    if not all(
        re.fullmatch(NUMBER, value)
        for value in (flag, pos, mapq, mate_pos, tlen.removeprefix("-"))
    ):
        return None
    operations = parse_cigar(cigar)
    if int(flag) > 65535 or int(mapq) > 255 or (cigar != "*" and not operations):
        return None
    if ("*" not in (seq, cigar) and len(seq) != total(operations, "MIS")) or (
        qual != "*" and len(qual) != len(seq)
    ):
        return None

    line = Row(
        read_name=name,
        flag=int(flag),
        contig=contig,
        pos=int(pos),
        mapq=int(mapq),
        cigar=cigar,
        tags={},
    )
    line.mate_contig, line.mate_pos = (
        contig if mate_contig == "=" else mate_contig
    ), int(mate_pos)
    line.tlen, line.seq, line.qual, line.operations = int(tlen), seq, qual, operations
    for field in fields[11:]:
        if re.match("[A-Za-z0-9]{2}:[A-Za-z]:", field):
            line.tags.setdefault(field[:2], field[5:])
    tag_values = (line.tags.get(tag, "") for tag in ("NM", "AS", "XS"))
    line.nm, line.score, line.second = (
        int(value) if re.fullmatch(NUMBER, value) else None for value in tag_values
    )
    line.mapped = not line.flag & 4 and contig != "*" and line.pos >= 1 and "M" in cigar
    line.mate, line.strand = 1 if line.flag & 64 else 2 if line.flag & 128 else 0, "+-"[
        line.flag >> 4 & 1
    ]
    line.start, line.end = (
        (line.pos - 1, line.pos - 1 + total(operations, "MDN"))
        if line.mapped
        else (None, None)
    )
    xa_matches = (
        re.fullmatch(f"([^,]+),([+-])({NUMBER}),([^,]+),({NUMBER})", e)
        for e in line.tags.get("XA", "").split(";")
    )
    line.entries = [
        Row(
            contig=match[1],
            strand=match[2],
            pos=int(match[3]),
            cigar=match[4],
            nm=int(match[5]),
        )
        for match in xa_matches
        if match and int(match[3]) >= 1 and parse_cigar(match[4])
    ]
    return line


@cache
def alignments(tables):
    lines = [
        Row(**vars(row), **vars(line))
        for row in tables.sam_lines
        if (line := parse_sam_line(row.line_text))
    ]
    return sorted(lines, key=lambda line: line.line_id)


def mapped(tables):
    return [line for line in alignments(tables) if line.mapped]


@cache
def by_read(tables):
    return dict(
        group_by(
            alignments(tables), lambda line: (line.run_id, line.read_name, line.mate)
        )
    )


@cache
def main_lines(tables):
    primaries = {
        key: [line for line in lines if not line.flag & 0x900]
        for key, lines in by_read(tables).items()
    }
    return {key: lines[0] for key, lines in primaries.items() if lines}


def sam_ingest(tables):
    for a in alignments(tables):
        contig, cigar, mate_contig = (
            None if value == "*" else value
            for value in (a.contig, a.cigar, a.mate_contig)
        )
        metrics = [None] * 5
        if a.mapped:
            ends = (
                (*clips(a.operations), a.start)
                if a.strand == "+"
                else (*clips(a.operations)[::-1], a.end - 1)
            )
            metrics = a.end, total(a.operations, "MISH"), *ends
        fields = (
            a.read_name,
            a.flag,
            contig,
            a.pos,
            a.mapq,
            cigar,
            mate_contig,
            a.mate_pos,
            a.tlen,
        )
        yield a.line_id, a.run_id, *fields, a.nm, a.score, a.tags.get("RG"), len(
            a.tags
        ), *metrics


def merge_sam_shards(tables):
    for run_id, lines in group_by(tables.sam_lines, lambda line: line.run_id).items():
        lines.sort(key=lambda line: (line.shard_no, line.line_id))
        merged = (
            line
            for line in lines
            if line.shard_no == lines[0].shard_no or not line.line_text.startswith("@")
        )
        yield from (
            (run_id, line_no, line.line_text) for line_no, line in enumerate(merged)
        )


def coordinate_key(tables):
    order = {name: index for index, name in enumerate(tables.contigs)}
    return lambda line: (
        (order[line.contig], line.pos, line.flag & 16)
        if line.contig in order
        else (math.inf,)
    )


def coordinate_sort(tables):
    for run_id, lines in group_by(alignments(tables), lambda line: line.run_id).items():
        for rank, line in enumerate(sorted(lines, key=coordinate_key(tables))):
            yield line.line_id, run_id, rank, line.contig, line.pos


def library(tables, run_id):
    name = tables.runs[run_id].library_name
    return f"run:{run_id}" if name is None else f"lib:{name}"


def unclipped_end(line):
    left_clip, right_clip = clips(line.operations)
    return (
        line.contig,
        line.strand,
        line.start - left_clip if line.strand == "+" else line.end + right_clip,
    )


@cache
def molecules(tables):
    """Group templates by library and unclipped 5' ends. All but the first in each group are duplicates."""
    groups = defaultdict(list)
    for template in dict.fromkeys(
        (line.run_id, line.read_name) for line in alignments(tables)
    ):
        primaries = (main_lines(tables).get((*template, mate)) for mate in range(3))
        if ends := tuple(
            sorted(unclipped_end(line) for line in primaries if line and line.mapped)
        ):
            groups[library(tables, template[0]), ends].append(template)
    return groups


def duplicate_templates(tables):
    return {
        template
        for templates in molecules(tables).values()
        for template in templates[1:]
    }


def mark_duplicates(tables):
    duplicates = duplicate_templates(tables)
    for line in alignments(tables):
        is_duplicate = (line.run_id, line.read_name) in duplicates
        yield line.line_id, line.flag & ~1024 | 1024 * is_duplicate, is_duplicate


def stream_duplicate_rates(tables):
    for library_key, groups in group_by(
        molecules(tables).items(), lambda item: item[0][0]
    ).items():
        n_templates = sum(len(templates) for _, templates in groups)
        yield library_key, n_templates, len(groups), 1 - len(groups) / n_templates


def stream_mapping_totals(tables):
    hourly_windows = group_by(
        tables.sam_lines,
        lambda row: (
            row.run_id,
            row.written_at.replace(minute=0, second=0, microsecond=0),
        ),
    )
    for key, rows in hourly_windows.items():
        n_headers = sum(row.line_text.startswith("@") for row in rows)
        parsed = list(filter(None, (parse_sam_line(row.line_text) for row in rows)))
        primaries = [line for line in parsed if not line.flag & 0x900]
        mapped_lines = [line for line in primaries if line.mapped]
        counts = (
            len(parsed),
            len(primaries),
            len(mapped_lines),
            sum(line.flag >> 1 & 1 for line in mapped_lines),
        )
        yield *key, n_headers, len(rows) - n_headers - len(parsed), *counts, sum(
            len(a.seq) for a in primaries if a.seq != "*"
        )


def reads_from_alignments(tables):
    reads = {key: line for key, line in main_lines(tables).items() if line.seq != "*"}
    for (run_id, name, mate), line in reads.items():
        qual = (
            None
            if line.qual == "*"
            else line.qual if line.strand == "+" else line.qual[::-1]
        )
        yield run_id, name, mate, orient(normalize(line.seq), line.strand), qual, (
            run_id,
            name,
            3 - mate,
        ) in reads


def expand_alternative_hits(tables):
    for a in alignments(tables):
        mate = a.mate_contig, a.mate_pos
        yield a.line_id, 0, a.read_name, a.flag, a.contig, a.pos, a.mapq, a.cigar, *mate, a.tlen, a.seq, a.qual, a.nm
        for hit_no, e in enumerate(a.entries, start=1):
            seq_and_qual = (
                (a.seq, a.qual)
                if e.strand == a.strand
                else (orient(a.seq, "-"), a.qual[::-1])
            )
            flag = 256 | a.flag & 0x6E9 | 16 * (e.strand == "-")
            yield a.line_id, hit_no, a.read_name, flag, e.contig, e.pos, 0, e.cigar, *mate, 0, *seq_and_qual, e.nm


def alternative_hit_tags(tables):
    def get_query_span(line):
        start_clip, end_clip = clips(line.operations)[
            :: 1 if line.strand == "+" else -1
        ]
        return start_clip, total(line.operations, "MISH") - end_clip

    def overlaps_by_half(a, b):
        return 2 * overlap_length(*get_query_span(a), *get_query_span(b)) >= min(
            end - start for start, end in map(get_query_span, (a, b))
        )

    for lines in by_read(tables).values():
        ranked = sorted(
            (line for line in lines if line.mapped and line.score is not None),
            key=lambda a: -a.score,
        )
        hits_by_parent = defaultdict(list)
        for line in (line for line in ranked if line.flag & 256):
            parent = next(
                (
                    other
                    for other in ranked
                    if not other.flag & 256 and overlaps_by_half(other, line)
                ),
                None,
            )
            if parent and 5 * line.score >= 4 * parent.score:
                hits_by_parent[parent.line_id].append(line)
        for line_id, hits in hits_by_parent.items():
            has_alt = any(line.contig in tables.alt_names for line in hits)
            xa = "".join(
                f"{a.contig},{a.strand}{a.pos},{a.cigar},{a.nm or 0};" for a in hits
            )
            yield line_id, len(hits), has_alt, (
                xa if len(hits) <= (200 if has_alt else 5) else None
            )


def split_read_tags(tables):
    for lines in by_read(tables).values():
        duplicate_groups = group_by(
            (a for a in lines if a.mapped and not a.flag & 256),
            lambda a: (a.flag, a.contig, a.pos, a.cigar),
        )
        parts = sorted(
            (group[0] for group in duplicate_groups.values()),
            key=lambda line: line.flag & 2048,
        )
        mapqs = [
            (
                line.mapq
                if line.contig in tables.alt_names
                else min(line.mapq, parts[0].mapq)
            )
            for line in parts
        ]
        sa_entries = [
            f"{a.contig},{a.pos},{a.strand},{a.cigar.replace('H', 'S')},{mapq},{a.nm or 0};"
            for a, mapq in zip(parts, mapqs)
        ]
        for i, line in enumerate(parts) if len(parts) > 1 else ():
            yield line.line_id, len(parts), mapqs[i], "".join(
                sa_entries[:i] + sa_entries[i + 1 :]
            )


def recompute_nm_md(tables):
    for line in mapped(tables):
        if line.seq != "*" and line.end <= len(tables.contigs.get(line.contig, "")):
            metrics = replay_alignment(
                normalize(line.seq),
                tables.contigs[line.contig],
                line.start,
                line.operations,
            )
            yield line.line_id, metrics.nm, metrics.md, line.nm, line.nm not in (
                None,
                metrics.nm,
            )


def ambiguous_bases_covered(tables):
    gaps = group_by(reference_holes(tables), lambda gap: gap[0])
    for line in mapped(tables):
        if n_ambiguous := tables.contigs.get(line.contig, "")[
            line.start : line.end
        ].count("N"):
            n_gaps = sum(
                overlap_length(line.start, line.end, gap[1], gap[1] + gap[2]) > 0
                for gap in gaps[line.contig]
            )
            yield line.line_id, n_ambiguous, n_gaps, n_ambiguous > 10


def mapping_report(tables):
    groups = defaultdict(list)
    for key, line in main_lines(tables).items():
        contig, strand = (line.contig, line.strand) if line.mapped else "**"
        is_split = any(
            other.mapped and other.flag & 2048 for other in by_read(tables)[key]
        )
        for level in (
            ("strand", contig, strand),
            ("contig", contig, "all"),
            ("run", "all", "all"),
        ):
            groups[line.run_id, *level].append((line, is_split))
    for key, rows in groups.items():
        mapped_lines = [line for line, _ in rows if line.mapped]
        n_bases = sum(len(line.seq) for line, _ in rows if line.seq != "*")
        flag_counts = [
            sum(line.flag & mask == mask for line in mapped_lines) for mask in (2, 9)
        ]
        counts = sum(line.mapq >= 20 for line in mapped_lines), sum(
            line.mapped and is_split for line, is_split in rows
        )
        yield *key, len(rows), n_bases, len(mapped_lines), *flag_counts, *counts, (
            fmean(a.mapq for a in mapped_lines) if mapped_lines else None
        )


def get_primary_pairs(tables):
    by_key = main_lines(tables)
    return [
        (line, by_key[*key[:2], 2])
        for key, line in by_key.items()
        if key[2] == 1 and (*key[:2], 2) in by_key
    ]


def estimate_insert_size_model(pairs, reference_length):
    """Return (n_pairs, valid, low, high, mean, std, skewness, kurtosis, max_size, chimera_prior)."""
    usable = [
        (a, b)
        for a, b in pairs
        if a.mapped and b.mapped and a.contig == b.contig and min(a.mapq, b.mapq) >= 20
    ]
    inserts = [(max(a.end, b.end) - min(a.start, b.start), a, b) for a, b in usable]
    inserts = [row for row in inserts if row[0] < 100_000]
    sizes = sorted(row[0] for row in inserts)
    invalid_model = len(sizes), False, *[None] * 8
    if len(sizes) < 20:
        return invalid_model
    p25, p75 = (sizes[int(q * len(sizes) + 0.5)] for q in (0.25, 0.75))
    max_aligned_length = max(
        total(line.operations, "MI") for row in inserts for line in row[1:]
    )
    low = max(p25 - 2 * (p75 - p25), max_aligned_length)
    high = p75 + 2 * (p75 - p25)
    inliers = [size for size in sizes if low <= size <= high]
    if len(set(inliers)) < 2:
        return invalid_model
    mean = fmean(inliers)
    m2, m3, m4 = (
        fmean((size - mean) ** power for size in inliers) for power in (2, 3, 4)
    )
    std = math.sqrt(m2)
    z_grid = (step / 100 for step in range(100, 1000))
    z = next(
        (
            z
            for z in z_grid
            if math.erfc(z / math.sqrt(2)) / 2
            < 1e-5 * (z * std + mean) / reference_length
        ),
        10,
    )
    max_size = round_nearest(z * std + mean)
    chimera_prior = max(
        1e-5, 0.01 * (sum(size > max_size for size in sizes) + 0.01) / len(sizes)
    )
    return (
        len(sizes),
        True,
        low,
        high,
        mean,
        std,
        m3 / m2**1.5,
        m4 / m2**2 - 3,
        max_size,
        chimera_prior,
    )


def insert_size_backtrack(tables):
    for run_id, pairs in group_by(
        get_primary_pairs(tables), lambda pair: pair[0].run_id
    ).items():
        model = estimate_insert_size_model(
            pairs, sum(map(len, tables.contigs.values()))
        )
        if model[0]:
            yield run_id, *model


def insert_size_carry_forward(tables):
    def get_batch_key(pair):
        written_at = pair[0].written_at
        return pair[0].run_id, written_at.replace(
            hour=written_at.hour // 6 * 6, minute=0, second=0, microsecond=0
        )

    latest_models = {}
    for (run_id, batch_start), pairs in sorted(
        group_by(get_primary_pairs(tables), get_batch_key).items()
    ):
        n_pairs, is_valid, _, _, mean, std, *_ = estimate_insert_size_model(pairs, 1)
        if is_valid:
            latest_models[run_id] = batch_start, mean, std
        yield run_id, batch_start, n_pairs, *latest_models.get(
            run_id, (None, None, None)
        )


@cache
def exons_by_contig(tables):
    exons = (
        exon
        for exon in tables.gene_exons
        if exon.gene is not None and 0 <= exon.ref_start < exon.ref_end
    )
    return group_by(exons, lambda exon: exon.contig)


def exon_overlaps(tables):
    for line in mapped(tables):
        exons = (
            e
            for e in exons_by_contig(tables)[line.contig]
            if e.ref_start < line.end and line.start < e.ref_end
        )
        for (gene, start, end), duplicates in group_by(
            exons, lambda e: (e.gene, e.ref_start, e.ref_end)
        ).items():
            exon_no = min(
                (exon.exon_no for exon in duplicates if exon.exon_no is not None),
                default=None,
            )
            yield line.line_id, gene, start, end, exon_no, overlap_length(
                line.start, line.end, start, end
            )


def gene_depth_by_sample(tables):
    targets = defaultdict(list)
    for contig, exons in list(exons_by_contig(tables).items()):
        for exon in sorted(exons, key=lambda exon: exon.ref_start):
            max_end = max(
                (end for name, _, end in targets[exon.gene] if name == contig),
                default=0,
            )
            if exon.ref_end > max_end:
                targets[exon.gene].append(
                    (contig, max(exon.ref_start, max_end), exon.ref_end)
                )
    duplicates = duplicate_templates(tables)
    coverage = defaultdict(list)
    for line in main_lines(tables).values():
        sample = tables.runs[line.run_id].sample_name
        fails_qc = not line.mapped or line.mapq < 20 or line.flag & 512
        if sample is None or fails_qc or (line.run_id, line.read_name) in duplicates:
            continue
        exons = exons_by_contig(tables)[line.contig]
        for gene in {
            e.gene for e in exons if e.ref_start < line.end and line.start < e.ref_end
        }:
            regions = [region for region in targets[gene] if region[0] == line.contig]
            bases = [
                (c, pos)
                for c, start, end in regions
                for pos in range(max(start, line.start), min(end, line.end))
            ]
            coverage[sample, gene].append(bases)
    for (sample, gene), read_bases in coverage.items():
        size = sum(end - start for _, start, end in targets[gene])
        yield sample, gene, size, len(read_bases), len(set().union(*read_bases)), sum(
            map(len, read_bases)
        ) / size


def select_exon_sequences(tables):
    exon_index = {
        contig: group_by(exons, lambda e: e.gene)
        for contig, exons in exons_by_contig(tables).items()
    }
    for key, lines in by_read(tables).items():
        scored = [
            line
            for line in lines
            if line.mapped and line.score is not None and line.contig in exon_index
        ]
        for gene in {gene for line in scored for gene in exon_index[line.contig]}:
            candidates = [line for line in scored if gene in exon_index[line.contig]]
            top_hits = [
                line
                for line in candidates
                if line.score == max(other.score for other in candidates)
            ]
            hit, primary = top_hits[0], main_lines(tables).get(key)
            overlap = max(
                overlap_length(hit.start, hit.end, e.ref_start, e.ref_end)
                for e in exon_index[hit.contig][gene]
            )
            if overlap >= 30 and all(line.second != line.score for line in top_hits):
                yield gene, *key, hit.line_id, hit.score, overlap, (
                    primary.seq if primary and primary.seq != "*" else None
                )


@cache
def placements(tables):
    """Return each ALT contig's valid placements in ID order, with a map from ALT to primary assembly positions."""
    by_alt_name = defaultdict(list)
    for row in sorted(tables.alt_placements, key=lambda row: row.placement_id):
        operations = parse_cigar(row.cigar)
        if row.flag & 4 or row.contig is None or (row.pos or 0) < 1 or not operations:
            continue
        targets, ref_pos = [], row.pos - 1
        for length, op in operations:
            targets += {
                "M": range(ref_pos, ref_pos + length),
                "I": [ref_pos] * length,
                "D": [],
                "N": [],
            }.get(op, [None] * length)
            ref_pos += length * (op in "MDN")
        targets = dict(enumerate(targets[::-1] if row.flag & 16 else targets))
        by_alt_name[row.alt_name].append(Row(**vars(row), targets=targets, end=ref_pos))
    return dict(by_alt_name)


def lift_hits(tables, line):
    if (
        not line.mapped
        or "H" in line.cigar
        or not tables.alt_names & {hit.contig for hit in [line, *line.entries]}
    ):
        return []
    hits = []
    for hit_no, entry in enumerate([line, *line.entries]):
        operations = parse_cigar(entry.cigar)
        gaps = [length for length, op in operations if op in "ID"]
        score = (
            total(operations, "M")
            - 5 * max(0, (entry.nm or 0) - sum(gaps))
            - 6 * len(gaps)
            - sum(gaps)
        )
        start = entry.pos - 1
        end = entry.pos - 1 + total(operations, "MDN")
        hit = Row(
            number=hit_no,
            entry=entry,
            score=score,
            place=(False, entry.contig, entry.strand, start, end),
        )
        for placement in placements(tables).get(entry.contig, []):
            lifted_ends = placement.targets.get(start), placement.targets.get(end - 1)
            if None not in lifted_ends:
                strand = "+-"[(entry.strand == "-") != bool(placement.flag & 16)]
                hit.place = (
                    True,
                    placement.contig,
                    strand,
                    min(lifted_ends),
                    max(lifted_ends) + 1,
                )
                break
        hit.lifted, hit.contig, hit.strand, hit.start, hit.end = hit.place
        hits.append(hit)
    return hits


def lift_alt_hits(tables):
    return [
        (a.line_id, hit.number, hit.score, *hit.place)
        for a in mapped(tables)
        for hit in lift_hits(tables, a)
    ]


def hits_overlap(a, b):
    return a.contig == b.contig and overlap_length(a.start, a.end, b.start, b.end) > 0


def locus_groups(tables, line):
    """Return an alignment's groups of overlapping hits (its own group first) and the MAPQ across groups."""
    ungrouped, groups = lift_hits(tables, line), []
    while ungrouped:
        groups.append([ungrouped.pop(0)])
        for hit in groups[-1]:
            groups[-1] += [other for other in ungrouped if hits_overlap(hit, other)]
            ungrouped = [other for other in ungrouped if not hits_overlap(hit, other)]
    if not groups or len(groups[0]) == 1:
        return groups, line.mapq
    own_score, *other_scores = (max(hit.score for hit in group) for group in groups)
    group_mapq = (
        min(max(6 * (own_score - max(other_scores)), 0), 60) if other_scores else 60
    )
    return groups, (max if line.contig in placements(tables) else min)(
        group_mapq, line.mapq
    )


def alt_group_mapq(tables):
    for line in mapped(tables):
        groups, mapq = locus_groups(tables, line)
        if groups:
            yield line.line_id, len(groups), len(groups[0]), mapq


def apply_alt_correction(tables, lines):
    """Yield the output rows for one read's alignments after ALT contig correction."""
    results = [locus_groups(tables, line) for line in lines]
    for i, (line, (groups, group_mapq)) in enumerate(zip(lines, results)):
        mapq, pa = group_mapq, line.tags.get("pa", "")
        for later_groups, later_mapq in (
            row for row in results[i + 1 :] if row[0] and line.mapped
        ):
            if (
                later_groups[0][0].lifted
                and later_groups[0][0].strand == line.strand
                and hits_overlap(later_groups[0][0], line)
            ):
                mapq = min(line.mapq, later_mapq)
            elif re.fullmatch(r"[0-9]+(\.[0-9]+)?", pa) and float(pa) < 1:
                mapq = 0
        yield line.line_id, 0, line.flag, line.contig, line.pos, line.cigar, mapq, line.mapq
        for hit_no, entry in (
            (hit.number, hit.entry) for group in groups[:1] for hit in group[1:]
        ):
            if entry.contig in placements(tables):
                flag = line.flag & ~16 | 2048 | 16 * (entry.strand == "-")
                yield line.line_id, hit_no, flag, entry.contig, entry.pos, entry.cigar, group_mapq, line.mapq


def alt_postprocess(tables):
    return [
        row
        for lines in by_read(tables).values()
        for row in apply_alt_correction(tables, lines)
    ]


def gene_read_export(tables):
    alleles = [
        placement
        for name, group in placements(tables).items()
        if "*" in name
        for placement in group
    ]
    regions = [
        Row(gene=p.alt_name.split("*")[0], contig=p.contig, start=p.pos - 1, end=p.end)
        for p in alleles
    ]
    for key, primary in main_lines(tables).items():
        lines = [
            line for line in by_read(tables)[key] if line.mapped and primary.seq != "*"
        ]
        loci = lines + [
            hit
            for line in lines
            for group in locus_groups(tables, line)[0][:1]
            for hit in group
        ]
        for gene in {
            region.gene
            for region in regions
            for locus in loci
            if hits_overlap(region, locus)
        }:
            yield gene, *key, f"{primary.read_name}/{primary.mate}{primary.strand}", primary.seq, primary.qual


def ambiguous_locus_clusters(tables):
    neighbours = defaultdict(set)
    for line in mapped(tables):
        source_locus, *xa_loci = (
            (hit.contig, (hit.pos - 1) // 1000) for hit in [line, *line.entries]
        )
        for xa_locus in set(xa_loci) - {source_locus}:
            neighbours[source_locus].add(xa_locus)
            neighbours[xa_locus].add(source_locus)
    unvisited = set(neighbours)
    while unvisited:
        cluster = [unvisited.pop()]
        for locus in cluster:
            cluster += neighbours[locus] & unvisited
            unvisited -= neighbours[locus]
        yield from (
            (*locus, *min(cluster), len(cluster), len(neighbours[locus]))
            for locus in cluster
        )
