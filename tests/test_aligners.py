"""Check that alignments are valid and, apart from a small fraction, score as well as full dynamic programming."""

import math
from collections import Counter

import pytest

from readflow.queries import align
from tests.bruteforce import aligners as slow
from tests.bruteforce import alignments as slow_sam
from tests.bruteforce.basics import (
    Row,
    clips,
    group_by,
    local_score,
    orient,
    parse_cigar,
    replay_alignment,
    total,
)
from tests.bruteforce.hits import (
    overlap_on_query,
    is_within_contig,
    get_orientation_and_distance,
    sam_fields,
    searched,
    get_read_pairs,
    select,
)
from tests.bruteforce.reads import (
    cleaned,
    interleaved_templates,
    min_sw_score,
    read_group,
)
from tests.bruteforce.search import maximal_intervals
from tests.support import (
    assert_same_rows,
    read_output_alignments,
    read_output_files,
    read_output_lines,
)


def group_by_record(result):
    lines = {(row.run_id, row.file_no, row.record_no): row for row in result.rows}
    assert len(lines) == len(result.rows)
    return lines


def sort_in_file_order(records_by_key):
    return sorted(
        records_by_key.items(), key=lambda item: (item[0][0], item[0][2], item[0][1])
    )


def assert_miss_rate_within(misses, n_cases, max_rate):
    print(f"{len(misses)} of {n_cases} fall short", *misses[:5], sep="\n")
    assert len(misses) <= math.ceil(max_rate * n_cases)


def has_tied_hit(hits, reported_hit):
    tied_hits = [
        hit
        for hit in hits
        if hit.score == reported_hit.score and overlap_on_query(hit, reported_hit)
    ]
    return len(tied_hits) > 1


def check_single_end_reads(tables, cases):
    """Check single-end alignments against brute force. Each case is a (bases, line) tuple."""
    misses, mapq_mismatches = [], []
    for bases, line in cases:
        reported_hit, hits = slow.validate_alignment(
            tables, bases, line
        ), slow.seeded_hits(tables, bases)
        assert (
            line.flag in (0, 16)
            if reported_hit
            else (line.flag, line.contig, line.pos) == (4, None, None)
        )
        assert 0 <= line.mapq <= 60 and (not reported_hit or line.score >= 30)
        if reported_hit and has_tied_hit(
            [hit for hit in hits if not hit.is_alt], reported_hit
        ):
            assert line.mapq == 0, line
        read = slow.align_read(tables, bases)
        if line.score != (
            expected_score := (
                slow.unseeded_score(tables, bases)
                if read.repeats
                else slow.expected_primary_score(hits)
            )
        ):
            misses.append((line, expected_score))
        if reported_hit and not read.repeats and line.mapq != read.lines[0].mapq:
            mapq_mismatches.append((line, read.lines[0].mapq))
    assert_miss_rate_within(misses, len(cases), 0.005)
    # In a tandem repeat, brute force finds one hit while the aligner also finds competing hits at shifted positions.
    assert_miss_rate_within(mapq_mismatches, len(cases), 0.03)


def check_mate_fields(lines, hits, inherit):
    for mate, line, hit, mate_hit in zip((1, 2), lines, hits, hits[::-1]):
        fields = (
            line.flag & ~1024,
            line.contig,
            line.pos,
            line.mate_contig,
            line.mate_pos,
            line.tlen,
        )
        assert fields == sam_fields(
            mate, hit, mate_hit, bool(lines[0].flag & 2), inherit
        ), lines


def check_pairs(tables, cases):
    """Check paired-end alignments against brute force.

    Each case is a (run_id, bases1, bases2, line1, line2) tuple. A pair with a mate in a high-copy repeat may score
    higher than brute force.
    """
    misses, mapq_mismatches = [], []
    for (_, bases1, bases2, *lines), selected in zip(
        cases, slow.select_paired_hits(tables, [case[:3] for case in cases])
    ):
        hits = [
            slow.validate_alignment(tables, bases, line)
            for bases, line in zip((bases1, bases2), lines)
        ]
        check_mate_fields(lines, hits, inherit=True)
        expected = [hit and hit.score for hit, _, _ in selected], selected[0][1]
        in_repeat = any(
            slow.compute_repeat_fraction(tables, bases) for bases in (bases1, bases2)
        )
        scores_higher = in_repeat and sum(line.score or 0 for line in lines) > sum(
            filter(None, expected[0])
        )
        if (
            [line.score for line in lines],
            bool(lines[0].flag & 2),
        ) != expected and not scores_higher:
            misses.append((lines, expected))
        if not in_repeat and [line.mapq for line in lines] != [
            mapq for *_, mapq in selected
        ]:
            mapq_mismatches.append((lines, [mapq for *_, mapq in selected]))
    assert_miss_rate_within(misses, len(cases), 0.02)
    assert_miss_rate_within(mapq_mismatches, len(cases), 0.05)


def test_single_end(run, tables):
    lines = group_by_record(run(align.align_single_end))
    reads = [r for r in tables.reads if r.run.layout == "single"]
    assert {key: line.read_name for key, line in lines.items()} == {
        read.key: read.name for read in reads
    }
    check_single_end_reads(tables, [(read.bases, lines[read.key]) for read in reads])


def test_repeat_reads(run, tables):
    lines = group_by_record(run(align.place_repeat_reads))
    reads = [
        read
        for read in tables.reads
        if slow.compute_repeat_fraction(tables, read.bases)
    ]
    assert lines.keys() == {read.key for read in reads}
    for read in reads:
        start, end = max(
            maximal_intervals(tables, read.bases, 19),
            key=lambda interval: interval[1] - interval[0],
        )
        line = lines[read.key]
        n_copies = len(tables.occurrences(read.bases[start:end], 19))
        assert (line.match_len, line.n_copies) == (end - start, n_copies) and (
            line.score or end - start < 30
        )
        assert line.mapq <= int(
            60 * (1 - slow.compute_repeat_fraction(tables, read.bases)) + 0.499
        )
    check_single_end_reads(tables, [(read.bases, lines[read.key]) for read in reads])


def test_paired_end(run, tables):
    lines = group_by_record(run(align.align_paired_end))
    assert lines.keys() == {read.key for pair in tables.pairs for read in pair}
    check_pairs(
        tables,
        [
            (a.run_id, a.bases, b.bases, lines[a.key], lines[b.key])
            for a, b in tables.pairs
        ],
    )


def test_interleaved(run, tables):
    lines = group_by_record(run(align.align_interleaved))
    templates = group_by(interleaved_templates(tables), len)
    mate_numbers = {
        read.key: i + size - 1
        for size in (1, 2)
        for template in templates[size]
        for i, read in enumerate(template)
    }
    assert {key: line.mate for key, line in lines.items()} == mate_numbers
    assert {
        (a.mate_contig, a.mate_pos, a.tlen) for a in lines.values() if a.mate == 0
    } <= {(None, None, 0)}
    check_single_end_reads(
        tables, [(read.bases, lines[read.key]) for (read,) in templates[1]]
    )
    check_pairs(
        tables,
        [
            (a.run_id, a.bases, b.bases, lines[a.key], lines[b.key])
            for a, b in templates[2]
        ],
    )


def test_realignment(run, tables):
    result = run(align.realign_from_alignments)
    lines = {(row.run_id, row.read_name, row.mate): row for row in result.rows}
    reads = {
        row[:3]: Row(bases=row[3], has_mate=row[5])
        for row in slow_sam.reads_from_alignments(tables)
    }
    read_groups = {
        key: slow_sam.main_lines(tables)[key].tags.get("RG") for key in reads
    }
    assert (
        len(result.rows) == len(reads)
        and {key: line.read_group for key, line in lines.items()} == read_groups
    )
    check_single_end_reads(
        tables,
        [(read.bases, lines[key]) for key, read in reads.items() if not read.has_mate],
    )
    pair_keys = [
        (key, (*key[:2], 2))
        for key, read in reads.items()
        if read.has_mate and key[2] == 1
    ]
    check_pairs(
        tables,
        [
            (a[0], reads[a].bases, reads[b].bases, lines[a], lines[b])
            for a, b in pair_keys
        ],
    )

    for run_id, (first_file, *_) in read_output_files(result.output, "sam").items():
        input_rg_headers = {
            row.line_text
            for row in tables.sam_lines
            if str(row.run_id) == run_id and row.line_text[:3] == "@RG"
        }
        assert sorted(line for line in first_file if line[:3] == "@RG") == sorted(
            input_rg_headers
        )
    for written in read_output_alignments(result.output).values():
        primary = [line for line in written if not line.flag & 0x900]
        assert all(
            (b.read_name, b.mate) == (a.read_name, 2)
            for a, b in zip(primary, primary[1:])
            if a.mate == 1
        )


@pytest.mark.parametrize(
    "query", [align.align_single_end, align.align_paired_end, align.align_interleaved]
)
def test_sam_output_matches_returned_rows_and_has_valid_tags(query, run, tables):
    result = run(query)
    reads = {read.key: read for read in tables.reads}
    expected = group_by(
        sort_in_file_order(group_by_record(result)), lambda item: str(item[0][0])
    )
    written = read_output_alignments(result.output)
    assert written.keys() == expected.keys()
    for run_id, lines in written.items():
        lines_per_read = []
        for line in lines:
            lines_per_read += [] if line.flag & 2048 else [[]]
            lines_per_read[-1].append(line)
        for (key, row), read_lines in zip(
            expected[run_id], lines_per_read, strict=True
        ):
            read, primary = reads[key], read_lines[0]
            assert (primary.read_name, primary.flag, primary.pos, primary.mapq) == (
                read.name,
                row.flag,
                row.pos or 0,
                row.mapq,
            )
            assert primary.seq == orient(
                read.bases, primary.strand if primary.mapped else "+"
            )
            assert sorted(ord(char) - 33 for char in primary.qual) == sorted(
                read.scores
            )
            for line in (line for line in read_lines if line.mapped):
                assert (
                    line.tags["MD"]
                    == slow.validate_alignment(tables, read.bases, line).md
                )
                assert [*line.tags] == [
                    tag for tag in "NM MD AS XS RG SA pa XA".split() if tag in line.tags
                ]
                assert line.tags.get("RG") == read_group(read.run)[1]
                assert line.tags.get("SA", "").count(";") == len(read_lines) - 1
                for entry in line.entries:
                    seq = orient(read.bases, entry.strand)
                    contig = tables.contigs[entry.contig]
                    assert (
                        replay_alignment(
                            seq, contig, entry.pos - 1, parse_cigar(entry.cigar)
                        ).nm
                        == entry.nm
                    )


def test_every_record_of_a_paired_run_is_aligned_or_quarantined(run, tables):
    result = run(align.align_paired_end)
    quarantined = result.output.read_table("quarantine").collect()
    records = [
        (r.run_id, r.file_no, r.record_no)
        for r in tables.fastq_records
        if tables.runs[r.run_id].layout == "paired"
    ]
    assert sorted(
        [*group_by_record(result), *(row[:3] for row in quarantined)]
    ) == sorted(records)
    assert all(row.reason for row in quarantined) and result.output.current(
        "size_models"
    )


def test_backtrack_single(run, tables):
    result = run(align.align_backtrack_single)
    reads = {
        key: read
        for key, read in cleaned(tables).items()
        if tables.runs[key[0]].layout == "single"
    }
    lines = group_by_record(result)
    written = [
        line
        for _, run_lines in sorted(
            read_output_alignments(result.output).items(), key=lambda item: int(item[0])
        )
        for line in run_lines
    ]
    assert lines.keys() == reads.keys()
    for (key, read), sam in zip(sort_in_file_order(reads), written, strict=True):
        line, (hits, best_hits, mapq) = lines[key], slow.evaluate_placements(
            tables, read.bases
        )
        n_listed = len(hits) - 1 if 1 <= len(hits) <= 4 else 0
        summary = (
            "NUR"[min(len(best_hits), 2)],
            len(best_hits),
            len(hits) - len(best_hits),
            best_hits[0].penalty if best_hits else None,
        )
        assert (line.hit_type, line.n_best, line.n_other, line.penalty) == summary
        assert (line.mapq, line.n_listed, len(sam.entries), sam.tags.get("BC")) == (
            mapq,
            n_listed,
            n_listed,
            read.barcode,
        )
        if not best_hits:
            assert (line.contig, line.strand, line.pos, line.cigar) == (
                None,
                None,
                None,
                None,
            )
            continue
        (reported_hit,) = [
            hit
            for hit in best_hits
            if (hit.contig, hit.strand, hit.ref_start + 1)
            == (line.contig, line.strand, line.pos)
        ]
        replayed = replay_alignment(
            orient(read.full, line.strand),
            tables.contigs[line.contig],
            line.pos - 1,
            parse_cigar(line.cigar),
        )
        assert (replayed.end, replayed.nm, replayed.used) == (
            reported_hit.ref_end,
            reported_hit.n_mismatch + reported_hit.gap_len,
            len(read.full),
        )
        assert clips(parse_cigar(line.cigar))[line.strand == "+"] == len(
            read.full
        ) - len(read.bases)
        tags = [sam.tags[tag] for tag in ("X0", "X1", "XM", "XO", "XG", "MD")]
        assert tags == [
            *map(
                str,
                (
                    *summary[1:3],
                    reported_hit.n_mismatch,
                    int(reported_hit.gap_len > 0),
                    reported_hit.gap_len,
                    replayed.md,
                ),
            )
        ]


def test_backtrack_paired(run, tables):
    def align_as_single_end(read):
        _, best_hits, mapq = slow.evaluate_placements(tables, read.bases)
        locus = (
            dict(
                contig=best_hits[0].contig,
                start=best_hits[0].ref_start,
                end=best_hits[0].ref_end,
            )
            if best_hits
            else {}
        )
        return Row(
            mapped=bool(best_hits),
            mapq=mapq,
            operations=[(len(read.bases), "M")],
            **locus,
        )

    result = run(align.align_backtrack_paired)
    rows = {(row.run_id, row.record_no): row for row in result.rows}
    written = read_output_alignments(result.output)
    pairs = [
        cleaned_pair
        for pair in tables.pairs
        if all(cleaned_pair := [cleaned(tables).get(read.key) for read in pair])
    ]
    assert len(result.rows) == len(pairs)
    for run_id, run_pairs in group_by(pairs, lambda pair: pair[0].key[0]).items():
        single_end_hits = [
            (align_as_single_end(a), align_as_single_end(b)) for a, b in run_pairs
        ]
        model = slow_sam.estimate_insert_size_model(
            single_end_hits, sum(map(len, tables.contigs.values()))
        )
        lines = iter(written[str(run_id)])
        for (a, b), (hit1, hit2) in zip(run_pairs, single_end_hits):
            combinations = list(
                slow.placement_combinations(
                    tables, a.bases, b.bases, (*model[4:6], model[8])
                )
            )
            min_cost, row = (
                min((cost for cost, *_ in combinations), default=None),
                rows[run_id, a.key[2]],
            )
            best = [
                combination
                for combination in combinations
                if combination[0] == min_cost
            ]
            assert (row.mapq1, row.mapq2, row.n_combinations, row.n_best) == (
                hit1.mapq,
                hit2.mapq,
                len(combinations),
                len(best),
            )
            assert (row.best_cost, row.contig, row.pos1, row.pos2) in (
                best or [(None,) * 4]
            )
            pair_lines = next(lines), next(lines)
            assert not combinations or [
                (line.flag & 2, line.pos) for line in pair_lines
            ] == [(2, row.pos1), (2, row.pos2)]
            for read, line in (
                (read, line) for read, line in zip((a, b), pair_lines) if line.mapped
            ):
                replayed = replay_alignment(
                    orient(read.full, line.strand),
                    tables.contigs[line.contig],
                    line.start,
                    line.operations,
                )
                assert (
                    replayed.md == line.tags["MD"]
                    and int(line.tags["AM"]) <= int(line.tags["SM"])
                    and line.mapq <= 60
                )
    n_rescued = sum(
        line.tags.get("XT") == "M" for lines in written.values() for line in lines
    )
    assert n_rescued <= sum(
        row.n_mated + row.n_fixed
        for row in result.output.read_table("mate_search").collect()
    )


def test_backtrack_paired_lines(run, tables):
    pair_result = run(align.align_backtrack_paired)
    lines = group_by_record(run(align.backtrack_paired_lines))
    assert len(lines) == 2 * len(pair_result.rows)
    for pair in pair_result.rows:
        pair_lines, single_end_mapqs = [
            lines[pair.run_id, file_no, pair.record_no] for file_no in (1, 2)
        ], [pair.mapq1, pair.mapq2]
        ends = (
            line.cigar and line.pos - 1 + total(parse_cigar(line.cigar), "MD")
            for line in pair_lines
        )
        loci = (
            dict(
                contig=a.contig,
                strand="+-"[a.flag >> 4 & 1],
                ref_start=(a.pos or 0) - 1,
            )
            for a in pair_lines
        )
        check_mate_fields(
            pair_lines,
            [end and Row(**locus, ref_end=end) for locus, end in zip(loci, ends)],
            inherit=True,
        )
        assert all(
            line.am == (line.cigar and min(other.sm or 0 for other in pair_lines))
            for line in pair_lines
        )
        if pair.n_combinations and all(line.sm for line in pair_lines):
            assert [(line.sm, line.mapq) for line in pair_lines] == [
                (mapq, min(60, sum(single_end_mapqs))) for mapq in single_end_mapqs
            ]
        elif pair.n_combinations:
            assert all(
                line.mapq == mapq if line.sm else line.mapq <= 36
                for line, mapq in zip(pair_lines, single_end_mapqs)
            )
        elif pair_lines[0].flag & 2:
            assert (
                all(
                    line.mapq == line.sm <= max(single_end_mapqs) - 8
                    for line in pair_lines
                )
                and max(single_end_mapqs) >= 17
            )
        else:
            assert [(line.mapq, line.sm or 0) for line in pair_lines] == list(
                zip(single_end_mapqs, single_end_mapqs)
            )


def test_sw_single(run, tables):
    result = run(align.align_sw_single)
    reads = [read for read in tables.long_ones if read.kind == "capillary"]
    lines = {row.long_id: row for row in result.rows}
    misses = []
    assert len(result.rows) == len(reads)
    for read in reads:
        line, hits = lines[read.long_id], slow.seeded_hits(
            tables, read.bases, slow.SW_SCORES
        )
        reported_hit = slow.validate_alignment(
            tables, read.bases, line, slow.SW_SCORES, clip_penalty=0
        )
        assert (
            line.min_score == min_sw_score(len(read.bases)) <= (line.score or math.inf)
            and 0 <= line.mapq <= 250
        )
        assert not (reported_hit and has_tied_hit(hits, reported_hit)) or line.mapq == 0
        if (line.score or 0) < 0.98 * (
            expected_score := slow.expected_primary_score(
                hits, line.min_score, prefer_primary=False
            )
            or 0
        ):
            misses.append((read.long_id, line.score, expected_score))
    assert_miss_rate_within(misses, len(reads), 0.01)
    mapped = [
        line
        for partition_lines in read_output_alignments(result.output).values()
        for line in partition_lines
        if line.mapped
    ]
    assert all({"AS", "XS", "XF", "XE", "NM"} <= line.tags.keys() for line in mapped)


def test_sw_evidence(run, tables):
    result = run(align.sw_alignment_evidence)
    reads = {read.long_id: read.bases for read in tables.long_ones}
    primary_alignments = {
        (r.long_id, r.pos, r.cigar, r.mapq)
        for r in run(align.align_sw_single).rows
        if r.score
    }
    assert {
        (r.long_id, r.pos, r.cigar, r.mapq) for r in result.rows if r.piece_no == 0
    } == primary_alignments
    for long_id, lines in group_by(result.rows, lambda line: line.long_id).items():
        for line in lines:
            seq = orient(reads[long_id], line.strand)
            contig = tables.contigs[line.contig]
            query_pos, ref_pos, match_mask = 0, line.pos - 1, ""
            for length, op in parse_cigar(line.cigar):
                aligned_bases = (
                    zip(
                        seq[query_pos : query_pos + length],
                        contig[ref_pos : ref_pos + length],
                    )
                    if op == "M"
                    else ["NN"]
                )
                match_mask += "".join(
                    " |"[query_base == ref_base != "N"]
                    for query_base, ref_base in aligned_bases
                )
                query_pos = query_pos + length * (op != "D")
                ref_pos = ref_pos + length * (op in "MD")
            assert line.n_anchors == sum(
                len(match_run) >= 19 for match_run in match_mask.split()
            )
            assert line.n_ambiguous == contig[line.pos - 1 : ref_pos].count("N")
            assert (line.support == 0) == all(other.n_anchors >= 5 for other in lines)
            confidence = (0.5 if line.support in (1, 2) else 1) * (
                0.2 if line.n_anchors < 2 else 1
            )
            score_margin = line.score - max(line.sub_score, min_sw_score(len(seq)))
            assert line.mapq == min(
                250,
                max(
                    0,
                    int(confidence * score_margin * (250 / line.score + 0.03) + 0.499),
                ),
            )


def test_accuracy_check(run, tables):
    result = run(align.aligner_accuracy_check)
    paired_ids = {r.read_id for pair in get_read_pairs(tables) for r in pair}
    origins = {
        r.read_id: [
            hit for hit in r.hits if hit.is_origin and is_within_contig(tables, hit)
        ]
        for r in searched(tables)
    }
    control_ids = [
        read_id
        for read_id, hits in origins.items()
        if hits and not any(hit.is_alt for hit in hits)
    ]
    expected = [
        (name, read_id, read_id in paired_ids)
        for name in ("mem", "backtrack", "sw")
        for read_id in control_ids
    ]
    assert_same_rows((row[:3] for row in result), expected)
    for row in result.rows:
        if row.verdict == "unmapped":
            assert (row.contig, row.strand, row.pos, row.cigar, row.mapq) == (
                None,
                None,
                None,
                None,
                0,
            )
            continue
        end = row.pos - 1 + total(parse_cigar(row.cigar), "MD")
        candidate_origins = (
            hit
            for hit in origins[row.read_id]
            if (hit.contig, hit.strand) == (row.contig, row.strand)
        )
        assert (row.verdict == "correct") == any(
            hit.ref_start < end and hit.ref_end >= row.pos for hit in candidate_origins
        )
    for rows in group_by(result.rows, lambda row: row.aligner).values():
        high_mapq_verdicts = [row.verdict for row in rows if row.mapq >= 20]
        assert high_mapq_verdicts.count("correct") > max(
            0.95 * len(high_mapq_verdicts), 0.3 * len(rows)
        )
    counts = Counter(
        (row.aligner, row.paired, row.mapq, row.verdict) for row in result.rows
    )
    assert_same_rows(
        result.output.read_table("verdict_counts").collect(),
        [(*key, n) for key, n in counts.items()],
    )


def test_sw_paired(run, tables):
    result, misses = run(align.align_sw_paired), []
    lines = group_by_record(result)
    max_insert_sizes = dict(
        result.output.read_table("size_models").select("run_id", "high").collect()
    )
    assert lines.keys() == {read.key for pair in tables.pairs for read in pair}
    for pair in tables.pairs:
        pair_lines, max_insert_size = [
            lines[read.key] for read in pair
        ], max_insert_sizes.get(pair[0].run_id)
        hits = [
            slow.validate_alignment(
                tables, r.bases, line, slow.SW_SCORES, clip_penalty=0
            )
            for r, line in zip(pair, pair_lines)
        ]
        check_mate_fields(pair_lines, hits, inherit=False)
        assert not pair_lines[0].flag & 2 or (
            hits[0].contig == hits[1].contig
            and get_orientation_and_distance(*hits)[0] == "FR"
        )
        for read, line, mate in zip(pair, pair_lines, hits[::-1]):
            min_score = min_sw_score(len(read.bases))
            rescue_score = 0
            if mate and max_insert_size:
                start = (
                    mate.ref_start
                    if mate.strand == "+"
                    else mate.ref_end - max_insert_size
                )
                window = tables.contigs[mate.contig][
                    max(start, 0) : start + max_insert_size
                ]
                rescue_score = local_score(
                    orient(read.bases, "+-"[mate.strand == "+"]), window, slow.SW_SCORES
                )
            single_end_score = slow.expected_primary_score(
                slow.seeded_hits(tables, read.bases, slow.SW_SCORES),
                min_score,
                prefer_primary=False,
            )
            assert line.score or rescue_score < min_score, line
            is_mappable = not slow.is_in_frequent_repeat(
                tables, read.bases, slow.SW_SCORES
            )
            if is_mappable and line.score not in (single_end_score, rescue_score):
                misses.append((line, single_end_score, rescue_score))
    assert_miss_rate_within(misses, len(tables.pairs), 0.01)


def test_noisy_long_reads(run, tables):
    seed_params = {"single_molecule": (17, 40), "pore": (14, 20)}
    result = run(align.align_noisy_long_reads)
    reads = [read for read in tables.long_ones if read.kind in seed_params]
    lines = {row.long_id: row for row in result.rows}
    misses = []
    assert len(result.rows) == len(reads)
    for read in reads:
        line = lines[read.long_id]
        slow.validate_alignment(
            tables, read.bases, line, slow.NOISY_READ_SCORES, clip_penalty=0
        )
        expected_score = slow.expected_primary_score(
            slow.seeded_hits(
                tables, read.bases, slow.NOISY_READ_SCORES, *seed_params[read.kind]
            )
        )
        if (line.score or 0) < 0.95 * (expected_score or 0):
            misses.append((read.long_id, line.score, expected_score))
    assert_miss_rate_within(misses, len(reads), 0.02)


def test_assembly_contigs(run, tables):
    result = run(align.align_assembly_contigs)
    reads = [read for read in tables.long_ones if read.kind == "assembly"]
    lines_by_read = group_by(
        sorted(result.rows, key=lambda r: r.piece_no), lambda row: row.long_id
    )
    misses = []
    n_expected = 0
    assert lines_by_read.keys() == {read.long_id for read in reads}
    for read in reads:
        lines, expected_hits = lines_by_read[read.long_id], []
        reported_hits = list(
            filter(
                None,
                (
                    slow.validate_alignment(
                        tables, read.bases, line, slow.STRICT_SCORES
                    )
                    for line in lines
                ),
            )
        )
        assert [line.piece_no for line in lines] == list(range(len(lines)))
        for i, line in enumerate(lines[1:], start=1):
            assert (
                line.flag & 2048
                and "S" not in line.cigar
                and line.contig not in tables.alt_names
            )
            assert 30 <= line.score <= lines[i - 1].score and line.mapq <= lines[0].mapq
            assert not any(
                overlap_on_query(reported_hits[i], previous)
                for previous in reported_hits[:i]
            )
        for hit in sorted(
            slow.seeded_hits(tables, read.bases, slow.STRICT_SCORES),
            key=lambda hit: -hit.score,
        ):
            if (
                hit.score >= 30
                and not hit.is_alt
                and not any(
                    overlap_on_query(hit, previous) for previous in expected_hits
                )
            ):
                expected_hits.append(hit)
        n_expected += len(expected_hits)
        found = (
            any(
                overlap_on_query(hit, reported) and reported.score >= 0.98 * hit.score
                for reported in reported_hits
            )
            for hit in expected_hits
        )
        misses += [
            (read.long_id, hit)
            for hit, is_found in zip(expected_hits, found)
            if not is_found
        ]
    assert_miss_rate_within(misses, n_expected, 0.01)


def test_submitted_runs(run, tables):
    result = run(align.run_submitted_alignments)
    n_records = Counter(record.run_id for record in tables.fastq_records)
    expected = []
    for seq_run in tables.seq_runs:
        aligner = "mem" if seq_run.aligner is None else seq_run.aligner
        rejection_checks = {
            "bad_aligner": aligner not in ("mem", "backtrack", "sw"),
            "bad_layout": seq_run.layout not in ("single", "paired", "interleaved"),
            "bad_read_group": seq_run.read_group is not None
            and read_group(seq_run)[0] is None,
            "bad_splits": (seq_run.n_splits or 0) < 0,
            "no_input": not n_records[seq_run.run_id],
        }
        status = next(
            (reason for reason, applies in rejection_checks.items() if applies), "done"
        )
        templates = (
            tables.pairs
            if seq_run.layout == "paired"
            else [[read] for read in tables.reads]
        )
        templates = [
            template
            for template in templates
            if template[0].run_id == seq_run.run_id and status == "done"
        ]
        valid_templates = [
            template
            for template in templates
            if aligner != "backtrack"
            or all(read.key in cleaned(tables) for read in template)
        ]
        expected.append(
            (
                seq_run.run_id,
                aligner,
                status,
                n_records[seq_run.run_id],
                sum(map(len, valid_templates)),
            )
        )
        if valid_templates:
            files = read_output_files(result.output.child(aligner), "sam")[
                str(seq_run.run_id)
            ]
            assert len(files) <= (
                1 if seq_run.single_file else seq_run.n_splits or math.inf
            )
            assert all(
                sum(line.startswith("@PG") for line in file) == 1 for file in files
            )
            fields = (
                line.split("\t")
                for file in files
                for line in file
                if line.count("\t") >= 10
            )
            assert [f[0] for f in fields if not int(f[1]) & 0x900] == [
                read.name for template in valid_templates for read in template
            ]
    assert_same_rows((row[:5] for row in result), expected)
    assert all(
        0.5 * row.n_written <= row.n_mapped <= row.n_written
        for row in result.rows
        if row.n_written > 20
    )


def test_workflow_aligns_marks_duplicates_applies_alt_correction_and_sorts(run, tables):
    result = run(align.map_mark_sort_workflow)
    aligned = run(align.align_paired_end)
    keys = (read.key for pair in tables.pairs for read in pair)
    lines_by_read = {}
    for _, lines in sorted(
        read_output_alignments(aligned.output).items(), key=lambda item: int(item[0])
    ):
        for line in lines:
            line.line_id = (
                next(reversed(lines_by_read)) if line.flag & 2048 else next(keys)
            )
            lines_by_read.setdefault(line.line_id, []).append(line)

    seen, marked_lines = set(), []
    for a, b in tables.pairs:
        primary_lines = [lines_by_read[read.key][0] for read in (a, b)]
        ends = tuple(
            sorted(
                slow_sam.unclipped_end(line) for line in primary_lines if line.mapped
            )
        )
        duplicate_key = slow_sam.library(tables, a.run_id), ends
        for line in primary_lines:
            mapq = next(
                slow_sam.apply_alt_correction(tables, lines_by_read[line.line_id])
            )[6]
            marked_lines.append(
                Row(
                    **vars(line)
                    | dict(
                        flag=line.flag | 1024 * (bool(ends) and duplicate_key in seen),
                        mapq=mapq,
                    )
                )
            )
        seen.add(duplicate_key)
    expected = [
        (
            *a.line_id,
            a.read_name,
            sort_index,
            a.flag,
            a.pos and a.contig or None,
            a.pos or None,
            a.mapq,
            a.mapped and a.cigar or None,
        )
        for lines in group_by(marked_lines, lambda line: line.line_id[0]).values()
        for sort_index, a in enumerate(
            sorted(lines, key=slow_sam.coordinate_key(tables))
        )
    ]
    assert_same_rows(result, expected)

    for lines in read_output_alignments(result.output).values():
        assert lines == sorted(lines, key=slow_sam.coordinate_key(tables))
    counts = result.output.read_table("duplicate_counts").collect()
    assert 2 * sum(row.n_templates - row.n_molecules for row in counts) == sum(
        row.flag >> 10 & 1 for row in result.rows
    )
    assert all(
        len(lines) % 4 == 0
        for lines in read_output_lines(result.output, "gene_reads").values()
    )
