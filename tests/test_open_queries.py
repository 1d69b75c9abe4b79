"""Check invariants of queries with unspecified tie-breaking or approximate results."""

import math
from statistics import fmean

from readflow.queries import genotyping, hits, reads
from tests.bruteforce import hits as slow_hits
from tests.bruteforce.basics import (
    orient_interval,
    global_score,
    group_by,
    local_score,
    normalize,
    orient,
    parse_cigar,
    replay_alignment,
    total,
)
from tests.bruteforce.reads import count_kmers, read_group
from tests.support import assert_same_rows, is_header, read_output_lines


def test_hit_cigars_are_optimal_with_left_aligned_gaps(run, tables):
    rows_by_hit = {row.hit_id: row for row in run(hits.hit_cigars).rows}
    expected = [
        (read, hit)
        for read in slow_hits.searched(tables)
        for hit in read.hits
        if slow_hits.is_within_contig(tables, hit)
    ]
    assert len(rows_by_hit) == len(expected)
    for read, hit in expected:
        row, seq, contig = (
            rows_by_hit[hit.hit_id],
            orient(read.bases, hit.strand),
            tables.contigs[hit.contig],
        )
        (q_start, q_end), operations = orient_interval(
            hit.q_start, hit.q_end, len(seq), hit.strand
        ), parse_cigar(row.cigar)
        replay = replay_alignment(seq, contig, row.pos - 1, operations)
        end_gap_penalty = sum(
            6 + length
            for length in (row.pos - 1 - hit.ref_start, hit.ref_end - replay.end)
            if length
        )
        assert row.global_score == global_score(
            seq[q_start:q_end], contig[hit.ref_start : hit.ref_end]
        )
        assert (replay.total - end_gap_penalty, replay.nm, replay.md, replay.used) == (
            row.global_score,
            row.nm,
            row.md,
            len(seq),
        )
        assert total(operations, "S") == q_start + len(seq) - q_end
        for i, (length, op) in enumerate(operations[1:], start=1):
            assert op != operations[i - 1][1]
            if op in "ID" and operations[i - 1][1] == "M":
                source_seq, offset = (seq, 0) if op == "I" else (contig, row.pos - 1)
                gap_start = offset + total(operations[:i], "MIS" if op == "I" else "MD")
                assert (
                    source_seq[gap_start - 1] != source_seq[gap_start + length - 1]
                ), row


def test_hits_to_sam(run, tables):
    result = run(hits.hits_to_sam)
    cigars = {row.hit_id: row for row in run(hits.hit_cigars).rows}
    expected = []
    for read in slow_hits.searched(tables):
        qual = read.qual if len(read.qual or "") == len(read.seq) else None
        reported_hits = [
            hit
            for hit in read.lines
            if hit.role != "secondary" and slow_hits.is_within_contig(tables, hit)
        ]
        expected += [(read.read_id, 0, 4, "*", 0, 0, "*", read.bases, qual or "*")] * (
            not reported_hits
        )
        for line_no, hit in enumerate(reported_hits):
            is_hard_clipped = line_no > 0 and not hit.is_alt
            alignment = cigars[hit.hit_id]
            seq_slice = (
                slice(hit.q_start, hit.q_end) if is_hard_clipped else slice(None)
            )
            seq_and_qual = orient(read.bases[seq_slice], hit.strand), (
                qual[seq_slice][:: int(f"{hit.strand}1")] if qual else "*"
            )
            cigar = (
                alignment.cigar.replace("S", "H")
                if is_hard_clipped
                else alignment.cigar
            )
            flag = 16 * (hit.strand == "-") + 2048 * (line_no > 0)
            expected.append(
                (
                    read.read_id,
                    line_no,
                    flag,
                    hit.contig,
                    alignment.pos,
                    hit.mapq,
                    cigar,
                    *seq_and_qual,
                )
            )
    assert_same_rows((row[:-1] for row in result), expected)

    reads_by_id = {read.read_id: read for read in tables.searched_reads}
    for read_id, _, *fields, seq, qual, sam_line in result:
        read, sam_fields = reads_by_id[read_id], sam_line.split("\t")
        assert sam_fields[:11] == [
            read.read_name,
            *map(str, fields),
            "*",
            "0",
            "0",
            seq,
            qual,
        ]
        tags = {field[:2]: field[5:] for field in sam_fields[11:]}
        assert [*tags] == [
            name for name in "NM MD AS XS RG SA pa XA".split() if name in tags
        ]
        assert tags.get("RG") == read_group(tables.runs[read.run_id])[1]
    alignment_lines = [
        line
        for lines in read_output_lines(result.output, "sam").values()
        for line in lines
        if not is_header(line)
    ]
    assert sorted(alignment_lines) == sorted(row.sam_line for row in result.rows)


def test_rescued_mates_have_best_score_in_window(run, tables):
    result = run(hits.rescue_mates)
    expected = slow_hits.find_mate_rescues(tables)
    assert sorted(row[:2] for row in result) == sorted(expected)
    for row in result.rows:
        read, strand, score, contig, start, end = expected[
            row.anchor_hit_id, row.orientation
        ]
        assert (row.read_id, row.strand, row.score) == (read.read_id, strand, score)
        assert start <= row.ref_start < row.ref_end <= end
        aligned_seq = orient(read.bases[row.q_start : row.q_end], strand)
        assert (
            global_score(
                aligned_seq, tables.contigs[contig][row.ref_start : row.ref_end]
            )
            == score
        )
    all_hits = result.output.read_table("hits").collect()
    assert all((row.hit_id is None) != (row.anchor_hit_id is None) for row in all_hits)
    assert {row.read_id for row in result.rows} <= {row.read_id for row in all_hits}


def test_exon_to_contig_alignments_are_optimal(run, tables):
    rows_by_key = {row[:3]: row[3:] for row in run(genotyping.align_exons_to_contigs)}
    n_expected = 0
    for contig in (read for read in tables.long_ones if read.kind == "assembly"):
        contig_kmers = {contig.bases[i : i + 19] for i in range(len(contig.bases) - 18)}
        for exon, strand in (
            (exon, strand) for exon in tables.allele_exons for strand in "+-"
        ):
            seq = orient(normalize(exon.seq), strand)
            shares_kmer = any(
                "N" not in kmer
                for kmer in contig_kmers & {seq[i : i + 19] for i in range(len(seq))}
            )
            if shares_kmer and (best_score := local_score(seq, contig.bases)) >= 30:
                n_expected += 1
                donor_id, score, pos, cigar, nm = rows_by_key[
                    contig.long_id, exon.exon_name, strand
                ]
                replay = replay_alignment(
                    seq, contig.bases, pos - 1, parse_cigar(cigar)
                )
                assert (donor_id, score, score, nm, len(seq)) == (
                    contig.donor_id,
                    best_score,
                    replay.total,
                    replay.nm,
                    replay.used,
                )
    assert len(rows_by_key) == n_expected


def test_typing_from_contigs_recovers_true_alleles(spark, world):
    calls = (
        genotyping.type_alleles_from_contigs(spark, world.tables.folder)
        .where("call_rank = 1")
        .collect()
    )
    actual = {
        (row.donor_id, row.gene): (row.allele1, row.allele2, row.primary_cost)
        for row in calls
    }
    assert actual == {
        key: (*(f"{key[1]}*{allele}" for allele in pair), 0)
        for key, pair in world.genotypes.items()
    }


def test_approx_distinct_kmers_are_within_tolerance(run, tables):
    rows_by_run = {row.run_id: row for row in run(reads.approx_distinct_kmers).rows}
    counts_by_run = {
        run_id: count_kmers(r.bases for r in run_reads)
        for run_id, run_reads in group_by(tables.reads, lambda r: r.run_id).items()
    }
    assert {run_id: row.n_windows for run_id, row in rows_by_run.items()} == {
        run_id: counts.total() for run_id, counts in counts_by_run.items() if counts
    }
    assert all(
        math.isclose(row.approx_distinct, len(counts_by_run[run_id]), rel_tol=0.04)
        for run_id, row in rows_by_run.items()
    )


def test_approx_abundant_kmers_are_complete_and_within_tolerance(run, tables):
    rows = run(reads.approx_abundant_kmers).rows
    counts = count_kmers(read.bases for read in tables.reads)
    threshold = max(20, counts.total() / 50_000)
    assert {kmer for kmer, count in counts.items() if count >= threshold} <= {
        row.kmer for row in rows
    }
    for row in rows:
        assert row.total_windows == counts.total()
        assert (
            abs(row.approx_count - counts[row.kmer])
            <= threshold / 2
            <= counts[row.kmer]
        )


def test_origin_model_beats_constant_baseline_on_held_out_hits(run, tables):
    result = run(hits.hit_origin_model)
    predictions = {row.hit_id: row for row in result.rows}
    valid_hits = [
        (read, hit) for read in slow_hits.searched(tables) for hit in read.hits
    ]
    assert len(result.rows) == len(valid_hits) and all(
        0 <= row.p_origin <= 1 for row in result.rows
    )
    for read, hit in valid_hits:
        expected_split = (
            "unlabelled"
            if hit.is_origin is None
            else "train" if read.template_no % 5 else "test"
        )
        assert predictions[hit.hit_id].split == expected_split
    hits_by_split = group_by(
        (hit for _, hit in valid_hits), lambda hit: predictions[hit.hit_id].split
    )
    positive_rate = fmean(hit.is_origin for hit in hits_by_split["train"])
    model_mse = fmean(
        (predictions[hit.hit_id].p_origin - hit.is_origin) ** 2
        for hit in hits_by_split["test"]
    )
    baseline_mse = fmean(
        (positive_rate - hit.is_origin) ** 2 for hit in hits_by_split["test"]
    )
    metrics = result.output.read_table("test_error").first()
    assert math.isclose(metrics.model_error, model_mse) and math.isclose(
        metrics.constant_error, baseline_mse
    )
    print(f"held-out error {model_mse / baseline_mse:.3f} of a constant's")
    assert model_mse <= 0.3 * baseline_mse
