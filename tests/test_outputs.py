"""Tests for the files and tables that jobs write in addition to the rows they return."""

import json
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from readflow.plans import reads as read_jobs
from readflow.queries import alignments, genotyping, hits, reads, reference
from readflow.sources import text
from tests.bruteforce import alignments as slow_sam
from tests.bruteforce.basics import group_by, revcomp
from tests.bruteforce.reads import count_kmers
from tests.support import (
    Result,
    assert_same_rows,
    is_header,
    read_output_alignments,
    read_output_files,
    read_output_lines,
)


def test_rejected_and_valid_counts_sum_to_input_count(run, tables):
    result = run(reads.fastq_rejects)
    assert (
        result.output.read_table("good").count()
        == len(tables.reads)
        == len(tables.fastq_records) - len(result.rows)
    )


def assert_files_contain_pairs(files, pairs):
    actual = [json.loads(line) for file in files for line in file]
    assert actual == [
        dict(
            record_no=r1.record_no,
            read_name=r1.name,
            seq1=r1.seq,
            qual1=r1.qual,
            seq2=r2.seq,
            qual2=r2.qual,
            pair_no=pair_no,
        )
        for pair_no, (r1, r2) in enumerate(pairs)
    ]


@pytest.mark.parametrize("concatenates", [True, False])
def test_merges_small_sorted_ranges_into_single_pairs_file(
    data, tables, output, monkeypatch, concatenates
):
    monkeypatch.setattr(text, "POSITIONS_PER_PART", 16)
    monkeypatch.setattr(text, "_POSITIONS_PER_PASSAGE", 16)
    monkeypatch.setattr(text, "can_concatenate", lambda output: concatenates)
    read_jobs.pair_files(
        data["fastq_records"], data["seq_runs"].withColumn("n_splits", F.lit(1)), output
    )
    files_by_run = read_output_files(output, "pairs")
    for run_id, pairs in group_by(
        tables.pairs, lambda pair: str(pair[0].run_id)
    ).items():
        assert len(files_by_run[run_id]) == 1
        assert_files_contain_pairs(files_by_run[run_id], pairs)


def test_pairs_are_written_in_order_within_file_limit(run, tables):
    result = run(reads.pair_mates)
    files_by_run = read_output_files(result.output, "pairs")
    for run_id, pairs in group_by(tables.pairs, lambda pair: pair[0].run_id).items():
        files = files_by_run[str(run_id)]
        assert_files_contain_pairs(files, pairs)
        assert (tables.runs[run_id].n_splits or 0) <= 0 or len(files) <= tables.runs[
            run_id
        ].n_splits
    n_records = sum(
        tables.runs[record.run_id].layout == "paired" for record in tables.fastq_records
    )
    assert result.output.read_table("quarantine").count() == n_records - 2 * len(
        tables.pairs
    )


def test_mismatched_records_are_written_with_both_names(run):
    result = run(reads.pair_integrity_report)
    mismatches = result.output.read_table("mismatches").collect()
    assert len(mismatches) == sum(row.n_name_mismatch for row in result.rows)
    assert all(row.read_name1 != row.read_name2 for row in mismatches)


def test_interleaved_files_never_split_a_pair(run):
    result = run(reads.interleave_mates)
    files_by_run = read_output_files(result.output, "fastq")
    for run_id, rows in group_by(
        sorted(result.rows, key=lambda row: row.out_no), lambda row: str(row.run_id)
    ).items():
        assert "\n".join(map("\n".join, files_by_run[run_id])) == "\n".join(
            row.record_text for row in rows
        )
        assert all(len(file) % 8 == 0 for file in files_by_run[run_id])


def test_pair_merge_writes_read_names_and_outcome_counts(run, data, output):
    result = run(reads.merge_overlapping_pairs)
    counts = Counter(row.code for row in result.rows if row.mate != 2)
    outcomes = result.output.read_table("outcomes").select("code", "n_pairs").collect()
    assert_same_rows(outcomes, [(code, counts[code]) for code in range(9)])
    headers = [
        line
        for lines in read_output_lines(result.output, "fastq").values()
        for line in lines[::4]
    ]
    assert sorted(headers) == sorted(
        f"@{row.read_name}" + [" merged", "/1", "/2"][row.mate] for row in result.rows
    )

    merged_df = read_jobs.merge_overlapping(
        data["fastq_records"], data["seq_runs"], output, keep="merged"
    )
    assert_same_rows(Result.of(merged_df), [row for row in result if row[2] == 0])


def test_stored_kmer_counts_include_singletons(run, tables):
    assert run(reference.repeated_kmers).output.read_table(
        "kmer_counts"
    ).count() == len(count_kmers(tables.contigs.values()))


def test_quarantines_invalid_hits_and_hits_of_unknown_reads(run, tables):
    result = run(hits.attach_hits)
    known_read_ids = {read.read_id for read in tables.searched_reads}
    reason_counts = Counter(
        row.reason for row in result.output.read_table("quarantine").collect()
    )
    assert reason_counts["bad_hit"] == sum(row.n_unusable for row in result.rows)
    assert reason_counts["unknown_read"] == sum(
        hit.read_id not in known_read_ids for hit in tables.candidate_hits
    )


def test_sam_ingest_preserves_all_lines_and_tags(run, tables):
    output = run(alignments.sam_ingest).output
    tags_by_line = {
        row.line_id: {name: tag.value for name, tag in row.tags.items()}
        for row in output.read_table("alignments").collect()
    }
    assert tags_by_line == {
        line.line_id: line.tags for line in slow_sam.alignments(tables)
    }
    assert sum(
        output.read_table(name).count() for name in ("headers", "quarantine")
    ) == len(tables.sam_lines) - len(tags_by_line)


def test_sam_headers_end_with_pg_line(run):
    result = run(alignments.sam_header)
    expected = group_by(sorted(result), lambda row: str(row[0]))
    for run_id, (*lines, last_line) in read_output_lines(result.output, "sam").items():
        assert "\n".join(lines) == "\n".join(
            row[2] for row in expected[run_id]
        ) and last_line.startswith("@PG\tID:readflow")


def test_shard_merge_writes_one_file_per_run(run):
    result = run(alignments.merge_sam_shards)
    expected = group_by(sorted(result), lambda row: str(row[0]))
    assert read_output_files(result.output, "sam") == {
        run_id: [[row[2] for row in rows]] for run_id, rows in expected.items()
    }


@pytest.mark.parametrize("as_shards", [True, False])
def test_file_limit_preserves_all_lines_in_order(spark, output, as_shards):
    lines_df = spark.range(0, 40 * 300_000, 300_000).selectExpr(
        "id % 600000 AS key", "id AS position", "string(id) AS line_text"
    )
    parts_df = text.with_limited_parts(
        lines_df, ["key"], spark.sql("SELECT 0 AS key, 2 AS n_files"), as_shards
    )
    assert text.can_concatenate(output)
    assert (
        parts_df.where("key = 0").select("part").distinct().count() > 10
    ) == as_shards
    output_dir = text.write_lines(parts_df, output, "lines", ["key"], ["position"])
    assert len(read_output_files(output, "lines")["0"]) == 2 and not list(
        Path(output_dir).rglob("*shard*")
    )
    assert read_output_lines(output, "lines") == {
        str(key): list(map(str, range(key, 12_000_000, 600_000)))
        for key in (0, 300_000)
    }


def test_coordinate_sort_writes_sorted_records_and_sort_order_header(run, tables):
    result = run(alignments.coordinate_sort)
    text_by_id = {row.line_id: row.line_text for row in tables.sam_lines}
    expected = group_by(
        sorted(result.rows, key=lambda row: row.sort_no), lambda row: str(row.run_id)
    )
    for run_id, lines in read_output_lines(result.output, "sam").items():
        assert lines[0] == "@HD\tVN:1.6\tSO:coordinate"
        assert [
            line.split("\t")[1][3:] for line in lines if line.startswith("@SQ")
        ] == list(tables.contigs)
        assert [line for line in lines if not is_header(line)] == [
            text_by_id[row.line_id] for row in expected[run_id]
        ]


def test_marking_duplicates_changes_only_the_flag(run, tables):
    result = run(alignments.mark_duplicates)
    flags = {row.line_id: row.flag for row in result.rows}
    actual = read_output_alignments(result.output)
    for run_id, lines in group_by(
        slow_sam.alignments(tables), lambda line: str(line.run_id)
    ).items():
        expected = [
            vars(slow_sam.parse_sam_line(line.line_text))
            | {"flag": flags[line.line_id]}
            for line in lines
        ]
        assert [vars(line) for line in actual[run_id]] == expected


def test_expansion_preserves_input_lines_and_inserts_hits_after_source(run, tables):
    lines_by_run = read_output_lines(
        run(alignments.expand_alternative_hits).output, "sam"
    )
    for run_id, rows in group_by(tables.sam_lines, lambda row: str(row.run_id)).items():
        lines = iter(lines_by_run[run_id])
        for row in sorted(rows, key=lambda row: (str(row.shard_no), row.line_id)):
            assert next(lines) == row.line_text
            for entry in getattr(slow_sam.parse_sam_line(row.line_text), "entries", []):
                fields = next(lines).split("\t")
                assert fields[2:6] + fields[11:] == [
                    entry.contig,
                    str(entry.pos),
                    "0",
                    entry.cigar,
                    f"NM:i:{entry.nm}",
                ]
        assert next(lines, None) is None


def test_alt_postprocess_groups_lines_by_read_and_tags_changes(run, tables):
    result = run(alignments.alt_postprocess)
    lines_by_id = {line.line_id: line for line in slow_sam.alignments(tables)}
    first_line_ids = {
        line.line_id: group[0].line_id
        for group in slow_sam.by_read(tables).values()
        for line in group
    }
    rows = sorted(
        result.rows,
        key=lambda row: (first_line_ids[row.line_id], row.line_id, row.entry_no),
    )
    expected = group_by(rows, lambda row: str(lines_by_id[row.line_id].run_id))
    for run_id, output_lines in read_output_lines(result.output, "sam").items():
        assert {
            row.line_text
            for row in tables.sam_lines
            if str(row.run_id) == run_id and is_header(row.line_text)
        } <= set(output_lines)
        records = (line.split("\t") for line in output_lines if not is_header(line))
        for row, fields in zip(expected[run_id], records, strict=True):
            line, tags = lines_by_id[row.line_id], {
                field[:2]: field[5:] for field in fields[11:]
            }
            assert fields[:6] == [
                line.read_name,
                *map(str, (row.flag, row.contig, row.pos, row.mapq, row.cigar)),
            ]
            assert ("lt" in tags) == any(
                hit.lifted and hit.number == row.entry_no
                for hit in slow_sam.lift_hits(tables, line)
            )
            if row.entry_no == 0:
                assert tags.get("om") == (
                    str(row.old_mapq) if row.mapq != row.old_mapq else None
                )
            else:
                revcomp_seq = revcomp(line.seq).translate(
                    str.maketrans("RYKMrykm", "YRMKyrmk")
                )
                assert fields[9] == (
                    revcomp_seq if (row.flag ^ line.flag) & 16 else line.seq
                )
                assert (tags["NM"], tags.get("RG")) == (
                    str(line.entries[row.entry_no - 1].nm),
                    line.tags.get("RG"),
                )


def test_exported_reads_are_partitioned_by_gene(run):
    result = run(genotyping.gene_read_export)
    lines_by_gene = read_output_lines(result.output, "gene_reads")
    assert lines_by_gene.keys() == {row.gene for row in result.rows}
    assert all(
        ("@" if row.qual != "*" else ">") + row.fastq_name in lines_by_gene[row.gene]
        for row in result.rows
    )


def test_every_sequence_is_accepted_or_written_as_unaccepted(run, tables):
    result = run(genotyping.select_exon_sequences)
    unaccepted = (
        result.output.read_table("unaccepted")
        .select("run_id", "read_name", "mate")
        .collect()
    )
    assert_same_rows(
        unaccepted, slow_sam.main_lines(tables).keys() - {row[1:4] for row in result}
    )


def test_top_calls_are_written_separately(run):
    result = run(genotyping.genotype_alleles)
    assert_same_rows(
        result.output.read_table("top_calls").collect(),
        [row for row in result if row[2] == 1],
    )
