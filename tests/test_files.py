"""Tests for jobs that read text files: FASTQ, FASTA with quality scores, SAM and the reference."""

import gzip
import random

import pytest
from readflow.plans import reads
from readflow.sources import fasta, fastq, sam, text
from readflow.sources.index import ReferenceIndex
from readflow.sources.storage import BatchTable
from tests.bruteforce import reads as slow_reads
from tests.bruteforce.basics import group_by
from tests.support import (
    Result,
    assert_same_rows,
    configured,
    write_text,
    read_output_lines,
)

SMALL_PARTITIONS_CONF = {
    "spark.sql.files.maxPartitionBytes": "400",
    "spark.sql.files.openCostInBytes": "10",
}


@pytest.fixture
def uploads(world, tmp_path):
    """Write the test dataset's uploads to files. Names are prefixed because Spark skips files starting with _."""
    upload_dir = tmp_path / "uploads"
    upload_dir.mkdir()
    for name, lines in group_by(
        world.tables.upload_lines, lambda line: line.file_name
    ).items():
        write_text(
            upload_dir / f"up{name}",
            [line.line_text for line in sorted(lines, key=lambda line: line.line_no)],
        )
    return upload_dir


def test_line_numbers_are_independent_of_partitioning(spark, tmp_path):
    lines = [
        f"{line_no} é" + "x" * (line_no * 7 % 31) + "\r" * (line_no % 3)
        for line_no in range(90)
    ] + [""]
    path = write_text(tmp_path / "a b%+.txt", lines)
    with configured(spark, SMALL_PARTITIONS_CONF):
        assert spark.read.text(path).rdd.getNumPartitions() > 4
        actual = (
            text.read_lines(spark, path)
            .select("file_name", "line_no", "line_text")
            .collect()
        )
    assert_same_rows(
        actual, [("a b%+.txt", line_no, line) for line_no, line in enumerate(lines)]
    )


def test_fastq_ingest_is_idempotent(spark, world, uploads, output):
    paths = sorted(map(str, uploads.glob("*.fastq")))
    reads.ingest_fastq(text.read_lines(spark, paths), output)
    ingested_df = reads.ingest_fastq(text.read_lines(spark, paths[-1]), output)
    assert_same_rows(
        Result.of(ingested_df),
        [(f"up{name}", *rest) for name, *rest in slow_reads.fastq_ingest(world.tables)],
    )
    quarantined = BatchTable(output.child("quarantine"), ["file_name"]).read().collect()
    assert sorted(row.reason for row in quarantined) == [
        "bad_header",
        "length_mismatch",
        "missing_line",
        "missing_line",
    ]


def test_converts_fasta_and_qualities_to_fastq(spark, world, uploads, output):
    records_df = reads.convert_fasta(text.read_lines(spark, str(uploads)), output).drop(
        "record_no"
    )
    expected = [
        (f"up{name}", *rest)
        for name, *rest in slow_reads.fasta_qual_to_fastq(world.tables)
    ]
    assert_same_rows(Result.of(records_df), expected)
    assert read_output_lines(output, "fastq") == {
        "upplate.fasta": ["@a one", "ACgtN", "+", "!~((-", "@e", "", "+", ""]
    }
    assert {row.status for row in output.read_table("quarantine").collect()} == {
        "no_quality",
        "bad_value",
        "length_mismatch",
    }


def test_reads_numbered_records_from_plain_and_gzipped_fastq(spark, tmp_path):
    plain_path = write_text(tmp_path / "first é.fq", ["@a", "AC", "+", "@I", "@b"])
    gzip_path = tmp_path / "second.fq.gz"
    gzip_path.write_bytes(gzip.compress(b"@a\r\nGT\r\n+\r\nII"))
    records = fastq.read_fastq(
        spark, {5: [plain_path, str(gzip_path)], 6: [str(gzip_path)]}
    ).collect()
    gzip_record = "@a", "GT", "+", "II"
    plain_rows = [(5, 1, 0, "@a", "AC", "+", "@I"), (5, 1, 1, "@b", None, None, None)]
    assert_same_rows(
        records, [*plain_rows, (5, 2, 0, *gzip_record), (6, 1, 0, *gzip_record)]
    )
    with pytest.raises(FileNotFoundError):
        fastq.read_fastq(spark, {5: [str(tmp_path / "absent.fq")]})


def test_index_builds_from_files_and_loads_latest_complete_version(spark, tmp_path):
    index_dir = str(tmp_path / "index")
    first_path = write_text(
        tmp_path / "z.fa", [">a first", "ACGT", "NNac", ">", "TT", ">b", "GG"]
    )
    second_path = write_text(tmp_path / "y.fa", [">a again", "CC", ">c", "T"])
    alt_df = sam.read_alt_placements(
        spark,
        write_text(tmp_path / "alt", ["@SQ\tSN:a", "b\t16\ta\t3\t60\t2M", "", "c\r"]),
    )
    assert_same_rows(
        alt_df.collect(), [(1, "b", 16, "a", 3, "2M"), (3, "c", 4, None, None, None)]
    )
    with pytest.raises(FileNotFoundError):
        ReferenceIndex.load(spark, index_dir)

    ReferenceIndex.build(
        fasta.read_fasta_lines(spark, [second_path]), None, index_dir, seed_lengths=()
    )
    ReferenceIndex.build(
        fasta.read_fasta_lines(spark, [first_path, second_path]),
        alt_df,
        index_dir,
        seed_lengths=(4,),
    )
    (tmp_path / "index" / "index" / "v000003" / "contigs").mkdir(parents=True)
    index = ReferenceIndex.load(spark, index_dir)
    expected_contigs = [
        (0, "a", "first", 8, 0, False),
        (1, "b", None, 2, 8, True),
        (2, "c", None, 1, 10, True),
    ]
    assert_same_rows(index.contigs.collect(), expected_contigs)
    assert_same_rows(
        index.ignored_records.collect(),
        [(1, 3, "", "empty_name"), (2, 0, "a", "repeated_name")],
    )
    assert_same_rows(index.kmers(4, 500).counts.collect(), [(int("0123", 4), 2)])


def test_writes_single_sorted_file_when_concatenation_is_unsupported(
    spark, output, monkeypatch
):
    monkeypatch.setattr(text, "can_concatenate", lambda output: False)
    positions_df = spark.range(-999, 3000).selectExpr(
        "1L AS run_id", "floor(id / 3) AS position", "id"
    )
    lines_df = positions_df.selectExpr("*", "string(id) AS line_text")
    layout = sam.FileLayout(
        limits=spark.range(1, 2).selectExpr("id AS run_id", "1 AS n_files")
    )
    sam.write_sam(
        lines_df.repartition(5),
        sam.Header(extra_lines=["@CO\tfirst"]),
        output,
        ["id"],
        layout,
    )
    assert read_output_lines(output, "sam") == {
        "1": ["@CO\tfirst", *map(str, range(-999, 3000))]
    }
