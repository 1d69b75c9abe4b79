"""Tests for the CLI, the interactive API, job resumption and user-configurable options."""

from dataclasses import replace

import pytest

from readflow import cli
from readflow.api import Alignment
from readflow.options import MemOptions
from readflow.plans import align, reads
from readflow.queries import hits
from readflow.queries.dataset import INDEX_SETTING, OUTPUT_SETTING, Dataset
from readflow.sources.index import ReferenceIndex
from readflow.sources.storage import Output
from readflow.sources.tables import SCHEMAS
from tests.bruteforce.basics import group_by, revcomp
from tests.support import (
    Result,
    assert_same_rows,
    configured,
    write_text,
    read_output_alignments,
    read_output_files,
)


@pytest.fixture(scope="module")
def index_folder(spark, world):
    dataset = Dataset(spark, world.tables.folder)
    dataset.index()
    return dataset.index_location()


def write_fastq_file(path, sequences):
    return write_text(
        path,
        [
            line
            for n, seq in enumerate(sequences)
            for line in (f"@r{n} BC:Z:x", seq, "+", "I" * len(seq))
        ],
    )


def test_cli_indexes_and_aligns_files(spark, world, tmp_path, capsys):
    genome = world.contigs["chr1"][4000:7000]
    index_dir = str(tmp_path / "index")
    output_dir = str(tmp_path / "out")
    cli.main(
        [
            "index",
            write_text(tmp_path / "genome.fa", [">g a\tgenome", genome]),
            "--output",
            index_dir,
        ]
    )
    starts = range(0, 2400, 600)
    fastq1 = write_fastq_file(
        tmp_path / "1.fq", [genome[pos : pos + 70] for pos in starts]
    )
    # Mutate every 17th base so that the second mate can only be aligned by mate rescue.
    mutated = "".join(
        revcomp(base) if pos % 17 == 0 else base for pos, base in enumerate(genome)
    )
    fastq2 = write_fastq_file(
        tmp_path / "2.fq", [revcomp(mutated[pos + 230 : pos + 300]) for pos in starts]
    )
    setting_args = [
        "--set",
        "carry_comment=True",
        "--set",
        "tag_contig_comment=True",
        "--set",
        "scoring.mismatch=3",
    ]
    layout_args = [
        "--fragment-size",
        "300,10",
        "--splits",
        "2",
        "--read-group",
        r"@RG\tID:x",
        "--header-line",
        "@CO\tnote",
    ]
    cli.main(
        [
            "align",
            fastq1,
            fastq2,
            "--index",
            index_dir,
            "--output",
            output_dir,
            *setting_args,
            *layout_args,
        ]
    )

    assert "8 of 8 reads mapped" in capsys.readouterr().out
    output = Output(spark, f"{output_dir}/mem")
    assert [file[:3] for file in read_output_files(output, "sam")["1"]] == [
        ["@SQ\tSN:g\tLN:3000", "@CO\tnote", "@RG\tID:x"]
    ] * 2
    lines = read_output_alignments(output)["1"]
    assert [(line.flag, line.start) for line in lines] == [
        row for pos in starts for row in ((99, pos), (147, pos + 230))
    ]
    assert {(line.tags["RG"], line.tags["XR"], line.tags["BC"]) for line in lines} == {
        ("x", "a genome", "x")
    }
    assert lines[1].score == 70 - 4 * lines[1].nm


def test_cli_aligns_contigs_from_fasta(spark, world, index_folder, tmp_path):
    chr1 = world.contigs["chr1"]
    contigs_path = write_text(
        tmp_path / "contigs.fa",
        [">joined one", chr1[4000:4400], revcomp(chr1[12_000:12_200])],
    )
    cli.main(
        [
            "align-files",
            contigs_path,
            "--preset",
            "assembly",
            "--index",
            index_folder,
            "--output",
            f"{tmp_path}/out",
        ]
    )
    primary, supplementary = read_output_alignments(
        Output(spark, str(tmp_path / "out"))
    )["contigs.fa"]
    assert (
        primary.read_name,
        primary.flag,
        primary.start,
        supplementary.flag,
        supplementary.start,
    ) == ("joined", 0, 4000, 2064, 12_000)
    assert primary.tags["SA"].startswith("chr1,12001,-,") and supplementary.tags[
        "SA"
    ].startswith("chr1,4001,+,")


def test_cli_aligns_mates_from_fasta_and_multiline_fastq(
    spark, world, index_folder, tmp_path
):
    genome = world.contigs["chr1"]
    fasta_lines = []
    fastq_lines = []
    starts = {n: 4000 + 70 * n for n in range(16)}
    for n, pos in starts.items():
        mate1 = genome[pos : pos + 70]
        mate2 = revcomp(genome[pos + 230 + n : pos + 300 + n])
        # Inject invalid records: pair 2 has an empty first mate, and pair 5 has mismatched read names.
        fasta_lines += [f">r{n}/1", *([] if n == 2 else [mate1[:50], mate1[50:]])]
        fastq_lines += [
            f"@{'x' if n == 5 else 'r'}{n}/2",
            mate2[:30],
            mate2[30:],
            "+",
            "@" * 30,
            ">" * 40,
        ]
    files = write_text(tmp_path / "1.fa", [*fasta_lines, ">extra", "ACGT"]), write_text(
        tmp_path / "2.fq", fastq_lines
    )
    cli.main(
        [
            "align-files",
            *files,
            "--paired",
            "--index",
            index_folder,
            "--output",
            f"{tmp_path}/out",
        ]
    )

    output = Output(spark, f"{tmp_path}/out")
    valid_starts = {n: pos for n, pos in starts.items() if n not in (2, 5)}
    lines = [
        (line.read_name, line.flag, line.start)
        for line in read_output_alignments(output)["1"]
    ]
    assert lines == [
        (f"r{n}", *line)
        for n, pos in valid_starts.items()
        for line in ((99, pos), (147, pos + 230 + n))
    ]
    assert_same_rows(
        output.read_table("quarantine")
        .select("file_name", "read_name", "reason")
        .collect(),
        [
            ("1.fa", "r2", "empty_sequence"),
            ("2.fq", "r2", "lone_mate"),
            ("1.fa", "r5", "name_mismatch"),
            ("2.fq", "x5", "name_mismatch"),
            ("1.fa", "extra", "lone_mate"),
        ],
    )
    with pytest.raises(SystemExit, match="two files"):
        cli.main(
            [
                "align-files",
                files[0],
                "--paired",
                "--index",
                index_folder,
                "--output",
                f"{tmp_path}/out",
            ]
        )


def test_cli_runs_query(spark, tables, tmp_path):
    with configured(spark, {OUTPUT_SETTING: "unused", INDEX_SETTING: "unused"}):
        cli.main(
            ["query", "input_size_report", tables.folder, "--output", str(tmp_path)]
        )
    result_df = Output(spark, f"{tmp_path}/input_size_report").read_table("result")
    assert result_df.count() == len({line.file_name for line in tables.upload_lines})


def test_reuses_results_only_for_identical_submissions(spark, world, tmp_path):
    def build_index(start):
        reference_df = spark.createDataFrame(
            [(1, 0, ">g"), (1, 1, chr1[start:900])], SCHEMAS["reference_lines"]
        )
        ReferenceIndex.build(
            reference_df, None, str(tmp_path / "index"), backtrack=None
        )

    def submit(*sequences, options=MemOptions()):
        job = Alignment(spark, str(tmp_path / "index")).single(
            write_fastq_file(tmp_path / "reads.fq", sequences)
        )
        return job.using(options).run(str(tmp_path / "out"))

    chr1 = world.contigs["chr1"]
    strict_options = MemOptions(min_score=70)
    build_index(0)
    first_result = submit(chr1[:60], "ACGT" * 20)
    assert first_result.n_mapped == 1 and submit(chr1[:60], "ACGT" * 20) == first_result
    assert submit(chr1[:60], chr1[100:180]).n_mapped == 2
    assert submit(chr1[:60], chr1[100:180], options=strict_options).n_mapped == 1
    build_index(500)
    assert submit(chr1[:60], chr1[100:180], options=strict_options).n_mapped == 0


def test_default_aligner_reporting_options(spark, world, index_folder, tmp_path):
    chr1 = world.contigs["chr1"]
    repeat_read = chr1[6100:6180]
    chimeric_read = chr1[100:160] + chr1[5000:5040]
    alt_read = world.contigs["chr1_alt"][20:100]
    options = MemOptions(
        report_secondary=True,
        soft_clip_supplementary=True,
        supplementary_as_secondary=True,
    )
    job = Alignment(spark, index_folder).single(
        write_fastq_file(tmp_path / "reads.fq", [repeat_read, chimeric_read, alt_read])
    )
    job.using(replace(options, ignore_alt=True).scaled(2)).single_file().run(
        str(tmp_path)
    )
    lines = group_by(
        read_output_alignments(Output(spark, f"{tmp_path}/mem"))["1"],
        lambda line: line.read_name,
    )
    assert [(line.flag, line.mapq, line.score) for line in lines["r0"]] == [
        (0, 0, 160),
        (256, 0, 160),
    ]
    assert [(line.flag, len(line.seq), "SA" in line.tags) for line in lines["r1"]] == [
        (0, 100, True),
        (256, 100, True),
    ]
    assert (lines["r2"][0].contig, lines["r2"][0].cigar) == ("chr1_alt", "80M")


def test_secondary_alignments_can_be_excluded(spark, run, tables):
    actual_df = hits.single_end_mapq(spark, tables.folder, with_secondary=False).select(
        "hit_id", "role", "mapq"
    )
    expected = [
        (row.hit_id, row.role, row.mapq)
        for row in run(hits.single_end_mapq).rows
        if row.role != "secondary"
    ]
    assert_same_rows(Result.of(actual_df), expected)
