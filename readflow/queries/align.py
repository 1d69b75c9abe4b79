"""Queries that run the full read alignment pipeline and write SAM."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from readflow.aligners import AlignerOptions
from readflow.operators.hits import hit_type, filter_in_bounds, get_usable_hits
from readflow.operators.ordering import with_row_numbers
from readflow.operators.reads import min_score_sql
from readflow.operators.records import unknown_reference_bases_sql
from readflow.options import BacktrackOptions, MemOptions, SwOptions
from readflow.plans import accuracy, align, search, submission, workflow
from readflow.queries.dataset import Dataset
from readflow.sources.fastq import RECORD_KEY
from readflow.sources.storage import Output

LINE = ["flag", "contig", "pos", "mapq", "cigar", "nm", "score"]
MATE = ["mate_contig", "mate_pos", "tlen"]


def _primary_records(
    data: Dataset, output: Output, options: AlignerOptions, layout: str
) -> DataFrame:
    records = align.align_fastq(
        data["fastq_records"], data["seq_runs"], data.index(), output, options, [layout]
    )
    return records.where("line_no = 0")


def align_single_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align single-end runs with the default aligner; return each read's primary alignment."""
    data = Dataset(spark, data_dir)
    records = _primary_records(
        data, data.output("align_single_end"), MemOptions(), "single"
    )
    return records.select(*RECORD_KEY, "read_name", *LINE)


def align_all_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align single-end reads; return one row per SAM record, including all secondary alignments."""
    data = Dataset(spark, data_dir)
    options = MemOptions(report_secondary=True)
    inputs = data["fastq_records"], data["seq_runs"], data.index()
    records = align.align_fastq(
        *inputs, data.output("align_all_hits"), options, ["single"]
    )
    return records.select(*RECORD_KEY, "line_no", "read_name", *LINE)


def place_repeat_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align reads from high-copy repeats, and report the occurrence count of each read's longest exact match."""
    data = Dataset(spark, data_dir)
    records = search.place_repeat_reads(data["fastq_records"], data.index())
    return records.select(*RECORD_KEY, "match_len", "n_copies", *LINE)


def align_paired_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each run's two files, estimate its insert size and align mates jointly; return one row per read."""
    data = Dataset(spark, data_dir)
    records = _primary_records(
        data, data.output("align_paired_end"), MemOptions(), "paired"
    )
    return records.select(*RECORD_KEY, "read_name", *LINE, *MATE)


def align_interleaved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align files that mix interleaved pairs with unpaired reads; return one row per read."""
    data = Dataset(spark, data_dir)
    records = _primary_records(
        data, data.output("align_interleaved"), MemOptions(), "interleaved"
    )
    return records.select(*RECORD_KEY, "read_name", "mate", *LINE, *MATE)


def align_backtrack_single(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align cleaned single-end reads end to end; return each read's best placement and alternative hit counts."""
    data = Dataset(spark, data_dir)
    records = _primary_records(
        data, data.output("align_backtrack_single"), BacktrackOptions(), "single"
    )
    return records.fillna(0, ["n_best", "n_other", "n_listed"]).selectExpr(
        *RECORD_KEY,
        f"{hit_type('n_best')} AS hit_type",
        *[
            "n_best",
            "n_other",
            "penalty",
            "mapq",
            "n_listed",
            "contig",
            "strand",
            "pos",
            "cigar",
        ],
    )


def align_backtrack_paired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align cleaned pairs end to end; return each pair's lowest-cost inward-facing combination of placements."""
    data = Dataset(spark, data_dir)
    output = data.output("align_backtrack_paired")
    _primary_records(data, output, BacktrackOptions(), "paired")
    return output.read_table("combinations")


def backtrack_paired_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return end-to-end alignments of cleaned pairs, including rescued mates and single-end mapping qualities."""
    data = Dataset(spark, data_dir)
    records = _primary_records(
        data, data.output("backtrack_paired_lines"), BacktrackOptions(), "paired"
    )
    alignment_columns = ["flag", "contig", "pos", "mapq", "cigar"]
    return records.selectExpr(
        *RECORD_KEY, *alignment_columns, *MATE, "own_mapq AS sm", "lesser_mapq AS am"
    )


def align_sw_single(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align capillary reads locally, splitting chimeric reads; return each read's primary alignment."""
    data = Dataset(spark, data_dir)
    options = SwOptions()
    output = data.output("align_sw_single")
    records = align.align_long_reads(
        data["long_reads"], data.index(), output, ["capillary"], options
    )
    return records.where("line_no = 0").selectExpr(
        "long_id", f"{min_score_sql(options)} AS min_score", *LINE
    )


def sw_alignment_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all mapped records of capillary reads, with the metrics used to compute mapping quality."""
    data = Dataset(spark, data_dir)
    output = data.output("sw_alignment_evidence")
    records = align.align_long_reads(
        data["long_reads"], data.index(), output, ["capillary"], SwOptions()
    )
    return records.where("contig IS NOT NULL").selectExpr(
        *[
            "long_id",
            "line_no AS piece_no",
            "contig",
            "strand",
            "pos",
            "cigar",
            "score",
            "sub_score",
            "n_anchors",
        ],
        *[
            f"coalesce({unknown_reference_bases_sql()}, 0) AS n_ambiguous",
            "support",
            "mapq",
        ],
    )


def align_sw_paired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align pairs with the local long-read aligner, rescuing unmapped reads near their mapped mates."""
    data = Dataset(spark, data_dir)
    records = _primary_records(
        data, data.output("align_sw_paired"), SwOptions(), "paired"
    )
    return records.select(*RECORD_KEY, "read_name", *LINE, *MATE)


def align_noisy_long_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align noisy long reads with the preset for their sequencing platform; return one row per read."""
    data = Dataset(spark, data_dir)
    output = data.output("align_noisy_long_reads")
    records = align.align_long_reads(
        data["long_reads"], data.index(), output, ["single_molecule", "pore"]
    )
    return records.where("line_no = 0").select("long_id", "kind", *LINE)


def align_assembly_contigs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align assembled contigs strictly to find breakpoints; return one row per segment on the primary assembly."""
    data = Dataset(spark, data_dir)
    output = data.output("align_assembly_contigs")
    records = align.align_long_reads(
        data["long_reads"], data.index(), output, ["assembly"]
    )
    return records.where("line_no = 0 OR NOT is_alt").selectExpr(
        "long_id", "line_no AS piece_no", *LINE
    )


def realign_from_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract reads from existing alignments and realign them; return one row per read, with its read group."""
    data = Dataset(spark, data_dir)
    records = align.realign(
        data["sam_lines"],
        data["seq_runs"],
        data.index(),
        data.output("realign_from_alignments"),
    )
    primary_records = records.where("line_no = 0")
    return primary_records.selectExpr(
        "run_id", "read_name", "old_mate AS mate", "read_group", *LINE, *MATE
    )


def aligner_accuracy_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three aligners on the searched reads, and report where each maps the control reads of known origin."""
    data = Dataset(spark, data_dir)
    index = data.index()
    reads = data["searched_reads"]
    origins = filter_in_bounds(
        get_usable_hits(data["candidate_hits"].where("is_origin"), reads), index.contigs
    )
    return accuracy.compare_aligners(
        reads, origins, data["seq_runs"], index, data.output("aligner_accuracy_check")
    )


def run_submitted_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each run's settings and align it accordingly; return one row per run with its status and counts."""
    data = Dataset(spark, data_dir)
    data.index()
    output = data.output("run_submitted_alignments")
    statuses = submission.run_submitted(
        data["fastq_records"], data["seq_runs"], data.index_location(), output
    )
    return statuses.drop("sam_folder", "fingerprint")


def map_mark_sort_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align pairs, mark duplicates, correct for ALT contigs and sort; return each read's final primary alignment."""
    data = Dataset(spark, data_dir)
    inputs = (
        data["fastq_records"],
        data["seq_runs"],
        data.index(),
        data["alt_placements"],
    )
    records = workflow.map_mark_sort(*inputs, data.output("map_mark_sort_workflow"))
    return with_row_numbers(
        records.where("is_primary"), ["run_id"], "sort_no", "primary_no"
    ).selectExpr(
        *RECORD_KEY,
        "read_name",
        "primary_no AS sort_no",
        "flag",
        "contig",
        "pos",
        "mapq",
        "cigar",
    )
