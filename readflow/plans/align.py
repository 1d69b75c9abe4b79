"""Alignment jobs: load reads, quarantine invalid records, align the rest, and write SAM files."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readflow import aligners
from readflow.aligners import AlignmentResult, AlignerOptions, backtrack
from readflow.functions.arithmetic import to_column_map, to_aliased_columns
from readflow.functions.bases import to_phred33, normalize
from readflow.operators import mates
from readflow.operators.alignments import recover_reads
from readflow.operators.reads import distinct_long_reads, with_read_ids
from readflow.options import BacktrackOptions, MemOptions, SwOptions
from readflow.session import run_concurrently
from readflow.sources import fastq, sam, sequences
from readflow.sources.index import ReferenceIndex
from readflow.sources.storage import Output, materialize

_LONG_READS_PER_FILE = 1 << 15


def take_in(
    records: DataFrame, runs: DataFrame, layouts: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the alignment-ready reads and the rejected records for runs with the given layouts."""
    if not layouts or not set(layouts) <= set(mates.LAYOUTS):
        raise ValueError(f"layouts must be among {mates.LAYOUTS}, not {list(layouts)}")
    reads, rejected = _materialize_reads(
        mates.build_templates(records, runs, layouts), runs
    )
    return reads.drop("id_line", "aux"), rejected.select(
        *fastq.RECORD_KEY, "reason", *fastq.RECORD_LINES
    )


def _materialize_reads(
    templates: DataFrame, runs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Explode templates into numbered reads, materialize them, and return the valid and rejected reads.

    Valid reads are normalized using their run's settings. Rejected reads have a non-null ``reason``.
    """
    run_settings = sam.with_read_groups(runs).selectExpr(
        "run_id", "quality_offset", "read_group_id AS read_group"
    )
    is_valid = F.col("reason").isNull()
    reads = mates.explode_templates(templates.join(run_settings, "run_id"))
    normalized_columns = {
        "seq": F.when(is_valid, normalize("seq")).otherwise(F.col("seq")),
        "qual": F.when(is_valid, to_phred33("qual", "quality_offset")).otherwise(
            F.col("qual")
        ),
        "read_len": F.length("seq"),
    }
    materialized = materialize(reads.withColumns(normalized_columns), "reads")
    return materialized.where(is_valid).drop(
        "reason", "quality_offset"
    ), materialized.where(~is_valid)


def publish(
    result: AlignmentResult,
    header: sam.Header,
    output: Output,
    order_by: Sequence[str] = ("file_no", "mate", "line_no"),
    layout: sam.FileLayout = sam.FileLayout(),
    **tables: DataFrame,
) -> DataFrame:
    """Write the records as SAM and the reports and extra ``tables`` as named tables, then return the records."""
    records = materialize(result.records, "records")
    lines = records.withColumn("line_text", sam.line_text())
    run_concurrently(
        output.spark,
        partial(sam.write_sam, lines, header, output, order_by, layout),
        *(
            partial(output.write_table, name, table)
            for name, table in (result.reports | tables).items()
        ),
    )
    return records


def align_fastq(
    source: fastq.FastqInput,
    runs: DataFrame,
    index: ReferenceIndex,
    output: Output,
    options: AlignerOptions = MemOptions(),
    layouts: Sequence[str] = mates.LAYOUTS,
    header_lines: Sequence[str] = (),
    file_layout: sam.FileLayout = sam.FileLayout(),
) -> DataFrame:
    """Align the runs with the given layouts and return the SAM records with their FASTQ record keys.

    Writes ``sam`` (one directory per run, in record order), ``quarantine`` (invalid records, orphan mates and mates
    with mismatched names) and the aligner's reports.
    """
    header = sam.Header(
        index=index,
        extra_lines=header_lines,
        run_lines=sam.read_group_lines(runs),
        program="align",
    )
    reads, rejected = take_in(fastq.as_records(output.spark, source), runs, layouts)
    result = aligners.align(
        reads, index, runs, options, paired=set(layouts) != {"single"}
    )
    return publish(result, header, output, layout=file_layout, quarantine=rejected)


def report_placements(
    placements: DataFrame,
    source: fastq.FastqInput,
    runs: DataFrame,
    index: ReferenceIndex,
    output: Output,
    options: BacktrackOptions = BacktrackOptions(),
    layouts: Sequence[str] = mates.LAYOUTS,
) -> DataFrame:
    """Like ``align_fastq`` with the short-read aligner, but reuse the placements saved by an earlier search."""
    header = sam.Header(
        index=index, run_lines=sam.read_group_lines(runs), program="align"
    )
    reads, rejected = take_in(fastq.as_records(output.spark, source), runs, layouts)
    result = backtrack.align(
        reads, index, runs, options, set(layouts) != {"single"}, placements
    )
    return publish(result, header, output, quarantine=rejected)


def align_long_reads(
    long_reads: DataFrame,
    index: ReferenceIndex,
    output: Output,
    kinds: Sequence[str],
    options: MemOptions | SwOptions | None = None,
) -> DataFrame:
    """Align long reads of the given kinds, using each kind's preset unless ``options`` is provided.

    Writes ``sam`` with one directory per kind, and returns the records with their long_id and kind.
    """
    options_by_kind = {kind: options or MemOptions.preset(kind) for kind in kinds}
    reads = distinct_long_reads(long_reads, *kinds).select(
        *["long_id", "kind", "read_name", "qual"],
        *to_aliased_columns(
            **dict.fromkeys(["read_id", "template_no", "position"], "long_id"),
            **dict.fromkeys(["comment", "read_group"], "string(NULL)"),
            run_id="0L",
            mate="0",
            seq=normalize("seq"),
            read_len="length(seq)",
        ),
    )
    reads = materialize(reads, "long-reads")

    def align_kind(kind: str) -> DataFrame:
        return aligners.align(
            reads.where(F.col("kind") == kind),
            index,
            None,
            options_by_kind[kind],
            paired=False,
        ).records

    records = reduce(
        DataFrame.unionByName,
        run_concurrently(output.spark, *(partial(align_kind, kind) for kind in kinds)),
    )
    layout = sam.FileLayout(["kind"], _LONG_READS_PER_FILE)
    return publish(
        AlignmentResult(records),
        sam.Header(index=index, program="align-long"),
        output,
        ["line_no"],
        layout,
    )


def align_sequence_files(
    lines: DataFrame,
    index: ReferenceIndex,
    output: Output,
    options: MemOptions | SwOptions = MemOptions(),
) -> DataFrame:
    """Align records from FASTA, multi-line FASTQ or mixed files as single-end reads.

    ``lines`` has the schema (file_name, line_no, line_text). Writes ``sam`` (one directory per file) and ``quarantine``
    (invalid records with their lines). Returns the SAM records with their file_name, and their header's line number
    as ``position``.
    """
    records = materialize(sequences.parse_sequences(lines), "sequences")
    reads = records.where("reason IS NULL").selectExpr(
        "file_name", "line_no AS position", "read_name", "seq", "qual"
    )
    single_end_columns = to_column_map(
        run_id="0L",
        template_no="read_id",
        mate="0",
        comment="string(NULL)",
        read_group="string(NULL)",
    )
    result = aligners.align(
        with_read_ids(reads).withColumns(single_end_columns),
        index,
        None,
        options,
        paired=False,
    )
    rejected = records.where("reason IS NOT NULL").select(
        "file_name", "line_no", "reason", "lines"
    )
    header = sam.Header(index=index, program="align-files")
    layout = sam.FileLayout(["file_name"])
    return publish(result, header, output, ["line_no"], layout, quarantine=rejected)


def align_sequence_pairs(
    lines: DataFrame,
    files: DataFrame,
    runs: DataFrame,
    index: ReferenceIndex,
    output: Output,
    options: MemOptions | SwOptions = MemOptions(),
) -> DataFrame:
    """Like ``align_sequence_files``, but align the n-th records of a run's two files as mates.

    ``files`` maps each file_name to its run_id and file_no (1 or 2). Writes ``sam`` (one directory per run), the insert
    size models and ``quarantine`` (invalid records, orphan mates and mates with mismatched names). Returns the SAM
    records with their file_name, and their record number within the file as ``position``.
    """
    records = materialize(
        sequences.parse_sequences(lines).join(files, "file_name"), "sequences"
    )
    reads, rejected = _materialize_reads(mates.build_sequence_templates(records), runs)
    result = aligners.align(
        reads.drop("header_no", "lines"), index, runs, options, paired=True
    )
    header = sam.Header(
        index=index, run_lines=sam.read_group_lines(runs), program="align-files"
    )
    rejected = rejected.selectExpr(
        "file_name",
        "header_no AS line_no",
        "reason",
        "read_name",
        "seq",
        "qual",
        "lines",
    )
    return publish(result, header, output, ["mate", "line_no"], quarantine=rejected)


def realign(
    source: sam.SamInput,
    runs: DataFrame,
    index: ReferenceIndex,
    output: Output,
    options: MemOptions = MemOptions(),
) -> DataFrame:
    """Recover reads from existing alignments and realign them, preserving read groups and @RG header lines.

    Writes ``sam`` (with mates adjacent), ``quarantine`` and the insert size models, and returns the records.
    """
    lines = sam.as_lines(output.spark, source)
    read_struct = "struct(if(has_mate, mate, 0) AS mate, mate AS old_mate, read_group, seq, qual, length(seq) AS read_len)"
    templates = (
        recover_reads(sam.parse_alignments(lines, "is_primary"))
        .groupBy("run_id", "read_name", "position")
        .agg(
            *to_aliased_columns(
                reads=f"collect_list({read_struct})", comment="string(NULL)"
            )
        )
    )
    result = aligners.align(
        materialize(mates.explode_templates(templates), "reads"),
        index,
        runs,
        options,
        paired=True,
    )
    read_groups = sam.header_lines(lines).where("startswith(line_text, '@RG')")
    header = sam.Header(index=index, run_lines=read_groups, program="realign")
    return publish(
        result,
        header,
        output,
        ["mate", "line_no"],
        quarantine=sam.malformed_lines(lines),
    )
