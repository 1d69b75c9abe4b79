"""Command-line interface. Run ``python -m readflow``, or ``spark-submit readflow/__main__.py`` on a cluster."""

from __future__ import annotations

import argparse
import ast
import inspect
import posixpath
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from readflow.aligners import DEFAULT_OPTIONS, AlignerOptions
from readflow.api import Alignment
from readflow.options import MemOptions
from readflow.plans.align import align_sequence_files, align_sequence_pairs
from readflow.plans.submission import run_submitted
from readflow.queries import (
    align,
    alignments,
    genotyping,
    hits,
    reads,
    reference,
    seeds,
)
from readflow.queries.dataset import INDEX_SETTING, OUTPUT_SETTING, Dataset
from readflow.session import start_session
from readflow.sources import fasta, sam, text
from readflow.sources.index import ReferenceIndex
from readflow.sources.storage import Output, is_file
from readflow.sources.tables import SCHEMAS

QUERIES: dict[str, Callable] = {
    name: function
    for module in (align, alignments, genotyping, hits, reads, reference, seeds)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    args.command(SparkSession.getActiveSession() or start_session(), args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="readflow", description="DNA read alignment on Spark"
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        subparser.add_argument(
            "--output", required=True, help="the folder to publish to"
        )
        return subparser

    index_parser = add_command("index", _index)
    index_parser.add_argument(
        "fasta", nargs="+", help="the reference's FASTA files, in order"
    )
    index_parser.add_argument(
        "--alt",
        help="the ALT contigs, as SAM alignments to the primary assembly or as names",
    )
    index_parser.add_argument(
        "--seed-lengths",
        type=int,
        nargs="+",
        default=[19],
        help="the k-mer tables to store",
    )

    align_parser = add_command("align", _align)
    align_parser.add_argument(
        "fastq", nargs="+", help="one FASTQ file, or the two files of a paired run"
    )
    align_parser.add_argument(
        "--interleaved",
        action="store_true",
        help="mates follow each other in the one file",
    )
    aligner_group = align_parser.add_mutually_exclusive_group()
    aligner_group.add_argument("--aligner", choices=DEFAULT_OPTIONS, default="mem")
    aligner_group.add_argument(
        "--preset",
        help="the default aligner set up for single_molecule, pore or assembly",
    )
    align_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="e.g. scoring.mismatch=5",
    )
    align_parser.add_argument("--read-group", help=r"e.g. '@RG\tID:lane1\tSM:sample'")
    align_parser.add_argument("--header-line", action="append", default=[])
    align_parser.add_argument("--fragment-size", metavar="MEAN[,STD[,HIGH[,LOW]]]")
    align_parser.add_argument(
        "--quality-offset", type=int, choices=(33, 64), default=33
    )
    align_parser.add_argument("--barcode-len", type=int, default=0)
    align_parser.add_argument("--trim-quality", type=int, default=0)
    align_parser.add_argument("--drop-unchaste", action="store_true")
    align_parser.add_argument("--splits", type=int, help="the most SAM files to write")
    align_parser.add_argument("--single-file", action="store_true")

    align_files_parser = add_command("align-files", _align_files)
    align_files_parser.add_argument(
        "files", nargs="+", help="files or folders, with file names that differ"
    )
    align_files_parser.add_argument(
        "--paired",
        action="store_true",
        help="the two files hold first and second mates",
    )
    align_files_parser.add_argument(
        "--preset",
        help="single_molecule, pore or assembly; without one, for short reads",
    )

    submit_parser = add_command("submit", _submit)
    submit_parser.add_argument(
        "tables", help="a folder with seq_runs.parquet and fastq_records.parquet"
    )
    for command_parser in (align_parser, align_files_parser, submit_parser):
        command_parser.add_argument(
            "--index", required=True, help="the output folder of the index command"
        )

    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help=", ".join(QUERIES)
    )
    query_parser.add_argument("tables", help="the folder of input tables")
    return parser


def _index(spark: SparkSession, given: argparse.Namespace) -> None:
    """Build the reference index that the other commands load."""
    alt = sam.read_alt_placements(spark, given.alt) if given.alt else None
    lines = fasta.read_fasta_lines(spark, given.fasta)
    index = ReferenceIndex.build(lines, alt, given.output, tuple(given.seed_lengths))
    n_ignored = index.ignored_records.count()
    print(
        f"{index.size.n_contigs} contigs, {index.size.n_bases} bases, {n_ignored} records ignored"
    )


def _align(spark: SparkSession, given: argparse.Namespace) -> None:
    """Align the FASTQ files of one run."""
    if len(given.fastq) > (1 if given.interleaved else 2):
        raise SystemExit("give one FASTQ file, or two for a paired run")
    options = (
        MemOptions.preset(given.preset)
        if given.preset
        else DEFAULT_OPTIONS[given.aligner]
    )
    for assignment in given.set:
        name, _, value = assignment.partition("=")
        options = _with_setting(options, name, ast.literal_eval(value))
    job = (
        Alignment(spark, given.index)
        .using(options)
        .read_group(given.read_group)
        .header(*given.header_line)
        .qualities(given.quality_offset)
        .cleaning(given.barcode_len, given.trim_quality, given.drop_unchaste)
        .splits(given.splits)
        .single_file(given.single_file)
    )
    if given.fragment_size:
        job = job.fragment_size(*map(float, given.fragment_size.split(",")))
    with_files = (
        job.paired
        if len(given.fastq) == 2
        else job.interleaved if given.interleaved else job.single
    )
    status = with_files(*given.fastq).run(given.output)
    print(f"{status.n_mapped} of {status.n_written} reads mapped: {status.sam_folder}")


def _with_setting(options: AlignerOptions, name: str, value: object) -> AlignerOptions:
    attr, _, subpath = name.partition(".")
    return replace(
        options,
        **{
            attr: (
                _with_setting(getattr(options, attr), subpath, value)
                if subpath
                else value
            )
        },
    )


def _align_files(spark: SparkSession, given: argparse.Namespace) -> None:
    """Align reads, pairs or contigs from FASTA or FASTQ files, whose lines may be wrapped."""
    if given.paired and [is_file(spark, path) for path in given.files] != [True, True]:
        raise SystemExit("--paired takes exactly two files")
    index = ReferenceIndex.load(spark, given.index)
    output = Output(spark, given.output)
    options = MemOptions.preset(given.preset) if given.preset else MemOptions()
    lines = text.read_lines(spark, given.files)
    if (
        duplicate := lines.groupBy("file_name")
        .agg(F.count_distinct("file_path").alias("n"))
        .where("n > 1")
        .first()
    ):
        raise SystemExit(f"several files are named {duplicate.file_name}")
    if given.paired:
        file_rows = [
            (posixpath.basename(path), 1, file_no)
            for file_no, path in enumerate(given.files, start=1)
        ]
        files = spark.createDataFrame(
            file_rows, "file_name string, run_id bigint, file_no int"
        )
        runs = spark.createDataFrame([{"run_id": 1}], SCHEMAS["seq_runs"])
        align_sequence_pairs(lines, files, runs, index, output, options)
    else:
        align_sequence_files(lines, index, output, options)
    print(output.current("sam"))


def _submit(spark: SparkSession, given: argparse.Namespace) -> None:
    """Align all submitted runs that are not done yet, each by its own settings."""
    dataset = Dataset(spark, given.tables)
    statuses = run_submitted(
        dataset["fastq_records"],
        dataset["seq_runs"],
        given.index,
        Output(spark, given.output),
    )
    statuses.groupBy("status").count().orderBy("status").show()


def _query(spark: SparkSession, given: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of tables and store its result."""
    spark.conf.set(OUTPUT_SETTING, given.output)
    spark.conf.set(INDEX_SETTING, spark.conf.get(INDEX_SETTING, given.output))
    output = Output(spark, f"{given.output}/{given.name}")
    output.write_table("result", QUERIES[given.name](spark, given.tables)).show()
    print(output.current("result"))
