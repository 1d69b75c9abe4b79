"""FASTQ parsing, validation and serialization."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from readflow.functions.arithmetic import to_column_map
from readflow.sources.storage import hadoop_path
from readflow.sources.text import read_lines, strip_carriage_return

RECORD_KEY = ["run_id", "file_no", "record_no"]
RECORD_LINES = ["id_line", "seq", "aux", "qual"]

# A DataFrame of records, or a mapping from run_id to one or two FASTQ paths.
FastqInput = DataFrame | Mapping[int, Sequence[str]]

_REJECT_REASON_SQL = r"""
    CASE WHEN id_line IS NULL OR seq IS NULL OR aux IS NULL OR qual IS NULL THEN 'missing_line'
         WHEN id_line NOT RLIKE '^@[^ \t]' THEN 'bad_header'
         WHEN NOT startswith(aux, '+') THEN 'bad_separator'
         WHEN seq = '' THEN 'empty_sequence'
         WHEN length(seq) != length(qual) THEN 'length_mismatch'
         WHEN qual RLIKE '[^!-~]' THEN 'bad_quality'
    END"""


def assemble_records(lines: DataFrame, file_keys: Sequence[str]) -> DataFrame:
    """Group numbered lines into four-line records without validating them. Missing lines are null."""
    line_offset = F.col("line_no") % 4
    text = strip_carriage_return("line_text")
    return lines.groupBy(*file_keys, F.expr("line_no div 4 AS record_no")).agg(
        *(
            F.max(F.when(line_offset == i, text)).alias(name)
            for i, name in enumerate(RECORD_LINES)
        )
    )


def read_fastq(
    spark: SparkSession, paths_by_run: Mapping[int, Sequence[str]]
) -> DataFrame:
    """Read each run's plain or compressed FASTQ files into records keyed by run_id, file_no and record_no."""
    manifest = []
    for run_id, paths in paths_by_run.items():
        for file_no, path in enumerate(paths, start=1):
            file_system, fs_path = hadoop_path(spark, path)
            if not file_system.isFile(fs_path):
                raise FileNotFoundError(f"no FASTQ file at {path}")
            manifest.append(
                (run_id, file_no, file_system.makeQualified(fs_path).toUri().toString())
            )
    normalized_path = F.regexp_replace("file_path", "^([a-z0-9]+):/+", "$1:/")
    manifest_df = spark.createDataFrame(
        manifest, "run_id bigint, file_no int, file_path string"
    )
    lines = read_lines(
        spark, sorted({path for paths in paths_by_run.values() for path in paths})
    )
    records = assemble_records(lines, ["file_path"]).withColumn(
        "file_path", normalized_path
    )
    return records.join(
        manifest_df.withColumn("file_path", normalized_path), "file_path"
    ).select(*RECORD_KEY, *RECORD_LINES)


def as_records(spark: SparkSession, source: FastqInput) -> DataFrame:
    """Return ``source`` if it is already a DataFrame; otherwise read its FASTQ files."""
    return source if isinstance(source, DataFrame) else read_fastq(spark, source)


def read_name(header: Column | str, prefix_chars: str = "@>") -> Column:
    """Extract the read name from a header line, stripping a trailing ``/<digit>`` so that mates share a name."""
    return F.regexp_replace(
        F.regexp_extract(header, f"^[{prefix_chars}]([^ \t]*)", 1),
        r"(?s)(?<=.)/[0-9]\z",
        "",
    )


def validate_records(records: DataFrame) -> DataFrame:
    """Add ``reason`` (the first validation error, or null) and the header's ``read_name`` and ``comment``."""
    return records.withColumns(
        to_column_map(
            reason=_REJECT_REASON_SQL,
            read_name=read_name("id_line", "@"),
            comment=F.nullif(
                F.regexp_extract("id_line", "(?s)^[^ \t]*+[ \t](.*)", 1), F.lit("")
            ),
        )
    )


def distinct_records(records: DataFrame) -> DataFrame:
    """Validate and deduplicate records. Validation runs first so that only the columns a job uses are shuffled."""
    return validate_records(records).dropDuplicates(RECORD_KEY)


def valid_reads(records: DataFrame) -> DataFrame:
    """Return the records that pass validation, deduplicated by record key."""
    reads = (
        validate_records(records)
        .where("reason IS NULL")
        .drop("reason", "id_line", "aux")
    )
    return reads.dropDuplicates(RECORD_KEY)


def record_text(header_sql: str) -> Column:
    """Format ``seq`` and ``qual`` as a FASTQ record with header ``header_sql``, or as FASTA if ``qual`` is null."""
    fasta_sql = f"concat('>', {header_sql}, '\\n', seq)"
    fastq_sql = f"concat('@', {header_sql}, '\\n', seq, '\\n+\\n', qual)"
    return F.expr(f"if(qual IS NULL, {fasta_sql}, {fastq_sql})")
