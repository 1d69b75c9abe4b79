"""SAM text: parsing lines into typed alignments, building headers and writing files."""

from __future__ import annotations

import re
import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from readflow import __version__
from readflow.functions import cigar, flags, tags
from readflow.functions.arithmetic import to_column_map, to_aliased_columns
from readflow.session import repartition_for_compute
from readflow.sources import text
from readflow.sources.index import ReferenceIndex
from readflow.sources.storage import Output

FIELDS = [
    "read_name",
    "flag",
    "contig",
    "pos",
    "mapq",
    "cigar",
    "mate_contig",
    "mate_pos",
    "tlen",
    "seq",
    "qual",
]
READ_KEY = ["run_id", "read_name", "mate"]

# A DataFrame of lines, or a mapping from run_id to SAM file or folder paths.
SamInput = DataFrame | Mapping[int, Sequence[str]]

_NUMERIC_FIELD_TYPES = {
    "flag": "int",
    "pos": "bigint",
    "mapq": "int",
    "mate_pos": "bigint",
    "tlen": "bigint",
}
_TEXT_FIELD_PATTERN = "[^\t]++"
_ALIGNMENT_PATTERN = "\t".join(
    [
        _TEXT_FIELD_PATTERN,
        cigar.NUMBER,
        _TEXT_FIELD_PATTERN,
        cigar.NUMBER,
        cigar.NUMBER,
        rf"(?:\*|{cigar.CIGAR})",
    ]
    + [
        _TEXT_FIELD_PATTERN,
        cigar.NUMBER,
        f"-?{cigar.NUMBER}",
        _TEXT_FIELD_PATTERN,
        "[^\t]",
    ]
)
_CONTIGS_PER_CHUNK = 1024
_FORMAT_LINE, _CONTIG_LINES, _EXTRA_LINES, _RUN_LINES, PROGRAM_LINE, _BODY = range(6)


def read_sam(
    spark: SparkSession, paths_by_run: Mapping[int, Sequence[str]]
) -> DataFrame:
    """Read each run's SAM files as (line_id, run_id, shard_no, line_text), numbering shards in path order."""
    run_dfs = (
        text.read_lines(spark, paths).withColumn("run_id", F.expr(f"{run_id}L"))
        for run_id, paths in paths_by_run.items()
    )
    lines = reduce(DataFrame.unionByName, run_dfs)
    preceding_window = Window.orderBy("run_id", "file_path").rowsBetween(
        Window.unboundedPreceding, -1
    )
    shards = lines.groupBy("run_id", "file_path").count()
    shards = shards.withColumns(
        {
            "first_id": F.coalesce(F.sum("count").over(preceding_window), F.lit(0)),
            "shard_no": F.row_number()
            .over(Window.partitionBy("run_id").orderBy("file_path"))
            .cast("bigint")
            - 1,
        }
    )
    return lines.join(shards, ["run_id", "file_path"]).selectExpr(
        "first_id + line_no AS line_id", "run_id", "shard_no", "line_text"
    )


def read_alt_placements(spark: SparkSession, path: str) -> DataFrame:
    """Read an ALT file as a table of placements. Each line is an ALT contig's SAM alignment, or just its name."""
    lines = text.read_lines(spark, path).withColumn(
        "fields", F.split(text.strip_carriage_return("line_text"), "\t")
    )
    return lines.where("fields[0] NOT RLIKE '^(@|$)'").selectExpr(
        "line_no AS placement_id",
        "fields[0] AS alt_name",
        f"coalesce(try_cast(get(fields, 1) AS int), {flags.UNMAPPED}) AS flag",
        "nullif(get(fields, 2), '*') AS contig",
        "try_cast(get(fields, 3) AS bigint) AS pos",
        "nullif(get(fields, 5), '*') AS cigar",
    )


def as_lines(spark: SparkSession, source: SamInput) -> DataFrame:
    """Return ``source`` if it is already a DataFrame; otherwise read its SAM files."""
    return source if isinstance(source, DataFrame) else read_sam(spark, source)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``kind`` (header, alignment or broken), the eleven mandatory fields as is, ``tags`` and derived fields."""
    field_exprs = {
        name: f"try_cast(get(fields, {i}) AS {_NUMERIC_FIELD_TYPES.get(name, 'string')})"
        for i, name in enumerate(FIELDS)
    }
    is_alignment = (
        F.col("line_text").rlike(f"^{_ALIGNMENT_PATTERN}")
        & F.expr(
            "flag <= 65535 AND mapq <= 255 AND (qual = '*' OR length(qual) = length(seq))"
        )
        & (
            F.expr("seq = '*' OR cigar = '*'")
            | (F.length("seq") == cigar.total("cigar", "MIS"))
        )
    )
    kind = (
        F.when(F.col("line_text").startswith("@"), "header")
        .when(is_alignment, "alignment")
        .otherwise("broken")
    )
    # The explode blocks predicate pushdown past the split, which would re-evaluate the split for every field.
    split_fields = F.explode(F.array(F.split("line_text", "\t", len(FIELDS) + 1)))
    parsed = (
        lines.withColumn("fields", split_fields)
        .withColumns(
            to_column_map(
                **field_exprs, tags=f"coalesce('\\t' || get(fields, {len(FIELDS)}), '')"
            )
        )
        .withColumn("kind", kind)
    )
    return with_derived_fields(parsed.drop("fields"), "kind = 'alignment'")


def with_derived_fields(alignments: DataFrame, is_valid_sql: str = "true") -> DataFrame:
    """Derive mapped, is_primary, mate, strand, ref_start, ref_end, nm and score from the SAM fields and tags."""
    has_position_sql = "contig != '*' AND pos >= 1 AND contains(cigar, 'M')"
    return alignments.withColumns(
        to_column_map(
            mapped=f"coalesce({is_valid_sql} AND {flags.has_none(flags.UNMAPPED)} AND {has_position_sql}, false)",
            is_primary=flags.has_none(flags.SECONDARY | flags.SUPPLEMENTARY),
            mate=f"CASE WHEN {flags.has_any(flags.FIRST)} THEN 1 WHEN {flags.has_any(flags.SECOND)} THEN 2 ELSE 0 END",
            strand=f"if({flags.has_any(flags.REVERSE)}, '-', '+')",
            ref_start="if(mapped, pos - 1, NULL)",
            ref_end=F.when(F.col("mapped"), F.col("pos") - 1 + cigar.span("cigar")),
            nm=tags.number("NM"),
            score=tags.number("AS"),
        )
    )


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Parse and deduplicate all lines. Parsing runs first so that only the columns a job uses are shuffled."""
    return parse_lines(lines).dropDuplicates(["line_id"])


def parse_alignments(lines: DataFrame, condition: str = "true") -> DataFrame:
    """Return the well-formed alignments that match the SQL ``condition``, deduplicated by ``line_id``."""
    return (
        parse_lines(lines)
        .where(f"kind = 'alignment' AND ({condition})")
        .dropDuplicates(["line_id"])
    )


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that are neither headers nor valid alignments, deduplicated by ``line_id``."""
    return (
        parse_lines(lines)
        .where("kind = 'broken'")
        .select(*lines.columns)
        .dropDuplicates(["line_id"])
    )


def header_lines(lines: DataFrame) -> DataFrame:
    """Return each run's distinct header lines as (run_id, line_no, line_text), numbered by first occurrence."""
    headers = lines.where("startswith(line_text, '@')")
    return headers.groupBy("run_id", "line_text").agg(F.min("line_id").alias("line_no"))


def line_text() -> Column:
    """Format the eleven mandatory fields and ``tags`` as a SAM line. Null fields are written as ``*`` or 0."""
    field_exprs = {name: f"string({name})" for name in FIELDS}
    field_exprs["mate_contig"] = (
        "if(mate_contig = contig AND contig != '*', '=', mate_contig)"
    )
    fields_sql = ", ".join(
        f"coalesce({expr}, '{0 if name in _NUMERIC_FIELD_TYPES else '*'}')"
        for name, expr in field_exprs.items()
    )
    return F.expr(f"concat_ws('\\t', {fields_sql}) || tags")


def with_read_groups(runs: DataFrame) -> DataFrame:
    """Add ``read_group_line`` (unescaped) and ``read_group_id`` to runs; both are null unless the line is valid."""
    unescaped_sql = r"""array_join(transform(regexp_extract_all(read_group, r'(?s)\\.?|[^\\]+', 0), piece ->
        CASE WHEN NOT startswith(piece, '\\') THEN piece
             ELSE decode(substr(piece, 2), 't', '\t', 'n', '\n', 'r', '\r', '\\', '\\', '') END), '')"""
    return runs.withColumns(
        to_column_map(
            unescaped=unescaped_sql,
            stated_id="substr(regexp_substr(unescaped, '\\tID:[^\\t\\n]*'), 5)",
            read_group_id="if(startswith(read_group, '@RG') AND octet_length(stated_id) <= 255, stated_id, NULL)",
            read_group_line="if(read_group_id IS NULL, NULL, unescaped)",
        )
    ).drop("unescaped", "stated_id")


def read_group_lines(runs: DataFrame) -> DataFrame:
    """Return (run_id, line_no, line_text) for each run that has a valid ``@RG`` line."""
    valid_runs = with_read_groups(runs).where("read_group_line IS NOT NULL")
    return valid_runs.selectExpr(
        "run_id", "0L AS line_no", "read_group_line AS line_text"
    )


@dataclass(frozen=True)
class Header:
    """The contents of a SAM header, in output order.

    ``@SQ`` lines in ``extra_lines`` override those from ``index``. ``run_lines`` holds per-run header lines as
    (run_id, line_no, line_text), and ``program`` names the job in a final ``@PG`` line. If a run's header already
    contains that program ID, the new ID gets the next numeric suffix.
    """

    sort_order: str | None = None
    index: ReferenceIndex | None = None
    extra_lines: Sequence[str] = ()
    run_lines: DataFrame | None = None
    program: str | None = None

    def __post_init__(self) -> None:
        if any(not line.startswith("@") for line in self.extra_lines):
            raise ValueError("every extra header line must start with @")

    def lines_for(self, files: DataFrame, as_passages: bool = False) -> DataFrame:
        """Expand each row of ``files`` into its header lines, adding (section, line_no, line_text).

        With ``as_passages``, ``@SQ`` lines are concatenated into chunks to avoid one row per file and contig.
        """
        custom_sq_lines = [
            line for line in self.extra_lines if line.startswith("@SQ\t")
        ]
        if (
            custom_sq_lines
            and self.index
            and len(custom_sq_lines) != self.index.size.n_contigs
        ):
            message = f"{len(custom_sq_lines)} @SQ lines were given for {self.index.size.n_contigs} contigs"
            warnings.warn(message, stacklevel=2)

        common_lines = [
            (_CONTIG_LINES if line.startswith("@SQ\t") else _EXTRA_LINES, line)
            for line in self.extra_lines
        ]
        if self.sort_order:
            common_lines.append((_FORMAT_LINE, f"@HD\tVN:1.6\tSO:{self.sort_order}"))
        if self.program:
            id_suffix = F.coalesce(F.expr("'.' || program_no"), F.lit(""))
            line_prefix = f"@PG\tID:readflow.{self.program}"
            line_suffix = f"\tPN:readflow\tVN:{__version__}"
            common_lines.append(
                (
                    PROGRAM_LINE,
                    F.concat(F.lit(line_prefix), id_suffix, F.lit(line_suffix)),
                )
            )
        sections, texts = (
            F.array(*(F.lit(entry[i]) for entry in common_lines)) for i in (0, 1)
        )
        entries = F.arrays_zip(
            sections.cast("array<int>").alias("section"),
            texts.cast("array<string>").alias("text"),
        )
        exploded = self._with_program_numbers(files).select(
            "*", F.posexplode(entries).alias("place", "entry")
        )
        parts = [
            exploded.withColumns(
                to_column_map(
                    section="entry.section",
                    line_no="bigint(place)",
                    line_text="entry.text",
                )
            )
        ]
        if self.index and not custom_sq_lines:
            parts.append(self._contig_lines(files, as_passages))
        if self.run_lines is not None:
            parts.append(
                files.join(self.run_lines, "run_id").withColumn(
                    "section", F.lit(_RUN_LINES)
                )
            )
        columns = [*files.columns, "section", "line_no", "line_text"]
        return reduce(DataFrame.unionByName, (part.select(*columns) for part in parts))

    def _with_program_numbers(self, files: DataFrame) -> DataFrame:
        """Add ``program_no``, the next ``@PG`` ID suffix, or null if the file's run does not use the ID yet."""
        if self.run_lines is None or not self.program:
            return files.withColumn("program_no", F.expr("int(NULL)"))
        id_pattern = rf"^@PG(?:\t.*)?\tID:readflow\.{re.escape(self.program)}(?:\.({cigar.NUMBER}))?(?![^\t])"
        id_suffix = F.coalesce(
            F.regexp_extract("line_text", id_pattern, 1).try_cast("int"), F.lit(0)
        )
        pg_lines = self.run_lines.where(F.col("line_text").rlike(id_pattern))
        return files.join(
            pg_lines.groupBy("run_id").agg((F.max(id_suffix) + 1).alias("program_no")),
            "run_id",
            "left",
        )

    def _contig_lines(self, files: DataFrame, as_passages: bool) -> DataFrame:
        """Build every file's ``@SQ`` lines, joining on contig chunks to spread the cross join across the cluster."""
        contigs = self.index.contigs.select(
            *to_aliased_columns(
                chunk=f"contig_no div {_CONTIGS_PER_CHUNK}",
                section=str(_CONTIG_LINES),
                line_no="contig_no",
                line_text="concat('@SQ\\tSN:', contig, '\\tLN:', n_bases, if(is_alt, '\\tAH:*', ''))",
            )
        )
        chunk_ids = F.expr(
            f"explode(sequence(0L, {self.index.size.n_contigs // _CONTIGS_PER_CHUNK}L))"
        )
        file_chunks = files.withColumn("chunk", chunk_ids)
        if as_passages:
            chunk_text_sql = "array_join(sort_array(collect_list(struct(line_no, line_text))).line_text, '\\n')"
            file_chunks = repartition_for_compute(file_chunks, "chunk")
            contigs = repartition_for_compute(contigs, "chunk")
            contigs = contigs.groupBy("chunk", "section").agg(
                *to_aliased_columns(line_no="min(line_no)", line_text=chunk_text_sql)
            )
        return file_chunks.join(contigs, "chunk")


@dataclass(frozen=True)
class FileLayout:
    """SAM output partitioning: one folder per value of ``keys``, with one file per position range.

    ``limits`` (the key columns and ``n_files``) sets the maximum file count for the groups it lists.
    """

    keys: Sequence[str] = ("run_id",)
    positions_per_file: int = text.POSITIONS_PER_PART
    limits: DataFrame | None = None

    @classmethod
    def as_submitted(cls, runs: DataFrame) -> FileLayout:
        """Build a layout from each run's ``single_file`` and ``n_splits`` settings."""
        return cls(
            limits=runs.selectExpr("run_id", "if(single_file, 1, n_splits) AS n_files")
        )


def write_sam(
    lines: DataFrame,
    header: Header,
    output: Output,
    order: Sequence[str] = (),
    layout: FileLayout = FileLayout(),
) -> str:
    """Write ``line_text`` as one folder of SAM files per group, each file with a header; return the output folder.

    Lines are sorted by ``position`` and then ``order``. Lines with the same position go to the same file.
    """
    keys = layout.keys
    lines = lines.select(*dict.fromkeys([*keys, "position", *order, "line_text"]))
    if layout.limits is None:
        body = text.with_parts(lines, layout.positions_per_file)
    else:
        body = text.with_limited_parts(
            lines, keys, layout.limits, text.can_concatenate(output)
        )
    headers = header.lines_for(
        text.file_starts(body, keys), as_passages=True
    ).withColumnRenamed("line_no", "position")
    if layout.limits is not None and not text.can_concatenate(output):
        body = text.concat_sorted_chunks(body, keys, order)
        order = ()
    all_lines = body.withColumn("section", F.lit(_BODY)).unionByName(
        headers, allowMissingColumns=True
    )
    return text.write_lines(
        all_lines, output, "sam", keys, ["section", "position", *order]
    )


def run_id_from_path(path_col: str) -> Column:
    """Extract the run ID from the last ``run_id=`` partition folder in a SAM output path."""
    return F.regexp_extract(path_col, ".*/run_id=(-?[0-9]+)/", 1).cast("bigint")
