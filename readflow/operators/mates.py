"""Pair reads with their mates: across two files, by name, or within an interleaved file."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from readflow.functions.arithmetic import to_column_map, to_aliased_columns
from readflow.operators.ordering import block_id, with_row_numbers, with_prefix_sums
from readflow.sources import fastq
from readflow.sources.storage import materialize

LAYOUTS = ("single", "paired", "interleaved")
TEMPLATE_KEY = ["run_id", "template_no"]
_MATE_COLUMNS = ["file_no", "read_name", "comment", *fastq.RECORD_LINES]


def filter_by_layout(df: DataFrame, runs: DataFrame, layout: str) -> DataFrame:
    """Keep only rows from runs with the given layout."""
    return df.join(runs.where(F.col("layout") == layout), "run_id", "left_semi")


def join_mate_files(records: DataFrame, runs: DataFrame) -> DataFrame:
    """Join the two files of each paired run on record number, suffixing the mates' columns with 1 and 2.

    ``outcome`` is pair, name_mismatch, faulty, only_first, only_second, or other_file for a record from a third
    file. A single aggregation both joins the files and deduplicates the rows.
    """
    validated = fastq.validate_records(filter_by_layout(records, runs, "paired"))
    pivot_exprs = {
        f"{name}{mate}": f"max(if({condition}, {name}, NULL))"
        for mate, condition in ((1, "file_no != 2"), (2, "file_no = 2"))
        for name in [*_MATE_COLUMNS, "reason"]
    }
    outcome_sql = """CASE WHEN other_file IS NOT NULL THEN 'other_file'
        WHEN file_no2 IS NULL THEN 'only_first' WHEN file_no1 IS NULL THEN 'only_second'
        WHEN reason1 IS NOT NULL OR reason2 IS NOT NULL THEN 'faulty'
        WHEN read_name1 != read_name2 THEN 'name_mismatch' ELSE 'pair' END"""
    other_file = F.expr("if(file_no IN (1, 2), NULL, file_no) AS other_file")
    joined_mates = validated.groupBy("run_id", "record_no", other_file).agg(
        *to_aliased_columns(**pivot_exprs)
    )
    return joined_mates.withColumn("outcome", F.expr(outcome_sql)).drop("other_file")


def get_valid_pairs(joined_mates: DataFrame) -> DataFrame:
    """Return the valid pairs from the output of ``join_mate_files``."""
    return joined_mates.where("outcome = 'pair'").selectExpr(
        "run_id",
        "record_no",
        "read_name1 AS read_name",
        "seq1",
        "qual1",
        "seq2",
        "qual2",
    )


def get_unpaired_records(joined_mates: DataFrame) -> DataFrame:
    """Return the unpaired records from the output of ``join_mate_files``, with their lines and ``reason``."""
    records = joined_mates.where("outcome != 'pair'").selectExpr(
        "run_id", f"inline({_mates_array_sql()})"
    )
    return records.select(*fastq.RECORD_KEY, "reason", *fastq.RECORD_LINES)


def _read_struct_sql(mate_sql: str, reason_sql: str, suffix: str = "") -> str:
    columns_sql = ", ".join(f"{name}{suffix} AS {name}" for name in _MATE_COLUMNS)
    return (
        f"struct({mate_sql} AS mate, record_no, {columns_sql}, {reason_sql} AS reason)"
    )


def _mates_array_sql() -> str:
    unpaired_reason_sql = (
        "decode(outcome, 'pair', NULL, 'name_mismatch', 'name_mismatch', 'lone_mate')"
    )
    mate1_sql, mate2_sql = (
        _read_struct_sql(mate, f"coalesce(reason{mate}, {unpaired_reason_sql})", mate)
        for mate in "12"
    )
    return (
        f"filter(array({mate1_sql}, {mate2_sql}), record -> record.file_no IS NOT NULL)"
    )


def summarize_matching(joined_mates: DataFrame, runs: DataFrame) -> DataFrame:
    """Report whether the two files of each paired run have equal record counts and are in sync."""
    count_exprs = {
        "n_first": "count(file_no1)",
        "n_second": "count(file_no2)",
        "n_only_first": "count_if(outcome = 'only_first')",
        "n_only_second": "count_if(outcome = 'only_second')",
        "n_faulty": "count_if(outcome = 'faulty')",
        "n_name_mismatch": "count_if(outcome = 'name_mismatch')",
        "n_pairs": "count_if(outcome = 'pair')",
    }
    totals = (
        joined_mates.where("outcome != 'other_file'")
        .groupBy("run_id")
        .agg(
            *to_aliased_columns(
                **count_exprs,
                first_mismatch="min(if(outcome = 'name_mismatch', record_no, NULL))",
            )
        )
    )
    report = (
        runs.where("layout = 'paired'")
        .select("run_id")
        .join(totals, "run_id", "left")
        .fillna(0, list(count_exprs))
    )
    shorter_file = F.expr(
        "CASE WHEN n_first < n_second THEN 1 WHEN n_second < n_first THEN 2 END"
    )
    return report.withColumn("shorter_file", shorter_file)


def interleave(pairs: DataFrame) -> DataFrame:
    """Return two rows per pair, with ``record_text`` and ``out_no``, the position in the run's interleaved file."""
    mate1_sql, mate2_sql = (
        f"struct({mate} AS file_no, seq{mate} AS seq, qual{mate} AS qual)"
        for mate in (1, 2)
    )
    return (
        with_row_numbers(pairs, ["run_id"], "record_no", "pair_no")
        .selectExpr(
            "run_id",
            "record_no",
            "pair_no",
            "read_name",
            f"inline(array({mate1_sql}, {mate2_sql}))",
        )
        .withColumn("out_no", F.expr("2 * pair_no + file_no - 1"))
        .withColumn("record_text", fastq.record_text("read_name, '/', file_no"))
        .select("run_id", "out_no", "record_no", "file_no", "record_text")
    )


def pair_by_name(reads: DataFrame) -> DataFrame:
    """Pair the reads of files 1 and 2 by name, matching duplicate names in order of occurrence."""
    names = reads.where("file_no IN (1, 2)").select(*fastq.RECORD_KEY, "read_name")
    numbered = with_row_numbers(
        names, ["run_id", "file_no", "read_name"], "record_no", "copies_before"
    )
    status_sql = """CASE WHEN record_no2 IS NULL THEN 'only_first' WHEN record_no1 IS NULL THEN 'only_second'
        WHEN record_no1 = record_no2 THEN 'in_step' ELSE 'shifted' END"""
    return (
        numbered.groupBy(
            "run_id", "read_name", F.expr("int(copies_before + 1) AS copy_no")
        )
        .agg(
            *(
                F.expr(f"max(if(file_no = {mate}, record_no, NULL)) AS record_no{mate}")
                for mate in (1, 2)
            )
        )
        .withColumn("status", F.expr(status_sql))
    )


def pair_adjacent_reads(reads: DataFrame) -> DataFrame:
    """Pair adjacent reads with the same name, in file order. Adds ``mate`` and ``mate_record_no``.

    A read's mate number depends on its position in a streak of equal names (gaps and islands). Streaks are detected
    within each block of the file, and a window over one summary row per block extends them across block boundaries.
    """
    file_keys = ["run_id", "file_no"]
    block_window = "OVER (PARTITION BY run_id, file_no, block ORDER BY record_no)"
    block_reads = reads.withColumn("block", block_id("record_no")).withColumns(
        to_column_map(
            place=f"row_number() {block_window} - 1",
            previous_name=f"lag(read_name) {block_window}",
            previous_no=f"lag(record_no) {block_window}",
            following=f"lead(struct(record_no, read_name)) {block_window}",
        )
    )
    block_reads = block_reads.withColumn(
        "streak_start",
        F.expr(f"max(if(read_name != previous_name, place, NULL)) {block_window}"),
    )

    file_window = "OVER (PARTITION BY run_id, file_no ORDER BY block)"
    block_summaries = (
        block_reads.groupBy(*file_keys, "block")
        .agg(
            *to_aliased_columns(
                n_reads="count(*)",
                head="min(struct(record_no, read_name))",
                tail="max(struct(record_no, read_name))",
                tail_streak="max(streak_start)",
            )
        )
        .withColumns(
            to_column_map(
                base=f"sum(n_reads) {file_window} - n_reads",
                before_block=f"lag(tail) {file_window}",
                after_block=f"lead(head) {file_window}",
            )
        )
        .withColumn(
            "head_streak",
            F.expr("if(head.read_name = before_block.read_name, NULL, base)"),
        )
    )
    preceding_window = (
        Window.partitionBy(*file_keys)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_streak_start = F.coalesce(
        "head_streak",
        F.max(F.expr("coalesce(base + tail_streak, head_streak)")).over(
            preceding_window
        ),
    )
    first_streak_offset = (first_streak_start - F.col("base")).alias("carried")
    boundaries = block_summaries.select(
        *file_keys, "block", "before_block", "after_block", first_streak_offset
    )

    mate_sql = """CASE WHEN (place - coalesce(streak_start, carried)) % 2 = 1 THEN 2
        WHEN coalesce(following, after_block).read_name = read_name THEN 1 ELSE 0 END"""
    mate_record_no_sql = """CASE mate WHEN 1 THEN coalesce(following, after_block).record_no
        WHEN 2 THEN coalesce(previous_no, before_block.record_no) END"""
    paired = block_reads.join(boundaries, [*file_keys, "block"]).withColumns(
        to_column_map(mate=mate_sql, mate_record_no=mate_record_no_sql)
    )
    return paired.select(*reads.columns, "mate", "mate_record_no")


def split_into_batches(
    reads: DataFrame, runs: DataFrame, batch_bases: int
) -> DataFrame:
    """Split each run into consecutive batches of about ``batch_bases`` bases, keeping mates together."""
    if batch_bases < 1:
        raise ValueError(f"batch_bases must be positive, not {batch_bases}")
    read_sizes = materialize(
        reads.selectExpr(*fastq.RECORD_KEY, "read_name", "length(seq) AS n_bases"),
        "read-sizes",
    )
    interleaved = pair_adjacent_reads(filter_by_layout(read_sizes, runs, "interleaved"))
    non_interleaved = read_sizes.join(
        runs.where("layout = 'interleaved'"), "run_id", "left_anti"
    )
    templates = (
        non_interleaved.unionByName(interleaved, allowMissingColumns=True)
        .groupBy("run_id", F.expr("least(record_no, mate_record_no) AS position"))
        .agg(
            *to_aliased_columns(
                last_record_no="max(record_no)",
                n_reads="count(*)",
                n_bases="sum(n_bases)",
            )
        )
    )
    templates = with_prefix_sums(
        templates,
        ["run_id"],
        block_id("position"),
        ["position"],
        bases_before="n_bases",
    )
    return templates.groupBy(
        "run_id", F.expr(f"bases_before div {batch_bases} AS batch_no")
    ).agg(
        *to_aliased_columns(
            first_record_no="min(position)",
            last_record_no="max(last_record_no)",
            n_reads="sum(n_reads)",
            n_bases="sum(n_bases)",
        )
    )


def build_templates(
    records: DataFrame, runs: DataFrame, layouts: Sequence[str]
) -> DataFrame:
    """Return one row (``run_id``, ``position``, ``reads``) per sequenced fragment for runs with the given layouts.

    Records that cannot be aligned are included with a ``reason``.
    """
    template_dfs = []
    singleton_exprs = [
        "run_id",
        "record_no AS position",
        f"array({_read_struct_sql('0', 'reason')}) AS reads",
    ]
    if "single" in layouts:
        template_dfs.append(
            fastq.distinct_records(
                filter_by_layout(records, runs, "single")
            ).selectExpr(*singleton_exprs)
        )
    if "paired" in layouts:
        joined_mates = join_mate_files(records, runs)
        template_dfs.append(
            joined_mates.selectExpr(
                "run_id", "record_no AS position", f"{_mates_array_sql()} AS reads"
            )
        )
    if "interleaved" in layouts:
        validated = materialize(
            fastq.distinct_records(filter_by_layout(records, runs, "interleaved")),
            "interleaved",
        )
        grouped_mates = pair_adjacent_reads(validated.where("reason IS NULL")).groupBy(
            "run_id", "file_no", F.expr("least(record_no, mate_record_no) AS position")
        )
        template_dfs.append(
            grouped_mates.agg(
                F.expr(f"collect_list({_read_struct_sql('mate', 'reason')}) AS reads")
            ).drop("file_no")
        )
        template_dfs.append(
            validated.where("reason IS NOT NULL").selectExpr(*singleton_exprs)
        )
    return reduce(DataFrame.unionByName, template_dfs)


def build_sequence_templates(records: DataFrame) -> DataFrame:
    """Like ``build_templates``, but for ``parse_sequences`` records with ``run_id`` and ``file_no`` (1 or 2).

    Mates are paired by row number within their files. Invalid records are numbered too, so later pairs stay in sync.
    """
    read_sql = "struct(int(file_no) AS mate, file_name, line_no AS header_no, read_name, seq, qual, reason, lines)"
    unpaired_reason_sql = """CASE WHEN size(reads) != 2 OR exists(reads.reason, fault -> fault IS NOT NULL) THEN 'lone_mate'
        WHEN reads[0].read_name != reads[1].read_name THEN 'name_mismatch' END"""
    reads_with_reason = F.transform(
        "reads",
        lambda read: read.withField("reason", F.coalesce(read["reason"], "unpaired")),
    )
    return (
        with_row_numbers(records, ["run_id", "file_no"], "line_no", "position")
        .groupBy("run_id", "position")
        .agg(
            *to_aliased_columns(
                reads=f"collect_list({read_sql})", comment="string(NULL)"
            )
        )
        .withColumn("unpaired", F.expr(unpaired_reason_sql))
        .select("run_id", "position", "comment", reads_with_reason.alias("reads"))
    )


def explode_templates(templates: DataFrame) -> DataFrame:
    """Explode each template into one row per read, adding ``template_no`` and ``read_id``.

    The IDs are compact surrogate join keys, and no result depends on their values. They are non-deterministic,
    so the result must be materialized before it is shuffled or reused.
    """
    numbered = templates.withColumn("template_no", F.monotonically_increasing_id())
    reads = numbered.select("*", F.inline("reads")).drop("reads")
    return reads.withColumn("read_id", F.expr("2 * template_no + int(mate = 2)"))


def mate_value_sql(value_sql: str) -> str:
    """Return SQL for the maximum of ``value_sql`` over the rows of the current read's mate."""
    template_window = f"OVER (PARTITION BY {', '.join(TEMPLATE_KEY)})"
    mate1_sql, mate2_sql = (
        f"max(if(mate = {mate}, {value_sql}, NULL)) {template_window}"
        for mate in (1, 2)
    )
    return f"CASE mate WHEN 1 THEN {mate2_sql} WHEN 2 THEN {mate1_sql} END"
