"""Multi-line FASTA parsing that never holds a whole file or chromosome in a single row or task."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readflow.functions.arithmetic import to_column_map, to_aliased_columns
from readflow.operators.ordering import block_id, with_prefix_sums
from readflow.operators.skew import with_group_summary
from readflow.sources.storage import materialize
from readflow.sources.text import read_lines, strip_carriage_return

MAX_QUALITY = 93


def read_fasta_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read reference FASTA files as (file_id, line_no, line_text), numbering files from 1 in input order."""
    file_dfs = (
        read_lines(spark, path).withColumn("file_id", F.expr(f"{i}L"))
        for i, path in enumerate(paths, start=1)
    )
    return reduce(DataFrame.unionByName, file_dfs).select(
        "file_id", "line_no", "line_text"
    )


def label_lines(lines: DataFrame, file_key: str) -> DataFrame:
    """Assign already deduplicated ``lines`` to their records, dropping lines before a file's first header.

    Adds ``is_header``, ``record_no``, ``letters`` (the sequence line without whitespace) and ``letters_before``,
    the number of preceding sequence characters in the file.
    """
    lines = lines.withColumn(
        "line_text", strip_carriage_return("line_text")
    ).withColumns(
        to_column_map(
            is_header="startswith(line_text, '>')",
            letters="if(is_header, '', replace(replace(line_text, ' ', ''), '\\t', ''))",
        )
    )
    with_offsets = with_prefix_sums(
        lines,
        [file_key],
        block_id("line_no"),
        ["line_no"],
        headers="int(is_header)",
        letters_before="length(letters)",
    )
    labelled_lines = with_offsets.withColumn(
        "record_no", F.expr("headers - int(NOT is_header)")
    ).where("record_no >= 0")
    return materialize(labelled_lines.drop("headers"), "fasta-lines")


def list_records(
    labelled_lines: DataFrame, file_key: str, scope_keys: Sequence[str]
) -> DataFrame:
    """Return one row per record: name, comment, n_letters, and its header's ``line_no`` and ``letters_before``.

    ``ignored`` is ``empty_name`` for unnamed records, ``repeated_name`` for all but the first occurrence of a name
    within ``scope_keys``, and null otherwise.
    """
    records = labelled_lines.groupBy(file_key, "record_no").agg(
        *to_aliased_columns(
            header="max(if(is_header, line_text, NULL))",
            line_no="min(line_no)",
            letters_before="min(letters_before)",
            n_letters="sum(length(letters))",
        )
    )
    records = records.withColumns(
        to_column_map(
            name=F.regexp_extract("header", "^>([^ \t]*)", 1),
            comment=F.nullif(
                F.regexp_extract("header", "(?s)^[^ \t]*+[ \t](.*)", 1), F.lit("")
            ),
            place=F.struct(file_key, "record_no"),
        )
    )
    records = with_group_summary(
        records, [*scope_keys, "name"], ["place"], first_place="min(place)"
    )
    ignore_reason = F.expr(
        "CASE WHEN name = '' THEN 'empty_name' WHEN place != first_place THEN 'repeated_name' END"
    )
    return records.withColumn("ignored", ignore_reason).drop(
        "header", "place", "first_place"
    )


def join_qualities(lines: DataFrame) -> DataFrame:
    """Join each ``.fasta`` file's records to the quality scores in the ``.qual`` file with the same stem.

    Records are matched by name, not by order. ``status`` is ok, no_quality, bad_value or length_mismatch, and
    only ok records have ``qual``.
    """
    input_lines = lines.where(
        "endswith(file_name, '.fasta') OR endswith(file_name, '.qual')"
    )
    labelled_lines = label_lines(
        input_lines.select("file_name", "line_no", "line_text").distinct(), "file_name"
    )
    scores_sql = "regexp_extract_all(line_text, '[^ \\t]+', 0)"
    is_valid_sql = (
        f"v -> v RLIKE r'^[0-9]{{1,9}}\\z' AND try_cast(v AS int) <= {MAX_QUALITY}"
    )
    content_sql = f"""CASE WHEN is_header OR endswith(file_name, '.fasta') THEN letters
        WHEN forall({scores_sql}, {is_valid_sql}) THEN array_join(transform({scores_sql}, v -> chr(int(v) + 33)), '') END"""
    record_contents = (
        labelled_lines.withColumn("content", F.expr(content_sql))
        .groupBy("file_name", "record_no")
        .agg(
            *to_aliased_columns(
                content="array_join(sort_array(collect_list(struct(line_no, content))).content, '')",
                has_bad_value="bool_or(content IS NULL)",
            )
        )
    )
    records = list_records(labelled_lines, "file_name", ["file_name"]).where(
        "ignored IS NULL"
    )
    records = records.join(record_contents, ["file_name", "record_no"]).withColumn(
        "stem", F.regexp_replace("file_name", r"\.(fasta|qual)\z", "")
    )
    sequences = records.where("endswith(file_name, '.fasta')").selectExpr(
        "stem", "name", "file_name", "record_no", "comment", "content AS seq"
    )
    qualities = records.where("endswith(file_name, '.qual')").select(
        "stem", "name", "content", "has_bad_value"
    )
    status_sql = """CASE WHEN content IS NULL THEN 'no_quality' WHEN has_bad_value THEN 'bad_value'
        WHEN length(content) != length(seq) THEN 'length_mismatch' ELSE 'ok' END"""
    return (
        sequences.join(qualities, ["stem", "name"], "left")
        .withColumns(
            to_column_map(
                status=status_sql,
                qual="if(status = 'ok', content, NULL)",
                read_name="name",
            )
        )
        .select(
            "file_name", "record_no", "read_name", "comment", "seq", "qual", "status"
        )
    )
