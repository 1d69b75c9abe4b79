"""Column functions for the optional fields (tags) of SAM records.

Alignments store their tags in a single string column, ``tags``, with a tab before every field. Jobs
extract only the tags they need, and the rest pass through to the output unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from readflow.functions.cigar import CIGAR, NUMBER, POSITIVE_NUMBER

_XA_ENTRY = rf"(?<![^;])[^,;]+,[+-]{POSITIVE_NUMBER},{CIGAR},{NUMBER}(?![^;])"


def text(name: str) -> Column:
    """Return the value of the first tag with this name, or null if it is missing."""
    return F.substr(
        F.regexp_substr("tags", F.lit(f"\t{name}:[A-Za-z]:[^\t]*")), F.lit(7)
    )


def _extract_typed_tag(name: str, pattern: str, data_type: str) -> Column:
    value = F.regexp_extract("tags", f"\t{name}:[A-Za-z]:({pattern}(?![^\t]))?", 1)
    return F.when(value != "", value).cast(data_type)


def number(name: str) -> Column:
    """Return the first tag with this name as an int, or null if it is not an unsigned integer."""
    return _extract_typed_tag(name, NUMBER, "int")


def get_float(name: str) -> Column:
    """Return the first tag with this name as a double, or null if it is not digits with an optional fractional part."""
    return _extract_typed_tag(name, r"[0-9]+(?:\.[0-9]+)?", "double")


def to_map() -> Column:
    """Parse all tags into a map from name to (type, value), keeping the first occurrence of each name."""
    fields = F.regexp_extract_all(
        "tags", F.lit("\t([A-Za-z0-9]{2}:[A-Za-z]:[^\t]*)"), 1
    )

    def add_if_absent(acc: Column, field: Column) -> Column:
        name = F.substring(field, 1, 2)
        entry = F.struct(
            F.substring(field, 4, 1).alias("type"),
            F.substr(field, F.lit(6)).alias("value"),
        )
        return F.when(F.map_contains_key(acc, name), acc).otherwise(
            F.map_concat(acc, F.create_map(name, entry))
        )

    return F.aggregate(
        fields,
        F.create_map().cast("map<string, struct<type: string, value: string>>"),
        add_if_absent,
    )


def parse_xa_hits() -> Column:
    """Parse the XA tag into an array of (entry_no, contig, strand, pos, cigar, nm), skipping malformed entries."""
    value = F.regexp_extract("tags", "\tXA:[A-Za-z]:([^\t]*)", 1)
    entries = F.transform(
        F.regexp_extract_all(value, F.lit(_XA_ENTRY), 0),
        lambda entry: F.split(entry, ","),
    )
    return F.transform(
        entries,
        lambda parts, index: F.struct(
            (index + 1).alias("entry_no"),
            parts[0].alias("contig"),
            F.substring(parts[1], 1, 1).alias("strand"),
            F.abs(parts[1].cast("bigint")).alias("pos"),
            parts[2].alias("cigar"),
            parts[3].cast("int").alias("nm"),
        ),
    )


def format_xa_entry(cigar: Column) -> Column:
    """Format a row's alignment as an XA tag entry."""
    locus = F.expr("concat(contig, ',', strand, ref_start + 1)")
    edit_distance = F.expr("coalesce(nm, 0) || ';'")
    return F.concat_ws(",", locus, cigar, edit_distance)


def format_sa_entry(cigar: Column) -> Column:
    """Format a row's alignment as an SA tag entry, converting hard clips to soft clips."""
    locus = F.expr("concat(contig, ',', ref_start + 1, ',', strand)")
    return F.concat_ws(
        ",",
        locus,
        F.translate(cigar, "H", "S"),
        F.expr("concat(mapq, ',', coalesce(nm, 0), ';')"),
    )


def compose(tag_exprs: dict[str, str]) -> Column:
    """Build a tag string from SQL expressions keyed by ``NAME:TYPE``, preserving order and omitting nulls."""
    fields = ", ".join(
        f"'\\t{key}:' || string({expr})" for key, expr in tag_exprs.items()
    )
    return F.expr(f"concat_ws('', {fields})")


def upsert(tag_exprs: dict[str, str]) -> Column:
    """Append the given tags to ``tags``, removing existing tags with the same name. Null values are ignored."""
    retained_tags = F.col("tags")
    for key, expr in tag_exprs.items():
        existing_pattern = F.when(
            F.expr(expr).isNotNull(), f"\t{key[:2]}:[A-Za-z]:[^\t]*"
        ).otherwise("(?!)")
        retained_tags = F.regexp_replace(retained_tags, existing_pattern, F.lit(""))
    return F.concat(retained_tags, compose(tag_exprs))


def comment_as_tag(comment_col: str) -> Column:
    """Return the FASTQ comment if it is formatted like a SAM tag, otherwise null."""
    return F.when(F.col(comment_col).rlike("(?s)^..:.:."), F.col(comment_col))
