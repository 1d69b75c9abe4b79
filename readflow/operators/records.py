"""Conversion of an aligner's selected hits to SAM records: flags, mate fields, clipping, and SA and XA tags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readflow.functions import cigar, flags, tags
from readflow.functions.arithmetic import compare_fraction, to_column_map
from readflow.functions.bases import orient_interval, orient_sequence, orient_qualities
from readflow.functions.geometry import LOCUS_STRUCT, template_length
from readflow.operators.mates import TEMPLATE_KEY, mate_value_sql
from readflow.options import MemOptions

# Columns that every aligner provides for an alignment line; ``cigar`` does not include clipping yet.
LINE_COLUMNS = [
    *["read_id", "line_no", "role", "proper", "mapq", "hard_clip"],
    *[
        "contig",
        "strand",
        "ref_start",
        "ref_end",
        "q_start",
        "q_end",
        "cigar",
        "nm",
        "md",
    ],
]


def clipped_cigar(hard_clip_sql: str = "false") -> Column:
    """Return the full-read CIGAR with unaligned ends soft-clipped, or hard-clipped where ``hard_clip_sql`` is true."""
    start, end = orient_interval("q_start", "q_end")
    return cigar.add_clips(
        F.expr(start),
        "cigar",
        F.expr(f"read_len - {end}"),
        F.expr(f"if({hard_clip_sql}, 'H', 'S')"),
    )


def flag_role_sql(supplementary_as_secondary: bool) -> str:
    """Return SQL for the role to encode in a line's SAM flag.

    Some tools do not support supplementary alignments and need them marked as secondary.
    """
    return f"if(role = 'supplementary' AND {supplementary_as_secondary}, 'secondary', role)"


def unknown_reference_bases_sql() -> str:
    """Return SQL for the number of reference N bases in an alignment, or null if there are none.

    N bases never match, so the MD tag lists all of them.
    """
    return "nullif(regexp_count(md, 'N'), 0)"


def affects_output_sql(options: MemOptions) -> str:
    """Return a SQL predicate for marked hits that could be output without pairing, or could change any line's ``xa``.

    If a hit meets the XA score threshold, so do its higher-ranked siblings, and exceeding the limit suppresses the
    whole list. A sibling below the threshold is kept only if it ranks first.
    """
    max_xa_entries = max(options.max_alternatives, options.max_alternatives_with_alt)
    meets_threshold = compare_fraction(
        "score", ">=", options.alternative_ratio, "family_score"
    )
    return f"({options.report_secondary} OR parent_id IS NULL OR sibling_no <= if({meets_threshold}, {max_xa_entries + 1}, 0))"


def with_alternatives(hits: DataFrame, options: MemOptions) -> DataFrame:
    """Filter hits to output lines and add ``xa``, the other high-scoring hits for the same region of the read.

    A line outscored by a competing ALT hit has no ``xa``; it is listed on that hit's line instead.
    """
    family_window = "OVER (PARTITION BY read_id, family_id)"
    max_xa_entries = f"if(max(is_good AND is_alt) {family_window}, {options.max_alternatives_with_alt}, {options.max_alternatives})"
    other_entries = "array_join(filter(sort_array(listed), other -> other.hit_rank != hit_rank).entry, '')"
    return (
        hits.withColumns(
            to_column_map(
                is_good=compare_fraction(
                    "score",
                    ">=",
                    options.alternative_ratio,
                    f"max(score) {family_window}",
                )
            )
        )
        .withColumn(
            "is_listed",
            F.expr(
                f"is_good AND count_if(is_good) {family_window} - 1 <= {max_xa_entries}"
            ),
        )
        .withColumn(
            "entry", F.when(F.col("is_listed"), tags.format_xa_entry(clipped_cigar()))
        )
        .withColumn(
            "listed",
            F.expr(
                f"collect_list(if(is_listed, struct(hit_rank, entry), NULL)) {family_window}"
            ),
        )
        .where("role IS NOT NULL")
        .withColumn(
            "xa",
            F.expr(
                f"if(alt_score IS NULL AND role != 'secondary', nullif({other_entries}, ''), NULL)"
            ),
        )
        .drop("is_good", "is_listed", "entry", "listed")
    )


def with_sa_tags(lines: DataFrame) -> DataFrame:
    """Add ``sa`` to each non-secondary line, listing the other segments of the read's split alignment."""
    sa_entry = F.when(
        F.col("role") != "secondary",
        F.struct("line_no", tags.format_sa_entry(clipped_cigar()).alias("entry")),
    )
    other_entries = "array_join(filter(sort_array(pieces), other -> other.line_no != line_no).entry, '')"
    return (
        lines.withColumn("piece", sa_entry)
        .withColumn("pieces", F.expr("collect_list(piece) OVER (PARTITION BY read_id)"))
        .withColumn(
            "sa", F.expr(f"if(piece IS NULL, NULL, nullif({other_entries}, ''))")
        )
        .drop("piece", "pieces")
    )


def with_mate_fields(
    lines: DataFrame, paired: bool = True, inherit_place: bool = True
) -> DataFrame:
    """Add ``flag``, ``pos``, ``mate_contig``, ``mate_pos`` and ``tlen``. Lines with a null contig are unmapped.

    If ``inherit_place`` is set, an unmapped read inherits its mate's contig, position and strand so that the two
    sort together. If ``paired`` is false, reads are treated as single-end, which avoids the shuffle by template.
    """
    primary_locus = "if(line_no = 0, own, NULL)"
    template_locus = f"if(mate = 0, NULL, max({primary_locus}) OVER (PARTITION BY {', '.join(TEMPLATE_KEY)}))"
    null_locus = "if(false, own, NULL)"
    lines_with_loci = (
        lines.withColumn("own", F.expr(f"if(contig IS NULL, NULL, {LOCUS_STRUCT})"))
        .withColumns(
            to_column_map(
                other=mate_value_sql(primary_locus) if paired else null_locus,
                inherited=template_locus if paired and inherit_place else null_locus,
            )
        )
        .withColumns(
            to_column_map(
                shown="coalesce(own, inherited)",
                mate_shown="coalesce(other, inherited)",
            )
        )
    )
    flag = flags.compose(
        {
            flags.PAIRED: "mate != 0",
            flags.PROPER: "proper",
            flags.UNMAPPED: "own IS NULL",
            flags.MATE_UNMAPPED: "mate != 0 AND other IS NULL",
            flags.REVERSE: "shown.strand = '-'",
            flags.MATE_REVERSE: "mate_shown.strand = '-'",
            flags.FIRST: "mate = 1",
            flags.SECOND: "mate = 2",
            flags.SECONDARY: "role = 'secondary'",
            flags.SUPPLEMENTARY: "role = 'supplementary'",
        }
    )
    fields = to_column_map(
        flag=flag,
        contig="shown.contig",
        pos="shown.ref_start + 1",
        mate_contig="mate_shown.contig",
        mate_pos="mate_shown.ref_start + 1",
        tlen=template_length("own", "other"),
    )
    return lines_with_loci.withColumns(fields).drop(
        "own", "other", "inherited", "shown", "mate_shown"
    )


def build_sam_records(
    reads: DataFrame,
    lines: DataFrame,
    tag_values: dict[str, str],
    paired: bool,
    inherit_place: bool = True,
) -> DataFrame:
    """Build one record per line, plus one per read without lines, with the eleven SAM fields and ``tags``.

    ``reads`` must have a normalized ``seq``; its ``comment`` is appended after the tags. Other columns from both
    inputs are preserved. Missing fields are null.
    """
    records = reads.join(lines, "read_id", "left").fillna(
        {"line_no": 0, "mapq": 0, "hard_clip": False}
    )
    is_reverse = F.col("strand").eqNullSafe("-")
    clip_sql = "if(hard_clip, substr({0}, q_start + 1, q_end - q_start), {0})"
    seq = F.expr(clip_sql.format("seq"))
    qual = F.expr(clip_sql.format("qual"))
    return with_mate_fields(records, paired, inherit_place).withColumns(
        to_column_map(
            cigar=F.when(F.col("cigar").isNotNull(), clipped_cigar("hard_clip")),
            seq=F.nullif(orient_sequence(seq, is_reverse), F.lit("")),
            qual=F.when(
                F.expr("length(qual) = read_len AND read_len > 0"),
                orient_qualities(qual, is_reverse),
            ),
            tags=F.concat_ws("\t", tags.compose(tag_values), "comment"),
        )
    )
