"""Transformations on parsed SAM alignments: read and pair extraction, XA/SA tags, reference checks and summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readflow.functions import cigar, flags, tags
from readflow.functions.arithmetic import (
    compare_fraction,
    to_column_map,
    to_aliased_columns,
)
from readflow.functions.bases import normalize, orient_sequence, orient_qualities
from readflow.functions.geometry import LOCUS_STRUCT, five_prime, overlaps_on_read
from readflow.kernels import alignment
from readflow.kernels.batches import apply_kernel
from readflow.operators.insert_size import CONFIDENT_COLUMNS
from readflow.operators.intervals import overlap_join
from readflow.operators.ordering import with_sort_numbers
from readflow.operators.reference import fetch_windows, with_alt_marks
from readflow.operators.skew import repartition_for_skew_join
from readflow.options import MemOptions
from readflow.sources.index import ReferenceIndex
from readflow.sources.sam import FIELDS, READ_KEY
from readflow.sources.storage import materialize

CONFIDENT_MAPQ = 20
MAX_RELIABLE_AMBIGUOUS = 10
# A record built from an XA entry inherits its source's read and mate flag bits, but not the proper-pair bit.
_MATE_BITS = (
    flags.PAIRED | flags.MATE_UNMAPPED | flags.MATE_REVERSE | flags.FIRST | flags.SECOND
)
_INHERITED_BITS = _MATE_BITS | flags.FAILED | flags.DUPLICATE


def with_read_clips(alignments: DataFrame) -> DataFrame:
    """Add ``read_len`` and the read's 5' and 3' clip lengths; all are null for unmapped records."""
    left_clip = cigar.left_clip("cigar")
    right_clip = cigar.right_clip("cigar")
    is_mapped = F.col("mapped")
    is_forward = F.col("strand") == "+"
    return alignments.withColumns(
        {
            "read_len": F.when(is_mapped, cigar.read_length("cigar")),
            "clip5": F.when(
                is_mapped, F.when(is_forward, left_clip).otherwise(right_clip)
            ),
            "clip3": F.when(
                is_mapped, F.when(is_forward, right_clip).otherwise(left_clip)
            ),
        }
    )


def to_typed_table(alignments: DataFrame) -> DataFrame:
    """Convert alignments to an analysis table with nulls for missing fields, a tag map and CIGAR metrics."""
    typed = with_read_clips(alignments).withColumns(
        to_column_map(
            **{
                name: f"nullif({name}, '*')"
                for name in ("contig", "cigar", "seq", "qual")
            },
            mate_contig="nullif(if(mate_contig = '=', contig, mate_contig), '*')",
            read_group=tags.text("RG"),
            five_prime=five_prime(LOCUS_STRUCT),
            tags=tags.to_map(),
        )
    )
    metrics = [
        "nm",
        "score",
        "read_group",
        F.size("tags").alias("n_tags"),
        "ref_end",
        "read_len",
        "clip5",
        "clip3",
    ]
    return typed.select("line_id", "run_id", *FIELDS, *metrics, "five_prime", "tags")


def get_primary_alignments(
    alignments: DataFrame,
    columns: Sequence[str],
    *aggregates: Column,
    read_key: Sequence[str] = READ_KEY,
) -> DataFrame:
    """Return the first primary (neither secondary nor supplementary) record of each read that has one.

    Each row holds that record's line_id and ``columns``, plus ``aggregates`` over all of the read's records.
    """
    first_primary = F.expr(
        f"min(if(is_primary, struct({', '.join(['line_id', *columns])}), NULL)) AS main"
    )
    reads = (
        alignments.groupBy(*read_key)
        .agg(first_primary, *aggregates)
        .where("main IS NOT NULL")
    )
    return reads.select("*", "main.*").drop("main")


def get_primary_pairs(alignments: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Return both mates' primary records as structs ``a`` and ``b``, with the fields the insert-size models need."""
    record_sql = f"struct({', '.join(['line_id', *CONFIDENT_COLUMNS, *columns])})"
    mate_aggs = {
        alias: f"min(if(mate = {mate}, {record_sql}, NULL))"
        for mate, alias in ((1, "a"), (2, "b"))
    }
    records = alignments.where("is_primary AND mate != 0").withColumn(
        "aligned", cigar.total("cigar", "MI")
    )
    return (
        records.groupBy("run_id", "read_name")
        .agg(*to_aliased_columns(**mate_aggs))
        .where("a IS NOT NULL AND b IS NOT NULL")
    )


def recover_reads(alignments: DataFrame) -> DataFrame:
    """Rebuild reads as sequenced from their primary records; ``position`` is the lowest line_id across mates."""
    reads = get_primary_alignments(
        alignments.withColumn("read_group", tags.text("RG")),
        ["strand", "seq", "qual", "read_group"],
    )
    is_reverse = F.col("strand") == "-"
    fragment_window = "OVER (PARTITION BY run_id, read_name, mate = 0)"
    return reads.where("seq != '*'").select(
        *READ_KEY,
        "read_group",
        *to_aliased_columns(
            seq=orient_sequence(normalize("seq"), is_reverse),
            qual=orient_qualities(F.expr("nullif(qual, '*')"), is_reverse),
            has_mate=f"count(*) {fragment_window} = 2",
            position=f"min(line_id) {fragment_window}",
        ),
    )


def xa_entry_to_fields(
    flag: Column, ambiguity_codes: bool = False
) -> dict[str, Column]:
    """Build the SAM field expressions for a record representing a row's XA ``entry``."""
    is_opposite_strand = F.expr("entry.strand != strand")
    return to_column_map(
        flag=flag,
        **{name: f"entry.{name}" for name in ("contig", "pos", "cigar", "nm")},
        tlen="0L",
        seq=orient_sequence("seq", is_opposite_strand, ambiguity_codes),
        qual=orient_qualities("qual", is_opposite_strand),
    )


def expand_alternatives(lines: DataFrame) -> DataFrame:
    """Explode each alignment's XA entries into secondary records, keeping every input line with ``entry_no`` 0."""
    flag = flags.compose(
        {flags.SECONDARY: "true", flags.REVERSE: "entry.strand = '-'"},
        f"flag & {_INHERITED_BITS}",
    )
    xa_fields = xa_entry_to_fields(flag) | to_column_map(
        mapq="0", tags=tags.compose({"NM:i": "entry.nm"})
    )
    is_xa_entry = F.col("entry_no") > 0
    entries = F.when(
        F.col("kind") == "alignment", F.array_prepend(tags.parse_xa_hits(), F.lit(None))
    )
    return (
        lines.withColumn("entry", F.explode_outer(entries))
        .withColumn("entry_no", F.expr("coalesce(entry.entry_no, 0)"))
        .withColumn("mate_contig", F.expr("if(mate_contig = '=', contig, mate_contig)"))
        .withColumns(
            {
                name: F.when(is_xa_entry, value).otherwise(F.col(name))
                for name, value in xa_fields.items()
            }
        )
        .drop("entry")
    )


def build_xa_tags(
    mapped: DataFrame, alt_placements: DataFrame, options: MemOptions
) -> DataFrame:
    """Count each parent record's secondary alignments and list them in ``xa``, unless they exceed the limit."""
    scored = with_read_clips(mapped.where("score IS NOT NULL")).select(
        *READ_KEY,
        *["line_id", "score", "contig"],
        *to_aliased_columns(
            is_secondary=flags.has_any(flags.SECONDARY),
            q="struct(clip5 AS q_start, read_len - clip3 AS q_end)",
            entry=tags.format_xa_entry(F.col("cigar")),
        ),
    )
    scored = materialize(scored, "scored-lines")
    # Only the best record per read interval can be a parent, which bounds join fan-out for repeated read names.
    parent_candidates = (
        scored.where("NOT is_secondary")
        .groupBy(*READ_KEY, F.col("q").alias("other"))
        .agg(F.expr("max(struct(score, -line_id AS earliness)) AS parent"))
    )
    alternatives = (
        with_alt_marks(scored.where("is_secondary"), alt_placements)
        .join(parent_candidates, READ_KEY)
        .where(overlaps_on_read(options.rival_overlap, "q", "other"))
        .groupBy("line_id", "score", "entry", "is_alt")
        .agg(F.max("parent").alias("parent"))
        .where(
            compare_fraction("score", ">=", options.alternative_ratio, "parent.score")
        )
        .selectExpr(
            "-parent.earliness AS parent_id",
            "is_alt",
            "struct(-score, line_id, entry) AS listing",
        )
    )
    counts = alternatives.groupBy("parent_id").agg(
        *to_aliased_columns(n_alternatives="int(count(*))", has_alt="max(is_alt)")
    )
    limit = (
        f"if(has_alt, {options.max_alternatives_with_alt}, {options.max_alternatives})"
    )
    within_limit = counts.where(f"n_alternatives <= {limit}")
    xa_tags = alternatives.join(
        repartition_for_skew_join(within_limit), "parent_id", "left_semi"
    ).groupBy("parent_id")
    xa_tags = xa_tags.agg(
        *to_aliased_columns(
            xa="array_join(sort_array(collect_list(listing)).entry, '')"
        )
    )
    return counts.join(xa_tags, "parent_id", "left").withColumnRenamed(
        "parent_id", "line_id"
    )


def build_sa_tags(mapped: DataFrame, alt_placements: DataFrame) -> DataFrame:
    """Return ``n_pieces``, capped ``mapq`` and ``sa`` (the other segments) for each segment of a split read."""
    segments = (
        mapped.where(flags.has_none(flags.SECONDARY))
        .groupBy(*READ_KEY, "flag", "contig", "ref_start", "strand", "cigar")
        .agg(
            *to_aliased_columns(
                line_id="min(line_id)",
                mapq="min_by(mapq, line_id)",
                nm="min_by(nm, line_id)",
            )
        )
        .withColumn("is_later", F.expr(flags.has_any(flags.SUPPLEMENTARY)))
    )
    read_window = f"OVER (PARTITION BY {', '.join(READ_KEY)})"
    return (
        with_alt_marks(segments, alt_placements)
        .withColumns(
            to_column_map(
                n_pieces=f"int(count(*) {read_window})",
                first=f"min(struct(is_later, line_id, mapq)) {read_window}",
            )
        )
        .where("n_pieces > 1")
        .withColumn("mapq", F.expr("if(is_alt, mapq, least(mapq, first.mapq))"))
        .withColumn("entry", tags.format_sa_entry(F.col("cigar")))
        .withColumn(
            "pieces",
            F.expr(
                f"sort_array(collect_list(struct(is_later, line_id, entry)) {read_window})"
            ),
        )
        .withColumn(
            "sa",
            F.expr(
                "array_join(filter(pieces, piece -> piece.line_id != line_id).entry, '')"
            ),
        )
        .select("line_id", "n_pieces", "mapq", "sa")
    )


def recompute_edit_tags(mapped: DataFrame, index: ReferenceIndex) -> DataFrame:
    """Recompute ``nm`` and ``md`` for alignments with a sequence and in reference bounds; flag stale ``stored_nm``."""
    records = mapped.where("seq != '*'").select(
        *["line_id", "contig", "cigar"],
        *to_aliased_columns(
            seq=normalize("seq"),
            stored_nm="nm",
            window_start="ref_start",
            window_end="ref_end",
        ),
    )
    contig_lengths = index.contigs.selectExpr("contig AS known_contig", "n_bases")
    records = records.join(
        contig_lengths,
        F.expr("contig = known_contig AND window_end <= n_bases"),
        "left_semi",
    )
    with_bases = fetch_windows(records, index.tiles, ["line_id"]).select(
        "line_id",
        "stored_nm",
        "seq",
        "window",
        cigar.operations("cigar").alias("operations"),
    )
    compared = apply_kernel(
        with_bases,
        alignment.compare_by_cigar,
        "nm int, md string",
        ["seq", "window", "operations"],
    )
    return compared.selectExpr(
        "line_id", "nm", "md", "stored_nm", "coalesce(stored_nm != nm, false) AS stale"
    )


def count_unknown_bases(mapped: DataFrame, ambiguous_regions: DataFrame) -> DataFrame:
    """Count the ambiguous reference bases and regions each alignment overlaps, omitting alignments with none."""
    regions = ambiguous_regions.selectExpr(
        "contig", "ref_start AS region_start", "ref_start + n_bases AS region_end"
    )
    return (
        overlap_join(
            mapped.select("line_id", "contig", "ref_start", "ref_end"), regions
        )
        .groupBy("line_id")
        .agg(*to_aliased_columns(n_ambiguous="sum(overlap)", n_holes="count(*)"))
        .withColumn("unreliable", F.col("n_ambiguous") > MAX_RELIABLE_AMBIGUOUS)
    )


def with_coordinate_order(
    alignments: DataFrame, contigs: DataFrame, tie_breakers: Sequence[str]
) -> DataFrame:
    """Add ``sort_no``, the row number within each run by reference order, position, strand and ``tie_breakers``.

    Records without a known contig sort last, ordered only by ``tie_breakers``.
    """
    keyed = alignments.join(
        contigs.select("contig", "contig_no"), "contig", "left"
    ).withColumns(
        to_column_map(
            contig_order=f"coalesce(contig_no, {2**63 - 1}L)",
            place_order=f"if(contig_no IS NULL, 0, 2 * pos + int({flags.has_any(flags.REVERSE)}))",
        )
    )
    numbered = with_sort_numbers(
        keyed, ["run_id"], ["contig_order", "place_order", *tie_breakers], "sort_no"
    )
    return numbered.select(*alignments.columns, "sort_no")


def summarize_mapping(alignments: DataFrame) -> DataFrame:
    """Aggregate mapping statistics by run, contig and strand, with contig and run subtotals. Each read counts once."""
    records = alignments.withColumns(
        to_column_map(
            contig="if(mapped, contig, '*')",
            strand="if(mapped, strand, '*')",
            n_bases="if(seq = '*', 0, length(seq))",
        )
    )
    is_split = F.expr(
        f"max(mapped AND {flags.has_any(flags.SUPPLEMENTARY)}) AS is_split"
    )
    reads = get_primary_alignments(
        records, ["contig", "strand", "mapped", "flag", "mapq", "n_bases"], is_split
    )
    counts = {
        "n_reads": "count(*)",
        "n_bases": "sum(n_bases)",
        "n_mapped": "count_if(mapped)",
        "n_proper": f"count_if(mapped AND {flags.has_any(flags.PROPER)})",
        "n_singletons": f"count_if(mapped AND {flags.has_any(flags.PAIRED)} AND {flags.has_any(flags.MATE_UNMAPPED)})",
        "n_confident": f"count_if(mapped AND mapq >= {CONFIDENT_MAPQ})",
        "n_split": "count_if(mapped AND is_split)",
    }
    keys = ["run_id", "contig", "strand"]
    strand_stats = reads.groupBy(*keys).agg(
        *to_aliased_columns(**counts, mapq_sum="sum(if(mapped, mapq, 0))")
    )
    rollup = strand_stats.groupingSets([keys, keys[:2], keys[:1]], *keys).agg(
        F.grouping_id().alias("omitted"),
        *(F.sum(name).alias(name) for name in [*counts, "mapq_sum"]),
    )
    return rollup.selectExpr(
        "run_id",
        "decode(omitted, 0, 'strand', 1, 'contig', 'run') AS level",
        "coalesce(contig, 'all') AS contig",
        "coalesce(strand, 'all') AS strand",
        *counts,
        "try_divide(mapq_sum, n_mapped) AS mean_mapq",
    )
