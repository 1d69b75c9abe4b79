"""Local long-read aligner: emits one record per aligned read segment, clipped to maximize the score."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readflow.aligners.result import AlignmentResult
from readflow.functions import tags
from readflow.functions.arithmetic import to_column_map, to_aliased_columns
from readflow.functions.geometry import (
    LOCUS_STRUCT,
    orientation,
    opposite_strand,
    outer_size,
)
from readflow.operators import extension, insert_size, pairing, records
from readflow.operators.hits import drop_redundant, resolve_overlaps, sw_mapq
from readflow.operators.mates import TEMPLATE_KEY, mate_value_sql
from readflow.operators.portions import process_in_portions, split_reads_into_portions
from readflow.operators.reads import min_score_sql
from readflow.options import SwOptions
from readflow.session import repartition_for_compute
from readflow.sources.index import ReferenceIndex
from readflow.sources.storage import materialize

_MAPQ_FROM_MATE = (
    20  # MAPQ bonus for a properly paired read; never raises it above the mate's MAPQ
)
_SURE_ANCHORS = 5  # scan support is ignored if every alignment of a read has at least this many anchors
_TAGS = {
    "AS:i": "score",
    "XS:i": "sub_score",
    "XF:i": "support",
    "XE:i": "n_anchors",
    "NM:i": "nm",
    "XN:i": records.unknown_reference_bases_sql(),
    "XI:i": "nullif(n_tied, 0) + 1",  # number of equal-scoring hits found
    "XT:i": "found_by_mate",  # 1 if found by mate rescue, 3 if the search window also has a second hit
    "RG:Z": "read_group",
}


def align(
    reads: DataFrame,
    index: ReferenceIndex,
    runs: DataFrame | None,
    options: SwOptions,
    paired: bool,
) -> AlignmentResult:
    """Align reads. Mate rescue places a read near its mapped mate if it is unmapped or aligns comparably well there."""
    lines = process_in_portions(
        lambda batch: _find_alignments(batch, index, options),
        "lines",
        split_reads_into_portions(reads, index, options),
    )
    reports = {}
    if paired:
        lines = materialize(lines, "lines")
        models = materialize(
            insert_size.estimate_sw_models(lines, options), "size-models"
        )
        lines = materialize(
            _pair_alignments(lines, reads, models, index, options), "paired-lines"
        )
        rescue_counts = to_aliased_columns(
            n_rescued="count_if(is_moved AND NOT was_mapped)",
            n_moved="count_if(is_moved AND was_mapped)",
        )
        reports = {
            "size_models": models,
            "mate_search": lines.groupBy("run_id").agg(*rescue_counts),
        }

    lines = (
        lines.where("contig IS NOT NULL")
        .withColumns(
            to_column_map(
                role="if(line_no = 0, 'primary', 'supplementary')",
                hard_clip=str(options.hard_clip),
            )
        )
        .withColumn(
            "role", F.expr(records.flag_role_sql(options.supplementary_as_secondary))
        )
        .select(
            *records.LINE_COLUMNS,
            "score",
            "sub_score",
            "support",
            "n_anchors",
            "n_tied",
            "found_by_mate",
        )
    )
    reads = reads.withColumn(
        "comment", F.when(F.lit(options.carry_comment), tags.comment_as_tag("comment"))
    )
    return AlignmentResult(
        records.build_sam_records(reads, lines, _TAGS, paired, inherit_place=False),
        reports,
    )


def _find_alignments(
    reads: DataFrame, index: ReferenceIndex, options: SwOptions
) -> DataFrame:
    hits = extension.find_hits(reads, index, options, use_alt=False).where(
        f"score >= {min_score_sql(options)}"
    )
    hits = repartition_for_compute(hits, "read_id").withColumn(
        "scans", F.expr("bit_or(scans) OVER (PARTITION BY read_id, hit_id)")
    )
    lines = resolve_overlaps(drop_redundant(hits, options), options).withColumns(
        to_column_map(
            line_no="row_number() OVER (PARTITION BY read_id ORDER BY hit_rank) - 1",
            support=f"if(min(n_anchors) OVER (PARTITION BY read_id) >= {_SURE_ANCHORS}, 0, scans)",
            sub_score="if(n_tied > 0, score, sub_score)",
            found_by_mate="int(NULL)",
            proper="false",
        )
    )
    return lines.withColumn("mapq", sw_mapq(options))


def _pair_alignments(
    lines: DataFrame,
    reads: DataFrame,
    models: DataFrame,
    index: ReferenceIndex,
    options: SwOptions,
) -> DataFrame:
    read_columns = ["read_id", *TEMPLATE_KEY, "mate", "read_len"]
    lines = (
        reads.select(*read_columns)
        .join(lines.drop(*read_columns[1:]), "read_id", "left")
        .fillna(0, ["line_no", "mapq", "sub_score", "support", "n_anchors"])
        .join(models.select("run_id", "high"), "run_id", "left")
    )
    primary_alignment = "if(line_no = 0 AND contig IS NOT NULL, struct(contig, strand, ref_start, ref_end, mapq), NULL)"
    mate = F.expr(mate_value_sql(primary_alignment))
    is_proper_pair = f"""coalesce(line_no = 0 AND contig = other.contig AND {orientation(LOCUS_STRUCT, "other")} = 'FR'
        AND {outer_size(LOCUS_STRUCT, "other")} <= high, false)"""
    lines = lines.withColumn("other", mate)
    can_rescue = f"{options.rescue_mates} AND other IS NOT NULL AND high IS NOT NULL"
    needs_rescue = f"{can_rescue} AND line_no = 0 AND NOT {is_proper_pair}"
    search_windows = lines.where(needs_rescue).selectExpr(
        "read_id",
        "read_len",
        "other.contig",
        f"{opposite_strand('other.strand')} AS strand",
        "if(other.strand = '+', other.ref_start, other.ref_end - high) AS search_start",
        "search_start + high AS search_end",
    )
    rescue_hits = extension.search_intervals(
        search_windows, reads, index, options
    ).where(f"score >= {min_score_sql(options)}")

    # Move a mapped read only if the score drops by at most one difference and its mate's MAPQ is at least as high.
    gain = f"""CASE WHEN contig IS NULL THEN rescue.score
        WHEN mapq <= other.mapq AND {outer_size("rescue", "other")} <= high
        THEN rescue.score - score + {options.scoring.one_difference} END"""
    with_rescues = (
        pairing.apply_mate_rescues(lines, rescue_hits, gain)
        .withColumn("other", mate)
        .withColumn("proper", F.expr(is_proper_pair))
    )
    mapq = f"""CASE WHEN is_moved THEN least({_MAPQ_FROM_MATE}, other.mapq)
        WHEN proper AND move_gain IS NULL THEN greatest(mapq, least(mapq + {_MAPQ_FROM_MATE}, other.mapq))
        ELSE mapq END"""
    updated_columns = to_column_map(
        mapq=f"if(is_moved AND rescue.tandem_score >= score, 0, {mapq})",
        n_anchors="if(is_moved, rescue.n_anchors, n_anchors)",
        support="if(is_moved, 0, support)",
        found_by_mate="if(is_moved, if(rescue.tandem_score > 0, 3, 1), NULL)",
    )
    return with_rescues.withColumns(updated_columns).drop("other", "rescue")
