"""Default aligner: extends maximal exact matches into local alignments, for reads of any length."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readflow.aligners.result import AlignmentResult
from readflow.functions.arithmetic import to_column_map
from readflow.operators import extension, insert_size, pairing, records
from readflow.operators.hits import drop_redundant, mark_primary, with_roles_and_mapq
from readflow.operators.portions import (
    process_in_portions,
    split_reads_into_portions,
    materialize_portions,
)
from readflow.options import MemOptions
from readflow.session import repartition_for_compute
from readflow.sources.index import ReferenceIndex
from readflow.sources.storage import materialize

# Total hits scale with reads times repeat copies, so only this many batches are materialized; the rest are recomputed.
_STORED_PORTIONS = 8

_TAGS = {
    "NM:i": "nm",
    "MD:Z": "md",
    "AS:i": "coalesce(score, 0)",
    "XS:i": "if(score IS NULL, 0, runner_up)",
    "RG:Z": "read_group",
    "SA:Z": "sa",
    "pa:f": "cast(score / alt_score AS decimal(4, 3))",
    "XA:Z": "xa",
}


def align(
    reads: DataFrame,
    index: ReferenceIndex,
    runs: DataFrame | None,
    options: MemOptions,
    paired: bool,
) -> AlignmentResult:
    """Align reads. For pairs, estimate insert sizes per run, rescue missing mates and select both mates' hits jointly."""

    def find_batch_hits(batch: DataFrame) -> DataFrame:
        hits = extension.find_hits(
            batch, index, options, use_alt=not options.ignore_alt
        )
        return drop_redundant(repartition_for_compute(hits, "read_id"), options)

    def align_single_end(batch: DataFrame) -> DataFrame:
        marked = mark_primary(find_batch_hits(batch), options).where(
            records.affects_output_sql(options)
        )
        scored = with_roles_and_mapq(marked, options).withColumn("proper", F.lit(False))
        return to_sam_records(batch, scored, index, options, paired)

    batches = split_reads_into_portions(reads, index, options)
    if not paired:
        return AlignmentResult(
            process_in_portions(align_single_end, "records", batches)
        )

    # Each insert size model is fitted on all pairs in its run, so every batch must be searched before pairing starts.
    hits_by_batch = materialize_portions(
        find_batch_hits, "hits", batches[:_STORED_PORTIONS]
    ) + [None] * len(batches[_STORED_PORTIONS:])

    def measure_insert_sizes(
        batch: DataFrame, stored_hits: DataFrame | None
    ) -> DataFrame:
        return insert_size.measure_unique_pairs(
            find_batch_hits(batch) if stored_hits is None else stored_hits, options
        )

    insert_sizes = process_in_portions(
        measure_insert_sizes, "pair-sizes", batches, hits_by_batch
    )
    fitted_models = materialize(
        insert_size.fit_orientation_models(insert_sizes), "learned-sizes"
    )
    models = materialize(
        insert_size.resolve_effective_models(fitted_models, runs), "size-models"
    )

    def align_paired_end(batch: DataFrame, stored_hits: DataFrame | None) -> DataFrame:
        hits = (
            materialize(find_batch_hits(batch), "hits")
            if stored_hits is None
            else stored_hits
        )
        if options.rescue_mates:
            hits = drop_redundant(
                _add_rescued_hits(hits, batch, models, index, options), options
            )
        scored = materialize(
            with_roles_and_mapq(mark_primary(hits, options), options), "rated-hits"
        )
        selected = repartition_for_compute(
            pairing.choose_placements(
                scored, models, options, records.affects_output_sql(options)
            ),
            "read_id",
        )
        return to_sam_records(batch, selected, index, options, paired)

    return AlignmentResult(
        process_in_portions(align_paired_end, "records", batches, hits_by_batch),
        {"learned_sizes": fitted_models, "size_models": models},
    )


def _add_rescued_hits(
    hits: DataFrame,
    reads: DataFrame,
    models: DataFrame,
    index: ReferenceIndex,
    options: MemOptions,
) -> DataFrame:
    search_windows = pairing.plan_rescues(hits, reads, models, options).drop(
        "anchor_hit_id", "ref_end", "orientation"
    )
    search_windows = index.with_alt_marks(
        search_windows.distinct(), use_alt=not options.ignore_alt
    )
    rescue_hits = extension.search_intervals(search_windows, reads, index, options)
    all_hits = repartition_for_compute(
        hits.unionByName(rescue_hits, allowMissingColumns=True), "read_id"
    )
    return all_hits.withColumn(
        "repeat_frac",
        F.expr("coalesce(max(repeat_frac) OVER (PARTITION BY read_id), 0)"),
    )


def to_sam_records(
    reads: DataFrame,
    scored: DataFrame,
    index: ReferenceIndex,
    options: MemOptions,
    paired: bool,
) -> DataFrame:
    """Build SAM records from scored hits, which must already have CIGARs and be partitioned by read."""
    lines = records.with_sa_tags(
        records.with_alternatives(scored, options)
    ).withColumns(
        to_column_map(
            hard_clip=f"role != 'primary' AND NOT is_alt AND {not options.soft_clip_supplementary}",
            is_secondary="role = 'secondary'",
            runner_up="if(is_secondary, NULL, greatest(parent_score, sub_score, tandem_score))",
            alt_score="if(role = 'secondary', NULL, alt_score)",
            xa=f"if({options.report_secondary}, NULL, xa)",
            role=records.flag_role_sql(options.supplementary_as_secondary),
        )
    )
    lines = lines.select(
        *records.LINE_COLUMNS,
        "is_alt",
        "is_secondary",
        "score",
        "runner_up",
        "alt_score",
        "sa",
        "xa",
    )
    tag_values = _TAGS
    if options.tag_contig_comment:
        comments = index.contigs.selectExpr(
            "contig", "replace(comment, '\\t', ' ') AS contig_comment"
        )
        lines = lines.join(comments, "contig")
        tag_values = _TAGS | {"XR:Z": "contig_comment"}
    reads = reads.withColumn(
        "comment", F.expr(f"if({options.carry_comment}, comment, NULL)")
    )
    secondary_overrides = to_column_map(
        seq="if(is_secondary, NULL, seq)", qual="if(is_secondary, NULL, qual)"
    )
    return records.build_sam_records(reads, lines, tag_values, paired).withColumns(
        secondary_overrides
    )
