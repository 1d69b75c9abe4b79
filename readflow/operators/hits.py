"""Per-read hit selection: redundancy filtering, primary and secondary assignment, and mapping quality.

Stored hits with the same position and score (``FINDING_KEY``) are deduplicated before being partitioned by read.
All later steps group by read_id.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readflow.functions.arithmetic import (
    clamp_sql,
    compare_fraction,
    to_column_map,
    to_aliased_columns,
    round_sql,
)
from readflow.kernels import covers
from readflow.kernels.batches import apply_kernel
from readflow.operators.greedy import (
    fold_groups,
    greedy_filter_sql,
    interval_fields,
    has_min_overlap_sql,
    with_islands,
    with_rank,
)
from readflow.operators.reads import min_score_sql
from readflow.options import MemOptions, SearchOptions, SwOptions
from readflow.session import repartition_for_compute

MAX_MAPQ = 60
MAX_SW_MAPQ = 250
PHRED_PER_SCORE = (
    6.02  # each additional matching base makes a position four times as likely
)
PHRED_PER_LOG = 4.343  # 10 / ln(10)
FINDING_KEY = [
    "read_id",
    "contig",
    "strand",
    "ref_start",
    "ref_end",
    "q_start",
    "q_end",
    "score",
]

_IS_USABLE = """coalesce(contig IS NOT NULL AND strand IN ('+', '-') AND score > 0
    AND q_start >= 0 AND q_start < q_end AND q_end <= read_len AND ref_start >= 0 AND ref_start < ref_end, false)"""


def validate_hits(hits: DataFrame, searched_reads: DataFrame) -> DataFrame:
    """Join stored hits to their read's template, length and repeat fraction, and add the ``usable`` flag."""
    reads = searched_reads.selectExpr(
        *["read_id", "run_id", "template_no", "mate"],
        "length(seq) AS read_len",
        "if(repeat_frac BETWEEN 0 AND 1, repeat_frac, 0D) AS repeat_frac",
    )
    filled = hits.fillna(0, ["tandem_score", "n_anchors"])
    return filled.join(reads, "read_id", "left").withColumn(
        "usable", F.expr(_IS_USABLE)
    )


def deduplicate_hits(candidate_hits: DataFrame) -> DataFrame:
    """Deduplicate hits on ``FINDING_KEY`` and repartition by read, keeping the lowest id as only it can be selected.

    Adds ``n_copies``, the ``scans`` bitmask (1 forward, 2 backward) and ``has_origin`` (any duplicate has ``is_origin``).
    """
    first_hit_aggs = {
        name: f"min_by({name}, hit_id)"
        for name in ("tandem_score", "n_anchors", "is_origin")
    }
    summary_aggs = to_aliased_columns(
        n_copies="int(count(DISTINCT hit_id))",
        scans="bit_or(if(scan_no = 2, 2, 1))",
        has_origin="max(is_origin <=> true)",
    )
    return repartition_for_compute(
        candidate_hits.groupBy(*FINDING_KEY).agg(
            *to_aliased_columns(hit_id="min(hit_id)", **first_hit_aggs), *summary_aggs
        ),
        "read_id",
    )


def get_usable_hits(candidate_hits: DataFrame, searched_reads: DataFrame) -> DataFrame:
    """Return the distinct stored hits that pass validation."""
    return (
        validate_hits(candidate_hits.distinct(), searched_reads)
        .where("usable")
        .drop("usable")
    )


def get_usable_findings(
    candidate_hits: DataFrame, searched_reads: DataFrame, *summary_columns: str
) -> DataFrame:
    """Return the usable rows of ``deduplicate_hits``, dropping the summary columns that were not requested."""
    columns_to_drop = {"n_copies", "scans", "has_origin"} - set(summary_columns)
    return (
        validate_hits(deduplicate_hits(candidate_hits), searched_reads)
        .where("usable")
        .drop("usable", *columns_to_drop)
    )


def filter_in_bounds(hits: DataFrame, contigs: DataFrame) -> DataFrame:
    """Keep the hits that lie within a reference contig."""
    contig_lengths = contigs.selectExpr(
        "contig AS known_contig", "n_bases AS contig_len"
    )
    return hits.join(
        contig_lengths,
        F.expr("contig = known_contig AND ref_end <= contig_len"),
        "left_semi",
    )


def hit_type(n_best: str) -> str:
    """Return SQL that maps the number of best hits to N (none), U (unique) or R (repeat)."""
    return f"CASE {n_best} WHEN 0 THEN 'N' WHEN 1 THEN 'U' ELSE 'R' END"


def count_hits(
    candidate_hits: DataFrame, searched_reads: DataFrame, options: SearchOptions
) -> DataFrame:
    """Count the best, other, reportable and unusable hits per read, including reads without hits."""
    deduped_hits = validate_hits(deduplicate_hits(candidate_hits), searched_reads)
    deduped_hits = deduped_hits.withColumn(
        "best_score", F.expr("max(if(usable, score, NULL)) OVER (PARTITION BY read_id)")
    )
    counts = {
        "n_best": "count_if(usable AND score = best_score)",
        "n_other": "count_if(usable AND score < best_score)",
        "n_reportable": f"count_if(usable AND score >= {options.min_score})",
        "n_unusable": "sum(if(usable, 0, n_copies))",
    }
    totals = deduped_hits.groupBy("read_id", "best_score").agg(
        *to_aliased_columns(**counts)
    )
    reads_with_counts = (
        searched_reads.select("read_id", "read_name")
        .join(totals, "read_id", "left")
        .fillna(0, list(counts))
    )
    return reads_with_counts.withColumn("hit_type", F.expr(hit_type("n_best")))


def with_scan_support(deduped_hits: DataFrame) -> DataFrame:
    """Add ``support``: a deduplicated hit's ``scans``, or 0 if the backward scan found nothing for its read."""
    return deduped_hits.withColumn(
        "support", F.expr("if(max(scans) OVER (PARTITION BY read_id) >= 2, scans, 0)")
    )


def _apply_cover_kernel(
    hits: DataFrame,
    kernel: Callable,
    returns: str,
    keys: Sequence[str],
    order: Sequence[str],
    bounds: Sequence[str],
) -> DataFrame:
    """Apply a ``covers`` kernel to the hits grouped by ``keys``. The result is partitioned by the first key."""
    group_by, *other_keys = keys
    prepared = repartition_for_compute(hits, group_by).selectExpr("*", *bounds)
    bound_columns = prepared.columns[len(hits.columns) :]
    marked = apply_kernel(
        prepared,
        kernel,
        returns,
        bound_columns,
        group_by=group_by,
        order=[*other_keys, *order],
        keys=keys,
    )
    return repartition_for_compute(marked, group_by)


def mark_redundant(hits: DataFrame, options: SearchOptions) -> DataFrame:
    """Add ``absorbed_by``: the id of a better, retained hit at nearly the same read and contig position, if any."""
    bounds = [
        field
        for axis in ("ref", "q")
        for field in interval_fields(axis, options.redundant_overlap, True)[2:]
    ]
    keys = ["read_id", "contig", "strand"]
    tiebreakers = ["hit_id", "ref_start", "ref_end", "q_start", "q_end"]
    # A hit found twice has the same id both times, so the remaining columns break the tie.
    order = [
        "-score",
        *tiebreakers,
        *(name for name in hits.columns if name not in {*keys, *tiebreakers}),
    ]
    return _apply_cover_kernel(
        hits,
        covers.absorb_hits,
        f"absorbed_by {dict(hits.dtypes)['hit_id']}",
        keys,
        order,
        bounds,
    )


def mark_redundant_with_duplicates(
    hits: DataFrame, deduped_hits: DataFrame, options: SearchOptions
) -> DataFrame:
    """Add ``absorbed_by`` to every stored hit. Duplicates inherit their deduplicated hit's value, or else its id."""
    retained_ids = mark_redundant(deduped_hits, options).selectExpr(
        *FINDING_KEY, "coalesce(absorbed_by, hit_id) AS keeper"
    )
    return (
        hits.join(retained_ids, FINDING_KEY)
        .withColumn("absorbed_by", F.expr("nullif(keeper, hit_id)"))
        .drop("keeper")
    )


def drop_redundant(hits: DataFrame, options: SearchOptions) -> DataFrame:
    """Drop the hits that are redundant with a better hit."""
    return (
        mark_redundant(hits, options).where("absorbed_by IS NULL").drop("absorbed_by")
    )


def mark_primary(
    hits: DataFrame, options: SearchOptions, keys: tuple[str, ...] = ("read_id",)
) -> DataFrame:
    """Rank each read's hits and assign a parent to those that cover the same read interval as a better hit.

    ALT hits compete with all hits, and non-ALT hits only with each other, so an ALT copy never demotes a hit on
    the primary assembly. Adds ``hit_rank``, ``parent_id``, ``parent_score``, ``sub_score`` (the best child score),
    ``n_close``, ``alt_score``, and ``family_id``, which a hit shares with its parent in the ranking of all hits.
    ``sibling_no`` is the 0-based rank within a family, numbered separately for ALT and non-ALT hits.
    ``family_score`` is the best score in the family.
    """
    dtypes = dict(hits.dtypes)
    returns = f"""hit_rank int, parent_id {dtypes["hit_id"]}, parent_score {dtypes["score"]},
        family_id {dtypes["hit_id"]}, family_score {dtypes["score"]}, alt_score {dtypes["score"]},
        sub_score int, n_close int, sibling_no int"""
    kernel = partial(covers.rank_hits, close=options.scoring.one_difference)
    bounds = interval_fields("q", options.rival_overlap)[2:]
    return _apply_cover_kernel(
        hits, kernel, returns, keys, ["-score", "is_alt", "hit_id"], bounds
    )


def mapq_sql(sub_score: str, options: SearchOptions) -> str:
    """Return SQL for a marked hit's MAPQ: its margin over the second-best score, scaled by identity, length and repeats."""
    match = options.scoring.match
    mismatch = options.scoring.mismatch
    second_best = f"greatest(tandem_score, if({sub_score} = 0, {options.seed_score}, {sub_score}))"
    length = "double(greatest(q_end - q_start, ref_end - ref_start))"
    identity = f"1 - ({length} * {match} - score) / ({match + mismatch} * {length})"
    damping = f"pow({identity}, 2) * if({length} >= 50, 3 / ln({length}), 1)"
    raw_mapq = round_sql(
        f"least({PHRED_PER_SCORE}D * (score - {second_best}) / {match} * pow({damping}, 2), 1e9)"
    )
    quality = clamp_sql(
        f"{raw_mapq} - {round_sql(f'{PHRED_PER_LOG}D * ln(n_close + 1)')}", 0, MAX_MAPQ
    )
    return (
        f"if({second_best} >= score, 0, {round_sql(f'{quality} * (1 - repeat_frac)')})"
    )


def with_roles_and_mapq(marked_hits: DataFrame, options: MemOptions) -> DataFrame:
    """Add ``line_no``, ``role`` and ``mapq`` to marked hits. All three are null for hits that are not reported."""
    meets_drop_ratio = compare_fraction(
        "score", ">=", options.drop_ratio, "parent_score"
    )
    is_reportable_secondary = (
        f"NOT is_alt AND {meets_drop_ratio}" if options.report_secondary else "false"
    )
    line_window = "OVER (PARTITION BY read_id, reported ORDER BY is_alt, hit_rank)"
    return (
        marked_hits.withColumns(
            to_column_map(
                reported=f"score >= {options.min_score} AND (parent_id IS NULL OR {is_reportable_secondary})",
                own_mapq=f"if(parent_id IS NULL, {mapq_sql('sub_score', options)}, 0)",
            )
        )
        .withColumns(
            to_column_map(
                line_no=f"if(reported, row_number() {line_window} - 1, NULL)",
                cap=f"first(own_mapq) {line_window}",
            )
        )
        .withColumns(
            to_column_map(
                role="""CASE WHEN NOT reported THEN NULL WHEN parent_id IS NOT NULL THEN 'secondary'
                    WHEN line_no = 0 THEN 'primary' ELSE 'supplementary' END""",
                mapq="if(reported, if(is_alt, own_mapq, least(own_mapq, cap)), NULL)",
            )
        )
        .drop("reported", "own_mapq", "cap")
    )


def resolve_overlaps(hits: DataFrame, options: SwOptions) -> DataFrame:
    """Keep one hit per read interval, using the long-read aligner's rules.

    Adds ``hit_rank``, ``sub_score`` and ``n_tied``, the number of competing hits with the same score.
    """
    is_staggered = "(a.q_start - b.q_start) * (a.q_end - b.q_end) > 0"
    overlaps_on_ref = (
        "a.contig = b.contig AND a.ref_start < b.ref_end AND b.ref_start < a.ref_end"
    )
    is_conflict = (
        f"{has_min_overlap_sql('q')} AND NOT ({overlaps_on_ref} AND {is_staggered})"
    )
    result_expr = f"""if(array_contains(kept.place, b.place), named_struct(
        'sub_score', coalesce(array_max(filter(group, a -> a.place > b.place AND {is_conflict}).score), 0),
        'n_tied', size(filter(group, a -> a.score = b.score AND {has_min_overlap_sql("q")})) - 1), NULL)"""
    hits = with_rank(hits, "hit_rank", ["read_id"], ["-score", "hit_id"])
    marked = fold_groups(
        with_islands(hits, ["read_id"], "q", options.rival_overlap),
        keys=["read_id", "q_island"],
        order=["hit_rank"],
        fields=[
            "score",
            "contig",
            "ref_start",
            "ref_end",
            *interval_fields("q", options.rival_overlap),
        ],
        verdict=greedy_filter_sql(is_conflict, result_expr),
    )
    return (
        marked.where("verdict IS NOT NULL")
        .select("*", "verdict.*")
        .drop("verdict", "place", "q_island")
    )


def sw_mapq(options: SwOptions) -> Column:
    """Return the long-read aligner's mapping quality. Requires ``sub_score``, ``support`` and ``n_anchors``."""
    confidence = "if(support IN (1, 2), 0.5D, 1D) * if(n_anchors < 2, 0.2D, 1D)"
    score_margin = f"(score - greatest(sub_score, {min_score_sql(options)}))"
    mapq = round_sql(
        f"{confidence} * {score_margin} * (250 / score + 0.03D / {options.scoring.match})"
    )
    return F.expr(clamp_sql(mapq, 0, MAX_SW_MAPQ))
