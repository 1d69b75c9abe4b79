"""Mate pairing based on per-run fragment-size models, and rescue of missing mates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readflow.functions.arithmetic import (
    clamp_sql,
    to_column_map,
    to_aliased_columns,
    normal_tail_probability,
    round_sql,
)
from readflow.functions.geometry import (
    LOCUS_STRUCT,
    distance,
    five_prime,
    orientation,
    opposite_strand,
)
from readflow.operators.hits import MAX_MAPQ, PHRED_PER_LOG, PHRED_PER_SCORE, mapq_sql
from readflow.operators.mates import TEMPLATE_KEY
from readflow.operators.skew import repartition_for_skew_join
from readflow.options import MemOptions

BIN_BITS = 12
SCORE_PER_LOG = 0.721  # 1 / ln(4)
_TEMPLATE_WINDOW = f"PARTITION BY {', '.join(TEMPLATE_KEY)}"


def _with_expected_mate(hits: DataFrame, models: DataFrame) -> DataFrame:
    """Join each hit to its run's models and add the mate's expected strand and 5' position range."""
    return hits.join(models, "run_id").withColumns(
        to_column_map(
            origin=five_prime(LOCUS_STRUCT),
            downstream="(orientation IN ('FF', 'FR')) = (strand = '+')",
            mate_strand=f"if(orientation IN ('FF', 'RR'), strand, {opposite_strand('strand')})",
            mate_low="if(downstream, origin + low, origin - high)",
            mate_high="if(downstream, origin + high, origin - low)",
        )
    )


def find_best_pairs(
    hits: DataFrame, models: DataFrame, options: MemOptions
) -> DataFrame:
    """Return each template's best concordant non-ALT pair, with the second-best score and suboptimal pair count.

    Hits are joined on (template, contig, strand, position bin), so only nearby hits are compared.
    """
    hits = hits.where("NOT is_alt")
    match_score = options.scoring.match
    mate1_hits = _with_expected_mate(hits.where("mate = 1"), models).selectExpr(
        *[
            *TEMPLATE_KEY,
            "contig",
            "mate_strand",
            "mate_low",
            "mate_high",
            "origin",
            "orientation",
            "mean",
            "std",
        ],
        "hit_id AS hit_id1",
        "score AS score1",
        f"explode(sequence(shiftright(mate_low, {BIN_BITS}), shiftright(mate_high, {BIN_BITS}))) AS bin",
    )
    mate2_hits = hits.where("mate = 2").selectExpr(
        *[
            *TEMPLATE_KEY,
            "contig",
            "strand AS mate_strand",
            "hit_id AS hit_id2",
            "score AS score2",
        ],
        f"{five_prime(LOCUS_STRUCT)} AS target",
        f"shiftright(target, {BIN_BITS}) AS bin",
    )
    fragment_size_score = f"{SCORE_PER_LOG}D * ln(2 * tails) * {match_score}"
    candidate_pairs = (
        mate1_hits.join(mate2_hits, [*TEMPLATE_KEY, "contig", "mate_strand", "bin"])
        .where("target BETWEEN mate_low AND mate_high")
        .withColumn("distance", F.expr("int(abs(target - origin))"))
        .withColumns(
            to_column_map(
                z="coalesce(try_divide(distance - mean, std), 0D)",
                tails=normal_tail_probability("z"),
            )
        )
        .selectExpr(
            *[*TEMPLATE_KEY, "hit_id1", "hit_id2", "orientation", "distance"],
            f"greatest(0, {round_sql(f'bigint(score1) + score2 + {fragment_size_score}')}) AS pair_score",
        )
    )
    pairs_by_score = candidate_pairs.groupBy(*TEMPLATE_KEY, "pair_score").agg(
        *to_aliased_columns(
            n="count(*)", first="min(struct(hit_id1, hit_id2, orientation, distance))"
        )
    )
    is_near_second_best = (
        f"s.pair_score >= second_score - {options.scoring.one_difference}"
    )
    return (
        pairs_by_score.groupBy(*TEMPLATE_KEY)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(pair_score, n, first)), false) AS scores"
            )
        )
        .withColumns(
            to_column_map(
                best="scores[0]",
                second_score="ifnull(get(scores, if(best.n > 1, 0, 1)).pair_score, 0)",
            )
        )
        .withColumn(
            "n_second",
            F.expr(
                f"aggregate(scores, -1L, (sum, s) -> sum + if({is_near_second_best}, s.n, 0))"
            ),
        )
        .select(
            *TEMPLATE_KEY, "best.first.*", "best.pair_score", "second_score", "n_second"
        )
    )


def tandem_mapq_cap_sql(options: MemOptions) -> str:
    """Return SQL for the mapping quality cap imposed by a shifted tandem copy at the hit's locus."""
    return f"greatest(0, {round_sql(f'{PHRED_PER_SCORE}D * (score - tandem_score) / {options.scoring.match}')})"


def choose_placements(
    rated_hits: DataFrame,
    models: DataFrame,
    options: MemOptions,
    filter_sql: str = "true",
) -> DataFrame:
    """Choose between each template's best pair and its mates' best unpaired hits.

    Returns the rated hits with a ``proper`` column. If the pair is chosen, its hits become the primary lines with
    their paired ``mapq``, and the only other lines retained are those on ALT contigs. All hits are considered for
    pairing, but only the best pair and hits matching ``filter_sql`` are returned. ``filter_sql`` must be true for
    hits without a parent.
    """
    match_score = options.scoring.match
    pairs = (
        find_best_pairs(rated_hits, models, options)
        .drop("orientation", "distance")
        .where(F.lit(options.pair_hits))
    )
    size_ranges = models.groupBy("run_id").agg(
        F.expr("collect_list(struct(orientation, low, high)) AS windows")
    )

    def sum_over_mates(value_sql: str) -> str:
        return " + ".join(
            f"max(if(mate = {mate}, {value_sql}, NULL)) OVER ({_TEMPLATE_WINDOW})"
            for mate in (1, 2)
        )

    templates = (
        rated_hits.join(repartition_for_skew_join(size_ranges), "run_id", "left")
        .join(pairs, TEMPLATE_KEY, "left")
        .where(f"{filter_sql} OR hit_id IN (hit_id1, hit_id2)")
        .withColumns(
            to_column_map(
                separate=f"{sum_over_mates('if(is_alt, NULL, bigint(score))')} - {options.unpaired_penalty}",
                repeat_mean=f"({sum_over_mates('repeat_frac')}) / 2",
                is_split=f"max(role <=> 'supplementary' AND NOT is_alt) OVER ({_TEMPLATE_WINDOW})",
                a=f"max(if(mate = 1 AND line_no = 0, {LOCUS_STRUCT}, NULL)) OVER ({_TEMPLATE_WINDOW})",
                b=f"max(if(mate = 2 AND line_no = 0, {LOCUS_STRUCT}, NULL)) OVER ({_TEMPLATE_WINDOW})",
            )
        )
    )
    raw_mapq = round_sql(
        f"{PHRED_PER_SCORE}D * (pair_score - greatest(second_score, separate)) / {match_score}"
    )
    pair_mapq = clamp_sql(
        f"{raw_mapq} - {round_sql(f'{PHRED_PER_LOG}D * ln(n_second + 1)')}", 0, MAX_MAPQ
    )
    is_concordant = f"""a.contig = b.contig AND exists(windows, w ->
        w.orientation = {orientation("a", "b")} AND {distance("a", "b")} BETWEEN w.low AND w.high)"""
    resolved_hits = templates.withColumns(
        to_column_map(
            wins="coalesce(pair_score > greatest(0, separate) AND NOT is_split AND mate IN (1, 2), false)",
            chosen="wins AND hit_id = if(mate = 1, hit_id1, hit_id2)",
            pair_mapq=round_sql(f"{pair_mapq} * (1 - repeat_mean)"),
            alone_mapq=f"if(chosen, {mapq_sql('coalesce(parent_score, sub_score)', options)}, NULL)",
            cap=tandem_mapq_cap_sql(options),
            proper=f"wins OR coalesce({options.pair_hits} AND {is_concordant}, false)",
        )
    )
    line_columns = to_column_map(
        mapq=f"if(chosen, least(greatest(alone_mapq, least(pair_mapq, alone_mapq + 40)), cap), mapq)",
        line_no="CASE WHEN chosen THEN 0 WHEN NOT wins THEN line_no WHEN is_alt THEN line_no + 1 END",
        role="""CASE WHEN chosen THEN 'primary' WHEN NOT wins THEN role
            WHEN is_alt AND role IS NOT NULL THEN 'supplementary' END""",
    )
    return resolved_hits.withColumns(line_columns).select(*rated_hits.columns, "proper")


def plan_rescues(
    hits: DataFrame, reads: DataFrame, models: DataFrame, options: MemOptions
) -> DataFrame:
    """Return mate rescue search intervals, one per high-scoring hit and model with no concordant mate hit.

    Each row has the anchor's ``anchor_hit_id``, contig and ``ref_end``, the model's ``orientation``, and the mate's
    read_id, read_len, strand and expected interval (``search_start`` to ``search_end``).
    """
    score_window = "OVER (PARTITION BY read_id ORDER BY score DESC, hit_id)"
    anchors = (
        hits.where("mate IN (1, 2)")
        .withColumns(
            to_column_map(
                rank=f"row_number() {score_window}", best=f"first(score) {score_window}"
            )
        )
        .where(
            f"rank <= {options.max_rescue_anchors} AND score >= best - {options.unpaired_penalty}"
        )
    )
    expected_mates = _with_expected_mate(anchors, models).selectExpr(
        *[*TEMPLATE_KEY, "contig", "ref_end", "orientation", "mate_low", "mate_high"],
        "hit_id AS anchor_hit_id",
        "3 - mate AS mate",
        "mate_strand AS strand",
    )
    join_keys = [*TEMPLATE_KEY, "mate", "contig", "strand"]
    existing_hits = hits.selectExpr(
        *(f"{key} AS found_{key}" for key in join_keys),
        f"{five_prime(LOCUS_STRUCT)} AS found_at",
    )
    join_condition = " AND ".join(
        [
            *(f"{key} = found_{key}" for key in join_keys),
            "found_at BETWEEN mate_low AND mate_high",
        ]
    )
    return (
        expected_mates.join(existing_hits, F.expr(join_condition), "left_anti")
        .join(
            reads.select(*TEMPLATE_KEY, "mate", "read_id", "read_len"),
            [*TEMPLATE_KEY, "mate"],
        )
        .select(
            *[
                "anchor_hit_id",
                "ref_end",
                "orientation",
                "read_id",
                "read_len",
                "contig",
                "strand",
            ],
            *to_aliased_columns(
                search_start="greatest(mate_low - if(strand = '+', 0, read_len - 1), 0)",
                search_end="mate_high + if(strand = '+', read_len, 1)",
            ),
        )
        .where("search_start < search_end")
    )


def apply_mate_rescues(
    lines: DataFrame, rescue_hits: DataFrame, gain_sql: str
) -> DataFrame:
    """Move at most one read per template to its best rescue hit near its mate.

    ``lines`` must have a line 0 for every read, mapped or not. ``gain_sql`` is evaluated on that line and its
    ``rescue`` hit; a null or negative value leaves the read in place. Adds ``rescue``, ``is_moved``, ``was_mapped``
    and the template's ``move_gain``.
    """
    placement_columns = [
        "contig",
        "strand",
        "ref_start",
        "ref_end",
        "q_start",
        "q_end",
        "cigar",
        "nm",
        "md",
    ]
    hit_struct = F.struct(
        "score", "hit_id", "n_anchors", "tandem_score", *placement_columns
    )
    best_rescues = rescue_hits.groupBy("read_id").agg(F.max(hit_struct).alias("rescue"))
    best_move = f"max(if(line_no = 0 AND gain >= 0, struct(gain, mate), NULL)) OVER ({_TEMPLATE_WINDOW})"
    return (
        lines.join(best_rescues, "read_id", "left")
        .withColumn("gain", F.expr(f"if(rescue IS NULL, NULL, {gain_sql})"))
        .withColumn("move", F.expr(best_move))
        .withColumns(
            to_column_map(
                is_moved="mate <=> move.mate",
                was_mapped="contig IS NOT NULL",
                move_gain="move.gain",
            )
        )
        .where("line_no = 0 OR NOT is_moved")
        .withColumns(
            to_column_map(
                **{
                    name: f"if(is_moved, rescue.{name}, {name})"
                    for name in ["score", *placement_columns]
                }
            )
        )
        .drop("gain", "move")
    )
