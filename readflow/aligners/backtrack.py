"""Short-read aligner: end-to-end alignment of cleaned reads with a bounded number of differences."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readflow.aligners.result import AlignmentResult
from readflow.functions import cigar, tags
from readflow.functions.arithmetic import (
    to_column_map,
    to_aliased_columns,
    normal_tail_probability,
    round_sql,
)
from readflow.functions.bases import count_ambiguous
from readflow.functions.geometry import opposite_strand
from readflow.kernels.alignment import align_in_windows
from readflow.operators import extension, insert_size, pairing, records
from readflow.operators.hits import MAX_MAPQ, PHRED_PER_LOG, hit_type
from readflow.operators.mates import TEMPLATE_KEY, mate_value_sql
from readflow.operators.placements import find_placements
from readflow.operators.reads import MIN_RESCUE_BASES, can_be_rescued, clean_reads
from readflow.options import BacktrackOptions
from readflow.sources.fastq import RECORD_KEY
from readflow.sources.index import ReferenceIndex
from readflow.sources.storage import materialize

# MAPQ of a unique best placement: with no other hits, at the difference limit, and with suboptimal hits.
_ALONE_MAPQ = 37
_AT_LIMIT_MAPQ = 25
_CONTESTED_MAPQ = 23
_ONLY_COMBINATION_MAPQ = 29
_COST_PER_PENALTY = 10
_MAX_SIZE_COST = 1000
# Mate rescue scoring: mismatch, gap open, gap extension and clipped base costs, and their Phred scale factor.
_MISMATCH_COST = 9
_GAP_COST = 13
_GAP_BASE_COST = 2
_CLIP_COST = 3
_PHRED_PER_COST = 8 / 3
_MAX_KNOWN_TYPE_AMBIGUOUS = 10

_TAGS = {
    "RG:Z": "read_group",
    "BC:Z": "barcode",
    "XC:i": "nullif(trimmed_len, read_len)",
    "XT:A": f"if({records.unknown_reference_bases_sql()} > {_MAX_KNOWN_TYPE_AMBIGUOUS}, 'N', found_as)",
    "NM:i": "nm",
    "XN:i": records.unknown_reference_bases_sql(),
    "SM:i": "own_mapq",
    "AM:i": "lesser_mapq",
    "X0:i": "if(found_as = 'M', NULL, n_best)",
    "X1:i": "if(found_as = 'M', NULL, n_other)",
    "XM:i": "nm - gap_len",
    "XO:i": "regexp_count(cigar, '[ID]')",
    "XG:i": "gap_len",
    "MD:Z": "md",
    "XA:Z": "xa",
}
_TEMPLATE = f"OVER (PARTITION BY {', '.join(TEMPLATE_KEY)})"
_READ = "OVER (PARTITION BY read_id)"


def align(
    reads: DataFrame,
    index: ReferenceIndex,
    runs: DataFrame,
    options: BacktrackOptions,
    paired: bool,
    stored_placements: DataFrame | None = None,
) -> AlignmentResult:
    """Clean and align reads. Pass precomputed ``stored_placements``, keyed by record, to skip the search."""
    reads = materialize(_filter_reads(reads, runs, paired), "cleaned-reads")
    if stored_placements is None:
        placements = find_placements(reads, index, options)
    else:
        placements = stored_placements.join(
            reads.select("read_id", *RECORD_KEY), RECORD_KEY
        ).drop(*RECORD_KEY)
    scored = _score_placements(
        placements.join(
            reads.select("read_id", *TEMPLATE_KEY, "mate", "full_len"), "read_id"
        )
    )

    reports = {}
    if paired:
        scored = materialize(scored, "placements")
        top_hits = insert_size.pivot_mates(
            scored.where("rank = 1"), insert_size.CONFIDENT_COLUMNS
        )
        models = materialize(
            insert_size.estimate_backtrack_models(
                top_hits, index.size.n_bases, options
            ),
            "sizes",
        )
        combinations = materialize(
            _find_best_pairings(scored, models, options), "combinations"
        )
        lines = materialize(
            _apply_pairings(scored, combinations, reads, options), "lines"
        )
        if options.rescue_mates:
            lines = materialize(
                _rescue_mates(lines, reads, models, index, options), "rescued-lines"
            )
        rescue_counts = to_aliased_columns(
            n_mated="count_if(is_moved AND NOT was_mapped)",
            n_fixed="count_if(is_moved AND was_mapped)",
        )
        reports = {
            "size_models": models,
            "combinations": _build_pair_report(reads, scored, combinations),
            "mate_search": lines.where("mate != 0")
            .groupBy("run_id")
            .agg(*rescue_counts),
        }
        lines = lines.withColumn("lesser_mapq", F.expr(f"min(own_mapq) {_TEMPLATE}"))
    else:
        lines = _select_with_xa_hits(
            scored.withColumn("is_chosen", F.expr("rank = 1")), str(options.max_listed)
        )
        lines = lines.withColumns(
            to_column_map(
                proper="false",
                is_moved="false",
                own_mapq="int(NULL)",
                lesser_mapq="own_mapq",
            )
        )

    lines = lines.where("contig IS NOT NULL").withColumns(
        to_column_map(
            line_no="0",
            role="'primary'",
            hard_clip="false",
            found_as=f"if(is_moved, 'M', {hit_type('n_best')})",
            gap_len=cigar.total("cigar", "ID"),
        )
    )
    extra_columns = [
        "penalty",
        "n_best",
        "n_other",
        "n_listed",
        "found_as",
        "gap_len",
        "own_mapq",
        "lesser_mapq",
        "xa",
    ]
    untrimmed = reads.withColumns(
        to_column_map(
            seq="full_seq",
            qual="full_qual",
            trimmed_len="read_len",
            read_len="full_len",
            comment="string(NULL)",
        )
    ).drop("full_seq", "full_qual")
    lines = lines.select(*records.LINE_COLUMNS, *extra_columns)
    return AlignmentResult(
        records.build_sam_records(untrimmed, lines, _TAGS, paired), reports
    )


def _filter_reads(reads: DataFrame, runs: DataFrame, paired: bool) -> DataFrame:
    """Clean and filter reads. Orphaned mates are dropped too, except in interleaved runs, which allow unpaired reads."""
    valid_reads = (
        clean_reads(reads, runs.withColumn("quality_offset", F.lit(33)))
        .where("dropped IS NULL")
        .drop("dropped")
    )
    if not paired:
        return valid_reads
    return (
        valid_reads.withColumn("mate", F.expr(f"if(count(*) {_TEMPLATE} = 2, mate, 0)"))
        .join(runs.select("run_id", "layout"), "run_id")
        .where("mate != 0 OR layout != 'paired'")
        .drop("layout")
    )


def _repeat_penalty_sql(count: str) -> str:
    return f"int({PHRED_PER_LOG}D * ln(least({count}, 255)) + 0.5D)"


def _score_placements(placements: DataFrame) -> DataFrame:
    """Rank each read's placements and add the read's hit counts and single-end MAPQ to every row."""
    rank_window = "OVER (PARTITION BY read_id ORDER BY penalty, lot)"
    mapq = f"""CASE WHEN n_best > 1 THEN 0 WHEN best.n_mismatch = max_diff THEN {_AT_LIMIT_MAPQ}
        WHEN n_other = 0 THEN {_ALONE_MAPQ} ELSE greatest(0, {_CONTESTED_MAPQ} - {_repeat_penalty_sql("n_other")}) END"""
    ranks = to_column_map(
        rank=f"row_number() {rank_window}",
        best=f"first(struct(penalty, n_mismatch)) {rank_window}",
    )
    counts = to_column_map(
        n_best=f"count_if(penalty = best.penalty) {_READ}",
        n_other=f"count_if(penalty > best.penalty) {_READ}",
    )
    return (
        placements.withColumns(ranks)
        .withColumns(counts)
        .withColumns(
            to_column_map(
                mapq=mapq,
                aligned="read_len",
                q_start="0",
                q_end="read_len",
                read_len="full_len",
            )
        )
        .drop("best", "full_len")
    )


def _select_with_xa_hits(scored: DataFrame, limit: str) -> DataFrame:
    """Keep each read's ``is_chosen`` placement, listing its alternative hits in ``xa`` if there are at most ``limit``."""
    entry = F.struct(
        "rank", tags.format_xa_entry(records.clipped_cigar()).alias("text")
    )
    return (
        scored.withColumn(
            "n_listed",
            F.expr(
                f"int(if(n_best + n_other - 1 <= {limit}, n_best + n_other - 1, 0))"
            ),
        )
        .withColumn("entry", F.when(F.expr("n_listed > 0 AND NOT is_chosen"), entry))
        .withColumn("entries", F.expr(f"collect_list(entry) {_READ}"))
        .where("is_chosen")
        .withColumn(
            "xa",
            F.expr("if(n_listed > 0, array_join(sort_array(entries).text, ''), NULL)"),
        )
        .drop("entry", "entries", "is_chosen")
    )


def _find_best_pairings(
    scored: DataFrame, models: DataFrame, options: BacktrackOptions
) -> DataFrame:
    """For each template with inward-facing pairings, return their count, the lowest-cost one and the next-best cost."""
    bin_bits = pairing.BIN_BITS
    join_keys = [*TEMPLATE_KEY, "contig"]
    placement = "struct(rank, ref_start, ref_end, penalty, aligned)"
    max_insert = f"coalesce(max_size, {options.default_max_size})"
    forward = (
        scored.where("strand = '+' AND mate != 0")
        .join(models.select("run_id", "mean", "std", "max_size"), "run_id", "left")
        .selectExpr(
            *[
                *join_keys,
                "mate",
                "mean",
                "std",
                f"{placement} AS a",
                f"{max_insert} AS max_size",
            ],
            f"explode(sequence(shiftright(ref_start, {bin_bits}), shiftright(ref_start + {max_insert}, {bin_bits}))) AS bin",
        )
    )
    reverse = scored.where("strand = '-' AND mate != 0").selectExpr(
        *join_keys,
        "3 - mate AS mate",
        f"{placement} AS b",
        f"shiftright(ref_end, {bin_bits}) AS bin",
    )
    size_cost = f"if(mean IS NULL, 0, least({round_sql(f'-{PHRED_PER_LOG}D * ln(tails / 2)')}, {_MAX_SIZE_COST}))"
    pair_struct = "struct(a.rank + b.rank, if(mate = 1, a, b) AS first, if(mate = 1, b, a) AS second, contig)"
    pairings_by_cost = (
        forward.join(reverse, [*join_keys, "mate", "bin"])
        .withColumn("size", F.expr("b.ref_end - a.ref_start"))
        .where(
            "b.ref_start > a.ref_start AND size BETWEEN greatest(a.aligned, b.aligned) AND max_size"
        )
        .withColumns(
            to_column_map(
                z="coalesce((size - mean) / std, 0D)",
                tails=normal_tail_probability("z"),
            )
        )
        .groupBy(
            *TEMPLATE_KEY,
            F.expr(
                f"{_COST_PER_PENALTY} * (a.penalty + b.penalty) + {size_cost} AS cost"
            ),
        )
        .agg(*to_aliased_columns(n="count(*)", choice=f"min({pair_struct})"))
    )
    return (
        pairings_by_cost.groupBy(*TEMPLATE_KEY)
        .agg(
            *to_aliased_columns(
                n_combinations="sum(n)",
                costs="sort_array(collect_list(struct(cost, n, choice)))",
            )
        )
        .select(
            *[*TEMPLATE_KEY, "n_combinations"],
            *to_aliased_columns(
                n_cheapest="costs[0].n",
                best_cost="costs[0].cost",
                choice="costs[0].choice",
                next_cost="get(costs, 1).cost",
            ),
        )
    )


def _build_pair_report(
    reads: DataFrame, scored: DataFrame, combinations: DataFrame
) -> DataFrame:
    """Return one row per read pair, with each mate's single-end MAPQ and the lowest-cost pairing."""
    reads_with_mapq = reads.where("mate != 0").join(
        scored.where("rank = 1").select("read_id", "mapq"), "read_id", "left"
    )
    mapqs = {
        f"mapq{mate}": f"coalesce(max(if(mate = {mate}, mapq, NULL)), 0)"
        for mate in (1, 2)
    }
    pairs = reads_with_mapq.groupBy(*TEMPLATE_KEY).agg(
        *to_aliased_columns(record_no="min(record_no)", **mapqs)
    )
    return pairs.join(combinations, TEMPLATE_KEY, "left").select(
        *["run_id", "record_no", *mapqs],
        *to_aliased_columns(
            n_combinations="coalesce(n_combinations, 0)",
            n_best="coalesce(n_cheapest, 0)",
            best_cost="best_cost",
            contig="choice.contig",
            pos1="choice.first.ref_start + 1",
            pos2="choice.second.ref_start + 1",
        ),
    )


def _apply_pairings(
    scored: DataFrame,
    combinations: DataFrame,
    reads: DataFrame,
    options: BacktrackOptions,
) -> DataFrame:
    """Return one row per read, mapped or not. Proper pairs get their best pairing's placements and a pair-adjusted MAPQ."""
    pair_mapq = f"""CASE WHEN n_cheapest > 1 THEN 0 WHEN next_cost IS NULL THEN {_ONLY_COMBINATION_MAPQ}
        WHEN next_cost - best_cost > {_COST_PER_PENALTY * options.mismatch_penalty} THEN {_CONTESTED_MAPQ}
        ELSE greatest(0, int((next_cost - best_cost) div 2) - {_repeat_penalty_sql("n_combinations - 1")}) END"""
    selected = scored.join(combinations, TEMPLATE_KEY, "left").select(
        *scored.columns,
        *to_aliased_columns(
            proper="choice IS NOT NULL",
            is_chosen="rank = coalesce(if(mate = 1, choice.first.rank, choice.second.rank), 1)",
            pair_mapq=pair_mapq,
        ),
    )
    selected = _select_with_xa_hits(
        selected,
        f"if(proper OR mate = 0, {options.max_listed}, {options.max_listed_discordant})",
    )
    mapq = f"""CASE WHEN NOT proper THEN mapq
        WHEN rank > 1 AND other.rank > 1 THEN greatest(pair_mapq - 20, 0)
        WHEN rank > 1 THEN least(other.mapq, pair_mapq)
        WHEN other.rank > 1 THEN mapq
        WHEN mapq = 0 THEN least(other.mapq, pair_mapq + 7)
        ELSE least(mapq + other.mapq, {MAX_MAPQ}) END"""
    mate = mate_value_sql(
        "if(contig IS NULL, NULL, struct(contig, strand, ref_start, ref_end, rank, mapq))"
    )
    return (
        reads.select("read_id", *TEMPLATE_KEY, "mate")
        .join(selected.drop(*TEMPLATE_KEY, "mate"), "read_id", "left")
        .fillna({"mapq": 0, "proper": False})
        .withColumn("other", F.expr(mate))
        .withColumns(
            to_column_map(
                mapq=mapq,
                own_mapq="CASE WHEN mate = 0 THEN NULL WHEN rank > 1 THEN 0 ELSE mapq END",
                is_moved="false",
                was_mapped="contig IS NOT NULL",
            )
        )
    )


def _rescue_mates(
    lines: DataFrame,
    reads: DataFrame,
    models: DataFrame,
    index: ReferenceIndex,
    options: BacktrackOptions,
) -> DataFrame:
    """Rescue mates by local alignment downstream of each confidently mapped read that is not in a proper pair.

    A hit is rejected if it ties with another position in the same search window.
    """
    valid_models = models.where("valid").select(
        "run_id", "mean", "std", "chimera_prior"
    )
    min_offset = "greatest(bigint(mean - 3 * std - 1.5D * read_len), other.ref_end - other.ref_start)"
    max_offset = "ceil(mean + 3 * std + 0.5D * read_len)"
    search_windows = (
        lines.where(f"NOT proper AND other.mapq >= {options.min_rescue_mapq}")
        .select("read_id", "run_id", "other")
        .join(
            reads.where(can_be_rescued(count_ambiguous("seq"))).select(
                "read_id", "read_len"
            ),
            "read_id",
        )
        .join(valid_models, "run_id")
        .select(
            *["read_id", "read_len", "other.contig"],
            *to_aliased_columns(
                strand=opposite_strand("other.strand"),
                window_start=f"greatest(if(strand = '-', other.ref_start + {min_offset}, other.ref_end - {max_offset}), 0)",
                window_end=f"if(strand = '-', other.ref_start + {max_offset}, other.ref_end - {min_offset})",
            ),
        )
        .where("window_start < window_end")
    )
    kernel_kwargs = {
        "scoring": options.rescue_scoring,
        "least": MIN_RESCUE_BASES * options.rescue_scoring.match,
    }
    rescue_hits = extension.search_hits(
        search_windows, reads, index, align_in_windows, **kernel_kwargs
    ).where("tandem_score < score")

    def phred_penalty_sql(prefix: str) -> str:
        n_gaps = f"regexp_count({prefix}cigar, '[ID]')"
        gap_bases = f"aggregate(regexp_extract_all({prefix}cigar, '([0-9]+)[ID]'), 0, (sum, n) -> sum + int(n))"
        return f"""{_PHRED_PER_COST}D * ({_MISMATCH_COST} * ({prefix}nm - {gap_bases}) + {_GAP_COST} * {n_gaps}
            + {_GAP_BASE_COST} * ({gap_bases} - {n_gaps}) + {_CLIP_COST} * (aligned - {prefix}q_end + {prefix}q_start))"""

    # Keeping the original placement implies a chimeric fragment, so penalize it by the chimera prior.
    chimera_penalty = (
        f"-{PHRED_PER_LOG}D * ln(chimera_prior / {max(index.size.n_bases, 1)}L)"
    )
    gain = f"""CASE WHEN contig IS NULL THEN {MAX_MAPQ}
        WHEN contig != rescue.contig OR strand != rescue.strand
            OR ref_end <= rescue.ref_start OR rescue.ref_end <= ref_start
        THEN int(floor({phred_penalty_sql("")} + {chimera_penalty} - {phred_penalty_sql("rescue.")})) END"""
    candidates = lines.join(valid_models, "run_id", "left").withColumns(
        to_column_map(line_no="0", score="int(NULL)")
    )
    with_rescues = pairing.apply_mate_rescues(candidates, rescue_hits, gain)
    pair_mapq = "greatest(if(is_moved, other.mapq - mapq div 2, mapq - coalesce(other.mapq, 0) div 2) - 8, 1)"
    mapq = f"if(move_gain IS NULL, mapq, int(least({pair_mapq}, if(is_moved, move_gain, NULL))))"
    return with_rescues.withColumns(
        to_column_map(
            mapq=mapq,
            own_mapq=f"if(move_gain IS NULL, own_mapq, {mapq})",
            proper="proper OR move_gain IS NOT NULL",
            xa="if(is_moved, NULL, xa)",
        )
    )
