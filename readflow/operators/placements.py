"""Search for all optimal and near-optimal end-to-end placements of short reads, up to a difference limit.

The search is exact. By the pigeonhole principle, a placement with d differences matches at least one of any d + 1
disjoint read segments exactly. An equi-join on the d + 1 rarest segments therefore finds its diagonal, which is
then verified. If too few segments are rare, variants of a rare segment are used instead of a frequent one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readflow.functions.arithmetic import to_column_map
from readflow.functions.bases import count_ambiguous
from readflow.kernels import placements
from readflow.kernels.batches import apply_kernel
from readflow.operators.extension import align_windows
from readflow.operators.pieces import read_sizes
from readflow.operators.portions import (
    process_in_portions,
    target_portion_size,
    split_groups_into_portions,
)
from readflow.operators.reads import allowed_differences
from readflow.operators.seeds import with_diagonals
from readflow.options import BacktrackOptions
from readflow.session import repartition_for_compute
from readflow.sources.index import ReferenceIndex
from readflow.sources.storage import materialize

_KEYS_PER_BASE = 2  # Estimate, including seed variants
_CHEAP_PROBE = 16  # Probes with at most this many occurrences are not worth deferring


def find_placements(
    reads: DataFrame, index: ReferenceIndex, options: BacktrackOptions
) -> DataFrame:
    """Return one row per placement of each read (read_id, read_len, seq), partitioned by read.

    Each row has contig, strand, ref_start, ref_end, n_mismatch, gap_len, penalty, cigar, nm and md; the read's
    ``read_len`` and ``max_diff``; and ``lot``, a tie-breaking hash of the sequence and locus.

    Expensive probes are deferred. After the first pass most reads have a placement, whose penalty bounds the
    number of differences still worth searching. Only unresolved reads are searched again: first with their
    remaining rare probes, then with the cheapest probes from an expanded set.
    """
    k = options.piece_length(index.size.n_bases)
    kmers = index.kmers(
        k, options.frequent_occurrences, max_ambiguous=options.max_seed_differences
    )
    n_bases, max_read_len = read_sizes(reads)
    reads = reads.select(
        "read_id", "read_len", "seq", allowed_differences(options).alias("max_diff")
    )
    eligible_reads = reads.where(
        (F.col("read_len") >= options.min_length)
        & (count_ambiguous("seq") <= F.col("max_diff"))
    )

    def search_in_portions(keys: DataFrame, n_keys: int) -> DataFrame:
        seed_counts = keys.groupBy("read_id").agg(F.sum("n_occ").alias("n_seeds"))
        portions = split_groups_into_portions(
            keys, ["read_id"], seed_counts, target_portion_size(n_bases, index)
        )
        return process_in_portions(
            lambda portion: lookup_and_verify(portion, n_keys // len(portions)),
            "portion-placements",
            portions,
        )

    def lookup_and_verify(keys: DataFrame, n_keys: int) -> DataFrame:
        positions = kmers.pruned("positions", keys, n_keys)
        occurrences = index.as_join_side(
            positions.selectExpr("kmer", "contig", "start", "flipped AS ref_flipped")
        )
        diagonals = with_diagonals(keys.join(occurrences, "kmer"), k)
        diagonals = diagonals.select(
            "read_id", "read_len", "max_diff", "contig", "strand", "diagonal"
        ).distinct()
        margin = options.max_gap_length
        window_bounds = to_column_map(
            window_start=f"greatest(diagonal - {margin}, 0)",
            window_end=f"diagonal + read_len + {margin}",
        )
        sequences = reads.selectExpr("read_id", "seq", "xxhash64(seq) AS seq_hash")
        candidates = diagonals.withColumns(window_bounds)
        max_window_len = max_read_len + 2 * margin
        alignments = align_windows(
            candidates,
            sequences,
            index,
            placements.check_candidates,
            widest=max_window_len,
            options=options,
        )
        return alignments.selectExpr(
            *[
                "read_id",
                "read_len",
                "max_diff",
                "contig",
                "strand",
                "ref_start",
                "ref_end",
                "cigar",
                "nm",
                "md",
            ],
            "score AS penalty",
            "int(abs(ref_end - ref_start - read_len)) AS gap_len",
            "xxhash64(seq_hash, contig, strand, ref_start) AS lot",
        )

    def build_search_keys(input_reads: DataFrame, thorough: bool) -> DataFrame:
        output_schema = "probe int, offset int, kmer bigint, flipped boolean"
        kernel_kwargs = {"k": k, "options": options, "thorough": thorough}
        return apply_kernel(
            input_reads,
            placements.search_keys,
            output_schema,
            consumes=["seq"],
            **kernel_kwargs,
        )

    def rank_keys(keys: DataFrame, n_keys: int) -> DataFrame:
        return _rank_probes(
            keys.join(
                index.as_join_side(kmers.pruned("counts", keys, n_keys)), "kmer", "left"
            )
        )

    # Search a repetitive read with its two cheapest probes first; they are sufficient if it has an exact match.
    frequency_threshold = options.frequent_occurrences
    is_deferred = f"cost > {frequency_threshold} AND (n_cheaper > 1 OR least_cost <= {frequency_threshold})"
    search_pass = f"CASE WHEN {is_deferred} THEN 3 WHEN n_cheaper > 1 AND cost > {_CHEAP_PROBE} THEN 2 ELSE 1 END"
    keys = rank_keys(
        build_search_keys(eligible_reads, thorough=False), _KEYS_PER_BASE * n_bases
    )
    keys = materialize(keys.withColumn("turn", F.expr(search_pass)), "search-keys")
    hits = materialize(
        search_in_portions(keys.where("turn = 1"), keys.count()), "first-placements"
    )

    min_diff_penalty = max(1, min(options.mismatch_penalty, options.gap_extend_penalty))
    diff_bound = F.expr(
        f"(min(penalty) + {options.mismatch_penalty}) div {min_diff_penalty} AS differences"
    )
    second_pass_keys = keys.where("turn = 2").join(
        hits.groupBy("read_id").agg(diff_bound), "read_id", "left"
    )
    second_pass_keys = materialize(
        second_pass_keys.where("differences IS NULL OR differences >= n_cheaper"),
        "next-keys",
    )
    if n_keys := second_pass_keys.count():
        hits = hits.unionByName(
            materialize(search_in_portions(second_pass_keys, n_keys), "next-placements")
        )

    unresolved_reads = (
        keys.where("turn = 3")
        .groupBy("read_id")
        .agg(F.min("n_cheaper").alias("n_searched"))
        .join(hits.groupBy("read_id").agg(diff_bound), "read_id", "left")
        .where("differences IS NULL OR differences >= n_searched")
    )
    expanded_keys = materialize(
        build_search_keys(
            repartition_for_compute(reads.join(unresolved_reads, "read_id")),
            thorough=True,
        ),
        "further-keys",
    )
    n_keys = expanded_keys.count()
    final_pass_keys = materialize(
        rank_keys(expanded_keys, n_keys).where(
            "n_cheaper <= least(differences, max_diff)"
        ),
        "needed-keys",
    )
    return _keep_best(
        hits.unionByName(search_in_portions(final_pass_keys, n_keys)), options
    )


def _rank_probes(counted_keys: DataFrame) -> DataFrame:
    """Return the matching keys of the cheapest sufficient probes, with probe ``cost`` and rank (``n_cheaper``)."""
    cost_window = "OVER (PARTITION BY read_id ORDER BY cost, probe)"
    is_seed = f"probe = {placements.SEED_PROBE}"
    return (
        repartition_for_compute(counted_keys, "read_id")
        .withColumn(
            "cost", F.expr("sum(coalesce(n_occ, 0)) OVER (PARTITION BY read_id, probe)")
        )
        .withColumns(
            to_column_map(
                n_cheaper=f"dense_rank() {cost_window} - 1",
                least_cost=f"min(cost) {cost_window}",
                after_seed=f"max({is_seed}) {cost_window} AND NOT {is_seed}",
            )
        )
        .where("n_occ > 0 AND n_cheaper <= max_diff AND NOT after_seed")
    )


def _keep_best(hits: DataFrame, options: BacktrackOptions) -> DataFrame:
    read_window = "OVER (PARTITION BY read_id)"
    dedup_window = "OVER (PARTITION BY read_id, contig, strand, ref_start ORDER BY penalty, gap_len, ref_end)"
    penalty_tolerance = (
        f"if(n_best > {options.max_best}, 0, {options.mismatch_penalty})"
    )
    return (
        repartition_for_compute(hits, "read_id")
        .withColumn("choice", F.expr(f"row_number() {dedup_window}"))
        .where("choice = 1")
        .withColumn("least_penalty", F.expr(f"min(penalty) {read_window}"))
        .withColumns(
            to_column_map(
                n_best=f"count_if(penalty = least_penalty) {read_window}",
                fewest_differences=f"min(if(penalty = least_penalty, nm, NULL)) {read_window}",
                n_mismatch="nm - gap_len",
            )
        )
        .where(
            f"penalty <= least_penalty + {penalty_tolerance} AND nm <= fewest_differences + 1"
        )
        .drop("choice", "least_penalty", "n_best", "fewest_differences")
    )
