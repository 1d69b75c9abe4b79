"""Seeds: exact matches between reads and the reference, found by an equi-join on k-mers.

Input reads have the schema (read_id, read_len, seq), with normalized bases. A seed lies on a ``diagonal``, the contig
position aligned to base 0 of the oriented read, and covers ``n_bases`` from ``offset`` in the oriented read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readflow.functions.arithmetic import to_column_map, to_aliased_columns
from readflow.functions.bases import orient_interval
from readflow.kernels import alignment
from readflow.kernels.batches import apply_kernel
from readflow.operators.kmers import (
    LEADS_INTO_REPEAT,
    pack_occurrence_sql,
    read_kmers,
    unpack_occurrence,
)
from readflow.operators.ordering import block_id, with_prefix_sums
from readflow.operators.pieces import (
    join_read_slices,
    read_sizes,
    retry_with_wider_flanks,
)
from readflow.operators.reference import fetch_windows
from readflow.options import SearchOptions
from readflow.session import repartition_for_compute, default_task_count
from readflow.sources.index import ReferenceIndex
from readflow.sources.storage import materialize

SEED_COLUMNS = [
    "read_id",
    "read_len",
    "contig",
    "strand",
    "diagonal",
    "offset",
    "n_bases",
]
_VOTES_PER_TASK = 2_000_000
_BLOCKS_PER_TASK = (
    4  # Several per task, because hash partitioning distributes blocks unevenly
)


def with_diagonals(hits: DataFrame, k: int) -> DataFrame:
    """Add the strand, diagonal and oriented read offset to joined read and reference k-mers."""
    stranded_hits = hits.withColumn(
        "strand", F.expr("if(flipped != ref_flipped, '-', '+')")
    )
    oriented_hits = stranded_hits.withColumn(
        "offset", F.expr(f"if(strand = '+', offset, read_len - {k} - offset)")
    )
    return oriented_hits.withColumn("diagonal", F.expr("start - offset"))


def find_match_runs(
    reads: DataFrame, index: ReferenceIndex, options: SearchOptions
) -> DataFrame:
    """Find maximal runs of consecutive shared k-mers within the occurrence cap, partitioned by read.

    Both sides of the join include each k-mer's flanking bases, so the join itself filters out all but the first and
    last k-mer of a run. This shuffles two rows per match instead of one per base. ``is_cut`` marks runs whose match
    continues through k-mers above the cap. Those k-mers are never expanded to their occurrences: each such read window
    yields one row with a null contig, where ``n_bases`` counts its bases not covered by later frequent windows.
    """
    k = options.seed_length
    kmers = index.kmers(k, options.max_occurrences)
    windows = read_kmers(
        reads.select("read_id", "read_len", "seq"),
        k,
        "offset int, kmer bigint, flipped boolean, before tinyint, after tinyint",
    )
    positions = kmers.pruned("positions", windows, read_sizes(reads).n_bases)
    rare_kmers = positions.where("NOT is_frequent").selectExpr(
        "kmer", "contig", f"{pack_occurrence_sql('start')} AS on_contig"
    )
    occurrences = index.as_join_side(
        rare_kmers.unionByName(kmers.frequent.select("kmer"), allowMissingColumns=True)
    )
    windows = windows.selectExpr(
        "read_id", "read_len", f"{pack_occurrence_sql('offset')} AS on_read", "kmer"
    )
    shared_kmers = unpack_occurrence(
        windows.join(occurrences, "kmer"), "on_read", "offset"
    )
    shared_kmers = unpack_occurrence(shared_kmers, "on_contig", "start", "ref_")

    # Endpoints are numerous, so bit-pack them too for the shuffle and sort. A flank is 0 where the match continues.
    left_flank = "if(ref_flipped, ref_after - after, ref_before - before) & 31"
    right_flank = "if(ref_flipped, ref_before - before, ref_after - after) & 31"
    endpoints = with_diagonals(
        shared_kmers.where("before != ref_before OR after != ref_after"), k
    ).selectExpr(
        *["read_id", "read_len", "contig"],
        f"shiftleft(offset, 10) | shiftleft({left_flank}, 5) | ({right_flank}) AS edge",
        "2 * diagonal + int(strand = '-') AS track",
    )
    next_edge = "lead(edge) OVER (PARTITION BY read_id, track, contig ORDER BY edge)"
    n_bases = f"""CASE WHEN contig IS NULL THEN least({k}, shiftright(following, 10) - offset)
        ELSE shiftright(last_edge, 10) - offset + {k} END"""
    run_columns = to_column_map(
        strand="if((track & 1) = 1, '-', '+')",
        diagonal="shiftright(track, 1)",
        offset="int(shiftright(edge, 10))",
        on_left="shiftright(edge, 5) & 31",
        last_edge="if((edge & 31) != 0, edge, following)",
    )
    is_cut = f"{LEADS_INTO_REPEAT} IN (on_left, last_edge & 31)"
    return (
        repartition_for_compute(endpoints, "read_id")
        .withColumn("following", F.expr(next_edge))
        .withColumns(run_columns)
        .where("on_left != 0")
        .selectExpr(
            *SEED_COLUMNS[:-1], f"int({n_bases}) AS n_bases", f"{is_cut} AS is_cut"
        )
    )


def with_repeat_fraction(runs: DataFrame) -> DataFrame:
    """Add ``repeat_frac``, the read fraction covered by k-mers above the cap, and drop rows with a null contig."""
    repeat_fraction = F.expr(
        "sum(if(contig IS NULL, n_bases, 0)) OVER (PARTITION BY read_id) / read_len"
    )
    return runs.withColumn("repeat_frac", repeat_fraction).where("contig IS NOT NULL")


def with_min_occurrences(runs: DataFrame, k: int) -> DataFrame:
    """Add ``min_occ``, the minimum occurrence count among each run's k-mers.

    Every occurrence of a read k-mer belongs to exactly one run, so its count equals the number of runs covering it.
    """
    start, end = orient_interval("offset", "offset + n_bases")
    runs = runs.where("contig IS NOT NULL").withColumns(
        to_column_map(first_kmer=start, kmers_end=f"{end} - {k - 1}")
    )
    depth_deltas = "inline(array(struct(first_kmer AS at, 1 AS change), struct(kmers_end AS at, -1 AS change)))"
    depths = (
        repartition_for_compute(runs.selectExpr("read_id", depth_deltas), "read_id")
        .selectExpr(
            "read_id",
            "at",
            "sum(change) OVER (PARTITION BY read_id ORDER BY at) AS depth",
        )
        .groupBy("read_id")
        .agg(F.expr("collect_set(struct(at, depth)) AS depths"))
    )
    min_depth = F.expr(
        "array_min(filter(depths, step -> step.at >= first_kmer AND step.at < kmers_end).depth)"
    )
    return (
        runs.join(depths, "read_id")
        .withColumn("min_occ", min_depth)
        .drop("depths", "first_kmer", "kmers_end")
    )


def extend_to_maximal_matches(
    runs: DataFrame, reads: DataFrame, index: ReferenceIndex
) -> DataFrame:
    """Convert materialized runs to maximal exact matches by extending truncated runs through repeats base by base."""
    extra_columns = ["min_occ"] if "min_occ" in runs.columns else []
    runs = runs.where("contig IS NOT NULL")
    truncated = runs.where("is_cut").selectExpr(
        *SEED_COLUMNS, *extra_columns, "offset AS left", "offset + n_bases AS right"
    )

    def extend_matches(pieces: DataFrame) -> DataFrame:
        ref_bounds = to_column_map(
            window_start="greatest(diagonal + piece_start, 0)",
            window_end="diagonal + piece_end",
        )
        windows = fetch_windows(
            pieces.withColumns(ref_bounds),
            index.tiles,
            ["read_id"],
            read_sizes(reads).longest,
        )
        with_bases = join_read_slices(windows, reads.select("read_id", "seq"))
        schema = "offset int, n_bases int"
        return apply_kernel(
            with_bases,
            alignment.lengthen_matches,
            f"{schema}, is_open boolean",
            ["seq", "window"],
        )

    extended = retry_with_wider_flanks(truncated, reads, extend_matches)
    extended = extended.groupBy(*SEED_COLUMNS).agg(
        F.count("*"), *(F.min(name).alias(name) for name in extra_columns)
    )
    columns = [*SEED_COLUMNS, *extra_columns]
    return (
        runs.where("NOT is_cut").select(*columns).unionByName(extended.select(*columns))
    )


def find_seeds(
    reads: DataFrame,
    index: ReferenceIndex,
    options: SearchOptions,
    include_min_occ: bool = False,
) -> DataFrame:
    """Find all maximal exact matches that contain a k-mer within the occurrence cap, optionally with ``min_occ``."""
    runs = materialize(find_match_runs(reads, index, options), "match-runs")
    return extend_to_maximal_matches(
        with_min_occurrences(runs, options.seed_length) if include_min_occ else runs,
        reads,
        index,
    )


def with_read_interval(seeds: DataFrame) -> DataFrame:
    """Add ``q_start`` and ``q_end``, a seed's interval on the read as sequenced."""
    q_start, q_end = orient_interval("offset", "offset + n_bases")
    return seeds.withColumns(to_column_map(q_start=q_start, q_end=q_end))


def count_diagonal_votes(
    reads: DataFrame,
    index: ReferenceIndex,
    options: SearchOptions,
    keys: Sequence[str] = ("read_id",),
) -> DataFrame:
    """Count the shared k-mers on each diagonal, downsampling those above the cap to evenly spaced occurrences.

    The ``keys`` columns identify each read in the result. Individual votes are never shuffled. Each run of rare k-mers
    is one row. For frequent k-mers, reads are hashed into blocks, each block is joined to a k-mer's sampled occurrences
    once, and the task that pairs them with the block's windows also aggregates the votes.
    """
    k = options.seed_length
    cap = options.max_occurrences
    windows = read_kmers(reads.select(*keys, "read_len", "seq"), k)
    windows = materialize(
        windows.join(index.kmers(k, cap).frequent, "kmer", "left_semi"),
        "frequent-windows",
    )
    runs = find_match_runs(reads, index, options).where("contig IS NOT NULL")
    rare_votes = runs.groupBy("read_id", "contig", "strand", "diagonal").agg(
        *to_aliased_columns(n_rare=f"sum(n_bases - {k - 1})")
    )
    rare_votes = materialize(
        rare_votes.join(reads, "read_id").select(
            *keys, *rare_votes.drop("read_id").columns
        ),
        "rare-votes",
    )

    n_tasks = max(
        default_task_count(reads.sparkSession),
        (cap * windows.count() + rare_votes.count()) // _VOTES_PER_TASK,
    )
    block = F.pmod(F.xxhash64(*keys), F.lit(_BLOCKS_PER_TASK * n_tasks)).alias("block")
    block_windows = windows.groupBy(block, "kmer").agg(
        F.collect_list(F.struct(*keys, "read_len", "offset", "flipped")).alias(
            "windows"
        )
    )
    sampled_matches = block_windows.join(
        _downsample_occurrences(index, options).hint("merge"), "kmer"
    ).drop("kmer")
    votes = (
        sampled_matches.unionByName(
            rare_votes.select(block, F.struct("*").alias("rare")),
            allowMissingColumns=True,
        )
        .repartition(n_tasks, "block")
        .select("block", "rare", "voters", F.inline_outer("windows"))
        .select("*", F.inline_outer("voters"))
    )
    diagonal_keys = (
        F.coalesce(name, f"rare.{name}").alias(name)
        for name in (*keys, "contig", "diagonal")
    )
    return (
        with_diagonals(votes, k)
        .select(
            "block",
            *diagonal_keys,
            F.coalesce("rare.strand", "strand").alias("strand"),
            "rare.n_rare",
        )
        .groupBy("block", *keys, "contig", "strand", "diagonal")
        .agg(
            *to_aliased_columns(
                n_votes="int(sum(coalesce(n_rare, 1)))",
                n_thinned="int(count_if(n_rare IS NULL))",
            )
        )
        .drop("block")
    )


def _downsample_occurrences(index: ReferenceIndex, options: SearchOptions) -> DataFrame:
    """Collect ``max_occurrences`` evenly spaced occurrences of each k-mer above the cap into ``voters``."""
    cap = options.max_occurrences
    kmers = index.kmers(options.seed_length, cap)
    occurrences = kmers.positions.where("is_frequent").selectExpr(
        "kmer", "contig", "start", "flipped AS ref_flipped"
    )
    block = F.struct("contig", block_id("start").alias("block"))
    ranked = with_prefix_sums(
        occurrences, ["kmer"], block, ["start", "ref_flipped"], rank="1"
    )
    sample_filter = (
        f"rank % (n_occ div {cap}) = 0 AND rank div (n_occ div {cap}) < {cap}"
    )
    sampled = ranked.join(kmers.frequent, "kmer").where(sample_filter)
    return sampled.groupBy("kmer").agg(
        *to_aliased_columns(voters="collect_list(struct(contig, start, ref_flipped))")
    )


def measure_repeats(
    reads: DataFrame, index: ReferenceIndex, options: SearchOptions
) -> DataFrame:
    """Add each read's coverage by k-mers above the cap (``repeat_bases``, ``repeat_frac``) and its ``max_occ``."""
    k = options.seed_length
    counts = index.as_join_side(index.kmers(k, options.max_occurrences).counts)
    windows = read_kmers(
        reads.select("read_id", "seq"), k, "offset int, kmer bigint"
    ).join(counts, "kmer")
    repeat_offset = F.expr(
        f"if(n_occ > {options.max_occurrences}, offset, NULL) AS repeat_at"
    )
    added_bases = f"least({k}, repeat_at - lag(repeat_at) OVER (PARTITION BY read_id ORDER BY repeat_at))"
    repeat_stats = (
        windows.groupBy("read_id", repeat_offset)
        .agg(F.max("n_occ").alias("n_occ"))
        .withColumn("added", F.expr(f"if(repeat_at IS NULL, 0, {added_bases})"))
        .groupBy("read_id")
        .agg(*to_aliased_columns(repeat_bases="int(sum(added))", max_occ="max(n_occ)"))
    )
    reads_with_stats = reads.join(repeat_stats, "read_id", "left").fillna(
        0, ["repeat_bases", "max_occ"]
    )
    return reads_with_stats.withColumn("repeat_frac", F.expr("repeat_bases / read_len"))
