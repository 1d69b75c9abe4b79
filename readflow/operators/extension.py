"""Seed extension: join each candidate to its reference window, then align the bases to produce scored hits."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readflow.functions import cigar
from readflow.functions.arithmetic import compare_fraction, to_column_map, round_sql
from readflow.functions.bases import orient_interval
from readflow.kernels import alignment
from readflow.kernels.batches import apply_kernel
from readflow.operators import chains as chaining
from readflow.operators import seeds as seeding
from readflow.operators.pieces import (
    join_read_slices,
    read_sizes,
    retry_with_wider_flanks,
)
from readflow.operators.reference import fetch_windows
from readflow.operators.repeats import find_repeat_seeds
from readflow.options import SearchOptions
from readflow.session import repartition_for_compute
from readflow.sources.index import ReferenceIndex
from readflow.sources.storage import materialize

# Bitmask of the scans that found a hit. Rare k-mers count for a read and its reverse complement; frequent ones count once.
FORWARD_SCAN, BOTH_SCANS = 1, 3

_SEED_MARGIN = 50
_MAX_RESCORED_WINDOW = 200
_CHANCE_SCORE_PER_LOG_LENGTH = 5.5
_MAX_CHANCE_SCORE_PER_BASE = 0.05
_MAX_PATCH_SKEW = 0.05
_MIN_PATCH_RATIO = 0.9


def with_oriented_interval(hits: DataFrame) -> DataFrame:
    """Add ``left`` and ``right``, a hit's interval on the oriented read."""
    left, right = orient_interval("q_start", "q_end")
    return hits.withColumns(to_column_map(left=left, right=right))


def with_reachable_window(
    rows: DataFrame, options: SearchOptions, slack: int = 0
) -> DataFrame:
    """Add the reference window reachable by extending each row to the ends of its read or read slice.

    Each side is padded by the unaligned flank plus the longest deletion that its score can offset, allowing a net
    score loss of ``slack``.
    """
    scoring = options.scoring
    slice_start, slice_end = (
        ("piece_start", "piece_end")
        if "piece_start" in rows.columns
        else ("0", "read_len")
    )

    def max_extension_sql(flank: str) -> str:
        max_deletion = f"(({flank}) * {scoring.match} + {slack - scoring.deletion_open}) div {scoring.deletion_extend} + 1"
        return f"({flank} + least({options.max_gap}, greatest(1, {max_deletion})))"

    start = f"greatest(ref_start - {max_extension_sql(f'left - {slice_start}')}, 0)"
    end = f"ref_end + {max_extension_sql(f'{slice_end} - right')}"
    return rows.withColumns(to_column_map(window_start=start, window_end=end))


def _with_extension_window(rows: DataFrame, options: SearchOptions) -> DataFrame:
    return with_reachable_window(
        rows, options, max(options.scoring.clip5, options.scoring.clip3)
    )


def align_windows(
    rows: DataFrame,
    reads: DataFrame,
    index: ReferenceIndex,
    kernel: Callable,
    consumes: Sequence[str] = (),
    returns: str = alignment.PLACEMENT,
    widest: int | None = None,
    **settings,
) -> DataFrame:
    """Join distinct rows to their reference window and their read or read slice, then align them with ``kernel``."""
    windows = fetch_windows(rows, index.tiles, ["read_id"], widest)
    with_bases = (
        join_read_slices(windows, reads)
        if "piece_start" in rows.columns
        else windows.join(reads, "read_id")
    )
    aligned = apply_kernel(
        with_bases, kernel, returns, ["seq", "window", *consumes], **settings
    )
    q_start, q_end = orient_interval("left", "right")
    return aligned.withColumns(to_column_map(q_start=q_start, q_end=q_end))


def search_hits(
    rows: DataFrame,
    reads: DataFrame,
    index: ReferenceIndex,
    kernel: Callable,
    returns: str = alignment.HIT,
    **settings,
) -> DataFrame:
    """Run ``align_windows`` to produce an aligner's hits, adding the read's template columns and a ``hit_id``.

    The id is a hash of the read sequence and the alignment position. It breaks ties uniformly between repeat copies
    and is deterministic regardless of partitioning, batching or the other reads.
    """
    reads = reads.selectExpr(
        "read_id", "run_id", "template_no", "mate", "seq", "xxhash64(seq) AS seq_hash"
    )
    hits = align_windows(
        rows,
        reads,
        index,
        kernel,
        ["seeds", "window_start", "window_end"],
        returns,
        **settings,
    )
    hit_id = F.xxhash64("seq_hash", "contig", "strand", "ref_start", "left", "cigar")
    return hits.withColumn("hit_id", hit_id).drop("seq_hash", "left", "right")


def find_hits(
    reads: DataFrame,
    index: ReferenceIndex,
    options: SearchOptions,
    use_alt: bool = True,
) -> DataFrame:
    """Find local alignments for stored reads of any length: seed, chain, filter the chains, extend and patch.

    ``scans`` records which scans found each hit. The result may contain duplicate hits.
    """
    chains = index.with_alt_marks(_build_all_chains(reads, index, options), use_alt)
    if options.drop_weak_chains:
        is_outweighed = chaining.is_outweighed_sql("claim", "other.weight", options)
        chains = chaining.mark_weak_chains(chains, is_outweighed).where("NOT dropped")
    hits = _extend_with_flanks(
        chaining.filter_chains(chains, options, "claim"), reads, index, options
    )
    # Skip patching for shorter reads: chaining already bridges any gap small enough to be patched.
    if 2 * _MAX_PATCH_SKEW * read_sizes(reads).longest <= options.max_gap:
        return hits
    return _add_patched_hits(materialize(hits, "hits"), reads, index, options)


def _build_all_chains(
    reads: DataFrame, index: ReferenceIndex, options: SearchOptions
) -> DataFrame:
    """Chain rare and frequent k-mers separately and return the union.

    A rare k-mer chain may continue through a repeat, which its weight does not reflect. A repeat chain therefore
    keeps its full weight in ``claim`` to survive filtering, but gets a minimal ``weight`` so it suppresses no others.
    """
    seeds = seeding.with_repeat_fraction(seeding.find_match_runs(reads, index, options))
    if options.rescore_seeds:
        seeds = materialize(seeds, "seeds")
        rescored = rescore_seeds(
            seeds.where(needs_rescoring_sql()), reads, index, options
        ).where("kept OR is_cut")
        seeds = repartition_for_compute(
            seeds.where(f"NOT {needs_rescoring_sql()}").unionByName(
                rescored.select(*seeds.columns)
            ),
            "read_id",
        )
    chain_options = replace(options, band=options.max_gap)
    rare_chains = chaining.chain_seeds(seeds, chain_options, ["repeat_frac"])
    rare_chains = (
        rare_chains.where(f"weight >= {options.min_chain_weight}")
        if options.min_chain_weight
        else rare_chains
    )

    repeat_columns = to_column_map(
        claim="weight", weight=str(options.seed_length), scans=str(FORWARD_SCAN)
    )
    repeat_seeds = find_repeat_seeds(reads, index, options)
    repeat_chains = chaining.chain_seeds(
        repeat_seeds, chain_options, ["repeat_frac"]
    ).withColumns(repeat_columns)
    return repartition_for_compute(
        rare_chains.withColumns(
            to_column_map(claim="weight", scans=str(BOTH_SCANS))
        ).unionByName(repeat_chains),
        "read_id",
    )


def _extend_with_flanks(
    chains: DataFrame, reads: DataFrame, index: ReferenceIndex, options: SearchOptions
) -> DataFrame:
    chain_columns = [
        "read_id",
        "read_len",
        "repeat_frac",
        "contig",
        "strand",
        "is_alt",
        "scans",
        "seeds",
    ]
    interval_columns = ["left", "right", "ref_start", "ref_end"]

    def extend_slices(slices: DataFrame) -> DataFrame:
        candidates = _with_extension_window(slices, options)
        returns = f"{alignment.HIT}, is_open boolean"
        return search_hits(
            candidates.drop(*interval_columns),
            reads,
            index,
            alignment.align_chains,
            returns,
            options=options,
        )

    # Materializing the chains releases the seeding shuffles and lets the chain count set the number of extension tasks.
    return retry_with_wider_flanks(
        chains.select(*chain_columns, *interval_columns),
        reads,
        extend_slices,
        stored=True,
    )


def _add_patched_hits(
    hits: DataFrame, reads: DataFrame, index: ReferenceIndex, options: SearchOptions
) -> DataFrame:
    """Add hits built by rechaining the gapless blocks of colinear neighbours, allowing gaps twice as long."""
    wide_options = replace(options, band=2 * options.band)
    neighbours = _find_colinear_neighbours(hits, options).where(
        f"drift > {options.max_gap}"
    )
    # Merging only helps if the score that each hit adds beyond the other exceeds the gap penalty.
    score_gain = f"least(a.score, b.score, {options.scoring.match} * least(b.left - a.left, b.right - a.right))"
    gap_open, gap_extend = options.scoring.cheapest_gap
    candidates = neighbours.where(f"{score_gain} > {gap_open} + {gap_extend} * drift")
    candidates = candidates.selectExpr(
        "read_id", "explode(array(a.hit_id, b.hit_id)) AS hit_id"
    )
    patchable_hits = materialize(
        hits.join(candidates, ["read_id", "hit_id"], "left_semi"), "patchable"
    )
    if patchable_hits.isEmpty():
        return hits

    def preceding_length_sql(op_codes: str) -> str:
        op_length = f"if(op IN {tuple(op_codes)}, length, 0)"
        return f"sum({op_length}) OVER (PARTITION BY read_id, hit_id ORDER BY place) - {op_length}"

    blocks = (
        with_oriented_interval(
            repartition_for_compute(patchable_hits, "read_id").dropDuplicates(
                ["read_id", "hit_id"]
            )
        )
        .select(
            "*", F.posexplode(cigar.operations("cigar")).alias("place", "operation")
        )
        .select("*", "operation.*")
        .withColumns(
            to_column_map(
                offset=f"int(left + {preceding_length_sql('MI')})",
                start=f"ref_start + {preceding_length_sql('MD')}",
            )
        )
        .where("op = 'M'")
        .withColumns(
            to_column_map(
                diagonal="start - offset", n_bases="int(length)", scans=str(BOTH_SCANS)
            )
        )
    )
    chains = chaining.chain_seeds(
        blocks,
        replace(wide_options, band=wide_options.max_gap),
        ["repeat_frac", "is_alt", "scans"],
    )
    return hits.unionByName(_extend_with_flanks(chains, reads, index, wide_options))


def search_intervals(
    searches: DataFrame, reads: DataFrame, index: ReferenceIndex, options: SearchOptions
) -> DataFrame:
    """Find each read's best hit on ``strand`` between ``search_start`` and ``search_end``, without seeding."""
    windows = searches.withColumns(
        to_column_map(
            window_start="greatest(search_start - read_len, 0)",
            window_end="search_end + read_len",
        )
    )
    hits = search_hits(windows, reads, index, alignment.search_windows, options=options)
    return hits.drop("search_start", "search_end")


def extend_diagonals(
    runs: DataFrame, reads: DataFrame, index: ReferenceIndex, options: SearchOptions
) -> DataFrame:
    """Return the best gapless alignment on each seeded diagonal; ``nm`` is its mismatch count."""
    diagonals = runs.where("contig IS NOT NULL").select(
        "read_id", "read_len", "contig", "strand", "diagonal"
    )
    windows = diagonals.distinct().withColumns(
        to_column_map(
            window_start="greatest(diagonal, 0)", window_end="diagonal + read_len"
        )
    )
    sequences = reads.select("read_id", "seq")
    max_read_len = read_sizes(reads).longest
    return align_windows(
        windows,
        sequences,
        index,
        alignment.extend_diagonals,
        widest=max_read_len,
        scoring=options.scoring,
    )


def extend_chains(
    chains: DataFrame, reads: DataFrame, index: ReferenceIndex, options: SearchOptions
) -> DataFrame:
    """Return the best alignment through each chain's longest seed; ``seed_cover`` counts the seed bases within it."""
    sort_key = (
        "-s.n_bases, s.offset + s.diagonal, if(strand = '+', s.offset, -s.offset)"
    )
    longest_seed = f"array_min(transform(seeds, s -> struct({sort_key}, s))).s"
    anchors = chains.select(
        "read_id", "read_len", "chain_rank", "contig", "strand", "seeds"
    ).withColumns(
        to_column_map(
            anchor=longest_seed,
            left="anchor.offset",
            right="left + anchor.n_bases",
            ref_start="left + anchor.diagonal",
            ref_end="right + anchor.diagonal",
        )
    )
    sequences = reads.select("read_id", "seq")
    windows = _with_extension_window(anchors, options)
    hits = align_windows(
        windows, sequences, index, alignment.extend_anchors, options=options
    )
    is_contained = """s.offset >= left AND s.offset + s.n_bases <= right
        AND s.offset + s.diagonal >= ref_start AND s.offset + s.diagonal + s.n_bases <= ref_end"""
    return hits.withColumn(
        "seed_cover",
        F.expr(
            f"aggregate(seeds, 0, (sum, s) -> sum + if({is_contained}, s.n_bases, 0))"
        ),
    )


def needs_rescoring_sql() -> str:
    """Return a SQL predicate for reads long enough to produce seeds by chance."""
    return f"{_CHANCE_SCORE_PER_LOG_LENGTH}D * ln(read_len) <= {_MAX_CHANCE_SCORE_PER_BASE}D * read_len"


def rescore_seeds(
    seeds: DataFrame, reads: DataFrame, index: ReferenceIndex, options: SearchOptions
) -> DataFrame:
    """Add the alignment ``score`` around each short seed, and ``kept``, true for seeds unlikely to be chance matches."""
    contig_lengths = index.contigs.selectExpr("contig", "n_bases AS contig_len")
    padded = seeds.join(contig_lengths, "contig").withColumns(
        to_column_map(
            piece_start=f"greatest(offset - {_SEED_MARGIN}, 0)",
            piece_len=f"least(offset + n_bases + {_SEED_MARGIN}, read_len) - piece_start",
            window_start=f"greatest(offset + diagonal - {_SEED_MARGIN}, 0)",
            window_len=f"least(offset + diagonal + n_bases + {_SEED_MARGIN}, contig_len) - window_start",
            is_long=f"greatest(piece_len, window_len) >= {_MAX_RESCORED_WINDOW}",
            window_end="window_start + if(is_long, 0, window_len)",
        )
    )
    slices = padded.withColumn(
        "piece_end", F.expr("piece_start + if(is_long, 0, piece_len)")
    )
    windows = fetch_windows(slices, index.tiles, ["read_id"], _MAX_RESCORED_WINDOW)
    with_bases = join_read_slices(windows, reads.select("read_id", "seq")).select(
        *seeds.columns, "is_long", "window", "seq"
    )
    scored = apply_kernel(
        with_bases,
        alignment.score_in_windows,
        "best int",
        ["seq", "window"],
        scoring=options.scoring,
    )
    min_score = round_sql(
        f"{_CHANCE_SCORE_PER_LOG_LENGTH * options.scoring.match}D * ln(read_len)"
    )
    score_columns = to_column_map(
        score=f"if(is_long, n_bases * {options.scoring.match}, best)",
        kept=f"is_long OR best >= {min_score}",
    )
    return scored.withColumns(score_columns).drop("is_long", "best")


def align_hits(
    hits: DataFrame, reads: DataFrame, index: ReferenceIndex, options: SearchOptions
) -> DataFrame:
    """Globally align each stored hit, preserving ``score`` and adding the alignment's score as ``global_score``."""
    bound_renames = {
        "ref_start": "window_start",
        "ref_end": "window_end",
        "left": "piece_start",
        "right": "piece_end",
    }
    windows = with_oriented_interval(hits).withColumnsRenamed(
        bound_renames | {"score": "stored_score"}
    )
    aligned = align_windows(
        windows, reads, index, alignment.align_end_to_end, scoring=options.scoring
    )
    renamed = aligned.withColumnRenamed("score", "global_score").withColumnRenamed(
        "stored_score", "score"
    )
    return renamed.drop(*bound_renames.values())


def _find_colinear_neighbours(hits: DataFrame, options: SearchOptions) -> DataFrame:
    """Find hit pairs where ``a`` precedes ``b`` on both read and contig, with a small ``drift`` between diagonals.

    The binned diagonal is part of the join key, which avoids an all-pairs comparison of each read's hits.
    """
    drift_limit = 2 * options.band
    hit_struct = "struct(hit_id, ref_start, ref_end, left, right, score)"
    keys = ["read_id", "read_len", "contig", "strand"]
    hits = with_oriented_interval(hits)
    end_bin = f"floor((ref_end - right) / {2 * drift_limit})"
    left_hits = hits.selectExpr(
        *keys,
        f"{hit_struct} AS a",
        f"explode(sequence({end_bin} - 1, {end_bin} + 1)) AS bin",
    )
    right_hits = hits.selectExpr(
        *keys,
        f"{hit_struct} AS b",
        f"floor((ref_start - left) / {2 * drift_limit}) AS bin",
    )
    within_skew_limit = compare_fraction(
        "abs(dr * read_span - dq * ref_span)",
        "<",
        _MAX_PATCH_SKEW,
        "slack * ref_span * read_span",
    )
    return (
        left_hits.join(right_hits, [*keys, "bin"])
        .where(
            "a.ref_start < b.ref_start AND a.ref_end < b.ref_end AND a.left < b.left AND a.right < b.right"
        )
        .withColumns(
            to_column_map(
                dr="a.ref_end - b.ref_start",
                dq="a.right - b.left",
                drift="abs(dr - dq)",
                ref_span="b.ref_end - a.ref_start",
                read_span="b.right - a.left",
                slack="if(dr < 0 OR dq < 0, 1, 2)",
            )
        )
        .where(f"drift <= slack * {drift_limit} AND {within_skew_limit}")
    )


def patch_hits(
    hits: DataFrame, reads: DataFrame, index: ReferenceIndex, options: SearchOptions
) -> DataFrame:
    """Return neighbouring hit pairs whose merged alignment reaches ``_MIN_PATCH_RATIO`` of the expected score."""
    span_ratio = """greatest(ref_span / (a.ref_end - a.ref_start + b.ref_end - b.ref_start),
        read_span / (a.right - a.left + b.right - b.left))"""
    neighbours = _find_colinear_neighbours(hits, options).selectExpr(
        *["read_id", "read_len", "contig", "strand"],
        "a.hit_id AS left_hit_id",
        "b.hit_id AS right_hit_id",
        "a.ref_start AS window_start",
        "b.ref_end AS window_end",
        "a.left AS piece_start",
        "b.right AS piece_end",
        f"{round_sql(f'(bigint(a.score) + b.score) * {span_ratio}')} AS expected",
    )
    merged = align_windows(
        neighbours, reads, index, alignment.align_end_to_end, scoring=options.scoring
    )
    accepted = merged.where(
        compare_fraction("score", ">=", _MIN_PATCH_RATIO, "expected")
    )
    return accepted.selectExpr(
        "left_hit_id", "right_hit_id", "score AS patched_score", "expected"
    )
