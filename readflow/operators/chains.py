"""Seed chaining: group seeds that could belong to one alignment and select chains for extension."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readflow.functions.arithmetic import compare_fraction, to_column_map
from readflow.functions.bases import orient_interval
from readflow.kernels.batches import apply_kernel
from readflow.kernels.shadows import judge_chains
from readflow.operators.greedy import interval_fields, with_rank
from readflow.operators.intervals import covered_length_sql
from readflow.options import SearchOptions

WEAK_CHAIN_SEEDS = 10
STRONG_CHAIN_FACTOR = 10


def chain_seeds(
    seeds: DataFrame, options: SearchOptions, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Group seeds, partitioned by read, into chains linked by nearby diagonals and short gaps, in any order.

    A window function splits the diagonals into bands. A band shorter than the maximum gap forms a single chain;
    longer bands are split into connected components. ``passthrough_columns`` lists read-level columns to keep.
    """
    band_width = options.band
    max_gap = options.max_chain_gap
    diagonal_window = "OVER (PARTITION BY read_id, contig, strand ORDER BY diagonal)"
    bands = (
        seeds.withColumn(
            "opens_band",
            F.expr(
                f"if(diagonal - lag(diagonal) {diagonal_window} > {band_width}, 1, 0)"
            ),
        )
        .withColumn("band_no", F.expr(f"sum(opens_band) {diagonal_window}"))
        .groupBy(
            "read_id", "contig", "strand", "band_no", "read_len", *passthrough_columns
        )
        .agg(
            F.expr(
                "sort_array(collect_list(struct(offset, diagonal, n_bases))) AS band"
            ),
            F.expr(
                "greatest(max(offset) - min(offset), max(offset + diagonal) - min(offset + diagonal)) AS extent"
            ),
        )
    )
    is_linked = f"""exists(chain, other -> abs(seed.diagonal - other.diagonal) <= {band_width}
        AND seed.offset - other.offset - other.n_bases + greatest(seed.diagonal - other.diagonal, 0) < {max_gap}
        AND other.offset + other.diagonal - seed.offset - seed.diagonal - seed.n_bases < {max_gap})"""
    components = f"""aggregate(band, slice(array(band), 1, 0),
        (chains, seed) -> concat(
            array(concat(array(seed), flatten(filter(chains, chain -> {is_linked})))),
            filter(chains, chain -> NOT {is_linked})),
        chains -> transform(chains, chain -> sort_array(chain)))"""
    chains = bands.withColumn(
        "seeds", F.expr(f"explode(if(extent < {max_gap}, array(band), {components}))")
    )
    return with_chain_metrics(chains.drop("band_no", "band", "extent"))


def with_chain_metrics(chains: DataFrame) -> DataFrame:
    """Add read and reference intervals, minimum diagonal, seed count and ``weight`` from the sorted ``seeds``."""
    read_coverage, ref_coverage = (
        covered_length_sql(
            f"transform(seeds, s -> struct({start} AS start, {start} + s.n_bases AS end))"
        )
        for start in ("s.offset", "s.offset + s.diagonal")
    )
    q_start, q_end = orient_interval("left", "right")
    return chains.withColumns(
        to_column_map(
            ref_start="array_min(transform(seeds, s -> s.offset + s.diagonal))",
            ref_end="array_max(transform(seeds, s -> s.offset + s.diagonal + s.n_bases))",
            left="seeds[0].offset",
            right="array_max(transform(seeds, s -> s.offset + s.n_bases))",
            q_start=q_start,
            q_end=q_end,
            diagonal="array_min(seeds.diagonal)",
            n_seeds="size(seeds)",
            weight=f"if(size(seeds) = 1, seeds[0].n_bases, int(least({read_coverage}, {ref_coverage})))",
        )
    )


def is_outweighed_sql(weight: str, other_weight: str, options: SearchOptions) -> str:
    """Build a SQL predicate for ``weight`` being below ``other_weight`` by both the relative and absolute margins."""
    is_below_ratio = compare_fraction(weight, "<", options.drop_ratio, other_weight)
    return (
        f"({other_weight} - {weight} >= {2 * options.seed_length} AND {is_below_ratio})"
    )


def filter_chains(
    chains: DataFrame, options: SearchOptions, retention_weight: str = "weight"
) -> DataFrame:
    """Drop chains overlapped on the read by a chain of much higher weight. Add ``chain_rank`` and ``status``.

    The status is clear, overlapping, or runner_up for the first chain that a retained chain overlaps. A runner-up
    is kept despite its low weight so that mapping quality can use a second-best hit. Each chain's SQL
    ``retention_weight``, which must be at least its ``weight``, is compared with the other chains' ``weight``.
    """
    order_by = [
        "-weight",
        f"-{retention_weight}",
        "contig",
        "strand",
        "diagonal",
        "ref_start",
    ]
    _, _, q_latest, q_earliest = interval_fields("q", options.rival_overlap)
    ranked = with_rank(chains, "chain_rank", ["read_id"], order_by)
    filtered = apply_kernel(
        ranked.selectExpr(
            "*",
            f"{retention_weight} AS own_claim",
            "int(is_alt) AS on_alt",
            q_latest,
            q_earliest,
        ),
        judge_chains,
        "status string",
        consumes=["own_claim", "on_alt", "q_latest", "q_earliest"],
        group_by="read_id",
        options=options,
    )
    if options.max_extra_chains is not None:
        n_extra = F.expr(
            "count_if(status != 'clear') OVER (PARTITION BY read_id ORDER BY chain_rank)"
        )
        filtered = filtered.withColumn("extras", n_extra).where(
            f"status = 'clear' OR extras <= {options.max_extra_chains}"
        )
    return filtered.drop("extras")


def mark_weak_chains(chains: DataFrame, extra_condition: str = "true") -> DataFrame:
    """Flag a chain as ``dropped`` if it has few seeds and a chain with many times more contains its read interval.

    ``extra_condition`` is an additional SQL predicate on the chain and the containing chain's ``other.weight``.
    """
    strong_chain = f"if(n_seeds > {STRONG_CHAIN_FACTOR}, struct(q_start, q_end, n_seeds, weight), NULL)"
    is_weak = f"""n_seeds < {WEAK_CHAIN_SEEDS} AND exists(strong, other -> {extra_condition} AND
        other.n_seeds > {STRONG_CHAIN_FACTOR} * n_seeds AND other.q_start <= q_start AND other.q_end >= q_end)"""
    return (
        chains.withColumn(
            "strong", F.expr(f"collect_set({strong_chain}) OVER (PARTITION BY read_id)")
        )
        .withColumn("dropped", F.expr(is_weak))
        .drop("strong")
    )
