"""Insert-size models, fitted on whole runs so that they do not depend on partitioning.

Pairs are first aggregated into a histogram whose row count per group is bounded by the maximum accepted size. Window
functions over that histogram then give exact quartiles and moments, regardless of how many pairs a run has.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import erfc, sqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readflow.functions.arithmetic import (
    compare_fraction,
    to_column_map,
    to_aliased_columns,
    round_sql,
)
from readflow.functions.geometry import (
    distance,
    orientation,
    outer_size,
    overlaps_on_read,
)
from readflow.operators.mates import TEMPLATE_KEY
from readflow.options import BacktrackOptions, MemOptions, SwOptions

UNIQUE_RATIO = 0.8  # a hit is unique if the best competing hit has at most this fraction of its score
MIN_PAIRS, MIN_ORIENTATION_SHARE = 10, 0.05
MIN_SW_PAIRS = 8
MIN_CONFIDENT_PAIRS = 20
MIN_CONFIDENT_MAPQ = 20
MAX_CONFIDENT_SIZE = 100_000


def pivot_mates(
    reads: DataFrame, columns: Sequence[str], keys: Sequence[str] = TEMPLATE_KEY
) -> DataFrame:
    """Pivot to one row per template with the mates as structs ``a`` and ``b``, dropping templates missing a mate."""
    mate_struct = f"struct({', '.join(columns)})"
    mate_aggs = to_aliased_columns(
        a=f"max(if(mate = 1, {mate_struct}, NULL))",
        b=f"max(if(mate = 2, {mate_struct}, NULL))",
    )
    return reads.groupBy(*keys).agg(*mate_aggs).where("a IS NOT NULL AND b IS NOT NULL")


def _build_histogram(
    pairs: DataFrame, keys: Sequence[str], index_bias: int
) -> DataFrame:
    """Count pairs (``size``, ``longest`` read) by size and add the group's statistics to each row.

    Quartiles are the sorted sizes at index q*n + ``index_bias``/1000. Moments use only the inliers (``inside``): sizes
    within two IQRs of the quartiles and no shorter than the longest read. Null sizes are ignored.
    """
    window = f"PARTITION BY {', '.join(keys)}"
    quartiles = {
        f"p{q}": f"min(if(so_far > ({10 * q} * n_pairs + {index_bias}) div 1000, size, NULL)) OVER ({window})"
        for q in (25, 50, 75)
    }

    def inlier_mean_sql(value: str) -> str:
        return f"try_divide(sum(inside * {value}) OVER ({window}), sum(inside) OVER ({window}))"

    return (
        pairs.groupBy(*keys, "size")
        .agg(
            *to_aliased_columns(
                n="count(size)", longest="max(if(size IS NULL, NULL, longest))"
            )
        )
        .repartition(*(key for key in keys if key != "orientation"))
        .withColumns(
            to_column_map(
                so_far=f"sum(n) OVER ({window} ORDER BY size)",
                n_pairs=f"sum(n) OVER ({window})",
                longest=f"max(longest) OVER ({window})",
            )
        )
        .withColumns(to_column_map(**quartiles))
        .withColumns(
            to_column_map(
                iqr="p75 - p25",
                inner_low="greatest(p25 - 2 * iqr, longest)",
                inner_high="p75 + 2 * iqr",
                inside="if(size BETWEEN inner_low AND inner_high, n, 0)",
            )
        )
        .withColumns(
            to_column_map(
                mean=inlier_mean_sql("size"),
                n_sizes=f"count_if(inside > 0) OVER ({window})",
            )
        )
        .withColumns(
            {
                f"moment{power}": F.expr(inlier_mean_sql(f"pow(size - mean, {power})"))
                for power in (2, 3, 4)
            }
        )
        .withColumn("std", F.sqrt("moment2"))
    )


def _build_models(
    histogram: DataFrame, keys: Sequence[str], valid: str, **columns: str
) -> DataFrame:
    """Return one row per group, with the given columns set to null unless the group is ``valid``."""
    masked_columns = (
        f"if({valid}, {value}, NULL) AS {name}" for name, value in columns.items()
    )
    return histogram.selectExpr(
        *keys, "n_pairs", f"{valid} AS valid", *masked_columns
    ).dropDuplicates(list(keys))


def estimate_orientation_models(hits: DataFrame, options: MemOptions) -> DataFrame:
    """Estimate the default aligner's model per run and orientation, from pairs whose top hits are both unique."""
    return fit_orientation_models(measure_unique_pairs(hits, options))


def measure_unique_pairs(hits: DataFrame, options: MemOptions) -> DataFrame:
    """Return the run, ``orientation`` and ``size`` of each pair whose top hits are both unique."""
    position_columns = ["contig", "strand", "ref_start", "ref_end"]
    top_hit = (
        f"first(struct(hit_id, score, q_start, q_end, {', '.join(position_columns)}))"
    )
    is_competing = f"hit_id != top.hit_id AND {overlaps_on_read(options.rival_overlap, 'top', 'struct(q_start, q_end)')}"
    unique_hits = (
        hits.where("mate IN (1, 2)")
        .repartition(*TEMPLATE_KEY)
        .withColumn(
            "top",
            F.expr(
                f"{top_hit} OVER (PARTITION BY run_id, template_no, mate ORDER BY score DESC, hit_id)"
            ),
        )
        .selectExpr(
            *TEMPLATE_KEY,
            "mate",
            f"if({is_competing}, score, NULL) AS rival_score",
            "top.*",
        )
        .groupBy(*TEMPLATE_KEY, "mate", "score", *position_columns)
        .agg(F.expr(f"coalesce(max(rival_score), {options.seed_score}) AS runner_up"))
        .where(compare_fraction("runner_up", "<=", UNIQUE_RATIO, "score"))
    )
    return (
        pivot_mates(unique_hits, position_columns)
        .where(
            f"a.contig = b.contig AND {distance('a', 'b')} BETWEEN 1 AND {options.max_insert}"
        )
        .select(
            "run_id",
            *to_aliased_columns(
                orientation=orientation("a", "b"),
                size=f"int({distance('a', 'b')})",
                longest="0",
            ),
        )
    )


def fit_orientation_models(pairs: DataFrame) -> DataFrame:
    """Fit one model per run and orientation to the pairs from ``measure_unique_pairs``."""
    keys = ["run_id", "orientation"]
    histogram = _build_histogram(pairs, keys, 499).withColumn(
        "commonest", F.expr("max(n_pairs) OVER (PARTITION BY run_id)")
    )
    return _build_models(
        histogram,
        keys,
        f"n_pairs >= {MIN_PAIRS} AND {compare_fraction('n_pairs', '>=', MIN_ORIENTATION_SHARE, 'commonest')}",
        **{name: name for name in ("p25", "p50", "p75", "mean", "std")},
        low=f"greatest(1, least(p25 - 3 * iqr, {round_sql('mean - 4 * std')}))",
        high=f"greatest(p75 + 3 * iqr, {round_sql('mean + 4 * std')})",
    )


def resolve_effective_models(fitted_models: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the valid fitted models, replaced by a single inward-facing (FR) model for runs that declare a size.

    If the runs have the optional columns ``insert_low`` and ``insert_high``, these override the declared model's bounds.
    """
    low, high = (
        f"int({name if name in runs.columns else 'NULL'})"
        for name in ("insert_low", "insert_high")
    )
    declared_models = runs.where("insert_mean > 0 AND NOT isnan(insert_mean)").select(
        "run_id",
        *to_aliased_columns(
            orientation="'FR'",
            mean="insert_mean",
            std="if(insert_std > 0 AND NOT isnan(insert_std), insert_std, insert_mean / 10)",
            low=f"greatest(1, coalesce({low}, {round_sql('mean - 4 * std')}))",
            high=f"coalesce({high}, {round_sql('mean + 4 * std')})",
        ),
    )
    valid_models = fitted_models.where("valid").select(*declared_models.columns)
    return (
        valid_models.join(declared_models, "run_id", "left_anti")
        .unionByName(declared_models)
        .where("low <= high")
    )


def estimate_sw_models(retained_hits: DataFrame, options: SwOptions) -> DataFrame:
    """Estimate the long-read aligner's model per run, from pairs whose mates each have a single, unique retained hit."""
    unique_hits = (
        retained_hits.withColumn(
            "n_survivors", F.expr("count(*) OVER (PARTITION BY read_id)")
        )
        .where("n_survivors = 1")
        .where(compare_fraction("sub_score", "<=", UNIQUE_RATIO, "score"))
    )
    pairs = (
        pivot_mates(
            unique_hits,
            ["contig", "ref_start", "ref_end", "q_end - q_start AS aligned"],
        )
        .where(f"a.contig = b.contig AND {outer_size('a', 'b')} < {options.max_insert}")
        .select(
            "run_id",
            *to_aliased_columns(
                size=f"int({outer_size('a', 'b')})",
                longest="greatest(a.aligned, b.aligned)",
            ),
        )
    )
    return _build_models(
        _build_histogram(pairs, ["run_id"], 499),
        ["run_id"],
        f"n_pairs >= {MIN_SW_PAIRS} AND n_sizes > 0",
        mean="mean",
        std="std",
        low="greatest(longest, p25 - 3 * iqr)",
        high=f"greatest(p75 + 3 * iqr, {round_sql('mean + 4 * std')})",
    )


CONFIDENT_COLUMNS = ["contig", "ref_start", "ref_end", "mapq", "aligned"]
_CONFIDENT_IS_VALID = f"n_pairs >= {MIN_CONFIDENT_PAIRS} AND n_sizes >= 2"


def _confident_sizes(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute insert sizes from CONFIDENT_COLUMNS structs ``a`` and ``b``; null unless both are confidently mapped."""
    is_confident = f"""a.contig = b.contig AND a.ref_start IS NOT NULL AND b.ref_start IS NOT NULL
        AND least(a.mapq, b.mapq) >= {MIN_CONFIDENT_MAPQ} AND {outer_size("a", "b")} < {MAX_CONFIDENT_SIZE}"""
    size = f"int(if({is_confident}, {outer_size('a', 'b')}, NULL))"
    return pairs.select(
        *keys, *to_aliased_columns(size=size, longest="greatest(a.aligned, b.aligned)")
    )


def estimate_backtrack_models(
    pairs: DataFrame, reference_length: int, options: BacktrackOptions
) -> DataFrame:
    """Estimate the short-read aligner's model per run: moments and the largest size more likely than a chimera."""
    tail_probs = ", ".join(
        f"{erfc(z_hundredths / 100 / sqrt(2)) / 2:.17e}"
        for z_hundredths in range(100, 1000)
    )
    prior = options.chimera_prior
    is_below_chimera_prob = f"(tail, at) -> tail < {prior:e} * ((at + 100) / 100 * std + mean) / {max(reference_length, 1)}L"
    z_cutoff = f"(coalesce(nullif(array_position(transform(array({tail_probs}), {is_below_chimera_prob}), true), 0), 901) + 99) / 100"

    sizes = _confident_sizes(pairs, ["run_id"]).where("size IS NOT NULL")
    stat_columns = [
        "n_pairs",
        "n_sizes",
        "inner_low",
        "inner_high",
        "mean",
        "std",
        "moment2",
        "moment3",
        "moment4",
    ]
    run_stats = (
        _build_histogram(sizes, ["run_id"], 500)
        .groupBy("run_id", *stat_columns)
        .agg(F.expr("collect_list(struct(size, n)) AS bars"))
        .withColumn("limit", F.expr(round_sql(f"{z_cutoff} * std + mean")))
    )
    n_above_limit = (
        "aggregate(bars, 0L, (sum, bar) -> sum + if(bar.size > limit, bar.n, 0))"
    )
    return _build_models(
        run_stats,
        ["run_id"],
        _CONFIDENT_IS_VALID,
        low="int(inner_low)",
        high="inner_high",
        mean="mean",
        std="std",
        skewness="try_divide(moment3, pow(moment2, 1.5))",
        kurtosis="try_divide(moment4, pow(moment2, 2)) - 3",
        max_size="limit",
        chimera_prior=f"greatest({prior:e}, 0.01D * ({n_above_limit} + 0.01D) / n_pairs)",
    )


def estimate_batch_models(pairs: DataFrame) -> DataFrame:
    """Estimate mean and std per run and ``batch_start``, forward-filling batches that have no valid estimate."""
    keys = ["run_id", "batch_start"]
    batch_estimate = "struct(batch_start AS source_batch, mean, std)"
    batches = _build_models(
        _build_histogram(_confident_sizes(pairs, keys), keys, 500),
        keys,
        _CONFIDENT_IS_VALID,
        own=batch_estimate,
    )
    latest_estimate = F.expr(
        "last(own, true) OVER (PARTITION BY run_id ORDER BY batch_start)"
    )
    return batches.withColumn("latest", latest_estimate).select(
        *keys, "n_pairs", "latest.*"
    )
