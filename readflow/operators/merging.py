"""Merge overlapping mates into a single longer read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readflow.functions.bases import to_phred33, normalize, reverse_complement
from readflow.kernels import overlaps
from readflow.kernels.batches import apply_kernel
from readflow.options import MergeOptions
from readflow.session import repartition_for_compute

MERGED = overlaps.OUTCOMES.index("merged")
TOO_MANY_ERRORS = overlaps.OUTCOMES.index("high_error_sum")

# Consensus call at one overlap position, given the mates' bases (b1, b2) and quality scores (q1, q2).
_CONSENSUS = """CASE WHEN c.b1 = 'N' THEN named_struct('base', c.b2, 'quality', c.q2, 'error', 0)
    WHEN c.b2 = 'N' THEN named_struct('base', c.b1, 'quality', c.q1, 'error', 0)
    WHEN c.b1 = c.b2 THEN named_struct('base', c.b1, 'quality', greatest(c.q1, c.q2), 'error', 0)
    ELSE named_struct('base', if(c.q1 > c.q2, c.b1, c.b2), 'quality', abs(c.q1 - c.q2),
        'error', if(least(c.q1, c.q2) < 3, 1, 2 * least(c.q1, c.q2))) END"""


def classify_pairs(pairs: DataFrame, options: MergeOptions) -> DataFrame:
    """Add the ``overlap`` length and an outcome ``code``: 0 for a clean overlap, otherwise the rejection reason."""
    normalized = repartition_for_compute(pairs, "run_id", "record_no").withColumns(
        {"bases1": normalize("seq1"), "bases2": normalize("seq2")}
    )
    return apply_kernel(
        normalized,
        overlaps.classify_overlaps,
        "code int, overlap int",
        ["bases1", "bases2"],
        options=options,
    )


def merge_pairs(pairs: DataFrame, runs: DataFrame, options: MergeOptions) -> DataFrame:
    """Merge each eligible pair into one read with ``mate`` 0, and return both mates of other pairs unchanged."""
    classified = classify_pairs(pairs, options).join(
        runs.select("run_id", "quality_offset"), "run_id", "left"
    )
    is_mergeable = F.col("code") == MERGED
    oriented = classified.withColumns(
        {
            "bases1": F.when(is_mergeable, normalize("seq1")),
            "bases2": F.when(is_mergeable, reverse_complement(normalize("seq2"))),
            "scores1": F.when(is_mergeable, to_phred33("qual1", "quality_offset")),
            "scores2": F.when(
                is_mergeable, F.reverse(to_phred33("qual2", "quality_offset"))
            ),
        }
    )
    aligned_bases_sql = """transform(sequence(1, overlap), at -> named_struct(
        'b1', substr(m.bases1, at - overlap - 1, 1), 'q1', ascii(substr(m.scores1, at - overlap - 1, 1)) - 33,
        'b2', substr(m.bases2, at, 1), 'q2', ascii(substr(m.scores2, at, 1)) - 33))"""
    # Exploding a single-element array stops the optimizer from inlining these steps into later higher-order functions.
    consensus_df = oriented.withColumn(
        "m", F.expr("explode(array(struct(bases1, bases2, scores1, scores2)))")
    ).withColumn(
        "consensus",
        F.expr(f"explode(array(transform({aligned_bases_sql}, c -> {_CONSENSUS})))"),
    )
    error_sum_sql = "aggregate(consensus, 0, (sum, c) -> sum + c.error) div 2"
    reads_sql = f"""inline(if(code = {MERGED},
        array(named_struct('mate', 0,
            'seq', concat(left(m.bases1, length(m.bases1) - overlap), array_join(consensus.base, ''),
                substr(m.bases2, overlap + 1)),
            'qual', concat(left(m.scores1, length(m.scores1) - overlap),
                array_join(transform(consensus, c -> chr(c.quality + 33)), ''), substr(m.scores2, overlap + 1)))),
        array(named_struct('mate', 1, 'seq', seq1, 'qual', qual1),
            named_struct('mate', 2, 'seq', seq2, 'qual', qual2))))"""
    return (
        consensus_df.withColumn(
            "code",
            F.expr(
                f"if({error_sum_sql} > {options.max_error_sum}, {TOO_MANY_ERRORS}, code)"
            ),
        )
        .selectExpr("run_id", "record_no", "read_name", "code", reads_sql)
        .select("run_id", "record_no", "mate", "read_name", "code", "seq", "qual")
    )


def count_outcomes(merged: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """Count pairs by outcome code, including zero counts, either overall or for each key in ``groups``."""
    groups = merged.sparkSession.range(1).drop("id") if groups is None else groups
    codes = groups.select(
        *groups.columns,
        F.posexplode(F.lit(list(overlaps.OUTCOMES))).alias("code", "outcome"),
    )
    counts = (
        merged.where("mate != 2")
        .groupBy(*groups.columns, "code")
        .agg(F.count("*").alias("n_pairs"))
    )
    return codes.join(counts, [*groups.columns, "code"], "left").fillna(0, ["n_pairs"])
