"""Use control reads of known origin to model each hit's origin probability and check mapping quality calibration."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readflow.functions.arithmetic import to_column_map, let, to_aliased_columns
from readflow.operators.greedy import (
    fold_groups,
    interval_fields,
    has_min_overlap_sql,
    with_islands,
)
from readflow.operators.hits import FINDING_KEY, mark_redundant
from readflow.operators.mates import TEMPLATE_KEY
from readflow.options import SearchOptions
from readflow.session import repartition_for_compute

HELD_OUT_EVERY = 5
MAPQ_BAND = 10
# Score bonus by maximum distance to a mate's hit, covering short- and long-insert libraries.
_MATE_BONUS = {1_000: 12, 10_000: 8}
_NO_MATE_DISTANCE = 1_000_000

_FEATURES = {
    "rival_share": "share",
    "share_log_odds": "ln((share + 0.01D) / (1.01D - share))",
    "log_shortfall": "ln(shortfall + 1)",
    "absorbed": "int(is_absorbed)",
    "absorbed_shortfall": "if(is_absorbed, ln(shortfall + 1), 0)",
    "on_alt": "int(is_alt)",
    "alt_share": "if(is_alt, share, 0)",
    "mate_bonus": "bonus",
    "mate_log_distance": "ln(mate_distance + 100)",
    "unpaired": "int(mate = 0)",
    "read_cover": "(q_end - q_start) / read_len",
    "log_score": "ln(score)",
    "score_per_base": "least(score / (q_end - q_start), 1)",
    "at_read_ends": "int(q_start = 0) + int(q_end = read_len)",
    "in_repeats": "repeat_frac",
}


def build_hit_features(hits: DataFrame, options: SearchOptions) -> DataFrame:
    """Return the ``split``, ``label`` and features of each usable hit. No feature depends on an ID or a label.

    The main feature is a hit's ``share`` among the hits competing for its read interval, weighted by score and by
    proximity to a mate's hit. Features are computed once per distinct alignment and joined back to its duplicates.
    """
    alignments = hits.select(
        *FINDING_KEY, *TEMPLATE_KEY, "mate", "read_len", "repeat_frac", "is_alt"
    ).distinct()
    alignments = mark_redundant(
        alignments.withColumn("hit_id", F.xxhash64(*FINDING_KEY[1:])), options
    )

    window_spec = f"PARTITION BY {', '.join(TEMPLATE_KEY)}, contig ORDER BY ref_start"
    mate_distance_exprs = {
        f"to_mate{mate}": f"""least(ref_start - max(if(mate = {mate}, ref_start, NULL)) OVER ({window_spec}),
            min(if(mate = {mate}, ref_start, NULL)) OVER ({window_spec} DESC) - ref_start)"""
        for mate in (1, 2)
    }
    bonus_cases_sql = " ".join(
        f"WHEN mate_distance <= {distance} THEN {bonus}"
        for distance, bonus in _MATE_BONUS.items()
    )
    alignments = alignments.withColumns(
        to_column_map(**mate_distance_exprs)
    ).withColumns(
        to_column_map(
            mate_distance=f"least(decode(mate, 1, to_mate2, 2, to_mate1), {_NO_MATE_DISTANCE})",
            bonus=f"CASE {bonus_cases_sql} ELSE 0 END",
            is_absorbed="absorbed_by IS NOT NULL",
            evidence="(bigint(score) + bonus - if(is_alt, 2, 0)) / 2",
        )
    )
    enriched_alignments = _with_competition_features(
        repartition_for_compute(alignments, "read_id"), options
    )
    split_sql = f"""CASE WHEN is_origin IS NULL THEN 'unlabelled'
        WHEN template_no % {HELD_OUT_EVERY} = 0 THEN 'test' ELSE 'train' END"""
    feature_exprs = {name: f"double({expr})" for name, expr in _FEATURES.items()}
    enriched_hits = enriched_alignments.drop("hit_id").join(
        hits.select(*FINDING_KEY, "hit_id", "is_origin"), FINDING_KEY
    )
    return enriched_hits.select(
        "hit_id",
        *to_aliased_columns(
            split=split_sql, label="double(is_origin)", **feature_exprs
        ),
    )


def _with_competition_features(
    alignments: DataFrame, options: SearchOptions
) -> DataFrame:
    """Add ``share``, the softmax of evidence over competing alignments, and ``shortfall``, the gap to their best score.

    Competition depends only on the read interval, so alignments are pre-aggregated by interval: ``top`` is their
    maximum evidence and ``mass`` is the sum of ``exp(evidence - top)``.
    """

    def build_mass_sql(array_col: str, term_template: str, max_col: str) -> str:
        return f"aggregate({array_col}, 0D, (sum, a) -> sum + {term_template.format(max_col)})"

    intervals = alignments.groupBy("read_id", "q_start", "q_end").agg(
        *to_aliased_columns(
            members=f"sort_array(collect_list(struct({', '.join(alignments.columns)})))",
            top="max(evidence) FILTER (WHERE NOT is_absorbed)",
            best="max(score) FILTER (WHERE NOT is_absorbed)",
        )
    )
    weighted_intervals = intervals.withColumn(
        "mass",
        F.expr(
            build_mass_sql(
                "members", "if(a.is_absorbed, 0, exp(a.evidence - {}))", "top"
            )
        ),
    )
    total_mass_sql = build_mass_sql("rivals", "a.mass * exp(a.top - {})", "highest")
    stats_struct_sql = (
        f"struct(highest, {total_mass_sql} AS total, array_max(rivals.best) AS best)"
    )
    stats_sql = let("highest", "array_max(rivals.top)", stats_struct_sql)
    competitors_sql = f"filter(group, a -> a.mass > 0 AND {has_min_overlap_sql('q')})"
    interval_stats = fold_groups(
        with_islands(weighted_intervals, ["read_id"], "q", options.rival_overlap),
        keys=["read_id", "q_island"],
        order=["q_start", "q_end"],
        fields=["top", "best", "mass", *interval_fields("q", options.rival_overlap)],
        standing=f"transform(group, b -> {let('rivals', competitors_sql, stats_sql)})",
    )
    return interval_stats.selectExpr("inline(members)", "standing").withColumns(
        to_column_map(
            share="if(is_absorbed, 0D, exp(evidence - standing.highest) / standing.total)",
            shortfall="greatest(standing.best - score, 0)",
        )
    )


def fit_model(features_df: DataFrame) -> PipelineModel | None:
    """Fit a logistic regression on the training split, or return None if it is empty."""
    train_df = features_df.where("split = 'train'")
    if train_df.isEmpty():
        return None
    assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
    regression = LogisticRegression(family="binomial", regParam=1e-3, maxIter=30)
    return Pipeline(stages=[assembler, regression]).fit(train_df)


def predict(features_df: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Predict ``p_origin`` for each hit, rounded so that distributed summation order does not affect the result."""
    if model is None:
        return features_df.select(
            "hit_id", "split", "label", F.lit(0.5).alias("p_origin")
        )
    p_origin = F.round(1 - vector_to_array("probability")[0], 6).alias("p_origin")
    return model.transform(features_df).select("hit_id", "split", "label", p_origin)


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Return the test mean squared error of the model and of a baseline that predicts the training positive rate."""
    metrics = predictions.agg(
        *to_aliased_columns(
            n_train="count_if(split = 'train')",
            n_test="count_if(split = 'test')",
            model_error="avg(if(split = 'test', pow(p_origin - label, 2), NULL))",
            train_share="avg(if(split = 'train', label, NULL))",
            test_share="avg(if(split = 'test', label, NULL))",
        )
    )
    baseline_error_sql = (
        "test_share * pow(1 - train_share, 2) + (1 - test_share) * pow(train_share, 2)"
    )
    return metrics.selectExpr(
        "n_train", "n_test", "model_error", f"{baseline_error_sql} AS constant_error"
    )


def with_alt_origin(alignments: DataFrame) -> DataFrame:
    """Add ``from_alt``: whether the alignment's read is known to come from an ALT contig."""
    return alignments.withColumn(
        "from_alt", F.expr("max(is_alt AND has_origin) OVER (PARTITION BY read_id)")
    )


def evaluate_mapq_calibration(alignments: DataFrame) -> DataFrame:
    """Return the observed and expected number of mismapped control reads per mapping quality band."""
    cumulative_window = "OVER (ORDER BY mapq_band DESC)"
    return (
        alignments.where("role = 'primary' AND is_origin IS NOT NULL AND NOT from_alt")
        .groupBy(F.expr(f"mapq - mapq % {MAPQ_BAND} AS mapq_band"))
        .agg(
            *to_aliased_columns(
                n_reads="count(*)",
                n_wrong="count_if(NOT is_origin)",
                expected_wrong="sum(pow(10, -mapq / 10))",
            )
        )
        .withColumns(
            to_column_map(
                reads_at_least=f"sum(n_reads) {cumulative_window}",
                wrong_at_least=f"sum(n_wrong) {cumulative_window}",
            )
        )
    )
