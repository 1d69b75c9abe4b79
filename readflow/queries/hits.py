"""Queries on stored hits: hit selection, mapping quality and mate pairing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readflow.functions.arithmetic import to_aliased_columns
from readflow.functions.bases import orient_sequence
from readflow.operators import extension, hits, insert_size, origin, pairing, records
from readflow.operators.mates import TEMPLATE_KEY
from readflow.operators.reference import fetch_windows, with_alt_marks
from readflow.options import MemOptions, SwOptions
from readflow.plans import search
from readflow.queries.dataset import Dataset
from readflow.sources import sam
from readflow.sources.storage import materialize

_DEFAULTS = MemOptions()


def _load_usable_hits(data: Dataset) -> DataFrame:
    return hits.get_usable_hits(data["candidate_hits"], data["searched_reads"])


def _load_findings(data: Dataset, *aggregates: str) -> DataFrame:
    return hits.get_usable_findings(
        data["candidate_hits"], data["searched_reads"], *aggregates
    )


def _load_findings_with_alt(data: Dataset, *aggregates: str) -> DataFrame:
    return with_alt_marks(_load_findings(data, *aggregates), data["alt_placements"])


def _mark_primary_findings(findings: DataFrame) -> DataFrame:
    return hits.mark_primary(hits.drop_redundant(findings, _DEFAULTS), _DEFAULTS)


def _survivors(data: Dataset) -> DataFrame:
    hits_with_support = hits.with_scan_support(_load_findings(data, "scans"))
    resolved_hits = hits.resolve_overlaps(
        hits.drop_redundant(hits_with_support, SwOptions()), SwOptions()
    )
    return resolved_hits.withColumn("mapq", hits.sw_mapq(SwOptions()))


def _build_insert_size_models(kept: DataFrame, data: Dataset) -> DataFrame:
    estimated_models = insert_size.estimate_orientation_models(kept, _DEFAULTS)
    return materialize(
        insert_size.resolve_effective_models(estimated_models, data["seq_runs"]),
        "size-models",
    )


def _paired_reads(data: Dataset) -> DataFrame:
    """Return both reads of every searched pair, each left-joined to its selected hit."""
    hits_with_mapq = materialize(
        hits.with_roles_and_mapq(
            _mark_primary_findings(_load_findings_with_alt(data)), _DEFAULTS
        ),
        "rated-hits",
    )
    selected_hits = pairing.choose_placements(
        hits_with_mapq, _build_insert_size_models(hits_with_mapq, data), _DEFAULTS
    )
    selected_hits = selected_hits.where("line_no = 0").drop(*TEMPLATE_KEY, "mate")
    mates = (
        data["searched_reads"]
        .where("mate IN (1, 2)")
        .select("read_id", *TEMPLATE_KEY, "mate")
    )
    paired = mates.join(
        mates.withColumn("mate", 3 - F.col("mate")),
        [*TEMPLATE_KEY, "mate"],
        "left_semi",
    )
    return paired.join(selected_hits, "read_id", "left").fillna(
        {"line_no": 0, "mapq": 0, "proper": False}
    )


def attach_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count best and suboptimal hits per searched read, including reads with no hits; quarantine unusable hits."""
    data = Dataset(spark, data_dir)
    validated_hits = hits.validate_hits(data["candidate_hits"], data["searched_reads"])
    reason = F.expr("if(read_len IS NULL, 'unknown_read', 'bad_hit') AS reason")
    unusable_hits = (
        validated_hits.where("NOT usable")
        .select(*data["candidate_hits"].columns, reason)
        .distinct()
    )
    data.output("attach_hits").write_table("quarantine", unusable_hits)
    return hits.count_hits(
        data["candidate_hits"], data["searched_reads"], _DEFAULTS
    ).select(
        "read_id",
        "read_name",
        "best_score",
        "n_best",
        "n_other",
        "hit_type",
        "n_reportable",
        "n_unusable",
    )


def scan_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate hits across the forward and backward scans, and report which scans found each hit."""
    findings = _load_findings(Dataset(spark, data_dir), "n_copies", "scans")
    return hits.with_scan_support(findings).select(
        "hit_id", "read_id", "n_copies", "support"
    )


def drop_redundant_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hits that duplicate a better hit of the same read at nearly the same position."""
    data = Dataset(spark, data_dir)
    marked = hits.mark_redundant_with_duplicates(
        _load_usable_hits(data), _load_findings(data), _DEFAULTS
    )
    return marked.selectExpr(
        "hit_id", "read_id", "absorbed_by IS NULL AS kept", "absorbed_by"
    )


def mark_primary_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each read's hits, and assign a parent to those whose query interval is covered by a better hit."""
    marked = _mark_primary_findings(_load_findings_with_alt(Dataset(spark, data_dir)))
    return marked.select(
        "hit_id",
        "read_id",
        "hit_rank",
        "parent_id",
        "sub_score",
        "n_close",
        "alt_score",
    )


def single_end_mapq(
    spark: SparkSession, data_dir: str, with_secondary: bool = True
) -> DataFrame:
    """Return each read's reportable hits with their roles and mapping qualities."""
    hits_with_mapq = hits.with_roles_and_mapq(
        _mark_primary_findings(_load_findings_with_alt(Dataset(spark, data_dir))),
        MemOptions(report_secondary=with_secondary),
    )
    return hits_with_mapq.where("role IS NOT NULL").select(
        "hit_id", "read_id", "line_no", "role", "mapq"
    )


def resolve_query_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select one hit per query interval and compute its mapping quality, using the long-read aligner's rules."""
    return _survivors(Dataset(spark, data_dir)).select(
        "hit_id", "read_id", "sub_score", "mapq"
    )


def fetch_hit_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each hit, fetch the reference window that an extension of the whole read could span."""
    data = Dataset(spark, data_dir)
    index = data.index()
    oriented_hits = extension.with_oriented_interval(
        hits.filter_in_bounds(_load_usable_hits(data), index.contigs)
    )
    windows = extension.with_reachable_window(oriented_hits, _DEFAULTS)
    windows = windows.select("hit_id", "contig", "strand", "window_start", "window_end")
    window_columns = to_aliased_columns(
        window_end="window_start + length(window)",
        bases=orient_sequence("window", F.col("strand") == "-"),
    )
    return fetch_windows(windows, index.tiles, ["hit_id"]).select(
        "hit_id", "window_start", *window_columns
    )


def hit_cigars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the base-level alignment of every hit: CIGAR, edit distance and MD string."""
    data = Dataset(spark, data_dir)
    index = data.index()
    join_key = F.struct(*hits.FINDING_KEY).alias("finding")
    in_bounds_hits = hits.filter_in_bounds(_load_findings(data), index.contigs).select(
        join_key, "read_len", *hits.FINDING_KEY
    )
    aligned = extension.align_hits(
        in_bounds_hits,
        search.get_searched_sequences(data["searched_reads"]),
        index,
        _DEFAULTS,
    )
    alignment_columns = to_aliased_columns(
        pos="ref_start + 1", cigar=records.clipped_cigar()
    )
    hit_ids = data["candidate_hits"].select(join_key, "hit_id").distinct()
    return hit_ids.join(aligned, "finding").select(
        "hit_id", "global_score", *alignment_columns, "nm", "md"
    )


def patch_colinear_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find adjacent colinear hits of a read that form a single gapped alignment."""
    data = Dataset(spark, data_dir)
    index = data.index()
    deduped_hits = materialize(
        hits.filter_in_bounds(
            hits.drop_redundant(_load_findings(data), _DEFAULTS), index.contigs
        ),
        "hits",
    )
    return extension.patch_hits(
        deduped_hits,
        search.get_searched_sequences(data["searched_reads"]),
        index,
        _DEFAULTS,
    )


def hits_to_sam(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write stored hits as single-end SAM records, handling clipping, orientation and unmapped reads."""
    data = Dataset(spark, data_dir)
    inputs = (
        data["searched_reads"],
        data["seq_runs"],
        data.index(),
        data["alt_placements"],
    )
    sam_records = search.write_hits_as_sam(
        _load_findings(data), *inputs, data.output("hits_to_sam")
    )
    null_defaults = {"pos": 0, "contig": "*", "cigar": "*", "seq": "", "qual": "*"}
    sam_records = sam_records.withColumn("sam_line", sam.line_text()).fillna(
        null_defaults
    )
    return sam_records.select(
        "read_id",
        "line_no",
        "flag",
        "contig",
        "pos",
        "mapq",
        "cigar",
        "seq",
        "qual",
        "sam_line",
    )


def insert_size_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate and write insert size models per run and mate orientation, including the proper-pair bounds."""
    data = Dataset(spark, data_dir)
    estimated_models = insert_size.estimate_orientation_models(
        hits.drop_redundant(_load_findings(data), _DEFAULTS), _DEFAULTS
    )
    return data.output("insert_size_model").write_table("size_models", estimated_models)


def insert_size_sw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's insert size from pairs with exactly one hit per mate after overlap resolution."""
    return insert_size.estimate_sw_models(
        _survivors(Dataset(spark, data_dir)), SwOptions()
    )


def best_hit_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best properly paired hits for each read pair under its run's insert size models."""
    data = Dataset(spark, data_dir)
    deduped_hits = materialize(
        hits.drop_redundant(_load_findings_with_alt(data), _DEFAULTS), "hits"
    )
    return pairing.find_best_pairs(
        deduped_hits, _build_insert_size_models(deduped_hits, data), _DEFAULTS
    )


def paired_mapq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose between paired and independent placement of mates, and compute each read's mapping quality."""
    return _paired_reads(Dataset(spark, data_dir)).select(
        "read_id", "hit_id", "proper", "mapq"
    )


def mate_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the SAM flag, mate position and template length for both reads of every pair."""
    paired_reads = records.with_mate_fields(_paired_reads(Dataset(spark, data_dir)))
    return paired_reads.select(
        "read_id", "flag", "contig", "pos", "mate_contig", "mate_pos", "tlen"
    )


def rescue_mates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the expected insert size window for mates that have no concordant hit."""
    data = Dataset(spark, data_dir)
    inputs = data["searched_reads"], data["seq_runs"], data.index()
    return search.rescue_mates(
        _load_findings(data), *inputs, data.output("rescue_mates")
    ).select(
        "anchor_hit_id",
        "orientation",
        "read_id",
        "strand",
        "score",
        "ref_start",
        "ref_end",
        "q_start",
        "q_end",
    )


def rescue_tandem_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each rescued mate against tandem repeats in its window, and derive its mapping quality cap."""
    data = Dataset(spark, data_dir)
    scored = search.score_rescue_tandems(
        _load_findings(data), data["searched_reads"], data["seq_runs"], data.index()
    )
    return scored.select(
        "anchor_hit_id", "orientation", "read_id", "score", "tandem_score", "mapq_cap"
    )


def hit_origin_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on control reads, and predict the probability that each hit is its read's true origin."""
    data = Dataset(spark, data_dir)
    return search.train_origin_model(
        _load_usable_hits(data), data["alt_placements"], data.output("hit_origin_model")
    ).drop("label")


def mapq_accuracy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate mapping quality calibration by counting mismapped control reads per MAPQ bin."""
    findings = origin.with_alt_origin(
        _load_findings_with_alt(Dataset(spark, data_dir), "has_origin")
    )
    return origin.evaluate_mapq_calibration(
        hits.with_roles_and_mapq(_mark_primary_findings(findings), _DEFAULTS)
    )
