"""Jobs that persist search results: exact matches, placements, hits, and models trained on hits."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readflow.aligners import AlignmentResult, mem
from readflow.functions.arithmetic import (
    compare_fraction,
    to_column_map,
    to_aliased_columns,
)
from readflow.functions.bases import normalize
from readflow.kernels.alignment import align_in_windows, score_tandems
from readflow.kernels.batches import apply_kernel
from readflow.operators import (
    extension,
    hits,
    insert_size,
    occurrences,
    origin,
    pairing,
    placements,
    seeds,
)
from readflow.operators.reads import clean_reads, with_read_ids
from readflow.operators.reference import fetch_windows, with_alt_marks
from readflow.options import BacktrackOptions, MemOptions, SearchOptions
from readflow.plans.align import publish
from readflow.session import repartition_for_compute
from readflow.sources import fastq, sam
from readflow.sources.index import ReferenceIndex
from readflow.sources.storage import Output, materialize, scratch_scope


def with_record_keys(results: DataFrame, reads: DataFrame) -> DataFrame:
    """Replace read_id in the search results with the corresponding FASTQ record key."""
    return (
        reads.select("read_id", *fastq.RECORD_KEY)
        .join(results, "read_id")
        .drop("read_id")
    )


def list_exact_matches(
    source: fastq.FastqInput,
    index: ReferenceIndex,
    output: Output,
    options: SearchOptions = SearchOptions(seed_length=17),
    max_listed: int = 20,
    min_occurrences: int = 1,
) -> DataFrame:
    """Write each read's name, length and super-maximal exact matches to ``matches``; return one row per match.

    If ``min_occurrences`` exceeds one, only matches with at least that many occurrences are considered,
    and their loci are omitted.
    """
    reads = fastq.valid_reads(fastq.as_records(output.spark, source))
    reads = with_read_ids(reads.select(*fastq.RECORD_KEY, "read_name", "seq"))
    if min_occurrences > 1:
        matches = occurrences.find_common_matches(
            reads, index, options, min_occurrences
        )
        matches = matches.withColumn("loci", F.expr("string(NULL)"))
    else:
        matches = occurrences.find_supermaximal(reads, index, options, max_listed)
    agg_exprs = to_aliased_columns(
        matches="sort_array(collect_list(struct(q_start, q_end, n_occ, loci)))"
    )
    by_read = matches.groupBy("read_id").agg(*agg_exprs)
    match_table = output.write_table(
        "matches", reads.join(by_read, "read_id", "left").drop("read_id", "seq")
    )
    return match_table.select(*fastq.RECORD_KEY, F.inline("matches"))


def place_repeat_reads(
    source: fastq.FastqInput, index: ReferenceIndex, options: MemOptions = MemOptions()
) -> DataFrame:
    """Return the primary single-end alignments of reads containing a k-mer above the occurrence limit.

    ``match_len`` is the length of a read's longest exact match, and ``n_copies`` is that match's occurrence count.
    """
    # Each step has large scratch tables but a small result, so separate scopes limit peak disk usage.
    with scratch_scope(index.spark) as persist:
        reads = with_read_ids(fastq.valid_reads(fastq.as_records(index.spark, source)))
        repeat_reads = (
            seeds.measure_repeats(reads, index, options)
            .where("repeat_bases > 0")
            .select(*reads.columns)
        )
        single_end_columns = to_column_map(
            template_no="read_id", mate="0", read_group="string(NULL)"
        )
        reads = persist(repeat_reads.withColumns(single_end_columns), "repeat-reads")
    with scratch_scope(index.spark) as persist:
        longest_match_sql = "max(struct(q_end - q_start AS match_len, -q_start, n_occ AS n_copies)) AS longest"
        matches = occurrences.find_supermaximal(reads, index, options, max_listed=0)
        by_read = matches.groupBy("read_id").agg(F.expr(longest_match_sql))
        matches = persist(
            by_read.select("read_id", "longest.match_len", "longest.n_copies"),
            "longest-matches",
        )
    with scratch_scope(index.spark) as persist:
        records = persist(
            mem.align(reads, index, None, options, paired=False).records.where(
                "line_no = 0"
            ),
            "lines",
        )
    return records.join(matches, "read_id")


def store_placements(
    source: fastq.FastqInput,
    runs: DataFrame,
    index: ReferenceIndex,
    output: Output,
    options: BacktrackOptions = BacktrackOptions(),
) -> DataFrame:
    """Write and return the ``placements`` of the cleaned reads, for reuse by the short-read aligner."""
    cleaned = clean_reads(
        fastq.valid_reads(fastq.as_records(output.spark, source)), runs
    ).where("dropped IS NULL")
    reads = with_read_ids(cleaned.select(*fastq.RECORD_KEY, "seq"))
    return output.write_table(
        "placements",
        with_record_keys(placements.find_placements(reads, index, options), reads),
    )


def get_searched_sequences(searched_reads: DataFrame) -> DataFrame:
    """Return the read_id and normalized sequence of each searched read."""
    return searched_reads.select("read_id", normalize("seq").alias("seq"))


def _rescue_windows(
    deduped_hits: DataFrame,
    searched_reads: DataFrame,
    runs: DataFrame,
    index: ReferenceIndex,
    options: MemOptions,
) -> DataFrame:
    models = insert_size.resolve_effective_models(
        insert_size.estimate_orientation_models(deduped_hits, options), runs
    )
    reads = searched_reads.withColumn("read_len", F.length("seq"))
    attempts = hits.filter_in_bounds(
        pairing.plan_rescues(
            deduped_hits, reads, materialize(models, "sizes"), options
        ),
        index.contigs,
    )
    return attempts.withColumnsRenamed(
        {"search_start": "window_start", "search_end": "window_end"}
    )


def score_rescue_tandems(
    findings: DataFrame,
    searched_reads: DataFrame,
    runs: DataFrame,
    index: ReferenceIndex,
    options: MemOptions = MemOptions(),
) -> DataFrame:
    """Compute the tandem repeat score and ``mapq_cap`` for each successful ``rescue_mates`` attempt."""
    deduped_hits = materialize(hits.drop_redundant(findings, options), "hits")
    windows = _rescue_windows(deduped_hits, searched_reads, runs, index, options)
    oriented_windows = windows.withColumn(
        "backwards", F.expr("(strand = '-') = (orientation IN ('FF', 'RR'))")
    )
    kernel_kwargs = {
        "returns": "score int, tandem_score int",
        "scoring": options.scoring,
        "least": options.seed_score,
    }
    with_sequences = fetch_windows(oriented_windows, index.tiles, ["read_id"]).join(
        get_searched_sequences(searched_reads), "read_id"
    )
    scored = apply_kernel(
        with_sequences, score_tandems, consumes=["seq", "window"], **kernel_kwargs
    )
    return scored.withColumn("mapq_cap", F.expr(pairing.tandem_mapq_cap_sql(options)))


def rescue_mates(
    findings: DataFrame,
    searched_reads: DataFrame,
    runs: DataFrame,
    index: ReferenceIndex,
    output: Output,
    options: MemOptions = MemOptions(),
) -> DataFrame:
    """Search for mates within the expected insert size window, and return one row per successful attempt.

    Writes ``hits``: the union of stored and rescued hits, with redundant hits removed. Rescued hits have a null
    hit_id and reference their anchor through ``anchor_hit_id``.
    """
    deduped_hits = materialize(hits.drop_redundant(findings, options), "hits")
    windows = _rescue_windows(deduped_hits, searched_reads, runs, index, options)
    sequences = get_searched_sequences(searched_reads)
    kernel_kwargs = {"scoring": options.scoring, "least": options.seed_score}
    aligned = extension.align_windows(
        windows, sequences, index, align_in_windows, **kernel_kwargs
    )
    rescued = materialize(
        aligned.select("anchor_hit_id", "orientation", *hits.FINDING_KEY), "rescued"
    )

    all_hits = deduped_hits.select("hit_id", *hits.FINDING_KEY).unionByName(
        rescued, allowMissingColumns=True
    )
    stored_first_key = F.expr(
        "struct(hit_id IS NULL, hit_id, anchor_hit_id, orientation)"
    )
    merged_hits = hits.drop_redundant(
        all_hits.withColumn("hit_id", stored_first_key), options
    )
    output.write_table("hits", merged_hits.withColumn("hit_id", F.col("hit_id.hit_id")))
    return rescued


def write_hits_as_sam(
    findings: DataFrame,
    searched_reads: DataFrame,
    runs: DataFrame,
    index: ReferenceIndex,
    alt_placements: DataFrame,
    output: Output,
    options: MemOptions = MemOptions(),
) -> DataFrame:
    """Write stored hits to ``sam`` as single-end records, one folder per run, and return the records."""
    deduped_hits = hits.drop_redundant(
        with_alt_marks(findings, alt_placements), options
    )
    hits_with_mapq = hits.filter_in_bounds(
        hits.with_roles_and_mapq(hits.mark_primary(deduped_hits, options), options),
        index.contigs,
    )
    max_family_score_sql = "max(score) OVER (PARTITION BY read_id, family_id)"
    line_no_sql = "if(role IS NULL, NULL, row_number() OVER (PARTITION BY read_id ORDER BY line_no NULLS LAST) - 1)"
    meets_score_ratio = compare_fraction(
        "score", ">=", options.alternative_ratio, max_family_score_sql
    )
    reported_hits = (
        hits_with_mapq.withColumns(
            to_column_map(is_good=meets_score_ratio, line_no=line_no_sql)
        )
        .where("role IS NOT NULL OR is_good")
        .withColumns(
            to_column_map(role="if(line_no = 0, 'primary', role)", proper="false")
        )
    )
    aligned = repartition_for_compute(
        extension.align_hits(
            reported_hits, get_searched_sequences(searched_reads), index, options
        ),
        "read_id",
    )

    read_groups = sam.with_read_groups(runs).selectExpr(
        "run_id", "read_group_id AS read_group"
    )
    reads = searched_reads.join(read_groups, "run_id", "left").withColumns(
        to_column_map(
            seq=normalize("seq"),
            read_len="length(seq)",
            mate="0",
            comment="string(NULL)",
            position="read_id",
        )
    )
    header = sam.Header(
        index=index, run_lines=sam.read_group_lines(runs), program="hits-to-sam"
    )
    return publish(
        AlignmentResult(
            mem.to_sam_records(reads, aligned, index, options, paired=False)
        ),
        header,
        output,
        ["line_no"],
    )


def train_origin_model(
    usable_hits: DataFrame,
    alt_placements: DataFrame,
    output: Output,
    options: SearchOptions = SearchOptions(),
) -> DataFrame:
    """Train and save the origin ``model``, then write ``predictions`` and ``test_error`` using the reloaded model."""
    features = origin.build_hit_features(
        with_alt_marks(usable_hits, alt_placements), options
    )
    features = materialize(features, "hit-features")
    model = origin.fit_model(features)
    if model is not None:
        with output.publish("model") as model_path:
            model.save(model_path)
        model = PipelineModel.load(model_path)
    predictions = output.write_table("predictions", origin.predict(features, model))
    output.write_table("test_error", origin.evaluate_predictions(predictions))
    return predictions
