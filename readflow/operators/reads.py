"""Read cleaning and screening before alignment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readflow.functions.arithmetic import to_column_map, to_aliased_columns, round_sql
from readflow.functions.bases import to_phred33, count_ambiguous, normalize
from readflow.options import MAX_BARCODE_LENGTH, BacktrackOptions, SwOptions
from readflow.session import repartition_for_compute
from readflow.sources.storage import materialize

MIN_TRIMMED_LENGTH = 35
LOW_BARCODE_QUALITY = 13
MIN_RESCUE_BASES = 20


def distinct_long_reads(long_reads: DataFrame, *kinds: str) -> DataFrame:
    """Return non-empty long reads deduplicated by ``long_id``, optionally filtered to ``kinds``."""
    filtered_reads = (
        long_reads.where(F.col("kind").isin(*kinds)) if kinds else long_reads
    )
    return repartition_for_compute(
        filtered_reads.where("seq != ''"), "long_id"
    ).dropDuplicates(["long_id"])


def with_read_ids(reads: DataFrame) -> DataFrame:
    """Materialize reads with normalized ``seq``, ``read_len`` and ``read_id``, the only read key that seeds carry."""
    return materialize(
        reads.withColumns(
            to_column_map(
                read_id="monotonically_increasing_id()",
                seq=normalize("seq"),
                read_len="length(seq)",
            )
        ),
        "reads",
    )


def clean_reads(
    reads: DataFrame, runs: DataFrame, barcode_len: int | None = None
) -> DataFrame:
    """Apply each run's chastity filter, quality offset, barcode length and quality trimming.

    No rows are removed; ``dropped`` is set to unchaste, too_short or null. ``full_seq``, ``full_qual`` and
    ``full_len`` describe the read without its ``barcode``; ``seq``, ``qual`` and ``read_len`` describe it after
    trimming as well. If given, ``barcode_len`` overrides the per-run setting.
    """
    if barcode_len is not None and barcode_len > MAX_BARCODE_LENGTH:
        raise ValueError(
            f"a barcode has at most {MAX_BARCODE_LENGTH} bases, not {barcode_len}"
        )
    run_settings = runs.selectExpr(
        "run_id",
        "quality_offset",
        "trim_quality",
        "drop_unchaste",
        *(["barcode_len"] if barcode_len is None else []),
    )
    barcode = f"""array_join(transform(sequence(1, skip), at ->
        if(ascii(substr(qual, at, 1)) - 33 < {LOW_BARCODE_QUALITY},
           translate(substr(seq, at, 1), 'ACGTN', 'acgtn'), substr(seq, at, 1))), '')"""
    quality_deficit = (
        "so_far.deficit + trim_quality - (ascii(substr(full_qual, at, 1)) - 33)"
    )
    trimmed_length = f"""aggregate(sequence(full_len, {MIN_TRIMMED_LENGTH + 1}, -1),
        named_struct('deficit', 0L, 'worst', 0L, 'length', full_len),
        (so_far, at) -> if(so_far.deficit < 0, so_far, named_struct(
            'deficit', {quality_deficit},
            'worst', greatest(so_far.worst, {quality_deficit}),
            'length', if({quality_deficit} > so_far.worst, at - 1, so_far.length))),
        so_far -> so_far.length)"""
    needs_trimming = f"trim_quality >= greatest(ascii(right(full_qual, 1)) - 33, 1) AND full_len > {MIN_TRIMMED_LENGTH}"
    return (
        reads.join(run_settings, "run_id", "left")
        .withColumns(
            to_column_map(
                seq=normalize("seq"),
                qual=to_phred33("qual", "quality_offset"),
                skip=f"greatest({'barcode_len' if barcode_len is None else barcode_len}, 0)",
            )
        )
        .withColumns(
            to_column_map(
                dropped="""CASE WHEN drop_unchaste AND comment RLIKE '^[^:]*:Y' THEN 'unchaste'
                    WHEN length(qual) <= skip THEN 'too_short' END""",
                barcode=f"if(skip > 0 AND dropped IS NULL, {barcode}, NULL)",
                full_len="greatest(length(qual) - skip, 0)",
                full_seq="right(seq, full_len)",
                full_qual="right(qual, full_len)",
            )
        )
        .withColumn(
            "read_len", F.expr(f"if({needs_trimming}, {trimmed_length}, full_len)")
        )
        .withColumns(
            to_column_map(
                seq="left(full_seq, read_len)", qual="left(full_qual, read_len)"
            )
        )
        .drop("skip", *run_settings.columns[1:])
    )


def summarize_cleaning(cleaned_reads: DataFrame) -> DataFrame:
    """Return per-run counts of filtered reads and trimmed bases."""
    return (
        cleaned_reads.groupBy("run_id")
        .agg(
            *to_aliased_columns(
                n_reads="count(*)",
                n_unchaste="count_if(dropped = 'unchaste')",
                n_too_short="count_if(dropped = 'too_short')",
                n_kept="count_if(dropped IS NULL)",
                n_barcodes="count(DISTINCT translate(barcode, 'acgtn', 'ACGTN'))",
                total_bases="sum(if(dropped IS NULL, full_len, 0))",
                trimmed_bases="sum(if(dropped IS NULL, full_len - read_len, 0))",
            )
        )
        .withColumn(
            "trimmed_percent", F.expr("try_divide(100D * trimmed_bases, total_bases)")
        )
    )


def allowed_differences(options: BacktrackOptions) -> Column:
    """Return the maximum number of differences allowed for ``read_len``.

    Unless set explicitly, this is the smallest count that sequencing errors rarely exceed under a Poisson model.
    """
    if options.max_differences is not None:
        return F.lit(options.max_differences)
    mean = f"({options.error_rate}D * read_len)"
    log_term = f"so_far.log_term + ln({mean} / k)"
    return F.expr(
        f"""aggregate(sequence(1, least(int({mean} + 10 * sqrt({mean})) + 10, 999)),
            named_struct('k', 0, 'log_term', -{mean}, 'tail', 1 - exp(-{mean})),
            (so_far, k) -> if(so_far.k > 0 AND so_far.tail < {options.missed_fraction}D, so_far,
                named_struct('k', k, 'log_term', {log_term}, 'tail', so_far.tail - exp({log_term}))),
            so_far -> if(so_far.tail < {options.missed_fraction}D, so_far.k, 2))"""
    )


def min_score_sql(options: SwOptions) -> str:
    """Return SQL for the long-read aligner's minimum score, which grows with ``read_len`` to offset chance matches."""
    length_adjusted_score = round_sql(
        f"{options.length_coefficient * options.scoring.match}D * ln(read_len)"
    )
    return f"greatest({options.min_score}, {length_adjusted_score})"


def can_be_rescued(n_ambiguous: Column) -> Column:
    """Return whether a read has enough unambiguous bases for mate rescue."""
    return (4 * n_ambiguous < F.col("read_len")) & (
        F.col("read_len") - n_ambiguous >= MIN_RESCUE_BASES
    )


def screen_ambiguity(
    reads: DataFrame,
    backtrack: BacktrackOptions = BacktrackOptions(),
    sw: SwOptions = SwOptions(),
) -> DataFrame:
    """Add each read's ambiguous base count and an eligibility flag for each aligner."""
    reads_with_counts = reads.withColumns(
        to_column_map(read_len="length(seq)", n_ambiguous=count_ambiguous("seq"))
    )
    return reads_with_counts.withColumn(
        "max_diff", allowed_differences(backtrack)
    ).withColumns(
        to_column_map(
            ok_backtrack="n_ambiguous <= max_diff",
            ok_rescue=can_be_rescued(F.col("n_ambiguous")),
            ok_sw=f"read_len - n_ambiguous >= {min_score_sql(sw)}",
        )
    )
