"""Reference and read k-mer tables, and sketches of read k-mers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readflow.functions.arithmetic import to_column_map, to_aliased_columns
from readflow.functions.bases import decode_kmer, reverse_complement
from readflow.kernels import words
from readflow.kernels.batches import WORDS_PER_BATCH, apply_kernel
from readflow.kernels.spans import N
from readflow.operators.reference import build_overlapping_tiles
from readflow.sources.storage import materialize

# Flag added to a flanking base (``before`` or ``after``) when the k-mer on that side exceeds the occurrence cap.
LEADS_INTO_REPEAT = 8
# Sentinel flanking base at a contig boundary or next to an N. It never equals a read's base code.
NO_BASE = -1
CONTEXT_KEY = ["kmer", "ref_before", "ref_after", "block"]


def reference_kmers(tiles: DataFrame, k: int, max_ambiguous: int = 0) -> DataFrame:
    """Return one row per k-mer occurrence, with its contig, ``start`` and flanking bases."""
    kmers_df = apply_kernel(
        build_overlapping_tiles(tiles, k),
        words.kmers,
        "offset int, kmer bigint, flipped boolean, before tinyint, after tinyint",
        consumes=["seq", "own_start", "own_end"],
        at_once=WORDS_PER_BATCH,
        k=k,
        max_ambiguous=max_ambiguous,
        as_reference=True,
    )
    return kmers_df.withColumn("start", F.expr("origin + offset")).drop(
        "origin", "offset"
    )


def pack_occurrence_sql(position_col: str) -> str:
    """Return SQL that packs a position, ``flipped``, ``before`` and ``after`` into a bigint to reduce shuffle size."""
    flanks_sql = f"shiftleft(before - ({NO_BASE}), 4) | (after - ({NO_BASE}))"
    return f"shiftleft(bigint({position_col}), 9) | shiftleft(int(flipped), 8) | {flanks_sql}"


def unpack_occurrence(
    df: DataFrame, packed_col: str, position_col: str, prefix: str = ""
) -> DataFrame:
    """Unpack a column encoded by ``pack_occurrence_sql``.

    ``prefix`` is prepended to ``flipped``, ``before`` and ``after``. A null value yields ``NO_BASE`` for both flanks.
    """
    fields = {
        position_col: f"shiftright({packed_col}, 9)",
        f"{prefix}flipped": f"getbit({packed_col}, 8) = 1",
        f"{prefix}before": f"tinyint((shiftright(coalesce({packed_col}, 0), 4) & 15) + ({NO_BASE}))",
        f"{prefix}after": f"tinyint((coalesce({packed_col}, 0) & 15) + ({NO_BASE}))",
    }
    return df.withColumns(to_column_map(**fields)).drop(packed_col)


def count_kmers(occurrences: DataFrame) -> DataFrame:
    """Count the occurrences and distinct contigs of each k-mer."""
    contig_counts = occurrences.groupBy("kmer", "contig").agg(
        F.count("*").alias("n_occ")
    )
    return contig_counts.groupBy("kmer").agg(
        *to_aliased_columns(n_occ="sum(n_occ)", n_contigs="count(*)")
    )


def mark_repeat_borders(
    occurrences: DataFrame, frequent_kmers: DataFrame, k: int
) -> DataFrame:
    """Flag whether each occurrence's k-mer and its adjacent k-mers are in ``frequent_kmers``.

    The seed join uses the neighbours to keep only the first and last k-mer of each match. A k-mer and its flanking
    base determine the neighbour, so a single join against the frequent k-mers and their possible neighbours suffices.
    """
    revcomp_kmer = F.conv(
        F.translate(reverse_complement(decode_kmer("kmer", k)), "ACGT", "0123"), 4, 10
    ).cast("bigint")
    bit_offsets = {"before": 1, "after": 5}
    leading_base_shift = 2 * (k - 1)
    successor_template = "struct(shiftleft(word, 2) & {mask}L | {base} AS kmer, {before} + shiftright(word, {shift}) AS bit)"
    predecessor_template = "struct(shiftright(word, 2) | shiftleft({base}L, {shift}) AS kmer, {after} + (word & 3) AS bit)"
    neighbour_exprs = (
        template.format(
            base=base, mask=4**k - 1, shift=leading_base_shift, **bit_offsets
        )
        for template in (successor_template, predecessor_template)
        for base in range(N)
    )
    bitmasks = (
        frequent_kmers.select(F.explode(F.array("kmer", revcomp_kmer)).alias("word"))
        .selectExpr(
            f"inline(array(struct(word AS kmer, 0L AS bit), {', '.join(neighbour_exprs)}))"
        )
        .groupBy("kmer")
        .agg(F.expr("bit_or(shiftleft(1, int(bit))) AS marks"))
    )
    flank_exprs = {
        flank: f"""tinyint(if({flank} = {N}, {NO_BASE},
            {flank} + if(getbit(marks, {offset} + {flank}) = 1, {LEADS_INTO_REPEAT}, 0)))"""
        for flank, offset in bit_offsets.items()
    }
    flagged = occurrences.join(bitmasks, "kmer", "left").withColumns(
        to_column_map(**flank_exprs, is_frequent="getbit(marks, 0) <=> 1")
    )
    return flagged.select(
        "kmer", "is_frequent", "contig", "start", "flipped", "before", "after"
    )


def list_repeat_occurrences(
    positions: DataFrame, frequent_kmers: DataFrame, max_occurrences: int
) -> DataFrame:
    """Return all occurrences of ``frequent_kmers``, keyed by k-mer, flanking bases and ``block``.

    ``block`` salts the join key to limit skew, so that each key has roughly ``max_occurrences`` rows at most.
    """
    occurrences = positions.where("is_frequent").join(frequent_kmers, "kmer")
    return occurrences.selectExpr(
        *["kmer", "before AS ref_before", "after AS ref_after"],
        f"pmod(xxhash64(contig, start), ceil(n_occ / {max_occurrences})) AS block",
        *["contig", "start", "flipped AS ref_flipped"],
    )


def read_kmers(
    reads: DataFrame, k: int, returns: str = "offset int, kmer bigint, flipped boolean"
) -> DataFrame:
    """Explode the normalized ``seq`` into one row per N-free window, keeping the other read columns."""
    return apply_kernel(
        reads, words.kmers, returns, consumes=["seq"], at_once=WORDS_PER_BATCH, k=k
    )


def estimate_distinct_kmers(reads: DataFrame, k: int) -> DataFrame:
    """Return each run's exact window count and a HyperLogLog estimate (0.8% standard error) of distinct k-mers."""
    kmers_df = read_kmers(reads.select("run_id", "seq"), k, "kmer bigint")
    return kmers_df.groupBy("run_id").agg(
        *to_aliased_columns(
            n_windows="count(*)",
            approx_distinct="hll_sketch_estimate(hll_sketch_agg(kmer, 14))",
        )
    )


def find_abundant_kmers(
    reads: DataFrame, k: int, inverse_support: int = 50_000, min_count: int = 20
) -> DataFrame:
    """Find k-mers with frequency at least ``1 / inverse_support`` and count at least ``min_count``, in one pass.

    Each task emits a bounded-size heavy-hitters sketch instead of its k-mers. The merged sketches undercount by less
    than half the threshold, so filtering at half the threshold produces no false negatives.
    """
    sketches = reads.select("seq").mapInArrow(
        lambda batches: words.heavy_hitters(batches, k, counters=2 * inverse_support),
        "kmer bigint, n_windows bigint",
    )
    counts = sketches.groupBy("kmer").agg(F.sum("n_windows").alias("approx_count"))
    counts = materialize(
        counts.where(f"kmer IS NULL OR 2 * approx_count >= {min_count}"), "kmer-summary"
    )
    total_windows = counts.where("kmer IS NULL").agg(F.sum("approx_count")).scalar()
    return (
        counts.where("kmer IS NOT NULL")
        .select(
            decode_kmer("kmer", k).alias("kmer"),
            "approx_count",
            total_windows.alias("total_windows"),
        )
        .where(f"approx_count >= total_windows / {2 * inverse_support}")
    )
