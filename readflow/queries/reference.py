"""Queries that build and describe the reference index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readflow.functions.arithmetic import to_aliased_columns
from readflow.functions.bases import count_letters, decode_kmer
from readflow.operators import kmers, match_lengths
from readflow.options import SearchOptions
from readflow.queries.dataset import Dataset


def reference_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the index used by all alignment jobs, and return per-contig statistics from the saved tables."""
    options = SearchOptions()
    index = Dataset(spark, data_dir).build_index()
    positions = index.kmers(options.seed_length, options.max_occurrences).positions
    hole_stats = index.holes.groupBy("contig").agg(
        *to_aliased_columns(n_ambiguous="sum(n_bases)", n_holes="count(*)")
    )
    return (
        index.contigs.join(hole_stats, "contig", "left")
        .join(
            positions.groupBy("contig").agg(F.count("*").alias("n_kmers")),
            "contig",
            "left",
        )
        .join(
            index.tiles.groupBy("contig").agg(
                F.sum(count_letters("seq", "GC")).alias("n_gc")
            ),
            "contig",
            "left",
        )
        .fillna(0, ["n_ambiguous", "n_holes", "n_kmers", "n_gc"])
        .select(
            *["contig_no", "contig", "comment", "n_bases", "global_offset"],
            *["n_ambiguous", "n_holes", "is_alt", "n_kmers", "n_gc"],
        )
    )


def reference_holes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reference's runs of ambiguous bases, with contig and global coordinates."""
    index = Dataset(spark, data_dir).index()
    holes = index.holes.join(index.contigs.select("contig", "global_offset"), "contig")
    return holes.selectExpr(
        "contig",
        "ref_start",
        "n_bases",
        "letter",
        "global_offset + ref_start AS global_start",
    )


def repeated_kmers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the counts of all seed-length reference k-mers, and return those that occur more than once."""
    dataset = Dataset(spark, data_dir)
    options = SearchOptions()
    counts = kmers.count_kmers(
        kmers.reference_kmers(dataset.index().tiles, options.seed_length)
    )
    repeated = (
        dataset.output("repeated_kmers")
        .write_table("kmer_counts", counts)
        .where("n_occ > 1")
    )
    return repeated.withColumns(
        {
            "kmer": decode_kmer("kmer", options.seed_length),
            "over_cap": F.col("n_occ") > options.max_occurrences,
        }
    )


def reference_repeat_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of reference bases by the length of the longest repeat that covers them."""
    return match_lengths.repeat_histogram(Dataset(spark, data_dir).index())
