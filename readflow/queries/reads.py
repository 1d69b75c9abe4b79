"""Queries that validate, clean, pair and batch reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from readflow.functions import tags
from readflow.functions.arithmetic import to_column_map
from readflow.functions.bases import normalize
from readflow.operators import kmers, mates, merging
from readflow.operators.reads import clean_reads, screen_ambiguity, summarize_cleaning
from readflow.options import MergeOptions, SearchOptions
from readflow.plans import reads as jobs
from readflow.queries.dataset import Dataset
from readflow.sources import sam, text
from readflow.sources.fastq import RECORD_KEY, valid_reads


def input_size_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each uploaded file's line count, byte count and share of total bytes, for job sizing."""
    return text.summarize_files(Dataset(spark, data_dir)["upload_lines"])


def fastq_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return malformed FASTQ records with their first validation error, so that none is dropped silently."""
    dataset = Dataset(spark, data_dir)
    rejected = jobs.split_invalid_records(
        dataset["fastq_records"], dataset.output("fastq_rejects")
    )
    return rejected.selectExpr(
        *RECORD_KEY, "reason", "length(seq) AS seq_len", "length(qual) AS qual_len"
    )


def prepare_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reads that pass their run's filters, with barcodes extracted and low-quality ends trimmed."""
    dataset = Dataset(spark, data_dir)
    return jobs.prepare(
        dataset["fastq_records"], dataset["seq_runs"], dataset.output("prepare_reads")
    )


def trim_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of filtered reads and trimmed bases for each run."""
    dataset = Dataset(spark, data_dir)
    return summarize_cleaning(
        clean_reads(valid_reads(dataset["fastq_records"]), dataset["seq_runs"])
    )


def ambiguity_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each read's ambiguous bases and flag which aligners can still use it."""
    screened = screen_ambiguity(valid_reads(Dataset(spark, data_dir)["fastq_records"]))
    return screened.select(
        *RECORD_KEY,
        "read_len",
        "n_ambiguous",
        "max_diff",
        "ok_backtrack",
        "ok_rescue",
        "ok_sw",
    )


def read_group_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each read's SAM tags from its run's read group and any tag-formatted FASTQ comment."""
    dataset = Dataset(spark, data_dir)
    read_groups = sam.with_read_groups(dataset["seq_runs"]).select(
        "run_id", "read_group_id"
    )
    tags_sql = "nullif(concat_ws('\\t', 'RG:Z:' || read_group_id, carried), '')"
    reads = valid_reads(dataset["fastq_records"]).join(read_groups, "run_id", "left")
    tagged = reads.withColumns(
        to_column_map(carried=tags.comment_as_tag("comment"), tags=tags_sql)
    )
    return tagged.select(*RECORD_KEY, "read_name", "read_group_id", "carried", "tags")


def pair_mates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each paired run's two files on record number, and number the pairs."""
    dataset = Dataset(spark, data_dir)
    pairs = jobs.pair_files(
        dataset["fastq_records"], dataset["seq_runs"], dataset.output("pair_mates")
    )
    return pairs.select(
        "run_id", "record_no", "pair_no", "read_name", "seq1", "qual1", "seq2", "qual2"
    )


def pair_mates_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair reads by name to repair mate files that are out of sync."""
    dataset = Dataset(spark, data_dir)
    return mates.pair_by_name(
        valid_reads(
            mates.filter_by_layout(
                dataset["fastq_records"], dataset["seq_runs"], "paired"
            )
        )
    )


def pair_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each paired run's two files have the same record count and are in sync."""
    dataset = Dataset(spark, data_dir)
    return jobs.check_pairing(
        dataset["fastq_records"],
        dataset["seq_runs"],
        dataset.output("pair_integrity_report"),
    )


def interleave_mates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each paired run's two files into one interleaved FASTQ."""
    dataset = Dataset(spark, data_dir)
    return jobs.interleave_files(
        dataset["fastq_records"],
        dataset["seq_runs"],
        dataset.output("interleave_mates"),
    )


def classify_interleaved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the reads in interleaved files as pairs of adjacent mates or singletons."""
    dataset = Dataset(spark, data_dir)
    reads = valid_reads(
        mates.filter_by_layout(
            dataset["fastq_records"], dataset["seq_runs"], "interleaved"
        )
    )
    return mates.pair_adjacent_reads(reads.select(*RECORD_KEY, "read_name"))


def assign_batches(
    spark: SparkSession, data_dir: str, batch_bases: int = 10_000
) -> DataFrame:
    """Split each run into consecutive batches with roughly equal base counts, keeping mates together."""
    dataset = Dataset(spark, data_dir)
    return mates.split_into_batches(
        valid_reads(dataset["fastq_records"]), dataset["seq_runs"], batch_bases
    )


def classify_pair_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each pair by whether its mates overlap cleanly enough to merge, with the reason if they do not."""
    dataset = Dataset(spark, data_dir)
    pairs = mates.get_valid_pairs(
        mates.join_mate_files(dataset["fastq_records"], dataset["seq_runs"])
    )
    classified = merging.classify_pairs(
        pairs.select("run_id", "record_no", "seq1", "seq2"), MergeOptions()
    )
    return classified.select("run_id", "record_no", "code", "overlap")


def merge_overlapping_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping mates into one read with consensus bases and qualities; pass other pairs through."""
    dataset = Dataset(spark, data_dir)
    return jobs.merge_overlapping(
        dataset["fastq_records"],
        dataset["seq_runs"],
        dataset.output("merge_overlapping_pairs"),
    )


def merge_outcome_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pairs by merge outcome for each paired run, including zero counts."""
    dataset = Dataset(spark, data_dir)
    runs = dataset["seq_runs"]
    merged = merging.merge_pairs(
        mates.get_valid_pairs(mates.join_mate_files(dataset["fastq_records"], runs)),
        runs,
        MergeOptions(),
    )
    return merging.count_outcomes(
        merged, runs.where("layout = 'paired'").select("run_id")
    )


def approx_distinct_kmers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's distinct seed-length k-mer count, to assess its complexity and size the seed search."""
    reads = valid_reads(Dataset(spark, data_dir)["fastq_records"]).withColumn(
        "seq", normalize("seq")
    )
    return kmers.estimate_distinct_kmers(reads, SearchOptions().seed_length)


def approx_abundant_kmers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overrepresented k-mers in the reads, such as adapters and repeats, with approximate counts."""
    reads = valid_reads(Dataset(spark, data_dir)["fastq_records"]).withColumn(
        "seq", normalize("seq")
    )
    return kmers.find_abundant_kmers(reads, SearchOptions().seed_length)
