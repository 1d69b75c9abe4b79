"""Schemas and readers for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "seq_runs": """run_id bigint, sample_name string, library_name string, layout string, aligner string,
        quality_offset int, barcode_len int, trim_quality int, drop_unchaste boolean, read_group string,
        insert_mean double, insert_std double, n_splits int, sort_reads boolean, single_file boolean""",
    "fastq_records": """run_id bigint, file_no int, record_no bigint,
        id_line string, seq string, aux string, qual string, sent_at timestamp""",
    "upload_lines": "file_name string, line_no bigint, line_text string",
    "long_reads": "long_id bigint, read_name string, donor_id bigint, kind string, seq string, qual string",
    "reference_lines": "file_id bigint, line_no bigint, line_text string",
    "alt_placements": "placement_id bigint, alt_name string, flag int, contig string, pos bigint, cigar string",
    "gene_exons": "contig string, ref_start bigint, ref_end bigint, gene string, exon_no int",
    "searched_reads": """read_id bigint, run_id bigint, template_no bigint, mate int,
        read_name string, seq string, qual string, repeat_frac double""",
    "candidate_hits": """hit_id bigint, read_id bigint, contig string, strand string, ref_start bigint, ref_end bigint,
        q_start int, q_end int, score int, tandem_score int, n_anchors int, scan_no int, is_origin boolean""",
    "sam_lines": "line_id bigint, run_id bigint, shard_no bigint, line_text string, written_at timestamp",
    "allele_exons": "exon_name string, seq string",
    "exon_matches": """donor_id bigint, exon_name string, flag int,
        contig string, contig_len int, pos int, cigar string, nm int""",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files in ``folder`` using the schema of table ``name``."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)
