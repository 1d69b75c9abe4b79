"""Queries on the SAM files written by upstream alignment tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from readflow.functions.arithmetic import period_start
from readflow.operators import alignments, alt, clusters, genes, insert_size
from readflow.options import BacktrackOptions, MemOptions
from readflow.plans import alignments as jobs
from readflow.queries.dataset import Dataset
from readflow.sources import sam


def _mapped_alignments(data: Dataset) -> DataFrame:
    return sam.parse_alignments(data["sam_lines"], "mapped")


def sam_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load SAM text into a table of typed alignments with their tags and CIGAR metrics."""
    data = Dataset(spark, data_dir)
    return jobs.ingest_sam(data["sam_lines"], data.output("sam_ingest")).drop(
        "seq", "qual", "tags"
    )


def sam_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each run's SAM header, listing the reference contigs and the run's read group."""
    data = Dataset(spark, data_dir)
    return jobs.write_headers(data["seq_runs"], data.index(), data.output("sam_header"))


def merge_sam_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each run's SAM shards into one file with a single header, and return the lines read back from it."""
    data = Dataset(spark, data_dir)
    return jobs.merge_shards(data["sam_lines"], data.output("merge_sam_shards"))


def coordinate_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort each run's alignments by reference position."""
    data = Dataset(spark, data_dir)
    sorted_records = jobs.sort_by_coordinate(
        data["sam_lines"], data.index(), data.output("coordinate_sort")
    )
    return sorted_records.select("line_id", "run_id", "sort_no", "contig", "pos")


def mark_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag duplicate reads that originate from the same molecule within a library."""
    data = Dataset(spark, data_dir)
    marked = jobs.mark_duplicates(
        data["sam_lines"], data["seq_runs"], data.output("mark_duplicates")
    )
    return marked.select("line_id", "flag", "is_duplicate")


def reads_from_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the original reads from their alignments, and collate them by name."""
    data = Dataset(spark, data_dir)
    reads = jobs.export_reads(data["sam_lines"], data.output("reads_from_alignments"))
    return reads.select(*sam.READ_KEY, "seq", "qual", "has_mate")


def expand_alternative_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the alternative hits in XA tags into separate secondary records."""
    data = Dataset(spark, data_dir)
    expanded = jobs.expand_alternatives(
        data["sam_lines"], data.output("expand_alternative_hits")
    )
    return expanded.select("line_id", "entry_no", *sam.FIELDS, "nm")


def alternative_hit_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each read's secondary alignments into the XA tag of their parent alignment."""
    data = Dataset(spark, data_dir)
    return alignments.build_xa_tags(
        _mapped_alignments(data), data["alt_placements"], MemOptions()
    )


def split_read_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link the segments of split reads with SA tags, and cap the mapping quality of supplementary alignments."""
    data = Dataset(spark, data_dir)
    return alignments.build_sa_tags(_mapped_alignments(data), data["alt_placements"])


def recompute_nm_md(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute edit distances and MD strings against the reference, and find stale NM tags."""
    data = Dataset(spark, data_dir)
    return alignments.recompute_edit_tags(_mapped_alignments(data), data.index())


def ambiguous_bases_covered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alignments that overlap ambiguous reference bases, with a count of those bases."""
    data = Dataset(spark, data_dir)
    return alignments.count_unknown_bases(_mapped_alignments(data), data.index().holes)


def mapping_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mapping statistics per run, contig and strand, with subtotals."""
    return alignments.summarize_mapping(
        sam.parse_alignments(Dataset(spark, data_dir)["sam_lines"])
    )


def insert_size_backtrack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's outer insert size distribution and upper bound from confidently mapped pairs."""
    data = Dataset(spark, data_dir)
    pairs = alignments.get_primary_pairs(sam.parse_alignments(data["sam_lines"]))
    return insert_size.estimate_backtrack_models(
        pairs, data.index().size.n_bases, BacktrackOptions()
    )


def insert_size_carry_forward(
    spark: SparkSession, data_dir: str, batch_hours: int = 6
) -> DataFrame:
    """Estimate insert size per batch, forward-filling the last valid estimate where estimation fails."""
    pairs = alignments.get_primary_pairs(
        sam.parse_alignments(Dataset(spark, data_dir)["sam_lines"]), ["written_at"]
    )
    return insert_size.estimate_batch_models(
        pairs.withColumn("batch_start", period_start("a.written_at", batch_hours))
    )


def exon_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each alignment to every annotated exon it overlaps."""
    data = Dataset(spark, data_dir)
    return genes.overlap_exons(_mapped_alignments(data), data["gene_exons"])


def gene_depth_by_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute coverage depth per sample and gene, excluding duplicates and low-confidence alignments."""
    data = Dataset(spark, data_dir)
    return genes.measure_depth(
        sam.parse_alignments(data["sam_lines"]), data["seq_runs"], data["gene_exons"]
    )


def lift_alt_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score reported and alternative hits, and lift over those on ALT contigs to the primary assembly."""
    data = Dataset(spark, data_dir)
    lifted = alt.lift_hits(_mapped_alignments(data), data["alt_placements"])
    return lifted.select(
        "line_id",
        "entry_no",
        "score",
        "lifted",
        "contig",
        "strand",
        "ref_start",
        "ref_end",
    )


def alt_group_mapq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hits that lift over to the same primary locus, and compute mapping quality across the groups."""
    data = Dataset(spark, data_dir)
    grouped_hits = alt.group_hits(
        alt.lift_hits(_mapped_alignments(data), data["alt_placements"])
    )
    return grouped_hits.where("entry_no = 0").selectExpr(
        "line_id", "n_groups", "group_size", "group_mapq AS mapq"
    )


def alt_postprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct the mapping qualities of reads that hit ALT contigs, and emit their ALT hits as separate records."""
    data = Dataset(spark, data_dir)
    corrected = jobs.correct_for_alt(
        data["sam_lines"], data["alt_placements"], data.output("alt_postprocess")
    )
    return corrected.select(
        "line_id", "entry_no", "flag", "contig", "pos", "cigar", "mapq", "old_mapq"
    )


def ambiguous_locus_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster reference regions that are linked by the alternative hits of multi-mapping reads."""
    return clusters.cluster_loci(_mapped_alignments(Dataset(spark, data_dir)))
