"""Queries that prepare genotyping inputs and genotype polymorphic genes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from readflow.operators import alleles
from readflow.operators.alleles import GENE_KEY
from readflow.options import SearchOptions, TypingOptions
from readflow.plans import alignments, genotyping
from readflow.queries.dataset import Dataset
from readflow.sources.sam import READ_KEY


def gene_read_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the reads that overlap each polymorphic gene as per-gene FASTQ."""
    data = Dataset(spark, data_dir)
    reads = alignments.export_gene_reads(
        data["sam_lines"], data["alt_placements"], data.output("gene_read_export")
    )
    return reads.select("gene", *READ_KEY, "fastq_name", "seq", "qual")


def select_exon_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each gene, select the sequences whose best alignment unambiguously covers one of its exons."""
    data = Dataset(spark, data_dir)
    output = data.output("select_exon_sequences")
    exon_sequences = alignments.select_exon_sequences(
        data["sam_lines"], data["gene_exons"], output
    )
    return exon_sequences.select(
        "gene", *READ_KEY, "line_id", "score", "overlap", "seq"
    )


def align_exons_to_contigs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each exon in the allele catalogue to every assembled contig with a similar sequence."""
    data = Dataset(spark, data_dir)
    contigs = genotyping.load_assembled_contigs(data["long_reads"])
    aligned = alleles.align_exons(data["allele_exons"], contigs, SearchOptions())
    return aligned.join(contigs.select("long_id", "donor_id"), "long_id").select(
        "long_id", "exon_name", "strand", "donor_id", "score", "pos", "cigar", "nm"
    )


def perfect_alleles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag alleles whose primary exons exactly match a donor's contigs, and add each gene's inconsistent fraction."""
    matches = alleles.load_exon_matches(Dataset(spark, data_dir)["exon_matches"])
    allele_coverage = alleles.summarize_allele_coverage(matches)
    inconsistent_fractions = alleles.compute_inconsistent_fractions(
        alleles.classify_contigs(matches, allele_coverage)
    )
    return allele_coverage.join(inconsistent_fractions, GENE_KEY, "left").select(
        "donor_id",
        "allele",
        "gene",
        "n_primary",
        "n_perfect",
        "is_perfect",
        "inconsistent_share",
    )


def allele_pair_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-exon cost of each allele pair against a donor's contigs."""
    pairs = alleles.score_pairs(
        alleles.load_exon_matches(Dataset(spark, data_dir)["exon_matches"]),
        TypingOptions(),
    )
    return pairs.select(
        *GENE_KEY, "exon_no", "allele1", "allele2", "is_primary", "n_contigs", "cost"
    )


def genotype_alleles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call each donor's best allele pairs per gene from exon-to-contig alignments."""
    data = Dataset(spark, data_dir)
    return genotyping.genotype(data["exon_matches"], data.output("genotype_alleles"))


def type_alleles_from_contigs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full genotyping job: select each donor's contigs per gene, align the exons and call allele pairs."""
    data = Dataset(spark, data_dir)
    inputs = data["long_reads"], data.index(), data["gene_exons"], data["allele_exons"]
    return genotyping.type_from_contigs(
        *inputs, data.output("type_alleles_from_contigs")
    )
