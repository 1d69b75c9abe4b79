"""Jobs that call alleles of polymorphic genes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from readflow.functions import flags
from readflow.functions.arithmetic import to_aliased_columns
from readflow.functions.bases import normalize
from readflow.operators import alleles, extension, genes, hits
from readflow.operators.reads import distinct_long_reads
from readflow.options import Scoring, SearchOptions, TypingOptions
from readflow.session import repartition_for_compute
from readflow.sources.index import ReferenceIndex
from readflow.sources.storage import Output, materialize

# Use lenient scoring so that a contig whose allele diverges from the reference still aligns across the whole gene.
_GENE_SEARCH_OPTIONS = SearchOptions(
    Scoring.symmetric(
        match=1, mismatch=1, ambiguous=1, gap_open=1, gap_extend=1, clip=5
    )
)


def load_assembled_contigs(long_reads: DataFrame) -> DataFrame:
    """Materialize the assembled contigs as (long_id, donor_id, normalized seq, read_len)."""
    seq_columns = to_aliased_columns(seq=normalize("seq"), read_len="length(seq)")
    return materialize(
        distinct_long_reads(long_reads, "assembly").select(
            "long_id", "donor_id", *seq_columns
        ),
        "contigs",
    )


def genotype(
    exon_matches: DataFrame, output: Output, options: TypingOptions = TypingOptions()
) -> DataFrame:
    """Write all genotype ``calls`` and the ``top_calls`` per donor and gene, and return all calls."""
    calls = output.write_table(
        "calls",
        alleles.call_genotypes(alleles.load_exon_matches(exon_matches), options),
    )
    output.write_table("top_calls", calls.where("call_rank = 1"))
    return calls


def type_from_contigs(
    long_reads: DataFrame,
    index: ReferenceIndex,
    gene_exons: DataFrame,
    allele_exons: DataFrame,
    output: Output,
    options: TypingOptions = TypingOptions(),
) -> DataFrame:
    """Select each donor's contigs per gene, align the gene's catalogue exons to them, and call allele pairs.

    A contig is selected for a gene if its best alignment overlaps one of the gene's exons, which excludes contigs from
    related genes. Each reference haplotype is evaluated independently, so ties between haplotypes never reject a
    contig. Writes ``selected_contigs`` and ``exon_matches`` in addition to the calls.
    """
    contigs = load_assembled_contigs(long_reads.where("donor_id IS NOT NULL"))
    reads = contigs.select(
        "read_len",
        "seq",
        *to_aliased_columns(
            read_id="long_id", run_id="0L", template_no="long_id", mate="0"
        ),
    )
    contig_hits = hits.drop_redundant(
        repartition_for_compute(
            extension.find_hits(reads, index, _GENE_SEARCH_OPTIONS), "read_id"
        ),
        _GENE_SEARCH_OPTIONS,
    )
    primary_hits = (
        hits.mark_primary(contig_hits, _GENE_SEARCH_OPTIONS, ("read_id", "contig"))
        .where(f"parent_id IS NULL AND score >= {_GENE_SEARCH_OPTIONS.min_score}")
        .selectExpr(
            *[
                "read_id AS long_id",
                "hit_id AS line_id",
                "contig",
                "ref_start",
                "ref_end",
                "score",
            ],
            "sub_score = score AS is_tied",
        )
    )
    target_exons = gene_exons.join(
        alleles.with_exon_parts(allele_exons), "gene", "left_semi"
    )
    selected = genes.select_sequences(
        materialize(primary_hits, "hits"),
        target_exons,
        ["long_id"],
        options.min_exon_overlap,
    )
    selected = output.write_table("selected_contigs", selected.drop("line_id"))

    aligned_exons = alleles.align_exons(
        allele_exons, contigs.join(selected, "long_id", "left_semi"), SearchOptions()
    )
    matches = (
        alleles.with_exon_parts(aligned_exons)
        .join(selected, ["long_id", "gene"], "left_semi")
        .join(contigs.drop("seq"), "long_id")
        .selectExpr(
            *["donor_id", "exon_name", f"if(strand = '-', {flags.REVERSE}, 0) AS flag"],
            *[
                "string(long_id) AS contig",
                "read_len AS contig_len",
                "int(pos) AS pos",
                "cigar",
                "nm",
            ],
        )
    )
    return genotype(output.write_table("exon_matches", matches), output, options)
