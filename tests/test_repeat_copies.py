"""Test that every copy of a repeat is found, whether or not its k-mers exceed the occurrence cap.

The genome and all reads are synthetic.
"""

from collections import Counter
from itertools import groupby

import pytest

from readflow.operators.repeats import find_repeat_seeds
from readflow.options import MemOptions, SearchOptions, SwOptions
from readflow.sources.index import ReferenceIndex
from readflow.sources.tables import SCHEMAS
from tests.bruteforce.basics import revcomp
from tests.support import assert_same_rows
from tests.test_planted import align_templates, bases, mutate_bases, create_reads_df

AT_CAP, OVER_CAP, VARIED = (
    bases(name, 100) for name in ("at cap", "over cap", "varied")
)
FAMILIES = {
    "at_cap": [AT_CAP] * 500,
    "over_cap": [OVER_CAP] * 501,
    "varied": [VARIED] * 1100 + [mutate_bases(VARIED, pos) for pos in range(40, 60)],
}
SPACER = 250


def build_index(spark, contigs, index_dir):
    lines = [
        (1, i, text)
        for i, text in enumerate(
            line for name, seq in contigs.items() for line in (f">{name}", seq)
        )
    ]
    lines = spark.createDataFrame(lines, SCHEMAS["reference_lines"])
    return ReferenceIndex.build(
        lines, None, str(index_dir), seed_lengths=(), backtrack=None
    )


def make_interspersed_repeats(family):
    """Concatenate a repeat family's copies on alternating strands, each preceded by a unique spacer."""
    copies = enumerate(FAMILIES[family])
    return "".join(
        bases(f"{family} {i}", SPACER) + (revcomp(copy) if i % 2 else copy)
        for i, copy in copies
    )


def get_copy_start(copy_no):
    return (SPACER + 100) * copy_no + SPACER


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    return build_index(
        spark,
        {name: make_interspersed_repeats(name) for name in FAMILIES},
        tmp_path_factory.mktemp("families"),
    )


def test_reports_every_copy_at_and_above_occurrence_cap(index):
    results = align_templates(
        index, [AT_CAP, OVER_CAP, VARIED], MemOptions(report_secondary=True)
    )
    assert [len(records) for records in results] == [500, 501, 1120]
    for records, (name, copies) in zip(results, FAMILIES.items()):
        scores = (100 if copy == copies[0] else 95 for copy in copies)
        expected = [
            (name, get_copy_start(i) + 1, 16 * (i % 2), "100M", score)
            for i, score in enumerate(scores)
        ]
        assert_same_rows(
            [
                (
                    record.contig,
                    record.pos,
                    record.flag & 16,
                    record.cigar,
                    record.score,
                )
                for record in records
            ],
            expected,
        )


def test_local_aligner_counts_all_tied_copies(index):
    assert [
        record.tags["XI"]
        for (record,) in align_templates(index, [AT_CAP, OVER_CAP], SwOptions())
    ] == ["500", "501"]


@pytest.mark.parametrize("k", [5, 6])
def test_repeat_seeds_match_all_runs_of_shared_frequent_kmers(spark, tmp_path, k):
    contig = (
        bases("lead", 300)
        + "AT" * 15
        + "N"
        + "ACGGT" * 12
        + "A" * 20
        + revcomp("ACGGT" * 6)
    )
    max_occurrences = 2
    seqs = [
        contig[280:],
        revcomp(mutate_bases(contig[310:420], 12, 50)),
        "AT" * 8 + "N" + "T" * 30,
        "ACG",
    ]
    kmer_counts = Counter(
        seq[pos : pos + k]
        for seq in (contig, revcomp(contig))
        for pos in range(len(seq) - k + 1)
    )
    frequent_kmers = {
        kmer
        for kmer, count in kmer_counts.items()
        if count > max_occurrences and "N" not in kmer
    }

    def find_expected_runs(seq):
        kmers = [seq[pos : pos + k] for pos in range(len(seq) - k + 1)]
        for diagonal in range(-len(seq), len(contig)):
            positioned_kmers = enumerate(kmers, diagonal)
            shared_mask = [
                pos >= 0 and kmer in frequent_kmers and contig.startswith(kmer, pos)
                for pos, kmer in positioned_kmers
            ]
            for is_shared, (offset, *rest) in groupby(
                range(len(kmers)), shared_mask.__getitem__
            ):
                if is_shared:
                    yield diagonal, offset, len(rest) + k

    reads_df = create_reads_df(spark, seqs)
    options = SearchOptions(seed_length=k, max_occurrences=max_occurrences)
    seeds_df = find_repeat_seeds(
        reads_df, build_index(spark, {"c": contig}, tmp_path), options
    ).join(reads_df, "read_id")
    oriented_reads = [
        (i, *strand_seq)
        for i, seq in enumerate(seqs)
        for strand_seq in (("+", seq), ("-", revcomp(seq)))
    ]
    expected = [
        (i, strand, *run)
        for i, strand, seq in oriented_reads
        for run in find_expected_runs(seq)
    ]
    assert len(expected) > 100
    assert_same_rows(
        seeds_df.select(
            "template_no", "strand", "diagonal", "offset", "n_bases"
        ).collect(),
        expected,
    )
