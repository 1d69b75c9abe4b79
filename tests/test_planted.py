"""Test the aligners on reads with known ground truth: repeats, long sequences, mapping qualities and tags.

The genome and all reads are synthetic.
"""

import random
import tracemalloc
from dataclasses import replace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from readflow import aligners
from readflow.kernels import dynamic
from readflow.kernels.paths import compute_alignment_columns
from readflow.kernels.spans import Spans
from readflow.operators import extension, seeds
from readflow.operators.reads import with_read_ids
from readflow.options import BacktrackOptions, MemOptions, Scoring, SwOptions
from readflow.sources.index import ReferenceIndex
from readflow.sources.tables import SCHEMAS
from tests.bruteforce.basics import Row, group_by, revcomp
from tests.bruteforce.hits import quality
from tests.support import Result, configured
from tests.test_scale import NO_BROADCAST_CONF, get_executed_plan


def bases(seed, length):
    return "".join(random.Random(seed).choices("ACGT", k=length))


def mutate_bases(seq, *positions):
    return "".join(
        revcomp(base) if pos in positions else base for pos, base in enumerate(seq)
    )


UNIQUE = bases("unique", 300_000)
FAMILY = bases("family", 100)
UNIT = bases("unit", 20)
TANDEM = bases("tandem", 130)
CONTIGS = {
    "unique": UNIQUE,
    "copies": "".join(bases(copy_no, 30) + FAMILY for copy_no in range(501)),
    "satellite": bases("arm", 2000) + UNIT * 750,
    "twins": "N".join(
        mutate_bases(UNIQUE[100 * n : 100 * n + 100], *range(30, 30 + 10 * n, 10))
        for n in (1, 2, 3)
    ),
    "tandem": bases("left", 300) + TANDEM * 2 + bases("right", 300),
    "gapped": bases("before", 150) + "NNN" + bases("after", 150),
    "alt": mutate_bases(UNIQUE[1000:1100], 50),
}


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    lines = [
        (1, i, text)
        for i, text in enumerate(
            line for name, seq in CONTIGS.items() for line in (f">{name}", seq)
        )
    ]
    alt_df = spark.createDataFrame([("alt",)], "alt_name string")
    index_dir = str(tmp_path_factory.mktemp("it's an index"))
    return ReferenceIndex.build(
        spark.createDataFrame(lines, SCHEMAS["reference_lines"]), alt_df, index_dir
    )


def create_reads_df(spark, templates):
    """Create a reads DataFrame from templates, each a single sequence or a pair of mate sequences."""
    rows = [
        (
            1,
            template_no,
            template_no,
            mate,
            f"r{template_no}",
            None,
            None,
            seq,
            "I" * len(seq),
        )
        for template_no, template in enumerate(templates)
        for mate, seq in (
            [(0, template)] if isinstance(template, str) else enumerate(template, 1)
        )
    ]
    id_fields = "run_id bigint, record_no bigint, template_no bigint, mate int, read_name string"
    text_fields = "comment string, read_group string, seq string, qual string"
    return with_read_ids(spark.createDataFrame(rows, f"{id_fields}, {text_fields}"))


def align_templates(
    index, templates, options=MemOptions(), reads_df=None, **run_fields
):
    """Align the templates and return each one's SAM records in order, with tags parsed into a dict."""
    runs_df = index.spark.createDataFrame(
        [dict(run_id=1, layout="interleaved", **run_fields)], SCHEMAS["seq_runs"]
    )
    paired = not all(isinstance(template, str) for template in templates)
    records_df = aligners.align(
        reads_df or create_reads_df(index.spark, templates),
        index,
        runs_df,
        options,
        paired,
    ).records
    records = sorted(
        Result.of(records_df).rows,
        key=lambda record: (record.template_no, record.mate, record.line_no),
    )
    for record in records:
        record.tags = {field[:2]: field[5:] for field in record.tags.split("\t")[1:]}
    return list(group_by(records, lambda record: record.template_no).values())


def test_maps_reads_from_repeats_of_any_frequency(index):
    mostly_random = bases("junk", 60) + "N" * 9 + FAMILY[20:51]
    reads = [
        FAMILY,
        revcomp(FAMILY),
        mutate_bases(FAMILY, 50),
        mutate_bases((UNIT * 8)[7:157], 135),
        mostly_random,
    ]
    actual = [
        (record.contig, record.score) for (record,) in align_templates(index, reads)
    ]
    assert actual == [
        ("copies", 100),
        ("copies", 100),
        ("copies", 95),
        ("satellite", 145),
        ("copies", 31),
    ]
    for options in (MemOptions(), SwOptions()):
        assert [
            (record.cigar, record.mapq)
            for (record,) in align_templates(index, reads[:3], options)
        ] == [("100M", 0)] * 3


def test_extension_spans_satellite_of_any_length(index):
    satellite = CONTIGS["satellite"]
    reads = [
        satellite,
        revcomp(satellite),
        mutate_bases(satellite, *range(3000, 17_000, 1000)),
        satellite[4000:9000],
    ]
    actual = [
        (records[0].cigar, records[0].score)
        for records in align_templates(index, reads, MemOptions.preset("assembly"))
    ]
    assert actual == [
        ("17000M", 17_000),
        ("17000M", 17_000),
        ("17000M", 17_000 - 14 * 10),
        ("5000M", 5000),
    ]


def test_long_contig_is_not_duplicated_per_candidate(index, monkeypatch):
    def apply_kernel_spy(df, *args, apply_kernel=extension.apply_kernel, **kwargs):
        input_sizes.append(
            df.agg(F.sum(F.length("seq") + F.length("window"))).first()[0]
        )
        return apply_kernel(df, *args, **kwargs)

    input_sizes = []
    starts = range(10_000, 290_000, 2800)
    monkeypatch.setattr(extension, "apply_kernel", apply_kernel_spy)
    contig = "".join(
        bases(start, 18_000) + UNIQUE[start : start + 2000] for start in starts
    )
    (records,) = align_templates(index, [contig], MemOptions.preset("assembly"))
    assert len(contig) == 2_000_000 and sum(input_sizes) < len(contig)
    assert sorted(
        round(record.pos, -2) for record in records if record.score >= 2000
    ) == list(starts)


def test_merges_colinear_hits_across_long_gap(index):
    read_with_duplication = UNIQUE[20_000:24_000] + UNIQUE[23_700:28_000]
    ((record,),) = align_templates(index, [read_with_duplication])
    assert (record.pos, record.score, record.nm, record.cigar.count("300I")) == (
        20_001,
        8000 - 306,
        300,
        1,
    )


def test_extension_retries_with_wider_band_at_band_limit(index):
    # Only the first segment contains a seed, and the total deletion length exceeds the band width.
    segments = (
        mutate_bases(UNIQUE[start : start + 200], *range(8, 200, 17))
        for start in range(30_340, 31_300, 240)
    )
    ((record,),) = align_templates(index, [UNIQUE[30_000:30_300] + "".join(segments)])
    assert record.cigar.count("40D") == 4 and "S" not in record.cigar


def test_rescoring_drops_only_spurious_seeds(index):
    read = (
        UNIQUE[40_000:41_000]
        + bases("other", 2000)
        + "N" * 30
        + UNIQUE[90_000:90_033]
        + "N" * 30
    )
    for rescore_seeds, n_records in ((False, 2), (True, 1)):
        (records,) = align_templates(
            index, [read], replace(MemOptions(), rescore_seeds=rescore_seeds)
        )
        assert len(records) == n_records and records[0].score >= 1000


def test_mapq_and_tags_reflect_suboptimal_hit(index):
    reads = [UNIQUE[start : start + 100] for start in (0, 100, 200, 300)]
    *results, (primary_record, alt_record) = align_templates(
        index, [*reads, CONTIGS["alt"]]
    )
    hit = Row(score=100, q_start=0, q_end=100, ref_start=0, ref_end=100, tandem_score=0)
    for (record,), sub_score in zip(results, (0, 95, 90, 85)):
        hit.n_close = int(sub_score == 95)
        assert (record.contig, record.tags["XS"], record.mapq) == (
            "unique",
            str(sub_score),
            quality(hit, sub_score, 0),
        )
        assert record.tags.get("XA", "").count("twins,+") == (sub_score > 0)
    assert len({record.mapq for (record,) in results}) == 4
    assert (
        primary_record.contig,
        primary_record.tags["pa"],
        alt_record.contig,
        alt_record.flag,
    ) == ("unique", "0.950", "alt", 2048)


def test_caps_mapq_of_mate_rescued_in_tandem_repeat(index):
    def make_pair(contig, start):
        return contig[start : start + 70], revcomp(
            mutate_bases(contig[start + 230 : start + 300], *range(8, 70, 17))
        )

    pairs = [make_pair(UNIQUE, 50_000), make_pair(CONTIGS["tandem"], 100)]
    (_, unique_mate), (anchor, tandem_mate) = align_templates(
        index, pairs, insert_mean=320.0, insert_std=30.0
    )
    assert unique_mate.flag == tandem_mate.flag == 147 and anchor.mapq == 60
    assert unique_mate.mapq >= 40 and unique_mate.tags["XS"] == "0"
    assert tandem_mate.mapq == 0 and tandem_mate.tags["XS"] == tandem_mate.tags["AS"]


def test_local_aligner_reports_mapq_and_supporting_tags(index):
    reads = [
        mutate_bases(UNIQUE[60_000:60_400], *positions)
        for positions in ([], [100, 110, 200], range(50, 400, 60))
    ]
    records = [
        record
        for (record,) in align_templates(
            index, [*reads, CONTIGS["gapped"], TANDEM, FAMILY], SwOptions()
        )
    ]
    assert [(record.tags["XE"], record.tags["XF"]) for record in records] == list(
        zip("137211", "330331")
    )
    margins_and_scores = [
        (0.2 * (400 - 33), 400),
        (388 - 33, 388),
        (376 - 33, 376),
        (291 - 31, 291),
        (0, 130),
        (0, 100),
    ]
    assert [record.mapq for record in records] == [
        round(margin * (250 / score + 0.03)) for margin, score in margins_and_scores
    ]
    assert (records[3].tags["XN"], records[4].tags["XI"], records[4].tags["XS"]) == (
        "3",
        "2",
        "130",
    )


def test_short_read_aligner_rescues_mate_unless_ambiguous(index):
    def make_pair(contig, start, insert_size, *error_positions):
        return contig[start : start + 50], revcomp(
            mutate_bases(
                contig[start + insert_size - 50 : start + insert_size], *error_positions
            )
        )

    exact_pairs = [make_pair(UNIQUE, 70_000 + 500 * i, 260 + 3 * i) for i in range(40)]
    error_positions = range(5, 50, 10)
    noisy_pairs = [
        make_pair(UNIQUE, 120_000, 320, *error_positions),
        make_pair(CONTIGS["tandem"], 100, 260, *error_positions),
    ]
    first_pair, *_, (anchor, rescued), (_, ambiguous) = align_templates(
        index, exact_pairs + noisy_pairs, BacktrackOptions()
    )
    assert {
        (record.mapq, *(record.tags[tag] for tag in ("SM", "AM", "XT")))
        for record in first_pair
    } == {(60, "37", "37", "U")}
    assert (rescued.flag, rescued.pos, rescued.cigar, rescued.tags["XT"]) == (
        147,
        120_271,
        "50M",
        "M",
    )
    assert [
        (record.mapq, record.tags["SM"], record.tags["AM"])
        for record in (anchor, rescued)
    ] == [(29, "29", "29")] * 2
    assert ambiguous.flag & 4


def test_short_read_aligner_tags_trimming_and_ambiguous_bases_using_stored_tables(
    spark, index, monkeypatch
):
    monkeypatch.setattr(
        ReferenceIndex,
        "_write_kmers",
        lambda *_: pytest.fail("a k-mer table was derived"),
    )
    templates = [CONTIGS["gapped"][90:190]]
    reads_df = create_reads_df(spark, templates).withColumn(
        "qual", F.lit("I" * 90 + "#" * 10)
    )
    ((record,),) = align_templates(
        index, templates, BacktrackOptions(), reads_df, trim_quality=20
    )
    assert (record.cigar, record.tags["XC"], record.tags["XN"]) == ("90M10S", "90", "3")


def test_small_job_does_not_shuffle_index(spark, index):
    with configured(spark, NO_BROADCAST_CONF):
        runs_df = seeds.find_match_runs(
            create_reads_df(spark, [UNIQUE[5000:5100]]), index, MemOptions()
        )
        assert [(run.diagonal, run.n_bases) for run in runs_df.collect()] == [
            (5000, 100)
        ]
    plan_lines = get_executed_plan(runs_df).splitlines()
    scan_idx = next(i for i, line in enumerate(plan_lines) if "Bucketed: true" in line)
    first_consumer = next(
        line
        for line in reversed(plan_lines[:scan_idx])
        if "Exchange" in line or "Join" in line
    )
    assert "LeftSemi" in first_consumer


def test_aligns_long_hit_with_early_gap_in_bounded_memory():
    query, target = (
        Spans.of(pa.array([seq]))
        for seq in (UNIQUE[:50] + UNIQUE[51:40_000], UNIQUE[:40_000])
    )
    tracemalloc.start()
    result = dynamic.align_globally(query, target, Scoring())
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert result.score.tolist() == [39_999 - 7] and compute_alignment_columns(
        result.paths, query, target
    )["nm"].tolist() == [1]
    assert peak_bytes < 50_000_000
