"""Test that the search stages avoid unnecessary computation and I/O.

All sequences are synthetic.
"""

from itertools import product

import pytest

from readflow.operators import kmers, placements, reference, seeds
from readflow.options import BacktrackOptions, SearchOptions
from tests.support import assert_same_rows, configured, disk_meter
from tests.test_planted import bases, mutate_bases, create_reads_df
from tests.test_repeat_copies import build_index
from tests.test_scale import NO_BROADCAST_CONF, get_executed_plan

UNIQUE = bases("unique", 60_000)
REPEAT = bases("repeat", 100)
VARIANT = mutate_bases(REPEAT, 3, 50, 80)
WHOLE = bases("whole", 60)
CONTIGS = {
    "unique": UNIQUE,
    "copies": "N".join([VARIANT] + [REPEAT] * 300),
    "parts": "N".join(WHOLE[start:end] for start in range(20) for end in range(41, 61)),
}


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    return build_index(spark, CONTIGS, tmp_path_factory.mktemp("copies"))


@pytest.mark.parametrize(
    ("seq", "n_placements"), [(VARIANT, 1), (mutate_bases(REPEAT, 25, 65), 300)]
)
def test_skips_repeat_copies_that_cannot_affect_result(
    spark, index, monkeypatch, seq, n_placements
):
    def align_windows_spy(
        candidates_df, *args, align_windows=placements.align_windows, **kwargs
    ):
        candidate_counts.append(candidates_df.count())
        return align_windows(candidates_df, *args, **kwargs)

    candidate_counts = []
    monkeypatch.setattr(placements, "align_windows", align_windows_spy)
    placements_df = placements.find_placements(
        create_reads_df(spark, [seq]), index, BacktrackOptions()
    )
    expected = (
        [(0, 0)]
        if seq == VARIANT
        else [(101 * copy_no, 6) for copy_no in range(1, 301)]
    )
    assert_same_rows(placements_df.select("ref_start", "penalty").collect(), expected)
    assert sum(candidate_counts) < n_placements + 20


def test_fetches_short_windows_across_tiles_without_aggregation(spark, index):
    starts = [0, 1899, 2047, 2048, 4000, 59_900, 60_000, 61_439, 70_000]
    intervals = [
        (name, pos, pos + width)
        for name in ("unique", "unknown")
        for pos in starts
        for width in (-3, 0, 1, 150)
    ]
    intervals_df = spark.createDataFrame(
        intervals, "contig string, window_start bigint, window_end bigint"
    )
    windows_df = reference.fetch_windows(
        intervals_df, index.tiles, ["window_start"], widest=150
    )
    expected = [
        (name, start, end, CONTIGS.get(name, "")[start : max(start, end)])
        for name, start, end in intervals
    ]
    assert_same_rows(windows_df.collect(), expected)
    assert "collect_list" not in get_executed_plan(windows_df)


def test_occurrence_packing_round_trips_position_and_flanking_bases(spark):
    flank_codes = range(kmers.NO_BASE, kmers.LEADS_INTO_REPEAT + 4)
    occurrences = list(
        product([0, 1, 2**40 + 5], [False, True], flank_codes, flank_codes)
    )
    occurrences_df = spark.createDataFrame(
        occurrences, "start bigint, flipped boolean, before tinyint, after tinyint"
    )
    packed_df = occurrences_df.selectExpr(
        f"{kmers.pack_occurrence_sql('start')} AS place"
    )
    assert_same_rows(
        kmers.unpack_occurrence(packed_df, "place", "start").collect(), occurrences
    )


def test_seed_join_shuffle_bytes_per_kmer_are_bounded(spark, index):
    starts = range(0, len(UNIQUE), 100)
    options = SearchOptions()
    reads_df = create_reads_df(spark, [UNIQUE[start : start + 100] for start in starts])
    index.kmers(options.seed_length, options.max_occurrences)
    with configured(spark, NO_BROADCAST_CONF), disk_meter(spark) as write_metrics:
        runs = seeds.find_match_runs(reads_df, index, options).collect()
    assert_same_rows(
        [(run.diagonal, run.n_bases) for run in runs],
        [(start, 100) for start in starts],
    )
    assert write_metrics["bytes"] / write_metrics["shuffled_rows"] < 18


def test_kmer_table_bytes_per_base_are_bounded(spark, tmp_path):
    unique_index = build_index(spark, {"unique": UNIQUE}, tmp_path)
    with disk_meter(spark) as write_metrics:
        kmer_tables = unique_index.kmers(19, 500)
    assert sorted(row.start for row in kmer_tables.positions.collect()) == list(
        range(len(UNIQUE) - 18)
    )
    assert write_metrics["bytes"] / len(UNIQUE) < 39
