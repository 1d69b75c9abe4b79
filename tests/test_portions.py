"""Test that aligning reads with many seeds in batches gives the same records as a single pass.

The genome and all reads are synthetic.
"""

from pathlib import Path

import pytest

from readflow.aligners import mem
from readflow.operators import pieces, placements, portions, repeats
from readflow.options import BacktrackOptions, MemOptions, SwOptions
from readflow.sources.storage import materialize, session_folder
from tests.bruteforce.basics import revcomp
from tests.support import assert_same_rows
from tests.test_planted import align_templates, bases, mutate_bases, create_reads_df
from tests.test_repeat_copies import build_index

UNIQUE = bases("unique", 3000)
REPEAT = bases("repeat", 80)
COPIES = [mutate_bases(REPEAT, i) + bases(f"spacer {i}", 220) for i in range(60)]
FRAGMENTS = [UNIQUE[100 * i :][: 290 + i] for i in range(20)] + COPIES[:24]
PAIRS = [(fragment[:80], revcomp(fragment[-80:])) for fragment in FRAGMENTS]


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    return build_index(
        spark,
        {"unique": UNIQUE, "copies": "".join(COPIES)},
        tmp_path_factory.mktemp("copies"),
    )


def test_repeat_seed_counts_match_enumerated_seeds(spark, index):
    reads_df = create_reads_df(spark, PAIRS)
    options = MemOptions(max_occurrences=10)
    expected = (
        repeats.find_repeat_seeds(reads_df, index, options)
        .groupBy("read_id")
        .count()
        .collect()
    )
    assert len(expected) == 24
    assert_same_rows(
        repeats.count_repeat_seeds(reads_df, index, options, ["read_id"]).collect(),
        expected,
    )


@pytest.mark.parametrize(
    ("templates", "options"),
    [
        (PAIRS, MemOptions(max_occurrences=10)),
        (
            [read1 for read1, _ in PAIRS],
            MemOptions(max_occurrences=10, report_secondary=True),
        ),
        (PAIRS, SwOptions(max_occurrences=10)),
    ],
)
def test_batching_preserves_records_with_fewer_candidates_per_batch(
    index, monkeypatch, templates, options
):
    def materialize_spy(df, label):
        candidate_counts.append((materialized_df := materialize(df, label)).count())
        return materialized_df

    candidate_counts = []
    monkeypatch.setattr(pieces, "materialize", materialize_spy)
    unbatched = align_templates(index, templates, options)
    monkeypatch.setattr(portions, "_SMALLEST_PORTION", 1000)
    monkeypatch.setattr(portions, "_BASES_PER_SEED", 1000)
    assert align_templates(index, templates, options) == unbatched
    unbatched_count, *batch_counts = candidate_counts
    assert (
        sum(batch_counts) == unbatched_count
        and max(batch_counts) < 0.7 * unbatched_count
    )


def scratch_tables(spark, label):
    return set(Path(session_folder(spark).removeprefix("file:")).rglob(f"{label}-*"))


def test_limits_hit_batches_retained_during_insert_size_estimation(
    spark, index, monkeypatch
):
    options = MemOptions(max_occurrences=10)
    unbatched = align_templates(index, PAIRS, options)
    tables_before = scratch_tables(spark, "hits"), scratch_tables(spark, "pair-sizes")
    monkeypatch.setattr(portions, "_SMALLEST_PORTION", 2000)
    monkeypatch.setattr(portions, "_BASES_PER_SEED", 1000)
    monkeypatch.setattr(mem, "_STORED_PORTIONS", 1, raising=False)
    assert align_templates(index, PAIRS, options) == unbatched
    assert (
        len(scratch_tables(spark, "hits") - tables_before[0])
        == 1
        < len(scratch_tables(spark, "pair-sizes") - tables_before[1])
    )


def test_batching_preserves_short_read_placements_with_fewer_candidates_per_batch(
    spark, index, monkeypatch
):
    def align_windows_spy(
        candidates_df, *args, align_windows=placements.align_windows, **kwargs
    ):
        candidate_counts.append(candidates_df.count())
        return align_windows(candidates_df, *args, **kwargs)

    candidate_counts, reads_df = [], create_reads_df(spark, [REPEAT] * 24)
    monkeypatch.setattr(placements, "align_windows", align_windows_spy)
    unbatched = placements.find_placements(
        reads_df, index, BacktrackOptions()
    ).collect()
    unbatched_peak, candidate_counts = max(candidate_counts), []
    monkeypatch.setattr(portions, "_SMALLEST_PORTION", 1000)
    monkeypatch.setattr(portions, "_BASES_PER_SEED", 1000)
    assert_same_rows(
        placements.find_placements(reads_df, index, BacktrackOptions()).collect(),
        unbatched,
    )
    assert (
        len(unbatched) == 24 * len(COPIES)
        and max(candidate_counts) < 0.7 * unbatched_peak
    )
