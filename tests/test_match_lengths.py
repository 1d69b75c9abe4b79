"""Test that longest matches are exact across tile and sort partition boundaries, with bounded disk usage.

All sequences are synthetic.
"""

from collections import Counter

import pytest

from readflow.operators import match_lengths
from tests.bruteforce.basics import revcomp
from tests.support import assert_same_rows, configured, disk_meter
from tests.test_planted import bases, mutate_bases
from tests.test_repeat_copies import build_index

UNIQUE = bases("unique", 4200)
CONTIGS = {
    "unique": UNIQUE,
    "copies": "N".join(
        [
            revcomp(mutate_bases(UNIQUE[1700:2500], 300, 324, 349)),
            UNIQUE[4080:4104],
            UNIQUE[10:33],
        ]
    ),
    "runs": "A" * 2300 + bases("spacer", 50) + "ACGT" * 20,
}


def long_reads(spark, seqs):
    rows = [(long_id, "pore", seq) for long_id, seq in enumerate(seqs)]
    return spark.createDataFrame(rows, "long_id bigint, kind string, seq string")


def histogram(seqs, min_occurrences):
    reference = " ".join(
        strand for seq in CONTIGS.values() for strand in (seq, revcomp(seq))
    )
    counts = Counter()

    def has_min_occurrences(substring):
        first_pos = -1 if "N" in substring else reference.find(substring)
        return first_pos >= 0 and (
            min_occurrences == 1 or reference.find(substring, first_pos + 1) >= 0
        )

    for seq in seqs:
        max_lengths, end = [0] * len(seq), 0
        for start in range(len(seq)):
            end = max(end, start)
            while end < min(len(seq), start + 255) and has_min_occurrences(
                seq[start : end + 1]
            ):
                end += 1
            max_lengths[start:end] = [
                max(length, end - start) for length in max_lengths[start:end]
            ]
        counts.update(max_lengths)
    return [(length, counts[length]) for length in range(256)]


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    return build_index(spark, CONTIGS, tmp_path_factory.mktemp("repeats"))


@pytest.fixture(scope="module")
def plain_index(spark, tmp_path_factory):
    return build_index(
        spark,
        {"plain": UNIQUE + bases("plain", 200_000)},
        tmp_path_factory.mktemp("plain"),
    )


def test_finds_read_matches_across_partitions(spark, index):
    seqs = [
        mutate_bases(UNIQUE[1000:3300], 24, 48, 74, 2050),
        revcomp(UNIQUE[3900:]) + "N" + "T" * 2500,
        "G" * 2500,
        "AC",
    ]
    with configured(spark, {"spark.sql.shuffle.partitions": "17"}):
        actual = (
            match_lengths.match_histogram(long_reads(spark, seqs), index)
            .drop("kind")
            .collect()
        )
    assert_same_rows(actual, histogram(seqs, 1))


def test_match_histogram_skips_long_sort_keys_for_unmatched_reference(
    spark, plain_index
):
    with disk_meter(spark) as metrics:
        histogram_df = match_lengths.match_histogram(
            long_reads(spark, [UNIQUE]), plain_index
        )
        actual = histogram_df.where("n_bases > 0").collect()
    assert_same_rows(actual, [("pore", 255, len(UNIQUE))])
    assert metrics["bytes"] < 50 * plain_index.size.n_bases


def test_finds_repeat_copies_across_partitions(spark, index):
    with configured(spark, {"spark.sql.shuffle.partitions": "17"}):
        assert_same_rows(
            match_lengths.repeat_histogram(index).collect(),
            histogram(CONTIGS.values(), 2),
        )


def test_repeat_histogram_skips_long_sort_keys_for_repeat_free_reference(
    spark, plain_index
):
    with disk_meter(spark) as metrics:
        histogram_df = match_lengths.repeat_histogram(plain_index)
        actual = histogram_df.where("match_len > 0").collect()
    assert sum(row.n_bases for row in actual) == plain_index.size.n_bases
    assert metrics["bytes"] < 50 * plain_index.size.n_bases


def test_large_sort_processes_keys_in_batches(index, monkeypatch):
    def spy_find_matches(suffixes_df, *args, find_matches=match_lengths._find_matches):
        batch_sizes.append(suffixes_df.count())
        return find_matches(suffixes_df, *args)

    batch_sizes = []
    monkeypatch.setattr(match_lengths, "_find_matches", spy_find_matches)
    for config_name in ("_BY_HEADS", "_IN_FULL"):
        monkeypatch.setattr(
            match_lengths,
            config_name,
            getattr(match_lengths, config_name)._replace(suffixes_per_task=1000),
        )
    assert_same_rows(
        match_lengths.repeat_histogram(index).collect(), histogram(CONTIGS.values(), 2)
    )
    assert max(batch_sizes) < 0.4 * 2 * index.size.n_bases
