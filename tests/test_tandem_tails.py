"""Test work sharing and low-score pruning for reads that end in a tandem repeat and so have a hit at every offset.

The genome and all reads are synthetic.
"""

import random

import numpy as np
import pyarrow as pa
import pytest

from readflow.kernels import alignment, bounds
from readflow.kernels.spans import Spans
from readflow.operators import records
from readflow.options import MemOptions, Scoring
from tests.test_planted import align_templates, bases, mutate_bases
from tests.test_repeat_copies import build_index


def spans(*seqs):
    return Spans.of(pa.array(seqs))


def run_extension(rows):
    results = alignment.align_chains(pa.RecordBatch.from_pylist(rows), MemOptions())
    return sorted(
        tuple(hit.values())
        for _, columns in results
        for hit in pa.table(columns).to_pylist()
    )


def test_tandem_tail_offsets_share_kmer_counts(monkeypatch):
    def diagonal_gains_spy(*args, diagonal_gains=bounds._diagonal_gains):
        diagonal_counts.append((gains := diagonal_gains(*args)).size)
        return gains

    seq = bases("head", 29) + "T" + "G" * 120
    window = bases("left", 199) + "A" + "G" * 30 + "C" + bases("right", 199)
    row = dict(
        seq=seq,
        window=window,
        strand="+",
        window_start=0,
        piece_start=0,
        piece_end=150,
        read_len=150,
    )
    seeds, diagonal_counts = [
        {"offset": offset, "diagonal": 200 - offset, "n_bases": 30}
        for offset in range(30, 121)
    ], []
    monkeypatch.setattr(bounds, "_diagonal_gains", diagonal_gains_spy)
    per_seed_hits = run_extension([row | {"seeds": [seed]} for seed in seeds])
    baseline_count, diagonal_counts = sum(diagonal_counts), []
    assert run_extension([row | {"seeds": seeds}]) == per_seed_hits and len(
        per_seed_hits
    ) == len(seeds)
    assert sum(diagonal_counts) < baseline_count / 4


@pytest.mark.parametrize("scoring", [Scoring(), Scoring.symmetric(2, 7, 1, 9, 3, 5)])
@pytest.mark.parametrize("to_beat", [0, -5])
def test_bands_match_for_shared_and_independent_spans(scoring, to_beat):
    def compute_bands(query, target):
        return bounds.narrow_bands(
            query, target, scoring, zeros + 60, zeros, zeros + to_beat
        ).tolist()

    zeros = np.zeros(80, np.int64)
    distinct_bands = set()
    for trial in range(40):
        randrange = random.Random(trial).randrange
        seq = (bases(f"unit {trial}", randrange(1, 6)) * 60)[:60] + bases(
            f"rest {trial}", 40
        )
        target_seq = (
            bases(f"gap {trial}", randrange(30))
            + mutate_bases(seq[randrange(90) :][: randrange(5, 70)], randrange(40))
            + bases(trial, 60)
        )
        shared_bands = compute_bands(
            spans(seq).take(zeros).after(np.arange(80)), spans(target_seq).take(zeros)
        )
        assert shared_bands == compute_bands(
            spans(*(seq[offset:] for offset in range(80))), spans(*[target_seq] * 80)
        )
        distinct_bands.update(shared_bands)
    assert len(distinct_bands) > 20


def test_prunes_low_scoring_hits_before_listing_alternatives(
    spark, tmp_path, monkeypatch
):
    def with_alternatives_spy(
        hits_df, options, with_alternatives=records.with_alternatives
    ):
        hit_counts.append(hits_df.count())
        return with_alternatives(hits_df, options)

    seq, hit_counts = bases("read", 100), []
    copies = [
        seq,
        mutate_bases(seq, 10, 20, 30, 40),
        *[mutate_bases(seq, 10, 17, 24, 31, 38)] * 40,
    ]
    index = build_index(
        spark,
        {"copies": "".join(copy + bases(i, 300) for i, copy in enumerate(copies))},
        tmp_path,
    )
    monkeypatch.setattr(records, "with_alternatives", with_alternatives_spy)
    ((record,),) = align_templates(index, [seq])
    assert (record.pos, record.tags["XS"], record.tags["XA"]) == (
        1,
        "80",
        "copies,+401,100M,4;",
    )
    assert hit_counts == [2]
