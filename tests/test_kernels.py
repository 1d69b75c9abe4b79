"""Compare the batch kernels with naive dynamic programming on random sequences prone to ties and repeats."""

import math

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from readflow.functions.arithmetic import normal_tail_probability
from readflow.kernels import dynamic, graphs, words
from readflow.kernels.bounds import narrow_targets
from readflow.kernels.paths import (
    find_best_segment,
    compute_alignment_columns,
    left_align_gaps,
)
from readflow.kernels.spans import Spans
from readflow.options import Scoring
from tests.bruteforce.basics import (
    global_score,
    local_score,
    parse_cigar,
    replay_alignment,
    revcomp,
    score_rows,
)
from tests.bruteforce.reads import count_kmers

UNLIMITED = 10_000
SCORES = st.sampled_from(
    [
        (1, 4, 1, 6, 1),
        (1, 3, 3, 5, 2),
        (1, 1, 1, 1, 1),
        (1, 9, 1, 16, 1),
        (200, 900, 0, 700, 90),
    ]
)


@st.composite
def related_pairs(draw):
    """Generate two sequences with shared blocks separated by divergent regions."""
    blocks = st.sampled_from(["ACGT", "AC", "ACGTACGTN"]).flatmap(
        lambda alphabet: st.text(alphabet, max_size=14)
    )
    segments = draw(
        st.lists(
            st.tuples(blocks, blocks.map(lambda block: block[::3]), blocks), max_size=5
        )
    )
    return "".join(a + shared for shared, a, _ in segments), "".join(
        b[::2] + shared for shared, _, b in segments
    )


def on_batches(test):
    return settings(deadline=None, max_examples=120, database=None)(
        given(st.lists(related_pairs(), min_size=1, max_size=8), SCORES)(test)
    )


def encode_pairs(pairs, scores):
    return *(
        Spans.of(pa.array(sequences)) for sequences in zip(*pairs)
    ), Scoring.symmetric(*scores, clip=0)


def replay_paths(paths, pairs, scores):
    """Replay each path's CIGAR, verify its NM and MD, and yield the result. Terminal deletions are included."""
    columns = compute_alignment_columns(paths, *encode_pairs(pairs, scores)[:2])
    for i, (query, target) in enumerate(pairs):
        operations = parse_cigar(columns["cigar"][i].as_py()) or []
        replay = replay_alignment(
            query, target, 0, [(1, "H"), *operations, (1, "H")], scores
        )
        assert (columns["nm"][i], columns["md"][i].as_py()) == (replay.nm, replay.md)
        yield replay


@on_batches
def test_global_alignment_is_optimal(pairs, scores):
    query, target, scoring = encode_pairs(pairs, scores)
    result = dynamic.align_globally(query, target, scoring)
    expected = [(global_score(a, b, scores), len(a), len(b)) for a, b in pairs]
    for paths in (result.paths, left_align_gaps(result.paths, query, target)):
        assert [
            (replay.total, replay.used, replay.end)
            for replay in replay_paths(paths, pairs, scores)
        ] == expected
    assert result.score.tolist() == [row[0] for row in expected]
    assert find_best_segment(result.paths, query, target, scoring)[0].tolist() == [
        replay.best for replay in replay_paths(result.paths, pairs, scores)
    ]


@on_batches
def test_extension_is_optimal(pairs, scores):
    result = dynamic.extend(
        *encode_pairs(pairs, scores), band=UNLIMITED, drop=UNLIMITED * scores[0]
    )
    expected = [max(row.max() for row in score_rows(*pair, scores)) for pair in pairs]
    assert (
        result.score.tolist()
        == expected
        == [replay.total for replay in replay_paths(result.paths, pairs, scores)]
    )


@on_batches
def test_banded_extension_is_independent_of_batching(pairs, scores):
    def extend_batch(batch):
        result = dynamic.extend(
            *encode_pairs(batch, scores), band=5, drop=8 * scores[0]
        )
        return list(
            zip(
                result.score,
                compute_alignment_columns(
                    result.paths, *encode_pairs(batch, scores)[:2]
                )["cigar"].to_pylist(),
            )
        )

    assert extend_batch(pairs) == [extend_batch([pair])[0] for pair in pairs]


@on_batches
def test_extends_to_query_end_iff_penalty_is_below_budget(pairs, scores):
    budget = 12 * scores[0]
    paths = dynamic.extend_to_query_end(
        *encode_pairs(pairs, scores),
        UNLIMITED,
        UNLIMITED * scores[0],
        np.full(len(pairs), budget),
    )
    for pair, replay in zip(pairs, replay_paths(paths, pairs, scores)):
        row_maxima = [row.max() for row in score_rows(*pair, scores)]
        assert -budget < replay.total <= 0
        if max(row_maxima) == 0:
            assert replay.used == len(pair[0]) * (row_maxima[-1] > -budget)


@on_batches
def test_local_alignment_is_optimal_with_and_without_target_narrowing(pairs, scores):
    query, target, scoring = encode_pairs(pairs, scores)
    expected = [local_score(*pair, scores) for pair in pairs]
    assert dynamic.align_locally(query, target, scoring).score.tolist() == expected
    assert (
        dynamic.align_locally(
            query, narrow_targets(query, target, scoring, np.array(expected)), scoring
        ).score.tolist()
        == expected
    )


def test_insertions_and_deletions_use_separate_penalties():
    short_seq = "ACGTTGCAGGATCCTA"
    long_seq = "ACGTTGCATTTGGATCCTA"
    scoring = Scoring(
        insertion_open=2, insertion_extend=1, deletion_open=4, deletion_extend=2
    )
    result = dynamic.align_globally(
        Spans.of(pa.array([long_seq, short_seq])),
        Spans.of(pa.array([short_seq, long_seq])),
        scoring,
    )
    assert result.score.tolist() == [16 - 5, 16 - 10]


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ACGTACGTN", max_size=50), min_size=1, max_size=5),
    st.integers(1, 31),
)
def test_kmers_are_canonical_and_exclude_ambiguous_bases(sequences, k):
    ((row_indices, columns),) = words.kmers(pa.record_batch({"seq": sequences}), k)
    actual = list(
        zip(row_indices, columns["offset"], columns["kmer"], columns["flipped"])
    )
    windows = [
        (row, offset, seq[offset : offset + k])
        for row, seq in enumerate(sequences)
        for offset in range(len(seq) - k + 1)
    ]
    assert actual == [
        (
            row,
            offset,
            int(min(kmer, revcomp(kmer)).translate(str.maketrans("ACGT", "0123")), 4),
            revcomp(kmer) < kmer,
        )
        for row, offset, kmer in windows
        if "N" not in kmer
    ]


def test_heavy_hitters_stay_within_error_bound_with_few_counters():
    rng = np.random.default_rng(1)
    sequences = ["".join(rng.choice(list("ACGT"), 40)) + "G" * 12 for _ in range(300)]
    batches = (
        pa.record_batch({"seq": sequences[start : start + 20]})
        for start in range(0, 300, 20)
    )
    (summary,) = words.heavy_hitters(batches, 7, counters=50)
    approx_counts = dict(zip(*summary.to_pydict().values()))
    exact_counts = count_kmers(sequences, 7)
    assert approx_counts.pop(None) == exact_counts.total() and len(approx_counts) <= 50
    assert (
        0
        <= exact_counts["C" * 7] - approx_counts[int("1" * 7, 4)]
        <= exact_counts.total() / 51
    )


def test_edge_contraction_links_each_node_to_component_minimum():
    edges = pa.record_batch(
        {"node": ["d", "c", "e", "z", "e"], "parent": ["c", "b", "d", "y", "a"]}
    )
    (contracted,) = graphs.contract_edges(iter([edges]))
    assert contracted.to_pydict() == {"node": list("bcdez"), "parent": list("aaaay")}


def test_normal_tail_probability_matches_erfc(spark):
    z_scores = [0.0, 1e-9, 1.4e-4, 1.5e-4, *(step / 10 for step in range(-370, 371))]
    for z, probability in (
        spark.createDataFrame(zip(z_scores), "z double")
        .selectExpr("z", normal_tail_probability("z"))
        .collect()
    ):
        assert math.isclose(
            probability, math.erfc(abs(z) / math.sqrt(2)), rel_tol=2e-12
        )
