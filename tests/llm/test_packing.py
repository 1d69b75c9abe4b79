"""Test sequence packing against a sequential best-fit decreasing reference."""

import random
from bisect import bisect_left, insort
from collections import Counter, defaultdict

import pytest

from readflow.llm.packing import assemble_sequences, pack
from readflow.llm.tokens import tokenize_into_pieces, load_encoder
from tests.llm.corpus import EDGE_CASE_TEXTS, create_df, text, with_conflicting_columns
from tests.support import configured

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def validate_sequences(rows, capacity):
    """Assert that pieces are contiguous and within capacity, then return the piece lengths for each sequence."""
    lengths_by_sequence = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        assert (
            row.offset == sum(lengths_by_sequence[row.sequence_id])
            and row.offset + row.length <= capacity
        )
        lengths_by_sequence[row.sequence_id].append(row.length)
    assert sorted(lengths_by_sequence) == list(range(len(lengths_by_sequence)))
    return list(lengths_by_sequence.values())


def run_packing(spark, lengths, capacity, partitions=3):
    pieces_df = create_df(
        spark,
        ((doc_id, 0, length) for doc_id, length in enumerate(lengths)),
        PIECES_SCHEMA,
        partitions,
    )
    return pack(pieces_df, capacity).collect()


@pytest.mark.parametrize("shape", ["long tail", "hot length", "tiny"])
def test_sequence_count_is_close_to_best_fit_decreasing(spark, shape):
    rng = random.Random(shape)
    lengths = {
        "long tail": [
            min(512, int(rng.lognormvariate(4.8, 0.9)) + 1) for _ in range(3000)
        ],
        "hot length": [
            rng.choice([3, rng.randint(1, 512), rng.randint(1, 200)])
            for _ in range(3000)
        ],
        "tiny": [1] * 3000,
    }[shape]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        rows = run_packing(spark, lengths, 512)
    assert sorted((row.doc_id, row.length) for row in rows) == list(enumerate(lengths))
    assert len(validate_sequences(rows, 512)) <= 1.005 * best_fit_decreasing(
        lengths, 512
    )


def test_competing_pieces_are_assigned_in_best_fit_order(spark):
    rows = run_packing(spark, [70, 66, 60, 51, 30, 30, 29], 100)
    assert sorted(validate_sequences(rows, 100)) == [[51], [60, 29], [66, 30], [70, 30]]
    assert sorted(rows) == sorted(
        run_packing(spark, [70, 66, 60, 51, 30, 30, 29], 100, partitions=1)
    )


def test_preserves_edge_case_rows_and_extra_columns(spark):
    pieces = [
        (1, 0, 5),
        (1, 0, 5),
        (None, None, 10),
        (2, 0, None),
        (3, 0, 0),
        (4, 0, 11),
        (5, 0, 2**40),
    ]
    result = pack(
        with_conflicting_columns(create_df(spark, pieces, PIECES_SCHEMA)), 10
    ).collect()
    assert Counter(row[:3] for row in result) == Counter(pieces) and {
        row.rank for row in result
    } == {"extra"}
    assert sorted(
        validate_sequences([row for row in result if row.sequence_id is not None], 10)
    ) == [[5, 5], [10]]


def test_assembled_sequences_contain_each_piece_at_its_offset(spark):
    docs_df = create_df(
        spark,
        enumerate([*EDGE_CASE_TEXTS, *(text(seed, 3 * seed) for seed in range(20))]),
    )
    pieces_df = pack(tokenize_into_pieces(docs_df, load_encoder(), capacity=128), 128)
    sequences_by_id = {
        row.sequence_id: row for row in assemble_sequences(pieces_df).collect()
    }
    assert all(len(row.ids) == 4 * row.length for row in sequences_by_id.values())
    for piece in pieces_df.collect():
        sequence = sequences_by_id[piece.sequence_id]
        assert (
            sequence.ids[4 * piece.offset : 4 * (piece.offset + piece.length)]
            == piece.ids
        )
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id


def test_empty_input(spark):
    assert run_packing(spark, [], 10) == []
