"""Test top-k vector search against a brute-force reference."""

import math

import numpy as np
import pytest

from readflow.llm.kernels import kdtree
from readflow.llm.search import top_k
from tests.llm.corpus import create_df, with_conflicting_columns
from tests.support import assert_same_rows

WHOLE = "vec_id bigint, embedding array<bigint>"
REAL = "vec_id bigint, embedding array<double>"
SCORE_FUNCTIONS = {
    "inner_product": lambda query, vector: sum(a * b for a, b in zip(query, vector)),
    "euclidean": lambda query, vector: -sum(
        (a - b) ** 2 for a, b in zip(query, vector)
    ),
}


def brute_force(queries, vectors, k, metric="inner_product"):
    for query_id, query in queries:
        ranked = sorted(
            (-SCORE_FUNCTIONS[metric](query, vector), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        )


@pytest.mark.parametrize("metric", SCORE_FUNCTIONS)
@pytest.mark.parametrize("schema", [WHOLE, REAL])
def test_matches_brute_force_with_many_shards_and_ties(spark, metric, schema):
    rng = np.random.default_rng(0)
    embeddings = (
        rng.integers(-3, 4, (400, 4)) if schema == WHOLE else rng.normal(size=(400, 4))
    )
    embeddings[::3] = embeddings[0]
    vectors = list(zip(rng.permutation(400).tolist(), embeddings.tolist()))
    vectors_df = with_conflicting_columns(create_df(spark, vectors, schema))
    result = top_k(
        vectors_df.where("vec_id % 20 = 0"),
        vectors_df,
        7,
        metric,
        shard_size=30,
        block_size=8,
        leaf_size=4,
    )
    assert_same_rows(
        result.collect(),
        brute_force([row for row in vectors if row[0] % 20 == 0], vectors, 7, metric),
    )


def test_handles_invalid_short_and_duplicate_vectors(spark):
    valid_rows = [(1, [1.0, 2.0]), (2, [-1.0]), (3, []), (4, [0.5, 0.5])]
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan, 1.0]),
        (8, [-math.inf, 0.0]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = create_df(spark, valid_rows + valid_rows[:1] + invalid_rows, REAL)
    assert_same_rows(
        top_k(vectors_df, vectors_df, shard_size=1).collect(),
        brute_force(valid_rows, valid_rows, 10),
    )
    assert (
        top_k(vectors_df, vectors_df, 1, skip_own_id=False)
        .where("query_id = 1")
        .first()
        .vec_id
        == 1
    )


def test_preserves_large_integer_precision(spark):
    vectors = [
        (0, [1, 1]),
        (1, [2**60, 1]),
        (2, [2**60, 2]),
        (3, [2**60, 0]),
        (4, [-(2**60), 5]),
    ]
    vectors_df = create_df(spark, vectors, WHOLE)
    result = top_k(vectors_df.where("vec_id < 2"), vectors_df, 3)
    assert_same_rows(
        result.where("query_id = 0").collect(), brute_force(vectors[:1], vectors, 3)
    )
    assert result.where("query_id = 1 AND rank = 1").first().score == 2**63 - 1


def test_no_queries_or_no_candidates(spark):
    empty_df = create_df(spark, [], WHOLE)
    single_row_df = create_df(spark, [(1, [1])], WHOLE)
    assert (
        top_k(empty_df, single_row_df).collect()
        == top_k(single_row_df, empty_df).collect()
        == top_k(single_row_df, single_row_df).collect()
        == []
    )


@pytest.mark.parametrize("metric", kdtree.METRICS.values())
def test_kdtree_prunes_by_bounding_box_and_initial_score_threshold(metric):
    rng = np.random.default_rng(1)
    tree = kdtree.KDTree.build(np.arange(8192), rng.normal(size=(8192, 3)), 32)
    queries = rng.normal(size=(50, 3))
    scores = np.full((50, 10), -np.inf)
    ids = np.zeros((50, 10), np.int64)
    n_scored = tree.search(queries, scores, ids, None, metric)
    assert n_scored < 0.15 * 50 * len(tree.sizes)
    assert (
        tree.search(queries, np.repeat(scores[:, :1], 10, axis=1), ids, None, metric)
        < n_scored
    )
