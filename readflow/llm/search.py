"""Exact top-k search over embeddings, with one KD-tree per shard.

Vectors are hash-partitioned into shards of bounded size, and each shard's tree is built once and materialized. Query
blocks then search the trees in waves of 1, 8, 64, ... shards. A query's k-th best score so far is the lower bound for
the next wave. This prunes every bounding box that cannot reach that score, and keeps a wave's output near 8 * k rows
per query regardless of its shard count. Neither side is broadcast or collected.

Pruning is effective on data with low intrinsic dimensionality. On uniformly distributed high-dimensional vectors,
most leaves are scored and the cost is close to brute force. The result is exact either way.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from readflow.llm.kernels import kdtree
from readflow.session import repartition_for_compute
from readflow.sources.storage import materialize, scratch_scope

_WAVE_GROWTH_FACTOR = 8


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    metric: str = "inner_product",
    skip_own_id: bool = True,
    shard_size: int = 8192,
    block_size: int = 8192,
    leaf_size: int = 64,
) -> DataFrame:
    """Return up to ``k`` highest-scoring vectors per query: query_id, rank (1-based), vec_id, score.

    Both inputs have the columns vec_id and embedding. The score is the inner product, or the negated squared
    distance for the "euclidean" metric. If both inputs hold integers it is an exact bigint, clamped to that type's
    range; otherwise it is a double. Ties go to the smaller vec_id. ``skip_own_id`` excludes the vector with the same
    id as the query. ``shard_size``, ``block_size`` and ``leaf_size`` only affect performance.

    Rows with a null id, a null embedding, or a null or non-finite component are dropped. Shorter embeddings are
    zero-padded. Rows are deduplicated, and different queries with the same id share one result list. If either input
    is empty, so is the result.
    """
    if metric not in kdtree.METRICS or k < 1:
        raise ValueError(
            f"k must be positive and the metric one of {sorted(kdtree.METRICS)}"
        )
    spark = vectors.sparkSession
    is_integer = all(
        isinstance(df.schema["embedding"].dataType.elementType, IntegralType)
        for df in (queries, vectors)
    )
    dtype = "bigint" if is_integer else "double"
    hit_schema = f"query_id bigint, vec_id bigint, score {dtype}"
    top_hits = spark.range(0).selectExpr(
        "id AS query_id", "int(id) AS rank", "id AS vec_id", f"{dtype}(id) AS score"
    )

    with scratch_scope(spark) as materialize_result:
        queries, vectors = (
            materialize(_filter_valid_vectors(df, dtype), "vectors")
            for df in (queries, vectors)
        )
        n_queries = queries.count()
        n_vectors = vectors.count()
        if not (n_queries and n_vectors):
            return top_hits
        dimensions = max(
            1, queries.union(vectors).agg(F.max(F.size("vector"))).first()[0]
        )
        n_shards = math.ceil(n_vectors / shard_size)
        n_blocks = math.ceil(n_queries / block_size)
        trees = materialize(
            _build_trees(vectors, n_shards, dimensions, leaf_size), "trees"
        )
        search = partial(
            kdtree.search_shard,
            dimensions=dimensions,
            k=k,
            metric=metric,
            skip_own=skip_own_id,
        )
        for first, last in _plan_waves(n_shards):
            bounds = top_hits.where(F.col("rank") == k).selectExpr(
                "query_id AS id", "score AS floor", "vec_id AS floor_id"
            )
            blocks = queries.join(bounds, "id", "left").selectExpr(
                "*",
                f"explode(sequence({first}L, {last}L)) AS shard",
                f"pmod(xxhash64(id), {n_blocks}) AS block",
            )
            shards = trees.where(F.col("shard").between(first, last))
            shards = shards.selectExpr(
                "*", f"explode(sequence(0L, {n_blocks - 1}L)) AS block"
            )
            blocks, shards = (
                repartition_for_compute(df, "shard", "block").groupBy("shard", "block")
                for df in (blocks, shards)
            )
            hits = blocks.cogroup(shards).applyInArrow(
                lambda block, shard: search(block, shard), hit_schema
            )
            materialize_fn = materialize_result if last == n_shards - 1 else materialize
            top_hits = materialize_fn(
                _rank_top_k(hits.unionByName(top_hits.drop("rank")), k), "neighbours"
            )
    return top_hits


def _filter_valid_vectors(df: DataFrame, dtype: str) -> DataFrame:
    vectors = df.selectExpr(
        "bigint(vec_id) AS id", f"CAST(embedding AS array<{dtype}>) AS vector"
    )
    return vectors.where(
        "id IS NOT NULL AND forall(vector, x -> abs(double(x)) < double('inf'))"
    ).distinct()


def _build_trees(
    vectors: DataFrame, n_shards: int, dimensions: int, leaf_size: int
) -> DataFrame:
    sharded = vectors.withColumn(
        "shard", F.pmod(F.xxhash64("id", "vector"), F.lit(n_shards))
    )
    schema = "shard bigint, " + ", ".join(
        f"{name} binary" for name in kdtree.KDTree._fields
    )
    build_tree = partial(kdtree.build_shard, dimensions=dimensions, leaf_size=leaf_size)
    return sharded.groupBy("shard").applyInArrow(
        lambda shard: build_tree(shard), schema
    )


def _plan_waves(n_shards: int) -> list[tuple[int, int]]:
    """Return the inclusive (first, last) shard range of each wave."""
    starts = [0]
    while starts[-1] * _WAVE_GROWTH_FACTOR + 1 < n_shards:
        starts.append(starts[-1] * _WAVE_GROWTH_FACTOR + 1)
    return [(start, end - 1) for start, end in zip(starts, [*starts[1:], n_shards])]


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )
