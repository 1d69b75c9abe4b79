"""A per-shard KD-tree with best-first top-k search for a block of queries. Higher scores are better."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from readflow.kernels.spans import ragged_range

_LONG = np.iinfo(np.int64)
_QUERIES_PER_BATCH = 512


class InnerProduct:
    @staticmethod
    def scores(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Return the inner product of query i with each point in ``points[i]``."""
        return np.einsum("qpd,qd->qp", points, queries)

    @staticmethod
    def best_in_box(
        queries: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        return np.where(queries < 0, low, high)


class Euclidean:
    """The score is the negated squared distance."""

    @staticmethod
    def scores(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        differences = points - queries[:, None]
        return -np.einsum("qpd,qpd->qp", differences, differences)

    @staticmethod
    def best_in_box(
        queries: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        return np.minimum(np.maximum(queries, low), high)


METRICS = {"inner_product": InnerProduct, "euclidean": Euclidean}


class KDTree(NamedTuple):
    """A complete binary tree: node n has children 2n + 1 and 2n + 2, and the last nodes are the leaves."""

    low: np.ndarray  # low and high are the corners of each node's minimum bounding box
    high: np.ndarray
    sizes: (
        np.ndarray
    )  # point count per leaf; ids and points are padded beyond this count
    ids: np.ndarray
    points: np.ndarray

    @staticmethod
    def build(ids: np.ndarray, points: np.ndarray, leaf_size: int) -> KDTree:
        """Build a tree by splitting points at the median of their widest dimension until each part fits in a leaf."""
        parts, low, high = [np.arange(len(ids))], [], []
        while True:
            low += [points[part].min(axis=0) for part in parts]
            high += [points[part].max(axis=0) for part in parts]
            sizes = np.array([len(part) for part in parts])
            if sizes.max() <= max(leaf_size, 2):
                padded = np.array([np.resize(part, sizes.max()) for part in parts])
                return KDTree(
                    np.array(low), np.array(high), sizes, ids[padded], points[padded]
                )
            split_axes = np.subtract(
                high[-len(parts) :], low[-len(parts) :], dtype=np.float64
            ).argmax(axis=1)
            sorted_parts = (
                part[np.argsort(points[part, axis])]
                for part, axis in zip(parts, split_axes)
            )
            parts = [half for part in sorted_parts for half in np.array_split(part, 2)]

    def search(
        self,
        queries: np.ndarray,
        scores: np.ndarray,
        ids: np.ndarray,
        exclude_ids: np.ndarray | None,
        metric,
    ) -> int:
        """Update each query's top-k (scores, ids) in place, and return the number of leaves scored.

        Each query has its own frontier and always expands the node with the highest upper bound on its score. It
        stops when no bound reaches its k-th best score. Each step is vectorized across queries. Query i excludes
        the id ``exclude_ids[i]``.
        """

        def compute_upper_bounds(rows: np.ndarray, nodes: np.ndarray) -> np.ndarray:
            best_points = metric.best_in_box(
                queries[rows], self.low[nodes], self.high[nodes]
            )
            return _compute_scores(metric, queries[rows], best_points[:, None])[:, 0]

        # Rounding to float is monotonic, so bound >= score still holds after the bound is stored in the frontier.
        frontier = np.full((len(queries), len(self.low)), -np.inf)
        active = np.arange(len(queries))
        first_leaf = len(self.low) - len(self.sizes)
        n_scored = 0
        frontier[:, 0] = compute_upper_bounds(active, np.zeros_like(active))
        while len(active):
            node = frontier[active].argmax(axis=1)
            bound = frontier[active, node]
            can_improve = (bound >= scores[active, -1].astype(np.float64)) & (
                bound > -np.inf
            )
            active = active[can_improve]
            node = node[can_improve]
            frontier[active, node] = -np.inf
            rows, parent = active[node < first_leaf], node[node < first_leaf]
            for child in (2 * parent + 1, 2 * parent + 2):
                frontier[rows, child] = compute_upper_bounds(rows, child)
            rows, leaf = (
                active[node >= first_leaf],
                node[node >= first_leaf] - first_leaf,
            )
            is_valid = np.arange(self.ids.shape[1]) < self.sizes[leaf, None]
            if exclude_ids is not None:
                is_valid &= self.ids[leaf] != exclude_ids[rows, None]
            _merge_top_k(
                scores,
                ids,
                rows,
                _compute_scores(metric, queries[rows], self.points[leaf]),
                self.ids[leaf],
                is_valid,
            )
            n_scored += len(rows)
        return n_scored


def _compute_scores(metric, queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    scores = metric.scores(queries, points.astype(queries.dtype, copy=False))
    return (
        scores.clip(_LONG.min + 1, _LONG.max).astype(np.int64)
        if scores.dtype == object
        else scores
    )


def _merge_top_k(
    scores: np.ndarray,
    ids: np.ndarray,
    rows: np.ndarray,
    new_scores: np.ndarray,
    new_ids: np.ndarray,
    is_valid: np.ndarray,
) -> None:
    """Merge valid candidates that outrank a row's k-th result into that row's top-k, in place."""
    kth_score = scores[rows, -1:]
    kth_id = ids[rows, -1:]
    is_better = is_valid & (
        (new_scores > kth_score) | ((new_scores == kth_score) & (new_ids < kth_id))
    )
    needs_update = is_better.any(axis=1)
    merged_scores = np.hstack(
        [scores[rows], np.where(is_better, new_scores, kth_score)]
    )[needs_update]
    merged_ids = np.hstack([ids[rows], np.where(is_better, new_ids, kth_id)])[
        needs_update
    ]
    order = np.lexsort((~merged_ids, merged_scores))[:, ::-1][:, : scores.shape[1]]
    scores[rows[needs_update]], ids[rows[needs_update]] = (
        np.take_along_axis(column, order, 1) for column in (merged_scores, merged_ids)
    )


def build_shard(vectors: pa.Table, dimensions: int, leaf_size: int) -> pa.Table:
    """Build a KD-tree from a shard's (id, vector) rows and serialize it as a single row."""
    tree = KDTree.build(
        vectors["id"].to_numpy(), _to_matrix(vectors["vector"], dimensions), leaf_size
    )
    arrays = {name: [array.tobytes()] for name, array in tree._asdict().items()}
    return pa.table({"shard": vectors["shard"][:1], **arrays})


def search_shard(
    block: pa.Table,
    shard: pa.Table,
    dimensions: int,
    k: int,
    metric: str,
    skip_own: bool,
) -> pa.Table:
    """Return up to ``k`` top matches per query in the shard, limited to those outranking its (floor, floor_id) if set."""
    if not (block.num_rows and shard.num_rows):
        return (
            block.select(["id", "floor_id", "floor"])
            .rename_columns(["query_id", "vec_id", "score"])
            .slice(0, 0)
        )
    query_ids, queries = block["id"].to_numpy(), _to_matrix(block["vector"], dimensions)
    tree = _deserialize_tree(shard, dimensions, queries.dtype)
    is_integer = queries.dtype == np.int64
    floor = (
        block["floor"]
        .fill_null(_LONG.min if is_integer else -np.inf)
        .to_numpy()[:, None]
    )
    floor_id = block["floor_id"].fill_null(_LONG.max).to_numpy()[:, None]
    scores = np.repeat(floor, k, axis=1)
    ids = np.repeat(floor_id, k, axis=1)
    max_abs = np.abs(
        np.vstack([queries, tree.low[:1], tree.high[:1]]), dtype=np.float64
    ).max()
    if is_integer and dimensions * (2 * max_abs) ** 2 >= _LONG.max:
        queries = queries.astype(object)
    for batch in (
        slice(start, start + _QUERIES_PER_BATCH)
        for start in range(0, len(queries), _QUERIES_PER_BATCH)
    ):
        tree.search(
            queries[batch],
            scores[batch],
            ids[batch],
            query_ids[batch] if skip_own else None,
            METRICS[metric],
        )
    row, rank = np.nonzero((scores != floor) | (ids != floor_id))
    return pa.table(
        {
            "query_id": query_ids[row],
            "vec_id": ids[row, rank],
            "score": scores[row, rank],
        }
    )


def _to_matrix(vectors: pa.ChunkedArray, dimensions: int) -> np.ndarray:
    vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), dimensions), values.dtype)
    matrix[ragged_range(vectors.value_lengths().to_numpy())] = values
    return matrix


def _deserialize_tree(shard: pa.Table, dimensions: int, dtype: np.dtype) -> KDTree:
    serialized = shard.to_pylist()[0]
    sizes, ids = (
        np.frombuffer(serialized[name], np.int64) for name in ("sizes", "ids")
    )
    low, high = (
        np.frombuffer(serialized[name], dtype).reshape(-1, dimensions)
        for name in ("low", "high")
    )
    points = np.frombuffer(serialized["points"], dtype).reshape(
        len(sizes), -1, dimensions
    )
    return KDTree(low, high, sizes, ids.reshape(len(sizes), -1), points)
