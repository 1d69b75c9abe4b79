"""Map-side edge contraction for connected components, applied within each partition."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BATCHES_PER_CHUNK = 200


def connected_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node in ``range(n_nodes)`` with the smallest node in its component, given edges (src, dst)."""
    root = np.arange(n_nodes)
    while np.any(root[src] != root[dst]):
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while np.any(root != root[root]):
            root = root[root]
    return root


def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each chunk's (node, parent) edges with one edge from each non-root node to its component's smallest node."""
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        edges = pa.Table.from_batches(chunk)
        nodes = pc.unique(
            pa.chunked_array(edges["node"].chunks + edges["parent"].chunks)
        ).sort()
        src, dst = (
            pc.index_in(edges[column], nodes).to_numpy()
            for column in ("node", "parent")
        )
        root = connected_components(len(nodes), src, dst)
        children = np.flatnonzero(root != np.arange(len(nodes)))
        yield pa.record_batch(
            {"node": nodes.take(children), "parent": nodes.take(root[children])}
        )
