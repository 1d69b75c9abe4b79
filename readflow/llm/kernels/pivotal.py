"""Pivotal rounding within the nodes of a reduction tree."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa

from readflow.llm.kernels.arrays import rebatch_by_key

_ROUNDING_TOLERANCE = 1e-9
_OVERSIZE_FACTOR = 2


def pivotal_step(
    p: float, p_size: int, q: float, q_size: int, draw: float
) -> tuple[float, float]:
    """Transfer size-weighted probability mass between ``p`` and ``q`` until one of them is 0 or 1.

    ``draw`` is a uniform sample from [0, 1) that picks the direction. Both probabilities are preserved in
    expectation, and the expected word count ``p * p_size + q * q_size`` is preserved exactly.
    """
    gain = min((1 - p) * p_size, q * q_size)
    loss = min(p * p_size, (1 - q) * q_size)
    delta = gain if draw * (gain + loss) < loss else -loss
    return _snap_to_integer(p + delta / p_size), _snap_to_integer(q - delta / q_size)


def _snap_to_integer(p: float) -> float:
    return float(round(p)) if abs(p - round(p)) < _ROUNDING_TOLERANCE else p


def round_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Round ``fraction`` for all but at most one row per node. Each node's rows must be sorted by descending size."""
    for batch, node_offsets in rebatch_by_key(batches, "node"):
        column_names = "fraction", "size", "chance", "pool_chance"
        fractions, *other_columns = (
            batch[name].to_numpy().tolist() for name in column_names
        )
        for start, end in pairwise(node_offsets.tolist()):
            if undecided := [
                row for row in range(start, end) if 0 < fractions[row] < 1
            ]:
                _round_rows(undecided, fractions, *other_columns)
        yield batch.set_column(
            batch.schema.get_field_index("fraction"),
            "fraction",
            pa.array(fractions, pa.float64()),
        )


def _round_rows(
    rows: list[int],
    fractions: list[float],
    sizes: list[int],
    draws: list,
    pool_draws: list,
) -> None:
    """Round ``fractions`` in place by pairing each row with the pivot, the row that is still undecided.

    A long document would remain the pivot against any number of short ones, and rounding it last would miss the
    target by a wide margin. So when all rows start with the same probability, as in a leaf, an oversized pivot is
    paired with all remaining rows as a single pool.
    """
    pivot, *remaining = rows
    can_pool = all(fractions[row] == fractions[pivot] for row in remaining)
    pool_fraction = fractions[pivot]
    pool_size = sum(sizes[row] for row in remaining)
    for row in remaining:
        if can_pool:
            if sizes[pivot] > _OVERSIZE_FACTOR * sizes[row]:
                fractions[pivot], pool_fraction = pivotal_step(
                    fractions[pivot],
                    sizes[pivot],
                    pool_fraction,
                    pool_size,
                    pool_draws[row],
                )
            fractions[row], pool_size = pool_fraction, pool_size - sizes[row]
        fractions[pivot], fractions[row] = pivotal_step(
            fractions[pivot], sizes[pivot], fractions[row], sizes[row], draws[row]
        )
        pivot = row if 0 < fractions[row] < 1 else pivot
