"""Helpers for applying a kernel to the Arrow batches of a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Pairs of (input row index for each output row, new columns by name).
KernelOutput = Iterator[tuple[np.ndarray, dict[str, np.ndarray | pa.Array]]]

# Kernels allocate several per-base arrays, so batches of long sequences are split into slices of this size.
_BASES_PER_BATCH = 1 << 22
# Kernels that emit one row per base need about 200 bytes per row, so they use smaller slices.
WORDS_PER_BATCH = 1 << 17


def apply_kernel(
    df: DataFrame,
    kernel: Callable[..., KernelOutput],
    returns: str,
    consumes: Sequence[str] = (),
    at_once: int = _BASES_PER_BATCH,
    group_by: str | None = None,
    order: Sequence[str] = (),
    **settings,
) -> DataFrame:
    """Call ``kernel(batch, **settings)`` on every batch and add the columns declared in the DDL schema ``returns``.

    A kernel may emit any number of rows per input row. Input columns pass through, except those in ``consumes``.
    Each call receives about ``at_once`` bases. If ``group_by`` is set, calls receive complete groups instead, each
    sorted ascending by the SQL expressions in ``order``. ``group_by`` must be an integer column by which ``df``
    is already partitioned.
    """
    added_schema = StructType.fromDDL(returns)
    added_types = {field.name: to_arrow_type(field.dataType) for field in added_schema}
    passthrough_cols = [
        name for name in df.columns if name not in {*consumes, *added_types}
    ]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slices = (
            batch_slice
            for input_batch in batches
            for batch_slice in split_batch(input_batch, at_once)
        )
        for batch in _rebatch_by_key(slices, group_by) if group_by else slices:
            for rows, columns in kernel(batch, **settings):
                arrays = [batch[name].take(rows) for name in passthrough_cols]
                arrays += [
                    pa.array(columns[name]).cast(data_type)
                    for name, data_type in added_types.items()
                ]
                yield pa.RecordBatch.from_arrays(
                    arrays, names=[*passthrough_cols, *added_types]
                )

    input_df = (
        df.sortWithinPartitions(group_by, *map(F.expr, order)) if group_by else df
    )
    return input_df.mapInArrow(
        process_partition,
        StructType(
            [df.schema[name] for name in passthrough_cols] + added_schema.fields
        ),
    )


def _rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that no group spans two batches."""
    pending = []
    for batch in batches:
        (keys,) = to_int_arrays(batch, key)
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending[0][key][0] != batch[key][0]):
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


def split_batch(
    batch: pa.RecordBatch, at_once: int = _BASES_PER_BATCH
) -> Iterator[pa.RecordBatch]:
    """Split the batch into slices of about ``at_once`` bytes of string data."""
    row_sizes = np.zeros(batch.num_rows, np.int64)
    for column in batch.columns:
        if pa.types.is_string(column.type) or pa.types.is_large_string(column.type):
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        np.diff((np.cumsum(row_sizes) - row_sizes) // at_once, prepend=-1)
    )
    for start, end in zip(starts, [*starts[1:], batch.num_rows]):
        yield batch.slice(start, end - start)


def to_int_arrays(
    batch: pa.RecordBatch | pa.StructArray, *names: str
) -> list[np.ndarray]:
    """Convert the named integer columns to int64 arrays. The columns must not contain nulls."""
    columns = (
        batch.field(name) if isinstance(batch, pa.StructArray) else batch[name]
        for name in names
    )
    return [column.to_numpy().astype(np.int64) for column in columns]


def is_reverse(batch: pa.RecordBatch) -> np.ndarray:
    """Return a boolean mask of the rows on the reverse strand."""
    return pc.equal(batch["strand"], "-").to_numpy(zero_copy_only=False)
