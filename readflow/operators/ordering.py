"""Running totals and row numbers over groups of any size.

A window over a whole run, file or contig would execute in a single task. Instead, each group is split into ordered
blocks: one window runs within each block, and a second runs over one summary row per block.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from readflow.functions.arithmetic import to_column_map
from readflow.session import estimate_task_count
from readflow.sources.storage import materialize

BLOCK_BITS = 16


def block_id(ordinal_col: str) -> Column:
    """Return the block ID for a record number, line number or position. Each block covers a contiguous range."""
    return F.shiftright(ordinal_col, BLOCK_BITS)


def with_prefix_sums(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order: Sequence[str],
    **exprs: str,
) -> DataFrame:
    """Add one column per named SQL expression, holding its exclusive prefix sum within the group.

    ``block`` must be non-decreasing in ``order``, and neither it nor the keys may be null.
    """
    return _prefix_scan(
        df, keys, block, order, exprs, F.sum, "coalesce({0}, 0) + coalesce({1}, 0)"
    )


def with_prefix_max(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order: Sequence[str],
    **exprs: str,
) -> DataFrame:
    """Like ``with_prefix_sums``, but add the maximum over preceding rows (null for a group's first row)."""
    return _prefix_scan(df, keys, block, order, exprs, F.max, "greatest({0}, {1})")


def _prefix_scan(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order: Sequence[str],
    exprs: dict[str, str],
    agg_func: Callable[[Column | str], Column],
    combine_template: str,
) -> DataFrame:
    preceding_frame = (Window.unboundedPreceding, -1)
    preceding_blocks = (
        Window.partitionBy(*keys).orderBy("_block").rowsBetween(*preceding_frame)
    )
    preceding_rows = (
        Window.partitionBy(*keys, "_block")
        .orderBy(*order)
        .rowsBetween(*preceding_frame)
    )

    values_df = df.withColumns(to_column_map(_block=block, **exprs))
    block_summaries = values_df.groupBy(*keys, "_block").agg(
        *(agg_func(name).alias(name) for name in exprs)
    )
    block_prefix_cols = (
        agg_func(name).over(preceding_blocks).alias(f"_{name}") for name in exprs
    )
    return (
        values_df.withColumns(
            {name: agg_func(name).over(preceding_rows) for name in exprs}
        )
        .join(
            block_summaries.select(*keys, "_block", *block_prefix_cols),
            [*keys, "_block"],
        )
        .withColumns(
            {name: F.expr(combine_template.format(name, f"_{name}")) for name in exprs}
        )
        .select(*df.columns, *exprs)
    )


def with_row_numbers(
    df: DataFrame, keys: Sequence[str], ordinal_col: str, output_col: str
) -> DataFrame:
    """Add consecutive zero-based row numbers per group, ordered by an integer column that may have gaps."""
    return with_prefix_sums(
        df, keys, block_id(ordinal_col), [ordinal_col], **{output_col: "1"}
    )


def with_sort_numbers(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Add consecutive zero-based row numbers per group for any total order, using one range-partitioned sort."""
    sorted_df = df.repartitionByRange(
        estimate_task_count(df), *keys, *order
    ).sortWithinPartitions(*keys, *order)
    return with_scan_numbers(
        sorted_df.withColumn("piece", F.spark_partition_id()), keys, output_col
    )


def with_scan_numbers(df: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """Number each group's rows in their current order. Each ``piece`` of a group must be contiguous in one partition.

    The rows are materialized with their row IDs because the IDs are non-deterministic. Only one
    count per piece is shuffled.
    """
    indexed_df = materialize(
        df.withColumn("_row_id", F.monotonically_increasing_id()), "numbered"
    )
    preceding_pieces = (
        Window.partitionBy(*keys)
        .orderBy("piece")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    piece_summaries = indexed_df.groupBy(*keys, "piece").agg(
        F.min("_row_id").alias("first_id"), F.count("*").alias("n_rows")
    )
    offset = F.coalesce(F.sum("n_rows").over(preceding_pieces), F.lit(0)) - F.col(
        "first_id"
    )
    joined_df = indexed_df.join(
        piece_summaries.select(*keys, "piece", offset.alias("_shift")), [*keys, "piece"]
    )
    return joined_df.withColumn(output_col, F.expr("_row_id + _shift")).drop(
        "piece", "_row_id", "_shift"
    )
