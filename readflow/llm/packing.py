"""Pack document pieces into fixed-capacity sequences using bulk-synchronous best-fit bin packing.

Best-fit decreasing processes pieces from longest to shortest and puts each into the smallest gap (a sequence's free
space) that fits it. This module places many pieces in parallel, over a few passes:

1. Unassigned pieces and the gaps of open sequences are range-sorted together by descending size, with gaps before
   pieces of equal size. A piece's best-fit gap is then the nearest preceding one.
2. Conflicts over a gap are resolved by rank, as in bracket matching: the first piece takes the gap, the second takes
   the gap before it, and so on. A row's nesting *depth* is a running sum, so all pieces are matched at once: a
   piece's gap is the previous row at the same depth. Each depth has at most two rows per size, regardless of how
   many pieces share a length.
3. Gap sizes are updated, unmatched pieces carry over, and only as many sequences are opened as are provably needed.

A gap that fits the longest unassigned piece several times accepts that many pieces in one pass. Rows stay in Spark
throughout; each pass only collects one count per size and sort partition to initialize the running sums.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from readflow.functions.arithmetic import to_column_map, to_aliased_columns
from readflow.sources.storage import materialize, scratch_scope

# Large pieces (at most this many fit in a sequence) are placed first so that shorter ones cannot take their gaps.
_LARGE_CLASSES = 5
_PARTITION_SHIFT = (
    33  # monotonically_increasing_id stores the partition id above this many bits
)


class Run(NamedTuple):
    """Consecutive rows of the sorted table that have the same size and are all pieces or all gaps."""

    first: int
    n_rows: int
    size: int
    is_gap: bool


def pack(
    pieces: DataFrame,
    capacity: int = 2048,
    rank_by: tuple[str, ...] = ("doc_id", "piece"),
) -> DataFrame:
    """Bin-pack ``pieces`` by ``length``, adding a zero-based ``sequence_id`` and an ``offset`` within the sequence.

    Pieces within a sequence are contiguous. Ties in length are broken by a hash of the ``rank_by`` columns, which
    makes the result independent of the partitioning and spreads adjacent documents across sequences. Duplicate rows
    are placed separately. A row whose length is null, below 1 or above the capacity is kept with nulls in both
    columns. Empty input produces empty output.
    """
    spark = pieces.sparkSession
    sort_columns = to_aliased_columns(
        size="try_cast(length AS int)",
        rank=F.xxhash64(*rank_by),
        id="monotonically_increasing_id()",
    )
    indexed_pieces = materialize(
        pieces.select(F.struct("*").alias("row"), *sort_columns), "pieces"
    )
    state_df = indexed_pieces.where(F.col("size").between(1, capacity)).selectExpr(
        "size",
        "false AS is_gap",
        "rank",
        "id",
        "bigint(NULL) AS sequence_id",
        "bigint(NULL) AS offset",
    )
    with scratch_scope(spark) as persist_result:
        passes, n_sequences = [], 0
        while True:
            passes.append(materialize(_sort_with_position(state_df), "packing"))
            unassigned = passes[-1].where("sequence_id IS NULL")
            runs = _collect_runs(unassigned)
            if all(run.is_gap for run in runs):
                break
            max_length = max(run.size for run in runs if not run.is_gap)
            runs = [
                run
                for run in runs
                if run.size >= _min_eligible_length(max_length, capacity)
            ]
            n_new = min_sequences_needed(runs, capacity)
            new_gaps = spark.range(n_sequences, n_sequences + n_new).selectExpr(
                f"{capacity} AS size",
                "true AS is_gap",
                "id AS rank",
                "id",
                f"id - {n_sequences + n_new} AS position",
            )
            n_sequences += n_new
            depths = spark.createDataFrame(
                _compute_depths([Run(-n_new, n_new, capacity, True), *runs], max_length)
            )
            state_df = _apply_matches(
                _match_pieces_to_gaps(
                    unassigned.select(*new_gaps.columns).unionByName(new_gaps), depths
                ),
                capacity,
            )
        assigned = reduce(DataFrame.unionByName, passes).where(
            "sequence_id IS NOT NULL"
        )
        assignments = persist_result(
            assigned.select("id", "sequence_id", "offset"), "places"
        )
    row = (
        F.col("row")
        .withField("sequence_id", F.col("sequence_id"))
        .withField("offset", F.col("offset"))
    )
    return (
        indexed_pieces.join(assignments, "id", "left")
        .select(row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: its concatenated ``ids``, length, and per-piece doc_ids and offsets for masking."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.where("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), pieces)
        .selectExpr(
            "sequence_id",
            "length",
            "aggregate(pieces.ids, X'', (joined, more) -> concat(joined, more)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def min_sequences_needed(runs: list[Run], capacity: int) -> int:
    """Return a lower bound on the number of new sequences to open.

    For every size, the pieces of at least that size need both enough free space and enough slots.
    """
    sizes = np.arange(capacity + 1)
    counts = np.zeros((2, capacity + 1), np.int64)
    for run in runs:
        counts[int(run.is_gap), run.size] += run.n_rows
    n_pieces, n_gaps = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1]
    required_space, free_space = np.cumsum((counts * sizes)[:, ::-1], axis=1)[:, ::-1]
    shortfalls = [((required_space - free_space).max(), capacity)]
    shortfalls += [
        (n_pieces[size] - n_gaps[size::size].sum(), capacity // size)
        for size in np.flatnonzero(counts[0])
    ]
    return int(
        max(
            0,
            *(-(-shortfall // per_sequence) for shortfall, per_sequence in shortfalls),
        )
    )


def _min_eligible_length(max_length: int, capacity: int) -> int:
    per_sequence = capacity // max_length
    return capacity // (per_sequence + 1) + 1 if per_sequence <= _LARGE_CLASSES else 1


def _sort_with_position(df: DataFrame) -> DataFrame:
    sort_keys = [
        F.col("sequence_id").isNotNull(),
        F.desc("size"),
        F.desc("is_gap"),
        "rank",
        "id",
    ]
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return sorted_df.withColumn("position", F.monotonically_increasing_id())


def _collect_runs(unassigned: DataFrame) -> list[Run]:
    """Collect the runs to the driver. There are at most two per size, plus one per sort partition."""
    groups = unassigned.groupBy(
        F.shiftright("position", _PARTITION_SHIFT), "size", "is_gap"
    )
    runs = groups.agg(
        *to_aliased_columns(first="min(position)", n_rows="count(*)")
    ).select(*Run._fields)
    return sorted(Run(*run) for run in runs.collect())


def _compute_depths(runs: list[Run], max_length: int) -> pa.Table:
    """Compute each run's ``slots`` per row, starting depth (``before``) and minimum depth from its end on (``lowest``)."""
    first_position, n_rows, size, is_gap = (
        np.array(column) for column in zip(*(run for run in runs if run.n_rows))
    )
    slots = np.where(is_gap, np.maximum(size // max_length, 1), 1)
    depth_delta = np.where(is_gap, slots, -1) * n_rows
    end_depth = np.cumsum(depth_delta)
    join_keys = {
        "part": first_position >> _PARTITION_SHIFT,
        "size": size.astype(np.int32),
        "is_gap": is_gap,
    }
    min_depth = np.minimum.accumulate(end_depth[::-1])[::-1]
    return pa.table(
        {
            **join_keys,
            "first": first_position,
            "slots": slots,
            "before": end_depth - depth_delta,
            "lowest": min_depth,
        }
    )


def _match_pieces_to_gaps(df: DataFrame, depths: DataFrame) -> DataFrame:
    """Add a ``gap`` struct (id, size): the gap itself for gap rows, or the matched gap, if any, for pieces.

    Each gap is exploded into one row per slot that a piece reaches. Only its ``main`` row is returned.
    """
    top_depth_sql = (
        "before + if(is_gap, (position - first + 1) * slots, first - position)"
    )
    slot_depths_sql = "if(is_gap, if(top > lowest, sequence(greatest(top - slots, lowest) + 1, top), NULL), array(top))"
    slots = (
        df.withColumn("part", F.shiftright("position", _PARTITION_SHIFT))
        .join(F.broadcast(depths), ["part", "size", "is_gap"], "left")
        .withColumn("top", F.expr(top_depth_sql))
        .withColumn("depth", F.explode_outer(F.expr(slot_depths_sql)))
        .withColumns(
            to_column_map(
                main="depth IS NULL OR depth = top",
                alone="if(depth IS NULL, position, NULL)",
            )
        )
    )
    current_gap = F.when(F.col("is_gap"), F.struct("id", "size"))
    gap = F.coalesce(
        current_gap,
        F.lag(current_gap).over(
            Window.partitionBy("depth", "alone").orderBy("position")
        ),
    )
    return slots.select(
        "size", "is_gap", "rank", "id", "position", "main", gap.alias("gap")
    ).where("main")


def _apply_matches(matched: DataFrame, capacity: int) -> DataFrame:
    """Assign each matched piece its sequence id and offset, and subtract its length from the gap."""
    df = matched.withColumns(
        to_column_map(
            alone="if(gap IS NULL, position, NULL)", takes="if(is_gap, 0, size)"
        )
    )
    sequence_window = Window.partitionBy("gap.id", "alone").orderBy("position")
    total_length, cumulative_length = (
        F.sum("takes").over(
            sequence_window.rowsBetween(Window.unboundedPreceding, frame_end)
        )
        for frame_end in (Window.unboundedFollowing, Window.currentRow)
    )
    columns = to_aliased_columns(
        size="int(if(is_gap, size - taken, size))",
        sequence_id="if(is_gap, NULL, gap.id)",
        offset=f"if(is_gap, NULL, {capacity} - gap.size + taken_so_far - takes)",
    )
    with_totals = df.withColumns(
        {"taken": total_length, "taken_so_far": cumulative_length}
    )
    return with_totals.select("is_gap", "rank", "id", *columns).where("size > 0")
