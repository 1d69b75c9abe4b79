"""Read slicing, so that each candidate carries only the bases it needs.

The number of candidates grows with read length, so copying the full sequence to each would have quadratic cost.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache, reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from readflow.functions.arithmetic import to_column_map
from readflow.functions.bases import orient_interval
from readflow.operators.reference import TILE_SIZE
from readflow.sources.storage import materialize

FIRST_FLANK = 2048
_FLANK_GROWTH = 8


@lru_cache(maxsize=32)
def read_sizes(reads: DataFrame) -> Row:
    """Return the total base count (``n_bases``) and maximum length (``longest``) of materialized reads."""
    return reads.selectExpr(
        "coalesce(sum(read_len), 0) AS n_bases", "coalesce(max(read_len), 0) AS longest"
    ).first()


def join_read_slices(df: DataFrame, reads: DataFrame) -> DataFrame:
    """Join ``df`` to ``reads``, slicing ``seq`` from ``piece_start`` to ``piece_end`` in oriented read coordinates."""
    tiled_reads = reads.withColumn(
        "seq", F.regexp_extract_all("seq", F.lit(f".{{1,{TILE_SIZE}}}"), 0)
    )
    start, end = orient_interval("piece_start", "piece_end")
    first_tile = f"int({start} div {TILE_SIZE})"
    last_tile = f"int({end} div {TILE_SIZE})"
    covering_seq = (
        f"array_join(slice(seq, {first_tile} + 1, {last_tile} - {first_tile} + 1), '')"
    )
    read_slice = F.expr(
        f"substr({covering_seq}, {start} % {TILE_SIZE} + 1, piece_end - piece_start)"
    )
    return df.join(tiled_reads, "read_id").withColumn("seq", read_slice)


def retry_with_wider_flanks(
    candidates: DataFrame,
    reads: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    stored: bool = False,
) -> DataFrame:
    """Apply ``transform`` to candidates whose read slice spans ``left`` to ``right`` plus a flank on each side.

    ``transform`` must set ``is_open`` on rows whose result could extend past either end of the slice. Those rows
    are retried with progressively wider flanks, so the output matches that of using the full read. If ``stored`` is
    set, candidates are first materialized to a scratch table even when the reads are short enough for one attempt.
    """

    def run_with_flank(df: DataFrame, flank: int) -> DataFrame:
        start = f"int(greatest(left - {flank}L, 0))"
        end = f"int(least(right + {flank}L, read_len))"
        return transform(
            df.withColumns(to_column_map(piece_start=start, piece_end=end))
        ).drop("piece_start", "piece_end")

    if read_sizes(reads).longest <= FIRST_FLANK:
        return run_with_flank(
            materialize(candidates, "candidates") if stored else candidates, FIRST_FLANK
        ).drop("is_open")
    candidates = materialize(
        candidates.withColumn("candidate_id", F.monotonically_increasing_id()),
        "candidates",
    )
    results, flank = [], FIRST_FLANK
    while True:
        results.append(materialize(run_with_flank(candidates, flank), "attempts"))
        unfinished = results[-1].where("is_open")
        if unfinished.isEmpty():
            return (
                reduce(DataFrame.unionByName, results)
                .where("NOT is_open")
                .drop("is_open", "candidate_id")
            )
        candidates, flank = (
            candidates.join(unfinished, "candidate_id", "left_semi"),
            flank * _FLANK_GROWTH,
        )
