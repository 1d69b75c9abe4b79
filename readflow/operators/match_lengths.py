"""Compute the longest exact match covering each base, for any match length and occurrence count.

In sorted order, a suffix shares its longest common prefix with an adjacent suffix. One range-partitioned sort of all
suffixes therefore resolves every position, and the cost of a repeat is linear rather than quadratic in its copy
count. Equal suffixes are split across tasks by position.

Most matches are short, so suffixes are first sorted by their *heads*: fixed-length prefixes packed into one integer.
This resolves every base not covered by a shared head. Longer matches consist of shared heads, so only the regions
they cover are sorted again with full-length keys.

Suffixes with different first bases have no common prefix. Large sorts therefore run one pass per first base, and
only that pass's keys are on disk at any time.
"""

from __future__ import annotations

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readflow.functions.arithmetic import to_column_map, to_aliased_columns
from readflow.functions.bases import normalize
from readflow.kernels import suffixes
from readflow.kernels.batches import WORDS_PER_BATCH, apply_kernel
from readflow.kernels.spans import N
from readflow.kernels.suffixes import HEAD_LENGTH, MAX_LENGTH
from readflow.operators.reference import TILE_SIZE, build_overlapping_tiles
from readflow.session import repartition_for_compute, default_task_count
from readflow.sources.index import ReferenceIndex
from readflow.sources.storage import materialize, scratch_scope


class _SortConfig(NamedTuple):
    shortest: int
    longest: int
    key_type: str
    suffixes_per_task: int


_BY_HEADS = _SortConfig(1, HEAD_LENGTH, "bigint", 1_000_000)
_IN_FULL = _SortConfig(HEAD_LENGTH, MAX_LENGTH, "binary", 500_000)
_TILE = ["in_reference", "sequence_no", "tile"]
_MATCHES = "in_reference boolean, sequence_no bigint, tile bigint, matches array<int>"


def repeat_histogram(index: ReferenceIndex) -> DataFrame:
    """Count reference bases by ``match_len``, the length of the longest repeat covering them."""
    counts = _count_bases(
        _reference_tiles(index), 2 * index.size.n_bases, within_reference=True
    )
    totals = index.spark.range(1).selectExpr(
        "'reference' AS kind", f"{index.size.n_bases}L AS total"
    )
    return _densify_histogram(
        counts.withColumn("kind", F.lit("reference")), totals
    ).drop("kind")


def match_histogram(long_reads: DataFrame, index: ReferenceIndex) -> DataFrame:
    """Count read bases by ``kind`` and ``match_len``, the length of the longest reference match covering them."""
    reads = materialize(
        long_reads.select("long_id", "kind", normalize("seq").alias("seq")),
        "long-reads",
    )
    totals = reads.groupBy("kind").agg(F.sum(F.length("seq")).alias("total"))
    tiles = reads.selectExpr(
        "false AS in_reference",
        "long_id AS sequence_no",
        f"posexplode(regexp_extract_all(seq, '.{{1,{TILE_SIZE}}}', 0)) AS (tile, seq)",
    )
    n_suffixes = 2 * index.size.n_bases + (totals.agg(F.sum("total")).first()[0] or 0)
    counts = _count_bases(
        _reference_tiles(index).unionByName(tiles), n_suffixes, within_reference=False
    )
    read_kinds = reads.selectExpr("long_id AS sequence_no", "kind")
    return _densify_histogram(
        counts.where("NOT in_reference").join(read_kinds, "sequence_no"), totals
    )


def _reference_tiles(index: ReferenceIndex) -> DataFrame:
    contig_tiles = index.tiles.join(index.contigs, "contig")
    return contig_tiles.selectExpr(
        "true AS in_reference", "contig_no AS sequence_no", "tile", "seq"
    )


def _count_bases(
    tiles: DataFrame, n_suffixes: int, within_reference: bool
) -> DataFrame:
    """Count bases (``n_bases``) by sequence, tile and positive ``match_len``."""
    head_coverage = _compute_tile_coverage(
        tiles, n_suffixes, _BY_HEADS, within_reference
    )
    n_shared_sql = f"element_at(counts, {HEAD_LENGTH})"
    n_suffixes = (
        head_coverage.selectExpr(
            f"sum({n_shared_sql} * if(in_reference, 2, 1))"
        ).first()[0]
        or 0
    )
    full_coverage = _compute_tile_coverage(
        head_coverage.where(f"{n_shared_sql} > 0").drop("counts"),
        n_suffixes,
        _IN_FULL,
        within_reference,
    )
    coverage = head_coverage.withColumn(
        "counts", F.slice("counts", 1, HEAD_LENGTH - 1)
    ).unionByName(full_coverage)
    counts = coverage.selectExpr(
        *_TILE, "posexplode(counts) AS (shorter, n_bases)"
    ).where("n_bases > 0")
    return counts.selectExpr(*_TILE, "shorter + 1 AS match_len", "n_bases")


def _compute_tile_coverage(
    tiles: DataFrame, n_suffixes: int, sort: _SortConfig, within_reference: bool
) -> DataFrame:
    """Run one suffix sort and return the output of ``suffixes.cover_tiles``, deleting all intermediate data."""
    is_large = (
        n_suffixes
        > sort.suffixes_per_task * tiles.sparkSession.sparkContext.defaultParallelism
    )
    passes = [range(base, base + 1) for base in range(N)] if is_large else [range(N)]

    def run_pass(initials: range) -> DataFrame:
        pass_suffixes = _generate_suffixes(tiles, sort, within_reference, initials)
        return _find_matches(
            pass_suffixes, n_suffixes // len(passes), sort, within_reference
        )

    with scratch_scope(tiles.sparkSession) as materialize_result:
        matches = reduce(DataFrame.unionByName, map(run_pass, passes))
        tile_matches = (
            repartition_for_compute(matches, *_TILE)
            .groupBy(*_TILE)
            .agg(*to_aliased_columns(matches="flatten(collect_list(matches))"))
        )
        coverage = apply_kernel(
            tile_matches.join(tiles.hint("merge"), _TILE),
            suffixes.cover_tiles,
            "counts array<int>, seq string",
            consumes=["matches"],
            at_once=WORDS_PER_BATCH,
            tile_size=TILE_SIZE,
            cap=sort.longest,
        )
        return materialize_result(coverage, "covered-tiles")


def _generate_suffixes(
    tiles: DataFrame, sort: _SortConfig, within_reference: bool, initials: range
) -> DataFrame:
    """Generate the tiles' suffix keys. ``position`` is -1 for suffixes that serve only as match targets."""
    sequences = tiles.selectExpr(
        "struct(in_reference, sequence_no) AS contig", "tile", "seq"
    )
    keys = apply_kernel(
        build_overlapping_tiles(sequences, sort.longest)
        .select("*", "contig.*")
        .drop("contig"),
        suffixes.suffix_keys,
        f"key {sort.key_type}, position bigint, flipped boolean",
        consumes=["seq", "origin", "own_start", "own_end"],
        at_once=WORDS_PER_BATCH,
        shortest=sort.shortest,
        longest=sort.longest,
        initials=initials,
    )
    is_query_sql = (
        "NOT flipped"
        if within_reference
        else f"NOT in_reference OR {sort.longest < MAX_LENGTH}"
    )
    return keys.selectExpr(
        "in_reference",
        "sequence_no",
        "key",
        f"if({is_query_sql}, position, -1) AS position",
    )


def _find_matches(
    all_suffixes: DataFrame, n_suffixes: int, sort: _SortConfig, within_reference: bool
) -> DataFrame:
    """Return per-tile ``matches`` arrays that include the longest match starting at each position."""
    kernel_kwargs = {
        "longest": sort.longest,
        "within_reference": within_reference,
        "tile_size": TILE_SIZE,
    }
    n_partitions = max(
        default_task_count(all_suffixes.sparkSession),
        n_suffixes // sort.suffixes_per_task,
    )
    partitioned_df = all_suffixes.repartitionByRange(
        n_partitions, "key", "sequence_no", "position"
    )
    sorted_df = partitioned_df.sortWithinPartitions("key").withColumn(
        "block", F.spark_partition_id()
    )
    output_schema = f"{_MATCHES}, key {sort.key_type}, position bigint, block int"
    block_results = materialize(
        sorted_df.mapInArrow(
            partial(suffixes.match_block, **kernel_kwargs), output_schema
        ),
        "suffix-matches",
    )

    boundary_suffixes = block_results.where("matches IS NULL").drop("tile", "matches")
    cross_block_matches = (
        boundary_suffixes.unionByName(_find_neighbour_block_keys(boundary_suffixes))
        .groupBy("block")
        .applyInArrow(
            lambda block: suffixes.find_nearest_matches(
                block.sort_by("key"), **kernel_kwargs
            )[0],
            _MATCHES,
        )
    )
    return (
        block_results.where("matches IS NOT NULL")
        .select(*cross_block_matches.columns)
        .unionByName(cross_block_matches)
    )


def _find_neighbour_block_keys(boundary_suffixes: DataFrame) -> DataFrame:
    """Find each block's nearest reference and read keys among the boundary suffixes of the other blocks."""
    bound_exprs, neighbour_exprs = {}, []
    for in_reference in ("true", "false"):
        for agg_name, order in (("max", "block"), ("min", "block DESC")):
            bound_exprs[f"{agg_name}_{in_reference}"] = (
                f"{agg_name}(if(in_reference = {in_reference}, key, NULL))"
            )
            preceding_window = f"OVER (ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
            neighbour_exprs.append(
                f"struct({in_reference} AS in_reference, {agg_name}({agg_name}_{in_reference}) {preceding_window} AS key)"
            )
    # Unpartitioned windows are safe here because the input has only one row per sort task.
    neighbours = (
        boundary_suffixes.groupBy("block")
        .agg(*to_aliased_columns(**bound_exprs))
        .selectExpr("block", f"array({', '.join(neighbour_exprs)}) AS nearest")
    )
    return neighbours.selectExpr(
        "block", "0L AS sequence_no", "-1L AS position", "inline(nearest)"
    ).dropna(subset="key")


def _densify_histogram(counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Zero-fill missing lengths for each kind. Length 0 counts the bases in ``total`` that no match covers."""
    covered_counts = counts.groupBy("kind", "match_len").agg(
        F.sum("n_bases").alias("covered")
    )
    uncovered_sql = "total - coalesce(sum(covered) OVER (PARTITION BY kind), 0)"
    return (
        totals.withColumn("match_len", F.expr(f"explode(sequence(0, {MAX_LENGTH}))"))
        .join(covered_counts, ["kind", "match_len"], "left")
        .withColumns(
            to_column_map(
                n_bases=f"if(match_len = 0, {uncovered_sql}, coalesce(covered, 0))"
            )
        )
        .select("kind", "match_len", "n_bases")
    )
