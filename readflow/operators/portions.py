"""Alignment of reads in sequential batches (portions), to limit the disk space used by seeds and candidates.

A repetitive read has seeds at every repeat copy, so a job's seed count grows with the product of its read and
reference sizes. The seed count of a single portion grows only with their sum.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readflow.operators.mates import TEMPLATE_KEY
from readflow.operators.pieces import read_sizes
from readflow.operators.repeats import count_repeat_seeds
from readflow.options import SearchOptions
from readflow.sources.index import ReferenceIndex
from readflow.sources.storage import scratch_scope

# Each portion rescans the index, so it must be large enough to amortize that cost.
_SMALLEST_PORTION = 4_000_000
_BASES_PER_SEED = 8


def split_reads_into_portions(
    reads: DataFrame, index: ReferenceIndex, options: SearchOptions
) -> list[DataFrame]:
    """Split materialized reads into portions based on their seed count in frequent repeats, keeping mates together."""
    n_bases = read_sizes(reads).n_bases
    target_size = target_portion_size(n_bases, index)
    max_kmer_count = (
        index.kmers(options.seed_length, options.max_occurrences)
        .frequent.agg(F.max("n_occ"))
        .first()[0]
    )
    if n_bases * (max_kmer_count or 0) <= target_size:
        return [reads]
    return split_groups_into_portions(
        reads,
        TEMPLATE_KEY,
        count_repeat_seeds(reads, index, options, TEMPLATE_KEY),
        target_size,
    )


def target_portion_size(n_bases: int, index: ReferenceIndex) -> int:
    """Return the target number of seeds per portion for a job whose reads total ``n_bases``."""
    return max(_SMALLEST_PORTION, (n_bases + index.size.n_bases) // _BASES_PER_SEED)


def split_groups_into_portions(
    df: DataFrame, keys: Sequence[str], seed_counts: DataFrame, target_size: int
) -> list[DataFrame]:
    """Hash-partition a materialized DataFrame by ``keys`` into portions of about ``target_size`` seeds.

    ``seed_counts`` provides ``n_seeds`` for each group.
    """
    # Cap each group's count, since even an oversized group occupies only one portion.
    n_portions = ceil(
        (seed_counts.selectExpr(f"sum(least(n_seeds, {target_size}))").first()[0] or 0)
        / target_size
    )
    if n_portions <= 1:
        return [df]
    portion_id = F.pmod(F.xxhash64(*keys), F.lit(n_portions))
    return [df.where(portion_id == i) for i in range(n_portions)]


def materialize_portions(
    transform: Callable[..., DataFrame], label: str, *portions: Sequence[DataFrame]
) -> list[DataFrame]:
    """Apply ``transform`` to each portion and materialize the result, deleting intermediate data between portions."""
    results = []
    for inputs in zip(*portions):
        with scratch_scope(inputs[0].sparkSession) as materialize_result:
            results.append(materialize_result(transform(*inputs), label))
    return results


def process_in_portions(
    transform: Callable[..., DataFrame], label: str, *portions: Sequence[DataFrame]
) -> DataFrame:
    """Union the results of ``materialize_portions``, skipping materialization if there is only one portion."""
    results = (
        materialize_portions(transform, label, *portions)
        if len(portions[0]) > 1
        else map(transform, *portions)
    )
    return reduce(DataFrame.unionByName, results)
