"""Resample sources to target mixture weights using pivotal dependent rounding.

If a source's target is 1.4 times its size, each document gets one copy, plus a second with probability 0.4.
Independent Bernoulli sampling would miss the target by about the square root of the document count. The pivotal
method (Deville and Tillé, "Unequal probability sampling without replacement through a splitting method", 1998)
instead randomly transfers probability between two undecided documents until one of them reaches 0 or 1. Transfers
are weighted by size, so the expected word count never changes.

A source's documents are hash-partitioned into the leaves of a reduction tree. Each node passes at most one undecided
document to its parent, so a source of any size is spread over many tasks and ends with at most one undecided document.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readflow.functions.arithmetic import to_column_map, to_aliased_columns
from readflow.llm.kernels import pivotal
from readflow.llm.text import (
    KEY_COLUMNS,
    document_key,
    wrap_rows_with_key,
    deduplicate_by_key,
    word_count,
)
from readflow.operators.ordering import with_sort_numbers
from readflow.sources.storage import materialize, scratch_scope

_PLAN_COLUMNS = ["doc_id", "size", "source_size", "target", "taken", "source", "copies"]


def weights_by_source(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> Column:
    """Build a ``weight`` expression that looks up each source by name, falling back to ``default_weight``."""
    cases = (
        F.when(F.col("source").eqNullSafe(F.lit(name)), float(weight))
        for name, weight in weights.items()
    )
    return F.coalesce(*cases, F.lit(float(default_weight)))


def plan_mix(
    docs: DataFrame,
    weight: Column,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = 1024,
) -> DataFrame:
    """Compute a copy count for each (doc_id, text, source) row so that per-source word counts follow the weights.

    ``weight`` is an expression over ``source``, ``source_size`` and ``source_no`` (zero-based, in code-point order,
    null last); a null or negative weight is treated as 0. A budget of ``share`` times the corpus word count is split
    across sources by weight. Each target is capped at ``max_copies`` times its source's size, and the excess is
    redistributed to the other sources by weight.

    Returns one row per input row: doc_id, size (in words), source_size, target (for the source), taken (sampled words
    across all copies), source and copies. Documents are never split. A source's last undecided document is rounded to
    the nearest integer, so the source misses its target by at most half a document. The result depends on ``seed``
    and ``fan_in`` (the average number of rows per tree node), but not on the partitioning.

    A null source is treated as a separate source. A text that is null or has no words has size 0 and is never sampled.
    Duplicate rows and rows with a null id are treated as regular documents. Empty input produces empty output.
    """
    return _build_plan(docs, weight, share, max_copies, seed, fan_in).select(
        *_PLAN_COLUMNS
    )


def mix(
    docs: DataFrame,
    weight: Column,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = 1024,
) -> DataFrame:
    """Replicate each row of ``docs``, unchanged, according to its copy count from ``plan_mix``.

    Rows with the same doc_id, text and source are deduplicated to one row, which gets the sum of their copy counts.
    """
    plan = _build_plan(docs, weight, share, max_copies, seed, fan_in)
    copy_counts = (
        plan.where("copies > 0")
        .groupBy(*KEY_COLUMNS)
        .agg(F.sum("copies").alias("copies"))
    )
    sampled_docs = deduplicate_by_key(
        wrap_rows_with_key(docs, "text", "source"), *KEY_COLUMNS
    ).join(copy_counts, KEY_COLUMNS)
    return sampled_docs.selectExpr("row", "explode(sequence(1, copies))").select(
        "row.*"
    )


def compute_source_targets(
    doc_sizes: DataFrame, weight: Column, share: float, max_copies: int
) -> DataFrame:
    """Aggregate (source, size) rows into one row per source with its source_no, source_size, n_docs and target.

    A target is the source's weight times a common scale factor, limited to its cap. Sources are numbered with a
    range-partitioned sort and the scale factor comes from aggregates, so there can be as many sources as documents.
    """
    source_totals = materialize(
        doc_sizes.groupBy("source").agg(
            *to_aliased_columns(source_size="sum(size)", n_docs="count(*)")
        ),
        "totals",
    )
    with_null_flag = source_totals.withColumn("is_unnamed", F.col("source").isNull())
    weighted_sources = (
        with_sort_numbers(with_null_flag, [], ["is_unnamed", "source"], "source_no")
        .withColumn(
            "weight", F.greatest(F.nanvl(weight.cast("double"), F.lit(0.0)), F.lit(0.0))
        )
        .withColumn("cap", F.expr(f"if(weight > 0, {max_copies} * source_size, 0)"))
    )
    weighted_sources = materialize(weighted_sources, "weights")
    target = F.least(
        F.col("cap").cast("double"),
        F.col("weight") * _solve_words_per_weight(weighted_sources, share),
    )
    return weighted_sources.select(
        "source", "source_no", "source_size", "n_docs", target.alias("target")
    )


def _solve_words_per_weight(weighted_sources: DataFrame, share: float) -> float:
    """Solve for words per unit of weight by water-filling: redistribute capped sources' excess until convergence."""
    scale = 0.0
    while True:
        is_capped = F.col("cap") <= F.col("weight") * scale
        remaining_words = share * F.sum("source_size") - F.sum(
            F.when(is_capped, F.col("cap")).otherwise(0)
        )
        next_scale = weighted_sources.agg(
            F.try_divide(remaining_words, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return scale
        scale = next_scale


def _build_plan(
    docs: DataFrame,
    weight: Column,
    share: float,
    max_copies: int,
    seed: int,
    fan_in: int,
) -> DataFrame:
    if fan_in < 2 or share < 0:
        raise ValueError("fan_in must be at least 2 and share at least 0")
    with scratch_scope(docs.sparkSession) as persist_result:
        doc_sizes = docs.select(
            *document_key("text", "source"),
            "doc_id",
            "source",
            word_count("text").alias("size"),
        )
        doc_sizes = materialize(doc_sizes, "sizes")
        source_targets = compute_source_targets(doc_sizes, weight, share, max_copies)
        max_source_docs = source_targets.agg(F.max("n_docs")).first()[0] or 0
        rate_columns = to_column_map(
            rate="if(size > 0, target / source_size, 0)",
            whole="floor(rate)",
            fraction="rate - whole",
        )
        undecided = (
            doc_sizes.join(
                source_targets.withColumnRenamed("source", "name"),
                F.expr("source <=> name"),
            )
            .withColumns(rate_columns)
            .drop("name", "rate")
        )
        decided = []
        for height in count(1):
            rounded = materialize(
                _round_level(undecided, height, fan_in, seed), "rounding"
            )
            if fan_in**height >= max_source_docs:
                break
            decided.append(rounded.where("fraction IN (0, 1)"))
            undecided = rounded.where("fraction NOT IN (0, 1)")
        count_columns = to_column_map(
            copies="int(whole + round(fraction))", taken="copies * size"
        )
        return persist_result(
            reduce(DataFrame.union, decided, rounded)
            .withColumns(count_columns)
            .select(*KEY_COLUMNS, *_PLAN_COLUMNS),
            "mix",
        )


def _round_level(df: DataFrame, height: int, fan_in: int, seed: int) -> DataFrame:
    """Round one level of the tree. Long documents are paired first, so the one left undecided tends to be short."""
    salted_hash = f"xxhash64({seed}L, {height}, key, variant, '{{}}')".format
    with_nodes = df.withColumns(
        to_column_map(
            node=f"shiftleft(source_no, 32) + pmod({salted_hash('node')}, ceil(n_docs / {fan_in**height}))",
            **{
                name: f"shiftrightunsigned({salted_hash(name)}, 11) / {1 << 53}D"
                for name in ("chance", "pool_chance")
            },
        )
    )
    sorted_df = with_nodes.repartition("node").sortWithinPartitions(
        "node", F.desc("size"), *KEY_COLUMNS
    )
    return sorted_df.mapInArrow(pivotal.round_nodes, with_nodes.schema).select(
        *df.columns
    )
