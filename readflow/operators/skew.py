"""Helpers for joining rows to their group aggregates when group sizes are skewed.

Adaptive query execution (AQE) splits a skewed join key only if both sides read directly from a shuffle. A DataFrame
that was just aggregated by the join keys does not, so a plain join would send the entire skewed group to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readflow.functions.arithmetic import to_aliased_columns
from readflow.session import default_task_count


def with_group_summary(
    df: DataFrame, keys: Sequence[str], salt_by: Sequence[str], **aggregates: str
) -> DataFrame:
    """Add per-group SQL ``aggregates`` to each row, using a salted join instead of a window function.

    Rows are salted with a hash of the ``salt_by`` columns. Each group's aggregates are replicated only to the salt
    values present in that group, so small groups add no overhead. The keys must not be null.
    """
    salted = df.withColumn(
        "_salt",
        F.pmod(F.xxhash64(*salt_by), F.lit(default_task_count(df.sparkSession))),
    )
    summaries = salted.groupBy(*keys).agg(
        *to_aliased_columns(**aggregates, _salt="collect_set(_salt)")
    )
    replicated_summaries = summaries.withColumn("_salt", F.explode("_salt"))
    return salted.join(replicated_summaries, [*keys, "_salt"]).select(
        *df.columns, *aggregates
    )


def repartition_for_skew_join(summary: DataFrame) -> DataFrame:
    """Add a shuffle after an aggregation so that AQE can split skewed keys in a downstream join."""
    return summary.hint("rebalance")
