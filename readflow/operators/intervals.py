"""Joins and unions of half-open intervals on contigs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readflow.operators.ordering import block_id, with_prefix_max

_FINEST_BIN_BITS = 12
_BITS_PER_LEVEL = 6


def overlap_join(
    df: DataFrame, regions: DataFrame, keys: Sequence[str] = ("contig",)
) -> DataFrame:
    """Join rows (``ref_start``, ``ref_end``) to the regions (``region_start``, ``region_end``) that they overlap.

    Adds ``overlap``, the number of shared bases. This is an equi-join on position bins, which reduces skew from hot
    contigs. Each region uses the smallest bin size at which it spans at most 65 bins, and rows are exploded only to
    the bin sizes in use. To avoid duplicates, a pair is kept only in the bin where its overlap begins.
    """
    length_bits = "length(bin(region_end - region_start - 1))"
    level = f"greatest({length_bits} - {_FINEST_BIN_BITS + 1}, 0) div {_BITS_PER_LEVEL}"
    regions = regions.where("region_end > region_start").withColumn(
        "_bits", F.expr(f"int({_FINEST_BIN_BITS} + {_BITS_PER_LEVEL} * ({level}))")
    )
    bin_bits = regions.agg(F.collect_set("_bits")).first()[0] or [_FINEST_BIN_BITS]

    def explode_bins(intervals: DataFrame, prefix: str) -> DataFrame:
        bins = f"sequence(shiftright({prefix}_start, _bits), shiftright({prefix}_end - 1, _bits))"
        return intervals.withColumn("_bin", F.explode(F.expr(bins)))

    df = df.where("ref_end > ref_start").withColumn(
        "_bits", F.explode(F.lit(sorted(bin_bits)))
    )
    return (
        explode_bins(df, "ref")
        .join(explode_bins(regions, "region"), [*keys, "_bits", "_bin"])
        .withColumn(
            "overlap",
            F.expr("least(ref_end, region_end) - greatest(ref_start, region_start)"),
        )
        .where(
            "overlap > 0 AND _bin = shiftright(greatest(ref_start, region_start), _bits)"
        )
        .drop("_bits", "_bin")
    )


def make_disjoint_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return non-overlapping regions that cover exactly the same positions as each group's input regions."""
    longest_per_start = intervals.groupBy(*keys, "region_start").agg(
        F.max("region_end").alias("region_end")
    )
    with_max_end = with_prefix_max(
        longest_per_start,
        keys,
        block_id("region_start"),
        ["region_start"],
        reached="region_end",
    )
    trimmed = with_max_end.selectExpr(
        *keys, "greatest(region_start, reached) AS region_start", "region_end"
    )
    return trimmed.where("region_end > region_start")


def covered_length_sql(intervals: str) -> str:
    """Return SQL for the number of distinct positions covered by an array of (start, end) intervals."""
    return f"""aggregate(sort_array({intervals}), named_struct('total', 0L, 'reached', bigint(NULL)),
        (so_far, x) -> named_struct(
            'total', so_far.total + greatest(x.end - greatest(x.start, so_far.reached), 0),
            'reached', greatest(so_far.reached, x.end)),
        so_far -> so_far.total)"""
