"""Seed generation for read regions that consist only of frequent k-mers.

Joining each frequent k-mer to all of its occurrences would produce one row per base and repeat copy. A match is fully
determined by its first and last k-mer, though, and a k-mer's flanking bases show whether it is such an endpoint. The
index therefore groups occurrences into *contexts* by flanking bases, and a read k-mer is joined only to the positions
of contexts where a match starts or ends. This finds every match at every copy with two rows each, regardless of length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readflow.functions.arithmetic import to_column_map
from readflow.operators.kmers import CONTEXT_KEY, LEADS_INTO_REPEAT, read_kmers
from readflow.operators.seeds import SEED_COLUMNS, with_diagonals
from readflow.operators.skew import repartition_for_skew_join
from readflow.options import SearchOptions
from readflow.session import repartition_for_compute
from readflow.sources.index import ReferenceIndex

_STOPS = {
    f"stops_{side}": f"ref_{side} - {side} != {LEADS_INTO_REPEAT}"
    for side in ("before", "after")
}


def find_repeat_seeds(
    reads: DataFrame, index: ReferenceIndex, options: SearchOptions
) -> DataFrame:
    """Find all maximal runs of consecutive shared k-mers above the occurrence cap.

    The result includes each read's ``repeat_frac`` and is partitioned by read.
    """
    k = options.seed_length
    seed_columns = [*SEED_COLUMNS[:-1], "repeat_frac"]
    contexts, positions = index.repeat_contexts(k, options.max_occurrences)
    endpoints = (
        _frequent_windows(reads, index, options)
        .join(contexts, "kmer")
        .withColumns(to_column_map(**_STOPS))
        .where("stops_before OR stops_after")
        .join(positions, CONTEXT_KEY)
    )
    endpoints = with_diagonals(endpoints, k).selectExpr(
        *seed_columns,
        "if(ref_flipped, stops_after, stops_before) AS is_first",
        "if(ref_flipped, stops_before, stops_after) AS is_last",
    )
    next_offset = "lead(offset) OVER (PARTITION BY read_id, contig, strand, diagonal ORDER BY offset)"
    return (
        repartition_for_compute(endpoints, "read_id")
        .withColumn("n_bases", F.expr(f"if(is_last, 0, {next_offset} - offset) + {k}"))
        .where("is_first")
        .select(*seed_columns, "n_bases")
    )


def count_repeat_seeds(
    reads: DataFrame, index: ReferenceIndex, options: SearchOptions, keys: Sequence[str]
) -> DataFrame:
    """Count the seeds that ``find_repeat_seeds`` would return, without generating them.

    Returns ``n_seeds`` for each group of reads that has any.
    """
    _, positions = index.repeat_contexts(options.seed_length, options.max_occurrences)
    contexts = positions.groupBy("kmer", "ref_before", "ref_after").agg(
        F.count("*").alias("n_places")
    )
    windows = read_kmers(
        reads.select(*keys, "seq"),
        options.seed_length,
        "kmer bigint, before tinyint, after tinyint",
    )
    endpoints = windows.join(repartition_for_skew_join(contexts), "kmer").withColumns(
        to_column_map(**_STOPS)
    )
    return endpoints.groupBy(*keys).agg(
        F.expr(
            "sum(n_places * (int(stops_before) + int(stops_after))) div 2 AS n_seeds"
        )
    )


def _frequent_windows(
    reads: DataFrame, index: ReferenceIndex, options: SearchOptions
) -> DataFrame:
    """Return read k-mers above the occurrence cap, with their flanking bases and the read fraction they cover."""
    k = options.seed_length
    windows = read_kmers(
        reads.select("read_id", "read_len", "seq"),
        k,
        "offset int, kmer bigint, flipped boolean, before tinyint, after tinyint",
    )
    frequent_windows = windows.join(
        index.kmers(k, options.max_occurrences).frequent, "kmer", "left_semi"
    )
    return (
        repartition_for_compute(frequent_windows, "read_id")
        .withColumn(
            "added",
            F.expr(
                f"least({k}, offset - lag(offset) OVER (PARTITION BY read_id ORDER BY offset))"
            ),
        )
        .withColumn(
            "repeat_frac", F.expr("sum(added) OVER (PARTITION BY read_id) / read_len")
        )
        .drop("added")
    )
